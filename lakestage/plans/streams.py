"""Streaming plans that each replay a full table in micro-batches, with a restart partway."""

from pyspark.sql import DataFrame, SparkSession

from lakestage import registry
from lakestage.jobs.merging import CurrentDoses
from lakestage.plans import sql
from lakestage.plans.maintenance import UPSERT_STAGED_SQL
from lakestage.plans.staging import STAGE_IMMUNIZATION_SQL
from lakestage.sources.datasets import Lake
from lakestage.sources.formats import PARQUET
from lakestage.sources.tables import read_table
from lakestage.streaming import jobs
from lakestage.streaming.replay import replay


def stream_stage_immunization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the stream, appending each incoming record to silver exactly once."""
    silver = Lake.scratch(spark).dataset(registry.SILVER, registry.STAGED)
    replay(
        read_table(spark, tables_dir, "immunizations", spread=True), jobs.stage, silver
    )
    return silver.read()


STREAM_STAGE_IMMUNIZATION_SQL = STAGE_IMMUNIZATION_SQL


def stream_drop_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the stream and deduplicate re-sent records, writing each version to silver once."""
    silver = Lake.scratch(spark).dataset(registry.SILVER, registry.STAGED)
    doses_df = read_table(spark, tables_dir, "immunizations", spread=True)
    replay(doses_df, jobs.stage_without_resends, silver)
    return silver.read()


STREAM_DROP_RESENDS_SQL = (
    f"SELECT DISTINCT * EXCLUDE (received_at) FROM ({STAGE_IMMUNIZATION_SQL})"
)


def stream_upsert_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert a stream of corrections into silver, handling out-of-order arrivals."""
    current_doses = CurrentDoses.in_lake(Lake.scratch(spark))
    current_doses.load(read_table(spark, tables_dir, "immunizations"))
    updates_df = read_table(spark, tables_dir, "immunization_updates", spread=True)
    replay(updates_df, jobs.merge_corrections, current_doses)
    return current_doses.read()


STREAM_UPSERT_STAGED_SQL = UPSERT_STAGED_SQL


def stream_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitor the feed by counting records, null names and null addresses per day and facility."""
    daily_counts = Lake.scratch(spark).dataset("monitoring", "Daily_Counts", PARQUET)
    doses_df = read_table(spark, tables_dir, "immunizations", spread=True)
    input_df = doses_df.select(
        "received_at", "administered_at", *registry.STAGING_RULES.fields
    )
    replay(input_df, jobs.count_daily, daily_counts)
    return daily_counts.read()


STREAM_DAILY_COUNTS_SQL = f"""
SELECT received_at::DATE AS day, {sql.FACILITY} AS facility, count(*) AS records,
    count(*) - count({sql.full_name()}) AS null_names,
    count(*) - count({sql.address()}) AS null_addresses
FROM immunizations
GROUP BY 1, 2
"""
