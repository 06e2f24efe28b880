"""Silver table maintenance: upsert corrections, refresh monthly partitions and purge clients."""

from pyspark.sql import DataFrame, SparkSession

from lakestage import registry
from lakestage.jobs import partitions
from lakestage.jobs.maintenance import get_opted_out_clients, purge
from lakestage.jobs.merging import CurrentDoses
from lakestage.jobs.reviews import ClientMerge
from lakestage.operators.columns import union_by_name
from lakestage.plans import sql
from lakestage.sources.datasets import Lake
from lakestage.sources.formats import PARQUET
from lakestage.sources.tables import read_table


def upsert_staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert corrections and new doses into silver, keeping the latest version of each dose."""
    current_doses = CurrentDoses.in_lake(Lake.scratch(spark))
    current_doses.load(read_table(spark, tables_dir, "immunizations"))
    current_doses.merge(
        read_table(spark, tables_dir, "immunization_updates"), delivery="updates"
    )
    return current_doses.read()


_TIE_BREAKERS = (
    "received_at",
    "is_update",
    "client_id",
    *registry.PASSTHROUGH_COLUMNS,
    *registry.STAGING_RULES.derived,
    "funding_source",
)
UPSERT_STAGED_SQL = f"""
SELECT * EXCLUDE (is_update)
FROM (
    SELECT {sql.STAGED_COLUMNS}, NULL::VARCHAR AS funding_source, false AS is_update
    FROM immunizations
    UNION ALL
    SELECT {sql.STAGED_COLUMNS}, nullif(funding_source, ''), true FROM immunization_updates)
WHERE immunization_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY immunization_id
    ORDER BY {", ".join(f"{name} DESC NULLS LAST" for name in _TIE_BREAKERS)})
"""


def refresh_month_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition silver by vaccination month, rebuild updated months and return monthly counts."""
    doses_df = read_table(spark, tables_dir, "immunizations")
    updates_df = read_table(spark, tables_dir, "immunization_updates")
    lake = Lake.scratch(spark)
    silver = lake.dataset(registry.SILVER, registry.STAGED, PARQUET, partitions.MONTH)
    partitions.write_by_month(doses_df, silver)
    return partitions.summarize_months(
        silver, partitions.refresh_months(doses_df, updates_df, silver)
    )


_MONTHLY_SQL = f"{sql.DOSE_MONTH} AS month, {sql.address()} AS Address, received_at"
REFRESH_MONTH_PARTITIONS_SQL = f"""
SELECT month, count(*) AS records, count(Address) AS with_address,
    max(received_at) AS last_received_at, bool_or(is_update) AS rewritten
FROM (
    SELECT {_MONTHLY_SQL}, false AS is_update FROM immunizations
    UNION ALL SELECT {_MONTHLY_SQL}, true FROM immunization_updates)
GROUP BY month
"""


def purge_opted_out_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purge opted-out clients from silver. Opt-out status is only available in the source data."""
    doses_df = read_table(spark, tables_dir, "immunizations")
    updates_df = read_table(spark, tables_dir, "immunization_updates")
    silver = Lake.scratch(spark).dataset(registry.SILVER, registry.STAGED)
    silver.append(registry.STAGING_RULES.stage(doses_df))
    purge(silver, get_opted_out_clients(union_by_name(doses_df, updates_df)))
    return silver.read()


PURGE_OPTED_OUT_CLIENTS_SQL = f"""
SELECT {sql.STAGED_COLUMNS} FROM immunizations ANTI JOIN {sql.OPTED_OUT} USING (client_id)
"""


def merge_reviewed_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reassign each person's doses in silver to one client ID, unless review decisions conflict."""
    silver = Lake.scratch(spark).dataset(registry.SILVER, registry.STAGED)
    silver.append(
        registry.STAGING_RULES.stage(read_table(spark, tables_dir, "immunizations"))
    )
    ClientMerge.of(silver).run(read_table(spark, tables_dir, "reviewed_pairs"))
    return silver.read()


MERGE_REVIEWED_CLIENTS_SQL = f"""
WITH RECURSIVE verdicts AS (
    SELECT least(client_id_a, client_id_b) AS one, greatest(client_id_a, client_id_b) AS other,
        last(same_person ORDER BY queued_at, review_id) AS is_same
    FROM reviewed_pairs WHERE same_person IS NOT NULL AND client_id_a <> client_id_b
    GROUP BY 1, 2),
ties AS (
    SELECT one, other FROM verdicts WHERE is_same
    UNION SELECT other, one FROM verdicts WHERE is_same),
reach(client_id, reached) AS (
    SELECT one, one FROM ties UNION SELECT client_id, other FROM reach JOIN ties ON reached = one),
people AS (SELECT client_id, min(reached) AS person FROM reach GROUP BY 1),
judged AS (
    SELECT *, person IN (
        SELECT a.person FROM verdicts, people AS a, people AS b
        WHERE NOT is_same AND one = a.client_id AND other = b.client_id AND a.person = b.person)
        AS disputed
    FROM people)
SELECT staged.* REPLACE (CASE WHEN NOT disputed THEN person ELSE staged.client_id END AS client_id),
    staged.client_id AS original_client_id, coalesce(disputed, false) AS disputed
FROM (SELECT {sql.STAGED_COLUMNS} FROM immunizations) AS staged
LEFT JOIN judged ON staged.client_id = judged.client_id
"""
