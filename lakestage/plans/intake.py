"""Plans for ingesting raw uploads: promotion to bronze, quarantine replay and silver loads."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage import registry
from lakestage.jobs.inbox import Promotion
from lakestage.jobs.ingestion import Ingestion
from lakestage.jobs.schemas import get_declared_columns
from lakestage.operators.uploads import filter_uploads
from lakestage.plans import sql
from lakestage.plans.inventory import DUPLICATE_UPLOADS_SQL
from lakestage.sources.datasets import Lake
from lakestage.sources.objects import store_objects
from lakestage.sources.tables import read_table

# Maps known source header aliases to their declared column names.
HEADER_MAPPING = {
    "FirstName": "client_first_name",
    "Surname": "client_last_name",
    "DOB": "client_birth_date",
    "City": "city",
    "ZIP": "zip_code",
    "Lot No.": "lot_number",
    " status": "status",
    "Date, given": "vaccination_date",
}
_REPLAYED_COLUMNS = (
    *registry.ID_COLUMNS,
    "client_first_name",
    "client_last_name",
    "client_birth_date",
    "city",
    "zip_code",
    "lot_number",
    "status",
    "vaccine_name",
    "vaccination_date",
    "remarks",
)
_INGESTED_COLUMNS = (
    *registry.ID_COLUMNS,
    *registry.PASSTHROUGH_COLUMNS,
    "funding_source",
)


def _promote_inbox(spark: SparkSession, tables_dir: str) -> Promotion:
    catalog_df = read_table(spark, tables_dir, "catalog_columns")
    bronze = Lake.scratch(spark).dataset(registry.BRONZE, registry.IMMUNIZATION)
    promotion = Promotion.into(
        bronze, get_declared_columns(catalog_df, registry.INBOX_TABLE)
    )
    objects_df = read_table(spark, tables_dir, "lake_objects")
    promotion.run(filter_uploads(objects_df, registry.INBOX_PREFIX), batch="inbox")
    return promotion


def _validation_status_sql(header: str) -> str:
    return f"""CASE
        WHEN list_contains({header}, '') OR list_unique({header}) < len({header})
            OR NOT list_has_all({header}, coalesce(required_names, [])) THEN 'bad_header'
        WHEN len(fields) > len(header) THEN 'too_long'
        WHEN fields IN (header, {header}) THEN 'repeated_header'
        WHEN list_distinct(fields) = [''] THEN 'empty'
        ELSE 'accepted' END"""


_CHECKED_RECORDS_SQL = """records LEFT JOIN (
    SELECT table_name, list(column_name) AS required_names
    FROM catalog_columns WHERE required GROUP BY 1) USING (table_name)"""


def promote_inbox_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append valid inbox records to bronze, quarantine the rest, and return each record's status."""
    return _promote_inbox(spark, tables_dir).outcome().drop("first_verdict")


PROMOTE_INBOX_RECORDS_SQL = f"""
WITH {sql.upload_ctes(registry.INBOX_PREFIX)}
SELECT object_key, record_no, len(fields)::INT AS field_count, {_validation_status_sql("header")} AS verdict
FROM {_CHECKED_RECORDS_SQL}
"""


def replay_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay quarantined records with the header mapping, running twice to exercise idempotency."""
    promotion = _promote_inbox(spark, tables_dir)
    promotion.replay(HEADER_MAPPING)
    promotion.replay(HEADER_MAPPING)
    return promotion.outcome(_REPLAYED_COLUMNS).drop("field_count")


REPLAY_QUARANTINE_SQL = f"""
WITH {sql.upload_ctes(registry.INBOX_PREFIX)},
first_look AS (SELECT *, {_validation_status_sql("header")} AS first_verdict FROM {_CHECKED_RECORDS_SQL}),
renamed AS (
    SELECT *, CASE WHEN first_verdict = 'accepted' THEN header
        ELSE list_transform(header, lambda name: coalesce(MAP {HEADER_MAPPING}[name], name))
        END AS matched
    FROM first_look),
second_look AS (SELECT *, {_validation_status_sql("matched")} AS verdict FROM renamed)
SELECT object_key, record_no, first_verdict, verdict, {sql.select_list(_REPLAYED_COLUMNS, sql.field)}
FROM (SELECT * REPLACE (CASE WHEN verdict = 'accepted' THEN matched END AS header) FROM second_look)
"""


def ingest_new_uploads(
    spark: SparkSession,
    tables_dir: str,
    second_batch_start: datetime = datetime(2024, 1, 1),
) -> DataFrame:
    """Load two upload batches into the current silver table, then rerun to exercise idempotency."""
    landing_lake = Lake.scratch(spark)
    sources = [
        landing_lake.dataset(registry.BRONZE, name)
        for name in (registry.IMMUNIZATION, registry.INBOX)
    ]
    objects_df = read_table(spark, tables_dir, "lake_objects")
    uploads_df = DataFrame.union(
        *[filter_uploads(objects_df, source.prefix) for source in sources]
    )
    catalog_df = read_table(spark, tables_dir, "catalog_columns")
    ingestion = Ingestion.in_lake(
        Lake.scratch(spark), registry.SILVER, registry.CURRENT
    )
    is_second_batch = F.col("last_modified") >= F.lit(
        second_batch_start.isoformat()
    ).cast("timestamp_ntz")
    for batch_filter in (~is_second_batch, is_second_batch):
        store_objects(uploads_df.filter(batch_filter), landing_lake, among=objects_df)
        ingestion.run(sources, catalog_df, upload_times=objects_df)
    ingestion.run(sources, catalog_df, upload_times=objects_df)
    lineage_columns = ("object_key", "record_no", "times_received")
    return ingestion.read().select(
        *_INGESTED_COLUMNS, *registry.STAGING_RULES.derived, *lineage_columns
    )


INGEST_NEW_UPLOADS_SQL = f"""
WITH {sql.upload_ctes(f"{registry.BRONZE}/")},
accepted AS (
    SELECT {sql.select_list(_INGESTED_COLUMNS, sql.field)}, {sql.full_name(sql.field)} AS client_full_name,
        {sql.address(sql.field)} AS Address, object_key, record_no
    FROM {_CHECKED_RECORDS_SQL} ANTI JOIN ({DUPLICATE_UPLOADS_SQL}) USING (object_key)
    WHERE table_name IN ('{registry.IMMUNIZATION_TABLE}', '{registry.INBOX_TABLE}')
        AND len(segments) >= 3 AND {_validation_status_sql("header")} = 'accepted')
SELECT accepted.*, count(*) OVER dose AS times_received
FROM accepted JOIN lake_objects USING (object_key)
WHERE immunization_id IS NOT NULL
WINDOW dose AS (PARTITION BY immunization_id)
QUALIFY 1 = row_number() OVER (dose ORDER BY last_modified DESC, object_key DESC, record_no DESC)
"""
