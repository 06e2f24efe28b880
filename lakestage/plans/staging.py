"""Staging dose records from bronze to silver."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lakestage import registry
from lakestage.jobs.audits import reconcile
from lakestage.jobs.loads import LOAD_MONTH, MonthlyLoads
from lakestage.jobs.staging import StagingJob, stage_partial, stage_uploads
from lakestage.operators.columns import union_by_name
from lakestage.operators.uploads import filter_uploads
from lakestage.plans import sql
from lakestage.sources.datasets import SOURCE_FILE, Lake
from lakestage.sources.formats import CSV, GZIPPED_CSV, FileFormat
from lakestage.sources.tables import StoredTable, read_table

logger = logging.getLogger(__name__)


def _create_staging_job(
    spark: SparkSession,
    tables_dir: str,
    table: str,
    job_name: str,
    file_format: FileFormat = CSV,
) -> StagingJob:
    """Create a staging job between two scratch lakes and write ``table`` as its bronze CSV data."""
    read_root = Lake.scratch(spark).root
    write_root = Lake.scratch(spark).root
    job = StagingJob(spark, job_name, "scratch", read_root, write_root)
    source_table = StoredTable(spark, tables_dir, table)
    job.source = replace(job.source, rows_per_file=source_table.rows_per_file)
    bronze = replace(job.source, file_format=file_format)
    bronze.append(source_table.spread())
    return job


def stage_immunization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the bronze CSV dataset to silver: add a full name and an address, drop 50 columns."""
    job = _create_staging_job(spark, tables_dir, "immunizations", "stage-immunization")
    job.run()
    return job.target.read()


STAGE_IMMUNIZATION_SQL = f"SELECT {sql.STAGED_COLUMNS} FROM immunizations"


def stage_full_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the history, then add the later delivery to bronze and fully reload silver.

    The schema change requires rewriting all of bronze, so its files are compressed.
    """
    initial_job = _create_staging_job(
        spark, tables_dir, "immunizations", "stage-immunization", GZIPPED_CSV
    )
    initial_job.run()
    tables = ("immunizations", "immunization_updates")
    delivery_dfs = [read_table(spark, tables_dir, name, spread=True) for name in tables]
    bronze = replace(initial_job.source, file_format=GZIPPED_CSV)
    bronze.replace(union_by_name(*delivery_dfs))
    roots = (initial_job.source.lake.root, initial_job.target.lake.root)
    reload_job = StagingJob(
        spark, "reload-immunization", "scratch", *roots, full_reload=True
    )
    reload_job.run()
    return reload_job.target.read()


STAGE_FULL_RELOAD_SQL = f"""
SELECT immunization_id, client_id, {sql.select_list(registry.PASSTHROUGH_COLUMNS, sql.filled)}, received_at,
    nullif(funding_source, '') AS funding_source, {sql.DERIVED_COLUMNS}
FROM {sql.BOTH_DELIVERIES}
"""


def reconcile_bronze_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the staging job, then reconcile silver against bronze by load month."""
    job = _create_staging_job(spark, tables_dir, "immunizations", "stage-and-reconcile")
    job.run()
    return reconcile(job.source.read(), job.target.read())


RECONCILE_BRONZE_SILVER_SQL = """
SELECT strftime(received_at, '%Y-%m') AS load_month, count(*) AS bronze_records,
    count(*) AS silver_records, true AS agrees
FROM immunizations
GROUP BY 1
"""


def stage_immunization_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage with type inference, null markers, lenient address formatting and strict drops."""
    job = _create_staging_job(
        spark, tables_dir, "immunizations", "stage-immunization-inferred"
    )
    job.run_inferred()
    return job.target.read()


_STRINGIFIED_COLUMNS = (*registry.STAGING_RULES.fields, *registry.PASSTHROUGH_COLUMNS)
STAGE_IMMUNIZATION_INFERRED_SQL = f"""
SELECT immunization_id, client_id, {sql.select_list(registry.PASSTHROUGH_COLUMNS, sql.lenient)}, received_at,
    {sql.full_name(sql.lenient)} AS client_full_name, {sql.address(sql.lenient)} AS Address
FROM {sql.with_stringified("immunizations", _STRINGIFIED_COLUMNS)}
"""


def stage_immunization_interactive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview a delivery with a newer schema, stage it, and append it as a single file."""
    job = _create_staging_job(
        spark, tables_dir, "immunization_updates", "stage-delivery"
    )
    report = job.run_interactive()
    logger.info("Staged %d records, among them %s", report.records, report.preview)
    return job.target.read_single_files().drop(SOURCE_FILE)


_UPDATE_TEXT_COLUMNS = (
    "vaccine_name",
    "vaccination_date",
    "funding_source",
    "client_birth_date",
    "client_gender",
    "county",
    "remarks",
)
STAGE_IMMUNIZATION_INTERACTIVE_SQL = f"""
SELECT immunization_id, client_id, received_at, {sql.select_list(_UPDATE_TEXT_COLUMNS, sql.filled)}, {sql.DERIVED_COLUMNS}
FROM immunization_updates
"""

_PASSTHROUGH_UPLOAD_COLUMNS = (
    *registry.ID_COLUMNS,
    *registry.PASSTHROUGH_COLUMNS,
    "funding_source",
)


def stage_consolidated_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage uploads with schema drift to silver, keeping each record's source file and position."""
    objects_df = read_table(spark, tables_dir, "lake_objects", spread=True)
    silver = Lake.scratch(spark).dataset(registry.SILVER, registry.STAGED)
    stage_uploads(filter_uploads(objects_df, registry.IMMUNIZATION_PREFIX), silver)
    return silver.read().select(
        "object_key",
        "record_no",
        *_PASSTHROUGH_UPLOAD_COLUMNS,
        *registry.STAGING_RULES.derived,
    )


STAGE_CONSOLIDATED_FILES_SQL = f"""
WITH {sql.upload_ctes(registry.IMMUNIZATION_PREFIX)}
SELECT object_key, record_no, {sql.select_list(_PASSTHROUGH_UPLOAD_COLUMNS, sql.field)},
    {sql.full_name(sql.field)} AS client_full_name, {sql.address(sql.field)} AS Address
FROM records
"""


def stage_resumable_batches(
    spark: SparkSession, tables_dir: str, interrupt_month: str = "2024-01"
) -> DataFrame:
    """Stage in monthly batches, simulating a failure between a write and its checkpoint.

    The first run stops after writing the first batch in or after ``interrupt_month``, before
    checkpointing it. The second run resumes from stored state and completes; the third is a no-op.
    """
    bronze_df = read_table(spark, tables_dir, "immunizations")
    silver = Lake.scratch(spark).dataset(
        registry.SILVER, registry.STAGED, partition_by=LOAD_MONTH
    )
    interrupted_loader = MonthlyLoads(bronze_df, silver)
    interrupted_loader.run(before=interrupt_month)
    interrupted_loader.write(interrupted_loader.pending()[:1])
    MonthlyLoads(bronze_df, silver).run()
    MonthlyLoads(bronze_df, silver).run()
    return silver.read()


STAGE_RESUMABLE_BATCHES_SQL = f"""
SELECT {sql.STAGED_COLUMNS}, strftime(received_at, '%Y-%m') AS load_month FROM immunizations
"""


def stage_partial_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build names and addresses, skipping missing fields so they don't null out the result."""
    staged_df = stage_partial(read_table(spark, tables_dir, "immunizations"))
    return staged_df.select(
        *registry.ID_COLUMNS, "received_at", "client_full_name", "Address"
    )


STAGE_PARTIAL_ADDRESSES_SQL = f"""
SELECT immunization_id, client_id, received_at,
    nullif(concat_ws(' ', nullif(client_first_name, ''), nullif(client_last_name, '')), '')
        AS client_full_name,
    nullif(concat_ws(' ', 'Apt ' || apartment, 'St ' || street_number, primary_direction,
        street_name, street_type, secondary_direction, 'Post ' || po_box,
        nullif(concat(city, state), ''), 'ZIP: ' || zip_code), '') AS Address
FROM (SELECT * REPLACE ({sql.select_list(registry.ADDRESS.fields, sql.present)}) FROM immunizations)
"""
