"""Plans for writing datasets and querying them with SQL."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage import registry
from lakestage.jobs.exports import export_by_county
from lakestage.plans import sql
from lakestage.sources import catalog
from lakestage.sources.datasets import SOURCE_FILE, Dataset, Lake
from lakestage.sources.tables import StoredTable, read_table

logger = logging.getLogger(__name__)

PREVIEW_STATEMENT = """
SELECT immunization_id, client_id, client_first_name, status FROM bronzehealth.Immunization LIMIT 5
"""

REACH_BY_FACILITY_STATEMENT = """
WITH visits AS (
    SELECT coalesce(administered_at, 'unknown') AS facility, client_id, count(*) AS records
    FROM bronzehealth.Immunization GROUP BY 1, 2),
staged AS (
    SELECT client_id, count(client_full_name) AS names, count(Address) AS addresses
    FROM silverhealth.Immunization_Staged GROUP BY 1),
updated AS (SELECT client_id, count(*) AS updates FROM bronzehealth.Immunization_Updates GROUP BY 1)
SELECT facility, sum(records) AS records, count(client_id) AS clients,
    count_if(names > 0) AS with_name, count_if(addresses > 0) AS with_address,
    count(updates) AS with_update
FROM visits LEFT JOIN staged USING (client_id) LEFT JOIN updated USING (client_id)
GROUP BY facility
"""

_DOSE_LOG = "Dose_Log"
_DOSE_LOG_TEXT_COLUMNS = ("vaccine_name", "vaccination_date", "status", "remarks")
_LOGGED_SQL = f"immunization_id, client_id, {sql.select_list(_DOSE_LOG_TEXT_COLUMNS, sql.filled)}, received_at"


def _read_dose_log(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read the dose log columns from a table, excluding client details."""
    doses_df = read_table(spark, tables_dir, table_name)
    return doses_df.select(*registry.ID_COLUMNS, *_DOSE_LOG_TEXT_COLUMNS, "received_at")


def _create_csv_dataset(
    table: StoredTable, lake: Lake, domain: str, name: str
) -> Dataset:
    """Create a CSV dataset for the table, with file size capped at roughly one input split."""
    return lake.dataset(domain, name, rows_per_file=table.rows_per_file)


def write_dataset_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the history once and the updates twice. Appends never merge or delete rows."""
    dose_log = Lake.scratch(spark).dataset(registry.SILVER, _DOSE_LOG)
    updates_df = _read_dose_log(spark, tables_dir, "immunization_updates")
    for batch_df in (
        _read_dose_log(spark, tables_dir, "immunizations"),
        updates_df,
        updates_df,
    ):
        dose_log.append(batch_df)
    return dose_log.read()


WRITE_DATASET_APPEND_SQL = f"""
SELECT {_LOGGED_SQL} FROM immunizations
UNION ALL SELECT {_LOGGED_SQL} FROM immunization_updates
UNION ALL SELECT {_LOGGED_SQL} FROM immunization_updates
"""


def write_dataset_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the updates to a dataset, then overwrite it completely with the full history."""
    dose_log = Lake.scratch(spark).dataset(registry.SILVER, _DOSE_LOG)
    dose_log.append(_read_dose_log(spark, tables_dir, "immunization_updates"))
    dose_log.replace(_read_dose_log(spark, tables_dir, "immunizations"))
    return dose_log.read()


WRITE_DATASET_RELOAD_SQL = f"SELECT {_LOGGED_SQL} FROM immunizations"


def write_single_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the dose log as a single CSV file. ``data_files`` is the file count after the write."""
    dose_log = Lake.scratch(spark).dataset(registry.SILVER, _DOSE_LOG)
    dose_log.append(
        _read_dose_log(spark, tables_dir, "immunizations"), single_file=True
    )
    written_df = dose_log.read_single_files().drop(SOURCE_FILE)
    return written_df.withColumn(
        "data_files", F.lit(len(dose_log.files())).cast("bigint")
    )


WRITE_SINGLE_FILE_SQL = (
    f"SELECT {_LOGGED_SQL}, 1::BIGINT AS data_files FROM immunizations"
)


def export_county_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the staged doses as one CSV file per county and return the file manifest."""
    export_dataset = Lake.scratch(spark).dataset("exports", "Immunization_By_County")
    return export_by_county(
        read_table(spark, tables_dir, "immunizations"), export_dataset
    )


EXPORT_COUNTY_FILES_SQL = f"""
SELECT coalesce(nullif(county, ''), 'unknown') AS county, 1::BIGINT AS files, count(*) AS records,
    count(DISTINCT client_id) AS clients, count({sql.address()}) AS with_address
FROM immunizations
GROUP BY 1
"""


def sql_preview(
    spark: SparkSession, tables_dir: str, statement: str = PREVIEW_STATEMENT
) -> DataFrame:
    """Write the records to a CSV dataset, register it in the catalog, and run a SQL statement."""
    history_table = StoredTable(spark, tables_dir, "immunizations")
    bronze = _create_csv_dataset(
        history_table, Lake.scratch(spark), registry.BRONZE, registry.IMMUNIZATION
    )
    bronze.append(history_table.spread())
    catalog.register(bronze)
    return spark.sql(statement)


def sql_across_datasets(
    spark: SparkSession, tables_dir: str, statement: str = REACH_BY_FACILITY_STATEMENT
) -> DataFrame:
    """Write the history, updates and staged records as CSV datasets and query them with SQL."""
    lake = Lake.scratch(spark)
    history_table = StoredTable(spark, tables_dir, "immunizations")
    updates_table = StoredTable(spark, tables_dir, "immunization_updates")
    doses_df = history_table.spread()
    staged_df = registry.STAGING_RULES.stage(doses_df)
    _create_csv_dataset(
        history_table, lake, registry.BRONZE, registry.IMMUNIZATION
    ).append(doses_df)
    _create_csv_dataset(updates_table, lake, registry.BRONZE, registry.UPDATES).append(
        updates_table.rows
    )
    _create_csv_dataset(history_table, lake, registry.SILVER, registry.STAGED).append(
        staged_df
    )
    return catalog.query([lake], statement)


SQL_ACROSS_DATASETS_SQL = f"""
SELECT {sql.FACILITY} AS facility, count(*) AS records, count(DISTINCT client_id) AS clients,
    count(DISTINCT client_id) FILTER (client_id IN (
        SELECT client_id FROM immunizations WHERE {sql.full_name()} IS NOT NULL)) AS with_name,
    count(DISTINCT client_id) FILTER (client_id IN (
        SELECT client_id FROM immunizations WHERE {sql.address()} IS NOT NULL)) AS with_address,
    count(DISTINCT client_id) FILTER (client_id IN (
        SELECT client_id FROM immunization_updates)) AS with_update
FROM immunizations
GROUP BY 1
"""


def scan_catalog_table(
    spark: SparkSession, tables_dir: str, registered_on: date = date(2024, 7, 1)
) -> DataFrame:
    """Scan a dataset by table name, including files appended after it was registered."""
    history_table = StoredTable(spark, tables_dir, "immunizations")
    doses_df = history_table.spread()
    is_late = registry.received_since(registered_on)
    bronze = _create_csv_dataset(
        history_table, Lake.scratch(spark), registry.BRONZE, registry.IMMUNIZATION
    )
    bronze.append(doses_df.filter(~is_late))
    catalog.register(bronze)
    output_columns = (*registry.ID_COLUMNS, "client_first_name", "status")
    logger.info(
        "%s holds %s",
        bronze,
        catalog.scan(spark, str(bronze)).select(*output_columns).head(),
    )
    bronze.append(doses_df.filter(is_late))
    return catalog.scan(spark, str(bronze)).select(*output_columns)


SCAN_CATALOG_TABLE_SQL = f"""
SELECT immunization_id, client_id, {sql.select_list(["client_first_name", "status"], sql.filled)}
FROM immunizations
"""
