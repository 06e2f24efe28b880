"""Counting, profiling and sampling the dose records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage import registry
from lakestage.operators import profile
from lakestage.operators.sampling import sample_per_group
from lakestage.plans import sql
from lakestage.sources.tables import read_table


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the dose record count, as reported by the staging job."""
    return read_table(spark, tables_dir, "immunizations").agg(
        F.count("*").alias("records")
    )


COUNT_ROWS_SQL = "SELECT count(*) AS records FROM immunizations"


def count_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count non-missing values per column, as reported when staging with type inference."""
    return profile.count_non_missing(read_table(spark, tables_dir, "immunizations"))


COUNT_NON_NULL_SQL = f"""
UNPIVOT (
    SELECT {sql.select_list(sql.DOSE_COLUMNS, lambda name: f"count({sql.present(name)})")}
    FROM immunizations)
ON COLUMNS(*) INTO NAME column_name VALUE non_null
"""


def profile_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each column's position, type, nullability and non-null count for both deliveries."""

    def profile_table(table: str) -> DataFrame:
        profile_df = profile.describe_columns(read_table(spark, tables_dir, table))
        return profile_df.select(F.lit(table).alias("table_name"), "*")

    return profile_table("immunizations").union(profile_table("immunization_updates"))


PROFILE_COLUMNS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, column_name, ordinal::INT AS ordinal,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            WHEN 'BIGINT' THEN 'bigint' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' END AS data_type,
        true AS nullable, (SELECT count(*) FROM {table}) AS row_count, non_null
    FROM (SELECT *, row_number() OVER () AS ordinal FROM (DESCRIBE {table}))
    JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table})
        ON COLUMNS(*) INTO NAME column_name VALUE non_null) USING (column_name)
    """ for table in ("immunizations", "immunization_updates"))


def completeness_by_facility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each column's completeness per facility and overall."""
    doses_df = read_table(spark, tables_dir, "immunizations")
    return profile.compute_completeness_by_group(
        doses_df, "facility", registry.facility()
    )


COMPLETENESS_BY_FACILITY_SQL = f"""
SELECT *, (records - blank - markers) / records AS filled_share,
    sum(records - blank - markers) OVER whole / sum(records) OVER whole AS overall_share
FROM (
    SELECT kept_0 AS facility, column_name, count(*) AS records,
        count(*) FILTER (coalesce(value, '') = '') AS blank,
        count(*) FILTER (value IN ({sql.MARKERS})) AS markers
    FROM {sql.cells("immunizations", sql.FACILITY)}
    GROUP BY 1, 2)
WINDOW whole AS (PARTITION BY column_name)
"""


def approx_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each column's cardinality to distinguish keys from categorical codes."""
    return profile.estimate_distinct(read_table(spark, tables_dir, "immunizations"))


def approx_frequent_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find values in over 1% of a column's rows to spot placeholders, null markers and hot keys."""
    doses_df = read_table(spark, tables_dir, "immunizations").drop("received_at")
    return profile.find_frequent_values(doses_df, doses_df.columns)


def sample_preview_by_facility(
    spark: SparkSession, tables_dir: str, seed: int = 0
) -> DataFrame:
    """Sample five random records per facility, since a plain preview misses most facilities."""
    preview_columns = (*registry.ID_COLUMNS, "client_first_name", "status")
    doses_df = read_table(spark, tables_dir, "immunizations")
    sample_df = sample_per_group(
        doses_df.select(registry.facility().alias("facility"), *preview_columns),
        "facility",
        size=5,
        seed=seed,
    )
    return sample_df.selectExpr(
        "facility", "sample_no", "group_rows AS facility_records", *preview_columns
    )
