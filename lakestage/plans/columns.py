"""Standalone staging steps: projections and string expressions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage import registry
from lakestage.functions.templates import Template
from lakestage.functions.values import print_or_nan
from lakestage.jobs.staging import PREVIEW_COLUMNS, PREVIEW_ROWS
from lakestage.operators import columns
from lakestage.operators.inference import infer_types, stringify_columns
from lakestage.plans import sql
from lakestage.sources.tables import read_table

_INTEGER_COLUMNS = ("client_age", "street_number", "po_box", "zip_code")


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the three preview columns from every record."""
    return columns.select_columns(
        read_table(spark, tables_dir, "immunizations"), PREVIEW_COLUMNS
    )


SELECT_COLUMNS_SQL = "SELECT client_id, client_first_name, status FROM immunizations"


def limit_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview five arbitrary records. The scan stops once the limit is reached."""
    return select_columns(spark, tables_dir).limit(PREVIEW_ROWS)


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the columns excluded by staging from the updates, ignoring the two that are absent."""
    updates_df = read_table(spark, tables_dir, "immunization_updates")
    return columns.drop_columns(updates_df, registry.DROPPED_COLUMNS)


DROP_COLUMNS_SQL = """
SELECT immunization_id, client_id, received_at, vaccine_name, vaccination_date, funding_source,
    client_birth_date, client_gender, county, remarks
FROM immunization_updates
"""


def drop_columns_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the columns excluded by staging, failing if any are absent."""
    doses_df = read_table(spark, tables_dir, "immunizations")
    return columns.drop_columns(doses_df, registry.DROPPED_COLUMNS, strict=True)


DROP_COLUMNS_STRICT_SQL = """
SELECT immunization_id, client_id, client_birth_date, client_gender, county, vaccine_name,
    vaccination_date, remarks, received_at
FROM immunizations
"""


def derive_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalize ``zip_code`` to five digits, flag changed values, and tag rows with their source."""
    doses_df = read_table(spark, tables_dir, "immunizations")
    normalized_zip = registry.five_digit_zip(F.col("zip_code"))
    locations_df = doses_df.select(
        *registry.ID_COLUMNS, "city", "state", "zip_code", "received_at"
    )
    return locations_df.withColumns(
        {
            "zip_code": normalized_zip,
            "zip_changed": ~normalized_zip.eqNullSafe(F.col("zip_code")),
            "source_dataset": F.lit(registry.IMMUNIZATION_TABLE),
        }
    )


DERIVE_COLUMNS_SQL = """
SELECT immunization_id, client_id, city, state, restored AS zip_code, received_at,
    restored IS DISTINCT FROM doses.zip_code AS zip_changed,
    'bronzehealth.Immunization' AS source_dataset
FROM (
    SELECT *, CASE
        WHEN regexp_full_match(zip_code, '[0-9]{1,5}') THEN lpad(zip_code, 5, '0')
        WHEN regexp_full_match(zip_code, '[0-9]{6,9}') THEN lpad(zip_code, 9, '0')[:5]
        ELSE zip_code END AS restored
    FROM immunizations) AS doses
"""


def union_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union the history and updates by name, allowing reordered, missing or mixed-type columns."""
    return columns.union_by_name(
        read_table(spark, tables_dir, "immunizations"),
        read_table(spark, tables_dir, "immunization_updates"),
    )


UNION_BY_NAME_SQL = """
SELECT * FROM immunizations UNION ALL BY NAME SELECT * FROM immunization_updates
"""


def concat_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Concatenate city and state as in a staged address, returning null if either is missing."""
    city_state = Template("{city}{state}").render().alias("city_state")
    return read_table(spark, tables_dir, "immunizations").select(
        *registry.ID_COLUMNS, city_state
    )


CONCAT_STRINGS_SQL = """
SELECT immunization_id, client_id, nullif(city, '') || nullif(state, '') AS city_state
FROM immunizations
"""


def literal_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Use string literals as a constant column and as a field prefix."""
    return read_table(spark, tables_dir, "immunizations").select(
        *registry.ID_COLUMNS,
        F.lit(registry.IMMUNIZATION_TABLE).alias("source_dataset"),
        Template("Apt {apartment}").render().alias("labelled_apartment"),
    )


LITERAL_COLUMN_SQL = """
SELECT immunization_id, client_id, 'bronzehealth.Immunization' AS source_dataset,
    'Apt ' || nullif(apartment, '') AS labelled_apartment
FROM immunizations
"""


def cast_to_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast the integer columns in the updates to strings, preserving nulls."""
    updates_df = read_table(spark, tables_dir, "immunization_updates")
    return stringify_columns(
        updates_df.select(*registry.ID_COLUMNS, *_INTEGER_COLUMNS), _INTEGER_COLUMNS
    )


CAST_TO_STRING_SQL = f"""
SELECT immunization_id, client_id, {sql.select_list(_INTEGER_COLUMNS, "{}::VARCHAR".format)}
FROM immunization_updates
"""


def stringify_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast the integer columns in the updates to strings, rendering missing values as ``nan``."""
    updates_df = read_table(spark, tables_dir, "immunization_updates")
    column_types = dict(updates_df.dtypes)
    return columns.convert_columns(
        updates_df.select(*registry.ID_COLUMNS, *_INTEGER_COLUMNS),
        {
            name: partial(print_or_nan, data_type=column_types[name])
            for name in _INTEGER_COLUMNS
        },
    )


STRINGIFY_MISSING_SQL = f"""
SELECT immunization_id, client_id,
    {sql.select_list(_INTEGER_COLUMNS, "coalesce({}::VARCHAR, 'nan')".format)}
FROM immunization_updates
"""


def full_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the staged full name for each record."""
    name = registry.FULL_NAME.render().alias("client_full_name")
    return read_table(spark, tables_dir, "immunizations").select(
        *registry.ID_COLUMNS, name
    )


FULL_NAME_SQL = f"""
SELECT immunization_id, client_id, {sql.full_name()} AS client_full_name FROM immunizations
"""


def format_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build each record's staged address, returning null if any of its ten fields is missing."""
    address = registry.ADDRESS.render().alias("Address")
    return read_table(spark, tables_dir, "immunizations").select(
        *registry.ID_COLUMNS, address
    )


FORMAT_ADDRESS_SQL = f"""
SELECT immunization_id, client_id, {sql.address()} AS Address FROM immunizations
"""


def format_address_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build each record's address using inferred types, rendering missing numbers as ``nan``."""
    doses_df = read_table(spark, tables_dir, "immunizations")
    rules = registry.STAGING_RULES
    derived_columns = rules.derive_inferred(
        infer_types(doses_df.select(*rules.fields)).types
    )
    return doses_df.select(
        *registry.ID_COLUMNS, derived_columns["Address"].alias("Address")
    )


FORMAT_ADDRESS_LENIENT_SQL = f"""
SELECT immunization_id, client_id, {sql.address(sql.lenient)} AS Address
FROM {sql.with_stringified("immunizations", registry.ADDRESS.fields)}
"""
