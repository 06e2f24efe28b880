"""Schema discovery for uploaded files, and header validation against the catalog.

The *catalog* is a table of ``table_name``, ``column_name``, ``ordinal``, ``data_type`` and
``required``, with one row per declared column.
"""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from lakestage.functions.csv_text import find_duplicate_names, unique_names
from lakestage.functions.kinds import resolve_column_type
from lakestage.jobs.inventory import is_in_dataset
from lakestage.operators.consolidation import merge_schemas
from lakestage.operators.skew import LookupTable
from lakestage.operators.uploads import (
    explode_columns,
    table_name,
    compute_type_stats,
    filter_uploads,
    with_header,
)


def get_declared_columns(catalog: DataFrame, table: str) -> list[Row]:
    """Return the catalog rows for a table, sorted by ordinal."""
    columns = catalog.filter(F.col("table_name") == table).collect()
    return sorted(columns, key=lambda row: (row.ordinal, row.column_name))


def discover_schemas(objects: DataFrame) -> DataFrame:
    """Infer each dataset's merged schema, skipping blank names and records with extra fields."""
    type_stats = compute_type_stats(
        filter_uploads(objects.filter(is_in_dataset())), long_records="skip"
    )
    schemas = merge_schemas(
        type_stats.withColumn("table_name", table_name()), "table_name"
    )
    ordinal_window = Window.partitionBy("table_name").orderBy("ordinal")
    named_columns = schemas.filter(F.col("column_name") != "")
    return named_columns.withColumn("ordinal", F.row_number().over(ordinal_window))


def find_type_conflicts(objects: DataFrame, prefix: str) -> DataFrame:
    """Return columns whose inferred type differs between files, with a file count per type."""
    type_stats = compute_type_stats(filter_uploads(objects, prefix), long_records="cut")
    data_type = resolve_column_type(F.col("kinds"), F.col("filled") == F.col("records"))
    return (
        type_stats.filter(F.col("records") > 0)
        .groupBy("column_name", data_type.alias("data_type"))
        .agg(F.count("*").alias("files"), F.min("object_key").alias("first_object_key"))
        .withColumn("types", F.count("*").over(Window.partitionBy("column_name")))
        .filter(F.col("types") > 1)
        .drop("types")
    )


def validate_headers(objects: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report missing, unknown, duplicate and reordered columns per file of a declared table."""
    ordinals = F.map_from_entries(F.collect_list(F.struct("column_name", "ordinal")))
    tables = LookupTable(
        catalog.groupBy("table_name").agg(ordinals.alias("ordinals")), ["table_name"]
    )
    headers = with_header(filter_uploads(objects)).select(
        "object_key", table_name().alias("table_name"), "header"
    )
    header = F.col("header")
    declared = F.map_keys("ordinals")
    found_ordinals = F.transform(
        F.array_intersect(header, declared), lambda name: F.col("ordinals")[name]
    )
    results = tables.join(headers, "inner").select(
        "object_key",
        "table_name",
        F.sort_array(F.array_except(declared, header)).alias("missing_columns"),
        F.sort_array(F.array_except(header, declared)).alias("unknown_columns"),
        find_duplicate_names(header).alias("repeated_columns"),
        (found_ordinals != F.sort_array(found_ordinals)).alias("reordered"),
    )
    violations = F.concat("missing_columns", "unknown_columns", "repeated_columns")
    return results.withColumn(
        "conforms", (F.size(violations) == 0) & ~F.col("reordered")
    )


def profile_header_fields(objects: DataFrame, prefix: str) -> DataFrame:
    """Return the deduplicated name and non-empty value count of each header field in each file."""
    uploads = with_header(filter_uploads(objects, prefix))
    columns = explode_columns(
        uploads.withColumn("names", unique_names(F.col("header"))), "cut"
    )
    return columns.select(
        "object_key",
        "position",
        F.col("column_name").alias("raw_name"),
        F.col("names")[F.col("position")].alias("column_name"),
        F.size(F.filter("values", lambda value: value != ""))
        .cast("bigint")
        .alias("filled"),
    )
