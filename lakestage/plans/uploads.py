"""Read and consolidate the CSV files uploaded to the lake."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage import registry
from lakestage.jobs.consolidating import consolidate, preview
from lakestage.jobs.maintenance import compact, read_compacted
from lakestage.operators.columns import conform_to_schema, text_schema
from lakestage.operators.consolidation import (
    Consolidation,
    get_first_records,
    index_records,
)
from lakestage.operators.inference import apply_types, stringify_columns
from lakestage.operators.uploads import read_with_header, filter_uploads
from lakestage.plans import sql
from lakestage.sources.datasets import Dataset, Lake
from lakestage.sources.formats import PARQUET
from lakestage.sources.objects import DataFiles, store_objects
from lakestage.sources.tables import read_table

logger = logging.getLogger(__name__)

_EMPLOYEE_COLUMNS = registry.EMPLOYEE_SCHEMA.names
_EXAM_TYPES = {
    "name": "string",
    "score": "double",
    "attempts": "bigint",
    "qualify": "string",
    "retake": "boolean",
}
_HEAD_COLUMNS = (*registry.ID_COLUMNS, "client_first_name", "status")


def _create_bronze_dataset(spark: SparkSession, tables_dir: str, name: str) -> Dataset:
    """Create a bronze dataset in a new scratch lake and write its objects as files."""
    dataset = Lake.scratch(spark).dataset(registry.BRONZE, name)
    objects_df = read_table(spark, tables_dir, "lake_objects")
    store_objects(
        objects_df.filter(F.col("object_key").startswith(dataset.prefix)), dataset.lake
    )
    return dataset


def read_dataset_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the employee files as raw strings, failing on a header mismatch."""
    employees = _create_bronze_dataset(spark, tables_dir, "Employees")
    return read_with_header(DataFiles(employees).read(), _EMPLOYEE_COLUMNS)


READ_DATASET_CSV_SQL = f"""
WITH {sql.upload_ctes("bronzehealth/Employees/")}
SELECT {sql.select_list(_EMPLOYEE_COLUMNS, sql.field)} FROM records
"""


def read_csv_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the exam files, which have no declared schema.

    The output schema is fixed; ``column_types`` reports the types inferred from the data.
    """
    exams = Consolidation(DataFiles(_create_bronze_dataset(spark, tables_dir, "Exams")))
    inferred_types = ",".join(exams.type_of(name) for name in _EXAM_TYPES)
    typed_df = apply_types(exams.text(list(_EXAM_TYPES)), _EXAM_TYPES)
    return typed_df.withColumn("column_types", F.lit(inferred_types))


_EXAM_TYPES_SQL = ", ".join(sql.inferred_type(f'"{name}"') for name in _EXAM_TYPES)
READ_CSV_INFERRED_SQL = f"""
WITH {sql.upload_ctes("bronzehealth/Exams/")},
exams AS (SELECT {sql.select_list(_EXAM_TYPES, sql.present_field)} FROM records)
SELECT name, {sql.number("score")} AS score, {sql.integer("attempts")} AS attempts, "qualify",
    CASE lower(retake) WHEN 'true' THEN true WHEN 'false' THEN false END AS retake,
    (SELECT concat_ws(',', {_EXAM_TYPES_SQL}) FROM exams) AS column_types
FROM exams
"""


def consolidate_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combine all immunization uploads into one typed, indexed table, and preview it.

    The inferred types depend on the data, so the registry's columns are returned as strings.
    """
    bronze = _create_bronze_dataset(spark, tables_dir, registry.IMMUNIZATION)
    silver = Lake.scratch(spark).dataset(
        registry.SILVER, registry.CONSOLIDATED, PARQUET
    )
    consolidated_df = consolidate(bronze, silver)
    logger.info("%s begins with %s", silver, preview(silver).collect())
    text_df = stringify_columns(consolidated_df, registry.UPLOAD_COLUMNS)
    return conform_to_schema(
        text_df, text_schema(registry.UPLOAD_COLUMNS).add("row_index", "long")
    )


CONSOLIDATE_PREFIX_SQL = f"""
WITH {sql.upload_ctes(registry.IMMUNIZATION_PREFIX)},
combined AS MATERIALIZED (
    SELECT {sql.select_list(registry.UPLOAD_COLUMNS, sql.field)}, {sql.ROW_INDEX} AS row_index
    FROM records)
SELECT {sql.select_list(registry.UPLOAD_COLUMNS, "printed_{}".format)}, row_index
FROM {sql.with_stringified("combined", registry.UPLOAD_COLUMNS)}
"""


def assign_row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each uploaded dose record a zero-based index, ordered by file and then position."""
    objects_df = read_table(spark, tables_dir, "lake_objects", spread=True)
    uploads_df = filter_uploads(objects_df, registry.IMMUNIZATION_PREFIX)
    return index_records(uploads_df, registry.ID_COLUMNS)


ASSIGN_ROW_INDEX_SQL = f"""
WITH {sql.upload_ctes(registry.IMMUNIZATION_PREFIX)}
SELECT {sql.ROW_INDEX} AS row_index, object_key, record_no,
    {sql.select_list(registry.ID_COLUMNS, sql.field)}
FROM records
"""


def head_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first five uploaded dose records in input order, possibly spanning files."""
    objects_df = read_table(spark, tables_dir, "lake_objects")
    return get_first_records(objects_df, registry.IMMUNIZATION_PREFIX, _HEAD_COLUMNS, 5)


HEAD_ORDERED_SQL = f"""
WITH {sql.upload_ctes(registry.IMMUNIZATION_PREFIX)}
SELECT {sql.ROW_INDEX} AS row_index, object_key, {sql.select_list(_HEAD_COLUMNS, sql.present_field)}
FROM records
ORDER BY row_index
LIMIT 5
"""


def compact_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the small immunization uploads in place into large files with a common header."""
    bronze = Lake.scratch(spark).dataset(registry.BRONZE, registry.IMMUNIZATION)
    store_objects(read_table(spark, tables_dir, "lake_objects"), bronze.lake)
    compact(bronze)
    return read_compacted(bronze, registry.UPLOAD_COLUMNS)


COMPACT_DATASET_SQL = f"""
WITH {sql.upload_ctes(registry.IMMUNIZATION_PREFIX)}
SELECT {sql.select_list(registry.UPLOAD_COLUMNS, sql.field)} FROM records
"""
