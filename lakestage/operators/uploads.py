"""Parse CSV uploads whose headers may differ from file to file.

An *upload* is a row with the ``object_key`` and full ``content`` of a data file. Parsing needs no
shuffle, and the query plan is independent of the number of files or header layouts.
"""

from collections.abc import Callable, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.functions.csv_text import (
    parse_header,
    extract_raw_records,
    records_of,
    split_fields,
)
from lakestage.functions.kinds import MISSING, kind_of
from lakestage.functions.text import blank_to_null, quoted, string_array_literal
from lakestage.operators.columns import assert_condition, with_column_evaluated_once
from lakestage.sources.objects import is_visible

# How to handle a record that has more fields than its header.
LongRecordPolicy = Literal["fail", "skip", "cut"]
# Converts missing-value strings to null.
Cleaner = Callable[[Column], Column]


def is_data_file() -> Column:
    """Check that an object is non-empty and its name does not start with ``_`` or a dot."""
    return is_visible(F.col("object_key")) & (F.col("content") != "")


def key_segment(index: int) -> Column:
    """Return the ``object_key`` segment at a zero-based index, or null if out of range."""
    return F.get(F.split("object_key", "/"), index)


def table_name() -> Column:
    """Return an object's table name as ``domain.dataset``."""
    return F.concat(key_segment(0), F.lit("."), key_segment(1))


def filter_uploads(objects_df: DataFrame, prefix: str = "") -> DataFrame:
    """Filter an object table to data files whose keys start with ``prefix``."""
    return objects_df.filter(F.col("object_key").startswith(prefix) & is_data_file())


def with_header(uploads_df: DataFrame) -> DataFrame:
    """Add ``header``, the column names parsed from each upload's first record."""
    return with_column_evaluated_once(
        uploads_df, "header", parse_header(F.col("content"))
    )


def with_positions(uploads_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Add ``positions``, the first zero-based index of each name in ``header``, or -1 if absent."""
    positions = F.transform(
        string_array_literal(column_names),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    return uploads_df.withColumn("positions", positions)


def explode_records(uploads_df: DataFrame) -> DataFrame:
    """Explode each file into one row per record, with ``fields`` and a one-based ``record_no``.

    Fields are split per record, since splitting a whole file would use many times its size in memory.
    """
    exploded = F.posexplode(extract_raw_records(F.col("content"))).alias(
        "record_no", "record"
    )
    record_no = F.col("record_no").cast("bigint") + 1
    records_df = (
        uploads_df.select("*", exploded)
        .withColumn("record_no", record_no)
        .drop("content")
    )
    return with_column_evaluated_once(
        records_df, "fields", split_fields(F.col("record"))
    ).drop("record")


def select_named_fields(
    records_df: DataFrame,
    column_names: Sequence[str],
    *passthrough_exprs: str,
    clean: Cleaner = blank_to_null,
) -> DataFrame:
    """Select ``passthrough_exprs``, then the cleaned fields at ``positions`` (null if absent)."""
    cleaned_df = records_df.withColumn(
        "cleaned", F.transform("fields", lambda field: clean(field))
    )
    field_exprs = [
        f"get(cleaned, get(positions, {index})) AS {quoted(name)}"
        for index, name in enumerate(column_names)
    ]
    return cleaned_df.selectExpr(*passthrough_exprs, *field_exprs)


def read_by_name(
    uploads_df: DataFrame,
    column_names: Sequence[str],
    *passthrough_exprs: str,
    long_records: LongRecordPolicy = "fail",
    clean: Cleaner = blank_to_null,
) -> DataFrame:
    """Parse records into string columns, resolving ``column_names`` against each file's header.

    Duplicate header names resolve to the first occurrence. ``passthrough_exprs`` are SQL
    expressions over ``record_no`` and any upload column except ``content``.
    """
    indexed_df = with_positions(with_header(uploads_df), column_names).withColumn(
        "width", F.size("header")
    )
    records_df = explode_records(indexed_df)
    fits_header = F.size("fields") <= F.col("width")
    if long_records == "fail":
        records_df = assert_condition(
            records_df, fits_header, _long_record_message(F.col("record_no"))
        )
    elif long_records == "skip":
        records_df = records_df.filter(fits_header)
    return select_named_fields(
        records_df, column_names, *passthrough_exprs, clean=clean
    )


def read_with_header(uploads_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse records into string columns. Every non-empty header must equal ``column_names``."""
    error_message = F.format_string(
        "%s has the header %s instead of %s",
        "object_key",
        F.to_json("header"),
        F.to_json(string_array_literal(column_names)),
    )
    is_valid_header = (F.col("header") == string_array_literal(column_names)) | (
        F.size("header") == 0
    )
    validated_df = assert_condition(
        with_header(uploads_df), is_valid_header, error_message
    )
    return select_named_fields(
        explode_records(with_positions(validated_df, column_names)), column_names
    )


def get_column_names(uploads_df: DataFrame) -> list[str]:
    """Return distinct header names in order of first occurrence, by object key then position."""
    return collect_header_names(with_header(uploads_df))


def collect_header_names(files_df: DataFrame) -> list[str]:
    """Like ``get_column_names``, for rows that have an ``object_key`` and a parsed ``header``."""
    names_df = files_df.select(
        "object_key", F.posexplode("header").alias("position", "column_name")
    )
    first_seen_rows = names_df.groupBy("column_name").agg(first_seen_agg()).collect()
    return [
        row.column_name
        for row in sorted(first_seen_rows, key=lambda row: row.first_seen)
    ]


def first_seen_agg() -> Column:
    """Build the ``first_seen`` aggregate for sorting column names by object key, then position."""
    return F.min(F.struct("object_key", "position")).alias("first_seen")


def explode_columns(uploads_df: DataFrame, long_records: LongRecordPolicy) -> DataFrame:
    """Return one row per ``header`` field, with its ``position``, ``column_name`` and ``values``."""
    parsed_df = with_column_evaluated_once(
        uploads_df, "table", records_of(F.col("content"))
    )
    fits_header = F.transform(
        "table", lambda fields: F.size(fields) <= F.size("header")
    )
    if long_records == "fail":
        first_long_record_no = F.array_position(fits_header, False)
        parsed_df = assert_condition(
            parsed_df,
            first_long_record_no == 0,
            _long_record_message(first_long_record_no),
        )
    records = F.col("table")
    if long_records == "skip":
        valid_records = F.filter(
            "table", lambda fields: F.size(fields) <= F.size("header")
        )
        parsed_df, records = with_column_evaluated_once(
            parsed_df, "kept", valid_records
        ), F.col("kept")

    def build_column_struct(name: Column, position: Column) -> Column:
        return F.struct(
            position, name, F.transform(records, lambda fields: F.get(fields, position))
        )

    exploded = F.inline(F.transform("header", build_column_struct)).alias(
        "position", "column_name", "values"
    )
    return parsed_df.select(*uploads_df.drop("content").columns, exploded)


def compute_type_stats(
    uploads_df: DataFrame, long_records: LongRecordPolicy
) -> DataFrame:
    """Compute the record count, non-missing count and type bitmask per upload and column name."""
    columns_df = explode_columns(with_header(uploads_df), long_records)
    is_first_occurrence = (
        F.array_position("header", F.col("column_name")) == F.col("position") + 1
    )
    non_missing_kinds = F.array_remove(F.transform("values", kind_of), MISSING)
    return (
        columns_df.filter(is_first_occurrence)
        .withColumn("present", non_missing_kinds)
        .select(
            "object_key",
            "position",
            "column_name",
            F.size("values").cast("bigint").alias("records"),
            F.size("present").cast("bigint").alias("filled"),
            F.aggregate(
                "present", F.lit(MISSING), lambda acc, kind: acc.bitwiseOR(kind)
            ).alias("kinds"),
        )
    )


def _long_record_message(record_no: Column) -> Column:
    return F.format_string(
        "Record %d of %s is longer than its header", record_no, "object_key"
    )
