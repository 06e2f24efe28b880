"""Consolidate uploads with schema drift into one typed table, preserving record order."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestage.functions.kinds import resolve_column_type
from lakestage.functions.text import missing_to_null
from lakestage.operators.inference import apply_types
from lakestage.operators.ordering import with_offsets
from lakestage.operators.skew import LookupTable
from lakestage.operators.uploads import (
    first_seen_agg,
    read_by_name,
    compute_type_stats,
    filter_uploads,
)
from lakestage.sources.objects import DataFiles
from lakestage.sources.scratch import materialize

_ROW_INDEX = "offset + record_no - 1"
_MAX_KEYS_PER_BATCH = 10_000


def merge_schemas(type_stats_df: DataFrame, table_col: str) -> DataFrame:
    """Merge the output of ``compute_type_stats`` into one schema per value of ``table_col``.

    Returns ``column_name``, ``ordinal``, ``data_type`` and ``non_null``. If a file lacks a column,
    it counts as missing in all of that file's records. The windows hold one row per column name.
    """
    column_stats_df = type_stats_df.groupBy(table_col, "column_name").agg(
        first_seen_agg(),
        F.bit_or("kinds").alias("kinds"),
        F.sum("filled").alias("non_null"),
        # Each upload has exactly one column at position 0, so these sum to the table's row count.
        F.sum(F.when(F.col("position") == 0, F.col("records"))).alias(
            "leading_records"
        ),
    )
    table_window = Window.partitionBy(table_col)
    is_complete = F.col("non_null") == F.sum("leading_records").over(table_window)
    return column_stats_df.select(
        table_col,
        "column_name",
        F.row_number().over(table_window.orderBy("first_seen")).alias("ordinal"),
        resolve_column_type(F.col("kinds"), is_complete).alias("data_type"),
        "non_null",
    )


def get_first_records(
    objects_df: DataFrame, prefix: str, names: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` records, ordered by object key and record number.

    The output has ``row_index``, ``object_key`` and ``names``, with missing-value markers as null.
    Keys are selected without reading file content, and only their files are parsed, in batches of
    increasing size until there are enough records.
    """
    key = F.col("object_key")
    sort_cols = ("object_key", "record_no")

    def read_batch(key_filter: Column) -> DataFrame:
        uploads_df = filter_uploads(objects_df.filter(key_filter), prefix)
        records_df = read_by_name(
            uploads_df, names, *sort_cols, long_records="cut", clean=missing_to_null
        )
        return records_df.orderBy(*sort_cols).limit(limit)

    result_df = read_batch(F.lit(False))
    is_unread = key.startswith(prefix)
    batch_size = limit
    while (
        last_key := objects_df.filter(is_unread)
        .orderBy(key)
        .limit(batch_size)
        .agg(F.max(key))
        .first()[0]
    ):
        result_df = result_df.union(
            materialize(read_batch(is_unread & (key <= last_key)))
        )
        if result_df.count() >= limit:
            break
        is_unread = key.startswith(prefix) & (key > last_key)
        batch_size = min(8 * batch_size, _MAX_KEYS_PER_BATCH)
    # The unpartitioned window runs after the limit, so it holds at most ``limit`` rows.
    row_index = F.row_number().over(Window.orderBy(*sort_cols)).cast("bigint") - 1
    return (
        result_df.orderBy(*sort_cols)
        .limit(limit)
        .select(row_index.alias("row_index"), "*")
        .drop("record_no")
    )


def index_records(uploads_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Read records with a zero-based ``row_index``, ``object_key``, ``record_no`` and ``names``.

    The uploads are parsed once, and only the requested fields are joined to the file offsets.
    """
    records_df = materialize(read_by_name(uploads_df, names, "object_key", "record_no"))
    counts_df = records_df.groupBy("object_key").agg(F.count("*").alias("records"))
    joined_df = LookupTable(_offsets(counts_df), ["object_key"]).join(records_df)
    return joined_df.selectExpr(f"{_ROW_INDEX} AS row_index", "*").drop("offset")


class Consolidation:
    """A dataset's files as one table, with a merged schema and inferred column types.

    The files are read twice: on construction, to get column names, types and record counts, and
    again when the rows are used. A record with more fields than its header fails the first pass.
    """

    def __init__(self, files: DataFiles):
        self._files = files
        type_stats_df = compute_type_stats(files.read(), long_records="fail")
        self._evidence = materialize(type_stats_df.withColumn("table", F.lit("all")))
        schema = merge_schemas(self._evidence, "table").collect()
        self.types = {
            row.column_name: row.data_type
            for row in sorted(schema, key=lambda row: row.ordinal)
        }

    def type_of(self, name: str) -> str:
        """Return a column's inferred type. A column not in any header is treated as all-null."""
        if name in self.types:
            return self.types[name]
        return (
            "bigint"
            if self._evidence.filter(F.col("records") > 0).isEmpty()
            else "double"
        )

    def text(self, names: Sequence[str]) -> DataFrame:
        """Return the named columns as raw strings, in no particular row order."""
        return read_by_name(self._files.read(), names)

    def rows(self) -> DataFrame:
        """Return the typed records, in no particular order."""
        return self._typed(self._files.read())

    def indexed_rows(self) -> DataFrame:
        """Return typed records with a leading ``row_index``, zero-based by key and position."""
        indexed_df = self._typed(self._files.read(self._offsets), _ROW_INDEX)
        # Name the index last, since the uploads may have their own row_index column.
        return indexed_df.toDF("row_index", *self.types)

    def head(self, limit: int = 5) -> DataFrame:
        """Return the first ``limit`` indexed rows, reading only the files that contain them."""
        offsets_df = self._offsets.filter(F.col("offset") < limit)
        indexed_df = self._typed(self._files.read(offsets_df), _ROW_INDEX)
        return indexed_df.orderBy(1).limit(limit).toDF("row_index", *self.types)

    @cached_property
    def _offsets(self) -> DataFrame:
        return _offsets(self._evidence.filter(F.col("position") == 0))

    def _typed(self, uploads_df: DataFrame, *extra_exprs: str) -> DataFrame:
        records_df = read_by_name(
            uploads_df, list(self.types), *extra_exprs, clean=missing_to_null
        )
        non_string_types = {
            name: dtype for name, dtype in self.types.items() if dtype != "string"
        }
        return apply_types(records_df, non_string_types)


def _offsets(counts_df: DataFrame) -> DataFrame:
    """Compute the starting row index of each non-empty upload."""
    non_empty_df = counts_df.filter(F.col("records") > 0).select(
        "object_key", "records"
    )
    return with_offsets(non_empty_df, ["object_key"], "records").drop("records")
