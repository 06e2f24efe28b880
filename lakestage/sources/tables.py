"""Readers for the Parquet source tables used by plans."""

from functools import cached_property
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.functions.text import as_text, column
from lakestage.session import get_conf_bytes
from lakestage.sources.storage import Storage

_MIN_TASKS = 3
# Fixed overhead per field, excluding variable-length data.
_BYTES_PER_FIELD = 8
_CHUNK_SIZES = [2**power for power in range(7, 20)]


class StoredTable:
    """The table at ``<tables_dir>/<name>.parquet``. ``rows`` scans it without repartitioning."""

    def __init__(self, spark: SparkSession, tables_dir: str, name: str):
        self._path = f"{tables_dir}/{name}.parquet"
        self._split_bytes = get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
        self.rows = spark.read.parquet(self._path)

    @cached_property
    def rows_per_split(self) -> int:
        """The number of average-sized, uncompressed rows that fit in one Spark file split.

        This requires a scan of the string and binary columns. The on-disk size is not a reliable
        estimate because Parquet dictionary-encodes repeated values.
        """
        length_sums = [
            F.sum(F.octet_length(column(name)))
            for name in _get_string_and_binary_columns(self.rows)
        ]
        row_count, *lengths = self.rows.agg(F.count("*"), *length_sums).first()
        avg_text_bytes = sum(length or 0 for length in lengths) / max(row_count, 1)
        avg_row_bytes = avg_text_bytes + _BYTES_PER_FIELD * len(self.rows.columns)
        return ceil(self._split_bytes / avg_row_bytes)

    @cached_property
    def rows_per_file(self) -> int:
        """The row limit that keeps each file written from ``spread`` within about one split.

        The average row size is only reliable after repartitioning has mixed the rows. In storage
        order, large rows may be clustered, such as a delivery with notes on every record.
        """
        if self._needs_dealing:
            return self.rows_per_split
        return _choose_chunk_size(self.rows, self._split_bytes)

    def spread(self) -> DataFrame:
        """Repartition the table across all cores, with at most about one split per partition.

        A small table may be a single row group, which only one task can read. The shuffle is
        skipped if there is already a split per core, or if the row groups use half the cores.
        """
        if not self._needs_dealing:
            return self.rows
        num_splits = ceil(self.rows.count() / self.rows_per_split)
        # Partitioning by row index is deterministic across retries without requiring a sort.
        return self.rows.repartition(
            max(self._tasks, num_splits), "_metadata.row_index"
        )

    @property
    def _tasks(self) -> int:
        return max(self.rows.sparkSession.sparkContext.defaultParallelism, _MIN_TASKS)

    @cached_property
    def _needs_dealing(self) -> bool:
        size = Storage(self.rows.sparkSession, self._path).size(self._path)
        return (
            size < self._tasks * self._split_bytes
            and _effective_parallelism(self.rows) < self._tasks / 2
        )


def read_table(
    spark: SparkSession, tables_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read a ``StoredTable``. Set ``spread`` to repartition it for expensive per-row work."""
    table = StoredTable(spark, tables_dir, name)
    return table.spread() if spread else table.rows


def _get_string_and_binary_columns(df: DataFrame) -> list[str]:
    return [name for name, data_type in df.dtypes if data_type in ("string", "binary")]


def _choose_chunk_size(df: DataFrame, max_bytes: int) -> int:
    """Return a row count that splits every partition into chunks of at most ``max_bytes``.

    All ``_CHUNK_SIZES`` are evaluated in one pass. Each chunk's largest row is excluded, so a
    single huge value cannot force the whole table into tiny chunks.
    """
    text = F.concat_ws("", *map(as_text, _get_string_and_binary_columns(df)))
    row_bytes = F.octet_length(text) + _BYTES_PER_FIELD * len(df.columns)
    # Each partition's IDs start at a multiple of every chunk size, so chunks align with its files.
    sizes_df = df.select(
        F.monotonically_increasing_id().alias("row"), row_bytes.alias("bytes")
    )
    chunks_df = (
        sizes_df.groupBy(F.expr(f"row - row % {_CHUNK_SIZES[0]}").alias("start"))
        .agg(F.sum("bytes").alias("bytes"), F.max("bytes").alias("longest"))
        .withColumn("length", F.explode(F.lit(_CHUNK_SIZES)))
        .groupBy("length", F.expr("start DIV length"))
        .agg(F.sum("bytes").alias("bytes"), F.max("longest").alias("longest"))
    )
    oversized_df = chunks_df.filter(F.col("bytes") - F.col("longest") > max_bytes)
    min_oversized, max_row_bytes = oversized_df.agg(
        F.min("length"), F.max("longest")
    ).first()
    if min_oversized is None:
        return _CHUNK_SIZES[-1]
    return (
        min_oversized // 2
        if min_oversized > _CHUNK_SIZES[0]
        else ceil(max_bytes / max_row_bytes)
    )


def _effective_parallelism(df: DataFrame) -> float:
    """Return the total row count divided by that of the largest partition. Reads no columns."""
    counts_df = df.groupBy(F.spark_partition_id()).count()
    return counts_df.agg(F.sum("count") / F.max("count")).first()[0] or 1.0
