"""Convert uploads between rows of ``object_key`` and ``content`` and files in a lake.

An object key is normally the file's path relative to the lake root. Object stores allow keys that
file systems do not, so characters that Hadoop would reject, hide or resolve are escaped as
``%%XX``. This prevents path traversal outside the root and lets every key round-trip.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from lakestage.sources import task_files
from lakestage.sources.datasets import Dataset, Lake
from lakestage.sources.listing import list_files

_FILES_PER_TASK = 2_000
_BYTES_PER_TASK = 64 * 1024 * 1024

# Spark's internal folders for uncommitted task output and streaming commit logs.
_SPARK_INTERNAL_PATTERN = r"\A(_temporary|_spark_metadata|\.spark-staging[^/]*)/"

_EMPTY_ESCAPE = "%%--"
# Applied in this order: percent signs, colons, hidden folders (with "." and ".."), empty segments.
_ESCAPES = (
    (r"%", "%%25"),
    (r":", "%%3A"),
    (r"(?<![^/])_(?=.*/)", "%%5F"),
    (r"(?<![^/])\.(?=.*/|\.?\z)|\.(?=_COPYING_)", "%%2E"),
    (r"(?<![^/])(?![^/])", _EMPTY_ESCAPE),
)


def is_visible(object_key: Column) -> Column:
    """Return whether the key's last segment starts with neither an underscore nor a dot."""
    return ~F.substring_index(object_key, "/", -1).substr(1, 1).isin("_", ".")


def store_objects(
    objects_df: DataFrame, lake: Lake, among: DataFrame | None = None
) -> int:
    """Write each object to a file in the lake from the executors, and return the file count.

    When loading the lake in several batches, pass the keys of all batches as ``among`` so that
    conflicts between keys and folders are detected across batches.
    """
    path = F.col("object_key")
    for pattern, replacement in _ESCAPES:
        path = F.regexp_replace(path, f"(?s){pattern}", replacement)
    conflicts_df = _find_key_folder_conflicts(objects_df if among is None else among)
    if not conflicts_df.isEmpty():
        objects_df = objects_df.join(conflicts_df, "object_key", "left")
        path = F.concat_ws("", path, "suffix")
    return _write_files(objects_df, path, lake)


def store_unescaped_objects(objects_df: DataFrame, lake: Lake) -> int:
    """Write like ``store_objects`` but without escaping, skipping keys that are not valid paths."""
    has_invalid_segment = F.arrays_overlap(
        F.split("object_key", "/"), F.lit(["", ".", ".."])
    )
    valid_df = objects_df.filter(~has_invalid_segment).join(
        _find_key_folder_conflicts(objects_df), "object_key", "anti"
    )
    return _write_files(valid_df, F.col("object_key"), lake)


class DataFiles:
    """A point-in-time, recursive listing of a CSV dataset's visible, non-empty files.

    ``listing`` holds each file's ``object_key``, relative ``path``, ``size_bytes`` and
    ``last_modified``. A dataset with no data files raises an error unless ``may_be_empty`` is set.
    """

    def __init__(self, dataset: Dataset, may_be_empty: bool = False):
        self._folder = dataset.path
        spark, path = dataset.lake.spark, F.col("path")
        key = F.concat(F.lit(dataset.prefix), _unescape_path(path))
        with dataset.reading(may_be_absent=may_be_empty):
            files_df = list_files(spark, dataset.path).withColumn("object_key", key)
            is_data = (
                (F.col("size_bytes") > 0)
                & is_visible(key)
                & ~path.rlike(_SPARK_INTERNAL_PATTERN)
            )
            self.listing = files_df.filter(is_data)
            totals_df = self.listing.agg(
                F.count("*"), F.zeroifnull(F.sum("size_bytes"))
            )
            self.count, self.size_bytes = totals_df.first()
            if not (self.count or may_be_empty):
                raise FileNotFoundError(f"there is no data file under {dataset.path}")
        self._tasks = max(
            spark.sparkContext.defaultParallelism,
            self.count // _FILES_PER_TASK,
            self.size_bytes // _BYTES_PER_TASK,
        )

    def read(self, selected_df: DataFrame | None = None) -> DataFrame:
        """Read each file as an upload row with ``object_key``, ``last_modified`` and ``content``.

        ``selected_df`` filters the files by joining on ``object_key``, and adds its other columns.
        Files are opened after the join, so their content is never shuffled. Each file is read into
        a single value and must therefore be smaller than 2 GB.
        """
        files_df = self.listing.drop("size_bytes")
        if selected_df is not None:
            files_df = files_df.drop(*selected_df.drop("object_key").columns).join(
                selected_df, "object_key"
            )
        output_schema = StructType(
            [*files_df.schema, StructField("content", BinaryType())]
        )
        return (
            files_df.repartition(self._tasks, "path")
            .mapInArrow(
                partial(task_files.read_files, folder=self._folder), output_schema
            )
            .withColumn("content", F.col("content").cast("string"))
            .drop("path")
        )


def _write_files(objects_df: DataFrame, path: Column, lake: Lake) -> int:
    task_files.require_reachable(lake.root)
    files_df = objects_df.select(path.alias("path"), F.col("content").cast("binary"))
    counts_df = files_df.mapInArrow(
        partial(task_files.write_objects, folder=lake.root), "files bigint"
    )
    return counts_df.agg(F.sum("files")).first()[0] or 0


def _find_key_folder_conflicts(objects_df: DataFrame) -> DataFrame:
    """Find keys that are also folders of other keys, such as ``a/b`` when ``a/b/c`` exists.

    Each key is returned with a ``suffix`` that disambiguates its file name.
    """
    segments = F.split("object_key", "/")
    ancestors = F.transform(
        segments, lambda _, n: F.array_join(F.slice(segments, 1, n), "/")
    )
    folders_df = objects_df.select(F.explode(ancestors).alias("object_key")).distinct()
    conflicts_df = objects_df.join(folders_df, "object_key", "left_semi")
    return conflicts_df.select("object_key", F.lit(_EMPTY_ESCAPE).alias("suffix"))


def _unescape_path(path: Column) -> Column:
    encoded = F.url_encode(F.replace(path, F.lit(_EMPTY_ESCAPE)))
    return F.url_decode(F.regexp_replace(encoded, "%25%25(25|3A|5F|2E)", "%$1"))
