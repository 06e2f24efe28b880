"""Single-file CSV exports for consumers that need one upload, with rows formatted in parallel."""

import csv
import io
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.sources import scratch, task_files
from lakestage.sources.formats import CSV
from lakestage.sources.storage import Storage

FILE_NAME_COLUMN = "target_file_name"


def write_file(df: DataFrame, folder: str, file_name: str) -> None:
    """Write all rows to one CSV file. An empty DataFrame produces a header-only file."""
    storage = Storage(df.sparkSession, folder)
    if not write_files(df.withColumn(FILE_NAME_COLUMN, F.lit(file_name)), folder):
        storage.write_text(f"{folder}/{file_name}", _format_header(df.columns))


def write_files(df: DataFrame, folder: str) -> int:
    """Write one CSV file per distinct ``FILE_NAME_COLUMN`` value and return the file count.

    Executors write headerless part files in parallel, then one task per output file concatenates
    their bytes. File names may contain ASCII letters, digits, dots and hyphens.
    """
    spark = df.sparkSession
    folder = Storage(spark, folder).qualified(folder)
    parts_dir = scratch.new_path(spark, "parts")
    for path in (folder, parts_dir):
        task_files.require_reachable(path)
    CSV.write(df, parts_dir, FILE_NAME_COLUMN, header=False)
    concat_parts = partial(
        task_files.join_parts,
        parts=parts_dir,
        folder=folder,
        header=_format_header(df.drop(FILE_NAME_COLUMN).columns).encode(),
    )
    files_written = (
        spark.read.load(parts_dir, format="binaryFile", recursiveFileLookup=True)
        .select(
            F.regexp_extract("path", r"=([^/]*)/[^/]*\z", 1).alias("file_name"),
            F.substring_index("path", "/", -2).alias("part"),
        )
        .repartition(spark.sparkContext.defaultParallelism, "file_name")
        .sortWithinPartitions("file_name", "part")
        .mapInArrow(concat_parts, "files bigint")
        .agg(F.sum("files"))
        .first()[0]
    )
    scratch.release(parts_dir)
    return files_written or 0


def _format_header(columns: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(columns)
    return buffer.getvalue()
