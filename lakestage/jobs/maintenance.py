"""Idempotent maintenance jobs that rewrite a dataset from its existing rows."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.operators.columns import conform_to_schema, text_schema
from lakestage.operators.skew import LookupTable
from lakestage.operators.uploads import get_column_names, read_by_name
from lakestage.sources.datasets import SOURCE_FILE, Dataset
from lakestage.sources.objects import DataFiles

logger = logging.getLogger(__name__)

COMPACTED_FILE_BYTES = 128 * 1024 * 1024


def deduplicate_dataset(dataset: Dataset) -> int:
    """Remove duplicate rows, e.g. after a repeated append, and return the remaining row count."""
    dataset.recover()
    distinct_count = dataset.replace(dataset.read().distinct())
    logger.info("%s now holds %d distinct rows", dataset, distinct_count)
    return distinct_count


def compact(dataset: Dataset, file_bytes: int = COMPACTED_FILE_BYTES) -> int:
    """Compact CSV files with schema drift into files of about ``file_bytes`` with a common header.

    The header is the union of all column names, and values are unchanged. Each task coalesces
    several input files into one; the data is shuffled only if that would leave cores idle.
    Returns the number of records.
    """
    dataset.require_flat_csv()
    dataset.recover()
    files = DataFiles(dataset)
    uploads = files.read()
    records = read_by_name(uploads, get_column_names(uploads))
    declared_schema = dataset.declared_schema()
    if declared_schema and declared_schema.names == records.columns:
        records = conform_to_schema(records, declared_schema)
    num_partitions = math.ceil(files.size_bytes / file_bytes)
    is_small = num_partitions < dataset.lake.spark.sparkContext.defaultParallelism
    compacted = (
        records.repartition(num_partitions)
        if is_small
        else records.coalesce(num_partitions)
    )
    written_count = dataset.replace_files(compacted, files.listing)
    logger.info(
        "Compacted %d files of %s, with %d records", files.count, dataset, written_count
    )
    return written_count


def read_compacted(dataset: Dataset, column_names: Sequence[str]) -> DataFrame:
    """Read the given columns of ``compact`` output as strings, with nulls for missing columns.

    The files are large, so their records are streamed. A mismatched header fails the scan.
    """
    files = DataFiles(dataset)
    paths = [
        f"{dataset.path}/{path}" for (path,) in files.listing.select("path").collect()
    ]
    spark = dataset.lake.spark
    options = {**dataset.file_format.read_options, "lineSep": "\n"}
    records = spark.read.options(**options).csv(paths)
    header = spark.read.options(**options).csv(paths[0], header=False).first()
    if records.columns != list(header or [None]):
        # Spark's CSV reader cannot preserve column names that are blank or differ only by case.
        return read_by_name(files.read(), column_names)
    return conform_to_schema(records, text_schema(column_names))


def get_opted_out_clients(doses: DataFrame) -> DataFrame:
    """Return the ``client_id`` of every client who has opted out on any bronze record."""
    is_opted_out = F.col("patient_program_close_reason").rlike(
        r"(?i)\A *+opted out *+\z"
    )
    return doses.filter(is_opted_out).select("client_id").dropna().distinct()


def purge(dataset: Dataset, keys: DataFrame) -> int:
    """Delete all rows matching ``keys`` from the dataset's files and return the deleted count.

    In a partitioned dataset, only partitions with matching rows are rewritten. Nothing is rewritten
    if no rows match. The purged rows remain in the old files until ``Dataset.replaced_folders``
    have been deleted.
    """
    dataset.recover()
    purge_keys = LookupTable(keys.distinct(), keys.columns)
    existing = dataset.read_located()
    partition_folder = (
        F.substring_index(SOURCE_FILE, "/", 1) if dataset.partition_by else F.lit("")
    )
    match_counts = dict(
        purge_keys.join(existing, "left_semi")
        .groupBy(partition_folder)
        .count()
        .collect()
    )
    if match_counts:
        affected = existing.filter(partition_folder.isin(*match_counts)).drop(
            SOURCE_FILE
        )
        remaining = conform_to_schema(
            purge_keys.join(affected, "left_anti"), affected.schema
        )
        if dataset.partition_by:
            dataset.replace_partitions(remaining, list(match_counts))
        else:
            dataset.replace_files(
                remaining, existing.select(F.col(SOURCE_FILE).alias("path")).distinct()
            )
    logger.info("Purged %d rows from %s", sum(match_counts.values()), dataset)
    return sum(match_counts.values())
