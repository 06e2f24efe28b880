"""Inventory reports over a lake's files, or over a table with one row per object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.errors import DatasetError
from lakestage.functions.csv_text import parse_header, extract_raw_records
from lakestage.operators.skew import with_group_totals
from lakestage.operators.uploads import is_data_file, key_segment
from lakestage.sources.datasets import Lake
from lakestage.sources.listing import list_files
from lakestage.sources.objects import is_visible
from lakestage.sources.scratch import materialize


def is_in_dataset() -> Column:
    """Check whether an object key is under a ``domain/dataset/`` prefix."""
    return key_segment(2).isNotNull()


def list_objects(objects: DataFrame, prefix: str) -> DataFrame:
    """List objects under ``prefix`` recursively, with their size and a data file flag."""
    return objects.filter(F.col("object_key").startswith(prefix)).select(
        F.substr("object_key", F.lit(len(prefix) + 1)).alias("relative_path"),
        _size_bytes(),
        "last_modified",
        is_data_file().alias("is_data_file"),
    )


def list_stored_files(lake: Lake, prefix: str) -> DataFrame:
    """List the lake's files whose key starts with ``prefix``, including empty and hidden files.

    Returns ``object_key``, ``size_bytes`` and ``last_modified`` without opening any file.
    """
    folder = prefix[: prefix.rfind("/") + 1]
    if {"", ".", ".."} & set(folder.split("/")[:-1]):
        raise ValueError(f"{prefix!r} is not a prefix inside the lake")
    object_key = F.concat(F.lit(folder), "path").alias("object_key")
    files = list_files(lake.spark, f"{lake.root}/{folder}".rstrip("/"))
    listing = files.select(object_key, "size_bytes", "last_modified")
    listing = listing.filter(F.col("object_key").startswith(prefix))
    if listing.isEmpty():
        raise DatasetError(f"There is no object under {lake.root}/{prefix}")
    return listing


def summarize_folders(listing: DataFrame, prefix: str) -> DataFrame:
    """Compute recursive object counts and sizes for each folder at or under ``prefix``."""
    size = F.col("size_bytes")
    is_hidden = ~is_visible(F.col("object_key"))
    aggregations = {
        "objects": F.count("*"),
        "empty_objects": F.count_if(size == 0),
        "hidden_objects": F.count_if(is_hidden),
        "data_files": F.count_if((size > 0) & ~is_hidden),
        "size_bytes": F.sum(size),
    }
    segments = F.split("object_key", "/")
    # Pre-aggregate by parent folder, so only folder rows are exploded per ancestor.
    folder_totals = listing.groupBy(
        F.slice(segments, 1, F.size(segments) - 1).alias("parents")
    ).agg(
        *[expr.alias(name) for name, expr in aggregations.items()],
        F.max(size).alias("largest_bytes"),
    )
    depth = F.col("position") + 1
    folder = F.concat(F.array_join(F.slice("parents", 1, depth), "/"), F.lit("/"))
    return (
        folder_totals.select("*", F.posexplode("parents").alias("position", "name"))
        .filter(folder.startswith(prefix))
        .groupBy(folder.alias("folder"), depth.alias("depth"))
        .agg(
            *[F.sum(name).alias(name) for name in aggregations],
            F.max("largest_bytes").alias("largest_bytes"),
        )
    )


def summarize_datasets(objects: DataFrame) -> DataFrame:
    """Summarize objects, bytes, latest upload, data files, CSV records and headers per dataset."""
    csv_content = F.when(is_data_file(), F.col("content")).otherwise("")
    object_stats = objects.filter(is_in_dataset()).select(
        key_segment(0).alias("domain"),
        key_segment(1).alias("dataset"),
        _size_bytes(),
        "last_modified",
        is_data_file().alias("is_data_file"),
        F.size(extract_raw_records(csv_content)).alias("records"),
        parse_header(csv_content).alias("header"),
    )
    return object_stats.groupBy("domain", "dataset").agg(
        F.count("*").alias("objects"),
        F.sum("size_bytes").alias("size_bytes"),
        F.max("last_modified").alias("last_modified"),
        F.count_if("is_data_file").alias("data_files"),
        F.sum("records").alias("records"),
        F.countDistinct(F.when(F.size("header") > 0, F.col("header"))).alias("layouts"),
    )


def find_duplicate_uploads(objects: DataFrame) -> DataFrame:
    """Find data files that duplicate an earlier upload to their dataset, with the original's key.

    Contents are read once and compared by length and SHA-256 digest, so they are never shuffled.
    """
    fingerprints = materialize(
        objects.filter(is_in_dataset() & is_data_file()).select(
            "object_key",
            "last_modified",
            F.substring_index("object_key", "/", 2).alias("dataset"),
            _size_bytes(),
            F.unhex(F.sha2("content", 256)).alias("digest"),
        )
    )
    aggregations = {
        "original": (F.min, F.struct("last_modified", "object_key")),
        "group_size": (F.sum, F.lit(1)),
    }
    original_key = F.col("original.object_key")
    return (
        with_group_totals(
            fingerprints,
            ["dataset", "size_bytes", "digest"],
            "object_key",
            aggregations,
        )
        .filter(F.col("object_key") != original_key)
        .select(
            "object_key", original_key.alias("original_key"), "group_size", "size_bytes"
        )
    )


def _size_bytes() -> Column:
    return F.octet_length("content").cast("bigint").alias("size_bytes")
