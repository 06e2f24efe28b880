"""DataFrame helpers shared by the corpus operators. None of them runs Python on an executor."""

import json
from collections.abc import Iterable, Mapping
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakestage.session import overridden, get_conf_bytes
from lakestage.sources.scratch import ScratchTable

MAX_BROADCAST_IDS = 2_000_000
_OVERSAMPLING = 1.5


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(2**52)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """A small table that is part of the plan, with ``fields`` such as ``a int, b string``."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which Spark deletes shuffle files as soon as their action finishes."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def materialize(df: DataFrame) -> ScratchTable:
    """Write ``df`` to the shared scratch directory and clean up its shuffle files."""
    with eager_shuffle_cleanup(df.sparkSession):
        return ScratchTable(df)


def broadcast_if_small(ids_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame of ids and numbers if its row count is small.

    This avoids shuffling the texts it is joined to. Larger DataFrames fall back to a shuffle join,
    as do all DataFrames when the session has broadcast joins disabled.
    """
    is_enabled = (
        get_conf_bytes(ids_df.sparkSession, "spark.sql.autoBroadcastJoinThreshold") >= 0
    )
    return (
        F.broadcast(ids_df)
        if is_enabled and ids_df.count() <= MAX_BROADCAST_IDS
        else ids_df
    )


def deduplicate_by_id(df: DataFrame, id_column: str, order_by: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``order_by`` value for each id.

    Uniqueness is checked first, so full rows are shuffled only if there are duplicate ids.
    """
    df = df.filter(F.col(id_column).isNotNull())
    if df.agg(F.count(id_column) == F.count_distinct(id_column)).first()[0]:
        return df
    keyed_df = df.select(
        id_column, F.struct(order_by).alias("order"), F.struct("*").alias("row")
    )
    return (
        keyed_df.groupBy(id_column)
        .agg(F.max_by("row", "order").alias("row"))
        .select("row.*")
    )


def balanced_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct (``text``, ``label``) rows, with equal quotas per label.

    Rows with a null text or label are dropped. ``rank`` numbers each label's rows from 1 in
    pseudo-random order. The sample is deterministic, repartitioned across all cores and
    materialized.
    """
    df = df.select("text", "label").filter(F.col("label").isNotNull())
    label_counts_df = materialize(df.groupBy("label").count()).rows
    num_labels = label_counts_df.count()
    if num_labels > max_rows:
        raise ValueError(f"{max_rows} examples cannot cover {num_labels} labels")
    quota = max_rows // max(num_labels, 1)
    # Downsample first so that each label's window partition is not much larger than its quota.
    downsampled_df = (
        df.filter(F.col("text").isNotNull())
        .join(F.broadcast(label_counts_df), "label")
        .filter(uniform("text") * F.col("count") < quota * _OVERSAMPLING)
        .select("text", "label")
        .distinct()
    )
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(uniform("text"), "text")
    )
    sample_df = downsampled_df.withColumn("rank", rank).filter(F.col("rank") <= quota)
    return materialize(
        sample_df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    ).rows
