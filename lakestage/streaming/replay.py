"""Replay a stored table through a streaming job, to backfill it or to test restart recovery."""

import math
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakestage.session import overridden
from lakestage.sources import scratch
from lakestage.sources.datasets import Lake
from lakestage.sources.formats import PARQUET

Target = TypeVar("Target")

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def replay(
    df: DataFrame,
    job: Callable[[DataFrame, Target, str], StreamingQuery],
    target: Target,
    batches: int = 3,
) -> None:
    """Stream ``df`` through a job from ``streaming.jobs`` in about ``batches`` micro-batches.

    The job processes all but the last batch and stops, then restarts from its checkpoint to
    process the remaining rows.
    """
    spark = df.sparkSession
    source = Lake.scratch(spark).dataset("replay", "feed", PARQUET)
    checkpoint = scratch.new_path(spark, "checkpoint")
    is_last_batch = F.pmod(F.xxhash64("*"), F.lit(batches)) == 0
    for row_filter, batches_in_run in (
        (~is_last_batch, max(batches - 1, 1)),
        (is_last_batch, 1),
    ):
        source.append(df.filter(row_filter))
        num_files = spark.read.load(source.path, "binaryFile").count()
        # Streaming cannot coalesce small shuffle partitions, and each opens its own state store.
        num_partitions = min(num_files, int(spark.conf.get(_SHUFFLE_PARTITIONS)))
        with overridden(spark, {_SHUFFLE_PARTITIONS: str(num_partitions)}):
            stream_df = source.read_stream(
                df.schema, math.ceil(num_files / batches_in_run)
            )
            query = job(stream_df, target, checkpoint)
        query.awaitTermination()
