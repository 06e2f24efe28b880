"""Global running totals without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestage.sources.scratch import materialize


def with_offsets(df: DataFrame, order: Sequence[str], size_col: str) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``size_col`` over the unique sort key ``order``.

    Rows are range-partitioned and materialized so that retries see the same partitions. One total
    per partition is collected to compute the starting offset of each partition's running sum.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    totals = dict(partitioned_df.groupBy("_range").agg(F.sum(size_col)).collect())
    sizes = [
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    ]
    base_offset = F.lit(list(accumulate(sizes, initial=0)))[F.col("_range")]
    running_sum = F.sum(size_col).over(Window.partitionBy("_range").orderBy(*order))
    return partitioned_df.withColumn(
        "offset", base_offset + running_sum - F.col(size_col)
    ).drop("_range")
