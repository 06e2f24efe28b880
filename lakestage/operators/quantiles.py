"""Exact quantiles for low-cardinality measures, such as a number of days."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_quantiles_by_group(
    df: DataFrame, group_col: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute each group's non-null count (``records``) and discrete quantiles.

    Each quantile is the smallest value whose cumulative frequency reaches the given probability.
    Rows are first aggregated into a histogram, which is exact and, at low cardinality, as small as
    a sketch. The window holds one row per distinct value regardless of group size.
    """
    histogram_df = (
        df.filter(F.col(value_col).isNotNull()).groupBy(group_col, value_col).count()
    )
    group_window = Window.partitionBy(group_col)
    cdf = F.sum("count").over(group_window.orderBy(value_col)) / F.sum("count").over(
        group_window
    )
    return (
        histogram_df.withColumn("reached", cdf)
        .groupBy(group_col)
        .agg(
            F.sum("count").alias("records"),
            *[
                F.min(F.when(F.col("reached") >= probability, F.col(value_col))).alias(
                    name
                )
                for name, probability in quantiles.items()
            ],
        )
    )
