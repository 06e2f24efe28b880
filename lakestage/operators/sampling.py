"""Reproducible random sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestage.functions.text import quoted


def sample_per_group(df: DataFrame, group_col: str, size: int, seed: int) -> DataFrame:
    """Sample ``size`` rows per group without replacement, keeping all rows of smaller groups.

    Adds ``sample_no`` and the group's row count, ``group_rows``; the group key must not be null.
    Rows are ranked by an exponential draw derived from the seed and their values, so the sample is
    independent of partitioning and row order. Each task emits at most ``size`` rows per group.
    """
    cols = [quoted(name) for name in df.columns]
    distinct_df = df.groupBy(*cols).agg(F.count("*").alias("_copies"))
    # Serialize to JSON so that rows such as (1, null) and (null, 1) hash differently.
    seeded_df = distinct_df.withColumn(
        "_seed", F.xxhash64(F.lit(seed), F.to_json(F.struct(*cols)))
    )
    draws = _smallest_exponential_draws(F.col("_seed"), F.col("_copies"), size)
    rank_window = Window.partitionBy(quoted(group_col)).orderBy("_wait", "_seed")
    sampled_df = (
        seeded_df.select("*", F.explode(draws).alias("_wait"))
        .select(*cols, F.row_number().over(rank_window).alias("sample_no"))
        .filter(F.col("sample_no") <= size)
    )
    counts_df = distinct_df.groupBy(quoted(group_col)).agg(
        F.sum("_copies").alias("group_rows")
    )
    return sampled_df.join(counts_df, group_col)


def _smallest_exponential_draws(seed: Column, num_draws: Column, size: int) -> Column:
    """Return the ``size`` smallest of ``num_draws`` exponential draws without generating them all.

    With ``n`` draws remaining, the gap to the next order statistic is exponential with rate ``n``.
    """

    def draw_gap(rank: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(seed, rank), 12) + 0.5) / 2.0**52
        return -F.ln(uniform) / (num_draws - rank + 1)

    def compute_order_statistic(k: Column) -> Column:
        ranks = F.sequence(F.lit(1), k)
        return F.aggregate(ranks, F.lit(0.0), lambda acc, rank: acc + draw_gap(rank))

    return F.transform(
        F.sequence(F.lit(1), F.least(num_draws, F.lit(size))), compute_order_statistic
    )
