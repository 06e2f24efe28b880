"""Joins and group aggregations that stay parallel under data skew."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestage.session import get_conf_bytes
from lakestage.sources.scratch import ScratchTable, materialize

MAX_HOT_KEYS = 10_000
MIN_HOT_KEY_ROWS = 1_000


class LookupTable:
    """A table with one row per join key, materialized so that its size is known before joining."""

    def __init__(
        self, table: DataFrame, keys: Sequence[str], hot_keys: int = MAX_HOT_KEYS
    ):
        scratch_table = ScratchTable(table)
        threshold = get_conf_bytes(
            table.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
        )
        self.table = scratch_table.rows
        self._keys = list(keys)
        self._hot_keys = hot_keys
        self._fits_broadcast = scratch_table.size() <= threshold

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the lookup table: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

        The whole table is broadcast if it fits the session's broadcast threshold. Otherwise, only
        the entries for the ``hot_keys`` most frequent keys are broadcast, and the rest use a
        shuffle join. Each shuffled key has fewer than ``MIN_HOT_KEY_ROWS`` rows or less than
        ``1 / hot_keys`` of all rows.
        """
        if self._fits_broadcast:
            return df.join(F.broadcast(self.table), self._keys, how)
        counts_df = (
            df.groupBy(*self._keys).count().filter(F.col("count") >= MIN_HOT_KEY_ROWS)
        )
        hot_keys_df = materialize(
            counts_df.orderBy(F.desc("count")).limit(self._hot_keys).drop("count")
        )
        if hot_keys_df.isEmpty():
            return df.join(self.table, self._keys, how)
        hot_lookup_df = self.table.join(
            F.broadcast(hot_keys_df), self._keys, "left_semi"
        )
        is_hot = reduce(
            and_, [df[key].eqNullSafe(hot_keys_df[key]) for key in self._keys]
        )
        hot_rows_df = df.join(F.broadcast(hot_keys_df), is_hot, "left_semi")
        remaining_df = df.join(F.broadcast(hot_keys_df), is_hot, "left_anti")
        return hot_rows_df.join(F.broadcast(hot_lookup_df), self._keys, how).union(
            remaining_df.join(self.table, self._keys, how)
        )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    aggregations: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Add group aggregates to each row, like a window but without forcing a group into one task.

    ``aggregations`` maps each new column to an aggregate function, such as ``F.sum``, and its
    argument. Aggregates for the ``MAX_HOT_KEYS`` largest groups are broadcast, and their rows are
    salted by ``salt_col``, which should vary within a group. Only the remaining groups get their
    aggregates from the shuffle join; each has fewer than ``MIN_HOT_KEY_ROWS`` rows or less than
    ``1 / MAX_HOT_KEYS`` of all rows.

    The keys must not be null. ``df`` is read twice, so materialize it first if it is expensive.
    """
    agg_struct = F.struct(
        *[agg_fn(expr).alias(name) for name, (agg_fn, expr) in aggregations.items()]
    )
    groups_df = df.groupBy(*keys).agg(
        agg_struct.withField("_rows", F.count("*")).alias("_totals")
    )
    group_size = F.col("_totals._rows")
    hot_groups_df = (
        groups_df.filter(group_size >= MIN_HOT_KEY_ROWS)
        .orderBy(group_size.desc(), *keys)
        .limit(MAX_HOT_KEYS)
    )
    flagged_df = df.join(
        F.broadcast(hot_groups_df.withColumnRenamed("_totals", "_hot")),
        list(keys),
        "left",
    )
    salt = F.when(F.col("_hot").isNotNull(), F.xxhash64(salt_col)).otherwise(
        F.xxhash64(*keys)
    )
    joined_df = flagged_df.withColumn("_salt", salt).join(
        groups_df.withColumn("_salt", F.xxhash64(*keys)), [*keys, "_salt"], "left"
    )
    totals = F.coalesce("_hot", "_totals")
    return joined_df.withColumns({name: totals[name] for name in aggregations}).drop(
        "_salt", "_hot", "_totals"
    )
