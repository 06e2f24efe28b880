"""Uniform random shuffle into exact-size shards, using a hypergeometric communication matrix.

Based on Gustedt, "Efficient sampling of random permutations" (2008). The matrix holds the number of
rows each partition sends to each shard, sampled from the distribution induced by a uniform
permutation. Rows are permuted within partitions, split according to the matrix, and permuted again
within shards.

Each matrix column is a *receiver*: normally one shard, or a group of adjacent shards if one column
per shard would make the matrix too large to broadcast. A group's permuted rows are assigned to its
shards round-robin. The distribution is the same either way, and the shard count never limits the
number of tasks.
"""

from math import ceil, isqrt

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestage.llm.frames import create_literal_df, get_shuffle_partitions, materialize

# Size limit for both broadcast tables: the matrix and the receivers' segment start offsets.
MAX_CELLS = 2**19
SEGMENT_ROWS = 100_000
# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_RANK_BITS = 33


def shuffle_into_shards(
    df: DataFrame, shards: int, seed: int = 0, max_cells: int = MAX_CELLS
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive position within its shard.

    Shard sizes differ by at most one row, with larger shards first, and every permutation is
    equally likely. Column values are never inspected, so nulls, long texts and duplicates need no
    special handling. The result is deterministic for a given ``seed`` and input partitioning. The
    first permutation is materialized, so executor loss does not change any row's assignment.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    spark = df.sparkSession
    permuted_df = _permute_partitions(df.coalesce(max_cells), seed)
    sizes = dict(sorted(permuted_df.groupBy("partition").count().collect()))
    shards_per_receiver = ceil(shards / (max_cells // max(len(sizes), 1)))
    capacities = receiver_sizes(sum(sizes.values()), shards, shards_per_receiver)
    matrix = communication_matrix(
        list(sizes.values()), capacities, np.random.default_rng(seed)
    )
    boundaries_df = create_literal_df(
        spark,
        [
            {"partition": key, "cuts": counts.cumsum().tolist()}
            for key, counts in zip(sizes, matrix)
        ],
        "partition long, cuts array<long>",
    )
    receiver = _bisect_right(F.col("rank"), F.col("cuts"), len(capacities))
    routed_df = permuted_df.join(F.broadcast(boundaries_df), "partition").withColumn(
        "receiver", receiver
    )
    num_tasks = max(sum(capacities) / SEGMENT_ROWS, 4 * get_shuffle_partitions(spark))
    num_segments = min(ceil(num_tasks / len(capacities)), max_cells // len(capacities))

    first_shard = F.col("receiver") * shards_per_receiver
    position = F.col("position")
    shards_in_receiver = F.least(shards - first_shard, F.lit(shards_per_receiver))
    sharded_row = (
        F.col("row")
        .withField("shard", (first_shard + position % shards_in_receiver).cast("int"))
        .withField("slot", F.floor(position / shards_in_receiver))
    )
    return (
        _permute_receivers(routed_df, num_segments, seed)
        .select(sharded_row.alias("row"))
        .select("row.*")
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. A shard's files, read in name order, are in slot order."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def receiver_sizes(
    num_rows: int, shards: int, shards_per_receiver: int = 1
) -> list[int]:
    """Return the row count of each group of ``shards_per_receiver`` consecutive shards."""
    base_size, remainder = divmod(num_rows, shards)
    boundaries = np.append(np.arange(0, shards, shards_per_receiver), shards)
    return np.diff(boundaries * base_size + np.minimum(boundaries, remainder)).tolist()


def communication_matrix(
    partition_sizes: list[int], capacities: list[int], rng: np.random.Generator
) -> np.ndarray:
    """Sample the row count each partition sends to each receiver, filling every receiver exactly."""
    remaining_capacities = list(capacities)
    matrix = np.zeros((len(partition_sizes), len(remaining_capacities)), np.int64)
    for partition, remaining_rows in enumerate(partition_sizes):
        later_capacity = sum(remaining_capacities)
        for receiver, capacity in enumerate(remaining_capacities):
            later_capacity -= capacity
            num_sent = sample_hypergeometric(
                capacity, later_capacity, remaining_rows, rng
            )
            matrix[partition, receiver] = num_sent
            remaining_capacities[receiver] -= num_sent
            remaining_rows -= num_sent
    return matrix


def sample_hypergeometric(
    good: int, bad: int, draws: int, rng: np.random.Generator
) -> int:
    """Sample the number of good items among ``draws`` items drawn without replacement.

    NumPy's sampler is limited to a billion items. This one uses inverse transform sampling over all
    values whose probability is non-negligible in double precision.
    """
    mode = (draws + 1) * (good + 1) // (good + bad + 2)
    radius = 10 * isqrt(mode) + 40
    lower = max(0, draws - bad, mode - radius)
    upper = min(good, draws, mode + radius)
    k = np.arange(lower, upper, dtype=np.float64)
    log_ratios = np.log((good - k) * (draws - k) / ((k + 1) * (bad - draws + k + 1)))
    log_mass = np.concatenate([[0.0], log_ratios.cumsum()])
    cumulative = np.exp(log_mass - log_mass.max()).cumsum()
    return lower + int(np.searchsorted(cumulative, rng.random() * cumulative[-1]))


def _permute_partitions(df: DataFrame, seed: int) -> DataFrame:
    """Return each ``row`` with its ``partition`` and a random ``rank`` in it, without a shuffle."""
    keyed_df = df.select(
        F.struct("*").alias("row"),
        F.xxhash64(F.lit(seed), F.monotonically_increasing_id()).alias("draw"),
    )
    numbered_df = keyed_df.sortWithinPartitions("draw").select(
        "row", F.monotonically_increasing_id().alias("number")
    )
    return materialize(numbered_df).rows.select(
        "row",
        F.shiftright("number", _RANK_BITS).alias("partition"),
        (F.col("number") % 2**_RANK_BITS).alias("rank"),
    )


def _bisect_right(value: Column, sorted_array: Column, length: int) -> Column:
    """Count the elements <= ``value`` by binary search in an ascending array of size ``length``."""
    steps = F.lit([2**bit for bit in reversed(range(length.bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def _permute_receivers(routed_df: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Shuffle the rows and assign each a random ``position`` within its receiver.

    A receiver is too large for one task, so it is split into random segments sorted independently.
    """
    row_hash = F.xxhash64(F.lit(seed), "partition", "rank")
    segmented_df = routed_df.select(
        "row",
        "receiver",
        "partition",
        "rank",
        F.pmod(row_hash, F.lit(num_segments)).alias("segment"),
    )
    running_total = F.sum("count").over(
        Window.partitionBy("receiver").orderBy("segment")
    )
    offsets_df = (
        segmented_df.groupBy("receiver", "segment")
        .count()
        .select("receiver", "segment", (running_total - F.col("count")).alias("start"))
    )
    segment_window = Window.partitionBy("receiver", "segment").orderBy(
        row_hash, "partition", "rank"
    )
    position = F.col("start") + F.row_number().over(segment_window) - 1
    return segmented_df.join(
        F.broadcast(offsets_df), ["receiver", "segment"]
    ).withColumn("position", position)
