"""SimHash fingerprints of sliding word windows, with lookup by Hamming distance.

Each of a fingerprint's 64 bits is set if it is set in most of the window's word hashes. The 64 bit
counts are packed as bytes, eight per long, so one addition updates eight counts. Counts are
computed once per stride of words, then summed for longer strides and for windows.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import combinations
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUM_BLOCKS = 4
_BLOCK_BITS = 16
_LONG_INDICES = range(8)
_LOW_BIT_OF_EACH_BYTE = 0x0101010101010101


class WindowShape(NamedTuple):
    """A sliding window that advances ``stride`` words (a power of two) and is ``span`` strides long."""

    stride: int
    span: int

    @property
    def width(self) -> int:
        """Window size in words. Must be under 128 so that each bit count fits in a signed byte."""
        return self.stride * self.span

    @property
    def shortest_passage(self) -> int:
        """Minimum passage length, in words, that contains a full window at any alignment."""
        return self.width + self.stride - 1


def window_fingerprints(df: DataFrame, shapes: Sequence[WindowShape]) -> DataFrame:
    """Explode to one row per window of ``words``, adding ``width``, ``at`` and ``fingerprint``.

    Within a codegen stage, all windows of a row share its arrays. Callers should drop ``words``
    before the end of that stage, or the array is copied for every window.
    """
    stride = min(4, *(shape.stride for shape in shapes))
    counts_df = df.withColumn(
        f"tallies_{stride}", _count_bits_per_stride(F.col("words"), stride)
    )
    while stride < max(shape.stride for shape in shapes):
        merged_counts = _merge_adjacent_counts(F.col(f"tallies_{stride}"))
        stride *= 2
        counts_df = counts_df.withColumn(f"tallies_{stride}", merged_counts)

    shape_structs = [
        F.struct(
            F.lit(shape.stride).alias("stride"),
            F.lit(shape.span).alias("span"),
            F.lit(shape.width).alias("width"),
            # Adding the bias sets bit 6 of a count if and only if it exceeds half the window width.
            F.lit((63 - shape.width // 2) * _LOW_BIT_OF_EACH_BYTE).alias("bias"),
            F.col(f"tallies_{shape.stride}").alias("tallies"),
        )
        for shape in shapes
    ]
    bit_counts = F.col("tallies")
    span = F.col("span")
    first_stride = F.col("first")
    parts = {
        f"part_{i}": F.when(span > i, F.get(bit_counts, first_stride + i))
        for i in range(max(shape.span for shape in shapes))
    }
    windows_df = (
        counts_df.select(*df.columns, F.inline(F.array(*shape_structs)))
        .withColumn("first", F.explode(_start_offsets(F.size(bit_counts) - span, 1)))
        .withColumns(parts)
    )

    def get_majority_bits(bit: int) -> Column:
        total = reduce(
            add, [F.zeroifnull(f"{part}.bit_{bit}") for part in parts], F.col("bias")
        )
        return F.shiftleft(
            F.shiftright(total, 6).bitwiseAND(_LOW_BIT_OF_EACH_BYTE), bit
        )

    return windows_df.select(
        *df.columns,
        "width",
        (first_stride * F.col("stride")).alias("at"),
        reduce(
            lambda a, b: a.bitwiseOR(b), map(get_majority_bits, _LONG_INDICES)
        ).alias("fingerprint"),
    )


def block_keys(fingerprint: Column, width: Column) -> Column:
    """Return one join key per fingerprint block, encoding its bits, index and the window width."""
    return F.array(
        *[
            F.shiftright(fingerprint, block * _BLOCK_BITS).bitwiseAND(
                2**_BLOCK_BITS - 1
            )
            + F.shiftleft(width * NUM_BLOCKS + block, _BLOCK_BITS)
            for block in range(NUM_BLOCKS)
        ]
    )


def block_flip_masks(radius: int) -> list[int]:
    """Return the XOR masks that generate the index keys for each fingerprint block.

    Two fingerprints within Hamming distance ``radius`` differ by at most ``radius // NUM_BLOCKS``
    bits in some block, so they match on one of its keys (Norouzi et al., "Multi-Index Hashing",
    2012).
    """
    return [
        sum(1 << bit for bit in bits)
        for num_flips in range(radius // NUM_BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), num_flips)
    ]


def _start_offsets(max_start: Column, step: int) -> Column:
    return F.when(max_start >= 0, F.sequence(F.lit(0), max_start, F.lit(step)))


def _bit_count_struct(build_field: Callable[[int], Column]) -> Column:
    return F.struct(*[build_field(bit).alias(f"bit_{bit}") for bit in _LONG_INDICES])


def _count_bits_per_stride(words: Column, stride: int) -> Column:
    """Return the packed bit counts of each complete chunk of ``stride`` words."""
    names = [f"word_{i}" for i in range(stride)]

    def hash_chunk(start: Column) -> Column:
        hashes = [F.xxhash64(F.get(words, start + i)) for i in range(stride)]
        return F.struct(*[value.alias(name) for value, name in zip(hashes, names)])

    def count_bits(chunk: Column, bit: int) -> Column:
        bits = [
            F.shiftright(chunk[name], bit).bitwiseAND(_LOW_BIT_OF_EACH_BYTE)
            for name in names
        ]
        return reduce(add, bits)

    chunks = F.transform(_start_offsets(F.size(words) - stride, stride), hash_chunk)
    return F.transform(
        chunks, lambda chunk: _bit_count_struct(lambda bit: count_bits(chunk, bit))
    )


def _merge_adjacent_counts(bit_counts: Column) -> Column:
    """Sum adjacent pairs of bit counts, doubling the stride."""
    pairs = F.transform(
        _start_offsets(F.size(bit_counts) - 2, 2),
        lambda i: F.struct(
            F.get(bit_counts, i).alias("a"), F.get(bit_counts, i + 1).alias("b")
        ),
    )
    return F.transform(
        pairs,
        lambda pair: _bit_count_struct(
            lambda bit: pair.a[f"bit_{bit}"] + pair.b[f"bit_{bit}"]
        ),
    )
