"""N-gram counts for a Kneser-Ney model, sharded across a bucketed table.

Words are encoded as 32-bit hashes, with 0 reserved for text boundaries. N-grams are partitioned by
the hash of the whole n-gram, so frequent words and contexts do not cause skew. Within a shard, each
is keyed by a 40-bit fingerprint, giving a false positive rate of about one in two million at any
model size. N-grams are shuffled and stored as compressed arrays rather than individual rows.

Statistics are stored in ``figures``. A highest-order n-gram has one: its occurrence count. A
lower-order n-gram has five: its continuation count (the number of distinct preceding words), the
total count of the n-grams that have it as their context, and how many of those have a count of
one, two, and three or more.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple, Self
from uuid import uuid4

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.llm.arrays import (
    ODD_MULTIPLIER,
    hash_columns,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
    assign_shards,
    sort_with_order,
    compress_ints,
    decompress_ints,
)
from lakestage.llm.batches import pieces, iter_sorted_groups
from lakestage.llm.frames import get_shuffle_partitions, materialize
from lakestage.llm.tokens import NOT_SPACE, Tokens
from lakestage.sources.scratch import ScratchTable, new_path, release

BLOCK_BYTES = 6_000_000
TEXT_BYTES_PER_SHARD = 3_000_000
FINGERPRINT_BITS = 40
_MAX_BUCKETS = 100_000
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
_PACKED_NGRAMS_SCHEMA = "shard long, length long, words binary, figures binary"


class CountSummary(NamedTuple):
    """Counts of counts (1 to 4), distinct count and total count for n-grams of one length."""

    once: int
    twice: int
    thrice: int
    four_times: int
    distinct: int
    total: int

    @property
    def discounts(self) -> np.ndarray:
        """Discounts for counts of 0, 1, 2 and 3 or more (Chen and Goodman, 1998).

        Falls back to common defaults when there is too little text to estimate them.
        """
        counts_of_counts = np.array(self[:4], np.float64)
        if counts_of_counts.all():
            counts = np.arange(1, 4)
            scale = self.once / (self.once + 2 * self.twice)
            estimates = (
                counts
                - (counts + 1) * scale * counts_of_counts[1:] / counts_of_counts[:-1]
            )
            if (estimates > 0).all():
                return np.append(0.0, estimates)
        return np.array(_FALLBACK_DISCOUNTS)

    @property
    def as_context(self) -> np.ndarray:
        """The four context statistics, treating all these n-grams as sharing one context."""
        return np.array(
            [self.total, self.once, self.twice, self.distinct - self.once - self.twice]
        )


class TokenBlock(NamedTuple):
    """Token hashes flattened into ``row``, with ``order`` boundary markers around each text."""

    row: np.ndarray
    lengths: np.ndarray
    order: int

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> Self:
        token_arrays = [np.zeros(order, np.uint32)]
        lengths = [np.empty(0, np.int64)]
        for chunk in pieces(texts):
            tokens = Tokens.split(texts[chunk], NOT_SPACE)
            word_hashes = np.maximum(tokens.hashes().astype(np.uint32), 1)
            token_arrays.append(tokens.spaced(word_hashes, gap=order)[order:])
            lengths.append(tokens.counts)
        return cls(np.concatenate(token_arrays), np.concatenate(lengths), order)

    @property
    def events(self) -> np.ndarray:
        """Number of predicted tokens per text: its words, plus an end marker if it has any."""
        return self.lengths + (self.lengths > 0)

    def predicted(self) -> np.ndarray:
        """Return the indices of all predicted tokens in ``row``."""
        padding_offsets = self.order * np.arange(1, len(self.lengths) + 1)
        return concat_ranges(
            lengths_to_offsets(self.lengths)[:-1] + padding_offsets, self.events
        )

    def hashes(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each position, for n from 1 to ``order``."""
        hashes = np.full(len(self.row), ODD_MULTIPLIER)
        for _ in range(self.order):
            hashes = mix64(np.roll(hashes, 1) + self.row)
            yield hashes


def lookup_keys(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Build lookup keys with the shard ID in the high bits and the fingerprint in the low bits."""
    return assign_shards(hashes, shards).astype(
        np.int64
    ) << FINGERPRINT_BITS | fingerprints(hashes)


def fingerprints(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & 2**FINGERPRINT_BITS - 1


class NgramCounts:
    """Context manager for a temporary table of n-gram counts over the ``text`` of ``train_docs``.

    ``table`` has one row per ``shard`` and n-gram ``length``, holding delta-encoded sorted
    fingerprints (``gaps``) and their statistics (``figures``). It is bucketed by shard so that joins
    do not shuffle it. Each length is counted in ``waves`` jobs, each covering a subset of shards.
    """

    def __init__(self, train_docs: DataFrame, order: int, waves: int):
        self._trusted = train_docs.select("text")
        self._order = order
        self._waves = waves
        self._spark = train_docs.sparkSession
        self._name, self._path = f"ngram_counts_{uuid4().hex}", new_path(
            self._spark, "ngrams"
        )
        text_bytes = self._trusted.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        self.shards = max(
            text_bytes // TEXT_BYTES_PER_SHARD,
            self._spark.sparkContext.defaultParallelism,
        )

    def __enter__(self) -> Self:
        try:
            parts = self._count(
                self._trusted, partial(_extract_highest_order_ngrams, order=self._order)
            )
            for length in range(self._order, 0, -1):
                counts = reduce(DataFrame.union, [part.rows for part in parts])
                # There are few enough unigrams to count them in a single wave.
                lower_order_parts = (
                    self._count(counts, _derive_lower_order_ngrams, length == 2)
                    if length > 1
                    else []
                )
                for part in parts:
                    self._publish(part)
                parts = lower_order_parts
        except BaseException:
            self.__exit__()
            raise
        return self

    def __exit__(self, *_: object) -> None:
        self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")
        release(self._path)

    @property
    def table(self) -> DataFrame:
        return self._spark.table(self._name).select(
            "shard", "length", "gaps", "figures"
        )

    def summaries(self) -> dict[int, CountSummary]:
        """Return a summary across all shards for each n-gram length present in the table."""
        sums = (
            self._spark.table(self._name)
            .groupBy("length")
            .sum(*CountSummary._fields)
            .collect()
        )
        return {length: CountSummary(*counts) for length, *counts in sums}

    def _count(
        self,
        source: DataFrame,
        read: Callable[[pa.RecordBatch], Iterator["_Grams"]],
        single_wave: bool = False,
    ) -> list[ScratchTable]:
        waves = 1 if single_wave else self._waves
        num_partitions = min(
            get_shuffle_partitions(self._spark), self.shards // waves + 1
        )
        pre_aggregate = partial(
            _aggregate_by_shard, read=read, shards=self.shards, waves=waves
        )
        return [
            materialize(
                source.mapInArrow(
                    partial(pre_aggregate, wave=wave), _PACKED_NGRAMS_SCHEMA
                )
                .repartitionById(num_partitions, (F.col("shard") / waves).cast("int"))
                .sortWithinPartitions("shard")
                .mapInArrow(_merge, _PACKED_NGRAMS_SCHEMA)
            )
            for wave in range(waves)
        ]

    def _publish(self, part: ScratchTable) -> None:
        """Append counts to the table, keyed by fingerprint since the words are no longer needed."""
        summary_schema = ", ".join(f"`{name}` long" for name in CountSummary._fields)
        schema = (
            f"shard long, length long, gaps binary, figures binary, {summary_schema}"
        )
        writer = part.rows.mapInArrow(_build_shard_index, schema).write
        writer = writer.bucketBy(min(self.shards, _MAX_BUCKETS), "shard")
        writer.saveAsTable(self._name, "parquet", "append", path=self._path)
        part.release()


class _Grams(NamedTuple):
    """N-grams of one length, as ``words[position, ngram]`` and ``figures[statistic, ngram]``."""

    words: np.ndarray
    figures: np.ndarray

    @classmethod
    def unpacked(cls, batch: pa.RecordBatch) -> Iterator[Self]:
        for length, words, stats in zip(
            batch["length"], batch["words"], batch["figures"]
        ):
            words = np.frombuffer(zstandard.decompress(words.as_buffer()), np.uint32)
            words = words.reshape(length.as_py(), -1)
            yield cls(words, decompress_ints(stats.as_py()).reshape(-1, words.shape[1]))

    def packed(self, shard: int) -> dict:
        return {
            "shard": shard,
            "length": len(self.words),
            "words": zstandard.compress(np.ascontiguousarray(self.words).tobytes()),
            "figures": compress_ints(self.figures),
        }

    def hashes(self) -> np.ndarray:
        return hash_columns(list(self.words))

    def take(self, indices: np.ndarray) -> "_Grams":
        return _Grams(
            self.words.take(indices, axis=1), self.figures.take(indices, axis=1)
        )

    def summed(self, hashes: np.ndarray) -> tuple["_Grams", np.ndarray]:
        """Sum the statistics by hash and return the distinct n-grams with their sorted hashes."""
        hashes, sort_indices = sort_with_order(hashes)
        offsets = run_offsets(hashes)
        run_starts = offsets[:-1]
        prefix_sums = np.zeros(len(sort_indices) + 1, np.int64)
        sums = []
        for stat in self.figures:
            np.cumsum(stat.take(sort_indices), dtype=np.int64, out=prefix_sums[1:])
            totals = np.diff(prefix_sums.take(offsets))
            sums.append(totals.astype(np.min_scalar_type(totals.max(initial=0))))
        return (
            _Grams(self.words.take(sort_indices[run_starts], axis=1), np.stack(sums)),
            hashes[run_starts],
        )

    def shortened(self) -> "_Grams":
        """Return each n-gram's contribution to the statistics of its suffix and its context."""
        words, (counts, *_) = self.take(np.flatnonzero(self.figures[0]))
        stats = np.zeros((5, 2 * len(counts)), counts.dtype)
        stats[0, : len(counts)] = 1
        stats[1:, len(counts) :] = [counts, counts == 1, counts == 2, counts >= 3]
        return _Grams(np.hstack([words[1:], words[:-1]]), stats)


def _extract_highest_order_ngrams(
    batch: pa.RecordBatch, order: int
) -> Iterator[_Grams]:
    for chunk in pieces(batch["text"], BLOCK_BYTES):
        block = TokenBlock.of(batch["text"][chunk], order)
        starts = block.predicted() + 1 - order
        words = np.stack(
            [block.row[position:].take(starts) for position in range(order)]
        )
        yield _Grams(words, np.ones((1, words.shape[1]), np.uint8))


def _derive_lower_order_ngrams(batch: pa.RecordBatch) -> Iterator[_Grams]:
    return (ngrams.shortened() for ngrams in _Grams.unpacked(batch))


def _aggregate_by_shard(
    batches: Iterator[pa.RecordBatch],
    read: Callable[[pa.RecordBatch], Iterator[_Grams]],
    shards: int,
    wave: int,
    waves: int,
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate the n-grams in this wave's shards and serialize them by shard."""
    for ngrams in (ngrams for batch in batches for ngrams in read(batch)):
        hashes = ngrams.hashes()
        wave_indices = np.flatnonzero(assign_shards(hashes, shards) % waves == wave)
        ngrams, hashes = ngrams.take(wave_indices).summed(hashes[wave_indices])
        # The hashes are sorted, so their shard IDs are sorted too.
        shard_ids = assign_shards(hashes, shards)
        packed_rows = [
            _Grams(*(array[:, start:end] for array in ngrams)).packed(
                int(shard_ids[start])
            )
            for start, end in pairwise(run_offsets(shard_ids))
        ]
        if packed_rows:
            yield pa.RecordBatch.from_pylist(packed_rows)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard_batch in iter_sorted_groups(batches, ["shard"]):
        ngrams = _Grams(*map(np.hstack, zip(*_Grams.unpacked(shard_batch))))
        ngrams, _ = ngrams.summed(ngrams.hashes())
        # Sorting by the first two words greatly improves compression.
        first, second = ngrams.words.take([0, 1], axis=0, mode="clip").astype(np.uint64)
        ngrams = ngrams.take(np.argsort(first << 32 | second))
        yield pa.RecordBatch.from_pylist(
            [ngrams.packed(shard_batch["shard"][0].as_py())]
        )


def _build_shard_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard, ngrams in zip(batch["shard"].to_pylist(), _Grams.unpacked(batch)):
            keys = fingerprints(ngrams.hashes())
            counts = ngrams.figures[0].astype(np.int64)
            keys, sort_indices = sort_with_order(keys)
            counts_of_counts = np.bincount(counts.clip(max=5), minlength=5)[1:5]
            row = {
                "shard": shard,
                "length": len(ngrams.words),
                "gaps": compress_ints(np.diff(keys, prepend=0)),
                "figures": compress_ints(ngrams.figures.take(sort_indices, axis=1)),
                **CountSummary(
                    *counts_of_counts, np.count_nonzero(counts), counts.sum()
                )._asdict(),
            }
            yield pa.RecordBatch.from_pylist([row])
