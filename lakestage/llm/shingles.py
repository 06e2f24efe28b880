"""Word shingle sets and corpus-wide document frequency statistics."""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.llm.arrays import (
    partition_by_shard,
    hash_columns,
    lookup_positions,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack,
    pack_ids,
    concat_ranges,
    run_offsets,
    unpack,
    unpack_ids,
)
from lakestage.llm.batches import pieces, iter_sorted_groups
from lakestage.llm.frames import get_shuffle_partitions, materialize
from lakestage.llm.tokens import NOT_SPACE, Tokens

# The most frequent shingles are sent to every task instead of being counted in a single task.
MAX_COMMON_SHINGLES = 250_000
SHINGLES_PER_SHARD = 1_000_000
_CHUNK_BYTES = 2**21
_COMMON_DOC_FREQUENCY = 8
# Exceeds the ``commonness`` (log document frequency) of any shingle counted in a shard.
_COMMON = 64
_RUN_COLUMNS = ("doc_id", "commonness", "home", "shingles")


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, along with per-text offsets.

    A shingle is ``width`` consecutive words. A shorter text yields one, or none if it has no words.
    """
    tokens = Tokens.split(texts, NOT_SPACE)
    word_hashes = tokens.spaced(tokens.hashes(), gap=width)
    counts = np.minimum(tokens.counts, np.maximum(tokens.counts - width + 1, 1))
    starts = concat_ranges(
        tokens.offsets[:-1] + width * np.arange(1, len(texts) + 1), counts
    )
    shingles = hash_columns([word_hashes[i:][starts] for i in range(width)])
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    distinct_idx = run_offsets(shingles, lengths_to_parent_indices(counts))[:-1]
    return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)


class ShingleStats:
    """Shingle statistics for ``docs_df``, which must have a unique ``doc_id`` and a ``text``.

    ``sets`` holds each document's ``n_shingles`` and a ``digest`` of its set (null if empty).
    """

    def __init__(self, docs_df: DataFrame, width: int):
        self._docs = docs_df
        self._reader = _SetReader(width)
        schema = "doc_id long, n_shingles long, digest binary, common array<long>"
        self.sets = materialize(docs_df.mapInArrow(self._reader.describe, schema)).rows

    def shared_runs(self) -> DataFrame:
        """Count shared ``shingles`` by ``doc_id``, ``commonness`` and ``home``.

        ``commonness`` increases with document frequency, and ``home`` is the first document that
        contains the shingle. Both depend only on the shingle. Shingles that occur in just one
        document are excluded.

        Hashes are truncated to 32 bits and packed before being shuffled to shards for counting.
        Colliding shingles count as one, which can only overestimate their frequency.
        """
        spark = self._docs.sparkSession
        total_shingles = self.sets.agg(F.sum("n_shingles")).first()[0] or 0
        shards = max(
            total_shingles // SHINGLES_PER_SHARD + 1, get_shuffle_partitions(spark)
        )
        common_shingles = (
            self.sets.select("doc_id", F.explode("common").alias("shingle"))
            .groupBy("shingle")
            .agg(F.count("*").alias("sightings"), F.min("doc_id").alias("home"))
            .orderBy(F.desc("sightings"), "shingle")
            .limit(MAX_COMMON_SHINGLES)
            .toArrow()
        )
        reader = self._reader
        packed_df = self._docs.mapInArrow(
            lambda batches: reader.send(batches, common_shingles, shards),
            "shard int, remainders binary, steps binary, jumps binary, runs binary",
        )
        partitioned_df = packed_df.repartitionById(
            get_shuffle_partitions(spark), F.col("shard")
        )
        schema = ", ".join(f"{name} long" for name in _RUN_COLUMNS)
        counts_df = partitioned_df.sortWithinPartitions("shard").mapInArrow(
            _count_shards, schema
        )
        return counts_df.groupBy(*_RUN_COLUMNS[:-1]).agg(
            F.sum("shingles").alias("shingles")
        )


@dataclass(frozen=True)
class _SetReader:
    """The ``mapInArrow`` functions for the two passes over the texts."""

    width: int

    def describe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each document's set size, digest and common shingles.

        A shingle that is frequent within a chunk is listed only under its first document there.
        """
        for doc_ids, shingles, offsets in self._sets(batches):
            digests = [
                (
                    blake2b(shingles[start:end], digest_size=16).digest()
                    if end > start
                    else None
                )
                for start, end in pairwise(offsets)
            ]
            sorted_shingles = np.sort(shingles)
            runs = run_offsets(sorted_shingles)
            common_idx = lookup_positions(
                shingles,
                sorted_shingles[runs[:-1][np.diff(runs) >= _COMMON_DOC_FREQUENCY]],
            )
            positions = np.flatnonzero(common_idx)
            first_positions = np.sort(
                positions[np.unique(common_idx[positions], return_index=True)[1]]
            )
            common_shingles = pa.ListArray.from_arrays(
                np.searchsorted(first_positions, offsets),
                shingles[first_positions].view(np.int64),
            )
            yield pa.record_batch(
                [
                    doc_ids,
                    np.diff(offsets),
                    pa.array(digests, pa.binary()),
                    common_shingles,
                ],
                names=["doc_id", "n_shingles", "digest", "common"],
            )

    def send(
        self, batches: Iterator[pa.RecordBatch], common_shingles: pa.Table, shards: int
    ) -> Iterator[pa.RecordBatch]:
        """Pack each chunk's shingles into one row per target shard.

        Counts for ``common_shingles`` are aggregated map-side and emitted in one extra row.
        """
        common_hashes = common_shingles["shingle"].to_numpy().view(np.uint64)
        freq_buckets = _COMMON + _bit_length(common_shingles["sightings"].to_numpy())
        first_doc_ids = common_shingles["home"].to_numpy()
        for doc_ids, shingles, offsets in self._sets(batches):
            shingle_doc_ids = np.repeat(doc_ids, np.diff(offsets))
            common_idx = lookup_positions(shingles, common_hashes) - 1
            is_common = common_idx >= 0
            common_idx = common_idx[is_common]
            common_counts = _count_distinct_rows(
                shingle_doc_ids[is_common],
                freq_buckets[common_idx],
                first_doc_ids[common_idx],
            )
            shingles = shingles[~is_common]
            shingle_doc_ids = shingle_doc_ids[~is_common]
            order, shard_ids, shard_offsets = partition_by_shard(shingles, shards)
            shard_offsets = np.append(shard_offsets, shard_offsets[-1])
            steps, jumps = pack_ids(shingle_doc_ids[order], shard_offsets)
            yield pa.record_batch(
                {
                    "shard": np.append(shard_ids, np.int32(doc_ids[0] % shards)),
                    "remainders": pack(
                        shingles[order].astype(np.uint32), shard_offsets
                    ),
                    "steps": steps,
                    "jumps": jumps,
                    "runs": pack(
                        common_counts,
                        np.append(
                            np.zeros(len(shard_ids) + 1, int), len(common_counts)
                        ),
                    ),
                }
            )

    def _sets(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for batch in batches:
            for chunk in pieces(batch["text"], _CHUNK_BYTES):
                rows = batch[chunk]
                yield rows["doc_id"].to_numpy(), *shingle_sets(rows["text"], self.width)


def _count_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard_rows in iter_sorted_groups(batches, ["shard"]):
        hashes, _ = unpack(shard_rows["remainders"], np.uint32)
        doc_ids = unpack_ids(shard_rows["steps"], shard_rows["jumps"])
        # Packing the index into the low bits and sorting is several times faster than an argsort.
        sort_keys = hashes.astype(np.uint64) << 32 | np.arange(
            len(doc_ids), dtype=np.uint64
        )
        sort_keys.sort()
        doc_freqs = np.diff(run_offsets(sort_keys >> 32))
        doc_ids = doc_ids[
            sort_keys[np.repeat(doc_freqs > 1, doc_freqs)].astype(np.uint32)
        ]
        doc_freqs = doc_freqs[doc_freqs > 1]
        first_doc_ids = np.minimum.reduceat(doc_ids, lengths_to_offsets(doc_freqs)[:-1])
        shard_counts = _count_distinct_rows(
            doc_ids,
            np.repeat(_bit_length(doc_freqs - 1), doc_freqs),
            np.repeat(first_doc_ids, doc_freqs),
        )
        common_counts = unpack(shard_rows["runs"], np.int64)[0].reshape(
            -1, len(_RUN_COLUMNS)
        )
        yield pa.record_batch(
            list(np.concatenate([shard_counts, common_counts]).T), names=_RUN_COLUMNS
        )


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values)[1].astype(np.int64)


def _count_distinct_rows(
    doc_ids: np.ndarray, freq_buckets: np.ndarray, first_doc_ids: np.ndarray
) -> np.ndarray:
    """Group by the three input columns and append each group's row count as a fourth."""
    keys = _RUN_COLUMNS[:-1]
    table = pa.table([doc_ids, freq_buckets, first_doc_ids], names=keys)
    counts = table.group_by(keys, use_threads=False).aggregate([([], "count_all")])
    return np.column_stack([counts[name].to_numpy() for name in (*keys, "count_all")])
