"""Score documents by perplexity under an interpolated modified Kneser-Ney model.

The model grows with the training corpus and is never collected to a single machine. Each block of
documents emits lookup requests for its distinct n-grams to the count shards. The responses are
joined back to the block and interpolated into a probability for each word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestage.llm.arrays import (
    lengths_to_parent_indices,
    run_offsets,
    sort_with_order,
    compress_ints,
    decompress_ints,
)
from lakestage.llm.batches import add_package_to_worker_path, pieces
from lakestage.llm.frames import materialize
from lakestage.llm.ngram_counts import (
    BLOCK_BYTES,
    FINGERPRINT_BITS,
    TokenBlock,
    NgramCounts,
    CountSummary,
    lookup_keys,
    fingerprints,
)
from lakestage.operators.skew import LookupTable

_DOCUMENTS_PER_WAVE = 20_000
# Counting n-grams of one length shuffles less than half as much data as scoring.
_SCORING_WAVES_PER_COUNTING_WAVE = 2
_STEPS_PER_NAT = 1000


def score_perplexity(
    docs: DataFrame,
    train_docs: DataFrame,
    order: int = 3,
    max_waves: int = 6,
    documents_per_wave: int = _DOCUMENTS_PER_WAVE,
) -> DataFrame:
    """Score ``docs`` with a model trained on all of ``train_docs``.

    Returns ``doc_id``, ``lang``, ``n_words`` and ``perplexity`` for each row. Text is split on ASCII
    whitespace, and A-Z are lowercased. The end-of-text marker is predicted like a word, and all
    out-of-vocabulary words share one vocabulary entry.

    Lookup requests and responses are several times larger than the corpus, so documents are scored
    in up to ``max_waves`` jobs. Each job scans the input and frees its disk space before the next
    starts. The wave count does not affect results; a single wave is fastest if disk space allows.

    Perplexity is null for text that is null or has no words, and for every row if the training set
    has no words. Null and duplicate IDs are preserved, and training texts are not deduplicated.
    """
    if order < 2:
        raise ValueError("A Kneser-Ney model has an order of at least 2")
    add_package_to_worker_path(docs.sparkSession)
    docs = docs.select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text"
    )
    waves = min(docs.count() // documents_per_wave + 1, max_waves)
    with NgramCounts(
        train_docs, order, ceil(waves / _SCORING_WAVES_PER_COUNTING_WAVE)
    ) as counts:
        scorer = _Scorer(order, counts.shards, counts.summaries())
        assigned_wave = F.pmod(F.xxhash64("doc_id"), F.lit(waves))
        parts = [
            scorer.score(docs.where(assigned_wave == wave), counts.table)
            for wave in range(waves)
        ]
    return reduce(DataFrame.union, parts)


def flag_low_perplexity(scored: DataFrame, quantile: float = 0.9) -> DataFrame:
    """Add a per-``lang`` ``threshold`` and a ``kept`` flag for ``perplexity`` at or below it.

    The threshold is the ``quantile`` of the language's perplexities, rounded up by at most 0.1% so
    it can be computed from a histogram. Ties get the same flag. A null language forms its own
    group. Null perplexities are excluded from the quantile and are not kept.
    """
    binned = scored.select(
        F.struct("*").alias("row"),
        F.to_json(F.array("lang")).alias("language"),
        F.ceil(F.log("perplexity") * _STEPS_PER_NAT).alias("step"),
    )
    language_window = Window.partitionBy("language")
    cdf = F.sum("count").over(language_window.orderBy("step")) / F.sum("count").over(
        language_window
    )
    thresholds = (
        binned.where(F.col("step").isNotNull())
        .groupBy("language", "step")
        .count()
        .withColumn("share", cdf)
        .where(F.col("share") >= quantile)
        .groupBy("language")
        .agg(F.min("step").alias("last_step"))
    )
    flagged_row = (
        F.col("row")
        .withField("threshold", F.exp(F.col("last_step") / _STEPS_PER_NAT))
        .withField("kept", (F.col("step") <= F.col("last_step")).eqNullSafe(True))
    )
    return (
        LookupTable(thresholds, ["language"])
        .join(binned)
        .select(flagged_row.alias("row"))
        .select("row.*")
    )


@dataclass(frozen=True)
class _Scorer:
    """Scores document blocks by joining them with the sharded n-gram counts.

    Lookup requests and responses both list a block's distinct n-grams in key order.
    """

    order: int
    shards: int
    summaries: dict[int, CountSummary]

    def score(self, docs: DataFrame, counts: DataFrame) -> DataFrame:
        block_schema = (
            "doc_id array<long>, lang array<string>, lengths array<long>, row binary"
        )
        # Materialize so that requests and responses refer to the same block IDs after a retry.
        blocks = materialize(
            docs.mapInArrow(self._cut, block_schema).withColumn(
                "block", F.monotonically_increasing_id()
            )
        )
        message_schema = "block long, shard long, length long, content binary"
        requests = blocks.rows.select("block", "lengths", "row").mapInArrow(
            self._ask, message_schema
        )
        responses = (
            requests.groupBy("shard")
            .cogroup(counts.groupBy("shard"))
            .applyInArrow(
                lambda shard_requests, shard_counts: _lookup_ngram_stats(
                    shard_requests, shard_counts, self.order
                ),
                message_schema,
            )
        )
        scored = materialize(
            blocks.rows.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(
                lambda block, block_responses: self._interpolate(
                    block, block_responses
                ),
                "doc_id long, lang string, n_words long, perplexity double",
            )
        )
        blocks.release()
        return scored.rows

    def _cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch[chunk] for chunk in pieces(batch["text"], BLOCK_BYTES)):
                block = TokenBlock.of(rows["text"], self.order)
                columns = {
                    "doc_id": rows["doc_id"],
                    "lang": rows["lang"],
                    "lengths": block.lengths,
                }
                list_columns = {
                    name: pa.ListArray.from_arrays([0, len(rows)], values)
                    for name, values in columns.items()
                }
                yield pa.record_batch(
                    {**list_columns, "row": [zstandard.compress(block.row.tobytes())]}
                )

    def _block(self, rows: pa.Table | pa.RecordBatch, index: int) -> TokenBlock:
        tokens = np.frombuffer(
            zstandard.decompress(rows["row"][index].as_buffer()), np.uint32
        )
        return TokenBlock(tokens, rows["lengths"][index].values.to_numpy(), self.order)

    def _ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, block_id in enumerate(batch["block"].to_pylist()):
                block = self._block(batch, index)
                for length, hashes in enumerate(block.hashes(), 1):
                    keys = np.sort(lookup_keys(hashes, self.shards))
                    keys = keys[run_offsets(keys)[:-1]]
                    shard_ids, keys = keys >> FINGERPRINT_BITS, fingerprints(keys)
                    requests = [
                        {
                            "block": block_id,
                            "shard": shard_ids[start],
                            "length": length,
                            "content": compress_ints(
                                np.diff(keys[start:end], prepend=0)
                            ),
                        }
                        for start, end in pairwise(run_offsets(shard_ids))
                    ]
                    yield pa.RecordBatch.from_pylist(requests)

    def _interpolate(self, rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = self._block(rows, 0)
        cross_entropy = np.full(len(block.lengths), np.nan)
        if self.summaries:
            log_probs = np.log(self._chances(block, responses.sort_by("shard")))
            log_likelihoods = np.bincount(
                lengths_to_parent_indices(block.events), log_probs, len(cross_entropy)
            )
            np.divide(
                -log_likelihoods,
                block.events,
                out=cross_entropy,
                where=block.events > 0,
            )
        return pa.table(
            {
                "doc_id": rows["doc_id"][0].values,
                "lang": rows["lang"][0].values,
                "n_words": block.lengths,
                "perplexity": pa.array(np.exp(cross_entropy), from_pandas=True),
            }
        )

    def _chances(self, block: TokenBlock, responses: pa.Table) -> np.ndarray:
        """Compute token probabilities, interpolating from a uniform base up through each order."""
        positions = block.predicted()
        unigram_summary = self.summaries[1]
        probs = np.full(len(positions), 1 / (unigram_summary.distinct + 1))
        # Statistics for each distinct context, and each predicted token's index into them.
        context_stats, context_indices = unigram_summary.as_context[:, None], np.zeros(
            1, np.intp
        )
        for length, hashes in enumerate(block.hashes(), 1):
            keys, sort_indices = sort_with_order(lookup_keys(hashes, self.shards))
            ngram_indices = np.empty(len(keys), np.intp)
            ngram_indices[sort_indices] = lengths_to_parent_indices(
                np.diff(run_offsets(keys))
            )
            payloads = (
                responses["content"]
                .filter(pc.equal(responses["length"], length))
                .to_pylist()
            )
            num_stats = 1 if length == self.order else 5
            stats = np.hstack(
                [
                    decompress_ints(payload).reshape(num_stats, -1)
                    for payload in payloads
                ]
            )
            discounts = self.summaries[length].discounts
            discounted_counts = stats[0] - discounts.take(stats[0], mode="clip")
            backoff_mass = sum(
                discount * count
                for discount, count in zip(discounts[1:], context_stats[1:])
            )
            mass = (
                discounted_counts.take(ngram_indices.take(positions))
                + backoff_mass.take(context_indices) * probs
            )
            context_totals = context_stats[0].take(context_indices)
            np.divide(mass, context_totals, out=probs, where=context_totals > 0)
            context_stats, context_indices = stats[1:], ngram_indices.take(
                positions - 1
            )
        return probs.clip(max=1)


def _lookup_ngram_stats(
    requests: pa.Table, shard_counts: pa.Table, order: int
) -> pa.Table:
    """Replace the requested fingerprints with their statistics, using zeros for unseen n-grams."""
    counts_by_length = {row["length"]: row for row in shard_counts.to_pylist()}
    responses = [requests[:0]]
    for length in range(1, order + 1):
        keys = np.empty(0, np.int64)
        stats = np.empty((1 if length == order else 5, 0), np.uint8)
        if length in counts_by_length:
            keys = decompress_ints(counts_by_length[length]["gaps"]).cumsum(
                dtype=np.int64
            )
            stats = decompress_ints(counts_by_length[length]["figures"]).reshape(
                len(stats), -1
            )
        # Append a sentinel that sorts after every fingerprint and returns zeros for lookup misses.
        keys = np.append(keys, 2**FINGERPRINT_BITS)
        stats = np.pad(stats, [(0, 0), (0, 1)])
        length_requests = requests.filter(pc.equal(requests["length"], length))
        payloads = []
        for encoded_keys in length_requests["content"].to_pylist():
            requested_keys = decompress_ints(encoded_keys).cumsum(dtype=np.int64)
            indices = np.searchsorted(keys, requested_keys)
            indices[keys[indices] != requested_keys] = -1
            payloads.append(compress_ints(stats.take(indices, axis=1)))
        responses.append(
            length_requests.drop("content").append_column(
                "content", pa.array(payloads, "binary")
            )
        )
    return pa.concat_tables(responses)
