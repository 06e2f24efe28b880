"""Near-duplicate detection for embeddings using a random projection forest.

Each tree node splits its vectors on a random hyperplane, and vectors close to the plane spill into
both children. Vectors within a leaf are compared exactly. Each hyperplane is derived from the
node's path and the seed, so the forest is never stored and leaf assignment needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, erf, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.llm.arrays import lengths_to_offsets, mix64
from lakestage.llm.batches import add_package_to_worker_path
from lakestage.llm.frames import deduplicate_by_id, materialize
from lakestage.llm.linking import CellJoin, PairBatches, propagate_labels_to_duplicates

VECTORS_PER_TILE = 1024
_NUM_PROJECTIONS = 1024
_MIN_LEVELS = 2
_MIN_TREES = 4
_VECTOR_BATCH_SIZE = 2048


@dataclass(frozen=True)
class ProjectionForest:
    """A forest of ``trees`` trees with ``depth`` levels whose hyperplanes pass through ``centre``.

    A vector goes to both children if its projection is within ``spill`` standard deviations of the
    plane. The probability that a pair shares a leaf therefore depends on its angle at the centre,
    not on the local data density. Dense regions produce larger leaves instead of lower recall.
    """

    centre: np.ndarray
    depth: int
    trees: int
    spill: float
    seed: int

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        centre: np.ndarray,
        threshold: float,
        recall: float,
        leaf_size: int,
        spill: float,
        seed: int,
    ) -> "ProjectionForest":
        """Create a forest with enough depth for ``leaf_size`` and enough trees for ``recall``."""
        reduction_factor = 2 / (1 + erf(spill / sqrt(2)))
        depth = max(ceil(log(num_vectors / leaf_size, reduction_factor)), _MIN_LEVELS)
        # Mean-centring widens a pair's angle. Fall back to the origin if it widens it too much.
        variance = 1 - centre @ centre
        if variance <= 2 * (1 - threshold):
            centre, variance = np.zeros_like(centre), 1.0
        tree_recall = (
            1 - _separation_probability(1 - (1 - threshold) / variance, spill)
        ) ** depth
        num_trees = ceil(log(1 - recall, 1 - tree_recall)) if tree_recall < 1 else 0
        return cls(centre, depth, max(num_trees, _MIN_TREES), spill, seed)

    def leaves(self, unit_vectors: np.ndarray) -> pa.Array:
        """Return the ids of all leaves that each unit vector is assigned to."""
        rng = np.random.default_rng([self.seed, len(self.centre)])
        normals = rng.standard_normal((_NUM_PROJECTIONS, len(self.centre)))
        centred = unit_vectors - self.centre
        margins = self.spill * np.linalg.norm(centred, axis=1)
        assignments = []
        for root in rng.integers(2**64, size=self.trees, dtype=np.uint64):
            rows = np.arange(len(unit_vectors))
            nodes = np.full(len(unit_vectors), root)
            for _ in range(self.depth):
                projected = np.einsum(
                    "ij,ij->i", centred[rows], normals[nodes % _NUM_PROJECTIONS]
                )
                left = projected < margins[rows]
                right = projected >= -margins[rows]
                rows = np.concatenate([rows[left], rows[right]])
                nodes = mix64(np.concatenate([nodes[left] + 1, nodes[right] + 2]))
            assignments.append((rows, nodes))
        rows, leaf_ids = map(np.concatenate, zip(*assignments))
        leaf_ids_by_row = leaf_ids[np.argsort(rows, kind="stable")].view(np.int64)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows)), leaf_ids_by_row
        )


def link_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    leaf_size: int = 512,
    spill: float = 0.1,
    seed: int = 0,
    tile_vectors: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Cluster similar vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if the cosine similarity of their ``embedding`` values, computed in double
    precision, is at least ``threshold``. There are no false positives. A pair at the threshold is
    found with a probability of about ``recall``, closer pairs with a higher one, and identical
    vectors always. A component's id is its smallest ``vec_id``, and that row is marked ``kept``.
    Oversized leaves are compared exhaustively, one tile at a time.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Neither are vectors of different dimensions. Rows with a null id are dropped, and duplicate ids
    are resolved by keeping the greatest vector.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must be above 0 and at most 1, the recall between 0 and 1"
        )
    add_package_to_worker_path(embeddings.sparkSession)
    vector = F.col("embedding")
    df = embeddings.select(F.col("vec_id").cast("long"), vector)
    df = deduplicate_by_id(df, "vec_id", "embedding")
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    digest = F.concat_ws(":", F.xxhash64(vector), F.xxhash64(F.size(vector), vector))
    df = df.withColumn(
        "digest", F.when(is_finite & F.exists(vector, lambda x: x != 0), digest)
    )
    nodes = materialize(
        df.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            F.count("*").alias("copies"),
            F.first(vector).alias("payload"),
        )
    )
    forests_by_dim = {
        len(mean): ProjectionForest.sized_for(
            count, mean, threshold, recall, leaf_size, spill, seed
        )
        for count, mean in _means(nodes.rows)
    }

    def assign_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["payload"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                dim_batch = batch.filter(dims == dim)
                for start in range(0, len(dim_batch), _VECTOR_BATCH_SIZE):
                    chunk = dim_batch[start : start + _VECTOR_BATCH_SIZE]
                    yield chunk.append_column(
                        "cells",
                        forests_by_dim[dim].leaves(
                            _decode_unit_vectors(chunk["payload"])
                        ),
                    )

    def find_pairs(payloads: pa.Array, boundary: int | None) -> PairBatches:
        unit_vectors = _decode_unit_vectors(payloads)
        left, right = np.nonzero(
            unit_vectors[:boundary] @ unit_vectors[boundary:].T >= threshold
        )
        right += boundary or 0
        if (is_ordered := left < right).any():
            yield left[is_ordered], right[is_ordered]

    schema = nodes.rows.withColumn("cells", F.lit(None).cast("array<long>")).schema
    members = materialize(
        nodes.rows.mapInArrow(assign_leaves, schema).withColumn("weight", F.lit(1))
    )
    nodes.release()
    linked_df = CellJoin(find_pairs, tile_vectors).count_links(members.rows)
    labelled_df = propagate_labels_to_duplicates(
        materialize(df.drop("embedding")).rows, "vec_id", members.rows, linked_df
    )
    members.release()
    is_canonical = F.col("vec_id") == F.col("component_id")
    return labelled_df.select(
        "vec_id", "n_links", "component_id", is_canonical.alias("kept")
    )


def _separation_probability(cosine: float, spill: float) -> float:
    """Estimate the probability that two vectors with this cosine share no child after a split."""
    first, noise = np.random.default_rng(0).standard_normal((2, 200_000))
    second = cosine * first + sqrt(1 - cosine**2) * noise
    return 2 * float(np.mean((first > spill) & (second < -spill)))


def _decode_unit_vectors(payloads: pa.Array) -> np.ndarray:
    vectors = (
        payloads.flatten().to_numpy().astype(np.float64).reshape(len(payloads), -1)
    )
    # Scaling by a power of two is lossless and avoids overflow or underflow in the norm.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _means(nodes_df: DataFrame) -> list[tuple[int, np.ndarray]]:
    """Return the count and mean of the normalised vectors for each embedding size.

    Sums use fixed-point integers so that the result does not depend on row order.
    """
    scale = 2**20

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["payload"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                unit_vectors = _decode_unit_vectors(
                    batch["payload"].filter(dims == dim)
                )
                sums = np.rint(unit_vectors * scale).astype(np.int64).sum(axis=0)
                yield pa.record_batch({"count": [len(unit_vectors)], "sums": [sums]})

    totals_df = (
        nodes_df.select("payload")
        .mapInArrow(compute_partial_sums, "count long, sums array<long>")
        .select(
            "count",
            F.size("sums").alias("length"),
            F.posexplode("sums").alias("axis", "sum"),
        )
        .groupBy("length", "axis")
        .agg(F.sum("count").alias("count"), F.sum("sum").alias("sum"))
        .groupBy("length", "count")
        .agg(F.sort_array(F.collect_list(F.struct("axis", "sum")))["sum"])
    )
    return [
        (count, np.array(sums) / (count * scale))
        for _, count, sums in totals_df.collect()
    ]
