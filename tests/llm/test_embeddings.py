"""Test the random projection forest against brute-force pairwise comparison."""

import numpy as np
import pytest

from lakestage.llm import plans
from lakestage.llm.embeddings import ProjectionForest, link_similar_vectors
from tests.llm.corpus import connected_components, with_conflicting_columns
from tests.support import to_multiset, table


def embeddings(spark, rows):
    return with_conflicting_columns(
        table(spark, "vec_id bigint, embedding array<double>", rows)
    )


def normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + (1 - cosine**2) ** 0.5 * orthogonal


@pytest.mark.parametrize("size", [1000, 10**6, 10**9])
@pytest.mark.parametrize("shift", [0, 0.8], ids=["centred", "lopsided"])
def test_pairs_at_threshold_share_a_leaf_for_any_forest_size(size, shift):
    rng = np.random.default_rng(0)
    vectors = normalize(rng.normal(shift, 1, (300, 32)))
    forest = ProjectionForest.sized_for(
        size, vectors.mean(axis=0), 0.9, 0.99, 512, 0.1, 0
    )
    leaf_ids = [
        forest.leaves(side).to_pylist()
        for side in (vectors, make_vectors_at_cosine(vectors, 0.9, rng))
    ]
    assert (
        np.mean([bool(set(left) & set(right)) for left, right in zip(*leaf_ids)]) > 0.95
    )


@pytest.mark.usefixtures("as_on_large_data")
def test_high_recall_with_no_false_positives(spark):
    rng = np.random.default_rng(1)
    base = normalize(rng.normal(size=(600, 48)))
    dense_cluster = make_vectors_at_cosine(np.repeat(base[:1], 300, axis=0), 0.999, rng)
    above_threshold = make_vectors_at_cosine(base[1:300], 0.901, rng)
    below_threshold = make_vectors_at_cosine(base[300:], 0.899, rng)
    vectors = np.vstack(
        [
            base,
            dense_cluster,
            above_threshold,
            below_threshold,
            base[[0] * 50],
            above_threshold[:20],
        ]
    )
    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    df = embeddings(spark, enumerate(vectors.tolist()))
    actual = (
        link_similar_vectors(df, leaf_size=32, tile_vectors=100)
        .orderBy("vec_id")
        .toPandas()
    )

    degrees = adjacency.sum(axis=1)
    assert (actual.n_links <= degrees).all()
    assert (actual.n_links == degrees)[degrees > 300].all()
    assert (actual.n_links == degrees)[degrees == 1].mean() > 0.95
    first_edges = [
        (node, int(row.argmax())) for node, row in enumerate(adjacency) if row.any()
    ]
    component_ids = np.array(
        list(connected_components(range(len(vectors)), first_edges).values())
    )
    assert (component_ids[actual.component_id] == component_ids).all()
    assert (actual.component_id == component_ids).mean() > 0.98
    assert actual.kept.equals(actual.vec_id == actual.component_id)


def test_handles_edge_case_rows(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 10),
        (None, [1.0, 1.0]),
        (4, [1.0, 1.0, 0.0]),
        (5, [-1.0, -1.0]),
    ]
    rows += [
        (1, [1e300, 1e300]),
        (2, [1e-300, 1e-300]),
        (3, [1.0, 1.1]),
        (3, [1.0, 1.1]),
        (3, None),
    ]
    embeddings(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert to_multiset(
        plans.group_similar_vectors(spark, str(tmp_path))
    ) == to_multiset(
        [
            *((n, 2, 1, n == 1) for n in (1, 2, 3)),
            *((n, 0, n, True) for n in (4, 5, *range(10, 22))),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert link_similar_vectors(embeddings(spark, [])).collect() == []
