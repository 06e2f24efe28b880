"""Test the Jaccard similarity join against brute-force pairwise comparison."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from lakestage.llm import plans
from lakestage.llm.arrays import lengths_to_offsets
from lakestage.llm.jaccard import drop_near_duplicates, join_similar_texts
from lakestage.llm.signature_tree import find_similar_sets
from lakestage.sources.tables import read_table
from tests.llm.corpus import TextGenerator, connected_components, documents, split_words
from tests.support import to_multiset


def are_similar(left, right, threshold):
    overlap = len(left & right)
    return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)


def brute_force_clusters(rows, width, threshold):
    sets = {}
    for doc_id, text in rows:
        words = split_words(text)
        sets[doc_id] = {
            " ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
        } - {""}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if are_similar(sets[a], sets[b], threshold)
    ]
    component_ids = connected_components(sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (doc_id, len(sets[doc_id]), component_ids[doc_id], degrees[doc_id])
        for doc_id in sets
    ]


@pytest.mark.parametrize("boundary", [None, 1, 70])
@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_signature_tree_pruning_keeps_all_similar_pairs(boundary, threshold):
    rng = Random(0)
    base_sets = [rng.sample(range(400), size) for size in (2, 5, 9, 60, 60, 150)]
    sets = [
        {token for token in rng.choice(base_sets) if rng.random() < 0.95}
        | {rng.randrange(2)}
        for _ in range(150)
    ]
    tokens = np.array([token for members in sets for token in members], np.uint64)
    batches = find_similar_sets(
        tokens,
        lengths_to_offsets([len(members) for members in sets]),
        boundary,
        threshold,
    )
    assert sorted(tuple(sorted(pair)) for batch in batches for pair in zip(*batch)) == [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if are_similar(sets[a], sets[b], threshold)
        and (boundary is None or a < boundary <= b)
    ]


@pytest.fixture(scope="module")
def corpus():
    """Return (doc_id, text) rows for near-duplicate detection.

    Includes exact duplicates, a large loosely connected cluster, a chain of overlapping
    texts, a shared passage, pairs at the similarity threshold and edge-case texts.
    """
    generator = TextGenerator(1)
    base = generator.text(120)
    passage = generator.text(60)
    chain = generator.words(400)
    long_text = generator.text(30_000)
    texts = [base] * 40 + [generator.edited(base, 1 + n % 4) for n in range(120)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 5)]
    texts += [f"{passage} {generator.text(n % 15)}" for n in range(60)]
    for size in (16, 17):
        words = generator.words(23)
        texts += [" ".join(words), " ".join(words[: size + 3])]
    texts += [
        long_text,
        generator.edited(long_text, 50),
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO",
        "one",
        "É",
        "é",
    ]
    generator.random.shuffle(texts)
    return list(enumerate(texts, -50))


@pytest.mark.usefixtures("as_on_large_data")
@pytest.mark.parametrize("count_links", [True, False])
def test_join_matches_brute_force_on_skewed_data(spark, corpus, count_links):
    joined_df = join_similar_texts(
        documents(spark, corpus), 4, 0.85, count_links, tile_shingles=6000
    )
    assert to_multiset(joined_df) == to_multiset(
        row[: 3 + count_links]
        for row in brute_force_clusters(corpus, 4, Fraction(17, 20))
    )


def test_deduplication_keeps_one_document_per_cluster(spark, corpus):
    docs = documents(
        spark, [*corpus, *corpus[:30], (None, "no id"), (1000, "a"), (1000, "b")]
    )
    representative_ids = {
        row[2] for row in brute_force_clusters(corpus, 5, Fraction(4, 5))
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [*(row for row in corpus if row[0] in representative_ids), (1000, "b")]
    )


def test_empty_input_returns_no_rows(spark):
    assert join_similar_texts(documents(spark, [])).collect() == []


def test_sample_document_clusters_match_brute_force(spark, tables_dir):
    rows = read_table(spark, tables_dir, "documents").select("doc_id", "text").collect()
    assert to_multiset(plans.group_similar_texts(spark, tables_dir)) == to_multiset(
        brute_force_clusters(rows, 4, Fraction(17, 20))
    )
