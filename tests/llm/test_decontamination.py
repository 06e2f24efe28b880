"""Tests for SimHash window fingerprints and benchmark contamination detection."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from lakestage.llm import plans
from lakestage.llm.decontamination import (
    SIZE_CLASSES,
    find_contamination,
    drop_contaminated_docs,
)
from lakestage.llm.simhash import block_flip_masks, block_keys, window_fingerprints
from lakestage.sources.tables import read_table
from tests.llm.corpus import (
    TextGenerator,
    assert_native,
    documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan, table


def benchmark(spark, items):
    return with_conflicting_columns(table(spark, "item_id bigint, text string", items))


def test_fingerprints_match_reference_simhash(spark):
    words = TextGenerator().words(130) + ["same"] * 130
    df = table(spark, "words array<string>", [(words,), ([],), (None,)])
    hashes = df.select(F.transform("words", lambda word: F.xxhash64(word))).first()[0]

    def simhash(window):
        bits = [
            2 * sum(value >> bit & 1 for value in window) > len(window)
            for bit in range(64)
        ]
        return sum(is_set << bit for bit, is_set in enumerate(bits))

    actual = window_fingerprints(df, SIZE_CLASSES).drop("words").collect()
    assert to_multiset(
        (width, start, value % 2**64) for width, start, value in actual
    ) == to_multiset(
        (size_class.width, start, simhash(hashes[start : start + size_class.width]))
        for size_class in SIZE_CLASSES
        for start in range(0, len(words) - size_class.width + 1, size_class.stride)
    )


@pytest.mark.parametrize("radius", [3, 7])
def test_fingerprints_within_hamming_radius_share_a_block_key(spark, radius):
    rng = Random(radius)
    pairs = [
        (
            value - 2**63,
            (value ^ sum(1 << bit for bit in rng.sample(range(64), radius))) - 2**63,
        )
        for value in (rng.getrandbits(64) for _ in range(2000))
    ]
    keys_df = table(spark, "a bigint, b bigint", pairs).select(
        *[block_keys(F.col(name), F.lit(8)) for name in "ab"]
    )
    masks = block_flip_masks(radius)
    assert all(
        {key ^ mask for key in a for mask in masks} & set(b)
        for a, b in keys_df.collect()
    )


@pytest.mark.parametrize(
    "max_index_rows", [10**6, 200], ids=["one-part", "several-parts"]
)
def test_finds_items_of_every_size_at_every_offset(
    spark, written_plans, max_index_rows
):
    generator = TextGenerator(2)
    items = {
        length: generator.text(length)
        for length in (5, 10, 11, 14, 19, 30, 39, 63, 150)
    }
    cases = [(length, offset) for length in items for offset in range(33)]
    texts = [
        f"{generator.text(offset)} {items[length]} {generator.text(offset % 2)}"
        for length, offset in cases
    ]
    docs = documents(
        spark, enumerate([*texts, *(generator.text(200) for _ in range(20))])
    )
    matches_df = find_contamination(
        docs, benchmark(spark, items.items()), max_index_rows=max_index_rows
    )
    assert to_multiset(matches_df) == to_multiset(
        (n, length, offset, 1.0) for n, (length, offset) in enumerate(cases)
    )
    assert_native([*written_plans, get_physical_plan(matches_df)])


def test_near_duplicate_precision_and_recall_are_independent_of_index_limit(spark):
    def shingles(text):
        words = text.split()
        return set(zip(*(words[i:] for i in range(5))))

    generator = TextGenerator(4)
    items = [generator.text(40 + n % 23) for n in range(200)]
    edited_items = [generator.edited(item, 1) for item in items]
    similar_ids = {
        n
        for n, (left, right) in enumerate(
            zip(map(shingles, items), map(shingles, edited_items))
        )
        if 5 * len(left & right) >= 4 * len(left | right)
    }
    texts = [
        f"{generator.text(n % 37)} {item} {generator.text(9)}"
        for n, item in enumerate(edited_items)
    ]
    docs = documents(spark, enumerate(texts))
    benchmark_df = benchmark(spark, enumerate(items))
    large_index_matches, small_index_matches = (
        find_contamination(docs, benchmark_df, max_index_rows=limit).collect()
        for limit in (4_000_000, 100_000)
    )
    assert to_multiset(large_index_matches) == to_multiset(small_index_matches)
    assert all(
        row.doc_id == row.item_id and row.doc_id in similar_ids
        for row in large_index_matches
    )
    assert len(large_index_matches) >= 0.9 * len(similar_ids)


def test_handles_edge_cases_edits_and_shared_instructions(spark):
    generator = TextGenerator(3)
    item_text = generator.text(20)
    long_item_words = generator.words(70)
    instruction = generator.text(60)
    questions = [f"{instruction} {generator.text(5)}" for _ in range(10)]
    items = [
        (1, item_text),
        (2, item_text.upper()),
        (None, item_text),
        (3, " ".join(long_item_words)),
        (4, None),
        (5, "too short"),
    ]
    rows = [
        (1, f"{generator.text(40_000)}\n{item_text.replace(' ', ', ').title()}!"),
        (2, " ".join([*long_item_words[:68], "changed", *long_item_words[69:]])),
        (3, f"{instruction} {generator.text(5)}"),
        (4, " ".join(long_item_words[:35]) + " too short"),
        (5, None),
        (6, ""),
        (None, item_text),
        (None, item_text),
    ]
    docs = documents(spark, rows)
    matches_df = find_contamination(
        docs, benchmark(spark, [*items, *enumerate(questions, 10)])
    )
    exact_matches = [
        (doc_id, item_id, start, 1.0)
        for doc_id, start in ((1, 40_000), (None, 0))
        for item_id in (1, 2, None)
    ]
    assert to_multiset(matches_df) == to_multiset([*exact_matches, (2, 3, 0, 64 / 68)])
    clean_df = drop_contaminated_docs(docs, matches_df)
    assert clean_df.columns == docs.columns
    assert to_multiset(clean_df.select("doc_id")) == to_multiset(
        [(3,), (4,), (5,), (6,), (None,), (None,)]
    )


def test_empty_inputs_return_no_matches(spark):
    text = TextGenerator().text(20)
    assert (
        find_contamination(
            documents(spark, [(1, text)]), benchmark(spark, [])
        ).collect()
        == []
    )
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, text)])
        ).collect()
        == []
    )


def test_sample_documents_match_substring_search(spark, tables_dir):
    def read_normalized_texts(table_name):
        rows = read_table(spark, tables_dir, table_name).collect()
        return {
            row[0]: " ".join(["", *re.findall(r"[^\W_]+", row.text.lower()), ""])
            for row in rows
        }

    items = read_normalized_texts("benchmark").values()
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in read_normalized_texts("documents").items()
    ]
    actual_df = plans.find_benchmark_leaks(spark, tables_dir).select(
        "doc_id", "contaminated"
    )
    assert to_multiset(actual_df) == to_multiset(expected)
