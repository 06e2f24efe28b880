"""Test the tokenization and array helpers against pure Python equivalents."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lakestage.llm.arrays import lengths_to_offsets, pack, pack_ids, unpack, unpack_ids
from lakestage.llm.batches import pieces, iter_sorted_groups
from lakestage.llm.frames import balanced_sample
from lakestage.llm.shingles import shingle_sets
from lakestage.llm.tokens import ALPHANUMERIC, NOT_SPACE, Tokens
from tests.llm.corpus import split_words
from tests.support import to_multiset, table

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "b", "É", "é", "🙂", "=", "\0", " ", "\n", "\x0b", "\xa0", "x" * 31]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), max_size=5
)
thorough_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=150
)


@thorough_settings
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    tokens = Tokens.split(pa.array(["skipped", *texts], pa.string())[1:], NOT_SPACE)
    words = [word for text in texts for word in split_words(text)]
    assert tokens.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(words, tokens.hashes())))
        == len(set(words))
        == len(set(tokens.hashes()))
    )


@thorough_settings
@given(TEXTS)
def test_punctuation_is_tokenized_separately_with_code_point_offsets(texts):
    tokens = Tokens.split(
        pa.array(texts, pa.large_string()), ALPHANUMERIC, keep_signs=True
    )
    (rows, _), (starts, ends) = tokens.characters(
        np.array([tokens.starts, tokens.ends])
    )
    pattern = r"[A-Za-z0-9\x80-\U0010ffff]+|[^\x20\x09-\x0D]"
    assert list(zip(rows, starts, ends)) == [
        (row, *match.span())
        for row, text in enumerate(texts)
        for match in re.finditer(pattern, text or "")
    ]


@thorough_settings
@given(TEXTS, st.integers(1, 4))
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    shingles, offsets = shingle_sets(pa.array(texts, pa.string()), width)
    hashed = [set(shingles[start:end]) for start, end in pairwise(offsets)]
    expected = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in map(split_words, texts)
    ]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in expected for b in expected
    ]


def test_packed_lists_round_trip_after_slicing():
    values, offsets = unpack(
        pack(np.arange(6), lengths_to_offsets([1, 0, 3, 2]))[1:], np.int64
    )
    assert (values.tolist(), offsets.tolist()) == ([1, 2, 3, 4, 5], [0, 0, 3, 5])


@thorough_settings
@given(st.lists(st.lists(st.integers(0, 600) | st.integers(-(2**63), 2**63 - 1))))
def test_packed_ids_round_trip_after_reordering_lists(id_lists):
    columns = pack_ids(
        np.array(sum(id_lists, []), np.int64),
        lengths_to_offsets([len(ids) for ids in id_lists]),
    )
    assert unpack_ids(*[column[::-1] for column in columns]).tolist() == sum(
        id_lists[::-1], []
    )


def test_slices_cover_all_texts_and_groups_span_batches():
    texts = pa.array(["x" * size for size in (10, 5000, 0, 10, 900, 900)])
    assert (
        sum((texts[row_slice].to_pylist() for row_slice in pieces(texts, 1000)), [])
        == texts.to_pylist()
    )
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 1, 2], [2], [2, 3])]
    assert [len(group) for group in iter_sorted_groups(batches, ["key"])] == [2, 3, 1]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    rows = (
        [(f"common {n}", "a") for n in range(900)]
        + [("rare", "b")] * 3
        + [(None, "b"), ("x", None)]
    )
    examples_df = table(spark, "text string, label string", rows)
    sample_df = balanced_sample(examples_df, 100)
    assert to_multiset(sample_df.groupBy("label").count()) == to_multiset(
        [("a", 50), ("b", 1)]
    )
    assert to_multiset(sample_df) == to_multiset(
        balanced_sample(examples_df.repartition(7), 100)
    )
