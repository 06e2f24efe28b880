"""Tests that compare the array helpers with simple reference implementations."""

import numpy as np
import pyarrow as pa
import pytest

from lakestage.llm.arrays import (
    hash_columns,
    mix64,
    sort_with_order,
    compress_ints,
    decompress_ints,
)
from lakestage.llm.ngram_counts import TokenBlock
from lakestage.llm.tokens import NOT_SPACE, Tokens


@pytest.mark.parametrize("size", [0, 1, 5000])
@pytest.mark.parametrize("shift", [0, 30, 61])
def test_sort_is_stable_even_when_only_low_bits_differ(size, shift):
    high, low = np.random.default_rng(0).integers(8, size=(2, size), dtype=np.uint64)
    keys = high << np.uint64(shift) | low
    sorted_keys, order = sort_with_order(keys)
    assert sorted_keys.tolist() == sorted(keys.tolist())
    assert order.tolist() == np.argsort(keys, kind="stable").tolist()


def test_hash_is_independent_of_array_position():
    values = np.arange(50_000, dtype=np.uint64)
    sample = values[::997]
    assert (mix64(values)[::997] == mix64(sample)).all()
    assert (
        hash_columns([values, values])[::997] == hash_columns([sample, sample])
    ).all()


@pytest.mark.parametrize("values", [[], [0, 255], [256, 1], [2**40, 3, 2**62]])
def test_integer_compression_round_trips(values):
    assert decompress_ints(compress_ints(np.array(values, np.int64))).tolist() == values


def test_multi_chunk_token_block_matches_unchunked_tokenization():
    texts = pa.array(["one two three " * 30_000, None, "four", ""] * 3)
    tokens = Tokens.split(texts, NOT_SPACE)
    block = TokenBlock.of(texts, 3)
    assert np.array_equal(
        block.row, tokens.spaced(tokens.hashes().astype(np.uint32), 3)
    )
    assert np.array_equal(block.lengths, tokens.counts)
