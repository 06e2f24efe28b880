"""Tests for the CRF tagger (against brute force) and secret scanner. All credentials are fake."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest

from lakestage.llm import plans
from lakestage.llm.crf import OUTSIDE, ChainTagger, viterbi
from tests.llm.corpus import TextGenerator, documents

HEX = "0123456789abcdef" * 2


def path_score(path, scores, transitions):
    return (
        sum(scores[i, tag] for i, tag in enumerate(path))
        + transitions[path[:-1], path[1:]].sum()
    )


def best_path(scores, transitions):
    """Find the highest-scoring tag sequence between two OUTSIDE tags by exhaustive search."""
    padded = np.vstack([np.zeros(3), scores, np.zeros(3)])
    paths = [
        [OUTSIDE, *tags, OUTSIDE] for tags in product(range(3), repeat=len(scores))
    ]
    return max(paths, key=lambda path: path_score(path, padded, transitions))[1:-1]


@pytest.mark.parametrize("length", range(8))
def test_decoding_finds_the_best_path(length):
    rng = np.random.default_rng(length)
    for _ in range(5):
        tagger = ChainTagger(
            np.float32(rng.normal(-1, 4, (length, 2))), rng.normal(size=(3, 3))
        )
        scores = np.column_stack([np.zeros(length), tagger.weights])
        expected = best_path(scores, tagger.transitions)
        assert viterbi(scores, tagger.transitions).tolist() == expected
        assert (
            tagger.decode(np.arange(length)[None], np.ones(length, bool)).tolist()
            == expected
        )


def test_log_likelihood_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    tagger = ChainTagger(rng.normal(size=(3, 2)), rng.normal(size=(3, 3)))
    features = rng.integers(3, size=(2, 4, 1))
    tags = np.array([[0], [1], [2], [0]])

    def log_likelihood():
        scores = np.column_stack([np.zeros(4), tagger.emissions(features)[:, 0]])
        path_scores = [
            path_score(list(path), scores, tagger.transitions)
            for path in product(range(3), repeat=4)
        ]
        return path_score(tags[:, 0], scores, tagger.transitions) - np.logaddexp.reduce(
            path_scores
        )

    for values, gradient in zip(
        (tagger.weights, tagger.transitions), tagger.gradients(features, tags)
    ):
        for index in np.ndindex(values.shape):
            baseline = log_likelihood()
            values[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )


def rule_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        (f"(?ai){assignment_pattern}", 2, 8),
        ("AKIA[A-Z0-9]+", 0, 16),
        ("[0-9a-f]+", 0, 32),
    ]
    spans = [
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [
        f"{('assign', 'access', 'hex')[rule_index]}:{start}:{end}"
        for start, rule_index, end in sorted(spans)
    ]


def test_regex_rules_handle_edge_case_rows(spark, tmp_path):
    texts = [
        None,
        "",
        f'🙂é API_KEY\' :  "{HEX}" g{HEX[1:]}',
        "token=token=abc secret=short paſſword=12345678 api\N{KELVIN SIGN}ey=12345678",
        "xAKIA" + "A1" * 6 + " AKIA" + "B" * 11,
        TextGenerator().text(50_000) + " Passwd=abcd/efg+h",
    ]
    rows = [*enumerate(texts), (2, texts[2]), (None, texts[4])]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    scanned = plans.scan_secrets(spark, str(tmp_path)).collect()
    assert len(scanned) == len(rows)
    for row in scanned:
        expected = rule_spans(dict(rows)[row.doc_id])
        serialized = ",".join(expected)
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        assert row[1:4] == tuple(
            serialized.count(kind) for kind in ("assign", "access", "hex")
        )
        assert [
            span for span in row.spans.split(",") if span and "crf" not in span
        ] == expected
