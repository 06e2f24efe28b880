"""Test the sharded n-gram model against an in-memory Kneser-Ney reference model."""

import math
from collections import Counter, defaultdict
from random import Random

import pytest

from lakestage.llm import plans
from lakestage.llm.perplexity import flag_low_perplexity, score_perplexity
from lakestage.sources.tables import read_table
from tests.llm.corpus import documents, split_words, with_conflicting_columns
from tests.support import to_multiset, table


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts = {
            order: Counter(ngram for text in texts for ngram in self.grams(text))
        }
        for length in range(order - 1, 0, -1):
            self.counts[length] = Counter(
                ngram[1:] for ngram in self.counts[length + 1]
            )
        self.followers = defaultdict(list)
        self.discounts = {}
        for length, counts in self.counts.items():
            for ngram, count in counts.items():
                self.followers[ngram[:-1]].append(count)
            n = Counter(counts.values())
            scale = n[1] / (n[1] + 2 * n[2])
            self.discounts[length] = [0] + [
                k - (k + 1) * scale * n[k + 1] / n[k] for k in (1, 2, 3)
            ]

    def grams(self, text):
        words = split_words(text)
        padded = [None] * (self.order - 1) + words + [None]
        return list(zip(*(padded[i:] for i in range(self.order)))) if words else []

    def chance(self, ngram):
        lower_order_prob = (
            self.chance(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.counts[1]) + 1)
        )
        next_word_counts = self.followers.get(ngram[:-1])
        count = self.counts[len(ngram)][ngram]
        if not next_word_counts:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        discounted_mass = sum(
            discounts[min(word_count, 3)] for word_count in next_word_counts
        )
        return (
            count - discounts[min(count, 3)] + discounted_mass * lower_order_prob
        ) / sum(next_word_counts)

    def perplexity(self, text):
        ngrams = self.grams(text)
        return (
            math.exp(
                -sum(math.log(self.chance(ngram)) for ngram in ngrams) / len(ngrams)
            )
            if ngrams
            else None
        )


def zipf_text(rng, length):
    return " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(length))


@pytest.mark.parametrize(("order", "waves"), [(2, 1), (3, 5), (4, 1)])
def test_perplexity_matches_reference_model(spark, order, waves):
    rng = Random(order)
    training_texts = [zipf_text(rng, n % 50) for n in range(300)] + [
        None,
        "W1 w2",
        "W1 w2",
    ]
    texts = [zipf_text(rng, n) for n in range(30)] + [
        None,
        " ",
        "never seen",
        zipf_text(rng, 5000),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, training_texts[9])]
    scored = score_perplexity(
        documents(spark, rows, "lang string"),
        documents(spark, enumerate(training_texts)),
        order,
        max_waves=waves,
        documents_per_wave=1,
    ).collect()
    model = ReferenceModel(training_texts, order)
    context = (None,) * (order - 2) + ("w1",)
    assert sum(
        model.chance(context + unigram) for unigram in [*model.counts[1], ("?",)]
    ) == pytest.approx(1)
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        expected = model.perplexity(dict(rows)[row.doc_id])
        assert row.perplexity == (expected and pytest.approx(expected, rel=1e-9))
    assert not [
        entry for entry in spark.catalog.listTables() if entry.name.startswith("ngram")
    ]


def test_handles_empty_and_single_row_inputs(spark):
    single_row_df, empty_df = (
        documents(spark, rows, "lang string") for rows in ([(1, "a b")], [])
    )
    assert to_multiset(
        flag_low_perplexity(score_perplexity(single_row_df, empty_df))
    ) == to_multiset([(1, None, 2, None, None, False)])
    assert score_perplexity(empty_df, single_row_df).collect() == []
    assert 1 < score_perplexity(single_row_df, single_row_df).first().perplexity < 2


def test_threshold_is_computed_per_language(spark):
    perplexities = {
        "a": [1.0, 2.0, 3.0, 4.0, None],
        "b": [100.0, 200.0, 200.0, 400.0],
        None: [7.0, 8.0],
    }
    rows = [(lang, value) for lang, values in perplexities.items() for value in values]
    flagged_df = flag_low_perplexity(
        with_conflicting_columns(table(spark, "lang string, perplexity double", rows)),
        quantile=0.5,
    )
    assert to_multiset(
        flagged_df.where("kept").select("lang", "perplexity")
    ) == to_multiset(
        [("a", 1.0), ("a", 2.0), ("b", 100.0), ("b", 200.0), ("b", 200.0), (None, 7.0)]
    )


def test_rejects_most_low_quality_sample_documents(spark, tables_dir):
    labels_df = read_table(spark, tables_dir, "labels")
    results = (
        plans.rate_fluency(spark, tables_dir)
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    assert results.groupby("lang").kept.mean().between(0.9, 0.92).all()
    assert results.kept[results.quality == 0].mean() < 0.4
