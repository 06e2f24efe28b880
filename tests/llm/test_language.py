"""Tests for language identification on synthetic languages and held-out sample documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakestage.llm import plans
from lakestage.llm.language import LanguageIdentifier, SpectrumKernel
from lakestage.sources.tables import read_table
from tests.llm.corpus import SYLLABLES, TextGenerator, documents
from tests.support import to_multiset


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def ngrams(text):
        padded = f" {text.lower()}   "
        return {
            padded[i : i + size] for i in range(len(text) + 1) for size in (1, 2, 3)
        }

    texts = ["banana", "Bandana ban", "ñ🙂"]
    kernel = SpectrumKernel(longest_gram=3, feature_bits=20)
    expected = [
        [
            len(ngrams(a) & ngrams(b)) / (len(ngrams(a)) * len(ngrams(b))) ** 0.5
            for b in texts
        ]
        for a in texts
    ]
    assert kernel.project(texts, kernel.basis(texts)) == pytest.approx(
        np.array(expected), abs=1e-6
    )


def test_handles_edge_cases_and_scores_full_text(spark):
    generators = {lang: TextGenerator(1, lang) for lang in SYLLABLES}
    examples = [
        (n, generator.text(30), lang)
        for lang, generator in generators.items()
        for n in range(25)
    ]
    examples += [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, "unlabelled", None),
        examples[0],
    ]
    identifier = LanguageIdentifier.fit(documents(spark, examples, "lang string"))
    assert identifier.languages == ("aa", "bb", "cc")

    mixed_text = generators["aa"].text(3000) + " " + generators["bb"].text(30_000)
    short_text = generators["cc"].text(2).upper()
    cases = [
        (1, mixed_text),
        (2, short_text),
        (2, short_text),
        (None, None),
        (4, ""),
        (5, "12 + 3 🙂"),
    ]
    predictions_df = identifier.identify(documents(spark, cases))
    assert to_multiset(
        predictions_df.select("doc_id", "lang_pred", F.round("score"), "row")
    ) == to_multiset(
        (doc_id, language, score, "theirs")
        for (doc_id, _), language, score in zip(
            cases, "bb cc cc und und und".split(), [1, 1, 1, 0, 0, 0]
        )
    )
    assert identifier.identify(documents(spark, [])).collect() == []


def test_empty_training_set_predicts_undetermined(spark):
    identifier = LanguageIdentifier.fit(documents(spark, [], "lang string"))
    predictions_df = identifier.identify(documents(spark, [(1, "words")]))
    assert to_multiset(predictions_df.select("lang_pred", "score")) == to_multiset(
        [("und", 0.0)]
    )


def test_held_out_accuracy_without_label_leakage(spark, tables_dir, tmp_path):
    docs = read_table(spark, tables_dir, "documents")
    corrupted_label = F.when(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, "xx"
    ).otherwise(F.col("lang"))
    docs.withColumn("lang", corrupted_label).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = (
        plans.identify_languages(spark, str(tmp_path)).join(docs, "doc_id").toPandas()
    )
    assert len(results) == docs.count() and results.score.between(0, 1).all()
    assert (results.lang == results.lang_pred)[results.held_out].mean() > 0.98
    assert "xx" not in set(results.lang_pred)
