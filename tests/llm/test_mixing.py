"""Tests for source mixing: water-filling targets and document sampling."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from lakestage.llm import plans
from lakestage.llm.mixing import Mixture
from tests.llm.corpus import TextGenerator, assert_native, documents, split_words
from tests.support import to_multiset, get_physical_plan


def exact_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([3, 1, 2])))
    targets = {}
    budget = Fraction(3, 2) * sum(sizes.values())
    while True:
        level = (budget - sum(targets.values())) / sum(weights.values())
        capped_sources = [
            source for source in weights if level * weights[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: level * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


@pytest.mark.usefixtures("as_on_large_data")
def test_meets_targets_with_full_epochs_and_sampled_remainder(
    spark, tmp_path, written_plans
):
    generator = TextGenerator()
    sources = ["hot"] * 8 + ["B", "a", "", "é", "￿", "🙂", None]
    rows = [
        (n, generator.text(n % 40), generator.random.choice(sources))
        for n in range(600)
    ]
    rows += [
        (600, None, "empty"),
        (601, "a\x0bb\xa0c", "a"),
        (602, generator.text(20_000), "long"),
    ]
    documents(spark, rows, "source string").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = plans.mix_sources(spark, str(tmp_path))
    decisions = {row.doc_id: row for row in result_df.collect()}
    by_source, sizes = defaultdict(list), Counter()
    for doc_id, text, source in rows:
        assert decisions[doc_id].size == len(split_words(text))
        by_source[source].append(decisions[doc_id])
        sizes[source] += decisions[doc_id].size
    for source, target in exact_targets(sizes).items():
        source_rows, epochs = by_source[source], target // max(sizes[source], 1)
        assert to_multiset(
            {(row.source_size, row.target) for row in source_rows}
        ) == to_multiset([(sizes[source], float(target))])
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert {row.copies for row in source_rows} <= {epochs, min(epochs + 1, 2)}
    assert_native([*written_plans, get_physical_plan(result_df)])


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    rows = [
        (n, "one two", "s", (9.0, 1.0, None, float("nan"))[n % 4]) for n in range(8000)
    ]
    docs = documents(spark, rows, "source string, worth double")
    samples = [
        to_multiset(
            Mixture(df, {"s": 1}, budget=0.05, quality=F.col("worth"))
            .documents()
            .select("doc_id")
        )
        for df in (docs, docs.repartition(7))
    ]
    assert samples[0] == samples[1]
    sample_counts = Counter(doc_id % 4 for (doc_id,) in samples[0])
    assert (sample_counts.total(), sample_counts[2], sample_counts[3]) == (400, 0, 0)
    assert sample_counts[0] == pytest.approx(357, abs=25)


def test_upsampling_repeats_whole_rows(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", None),
        (2, None, "x"),
        (3, "d", "unnamed"),
    ]
    docs = documents(spark, rows, "source string")
    mixed_df = Mixture(docs, {"x": 1, None: 1}, budget=9, max_epochs=3).documents()
    assert mixed_df.columns == docs.columns
    assert to_multiset(mixed_df) == to_multiset(
        docs.filter("source IS DISTINCT FROM 'unnamed'").collect() * 3
    )


def test_empty_input_returns_no_rows(spark):
    mixture = Mixture(documents(spark, [], "source string"), [1])
    assert mixture.decisions().collect() == mixture.documents().collect() == []
