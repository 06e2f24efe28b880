"""End-to-end tests for the five-stage corpus pipeline."""

from collections import Counter

import corpus_pipeline
from lakestage.sources.scratch import materialize
from tests.llm.corpus import TextGenerator, documents
from tests.support import to_multiset, table

COLUMNS = "lang string, source string"


def write_benchmark(spark, folder, items):
    table(spark, "item_id bigint, text string", items).write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    generators = {name: TextGenerator(1, name) for name in ("aa", "bb")}
    clean = [
        (n, generators[lang].text(100), lang, lang)
        for n, lang in enumerate(["aa", "bb"] * 40)
    ]
    clean += [(80, generators["aa"].text(20_000), None, None)]
    item = generators["aa"].text(25)
    invalid = [
        (100, None, "aa", "aa"),
        (101, "", None, None),
        (102, "1 + 2", "bb", "bb"),
    ]
    duplicates = [
        (103, *clean[0][1:]),
        (104, generators["bb"].edited(clean[1][1], 1), "bb", "aa"),
    ]
    duplicates += [clean[2], (None, *clean[3][1:])]
    contaminated = [(105, f"{generators['aa'].text(70)} {item}", "aa", "aa")]
    write_benchmark(spark, tmp_path, [(1, item)])

    docs = documents(spark, clean + invalid + duplicates + contaminated, COLUMNS)
    columns, outputs = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == columns
        outputs.append(to_multiset(docs.filter("score = 'theirs'").select(columns[:4])))

    assert outputs[:3] == [
        to_multiset(clean + duplicates + contaminated),
        to_multiset(clean + contaminated),
        to_multiset(clean),
    ]
    assert outputs[3] == outputs[4]
    # With a 42,000-word budget, the first two sources each reach their 8,000-word cap.
    assert Counter(row[3] for row in outputs[3].elements()) == {
        "aa": 80,
        "bb": 80,
        None: 1,
    }
    assert to_multiset(docs.select("shard", "slot")) == to_multiset(
        (n % 40, n // 40) for n in range(161)
    )


def test_cli_writes_one_directory_per_shard(spark, tmp_path, monkeypatch, own_settings):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    documents(spark, enumerate("abc")).write.parquet(f"{tmp_path}/documents.parquet")
    corpus_pipeline.main(["--tables", str(tmp_path), "--output", f"{tmp_path}/shards"])
    shard_dirs = sorted(path.name for path in (tmp_path / "shards").glob("shard=*"))
    assert shard_dirs == ["shard=0", "shard=1", "shard=2"]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, [], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    write_benchmark(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
