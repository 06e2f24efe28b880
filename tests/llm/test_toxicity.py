"""Tests for the toxicity model's gradients, windowing and accuracy. The insults are made up."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakestage.llm import gru, plans
from lakestage.llm.toxicity import WINDOW_WORDS, Lexicon, ToxicityModel, Windows
from lakestage.sources.tables import read_table
from tests.llm.corpus import TextGenerator, documents

INSULTS = ("grumblewort", "snarfhead")


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    parameters = {
        name: value.astype(float)
        for name, value in gru.init_parameters(3, 2, rng).items()
    }
    inputs = rng.normal(size=(4, 2, 3))
    logit_grads = np.array([1.0, -2.0])
    inputs[:, :, -1] = 1
    inputs[3, 1] = 0
    parameter_grads, input_grads = gru.ForwardPass(
        parameters, inputs, recording=True
    ).gradients(logit_grads)
    pairs = [(parameters[name], parameter_grads[name]) for name in parameters] + [
        (inputs[:3], input_grads)
    ]
    for values, gradient in pairs:
        for index in np.ndindex(values.shape):
            baseline = gru.ForwardPass(parameters, inputs).logits @ logit_grads
            values[index] += 1e-7
            delta = gru.ForwardPass(parameters, inputs).logits @ logit_grads - baseline
            assert delta / 1e-7 == pytest.approx(gradient[index], abs=1e-4)


def test_logits_ignore_padding_but_depend_on_input_order():
    rng = np.random.default_rng(1)
    parameters = gru.init_parameters(3, 4, rng)
    inputs = rng.normal(size=(5, 1, 3))
    inputs[:, :, -1] = 1
    logit = gru.ForwardPass(parameters, inputs).logits
    assert gru.ForwardPass(
        parameters, np.vstack([inputs, 0 * inputs])
    ).logits == pytest.approx(logit)
    assert gru.ForwardPass(parameters, inputs[::-1]).logits != pytest.approx(logit)


@pytest.mark.parametrize("length", [0, 1, WINDOW_WORDS, WINDOW_WORDS + 1, 56, 57, 1000])
def test_windows_overlap_and_cover_every_word(length):
    lexicon = Lexicon(np.empty(0, np.uint64), np.zeros(1), np.zeros(1), 0.5)
    windows = [
        set(window) - {length}
        for window in Windows(pa.array(["w " * length]), lexicon).words.T
    ]
    assert set().union(*windows) == set(range(length))
    assert all(prev & curr and curr - prev for prev, curr in zip(windows, windows[1:]))


def test_detects_single_toxic_word_at_any_position(spark):
    generator = TextGenerator()

    def make_toxic_text(words_before, words_after):
        return f"{generator.text(words_before)} {generator.random.choice(INSULTS)} {generator.text(words_after)}"

    examples = [(n, make_toxic_text(n, 60 - n), 1) for n in range(60)]
    examples += [(n, generator.text(n), 0) for n in range(200)] + [
        (None, None, 1),
        (1, "unsure", None),
    ]
    model = ToxicityModel.fit(documents(spark, examples, "toxic int"))
    toxic = [
        make_toxic_text(30_000, 0),
        make_toxic_text(0, 0).upper(),
        make_toxic_text(31, 1),
    ]
    clean = [generator.text(30_000), None, "", "?!", "x" * 100_000]
    rows = [(1, text) for text in toxic] + [(None, text) for text in clean]
    scored = model.score(documents(spark, rows)).collect()
    assert [row.score > 0.7 for row in scored] == [doc_id == 1 for doc_id, _ in rows]
    assert all(0 <= row.score <= 1 and row.label == "theirs" for row in scored)
    assert model.score(documents(spark, [])).collect() == []


def test_empty_training_set_gives_neutral_scores(spark):
    model = ToxicityModel.fit(documents(spark, [], "toxic int"))
    scores = [
        row.score
        for row in model.score(
            documents(spark, [(1, "some words"), (2, None)])
        ).collect()
    ]
    assert scores == pytest.approx([0.5, 0.5], abs=0.19)


def test_held_out_accuracy_without_label_leakage(spark, tables_dir, tmp_path):
    labels_df = read_table(spark, tables_dir, "labels")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{tables_dir}/documents.parquet")
    results = (
        plans.score_toxicity(spark, str(tmp_path))
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (results.predicted == results.toxic).mean() > 0.93
    assert results.predicted[results.toxic == 1].mean() > 0.7
