"""Scoring documents for toxicity with a bidirectional GRU over overlapping windows of words.

A word enters the network through its own embedding, through the embeddings of its character
trigrams, and through how one-sidedly it occurs in toxic documents. A document is as toxic as its
worst window. Labels belong to documents, so training alternates between finding each example's
worst window, on the executors, and fitting the network to those windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.llm import gru
from lakestage.llm.arrays import (
    hash_columns,
    lookup_positions,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from lakestage.llm.batches import add_package_to_worker_path, apply_text_udf, pieces
from lakestage.llm.frames import balanced_sample
from lakestage.llm.tokens import ALPHANUMERIC, Tokens

WINDOW_WORDS = 32
STRIDE_WORDS = 24
MAX_VOCABULARY = 50_000

_EMBEDDING_DIM = 4
_TRIGRAM_BITS = 13
_INFERENCE_BATCH_SIZE = 2048
_TRAINING_BATCH_SIZE = 128
# A rarer word shares the embedding of unknown words, since its own would only memorise.
_MIN_EMBEDDING_DOC_FREQUENCY = 10
# The share of the documents with a truly offensive word that are expected to be labelled clean.
_LEAKAGE = 0.02
_WORD_NORMALIZATION_TABLE = bytes(
    byte if kept else 0 for byte, kept in enumerate(ALPHANUMERIC)
).lower()


@dataclass(frozen=True)
class Lexicon:
    """For the hashes in ``words``, how many ``toxic`` and ``clean`` examples hold them.

    The counts start with a zero for unknown words.
    """

    words: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    toxic_share: float

    def evidence(
        self, entries: np.ndarray, own_labels: np.ndarray | None
    ) -> np.ndarray:
        """How strongly the counts say that a word is offensive. A single example says nothing.

        For the words of training examples, ``own_labels`` takes the example itself out of the
        counts. The network thus learns how far to trust them on texts that were not counted.
        """
        toxic = self.toxic[entries]
        clean = self.clean[entries]
        if own_labels is not None:
            toxic = toxic - own_labels
            clean = np.maximum(clean - (1 - own_labels), 0)
        for_toxic, for_clean = _log_odds(self.toxic_share)
        return np.log1p(np.maximum((toxic - 1) * for_toxic + clean * for_clean, 0) / 4)


class Windows:
    """All windows of some texts. A text without words has one window, of padding only.

    ``words[step, window]`` is a token's number, or the number of tokens for padding. The windows
    of text ``i`` are those from ``offsets[i]`` to ``offsets[i + 1]``.
    """

    def __init__(
        self, texts: pa.Array, lexicon: Lexicon, labels: np.ndarray | None = None
    ):
        self._tokens = tokens = Tokens.split(texts, ALPHANUMERIC)
        counts = 1 + np.maximum(-((WINDOW_WORDS - tokens.counts) // STRIDE_WORDS), 0)
        self.offsets = lengths_to_offsets(counts)
        owners = lengths_to_parent_indices(counts)
        self._firsts = tokens.offsets[owners] + STRIDE_WORDS * concat_ranges(
            0 * counts, counts
        )
        self._ends = np.minimum(self._firsts + WINDOW_WORDS, tokens.offsets[owners + 1])
        self.words = self._firsts + np.arange(WINDOW_WORDS)[:, None]
        self.words[self.words >= self._ends] = len(tokens.starts)

        encoded = pa.array(tokens.hashes()).dictionary_encode()
        self._forms = encoded.indices.to_numpy()
        entries = lookup_positions(encoded.dictionary.to_numpy(), lexicon.words)
        holders = lexicon.toxic[entries] + lexicon.clean[entries]
        self._embedded = np.where(holders >= _MIN_EMBEDDING_DOC_FREQUENCY, entries, 0)
        own_labels = None if labels is None else np.repeat(labels, tokens.counts)
        self.evidence = np.append(lexicon.evidence(entries[self._forms], own_labels), 0)

        specimens = np.empty(len(entries), np.int64)
        specimens[self._forms] = np.arange(len(self._forms))
        self._lengths = (tokens.ends - tokens.starts)[specimens]
        letters = b"\0" + tokens.data.translate(_WORD_NORMALIZATION_TABLE) + b"\0\0"
        around = np.ndarray(len(tokens.data), "<u4", letters, strides=(1,))
        trigrams = (
            around[concat_ranges(tokens.starts[specimens], self._lengths)] & 0xFFFFFF
        )
        self._trigrams = (
            trigrams * np.uint32(0x9E3779B1) >> 32 - _TRIGRAM_BITS
        ).astype(np.intp)

    def features(self, parameters: gru.Parameters) -> np.ndarray:
        """The network's input for each token, followed by a row of zeros for padding."""
        by_form = np.ones((len(self._lengths) + 1, 2 * _EMBEDDING_DIM + 2), np.float32)
        by_form[:-1, :_EMBEDDING_DIM] = parameters["words"][self._embedded]
        spelled = parameters["trigrams"].T.take(self._trigrams, axis=1)
        spelled = np.add.reduceat(
            spelled, lengths_to_offsets(self._lengths)[:-1], axis=1
        )
        by_form[:-1, _EMBEDDING_DIM:-2] = (spelled / self._lengths).T
        by_form[-1] = 0
        features = by_form.take(np.append(self._forms, -1), axis=0)
        features[:, -2] = self.evidence
        return features

    def gradients(
        self, parameters: gru.Parameters, by_input: np.ndarray
    ) -> gru.Parameters:
        """Carry the gradient at the inputs of all windows on to the two tables of embeddings."""
        by_form = np.zeros((len(self._lengths) + 1, by_input.shape[-1]), np.float32)
        np.add.at(by_form, np.append(self._forms, -1)[self.words], by_input)
        by_spelling = by_form[:-1, _EMBEDDING_DIM:-2] / self._lengths[:, None].astype(
            np.float32
        )
        tables = {
            name: np.zeros_like(parameters[name]) for name in ("words", "trigrams")
        }
        np.add.at(tables["words"], self._embedded, by_form[:-1, :_EMBEDDING_DIM])
        np.add.at(
            tables["trigrams"],
            self._trigrams,
            np.repeat(by_spelling, self._lengths, axis=0),
        )
        return tables

    def passage(self, window: int) -> str:
        """The text of a window."""
        first = self._firsts[window]
        end = self._ends[window]
        tokens = self._tokens
        if end == first:
            return ""
        return tokens.data[tokens.starts[first] : tokens.ends[end - 1]].decode()


@dataclass(frozen=True)
class ToxicityModel:
    """A ``lexicon`` and the ``parameters`` of the network and its embeddings."""

    lexicon: Lexicon
    parameters: gru.Parameters

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_examples: int = 8000,
        units: int = 8,
        passes: int = 2,
        steps_per_pass: int = 120,
        seed: int = 0,
    ) -> "ToxicityModel":
        """Learn from the whole ``text`` and the ``toxic`` flag of at most ``max_examples`` rows.

        Rows with a null are left out and copies count once. Only word counts and one window per
        example and pass are collected. Without examples every text scores about one half, and
        with only one class every text leans to it.
        """
        add_package_to_worker_path(docs.sparkSession)
        label = F.col("toxic").cast("boolean").cast("int")
        sample = balanced_sample(
            docs.select("text", label.alias("label")), max_examples
        )
        sample = sample.withColumn("text", F.make_valid_utf8("text"))
        lexicon = _build_lexicon(sample)
        random = np.random.default_rng(seed)
        parameters = gru.init_parameters(2 * _EMBEDDING_DIM + 2, units, random)
        rates = dict.fromkeys(parameters, 0.03)
        for name, rows in (
            ("words", len(lexicon.toxic)),
            ("trigrams", 2**_TRIGRAM_BITS),
        ):
            parameters[name] = np.float32(
                random.normal(0, 0.01, (rows, _EMBEDDING_DIM))
            )
            rates[name] = 0.0005

        model = cls(lexicon, parameters)
        optimiser = gru.Adam(parameters, rates)
        examples = model._worst_windows(sample, trained=False)
        for done in range(passes if len(examples) else 0):
            if done:
                examples = pa.concat_tables(
                    [examples, model._worst_windows(sample, trained=True)]
                )
            for _ in range(steps_per_pass):
                batch = examples.take(
                    random.integers(len(examples), size=_TRAINING_BATCH_SIZE)
                )
                optimiser.step(model._gradients(batch))
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1: the highest among all windows of the whole ``text``.

        A null text scores like an empty one, which gets the network's bias. Nothing is shuffled.
        """

        def highest(texts: pa.Array) -> pa.Array:
            windows = Windows(texts, self.lexicon)
            logits = np.maximum.reduceat(self._logits(windows), windows.offsets[:-1])
            return pa.array(gru.sigmoid(logits.astype(np.float64)))

        return docs.withColumn("score", apply_text_udf(highest, "double"))

    def _logits(self, windows: Windows) -> np.ndarray:
        features = windows.features(self.parameters)
        parts = np.array_split(
            windows.words, windows.offsets[-1] // _INFERENCE_BATCH_SIZE + 1, axis=1
        )
        passes = (
            gru.ForwardPass(self.parameters, features.take(part, axis=0))
            for part in parts
        )
        return np.concatenate([each.logits for each in passes])

    def _gradients(self, examples: pa.Table) -> gru.Parameters:
        """Of the mean cross-entropy of examples that are one window each."""
        labels = examples["label"].to_numpy()
        windows = Windows(examples["text"].combine_chunks(), self.lexicon, labels)
        inputs = windows.features(self.parameters)[windows.words]
        run = gru.ForwardPass(self.parameters, inputs, recording=True)
        by_logit = np.float32(gru.sigmoid(run.logits) - labels) / len(labels)
        by_parameter, by_input = run.gradients(by_logit)
        return by_parameter | windows.gradients(self.parameters, by_input)

    def _worst_windows(self, sample: DataFrame, trained: bool) -> pa.Table:
        """Each example's most suspect window: by the network, or before training by the counts."""

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in (
                batch[piece] for batch in batches for piece in pieces(batch["text"])
            ):
                windows = Windows(rows["text"], self.lexicon, rows["label"].to_numpy())
                if trained:
                    suspicion = self._logits(windows)
                else:
                    suspicion = (windows.evidence[windows.words] ** 3).sum(axis=0)
                ranked = np.lexsort(
                    (-suspicion, lengths_to_parent_indices(np.diff(windows.offsets)))
                )
                passages = [
                    windows.passage(window) for window in ranked[windows.offsets[:-1]]
                ]
                yield rows.set_column(0, "text", pa.array(passages, rows["text"].type))

        found = sample.mapInArrow(find, sample.schema).toArrow()
        return found.sort_by([("label", "ascending"), ("rank", "ascending")])


def _log_odds(toxic_share: float) -> tuple[float, float]:
    """What one toxic and one clean holder say for a word being offensive rather than neutral."""
    return log((1 - _LEAKAGE) / toxic_share), log(_LEAKAGE / (1 - toxic_share))


def _build_lexicon(sample: DataFrame) -> Lexicon:
    """Count the examples that hold each word, and keep the telling and the frequent words.

    A word between the same two neighbours is credited to one example only. Otherwise a toxic text
    with many near copies would make all its rare words look offensive.
    """

    def in_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[piece] for batch in batches for piece in pieces(batch["text"])
        ):
            tokens = Tokens.split(rows["text"], ALPHANUMERIC)
            words = tokens.spaced(tokens.hashes(), gap=1)
            places = tokens.places(gap=1)
            contexts = hash_columns([words[places - 1], words[places + 1]])
            holders = rows.select(["label", "rank"]).take(
                lengths_to_parent_indices(tokens.counts)
            )
            holders = holders.append_column(
                "word", pa.array(words[places].view(np.int64))
            )
            yield holders.append_column("context", pa.array(contexts.view(np.int64)))

    toxic_examples, examples = sample.agg(
        F.count_if(F.col("label") == 1), F.count("*")
    ).first()
    toxic_share = min((toxic_examples + 1) / (examples + 2), 0.9)
    for_toxic, for_clean = _log_odds(toxic_share)
    toxic, clean = F.col("toxic"), F.col("clean")
    # The most that a word can weigh, which it does in a clean example that holds it.
    evidence = (toxic - 1) * for_toxic + F.greatest(clean - 1, F.lit(0)) * for_clean
    table = (
        sample.mapInArrow(in_context, "label int, rank int, word long, context long")
        .groupBy("word", "label", "context")
        .agg(F.min("rank").alias("rank"))
        .select("word", "label", "rank")
        .distinct()
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .filter((evidence > 0) | (toxic + clean >= _MIN_EMBEDDING_DOC_FREQUENCY))
        .orderBy(F.greatest(evidence, F.log(toxic + clean)).desc(), "word")
        .limit(MAX_VOCABULARY)
        .toArrow()
    )
    counts = [
        np.float32(np.append(0, table[name].to_numpy())) for name in ("toxic", "clean")
    ]
    return Lexicon(table["word"].to_numpy().view(np.uint64), *counts, toxic_share)
