"""Language identification by kernel ridge regression with a string kernel.

The blended spectrum presence kernel counts the character n-grams, of all lengths up to a limit,
that two strings share (Ionescu et al., "String Kernels for Native Language Identification", 2016).
Each language is fitted one-vs-rest on kernel values at sampled landmarks (Nystroem approximation).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_offsets,
)
from lakestage.llm.batches import add_package_to_worker_path, apply_text_udf
from lakestage.llm.frames import balanced_sample, uniform

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_SEGMENTS_PER_PRODUCT = 32
# Inverse softmax temperature, needed because the regression outputs lie near 0 and 1.
_SHARPNESS = 10.0


@dataclass(frozen=True)
class SpectrumKernel:
    """The normalised presence kernel over hashed n-grams of 1 to ``longest_gram`` characters.

    A long text contains nearly every n-gram regardless of its language, so texts are split into
    segments of ``segment_chars`` characters and represented by the length-weighted segment mean.
    """

    longest_gram: int = 4
    feature_bits: int = 14
    segment_chars: int = 2000

    def presence(self, segments: Sequence[str]) -> np.ndarray:
        """Return a binary n-gram feature row per segment, with spaces marking its start and end."""
        padded = [
            f" {segment.lower()}{' ' * self.longest_gram}" for segment in segments
        ]
        lengths = np.array([len(segment) for segment in padded])
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        row_starts = lengths_to_parent_indices(lengths) << self.feature_bits
        # N-grams starting in the padding could cross into the next segment, so use a dummy row.
        padding_indices = lengths_to_offsets(lengths)[1:, None] - np.arange(
            1, self.longest_gram + 1
        )
        row_starts[padding_indices] = len(segments) << self.feature_bits

        features = np.zeros((len(segments) + 1) << self.feature_bits, np.float32)
        hashes = np.ones(len(code_points) - self.longest_gram, np.uint32)
        for offset in range(self.longest_gram):
            hashes ^= code_points[offset : offset + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
            features[
                row_starts[: len(hashes)]
                + (hashes >> np.uint32(32 - self.feature_bits))
            ] = 1
        return features.reshape(len(segments) + 1, -1)[:-1]

    def basis(self, landmarks: Sequence[str]) -> np.ndarray:
        """Return the matrix that projects a text's features to its landmark kernel values."""
        features = self.presence(landmarks)
        features /= np.sqrt(features.sum(axis=1, keepdims=True))
        return features.T

    def project(self, texts: Sequence[str], projection: np.ndarray) -> np.ndarray:
        """Multiply each full text's feature vector by the ``projection`` matrix."""
        chunks = [
            (row, text[start : start + self.segment_chars], len(text))
            for row, text in enumerate(texts)
            for start in range(0, len(text), self.segment_chars)
        ]
        ones = np.ones(len(projection), np.float32)
        projected = np.zeros((len(texts), projection.shape[1]))
        for offset in range(0, len(chunks), _SEGMENTS_PER_PRODUCT):
            rows, segments, text_lengths = zip(
                *chunks[offset : offset + _SEGMENTS_PER_PRODUCT]
            )
            features = self.presence(segments)
            weights = np.array([len(segment) for segment in segments]) / text_lengths
            products = (features @ projection) * (weights / np.sqrt(features @ ones))[
                :, None
            ]
            rows = np.array(rows)
            starts = run_offsets(rows)[:-1]
            projected[rows[starts]] += np.add.reduceat(products, starts)
        return projected


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted language classifier with one ``weights`` column per entry in ``languages``.

    The landmark coefficients are premultiplied with the landmark features, so scoring a batch takes
    a single matrix product regardless of the number of landmarks.
    """

    kernel: SpectrumKernel
    languages: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_examples: int = 6000,
        num_landmarks: int = 320,
        ridge: float = 0.03,
        kernel: SpectrumKernel = SpectrumKernel(),
    ) -> "LanguageIdentifier":
        """Train on the ``text`` and ``lang`` columns of at most ``max_examples`` documents.

        Examples and landmarks are split evenly across languages. Rows with a null language or no
        letters are dropped, and duplicates count once. Kernel values are computed on the executors;
        only those values and the landmarks (single segments) are collected to the driver.
        """
        add_package_to_worker_path(docs.sparkSession)
        sample_df = balanced_sample(
            docs.select("text", F.col("lang").alias("label")), max_examples
        )
        sample_df = sample_df.filter(F.col("text").rlike(_LETTER_PATTERN))
        languages = sorted(
            label for (label,) in sample_df.select("label").distinct().collect()
        )
        if not languages:
            return cls(kernel, (), np.empty((0, 0), np.float32))
        landmarks = _sample_segments(
            sample_df, max(num_landmarks // len(languages), 1), kernel.segment_chars
        )
        labels, features = _compute_kernel_matrix(sample_df, landmarks, kernel)

        basis = kernel.basis(landmarks)
        # Diagonal jitter keeps the system non-singular when two landmarks are identical.
        penalty = ridge * (basis.T @ basis + 1e-4 * np.eye(len(landmarks)))
        one_hot_labels = labels[:, None] == np.array(languages)
        coefficients = np.linalg.solve(
            features.T @ features + penalty, features.T @ one_hot_labels
        )
        return cls(kernel, tuple(languages), basis @ coefficients.astype(np.float32))

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on each row's full ``text``.

        Texts that are null or have no letters get ``und`` with score 0, as do all texts if the
        model has no languages. Ties go to the language that sorts first. No shuffle is required.
        """
        language, score = F.lit(UNDETERMINED), F.lit(0.0)
        if self.languages:
            prediction = apply_text_udf(
                self._best_language, "language string, score double"
            )
            has_letter = F.col("text").rlike(_LETTER_PATTERN)
            language = F.when(has_letter, prediction["language"]).otherwise(language)
            score = F.when(has_letter, prediction["score"]).otherwise(score)
        return docs.withColumns({"lang_pred": language, "score": score})

    def _best_language(self, texts: pa.Array) -> pa.Array:
        outputs = self.kernel.project(texts.to_pylist(), self.weights)
        odds = np.exp(_SHARPNESS * (outputs - outputs.max(axis=1, keepdims=True)))
        predicted = pa.array(self.languages).take(outputs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predicted, 1 / odds.sum(axis=1)], ["language", "score"]
        )


def _sample_segments(sample_df: DataFrame, per_language: int, length: int) -> list[str]:
    """Sample one segment from each of the first ``per_language`` documents of every language."""
    max_offset = F.greatest(F.length("text") - length, F.lit(0))
    start = (uniform("text", "label") * max_offset).cast("int") + 1
    segments_df = sample_df.filter(F.col("rank") <= per_language).select(
        F.substring("text", start, length)
    )
    return sorted(segment for (segment,) in segments_df.collect())


def _compute_kernel_matrix(
    sample_df: DataFrame, landmarks: list[str], kernel: SpectrumKernel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the example labels and the kernel matrix between examples and landmarks."""

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        basis = kernel.basis(landmarks)
        for batch in batches:
            values = pa.array(list(kernel.project(batch["text"].to_pylist(), basis)))
            yield batch.select(["label", "rank"]).append_column("values", values)

    df = sample_df.withColumn("text", F.make_valid_utf8("text"))
    table = df.mapInArrow(
        evaluate, "label string, rank int, values array<double>"
    ).toArrow()
    table = table.sort_by([("label", "ascending"), ("rank", "ascending")])
    return np.array(table["label"].to_pylist()), np.stack(table["values"].to_numpy())
