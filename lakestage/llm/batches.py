"""Helpers for processing Arrow batches with NumPy in chunks of bounded size."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lakestage.llm.arrays import run_offsets

# Intermediate arrays are tens of times larger than the text and should roughly fit in CPU cache.
CHUNK_BYTES = 2**19
_BYTES_PER_ROW = 64


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package's location on the driver to the Python workers' ``PYTHONPATH``.

    This is sufficient in local mode. Remote executors must have the package installed.
    """
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def pieces(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of about ``chunk_bytes`` each, without splitting any text."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    for start, end in pairwise(run_offsets(np.cumsum(sizes) // chunk_bytes)):
        yield slice(start, end)


def apply_text_udf(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column in chunks, as an Arrow UDF.

    Nulls are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    """

    @F.arrow_udf(return_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in pieces(texts)])

    return apply_in_chunks(F.make_valid_utf8(F.coalesce("text", F.lit(""))))


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch for each run of consecutive rows with equal numeric ``keys``.

    The per-group overhead is far lower than a grouped UDF's, which matters when most are tiny.
    """

    def iter_runs() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy() for key in keys]
            for start, end in pairwise(run_offsets(*columns)):
                yield [column[start] for column in columns], batch[start:end]

    for _, group in groupby(iter_runs(), key=itemgetter(0)):
        yield pa.concat_batches([run for _, run in group])
