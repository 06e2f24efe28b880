"""Tests for exact shard sizes and the distribution of the random shuffle."""

from collections import Counter
from math import comb
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakestage.llm import plans
from lakestage.llm.sharding import (
    MAX_CELLS,
    communication_matrix,
    sample_hypergeometric,
    receiver_sizes,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import assert_native, documents
from tests.support import to_multiset, get_physical_plan


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    histogram = Counter(sample_hypergeometric(5, 3, 6, rng) for _ in range(5000))
    expected = {
        count: comb(5, count) * comb(3, 6 - count) / comb(8, 6) for count in (3, 4, 5)
    }
    assert {
        count: frequency / 5000 for count, frequency in histogram.items()
    } == pytest.approx(expected, abs=0.02)
    large_population_samples = [
        sample_hypergeometric(10**10, 3 * 10**10, 10**6, rng) for _ in range(400)
    ]
    assert (
        np.mean(large_population_samples),
        np.std(large_population_samples),
    ) == pytest.approx((250_000, 433), abs=70)


def test_communication_matrix_has_exact_row_and_column_sums():
    sizes = [0, 7, 10**6, 1, 333]
    matrix = communication_matrix(
        sizes, receiver_sizes(sum(sizes), 6), np.random.default_rng(0)
    )
    assert matrix.min() >= 0 and matrix.sum(axis=1).tolist() == sizes
    assert matrix.sum(axis=0).tolist() == [166_724] * 3 + [166_723] * 3


@pytest.mark.usefixtures("as_on_large_data")
@pytest.mark.parametrize(
    "max_cells", [MAX_CELLS, 10], ids=["own-columns", "shared-columns"]
)
def test_shuffle_is_random_and_reproducible(spark, written_plans, max_cells):
    df = spark.range(20_003, numPartitions=5)
    sharded_df, same_seed_df, other_seed_df = (
        shuffle_into_shards(df, 4, seed, max_cells) for seed in (0, 0, 1)
    )
    assignments = sharded_df.orderBy("id").toPandas()
    assert to_multiset(zip(assignments.shard, assignments.slot)) == to_multiset(
        (n % 4, n // 4) for n in range(20_003)
    )
    assert assignments.corr().abs().to_numpy()[np.triu_indices(3, 1)].max() < 0.03
    assert (assignments.shard.diff() == 0).mean() == pytest.approx(0.25, abs=0.015)
    assert (assignments.slot.diff() > 0).mean() == pytest.approx(0.5, abs=0.015)
    assert (
        to_multiset(same_seed_df)
        == to_multiset(sharded_df)
        != to_multiset(other_seed_df)
    )
    assert_native([*written_plans, get_physical_plan(sharded_df)])


@pytest.mark.parametrize("shards", [13, 997, 1_000_000])
def test_high_shard_count_preserves_parallelism(spark, shards):
    df = spark.range(3001, numPartitions=6).withColumn("task", F.spark_partition_id())
    assignments = shuffle_into_shards(df, shards, max_cells=30).toPandas()
    assert (assignments.id.nunique(), assignments.task.nunique()) == (3001, 6)
    expected = [(n % shards, n // shards) for n in range(3001)]
    assert to_multiset(zip(assignments.shard, assignments.slot)) == to_multiset(
        expected
    )


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [(None, None), (1, ""), (2, "é🙂" * 100_000), *[(3, "copy")] * 40]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    sharded_df = plans.shard_documents(spark, str(tmp_path))
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(
        (doc_id, len(content) + 16, crc32(content), "rows", None)
        for doc_id, content in contents
    )
    assert to_multiset(sharded_df.select("shard", "slot")) == to_multiset(
        (n % 40, n // 40) for n in range(43)
    )


def test_shards_are_written_in_slot_order_with_all_columns(spark, tmp_path):
    docs = documents(spark, [(n, "text") for n in range(100)])
    sharded_df = shuffle_into_shards(docs, 3)
    assert sharded_df.columns == docs.columns
    assert to_multiset(sharded_df.drop("shard", "slot")) == to_multiset(
        docs.drop("shard", "slot")
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == [*range(33)]


def test_empty_input_returns_no_rows(spark):
    assert shuffle_into_shards(documents(spark, []), 3).collect() == []
