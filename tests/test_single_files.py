"""Tests for reading single CSV files in parallel. The garbled strings are synthetic test data."""

import random
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakestage.plans.datasets import write_single_file
from lakestage.session import overridden
from lakestage.sources import csv_lines
from lakestage.sources.datasets import SOURCE_FILE
from tests.support import to_multiset, doses, write_raw_files, table

SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "4000"}


def test_arbitrary_text_round_trips_across_split_boundaries(spark, lake, monkeypatch):
    monkeypatch.setattr(csv_lines, "_LINES_PER_RUN", 7)
    rng = random.Random(5)
    chars = "\",\\\n\r \t#a\0\N{BYTE ORDER MARK}\uffffé🙂'"

    def generate_text():
        return "".join(rng.choices(chars, k=rng.randint(1, 6)))

    rows = [
        (generate_text(), datetime(2024, 3, 10, 2, 30, 0, 1), generate_text())
        for _ in range(1000)
    ]
    rows += [(None, None, None), ("a", None, 'a,t,b\r\n"\n\n' * 1000), rows[0]]
    dataset = lake.dataset("d", "texts")
    for _ in range(2):
        dataset.append(
            table(spark, "a string, t timestamp_ntz, b string", rows), single_file=True
        )
    with overridden(spark, SMALL_SPLIT_CONF):
        result = dataset.read_single_files()
    assert result.columns == ["a", "t", "b", SOURCE_FILE]
    assert to_multiset(result) == to_multiset(
        (*row, name) for row in rows for name in dataset.files()
    )


@pytest.mark.parametrize("content", ["b,a\n1,2\n", "a,b\n1,2,3\n", "a,b\n1\n"])
def test_read_fails_on_schema_mismatch(spark, lake, content):
    dataset = lake.dataset("d", "mixed")
    dataset.append(table(spark, "a int, b int", [(1, 2)]))
    with pytest.raises(PySparkException, match="other.csv does not fit"):
        write_raw_files(dataset, {"other.csv": content}).read_single_files().collect()


@pytest.mark.usefixtures("as_on_large_data")
def test_single_file_is_read_across_multiple_partitions(spark, tmp_path):
    records = [{"immunization_id": n, "remarks": "a\nb" * (n % 2)} for n in range(1000)]
    doses(spark, *records).write.parquet(f"{tmp_path}/immunizations.parquet")
    with overridden(spark, SMALL_SPLIT_CONF):
        rows_per_partition = to_multiset(
            write_single_file(spark, str(tmp_path)).select(F.spark_partition_id())
        )
    assert rows_per_partition.total() == 1000
    assert max(rows_per_partition.values()) <= 500
