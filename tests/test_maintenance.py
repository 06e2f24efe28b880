"""Tests for merging, refreshing, repairing, purging and exporting silver datasets."""

from datetime import datetime
from itertools import permutations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakestage import Dataset, Lake, registry
from lakestage.jobs import partitions
from lakestage.jobs.exports import export_by_county
from lakestage.jobs.maintenance import compact, purge, deduplicate_dataset
from lakestage.jobs.merging import KEY_BUCKET, CurrentDoses, upsert_latest
from lakestage.session import overridden
from lakestage.sources.datasets import SOURCE_FILE
from lakestage.sources.formats import CSV, PARQUET
from lakestage.sources.storage import Storage
from tests.support import to_multiset, read_file_contents, doses, parse_csv, table


def make_record_version(day, remarks, immunization_id=1):
    received_at = datetime(2024, 1, day)
    return {
        "immunization_id": immunization_id,
        "received_at": received_at,
        "remarks": remarks,
    }


def test_upsert_reads_and_rewrites_only_affected_buckets(spark, lake, written_plans):
    dataset = lake.dataset("d", "keyed", PARQUET, KEY_BUCKET)
    keys = range(10_000, 50_000, 1000)
    upsert_latest(
        dataset, table(spark, "k int, v int", [(k, 1) for k in keys]), ["k"], ["v"]
    )
    files_before = set(dataset.files())
    updates = table(spark, "k int, v int", [(48_000, 0), (49_000, 2), (49_001, 1)])
    upsert_latest(dataset, updates, ["k"], ["v"])
    assert (len(files_before), len(files_before - set(dataset.files()))) == (4, 1)
    assert "PartitionFilters: [isnotnull(key_bucket" in written_plans[-1]
    expected = [(k, 2 if k == 49_000 else 1) for k in (*keys, 49_001)]
    assert to_multiset(dataset.read().select("k", "v")) == to_multiset(expected)


@pytest.mark.usefixtures("as_on_large_data")
def test_upsert_shuffles_existing_rows_once(spark, lake, written_plans):
    dataset = lake.dataset("d", "keyed", PARQUET, KEY_BUCKET)
    for rows in (
        [(1, 5), (2, 1), (None, 1)],
        [(1, 2), (2, 2), (2, 3), (None, 2), (70_000, 1)],
    ):
        upsert_latest(dataset, table(spark, "k int, v int", rows), ["k"], ["v"])
    plan_above_scan = written_plans[-1].partition("FileScan")[0]
    assert plan_above_scan.count("Exchange") == 1
    assert to_multiset(dataset.read().select("k", "v")) == to_multiset(
        [(1, 5), (2, 3), (None, 2), (70_000, 1)]
    )


def test_upsert_reads_existing_rows_once(spark, lake, monkeypatch):
    dataset = lake.dataset("d", "keyed", PARQUET, KEY_BUCKET)
    upsert_latest(
        dataset, spark.range(100).selectExpr("id AS k", "1 AS v"), ["k"], ["v"]
    )
    rows_read = spark.sparkContext.accumulator(0)
    original_read = Dataset.read

    @F.udf("int")
    def count_reads(value):
        rows_read.add(1)
        return value

    monkeypatch.setattr(
        Dataset,
        "read",
        lambda self: original_read(self).withColumn("v", count_reads("v")),
    )
    assert (
        upsert_latest(dataset, table(spark, "k bigint, v int", [(7, 2)]), ["k"], ["v"])
        == 100
    )
    assert rows_read.value == 100


@pytest.mark.parametrize("crowded", ["stored", "delivered"])
def test_upsert_splits_skewed_bucket_evenly_without_splitting_small_ones(
    spark, lake, crowded
):
    dataset = lake.dataset("d", "keyed", PARQUET, KEY_BUCKET)
    sparse = spark.range(1, 21).selectExpr("id * 10000 AS site", "id AS k", "1 AS v")
    dense = spark.range(20_000).selectExpr("0L AS site", "id AS k", "1 AS v")
    batches = [sparse.union(dense), sparse.union(dense.filter("k = 0"))]
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        for batch in batches if crowded == "stored" else reversed(batches):
            upsert_latest(dataset, batch, ["site", "k"], ["v"])
    rows_per_file = to_multiset(dataset.read_located().select(SOURCE_FILE))
    assert max(rows_per_file.values()) < 20_000 / 4
    assert len(rows_per_file) < 21 + 10
    assert to_multiset(dataset.read().drop(KEY_BUCKET)) == to_multiset(batches[0])


@pytest.mark.parametrize(
    ("key_type", "delivered", "expected"),
    [
        ("int", [], [(None, 1, "a"), (1, 1, None), (70_000, 1, "")]),
        (
            "int",
            [
                (None, 1, "b"),
                (None, 1, "b"),
                (1, None, "z"),
                (70_000, 1, None),
                (2, None, None),
            ],
            [(None, 1, "b"), (1, 1, None), (2, None, None), (70_000, 1, "")],
        ),
        ("double", [(1.0, 2, "c")], [(None, 1, "a"), (1.0, 2, "c"), (70_000.0, 1, "")]),
        (
            "string",
            [("", 1, "d"), ("1", 2, "c")],
            [(None, 1, "a"), ("", 1, "d"), ("1", 2, "c"), ("70000", 1, "")],
        ),
    ],
    ids=["empty", "nulls and repeats", "keys become doubles", "keys become text"],
)
def test_upsert_keeps_one_row_per_key_in_edge_cases(
    spark, lake, key_type, delivered, expected
):
    dataset = lake.dataset("d", "keyed", PARQUET, KEY_BUCKET)
    existing_rows = [(None, 1, "a"), (1, 1, None), (1, 1, None), (70_000, 1, "")]
    upsert_latest(
        dataset, table(spark, "k int, v int, note string", existing_rows), ["k"], ["v"]
    )
    updates = table(spark, f"k {key_type}, v int, note string", delivered)
    with overridden(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        upsert_latest(dataset, updates, ["k"], ["v"])
    assert dataset.read().columns == ["k", "v", "note", KEY_BUCKET]
    assert to_multiset(dataset.read().drop(KEY_BUCKET)) == to_multiset(expected)


@pytest.mark.parametrize("job", ["compact", "purge", "merge"])
def test_rename_count_is_independent_of_file_count(spark, lake, monkeypatch, job):
    move_calls = []
    original_move = Storage.move
    monkeypatch.setattr(
        Storage, "move", lambda *args: (move_calls.append(args), original_move(*args))
    )

    def count_renames(num_files):
        df = spark.range(num_files, numPartitions=num_files).selectExpr(
            "id AS k", "1 AS v"
        )
        dataset = lake.dataset("d", f"of{num_files}")
        if job == "merge":
            dataset = lake.dataset("d", f"of{num_files}", PARQUET, KEY_BUCKET)
            with overridden(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
                upsert_latest(dataset, df, ["k"], ["v"])
        else:
            dataset.append(df)
        assert len(dataset.files()) == num_files
        move_calls.clear()
        {
            "compact": lambda: compact(dataset),
            "purge": lambda: purge(dataset, df.select("k")),
            "merge": lambda: upsert_latest(dataset, df, ["k"], ["v"]),
        }[job]()
        return len(move_calls)

    assert count_renames(2) == count_renames(24)


@pytest.mark.usefixtures("as_on_large_data")
@pytest.mark.parametrize("file_format", [CSV, PARQUET], ids=["csv", "parquet"])
def test_upsert_adds_new_columns(spark, lake, file_format):
    dataset = lake.dataset("d", "keyed", file_format)
    upsert_latest(dataset, table(spark, "k int, v int", [(1, 1), (2, 1)]), ["k"], ["v"])
    upsert_latest(
        dataset,
        table(spark, "note string, v int, k int", [("new", 2, 2)]),
        ["k"],
        ["v"],
    )
    assert to_multiset(dataset.read()) == to_multiset([(1, 1, None), (2, 2, "new")])


def test_upsert_breaks_ties_by_target_column_order(spark, lake):
    dataset = lake.dataset("d", "keyed", PARQUET)
    upsert_latest(
        dataset,
        table(spark, "k int, v int, a int, b int", [(1, 0, 0, 0)]),
        ["k"],
        ["v"],
    )
    tied_updates = table(
        spark, "k int, v int, b int, a int", [(1, 1, 9, 1), (1, 1, 1, 9)]
    )
    upsert_latest(dataset, tied_updates, ["k"], ["v"])
    assert dataset.read().first().asDict() == {"k": 1, "v": 1, "a": 9, "b": 1}


def test_merge_is_idempotent_and_order_independent(spark, tmp_path):
    batches = {
        "tie": [make_record_version(2, "b"), make_record_version(1, "lost id", None)],
        "lesser tie and stale": [
            make_record_version(2, "a"),
            make_record_version(1, "stale"),
        ],
    }
    for index, order in enumerate(permutations(batches)):
        current = CurrentDoses.in_lake(Lake(spark, str(tmp_path / str(index))))
        current.load(doses(spark, make_record_version(2, "z")))
        for name in [*order, order[0]]:
            current.merge(doses(spark, *batches[name]), name)
        assert to_multiset(current.read().select("remarks")) == to_multiset([("b",)])
        quarantined = current.unidentified.read().select("remarks", "delivery")
        assert to_multiset(quarantined) == to_multiset([("lost id", "tie")])


def test_failed_merge_preserves_previous_version(spark, lake):
    current = CurrentDoses.in_lake(lake)
    current.load(doses(spark, make_record_version(1, "old")))
    updates = doses(spark, make_record_version(2, "new")).repartition(2)
    with pytest.raises(PySparkException):
        current.merge(
            updates.withColumn("remarks", F.raise_error("no").cast("string")), "broken"
        )
    assert to_multiset(current.read().select("remarks")) == to_multiset([("old",)])


def test_refresh_rewrites_only_affected_months_and_is_idempotent(spark, lake):
    existing = doses(
        spark, {"vaccination_date": "2024-01-05"}, {"vaccination_date": "02/05/2024"}
    )
    updates = doses(
        spark, {"vaccination_date": "2024-02-06"}, {"vaccination_date": "2024-02-30"}
    )
    silver = lake.dataset("d", "silver", partition_by=partitions.MONTH)
    partitions.write_by_month(existing, silver)
    january_files = {
        name for name in silver.files() if name.startswith("month=2024-01/")
    }
    for _ in range(2):
        rewritten = partitions.refresh_months(existing, updates, silver)
        summary = partitions.summarize_months(silver, rewritten)
        assert to_multiset(
            summary.select("month", "records", "rewritten")
        ) == to_multiset(
            [("2024-01", 1, False), ("2024-02", 2, True), ("unknown", 1, True)]
        )
        assert january_files and january_files < set(silver.files())


def test_deduplicate_repairs_double_append_in_place(spark, lake):
    versions = doses(
        spark,
        make_record_version(1, None),
        make_record_version(1, "a"),
        make_record_version(1, "A"),
    )
    staged = registry.STAGING_RULES.stage(versions)
    silver = lake.dataset("d", "silver")
    silver.append(staged)
    silver.append(staged)
    assert (deduplicate_dataset(silver), deduplicate_dataset(silver)) == (3, 3)
    assert to_multiset(silver.read()) == to_multiset(staged)


@pytest.mark.parametrize(("partition_by", "spared_files"), [(None, 0), ("site", 1)])
def test_purge_hard_deletes_rows_and_skips_unaffected_partitions(
    spark, lake, partition_by, spared_files
):
    dataset = lake.dataset("d", "silver", partition_by=partition_by)
    retained_rows = [("kept", None, "a"), ("untouched", 2, "b")]
    all_rows = [*retained_rows, ("secret", 1, "a"), ("secret", 1, "c: emptied")]
    dataset.append(
        table(spark, "note string, client_id int, site string", all_rows).coalesce(1)
    )
    files_before = set(dataset.files())
    keys = table(spark, "client_id int", [(1,), (1,), (None,)])
    assert (purge(dataset, keys), purge(dataset, keys)) == (2, 0)
    assert to_multiset(dataset.read()) == to_multiset(retained_rows)
    assert len(files_before & set(dataset.files())) == spared_files
    assert not any(
        b"secret" in content for content in read_file_contents(dataset).values()
    )


def test_export_writes_one_file_per_county_inside_output_dir(spark, lake):
    counties = ["../..", "a/b", "A/B", "a b", "a/b", None, "", "unknown"]
    export = lake.dataset("d", "export")
    for _ in range(2):
        manifest = export_by_county(
            doses(spark, *[{"county": name} for name in counties]), export
        )
    expected_counts = {"../..": 1, "a/b": 2, "A/B": 1, "a b": 1, "unknown": 3}
    assert to_multiset(manifest.select("county", "records")) == to_multiset(
        expected_counts.items()
    )
    files = {
        name.lower(): parse_csv(data.decode())
        for name, data in read_file_contents(export).items()
    }
    assert sorted(len(lines) - 1 for lines in files.values()) == sorted(
        expected_counts.values()
    )
    assert all(
        "/" not in name and lines[0][-1] == "Address" for name, lines in files.items()
    )
