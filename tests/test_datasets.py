"""Tests for dataset reads, appends and replacements, including failure recovery."""

import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lakestage import DatasetError, Lake
from lakestage.session import overridden
from lakestage.sources import catalog, scratch, task_files
from lakestage.sources.datasets import SOURCE_FILE
from lakestage.sources.formats import CSV, PARQUET
from lakestage.sources.storage import Storage
from tests.support import (
    to_multiset,
    read_file_contents,
    get_dataset_dir,
    parse_csv,
    write_raw_files,
    table,
)


def create_numbers_df(spark, *values):
    return table(
        spark,
        "n bigint, kind string",
        [(n, "odd" if n % 2 else "even") for n in values],
    )


def with_failing_column(df):
    return df.repartition(2).withColumn("n", F.expr("if(n < 9, n, raise_error('no'))"))


@pytest.mark.parametrize("single_file", [False, True])
def test_csv_round_trips_arbitrary_text(spark, lake, single_file):
    rng = random.Random(4)
    alphabet = "\",\\\n\r \t#a\0\N{BYTE ORDER MARK}é🙂'"

    def random_text():
        return "".join(rng.choices(alphabet, k=rng.randint(1, 4)))

    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1)
    rows = [(random_text(), timestamp, random_text()) for _ in range(3000)]
    rows += [(None, None, None), ("NULL", None, "x")]
    dataset = lake.dataset("d", "texts")
    df = table(spark, "a string, t timestamp_ntz, b string", rows)
    assert dataset.append(df, single_file) == len(rows)
    assert to_multiset(dataset.read()) == to_multiset(rows)


def test_csv_round_trips_single_column_nulls(spark, lake):
    dataset = lake.dataset("d", "lone")
    dataset.append(table(spark, "n bigint", [(None,), (1,), (None,)]))
    assert to_multiset(dataset.read()) == to_multiset([(None,), (1,), (None,)])


def test_single_file_append_writes_one_header(spark, lake):
    dataset = lake.dataset("d", "single")
    dataset.append(
        create_numbers_df(spark, 1, 2, 3, 4).repartition(3), single_file=True
    )
    (content,) = read_file_contents(dataset).values()
    header, *records = parse_csv(content.decode())
    assert header == ["n", "kind"]
    assert sorted(records) == [["1", "odd"], ["2", "even"], ["3", "odd"], ["4", "even"]]


@pytest.mark.parametrize(
    ("content", "schema"),
    [
        ("a,b\r\n" + '1,"x\r\ny"\r\n' * 200, "a string, b string"),
        ("a,b\n" + "1,x\r\n2,y\n" * 100, "a string, b string"),
        ("a,b\n" + "1,x\n" * 200 + "2,y,overlong\n", "a int, b string"),
        ('a,b\n0,5" needle\n' + '1,"x\ny"\n' * 200, "a string, b string"),
    ],
    ids=["quoted-crlf", "mixed-endings", "overlong-typed", "stray-quote"],
)
def test_read_is_independent_of_split_size(spark, lake, content, schema):
    dataset = write_raw_files(lake.dataset("d", "sized"), {"1.csv": content})

    def try_read(split_bytes):
        with overridden(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
            try:
                with dataset.reading():
                    return to_multiset(dataset.read(table(spark, schema, []).schema))
            except DatasetError:
                return "fails"

    assert try_read("200") == try_read("128m")


def test_external_files_are_read_as_strings(lake):
    files = {
        "1.csv": "\N{BYTE ORDER MARK}a,b\r\n007,NA\r\n3\r\n",
        "deep/2.csv": 'a,b\n"x\ny","",9',
    }
    dataset = write_raw_files(lake.dataset("d", "foreign"), {**files, "_SUCCESS": "x"})
    assert to_multiset(dataset.read()) == to_multiset(
        [("007", "NA"), ("3", None), ("x\ny", None)]
    )


def test_reordered_header_fails_instead_of_swapping_values(lake):
    dataset = write_raw_files(
        lake.dataset("d", "drift"), {"1.csv": "a,b\n1,2\n", "2.csv": "b,a\n2,1\n"}
    )
    with pytest.raises(DatasetError, match="d.drift"), dataset.reading():
        dataset.read().collect()


def test_missing_dataset_error_includes_name(lake):
    with pytest.raises(DatasetError, match="Could not read dataset d.absent"):
        lake.dataset("d", "absent").read()


@pytest.mark.parametrize(
    "name", ["", ".", "..", "a/b", "../a", "/a", "a\\b", "_a", "a*", "s3:", "a\n"]
)
def test_name_validation_prevents_path_traversal(lake, name):
    for segments in ((name, "x"), ("x", name)):
        with pytest.raises(ValueError, match="folder name"):
            lake.dataset(*segments)


def test_append_preserves_existing_files(spark, lake):
    dataset = lake.dataset("d", "log")
    dataset.append(create_numbers_df(spark, 1, 2))
    original_files = read_file_contents(dataset)
    dataset.append(create_numbers_df(spark, 1, 2))
    assert original_files.items() < read_file_contents(dataset).items()
    assert to_multiset(dataset.read()) == to_multiset(
        create_numbers_df(spark, 1, 1, 2, 2)
    )


def test_append_rejects_schema_mismatch(spark, lake):
    dataset = lake.dataset("d", "log")
    dataset.append(create_numbers_df(spark, 1))
    with pytest.raises(DatasetError, match="d.log"):
        dataset.append(create_numbers_df(spark, 2).select("kind", "n"))


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_dataset_unchanged(spark, lake, write):
    dataset = lake.dataset("d", "log")
    dataset.append(create_numbers_df(spark, 1, 2))
    original_files = read_file_contents(dataset)
    with pytest.raises(DatasetError, match="Could not write dataset d.log"):
        getattr(dataset, write)(
            with_failing_column(create_numbers_df(spark, 3, 4, 5, 9))
        )
    assert read_file_contents(dataset) == original_files
    assert to_multiset(dataset.read()) == to_multiset(create_numbers_df(spark, 1, 2))


@pytest.mark.parametrize("single_file", [False, True])
def test_task_retries_do_not_duplicate_rows(spark, lake, single_file):
    def fail_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 1 and TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")
            yield batch

    dataset = lake.dataset("d", "retried")
    df = spark.range(60_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    assert dataset.append(df, single_file) == 60_000
    assert dataset.read().agg(F.count("*"), F.countDistinct("id")).first() == (
        60_000,
        60_000,
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///x"}
    )
    assert scratch.get_shared_root(configured_spark) == "hdfs:///x"


def test_replace_can_read_from_target_dataset(spark, lake):
    dataset = lake.dataset("d", "log")
    sibling = lake.dataset("d", "log2")
    dataset.append(create_numbers_df(spark, 1, 2, 3))
    sibling.append(create_numbers_df(spark, 7))
    for _ in range(2):
        dataset.replace(dataset.read().filter("n > 1"))
        assert to_multiset(dataset.read()) == to_multiset(
            create_numbers_df(spark, 2, 3)
        )
    assert to_multiset(sibling.read()) == to_multiset(create_numbers_df(spark, 7))


def test_replaced_files_are_deleted_only_in_scratch_lake(spark, lake):
    for root, expected_count in ((lake, 1), (Lake.scratch(spark), 0)):
        dataset = write_raw_files(root.dataset("d", "log"), {"old.csv": "n\n1\n"})
        dataset.replace(create_numbers_df(spark, 2))
        assert "old.csv" not in dataset.files()
        assert (
            len(list(get_dataset_dir(dataset).parent.rglob("old.csv")))
            == expected_count
        )


def test_release_ignores_paths_outside_scratch_space(spark, tmp_path):
    scratch_path = scratch.new_path(spark, "probe")
    assert Path(scratch_path.removeprefix("file:")).is_relative_to(
        scratch.get_shared_root(spark).removeprefix("file:")
    )
    for path in (
        f"file:{tmp_path}",
        f"{scratch_path}/../../..{tmp_path}",
        scratch.get_shared_root(spark),
    ):
        assert not scratch.release(path)
    assert tmp_path.exists()


@pytest.mark.parametrize("write", ["replace", "replace_partitions"])
def test_replace_is_recoverable_after_any_rename_failure(
    spark, lake, monkeypatch, write
):
    original_move = Storage.move
    old_df = create_numbers_df(spark, 1, 2)
    new_df = create_numbers_df(spark, 3, 4)
    for max_moves in range(10):
        dataset = lake.dataset("d", f"log{max_moves}", partition_by="kind")
        dataset.append(old_df)
        allowed_moves = iter(range(max_moves))

        def failing_move(storage, source, target, allowed_moves=allowed_moves):
            if next(allowed_moves, None) is None:
                raise OSError("power cut")
            original_move(storage, source, target)

        with monkeypatch.context() as patcher:
            patcher.setattr(Storage, "move", failing_move)
            try:
                getattr(dataset, write)(new_df)
                return
            except DatasetError:
                pass
        dataset.recover()
        # The first two renames publish the schema and move journal without touching any data files.
        assert to_multiset(dataset.read()) == to_multiset(
            old_df if max_moves < 2 else new_df
        )
    pytest.fail("The replacement never got through")


def test_replace_partitions_preserves_other_partitions(spark, lake):
    dataset = lake.dataset("d", "parts", partition_by="kind")
    dataset.replace(create_numbers_df(spark, 1, 2))
    odd_files = {
        name: content
        for name, content in read_file_contents(dataset).items()
        if "odd" in name
    }
    dataset.replace_partitions(create_numbers_df(spark, 4))
    assert odd_files.items() < read_file_contents(dataset).items()
    assert to_multiset(dataset.read()) == to_multiset(create_numbers_df(spark, 1, 4))


@pytest.mark.parametrize("file_format", [CSV, PARQUET], ids=["csv", "parquet"])
@pytest.mark.parametrize("partition_by", [None, "kind"])
def test_replace_files_preserves_late_arriving_files(
    spark, lake, file_format, partition_by
):
    dataset = lake.dataset("d", "files", file_format, partition_by)
    dataset.append(create_numbers_df(spark, 1, 3).coalesce(1))
    files_df = dataset.read_located().select(F.col(SOURCE_FILE).alias("path"))
    dataset.append(create_numbers_df(spark, 5, 7).coalesce(1))
    dataset.replace_files(create_numbers_df(spark, 2), files_df)
    assert to_multiset(dataset.read()) == to_multiset(create_numbers_df(spark, 2, 5, 7))


@pytest.mark.parametrize(
    "fatal_target", ["/replaced", "/d/files", "/late.csv", "/moves.json"]
)
def test_failed_swap_recovery_preserves_late_arriving_files(
    spark, lake, monkeypatch, fatal_target
):
    dataset = write_raw_files(
        lake.dataset("d", "files"), {"old.csv": "n\n1\n", "late.csv": "n\n5\n"}
    )
    original_move = Storage.move

    def failing_move(storage, source, target):
        if target.endswith(fatal_target):
            raise OSError("power cut")
        original_move(storage, source, target)

    with monkeypatch.context() as patcher, pytest.raises(
        DatasetError, match="power cut"
    ):
        patcher.setattr(Storage, "move", failing_move)
        dataset.replace_files(
            create_numbers_df(spark, 2).select("n"),
            table(spark, "path string", [("old.csv",)]),
        )
    assert dataset.replaced_folders() == []
    dataset.recover()
    assert to_multiset(dataset.read()) == to_multiset([("2",), ("5",)])
    assert len(dataset.replaced_folders()) == 1


def test_append_rejects_header_mismatch_with_external_files(spark, lake):
    dataset = write_raw_files(
        lake.dataset("d", "foreign"), {"1.csv": "n,kind\n1,odd\n"}
    )
    with pytest.raises(DatasetError, match="d.foreign"):
        dataset.append(create_numbers_df(spark, 2).select("kind", "n"))
    dataset.append(create_numbers_df(spark, 2))
    assert to_multiset(dataset.read()) == to_multiset([("1", "odd"), ("2", "even")])


def test_unsupported_file_system_is_rejected_before_writing(
    spark, lake, monkeypatch, written_plans
):
    with pytest.raises(OSError, match="not on wasbs"):
        task_files.require_reachable("wasbs://container@account/lake")
    monkeypatch.delitem(task_files._SCHEMES, "file")
    with pytest.raises(DatasetError, match="d.single: .* not on file"):
        lake.dataset("d", "single").append(
            create_numbers_df(spark, 1), single_file=True
        )
    assert written_plans == []


def test_query_resolves_datasets_case_insensitively_and_reports_missing(spark):
    lakes = [Lake.scratch(spark), Lake.scratch(spark)]
    lakes[0].dataset("north", "Log").append(create_numbers_df(spark, 1, 2))
    lakes[1].dataset("south", "log_2", PARQUET).append(create_numbers_df(spark, 2, 3))
    query = "WITH t AS (FROM NORTH.log) SELECT n FROM t WHERE n IN (SELECT n FROM south.`log_2`)"
    assert to_multiset(catalog.query(lakes, query)) == to_multiset([(2,)])
    with pytest.raises(DatasetError, match="south.log_2"):
        catalog.query(lakes[:1], query)


@pytest.mark.parametrize("partition_by", [None, "kind"])
def test_catalog_scan_includes_files_appended_after_registration(spark, partition_by):
    dataset = Lake.scratch(spark).dataset("cataloged", "Log", partition_by=partition_by)
    dataset.append(create_numbers_df(spark, 1))
    catalog.register(dataset)
    assert to_multiset(spark.sql("SELECT n FROM cataloged.Log")) == to_multiset([(1,)])
    dataset.append(create_numbers_df(spark, 2, 3))
    assert to_multiset(catalog.scan(spark, "cataloged.Log")) == to_multiset(
        create_numbers_df(spark, 1, 2, 3)
    )


def test_register_rejects_name_used_by_another_dataset(spark, lake):
    first, second = (
        root.dataset("shared", "log") for root in (lake, Lake.scratch(spark))
    )
    first.append(create_numbers_df(spark, 1))
    second.append(create_numbers_df(spark, 2))
    catalog.register(first)
    catalog.register(first)
    with pytest.raises(DatasetError, match="name is taken"):
        catalog.register(second)
    assert to_multiset(spark.table("shared.log")) == to_multiset(
        create_numbers_df(spark, 1)
    )


def test_open_restores_format_and_partitioning(spark, lake):
    dataset = lake.dataset("d", "typed", PARQUET, partition_by="kind")
    dataset.append(create_numbers_df(spark, 1))
    assert (lake.open("d", "typed"), lake.open("d", "other")) == (
        dataset,
        lake.dataset("d", "other"),
    )


def test_register_never_drops_managed_table(spark, lake):
    spark.sql("CREATE DATABASE owned")
    create_numbers_df(spark, 1).write.saveAsTable("owned.log")
    dataset = lake.dataset("owned", "log")
    dataset.append(create_numbers_df(spark, 2))
    with pytest.raises(DatasetError, match="name is taken"):
        catalog.register(dataset)
    assert to_multiset(spark.table("owned.log")) == to_multiset(
        create_numbers_df(spark, 1)
    )
