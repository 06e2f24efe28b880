"""Tables are repartitioned only if most cores would be idle, and task input is capped at one split."""

import pytest
from pyspark.sql import functions as F

from lakestage import Dataset
from lakestage.plans import datasets, staging
from lakestage.session import overridden
from lakestage.sources.tables import StoredTable, read_table
from tests.support import to_multiset, read_file_contents, doses

SPLIT_BYTES = 100_000


@pytest.fixture(scope="module")
def split_dir(spark, tmp_path_factory):
    """Write both immunization tables as evenly sized files, one per core, and return the directory."""
    folder = tmp_path_factory.mktemp("split")
    df = (
        doses(spark, *[{"immunization_id": n} for n in range(200)])
        .coalesce(1)
        .repartition(4)
    )
    for name in ("immunizations", "immunization_updates"):
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture
def largest_files(spark, monkeypatch):
    """Set a small split size and record each dataset's largest file size in bytes after an append."""
    max_file_sizes = {}
    original_append = Dataset.append

    def append_and_measure(dataset, *args):
        result = original_append(dataset, *args)
        max_file_sizes[dataset.name] = max(
            map(len, read_file_contents(dataset).values())
        )
        return result

    monkeypatch.setattr(Dataset, "append", append_and_measure)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES)}):
        yield max_file_sizes


def create_long_remark_tables(spark, folder, num_records, files):
    """Write both immunization tables with a long synthetic remark that compresses well in Parquet."""
    overrides = [
        {"immunization_id": n, "remarks": "sore arm " * 1000}
        for n in range(num_records)
    ]
    df = doses(spark, *overrides).coalesce(1).repartition(files)
    for name in ("immunizations", "immunization_updates"):
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_single_row_group_is_repartitioned(spark, tmp_path):
    spark.range(200, numPartitions=1).write.parquet(f"{tmp_path}/lone.parquet")
    df = read_table(spark, str(tmp_path), "lone", spread=True)
    rows_per_partition = to_multiset(df.select(F.spark_partition_id()))
    assert (len(rows_per_partition), rows_per_partition.total()) == (4, 200)


@pytest.mark.parametrize(
    "plan",
    [
        staging.reconcile_bronze_silver,
        datasets.sql_across_datasets,
        datasets.sql_preview,
        staging.stage_immunization,
        staging.stage_immunization_inferred,
        staging.stage_full_reload,
    ],
)
def test_evenly_split_table_is_written_without_shuffle(
    spark, split_dir, written_plans, plan
):
    plan(spark, split_dir)
    assert written_plans
    assert "Exchange" not in "".join(written_plans)


def test_full_reload_keeps_bronze_compressed_and_silver_uncompressed(
    spark, split_dir, monkeypatch
):
    extensions = []
    original_run = staging.StagingJob.run

    def run_and_capture_extensions(job):
        original_run(job)
        for dataset in (job.source, job.target):
            extensions.append({name.partition(".")[2] for name in dataset.files()})

    monkeypatch.setattr(staging.StagingJob, "run", run_and_capture_extensions)
    assert staging.stage_full_reload(spark, split_dir).count() == 400
    assert extensions == [{"csv.gz"}, {"csv"}] * 2


@pytest.mark.parametrize("records", [1000, 4000])
def test_partition_size_is_bounded_for_highly_compressed_table(
    spark, tmp_path, records
):
    notes_df = spark.range(records, numPartitions=1).withColumn(
        "a.note", F.lit("x" * 1000)
    )
    notes_df.write.parquet(f"{tmp_path}/notes.parquet")
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES)}):
        result_df = read_table(spark, str(tmp_path), "notes", spread=True)
        assert (
            max(to_multiset(result_df.select(F.spark_partition_id())).values()) * 1000
            < 1.5 * SPLIT_BYTES
        )
        assert to_multiset(result_df) == to_multiset(notes_df)


@pytest.mark.parametrize("records", [0, 3])
def test_repartitioning_handles_table_without_string_values(spark, tmp_path, records):
    null_notes_df = spark.range(records, numPartitions=1).withColumn(
        "note", F.lit(None).cast("string")
    )
    null_notes_df.write.parquet(f"{tmp_path}/blank.parquet")
    assert to_multiset(
        read_table(spark, str(tmp_path), "blank", spread=True)
    ) == to_multiset(null_notes_df)


def test_sql_preview_repartitions_large_records_by_byte_size(
    spark, tmp_path, largest_files
):
    assert (
        datasets.sql_preview(
            spark, create_long_remark_tables(spark, tmp_path, 200, files=1)
        ).count()
        == 5
    )
    assert largest_files["Immunization"] < 2 * SPLIT_BYTES


@pytest.mark.parametrize(
    "plan",
    [
        staging.stage_immunization,
        staging.stage_immunization_inferred,
    ],
)
def test_staging_limits_file_size_for_large_records(
    spark, tmp_path, largest_files, plan
):
    staged_df = plan(spark, create_long_remark_tables(spark, tmp_path, 200, files=4))
    actual = to_multiset(staged_df.select("immunization_id", F.length("remarks")))
    assert actual == to_multiset((n, 9000) for n in range(200))
    assert set(largest_files) == {"Immunization", "Immunization_Staged"}
    assert max(largest_files.values()) < 1.2 * SPLIT_BYTES


@pytest.mark.parametrize(
    ("plan", "stored", "returned"),
    [
        (datasets.sql_across_datasets, 3, 1),
        (datasets.sql_preview, 1, 5),
        (datasets.scan_catalog_table, 1, 200),
    ],
)
def test_sql_plans_limit_file_size_for_large_records(
    spark, tmp_path, largest_files, plan, stored, returned
):
    assert (
        plan(spark, create_long_remark_tables(spark, tmp_path, 200, files=4)).count()
        == returned
    )
    assert spark.table("bronzehealth.Immunization").count() == 200
    assert len(largest_files) == stored
    assert max(largest_files.values()) < 1.2 * SPLIT_BYTES


def create_skewed_tables(spark, folder, long_remark_ids, remark_length):
    """Write both immunization tables as four 1,000-row files, with long remarks for ``long_remark_ids``."""
    ids_df = spark.range(4000, numPartitions=4).toDF("immunization_id")
    dose_df = doses(spark, {})
    remark = F.when(
        F.col("immunization_id").between(long_remark_ids[0], long_remark_ids[-1]),
        "x" * remark_length,
    )
    df = ids_df.crossJoin(F.broadcast(dose_df.drop("immunization_id"))).withColumn(
        "remarks", remark
    )
    for name in ("immunizations", "immunization_updates"):
        df.select(dose_df.columns).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("wordy", [range(1100, 1150), range(1100, 1300)])
def test_staging_limits_file_size_for_skewed_record_sizes(
    spark, tmp_path, largest_files, wordy
):
    staged_df = staging.stage_immunization_inferred(
        spark, create_skewed_tables(spark, tmp_path, wordy, 9000)
    )
    actual = to_multiset(staged_df.select("immunization_id", F.length("remarks")))
    assert actual == to_multiset((n, 9000 if n in wordy else None) for n in range(4000))
    assert max(largest_files.values()) < 1.2 * SPLIT_BYTES


def test_sql_preview_limits_file_size_for_skewed_record_sizes(
    spark, tmp_path, largest_files
):
    datasets.sql_preview(
        spark, create_skewed_tables(spark, tmp_path, range(1100, 1300), 9000)
    )
    assert spark.table("bronzehealth.Immunization").count() == 4000
    assert max(largest_files.values()) < 1.2 * SPLIT_BYTES


@pytest.mark.parametrize(
    ("wordy", "length", "expected"),
    [(0, 0, 4096), (1000, 300, 256), (1, 2 * SPLIT_BYTES, 4096)],
    ids=["even", "long stretch", "one huge value"],
)
def test_rows_per_file_adapts_to_row_size(spark, tmp_path, wordy, length, expected):
    note = F.when(F.col("id") < wordy, "x" * length)
    notes_df = spark.range(40_000, numPartitions=4).withColumn("a.note", note)
    notes_df.write.parquet(f"{tmp_path}/notes.parquet")
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES)}):
        assert StoredTable(spark, str(tmp_path), "notes").rows_per_file == expected
