"""Tests for streaming recovery from a crash between a micro-batch write and its checkpoint commit."""

from datetime import date, datetime

import pytest

from lakestage import DatasetError
from lakestage.jobs.merging import CurrentDoses
from lakestage.sources.formats import PARQUET
from lakestage.streaming import jobs
from lakestage.streaming.replay import replay
from tests.support import to_multiset, doses

INITIAL_RECORD = {"received_at": datetime(2025, 1, 1), "remarks": "first"}
NULL_ID_RECORD = {**INITIAL_RECORD, "immunization_id": None}
LATE_DUPLICATE_RECORD = {**INITIAL_RECORD, "received_at": datetime(2023, 1, 1)}
CORRECTED_RECORD = {**INITIAL_RECORD, "remarks": "fixed", "city": None}


@pytest.fixture
def run_with_crash(spark, lake, tmp_path):
    def run(job, target):
        bronze = lake.dataset("d", "bronze")
        checkpoint_dir = tmp_path / "checkpoint"

        def append_and_process(*records):
            bronze.append(doses(spark, *records).coalesce(1))
            stream_df = bronze.read_stream(bronze.declared_schema(), files_per_batch=1)
            job(stream_df, target, str(checkpoint_dir)).awaitTermination()

        append_and_process(INITIAL_RECORD, INITIAL_RECORD, NULL_ID_RECORD)
        for commit_file in (checkpoint_dir / "commits").iterdir():
            commit_file.unlink()
        append_and_process(LATE_DUPLICATE_RECORD, CORRECTED_RECORD)
        return target

    return run


def test_each_record_is_staged_exactly_once(lake, run_with_crash):
    silver = run_with_crash(jobs.stage, lake.dataset("d", "silver"))
    assert to_multiset(silver.read().select("remarks")) == to_multiset(
        [("first",)] * 4 + [("fixed",)]
    )
    with pytest.raises(DatasetError, match="a stream owns it"):
        silver.append(silver.read())


def test_duplicates_are_dropped_regardless_of_lateness(lake, run_with_crash):
    silver = run_with_crash(jobs.stage_without_resends, lake.dataset("d", "silver"))
    deduplicated_df = silver.read().select("immunization_id", "remarks")
    assert to_multiset(deduplicated_df) == to_multiset(
        [(1, "first"), (None, "first"), (1, "fixed")]
    )


def test_corrections_are_upserted_and_null_ids_are_quarantined_once(
    lake, run_with_crash
):
    current_doses = run_with_crash(jobs.merge_corrections, CurrentDoses.in_lake(lake))
    assert to_multiset(
        current_doses.read().select("immunization_id", "remarks")
    ) == to_multiset([(1, "fixed")])
    assert current_doses.unidentified.read().count() == 1


def test_late_records_are_counted_by_received_date(lake, run_with_crash):
    counts = run_with_crash(jobs.count_daily, lake.dataset("d", "counts", PARQUET))
    assert to_multiset(counts.read()) == to_multiset(
        [(date(2025, 1, 1), "unknown", 4, 0, 1), (date(2023, 1, 1), "unknown", 1, 0, 0)]
    )


def test_replay_runs_multiple_batches_with_restart(spark, lake):
    queries = []

    def start_and_capture_query(*args):
        queries.append(jobs.stage(*args))
        return queries[-1]

    doses_df = doses(spark, *[{"immunization_id": n} for n in range(30)])
    replay(
        doses_df.coalesce(1).repartition(6),
        start_and_capture_query,
        lake.dataset("d", "silver"),
    )
    batch_ids = [
        [progress.batchId for progress in query.recentProgress] for query in queries
    ]
    assert batch_ids == [[0, 1], [2]]
