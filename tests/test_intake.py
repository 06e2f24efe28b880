"""Tests for promoting, replaying and ingesting unvalidated uploads, including crash recovery."""

from datetime import datetime

import pytest
from pyspark.sql import Row

from lakestage import Dataset, DatasetError, registry
from lakestage.jobs.inbox import Promotion
from lakestage.jobs.ingestion import Ingestion
from lakestage.jobs.staging import StagingJob
from tests.support import (
    to_multiset,
    read_file_contents,
    doses,
    make_doses_csv,
    write_raw_files,
    table,
    make_uploads,
)


def declare(*names):
    """Build catalog rows for the given columns, marking only the first as required."""
    return [Row(column_name=name, required=name == names[0]) for name in names]


@pytest.fixture
def dying_at(monkeypatch):
    """Return a runner that interrupts a job just before it writes to the given dataset."""

    def run(target_dataset, job):
        def inject_failure(write):
            def failing_write(dataset, *args):
                if dataset == target_dataset:
                    raise KeyboardInterrupt
                return write(dataset, *args)

            return failing_write

        with monkeypatch.context() as patcher, pytest.raises(KeyboardInterrupt):
            for name in ("replace", "replace_batch"):
                patcher.setattr(Dataset, name, inject_failure(getattr(Dataset, name)))
            job()

    return run


def test_promotion_aligns_valid_records_and_quarantines_invalid_with_all_fields(
    spark, lake
):
    files = {
        "ok.csv": "note,id\nx,1\nshort\nnote,id\n,\n1,2,3\n",
        "bad.csv": "note\ny\n",
    }
    promotion = Promotion.into(lake.dataset("d", "bronze"), declare("id", "note"))
    assert promotion.run(make_uploads(spark, files), "monday") == (2, 4)
    assert to_multiset(promotion.bronze.read()) == to_multiset(
        [("1", "x"), (None, "short")]
    )
    assert to_multiset(
        promotion.quarantine.read().select("record_no", "verdict", "fields")
    ) == to_multiset(
        [
            (3, "repeated_header", ["note", "id"]),
            (4, "empty", ["", ""]),
            (5, "too_long", ["1", "2", "3"]),
            (1, "bad_header", ["y"]),
        ]
    )


@pytest.mark.parametrize("made_here", [True, False])
def test_records_promoted_to_existing_bronze_are_staged_exactly_once(
    spark, tmp_path, dying_at, made_here
):
    job = StagingJob(
        spark, "nightly", "test", str(tmp_path / "in"), str(tmp_path / "out")
    )
    if made_here:
        job.source.append(doses(spark, {}))
    else:
        write_raw_files(job.source, {"1.csv": make_doses_csv({})})
    promotion = Promotion.into(job.source, declare(*registry.UPLOAD_COLUMNS[:-1]))
    inbox_df = make_uploads(
        spark,
        {"a.csv": "client_last_name,immunization_id,client_first_name\nLi,7,Bo\n,,\n"},
    )
    dying_at(promotion.provenance, lambda: promotion.run(inbox_df, "monday"))
    assert [promotion.run(inbox_df, "monday") for _ in range(2)] == [(1, 1), (0, 0)]
    assert to_multiset(
        promotion.outcome().select("record_no", "verdict")
    ) == to_multiset([(1, "accepted"), (2, "empty")])
    assert job.run().records == 2
    staged_df = job.target.read().filter("received_at IS NOT NULL")
    assert to_multiset(staged_df.select("client_full_name")) == to_multiset(
        [("Ana Ruiz",), ("Bo Li",)]
    )


def test_bronze_schema_mismatch_fails_before_quarantine_write(spark, lake):
    bronze = write_raw_files(lake.dataset("d", "bronze"), {"1.csv": "id\n1\n"})
    promotion = Promotion.into(bronze, declare("id", "note"))
    with pytest.raises(DatasetError, match="d.bronze: it lacks the columns .'note'"):
        promotion.run(make_uploads(spark, {"a.csv": "id\n2\n3,4\n"}), "monday")
    assert not promotion.quarantine.exists()


def test_replay_moves_each_record_exactly_once(spark, lake, dying_at):
    promotion = Promotion.into(lake.dataset("d", "bronze"), declare("id", "note"))
    files = {
        "renamed.csv": "No.,note\n007,NA\nNo.,note\nid,note\n",
        "clash.csv": "No.,Id\n1,2\n",
    }
    promotion.run(make_uploads(spark, files), "monday")
    column_mapping = {"No.": "id", "Id": "id"}
    dying_at(promotion.quarantine, lambda: promotion.replay(column_mapping))
    assert [promotion.replay(column_mapping) for _ in range(2)] == [1, 0]
    assert to_multiset(promotion.bronze.read()) == to_multiset([("007", "NA")])
    assert to_multiset(promotion.outcome(["id"]).drop("field_count")) == to_multiset(
        [
            ("renamed.csv", 1, "bad_header", "accepted", "007"),
            ("renamed.csv", 2, "bad_header", "repeated_header", None),
            ("renamed.csv", 3, "bad_header", "repeated_header", None),
            ("clash.csv", 1, "bad_header", "bad_header", None),
        ]
    )


def test_ingestion_accounts_for_every_file_and_record_after_crash(
    spark, lake, dying_at
):
    catalog_df = table(
        spark,
        "table_name string, column_name string, ordinal int, required boolean",
        [],
    )
    source = lake.dataset("d", "raw")
    ingestion = Ingestion.in_lake(lake, "d", "silver")
    initial_csv = "immunization_id,remarks\n1,old\n2,only\n,no id\n"
    upload_times = [
        (f"d/raw/{name}.csv", datetime(2024, 1, day))
        for day, name in enumerate("zab", 1)
    ]
    upload_times_df = table(
        spark, "object_key string, last_modified timestamp_ntz", upload_times
    )

    def run_ingestion():
        return ingestion.run([source], catalog_df, upload_times_df)

    write_raw_files(source, {"z.csv": initial_csv})
    assert run_ingestion() == 1
    write_raw_files(
        source,
        {"a.csv": "immunization_id,remarks,novel\n1,new,x\n", "b.csv": initial_csv},
    )
    dying_at(ingestion.ledger, run_ingestion)
    assert run_ingestion() == 2
    silver_files = read_file_contents(ingestion.silver)
    assert (run_ingestion(), read_file_contents(ingestion.silver)) == (0, silver_files)
    current_df = ingestion.read().select(
        "immunization_id", "remarks", "novel", "times_received"
    )
    assert to_multiset(current_df) == to_multiset(
        [("1", "new", "x", 2), ("2", "only", None, 1)]
    )
    ledger_df = ingestion.ledger.read().select(
        "object_key", "copy_of", "merged", "quarantined"
    )
    assert to_multiset(ledger_df) == to_multiset(
        [
            ("d/raw/z.csv", None, 2, 1),
            ("d/raw/a.csv", None, 1, 0),
            ("d/raw/b.csv", "d/raw/z.csv", 0, 0),
        ]
    )
    assert to_multiset(
        ingestion.quarantine.read().select("record_no", "verdict")
    ) == to_multiset([(3, "no_id")])
