"""Tests for the staging jobs and their CLI."""

from datetime import datetime, timedelta

import pytest

from lakestage import DatasetError, MissingColumnsError, registry
from lakestage.cli import main
from lakestage.jobs.audits import reconcile
from lakestage.jobs.loads import LOAD_MONTH, MonthlyLoads
from lakestage.jobs.staging import StagingJob, stage_uploads
from lakestage.plans.datasets import sql_preview
from tests.support import (
    COMPLETE_ADDRESS,
    to_multiset,
    connect,
    read_file_contents,
    doses,
    make_doses_csv,
    get_physical_plan,
    write_raw_files,
    table,
    make_uploads,
)


@pytest.fixture
def job(spark, tmp_path):
    return StagingJob(
        spark, "nightly", "test", str(tmp_path / "in"), str(tmp_path / "out")
    )


@pytest.fixture
def bronze_rows(spark):
    return doses(
        spark, {}, {"client_id": 11, "apartment": None, "client_last_name": "NA"}
    )


def derived(job):
    return to_multiset(job.target.read().select("client_full_name", "Address"))


def test_text_rules_preserve_string_values(job, bronze_rows):
    job.source.append(bronze_rows.drop("race_5").selectExpr("*", "'kept' AS novel"))
    assert job.run().records == 2
    assert derived(job) == to_multiset(
        [("Ana Ruiz", COMPLETE_ADDRESS), ("Ana NA", None)]
    )
    assert job.target.read().columns[-4:] == [
        "received_at",
        "novel",
        "client_full_name",
        "Address",
    ]
    assert not set(job.target.read().columns) & set(registry.DROPPED_COLUMNS)


def test_inferred_rules_format_numbers_by_column_type(job, bronze_rows):
    job.source.append(bronze_rows)
    report = job.run_inferred()
    assert (
        report.non_missing["client_id"],
        report.non_missing["client_last_name"],
    ) == (2, 1)
    assert derived(job) == to_multiset(
        [
            ("Ana Ruiz", "Apt 12.0 St 7 N Elm Ave SW Post 55 SpringsQZ ZIP: 2134"),
            (None, "Apt nan St 7 N Elm Ave SW Post 55 SpringsQZ ZIP: 2134"),
        ]
    )


def test_inferred_rules_preserve_ids_from_plain_csv(job):
    ids = ["12", None, "9007199254740993"]
    write_raw_files(
        job.source, {"1.csv": make_doses_csv(*[{"immunization_id": n} for n in ids])}
    )
    job.run_inferred()
    assert to_multiset(job.target.read().select("immunization_id")) == to_multiset(
        (n,) for n in ids
    )


def test_inferred_rules_fail_before_writing_on_missing_column(job, bronze_rows):
    job.source.append(bronze_rows.drop("race_5"))
    with pytest.raises(MissingColumnsError, match="race_5"):
        job.run_inferred()
    assert not job.target.exists()


def test_each_interactive_run_previews_and_appends_one_file(job, bronze_rows):
    job.source.append(bronze_rows)
    for run_count in (1, 2):
        assert to_multiset(job.run_interactive().preview) == to_multiset(
            [(10, "Ana", None), (11, "Ana", None)]
        )
        assert (len(job.target.files()), job.target.read().count()) == (
            run_count,
            2 * run_count,
        )


@pytest.mark.parametrize("run", ["run", "run_inferred", "run_interactive"])
def test_read_failure_aborts_job(job, run):
    with pytest.raises(DatasetError, match="read dataset bronzehealth.Immunization"):
        getattr(job, run)()
    assert not job.target.exists()


def test_invalid_file_error_during_write_names_source_dataset(job, bronze_rows):
    job.source.append(bronze_rows)
    write_raw_files(job.source, {"drifted.csv": "client_id,immunization_id\n1,2\n"})
    with pytest.raises(DatasetError, match="reading dataset bronzehealth.Immunization"):
        job.run()
    assert job.target.files() == []


def test_staging_prunes_columns_without_shuffle(job, bronze_rows):
    job.source.append(bronze_rows)
    plan = get_physical_plan(job.rules.stage(job.source.read()))
    assert "Exchange" not in plan
    assert "client_ssn" not in plan


def test_stage_uploads_keeps_unknown_columns_and_drops_pii_case_insensitively(
    spark, lake
):
    # The SSN is synthetic.
    files = {"a.csv": "client_id,CLIENT_SSN,novel\n1,900-00-0001,x\n"}
    silver = lake.dataset("d", "silver")
    stage_uploads(make_uploads(spark, files), silver)
    assert to_multiset(
        silver.read().select("record_no", "client_id", "novel")
    ) == to_multiset([(1, "1", "x")])
    assert not any(
        b"900-00-0001" in content for content in read_file_contents(silver).values()
    )


def test_stage_uploads_handles_added_and_missing_columns(spark, lake):
    silver = lake.dataset("d", "silver")
    for content in ("client_id\n1\n", "novel,client_id\nx,2\n", "client_id\n3\n"):
        stage_uploads(make_uploads(spark, {"a.csv": content}), silver)
    staged_df = silver.read().select("client_id", "novel")
    assert to_multiset(staged_df) == to_multiset([("1", None), ("2", "x"), ("3", None)])


def test_monthly_load_pushes_down_received_at_range(
    spark, lake, tables_dir, written_plans
):
    bronze_df = spark.read.parquet(f"{tables_dir}/immunizations.parquet")
    MonthlyLoads(bronze_df, lake.dataset("d", "silver", partition_by=LOAD_MONTH)).write(
        ["2023-12"]
    )
    assert "GreaterThanOrEqual(received_at,2023-12-01T00:00)" in written_plans[0]
    assert "LessThan(received_at,2024-01-01T00:00)" in written_plans[0]


@pytest.mark.parametrize("fatal_load", ["2023-11", "2023-12", "2024-02"])
def test_monthly_loader_resumes_from_interrupted_load(
    spark, lake, monkeypatch, fatal_load
):
    months = [(2023, 11), (2023, 11), (2023, 12), (2024, 2)]
    bronze_df = doses(
        spark, *[{"received_at": datetime(*month, 1)} for month in months]
    )
    silver = lake.dataset("d", "silver", partition_by=LOAD_MONTH)
    interrupted_loader = MonthlyLoads(bronze_df, silver)

    def record_or_interrupt(load):
        if load == fatal_load:
            raise KeyboardInterrupt
        MonthlyLoads.record(interrupted_loader, load)

    monkeypatch.setattr(interrupted_loader, "record", record_or_interrupt)
    with pytest.raises(KeyboardInterrupt):
        interrupted_loader.run(loads_per_scan=2)
    assert MonthlyLoads(bronze_df, silver).run()[0] == fatal_load
    contents_after_resume = read_file_contents(silver)
    assert MonthlyLoads(bronze_df, silver).run() == []
    assert read_file_contents(silver) == contents_after_resume
    assert to_multiset(silver.read().drop(LOAD_MONTH)) == to_multiset(
        registry.STAGING_RULES.stage(bronze_df)
    )


def test_reconcile_detects_missing_duplicated_and_changed_rows(spark):
    unchanged, missing, duplicated, changed = (
        {"received_at": datetime(2024, n, 1)} for n in range(1, 5)
    )
    bronze_df = doses(spark, unchanged, unchanged, missing, duplicated, changed)
    stored_df = doses(
        spark,
        unchanged,
        unchanged,
        duplicated,
        duplicated,
        {**changed, "remarks": "edited"},
    )
    assert to_multiset(
        reconcile(bronze_df, registry.STAGING_RULES.stage(stored_df))
    ) == to_multiset(
        [
            ("2024-01", 2, 2, True),
            ("2024-02", 1, 0, False),
            ("2024-03", 1, 2, False),
            ("2024-04", 1, 1, False),
        ]
    )


@pytest.mark.parametrize(
    "change",
    [
        {"received_at": datetime(2024, 1, 1) + timedelta(microseconds=1)},
        {"county": None, "vaccine_name": "moved"},
    ],
)
def test_reconcile_detects_minimal_changes(spark, change):
    record = {"received_at": datetime(2024, 1, 1), "county": "moved"}
    silver_df = registry.STAGING_RULES.stage(doses(spark, record | change))
    assert to_multiset(reconcile(doses(spark, record), silver_df)) == to_multiset(
        [("2024-01", 1, 1, False)]
    )


def test_sql_preview_returns_five_source_rows(spark, tables_dir):
    preview = to_multiset(sql_preview(spark, tables_dir))
    source_rows = connect(tables_dir).sql(
        "SELECT immunization_id, client_id, nullif(client_first_name, ''), nullif(status, '') "
        "FROM immunizations"
    )
    assert preview.total() == 5
    assert preview <= to_multiset(source_rows.fetchall())


class TestCommandLine:
    @pytest.fixture(autouse=True)
    def on_the_test_session(self, spark, monkeypatch):
        monkeypatch.setattr("lakestage.cli.start_session", lambda _name: spark)

    @pytest.fixture
    def roots(self, job):
        return [
            "--read-root",
            job.source.lake.root,
            "--write-root",
            job.target.lake.root,
        ]

    def test_stage_twice_then_dedupe_and_purge(self, spark, job, roots):
        opted_out_record = {
            "client_id": 11,
            "patient_program_close_reason": "Opted out",
        }
        job.source.append(doses(spark, {}, opted_out_record))
        stage_args = ["stage", "--job-name", "nightly", "--environment", "test", *roots]
        assert (main(stage_args), main([*stage_args, "--single-file"])) == (0, 0)
        assert job.target.read().count() == 4
        assert main(["reconcile", *roots]) == 1
        assert main(["dedupe", "--read-root", job.target.lake.root]) == 0
        assert main(["reconcile", *roots]) == 0
        assert main(["purge", *roots]) == 0
        assert to_multiset(job.target.read().select("client_id")) == to_multiset(
            [(10,)]
        )

    def test_consolidate_compact_and_query(self, job, roots, capsys):
        files = {"1.csv": "a,b\n1,x\n", "2.csv": "b,a\ny,2\n"}
        write_raw_files(job.source.lake.dataset("raw", "drift"), files)
        source_args = [*roots[:2], "--source", "raw.drift"]
        assert main(["consolidate", *source_args, *roots[2:], "--target", "d.all"]) == 0
        assert to_multiset(job.target.lake.open("d", "all").read()) == to_multiset(
            [(0, 1, "x"), (1, 2, "y")]
        )
        assert main(["compact", *source_args]) == 0
        assert main(["sql", *roots[:2], "SELECT max(b || a) FROM raw.drift"]) == 0
        assert "y2" in capsys.readouterr().out

    @pytest.mark.parametrize(
        ("command", "records"),
        [
            ("loads", 3),
            ("stream --checkpoint {}", 3),
            ("merge --delivery one", 2),
            ("export", 3),
        ],
    )
    def test_command_is_idempotent(self, spark, job, roots, tmp_path, command, records):
        job.source.append(doses(spark, {}, {}, {"immunization_id": 2}))
        args = [arg.format(tmp_path / "progress") for arg in command.split()]
        for _ in range(2):
            assert main([*args, *roots, "--target", "d.out"]) == 0
        assert job.target.lake.open("d", "out").read().count() == records

    def test_full_reload_overwrites_silver_and_replaced_folders_are_listed(
        self, spark, job, roots, capsys
    ):
        write_raw_files(job.target, {"old.csv": "other,layout\n1,2\n"})
        assert main(["stage", "--full-reload", *roots]) == 1
        assert job.target.files() == ["old.csv"]
        job.source.append(doses(spark, {}))
        for options in ([], ["--single-file"]):
            assert main(["stage", "--full-reload", *options, *roots]) == 0
            assert derived(job) == to_multiset([("Ana Ruiz", COMPLETE_ADDRESS)])
        assert main(["replaced", "--read-root", job.target.lake.root]) == 0
        folders = capsys.readouterr().out.splitlines()
        assert [job.target.lake.storage.files(folder) for folder in folders].count(
            ["old.csv"]
        ) == 1
        assert len(folders) == 2

    def test_sql_joins_datasets_across_lakes(self, job, capsys):
        write_raw_files(
            job.source.lake.dataset("first", "names"), {"1.csv": "id,name\n1,Ana\n"}
        )
        write_raw_files(
            job.target.lake.dataset("second", "towns"),
            {"1.csv": "id,town\n1,Springs\n"},
        )
        root_args = [
            "--read-root",
            job.source.lake.root,
            "--read-root",
            job.target.lake.root,
        ]
        statement = "SELECT name || town FROM first.names JOIN second.towns USING (id)"
        assert main(["sql", *root_args, statement]) == 0
        assert "AnaSprings" in capsys.readouterr().out

    def test_list_shows_empty_and_hidden_objects(self, spark, job, roots, tmp_path):
        write_raw_files(
            job.source.lake.dataset("d", "set"), {"_SUCCESS": "", ".old/a b.csv": "abc"}
        )
        write_raw_files(job.source.lake.dataset("d", "set2"), {"other.csv": "x"})
        list_args = [
            "list",
            *roots[:2],
            "--output",
            str(tmp_path / "listed"),
            "--prefix",
        ]
        assert (main([*list_args, "d/absent/"]), main([*list_args, "d/set/"])) == (1, 0)
        listing_df = spark.read.parquet(str(tmp_path / "listed")).select(
            "object_key", "size_bytes"
        )
        assert to_multiset(listing_df) == to_multiset(
            [("d/set/_SUCCESS", 0), ("d/set/.old/a b.csv", 3)]
        )

    def test_promote_replay_and_ingest(self, spark, job, roots, tmp_path):
        schema = "table_name string, column_name string, ordinal int, required boolean"
        catalog_path = str(tmp_path / "catalog")
        table(spark, schema, [("d.inbox", "immunization_id", 1, True)]).write.parquet(
            catalog_path
        )
        files = {"a.csv": "immunization_id\n1\n", "b.csv": "Dose\n2\n"}
        write_raw_files(job.source.lake.dataset("d", "inbox"), files)
        common_args = [
            *roots,
            "--catalog",
            catalog_path,
            "--source",
            "d.inbox",
            "--target",
        ]
        assert main(["promote", *common_args, "d.bronze", "--batch", "monday"]) == 0
        assert (
            main(
                [
                    "replay",
                    *common_args,
                    "d.bronze",
                    "--match",
                    "Dose",
                    "immunization_id",
                ]
            )
            == 0
        )
        assert to_multiset(job.target.lake.open("d", "bronze").read()) == to_multiset(
            [("1",), ("2",)]
        )
        assert main(["ingest", *common_args, "d.silver"]) == 0
        assert job.target.lake.open("d", "silver").read().count() == 1

    def test_release_requires_key_and_recall_writes_letters(
        self, spark, job, roots, monkeypatch
    ):
        dose = {"vaccine_name": "Flu", "vaccination_date": "2020-01-01"}
        job.source.append(doses(spark, {**dose, "administered_indicator": "Y"}))
        release_args = ["release", *roots, "--source", str(job.source)]
        monkeypatch.delenv("LAKESTAGE_RELEASE_KEY", raising=False)
        assert main(release_args) == 1
        # Dummy key for testing only.
        monkeypatch.setenv("LAKESTAGE_RELEASE_KEY", "not-a-real-key")
        assert (main(release_args), main(["recall", *roots, "--vaccine", "flu"])) == (
            0,
            0,
        )
        assert (
            job.target.lake.open("exports", "Recall").read().first().names == "Ana Ruiz"
        )

    def test_plan_writes_result_to_output_path(self, spark, tables_dir, tmp_path):
        output_path = str(tmp_path / "result")
        assert (
            main(
                [
                    "plan",
                    "columns.limit_rows",
                    "--tables",
                    tables_dir,
                    "--output",
                    output_path,
                ]
            )
            == 0
        )
        assert spark.read.parquet(output_path).count() == 5

    def test_failure_returns_nonzero_exit_code(self, roots, caplog):
        assert main(["stage", *roots]) == 1
        assert "bronzehealth.Immunization" in caplog.text
