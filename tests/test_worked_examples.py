"""Tests for reports and audits on small inputs, with expected results computed by hand, not by SQL.

All people, SSNs and phone numbers are synthetic.
"""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakestage import registry
from lakestage.plans import inventory, profiles, quality, reports
from tests.support import COMPLETE_ADDRESS, COMPLETE_DOSE, DOSE_SCHEMA, to_multiset

DAY_1, DAY_2, DAY_3 = (datetime(2024, 1, day) for day in (1, 2, 3))
ADMINISTERED_DOSE = {
    "administered_indicator": "Y",
    "vaccine_name": "Flu",
    "vaccination_date": "2024-01-05",
}
MAIN_PREFIX = registry.IMMUNIZATION_PREFIX


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a plan on ``COMPLETE_DOSE`` overrides or object contents by key."""

    def write_table(name, rows, schema=None):
        pq.write_table(pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet")

    def run_plan(plan, *doses, updates=(), objects=None, times=None, declared=()):
        for name, overrides in (
            ("immunizations", doses),
            ("immunization_updates", updates),
        ):
            write_table(
                name, [COMPLETE_DOSE | override for override in overrides], DOSE_SCHEMA
            )
        uploads = [
            {
                "object_key": key,
                "last_modified": (times or {}).get(key, DAY_2),
                "content": content,
            }
            for key, content in (objects or {}).items()
        ]
        write_table("lake_objects", uploads)
        catalog_fields = (
            "table_name",
            "ordinal",
            "column_name",
            "data_type",
            "required",
        )
        catalog_entries = [
            (registry.IMMUNIZATION_TABLE, n, *entry)
            for n, entry in enumerate(declared, 1)
        ]
        write_table(
            "catalog_columns",
            [dict(zip(catalog_fields, entry)) for entry in catalog_entries],
        )
        return plan(spark, str(tmp_path))

    return run_plan


def test_rollup_counts_corrected_dose_once_per_group(run):
    rollup_df = run(
        reports.doses_rollup,
        {**ADMINISTERED_DOSE, "county": " east"},
        {**ADMINISTERED_DOSE, "county": "EAST", "vaccination_date": "02/05/2024"},
        {
            **ADMINISTERED_DOSE,
            "immunization_id": 2,
            "client_id": None,
            "county": "N/A",
            "vaccination_date": "2024-3-7",
        },
        {**ADMINISTERED_DOSE, "immunization_id": 3, "administered_indicator": "y"},
        {**ADMINISTERED_DOSE, "immunization_id": None},
    )
    assert to_multiset(rollup_df) == to_multiset(
        [
            (3, "EAST", "FLU", "2024-01", 1, 1),
            (3, "EAST", "FLU", "2024-02", 1, 1),
            (3, "unknown", "FLU", "unknown", 1, 0),
            (2, "EAST", "FLU", "all", 1, 1),
            (2, "unknown", "FLU", "all", 1, 0),
            (1, "EAST", "all", "all", 1, 1),
            (1, "unknown", "all", "all", 1, 0),
            (0, "all", "all", "all", 2, 1),
        ]
    )


def test_lot_reaction_rate_is_compared_with_vaccine_baseline(run):
    lot_reactions = [
        (1, "a", "  MILD: sore"),
        (1, "A ", None),
        (2, "A", "not mild"),
        (3, "B", "None"),
        (4, "NA", "Severe"),
    ]
    rates_df = run(
        reports.lot_reaction_rates,
        *[
            {
                **ADMINISTERED_DOSE,
                "immunization_id": n,
                "lot_number": lot,
                "reaction": reaction,
            }
            for n, lot, reaction in lot_reactions
        ],
    )
    assert to_multiset(rates_df) == to_multiset(
        [("FLU", "A", 2, 1, 0.5, 1 / 3), ("FLU", "B", 1, 0, 0.0, 1 / 3)]
    )


def test_dose_intervals_use_distinct_dates(run):
    vaccination_dates = ["2024-03-01", "2024-02-28", "02/28/2024", "2024-02-30"]
    intervals_df = run(
        reports.dose_intervals,
        *[{**ADMINISTERED_DOSE, "vaccination_date": day} for day in vaccination_dates],
    )
    assert to_multiset(intervals_df) == to_multiset(
        [
            (10, "FLU", date(2024, 2, 28), 2, 1, None),
            (10, "FLU", date(2024, 3, 1), 1, 2, 2),
        ]
    )


def test_reporting_lag_includes_negative_values(run):
    received_times = [datetime(2024, 1, day, 23, 59) for day in (3, 5, 6, 7, 25)]
    lags_df = run(
        reports.approx_reporting_lag,
        *[{**ADMINISTERED_DOSE, "received_at": ts} for ts in received_times],
        {},
    )
    assert to_multiset(lags_df) == to_multiset([("unknown", 5, 1, 20, 20, 20)])


def test_client_directory_selects_name_and_address_independently(run):
    directory_df = run(
        reports.client_directory,
        {"received_at": DAY_1},
        {
            "received_at": DAY_2,
            "client_first_name": "Al",
            "city": "",
            "immunization_id": 2,
        },
        {
            "received_at": DAY_2,
            "client_first_name": "Aa",
            "city": None,
            "immunization_id": None,
        },
        {"received_at": DAY_3, "client_first_name": None, "city": None},
        {"client_id": None},
    )
    assert to_multiset(directory_df) == to_multiset(
        [(10, "Al Ruiz", COMPLETE_ADDRESS, DAY_1, 2)]
    )


def test_diff_delivery_classifies_unchanged_stale_changed_and_new_records(run):
    existing_records = [
        {"immunization_id": n, "received_at": DAY_2, "status": "a"} for n in (1, 2, 3)
    ]
    incoming_records = [
        {
            "immunization_id": 1,
            "received_at": DAY_1,
            "status": "a",
            "remarks": "",
            "city": "New",
        },
        {"immunization_id": 2, "received_at": DAY_1, "status": "b"},
        {"immunization_id": 3, "received_at": DAY_2, "status": "z"},
        {"immunization_id": 3, "received_at": DAY_2, "status": "A", "lot_number": "1"},
        {"immunization_id": 4, "received_at": DAY_3},
    ]
    assert to_multiset(
        run(quality.diff_delivery, *existing_records, updates=incoming_records)
    ) == to_multiset(
        [
            (1, "unchanged", [], DAY_2, DAY_1),
            (2, "stale", ["status"], DAY_2, DAY_1),
            (3, "changed", ["lot_number", "status"], DAY_2, DAY_2),
            (4, "new", [], None, DAY_3),
        ]
    )


def test_conflicting_versions_distinguishes_null_from_empty_string(run):
    versions_df = run(
        quality.conflicting_versions,
        {"received_at": DAY_1},
        {"received_at": DAY_3},
        {"immunization_id": 2, "received_at": DAY_2},
        {"immunization_id": 2, "received_at": DAY_2, "remarks": "", "city": "SPRINGS"},
        {"immunization_id": 3},
    )
    assert to_multiset(versions_df) == to_multiset(
        [(1, 2, 1, [], DAY_1, DAY_3), (2, 2, 2, ["city", "remarks"], DAY_2, DAY_2)]
    )


def test_values_are_validated_against_catalog_schema(run):
    declared_columns = [
        ("client_age", "int", False),
        ("city", "string", True),
        ("absent", "date", True),
    ]
    ages = [" +7 ", "4.5", "3000000000", "N/A"]
    validation_df = run(
        quality.validate_against_catalog,
        *[{"client_age": age} for age in ages],
        declared=declared_columns,
    )
    assert to_multiset(validation_df) == to_multiset(
        [
            ("client_age", "int", False, 1, 2, "3000000000", False),
            ("city", "string", True, 0, 0, None, True),
            ("absent", "date", True, 4, 0, None, False),
        ]
    )


def test_typed_load_reports_invalid_columns(run):
    valid_record = {
        **ADMINISTERED_DOSE,
        "client_age": " +7 ",
        "client_birth_date": "02/29/2020",
        "dose_sequence": "NA",
    }
    invalid_record = {
        "client_id": None,
        "client_age": "6 mo",
        "vaccination_date": "2024-02-30",
    }
    loaded_df = run(
        quality.load_typed_immunizations, valid_record, invalid_record
    ).drop("received_at")
    invalid_columns = ["client_age", "client_id", "vaccination_date", "vaccine_name"]
    assert to_multiset(loaded_df) == to_multiset(
        [
            (
                1,
                10,
                date(2020, 2, 29),
                7,
                "Flu",
                date(2024, 1, 5),
                None,
                "02134",
                [],
                False,
            ),
            (1, None, None, None, None, None, None, "02134", invalid_columns, True),
        ]
    )


def test_compare_staging_rules_reports_text_and_inferred_differences(run):
    outcomes_df = run(
        quality.compare_staging_rules,
        {},
        {"apartment": None, "client_last_name": "NA"},
        {"city": ""},
    )
    assert outcomes_df.count() == 10
    assert to_multiset(outcomes_df.filter("records > 0")) == to_multiset(
        [
            ("client_full_name", "same", 2),
            ("client_full_name", "only_text", 1),
            ("Address", "different", 1),
            ("Address", "only_inferred", 1),
            ("Address", "both_null", 1),
        ]
    )


def test_address_loss_report_groups_by_missing_fields(run):
    incomplete = {"zip_code": "", "apartment": None}
    losses_df = run(
        quality.address_loss_report,
        {"city": "N/A"},
        incomplete,
        incomplete,
        {**incomplete, "client_id": None},
    )
    assert to_multiset(losses_df) == to_multiset(
        [("none", 1, 1, 0.25), ("apartment,zip_code", 3, 1, 0.75)]
    )


def test_pii_leak_detection_ignores_number_separators(run):
    pii_record = {
        "client_ssn": "900-00-0001",
        "primary_contact_home_phone": "(201) 555-0101",
        "primary_contact_cell_phone": "1111111111",
        "primary_contact_work_phone": "555-0104",
        "received_at": DAY_1,
    }
    leaks_df = run(
        quality.dropped_value_leaks,
        {**pii_record, "remarks": "201.555.0101, 1111111111, 555-0104"},
        pii_record,
    )
    assert to_multiset(leaks_df) == to_multiset(
        [(1, 10, DAY_1, "primary_contact_home_phone")]
    )


def test_completeness_by_facility_includes_overall_rate(run):
    records = [("East", "x"), ("East", ""), ("East", "NULL"), ("East", " "), ("", "x")]
    completeness_df = run(
        profiles.completeness_by_facility,
        *[
            {"administered_at": facility, "county": county}
            for facility, county in records
        ],
    )
    rows = to_multiset(completeness_df)
    assert rows.total() == 2 * 59
    assert (
        to_multiset(
            [
                ("East", "county", 4, 1, 1, 0.5, 0.6),
                ("unknown", "county", 1, 0, 0, 1.0, 0.6),
            ]
        )
        <= rows
    )


def test_only_exact_null_markers_count_as_missing(run):
    counties = [None, "", "NA", "Null", " ", "NA "]
    counts = dict(
        run(profiles.count_non_null, *[{"county": name} for name in counties]).collect()
    )
    assert (len(counts), counts["county"], counts["remarks"], counts["client_id"]) == (
        59,
        3,
        0,
        6,
    )


def test_profile_counts_empty_strings_and_includes_empty_table(run):
    rows = to_multiset(
        run(profiles.profile_columns, {"client_suffix": ""}, {"client_id": None})
    )
    assert rows.total() == 2 * 59
    assert rows >= to_multiset(
        [
            ("immunizations", "client_id", 2, "bigint", True, 2, 1),
            ("immunizations", "client_suffix", 5, "string", True, 2, 1),
            ("immunization_updates", "received_at", 59, "timestamp_ntz", True, 0, 0),
        ]
    )


def test_schema_crawl_merges_headers_in_first_seen_order(run):
    objects = {
        "d/t/2.csv": "flag,n,gap,\nTRUE,3,1,x\n",
        "d/t/1.csv": "n,word\n1,4D\n2,NA\nx,y,z\n",
        "d/x": "a\n1",
    }
    assert to_multiset(
        run(inventory.crawl_lake_schemas, objects=objects)
    ) == to_multiset(
        [
            ("d.t", "n", 1, "bigint", 3),
            ("d.t", "word", 2, "string", 1),
            ("d.t", "flag", 3, "boolean", 1),
            ("d.t", "gap", 4, "double", 1),
        ]
    )


def test_detects_type_conflicts_between_files(run):
    contents = {
        "a": "n,s\n1,x\n",
        "b": "n,s\n,x\n",
        "c": "n,s\n2,x,extra\n",
        "d": "n,s\n",
    }
    conflicts_df = run(
        inventory.file_type_conflicts,
        objects={MAIN_PREFIX + k: v for k, v in contents.items()},
    )
    assert to_multiset(conflicts_df) == to_multiset(
        [("n", "bigint", 2, f"{MAIN_PREFIX}a"), ("n", "double", 1, f"{MAIN_PREFIX}b")]
    )


def test_header_drift_reports_missing_extra_duplicate_and_reordered_columns(run):
    declared_columns = [(name, "string", False) for name in "abc"]
    objects = {
        f"{MAIN_PREFIX}1": 'a,"b",c\n',
        f"{MAIN_PREFIX}2": "c,a,a,B,\n1\n",
        "other/table/3": "a\n",
    }
    drift_df = run(
        inventory.header_drift_report, objects=objects, declared=declared_columns
    )
    assert to_multiset(drift_df.drop("table_name")) == to_multiset(
        [
            (f"{MAIN_PREFIX}1", [], [], [], False, True),
            (f"{MAIN_PREFIX}2", ["b"], ["", "B"], ["a"], True, False),
        ]
    )


def test_duplicate_uploads_treats_earliest_upload_as_original(run):
    objects = dict.fromkeys(["d/t/a", "d/t/b", "d/t/c", "d/t/_d", "d/u/a"], "é\n") | {
        "d/t/e": "é\r\n"
    }
    duplicates_df = run(
        inventory.duplicate_uploads,
        objects=objects,
        times={"d/t/b": DAY_1, "d/t/c": DAY_1},
    )
    assert to_multiset(duplicates_df) == to_multiset(
        [("d/t/a", "d/t/b", 3, 3), ("d/t/c", "d/t/b", 3, 3)]
    )


def test_counts_records_and_distinct_headers_per_dataset(run):
    objects = {
        "d/t/1": 'a,b\n"x\ny"\n\n,\n',
        "d/t/2": '"a",b\r\n1',
        "d/t/3": "b\n",
        "d/t/_SUCCESS": "",
        "d/x": "a",
    }
    totals_df = run(
        inventory.count_dataset_records, objects=objects, times={"d/t/_SUCCESS": DAY_3}
    )
    assert to_multiset(totals_df) == to_multiset([("d", "t", 4, 23, DAY_3, 3, 3, 2)])


def test_listing_excludes_objects_outside_prefix(run):
    objects = {
        f"{MAIN_PREFIX}_late/a b+c": "é",
        f"{MAIN_PREFIX}.keep": "x",
        f"{MAIN_PREFIX}empty": "",
        f"{registry.INBOX_PREFIX}a": "x",
    }
    assert to_multiset(
        run(inventory.list_dataset_files, objects=objects)
    ) == to_multiset(
        [
            ("_late/a b+c", 2, DAY_2, True),
            (".keep", 1, DAY_2, False),
            ("empty", 0, DAY_2, False),
        ]
    )
