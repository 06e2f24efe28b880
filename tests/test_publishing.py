"""Tests for releases, mailings and reviewed client merges. Personal data and keys are synthetic."""

import hmac
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lakestage.jobs.recalls import find_overdue_clients, write_mailing
from lakestage.jobs.releases import hmac_sha256, release_doses
from lakestage.jobs.reviews import ClientMerge
from tests.support import COMPLETE_ADDRESS, to_multiset, doses, get_physical_plan, table


@pytest.mark.parametrize("key", [b"short-key", b"long-key" * 20])
def test_hmac_matches_stdlib_and_does_not_leak_key_in_query_plan(spark, key):
    df = table(spark, "text string", [("dose:1",), ("é",)])
    signed = df.select("text", hmac_sha256(spark, key)(F.col("text")))
    expected = [
        (text, hmac.new(key, text.encode(), "sha256").hexdigest())
        for text in ("dose:1", "é")
    ]
    assert to_multiset(signed) == to_multiset(expected)
    assert "0x" not in get_physical_plan(signed, "extended")


def test_release_suppresses_small_groups(spark, lake):
    base_record = {
        "client_birth_date": "1987-05-05",
        "client_gender": " f",
        "vaccination_date": "2024-02-30",
    }
    large_group = [{**base_record, "client_id": n, "county": "N/A"} for n in range(5)]
    single_client = [
        {**base_record, "immunization_id": n, "county": "Tiny"} for n in range(5)
    ]
    release = lake.dataset("d", "release")
    assert (
        release_doses(
            doses(spark, *large_group, *single_client, {"client_id": None}),
            release,
            b"key",
        )
        == 10
    )
    assert to_multiset(
        release.read().drop("dose_token", "client_token")
    ) == to_multiset(
        [(1980, "F", None, None, None, False), (None, None, None, None, None, True)] * 5
    )


def test_overdue_clients_share_one_letter_per_address(spark, lake):
    def make_dose(client_id, day, **overrides):
        defaults = {
            "administered_indicator": "Y",
            "vaccine_name": " flu",
            "vaccination_date": day,
        }
        return {**defaults, "client_id": client_id, **overrides}

    records = doses(
        spark,
        make_dose(1, "2024-01-01"),
        make_dose(1, "2024-02-01"),
        make_dose(2, "01/20/2024", client_first_name="Bo"),
        make_dose(3, "2024-01-01", city=None),
        make_dose(4, "2024-01-21"),
        make_dose(5, "2024-01-01", patient_program_close_reason="Opted out"),
    )
    overdue = find_overdue_clients(records, "FLU", date(2024, 1, 31), 10)
    assert to_multiset(
        overdue.select("client_id", "days_overdue", "letter_id", "recipients")
    ) == to_multiset([(1, 20, 1, 2), (2, 1, 1, 2), (3, 20, None, None)])
    mailing = lake.dataset("d", "mailing")
    unreachable = lake.dataset("d", "unreachable")
    assert write_mailing(overdue, mailing, unreachable) == (1, 1)
    assert to_multiset(mailing.read()) == to_multiset(
        [(1, 1, COMPLETE_ADDRESS, 2, "Ana Ruiz; Bo Ruiz")]
    )


def test_reviewed_clients_merge_unless_decisions_conflict(spark, lake):
    decisions = [
        (2, 1, True),
        (2, 3, True),
        (3, 2, None),
        (4, 5, True),
        (5, 6, True),
        (6, 4, False),
    ]
    decisions += [(7, 8, True), (8, 7, False)]
    reviews = table(
        spark,
        "client_id_a bigint, client_id_b bigint, same_person boolean, review_id bigint, "
        "queued_at timestamp_ntz",
        [(*decision, n, datetime(2024, 1, 1)) for n, decision in enumerate(decisions)],
    )
    merge = ClientMerge.of(lake.dataset("d", "silver"))
    merge.silver.append(
        table(spark, "n int, client_id bigint", enumerate([3, 3, 5, 8, None]))
    )
    for _ in range(2):
        merge.run(reviews)
    assert to_multiset(merge.silver.read().drop("n")) == to_multiset(
        [(1, 3, False), (1, 3, False), (5, 5, True), (8, 8, False), (None, None, False)]
    )
    assert to_multiset(merge.retired.read()) == to_multiset([(2, 1), (3, 1)])
    assert to_multiset(merge.disputed.read()) == to_multiset([(4, 4), (5, 4), (6, 4)])
