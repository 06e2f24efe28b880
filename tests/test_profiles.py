"""Tests for client profile comparison and candidate pairing. All personal data is synthetic."""

from itertools import product

import pytest

from lakestage.learning.duplicates import generate_candidate_pairs
from lakestage.learning.profiles import ClientProfiles
from tests.support import to_multiset, doses, get_physical_plan, table

FIELDS = (
    "client_id",
    "client_first_name",
    "client_last_name",
    "street_name",
    "zip_code",
)
RECORDS = [
    (1, "Marisol", "Quenneth", "Elm", "02134"),
    (2, "Mairsol", "Queneth", "Oak", "02134"),
    (3, "Marisol", "Tal", "Yew", "55236"),
    (3, "Ivo", "Brandt", "Elm", "55236"),
    (4, "Ivor", "Brandt", "Ash", "71845"),
    (4, "Zed", "Okafor", "Oak", "71845"),
    (5, "Beatrix", "Wexcombe", "Fir", "90417"),
]


def build_profiles(spark, **options):
    return ClientProfiles(
        doses(spark, *[dict(zip(FIELDS, record)) for record in RECORDS]), **options
    )


def compare_all_pairs(spark, profiles):
    pairs = table(
        spark, "client_id_a bigint, client_id_b bigint", product(range(1, 7), repeat=2)
    )
    return profiles.compare(profiles.attach(pairs)).selectExpr(
        *pairs.columns, "sort_array(same)", "sort_array(close)"
    )


def test_small_profiles_are_compared_without_a_join(spark):
    assert "Join" not in get_physical_plan(
        compare_all_pairs(spark, build_profiles(spark))
    )


@pytest.mark.usefixtures("as_on_large_data")
def test_comparison_is_independent_of_large_profile_threshold(spark):
    all_large, some_large, none_large = (
        to_multiset(
            compare_all_pairs(spark, build_profiles(spark, crowded_sightings=limit))
        )
        for limit in (0, 1, 2)
    )
    assert all_large == some_large == none_large
    assert none_large.total() == 36
    assert (1, 2, ("zip",), ("any_first", "any_last", "zip")) in none_large
    assert (3, 4, ("any_last", "last"), ("any_first", "any_last", "last")) in none_large
    assert {(1, 5, None, None), (3, 6, None, None)} <= set(none_large)


@pytest.mark.usefixtures("as_on_large_data")
def test_blocking_shuffle_excludes_profile_column(spark, written_plans):
    profiles = build_profiles(spark)
    written_plans.clear()
    generate_candidate_pairs(profiles)
    blocking_plans = [
        plan for plan in written_plans if "hashpartitioning(block" in plan
    ]
    assert blocking_plans
    assert not any("profile#" in plan for plan in blocking_plans)
