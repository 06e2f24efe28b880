"""Test the generic operators against plain Python reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakestage import MissingColumnsError
from lakestage.operators import columns, tuples
from lakestage.operators.components import (
    find_connected_components,
    build_edges_to_min_node,
)
from lakestage.operators.history import build_value_history
from lakestage.operators.ordering import with_offsets
from lakestage.operators.sampling import sample_per_group
from lakestage.operators.skew import LookupTable, with_group_totals
from tests.support import to_multiset, get_physical_plan, table


def test_strict_drop_reports_all_missing_columns(spark):
    df = table(spark, "a int, B int, c int", [(1, 2, 3)])
    assert columns.drop_columns(df, ["a", "b", "x"]).columns == ["c"]
    with pytest.raises(MissingColumnsError, match="b, x"):
        columns.drop_columns(df, ["a", "b", "x"], strict=True)


def test_union_by_name_matches_exact_names_and_widens_types(spark):
    left = table(spark, "a string, b int, c int, `x.y` int", [("word", 1, 1, 1)])
    right = table(spark, "c double, b bigint, a int, d int", [(0.5, 2, 3, 4)])
    unioned = columns.union_by_name(left, right.toDF("c", "b", "a", "A"))
    assert unioned.dtypes == [
        ("a", "string"),
        ("b", "bigint"),
        ("c", "double"),
        ("x.y", "int"),
        ("A", "int"),
    ]
    assert to_multiset(unioned) == to_multiset(
        [("word", 1, 1.0, 1, None), ("3", 2, 0.5, None, 4)]
    )
    assert to_multiset(columns.select_columns(unioned, ["A", "a"])) == to_multiset(
        [(None, "word"), (4, "3")]
    )


def test_from_tuples_reports_rejection_reasons(spark):
    df = table(
        spark,
        "id int, cells array<string>",
        enumerate([["", "-1"], None, ["a"], ["a", "4.5"], [None, "1"]]),
    )
    result = tuples.from_tuples(
        df, "cells", StructType.fromDDL("name string NOT NULL, pay int")
    )
    assert to_multiset(result.accepted) == to_multiset([(0, "", -1)])
    assert dict(result.rejected.select("id", "reason").collect()) == {
        1: "no tuple",
        2: "1 cells instead of 2",
        3: "pay is not of type int",
        4: "name is not of type string",
    }


def test_from_column_lists_reports_rejection_reasons(spark):
    rows = [(0, [float("nan")], ["x"]), (1, None, []), (2, [1.0], [])]
    result = tuples.from_column_lists(
        table(spark, "id int, a array<double>, b array<string>", rows), ["a", "b"]
    )
    assert to_multiset(result.accepted) == to_multiset([(0, 0, None, "x")])
    reasons = dict(result.rejected.select("id", "reason").collect())
    assert reasons == {1: "a list is missing", 2: "lists differ in length"}


@pytest.mark.usefixtures("as_on_large_data")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_skew_join_matches_plain_join(spark, how):
    keys = [1] * 3000 + [None] * 2000 + [2] * 1500 + [3] * 1000 + list(range(9))
    df = table(spark, "n int, k int", enumerate(keys))
    lookup = table(
        spark, "k int, v string", [(k, f"v{k}") for k in (1, 3, 5, 99, None)]
    )
    joined = LookupTable(lookup, ["k"], hot_keys=3).join(df, how)
    assert all(
        join in get_physical_plan(joined)
        for join in ("BroadcastHashJoin", "SortMergeJoin")
    )
    assert to_multiset(joined) == to_multiset(df.join(lookup, "k", how))


@pytest.mark.usefixtures("as_on_large_data")
def test_group_totals_cover_all_rows_and_spread_hot_key_across_partitions(spark):
    rows = [(n, "hot" if n % 3 else f"k{n % 2}") for n in range(3000)]
    aggregations = {"total": (F.sum, F.col("n")), "least": (F.min, F.col("n"))}
    groups = {key: [n for n, row_key in rows if row_key == key] for _, key in rows}
    result = with_group_totals(
        table(spark, "n int, k string", rows), ["k"], "n", aggregations
    )
    assert to_multiset(result) == to_multiset(
        (key, n, sum(groups[key]), min(groups[key])) for n, key in rows
    )
    key_partitions = to_multiset(result.select("k", "total", F.spark_partition_id()))
    assert sorted(key for key, *_ in key_partitions) == ["hot"] * 4 + ["k0", "k1"]


@pytest.mark.usefixtures("as_on_large_data")
def test_offsets_accumulate_across_partitions(spark):
    rng = random.Random(5)
    sizes = {f"key {n}": rng.choice([0, 1, 3_000_000_000]) for n in range(200)}
    result = with_offsets(
        table(spark, "k string, size bigint", sizes.items()), ["k"], "size"
    )
    expected = zip(
        sorted(sizes), accumulate((sizes[key] for key in sorted(sizes)), initial=0)
    )
    assert to_multiset(result.select("k", "offset")) == to_multiset(expected)
    assert "SinglePartition" not in get_physical_plan(result)


@pytest.mark.parametrize("crowded_rows", [0, 100, 1000])
def test_value_history_is_independent_of_skew_threshold(spark, crowded_rows):
    rng = random.Random(6)
    start = datetime(2024, 3, 9, 22)
    rows = [
        (
            key,
            start + timedelta(minutes=rng.randrange(600)),
            rng.choices("abc", [8, 1, 1])[0],
        )
        for key in rng.choices(range(30), [30, *[1] * 29], k=900)
    ]
    expected = []
    for key in {key for key, _, _ in rows}:
        max_by_time = {
            time: value for row_key, time, value in sorted(rows) if row_key == key
        }
        change_times = [next(run) for _, run in groupby(max_by_time, max_by_time.get)]
        for version, (begin, end) in enumerate(pairwise([*change_times, None]), 1):
            expected.append((key, version, max_by_time[begin], begin, end, end is None))
    ignored_rows = [(None, start, "a"), (0, start, None)]
    df = table(spark, "k int, t timestamp_ntz, v string", rows + ignored_rows)
    assert to_multiset(
        build_value_history(df, "k", "t", "v", crowded_rows)
    ) == to_multiset(expected)


@pytest.mark.usefixtures("as_on_large_data")
def test_connected_components_handle_long_chains_and_hot_keys(spark):
    rng = random.Random(8)
    ids = rng.sample(range(-1000, 1000), 700)
    chain = ids[:200]
    ordered_chain = sorted(ids[200:400])
    hot_key_nodes = ids[400:690]
    isolated = ids[690:]
    chain_edges = [*pairwise(chain), *pairwise(ordered_chain)]
    node_keys = [(node, key) for key, pair in enumerate(chain_edges) for node in pair]
    node_keys += [(node, -1) for node in hot_key_nodes * 2]
    edges = build_edges_to_min_node(table(spark, "node bigint, key int", node_keys))
    components = find_connected_components(table(spark, "node bigint", zip(ids)), edges)
    groups = [chain, ordered_chain, hot_key_nodes, *zip(isolated)]
    assert to_multiset(components) == to_multiset(
        (node, min(group), len(group)) for group in groups for node in group
    )


def test_sampling_is_uniform_across_duplicate_rows(spark):
    values = ["common"] * 12 + ["rare"] * 2 + [None] * 5 + ["single"]
    df = table(spark, "g int, v string", [(g, v) for g in range(2000) for v in values])
    sample = sample_per_group(df, "g", size=5, seed=1).collect()
    assert {row.group_rows for row in sample} == {len(values)}
    assert Counter(row.sample_no for row in sample) == dict.fromkeys(range(1, 6), 2000)
    assert to_multiset(row[:2] for row in sample) <= to_multiset(df)
    for value, count in Counter(row.v for row in sample).items():
        assert count / len(sample) == pytest.approx(
            values.count(value) / len(values), abs=0.015
        )


def test_sampling_depends_on_seed_but_not_row_order(spark):
    rows = [("big", n // 2) for n in range(200)] + [("small", 1), ("small", 1)]

    def draw_sample(input_rows, seed):
        df = table(spark, "g string, v int", input_rows).repartition(3)
        return to_multiset(sample_per_group(df, "g", size=5, seed=seed))

    assert draw_sample(rows, 1) == draw_sample(rows[::-1], 1) != draw_sample(rows, 2)
    assert draw_sample(rows, 1).total() == 7
