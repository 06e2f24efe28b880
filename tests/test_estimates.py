"""Tests comparing sketch and sample estimates with exact counts."""

from collections import Counter

from lakestage.operators.profile import estimate_distinct, find_frequent_values
from lakestage.plans import profiles, sql
from tests.support import to_multiset, connect


def test_distinct_estimates_are_within_tolerance(spark, tables_dir):
    exact_counts = connect(tables_dir).sql(
        f"SELECT column_name, count(value), count(DISTINCT value) "
        f"FROM {sql.cells('immunizations')} GROUP BY 1 ORDER BY 1"
    )
    estimates = sorted(profiles.approx_distinct_profile(spark, tables_dir).collect())
    for estimate, (name, non_null, distinct) in zip(
        estimates, exact_counts.fetchall(), strict=True
    ):
        assert (estimate.column_name, estimate.non_null) == (name, non_null)
        assert abs(estimate.distinct_estimate - distinct) <= max(2, 0.05 * distinct)


def test_distinct_estimates_for_unique_constant_and_null_columns(spark):
    df = spark.range(200_000, numPartitions=16)
    df = df.selectExpr("id", "'' AS blank", "CAST(NULL AS STRING) AS nothing")
    estimates = dict(estimate_distinct(df).drop("non_null").collect())
    assert 190_000 <= estimates.pop("id") <= 200_000
    assert estimates == {"blank": 1, "nothing": 0}


def test_frequent_values_are_complete_and_within_error_bounds(spark, tables_dir):
    connection = connect(tables_dir)
    [(row_count,)] = connection.sql("SELECT count(*) FROM immunizations").fetchall()
    value_counts = connection.sql(
        f"SELECT column_name, value, count(*) FROM {sql.cells('immunizations')} "
        "WHERE value IS NOT NULL AND column_name <> 'received_at' GROUP BY 1, 2"
    )
    exact_counts = {
        (name, value): count for name, value, count in value_counts.fetchall()
    }
    estimates = profiles.approx_frequent_values(spark, tables_dir).collect()
    frequent_keys = {
        key for key, count in exact_counts.items() if count > 0.01 * row_count
    }
    assert frequent_keys <= {row[:2] for row in estimates}
    for row in estimates:
        assert row.row_count == row_count
        assert exact_counts[row[:2]] >= 0.005 * row_count
        assert abs(row.count_estimate - exact_counts[row[:2]]) <= 0.005 * row_count


def test_finds_frequent_value_just_above_threshold(spark):
    value_expr = "CASE WHEN id < 2001 THEN '' WHEN id < 3000 THEN 'rare' ELSE string(id) END AS v"
    (result,) = find_frequent_values(
        spark.range(200_000).selectExpr(value_expr), ["v"]
    ).collect()
    assert result.value == ""
    assert abs(result.count_estimate - 2001) <= 1000


def test_preview_samples_input_rows_from_every_facility(spark, tables_dir):
    columns = ["immunization_id", "client_id", "client_first_name", "status"]
    query = f"SELECT {sql.FACILITY}, {', '.join(columns)} FROM immunizations"
    records = connect(tables_dir).sql(query).fetchall()
    sample_df = profiles.sample_preview_by_facility(spark, tables_dir)
    assert to_multiset(sample_df.select("facility", *columns)) <= to_multiset(records)
    assert to_multiset(
        sample_df.select("facility", "sample_no", "facility_records")
    ) == to_multiset(
        (facility, index + 1, record_count)
        for facility, record_count in Counter(record[0] for record in records).items()
        for index in range(min(record_count, 5))
    )
