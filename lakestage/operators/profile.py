"""Column profiling statistics, each computed in a single pass with map-side aggregation."""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.functions.text import MISSING_MARKERS, quoted, string_array_literal
from lakestage.sources.scratch import materialize

# Builds an aggregate expression for the given column name.
Measure = Callable[[str], Column]

_TASK_GROUPS = 1024


def cells(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Unpivot the named columns into rows of column ``position`` and string ``value``."""
    casts = ", ".join(f"CAST({quoted(name)} AS STRING)" for name in names)
    return df.selectExpr(
        f"posexplode(array({casts})::ARRAY<STRING>) AS (position, value)"
    )


def lookup_by_position(values: Sequence[str]) -> Column:
    """Index ``values``, such as column names or types, by the ``position`` column."""
    return string_array_literal(values)[F.col("position")]


def summarize_columns(
    df: DataFrame,
    names: Sequence[str],
    measures: Mapping[str, Measure],
    *group_exprs: Column,
) -> DataFrame:
    """Aggregate ``measures`` into one row per group and column.

    Returns ``column_name``, ``position``, ``row_count`` and the measures. Without grouping, an
    empty DataFrame still produces one row per column.
    """
    agg_exprs = [
        F.array(*map(measure, names)).alias(alias)
        for alias, measure in measures.items()
    ]
    return (
        df.groupBy(*group_exprs)
        .agg(F.count("*").alias("row_count"), *agg_exprs)
        .select(
            "*",
            F.posexplode(string_array_literal(names)).alias("position", "column_name"),
        )
        .withColumns({alias: F.col(alias)[F.col("position")] for alias in measures})
    )


def count_present(name: str) -> Column:
    """Count the values that are not null, NaN, empty or a missing-value marker."""
    return _count_excluding(name, ("", *MISSING_MARKERS))


def count_non_missing(df: DataFrame) -> DataFrame:
    """Count the non-missing values in every column, as defined by ``count_present``."""
    counts_df = summarize_columns(df, df.columns, {"non_null": count_present})
    return counts_df.select("column_name", "non_null")


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's ordinal, data type, nullability, row count and non-null count."""
    nullable = [str(field.nullable) for field in df.schema]
    return summarize_columns(df, df.columns, {"non_null": _count_values}).select(
        "column_name",
        (F.col("position") + 1).alias("ordinal"),
        lookup_by_position([data_type for _, data_type in df.dtypes]).alias(
            "data_type"
        ),
        lookup_by_position(nullable).cast("boolean").alias("nullable"),
        "row_count",
        "non_null",
    )


def estimate_distinct(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count.

    Each task keeps one HyperLogLog sketch per column. The default has a standard error of 0.8%.
    """

    def build_sketch(name: str) -> Column:
        # Hash the values first: the sketch ignores empty strings, which must be counted here.
        hash_expr = f"if({quoted(name)} IS NULL, NULL, xxhash64({quoted(name)}))"
        return F.expr(f"hll_sketch_agg({hash_expr}, {lg_config_k})")

    measures = {"counted": _count_values, "sketch": build_sketch}
    merged_df = (
        summarize_columns(df, df.columns, measures, _partition_group())
        .groupBy("column_name")
        .agg(
            F.sum("counted").alias("counted"), F.hll_union_agg("sketch").alias("sketch")
        )
    )
    names_df = df.sparkSession.tvf.explode(string_array_literal(df.columns)).toDF(
        "column_name"
    )
    non_null = F.zeroifnull("counted")
    return names_df.join(merged_df, "column_name", "left").select(
        "column_name",
        non_null.alias("non_null"),
        F.least(F.hll_sketch_estimate("sketch"), non_null).alias("distinct_estimate"),
    )


def find_frequent_values(
    df: DataFrame, names: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find the values in each column whose relative frequency exceeds ``support``.

    False positives are possible, but none below ``support / 2``. A frequent-items sketch with ``m``
    counters has a maximum error of ``3.5 / m`` of the row count. It is sized for an error below
    ``support / 4``, and the cutoff is ``0.75 * support``.
    """
    top_k = math.ceil(2 / support)
    num_counters = math.ceil(15 / support)

    def build_sketch(name: str) -> Column:
        return F.expr(
            f"approx_top_k_accumulate(string({quoted(name)}), {num_counters})"
        )

    top_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {top_k})"
    )
    is_frequent = F.col("count_estimate") > 0.75 * support * F.col("row_count")
    return (
        summarize_columns(df, names, {"sketch": build_sketch}, _partition_group())
        .groupBy("column_name")
        .agg(top_items.alias("top"), F.sum("row_count").alias("row_count"))
        .select(
            "column_name", F.inline("top").alias("value", "count_estimate"), "row_count"
        )
        .filter(F.col("value").isNotNull() & is_frequent)
    )


def compute_completeness_by_group(
    df: DataFrame, group_name: str, group_expr: Column
) -> DataFrame:
    """Compute blank counts, missing-value marker counts and fill rates per group and column.

    Each row also includes the column's overall fill rate.
    """
    measures = {
        "written": lambda name: _count_excluding(name, [""]),
        "filled": count_present,
    }
    counts_df = summarize_columns(
        df, df.columns, measures, group_expr.alias(group_name)
    )
    counts_df = materialize(counts_df.withColumnRenamed("row_count", "records"))
    row_count = F.col("records")
    non_blank = F.col("written")
    non_missing = F.col("filled")
    overall_df = counts_df.groupBy("column_name").agg(
        (F.sum(non_missing) / F.sum(row_count)).alias("overall_share")
    )
    return counts_df.join(F.broadcast(overall_df), "column_name").select(
        group_name,
        "column_name",
        row_count,
        (row_count - non_blank).alias("blank"),
        (non_blank - non_missing).alias("markers"),
        (non_missing / row_count).alias("filled_share"),
        "overall_share",
    )


def _partition_group() -> Column:
    """Bucket partitions so that large sketches are pre-merged before the final per-column merge."""
    return F.pmod(F.spark_partition_id(), F.lit(_TASK_GROUPS))


def _count_values(name: str) -> Column:
    return F.count(quoted(name))


def _count_excluding(name: str, excluded_values: Sequence[str]) -> Column:
    # One SQL string per column is much faster to plan than one API call per value and column.
    in_list = ", ".join(f"'{value}'" for value in excluded_values)
    return F.expr(
        f"count(if(string({quoted(name)}) IN ({in_list}), NULL, {quoted(name)}))"
    )
