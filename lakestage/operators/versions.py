"""Deduplication, change detection and auditing for versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.functions.text import column, quoted, string_array_literal
from lakestage.operators.columns import empty_strings_to_null
from lakestage.operators.skew import LookupTable


def get_latest_versions(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, breaking ties on the remaining columns.

    Nulls sort lowest and strings compare bytewise, so the result is independent of input order.
    Unlike a window, the aggregation shuffles only one row per task for a hot key.
    """
    sort_columns = [
        *order,
        *[name for name in df.columns if name not in (*keys, *order)],
    ]
    return (
        df.groupBy(*map(quoted, keys))
        .agg(F.max(F.struct(*map(quoted, sort_columns))).alias("_latest"))
        .select(*map(quoted, keys), "_latest.*")
        .select(*map(quoted, df.columns))
    )


def compare_versions(
    stored: DataFrame,
    delivered: DataFrame,
    key: str,
    time: str,
    compared: Sequence[str],
) -> DataFrame:
    """Classify each key in ``delivered`` as ``new``, ``unchanged``, ``stale`` or ``changed``.

    The latest versions on each side are compared using null-safe equality, with empty strings
    treated as null. A version is stale if it differs from the stored one but is older.
    """

    def deduplicate_side(df: DataFrame, side: str) -> DataFrame:
        keyed_df = df.select(*map(quoted, [key, time, *compared])).filter(
            column(key).isNotNull()
        )
        return get_latest_versions(
            empty_strings_to_null(keyed_df), [key], [time]
        ).select(
            quoted(key),
            column(time).alias(f"{side}_at"),
            F.struct(*map(quoted, compared)).alias(side),
        )

    old, new = F.col("stored"), F.col("delivered")
    is_stored = old.isNotNull()
    changed_columns = [
        F.when(is_stored & ~old[name].eqNullSafe(new[name]), name) for name in compared
    ]
    outcome = (
        F.when(~is_stored, "new")
        .when(F.size("changed_columns") == 0, "unchanged")
        .when(F.col("delivered_at") < F.col("stored_at"), "stale")
        .otherwise("changed")
    )
    return (
        deduplicate_side(delivered, "delivered")
        .join(deduplicate_side(stored, "stored"), key, "left")
        .withColumn("changed_columns", F.array_compact(F.array(*changed_columns)))
        .withColumn("outcome", outcome)
        .select(quoted(key), "outcome", "changed_columns", "stored_at", "delivered_at")
    )


def audit_versions(df: DataFrame, key: str, time: str) -> DataFrame:
    """Report the row count, version count and conflicting columns for each duplicate key.

    Duplicate keys are first found using just two columns, so only their rows are compared in full.
    """
    first_time_column = f"first_{time}"
    last_time_column = f"last_{time}"
    value_columns = sorted(name for name in df.columns if name not in (key, time))
    counts_df = df.groupBy(quoted(key)).agg(
        F.count("*").alias("records"),
        F.min(quoted(time)).alias(first_time_column),
        F.max(quoted(time)).alias(last_time_column),
    )
    duplicate_keys = LookupTable(
        counts_df.filter(column(key).isNotNull() & (F.col("records") > 1)), [key]
    )
    versions_df = duplicate_keys.join(df.drop(time), "left_semi").distinct()
    # Compare values, including nulls, by 64-bit hash to keep the aggregation buffer fixed-width.
    hash_exprs = [f"xxhash64({quoted(name)})" for name in value_columns]
    differs_sql = ", ".join(
        f"min({hash_expr}) != max({hash_expr})" for hash_expr in hash_exprs
    )
    version_stats_df = (
        versions_df.groupBy(quoted(key))
        .agg(
            F.count("*").alias("versions"),
            F.expr(f"array({differs_sql})").alias("differs"),
        )
        .withColumn(
            "differing_columns",
            F.filter(
                string_array_literal(value_columns),
                lambda _, index: F.col("differs")[index],
            ),
        )
    )
    return duplicate_keys.table.join(version_stats_df, key).select(
        *map(
            quoted,
            [
                key,
                "records",
                "versions",
                "differing_columns",
                first_time_column,
                last_time_column,
            ],
        )
    )
