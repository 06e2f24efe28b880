"""Partition silver by vaccination month, so late-arriving data rebuilds only affected months."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.functions.text import string_array_literal
from lakestage.operators.columns import union_by_name
from lakestage.registry import STAGING_RULES, dose_month
from lakestage.sources.datasets import Dataset

MONTH = "month"


def write_by_month(doses: DataFrame, silver: Dataset) -> int:
    """Overwrite ``silver``, which is partitioned by ``MONTH``, with all staged doses."""
    return silver.replace(_stage_by_month(doses))


def refresh_months(
    existing: DataFrame, incoming: DataFrame, silver: Dataset
) -> list[str]:
    """Rebuild the months present in ``incoming`` from all their bronze rows and return the months.

    Partitions are overwritten rather than appended to, so a refresh is idempotent.
    """
    months = sorted(
        month for (month,) in incoming.select(dose_month()).distinct().collect()
    )
    is_affected = F.array_contains(string_array_literal(months), dose_month())
    silver.replace_partitions(
        _stage_by_month(union_by_name(existing, incoming).filter(is_affected))
    )
    return months


def summarize_months(silver: Dataset, rewritten_months: Sequence[str]) -> DataFrame:
    """Summarize each stored month partition, flagging those in ``rewritten_months``."""
    return (
        silver.read()
        .groupBy(MONTH)
        .agg(
            F.count("*").alias("records"),
            F.count("Address").alias("with_address"),
            F.max("received_at").alias("last_received_at"),
        )
        .withColumn(
            "rewritten",
            F.array_contains(string_array_literal(rewritten_months), F.col(MONTH)),
        )
    )


def _stage_by_month(doses: DataFrame) -> DataFrame:
    # Rebalancing writes a small month as one file and splits a large one across many tasks.
    return (
        STAGING_RULES.stage(doses)
        .withColumn(MONTH, dose_month())
        .hint("rebalance", MONTH)
    )
