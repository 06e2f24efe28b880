"""Validation of bronze string columns against their declared types."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.functions.text import as_text, column, missing_to_null
from lakestage.functions.values import parse_as
from lakestage.jobs.schemas import get_declared_columns
from lakestage.operators.columns import conform_to_schema, text_schema
from lakestage.operators.inference import apply_types
from lakestage.operators.profile import (
    lookup_by_position,
    count_present,
    summarize_columns,
)
from lakestage.sources.datasets import Dataset
from lakestage.sources.scratch import ScratchTable

logger = logging.getLogger(__name__)

CHECKED_TYPES = ("int", "bigint", "date")


def validate_values(df: DataFrame, catalog: DataFrame, table: str) -> DataFrame:
    """Report missing and invalid counts, smallest invalid value and pass/fail per declared column.

    A column absent from ``df`` counts as missing in every row. Types outside ``CHECKED_TYPES``
    accept any value.
    """
    declared = get_declared_columns(catalog, table)
    types = {entry.column_name: entry.data_type for entry in declared}
    names = list(types)
    required = lookup_by_position([str(entry.required) for entry in declared]).cast(
        "boolean"
    )
    invalid = dict.fromkeys(names, F.lit(None).cast("string"))
    for name in names:
        if types[name] in CHECKED_TYPES:
            text = column(name)
            invalid[name] = F.when(
                parse_as(text, types[name]).isNull(), missing_to_null(text)
            )
    metrics = {
        "present": count_present,
        "invalid": lambda name: F.count(invalid[name]),
        "first_invalid": lambda name: F.min(invalid[name]),
    }
    summary = summarize_columns(
        conform_to_schema(df, text_schema(names)), names, metrics
    )
    missing_count = F.col("row_count") - F.col("present")
    return summary.select(
        "column_name",
        lookup_by_position(list(types.values())).alias("data_type"),
        required.alias("required"),
        missing_count.alias("missing"),
        F.col("invalid").cast("bigint"),
        F.col("first_invalid").cast("string"),
        ((F.col("invalid") == 0) & (~required | (missing_count == 0))).alias("passed"),
    )


@dataclass(frozen=True)
class TypedLoader:
    """Casts string columns to ``types`` and quarantines the rows that fail to parse.

    A row is also quarantined if a ``required`` value is missing. Both datasets must be Parquet.
    """

    types: Mapping[str, str]
    required: frozenset[str]
    table: Dataset
    quarantine: Dataset

    def run(self, df: DataFrame, batch: str) -> tuple[int, int]:
        """Write a batch to both datasets and return the loaded and quarantined row counts.

        Quarantined rows keep their raw values and list the failed columns in ``bad_columns``. The
        input is read once, and rerunning a ``batch`` overwrites its previous output.
        """
        validated = ScratchTable(df.withColumn("bad_columns", self._bad_columns()))
        is_valid = F.size("bad_columns") == 0
        typed = apply_types(
            validated.rows.filter(is_valid).drop("bad_columns"), self.types
        )
        self.table.declare(typed.schema)
        quarantined_count = self.quarantine.replace_batch(
            validated.rows.filter(~is_valid), batch
        )
        loaded_count = self.table.replace_batch(typed, batch)
        validated.release()
        logger.info(
            "Loaded %d rows into %s and quarantined %d",
            loaded_count,
            self.table,
            quarantined_count,
        )
        return loaded_count, quarantined_count

    def outcome(self) -> DataFrame:
        """Return the union of both datasets, cast where possible, with a ``quarantined`` flag."""
        loaded = self.table.read().withColumn("bad_columns", F.array())
        combined = loaded.unionByName(apply_types(self.quarantine.read(), self.types))
        return combined.withColumn("quarantined", F.size("bad_columns") > 0)

    def _bad_columns(self) -> Column:
        violations = []
        for name in sorted({*self.types, *self.required}):
            text = as_text(name)
            is_invalid = F.when(
                missing_to_null(text).isNull(), name in self.required
            ).otherwise(parse_as(text, self.types.get(name, "string")).isNull())
            violations.append(
                F.when(is_invalid, F.array(F.lit(name))).otherwise(F.array())
            )
        return F.concat(*violations)
