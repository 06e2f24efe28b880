"""Staging jobs that move dose records from bronze to silver."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession

from lakestage import registry
from lakestage.functions.text import as_text, missing_to_null
from lakestage.operators.columns import (
    conform_to_schema,
    drop_columns,
    require_columns,
    union_by_name,
    deduplicate_column_names,
)
from lakestage.operators.inference import infer_types
from lakestage.operators.staging import StagingRules
from lakestage.operators.uploads import get_column_names, read_by_name
from lakestage.sources.datasets import Dataset, Lake

logger = logging.getLogger(__name__)

PREVIEW_COLUMNS = ("client_id", "client_first_name", "status")
PREVIEW_ROWS = 5


@dataclass(frozen=True)
class StagingReport:
    """Summary of a run. Staging keeps every row, so ``records`` counts both input and output."""

    records: int
    non_missing: dict[str, int] = field(default_factory=dict)
    preview: list[Row] = field(default_factory=list)


class StagingJob:
    """Reads a bronze dataset under ``read_root`` and appends to a silver one under ``write_root``.

    A failed read or write raises a ``DatasetError`` that names the dataset. A rerun appends its
    rows again; see ``jobs.loads`` and ``jobs.merging`` for idempotent loads. With ``full_reload``,
    a run replaces the silver data and schema instead, once its write has succeeded.
    """

    def __init__(
        self,
        spark: SparkSession,
        job_name: str,
        environment: str,
        read_root: str,
        write_root: str,
        source: tuple[str, str] = (registry.BRONZE, registry.IMMUNIZATION),
        target: tuple[str, str] = (registry.SILVER, registry.STAGED),
        rules: StagingRules = registry.STAGING_RULES,
        full_reload: bool = False,
    ):
        self.title = f"{job_name} ({environment})"
        self.source = Lake(spark, read_root).dataset(*source)
        self.target = Lake(spark, write_root).dataset(*target)
        self.rules = rules
        self.full_reload = full_reload

    def run(self, single_file: bool = False) -> StagingReport:
        """Apply the text staging rules, writing and counting the records in a single pass."""
        return StagingReport(
            self._write(self.rules.stage(self.source.read()), single_file)
        )

    def run_inferred(self, single_file: bool = False) -> StagingReport:
        """Stage with type inference: one pass infers types and counts values, a second writes."""
        bronze = self.source.read()
        require_columns(bronze, self.rules.dropped)
        with self.source.reading():
            inference = infer_types(bronze)
        logger.info(
            "%s: non-missing values per column: %s", self.title, inference.non_missing
        )
        staged = self.rules.stage_inferred(bronze, inference.types)
        return StagingReport(
            self._write(staged, single_file), non_missing=inference.non_missing
        )

    def run_interactive(self) -> StagingReport:
        """Collect a notebook-style preview of a few rows, then stage the data as a single file."""
        bronze = self.source.read()
        with self.source.reading():
            preview = bronze.select(*PREVIEW_COLUMNS).take(PREVIEW_ROWS)
        record_count = self._write(self.rules.stage(bronze), single_file=True)
        return StagingReport(record_count, preview=preview)

    def _write(self, staged: DataFrame, single_file: bool) -> int:
        # Spark reads lazily during the write, so a failure here may come from either dataset.
        with self.source.feeding():
            write = self.target.replace if self.full_reload else self.target.append
            record_count = write(staged, single_file)
        logger.info(
            "%s: staged %d records from %s to %s",
            self.title,
            record_count,
            self.source,
            self.target,
        )
        return record_count


def get_staged_column_names(source_columns: Sequence[str]) -> list[str]:
    """Return the registry's known columns, then any other source columns that staging retains."""
    retained = [
        name for name in source_columns if name.lower() not in registry.DROPPED_COLUMNS
    ]
    return list(dict.fromkeys([*registry.UPLOAD_COLUMNS, *retained]))


def stage_uploads(uploads: DataFrame, silver: Dataset) -> None:
    """Stage raw uploads directly to silver, each record with its ``object_key`` and ``record_no``.

    Silver keeps a single schema. Records are conformed to it and appended, with nulls for missing
    columns. If the uploads add a new column, silver is rewritten once with the merged schema.
    """
    names = get_staged_column_names(get_column_names(uploads))
    records = read_by_name(uploads, names, "object_key", "record_no")
    staged = registry.STAGING_RULES.stage(deduplicate_column_names(records))
    silver.recover()
    target_schema = silver.stored_schema() or staged.schema
    if set(staged.columns) <= set(target_schema.names):
        silver.append(conform_to_schema(staged, target_schema))
    else:
        silver.replace(deduplicate_column_names(union_by_name(silver.read(), staged)))


def stage_partial(doses: DataFrame) -> DataFrame:
    """Stage names and addresses from the available fields, instead of propagating nulls.

    Null markers such as ``N/A`` are omitted from addresses but kept in names, because ``NA`` is a
    valid surname.
    """
    address = registry.ADDRESS.render_present(
        lambda name: missing_to_null(as_text(name))
    )
    derived = {
        "client_full_name": registry.FULL_NAME.render_present(),
        "Address": address,
    }
    return drop_columns(doses.withColumns(derived), registry.DROPPED_COLUMNS)
