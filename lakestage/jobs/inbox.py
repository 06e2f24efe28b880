"""Promote raw uploads with record-level validation, so a malformed line does not fail the load."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lakestage import registry
from lakestage.errors import DatasetError
from lakestage.functions.text import as_text, string_array_literal
from lakestage.operators.columns import conform_to_schema, text_schema
from lakestage.operators.skew import LookupTable
from lakestage.operators.uploads import (
    explode_records,
    select_named_fields,
    with_header,
    with_positions,
)
from lakestage.sources.datasets import Dataset
from lakestage.sources.formats import PARQUET
from lakestage.sources.scratch import ScratchTable

logger = logging.getLogger(__name__)

ACCEPTED = "accepted"

_VERDICT_COLUMNS = (
    "object_key",
    "record_no",
    "field_count",
    "first_verdict",
    "verdict",
)
_RECEIVED_AT_COLUMN = "received_at"


def validate_records(uploads: DataFrame, declared_columns: Sequence[Row]) -> DataFrame:
    """Return each record with its file's ``header``, ``fields``, ``field_count`` and ``verdict``."""
    files = with_header(uploads).withColumn(
        "bad_header", _is_invalid_header(F.col("header"), declared_columns)
    )
    verdict = _classify_record(F.col("bad_header"), F.col("fields") == F.col("header"))
    validated = explode_records(files).withColumns(
        {"field_count": F.size("fields"), "verdict": verdict}
    )
    return validated.drop("bad_header")


@dataclass(frozen=True)
class Promotion:
    """Writes valid records to ``bronze`` and the rest, with all their fields, to ``quarantine``.

    ``declared`` holds the catalog rows for the uploads. A new bronze dataset gets exactly those
    columns. A populated one keeps its column order and types; an extra ``received_at`` column is
    set to the upload time. The lineage of promoted records is stored separately, in ``provenance``.
    """

    declared: Sequence[Row]
    bronze: Dataset
    quarantine: Dataset
    provenance: Dataset

    @classmethod
    def into(cls, bronze: Dataset, declared_columns: Sequence[Row]) -> "Promotion":
        """Create a promotion with its quarantine and provenance in the same lake as ``bronze``."""
        lake = bronze.lake
        quarantine = lake.dataset(registry.QUARANTINE, f"{bronze.name}_Inbox", PARQUET)
        provenance = lake.dataset(registry.AUDIT, f"{bronze.name}_Promoted", PARQUET)
        return cls(declared_columns, bronze, quarantine, provenance)

    def run(self, uploads: DataFrame, batch: str) -> tuple[int, int]:
        """Promote a batch of uploads and return the accepted and rejected record counts.

        Nothing is written unless all three datasets have compatible schemas. Rerunning an
        interrupted ``batch`` overwrites its partial output; a completed batch is skipped.
        """
        self.provenance.recover()
        if batch in self.provenance.batches():
            return 0, 0
        validated = validate_records(uploads, self.declared).withColumn(
            "first_verdict", F.col("verdict")
        )
        records = ScratchTable(
            validated.select(*_VERDICT_COLUMNS, "last_modified", "header", "fields")
        )
        is_valid = F.col("verdict") == ACCEPTED
        bronze_rows, provenance_rows = self._prepare(records.rows.filter(is_valid))
        self.quarantine.declare(records.rows.schema)
        accepted_count = self.bronze.replace_batch(bronze_rows, batch)
        rejected_count = self.quarantine.replace_batch(
            records.rows.filter(~is_valid), batch
        )
        self.provenance.replace_batch(provenance_rows, batch)
        records.release()
        logger.info(
            "Promoted %d records to %s and quarantined %d",
            accepted_count,
            self.bronze,
            rejected_count,
        )
        return accepted_count, rejected_count

    def replay(self, header_mapping: Mapping[str, str]) -> int:
        """Revalidate quarantined records after renaming their headers with ``header_mapping``.

        Moves records that are now valid to bronze and returns their count. The batch name is a hash
        of those records, so an interrupted replay can be retried with the same mapping.
        """
        source_names = string_array_literal(header_mapping)
        target_names = string_array_literal(header_mapping.values())
        header = F.transform(
            "header",
            lambda name: F.coalesce(
                F.get(target_names, F.array_position(source_names, name) - 1), name
            ),
        )
        is_header = (F.col("fields") == F.col("header")) | (
            F.col("fields") == F.col("renamed")
        )
        self.quarantine.recover()
        records = ScratchTable(
            self.quarantine.read()
            .withColumn("renamed", header)
            .withColumn(
                "verdict",
                _classify_record(
                    _is_invalid_header(F.col("renamed"), self.declared), is_header
                ),
            )
        )
        is_valid = F.col("verdict") == ACCEPTED
        valid_records = records.rows.filter(is_valid).withColumn(
            "header", F.col("renamed")
        )
        count, digest = valid_records.agg(
            F.count("*"), F.hex(F.bit_xor(F.xxhash64("*")))
        ).first()
        if count:
            bronze_rows, provenance_rows = self._prepare(valid_records)
            self.bronze.replace_batch(bronze_rows, f"replay-{digest}")
            self.provenance.replace_batch(provenance_rows, f"replay-{digest}")
        self.quarantine.replace(records.rows.filter(~is_valid).drop("renamed"))
        records.release()
        logger.info(
            "Replayed %d records from %s to %s", count, self.quarantine, self.bronze
        )
        return count

    def outcome(self, column_names: Sequence[str] = ()) -> DataFrame:
        """Return every record stored in bronze or quarantine, with its verdicts.

        ``column_names`` selects bronze columns, as strings. They are null for quarantined records.
        """
        bronze = self.bronze.read()
        projected = conform_to_schema(
            bronze.select(_row_hash(bronze.columns), "*"),
            text_schema(["digest", *column_names]),
        )
        promoted = LookupTable(projected.distinct(), ["digest"]).join(
            self.provenance.read(), "inner"
        )
        rejected = self.quarantine.read().select(*_VERDICT_COLUMNS)
        return promoted.drop("digest").unionByName(rejected, allowMissingColumns=True)

    def _prepare(self, valid_records: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Build the bronze and provenance rows, checking both against their target schemas."""
        column_names = [entry.column_name for entry in self.declared]
        self.bronze.recover()
        # A table missing from the catalog still needs at least one column to store rows.
        target_schema = self.bronze.stored_schema() or text_schema(
            column_names or [_RECEIVED_AT_COLUMN]
        )
        if missing_columns := [
            name for name in column_names if name not in target_schema.names
        ]:
            raise DatasetError(
                f"Could not write dataset {self.bronze}: it lacks the columns {missing_columns}"
            )
        provenance_expr = f"struct({', '.join(_VERDICT_COLUMNS)}) AS _origin"
        received_at_exprs = (
            []
            if _RECEIVED_AT_COLUMN in column_names
            else [f"last_modified AS {_RECEIVED_AT_COLUMN}"]
        )
        fields = select_named_fields(
            with_positions(valid_records, column_names),
            column_names,
            provenance_expr,
            *received_at_exprs,
        )
        aligned = conform_to_schema(
            fields, target_schema[:].add(fields.schema["_origin"])
        )
        provenance_rows = aligned.select("_origin.*", _row_hash(target_schema.names))
        self.provenance.declare(provenance_rows.schema)
        return aligned.drop("_origin"), provenance_rows


def _row_hash(column_names: Sequence[str]) -> Column:
    """Hash a row as the join key between provenance and bronze, which has no surrogate key."""
    return F.md5(F.to_json(F.array(*map(as_text, column_names)))).alias("digest")


def _is_invalid_header(header: Column, declared_columns: Sequence[Row]) -> Column:
    required = string_array_literal(
        entry.column_name for entry in declared_columns if entry.required
    )
    return (
        F.array_contains(header, "")
        | (F.size(F.array_distinct(header)) < F.size(header))
        | (F.size(F.array_except(required, header)) > 0)
    )


def _classify_record(has_bad_header: Column, is_header: Column) -> Column:
    return (
        F.when(has_bad_header, "bad_header")
        .when(F.size("fields") > F.size("header"), "too_long")
        .when(is_header, "repeated_header")
        .when(F.array_max("fields") == "", "empty")
        .otherwise(ACCEPTED)
    )
