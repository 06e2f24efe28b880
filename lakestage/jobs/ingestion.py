"""Scheduled ingestion of raw uploads into a silver dataset with the latest record per dose."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage import registry
from lakestage.jobs.inbox import ACCEPTED, validate_records
from lakestage.jobs.merging import KEY_BUCKET, upsert_latest
from lakestage.jobs.schemas import get_declared_columns
from lakestage.jobs.staging import get_staged_column_names
from lakestage.operators.columns import deduplicate_column_names
from lakestage.operators.skew import LookupTable
from lakestage.operators.uploads import (
    select_named_fields,
    collect_header_names,
    with_positions,
)
from lakestage.sources.datasets import Dataset, Lake
from lakestage.sources.formats import PARQUET
from lakestage.sources.objects import DataFiles
from lakestage.sources.scratch import ScratchTable, materialize

logger = logging.getLogger(__name__)

NO_ID = "no_id"

_ID_COLUMN = "immunization_id"
_ORDER_COLUMNS = ("last_modified", "object_key", "record_no")


@dataclass(frozen=True)
class Ingestion:
    """Ingests each upload exactly once, with an audit trail for every file and record.

    ``ledger`` has one row per file, ``quarantine`` one per rejected record, and ``receipts`` counts
    accepted records per dose. A run writes one batch to each, committing the ledger last. If it is
    interrupted, the next run reuses the batch name and overwrites the partial output.
    """

    silver: Dataset
    receipts: Dataset
    quarantine: Dataset
    ledger: Dataset

    @classmethod
    def in_lake(cls, lake: Lake, domain: str, name: str) -> "Ingestion":
        return cls(
            lake.dataset(domain, name, PARQUET, partition_by=KEY_BUCKET),
            lake.dataset(registry.AUDIT, f"{name}_Receipts", PARQUET),
            lake.dataset(registry.QUARANTINE, name, PARQUET),
            lake.dataset(registry.AUDIT, f"{name}_Files", PARQUET),
        )

    def run(
        self,
        sources: Sequence[Dataset],
        catalog: DataFrame,
        upload_times: DataFrame | None = None,
    ) -> int:
        """Load the files in ``sources`` that are not yet in the ledger and return their count.

        Files that duplicate an earlier upload to the same dataset are skipped. ``upload_times`` maps
        ``object_key`` to ``last_modified``, for lakes whose file timestamps were lost in a copy.
        """
        self.ledger.recover()
        completed_batch_count = len(self.ledger.batches())
        processed_files = self.ledger.read() if completed_batch_count else None
        new_file_dfs, validated_dfs = [], []
        for source in sources:
            files = DataFiles(source, may_be_empty=True)
            new_file_dfs.append(
                _find_new_files(files, str(source), processed_files, upload_times)
            )
            unique_files = (
                new_file_dfs[-1]
                .filter("copy_of IS NULL")
                .select("object_key", "last_modified")
            )
            validated_dfs.append(
                validate_records(
                    files.read(unique_files), get_declared_columns(catalog, str(source))
                )
            )
        new_files = reduce(DataFrame.union, new_file_dfs)
        if completed_batch_count and new_files.isEmpty():
            return 0

        batch = f"{completed_batch_count + 1:08}"
        records = ScratchTable(
            _reject_missing_ids(reduce(DataFrame.union, validated_dfs))
        )
        is_valid = F.col("verdict") == ACCEPTED
        self.quarantine.replace_batch(
            records.rows.filter(~is_valid).drop(_ID_COLUMN), batch
        )
        valid_records = records.rows.filter(is_valid)
        upsert_latest(
            self.silver,
            self._staged(valid_records),
            keys=[_ID_COLUMN],
            order=_ORDER_COLUMNS,
        )
        self.receipts.replace_batch(valid_records.groupBy(_ID_COLUMN).count(), batch)
        counts_by_file = records.rows.groupBy("object_key").agg(
            F.count("*").alias("records"),
            F.count_if(is_valid).alias("merged"),
            F.count_if(~is_valid).alias("quarantined"),
        )
        loaded_count = self.ledger.replace_batch(
            new_files.join(counts_by_file, "object_key", "left").fillna(0), batch
        )
        records.release()
        logger.info("Took %d new files into %s", loaded_count, self.silver)
        return loaded_count

    def read(self) -> DataFrame:
        """Return the latest record for each dose, with its ``times_received`` count."""
        totals = (
            self.receipts.read()
            .groupBy(_ID_COLUMN)
            .agg(F.sum("count").alias("_times_received"))
        )
        doses = (
            self.silver.read()
            .drop("last_modified", KEY_BUCKET)
            .join(totals, _ID_COLUMN)
        )
        return doses.withColumn("times_received", F.col("_times_received")).drop(
            "_times_received"
        )

    def _staged(self, valid_records: DataFrame) -> DataFrame:
        names = get_staged_column_names(
            collect_header_names(
                valid_records.select("object_key", "header").distinct()
            )
        )
        fields = deduplicate_column_names(
            select_named_fields(
                with_positions(valid_records, names), names, *_ORDER_COLUMNS
            )
        )
        # Parquet cannot hold two columns that differ only in case, so reuse the stored casing.
        stored_names = {
            field.name.lower(): field.name
            for field in self.silver.stored_schema() or []
        }
        renamed = fields.toDF(
            *[stored_names.get(name.lower(), name) for name in fields.columns]
        )
        return registry.STAGING_RULES.stage(renamed)


def _find_new_files(
    files: DataFiles,
    table_name: str,
    processed_files: DataFrame | None,
    upload_times: DataFrame | None,
) -> DataFrame:
    """Return unprocessed files, with ``copy_of`` set to the original upload for duplicates."""
    new_files = files.listing.select("object_key")
    if processed_files is not None:
        new_files = new_files.join(processed_files, "object_key", "anti")
    if upload_times is not None:
        new_files = new_files.join(
            upload_times.select("object_key", "last_modified"), "object_key"
        )
    digest = F.unhex(F.sha2("content", 256)).alias("digest")
    digests = materialize(
        files.read(new_files).select("object_key", "last_modified", digest)
    )
    all_digests = digests.withColumn("is_new", F.lit(True))
    if processed_files is not None:
        previous_files = processed_files.filter(F.col("table_name") == table_name)
        all_digests = all_digests.union(
            previous_files.select(*digests.columns, F.lit(False))
        )
    original_key = F.min(F.struct("is_new", "last_modified", "object_key"))[
        "object_key"
    ]
    originals = LookupTable(
        all_digests.groupBy("digest").agg(original_key.alias("copy_of")), ["digest"]
    )
    return originals.join(digests).withColumns(
        {"copy_of": F.nullif("copy_of", "object_key"), "table_name": F.lit(table_name)}
    )


def _reject_missing_ids(records: DataFrame) -> DataFrame:
    dose_id = F.nullif(
        F.get("fields", F.array_position("header", _ID_COLUMN) - 1), F.lit("")
    )
    is_missing_id = (F.col("verdict") == ACCEPTED) & dose_id.isNull()
    verdict = F.when(is_missing_id, NO_ID).otherwise(F.col("verdict"))
    return records.withColumns({_ID_COLUMN: dose_id, "verdict": verdict})
