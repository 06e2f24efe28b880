"""Incremental staging in monthly loads, so a restarted job neither loses nor duplicates rows."""

import json
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.functions.values import format_year_month
from lakestage.registry import STAGING_RULES
from lakestage.sources.datasets import Dataset

logger = logging.getLogger(__name__)

LOAD_MONTH = "load_month"


class MonthlyLoads:
    """Loads each ``received_at`` month of bronze into its own silver partition.

    All state is stored in the dataset: a load is complete once it has a marker file in ``_loads/``.
    A load that was written but not recorded is rerun, overwriting its partition. Completed loads
    are never reprocessed, so a scheduled run should pass the current month as ``before``.
    """

    def __init__(self, bronze: DataFrame, silver: Dataset):
        if silver.partition_by != LOAD_MONTH:
            raise ValueError(f"Dataset {silver} must be partitioned by {LOAD_MONTH}")
        load_month = format_year_month(F.col("received_at"))
        self._staged = STAGING_RULES.stage(bronze).withColumn(LOAD_MONTH, load_month)
        self._silver = silver
        self._ledger = f"{silver.path}/_loads"
        silver.recover()
        silver.declare(self._staged.schema)

    def finished(self) -> list[str]:
        return self._silver.lake.storage.names(self._ledger)

    def pending(self) -> list[str]:
        """Return the months in bronze that are not yet in the ledger, oldest first."""
        months = self._staged.select(LOAD_MONTH).distinct().collect()
        return sorted({month for (month,) in months}.difference(self.finished()))

    def write(self, months: Sequence[str]) -> None:
        """Stage the given months in one scan, overwriting their silver partitions."""
        if months:
            # A range filter on the stored column can be pushed down; one on the derived month cannot.
            first_month, last_month = (
                F.lit(f"{month}-01").cast("timestamp_ntz")
                for month in (min(months), max(months))
            )
            received_at = F.col("received_at").cast("timestamp_ntz")
            in_range = (received_at >= first_month) & (
                received_at < last_month + F.expr("INTERVAL 1 MONTH")
            )
            rows = self._staged.filter(in_range & F.col(LOAD_MONTH).isin(*months))
            self._silver.replace_partitions(rows.hint("rebalance", LOAD_MONTH))

    def record(self, month: str) -> None:
        entry = {"finished_at": datetime.now(UTC).isoformat()}
        self._silver.lake.storage.write_text(
            f"{self._ledger}/{month}", json.dumps(entry)
        )

    def run(self, before: str | None = None, loads_per_scan: int = 12) -> list[str]:
        """Load and return the pending months, optionally only those earlier than ``before``.

        An interruption loses the work of at most ``loads_per_scan`` loads.
        """
        months = [month for month in self.pending() if before is None or month < before]
        for start in range(0, len(months), loads_per_scan):
            batch = months[start : start + loads_per_scan]
            self.write(batch)
            for month in batch:
                self.record(month)
        logger.info("Staged %d loads into %s", len(months), self._silver)
        return months
