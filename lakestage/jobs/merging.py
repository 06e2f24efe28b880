"""Upserts that keep the latest row per key, even when updates arrive out of order."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage import registry
from lakestage.functions.text import as_text, quoted
from lakestage.operators.columns import union_by_name
from lakestage.operators.versions import get_latest_versions
from lakestage.session import get_conf_bytes
from lakestage.sources.datasets import Dataset, Lake
from lakestage.sources.formats import PARQUET
from lakestage.sources.scratch import ScratchTable

logger = logging.getLogger(__name__)

KEY_BUCKET = "key_bucket"
# These two values determine a key's bucket, so they must not change for an existing dataset.
_NUM_BUCKETS = 256
_IGNORED_SUFFIX_LENGTH = 4

_TASK_COLUMN = "_merge_task"


def upsert_latest(
    dataset: Dataset, df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> int:
    """Upsert rows into a dataset, keeping the row with the highest ``order`` values per key.

    Ties are broken by the remaining columns in stored order, and new columns are appended.
    If the dataset is partitioned by ``KEY_BUCKET``, only buckets with incoming keys are read and
    overwritten; otherwise the whole dataset is rewritten. The upsert is idempotent.
    Returns the number of rows written.
    """
    if dataset.partition_by not in (None, KEY_BUCKET):
        raise ValueError(f"Dataset {dataset} may be partitioned only by {KEY_BUCKET}")

    df = df.drop(KEY_BUCKET)
    dataset.recover()
    if not dataset.exists():
        latest = get_latest_versions(df, keys, order)
        return dataset.replace(
            _with_key_bucket(latest, keys).hint("rebalance", KEY_BUCKET)
            if dataset.partition_by
            else latest
        )
    if dataset.partition_by:
        return _merge_buckets(dataset, df, keys, order)
    existing = dataset.read().drop(KEY_BUCKET)
    incoming = ScratchTable(df)
    written_count = dataset.replace(
        get_latest_versions(union_by_name(existing, incoming.rows), keys, order)
    )
    incoming.release()
    return written_count


@dataclass(frozen=True)
class CurrentDoses:
    """A silver dataset with the latest staged version of each dose.

    On a ``received_at`` tie, an update takes precedence over the initial load. Silver stores an
    update flag, so the result is the same however deliveries are batched, ordered or repeated. Rows
    without an ``immunization_id`` go to ``unidentified``, which is partitioned by delivery.
    """

    silver: Dataset
    unidentified: Dataset

    @classmethod
    def in_lake(
        cls, lake: Lake, domain: str = registry.SILVER, name: str = registry.CURRENT
    ) -> "CurrentDoses":
        """Define both datasets as Parquet, so adding a column does not rewrite existing files."""
        return cls(
            lake.dataset(domain, name, PARQUET, partition_by=KEY_BUCKET),
            lake.dataset(
                domain, f"{name}_Unidentified", PARQUET, partition_by="delivery"
            ),
        )

    def load(self, doses: DataFrame) -> None:
        """Stage the registry's history as the initial load."""
        self._merge(doses, "history", is_update=False)

    def merge(self, doses: DataFrame, delivery: str) -> None:
        """Stage and upsert a delivery. Reuse the same ``delivery`` name when reprocessing it."""
        self._merge(doses, delivery, is_update=True)

    def read(self) -> DataFrame:
        return self.silver.read().drop("is_update", KEY_BUCKET)

    def _merge(self, doses: DataFrame, delivery: str, is_update: bool) -> None:
        staged = registry.STAGING_RULES.stage(doses)
        has_id = F.col("immunization_id").isNotNull()
        written_count = upsert_latest(
            self.silver,
            staged.filter(has_id).withColumn("is_update", F.lit(is_update)),
            keys=["immunization_id"],
            order=["received_at", "is_update"],
        )
        unidentified_rows = staged.filter(~has_id).withColumn(
            "delivery", F.lit(delivery)
        )
        unidentified_count = self.unidentified.replace_partitions(
            _align_to_stored_schema(unidentified_rows, self.unidentified).hint(
                "rebalance"
            )
        )
        logger.info(
            "Merged %s: %d rows written, %d set aside",
            delivery,
            written_count,
            unidentified_count,
        )


def _merge_buckets(
    dataset: Dataset, df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> int:
    """Upsert into a dataset partitioned by key bucket, reading and shuffling existing rows once."""
    existing = dataset.read()
    # One row per key on each side rules out key skew, so a single shuffle can both
    # co-locate the versions of a key and partition the output files.
    latest = get_latest_versions(
        union_by_name(existing.drop(KEY_BUCKET).limit(0), df), keys, order
    )
    incoming = ScratchTable(_with_key_bucket(latest, keys))
    bucket_sizes = _estimate_incoming_bucket_sizes(incoming)
    if dataset.accepts(incoming.rows.schema):
        buckets = [bucket for bucket, size in enumerate(bucket_sizes) if size]
        existing = existing.filter(F.col(KEY_BUCKET).isin(buckets))
        write = dataset.replace_partitions
    else:
        buckets = range(_NUM_BUCKETS)
        write = dataset.replace
    for bucket in buckets:
        bucket_sizes[bucket] += _get_stored_bucket_size(dataset, bucket)
    versions = _with_key_bucket(
        union_by_name(existing, incoming.rows).drop(KEY_BUCKET), keys
    )
    merged = get_latest_versions(
        _assign_merge_tasks(versions, keys, bucket_sizes),
        [KEY_BUCKET, *keys, _TASK_COLUMN],
        order,
    )
    written_count = write(merged.drop(_TASK_COLUMN))
    incoming.release()
    return written_count


def _estimate_incoming_bucket_sizes(incoming: ScratchTable) -> list[int]:
    """Estimate incoming bytes per bucket from its row count and the average row size."""
    row_counts = dict(incoming.rows.groupBy(KEY_BUCKET).count().collect())
    avg_row_bytes = ceil(incoming.size() / max(sum(row_counts.values()), 1))
    return [row_counts.get(bucket, 0) * avg_row_bytes for bucket in range(_NUM_BUCKETS)]


def _get_stored_bucket_size(dataset: Dataset, bucket: int) -> int:
    storage = dataset.lake.storage
    folder = f"{dataset.path}/{KEY_BUCKET}={bucket}"
    return storage.size(folder) if storage.exists(folder) else 0


def _assign_merge_tasks(
    df: DataFrame, keys: Sequence[str], bucket_sizes: Sequence[int]
) -> DataFrame:
    """Repartition evenly using bucket sizes in bytes, with the partition id in ``_TASK_COLUMN``.

    Buckets map to consecutive byte ranges, which are split evenly across tasks, and a key's hash
    gives its offset within its bucket. Small buckets produce few files and large ones are split,
    as with range partitioning, but without the extra scan to sample partition boundaries.
    """
    # A key whose type changes can hash to a previously empty bucket.
    widths = [max(size, 1) for size in bucket_sizes]
    start = _lookup_by_bucket([0, *accumulate(widths[:-1])])
    width = _lookup_by_bucket(widths)
    offset = start + F.pmod(F.xxhash64(*map(quoted, keys)), width)
    num_tasks = _task_count(df.sparkSession, sum(widths))
    bytes_per_task = sum(widths) / num_tasks
    return df.withColumn(
        _TASK_COLUMN, (offset / bytes_per_task).cast("int")
    ).repartitionById(num_tasks, _TASK_COLUMN)


def _task_count(spark: SparkSession, total_bytes: int) -> int:
    """Return the shuffle partition count, adjusted for the min and max partition sizes."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_bytes = get_conf_bytes(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    )
    max_bytes = get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
    return max(
        min(shuffle_partitions, ceil(total_bytes / min_bytes)),
        ceil(total_bytes / max_bytes),
    )


def _lookup_by_bucket(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})[{KEY_BUCKET}]")


def _with_key_bucket(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumn(KEY_BUCKET, _bucket_for_key(keys[0]))


def _bucket_for_key(key: str) -> Column:
    """Hash the key's prefix to a bucket, so that recent ids cluster in a few buckets."""
    key_text = as_text(key)
    prefix = F.left(key_text, F.length(key_text) - _IGNORED_SUFFIX_LENGTH)
    return F.pmod(F.xxhash64(prefix), F.lit(_NUM_BUCKETS)).cast("int")


def _align_to_stored_schema(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Match the stored column order, filling missing columns with null and appending new ones."""
    dataset.recover()
    return union_by_name(dataset.read().limit(0), df) if dataset.exists() else df
