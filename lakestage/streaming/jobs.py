"""Continuous staging of a stream of bronze dose records.

Each function starts a query that tracks its progress in ``checkpoint`` and can be restarted at any
time. By default a query stops after processing all available data; with an ``interval`` such as
``"1 minute"`` it keeps running. Records can arrive more than a year late, so no query uses a
watermark, and state is stored in RocksDB, where it is bounded by disk rather than memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakestage.jobs.merging import CurrentDoses, upsert_latest
from lakestage.registry import STAGING_RULES, facility
from lakestage.session import overridden
from lakestage.sources.datasets import Dataset

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def stage(
    doses: DataFrame, silver: Dataset, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Apply the staging rules and append each incoming record to silver exactly once."""
    writer = silver.stream_writer(STAGING_RULES.stage(doses))
    return _start_query(doses.sparkSession, writer, checkpoint, interval)


def stage_without_resends(
    doses: DataFrame, silver: Dataset, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append staged records to silver, deduplicated across all batches ignoring ``received_at``.

    The state holds one SHA-256 digest per distinct record, regardless of the length of its remarks.
    """
    staged_df = STAGING_RULES.stage(doses.drop("received_at"))
    digest = F.unhex(F.sha2(F.to_json(F.struct("*")), 256))
    deduped_df = (
        staged_df.withColumn("digest", digest).dropDuplicates(["digest"]).drop("digest")
    )
    return _start_query(
        doses.sparkSession, silver.stream_writer(deduped_df), checkpoint, interval
    )


def merge_corrections(
    doses: DataFrame,
    current: CurrentDoses,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into the current doses. Replaying a batch is idempotent."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        current.merge(batch_df, delivery=f"stream-{query_id}-{batch_id}")

    return _start_query(
        doses.sparkSession,
        doses.writeStream.foreachBatch(merge_batch),
        checkpoint,
        interval,
    )


def count_daily(
    doses: DataFrame, counts: Dataset, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``counts`` of records, null names and null addresses per day and facility.

    Each micro-batch upserts only the counts it changed. Counts never decrease, so the larger value
    is always the latest, even when a batch is replayed.
    """
    running_counts_df = (
        doses.withColumns(STAGING_RULES.derive())
        .groupBy(
            F.col("received_at").cast("date").alias("day"), facility().alias("facility")
        )
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("client_full_name").isNull()).alias("null_names"),
            F.count_if(F.col("Address").isNull()).alias("null_addresses"),
        )
    )

    def upsert_counts(batch_df: DataFrame, _batch_id: int) -> None:
        upsert_latest(counts, batch_df, keys=["day", "facility"], order=["records"])

    writer = running_counts_df.writeStream.outputMode("update").foreachBatch(
        upsert_counts
    )
    return _start_query(doses.sparkSession, writer, checkpoint, interval)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    # A query copies the session config at startup, so a temporary override is sufficient.
    with overridden(spark, _ROCKSDB_STATE_CONF):
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint)
