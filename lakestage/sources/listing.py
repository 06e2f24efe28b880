"""Recursively list the files under a folder on the executors.

Spark's built-in listing is held on the driver, and omits empty files as well as files and folders
whose names start with an underscore or a dot.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.sources import task_files
from lakestage.sources.scratch import materialize

FOLDERS_PER_TASK = 1_000


def list_files(
    spark: SparkSession, folder: str, folders_per_task: int = FOLDERS_PER_TASK
) -> DataFrame:
    """Return a snapshot of each file's relative ``path``, ``size_bytes`` and UTC ``last_modified``.

    No file is opened. After visiting ``folders_per_task`` subfolders, a task defers the rest to the
    next pass, which redistributes them across all cores. A missing folder gives an empty listing.
    """
    task_files.require_reachable(folder)
    walk = partial(task_files.walk_folders, folder=folder, max_folders=folders_per_task)
    pending_df = spark.range(1, numPartitions=1).select(F.lit("").alias("path"))
    listings = []
    while True:
        listings.append(
            materialize(pending_df.mapInArrow(walk, task_files.LISTING_DDL))
        )
        pending_df = listings[-1].filter("is_folder").select("path")
        if pending_df.isEmpty():
            return (
                reduce(DataFrame.union, listings)
                .filter("NOT is_folder")
                .drop("is_folder")
            )
        pending_df = pending_df.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
