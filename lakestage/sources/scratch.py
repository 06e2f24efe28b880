"""Working space for one run, in the shared folder that ``spark.checkpoint.dir`` names.

Intermediate results are written there as tables, so that they outlive any executor.
"""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lakestage.sources.storage import Storage, TemporaryFolder

_RUN_LABEL = "lakestage"

_run_folders: dict[tuple[str, str], TemporaryFolder] = {}


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local sessions may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakestage-"))
    return sc.getCheckpointDir()


def new_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    root = get_shared_root(spark)
    run_key = (spark.sparkContext.applicationId, root)
    if run_key not in _run_folders:
        _run_folders[run_key] = Storage(spark, root).make_temporary_folder(
            root, _RUN_LABEL
        )
    return f"{_run_folders[run_key].path}/{prefix}-{uuid4().hex[:12]}"


def is_scratch(spark: SparkSession, path: str) -> bool:
    """Return whether a path is in the scratch directory of this or any other run."""
    root = get_shared_root(spark)
    scratch_prefix = f"{Storage(spark, root).qualified(root)}/{_RUN_LABEL}-"
    return Storage(spark, path).qualified(path).startswith(scratch_prefix)


def release(path: str) -> bool:
    """Delete a path in this run's scratch directory early. Other paths are ignored.

    Returns whether the path was removed.
    """
    for folder in _run_folders.values():
        if folder.holds(path):
            folder.delete(path)
            return True
    return False


class ScratchTable:
    """A DataFrame materialized as Parquet to truncate its lineage and measure its size."""

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        self._path = new_path(spark, "table")
        df.write.parquet(self._path)
        self.rows = spark.read.schema(df.schema).parquet(self._path)

    def size(self) -> int:
        """Return the stored size in bytes."""
        return Storage(self.rows.sparkSession, self._path).size(self._path)

    def release(self) -> None:
        """Delete the table's files. Call only when ``rows`` is no longer needed."""
        release(self._path)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and return a DataFrame that reads from it."""
    return ScratchTable(df).rows
