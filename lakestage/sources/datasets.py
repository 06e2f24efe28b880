"""Datasets: named tables that are stored as files under ``<root>/<domain>/<name>/``."""

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, StructType

from lakestage.errors import DatasetError
from lakestage.sources import csv_lines, scratch, single_files, swaps, task_files
from lakestage.sources.formats import CSV, FORMATS, FileFormat
from lakestage.sources.storage import Storage

SOURCE_FILE = "_source_file"

_SCHEMA_FILE = "_schema.json"
_BATCH_PREFIX = "batch-"
_STREAM_LOG = "_spark_metadata"
_VALID_NAME_PATTERN = re.compile(r"[^\W_][\w .-]*")


class Lake:
    """A storage root on any Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.storage = Storage(spark, root)
        self.root = self.storage.qualified(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty temporary lake that lasts until the application ends."""
        return cls(spark, scratch.new_path(spark, "lake"))

    def dataset(
        self,
        domain: str,
        name: str,
        file_format: FileFormat = CSV,
        partition_by: str | None = None,
        rows_per_file: int | None = None,
    ) -> "Dataset":
        return Dataset(self, domain, name, file_format, partition_by, rows_per_file)

    def open(self, domain: str, name: str) -> "Dataset":
        """Open a dataset with its declared format and partitioning, defaulting to CSV."""
        dataset = self.dataset(domain, name)
        metadata = dataset.declaration()
        if metadata is None:
            return dataset
        return self.dataset(
            domain, name, FORMATS[metadata["format"]], metadata["partition_by"]
        )


@dataclass(frozen=True)
class Dataset:
    """A table in a lake. Only one job at a time may replace its files.

    Datasets created by this library store their schema in a hidden file and are read back with it.
    Other CSV folders are read as string columns named by the header. Write methods return the
    number of rows written. If set, ``rows_per_file`` limits the rows per file in parallel writes,
    which matters because each CSV file is read by a single task.
    """

    lake: Lake
    domain: str
    name: str
    file_format: FileFormat = CSV
    partition_by: str | None = None
    rows_per_file: int | None = None

    def __post_init__(self) -> None:
        _validate_name(self.domain)
        _validate_name(self.name)

    def __str__(self) -> str:
        return f"{self.domain}.{self.name}"

    @property
    def prefix(self) -> str:
        """The dataset's object key prefix."""
        return f"{self.domain}/{self.name}/"

    @property
    def path(self) -> str:
        return f"{self.lake.root}/{self.domain}/{self.name}"

    def exists(self) -> bool:
        return self.lake.storage.exists(self.path)

    def files(self) -> list[str]:
        """Return the relative paths of the dataset's visible files."""
        return self.lake.storage.files(self.path)

    def declaration(self) -> dict | None:
        """Return the ``format``, ``partition_by`` and ``schema`` metadata.

        Returns None if the dataset was not created by this library.
        """
        path = f"{self.path}/{_SCHEMA_FILE}"
        storage = self.lake.storage
        return json.loads(storage.read_text(path)) if storage.exists(path) else None

    def declared_schema(self) -> StructType | None:
        metadata = self.declaration()
        return StructType.fromJson(metadata["schema"]) if metadata else None

    def stored_schema(self) -> StructType | None:
        """Return the declared schema, else the files' schema, or None if neither exists."""
        declared_schema = self.declared_schema()
        if declared_schema is None and self.lake.storage.names(self.path):
            return self.read().schema
        return declared_schema

    def batches(self) -> list[str]:
        """Return the names of the batches written by ``replace_batch``."""
        names = self.lake.storage.names(self.path)
        return [
            name.removeprefix(_BATCH_PREFIX)
            for name in names
            if name.startswith(_BATCH_PREFIX)
        ]

    def replaced_folders(self) -> list[str]:
        """Return the folders that hold superseded files, which are no longer needed."""
        return swaps.replaced_folders(self.lake.storage, self.path)

    @contextmanager
    def reading(self, may_be_absent: bool = False) -> Iterator[None]:
        """Check that the dataset exists with no pending swap, and add its name to read errors."""
        with self._naming_errors("read"):
            if swaps.is_pending(self.lake.storage, self.path):
                raise OSError(
                    "its files are being replaced; call recover() if that job has died"
                )
            if not (may_be_absent or self.exists()):
                raise FileNotFoundError(f"there is nothing at {self.path}")
            yield

    @contextmanager
    def feeding(self) -> Iterator[None]:
        """Add this source dataset's name to errors raised while writing its rows to another."""
        try:
            yield
        except DatasetError as error:
            raise DatasetError(
                f"While reading dataset {self}: {error}"
            ) from error.__cause__

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all rows. The scan fails if CSV headers differ between files."""
        return self.read_located(schema).drop(SOURCE_FILE)

    def read_located(self, schema: StructType | None = None) -> DataFrame:
        """Read all rows, adding each row's relative file path in the ``SOURCE_FILE`` column."""
        with self.reading():
            schema = schema or self.declared_schema()
            options = self.read_options(schema)
            df = self.lake.spark.read.load(
                self.path, self.file_format.source, schema, **options
            )
            return self._located(df)

    def read_single_files(self) -> DataFrame:
        """Read like ``read_located``, but split each file across tasks, for single-file outputs.

        This requires a shuffle and only supports CSV files written by this library.
        """
        self.require_flat_csv()
        with self.reading():
            schema = self.declared_schema()
            if schema is None:
                raise OSError("its files were not written by this library")
            lines_df = self.lake.spark.read.text(
                self.path, lineSep="\n", recursiveFileLookup=True
            )
            return csv_lines.parse_lines(self._located(lines_df), schema, SOURCE_FILE)

    def read_options(self, schema: StructType | None) -> dict[str, object]:
        """Return the reader options for ``schema``.

        All-string records are padded or truncated, while typed records must match exactly.
        """
        is_typed = any(field.dataType != StringType() for field in schema or [])
        return {
            **self.file_format.read_options,
            "mode": "FAILFAST" if is_typed else "PERMISSIVE",
            "recursiveFileLookup": self.partition_by is None,
        }

    def read_stream(self, schema: StructType, files_per_batch: int) -> DataFrame:
        """Read the dataset's existing and newly arriving files as a stream."""
        with self.reading():
            options = {
                **self.read_options(schema),
                "maxFilesPerTrigger": files_per_batch,
            }
            reader = self.lake.spark.readStream
            return reader.load(self.path, self.file_format.source, schema, **options)

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return an exactly-once append writer. The stream becomes the dataset's only writer."""
        with self._naming_errors("write"):
            if self.lake.storage.names(self.path) and not self._is_stream_sink():
                raise OSError(
                    "it has files already, which a stream's commit log would hide"
                )
            self.declare(df.schema)
        writer = df.writeStream.format(self.file_format.source)
        writer = writer.options(path=self.path, **self.file_format.write_options)
        return writer.partitionBy(self.partition_by) if self.partition_by else writer

    def declare(self, schema: StructType) -> None:
        """Create the dataset with ``schema``, or validate that it matches the existing schema.

        Externally written files have no declared types, so only column names are compared.
        """
        declared_schema = self.declared_schema()
        stored_schema = self.stored_schema()
        if stored_schema is None:
            self._write_declaration(self.path, schema)
        elif declared_schema is not None and _get_dtypes(
            declared_schema
        ) != _get_dtypes(schema):
            raise self._mismatch(schema)
        elif stored_schema.names not in (schema.names, []):
            raise self._mismatch(schema)

    def accepts(self, schema: StructType) -> bool:
        """Return whether ``schema`` is compatible with the dataset's existing files."""
        declared_schema = self.declared_schema()
        if declared_schema is None:
            return True
        if self.file_format.matches_by_name:
            return set(_get_dtypes(declared_schema)) <= set(_get_dtypes(schema))
        return _get_dtypes(declared_schema) == _get_dtypes(schema)

    def append(self, df: DataFrame, single_file: bool = False) -> int:
        """Append rows as new files, or as exactly one CSV file. Existing files are unchanged."""
        with self._writing():
            self.declare(df.schema)
            return self._write(df, self.path, single_file)

    def replace(self, df: DataFrame, single_file: bool = False) -> int:
        """Overwrite all rows.

        Existing files remain until the write succeeds, so ``df`` may read from this dataset.
        """
        with self._writing():
            swap = self._begin_swap(df.schema)
            row_count = self._write(df, swap.incoming, single_file)
            swap.commit_all()
            return row_count

    def replace_with_files(self, df: DataFrame, file_name: Column) -> int:
        """Overwrite like ``replace``, with exactly one CSV file per value of ``file_name``."""
        self.require_flat_csv()
        with self._writing():
            swap = self._begin_swap(df.schema)
            # Rebalancing keeps a small file in one partition and splits a large one across many.
            output_df = df.withColumn(single_files.FILE_NAME_COLUMN, file_name)
            counter = _CountedRows(
                output_df.hint("rebalance", single_files.FILE_NAME_COLUMN)
            )
            single_files.write_files(counter.rows, swap.incoming)
            swap.commit_all()
            return counter.count()

    def replace_partitions(self, df: DataFrame, folders: Sequence[str] = ()) -> int:
        """Overwrite the partitions present in ``df``, leaving other partitions untouched.

        Partitions in ``folders``, such as ``month=2024-01``, are dropped if absent from ``df``.
        """
        if self.partition_by is None:
            raise ValueError(f"Dataset {self} is not partitioned")
        with self._writing():
            swap = self._begin_swap(df.schema)
            row_count = self._write(self._compatible(df), swap.incoming)
            to_add = self.lake.storage.names(swap.incoming)
            to_remove = sorted(
                {*to_add, *folders}.intersection(self.lake.storage.names(self.path))
            )
            self._commit_part(swap, to_remove, to_add)
            return row_count

    def replace_batch(self, df: DataFrame, batch_name: str) -> int:
        """Write rows to a batch folder, overwriting any existing batch with the same name.

        This is an idempotent, atomic append.
        """
        if self.partition_by is not None:
            raise ValueError(f"Dataset {self} is partitioned")
        folder = _validate_name(_BATCH_PREFIX + batch_name)
        with self._writing():
            self.declare(df.schema)
            swap = swaps.Swap(self.lake.storage, self.path)
            row_count = self._write(df, f"{swap.incoming}/{folder}")
            swap.commit([folder] if batch_name in self.batches() else [], [folder])
            return row_count

    def replace_files(self, df: DataFrame, files_df: DataFrame) -> int:
        """Replace the files whose relative ``path`` is in ``files_df`` with the rows of ``df``.

        The whole folder is swapped, so ``files_df`` should list every file that the dataset had
        when it was read. Files added since then are moved back individually.
        """
        with self._writing():
            task_files.require_reachable(self.path)
            swap = swaps.Swap(self.lake.storage, self.path)
            if self.declared_schema() is not None:
                self._write_declaration(swap.incoming, df.schema)
            row_count = self._write(self._compatible(df), swap.incoming)
            swap.commit_all(superseded=files_df)
            return row_count

    def recover(self) -> None:
        """Complete an interrupted swap. Every write does this first."""
        swaps.finish_pending(self.lake.storage, self.path)

    def require_flat_csv(self) -> None:
        """Raise unless this is an unpartitioned CSV dataset, as whole-file jobs require."""
        if self.file_format is not CSV or self.partition_by is not None:
            raise DatasetError(f"Dataset {self} is not an unpartitioned CSV dataset")

    def _located(self, df: DataFrame) -> DataFrame:
        path = F.url_decode(
            F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
        )
        return df.withColumn(SOURCE_FILE, F.substr(path, F.lit(len(self.path) + 2)))

    def _write_declaration(self, folder: str, schema: StructType) -> None:
        metadata = {
            "format": self.file_format.source,
            "partition_by": self.partition_by,
            "schema": schema.jsonValue(),
        }
        self.lake.storage.write_text(f"{folder}/{_SCHEMA_FILE}", json.dumps(metadata))

    def _begin_swap(self, schema: StructType) -> swaps.Swap:
        swap = swaps.Swap(self.lake.storage, self.path)
        self._write_declaration(swap.incoming, schema)
        return swap

    def _write(self, df: DataFrame, folder: str, single_file: bool = False) -> int:
        counter = _CountedRows(df)
        if single_file:
            self.require_flat_csv()
            single_files.write_file(counter.rows, folder, f"part-{uuid4()}.csv")
        else:
            options = (
                {"maxRecordsPerFile": self.rows_per_file} if self.rows_per_file else {}
            )
            self.file_format.write(counter.rows, folder, self.partition_by, **options)
        return counter.count()

    def _commit_part(
        self, swap: swaps.Swap, to_remove: Sequence[str], to_add: list[str]
    ) -> None:
        """Swap the given entries along with the schema file.

        No schema file is added to a non-empty folder that lacks one.
        """
        if self.declared_schema() is not None:
            swap.commit([*to_remove, _SCHEMA_FILE], [*to_add, _SCHEMA_FILE])
        elif self.lake.storage.names(self.path):
            swap.commit(to_remove, to_add)
        else:
            swap.commit([], [*to_add, _SCHEMA_FILE])

    def _compatible(self, df: DataFrame) -> DataFrame:
        if not self.accepts(df.schema):
            raise self._mismatch(df.schema)
        return df

    def _mismatch(self, schema: StructType) -> DatasetError:
        return DatasetError(
            f"Could not write dataset {self}: it holds {self.stored_schema().simpleString()}, "
            f"but the new rows are {schema.simpleString()}"
        )

    def _is_stream_sink(self) -> bool:
        return self.lake.storage.exists(f"{self.path}/{_STREAM_LOG}")

    @contextmanager
    def _writing(self) -> Iterator[None]:
        with self._naming_errors("write"):
            self.recover()
            if self._is_stream_sink():
                raise OSError(
                    "a stream owns it, and readers see only that stream's files"
                )
            yield

    @contextmanager
    def _naming_errors(self, operation: str) -> Iterator[None]:
        try:
            yield
        except (PySparkException, Py4JError, OSError) as error:
            raise DatasetError(
                f"Could not {operation} dataset {self}: {error}"
            ) from error


class _CountedRows:
    """A DataFrame wrapper that counts rows during the write, avoiding a second pass.

    The count is observed in the write stage itself, where a retried task is counted only once.
    """

    def __init__(self, df: DataFrame):
        self._observation = Observation()
        self.rows = df.observe(self._observation, F.count("*").alias("rows"))

    def count(self) -> int:
        return self._observation.get["rows"]


def _validate_name(name: str) -> str:
    if not _VALID_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain, visible folder name")
    return name


def _get_dtypes(schema: StructType) -> list[tuple[str, str]]:
    return [(field.name, field.dataType.simpleString()) for field in schema]
