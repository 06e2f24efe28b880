"""Executor-side listing, reading and writing of whole files, where no Spark data source applies.

All writers are idempotent across task retries and publish a file only once it is complete. The
module is pickled by value, so executors do not need the library installed.
"""

import posixpath
import re
import shutil
import sys
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterable[pa.RecordBatch]

LISTING_DDL = (
    "path string, size_bytes bigint, last_modified timestamp_ntz, is_folder boolean"
)

_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "last_modified": pa.timestamp("us"),
        "is_folder": pa.bool_(),
    }
)
# Maps supported Hadoop URI schemes to their PyArrow equivalents.
_SCHEMES = {
    "abfs": "abfs",
    "abfss": "abfss",
    "file": "file",
    "gs": "gs",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "viewfs": "viewfs",
}
_COPY_BUFFER_BYTES = 8 * 1024 * 1024


def require_reachable(folder: str) -> None:
    """Fail fast if ``folder`` uses a URI scheme that tasks cannot open."""
    scheme = folder.partition(":")[0]
    if scheme not in _SCHEMES:
        raise OSError(
            f"whole files can be handled on {', '.join(_SCHEMES)}, but not on {scheme}"
        )


def write_objects(batches: Batches, folder: str) -> Batches:
    """Write each row's ``content`` to ``path`` under ``folder``; yield the count as ``files``."""
    file_system, base = _open_folder(folder)
    files_written = 0
    for row in _rows(batches):
        with _open_atomic_output(file_system, f"{base}/{row['path']}") as target:
            target.write(row["content"])
        files_written += 1
    yield pa.record_batch({"files": [files_written]})


def join_parts(batches: Batches, parts: str, folder: str, header: bytes) -> Batches:
    """Concatenate consecutive parts with the same ``file_name``; yield the count as ``files``."""
    source_fs, source_base = _open_folder(parts)
    target_fs, target_base = _open_folder(folder)
    files_written = 0
    for file_name, rows in groupby(_rows(batches), itemgetter("file_name")):
        with _open_atomic_output(target_fs, f"{target_base}/{file_name}") as target:
            target.write(header)
            for row in rows:
                with source_fs.open_input_file(
                    f"{source_base}/{row['part']}"
                ) as source:
                    shutil.copyfileobj(source, target, _COPY_BUFFER_BYTES)
        files_written += 1
    yield pa.record_batch({"files": [files_written]})


def walk_folders(batches: Batches, folder: str, max_folders: int) -> Batches:
    """List the files under each row's ``path``, using the ``LISTING_DDL`` schema.

    Each ``path`` must be empty or end in a slash. At most ``max_folders`` subdirectories are
    traversed; the rest are yielded as directory entries.
    """
    file_system, base = _open_folder(folder)
    folders_visited = 0
    for row in _rows(batches):
        stack = [row["path"]]
        while stack:
            parent, listing = stack.pop(), []
            selector = FileSelector(f"{base}/{parent}", allow_not_found=True)
            for entry in file_system.get_file_info(selector):
                path = parent + entry.base_name
                if entry.type != FileType.Directory:
                    listing.append((path, entry.size, entry.mtime, False))
                elif folders_visited < max_folders:
                    folders_visited += 1
                    stack.append(f"{path}/")
                else:
                    listing.append((f"{path}/", None, None, True))
            if listing:
                yield pa.record_batch(list(zip(*listing)), schema=_LISTING_ARROW_SCHEMA)


def read_files(batches: Batches, folder: str) -> Batches:
    """Append a ``content`` column with the bytes of the file at each ``path`` under ``folder``."""
    file_system, base = _open_folder(folder)
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), 1):
            with file_system.open_input_file(f"{base}/{path}") as source:
                contents.append(source.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _COPY_BUFFER_BYTES or end == len(batch):
                chunk = batch[end - len(contents) : end]
                yield chunk.append_column("content", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0


def _rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield from batch.slice(row_index, 1).to_pylist()


def _open_folder(hadoop_path: str) -> tuple[FileSystem, str]:
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", hadoop_path
    ).groups("")
    file_system, base = FileSystem.from_uri(f"{_SCHEMES[scheme]}://{authority}/")
    return file_system, base.rstrip("/") + path


@contextmanager
def _open_atomic_output(file_system: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    folder = posixpath.dirname(path)
    temp_path = f"{folder}/_draft-{uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path, compression=None) as target:
        yield target
    file_system.move(temp_path, path)
