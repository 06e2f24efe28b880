"""Crash-safe replacement of a dataset's files.

Spark's overwrite mode deletes existing data before writing. A swap instead stages the new files
next to the dataset, records the planned renames in a manifest, and only then applies them. If the
renames are interrupted, ``finish_pending`` resumes them from the manifest. Whole directories are
renamed, so driver-side work does not grow with the number of files.

Replaced files are archived outside the dataset, in ``<domain>/_swaps/<dataset>/``. They are deleted
only if they are this run's scratch data; otherwise cleanup is left to the lake's retention policy.
"""

import json
import logging
import posixpath
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import dropwhile
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.sources import scratch
from lakestage.sources.listing import list_files
from lakestage.sources.storage import Storage

logger = logging.getLogger(__name__)

# Matches Hadoop checksum files and the dataset's schema file.
_RESTORE_EXCLUDE_PATTERN = r"(?<![^/])\.[^/]*\.crc\z|\A_schema\.json\z"


class Swap:
    """A single file swap. Stage new files in ``incoming``, then call either commit method."""

    def __init__(self, storage: Storage, dataset_path: str):
        self._storage = storage
        self._dataset_path = dataset_path
        swap_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        self._folder = f"{_swaps_folder(dataset_path)}/{swap_id}"
        self._replaced = f"{self._folder}/replaced"
        self.incoming = f"{self._folder}/incoming"

    def commit_all(self, superseded: DataFrame | None = None) -> None:
        """Replace the entire dataset with ``incoming``.

        If given, ``superseded`` lists the ``path`` of each file being replaced. Any other non-empty
        files were written concurrently and are restored to the dataset after the swap.
        """
        if superseded is not None:
            superseded.select("path").write.parquet(f"{self._folder}/superseded")
        moves = [(self.incoming, self._dataset_path)]
        if self._storage.exists(self._dataset_path):
            moves.insert(0, (self._dataset_path, self._replaced))
        self._commit(moves)

    def commit(self, removed: Sequence[str], added: Sequence[str]) -> None:
        """Move ``removed`` out of the dataset and ``added`` into it; both list top-level names."""
        moves = [
            (f"{self._dataset_path}/{name}", f"{self._replaced}/{name}")
            for name in removed
        ]
        moves += [
            (f"{self.incoming}/{name}", f"{self._dataset_path}/{name}")
            for name in added
        ]
        self._commit(moves)

    def _commit(self, moves: list[tuple[str, str]]) -> None:
        for parent in {posixpath.dirname(target) for _, target in moves}:
            self._storage.make_folder(parent)
        manifest = json.dumps({"folder": self._folder, "moves": moves})
        self._storage.write_text(_pending_marker_path(self._dataset_path), manifest)
        _complete_swap(self._storage, self._dataset_path, self._folder, moves)


def is_pending(storage: Storage, dataset_path: str) -> bool:
    """Return whether a swap has started committing but has not finished."""
    return storage.exists(_pending_marker_path(dataset_path))


def finish_pending(storage: Storage, dataset_path: str) -> None:
    """Apply the remaining renames of an interrupted swap, if there is one."""
    if not is_pending(storage, dataset_path):
        return
    manifest = json.loads(storage.read_text(_pending_marker_path(dataset_path)))
    # Renames are applied in order, so resume from the first one whose target does not exist.
    remaining = list(dropwhile(lambda move: storage.exists(move[1]), manifest["moves"]))
    _complete_swap(storage, dataset_path, manifest["folder"], remaining)


def replaced_folders(storage: Storage, dataset_path: str) -> list[str]:
    """Return the directories of files archived by completed swaps, oldest first."""
    parent = _swaps_folder(dataset_path)
    folders = [f"{parent}/{swap_id}" for swap_id in storage.names(parent)]
    completed = [folder for folder in folders if storage.exists(f"{folder}/moves.json")]
    return [
        f"{folder}/replaced"
        for folder in completed
        if storage.exists(f"{folder}/replaced")
    ]


def _complete_swap(
    storage: Storage, dataset_path: str, folder: str, moves: Sequence
) -> None:
    for source, target in moves:
        storage.move(source, target)
    if storage.exists(f"{folder}/superseded"):
        _restore_concurrent_writes(storage, dataset_path, folder)
    storage.move(_pending_marker_path(dataset_path), f"{folder}/moves.json")
    if not scratch.release(folder):
        logger.info("Files replaced in %s are kept in %s", dataset_path, folder)


def _restore_concurrent_writes(
    storage: Storage, dataset_path: str, folder: str
) -> None:
    replaced_df = list_files(storage.spark, f"{folder}/replaced")
    candidates_df = replaced_df.filter(
        (F.col("size_bytes") > 0) & ~F.col("path").rlike(_RESTORE_EXCLUDE_PATTERN)
    )
    superseded = storage.spark.read.parquet(f"{folder}/superseded")
    for (path,) in (
        candidates_df.join(superseded, "path", "anti").select("path").toLocalIterator()
    ):
        storage.make_folder(posixpath.dirname(f"{dataset_path}/{path}"))
        storage.move(f"{folder}/replaced/{path}", f"{dataset_path}/{path}")


def _swaps_folder(dataset_path: str) -> str:
    domain_path, name = posixpath.split(dataset_path)
    return f"{domain_path}/_swaps/{name}"


def _pending_marker_path(dataset_path: str) -> str:
    return f"{_swaps_folder(dataset_path)}/pending.json"
