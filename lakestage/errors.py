"""Exceptions raised by jobs."""

from collections.abc import Sequence


class DatasetError(RuntimeError):
    """A dataset could not be read or written. The message includes the dataset name."""


class MissingColumnsError(LookupError):
    """A table is missing columns required by an operation."""

    def __init__(self, names: Sequence[str]):
        super().__init__(f"Columns not found: {', '.join(names)}")
        self.names = tuple(names)
