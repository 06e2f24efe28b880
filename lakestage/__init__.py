"""Stage, consolidate, audit and maintain the CSV datasets of a data lake with PySpark."""

from lakestage.errors import DatasetError, MissingColumnsError
from lakestage.sources.datasets import Dataset, Lake

__all__ = ["Dataset", "DatasetError", "Lake", "MissingColumnsError"]
