"""Consolidate CSV files with schema drift into a single typed table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.operators.columns import deduplicate_column_names
from lakestage.operators.consolidation import Consolidation
from lakestage.sources.datasets import Dataset
from lakestage.sources.objects import DataFiles

logger = logging.getLogger(__name__)


def consolidate(source: Dataset, target: Dataset) -> DataFrame:
    """Overwrite ``target`` with the indexed records from all ``source`` files, and return them.

    The schema is the union of all columns, in first-seen order and with inferred types. Blank names
    and names differing only in case are numbered on disk but restored in the returned DataFrame.
    """
    files = DataFiles(source)
    with source.reading():
        combined_df = Consolidation(files).indexed_rows()
    record_count = target.replace(deduplicate_column_names(combined_df))
    logger.info(
        "Combined %d records from %d files into %s", record_count, files.count, target
    )
    return target.read().toDF(*combined_df.columns)


def preview(dataset: Dataset, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` records of a consolidated dataset, in input order."""
    return (
        dataset.read()
        .filter(F.col("row_index") < num_rows)
        .orderBy("row_index")
        .limit(num_rows)
    )
