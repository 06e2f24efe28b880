"""Building typed tables from raw tuples and from column lists."""

import logging

from pyspark.sql import DataFrame, SparkSession

from lakestage import registry
from lakestage.operators.tuples import ValidationResult, from_column_lists, from_tuples
from lakestage.plans import sql
from lakestage.sources.datasets import Lake
from lakestage.sources.formats import PARQUET
from lakestage.sources.tables import read_table

logger = logging.getLogger(__name__)


def _quarantine_and_log(result: ValidationResult, name: str) -> DataFrame:
    """Quarantine rejected rows, log their count and the output schema, and return accepted rows."""
    lake = Lake.scratch(result.rejected.sparkSession)
    quarantine = lake.dataset(registry.QUARANTINE, name, PARQUET)
    rejected_count = quarantine.append(result.rejected)
    logger.info(
        "%s: %d inputs were rejected and are in %s",
        name,
        rejected_count,
        quarantine.path,
    )
    logger.info("%s: %s", name, result.accepted.schema.treeString())
    return result.accepted


def table_from_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a typed table from the employee tuples that match the declared schema."""
    tuples_df = read_table(spark, tables_dir, "employee_rows")
    return _quarantine_and_log(
        from_tuples(tuples_df, "cells", registry.EMPLOYEE_SCHEMA), "Employees"
    )


TABLE_FROM_ROWS_SQL = f"""
SELECT row_id, cells[1] AS firstname, cells[2] AS middlename, cells[3] AS lastname, cells[4] AS id,
    cells[5] AS gender, {sql.integer("cells[6]", "INT")} AS salary
FROM employee_rows
WHERE len(cells) = 6 AND (cells[6] IS NULL OR salary IS NOT NULL)
"""


def table_from_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode exam sheets with equal-length arrays into one row per entry, mapping NaN to null."""
    sheets_df = read_table(spark, tables_dir, "exam_sheets")
    return _quarantine_and_log(
        from_column_lists(sheets_df, ["name", "score", "attempts", "qualify"]), "Exams"
    )


TABLE_FROM_COLUMNS_SQL = """
SELECT sheet_id, unnest(range(len(name))) AS row_index, unnest(name) AS name,
    nullif(unnest(score), 'NaN'::DOUBLE) AS score, unnest(attempts) AS attempts,
    unnest("qualify") AS "qualify"
FROM exam_sheets
WHERE len(name) = len(score) AND len(name) = len(attempts) AND len(name) = len("qualify")
"""
