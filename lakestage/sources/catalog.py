"""Expose datasets as session catalog tables, named ``domain.dataset`` in SQL."""

import json
import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from lakestage.errors import DatasetError
from lakestage.functions.text import quoted
from lakestage.sources import scratch
from lakestage.sources.datasets import Dataset, Lake
from lakestage.sources.storage import Storage

_TWO_PART_TABLE = re.compile(r"'UnresolvedRelation \[([^,\]]+), ([^,\]]+)\]")


def register(dataset: Dataset) -> None:
    """Register the dataset as an external table with its current schema.

    An existing table is replaced only if it is external and points to the same folder or to
    scratch space. Any other name conflict raises ``DatasetError``.
    """
    spark = dataset.lake.spark
    name = f"{quoted(dataset.domain)}.{quoted(dataset.name)}"
    schema = dataset.declared_schema() or dataset.read().schema
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quoted(dataset.domain)} LOCATION :folder",
        args={"folder": f"{dataset.lake.root}/{dataset.domain}/_managed"},
    )
    if spark.catalog.tableExists(name):
        if not _can_replace_table(dataset, _describe_table(spark, name)):
            raise DatasetError(
                f"Could not register dataset {dataset}: the name is taken"
            )
        # The table is external, so this removes the catalog entry and keeps the data files.
        spark.sql(f"DROP TABLE {name}")
    options = dataset.read_options(schema)
    table_options = {
        key: str(value) for key, value in {**options, "path": dataset.path}.items()
    }
    partition_clause = (
        f"PARTITIONED BY ({quoted(dataset.partition_by)})"
        if dataset.partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({schema.toDDL()}) USING {dataset.file_format.source} {partition_clause} "
        f"OPTIONS ({', '.join(f'{key} = :{key}' for key in table_options)})",
        args=table_options,
    )
    if dataset.partition_by:
        spark.catalog.recoverPartitions(name)


def scan(spark: SparkSession, table_name: str) -> DataFrame:
    """Refresh and read a catalog table. Spark would otherwise reuse its cached file listing."""
    if _describe_table(spark, table_name).get("partition_columns"):
        spark.catalog.recoverPartitions(table_name)
    spark.catalog.refreshTable(table_name)
    return spark.table(table_name)


def query(lakes: Sequence[Lake], statement: str) -> DataFrame:
    """Run SQL that references datasets in ``lakes`` as ``domain.dataset`` (case-insensitive).

    Each dataset is registered from the first lake that contains it. A missing dataset raises
    ``DatasetError``.
    """
    spark = lakes[0].spark
    # Use Spark's parser to find table references, including those in subqueries and CTEs.
    plan = (
        spark._jsparkSession.sessionState()
        .sqlParser()
        .parsePlan(statement)
        .treeString()
    )
    for domain, name in sorted(set(_TWO_PART_TABLE.findall(plan))):
        register(_find_dataset(lakes, domain, name))
    return spark.sql(statement)


def _find_dataset(lakes: Sequence[Lake], domain: str, name: str) -> Dataset:
    def find_matching_names(lake: Lake, folder: str, target: str) -> list[str]:
        matches = [
            entry
            for entry in lake.storage.names(folder)
            if entry.lower() == target.lower()
        ]
        return sorted(matches, key=lambda entry: entry != target)

    for lake in lakes:
        for folder in find_matching_names(lake, lake.root, domain):
            for dataset_name in find_matching_names(
                lake, f"{lake.root}/{folder}", name
            ):
                return lake.open(folder, dataset_name)
    raise DatasetError(
        f"Could not read dataset {domain}.{name}: the lake does not have it"
    )


def _describe_table(spark: SparkSession, table_name: str) -> dict:
    result_df = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", args={"name": table_name}
    )
    return json.loads(result_df.first()[0])


def _can_replace_table(dataset: Dataset, table_metadata: dict) -> bool:
    if table_metadata["type"] != "EXTERNAL":
        return False
    spark = dataset.lake.spark
    location = unquote(table_metadata["location"])
    is_same_location = Storage(spark, location).qualified(location) == dataset.path
    return is_same_location or scratch.is_scratch(spark, location)
