"""Helpers for building test inputs and comparing results."""

import contextlib
import csv
import io
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakestage import Dataset, registry
from lakestage.operators.uploads import filter_uploads

DOSE_SCHEMA = pa.schema(
    [
        *[(name, pa.int64()) for name in registry.ID_COLUMNS],
        *[
            (name, pa.string())
            for name in (*registry.DROPPED_COLUMNS, *registry.PASSTHROUGH_COLUMNS)
        ],
        ("received_at", pa.timestamp("us")),
    ]
)

# A synthetic client record with every field that staging reads.
COMPLETE_DOSE = {
    "immunization_id": 1,
    "client_id": 10,
    "client_first_name": "Ana",
    "client_last_name": "Ruiz",
    "apartment": "12",
    "street_number": "7",
    "primary_direction": "N",
    "street_name": "Elm",
    "street_type": "Ave",
    "secondary_direction": "SW",
    "po_box": "55",
    "city": "Springs",
    "state": "QZ",
    "zip_code": "02134",
    "received_at": datetime(2024, 3, 10, 2, 30, 0, 123456),
}
COMPLETE_ADDRESS = "Apt 12 St 7 N Elm Ave SW Post 55 SpringsQZ ZIP: 02134"


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from literal rows that can be read without a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    data = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(data, schema)


def doses(spark: SparkSession, *overrides: Mapping[str, object]) -> DataFrame:
    """Create one dose record per mapping, applying its overrides to ``COMPLETE_DOSE``."""
    types = {
        pa.int64(): "bigint",
        pa.string(): "string",
        pa.timestamp("us"): "timestamp_ntz",
    }
    schema = ", ".join(f"{field.name} {types[field.type]}" for field in DOSE_SCHEMA)
    records = [{**COMPLETE_DOSE, **override} for override in overrides]
    return table(
        spark, schema, [tuple(map(record.get, DOSE_SCHEMA.names)) for record in records]
    )


def make_doses_csv(*overrides: Mapping[str, object]) -> str:
    """Return the same records as ``doses`` as CSV text, simulating an external file."""
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, DOSE_SCHEMA.names, lineterminator="\n")
    writer.writeheader()
    writer.writerows({**COMPLETE_DOSE, **override} for override in overrides)
    return buffer.getvalue()


def objects(spark: SparkSession, contents: Mapping[str, str]) -> DataFrame:
    rows = [(key, datetime(2024, 1, 1), content) for key, content in contents.items()]
    return table(
        spark, "object_key string, last_modified timestamp_ntz, content string", rows
    )


def make_uploads(spark: SparkSession, contents: Mapping[str, str]) -> DataFrame:
    return filter_uploads(objects(spark, contents))


def get_dataset_dir(dataset: Dataset) -> Path:
    return Path(dataset.path.removeprefix("file:"))


def write_raw_files(dataset: Dataset, contents: Mapping[str, str]) -> Dataset:
    """Write files directly to the dataset directory, bypassing the ``Dataset`` API."""
    for name, content in contents.items():
        path = get_dataset_dir(dataset) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
    return dataset


def read_file_contents(dataset: Dataset) -> dict[str, bytes]:
    return {
        name: (get_dataset_dir(dataset) / name).read_bytes() for name in dataset.files()
    }


def parse_csv(content: str) -> list[list[str]]:
    """Parse the header and records with Python's ``csv`` module."""
    lines = io.StringIO(content.removeprefix("\N{BYTE ORDER MARK}"), newline="")
    return [record for record in csv.reader(lines) if record]


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset, with lists as tuples and doubles rounded to nine decimals."""

    def normalize(value: object) -> object:
        if isinstance(value, float):
            return round(value, 9)
        return tuple(value) if isinstance(value, list) else value

    collected_rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(tuple(map(normalize, row)) for row in collected_rows)


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``tables_dir``."""
    connection = duckdb.connect()
    for path in Path(tables_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_matches_sql(result_df: DataFrame, query: str, tables_dir: str) -> None:
    expected = connect(tables_dir).sql(query)
    spark_types = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
    spark_types["VARCHAR[]"] = "array<string>"
    types = [spark_types.get(str(name), str(name).lower()) for name in expected.types]
    assert result_df.dtypes == list(zip(expected.columns, types))
    actual_rows = to_multiset(result_df)
    expected_rows = to_multiset(expected.fetchall())
    assert (
        list(actual_rows - expected_rows)[:3] == list(expected_rows - actual_rows)[:3]
    )
