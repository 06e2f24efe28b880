"""Type inference for string columns, based on a full scan of their values."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.functions.kinds import MISSING, kind_of, resolve_column_type
from lakestage.functions.text import missing_to_null
from lakestage.functions.values import parse_as, print_value
from lakestage.operators.columns import convert_columns, get_string_columns
from lakestage.operators.profile import cells


@dataclass(frozen=True)
class InferenceResult:
    """The inferred type of each string column and the non-missing count of every column."""

    types: dict[str, str]
    non_missing: dict[str, int]


def infer_types(df: DataFrame) -> InferenceResult:
    """Infer column types in a single pass, collecting only one row per column."""
    # Unpivoting keeps the query plan small, since the type patterns appear in it only once.
    kinds_df = cells(df, df.columns).select(
        "position", kind_of(F.col("value")).alias("kind")
    )
    non_missing_count = F.count_if(F.col("kind") != MISSING)
    summary_df = kinds_df.groupBy("position").agg(
        resolve_column_type(F.bit_or("kind"), non_missing_count == F.count("*")),
        non_missing_count,
    )
    types = dict.fromkeys(df.columns, "bigint")
    counts = dict.fromkeys(df.columns, 0)
    for position, data_type, count in summary_df.collect():
        types[df.columns[position]], counts[df.columns[position]] = data_type, count
    return InferenceResult(
        {name: types[name] for name in get_string_columns(df)}, counts
    )


def typed_value(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null for missing or invalid values."""
    # Missing-value markers never parse as numbers, booleans or dates, so only strings are checked.
    return missing_to_null(text) if data_type == "string" else parse_as(text, data_type)


def apply_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Convert string columns to the given types. Missing and invalid values become null."""
    return convert_columns(
        df,
        {
            name: partial(typed_value, data_type=data_type)
            for name, data_type in types.items()
        },
    )


def stringify_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Format the named columns as pandas-style strings: ``12``, ``12.0``, ``True``."""
    return convert_columns(
        df,
        {
            name: partial(print_value, data_type=data_type)
            for name, data_type in df.dtypes
            if name in names and data_type != "string"
        },
    )
