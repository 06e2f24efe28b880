"""Operators to select, derive and drop columns, and to union DataFrames.

Spark resolves names case-insensitively, but a CSV header may contain both ``City`` and ``city``.
Operators that match names case-sensitively therefore resolve columns by position.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from lakestage.errors import MissingColumnsError
from lakestage.functions.text import blank_to_null


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``MissingColumnsError`` listing any ``names`` not in ``df`` (case-sensitive)."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingColumnsError(missing)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns by case-sensitive name, in the given order."""
    require_columns(df, names)
    return conform_to_schema(df, StructType([df.schema[name] for name in names]))


def drop_columns(
    df: DataFrame, names: Sequence[str], strict: bool = False
) -> DataFrame:
    """Drop the named columns. Missing columns raise an error only if ``strict`` is set.

    The drop is case-insensitive, so a sensitive column cannot leak under different casing.
    """
    if strict:
        require_columns(df, names)
    return df.drop(*names)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the columns of ``schema`` (case-sensitive). Missing columns become null."""
    source_columns = {}
    for position, name in enumerate(df.columns):
        source_columns.setdefault(name, f"_{position}")
    cast_exprs = [
        f"CAST({source_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()})"
        for field in schema
    ]
    return _rename_by_position(df).selectExpr(*cast_exprs).toDF(*schema.names)


def convert_columns(
    df: DataFrame, converters: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Apply each converter to its named column, preserving column order."""
    exprs = [
        (
            converters[name](F.expr(f"_{position}"))
            if name in converters
            else f"_{position}"
        )
        for position, name in enumerate(df.columns)
    ]
    return _rename_by_position(df).select(*exprs).toDF(*df.columns)


def deduplicate_column_names(df: DataFrame) -> DataFrame:
    """Fill in empty column names and add a numeric suffix to case-insensitive duplicates."""
    names: dict[str, str] = {}
    for position, original_name in enumerate(df.columns):
        base = original_name or f"Unnamed: {position}"
        candidates = chain([base], (f"{base}.{suffix}" for suffix in count(1)))
        name = next(
            candidate for candidate in candidates if candidate.lower() not in names
        )
        names[name.lower()] = name
    return df.toDF(*names.values())


def text_schema(names: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in names])


def get_string_columns(df: DataFrame) -> list[str]:
    """Return the names of all string columns."""
    return [name for name, data_type in df.dtypes if data_type == "string"]


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null, as a CSV round trip would."""
    return convert_columns(df, dict.fromkeys(get_string_columns(df), blank_to_null))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by case-sensitive column name, filling missing columns with null.

    Columns appear in first-seen order. On a type conflict, integers widen to bigint, a mix of
    integers and floats to double, and any other mix to string. Spark's built-in union would cast
    the strings to numbers and fail on the first non-numeric value.
    """
    column_types: dict[str, set[DataType]] = {}
    for df in dfs:
        for field in df.schema:
            column_types.setdefault(field.name, set()).add(field.dataType)
    schema = StructType(
        [StructField(name, _common_type(types)) for name, types in column_types.items()]
    )
    return reduce(DataFrame.union, [conform_to_schema(df, schema) for df in dfs])


def assert_condition(df: DataFrame, condition: Column, message: Column) -> DataFrame:
    """Add a lazy check that fails with ``message`` if a row does not satisfy ``condition``."""
    return df.filter(F.when(condition, True).otherwise(F.raise_error(message)))


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream use.

    Spark inlines a regular column's expression into every filter and lambda that references it,
    but never inlines the output of a generator.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def _rename_by_position(df: DataFrame) -> DataFrame:
    return df.toDF(*[f"_{position}" for position in range(len(df.columns))])


def _common_type(types: set[DataType]) -> DataType:
    known_types = types - {NullType()}
    if len(known_types) == 1:
        return known_types.pop()
    if known_types and all(isinstance(t, IntegralType) for t in known_types):
        return LongType()
    if known_types and all(
        isinstance(t, (IntegralType, FloatType, DoubleType)) for t in known_types
    ):
        return DoubleType()
    return StringType()
