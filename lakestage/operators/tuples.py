"""Build typed DataFrames from raw tuples and column lists."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakestage.functions.text import column
from lakestage.functions.values import parse_as
from lakestage.operators.columns import convert_columns


@dataclass(frozen=True)
class ValidationResult:
    """The accepted output rows, and the rejected input rows with their ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def from_tuples(df: DataFrame, tuple_col: str, schema: StructType) -> ValidationResult:
    """Parse a string array column into the columns of ``schema``; other columns pass through.

    A tuple is rejected if it is null, its length differs from the schema's, or a cell violates its
    field's type or nullability. Strings are left unchanged, and only null cells produce nulls.
    """
    cells = column(tuple_col)
    reason = F.when(cells.isNull(), "no tuple").when(
        F.size(cells) != len(schema),
        F.format_string(f"%d cells instead of {len(schema)}", F.size(cells)),
    )
    parsed_cols = {}
    for position, field in enumerate(schema):
        cell = F.get(cells, position)
        data_type = field.dataType.simpleString()
        parsed_cols[field.name] = parse_as(cell, data_type)
        is_allowed_null = cell.isNull() & F.lit(field.nullable)
        is_invalid = parsed_cols[field.name].isNull() & ~is_allowed_null
        reason = reason.when(is_invalid, f"{field.name} is not of type {data_type}")
    validated_df = df.withColumn("reason", reason)
    return ValidationResult(
        accepted=df.filter(reason.isNull()).withColumns(parsed_cols).drop(tuple_col),
        rejected=validated_df.filter(F.col("reason").isNotNull()),
    )


def from_column_lists(df: DataFrame, names: Sequence[str]) -> ValidationResult:
    """Zip and explode equal-length array columns into rows with a zero-based ``row_index``.

    An input row is rejected if any array is null or the lengths differ. NaN becomes null.
    """
    arrays = [column(name) for name in names]
    lengths = F.array_distinct(F.array(*[F.array_size(array) for array in arrays]))
    reason = F.when(F.exists(lengths, F.isnull), "a list is missing").when(
        F.size(lengths) > 1, "lists differ in length"
    )
    passthrough_cols = [column(name) for name in df.columns if name not in names]
    exploded_df = (
        df.filter(reason.isNull())
        .select(
            *passthrough_cols,
            F.posexplode(F.arrays_zip(*arrays)).alias("row_index", "entry"),
        )
        .select(*passthrough_cols, F.col("row_index").cast("bigint"), "entry.*")
    )
    float_cols = [
        name
        for name, data_type in exploded_df.dtypes
        if data_type in ("float", "double")
    ]
    nan_converters = dict.fromkeys(
        float_cols, lambda value: F.when(~F.isnan(value), value)
    )
    return ValidationResult(
        accepted=convert_columns(exploded_df, nan_converters),
        rejected=df.withColumn("reason", reason).filter(F.col("reason").isNotNull()),
    )
