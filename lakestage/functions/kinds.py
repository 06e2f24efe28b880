"""Infer column types from string values using the rules of the pandas CSV reader.

Each value is classified as one kind, encoded as a bit flag. The bitwise OR of these flags is enough
to infer the column type, so results merge across files and partitions in a standard aggregation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakestage.functions.text import missing_to_null
from lakestage.functions.values import parse_boolean, parse_decimal, parse_integer

MISSING = 0
INTEGER = 1
DECIMAL = 2
BOOLEAN = 4
TEXT = 8


def kind_of(text: Column) -> Column:
    """Return a value's kind. Nulls, empty strings and missing-value markers are ``MISSING``."""
    numeric_kind = (
        F.when(parse_integer(text).isNotNull(), INTEGER)
        .when(parse_decimal(text).isNotNull(), DECIMAL)
        .otherwise(TEXT)
    )
    # Spaces, signs, decimal points and digits sort before ":", so words skip both numeric regexes.
    return (
        F.when(missing_to_null(text).isNull(), MISSING)
        .when(text < ":", numeric_kind)
        .when(parse_boolean(text).isNotNull(), BOOLEAN)
        .otherwise(TEXT)
    )


def resolve_column_type(kind_mask: Column, is_complete: Column) -> Column:
    """Return the column type for ``kind_mask``; ``is_complete`` means no values are missing.

    Integer columns with missing values and all-missing columns both resolve to double.
    """
    return (
        F.when((kind_mask <= INTEGER) & is_complete, "bigint")
        .when(kind_mask <= INTEGER | DECIMAL, "double")
        .when(kind_mask == BOOLEAN, "boolean")
        .otherwise("string")
    )
