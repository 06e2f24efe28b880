"""Strict conversions between strings and typed values.

Spark's built-in casts are too permissive: ``4D`` becomes the double 4.0, ``yes`` becomes true and
``2024-3-7`` a date. These parsers validate the format first and return null for invalid input.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?=[0-9]*+[.eE])(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_US_DATE_PATTERN = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits that fit ``data_type``, allowing surrounding spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_decimal(text: Column) -> Column:
    """Parse a number with a decimal point or an exponent as a double."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_number(text: Column) -> Column:
    """Parse a 64-bit integer or a decimal as a double."""
    is_number = parse_integer(text).isNotNull() | text.rlike(_DECIMAL_PATTERN)
    return F.when(is_number, text.try_cast("double"))


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    is_boolean = (F.octet_length(text) <= len("false")) & text.rlike(
        r"(?i)\A(?:true|false)\z"
    )
    return F.when(is_boolean, text.try_cast("boolean"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` or ``MM/dd/yyyy`` format."""
    reordered = F.concat_ws(
        "-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2)
    )
    iso = F.when(text.rlike(_ISO_DATE_PATTERN), text).when(
        text.rlike(_US_DATE_PATTERN), reordered
    )
    return iso.try_cast("date")


PARSERS = {
    "int": lambda text: parse_integer(text, "int"),
    "bigint": parse_integer,
    "double": parse_number,
    "boolean": parse_boolean,
    "date": parse_date,
}


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as ``string`` or a type in ``PARSERS``, returning null for invalid values."""
    if data_type == "string":
        return text
    if data_type not in PARSERS:
        raise ValueError(f"Cannot convert text to {data_type}")
    return PARSERS[data_type](text)


def format_year_month(date_col: Column) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyy-MM``, regardless of the session time zone."""
    return F.substring_index(date_col.cast("date").cast("string"), "-", 2)


def print_double(value: Column) -> Column:
    """Format a double as the shortest decimal that round-trips, without scientific notation."""
    return _apply_once(_format_double, value)


def _format_double(value: Column) -> Column:
    magnitude = F.abs(value)
    is_safe_integer = (magnitude < 2.0**53) & (value == F.rint(value))
    decimal_text = _apply_once(
        _scientific_to_decimal, _format_shortest_scientific(magnitude)
    )
    sign = F.when(value < 0, "-").otherwise("")
    return (
        F.when(
            (magnitude == 0) | (magnitude >= 1e-3) & (magnitude < 1e7),
            value.cast("string"),
        )
        .when(
            is_safe_integer,
            F.concat(value.try_cast("bigint").cast("string"), F.lit(".0")),
        )
        .when(magnitude < float("inf"), F.concat(sign, decimal_text))
        .when(magnitude == float("inf"), F.concat(sign, F.lit("inf")))
    )


def _apply_once(func: Callable[[Column], Column], expr: Column) -> Column:
    """Return ``func(expr)`` without duplicating the expression at each reference."""
    return F.transform(F.array(expr), func)[0]


def _format_shortest_scientific(magnitude: Column) -> Column:
    *shorter, longest = (
        F.format_string(f"%.{precision}e", magnitude) for precision in (14, 15, 16)
    )
    return F.coalesce(
        *[F.when(text.try_cast("double") == magnitude, text) for text in shorter],
        longest,
    )


def _scientific_to_decimal(scientific: Column) -> Column:
    digits = F.regexp_replace(scientific, r"\.|0*e.*", "")
    point_position = F.substring_index(scientific, "e", -1).try_cast("int") + 1
    fraction = F.greatest(F.substr(digits, point_position + 1), F.lit("0"))
    return F.when(
        point_position > 0,
        F.concat(F.rpad(digits, point_position, "0"), F.lit("."), fraction),
    ).otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -point_position), digits))


def print_value(value: Column, data_type: str) -> Column:
    """Format a value as a string, e.g. ``12``, ``12.0`` or ``True``. Null and NaN return null."""
    if data_type == "double":
        return print_double(value)
    if data_type == "boolean":
        return F.when(value, "True").when(~value, "False")
    return value.cast("string")


def print_or_nan(value: Column, data_type: str) -> Column:
    """Like ``print_value``, but format missing values as ``nan``."""
    return F.coalesce(print_value(value, data_type), F.lit("nan"))
