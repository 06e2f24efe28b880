"""Missing-value handling and label normalization for string columns."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that spreadsheets and pandas treat as missing. Matching is exact and case-sensitive.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

UNKNOWN = "unknown"


def quoted(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the named column. Unlike ``F.col``, this treats dots as part of the name."""
    return F.col(quoted(name))


def as_text(name: str) -> Column:
    """Cast the named column to string."""
    return F.expr(f"CAST({quoted(name)} AS STRING)")


def string_array_literal(values: Iterable[str]) -> Column:
    """A constant ``array<string>``, sent to the JVM in one piece rather than value by value."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def blank_to_null(text: Column) -> Column:
    """Convert empty strings to null, since CSV does not distinguish the two."""
    return F.when(text != "", text)


def missing_to_null(text: Column, markers: Iterable[str] = MISSING_MARKERS) -> Column:
    """Convert empty strings and missing-value markers to null."""
    return F.when(~text.isin("", *markers), text)


def fill_unknown(text: Column) -> Column:
    """Replace nulls and empty strings with ``unknown``."""
    return F.coalesce(blank_to_null(text), F.lit(UNKNOWN))


def label(text: Column) -> Column:
    """Trim and uppercase a string for use as a grouping key. Missing values become null."""
    return F.upper(F.trim(missing_to_null(text)))


def varied_digits(text: Column) -> Column:
    """Keep ASCII digit strings unless they repeat one digit (``000000000``); else return null."""
    return F.when(text.rlike(r"\A([0-9])\1*+[0-9]++\z"), text)
