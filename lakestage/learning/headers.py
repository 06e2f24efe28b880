"""Value-based schema matching for columns with renamed, blank or duplicate headers."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestage.functions.text import missing_to_null, string_array_literal
from lakestage.operators.profile import lookup_by_position, cells
from lakestage.operators.skew import LookupTable
from lakestage.operators.uploads import explode_columns, with_header
from lakestage.sources.scratch import materialize

# Minimum relative frequency for a value to be stored. Rarer values are modeled by shape only.
_FREQUENT_SHARE = 1e-4
# Fraction of a frequent value's probability mass reserved for unseen values of the same shape.
_VARIANT_SHARE = 0.02
# Probability of a specific out-of-vocabulary value, given its shape.
_VALUE_GIVEN_SHAPE = 1e-5
# Probability of an unseen shape in a declared column, and of any shape in an undeclared column.
_UNSEEN_SHAPE_PROBABILITY = 1e-5
_UNDECLARED_SHAPE_PROBABILITY = 0.02
# Log-odds bonus when a header such as "ZIP" is a substring of the declared column name.
_NAME_MATCH_WEIGHT = 4.0

_FIELD_KEY = ["layout", "position"]


class ColumnMatcher:
    """A naive Bayes model of each declared column's values, trained on valid ``examples``."""

    def __init__(self, examples: DataFrame, declared: Sequence[str]):
        self._declared = list(declared)
        names = [name for name in declared if name in examples.columns]
        frequencies = materialize(
            cells(examples, names)
            .groupBy("position", "value")
            .count()
            .groupBy(
                lookup_by_position(names).alias("candidate"),
                _clean_value(F.col("value")).alias("value"),
            )
            .agg(F.sum("count").alias("count"))
            .withColumn("share", F.col("count") / examples.agg(F.count("*")).scalar())
        )
        frequency = F.col("share")
        is_frequent = (F.col("count") > 1) & (frequency >= _FREQUENT_SHARE)
        shapes = frequencies.groupBy(
            "candidate", _value_shape(F.col("value")).alias("shape")
        ).agg(
            F.sum(
                F.when(is_frequent, frequency * _VARIANT_SHARE).otherwise(frequency)
            ).alias("share")
        )
        self._values = _build_frequency_lookup(frequencies.filter(is_frequent), "value")
        self._shapes = _build_frequency_lookup(shapes, "shape")

    def match(self, uploads: DataFrame) -> DataFrame:
        """Return one row per undeclared or duplicate header field, with its predicted column.

        ``matched_column`` is a declared column missing from the file, assigned at most once per
        file, or null if none matches. Values are pooled across files with the same header, and
        ``filled`` counts the non-missing values across those files.
        """
        fields = materialize(self._unrecognized_fields(uploads))
        matches = LookupTable(_assign_columns_greedily(self._weigh(fields)), _FIELD_KEY)
        file_fields = fields.select("object_key", "raw_name", *_FIELD_KEY).distinct()
        return matches.join(file_fields).select(
            "object_key",
            "position",
            "raw_name",
            "matched_column",
            "confidence",
            "filled",
        )

    def _unrecognized_fields(self, uploads: DataFrame) -> DataFrame:
        declared = string_array_literal(self._declared)
        name = F.col("column_name")
        recognized_count = F.size(F.array_intersect("header", declared))
        nonconforming = with_header(uploads).filter(recognized_count < F.size("header"))
        with_candidates = nonconforming.withColumns(
            {
                "layout": F.sha2(F.to_json("header"), 256),
                "candidates": F.array_except(declared, "header"),
            }
        )
        is_duplicate = F.array_position("header", name) <= F.col("position")
        # Exclude header rows repeated in the data, which would otherwise count as column values.
        values = F.filter("values", lambda value: (value != name) | (value == ""))
        return (
            explode_columns(with_candidates, long_records="cut")
            .filter(is_duplicate | ~F.array_contains(declared, name))
            .withColumns({"raw_name": name, "values": values})
            .select("object_key", *_FIELD_KEY, "raw_name", "candidates", "values")
        )

    def _weigh(self, fields: DataFrame) -> DataFrame:
        """Compute each field's log odds of being each candidate column rather than undeclared."""
        counts = (
            fields.select(
                *_FIELD_KEY,
                "raw_name",
                "candidates",
                F.explode_outer("values").alias("raw"),
            )
            .groupBy(
                *_FIELD_KEY,
                "raw_name",
                "candidates",
                _clean_value(F.col("raw")).alias("value"),
            )
            .agg(F.count("raw").alias("count"))
            .withColumn("shape", _value_shape(F.col("value")))
        )
        candidate = F.col("candidate")
        count = F.col("count")
        likelihood = F.zeroifnull(
            F.col("value_shares")[candidate]
        ) + _VALUE_GIVEN_SHAPE * (
            F.zeroifnull(F.col("shape_shares")[candidate]) + _UNSEEN_SHAPE_PROBABILITY
        )
        scored = (
            self._shapes.join(self._values.join(counts))
            .withColumn("candidate", F.explode_outer("candidates"))
            .groupBy(*_FIELD_KEY, "raw_name", "candidate")
            .agg(
                F.sum(count * F.ln(likelihood)).alias("as_candidate"),
                F.sum(count).alias("seen"),
                F.sum(F.when(F.col("value") != "", count).otherwise(0)).alias("filled"),
            )
        )
        # An undeclared column may have any fraction of blanks, so blanks alone never cause a match.
        filled, total = F.col("filled"), F.col("seen")
        undeclared_log_likelihood = filled * math.log(
            _VALUE_GIVEN_SHAPE * _UNDECLARED_SHAPE_PROBABILITY
        )
        for n in (filled, total - filled):
            undeclared_log_likelihood += F.when(n > 0, n * F.ln(n / total)).otherwise(0)
        header_name = _normalize_name(F.col("raw_name"))
        name_bonus = F.when(
            (header_name != "") & _normalize_name(candidate).contains(header_name),
            _NAME_MATCH_WEIGHT,
        )
        log_odds = (
            F.col("as_candidate") - undeclared_log_likelihood + F.zeroifnull(name_bonus)
        )
        return scored.select(*_FIELD_KEY, "candidate", "filled", log_odds.alias("odds"))


def _assign_columns_greedily(scored: DataFrame) -> DataFrame:
    """Match fields to candidates one-to-one by descending log odds, grouped by header layout."""
    field_window = Window.partitionBy(*_FIELD_KEY)
    max_log_odds = F.greatest(F.max("odds").over(field_window), F.lit(0.0))
    weight = F.exp(F.col("odds") - F.col("top"))
    confidence = weight / (F.sum(weight).over(field_window) + F.exp(-F.col("top")))
    candidate_match = F.when(
        F.col("odds") > 0, F.struct("odds", "position", "candidate", "confidence")
    )
    per_layout = (
        scored.repartition("layout")
        .withColumn("top", max_log_odds)
        .withColumn("confidence", confidence)
        .groupBy("layout")
        .agg(
            F.sort_array(F.collect_list(candidate_match), asc=False).alias("claims"),
            F.collect_set(F.struct("position", "filled")).alias("fields"),
        )
    )

    def assign_if_available(acc: Column, match: Column) -> Column:
        field_assigned = F.array_contains(acc["position"], match["position"])
        candidate_assigned = F.array_contains(acc["candidate"], match["candidate"])
        has_conflict = field_assigned | candidate_assigned
        return F.when(has_conflict, acc).otherwise(F.concat(acc, F.array(match)))

    assignments = F.aggregate("claims", F.slice("claims", 1, 0), assign_if_available)
    field_match = F.get(
        F.filter("granted", lambda match: match["position"] == F.col("position")), 0
    )
    return (
        per_layout.withColumn("granted", assignments)
        .select("layout", "granted", F.inline("fields"))
        .select(
            *_FIELD_KEY,
            "filled",
            field_match["candidate"].alias("matched_column"),
            field_match["confidence"].alias("confidence"),
        )
    )


def _build_frequency_lookup(frequencies: DataFrame, key: str) -> LookupTable:
    """Build a lookup from each value or shape to its relative frequency per declared column."""
    entries = F.map_from_entries(F.collect_list(F.struct("candidate", "share")))
    return LookupTable(
        frequencies.groupBy(key).agg(entries.alias(f"{key}_shares")), [key]
    )


def _clean_value(value: Column) -> Column:
    return F.coalesce(F.trim(missing_to_null(value)), F.lit(""))


def _value_shape(value: Column) -> Column:
    """Reduce a value to its character-class pattern.

    For example, ``(228) 555-0151`` becomes ``(999) 999-9999`` and ``Left arm`` becomes ``Aa a``.
    """
    for pattern, symbol in (
        (r"[\p{L}\p{M}&&[^\p{Lu}]]+", "a"),
        (r"\p{Lu}+", "A"),
        ("[0-9]", "9"),
    ):
        value = F.regexp_replace(value, pattern, symbol)
    return value


def _normalize_name(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, "[^A-Za-z0-9]", ""))
