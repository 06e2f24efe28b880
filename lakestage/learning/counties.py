"""County imputation from address fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.functions.text import label, missing_to_null
from lakestage.operators.skew import LookupTable
from lakestage.registry import five_digit_zip

LOCATION_COLUMNS = ("zip_code", "city", "state", "street_name")

# Pseudocount added to each rule's errors, so low-support rules rank below well-supported ones.
_SMOOTHING_COUNT = 2


class CountyModel:
    """Maps each address feature, such as ZIP code or city, to its most frequent county.

    The feature with the lowest smoothed training error determines the prediction. That is usually
    the ZIP code, with the city as a fallback for unseen codes and placeholders such as ``00000``.
    """

    def __init__(self, training_data: DataFrame):
        location_counts = (
            training_data.groupBy(
                _location_struct(), missing_to_null(F.col("county")).alias("county")
            )
            .count()
            .filter(F.col("county").isNotNull())
        )
        feature_counts = (
            location_counts.select(_explode_location_features(), "county", "count")
            .groupBy("clue", "county")
            .agg(F.sum("count").alias("votes"))
        )
        rules = feature_counts.groupBy("clue").agg(
            F.min(F.struct(-F.col("votes"), "county"))["county"].alias(
                "predicted_county"
            ),
            (1 - F.max("votes") / (F.sum("votes") + _SMOOTHING_COUNT)).alias("error"),
        )
        self._rules = LookupTable(rules, ["clue"])

    def fill(self, doses: DataFrame) -> DataFrame:
        """Add ``predicted_county`` and ``filled_county``, and set a missing ``county`` to null."""
        with_location = doses.withColumn("place", _location_struct())
        features = (
            with_location.select("place")
            .distinct()
            .select("place", _explode_location_features())
        )
        best_county = F.min(F.struct("error", "predicted_county"))["predicted_county"]
        predictions = (
            self._rules.join(features, "inner")
            .groupBy("place")
            .agg(best_county.alias("predicted_county"))
        )
        return (
            LookupTable(predictions, ["place"])
            .join(with_location)
            .withColumn("county", missing_to_null(F.col("county")))
            .withColumn("filled_county", F.coalesce("county", "predicted_county"))
            .drop("place")
        )


def _location_struct() -> Column:
    """Pack the address fields into a struct for use as a null-safe join key."""
    return F.struct(*LOCATION_COLUMNS).alias("place")


def _explode_location_features() -> Column:
    """Explode ``place`` into one row per feature. A constant fallback guarantees a prediction."""
    raw_zip = F.col("place.zip_code").cast("string")
    zip_code = five_digit_zip(F.regexp_replace(raw_zip, "[ -]", ""))
    city, state, street = (
        label(F.col("place")[name]) for name in ("city", "state", "street_name")
    )
    features = F.array(
        F.concat(F.lit("written zip "), raw_zip),
        F.concat(F.lit("zip "), zip_code),
        F.concat(F.lit("street "), street, F.lit(" in "), zip_code),
        F.concat(F.lit("city "), city),
        F.concat(F.lit("city "), city, F.lit(" in "), state),
        F.concat(F.lit("state "), state),
        F.lit("anywhere"),
    )
    return F.explode(F.array_compact(features)).alias("clue")
