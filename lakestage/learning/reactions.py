"""Model the probability that a dose has a recorded reaction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.functions.text import label
from lakestage.functions.values import parse_number
from lakestage.learning.logistic import CategoricalModel
from lakestage.registry import had_reaction

# Exclusive upper bounds of the age bands, in years. Higher ages are placeholders such as 999.
_AGE_BANDS = (2, 5, 12, 18, 40, 65, 120)


class ReactionModel:
    """A logistic regression on vaccine, lot, dose number, age band and recorded precaution."""

    def __init__(self, training_df: DataFrame):
        features = _features()
        examples = training_df.withColumns({**features, "reacted": had_reaction()})
        self._model = CategoricalModel(
            examples, list(features), "reacted", penalty=8, buckets=2**14
        )

    def score(self, doses: DataFrame) -> DataFrame:
        """Add the predicted ``probability``, without using the record's own reaction."""
        features = _features()
        return self._model.score(doses.withColumns(features)).drop(*features)


def _features() -> dict[str, Column]:
    return {
        "vaccine": label(F.col("vaccine_name")),
        "lot": label(F.col("lot_number")),
        "dose_number": label(F.col("dose_sequence")),
        "age_band": _age_band(F.col("client_age").cast("string")),
        "precaution": label(F.col("patient_precautions_contraindications_type")),
    }


def _age_band(age: Column) -> Column:
    months = parse_number(F.regexp_extract(age, r"(?i)\A(.*?) *mo(?:nths?)? *\z", 1))
    years = F.coalesce(parse_number(age), months / 12)
    return F.get(
        F.filter(F.lit(list(_AGE_BANDS)), lambda bound: years < bound), 0
    ).cast("string")
