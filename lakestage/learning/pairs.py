"""Pairwise record matching, trained on manually labeled pairs of registrations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.learning.logistic import CategoricalModel
from lakestage.learning.profiles import ClientProfiles
from lakestage.operators.skew import LookupTable

# Maps each compared attribute to the attribute used for its fuzzy match.
_NEAR_MATCH_IN = {
    "first": "any_first",
    "last": "any_last",
    **{
        attribute: attribute
        for attribute in ("born", "ssn", "gender", "mother", "street", "zip", "phone")
    },
}


class PairModel:
    """Predicts whether two clients are the same person by comparing their profile attributes.

    ``labels`` has ``client_id_a``, ``client_id_b`` and ``same_person`` (null if undecided).
    Every comparison is symmetric, and the ids are only used to look up profiles.

    Unrelated clients who only share a first name are never manually reviewed, so training on the
    labels alone would overweight a first-name match. Pairs with the same first name but no matching
    birth date or SSN are therefore added as negative examples. Examples where both clients have a
    first name also yield a synthetic negative for twin siblings: the same comparison with a
    different first name and SSN. Few twins are reviewed, and no other attribute distinguishes them.
    """

    def __init__(self, doses: DataFrame, labels: DataFrame):
        self.profiles = ClientProfiles(doses)
        self._features = _features()
        labeled_pairs = self.profiles.attach(
            labels.filter(F.col("same_person").isNotNull())
        )
        pairs = labeled_pairs.select(
            "profile_a", "profile_b", "same_person"
        ).unionByName(_pair_by_first_name(self.profiles), allowMissingColumns=True)
        is_possible_match = F.arrays_overlap("same", F.lit(["born", "ssn"])).eqNullSafe(
            True
        )
        examples = (
            self.profiles.compare(pairs)
            .filter(F.col("same_person").isNotNull() | ~is_possible_match)
            .withColumn("as_twins", F.explode(F.lit([False, True])))
            .filter(~F.col("as_twins") | F.array_contains(_shared_traits(), "first"))
            .withColumns({name: _adjust_for_twins(name) for name in ("same", "close")})
            .withColumn(
                "same_person",
                F.col("same_person").eqNullSafe(True) & ~F.col("as_twins"),
            )
            .withColumns(self._features)
        )
        self._model = CategoricalModel(
            examples, list(self._features), "same_person", penalty=1, buckets=2**11
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``profile_a``, ``profile_b`` and the match ``probability`` to each client pair.

        A client with no records gets a null profile and is still scored.
        """
        return self.score_profiles(self.profiles.attach(pairs))

    def score_profiles(self, pairs: DataFrame) -> DataFrame:
        """Add the ``probability`` that ``profile_a`` and ``profile_b`` are the same person."""
        compared = self.profiles.compare(pairs).withColumns(self._features)
        return self._model.score(compared).drop("same", "close", *self._features)


def _pair_by_first_name(profiles: ClientProfiles) -> DataFrame:
    """Pair each profile with a representative of its first name, grouping missing names as one."""
    name = F.coalesce("profile.name", F.lit("")).alias("name")
    with_name = profiles.clients.table.select(name, F.col("profile").alias("profile_a"))
    representatives = with_name.groupBy("name").agg(
        F.min_by("profile_a", "profile_a.id").alias("profile_b")
    )
    pairs = LookupTable(representatives, ["name"]).join(with_name, "inner").drop("name")
    return pairs.filter(F.col("profile_a.id") != F.col("profile_b.id"))


def _shared_traits() -> Column:
    return F.array_intersect("profile_a.traits", "profile_b.traits")


def _adjust_for_twins(matches_col: str) -> Column:
    twin_matches = F.array_except(matches_col, F.lit(["first", "any_first", "ssn"]))
    return F.when(F.col("as_twins"), twin_matches).otherwise(F.col(matches_col))


def _features() -> dict[str, Column]:
    """Build the comparison features for a pair of profiles.

    Each attribute is ``same``, ``close`` or ``different``, or null if either client lacks it.
    """
    features = {
        attribute: F.when(F.array_contains("same", attribute), "same")
        .when(F.array_contains("close", fuzzy_attribute), "close")
        .when(F.array_contains(_shared_traits(), attribute), "different")
        for attribute, fuzzy_attribute in _NEAR_MATCH_IN.items()
    }
    # Twins match on every household attribute, so add interaction features that weight those
    # matches separately for each first-name comparison result.
    for attribute in ("born", "last", "mother", "street"):
        features[f"first_and_{attribute}"] = F.concat(
            features["first"], F.lit(" "), features[attribute]
        )
    # The more common a first name, the more likely two clients with it share a birthday by chance.
    name_frequency_bin = F.floor(
        F.log10(F.greatest("profile_a.bearers", "profile_b.bearers"))
    )
    features["bearers"] = F.concat(
        features["first_and_born"], name_frequency_bin.cast("string")
    )
    # Mistyped SSNs are too rare in the labeled data to learn a separate weight.
    features["ssn_nearly"] = F.when(F.array_contains("close", "ssn"), "same")
    return {f"{attribute}_compared": feature for attribute, feature in features.items()}
