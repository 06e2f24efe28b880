"""Build client profiles from dose records and compare them pairwise.

A profile holds every distinct value recorded for each of a client's traits. Most profiles are
small and fit in one row. Large profiles, such as that of a placeholder client used for walk-ins,
are stored as one row per value so that they are distributed across partitions.
"""

import unicodedata
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage import registry
from lakestage.functions.text import (
    MISSING_MARKERS,
    blank_to_null,
    missing_to_null,
    varied_digits,
)
from lakestage.operators.skew import LookupTable
from lakestage.sources.scratch import materialize

# Maps each client trait to its source columns.
TRAITS = {
    "first": ("client_first_name",),
    "any_first": ("client_first_name", "client_alias_first_name"),
    "last": ("client_last_name",),
    "any_last": ("client_last_name", "client_alias_last_name"),
    "born": ("client_birth_date",),
    "ssn": ("client_ssn",),
    "gender": ("client_gender",),
    "mother": ("mother_maiden_name",),
    "street": ("street_name",),
    "zip": ("zip_code",),
    "phone": registry.PHONE_COLUMNS,
}
_TYPO_TOLERANT_TRAITS = ("any_first", "any_last", "born", "ssn")

# A client with more distinct records than this has a large profile. Does not affect results.
LARGE_PROFILE_THRESHOLD = 32

# "NA" and "None" are also valid surnames, so they are not treated as missing.
_MISSING_TRAIT_MARKERS = tuple(
    marker for marker in MISSING_MARKERS if marker not in ("NA", "None")
)

# Maps accented Latin letters to their base letters.
_UNACCENTED_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if len(unicodedata.normalize("NFD", letter)) > 1
}


class ClientProfiles:
    """Profiles of all clients in a set of dose records. Clients with identical values share one.

    ``sightings`` holds each client's distinct records, with a short array of values per trait.
    ``clients`` maps each ``client_id`` to a ``profile`` struct: ``size`` (number of values), ``id``
    (hash of the values), ``traits`` (populated traits), ``bearers`` (number of clients with its
    rarest first name), ``name`` (its lowest first name in byte order) and ``values`` (an array per
    trait, or null for a large profile).
    """

    def __init__(
        self, doses: DataFrame, crowded_sightings: int = LARGE_PROFILE_THRESHOLD
    ):
        self.sightings = materialize(_extract_client_traits(doses))
        counts = self.sightings.groupBy("client_id").count()
        large_clients = LookupTable(
            counts.filter(F.col("count") > crowded_sightings), ["client_id"]
        )
        trait_arrays = [
            F.sort_array(F.array_distinct(F.flatten(F.collect_list(trait)))).alias(
                trait
            )
            for trait in TRAITS
        ]
        small_profiles = materialize(
            large_clients.join(self.sightings, "left_anti")
            .repartition("client_id")
            .groupBy("client_id")
            .agg(F.struct(*trait_arrays).alias("values"))
        )
        large_profile_values = materialize(
            _explode_trait_values(
                large_clients.join(self.sightings, "left_semi"), "client_id"
            ).distinct()
        )
        values = _explode_trait_values(
            small_profiles.select("client_id", "values.*"), "client_id"
        ).union(large_profile_values)

        is_first_name = F.col("trait") == "first"
        first_names = small_profiles.select(
            "client_id", F.explode("values.first").alias("value")
        ).union(large_profile_values.filter(is_first_name).drop("trait"))
        name_counts = LookupTable(first_names.groupBy("value").count(), ["value"])
        name_stats = (
            name_counts.join(first_names, "inner")
            .groupBy("client_id")
            .agg(F.min("count").alias("bearers"), F.min("value").alias("name"))
        )
        hash_parts = [
            F.hex(F.bit_xor(F.xxhash64(F.lit(salt), "trait", "value")))
            for salt in (0, 1)
        ]
        traits = [
            F.when(F.bool_or(F.col("trait") == name), name) for name in sorted(TRAITS)
        ]
        summaries = values.groupBy("client_id").agg(
            F.count("*").alias("size"),
            F.concat_ws("-", *hash_parts).alias("id"),
            F.array_compact(F.array(*traits)).alias("traits"),
        )
        profile = F.struct("size", "id", "traits", "bearers", "name", "values")
        profiles = summaries.join(name_stats, "client_id", "left").join(
            small_profiles.hint("merge"), "client_id", "left"
        )
        self.clients = LookupTable(
            profiles.select("client_id", profile.alias("profile")), ["client_id"]
        )

        representatives = self.clients.table.filter(
            F.col("profile.values").isNull()
        ).groupBy("profile.id")
        representatives = LookupTable(
            representatives.agg(F.min("client_id").alias("client_id")), ["client_id"]
        )
        self._scattered = representatives.join(large_profile_values, "inner").select(
            "id", "trait", "value"
        )

    def attach(self, pairs: DataFrame) -> DataFrame:
        """Add ``profile_a`` and ``profile_b`` by client id; null for a client with no values."""
        for side in ("a", "b"):
            keyed = pairs.withColumn("client_id", F.col(f"client_id_{side}"))
            pairs = self.clients.join(keyed).withColumnRenamed(
                "profile", f"profile_{side}"
            )
        return pairs.drop("client_id")

    def compare(self, pairs: DataFrame) -> DataFrame:
        """Add the traits that match exactly (``same``) and within one typo (``close``).

        The ``values`` field is dropped from both profiles. Most pairs are compared within the row.
        If a profile is large, the other's values are joined to it, so it is not exploded per pair.
        """
        profile_a = F.col("profile_a")
        profile_b = F.col("profile_b")
        is_large = [side["values"].isNull() for side in (profile_a, profile_b)]
        needs_join = (
            profile_a.isNotNull() & profile_b.isNotNull() & (is_large[0] | is_large[1])
        )
        sort_keys = [
            F.struct(
                large.alias("crowded"),
                side["size"].alias("size"),
                side["id"].alias("id"),
            )
            for large, side in zip(is_large, (profile_a, profile_b))
        ]
        join_columns = {
            "smaller": F.when(needs_join, F.least(*sort_keys)["id"]),
            "larger": F.when(needs_join, F.greatest(*sort_keys)["id"]),
            "sought": F.when(
                needs_join, F.coalesce(profile_a["values"], profile_b["values"])
            ),
        }
        match_columns = _compare_trait_values(profile_a["values"], profile_b["values"])
        pruned_profiles = {
            "profile_a": profile_a.dropFields("values"),
            "profile_b": profile_b.dropFields("values"),
        }
        compared = materialize(
            pairs.withColumns(match_columns | join_columns).withColumns(pruned_profiles)
        )
        resolved = compared.filter(F.col("larger").isNull()).drop(*join_columns)
        pending = compared.filter(F.col("larger").isNotNull()).drop(*match_columns)
        if pending.isEmpty():
            return resolved
        joined = pending.join(self._look_up(pending), ["smaller", "larger"], "left")
        return resolved.unionByName(joined.drop(*join_columns))

    def _look_up(self, pairs: DataFrame) -> DataFrame:
        """Compute ``same`` and ``close`` with a join, for pairs that include a large profile."""
        pair_keys = ["smaller", "larger"]
        pairs = pairs.select(*pair_keys, "sought").distinct()
        both_large = pairs.filter(F.col("sought").isNull()).drop("sought")
        smaller_values = _explode_trait_values(
            pairs.select(*pair_keys, "sought.*"), *pair_keys
        ).unionByName(
            both_large.join(
                self._scattered.withColumnRenamed("id", "smaller"), "smaller"
            )
        )
        larger_values = self._scattered.withColumnRenamed("id", "larger")
        smaller_values, larger_values = (
            df.withColumn("key", F.explode(_fuzzy_match_keys())).withColumnRenamed(
                "value", name
            )
            for df, name in ((smaller_values, "ours"), (larger_values, "theirs"))
        )
        is_exact_match = F.col("ours") == F.col("theirs")
        # Force a sort-merge join: size estimates ignore the exploded keys, so Spark might broadcast.
        return (
            smaller_values.join(larger_values.hint("merge"), ["larger", "trait", "key"])
            .filter(is_exact_match | _is_typo(F.col("ours"), F.col("theirs")))
            .groupBy(*pair_keys)
            .agg(
                F.collect_set(F.when(is_exact_match, F.col("trait"))).alias("same"),
                F.collect_set("trait").alias("close"),
            )
        )


def sorted_letters(text: Column) -> Column:
    """Sort the characters, so that strings differing only by transpositions compare equal."""
    return F.array_join(F.sort_array(F.split(text, "")), "")


def _explode_trait_values(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot and explode the trait arrays into one row per ``trait`` and ``value``."""
    by_trait = df.unpivot(list(id_columns), list(TRAITS), "trait", "values")
    return by_trait.select(*id_columns, "trait", F.explode("values").alias("value"))


def _compare_trait_values(left: Column, right: Column) -> dict[str, Column]:
    """Build ``same`` and ``close`` from two profiles' ``values``; null if no trait is close."""

    def has_typo(trait: str) -> Column:
        return F.exists(
            left[trait], lambda a: F.exists(right[trait], lambda b: _is_typo(a, b))
        )

    def matching_traits(conditions: dict[str, Column]) -> Column:
        return F.array_compact(
            F.array(
                *[F.when(condition, trait) for trait, condition in conditions.items()]
            )
        )

    is_exact_match = {
        trait: F.arrays_overlap(left[trait], right[trait]) for trait in TRAITS
    }
    is_fuzzy_match = is_exact_match | {
        trait: is_exact_match[trait] | has_typo(trait)
        for trait in _TYPO_TOLERANT_TRAITS
    }
    any_match = reduce(or_, is_fuzzy_match.values())
    return {
        "same": F.when(any_match, matching_traits(is_exact_match)),
        "close": F.when(any_match, matching_traits(is_fuzzy_match)),
    }


def _extract_client_traits(doses: DataFrame) -> DataFrame:
    source_columns = list(
        dict.fromkeys(name for names in TRAITS.values() for name in names)
    )
    cleaned = {
        name: missing_to_null(F.col(name).cast("string"), _MISSING_TRAIT_MARKERS)
        for name in source_columns
    }
    cleaned |= {
        "client_birth_date": registry.birth_date().cast("string"),
        "client_ssn": registry.ssn(),
        "client_gender": F.nullif(cleaned["client_gender"], F.lit("U")),
        "street_name": F.concat(
            F.col("street_number").cast("string"), cleaned["street_name"]
        ),
        "zip_code": varied_digits(registry.five_digit_zip(cleaned["zip_code"])),
    }
    records = doses.filter(F.col("client_id").isNotNull()).select(
        "client_id", "street_number", *source_columns
    )
    traits = [
        F.array_distinct(
            F.array_compact(F.transform(F.array(*names), _normalize_text))
        ).alias(trait)
        for trait, names in TRAITS.items()
    ]
    return records.distinct().withColumns(cleaned).select("client_id", *traits)


def _normalize_text(text: Column) -> Column:
    """Strip accents, keep only letters and digits, and convert to upper case."""
    unaccented = F.translate(
        text, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    return blank_to_null(F.upper(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]", "")))


def _fuzzy_match_keys() -> Column:
    """Build blocking keys for ``value``, so that exact and single-typo matches share a key.

    The sum of character hashes ignores transpositions; subtracting one hash covers a single edit.
    """
    char_hashes = F.transform(
        F.split("value", ""), lambda char: F.hash(char).cast("bigint")
    )

    def add_deletion_keys(total: Column) -> Column:
        return F.array_union(
            F.array(total),
            F.transform(char_hashes, lambda char_hash: total - char_hash),
        )

    fuzzy_keys = F.aggregate(
        char_hashes, F.lit(0).cast("bigint"), lambda acc, x: acc + x, add_deletion_keys
    )
    return F.when(F.col("trait").isin(*_TYPO_TOLERANT_TRAITS), fuzzy_keys).otherwise(
        F.array(F.xxhash64("value"))
    )


def _is_typo(left: Column, right: Column) -> Column:
    """Check whether two strings differ by one edit or one transposition of two characters."""
    distance = F.levenshtein(left, right, 2)
    return (distance == 1) | (distance == 2) & (
        sorted_letters(left) == sorted_letters(right)
    )
