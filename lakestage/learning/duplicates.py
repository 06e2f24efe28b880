"""Entity resolution across the registry to find people registered more than once."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.learning.pairs import PairModel
from lakestage.learning.profiles import ClientProfiles, sorted_letters
from lakestage.operators.components import find_connected_components
from lakestage.operators.skew import LookupTable
from lakestage.sources.scratch import ScratchTable, materialize

# Attribute combinations that unrelated people rarely share. No attribute is in every key, so a
# duplicate is still found after a typo or a change of surname or address. Keys that include the
# first name separate twin siblings.
BLOCKING_KEYS = (
    ("ssn",),
    ("first_letters", "born"),
    ("first_letters", "any_last", "zip"),
    ("first_letters", "any_last", "mother"),
    ("first_letters", "street"),
    ("first_letters", "phone"),
    ("born", "any_last"),
    ("born", "mother"),
    ("born", "street"),
    ("born", "phone"),
)

PROFILES_PER_TILE = 500


def generate_candidate_pairs(
    profiles: ClientProfiles, tile_size: int = PROFILES_PER_TILE
) -> DataFrame:
    """Return all pairs of profiles that share a block, as ``profile_a`` and ``profile_b``.

    Blocking keys are computed from every record of a client. A profile shared by multiple clients
    is paired with itself exactly once. Blocks with more than ``tile_size`` profiles are split into
    tiles to spread the self-join across tasks, which does not affect the result. Until the pairs
    are generated, each profile is represented by its smallest client id. Single-client blocks are
    skipped.
    """
    attributes = profiles.sightings.withColumn(
        "first_letters", F.transform("any_first", sorted_letters)
    )
    blocks = F.concat(
        *[_hash_blocking_keys(index, key) for index, key in enumerate(BLOCKING_KEYS)]
    )
    entries = ScratchTable(
        attributes.select("client_id", F.explode(blocks).alias("block"))
    )
    has_multiple_clients = (F.min("client_id") < F.max("client_id")).alias(
        "is_repeated"
    )
    shared_blocks = (
        entries.rows.groupBy("block")
        .agg(has_multiple_clients)
        .filter("is_repeated")
        .select("block")
    )
    shared_entries = materialize(
        LookupTable(shared_blocks, ["block"]).join(entries.rows, "left_semi")
    )
    entries.release()
    members = materialize(
        _build_profile_owner_lookup(profiles)
        .join(shared_entries)
        .groupBy("block", F.coalesce("owner", "client_id").alias("owner"))
        .agg(has_multiple_clients)
    )
    tile_counts = members.groupBy("block").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tiled = (
        LookupTable(tile_counts.filter(F.col("tiles") > 1), ["block"])
        .join(members)
        .fillna({"tiles": 1})
    )
    salted = tiled.select(
        "block",
        F.pmod(F.xxhash64("owner"), "tiles"),
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)),
        "owner",
        "is_repeated",
    )
    left = salted.toDF("block", "row", "column", "client_id_a", "is_repeated")
    right = salted.drop("is_repeated").toDF("block", "column", "row", "client_id_b")
    id_a = F.col("client_id_a")
    id_b = F.col("client_id_b")
    pairs = materialize(
        left.join(right, ["block", "row", "column"])
        .filter((id_a < id_b) | (id_a == id_b) & F.col("is_repeated"))
        .select(id_a, id_b)
        .distinct()
    )
    return profiles.attach(pairs).selectExpr(
        "if(profile_a.id < profile_b.id, profile_a, profile_b) AS profile_a",
        "if(profile_a.id < profile_b.id, profile_b, profile_a) AS profile_b",
    )


def find_duplicates(model: PairModel, threshold: float = 0.5) -> DataFrame:
    """Return one row per registration for people with multiple registrations.

    ``person_id`` is the person's smallest client id and ``registrations`` their registration count.
    ``best_match_id`` and ``probability`` identify each row's strongest match, for manual review.
    """
    scored = materialize(model.score_profiles(generate_candidate_pairs(model.profiles)))
    matches = _to_client_links(
        scored.filter(F.col("probability") > threshold), model.profiles
    )
    links = materialize(_drop_ambiguous_links(materialize(matches)))
    return find_connected_components(
        _select_best_matches(_to_directed_edges(links, links)), links
    ).select(
        F.col("node").alias("client_id"),
        F.col("group_id").alias("person_id"),
        F.col("group_size").alias("registrations"),
        "best_match_id",
        "probability",
    )


def flag_grouped_pairs(pairs: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Add ``grouped``: whether ``find_duplicates`` resolved both clients to the same person."""
    person_lookup = LookupTable(
        duplicates.select("client_id", "person_id"), ["client_id"]
    )
    resolved = pairs
    for side in ("a", "b"):
        joined = person_lookup.join(
            resolved.withColumn("client_id", F.col(f"client_id_{side}"))
        )
        resolved = joined.withColumn(side, F.coalesce("person_id", "client_id")).drop(
            "person_id"
        )
    return resolved.select(*pairs.columns, (F.col("a") == F.col("b")).alias("grouped"))


def _build_profile_owner_lookup(profiles: ClientProfiles) -> LookupTable:
    """Map each client with a shared profile to that profile's smallest client id, as ``owner``."""
    profile_clients = profiles.clients.table.select("profile.id", "client_id")
    owners = profile_clients.groupBy("id").agg(
        F.min("client_id").alias("owner"), F.count("*").alias("n")
    )
    shared_profiles = LookupTable(owners.filter(F.col("n") > 1).drop("n"), ["id"])
    return LookupTable(
        shared_profiles.join(profile_clients, "inner").drop("id"), ["client_id"]
    )


def _to_client_links(matches: DataFrame, profiles: ClientProfiles) -> DataFrame:
    """Convert profile matches to links between clients.

    A match between two profiles links their smallest client ids. A self-match links the profile's
    smallest client id to each of its other clients.
    """
    profile_clients = profiles.clients.table.select("profile.id", "client_id")
    owners = profile_clients.groupBy("id").min("client_id")
    profile_links = matches.select(
        F.col("profile_a.id").alias("a"),
        F.col("profile_b.id").alias("b"),
        F.array_contains("profile_a.traits", "any_first").alias("a_is_named"),
        F.array_contains("profile_b.traits", "any_first").alias("b_is_named"),
        "probability",
    ).join(owners.toDF("a", "client_a"), "a")
    cross_profile = profile_links.filter("a != b").join(
        owners.toDF("b", "client_b"), "b"
    )
    same_profile = profile_links.filter("a = b").join(
        profile_clients.toDF("b", "client_b"), "b"
    )
    endpoints = [
        F.expr(f"struct(client_{side} AS id, {side}_is_named AS is_named)")
        for side in "ab"
    ]
    high = F.greatest(*endpoints)
    low = F.least(*endpoints)
    return cross_profile.union(same_profile.filter("client_a != client_b")).select(
        high["id"].alias("high"),
        low["id"].alias("low"),
        "probability",
        high["is_named"].alias("high_is_named"),
        low["is_named"].alias("low_is_named"),
    )


def _drop_ambiguous_links(matches: DataFrame) -> DataFrame:
    """Keep only the best match for clients with no first name, which could match both twins."""
    high_is_named = F.col("high_is_named")
    low_is_named = F.col("low_is_named")
    best_matches = _select_best_matches(
        _to_directed_edges(
            matches.filter(~high_is_named), matches.filter(~low_is_named)
        )
    )
    endpoints = ("node", "best_match_id")
    return (
        matches.filter(high_is_named & low_is_named)
        .select("high", "low", "probability")
        .union(
            best_matches.select(
                F.greatest(*endpoints), F.least(*endpoints), "probability"
            )
        )
    )


def _to_directed_edges(high_to_low: DataFrame, low_to_high: DataFrame) -> DataFrame:
    """Union high-to-low and low-to-high links as directed edges from ``node`` to ``partner``."""
    from_high = high_to_low.selectExpr("high AS node", "low AS partner", "probability")
    return from_high.union(low_to_high.select("low", "high", "probability"))


def _select_best_matches(edges: DataFrame) -> DataFrame:
    best = F.max(F.struct("probability", F.col("partner").alias("best_match_id")))
    return edges.groupBy("node").agg(best.alias("best")).select("node", "best.*")


def _hash_blocking_keys(key_index: int, attributes: tuple[str, ...]) -> Column:
    """Return one hash per combination of a client's values for the given attributes."""

    def extend_hashes(hashes: Column, attribute: str) -> Column:
        def hash_values(seed: Column) -> Column:
            return F.transform(attribute, lambda value: F.xxhash64(seed, value))

        return F.flatten(F.transform(hashes, hash_values))

    return reduce(extend_hashes, attributes, F.array(F.lit(key_index)))
