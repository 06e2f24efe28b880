"""Detect benchmark items in documents, so that they can be excluded from training data.

Items are bucketed into size classes, and every document is fingerprinted with each class's window
size: the longest for which any copy of the item still contains a full window. Items are indexed at
every alignment, so a verbatim copy always yields an identical fingerprint, and an edited copy most
likely a similar one. Each match determines where the item would start, and the passage of the
item's exact length at that position is verified by shingle similarity.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.llm.frames import broadcast_if_small, materialize
from lakestage.llm.simhash import (
    NUM_BLOCKS,
    WindowShape,
    block_flip_masks,
    block_keys,
    window_fingerprints,
)
from lakestage.operators.ordering import with_offsets

SIZE_CLASSES = (
    WindowShape(1, 1),
    WindowShape(2, 2),
    WindowShape(4, 2),
    WindowShape(4, 3),
    WindowShape(4, 4),
    WindowShape(8, 3),
    WindowShape(8, 4),
    WindowShape(16, 3),
    WindowShape(16, 4),
    WindowShape(32, 3),
)
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    radius: int = 7,
    max_index_rows: int = 4_000_000,
) -> DataFrame:
    """Find the best-matching passage for each document and each ``benchmark`` item it contains.

    Returns ``doc_id``, ``item_id``, ``start`` (a 0-based word offset) and ``similarity``. Every
    window within Hamming distance ``radius`` of an item's window is a candidate. It is kept if the
    weighted Jaccard similarity of the shingles is at least ``threshold``. An item's shingles are
    weighted by the inverse of the number of distinct items containing them, which downweights
    shared instructions; all other shingles have weight one. Case and punctuation are ignored.

    The index is broadcast in parts of about ``max_index_rows``, each of which requires one scan of
    the documents; by default a part holds about 60,000 short items. Only candidate passages are
    shuffled.

    Null texts, empty texts and items shorter than a shingle never match. Items with identical words
    are each reported. Null ids are passed through, and duplicate rows are reported once.
    """
    tokenized_items = benchmark.select("item_id", _tokenize().alias("item_words"))
    items = _build_item_metadata(tokenized_items, shingle_size, max_index_rows)
    tokenized_docs = docs.select("doc_id", _tokenize().alias("words"))
    matches = [
        _score_candidates(
            _find_candidates(tokenized_docs, part, radius, max_index_rows),
            part,
            shingle_size,
        )
        .filter(F.col("similarity") >= threshold)
        .select("doc_id", "item", "start", "similarity")
        for part in _iter_index_parts(items)
    ]
    best_start = F.min_by("start", F.struct(-F.col("similarity"), "start"))
    return (
        reduce(DataFrame.union, matches)
        .join(
            tokenized_items.join(items, "item_words").select("item", "item_id"), "item"
        )
        .groupBy("doc_id", "item_id")
        .agg(best_start.alias("start"), F.max("similarity").alias("similarity"))
    )


def drop_contaminated_docs(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop the documents whose id appears in ``matches``. Rows with a null id are always kept."""
    contaminated_ids = materialize(matches.select("doc_id").distinct()).rows
    return docs.join(
        broadcast_if_small(contaminated_ids),
        docs["doc_id"] == contaminated_ids["doc_id"],
        "left_anti",
    )


def _tokenize() -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(_WORD_PATTERN), 0
    )


def _shingles(words: Column, size: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1)))
    return F.array_distinct(
        F.transform(starts, lambda start: F.concat_ws(" ", F.slice(words, start, size)))
    )


def _similarity(shingles: Column, weights: Column) -> Column:
    item_shingles = F.map_keys(weights)
    intersection_weight = F.aggregate(
        F.array_intersect(item_shingles, shingles),
        F.lit(0.0),
        lambda acc, key: acc + weights[key],
    )
    item_weight = F.aggregate(F.map_values(weights), F.lit(0.0), lambda acc, x: acc + x)
    return F.round(
        intersection_weight
        / (item_weight + F.size(F.array_except(shingles, item_shingles))),
        9,
    )


def _build_item_metadata(
    tokenized_items: DataFrame, shingle_size: int, max_index_rows: int
) -> DataFrame:
    """Return each distinct item with its id, size class, shingle ``weights`` and index ``part``."""
    length = F.size("item_words")
    size_class = F.coalesce(
        *[
            F.when(
                length >= shape.shortest_passage,
                F.struct(
                    F.lit(shape.stride).alias("stride"),
                    F.lit(shape.width).alias("width"),
                ),
            )
            for shape in reversed(SIZE_CLASSES)
        ]
    )
    distinct_items = (
        tokenized_items.filter(length >= shingle_size)
        .select("item_words")
        .distinct()
        .withColumn("size_class", size_class)
        .withColumn(
            "index_rows", (length - size_class.width + 1).cast("long") * NUM_BLOCKS
        )
    )
    # An item's row offset in the index is unique, so it serves as a surrogate key.
    items = with_offsets(distinct_items, ["size_class", "item_words"], "index_rows")
    items = items.withColumnRenamed("offset", "item")
    item_shingles = items.select(
        "item", F.explode(_shingles(F.col("item_words"), shingle_size)).alias("key")
    )
    entries = F.sort_array(F.collect_list(F.struct("key", 1 / F.col("count"))))
    weights = (
        item_shingles.join(item_shingles.groupBy("key").count(), "key")
        .groupBy("item")
        .agg(F.map_from_entries(entries).alias("weights"))
    )
    part = F.floor(F.col("item") / max_index_rows)
    return materialize(items.join(weights, "item").withColumn("part", part)).rows


def _iter_index_parts(items: DataFrame) -> Iterator[DataFrame]:
    part_ids = sorted(
        part_id for (part_id,) in items.select("part").distinct().collect()
    )
    return (items.filter(F.col("part") == part_id) for part_id in part_ids or [0])


def _explode_block_keys(windows: DataFrame, flip_masks: list[int]) -> DataFrame:
    """Explode each window into one join ``key`` per fingerprint block and bit-flip mask."""
    keyed = windows.withColumn(
        "key", F.explode(block_keys(F.col("fingerprint"), F.col("width")))
    )
    if not any(flip_masks):
        return keyed
    with_masks = keyed.withColumn("flip", F.explode(F.lit(flip_masks)))
    return with_masks.withColumn("key", F.col("key").bitwiseXOR(F.col("flip"))).drop(
        "flip"
    )


def _find_candidates(
    docs: DataFrame, items: DataFrame, radius: int, max_index_rows: int
) -> DataFrame:
    """Find passages with a window within Hamming distance ``radius`` of an item's window."""
    index_rows = dict(
        items.groupBy("size_class.width").agg(F.sum("index_rows")).collect()
    )
    shapes = [
        shape for shape in SIZE_CLASSES if shape.width in index_rows
    ] or SIZE_CLASSES[-1:]
    # Flipping bits on either side of the join gives the same matches. Expand the index if it fits;
    # otherwise, extra lookups per document window are cheaper than extra scans.
    flip_masks = block_flip_masks(radius)
    index_fits = sum(index_rows.values()) * len(flip_masks) <= max_index_rows
    item_masks, doc_masks = (flip_masks, [0]) if index_fits else ([0], flip_masks)

    length = F.size("item_words")
    shift = F.col("shift")
    alignments = items.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.col("size_class.stride") - 1))
    ).select(
        "item",
        "size_class",
        "shift",
        length.alias("length"),
        F.slice("item_words", shift + 1, length).alias("words"),
    )
    windows = materialize(window_fingerprints(alignments, shapes).drop("words")).rows
    windows = windows.filter(F.col("width") == F.col("size_class.width"))
    index = _explode_block_keys(windows, item_masks).select(
        "key",
        F.col("fingerprint").alias("indexed"),
        (F.col("at") + shift).alias("at_in_item"),
        "item",
        "length",
    )

    start = F.greatest(F.col("at") - F.col("at_in_item"), F.lit(0))
    return (
        _explode_block_keys(window_fingerprints(docs, shapes), doc_masks)
        .join(F.broadcast(index), "key")
        .filter(
            F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("indexed"))) <= radius
        )
        .select(
            "doc_id",
            "item",
            start.alias("start"),
            F.concat_ws(" ", F.slice("words", start + 1, F.col("length"))).alias(
                "passage"
            ),
        )
    )


def _score_candidates(
    candidates: DataFrame, items: DataFrame, shingle_size: int
) -> DataFrame:
    """Deduplicate the candidates that share a shingle with their item and add ``similarity``.

    Most candidates are false positives that share only a few stop words with the item. They contain
    none of its shingles, so a substring search filters them out before the shuffle.
    """
    item_weights = F.broadcast(items.select("item", "weights").alias("described"))
    contains_shingle = F.exists(
        F.map_keys("weights"), lambda key: F.contains("passage", key)
    )
    join_condition = (
        F.col("candidate.item") == F.col("described.item")
    ) & contains_shingle
    return (
        candidates.alias("candidate")
        .join(item_weights, join_condition, "left_semi")
        .distinct()
        .join(item_weights, "item")
        .withColumn("words", F.split("passage", " "))
        .withColumn("shingles", _shingles(F.col("words"), shingle_size))
        .withColumn("similarity", _similarity(F.col("shingles"), F.col("weights")))
    )
