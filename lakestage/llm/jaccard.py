"""Exact similarity join of documents on the Jaccard index of their word shingles.

Similar pairs are found with signature trees. A single tree over the whole corpus would be saturated
in all but its lowest nodes, so the corpus is first bucketed by prefix filtering: with shingles
sorted by ascending frequency, two similar sets must share a shingle in their prefixes. Each
document is assigned to the buckets (``home``) of its prefix shingles, and trees are built per
bucket. Most documents get no bucket because their rarest shingles occur in no other text. Common
boilerplate sorts last, so it generates no candidates.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestage.llm.arrays import pack, unpack
from lakestage.llm.batches import add_package_to_worker_path, apply_text_udf
from lakestage.llm.frames import broadcast_if_small, deduplicate_by_id, materialize
from lakestage.llm.linking import CellJoin, PairBatches, propagate_labels_to_duplicates
from lakestage.llm.shingles import ShingleStats, shingle_sets
from lakestage.llm.signature_tree import find_similar_sets

SHINGLES_PER_TILE = 400_000
# Fixed weight added per document, which also caps the number of short documents in a tile.
_SHINGLES_PER_DOCUMENT = 400


def join_similar_texts(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    tile_shingles: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and, with ``count_links``, ``n_links``.

    Text is split on ASCII whitespace, and A to Z are lowercased. Two documents are linked if the
    Jaccard similarity of their shingle sets is at least ``threshold``. A component's id is its
    smallest ``doc_id``. The result is exact, barring collisions of the 64-bit shingle hashes.

    Exact duplicates cost one comparison regardless of their number. Counting links within a group
    of near-duplicates is quadratic in the group size, with the work spread over many tasks.
    Computing only the connected components avoids that cost.

    A text that is null or has no words yields an empty set and is never linked. One with fewer than
    ``shingle_words`` words yields a single shingle. Rows with a null id are dropped, and duplicate
    ids are resolved by keeping the greatest text.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    add_package_to_worker_path(docs.sparkSession)
    threshold_ratio = Fraction(threshold).limit_denominator(10**6)
    docs = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    docs = deduplicate_by_id(docs, "doc_id", "text")
    stats = ShingleStats(docs, shingle_words)
    nodes_df = materialize(
        stats.sets.filter(F.col("digest").isNotNull())
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    ).rows
    candidates_df = _assign_candidate_cells(
        nodes_df, stats.shared_runs(), threshold_ratio
    )

    shingles = apply_text_udf(
        lambda texts: pack(*shingle_sets(texts, shingle_words)), "binary"
    )
    members = materialize(
        docs.withColumnRenamed("doc_id", "node")
        .join(broadcast_if_small(candidates_df.select("node")), "node", "left_semi")
        .select("node", shingles.alias("payload"))
        .join(candidates_df, "node")
        .withColumn("weight", F.col("n_shingles") + _SHINGLES_PER_DOCUMENT)
    )

    def find_pairs(payloads: pa.Array, boundary: int | None) -> PairBatches:
        return find_similar_sets(
            *unpack(payloads, np.uint64), boundary, threshold_ratio
        )

    join = CellJoin(find_pairs, tile_shingles)
    linked_df = (
        join.count_links(members.rows) if count_links else join.connect(members.rows)
    )
    members.release()
    labelled_df = propagate_labels_to_duplicates(
        stats.sets.drop("common"), "doc_id", nodes_df, linked_df
    )
    count_columns = ["n_links"] if count_links else []
    return labelled_df.select("doc_id", "n_shingles", "component_id", *count_columns)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the document with the smallest id in each ``join_similar_texts`` component."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    components_df = join_similar_texts(
        docs, shingle_words, threshold, count_links=False
    )
    duplicates_df = materialize(
        components_df.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    ).rows
    return docs.join(
        broadcast_if_small(duplicates_df),
        docs["doc_id"] == duplicates_df["doc_id"],
        "left_anti",
    )


def _assign_candidate_cells(
    nodes_df: DataFrame, runs_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return candidate nodes, with the buckets they share with other nodes as ``cells``.

    A link requires at least a ``threshold`` fraction of a set's shingles to be shared. The rarest
    shared shingle must therefore be in a run that, together with all more frequent runs, contains
    at least that many shingles.
    """
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("commonness"), F.desc("home")
    )
    suffix_size = F.sum("shingles").over(frequency_window)
    in_prefix = (
        suffix_size * threshold.denominator >= F.col("n_shingles") * threshold.numerator
    )
    assignments_df = materialize(
        runs_df.withColumnRenamed("doc_id", "node")
        .join(nodes_df, "node")
        .withColumn("is_enough", in_prefix)
        .filter("is_enough")
        .select("node", "copies", "n_shingles", "home")
        .distinct()
    ).rows
    shared_cells_df = (
        assignments_df.groupBy("home").count().filter(F.col("count") > 1).select("home")
    )
    candidates_df = assignments_df.join(
        broadcast_if_small(materialize(shared_cells_df).rows), "home", "left_semi"
    )
    cells = F.collect_list("home").alias("cells")
    return materialize(
        candidates_df.groupBy("node", "copies", "n_shingles").agg(cells)
    ).rows
