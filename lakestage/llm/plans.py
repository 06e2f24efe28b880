"""Pipelines that run each corpus operator on a directory of Parquet tables.

The directory contains ``documents``, plus ``labels``, ``benchmark`` and ``embeddings`` as needed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.llm.decontamination import find_contamination
from lakestage.llm.embeddings import link_similar_vectors
from lakestage.llm.frames import broadcast_if_small
from lakestage.llm.jaccard import join_similar_texts
from lakestage.llm.language import LanguageIdentifier
from lakestage.llm.license_templates import FAMILY_NAMES
from lakestage.llm.licenses import find_licenses
from lakestage.llm.mixing import Mixture
from lakestage.llm.perplexity import flag_low_perplexity, score_perplexity
from lakestage.llm.secret_scan import RULES, TAGGED, SecretScanner
from lakestage.llm.sharding import shuffle_into_shards
from lakestage.llm.toxicity import ToxicityModel
from lakestage.sources.tables import read_table

TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    identifier = LanguageIdentifier.fit(docs.filter(~F.col("held_out")))
    return identifier.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest similarity."""
    docs = read_table(spark, tables_dir, "documents", spread=True)
    leaks = find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("items"),
        F.max("similarity").alias("closest"),
    )
    doc_ids = read_table(spark, tables_dir, "documents").select("doc_id")
    return doc_ids.join(leaks_by_doc, "doc_id", "left").select(
        "doc_id",
        F.col("closest").isNotNull().alias("contaminated"),
        F.zeroifnull("closest").alias("similarity"),
        F.concat_ws(",", F.col("items").cast("array<string>")).alias("leaked_items"),
    )


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's secrets by kind. ``base_sha256`` hashes the rule-based matches."""

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    def count_secrets(kind: str) -> Column:
        matching_spans = F.filter("secrets", lambda span: span.kind == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    docs = read_table(spark, tables_dir, "documents")
    rule_matches = F.filter("secrets", lambda span: span.kind != TAGGED)
    scanned = SecretScanner.fit(docs).scan(docs)
    return scanned.select(
        "doc_id",
        *[count_secrets(rule.kind) for rule in RULES],
        F.sha2(format_spans(rule_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(TAGGED),
    )


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(1, 3)
    labels = (
        read_table(spark, tables_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "toxic")
    )
    model = ToxicityModel.fit(docs.join(broadcast_if_small(labels), "doc_id"))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a mixture 1.5 times the corpus size."""
    docs = read_table(spark, tables_dir, "documents", spread=True)
    return Mixture(docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_EPOCHS).decisions()


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect licenses in each document. The ``base`` columns cover only family name matches."""

    def format_labels(matches_column: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(f"{matches_column}.label")), ","
        )

    scanned = find_licenses(read_table(spark, tables_dir, "documents", spread=True))
    family_matches = F.filter(
        "matches", lambda match: match.template < len(FAMILY_NAMES)
    )
    return scanned.withColumn("base", family_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.zeroifnull(F.array_max("matches.coverage")).alias("score"),
    )


def rate_fluency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and flag each document by perplexity, training on all those labeled high quality."""
    docs = read_table(spark, tables_dir, "documents")
    high_quality_ids = (
        read_table(spark, tables_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )
    train_docs = docs.join(broadcast_if_small(high_quality_ids), "doc_id", "left_semi")
    return flag_low_perplexity(score_perplexity(docs, train_docs))


def group_similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster documents and count links at Jaccard similarity >= 0.85 on four-word shingles."""
    docs = read_table(spark, tables_dir, "documents")
    return join_similar_texts(docs, shingle_words=4, threshold=0.85)


def group_similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster embeddings and count links at cosine similarity >= 0.9."""
    return link_similar_vectors(
        read_table(spark, tables_dir, "embeddings"), threshold=0.9
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's position after a uniform shuffle into shards with equal row counts."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    records = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    # grown_shard is null because shuffling gives no placement guarantee when a shard is added.
    return shuffle_into_shards(records, NUM_SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )
