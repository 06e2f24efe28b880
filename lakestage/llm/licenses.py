"""License detection using a positional index of rare words.

The texts are scanned once to record the positions of all words that occur in any template. The
rarest of these in each document, by corpus-wide IDF, select its candidate templates. Their postings
are then intersected with the document by relative position: words that imply the same start
position form a run, and runs with nearby start positions form a match.
"""

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestage.llm.frames import create_literal_df, materialize
from lakestage.llm.license_templates import TEMPLATES, WORD_PATTERN, LicenseTemplate

# Caps the size of the broadcast index, which has one posting per word of each template.
MAX_POSTINGS = 500_000
_MATCHES_TYPE = (
    "array<struct<start: long, template: int, label: string, coverage: double>>"
)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.7,
    max_shift: int = 3,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches`` for each row of ``docs``.

    A match is anchored at a template's first key phrase. All other key phrases must appear intact
    within ``max_shift`` words of their expected positions, as must words covering ``min_coverage``
    of the template's total IDF. Case and punctuation are ignored. Each match has a ``start`` (the
    zero-based word offset implied by the first key phrase), the ``template`` index, its ``label``
    and its ``coverage``. Matches may overlap and are sorted by start, then template.

    A null or empty text has no words and no matches. Rows with null or duplicate ids each get their
    own result. The cost per text is linear in its length.
    """
    if not 0 < sum(len(template.words) for template in templates) <= MAX_POSTINGS:
        raise ValueError(
            f"The templates must have from 1 to {MAX_POSTINGS} words in all"
        )
    if not all(template.key_phrases for template in templates):
        raise ValueError("Every template needs a key phrase")
    vocabulary = sorted({word for template in templates for word in template.words})
    positions_df = materialize(_index_word_positions(docs, vocabulary)).rows
    idf = _compute_idf(positions_df, vocabulary)
    matches_df = _match_templates(positions_df, templates, idf, min_coverage, max_shift)
    match = F.struct("start", "template", "label", "coverage")
    grouped_df = matches_df.groupBy("row").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    return positions_df.join(grouped_df, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("matches", F.array().cast(_MATCHES_TYPE)).alias("matches"),
    )


def _index_word_positions(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Assign row ids, count words and record the positions of vocabulary words in ``places``."""
    words = F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    positions = F.transform(
        "words",
        lambda word, position: F.when(
            word.isin(vocabulary), F.struct(word.alias("word"), position.alias("at"))
        ),
    )
    return docs.select("doc_id", words.alias("words")).select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.array_compact(positions).alias("places"),
    )


def _compute_idf(positions_df: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    words_df = positions_df.select(
        F.explode(F.array_distinct("places.word")).alias("word")
    )
    doc_freqs = dict(words_df.groupBy("word").count().collect())
    num_docs = positions_df.count()
    return {
        word: 1 + log((num_docs + 1) / (doc_freqs.get(word, 0) + 1))
        for word in vocabulary
    }


def _select_rare_words(
    template: LicenseTemplate, idf: Mapping[str, float], min_coverage: float
) -> list[str]:
    """Return enough of the template's rarest words that every match must contain at least one."""
    idf_budget = (1 - min_coverage) * sum(idf[word] for word in template.words)
    rare_words = []
    for word in sorted(template.words, key=idf.get, reverse=True):
        rare_words.append(word)
        idf_budget -= idf[word]
        if idf_budget < -1e-6:
            break
    return rare_words


def _match_templates(
    positions_df: DataFrame,
    templates: Sequence[LicenseTemplate],
    idf: Mapping[str, float],
    min_coverage: float,
    max_shift: int,
) -> DataFrame:
    entries = [
        {
            "template": template_id,
            "label": template.label,
            "rare": _select_rare_words(template, idf, min_coverage),
            "key_phrases": template.key_phrases,
            "words": template.words,
            "idfs": [idf[word] for word in template.words],
            "total": sum(idf[word] for word in template.words),
        }
        for template_id, template in enumerate(templates)
    ]
    index_df = create_literal_df(
        positions_df.sparkSession,
        entries,
        "template int, label string, rare array<string>, key_phrases array<array<int>>,"
        "words array<string>, idfs array<double>, total double",
    )
    all_rare_words = F.lit(
        sorted({word for entry in entries for word in entry["rare"]})
    )
    candidates_df = positions_df.select(
        "row",
        "places",
        F.array_intersect("places.word", all_rare_words).alias("rarest"),
    ).filter(F.size("rarest") > 0)
    postings_df = index_df.select(
        "template", "rare", F.posexplode("words").alias("offset", "word")
    )
    runs_df = (
        candidates_df.select("row", "rarest", F.inline("places"))
        .join(F.broadcast(postings_df), "word")
        .filter(F.arrays_overlap("rarest", "rare"))
        .groupBy(
            "row",
            "template",
            (F.col("at") - F.col("offset")).cast("long").alias("start"),
        )
        .agg(F.collect_list("offset").alias("run"))
    )
    verified_df = _verify_key_phrases(
        runs_df, index_df.drop("words", "rare"), max_shift
    )
    return verified_df.filter(F.col("coverage") >= min_coverage)


def _verify_key_phrases(
    runs_df: DataFrame, index_df: DataFrame, max_shift: int
) -> DataFrame:
    """Keep runs that contain the first key phrase with the others nearby, and add ``coverage``."""

    def has_phrase(run: Column, phrase: Column) -> Column:
        return F.size(F.array_except(phrase, run)) == 0

    def is_nearby(phrase: Column) -> Column:
        return F.exists("nearby", lambda run: has_phrase(run, phrase))

    start_window = Window.partitionBy("row", "template").orderBy("start")
    nearby_runs = F.collect_list("run").over(
        start_window.rangeBetween(-max_shift, max_shift)
    )
    offsets = F.array_distinct(F.flatten("nearby"))
    matched_idf = F.aggregate(
        offsets, F.lit(0.0), lambda acc, offset: acc + F.col("idfs")[offset]
    )
    return (
        runs_df.withColumn("nearby", nearby_runs)
        .join(F.broadcast(index_df), "template")
        .filter(
            has_phrase(F.col("run"), F.col("key_phrases")[0])
            & F.forall("key_phrases", is_nearby)
        )
        .withColumn("coverage", F.round(matched_idf / F.col("total"), 9))
        .withColumn("start", F.greatest("start", F.lit(0)))
    )
