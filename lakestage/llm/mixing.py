"""Mix sources to target weights using Efraimidis-Spirakis sampling without replacement.

Each document's sampling key is an exponential random value divided by its quality. Selecting a
source's documents in key order samples them in proportion to quality, so a cumulative sum of their
sizes gives the cutoff key for the source's budget. Only IDs, sizes and keys are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.llm.frames import create_literal_df, materialize, uniform
from lakestage.operators.ordering import with_offsets
from lakestage.operators.skew import LookupTable

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MARKUP_PATTERN = r"[!#$%&*<>@^{|}~]"
_MIN_QUALITY = 1e-9


def score_prose_quality(text: Column) -> Column:
    """Return a quality score of 1 for plain prose, falling to 0.5 at 5% markup characters."""
    markup_ratio = F.try_divide(
        F.regexp_count(text, F.lit(_MARKUP_PATTERN)), F.octet_length(text)
    )
    return 1 / (1 + 20 * F.zeroifnull(markup_ratio))


class Mixture:
    """Sampling plan for ``docs``, which must have ``doc_id``, ``text`` and ``source`` columns.

    The word budget is ``budget`` times the corpus word count, allocated to sources by ``weights``.
    This is either a mapping of source to weight, defaulting to zero, or a sequence assigned
    round-robin to the sources in code point order, nulls last. Each source is capped at
    ``max_epochs`` times its word count, and the excess is redistributed by weight. A source first
    contributes as many full epochs as fit its target. The remainder is sampled by ``quality`` in
    whole documents, so the total is within half a document of the target.

    Null text counts as zero words, and a null source is treated as its own source. Documents with
    null, NaN or non-positive quality are sampled last. Rows with the same source, ID (including
    null) and quality are selected or dropped together. The result depends only on the rows and
    ``seed``.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        budget: float = 1.0,
        max_epochs: int = 1,
        quality: Column | None = None,
        seed: int = 0,
    ):
        quality = (
            score_prose_quality(F.col("text"))
            if quality is None
            else quality.cast("double")
        )
        quality = F.greatest(F.nanvl(quality, F.lit(0.0)), F.lit(_MIN_QUALITY))
        self._keyed = docs.select(
            F.struct("*").alias("row"),
            _source_key(F.col("source")).alias("source_key"),
            F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN))
            .cast("long")
            .alias("size"),
            (-F.log(uniform(F.lit(seed), "doc_id")) / quality).alias("key"),
        )
        self._measured = materialize(
            self._keyed.select("row.doc_id", "source_key", "size", "key")
        ).rows
        self._sources = _plan_sources(self._measured, weights, budget, max_epochs)

    def decisions(self) -> DataFrame:
        """Return the sampling decision for each input row.

        Columns: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.
        """
        return self._sources.join(self._measured).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (_copies() * F.col("size")).alias("taken"),
            _copies().alias("copies"),
        )

    def documents(self) -> DataFrame:
        """Return the sampled rows with all input columns, repeated once per selected copy."""
        repeats = F.explode(F.array_repeat(F.lit(True), _copies()))
        return self._sources.join(self._keyed).select("row", repeats).select("row.*")


def _source_key(source: Column) -> Column:
    """Build a non-null join key that sorts by source name, nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _copies() -> Column:
    return F.col("epochs") + F.when(F.col("key") <= F.col("last_key"), 1).otherwise(0)


def _plan_sources(
    doc_stats: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> LookupTable:
    """Compute ``source_size``, ``target``, full ``epochs`` and cutoff ``last_key`` per source."""
    sizes_by_key = doc_stats.groupBy("source_key", "key").agg(
        F.sum("size").alias("size")
    )
    # One cumulative sum over sorted ranges handles all sources, regardless of skew.
    key_offsets = with_offsets(sizes_by_key, ["source_key", "key"], "size")
    source_ranges = key_offsets.groupBy("source_key").agg(
        F.min("offset").alias("start"), F.sum("size").alias("source_size")
    )
    sources = _with_weights(materialize(source_ranges).rows, weights)
    max_words = F.col("source_size") * float(max_epochs)
    target = F.least(
        max_words, F.col("weight") * _words_per_weight(sources, max_words, budget)
    )
    epochs = F.zeroifnull(F.floor(F.try_divide(target, "source_size"))).cast("int")
    targets = LookupTable(
        sources.withColumns({"target": target, "epochs": epochs}), ["source_key"]
    )

    midpoint = F.col("offset") - F.col("start") + F.col("size") / 2
    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    sampled = targets.join(key_offsets).filter(midpoint < remainder)
    cutoff_keys = sampled.groupBy("source_key").agg(F.max("key").alias("last_key"))
    return LookupTable(
        targets.table.join(cutoff_keys, "source_key", "left"), ["source_key"]
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("A mix needs at least one weight, and none may be negative")
    if isinstance(weights, Mapping):
        rows = [
            {"source": name, "weight": float(weight)}
            for name, weight in weights.items()
        ]
        weights_df = create_literal_df(
            sources.sparkSession, rows, "source string, weight double"
        )
        weights_df = weights_df.select(
            _source_key(F.col("source")).alias("source_key"), "weight"
        )
        return sources.join(weights_df, "source_key", "left").fillna({"weight": 0.0})
    indexed_sources = with_offsets(
        sources.withColumn("one", F.lit(1)), ["source_key"], "one"
    )
    weight_array = F.lit([float(weight) for weight in values])
    return indexed_sources.select(
        *sources.columns, weight_array[F.col("offset") % len(values)].alias("weight")
    )


def _words_per_weight(sources: DataFrame, max_words: Column, budget: float) -> float:
    """Compute words per unit of weight, iteratively redistributing excess from capped sources."""
    rate = 0.0
    while True:
        is_capped = max_words <= F.col("weight") * rate
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, max_words).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_rate = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate
