"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage takes ``(spark, docs, sf_dir)`` and returns the input to the next stage. All stages
preserve the input columns, and the last one adds ``shard`` and ``slot``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage.llm.cli import add_io_arguments, start_job
from lakestage.llm.decontamination import find_contamination, drop_contaminated_docs
from lakestage.llm.frames import materialize
from lakestage.llm.jaccard import drop_near_duplicates
from lakestage.llm.language import LanguageIdentifier
from lakestage.llm.mixing import Mixture
from lakestage.llm.plans import MAX_EPOCHS, MIX_BUDGET, NUM_SHARDS, SOURCE_WEIGHTS
from lakestage.llm.sharding import shuffle_into_shards, write_shards
from lakestage.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.65


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or has a low language score.

    The language identifier is trained on the labeled rows. If there are none, all rows are dropped.
    """
    packed_df = docs.select("text", F.struct("*").alias("row"))
    scored_df = LanguageIdentifier.fit(docs).identify(packed_df)
    return scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id.

    Texts with no words are kept. Rows with a null id are dropped, and output ids are unique.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows for ids contaminated by a benchmark item. Null texts and ids are kept."""
    return drop_contaminated_docs(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so each source, including null, gets its share of the word budget."""
    return Mixture(docs, SOURCE_WEIGHTS, MIX_BUDGET, MAX_EPOCHS).documents()


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, a unique random ``(shard, slot)`` position."""
    return shuffle_into_shards(docs, NUM_SHARDS)


STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, releasing each result once the next is materialized."""
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    for _, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir))
        if previous:
            previous.release()
        docs, previous = result.rows, result
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write a folder of Parquet files for each shard."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    add_io_arguments(parser)
    args = parser.parse_args(argv)
    write_shards(run(start_job("pipeline", args.output), args.tables), args.output)


if __name__ == "__main__":
    main()
