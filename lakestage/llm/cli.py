"""Run a corpus operator over a folder of Parquet tables, and store its whole result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lakestage.llm import plans
from lakestage.session import start_session
from lakestage.sources.storage import Storage

PLANS = (
    plans.identify_languages,
    plans.find_benchmark_leaks,
    plans.scan_secrets,
    plans.score_toxicity,
    plans.mix_sources,
    plans.scan_licenses,
    plans.rate_fluency,
    plans.group_similar_texts,
    plans.group_similar_vectors,
    plans.shard_documents,
)


def add_io_arguments(parser: argparse.ArgumentParser) -> None:
    """Add the arguments for a job's input and output directories."""
    parser.add_argument(
        "--tables", required=True, help="the folder of <table>.parquet files"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the result, as Parquet"
    )


def start_job(name: str, output_path: str) -> SparkSession:
    """Start a Spark session for a job, failing fast if ``output_path`` already exists."""
    spark = start_session(f"lakestage-{name}")
    if Storage(spark, output_path).exists(output_path):
        raise SystemExit(f"The output {output_path} exists already")
    return spark


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m lakestage.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for plan in PLANS:
        # Escape "%" because argparse treats help text as a format string.
        help_text = plan.__doc__.replace("%", "%%")
        subparser = subparsers.add_parser(
            plan.__name__, help=help_text, description=plan.__doc__
        )
        subparser.set_defaults(plan=plan)
        add_io_arguments(subparser)
    args = parser.parse_args(argv)
    spark = start_job(args.plan.__name__, args.output)
    args.plan(spark, args.tables).write.parquet(args.output)
