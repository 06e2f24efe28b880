"""The command line, with one command per job that a scheduler would start."""

import argparse
import importlib
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakestage import registry
from lakestage.errors import DatasetError, MissingColumnsError
from lakestage.jobs import audits, consolidating, inventory, maintenance, recalls
from lakestage.jobs.exports import export_by_county
from lakestage.jobs.inbox import Promotion
from lakestage.jobs.ingestion import Ingestion
from lakestage.jobs.loads import LOAD_MONTH, MonthlyLoads
from lakestage.jobs.merging import CurrentDoses
from lakestage.jobs.releases import release_doses
from lakestage.jobs.reviews import ClientMerge
from lakestage.jobs.schemas import get_declared_columns
from lakestage.jobs.staging import StagingJob
from lakestage.session import start_session
from lakestage.sources import catalog
from lakestage.sources.datasets import Dataset, Lake
from lakestage.sources.formats import PARQUET
from lakestage.sources.objects import DataFiles
from lakestage.streaming import jobs as streaming

logger = logging.getLogger(__name__)

KEY_VARIABLE = "LAKESTAGE_RELEASE_KEY"

CommandHandler = Callable[[SparkSession, argparse.Namespace], None]


def stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage a bronze CSV dataset, and append it to silver or reload silver with it."""
    job = StagingJob(
        spark,
        args.job_name,
        args.environment,
        args.read_root,
        args.write_root,
        source=args.source,
        target=args.target,
        full_reload=args.full_reload,
    )
    if args.mode == "interactive":
        print(*job.run_interactive().preview, sep="\n")
    elif args.mode == "inferred":
        job.run_inferred(args.single_file)
    else:
        job.run(args.single_file)


def loads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage the monthly loads that silver lacks. It can be stopped and started again."""
    silver = Lake(spark, args.write_root).dataset(*args.target, partition_by=LOAD_MONTH)
    MonthlyLoads(_open_source(spark, args).read(), silver).run(before=args.before)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage each bronze file that has not been staged yet, once or continuously."""
    bronze = _open_source(spark, args)
    doses = bronze.read_stream(bronze.read().schema, args.files_per_batch)
    job = streaming.stage_without_resends if args.drop_resends else streaming.stage
    job(
        doses, _open_target(spark, args), args.checkpoint, args.interval
    ).awaitTermination()


def reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fail, naming the months, unless the target holds exactly the staged rows of the source."""
    silver = _open_target(spark, args)
    months = audits.reconcile(_open_source(spark, args).read(), silver.read())
    differing = (
        months.filter(~months.agrees).drop("agrees").orderBy("load_month").collect()
    )
    if differing:
        raise DatasetError(f"Dataset {silver} differs from its source: {differing}")


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage a delivery and merge it into a dataset of the latest version of each dose."""
    current = CurrentDoses.in_lake(Lake(spark, args.write_root), *args.target)
    if args.delivery:
        current.merge(_open_source(spark, args).read(), args.delivery)
    else:
        current.load(_open_source(spark, args).read())


def consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Combine a dataset's drifting CSV files into a typed, indexed Parquet dataset."""
    target = Lake(spark, args.write_root).dataset(*args.target, PARQUET)
    consolidating.consolidate(_open_source(spark, args), target)
    consolidating.preview(target).show(truncate=False)


def export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage a bronze dataset as one CSV file per county, and print the manifest."""
    manifest = export_by_county(
        _open_source(spark, args).read(), _open_target(spark, args)
    )
    for entry in manifest.toLocalIterator():
        print(entry.asDict())


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite a dataset's small CSV files, in place, as large ones with one header."""
    maintenance.compact(_open_source(spark, args))


def dedupe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a dataset by its own distinct rows."""
    maintenance.deduplicate_dataset(_open_source(spark, args))


def purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove from the target all clients who have opted out according to the source."""
    opted_out = maintenance.get_opted_out_clients(_open_source(spark, args).read())
    maintenance.purge(_open_target(spark, args), opted_out)


def recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Finish the replacement of a dataset's files after the job that began it has died."""
    _open_source(spark, args).recover()


def replaced(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders of files that completed replacements took out, which can be deleted."""
    for folder in _open_source(spark, args).replaced_folders():
        print(folder)


def list_objects(spark: SparkSession, args: argparse.Namespace) -> None:
    """List every object under a prefix, empty and hidden ones too, or total them by folder."""
    stored = inventory.list_stored_files(Lake(spark, args.read_root), args.prefix)
    _write_or_show(
        inventory.summarize_folders(stored, args.prefix) if args.folders else stored,
        args,
    )


def promote(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add an inbox's sound records to bronze, and quarantine the others."""
    _build_promotion(spark, args).run(
        DataFiles(_open_source(spark, args)).read(), args.batch
    )


def replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Promote the quarantined records that are sound once some header names are replaced."""
    _build_promotion(spark, args).replay(dict(args.match))


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check, stage and merge the uploads that have not been taken yet."""
    ingestion = Ingestion.in_lake(Lake(spark, args.write_root), *args.target)
    ingestion.run([_open_source(spark, args)], spark.read.parquet(args.catalog))


def unite(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move each person's doses to one client id, as the clerks' verdicts say."""
    ClientMerge.of(_open_source(spark, args)).run(spark.read.parquet(args.reviews))


def release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a purged silver under pseudonyms, with the key in LAKESTAGE_RELEASE_KEY."""
    if not os.environ.get(KEY_VARIABLE):
        raise ValueError(f"Set {KEY_VARIABLE} to the key of the pseudonyms")
    key = os.environ[KEY_VARIABLE].encode()
    release_doses(_open_source(spark, args).read(), _open_target(spark, args), key)


def recall(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write reminder letters for clients who are overdue, and list those who cannot be mailed."""
    doses = _open_source(spark, args).read()
    mailing = _open_target(spark, args)
    overdue = recalls.find_overdue_clients(
        doses, args.vaccine, args.cut_off, args.interval_days
    )
    unreachable = mailing.lake.dataset(mailing.domain, f"{mailing.name}_Unreachable")
    recalls.write_mailing(overdue, mailing, unreachable)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a statement that names any datasets of the lakes, and show or store its result."""
    _write_or_show(
        catalog.query([Lake(spark, root) for root in args.read_root], args.statement),
        args,
    )


def plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a plan on a folder of Parquet tables, and show or store its result."""
    _write_or_show(args.plan(spark, args.tables), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakestage", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: CommandHandler, source: str | None = None, target: str | None = None
    ) -> argparse.ArgumentParser:
        name = command.__name__.partition("_")[0]
        purpose = command.__doc__
        options = commands.add_parser(name, help=purpose, description=purpose)
        options.set_defaults(command=command)
        options.add_argument("--job-name", default=f"lakestage-{name}")
        options.add_argument("--environment", default="dev")
        for root, role, dataset in (
            ("read", "source", source),
            ("write", "target", target),
        ):
            if dataset:
                options.add_argument(
                    f"--{root}-root", required=True, help=f"the {role}'s lake"
                )
                options.add_argument(
                    f"--{role}",
                    type=_dataset_name,
                    default=dataset,
                    help="default: %(default)s",
                )
        return options

    bronze = registry.IMMUNIZATION_TABLE
    silver = f"{registry.SILVER}.{registry.STAGED}"
    staging = add(stage, bronze, silver)
    staging.add_argument(
        "--mode", choices=["text", "inferred", "interactive"], default="text"
    )
    staging.add_argument(
        "--single-file", action="store_true", help="write exactly one file"
    )
    staging.add_argument(
        "--full-reload", action="store_true", help="replace all of silver"
    )
    add(loads, bronze, f"{registry.SILVER}.Immunization_Loads").add_argument(
        "--before",
        default=f"{date.today():%Y-%m}",
        help="the first month that is not complete",
    )
    streamed = add(stream, bronze, f"{registry.SILVER}.Immunization_Streamed")
    streamed.add_argument("--checkpoint", required=True, help="where progress is kept")
    streamed.add_argument(
        "--interval", help='keep running, with a batch every "1 minute" or so'
    )
    streamed.add_argument("--files-per-batch", type=int, default=10_000)
    streamed.add_argument(
        "--drop-resends", action="store_true", help="keep each version once"
    )
    add(reconcile, bronze, silver)
    add(merge, bronze, f"{registry.SILVER}.{registry.CURRENT}").add_argument(
        "--delivery", help="the delivery's name; leave it out to load the history"
    )
    add(consolidate, bronze, f"{registry.SILVER}.{registry.CONSOLIDATED}")
    add(export, bronze, "exports.Immunization_By_County")
    add(compact, bronze)
    add(dedupe, silver)
    add(purge, bronze, silver)
    add(recover, silver)
    add(replaced, silver)
    promoting, replaying = (
        add(job, registry.INBOX_TABLE, bronze) for job in (promote, replay)
    )
    promoting.add_argument(
        "--batch", required=True, help="a name for what the inbox holds now"
    )
    replaying.add_argument(
        "--match", nargs=2, action="append", required=True, metavar="NAME"
    )
    ingesting = add(ingest, bronze, f"{registry.SILVER}.Immunization_Ingested")
    for checking in (promoting, replaying, ingesting):
        checking.add_argument(
            "--catalog", required=True, help="Parquet table of declared columns"
        )
    add(unite, silver).add_argument(
        "--reviews", required=True, help="Parquet table of verdicts"
    )
    add(release, f"{registry.SILVER}.{registry.CURRENT}", "releases.Doses")
    recalling = add(recall, bronze, "exports.Recall")
    recalling.add_argument("--vaccine", required=True)
    recalling.add_argument("--cut-off", type=date.fromisoformat, default=date.today())
    recalling.add_argument("--interval-days", type=int, default=365)
    listing = add(list_objects)
    listing.add_argument("--read-root", required=True, help="the lake")
    listing.add_argument("--prefix", default="", help="what the keys start with")
    listing.add_argument(
        "--folders", action="store_true", help="give totals for each folder"
    )
    querying = add(sql)
    querying.add_argument(
        "--read-root", action="append", required=True, help="a lake to search"
    )
    querying.add_argument("statement")
    planning = add(plan)
    planning.add_argument(
        "plan", type=_plan, help="module and name, such as reports.doses_rollup"
    )
    planning.add_argument(
        "--tables", required=True, help="the folder of <table>.parquet files"
    )
    for reporting in (listing, querying, planning):
        reporting.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakestage").setLevel(logging.INFO)
    try:
        args.command(start_session(f"{args.job_name} ({args.environment})"), args)
    except (DatasetError, MissingColumnsError, ValueError) as error:
        logger.error("%s failed: %s", args.job_name, error)
        return 1
    return 0


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _build_promotion(spark: SparkSession, args: argparse.Namespace) -> Promotion:
    inbox = _open_source(spark, args)
    declared = get_declared_columns(spark.read.parquet(args.catalog), str(inbox))
    if not declared:
        raise DatasetError(f"The catalog does not declare dataset {inbox}")
    return Promotion.into(_open_target(spark, args), declared)


def _open_source(spark: SparkSession, args: argparse.Namespace) -> Dataset:
    return Lake(spark, args.read_root).open(*args.source)


def _open_target(spark: SparkSession, args: argparse.Namespace) -> Dataset:
    return Lake(spark, args.write_root).open(*args.target)


def _dataset_name(text: str) -> tuple[str, str]:
    domain, _, name = text.partition(".")
    if not domain or not name:
        raise argparse.ArgumentTypeError(f"expected domain.dataset, not {text!r}")
    return domain, name


def _plan(text: str) -> Callable:
    module, _, name = text.partition(".")
    try:
        return getattr(importlib.import_module(f"lakestage.plans.{module}"), name)
    except (ModuleNotFoundError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no plan {text!r}") from error
