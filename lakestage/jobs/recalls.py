"""Build reminder mailings for clients who are overdue for a repeat dose."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.jobs.clients import build_client_directory
from lakestage.jobs.doses import get_dated_doses
from lakestage.jobs.maintenance import get_opted_out_clients
from lakestage.operators.skew import LookupTable
from lakestage.sources.datasets import Dataset
from lakestage.sources.scratch import materialize

NAMES_PER_PAGE = 1_000


def find_overdue_clients(
    doses: DataFrame, vaccine: str, cutoff_date: date, interval_days: int
) -> DataFrame:
    """Find clients whose last ``vaccine`` dose was over ``interval_days`` before ``cutoff_date``.

    Opted-out clients are excluded. Clients with a name and the same address share a letter,
    where ``letter_id`` is their lowest client id and ``recipients`` is their count.
    """
    is_relevant = (F.col("vaccine") == vaccine.strip().upper()) & (
        F.col("dose_date") <= cutoff_date
    )
    overdue = materialize(
        get_dated_doses(doses)
        .filter(is_relevant)
        .groupBy("client_id")
        .agg(F.max("dose_date").alias("last_dose_date"))
        .withColumn(
            "days_overdue",
            F.datediff(F.lit(cutoff_date), "last_dose_date") - interval_days,
        )
        .filter(F.col("days_overdue") > 0)
        .join(get_opted_out_clients(doses), "client_id", "anti")
        .join(
            build_client_directory(doses).select(
                "client_id", "client_full_name", "Address"
            ),
            "client_id",
        )
        .withColumn(
            "mail_to", F.when(F.col("client_full_name").isNotNull(), F.col("Address"))
        )
    )
    letters = (
        overdue.filter(F.col("mail_to").isNotNull())
        .groupBy("mail_to")
        .agg(F.min("client_id").alias("letter_id"), F.count("*").alias("recipients"))
    )
    return LookupTable(letters, ["mail_to"]).join(overdue).drop("mail_to")


def write_mailing(
    overdue: DataFrame, mailing: Dataset, unreachable: Dataset
) -> tuple[int, int]:
    """Overwrite ``mailing`` with the letters and ``unreachable`` with clients who have no letter.

    Each letter is one record with an address and all recipient names. Letters to very large
    institutions are split into pages of about ``NAMES_PER_PAGE`` names. Returns both record counts.
    """
    has_letter = F.col("letter_id").isNotNull()
    page = (
        F.pmod(F.xxhash64("client_id"), F.ceil(F.col("recipients") / NAMES_PER_PAGE))
        + 1
    )
    letters = (
        overdue.filter(has_letter)
        .groupBy("letter_id", page.alias("page"), "Address", "recipients")
        .agg(_join_client_names().alias("names"))
    )
    unreachable_clients = overdue.filter(~has_letter).drop("letter_id", "recipients")
    return mailing.replace(letters), unreachable.replace(unreachable_clients)


def _join_client_names() -> Column:
    sorted_clients = F.sort_array(
        F.collect_list(F.struct("client_id", "client_full_name"))
    )
    return F.array_join(sorted_clients["client_full_name"], "; ")
