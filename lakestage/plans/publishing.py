"""Data exports: a pseudonymized release for analysts and a recall mailing for clients."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakestage.jobs.maintenance import get_opted_out_clients
from lakestage.jobs.merging import CurrentDoses
from lakestage.jobs.recalls import find_overdue_clients, write_mailing
from lakestage.jobs.releases import release_doses
from lakestage.operators.columns import union_by_name
from lakestage.operators.skew import LookupTable
from lakestage.plans import sql
from lakestage.plans.maintenance import UPSERT_STAGED_SQL
from lakestage.sources.datasets import Lake
from lakestage.sources.formats import PARQUET
from lakestage.sources.tables import read_table

# Insecure key for demo releases only. The CLI command reads its key from the environment.
DEMO_KEY = b"demo-key"


def release_pseudonymized_doses(
    spark: SparkSession, tables_dir: str, key: bytes = DEMO_KEY
) -> DataFrame:
    """Publish pseudonymized current doses, excluding opt-outs and suppressing small groups."""
    history_df = read_table(spark, tables_dir, "immunizations")
    updates_df = read_table(spark, tables_dir, "immunization_updates")
    lake = Lake.scratch(spark)
    current_doses = CurrentDoses.in_lake(lake)
    current_doses.load(history_df)
    current_doses.merge(updates_df, delivery="updates")
    opted_out = LookupTable(
        get_opted_out_clients(union_by_name(history_df, updates_df)), ["client_id"]
    )
    release = lake.dataset("releases", "Doses", PARQUET)
    release_doses(opted_out.join(current_doses.read(), "left_anti"), release, key)
    return release.read()


def _hmac_sql(message: str) -> str:
    inner_key, outer_key = (
        bytes(b ^ pad for b in DEMO_KEY.ljust(64, b"\0")).hex() for pad in b"\x36\x5c"
    )
    return f"sha256(unhex('{outer_key}') || unhex(sha256(unhex('{inner_key}') || encode({message}))))"


RELEASE_PSEUDONYMIZED_DOSES_SQL = f"""
WITH coarse AS (
    SELECT immunization_id, client_id,
        (year({sql.day("client_birth_date")}) // 10 * 10)::INT AS birth_decade,
        {sql.label("client_gender")} AS gender, {sql.label("county")} AS county,
        {sql.label("vaccine_name")} AS vaccine,
        year({sql.day("vaccination_date")})::INT AS dose_year
    FROM ({UPSERT_STAGED_SQL}) ANTI JOIN {sql.OPTED_OUT} USING (client_id)
    WHERE client_id IS NOT NULL),
judged AS (
    SELECT *, count(DISTINCT client_id) OVER (PARTITION BY birth_decade, gender, county) < 5
        AS suppressed
    FROM coarse)
SELECT {_hmac_sql("'dose:' || immunization_id")} AS dose_token,
    {_hmac_sql("'client:' || client_id")} AS client_token,
    {sql.select_list(["birth_decade", "gender", "county"], "CASE WHEN NOT suppressed THEN {} END".format)},
    vaccine, dose_year, suppressed
FROM judged
"""


def build_recall_mailing(
    spark: SparkSession,
    tables_dir: str,
    vaccine: str = "INFLUENZA",
    cutoff_date: date = date(2025, 3, 31),
    interval_days: int = 365,
) -> DataFrame:
    """Write one reminder letter per address and return the clients overdue for a repeat dose."""
    tables = ("immunizations", "immunization_updates")
    doses_df = union_by_name(*[read_table(spark, tables_dir, name) for name in tables])
    overdue_df = find_overdue_clients(doses_df, vaccine, cutoff_date, interval_days)
    lake = Lake.scratch(spark)
    write_mailing(
        overdue_df,
        lake.dataset("exports", "Recall"),
        lake.dataset("exports", "Unreachable"),
    )
    return overdue_df


BUILD_RECALL_MAILING_SQL = f"""
WITH overdue AS (
    SELECT client_id, max({sql.day("vaccination_date")}) AS last_dose_date,
        (DATE '2025-03-31' - last_dose_date - 365)::INT AS days_overdue
    FROM {sql.BOTH_DELIVERIES} ANTI JOIN {sql.OPTED_OUT} USING (client_id)
    WHERE administered_indicator = 'Y' AND {sql.label("vaccine_name")} = 'INFLUENZA'
        AND {sql.day("vaccination_date")} <= DATE '2025-03-31'
    GROUP BY client_id
    HAVING days_overdue > 0),
directory AS (
    SELECT client_id,
        last(client_full_name ORDER BY received_at, client_full_name)
            FILTER (client_full_name IS NOT NULL) AS client_full_name,
        last(Address ORDER BY received_at, Address) FILTER (Address IS NOT NULL) AS Address
    FROM (SELECT client_id, received_at, {sql.DERIVED_COLUMNS} FROM {sql.BOTH_DELIVERIES})
    GROUP BY client_id),
addressed AS (
    SELECT *, CASE WHEN client_full_name IS NOT NULL THEN Address END AS mail_to
    FROM overdue JOIN directory USING (client_id))
SELECT * EXCLUDE (mail_to)
FROM addressed LEFT JOIN (
    SELECT mail_to, min(client_id) AS letter_id, count(*) AS recipients FROM addressed GROUP BY 1)
    USING (mail_to)
"""
