"""Tables and reports about clients and their doses."""

from pyspark.sql import DataFrame, SparkSession

from lakestage.jobs import clients, doses
from lakestage.plans import sql
from lakestage.sources.tables import read_table


def client_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per client with the latest non-null staged name and address."""
    return clients.build_client_directory(
        read_table(spark, tables_dir, "immunizations")
    )


CLIENT_DIRECTORY_SQL = f"""
SELECT client_id,
    last(client_full_name ORDER BY received_at, client_full_name)
        FILTER (client_full_name IS NOT NULL) AS client_full_name,
    last(Address ORDER BY received_at, Address) FILTER (Address IS NOT NULL) AS Address,
    max(received_at) FILTER (Address IS NOT NULL) AS address_received_at,
    count(DISTINCT immunization_id) AS doses
FROM (SELECT {sql.STAGED_COLUMNS} FROM immunizations WHERE client_id IS NOT NULL)
GROUP BY client_id
"""


def client_address_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build each client's address history with validity periods (SCD Type 2)."""
    return clients.build_address_history(read_table(spark, tables_dir, "immunizations"))


CLIENT_ADDRESS_HISTORY_SQL = f"""
WITH observed AS (
    SELECT client_id, received_at, max({sql.address()}) AS Address
    FROM immunizations WHERE client_id IS NOT NULL GROUP BY 1, 2 HAVING Address IS NOT NULL),
moves AS (
    SELECT * FROM observed
    QUALIFY Address IS DISTINCT FROM
        lag(Address) OVER (PARTITION BY client_id ORDER BY received_at))
SELECT client_id, row_number() OVER history AS version_no, Address, received_at AS valid_from,
    lead(received_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM moves
WINDOW history AS (PARTITION BY client_id ORDER BY received_at)
"""


def link_client_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group client IDs linked by a matching SSN, or by a matching name and birth date."""
    return clients.link_ids(read_table(spark, tables_dir, "immunizations"))


LINK_CLIENT_IDS_SQL = f"""
WITH RECURSIVE identities AS (
    SELECT DISTINCT client_id, replace(client_ssn, '-', '') AS ssn,
        upper(trim(client_first_name, ' ')) AS first_name,
        upper(trim(client_last_name, ' ')) AS last_name, {sql.day("client_birth_date")} AS born
    FROM immunizations WHERE client_id IS NOT NULL),
members AS (
    SELECT client_id, [ssn] AS shared FROM identities
    WHERE regexp_full_match(ssn, '[0-9]{{9}}') AND ssn <> repeat(ssn[1], 9)
    UNION
    SELECT client_id, [first_name, last_name, born::VARCHAR] FROM identities
    WHERE first_name NOT IN ('', 'NULL', 'N/A') AND last_name NOT IN ('', 'NULL', 'N/A')
        AND born <> DATE '1900-01-01'),
spokes AS (SELECT client_id, min(client_id) OVER (PARTITION BY shared) AS hub FROM members),
links(one, other) AS (SELECT client_id, hub FROM spokes UNION SELECT hub, client_id FROM spokes),
reached(client_id, origin) AS (
    SELECT client_id, client_id FROM identities
    WHERE client_id NOT IN (SELECT one FROM links WHERE other < one)
    UNION
    SELECT other, origin FROM reached JOIN links ON one = client_id WHERE origin < other)
SELECT client_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY client_id
"""

_GIVEN_SQL = "immunization_id IS NOT NULL AND administered_indicator = 'Y'"


def doses_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count administered doses and clients by county, vaccine and month, with subtotals."""
    return doses.build_dose_rollup(read_table(spark, tables_dir, "immunizations"))


DOSES_ROLLUP_SQL = f"""
WITH given AS (
    SELECT coalesce({sql.label("county")}, 'unknown') AS place,
        coalesce({sql.label("vaccine_name")}, 'unknown') AS product, {sql.DOSE_MONTH} AS period,
        immunization_id, client_id
    FROM immunizations WHERE {_GIVEN_SQL})
SELECT (3 - bit_count(grouping(place, product, period)))::INT AS level,
    coalesce(place, 'all') AS county, coalesce(product, 'all') AS vaccine,
    coalesce(period, 'all') AS month,
    count(DISTINCT immunization_id) AS doses, count(DISTINCT client_id) AS clients
FROM given
GROUP BY ROLLUP (place, product, period)
HAVING count(*) > 0
"""


def dose_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each client's dose series per vaccine, with the days between consecutive doses."""
    return doses.build_dose_series(read_table(spark, tables_dir, "immunizations"))


DOSE_INTERVALS_SQL = f"""
SELECT client_id, vaccine, dose_date, count(*) AS records, (row_number() OVER days)::INT AS dose_no,
    (dose_date - lag(dose_date) OVER days)::INT AS days_since_previous
FROM (
    SELECT client_id, {sql.label("vaccine_name")} AS vaccine,
        {sql.day("vaccination_date")} AS dose_date
    FROM immunizations WHERE administered_indicator = 'Y')
WHERE client_id IS NOT NULL AND vaccine IS NOT NULL AND dose_date IS NOT NULL
GROUP BY client_id, vaccine, dose_date
WINDOW days AS (PARTITION BY client_id, vaccine ORDER BY dose_date)
"""


def lot_reaction_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each lot's reaction rate with its vaccine's overall rate to detect bad lots."""
    return doses.compute_reaction_rates_by_lot(
        read_table(spark, tables_dir, "immunizations")
    )


LOT_REACTION_RATES_SQL = f"""
SELECT *, reactions / doses AS rate, sum(reactions) OVER lots / sum(doses) OVER lots AS vaccine_rate
FROM (
    SELECT {sql.label("vaccine_name")} AS vaccine, {sql.label("lot_number")} AS lot,
        count(DISTINCT immunization_id) AS doses,
        count(DISTINCT immunization_id)
            FILTER (regexp_matches(lower(reaction), '^ *(mild|moderate|severe)')) AS reactions
    FROM immunizations WHERE {_GIVEN_SQL} GROUP BY 1, 2)
WHERE vaccine IS NOT NULL AND lot IS NOT NULL
WINDOW lots AS (PARTITION BY vaccine)
"""


def approx_reporting_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate reporting lag percentiles per facility to size the lookback window for reloads."""
    return doses.compute_reporting_lag(read_table(spark, tables_dir, "immunizations"))


APPROX_REPORTING_LAG_SQL = f"""
SELECT facility, count(*) AS records, quantile_disc(days, 0.5) AS p50,
    quantile_disc(days, 0.9) AS p90, quantile_disc(days, 0.99) AS p99, max(days) AS max_lag
FROM (
    SELECT {sql.FACILITY} AS facility,
        (received_at::DATE - {sql.day("vaccination_date")})::INT AS days
    FROM immunizations)
WHERE days IS NOT NULL
GROUP BY facility
"""
