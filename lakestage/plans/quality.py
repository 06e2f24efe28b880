"""Data quality checks on incoming data and audits of the staging transformations."""

from pyspark.sql import DataFrame, SparkSession

from lakestage import registry
from lakestage.jobs import audits
from lakestage.jobs.validation import TypedLoader, validate_values
from lakestage.operators.versions import audit_versions, compare_versions
from lakestage.plans import sql
from lakestage.sources.datasets import Lake
from lakestage.sources.formats import PARQUET
from lakestage.sources.tables import read_table


def validate_against_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every bronze value against the catalog's declared types and required columns."""
    return validate_values(
        read_table(spark, tables_dir, "immunizations"),
        read_table(spark, tables_dir, "catalog_columns"),
        registry.IMMUNIZATION_TABLE,
    )


VALIDATE_AGAINST_CATALOG_SQL = f"""
WITH checked AS (
    SELECT column_name, data_type, required, {sql.present("value")} AS given, CASE data_type
        WHEN 'int' THEN {sql.integer("value", "INT")} IS NULL
        WHEN 'bigint' THEN {sql.integer("value")} IS NULL
        WHEN 'date' THEN {sql.day("value")} IS NULL END AS misfit
    FROM catalog_columns LEFT JOIN {sql.cells("immunizations")} USING (column_name)
    WHERE table_name = 'bronzehealth.Immunization')
SELECT *, invalid = 0 AND (missing = 0 OR NOT required) AS passed
FROM (
    SELECT column_name, data_type, required,
        (SELECT count(*) FROM immunizations) - count(given) AS missing,
        count(given) FILTER (misfit) AS invalid, min(given) FILTER (misfit) AS first_invalid
    FROM checked
    GROUP BY column_name, data_type, required)
"""

_DOSE_TYPES = {
    "client_birth_date": "date",
    "client_age": "int",
    "vaccine_name": "string",
    "vaccination_date": "date",
    "dose_sequence": "int",
    "zip_code": "string",
}


def load_typed_immunizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cast bronze strings into a typed dose table and quarantine invalid rows."""
    lake = Lake.scratch(spark)
    loader = TypedLoader(
        types=_DOSE_TYPES,
        required=frozenset({*registry.ID_COLUMNS, "vaccine_name", "vaccination_date"}),
        table=lake.dataset(registry.SILVER, "Doses", PARQUET),
        quarantine=lake.dataset(registry.QUARANTINE, "Doses", PARQUET),
    )
    doses_df = read_table(spark, tables_dir, "immunizations")
    loader.run(
        doses_df.select(*registry.ID_COLUMNS, *_DOSE_TYPES, "received_at"),
        batch="history",
    )
    return loader.outcome()


LOAD_TYPED_IMMUNIZATIONS_SQL = f"""
WITH given AS (
    SELECT immunization_id, client_id, received_at, {sql.select_list(_DOSE_TYPES, sql.present)}
    FROM immunizations),
typed AS (
    SELECT *, {sql.day("client_birth_date")} AS born, {sql.day("vaccination_date")} AS dosed,
        {sql.integer("client_age", "INT")} AS age, {sql.integer("dose_sequence", "INT")} AS nth
    FROM given)
SELECT immunization_id, client_id, born AS client_birth_date, age AS client_age, vaccine_name,
    dosed AS vaccination_date, nth AS dose_sequence, zip_code, received_at,
    list_filter([
        CASE WHEN typed.client_age IS NOT NULL AND age IS NULL THEN 'client_age' END,
        CASE WHEN typed.client_birth_date IS NOT NULL AND born IS NULL THEN 'client_birth_date' END,
        CASE WHEN client_id IS NULL THEN 'client_id' END,
        CASE WHEN typed.dose_sequence IS NOT NULL AND nth IS NULL THEN 'dose_sequence' END,
        CASE WHEN immunization_id IS NULL THEN 'immunization_id' END,
        CASE WHEN dosed IS NULL THEN 'vaccination_date' END,
        CASE WHEN vaccine_name IS NULL THEN 'vaccine_name' END
    ], lambda name: name IS NOT NULL) AS bad_columns,
    len(bad_columns) > 0 AS quarantined
FROM typed
"""

_COMPARED_COLUMNS = (
    "lot_number",
    "reaction",
    "remarks",
    "status",
    "vaccination_date",
    "vaccine_name",
)


def diff_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify a delivery's doses as new, changed, unchanged or stale before loading it."""
    return compare_versions(
        stored=read_table(spark, tables_dir, "immunizations"),
        delivered=read_table(spark, tables_dir, "immunization_updates"),
        key="immunization_id",
        time="received_at",
        compared=_COMPARED_COLUMNS,
    )


_LATEST_SQL = f"""(
    SELECT immunization_id, received_at, [{", ".join(map(sql.filled, _COMPARED_COLUMNS))}] AS fields
    FROM {{}} WHERE immunization_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY immunization_id ORDER BY received_at DESC,
        {", ".join(f"{sql.filled(name)} DESC NULLS LAST" for name in _COMPARED_COLUMNS)}))"""
DIFF_DELIVERY_SQL = f"""
SELECT immunization_id, CASE
    WHEN stored_at IS NULL THEN 'new'
    WHEN len(changed_columns) = 0 THEN 'unchanged'
    WHEN delivered_at < stored_at THEN 'stale'
    ELSE 'changed' END AS outcome, changed_columns, stored_at, delivered_at
FROM (
    SELECT immunization_id, kept.received_at AS stored_at, sent.received_at AS delivered_at,
        list_filter({list(_COMPARED_COLUMNS)}, lambda name, n:
            kept.fields IS NOT NULL AND kept.fields[n] IS DISTINCT FROM sent.fields[n])
            AS changed_columns
    FROM {_LATEST_SQL.format("immunization_updates")} AS sent
    LEFT JOIN {_LATEST_SQL.format("immunizations")} AS kept USING (immunization_id))
"""


def conflicting_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate doses and the columns that differ between their versions."""
    doses_df = read_table(spark, tables_dir, "immunizations")
    return audit_versions(doses_df, key="immunization_id", time="received_at")


CONFLICTING_VERSIONS_SQL = f"""
WITH repeated AS (
    SELECT immunization_id, count(*) AS records,
        min(received_at) AS first_received_at, max(received_at) AS last_received_at
    FROM immunizations WHERE immunization_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1),
contents AS (
    SELECT DISTINCT * EXCLUDE (received_at)
    FROM immunizations SEMI JOIN repeated USING (immunization_id)),
compared AS (
    SELECT kept_0 AS immunization_id, column_name, count(*) AS versions,
        count(DISTINCT [value]) > 1 AS differs
    FROM {sql.cells("contents", "immunization_id")} GROUP BY 1, 2)
SELECT immunization_id, records, versions,
    coalesce(list(column_name ORDER BY column_name) FILTER (differs), []) AS differing_columns,
    first_received_at, last_received_at
FROM repeated JOIN compared USING (immunization_id)
GROUP BY ALL
"""


def compare_staging_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the names and addresses produced by staging with and without type inference."""
    return audits.compare_rules(read_table(spark, tables_dir, "immunizations"))


COMPARE_STAGING_RULES_SQL = f"""
WITH doses AS {sql.with_stringified("immunizations", registry.STAGING_RULES.fields)},
pairs(column_name, by_text, by_inference) AS (
    SELECT 'client_full_name', {sql.full_name()}, {sql.full_name(sql.lenient)} FROM doses
    UNION ALL SELECT 'Address', {sql.address()}, {sql.address(sql.lenient)} FROM doses),
counts AS (
    SELECT column_name, CASE
        WHEN coalesce(by_text, by_inference) IS NULL THEN 'both_null'
        WHEN by_inference IS NULL THEN 'only_text'
        WHEN by_text IS NULL THEN 'only_inferred'
        WHEN by_text = by_inference THEN 'same'
        ELSE 'different' END AS outcome, count(*) AS records
    FROM pairs GROUP BY 1, 2)
SELECT column_name, outcome, coalesce(records, 0) AS records
FROM unnest(['client_full_name', 'Address']) AS names(column_name)
CROSS JOIN unnest({list(audits.OUTCOMES)}) AS outcomes(outcome)
LEFT JOIN counts USING (column_name, outcome)
"""


def address_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the combinations of missing fields that result in a null staged address."""
    return audits.summarize_missing_address_fields(
        read_table(spark, tables_dir, "immunizations")
    )


_GAPS_SQL = ", ".join(
    f"CASE WHEN {sql.filled(name)} IS NULL THEN '{name}' END"
    for name in registry.ADDRESS.fields
)
ADDRESS_LOSS_REPORT_SQL = f"""
SELECT coalesce(nullif(concat_ws(',', {_GAPS_SQL}), ''), 'none') AS missing_fields,
    count(*) AS records, count(DISTINCT client_id) AS clients,
    count(*) / sum(count(*)) OVER () AS share
FROM immunizations
GROUP BY 1
"""


def dropped_value_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find records whose dropped SSN or phone number leaks into silver through ``remarks``."""
    return audits.find_pii_leaks(read_table(spark, tables_dir, "immunizations"))


DROPPED_VALUE_LEAKS_SQL = f"""
SELECT immunization_id, client_id, received_at, column_name
FROM (
    SELECT *, regexp_replace(value, '[ .()-]', '', 'g') AS digits
    FROM immunizations UNPIVOT (value FOR column_name IN ({", ".join(audits.SENSITIVE_NUMBER_COLUMNS)})))
WHERE regexp_full_match(digits, '[0-9]{{9,}}') AND replace(digits, digits[1], '') <> ''
    AND contains(regexp_replace(remarks, '[ .()-]', '', 'g'), digits)
"""
