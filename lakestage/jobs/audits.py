"""Audit staging for data loss, changed values and PII leaks."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage import registry
from lakestage.functions.templates import field_text
from lakestage.functions.text import column, varied_digits
from lakestage.functions.values import format_year_month
from lakestage.operators.columns import conform_to_schema
from lakestage.operators.inference import infer_types
from lakestage.operators.staging import StagingRules

OUTCOMES = ("both_null", "only_text", "only_inferred", "same", "different")

SENSITIVE_NUMBER_COLUMNS = ("client_ssn", *registry.PHONE_COLUMNS)
_MIN_DIGITS = 9


def compare_rules(
    doses: DataFrame, rules: StagingRules = registry.STAGING_RULES
) -> DataFrame:
    """Compare text and inferred-type staging rules, counting rows by derived column and outcome."""
    fields_df = doses.select(*rules.fields)
    text_exprs = rules.derive()
    inferred_exprs = rules.derive_inferred(infer_types(fields_df).types)
    pairs_df = fields_df.select(
        *[
            F.array(text_exprs[name], inferred_exprs[name]).alias(name)
            for name in rules.derived
        ]
    )
    outcomes_df = pairs_df.select(
        *[_classify_outcome(F.col(name)).alias(name) for name in rules.derived]
    )
    counts = [
        F.struct(F.lit(name), F.lit(outcome), F.count_if(F.col(name) == outcome))
        for name, outcome in product(rules.derived, OUTCOMES)
    ]
    return outcomes_df.agg(F.array(*counts).alias("counts")).select(
        F.inline("counts").alias("column_name", "outcome", "records")
    )


def reconcile(
    bronze_df: DataFrame,
    silver_df: DataFrame,
    rules: StagingRules = registry.STAGING_RULES,
) -> DataFrame:
    """Check per load month that silver matches the staged bronze rows, including duplicates.

    Both sides are reduced to a count and a sum of row hashes, so no rows are joined or shuffled. A
    duplicate load shows up in the counts, while a changed value only affects ``agrees``.
    """
    expected_df = rules.stage(bronze_df)
    # xxhash64 skips nulls, so also hash a null flag per column to capture their positions.
    values = [column(name) for name in expected_df.columns]
    row_hash = F.xxhash64(*values, *[value.isNull() for value in values]).cast(
        "decimal(28)"
    )
    load_month = format_year_month(F.col("received_at")).alias("load_month")
    signed_dfs = [
        df.select(
            load_month, F.lit(sign).alias("sign"), (row_hash * sign).alias("checksum")
        )
        for df, sign in (
            (expected_df, 1),
            (conform_to_schema(silver_df, expected_df.schema), -1),
        )
    ]
    return (
        DataFrame.union(*signed_dfs)
        .groupBy("load_month")
        .agg(
            F.count_if(F.col("sign") > 0).alias("bronze_records"),
            F.count_if(F.col("sign") < 0).alias("silver_records"),
            ((F.sum("sign") == 0) & (F.sum("checksum") == 0)).alias("agrees"),
        )
    )


def summarize_missing_address_fields(doses: DataFrame) -> DataFrame:
    """Return record count, client count and record share per set of missing address fields."""
    fields = registry.ADDRESS.fields
    # Group by a bitmask so that field names are only built for the few aggregated rows.
    missing_mask = sum(
        field_text(name).isNull().cast("int") * 2**bit
        for bit, name in enumerate(fields)
    )
    names = [
        F.when(F.getbit("gaps", F.lit(bit)) == 1, name)
        for bit, name in enumerate(fields)
    ]
    missing_fields = F.when(F.col("gaps") == 0, "none").otherwise(
        F.concat_ws(",", *names)
    )
    return (
        doses.groupBy(missing_mask.alias("gaps"))
        .agg(
            F.count("*").alias("records"), F.countDistinct("client_id").alias("clients")
        )
        .select(
            missing_fields.alias("missing_fields"),
            "records",
            "clients",
            (F.col("records") / doses.agg(F.count("*")).scalar()).alias("share"),
        )
    )


def find_pii_leaks(doses: DataFrame) -> DataFrame:
    """Return one row per record and dropped SSN or phone number that appears in its ``remarks``.

    Separators are ignored on both sides. The number itself is never returned.
    """
    leak_checks = []
    for name in SENSITIVE_NUMBER_COLUMNS:
        number = _strip_separators(F.col(name))
        is_valid = (F.length(number) >= _MIN_DIGITS) & varied_digits(number).isNotNull()
        leak_checks.append(
            F.when(F.col("bare_remarks").contains(number) & is_valid, name)
        )
    return (
        doses.filter(F.col("remarks").rlike("[0-9]"))
        .withColumn("bare_remarks", _strip_separators(F.col("remarks")))
        .withColumn("column_name", F.explode(F.array(*leak_checks)))
        .filter(F.col("column_name").isNotNull())
        .select(*registry.ID_COLUMNS, "received_at", "column_name")
    )


def _classify_outcome(pair: Column) -> Column:
    text_value, inferred_value = pair[0], pair[1]
    return (
        F.when(text_value.isNull() & inferred_value.isNull(), "both_null")
        .when(inferred_value.isNull(), "only_text")
        .when(text_value.isNull(), "only_inferred")
        .when(text_value == inferred_value, "same")
        .otherwise("different")
    )


def _strip_separators(text: Column) -> Column:
    return F.translate(text, " -.()", "")
