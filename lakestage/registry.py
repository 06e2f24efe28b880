"""Dataset names, column definitions and business rules for the immunization registry."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakestage.functions.templates import Template
from lakestage.functions.text import UNKNOWN, fill_unknown, varied_digits
from lakestage.functions.values import format_year_month, parse_date
from lakestage.operators.columns import text_schema
from lakestage.operators.staging import StagingRules

BRONZE = "bronzehealth"
SILVER = "silverhealth"
QUARANTINE = "quarantine"
AUDIT = "audit"

IMMUNIZATION = "Immunization"
INBOX = "Immunization_Inbox"
STAGED = "Immunization_Staged"
CONSOLIDATED = "Immunization_Consolidated"
CURRENT = "Immunization_Current"
UPDATES = "Immunization_Updates"

IMMUNIZATION_TABLE = f"{BRONZE}.{IMMUNIZATION}"
IMMUNIZATION_PREFIX = f"{BRONZE}/{IMMUNIZATION}/"
INBOX_TABLE = f"{BRONZE}.{INBOX}"
INBOX_PREFIX = f"{BRONZE}/{INBOX}/"

EMPLOYEE_SCHEMA = text_schema(
    ["firstname", "middlename", "lastname", "id", "gender"]
).add("salary", "integer")

FULL_NAME = Template("{client_first_name}", "{client_last_name}")

# Silver consumers expect this exact format, with no separator between city and state.
ADDRESS = Template(
    "Apt {apartment}",
    "St {street_number}",
    "{primary_direction}",
    "{street_name}",
    "{street_type}",
    "{secondary_direction}",
    "Post {po_box}",
    "{city}{state}",
    "ZIP: {zip_code}",
)

# Dose record columns excluded from silver, in the order of the registry's export.
DROPPED_COLUMNS = (
    "client_first_name",
    "client_last_name",
    "client_suffix",
    "client_age",
    "client_alias_last_name",
    "client_alias_first_name",
    "client_alias_middle_name",
    "client_marital_status",
    "primary_race",
    "race_2",
    "race_3",
    "race_4",
    "race_5",
    "ethnicity",
    "client_ssn",
    "primary_care_first_name",
    "primary_care_middle_name",
    "primary_care_last_name",
    "primary_care_suffix",
    "patient_program_close_date",
    "patient_program_close_reason",
    "mother_maiden_name",
    "patient_notes",
    "street_number",
    "primary_direction",
    "street_name",
    "street_type",
    "secondary_direction",
    "po_box",
    "apartment",
    "city",
    "state",
    "zip_code",
    "primary_contact_last_name",
    "primary_contact_first_name",
    "primary_contact_relationship_type",
    "primary_contact_home_phone",
    "primary_contact_cell_phone",
    "primary_contact_work_phone",
    "patient_precautions_contraindications_type",
    "precautions_contraindications_effective_date",
    "lot_number",
    "administration_site",
    "observation_period",
    "reaction",
    "status",
    "administered_indicator",
    "administered_by",
    "administered_at",
    "dose_sequence",
)

ID_COLUMNS = ("immunization_id", "client_id")

PASSTHROUGH_COLUMNS = (
    "client_birth_date",
    "client_gender",
    "county",
    "vaccine_name",
    "vaccination_date",
    "remarks",
)

# All columns known to have appeared in the registry's uploads.
UPLOAD_COLUMNS = (*ID_COLUMNS, *DROPPED_COLUMNS, *PASSTHROUGH_COLUMNS, "funding_source")

# Staging is not de-identification: silver holds each client's full name and street address.
STAGING_RULES = StagingRules(
    derived={"client_full_name": FULL_NAME, "Address": ADDRESS},
    dropped=DROPPED_COLUMNS,
    lenient=frozenset({"apartment", "street_number", "po_box", "zip_code"}),
    verbatim=frozenset({*ID_COLUMNS, "received_at"}),
)

PHONE_COLUMNS = tuple(name for name in DROPPED_COLUMNS if name.endswith("_phone"))

_PLACEHOLDER_BIRTH_DATE = "1900-01-01"


def facility() -> Column:
    """Return the sending facility verbatim, defaulting to ``unknown``."""
    return fill_unknown(F.col("administered_at"))


def received_since(start_date: date) -> Column:
    """Return whether the record was ingested on or after ``start_date``."""
    return F.col("received_at") >= F.lit(start_date.isoformat()).cast("timestamp_ntz")


def was_administered() -> Column:
    """Return whether the dose was administered."""
    return F.col("administered_indicator") == "Y"


def had_reaction() -> Column:
    """Return whether a mild, moderate or severe reaction is recorded; never null."""
    return F.coalesce(
        F.col("reaction").rlike(r"(?i)\A *+(?:mild|moderate|severe)"), F.lit(False)
    )


def dose_date() -> Column:
    """Return the vaccination date, or null if it is invalid."""
    return parse_date(F.col("vaccination_date"))


def dose_month() -> Column:
    """Return the vaccination month as ``yyyy-MM``, defaulting to ``unknown``."""
    return F.coalesce(format_year_month(dose_date()), F.lit(UNKNOWN))


def birth_date() -> Column:
    """Return the client's birth date, or null if it is invalid or the forms' placeholder date."""
    return F.nullif(
        parse_date(F.col("client_birth_date")),
        F.lit(_PLACEHOLDER_BIRTH_DATE).cast("date"),
    )


def ssn() -> Column:
    """Return the client's nine-digit SSN, or null for placeholder and malformed values."""
    digits = F.replace(F.col("client_ssn"), F.lit("-"))
    return F.when(F.length(digits) == 9, varied_digits(digits))


def five_digit_zip(zip_code: Column) -> Column:
    """Normalize a ZIP or ZIP+4 code to five digits, restoring leading zeros lost in numeric casts.

    Values that are not one to nine digits are returned unchanged.
    """
    return (
        F.when(zip_code.rlike(r"\A[0-9]{1,5}\z"), F.lpad(zip_code, 5, "0"))
        .when(zip_code.rlike(r"\A[0-9]{6,9}\z"), F.lpad(zip_code, 9, "0").substr(1, 5))
        .otherwise(zip_code)
    )
