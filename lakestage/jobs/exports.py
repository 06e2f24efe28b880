"""Export staged doses as one file per county."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.errors import DatasetError
from lakestage.functions.text import fill_unknown
from lakestage.registry import STAGING_RULES
from lakestage.sources.datasets import SOURCE_FILE, Dataset
from lakestage.sources.scratch import materialize

_MAX_SLUG_LENGTH = 40


def export_by_county(doses: DataFrame, export: Dataset) -> DataFrame:
    """Overwrite the export with one CSV file of staged doses per county, and return its manifest.

    The manifest is built by reading the files back, and its total must match the written row count.
    """
    written_count = export.replace_with_files(
        STAGING_RULES.stage(doses), _safe_file_name(_county_or_unknown())
    )
    manifest = materialize(build_county_manifest(export))
    read_count = manifest.agg(F.zeroifnull(F.sum("records"))).first()[0]
    if read_count != written_count:
        raise DatasetError(
            f"Wrote {written_count} records to dataset {export}, but read back {read_count}"
        )
    return manifest


def build_county_manifest(export: Dataset) -> DataFrame:
    """Count files, records, distinct clients and records with an address for each county."""
    return (
        export.read_single_files()
        .groupBy(_county_or_unknown().alias("county"))
        .agg(
            F.countDistinct(SOURCE_FILE).alias("files"),
            F.count("*").alias("records"),
            F.countDistinct("client_id").alias("clients"),
            F.count("Address").alias("with_address"),
        )
    )


def _county_or_unknown() -> Column:
    return fill_unknown(F.col("county"))


def _safe_file_name(county: Column) -> Column:
    """Build a filesystem-safe name, with a hash suffix so that similar spellings do not collide."""
    slug = F.regexp_replace(county, "[^A-Za-z0-9]+", "-").substr(1, _MAX_SLUG_LENGTH)
    return F.format_string("county-%s-%s.csv", slug, F.sha2(county, 256).substr(1, 24))
