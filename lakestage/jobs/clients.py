"""Client-level tables built from the client attributes denormalized onto each dose record.

The data is heavily skewed toward one placeholder id shared by all walk-ins, so these jobs never
collect all of a client's rows in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage import registry
from lakestage.operators.components import (
    find_connected_components,
    build_edges_to_min_node,
)
from lakestage.operators.history import build_value_history
from lakestage.sources.scratch import materialize

# Placeholders that facilities enter in required name fields. "NA" is omitted: it is a real surname.
_PLACEHOLDER_NAMES = ("", "NULL", "N/A")


def build_client_directory(doses: DataFrame) -> DataFrame:
    """Return each client's latest non-null staged name and address, and distinct dose count."""

    def latest_non_null(name: str) -> Column:
        return F.max(F.when(F.col(name).isNotNull(), F.struct("received_at", name)))

    return (
        doses.filter(F.col("client_id").isNotNull())
        .withColumns(registry.STAGING_RULES.derive())
        .groupBy("client_id")
        .agg(
            latest_non_null("client_full_name").alias("name"),
            latest_non_null("Address").alias("home"),
            F.countDistinct("immunization_id").alias("doses"),
        )
        .select(
            "client_id",
            "name.client_full_name",
            "home.Address",
            F.col("home.received_at").alias("address_received_at"),
            "doses",
        )
    )


def build_address_history(doses: DataFrame) -> DataFrame:
    """Return each client's staged addresses in arrival order, with contiguous validity periods."""
    addresses_df = doses.withColumn("Address", registry.ADDRESS.render())
    return build_value_history(
        addresses_df, key="client_id", time="received_at", value="Address"
    )


def link_ids(doses: DataFrame) -> DataFrame:
    """Group client ids linked directly or transitively by SSN, or by name and birth date."""
    first_name = _name("client_first_name")
    last_name = _name("client_last_name")
    identities = materialize(
        doses.filter(F.col("client_id").isNotNull())
        .select(
            F.col("client_id").alias("node"),
            registry.ssn().alias("ssn"),
            first_name.alias("first_name"),
            last_name.alias("last_name"),
            registry.birth_date().cast("string").alias("born"),
        )
        .distinct()
    )
    match_keys = F.array(F.array("ssn"), F.array("first_name", "last_name", "born"))
    node_keys = identities.select("node", F.explode(match_keys).alias("key"))
    edges = build_edges_to_min_node(node_keys.filter(F.forall("key", F.isnotnull)))
    components = find_connected_components(identities.select("node").distinct(), edges)
    return components.withColumnRenamed("node", "client_id")


def _name(column_name: str) -> Column:
    name = F.upper(F.trim(column_name))
    return F.when(~name.isin(*_PLACEHOLDER_NAMES), name)
