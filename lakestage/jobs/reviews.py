"""Apply clerical review decisions on duplicate registrations to silver."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage import registry
from lakestage.operators.components import find_connected_components
from lakestage.operators.skew import LookupTable
from lakestage.sources.datasets import Dataset
from lakestage.sources.formats import PARQUET
from lakestage.sources.scratch import materialize

logger = logging.getLogger(__name__)

ORIGINAL_ID = "original_client_id"


def build_reviewed_groups(reviews: DataFrame) -> DataFrame:
    """Return each ``client_id`` linked by reviewers, with its ``group_id`` and ``disputed`` flag.

    Uses the latest decision per pair. A group is disputed if it contains a pair marked a non-match.
    """
    id_columns = ("client_id_a", "client_id_b")
    decisions = materialize(
        reviews.filter(
            F.col("same_person").isNotNull()
            & (F.col(id_columns[0]) != F.col(id_columns[1]))
        )
        .groupBy(
            F.greatest(*id_columns).alias("high"), F.least(*id_columns).alias("low")
        )
        .agg(
            F.max_by("same_person", F.struct("queued_at", "review_id")).alias(
                "same_person"
            )
        )
    )
    edges = decisions.filter("same_person")
    nodes = edges.select(F.explode(F.array("high", "low")).alias("node")).distinct()
    groups = materialize(
        find_connected_components(nodes, edges).select("node", "group_id")
    )
    disputed_groups = (
        decisions.filter("NOT same_person")
        .join(groups.toDF("high", "group_id"), "high")
        .join(groups.toDF("low", "group_id"), ["low", "group_id"])
        .select("group_id", F.lit(True).alias("disputed"))
    )
    flagged = (
        LookupTable(disputed_groups.distinct(), ["group_id"])
        .join(groups)
        .fillna({"disputed": False})
    )
    return flagged.select(F.col("node").alias("client_id"), "group_id", "disputed")


@dataclass(frozen=True)
class ClientMerge:
    """Reassigns each person's doses in ``silver`` to their lowest client id.

    ``retired`` lists the superseded ids, and ``disputed`` the groups that need another review.
    """

    silver: Dataset
    retired: Dataset
    disputed: Dataset

    @classmethod
    def of(cls, silver: Dataset) -> "ClientMerge":
        """Create a merge with both audit datasets in the same lake as ``silver``."""
        audit_names = [
            f"{silver.name}_Retired_Clients",
            f"{silver.name}_Disputed_Clients",
        ]
        return cls(
            silver,
            *[
                silver.lake.dataset(registry.AUDIT, name, PARQUET)
                for name in audit_names
            ],
        )

    def run(self, reviews: DataFrame) -> None:
        """Apply all decisions to date and add ``original_client_id`` and ``disputed`` to silver.

        Every run starts from the original ids, so it is idempotent and a revised decision reverts
        a merge.
        """
        groups = LookupTable(build_reviewed_groups(reviews), ["client_id"])
        is_retired = ~F.col("disputed") & (F.col("client_id") != F.col("group_id"))
        retired = groups.table.filter(is_retired).select("client_id", "group_id")
        retired_count = self.retired.replace(retired.toDF("retired_id", "surviving_id"))
        self.disputed.replace(groups.table.filter("disputed").drop("disputed"))

        self.silver.recover()
        doses = self.silver.read()
        id_column = ORIGINAL_ID if ORIGINAL_ID in doses.columns else "client_id"
        keyed_doses = doses.select(
            F.col(id_column).try_cast("bigint").alias("client_id"),
            F.struct("*").alias("row"),
        )
        original_id = F.col("row")[id_column]
        surviving_id = F.when(is_retired, F.col("group_id")).cast(
            doses.schema[id_column].dataType
        )
        merged_row = (
            F.col("row")
            .withField("client_id", F.coalesce(surviving_id, original_id))
            .withField(ORIGINAL_ID, original_id)
            .withField("disputed", F.col("disputed").eqNullSafe(True))
        )
        self.silver.replace(
            groups.join(keyed_doses).select(merged_row.alias("row")).select("row.*")
        )
        logger.info("Retired %d client ids in %s", retired_count, self.silver)
