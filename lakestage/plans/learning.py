"""Plans that train each model on earlier rows, score all rows, and evaluate on a later holdout."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestage import registry
from lakestage.jobs.schemas import get_declared_columns
from lakestage.learning import metrics
from lakestage.learning.counties import CountyModel
from lakestage.learning.duplicates import find_duplicates, flag_grouped_pairs
from lakestage.learning.headers import ColumnMatcher
from lakestage.learning.pairs import PairModel
from lakestage.learning.reactions import ReactionModel
from lakestage.operators.uploads import filter_uploads
from lakestage.sources.scratch import materialize
from lakestage.sources.tables import read_table

logger = logging.getLogger(__name__)

DOSES_HOLDOUT_START = date(2024, 7, 1)
REVIEWS_HOLDOUT_START = date(2024, 10, 1)


def _split_doses(spark: SparkSession, tables_dir: str) -> DataFrame:
    doses_df = read_table(spark, tables_dir, "immunizations")
    return doses_df.withColumn("held_out", registry.received_since(DOSES_HOLDOUT_START))


def _build_review_queue_and_model(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, PairModel]:
    """Return the pairs queued for manual review and a model trained on the pre-holdout labels."""
    is_held_out = F.col("queued_at").cast("date") >= F.lit(REVIEWS_HOLDOUT_START)
    review_queue_df = read_table(spark, tables_dir, "reviewed_pairs").withColumn(
        "held_out", is_held_out
    )
    doses_df = read_table(spark, tables_dir, "immunizations", spread=True)
    return review_queue_df, PairModel(
        doses_df, review_queue_df.filter(~F.col("held_out"))
    )


def impute_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute missing counties from the address fields before staging drops those fields."""
    doses_df = _split_doses(spark, tables_dir)
    imputed_df = CountyModel(doses_df.filter(~F.col("held_out"))).fill(doses_df)
    accuracy = metrics.accuracy(
        imputed_df.filter("held_out"), "county", "predicted_county"
    )
    logger.info("Held-out accuracy of the predicted county: %s", accuracy)
    return imputed_df.select(
        "immunization_id",
        "received_at",
        "county",
        "held_out",
        "predicted_county",
        "filled_county",
    )


def predict_reaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the probability of a recorded reaction for each dose record."""
    doses_df = _split_doses(spark, tables_dir).withColumn(
        "reacted", registry.had_reaction()
    )
    scored_df = ReactionModel(doses_df.filter(~F.col("held_out"))).score(doses_df)
    roc_auc = metrics.area_under_roc(scored_df.filter("held_out"), "reacted")
    logger.info("Held-out area under the ROC curve for reactions: %s", roc_auc)
    return scored_df.select(
        "immunization_id", "received_at", "reacted", "held_out", "probability"
    )


def score_client_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the match probability for each pair of registrations in the review queue."""
    review_queue_df, model = _build_review_queue_and_model(spark, tables_dir)
    scored_df = materialize(
        model.score(review_queue_df).select(
            "review_id", "same_person", "held_out", "probability"
        )
    )
    roc_auc = metrics.area_under_roc(scored_df.filter("held_out"), "same_person")
    logger.info("Held-out area under the ROC curve for pairs: %s", roc_auc)
    return scored_df


def find_duplicate_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find duplicate client registrations despite typos, aliases, and surname or address changes."""
    review_queue_df, model = _build_review_queue_and_model(spark, tables_dir)
    duplicates_df = materialize(find_duplicates(model))
    evaluation_df = flag_grouped_pairs(
        review_queue_df.filter("held_out"), duplicates_df
    )
    precision, recall = metrics.precision_and_recall(
        evaluation_df, "same_person", "grouped"
    )
    logger.info(
        "Duplicates against held-out verdicts: precision %s, recall %s",
        precision,
        recall,
    )
    return duplicates_df


def match_renamed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map the inbox's renamed, duplicate and blank header fields to the declared columns."""
    catalog_df = read_table(spark, tables_dir, "catalog_columns")
    declared_columns = [
        entry.column_name
        for entry in get_declared_columns(catalog_df, registry.INBOX_TABLE)
    ]
    matcher = ColumnMatcher(
        read_table(spark, tables_dir, "immunizations"), declared_columns
    )
    objects_df = read_table(spark, tables_dir, "lake_objects")
    return matcher.match(filter_uploads(objects_df, registry.INBOX_PREFIX))
