"""Model evaluation metrics for held-out data. Undefined metrics are returned as ``None``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SCORE_BINS = 10_000


def accuracy(df: DataFrame, label_col: str, prediction_col: str) -> float | None:
    """Return the fraction of correct predictions, ignoring rows with a null label."""
    is_correct = F.col(label_col).eqNullSafe(F.col(prediction_col)).cast("double")
    return df.filter(F.col(label_col).isNotNull()).agg(F.avg(is_correct)).first()[0]


def area_under_roc(df: DataFrame, label_col: str) -> float | None:
    """Return the ROC AUC of the ``probability`` column, counting ties as half.

    Probabilities are binned in steps of 0.0001, so only the histogram is collected to the driver.
    """
    histogram = (
        df.groupBy(F.floor(F.col("probability") * _SCORE_BINS))
        .agg(F.count_if(label_col), F.count_if(~F.col(label_col)))
        .collect()
    )
    u_statistic = total_positives = total_negatives = 0
    for _, positives, negatives in sorted(histogram):
        u_statistic += positives * (total_negatives + negatives / 2)
        total_positives += positives
        total_negatives += negatives
    return (
        u_statistic / (total_positives * total_negatives)
        if total_positives and total_negatives
        else None
    )


def precision_and_recall(
    df: DataFrame, label_col: str, prediction_col: str
) -> tuple[float | None, float | None]:
    """Return precision and recall for boolean predictions, ignoring rows with a null label."""
    true_positives = F.count_if(F.col(label_col) & F.col(prediction_col))
    metrics = [
        F.try_divide(true_positives, F.count_if(name))
        for name in (prediction_col, label_col)
    ]
    return tuple(df.filter(F.col(label_col).isNotNull()).agg(*metrics).first())
