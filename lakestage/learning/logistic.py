"""Logistic regression on categorical columns."""

import json
import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.sources.scratch import ScratchTable


class CategoricalModel:
    """Predicts a boolean ``label`` from string ``features``; null and unseen values have no weight.

    Identical examples are aggregated into weighted rows, so training iterates over distinct
    combinations only. Features are hashed into ``buckets`` weights, which bounds the model size.
    ``penalty`` is the precision of the prior on each weight (L2 regularization), so it shrinks the
    weights of rare values and matters less as data grows. Unless both classes are present in the
    training data, the model predicts the smoothed base rate for every row.
    """

    def __init__(
        self,
        examples: DataFrame,
        features: Sequence[str],
        label: str,
        penalty: float,
        buckets: int,
    ):
        self._hasher = FeatureHasher(
            inputCols=features, outputCol="_features", numFeatures=buckets
        )
        counts = examples.groupBy(
            *features, F.col(label).cast("double").alias("_label")
        ).count()
        # Sort so that floating-point sums do not depend on input order.
        training_data = ScratchTable(counts.sortWithinPartitions(*counts.columns))
        class_counts = dict(training_data.rows.groupBy("_label").sum("count").collect())
        if len(class_counts) == 2:
            model = LogisticRegression(
                featuresCol="_features",
                labelCol="_label",
                weightCol="count",
                regParam=penalty / sum(class_counts.values()),
                standardization=False,
                maxIter=50,
                tol=1e-5,
            ).fit(self._hasher.transform(training_data.rows))
            self.intercept = model.intercept
            self.weights = model.coefficients.toArray().tolist()
        else:
            self.intercept = math.log(
                (class_counts.get(1.0, 0) + 0.5) / (class_counts.get(0.0, 0) + 0.5)
            )
            self.weights = [0.0] * buckets
        training_data.release()

    def score(self, df: DataFrame) -> DataFrame:
        """Add the predicted ``probability`` of the positive class."""
        # A fitted MLlib model references its session and cannot always be serialized to executors,
        # so the weights are applied as a column expression.
        weights = F.from_json(F.lit(json.dumps(self.weights)), "array<double>")
        vector = F.unwrap_udt("_features")
        terms = F.zip_with(
            vector["indices"], vector["values"], lambda i, x: weights[i] * x
        )
        log_odds = F.aggregate(
            terms, F.lit(self.intercept), lambda total, term: total + term
        )
        probability = 1 / (1 + F.exp(-log_odds))
        return (
            self._hasher.transform(df)
            .withColumn("probability", probability)
            .drop("_features")
        )
