"""Model training, persistence and evaluation."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from uuid import uuid4

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybeam.functions import ColumnOrName, column
from tallybeam.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

TRAIN, TEST, SCORE = "train", "test", "score"

# Several times the number of companies, job types and referral sources, to keep hash collisions rare.
_NUM_HASH_FEATURES = 512


def log_amount(amount: ColumnOrName) -> Column:
    """Return ``log1p(amount)``, or 0 if the amount is null or not positive."""
    return F.log1p(F.greatest(column(amount).cast("double"), F.lit(0.0)))


def lacks_amount(amount: ColumnOrName) -> Column:
    """Flag null or non-positive amounts so that a model can distinguish them from very small ones."""
    return (log_amount(amount) == 0).cast("double")


class ModelRun:
    """A training run of a named model, saved under ``models/<name>`` alongside a table of evaluation metrics."""

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.name = name
        self.scores = warehouse.table(f"models/{name}/scores")
        self.path = warehouse.path(f"models/{name}/{uuid4().hex}")
        self._is_saved = False

    def fit_and_apply(
        self, df: DataFrame, features: Mapping[str, Column], estimator: Estimator
    ) -> DataFrame:
        """Train on the rows whose ``split`` is "train", save the model, and score all rows with the saved copy.

        String features are hashed, which needs no pass over the data and no vocabulary, and lets
        null or unseen values be scored like any other.
        """
        features_df = df.withColumns(dict(features))
        hasher = FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
        )
        Pipeline(stages=[hasher, estimator]).fit(
            features_df.where(F.col("split") == TRAIN)
        ).save(self.path)
        self._is_saved = True
        return PipelineModel.load(self.path).transform(features_df)

    def save_table(self, name: str, df: DataFrame) -> DataFrame:
        """Save a model artifact that is too large to fit in memory as Parquet, and return the saved copy."""
        df.write.parquet(f"{self.path}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{self.path}/{name}")

    def report(
        self,
        metric: str,
        num_test_rows: int,
        score: float | None,
        baseline: float | None,
    ) -> None:
        """Log the test and baseline scores, and publish both with the saved model's path."""
        log.info(
            "%s: %s %s on %d held-out rows, baseline %s",
            self.name,
            metric,
            score,
            num_test_rows,
            baseline,
        )
        self.scores.replace(
            self.scores.spark.range(1, numPartitions=1).select(
                F.lit(self.path if self._is_saved else None)
                .cast("string")
                .alias("model_path"),
                F.lit(metric).alias("metric"),
                F.lit(num_test_rows).cast("bigint").alias("test_rows"),
                F.lit(score).cast("double").alias("score"),
                F.lit(baseline).cast("double").alias("baseline"),
            )
        )

    def report_error(
        self, scored: DataFrame, label_col: str, prediction_col: str, median: float
    ) -> None:
        """Report the test mean absolute error against a baseline that always predicts the training ``median``."""
        errors = (
            F.avg(F.abs(F.col(label_col) - prediction))
            for prediction in (F.col(prediction_col), F.lit(median))
        )
        self.report(
            "mean absolute error",
            *scored.where(F.col("split") == TEST).agg(F.count("*"), *errors).first(),
        )


def training_median(df: DataFrame, label_col: str) -> float | None:
    """Return the approximate median training label, or None if there are no training rows."""
    return (
        df.where(F.col("split") == TRAIN)
        .agg(F.percentile_approx(label_col, 0.5))
        .first()[0]
    )


def robust_weight(df: DataFrame, label_col: str, median: float) -> Column:
    """Return Huber weights for one reweighted least squares step, starting from the training ``median``.

    Rows up to the 90th percentile of absolute training residuals get full weight. The rest are downweighted
    so that their influence does not grow with the residual.
    """
    abs_residual = F.abs(F.col(label_col) - median)
    (threshold,) = (
        df.where(F.col("split") == TRAIN)
        .agg(F.percentile_approx(abs_residual, 0.9))
        .first()
    )
    return F.when(abs_residual > threshold, threshold / abs_residual).otherwise(1.0)
