"""Models that predict job cost rates and the conversion of emergency jobs to rebuilds."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions import indicator
from tallybeam.functions.codes import job_year
from tallybeam.functions.money import share
from tallybeam.models.training import (
    SCORE,
    TEST,
    TRAIN,
    ModelRun,
    lacks_amount,
    log_amount,
    robust_weight,
    training_median,
)
from tallybeam.plans.jobs.master import (
    CONVERTED,
    EMERGENCY_TYPE,
    read_active_jobs,
    with_rebuild_matching,
)
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.storage.scratch import materialize
from tallybeam.storage.warehouse import Warehouse

# Fallback predictions for when there is not enough training data.
_DEFAULT_RATE = 0.5
_DEFAULT_PROBABILITY = 0.5


def _split_by_year(settings: Settings) -> Column:
    """Assign the train/test split, holding out jobs from the current and previous year."""
    last_training_year = f"{(settings.as_of.year - 2) % 100:02d}"
    return F.when(job_year("job") <= last_training_year, TRAIN).otherwise(TEST)


def _features(*categorical_columns: str) -> dict[str, Column]:
    contract_value = F.coalesce("total_contract", "size")
    return {
        **{name: F.col(name) for name in ("dbid", *categorical_columns)},
        "log_value": log_amount(contract_value),
        "lacks_value": lacks_amount(contract_value),
    }


def predict_cost_rates(jobs: DataFrame, run: ModelRun, settings: Settings) -> DataFrame:
    """Predict the final cost-to-contract ratio with ridge regression on job type, company and contract value.

    A nominal contract value can produce a ratio in the thousands, so a robust loss is used.
    """
    is_final = (F.col("report_status") == "Closed") & (F.col("total_contract") > 0)
    actual_rate = F.when(is_final, share("jtd_cost", "total_contract"))
    dataset = jobs.select(
        "version_id",
        "dbid",
        "job",
        "job_type_number",
        "size",
        "total_contract",
        F.when(actual_rate.isNull(), SCORE)
        .otherwise(_split_by_year(settings))
        .alias("split"),
        actual_rate.alias("actual_rate"),
    )
    median = training_median(dataset, "actual_rate")
    if median is None:
        scored = dataset.withColumn("prediction", F.lit(_DEFAULT_RATE))
        median = _DEFAULT_RATE
    else:
        weighted = dataset.withColumn(
            "weight", robust_weight(dataset, "actual_rate", median)
        )
        estimator = LinearRegression(
            labelCol="actual_rate", weightCol="weight", solver="normal", regParam=1e-4
        )
        scored = run.fit_and_apply(weighted, _features("job_type_number"), estimator)
    scored = scored.select(
        "version_id",
        "dbid",
        "job",
        "split",
        "actual_rate",
        F.col("prediction").alias("predicted_rate"),
    )
    run.report_error(scored, "actual_rate", "predicted_rate", median)
    return scored


def predict_conversions(
    jobs: DataFrame, run: ModelRun, settings: Settings
) -> DataFrame:
    """Predict rebuild conversion with logistic regression on referral source, company and contract value."""
    dataset = materialize(
        with_rebuild_matching(jobs)
        .where(F.col("job_type") == EMERGENCY_TYPE)
        .select(
            "version_id",
            "dbid",
            "job",
            "referral_source",
            "size",
            "total_contract",
            _split_by_year(settings).alias("split"),
            indicator(F.col("rebuild_conversion") == CONVERTED).alias("converted"),
        )
    )

    def has_both_classes(split: str) -> Column:
        label = F.when(F.col("split") == split, F.col("converted"))
        return F.min(label) < F.max(label)

    can_train, can_evaluate, num_test_rows = dataset.agg(
        has_both_classes(TRAIN),
        has_both_classes(TEST),
        F.count_if(F.col("split") == TEST),
    ).first()
    if can_train:
        estimator = LogisticRegression(labelCol="converted", regParam=0.02, tol=1e-4)
        scored = run.fit_and_apply(dataset, _features("referral_source"), estimator)
        scored = scored.withColumn("probability", vector_to_array("probability")[1])
    else:
        scored = dataset.withColumn("probability", F.lit(_DEFAULT_PROBABILITY))
    scored = scored.select(
        "version_id", "dbid", "job", "split", "converted", "probability"
    )

    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="converted"
    )
    auc = (
        evaluator.evaluate(scored.where(F.col("split") == TEST))
        if can_evaluate
        else None
    )
    run.report("area under the ROC curve", num_test_rows, auc, _DEFAULT_PROBABILITY)
    return scored


def cost_rate_model(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each job's cost rate from closed jobs, as a cross-check on the manually maintained mapping sheets."""
    run = ModelRun(Warehouse(spark, settings), "cost_rate")
    return predict_cost_rates(read_active_jobs(spark, source_dir), run, settings)


def rebuild_conversion_model(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the probability that each emergency job converts to a rebuild."""
    run = ModelRun(Warehouse(spark, settings), "rebuild_conversion")
    return predict_conversions(read_active_jobs(spark, source_dir), run, settings)
