from datetime import date
from statistics import mean, median

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tallybeam.models.jobs import cost_rate_model, rebuild_conversion_model
from tallybeam.models.payments import (
    days_to_pay_model,
    get_issued_invoices,
    predict_days_to_pay,
)
from tallybeam.models.training import ModelRun
from tallybeam.sources.tables import read_source
from tests.frames import collect_sorted_tuples
from tests.plans.rows import job, make_active_row

PREDICTION_COLUMNS = {
    cost_rate_model: "predicted_rate",
    rebuild_conversion_model: "probability",
    days_to_pay_model: "predicted_days",
}


@pytest.mark.parametrize(
    ("model", "name", "actual", "limit"),
    [
        (cost_rate_model, "cost_rate", "actual_rate", 0.8),
        (days_to_pay_model, "days_to_pay", "actual_days", 0.85),
    ],
)
def test_regression_models_beat_median_baseline_on_test_set(
    spark, large_sample_dir, settings, warehouse, model, name, actual, limit
):
    rows = model(spark, large_sample_dir, settings).collect()
    train_median = median(row[actual] for row in rows if row["split"] == "train")
    test_rows = [row for row in rows if row["split"] == "test"]
    model_mae = mean(
        abs(row[actual] - row[PREDICTION_COLUMNS[model]]) for row in test_rows
    )
    baseline_mae = mean(abs(row[actual] - train_median) for row in test_rows)
    assert model_mae <= limit * baseline_mae

    metrics = warehouse.table(f"models/{name}/scores").read().first()
    assert (metrics.test_rows, metrics.score, metrics.baseline) == pytest.approx(
        (len(test_rows), model_mae, baseline_mae), rel=0.01
    )
    assert PipelineModel.load(metrics.model_path).stages


def test_conversion_model_auc_beats_random_baseline(
    spark, large_sample_dir, settings, warehouse
):
    test_rows = (
        rebuild_conversion_model(spark, large_sample_dir, settings)
        .where("split = 'test'")
        .collect()
    )
    positive_scores, negative_scores = (
        [row.probability for row in test_rows if row.converted == label]
        for label in (1, 0)
    )
    auc = mean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert auc >= 0.6
    assert warehouse.table(
        "models/rebuild_conversion/scores"
    ).read().first().score == pytest.approx(auc)


def make_paid_invoice_rows(year):
    invoice = {"customer": "c", "invoice": "i", "amount": 5}
    return [
        make_active_row(
            **invoice, transaction_type="Invoice", accounting_date=date(year, 1, 1)
        ),
        make_active_row(
            **invoice,
            transaction_type="Cash receipt",
            accounting_date=date(year, 1, 11),
        ),
        make_active_row(
            **invoice, transaction_type="Cash receipt", accounting_date=date(year, 3, 1)
        ),
    ]


@pytest.mark.parametrize(
    ("year", "expected"), [(2025, [0.5, 0.5, 30]), (2023, [0.25, 0.5, 10])]
)
def test_models_handle_zero_or_one_training_row(spark, sources, year, expected):
    closed_job = job(
        f"{year % 100}-02-10000",
        job_type="02",
        status="Closed",
        revised_contract_amount=100,
        jtd_cost=25,
    )
    source_dir = sources(job_master=[closed_job], ar_txn=make_paid_invoice_rows(year))
    assert [
        model(spark, source_dir).first()[column]
        for model, column in PREDICTION_COLUMNS.items()
    ] == pytest.approx(expected)


def test_extreme_labels_are_not_clipped_to_fixed_bounds(spark, sources):
    overrun_job = job(
        "23-02-10000", status="Closed", revised_contract_amount=100, jtd_cost=700
    )
    invoice, receipt, _ = make_paid_invoice_rows(2023)
    source_dir = sources(
        job_master=[overrun_job],
        ar_txn=[invoice, {**receipt, "accounting_date": date(2022, 12, 24)}],
    )
    assert cost_rate_model(spark, source_dir).first().predicted_rate == pytest.approx(7)
    assert days_to_pay_model(spark, source_dir).first().predicted_days == pytest.approx(
        -8
    )


def test_cost_rate_model_is_robust_to_outlier(spark, sources):
    costs = [*range(40, 60), 1_000_000]
    jobs = [
        job(
            f"23-02-{cost}", status="Closed", revised_contract_amount=100, jtd_cost=cost
        )
        for cost in costs
    ]
    assert cost_rate_model(
        spark, sources(job_master=jobs)
    ).first().predicted_rate == pytest.approx(0.5, abs=0.02)


def test_held_out_labels_do_not_leak_into_predictions(spark, sample_dir, warehouse):
    invoices_df = get_issued_invoices(read_source(spark, sample_dir, "ar_txn"), 2025)
    perturbed_df = invoices_df.withColumn(
        "actual_days",
        F.when(F.col("split") == "test", 999).otherwise(F.col("actual_days")),
    )
    original_predictions, perturbed_predictions = (
        [
            days
            for (days,) in collect_sorted_tuples(
                predict_days_to_pay(df, ModelRun(warehouse, "trial")), "predicted_days"
            )
        ]
        for df in (invoices_df, perturbed_df)
    )
    assert original_predictions == pytest.approx(perturbed_predictions)
