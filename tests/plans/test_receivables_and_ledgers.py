from datetime import date, datetime

from pyspark.sql import functions as F

from tallybeam.plans.job_cost.postings import read_postings
from tallybeam.plans.ledger.balances import ledger_balances, retained_earnings
from tallybeam.plans.ledger.general import last_closed_period
from tallybeam.plans.ledger.reconciliation import (
    gl_job_cost_reconciliation,
    job_gl_metrics,
)
from tallybeam.plans.receivables.aging import receivable_aging
from tests.frames import collect_sorted_tuples
from tests.plans.rows import job, ledger_entry, make_active_row

RECEIVABLE_DEFAULTS = {
    "customer": "c1",
    "invoice": "i1",
    "job": "J",
    "status_type": "Invoice",
    "status_date": date(2025, 1, 1),
    "status_seq": 1,
}


def test_aging_counts_transaction_once_per_combination_of_join_matches(spark, sources):
    source_dir = sources(
        ar_txn=[
            make_active_row(
                **RECEIVABLE_DEFAULTS,
                transaction_type="Issued invoice",
                amount=10,
                accounting_date=date(2025, 1, 2)
            )
        ],
        ar_activity=[
            make_active_row(**RECEIVABLE_DEFAULTS, activity_type="Issued invoice")
            for _ in range(3)
        ],
        ar_customer=[
            make_active_row(customer="c1", name="Same"),
            make_active_row(customer="c1", name="Same", dbid="BIRCH"),
        ],
        job_master=[job("J")],
    )
    aging_df = receivable_aging(spark, source_dir)
    assert collect_sorted_tuples(
        aging_df, "issued_amount", "issued_date", "receipt_amount"
    ) == [(60, date(2025, 1, 2), None)]


def test_balances_carry_forward_through_empty_months_except_for_income_accounts(
    spark, sources
):
    income = {"account_no": "400", "account_type": "incomestatement"}
    source_dir = sources(
        ledger_entry=[
            ledger_entry(datetime(2024, 12, 31, 23, 59), 100),
            ledger_entry(datetime(2025, 2, 1), -30),
            ledger_entry(datetime(2024, 12, 5), 7, **income),
            ledger_entry(datetime(2025, 1, 5), 1, **income),
        ]
    )
    columns = (
        "account_no",
        "period_index",
        "beginning_amount",
        "net_amount",
        "ending_amount",
    )
    assert collect_sorted_tuples(ledger_balances(spark, source_dir), *columns) == [
        ("100", 1, 0, 100, 100),
        ("100", 2, 100, 0, 100),
        ("100", 3, 100, -30, 70),
        ("400", 1, 0, 7, 0),
        ("400", 2, 0, 1, 0),
        ("400", 3, 0, 0, 0),
    ]
    assert collect_sorted_tuples(retained_earnings(spark, source_dir), "amount") == [
        (7,),
        (8,),
        (8,),
    ]


def test_total_variance_equals_difference_between_ledgers(spark, sample_dir):
    def sum_column(df, column):
        return df.agg(F.sum(column)).first()[0]

    expected_variance = sum_column(
        read_postings(spark, sample_dir), "amount"
    ) + sum_column(job_gl_metrics(spark, sample_dir), "balance")
    assert (
        sum_column(gl_job_cost_reconciliation(spark, sample_dir), "variance")
        == expected_variance
    )


def test_last_closed_period_is_null_without_accruals(spark, sources):
    assert collect_sorted_tuples(last_closed_period(spark, sources())) == [(None, None)]
