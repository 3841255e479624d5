"""Test the revenue ledger's intermediate tables and related reports against hand-calculated results."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from tallybeam.plans.revenue.audit import revenue_restatement
from tests.plans.rows import (
    job,
    make_active_row,
    march,
    make_posting,
    make_vendor_invoice_rows,
)

HALF = Decimal("0.5")
OPEN_END_TIMESTAMP = datetime(9999, 12, 31, 23, 59, 59)
APRIL = date(2025, 4, 1)


@pytest.fixture
def one_job(given):
    """Set up a job with March events (cost, size of 600, change of 400, cost, unposted cost) and an April billing."""
    job_fields = {
        "size": 600,
        "estimated_start_date": march(2),
        "date_stamp": datetime(2025, 1, 1, 0, 0, 7, 900_000),
    }
    return given(
        job_master=[job("J", estimated_cost_override=HALF, **job_fields)],
        job_cost_txn=[
            make_posting("J", "AP cost", march(1), 50),
            make_posting("J", "Scheduled value", march(3), 150),
            make_posting("J", "Aprvd schdl val chng", march(3), 250),
            make_posting("J", "Scheduled value", march(9), 0),
            make_posting("J", "PR cost", march(4), 100),
            make_posting(
                "J", "Work billed", APRIL, 500, credit_account="99-10-4100.00"
            ),
        ],
        ap_history=make_vendor_invoice_rows("J", march(5), 30),
    )


def test_contract_events_aggregate_per_second_and_skip_zero_changes(one_job):
    assert one_job("contract_events", "event_date event_type seconds amount") == [
        (march(2), "Size", 7, 600),
        (march(3), "Contract Value", 32400, 400),
        (APRIL, "Work Billed", 7, 0),
    ]


def test_daily_timeline_tracks_size_separately_from_contract_changes(one_job):
    assert one_job(
        "contract_timeline_daily",
        "start_date end_date contract_value estimated_cost opening_value",
    ) == [
        (march(2), march(2), 600, 300, 600),
        (march(3), march(31), 400, 200, 600),
        (APRIL, date.max, 400, 200, 400),
    ]


def test_contract_event_appears_once_per_active_cost_source(one_job):
    assert one_job(
        "cost_contract_asof",
        "accounting_date cost_source cost_amount contract_value cost_rate",
    ) == [
        (march(1), "job_cost", 50, None, None),
        (march(2), "job_cost", 0, 600, HALF),
        (march(3), "job_cost", 0, 1000, HALF),
        (march(4), "job_cost", 100, 1000, HALF),
        (march(5), "unposted", 30, 1000, HALF),
        (APRIL, "job_cost", 0, 1000, HALF),
        (APRIL, "unposted", 0, 1000, HALF),
    ]


def test_cost_before_first_contract_falls_back_to_latest_contract(one_job):
    assert one_job(
        "job_to_date_cost", "accounting_date contract_value estimated_cost jtd_cost"
    )[:5] == [
        (march(1), 1000, 500, 50),
        (march(2), 600, 300, 50),
        (march(3), 1000, 500, 50),
        (march(4), 1000, 500, 150),
        (march(5), 1000, 500, 180),
    ]


def test_job_moves_from_underbilled_to_overbilled(one_job):
    assert one_job(
        "over_under_billing",
        "month_start jtd_revenue month_revenue overbilled underbilled",
    ) == [
        (march(1), 360, 360, 0, 360),
        (APRIL, 360, 0, 140, 0),
    ]
    assert one_job("earned_vs_booked_revenue") == [
        ("J", march(1), 360, 0, 360),
        ("J", APRIL, 360, 500, -140),
    ]


def test_billings_with_same_timestamp_share_running_total(given):
    days = [march(1), march(1), march(5), None]
    run = given(
        job_cost_txn=[
            make_posting("J", "Work billed", day, 10, row_id=n)
            for n, day in enumerate(days)
        ]
    )
    assert run("billed_timeline", "row_id running_billed end_at") == [
        (0, 20, datetime(2025, 2, 28, 23, 59)),
        (1, 20, datetime(2025, 3, 4, 23, 59)),
        (2, 30, None),
        (3, 40, OPEN_END_TIMESTAMP),
    ]


def test_percent_overrides_are_preserved_as_entered(given):
    run = given(
        job_cost_txn=[
            make_posting("J", "Percent complete", march(1), "1.5", date_stamp=march(2)),
            make_posting(
                "J",
                "Percent complete",
                march(8),
                0,
                date_stamp=march(9),
                time_stamp="25:00:00",
            ),
        ]
    )
    assert run(
        "percent_override_timeline", "start_date end_at percent_override entered_at"
    ) == [
        (
            march(1),
            datetime(2025, 3, 7, 23, 59),
            Decimal("1.5"),
            datetime(2025, 3, 2, 9),
        ),
        (march(8), OPEN_END_TIMESTAMP, 0, None),
    ]


def test_sized_jobs_without_net_billings_to_date_are_unbilled(given):
    size_fields = {"size": 100, "estimated_start_date": march(1)}
    billings = [
        ("billed", march(2), 5),
        ("reversed", march(2), 5),
        ("reversed", march(3), -5),
        ("later", date.max, 5),
    ]
    run = given(
        job_master=[
            *(
                job(name, **size_fields)
                for name in ("never", "billed", "reversed", "later")
            ),
            job("unsized"),
        ],
        job_cost_txn=[
            make_posting(name, "Work billed", day, amount)
            for name, day, amount in billings
        ],
    )
    assert run("sized_unbilled_jobs") == [("later",), ("never",), ("reversed",)]


def test_receivables_add_only_revenue_without_a_job(given):
    revenue_account = {"credit_account": "99-10-4100.00"}
    run = given(
        job_cost_txn=[
            make_posting("J", "Work billed", march(1), 5, **revenue_account)
            for _ in range(2)
        ],
        ar_txn=[
            make_active_row(amount=7, **revenue_account),
            make_active_row(job="", amount=8, **revenue_account),
            make_active_row(credit_account="99-10-4101.00"),
        ],
    )
    assert run("recognised_revenue_by_source", "source division job amount") == [
        ("AR", "99-10", None, 7),
        ("JC", "99-10", "J", 10),
    ]


def test_audit_trail_records_each_operator_and_deciding_rule(given):
    def make_operator_posting(txn_type, day, amount, operator):
        return make_posting(
            "25-02-1",
            txn_type,
            march(day),
            amount,
            date_stamp=march(9),
            operator_stamp=operator,
        )

    created_at = datetime(2025, 1, 1, 8, 0, 7)
    entered_at = datetime(2025, 3, 9, 9)
    job_fields = {
        "size": 100,
        "estimated_start_date": march(1),
        "revised_comp_date": march(6),
    }
    run = given(
        job_master=[
            job(
                "25-02-1",
                estimated_cost_override=HALF,
                date_stamp=created_at.replace(microsecond=5),
                **job_fields,
            ),
            job("bare", actual_complete_date=march(1)),
        ],
        job_cost_txn=[
            *(
                make_operator_posting("AP cost", 2, 10, operator)
                for operator in ("AB", "AB", "ab")
            ),
            make_operator_posting("Committed cost", 3, 1, "CD"),
        ],
        ap_history=make_vendor_invoice_rows("25-02-1", march(4), 20),
    )
    columns = "job action_number event_type operator_stamp entered_at posting_count deciding_rule past_14_days"
    assert run("revenue_audit_trail", columns) == [
        ("25-02-1", 1, "Size", None, created_at, 0, "ratio", 0),
        ("25-02-1", 2, "AP cost", "AB", entered_at, 2, "ratio", 0),
        ("25-02-1", 2, "AP cost", "ab", entered_at, 1, "ratio", 0),
        ("25-02-1", 3, "Unposted", None, None, 0, "cost reached", 0),
        # The event appears once for each of the two cost sources, and both rows link to all postings.
        *(
            (
                "25-02-1",
                action_number,
                "Little Rule non 04",
                operator,
                entered_at,
                posting_count,
                "14 days",
                1,
            )
            for action_number in (4, 5)
            for operator, posting_count in (("AB", 2), ("CD", 1), ("ab", 1))
        ),
        ("bare", 1, "Complete Date", None, None, 0, "completed", 0),
    ]


def test_late_postings_and_later_edits_restate_closed_months(given):
    cutoff = datetime(2025, 10, 1)
    after_cutoff = datetime(2025, 10, 1, 0, 0, 1)
    job_fields = {
        "estimated_cost_override": HALF,
        "size": 100,
        "estimated_start_date": march(1),
    }
    run = given(
        job_master=[
            job("late", **job_fields),
            job("same", **job_fields),
            job("voided", **job_fields, active=False, valid_to=cutoff),
            job(
                "voided", **job_fields, description="Roof VOID", valid_from=after_cutoff
            ),
        ],
        job_cost_txn=[
            make_posting("late", "AP cost", march(2), 10, synced=after_cutoff),
            make_posting("late", "AP cost", APRIL, 5, synced=after_cutoff),
            make_posting("same", "AP cost", march(2), 10, synced=cutoff),
            make_posting("same", "AP cost", date(2025, 10, 2), 10, synced=after_cutoff),
            make_posting("voided", "AP cost", march(2), 10),
        ],
    )
    assert run(
        "revenue_restatement",
        "job month_start change reported_jtd_cost restated_jtd_cost revenue_change",
    ) == [
        ("late", march(1), "changed", 0, 10, 20),
        ("late", APRIL, "added", None, 15, 30),
        ("voided", march(1), "removed", 10, None, -20),
    ]


def test_close_date_must_be_month_end(settings):
    assert settings.last_close == date(2025, 9, 30)
    with pytest.raises(ValueError, match="last day of a month"):
        replace(settings, close=date(2025, 9, 29))
