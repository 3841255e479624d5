"""Tests for job tables, receivables, ledgers and audits, with hand-computed expected values. All names are synthetic."""

from datetime import date, datetime

import pytest
from tests.plans.rows import (
    make_job_dates_document,
    make_document,
    make_job_detail_document,
    job,
    ledger_entry,
    make_active_row,
    march,
    make_posting,
    make_app_record,
    make_sheet_lines,
    make_participant_document,
    make_vendor_invoice_rows,
)

SUNDAY = datetime(2025, 10, 12)
AFTER_SUNDAY = datetime(2025, 10, 12, 0, 0, 1)


def budget(record_id, cost_code="01-100", **overrides):
    defaults = {
        "job": "J",
        "cost_code": cost_code,
        "extra": "",
        "estimate": 50,
        "deleted": False,
    }
    return make_app_record("job_cost_code", record_id, **(defaults | overrides))


def test_cost_code_master_and_remaining_budget(given):
    excluded_records = [
        budget("c", "01-000"),
        budget("d", extra="99-FCA"),
        budget("e", extra=None),
        budget("f", deleted=True),
    ]
    run = given(
        app_records=[
            budget("a"),
            budget("b"),
            budget("g", job=None),
            budget("h", job=None),
            *excluded_records,
        ],
        job_cost_txn=[
            make_posting("J", "AP cost", march(1), 30),
            make_posting("J", "JC cost", march(1), 4, cost_code="02-200"),
        ],
        ap_history=[
            *make_vendor_invoice_rows("J", march(1), 7),
            *make_vendor_invoice_rows("J", march(1), 9, posted=1),
        ],
    )
    actual = run("cost_code_master", "record_id jc_key")
    assert actual == [("a", "J-01-100"), ("b", "J-01-100"), ("g", None), ("h", None)]
    actual = run("cost_code_budget_vs_actual")
    assert actual == [
        ("J", "01-100", True, 100, 30, 7, 63),
        ("J", "02-200", False, 0, 4, 0, -4),
    ]
    assert run("duplicate_key_check") == [("cost_code_master", "J-01-100", 2)]


def test_sunday_snapshot_validity_bounds_are_inclusive(given):
    run = given(
        ap_history=[
            *make_vendor_invoice_rows(
                "ended", march(1), 1, valid_to=SUNDAY, active=False
            ),
            *make_vendor_invoice_rows("began", march(1), 2, valid_from=SUNDAY),
            *make_vendor_invoice_rows("later", march(1), 3, valid_from=AFTER_SUNDAY),
            *make_vendor_invoice_rows("posted", march(1), 4, posted=1),
        ]
    )
    assert run("vendor_invoice_cost_last_sunday", "job amount") == [
        ("began", 2),
        ("ended", 1),
    ]


def test_job_status_determines_reporting_date(given):
    job_dates = {
        "actual_start_date": march(1),
        "revised_start_date": march(2),
        "revised_comp_date": march(9),
    }
    run = given(
        job_master=[
            job("a", **job_dates, revised_contract_amount=0, size=10_000),
            job(
                "b",
                **job_dates,
                job_complete="1",
                revised_contract_amount=10_000,
                co_request_contract_changes=1,
            ),
            job("c", **job_dates, status="Closed", actual_complete_date=march(8)),
            job("d", status="Unstarted"),
            job("erased", active=False),
        ]
    )
    assert run(
        "current_jobs",
        "job report_status new_date production_cycle total_contract size_group",
    ) == [
        ("a", "WIP", march(2), 7, 10_000, "0-10K"),
        ("b", "Complete", march(9), 7, 10_001, "10-25K"),
        ("c", "Closed", march(8), 7, None, "100K+"),
        ("d", "Unstarted", None, None, None, "100K+"),
    ]


def test_cost_on_closed_jobs_only_counts_postings_made_while_closed(given):
    closed_version = job(
        "J",
        status="Closed",
        active=False,
        valid_from=datetime(2025, 3, 5),
        valid_to=datetime(2025, 3, 8, 12),
    )
    run = given(
        job_master=[
            closed_version,
            job("J", valid_from=datetime(2025, 3, 8, 12, 0, 1)),
        ],
        job_cost_txn=[
            make_posting("J", "AP cost", march(1), day, date_stamp=march(day))
            for day in (4, 5, 8, 9)
        ],
    )
    assert run("cost_on_closed_jobs") == [("ALDER", "J", march(5), march(8), 2, 13)]


def test_ops_jobs_join_to_accounting_on_exact_job_number(given):
    run = given(
        job_master=[job("A", estimator="a. ash"), job("B", active=False)],
        ops_feed=[
            *(
                make_job_detail_document(job_id, job_number)
                for job_id, job_number in enumerate(["A", "A ", "B", None])
            ),
            make_participant_document(0, "Estimator", "Ann Ash"),
            make_participant_document(2, "Estimator", "Bo Birch"),
        ],
    )
    assert run("job_leads", "job_id job_number") == [(1, "A "), (2, "B"), (3, None)]
    assert run("participant_name_comparison", "job_number ops_estimator estimator") == [
        ("A", "Ann Ash", "a. ash"),
        ("B", "Bo Birch", None),
    ]


def test_week_over_week_has_one_row_per_job_and_customer_name(given):
    run = given(
        job_master=[
            job("A", jtd_cost=10, active=False, valid_to=SUNDAY),
            job("A", jtd_cost=25, valid_from=AFTER_SUNDAY, ar_customer="C"),
            job("new", valid_from=AFTER_SUNDAY),
        ],
        ar_customer=[
            {"customer": "C", "dbid": dbid, "name": dbid.title()}
            for dbid in ("ALDER", "BIRCH")
        ],
        ops_feed=[
            make_job_detail_document(1, "A", Status="Open"),
            make_job_dates_document(1, "Date Paid", "2025-03-01", "2025-03-02"),
        ],
    )
    assert run(
        "job_week_over_week",
        "job customer_name jtd_cost prev_jtd_cost ops_status date_paid",
    ) == [
        ("A", "Alder", 25, 10, "Open", march(2)),
        ("A", "Birch", 25, 10, "Open", march(2)),
        ("new", None, None, None, None, None),
    ]


def make_receivable(transaction_type, amount, **overrides):
    defaults = {
        "customer": "c",
        "invoice": "i",
        "job": "J",
        "status_type": "s",
        "status_date": march(1),
        "status_seq": 1,
    }
    return make_active_row(
        **(defaults | overrides), transaction_type=transaction_type, amount=amount
    )


@pytest.fixture
def two_companies(given):
    invoice = {"customer_name": "Oak:E", "template_name": "Bill", "bill_addr1": "Oak"}
    summary = {
        "total_job_cost": 300,
        "estimate_gross_profit_percentage_after_woadjustment": 40,
    }
    return given(
        job_master=[job("J")],
        ar_txn=[
            make_receivable("Invoice", 9),
            make_receivable("Cash receipt", -4),
            make_receivable("Invoice", 1, customer=None, invoice="", job=None),
        ],
        ar_activity=[make_receivable("Invoice", 9)],
        ar_customer=[
            {"customer": "c", "dbid": "ALDER", "name": "ACME L.L.C.", "deleted": False}
        ],
        app_records=[
            make_app_record("books_customer", "p", name="Oak", full_name="Oak"),
            make_app_record(
                "books_customer",
                "e",
                name="E",
                full_name="Oak:E",
                parent_id="p",
                job_status="InProgress",
            ),
            make_app_record("books_estimate", "s", customer_id="e", total_amount=1000),
            make_app_record(
                "books_invoice",
                "m",
                **invoice,
                subtotal=100,
                applied_amount=-60,
                txn_date=date(2025, 9, 30),
            ),
            make_app_record(
                "books_invoice",
                "n",
                **invoice,
                subtotal=20,
                txn_date=date(2025, 10, 31),
            ),
        ],
        ops_feed=[
            make_job_detail_document(1, "E", Status="Open", AssociatedJobID=2),
            make_document("accounting_summary", 1, summary),
            make_participant_document(1, "Supervisor", "Sam Spruce"),
            make_job_dates_document(2, "Date Paid", "2025-03-04"),
        ],
    )


def test_books_job_data_combines_billing_estimate_and_progress(two_companies):
    columns = "job status jtd_work_billed mtd_work_billed jtd_payments percent_complete supervisor date_paid"
    assert two_companies("books_job_data", columns) == [
        ("E", "In progress", 120, 20, 60, 0.5, "Sam Spruce", march(4))
    ]
    assert two_companies(
        "job_data_all_companies", "job dbid cost_account_prefix total_contract"
    ) == [
        ("E", None, "99-83", 1000),
        ("J", "ALDER", None, None),
    ]


def test_joining_customers_within_company_drops_cross_company_headers(given):
    invoices = [
        make_receivable("Invoice", 1),
        make_receivable("Invoice", 1, dbid="CEDAR"),
    ]
    customers = [
        {"customer": "c", "dbid": dbid, "name": dbid, "deleted": False}
        for dbid in ("ALDER", "BIRCH")
    ]
    run = given(ar_txn=invoices, ar_activity=invoices, ar_customer=customers)
    assert run("header_join_change_impact") == [("ALDER", 2, 1, 0), ("CEDAR", 2, 0, 1)]


def test_collections_deposits_and_staged_receivables(given):
    receipt_types = ["Check", "not used", "Not Used", None]
    txn_fields = {
        "accounting_date": march(9),
        "credit_account": "99-10-4100.00",
        "amount": 2,
    }
    run = given(
        ar_activity=[
            *(
                make_active_row(cash_receipt_type=receipt_type)
                for receipt_type in receipt_types
            ),
            make_active_row(cash_receipt_type="Cash", deleted=None),
        ],
        ar_txn=[
            make_active_row(**txn_fields),
            make_active_row(**txn_fields),
            make_active_row(),
        ],
        app_records=[
            make_app_record("cash_entry", "a", deposit_id="99-10-77", voided=True),
            make_app_record("cash_entry", "b"),
        ],
    )
    assert run("collections_activity", "cash_receipt_type") == [
        ("Check",),
        ("not used",),
    ]
    assert run("cash_deposit_register", "record_id prefix voided") == [
        ("a", "99-10", True),
        ("b", None, None),
    ]
    assert run("receivable_staging", "year month division account amount") == [
        (2025, 3, "99-10", "4100.00", 4),
        (None, None, None, None, None),
    ]


def test_accounts_are_classified_by_category_then_normal_balance(given):
    accounts = [
        ("Goodwill", "credit", "incomestatement"),
        ("goodwill", "debit", "balancesheet"),
        ("Tools", "debit", "incomestatement"),
        ("Tools", "credit", "incomestatement"),
        (None, "debit", "balancesheet"),
    ]
    entries = [
        ledger_entry(
            SUNDAY,
            1,
            account_no=str(account_no),
            category=category,
            normal_balance=normal_balance,
            account_type=account_type,
        )
        for account_no, (category, normal_balance, account_type) in enumerate(accounts)
    ]
    classifications = given(ledger_entry=entries)(
        "account_classification", "account_no classification"
    )
    assert [name for _, name in classifications] == [
        "Asset",
        "Asset",
        "Expense",
        "Liability",
        None,
    ]


def test_project_totals_count_entries_with_null_amount(given):
    amounts = [("Cash", 5), ("Cash", None), ("Rent", 2)]
    project = {"project_id": "P", "item_id": "i"}
    entries = [
        ledger_entry(SUNDAY, amount, account_title=title, **project)
        for title, amount in amounts
    ]
    run = given(ledger_entry=[*entries, ledger_entry(SUNDAY, 9)])
    assert run("project_account_totals", "account_title amount entry_count") == [
        ("Cash", 5, 2),
        ("Rent", 2, 1),
    ]
    assert run("project_item_totals") == [("P", "i", 7, 3)]


def test_gl_reports_for_monitored_and_other_accounts(given):
    def make_gl_line(row_id, account, accounting_date, **overrides):
        defaults = {
            "row_id": row_id,
            "job": "J",
            "batch": "b",
            "run_number": 1,
            "debit": 5,
            "credit": -1,
        }
        return make_active_row(
            **(defaults | overrides),
            account=f"99-10-{account}.00",
            accounting_date=accounting_date,
        )

    run = given(
        gl_txn=[
            make_gl_line(1, 5055, march(1), deleted=True),
            make_gl_line(2, 4400, march(2)),
            make_gl_line(3, 4400, march(31), batch=None),
        ],
        job_master=[job("J", description="old"), job("J", description="new")],
        job_cost_txn=[
            make_posting("J", "AP cost", march(day), 1, batch="b") for day in (3, 7)
        ],
    )
    assert run("gl_single_account_lines", "row_id job_desc transaction_date") == [
        (1, "new", march(7))
    ]
    assert run("gl_other_account_runs", "row_id account_number") == [(2, "4400.00")]
    assert run("gl_company_accounts") == [
        ("99-10-4400.00", "99-10", "4400.00", march(2), march(31), 2, 8)
    ]
    assert run("division_closed_periods") == [
        ("ALDER", "99-10", march(31), date(2025, 2, 28))
    ]


def test_income_is_per_period_in_profit_and_loss_and_cumulative_in_balance_sheet(given):
    income = {"account_type": "incomestatement", "category": "Revenue"}
    run = given(
        ledger_entry=[
            ledger_entry(datetime(2024, 1, 5), 10, category="Goodwill"),
            ledger_entry(datetime(2024, 1, 5), 1),
            ledger_entry(datetime(2024, 1, 5), -10, **income),
            ledger_entry(datetime(2025, 1, 5), -3, **income),
        ]
    )
    lines = run(
        "financial_statements",
        "period_first_day statement level classification category amount year_to_date prior_year_amount",
    )
    assert len(lines) == 13 * 10
    assert (
        date(2024, 12, 1),
        "profit_and_loss",
        "total",
        None,
        None,
        0,
        -10,
        None,
    ) in lines
    assert [line[1:] for line in lines[-10:]] == [
        ("balance_sheet", "category", "Asset", "Goodwill", 10, None, 10),
        ("balance_sheet", "category", "Equity", "Retained Earnings", -13, None, -10),
        ("balance_sheet", "category", None, None, 1, None, 1),
        ("balance_sheet", "classification", "Asset", None, 10, None, 10),
        ("balance_sheet", "classification", "Equity", None, -13, None, -10),
        ("balance_sheet", "classification", None, None, 1, None, 1),
        ("balance_sheet", "total", None, None, -2, None, 1),
        ("profit_and_loss", "category", "Revenue", "Revenue", -3, -3, -10),
        ("profit_and_loss", "classification", "Revenue", None, -3, -3, -10),
        ("profit_and_loss", "total", None, None, -3, -3, -10),
    ]


def test_invoice_audit_reports_first_matching_finding(given):
    def make_ar_invoice(invoice, amount=5):
        return make_receivable(
            "Invoice", amount, invoice=invoice, accounting_date=march(1)
        )

    def make_billing(invoice, day=1, batch="b"):
        return make_posting(
            "J",
            "Work billed",
            march(day),
            5,
            invoice=invoice,
            batch=batch,
            credit_account="99-10-4100.00",
        )

    run = given(
        ar_txn=[
            make_ar_invoice("1"),
            make_ar_invoice("3", 6),
            make_ar_invoice("4"),
            make_ar_invoice("5"),
            make_ar_invoice(None),
        ],
        job_cost_txn=[
            make_billing("2"),
            make_billing("3"),
            make_billing("4", day=2),
            make_billing("5", batch=None),
            make_billing(None),
        ],
        gl_txn=[
            make_active_row(
                job="J", batch=batch, account="99-10-4100.00", accounting_date=march(1)
            )
            for batch in ("b", None)
        ],
    )
    assert run("invoice_posting_audit", "invoice lines_not_in_ledger finding") == [
        ("1", 0, "not in job cost"),
        ("2", 0, "not in receivables"),
        ("3", 0, "amount differs"),
        ("4", 1, "date differs"),
        ("5", 1, "not in ledger"),
        (None, 0, "agrees"),
    ]


def test_orphan_reference_audit_reports_first_matching_cause(given):
    master_rows = [
        job("fine"),
        job("old", active=False),
        job("old", dbid="BIRCH"),
        job("away", dbid="BIRCH"),
        job("É"),
    ]
    run = given(
        job_master=master_rows,
        job_cost_txn=[
            make_posting(key, "AP cost", march(1), 2)
            for key in ("fine", "old", "old", "away", "é", "", None)
        ],
        gl_txn=[make_active_row(job="fine ", credit=-3)],
        ar_txn=[make_active_row(customer="c")],
        ar_customer=[{"customer": "c", "dbid": "ALDER", "deleted": None}],
    )
    assert run("orphan_reference_audit", "link key_value cause row_count amount") == [
        ("ar_txn.customer", "c", "retired", 1, 0),
        ("gl_txn.job", "fine ", "unknown", 1, -3),
        ("job_cost_txn.job", "away", "other company", 1, 2),
        ("job_cost_txn.job", "old", "retired", 2, 4),
        ("job_cost_txn.job", "é", "case differs", 1, 2),
    ]


def test_wages_are_reconciled_with_posted_labour_by_job_and_month(given):
    wages_by_job = {"25-01-00001": 80, "25-01-00002": 80, "25-01-00003": 80}
    posted_cost_by_job = {"25-01-00001": 80, "25-01-00002": 70, "25-01-00004": 5}
    lines = (
        f"Z1,A,2025-03-06,REG,8,10,{amount},99-10F/L10/{job_number}.,"
        for job_number, amount in wages_by_job.items()
    )
    run = given(
        sheet_lines=make_sheet_lines("payroll", "march.csv", *lines),
        job_cost_txn=[
            make_posting(job_number, "PR cost", march(31), amount)
            for job_number, amount in posted_cost_by_job.items()
        ],
    )
    assert run("payroll_job_cost_reconciliation", "job_payroll job_jc variance") == [
        ("25-01-00001", "25-01-00001", 0),
        ("25-01-00002", "25-01-00002", 10),
        ("25-01-00003", None, 80),
        (None, "25-01-00004", -5),
    ]


def test_loads_only_latest_dated_wip_sheet_with_jobs(given):
    run = given(
        sheet_lines=[
            *make_sheet_lines("wip", "2025-03-01.csv", "old,,1,,,,,,"),
            *make_sheet_lines(
                "wip",
                "2025-03-08.csv",
                "J,,#REF!,,,,,,",
                "J,,2,,,,,,",
                ",,3,,,,,,",
                "short,",
            ),
            *make_sheet_lines("wip", "2025-03-15.csv", ",,4,,,,,,"),
            *make_sheet_lines("wip", "latest.csv", "undated,,5,,,,,,"),
        ]
    )
    assert run("books_wip_sheet", "file_date job contract") == [
        (march(8), "J", 2),
        (march(8), "J", None),
    ]


def test_expense_fans_out_to_one_row_per_allocation(given):
    run = given(
        app_records=[
            make_app_record("expense_report", "r", approval_status_name="Approved"),
            make_app_record(
                "expense_entry",
                "e1",
                report_id="r",
                approved_amount=9,
                org_unit_2="(25-01-00001) Roof",
            ),
            make_app_record("expense_entry", "e2", report_id="lost"),
            make_app_record("itemization", "i", expense_entry_id="e1"),
            *(
                make_app_record("allocation", allocation_id, itemization_id="i")
                for allocation_id in ("a1", "a2")
            ),
        ]
    )
    assert run(
        "expense_allocations",
        "entry_id allocation_id approved_amount job_number approval_status_name",
    ) == [
        ("e1", "a1", 9, "25-01-00001", "Approved"),
        ("e1", "a2", 9, "25-01-00001", "Approved"),
        ("e2", None, None, None, None),
    ]


def test_payroll_export_includes_inactive_projects_for_sixty_days(given):
    project_states = {
        "a": ("ACTIVE", 1),
        "b": ("inactive", 16),
        "c": ("inactive", 15),
        "d": ("active ", 20),
    }
    projects = [
        make_app_record(
            "project",
            project_id,
            project_id=project_id,
            status=status,
            when_modified=datetime(2025, 8, day),
            deleted=False,
        )
        for project_id, (status, day) in project_states.items()
    ]
    assert given(app_records=projects)(
        "payroll_project_export", "project_id status"
    ) == [
        ("a.", "ACTIVE"),
        ("b.", "inactive"),
    ]
