"""Tests for the tables and files that jobs write for downstream consumers, in addition to the rows they return."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tallybeam.plans.books.sheets import books_aging_sheet
from tallybeam.plans.exports.lookups import (
    procurement_cost_code_export,
    procurement_job_export,
)
from tests.frames import collect_sorted_tuples
from tests.plans.rows import job, make_sheet_lines


def test_loads_latest_sheet_with_jobs_and_quarantines_malformed_lines(
    spark, sources, settings, warehouse
):
    lines = [
        *make_sheet_lines("aging", "2025-10-03 a.csv", "Old,J0,,,,,,1"),
        *make_sheet_lines(
            "aging",
            "2025-10-10 a.csv",
            ",J1,,,,,,1",
            "Acme,,,,,,,",
            "Lost,too short",
            ",J2,,,,,,2",
        ),
        *make_sheet_lines("aging", "2025-10-10 b.csv", ",J3,,,,,,3"),
        *make_sheet_lines("aging", "2025-10-17 a.csv", "Empty,,,,,,,"),
    ]
    aging_df = books_aging_sheet(spark, sources(sheet_lines=lines), settings)
    assert collect_sorted_tuples(aging_df, "job", "client_name") == [
        ("J1", None),
        ("J2", "Acme"),
        ("J3", None),
    ]
    assert collect_sorted_tuples(
        warehouse.table("rejected/aging").read(), "file_name", "line_no"
    ) == [("2025-10-10 a.csv", 3)]


def test_procurement_export_writes_csv_with_target_headers(
    spark, sources, settings, warehouse
):
    procurement_job_export(
        spark, sources(job_master=[job("J", description='Roof, "flat"')]), settings
    )
    (path,) = Path(warehouse.path("exports/procurement/jobs")).glob("*.csv")
    (row,) = csv.DictReader(path.read_text().splitlines())
    assert (row["Name"], row["Active"], row["External Ref Num"]) == (
        'Roof, "flat" (J)',
        "true",
        "J",
    )
    assert "version_id" not in row


EXPORTS = {
    "crm_job_details": ["crm/job_details"],
    "crm_job_attributes": ["crm/job_attributes"],
    "crm_external_participants": ["crm/external_participants"],
    "crm_companies": ["crm/companies"],
    "crm_company_contacts": ["crm/company_contacts"],
    "crm_individuals": ["crm/individuals"],
    "crm_locations_providers": ["crm/locations", "crm/providers"],
    "internal_participants": ["crm/internal_participants"],
    "ops_invoices": ["crm/invoices"],
    "ops_invoice_lines": ["crm/invoice_lines"],
    "procurement_job_export": ["procurement/jobs"],
    "procurement_cost_code_export": ["procurement/cost_codes"],
    "payroll_project_export": ["payroll/projects"],
}


def count_csv_rows(path):
    if path.suffix == ".parquet":
        return pq.read_metadata(path).num_rows
    with path.open(newline="", encoding="utf-8") as csv_file:
        return len(list(csv.DictReader(csv_file)))
