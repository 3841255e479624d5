"""Tests for data products built from the field-operations feed. All documents are synthetic."""

from datetime import datetime

from tests.plans.rows import (
    make_job_dates_document,
    make_document,
    make_job_detail_document,
    march,
)

NEWER_TIMESTAMP = datetime(2025, 2, 1)
SAMPLE_PERSON_NAME = {"FirstName": "ann", "LastName": "o'neil-ash"}


def test_each_accounting_array_uses_latest_non_empty_version(given):
    line_items = [
        {"InvoiceLineItemID": 7, "Rate": "n/a"},
        {"InvoiceLineItemID": 8, "Rate": 2},
    ]
    older_payload = {
        "invoices": [
            {"InvoiceID": 1, "Tax": 3, "DateAdded": "2025-03-01T23:00:00-08:00"}
        ],
        "payments": [{"PaymentID": 4}],
        "job_costings": [
            {"Quantity": 2, "Rate": 2, "Extended": 5, "Date": "2025-02-30"}
        ],
    }
    older_payload["invoices"].append(
        {"InvoiceID": "2", "Tax": 4, "InvoiceLineItems": line_items}
    )
    summary = {"total_estimates": 25_000, "actual_gross_profit_percentage": 12.5}
    run = given(
        ops_feed=[
            make_document("accounting_detail", 1, older_payload),
            make_document(
                "accounting_detail",
                1,
                {"invoices": [], "payments": [{"PaymentID": 5, "Memo": 9}]},
                NEWER_TIMESTAMP,
            ),
            make_document("accounting_summary", 1, summary),
        ]
    )
    assert run("ops_invoices", "invoice_index invoice_id date_added") == [
        (0, 1, march(1)),
        (1, None, None),
    ]
    actual = run(
        "ops_invoice_lines", "invoice_index line_index invoice_line_item_id rate"
    )
    assert actual == [(1, 0, 7, None), (1, 1, 8, 2)]
    assert run("ops_payments", "payment_id memo") == [(5, None)]
    assert run("ops_job_costing", "amount costing_date") == [(5, None)]
    assert run("ops_accounting_summary", "actual_gp_share tax size_group") == [
        (0.125, 7, "10-25K")
    ]


def test_conversion_requires_both_jobs_to_be_won(given):
    jobs = [
        make_job_detail_document(
            1,
            "A",
            Division="Emergency Services",
            Status="Work in Progress",
            AssociatedJobID=2,
        ),
        make_job_detail_document(
            2, "B", Division="Rebuild", Status="Invoice Pending", AssociatedJobID=1
        ),
        make_job_detail_document(
            3, "C", Division="Rebuild", Status="Closed", AssociatedJobID=1
        ),
    ]
    run = given(
        ops_feed=[
            *jobs,
            *(
                make_job_dates_document(job_id, "Date Paid", "2025-03-01")
                for job_id in (1, 2, 3)
            ),
        ]
    )
    assert run(
        "job_conversion",
        "job_number associated_job_number potential_conversion rebuild_conversion",
    ) == [
        ("A", "B", 1, 1),
        ("B", "A", 0, 1),
    ]


def test_external_participants_join_on_position_and_relationship_and_duplicates_fan_out(
    given,
):
    participants = {
        "company_relations": [
            {"RelationshipType": relationship, "CompanyDetails": {"CompanyID": 5}}
            for relationship in "xy"
        ],
        "individual_relations": [
            {
                "RelationshipType": relationship,
                "IndividualDetails": {"PersonName": SAMPLE_PERSON_NAME},
            }
            for relationship in "xz"
        ],
    }
    run = given(ops_feed=[make_document("external_participants", 1, participants)] * 2)
    actual = run(
        "crm_external_participants",
        "relationship_type company_id individual_first_name",
    )
    assert actual == [("x", 5, "ann")] * 4


def test_company_attributes_and_hierarchy_roots(given):
    parent_by_company = {1: 1, 2: 1, 3: 2, 4: 99, 5: 6, 6: 5, 7: 5}
    company_info = {
        "Categories": ["Roofer", "Painter"],
        "MarketingCampaigns": [],
        "ResponsibleRep": {"FirstName": "ann"},
    }
    payloads = (
        {
            "is_active": False,
            "company_info": {"ParentCompanyID": parent_id, **company_info},
        }
        for parent_id in parent_by_company.values()
    )
    run = given(
        ops_feed=[
            make_document("company_detail", company_id, payload)
            for company_id, payload in zip(parent_by_company, payloads)
        ]
    )
    assert (
        run("crm_companies", "is_active category marketing_campaign rep_name")
        == [(False, "Roofer", None, None)] * 7
    )
    assert run("company_hierarchy_roots") == [
        (1, 1, 0, False),
        (2, 1, 1, False),
        (3, 1, 2, False),
        (4, 4, 0, False),
        *((company_id, None, None, True) for company_id in (5, 6, 7)),
    ]


def test_partner_fields_are_null_on_type_mismatch(given):
    contact = {"Address": {"PostalCode": "01234"}, "MainPhone": {"Extension": 12}}
    person = {
        "is_active": "true",
        "individual_detail_info": {"Name": SAMPLE_PERSON_NAME, "CompanyID": "17"},
    }
    task = {
        "job_id": 17,
        "action_title": 42,
        "note": {"a": 1},
        "assignee": {"FirstName": True, "LastName": "X"},
    }
    run = given(
        ops_feed=[
            make_document("company_contacts", 1, {"contacts": [contact]}),
            make_document("individual_detail", 1, person),
            make_document("compliance_task", 1, task),
            make_document(
                "location_detail",
                1,
                {"provider_id": 2, "is_active": True, "main_phone": {"Number": "5"}},
            ),
            make_document(
                "provider_detail",
                2,
                {"is_active": True, "primary_email": "a@example.org"},
            ),
        ]
    )
    assert run(
        "crm_company_contacts", "postal_code billing_postal_code phone_extension"
    ) == [("01234", None, None)]
    assert run("crm_individuals", "first_name is_active company_id") == [
        ("ann", None, None)
    ]
    assert run("compliance_tasks", "job_id action_title note assignee") == [
        (17, None, None, None)
    ]
    assert run(
        "crm_locations_providers", "entity_id provider_id is_active email phone"
    ) == [
        (1, 2, None, None, "5"),
        (2, 2, True, "a@example.org", None),
    ]
