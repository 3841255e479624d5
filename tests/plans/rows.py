"""Factories for synthetic source rows, with defaults so that each test sets only the relevant columns."""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from itertools import count

SYNCED = datetime(2025, 1, 1)
_ids = count(1)


def job(number: str, **overrides: object) -> dict:
    defaults = {
        "version_id": next(_ids),
        "dbid": "ALDER",
        "description": "Roof",
        "status": "In progress",
        "active": True,
        "valid_from": SYNCED,
        "valid_to": datetime.max,
        "synced": SYNCED,
        "co_request_contract_changes": 0,
    }
    return {**defaults, "job": number, **overrides}


def make_posting(
    number: str, kind: str, day: date | None, amount: str | int, **overrides: object
) -> dict:
    defaults = {
        "row_id": next(_ids),
        "dbid": "ALDER",
        "cost_code": "01-100",
        "time_stamp": "09:00:00",
        "deleted": False,
        "synced": SYNCED,
        "transaction_date": day,
        "accounting_date": day,
    }
    return {
        **defaults,
        "job": number,
        "transaction_type": kind,
        "amount": Decimal(amount),
        **overrides,
    }


def make_active_row(**overrides: object) -> dict:
    return {
        "row_id": next(_ids),
        "dbid": "ALDER",
        "deleted": False,
        "synced": SYNCED,
        **overrides,
    }


def ledger_entry(day: datetime, amount: int, **overrides: object) -> dict:
    defaults = {
        "entry_id": next(_ids),
        "account_no": "100",
        "account_title": "Cash",
        "account_type": "balancesheet",
        "book_id": "ACCRUAL",
        "currency": "USD",
        "entry_state": "Posted",
        "synced": SYNCED,
    }
    return {**defaults, "entry_date_at": day, "amount": amount, **overrides}


def make_document(
    feed: str,
    entity_id: int,
    payload: dict,
    modified: datetime = SYNCED,
    synced: datetime = SYNCED,
) -> dict:
    return {
        "feed": feed,
        "entity_id": entity_id,
        "payload": json.dumps(payload),
        "modified": modified,
        "synced": synced,
    }


def make_sheet_lines(
    feed: str, file_name: str, *lines: str, modified: datetime = SYNCED
) -> list[dict]:
    return [
        {
            "feed": feed,
            "file_name": file_name,
            "line_no": line_no,
            "modified": modified,
            "content": line,
        }
        for line_no, line in enumerate(lines, 1)
    ]


def make_app_record(kind: str, record_id: str, **fields: object) -> dict:
    return {"record_id": record_id, "kind": kind, "synced": SYNCED, kind: fields}


def make_vendor_invoice_rows(
    number: str, day: date, amount: int, posted: int = 0, **overrides: object
) -> list[dict]:
    """Build one scan, one header and one distribution row for an invoice. ``overrides`` apply to all three."""
    shared = {
        "invoice_id": next(_ids),
        "valid_from": SYNCED,
        "valid_to": datetime.max,
        "active": True,
        **overrides,
    }
    fields_by_kind = {
        "scan": {"deleted": 0, "inserted_in_ap": posted},
        "header": {"accounting_date": day},
        "distribution": {"job": number, "cost_code": "01-100", "amount": amount},
    }
    return [
        {**shared, "version_id": next(_ids), "record_kind": kind, **fields}
        for kind, fields in fields_by_kind.items()
    ]


def make_job_detail_document(
    job_id: int, number: str | None, **job_info: object
) -> dict:
    return make_document(
        "job_detail",
        job_id,
        {"job_info": {"JobNumber": number, "DateAdded": "2025-01-01", **job_info}},
    )


def make_participant_document(job_id: int, role: str, name: str) -> dict:
    person = dict(zip(("FirstName", "LastName"), name.split()))
    return make_document(
        "internal_participants",
        job_id,
        {"participants": [{"Type": role, "PersonName": person}]},
    )


def make_job_dates_document(job_id: int, milestone: str, *dates: str) -> dict:
    return make_document(
        "job_dates",
        job_id,
        {"dates": [{"DateName": milestone, "Value": day} for day in dates]},
    )


def march(day: int) -> date:
    return date(2025, 3, day)
