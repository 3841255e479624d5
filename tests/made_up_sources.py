"""Small source tables for tests. All names, numbers and data quality issues are synthetic.

``awkward_rows`` samples each column from a small set of values, so that nulls, ties, duplicate keys, cycles
and boundary values occur frequently.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tallybeam.sources.tables import SCHEMAS

JOBS = [
    "20-99-50000",
    "23-02-11100",
    "23-04-11100",
    "24-02-22200",
    "24-04-22200",
    "25-01-33300",
    "25-08-44400",
    "22-03-55500",
    "24-10-66600",
    "25-04-77700",
    "23-05-88800",
    "xx-02-a",
    "24-02-22200 ",
    "7",
    "",
]
CUSTOMERS = ["ACME", "ACME", "acme", "BÖLT", ""]
NAMES = [
    "o'neil-smith l.l.c.",
    "ÉMILE d. ØST (a)/b",
    "a=b`c_d\te",
    'Say "when", ok',
    "Zed",
    "Ånn",
    "",
]
ACCOUNTS = [
    "99-10-4100.00",
    "99-20-4125.00",
    "99-10-5055.00",
    "99-10-4400.00",
    "99-10-4000.00",
    "99-10-3999.99",
    "99-10-7999.99",
    "99-10-8000.00",
    "99-10-SUSPEND",
    "4100.00",
    "",
]
DATES = [
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 1, 15),
    date(2025, 1, 22),
    date(2025, 2, 28),
    date(2025, 7, 17),
    date(2025, 8, 15),
    date(2025, 8, 16),
    date(2025, 10, 15),
    date(2025, 10, 16),
]
TIMESTAMPS = [
    datetime(2019, 6, 1),
    datetime(2024, 12, 31, 23, 59, 59, 999_000),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 8, 16),
    datetime(2025, 9, 1),
    datetime(2025, 10, 12),
    datetime(2025, 10, 12, 0, 0, 0, 1),
]
AMOUNTS = [
    Decimal(text)
    for text in "0 0 0.01 -0.01 0.65 0.99 1.5 33.33 100 -100 850 10000 10000.01 25000".split()
]
FIELD_JOBS = [
    *JOBS,
    "-PAS24-02-22200",
    "TMP-1",
    "24-02-2220D",
    "24-02-99900",
    "24-04-99900",
]
FIELD_JOB_IDS = list(range(len(FIELD_JOBS)))
RECORD_IDS = [f"r{number}" for number in range(60)]

VALUES_BY_TYPE = {
    "string": ["a", "A", "b", ""],
    "date": DATES,
    "timestamp_ntz": TIMESTAMPS,
    "decimal(18,2)": AMOUNTS,
    "decimal(9,4)": [Decimal(text) for text in "0 0 0.4 0.3333 0.85 -0.2".split()],
    "int": [0, 0, 0, 1],
    "bigint": FIELD_JOB_IDS,
    "boolean": [False] * 6 + [True],
}
VALUES_BY_COLUMN = {
    **dict.fromkeys(["job", "project_id", "books_customer.name"], JOBS),
    **dict.fromkeys(
        ["customer", "ar_customer", "full_name", "customer_name"], CUSTOMERS
    ),
    **dict.fromkeys(
        ["account", "credit_account", "debit_account", "deposit_id"], ACCOUNTS
    ),
    **dict.fromkeys(["cost_account_prefix", "division"], ["99-10", "99-20"]),
    **dict.fromkeys(["job_type", "type_number"], ["01", "02", "02", "04", "08"]),
    **dict.fromkeys(["name", "vendor"], NAMES),
    **dict.fromkeys(
        ["ar_txn.transaction_type", "activity_type"],
        [
            "Issued invoice",
            "Invoice",
            "Invoice adjustment",
            "Cash receipt",
            "Cash recpt adjustmnt",
            "Retainage released",
        ],
    ),
    **dict.fromkeys(
        [
            "account_no",
            "account_title",
            "book_id",
            "currency",
            "entry_state",
            "status_type",
        ],
        ["x", "x", "y"],
    ),
    **dict.fromkeys(
        ["parent_id", "customer_id", "report_id", "expense_entry_id", "itemization_id"],
        RECORD_IDS,
    ),
    "transaction_type": [
        "AP cost",
        "AP cost",
        "PR cost",
        "JC cost",
        "Work billed",
        "Scheduled value",
        "Aprvd schdl val chng",
        "Pndng schdl val chng",
        "Pndng schd val chg 2",
        "Percent complete",
        "Committed cost",
    ],
    "dbid": ["ALDER", "ALDER", "BIRCH", "CEDAR"],
    "active": [True, True, False],
    "description": [*NAMES, *NAMES, "roof VOID", "roof void", "JNS"],
    "cost_code": ["01-100", "01-100", "02-200", "02-200", "01-000"],
    "extra": ["", "", "99-FCA"],
    "time_stamp": [
        "00:00:00",
        "02:30:00",
        "08:00:00",
        "23:59:59",
        "24:00:00",
        "8:00:00",
        "08:00:00\n",
        "n/a",
    ],
    "status": ["Unstarted", "In progress", "In progress", "Closed"],
    "project.status": ["active", "ACTIVE", "Inactive", "inactive", "active "],
    "job_status": ["NotAwarded", "Pending", "InProgress", "Closed", "0", "Awarded"],
    "job_complete": ["0", "1"],
    "daily_entry_control": ["Require Daily Entry", "Not Required"],
    "status_date": DATES[:1],
    "valid_to": [*TIMESTAMPS, *[datetime(9999, 12, 31, 23, 59, 59, 999_000)] * 4],
    "account_type": ["balancesheet", "incomestatement", "statistical"],
    "category": ["Inventory", "Dividend Paid", "Revenue", "revenue"],
    "normal_balance": ["debit", "credit"],
    "record_kind": ["scan", "header", "distribution", "distribution"],
    "mapping": ["division", "general", "normal", "prevailing"],
    "lower_limit": [Decimal(-100), Decimal(0), Decimal(10000)],
    "upper_limit": [Decimal(10000), Decimal(50000)],
    "org_unit_2": ["(23-02-11100) Roof", "(23-02", ""],
}
NON_NULL_COLUMNS = {
    "dbid",
    "synced",
    "active",
    "valid_from",
    "valid_to",
    "job_master.job",
    "ar_customer.customer",
    "account_no",
    "record_kind",
    "invoice_id",
    "mapping",
}
ROW_COUNTS = {
    "job_cost_txn": 700,
    "job_master": 45,
    "ar_txn": 500,
    "ar_activity": 500,
    "ar_customer": 14,
    "gl_txn": 400,
    "ledger_entry": 200,
    "ap_history": 170,
    "cost_rate_bands": 70,
    "app_records": 200,
}

# JSON document templates: a dict defines an object, a list an array, and a tuple the values to sample from.
_TEXT = tuple(NAMES)
_ID = (*FIELD_JOB_IDS, 99, "n/a")
_FLAG = (True, False)
_NUMBER_VALUES = (0, 0.0, 100, -12.5, 10000, 10000.01, 25, "n/a")
_DATE_VALUES = (
    "2025-01-01",
    "2025-01-15T23:30:00-08:00",
    "2025-10-14T00:00:00",
    "2025-10-15",
    "2025-02-30",
    "",
)
_PERSON_TEMPLATE = {"FirstName": _TEXT, "LastName": _TEXT}
_ADDRESS_TEMPLATE = {
    "AddressLine1": _TEXT,
    "AddressLine2": _TEXT,
    "City": _TEXT,
    "StateProvince": _TEXT,
    "PostalCode": ("00152",),
}
_JOB_NUMBER_PLACEHOLDER = "<the number that goes with the job id>"
_RELATION_VALUES = ("1", "1", "2")
_LINKED_TXN_TEMPLATE = {
    "TxnID": _TEXT,
    "TxnType": ("ReceivePayment", "ReceivePayment", "CreditMemo"),
    "RefNumber": _TEXT,
    "TxnDate": _DATE_VALUES,
    "Amount": _NUMBER_VALUES,
}


def _fields_with_template(template: object, field_names: str) -> dict:
    return dict.fromkeys(field_names.split(), template)


SHEET_FILES = {
    "payroll": ["hours_2025-01.csv", "hours 2025-02 + 100%.csv", "_hours.csv", "2025"],
    "headcount": ["roster_a.csv", "roster_b.csv"],
    "aging": [
        "2025-10-03 aging.csv",
        "2025-10-10 aging.csv",
        "2025-10-10 east.csv",
        "2025-13-01.csv",
        "Copy.csv",
    ],
    "wip": ["2025-10-03 wip.csv", "2025-10-10 wip.csv", "Copy of 2025-10-17 wip.csv"],
}
SHEET_VALUES = {
    "string": [*NAMES, " padded "],
    "date": [
        "2024-12-29",
        "2024-12-30",
        "2025-01-05",
        "2025-02-30",
        "1/5/2025",
        "2025-1-5",
        "",
    ],
    "decimal(18,2)": ["8.00", "-1.5", "0", "100", "#REF!", ""],
    "id": ["ZQ700012", "ZQ7", "ZQ70", ""],
    "account": [
        "99-14A/L14/22-04-14700.",
        "99-14F./L1./22-04-14700.5",
        "99-14p//x",
        "0/L14",
        "-/-/-",
        "99-14P",
        ".",
        "/",
        "",
    ],
    "client": ["", "", "", *NAMES],
    "job": ["", "", *JOBS],
    **dict.fromkeys(
        ["associate_id", "reports_to"],
        ["", "a1", *(f"A{number}" for number in range(12))],
    ),
}


def write_sources(folder: Path, **tables: list[dict]) -> str:
    """Write all twelve source tables as Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        write_source_file(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def write_source_file(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        ),
        path,
    )
