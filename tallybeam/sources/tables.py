"""The twelve source tables, each stored as ``<source_dir>/<name>.parquet`` (a file or a directory)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallybeam.storage.files import Folder

SCHEMAS = {
    # One row per job-cost posting.
    "job_cost_txn": """
        row_id bigint, dbid string, job string, cost_code string, category string, transaction_type string,
        transaction_date date, accounting_date date, amount decimal(18,2), debit_account string,
        credit_account string, batch string, invoice string, vendor string, description string,
        date_stamp date, time_stamp string, operator_stamp string, deleted boolean, synced timestamp_ntz""",
    # One row per version of a job in a company (dbid).
    "job_master": """
        version_id bigint, dbid string, job string, description string, status string, job_complete string,
        job_type string, ar_customer string, cost_account_prefix string, supervisor string, estimator string,
        coordinator string, marketing string, jc_admin string, referral_source string,
        daily_entry_control string, size decimal(18,2), revised_contract_amount decimal(18,2),
        co_request_contract_changes decimal(18,2), jtd_cost decimal(18,2), jtd_work_billed decimal(18,2),
        jtd_payments decimal(18,2), estimated_cost_override decimal(9,4), percent_complete decimal(9,4),
        estimated_start_date date, revised_start_date date, actual_start_date date, revised_comp_date date,
        actual_complete_date date, date_stamp timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz,
        active boolean, synced timestamp_ntz""",
    # One row per receivable transaction; receipts are negative.
    "ar_txn": """
        row_id bigint, dbid string, customer string, invoice string, job string, status_type string,
        status_date date, status_seq int, sequence_no int, transaction_type string, amount decimal(18,2),
        accounting_date date, due_date date, credit_account string, amount_type string, batch string,
        batch_source string, application_of_origin string, deleted boolean, synced timestamp_ntz""",
    # One row per activity on an open receivable item.
    "ar_activity": """
        row_id bigint, dbid string, customer string, invoice string, job string, status_type string,
        status_date date, status_seq int, activity_type string, activity_date date, invoice_date date,
        amount decimal(18,2), cash_receipt_type string, deposit_id string, deleted boolean""",
    # One row per customer code in a company.
    "ar_customer": "customer string, dbid string, name string, telephone string, gl_prefix string, deleted boolean",
    # One row per general-ledger line; credits are negative.
    "gl_txn": """
        row_id bigint, dbid string, batch string, run_number bigint, account string, job string,
        accounting_date date, debit decimal(18,2), credit decimal(18,2), transaction_desc string,
        application_of_origin string, date_stamp date, deleted boolean""",
    # One row per cloud ledger line, with its account attributes.
    "ledger_entry": """
        entry_id bigint, account_no string, account_title string, account_type string, category string,
        normal_balance string, book_id string, currency string, entry_state string, entry_date_at timestamp_ntz,
        amount decimal(18,2), project_id string, item_id string, synced timestamp_ntz""",
    # One row per version of a scan, header or distribution record in vendor-invoice approval.
    "ap_history": """
        version_id bigint, record_kind string, invoice_id bigint, deleted int, inserted_in_ap int,
        inserted_by string, vendor string, invoice string, description string, invoice_date date,
        accounting_date date, dist_seq int, job string, cost_code string, category string,
        expense_account string, amount decimal(18,2), valid_from timestamp_ntz, valid_to timestamp_ntz,
        active boolean""",
    # One row per band in the manually maintained sheets that map jobs to an expected cost rate.
    "cost_rate_bands": """
        band_id bigint, mapping string, division string, type_number string, lower_limit decimal(18,2),
        upper_limit decimal(18,2), rate decimal(9,4)""",
    # One row per delivered version of a JSON document from the field-operations system.
    "ops_feed": "entity_id bigint, feed string, modified timestamp_ntz, synced timestamp_ntz, payload string",
    # One row per line of an uploaded CSV file.
    "sheet_lines": "file_name string, line_no bigint, feed string, modified timestamp_ntz, content string",
    # One row per record from a smaller application, with its fields in the struct named by ``kind``.
    "app_records": """
        record_id string, kind string, synced timestamp_ntz,
        books_customer struct<name string, full_name string, parent_id string, parent_name string,
            job_status string, job_desc string, job_type_name string, job_start_date date, job_end_date date>,
        books_invoice struct<customer_name string, template_name string, subtotal decimal(18,2),
            applied_amount decimal(18,2), txn_date date, due_date date, ship_date date, is_paid boolean,
            bill_addr1 string, bill_addr2 string, linked_txn string>,
        books_estimate struct<customer_id string, total_amount decimal(18,2)>,
        expense_report struct<approval_status_name string, payment_status_name string>,
        expense_entry struct<report_id string, transaction_date date, approved_amount decimal(18,2),
            posted_amount decimal(18,2), expense_type_name string, vendor_description string,
            org_unit_1 string, org_unit_2 string>,
        itemization struct<expense_entry_id string>,
        allocation struct<itemization_id string, account_code_1 string, custom_1_code string,
            custom_2_code string>,
        job_cost_code struct<job string, cost_code string, extra string, description string, status string,
            estimate decimal(18,2), deleted boolean>,
        project struct<project_id string, name string, status string, when_modified timestamp_ntz,
            deleted boolean>,
        cash_entry struct<bank_account string, deposit_id string, entry_type string, accounting_date date,
            addition decimal(18,2), subtraction decimal(18,2), reconciliation_status string, cleared_date date,
            voided boolean>""",
}


class SourceError(ValueError):
    """A source table is missing or does not match its declared schema."""


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def source_is_file(spark: SparkSession, source_dir: str, name: str) -> bool:
    return Folder(spark, source_dir).is_file(f"{name}.parquet")


def compute_input_fingerprint(
    spark: SparkSession, source_dir: str, names: Iterable[str], *parameters: object
) -> str:
    """Hash the file metadata of the named sources together with ``parameters``. No data is read."""
    folder = Folder(spark, source_dir)
    fingerprints = [folder.fingerprint(f"{name}.parquet") for name in names]
    return sha256(repr((fingerprints, parameters)).encode()).hexdigest()


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(source_path(source_dir, name))


def read_sources(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, source_dir, name) for name in names]


def select_records_by_kind(app_records: DataFrame, kind: str) -> DataFrame:
    """Return the application records of one kind, with their struct flattened into top-level columns."""
    return app_records.where(F.col("kind") == kind).select(
        "record_id", f"{kind}.*", "synced"
    )


def check_sources(
    spark: SparkSession, source_dir: str, names: Iterable[str] = SCHEMAS
) -> None:
    """Validate source schemas, raising one ``SourceError`` for all missing tables, missing columns and type mismatches.

    Reading with a declared schema would silently fill a missing column with nulls. Extra columns are
    allowed. Only Parquet footers are read.
    """
    problems = []
    for name in names:
        try:
            actual_types = dict(
                _iter_leaf_fields(
                    spark.read.parquet(source_path(source_dir, name)).schema, name
                )
            )
        except AnalysisException as error:
            problems.append(f"{name} cannot be read ({error.getCondition()})")
            continue
        problems += [
            f"{field_path} is {actual_types.get(field_path, 'missing')}, expected {expected_type}"
            for field_path, expected_type in _iter_leaf_fields(
                StructType.fromDDL(SCHEMAS[name]), name
            )
            if actual_types.get(field_path) != expected_type
        ]
    if problems:
        raise SourceError("; ".join(problems))


def _iter_leaf_fields(schema: StructType, prefix: str) -> Iterator[tuple[str, str]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, f"{prefix}.{field.name}")
        else:
            yield f"{prefix}.{field.name}", field.dataType.simpleString()
