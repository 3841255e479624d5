"""Source row lookups by job or invoice, for investigating discrepancies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.money import cast_to_total_type, coalesce_zero
from tallybeam.operators.checks import find_rows_by_key
from tallybeam.operators.windows import with_global_row_number
from tallybeam.plans.quality.audits import invoice_posting_audit, orphan_reference_audit
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.tables import compute_input_fingerprint, read_sources
from tallybeam.storage.lookup import LookupStore
from tallybeam.storage.warehouse import Warehouse

LOOKUP_KEYS = ("job", "invoice")

_SOURCES = ("job_cost_txn", "gl_txn", "ar_txn", "ar_activity")


def read_entries(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """Read the posting sources into a common schema, including deleted rows. Ledger lines have a null invoice."""
    job_cost_txn, gl_txn, ar_txn, ar_activity = read_sources(
        spark, source_dir, *_SOURCES
    )

    def align_schema(df: DataFrame, date_column: str, detail_column: str) -> DataFrame:
        return df.select(
            "row_id",
            "dbid",
            "job",
            "invoice",
            F.col(date_column).alias("entry_date"),
            F.col(detail_column).alias("detail"),
            cast_to_total_type("amount").alias("amount"),
            "deleted",
        )

    ledger = gl_txn.withColumns(
        {
            "invoice": F.lit(None).cast("string"),
            "amount": coalesce_zero("debit") + coalesce_zero("credit"),
        }
    )
    return {
        "job_cost_txn": align_schema(
            job_cost_txn, "accounting_date", "transaction_type"
        ),
        "gl_txn": align_schema(ledger, "accounting_date", "transaction_desc"),
        "ar_txn": align_schema(ar_txn, "accounting_date", "transaction_type"),
        "ar_activity": align_schema(ar_activity, "activity_date", "activity_type"),
    }


def get_posting_store(spark: SparkSession, settings: Settings) -> LookupStore:
    """Return the lookup store of job cost, ledger and receivables rows as of its last build, including deleted rows."""
    return LookupStore(
        spark, Warehouse(spark, settings).path("lookup/postings"), LOOKUP_KEYS
    )


def update_posting_store(store: LookupStore, source_dir: str) -> None:
    """Build the store unless its fingerprint already matches the current source files."""
    fingerprint = compute_input_fingerprint(store.spark, source_dir, _SOURCES)
    if not store.is_built_from(fingerprint):
        entries_by_source = read_entries(store.spark, source_dir)
        tagged_entries = (
            df.select(F.lit(name).alias("source"), "*")
            for name, df in entries_by_source.items()
        )
        store.build(reduce(DataFrame.unionByName, tagged_entries), fingerprint)


def get_flagged_keys(invoice_audit: DataFrame, orphans: DataFrame) -> DataFrame:
    """Return lookup requests for invoices that failed the posting audit and jobs without a current master record."""
    invoices = invoice_audit.where(
        (F.col("finding") != "agrees") & (F.col("invoice") != "")
    )
    jobs = orphans.where(F.col("link").endswith(".job")).select(
        F.lit("job").alias("kind"), "key_value"
    )
    return jobs.union(invoices.select(F.lit("invoice"), "invoice"))


def audit_evidence_lookup(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Refresh the posting store and fetch the postings for every job and invoice flagged by the audits.

    Pass ``requests`` to look up other keys instead. Each row needs a ``kind`` ("job" or "invoice") and a ``key_value``.
    """
    store = get_posting_store(spark, settings)
    update_posting_store(store, source_dir)
    if requests is None:
        requests = get_flagged_keys(
            invoice_posting_audit(spark, source_dir),
            orphan_reference_audit(spark, source_dir),
        )
    return store.answer(requests)


def job_trace(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Trace one job through job cost, the ledger and receivables to explain a discrepancy.

    Rows, including deleted ones, are numbered by descending date with nulls first. They are read from the posting
    store if it is up to date, and otherwise from a scan of the sources.
    """
    store = get_posting_store(spark, settings)
    if store.is_built_from(compute_input_fingerprint(spark, source_dir, _SOURCES)):
        job_entries = store.find("job", settings.traced_job)
    else:
        job_entries = find_rows_by_key(
            read_entries(spark, source_dir), "job", settings.traced_job
        )
    sort_order = [F.desc_nulls_first("entry_date"), F.asc("source"), F.asc("row_id")]
    return with_global_row_number(
        job_entries.drop(*LOOKUP_KEYS), sort_order, "line_number"
    )
