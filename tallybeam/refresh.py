"""Nightly rebuild of the raw and prepared layers of one target."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.plans.field_ops.accounting import get_summaries_with_tax
from tallybeam.plans.field_ops.conversion import build_sales_view
from tallybeam.plans.field_ops.job_records import job_details
from tallybeam.plans.field_ops.participants import get_first_external_participants
from tallybeam.plans.field_ops.views import FieldOps
from tallybeam.plans.job_cost.postings import clean_postings, posting_partition
from tallybeam.plans.job_cost.vendor_invoices import (
    get_current_cost_lines,
    get_open_cost_lines_last_sunday,
)
from tallybeam.plans.jobs.job_tables import enrich_jobs, read_all_jobs
from tallybeam.plans.ledger.balances import compute_monthly_balances
from tallybeam.plans.ledger.reconciliation import (
    aggregate_job_account_activity,
    reconcile_job_cost,
)
from tallybeam.plans.people.expenses import allocate_expenses
from tallybeam.plans.people.headcount import get_latest_roster
from tallybeam.plans.receivables.headers import all_headers, main_headers
from tallybeam.plans.receivables.invoices import invoiced_amounts, payments
from tallybeam.plans.revenue.events import RevenueInputs, read_job_terms
from tallybeam.plans.revenue.ledger import ledger_partition, build_revenue_ledger
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.sheets import ParsedFeed
from tallybeam.sources.tables import (
    SCHEMAS,
    check_sources,
    compute_input_fingerprint,
    read_source,
)
from tallybeam.storage.warehouse import Warehouse, run_concurrently

RAW, PREPARED = "raw", "prepared"
REPORT_TABLE = "state/refresh_report"

_PARTITIONS = {"job_cost_lines": posting_partition, "revenue_model": ledger_partition}


class _RefreshRun:
    """A resumable refresh, which may span several attempts.

    Its tables are stamped with a fingerprint of the refresh number, settings and source files.
    A retry has the same stamp, unless an input has changed, and skips tables that are already written.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, settings: Settings
    ) -> None:
        self.warehouse = Warehouse(spark, settings)
        self.tables: dict[str, DataFrame] = {}
        self._layers: dict[str, str] = {}
        report_version = self.warehouse.table(REPORT_TABLE).version()
        self._stamp = compute_input_fingerprint(
            spark, source_dir, SCHEMAS, settings, report_version
        )

    def build(self, layer: str, **plans: Callable[[], DataFrame]) -> None:
        """Publish independent tables concurrently and add them to ``tables``."""
        published = run_concurrently(
            self.warehouse.spark,
            (partial(self._publish, layer, *item) for item in plans.items()),
        )
        self.tables.update(zip(plans, published))
        self._layers.update(dict.fromkeys(plans, layer))

    def finish(self) -> DataFrame:
        """Publish a row count report for the written tables, which marks the refresh as complete."""
        row_count = F.count("*").alias("row_count")
        counts = (
            self.tables[name].agg(
                F.lit(name).alias("product"), F.lit(layer).alias("layer"), row_count
            )
            for name, layer in self._layers.items()
        )
        return self.warehouse.publish(
            REPORT_TABLE, reduce(DataFrame.union, counts).coalesce(1)
        )

    def _publish(
        self, layer: str, name: str, plan: Callable[[], DataFrame]
    ) -> DataFrame:
        table = self.warehouse.table(
            f"{layer}/{name}", _PARTITIONS[name]() if name in _PARTITIONS else None
        )
        if not table.has_stamp(self._stamp):
            table.replace(plan(), stamp=self._stamp)
        if layer == RAW:
            self.warehouse.table(f"{PREPARED}/{name}").mirror(table)
        return table.read()


def warehouse_refresh(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the reporting layers of ``settings.target`` and return the row count of each published table.

    All sources are validated before anything is written. Prepared tables read postings, ledger lines,
    headers and field-operations records from the raw tables just written, and everything else from the
    sources. Every raw table is mirrored in the prepared layer. Each table is replaced atomically, so the
    refresh can be interrupted at any point and rerun.
    """
    check_sources(spark, source_dir)
    read_table = partial(read_source, spark, source_dir)
    job_master, ar_txn, app_records, ops_feed = map(
        read_table, ("job_master", "ar_txn", "app_records", "ops_feed")
    )
    refresh = _RefreshRun(spark, source_dir, settings)
    tables = refresh.tables
    headcount = ParsedFeed.parse(read_table("sheet_lines"), "headcount").stored()

    refresh.build(
        RAW,
        ops_job_detail=lambda: job_details(ops_feed),
        ops_accounting_summary=lambda: get_summaries_with_tax(ops_feed),
        external_participants=lambda: get_first_external_participants(ops_feed),
        invoice_headers=lambda: main_headers(
            ar_txn, read_table("ar_activity"), read_table("ar_customer"), job_master
        ),
        ledger_balances=lambda: compute_monthly_balances(read_table("ledger_entry")),
        current_headcount=lambda: get_latest_roster(headcount.accepted),
    )
    refresh.warehouse.publish("rejected/headcount", headcount.rejected)

    # From here on, read field-operations data from the tables just written to avoid parsing it again.
    ops = FieldOps(ops_feed)
    ops.records = tables["ops_job_detail"]
    ops.summaries = tables["ops_accounting_summary"]
    ops.outside_parties = tables["external_participants"]
    ops.store("latest_dates", "roles")
    refresh.build(
        RAW,
        job_data=lambda: enrich_jobs(job_master, ops),
        job_cost_lines=lambda: clean_postings(read_table("job_cost_txn")),
        job_gl_metrics=lambda: aggregate_job_account_activity(read_table("gl_txn")),
        vendor_invoice_cost=lambda: get_current_cost_lines(read_table("ap_history")),
        vendor_invoice_cost_last_sunday=lambda: get_open_cost_lines_last_sunday(
            read_table("ap_history"), settings.as_of
        ),
        expense_allocations=lambda: allocate_expenses(app_records),
    )

    def build_revenue_model() -> DataFrame:
        terms = read_job_terms(spark, source_dir, settings)
        inputs = RevenueInputs(
            tables["job_cost_lines"],
            tables["vendor_invoice_cost"].where("is_open"),
            terms,
        )
        return build_revenue_ledger(inputs, settings.as_of, settings.revenue)

    refresh.build(
        PREPARED,
        revenue_model=build_revenue_model,
        job_data_all_companies=lambda: read_all_jobs(spark, source_dir, ops, settings),
        job_detail_prepared=lambda: build_sales_view(
            ops.records, ops.first_dates, ops.summaries
        ),
        gl_job_cost_reconciliation=lambda: reconcile_job_cost(
            tables["job_cost_lines"], tables["job_gl_metrics"]
        ),
        invoice_headers_all_companies=lambda: all_headers(
            tables["invoice_headers"], app_records, ops.staff, settings
        ),
        invoice_amounts_all_companies=lambda: invoiced_amounts(
            ar_txn, app_records, settings.books_company
        ),
        invoice_payments_all_companies=lambda: payments(
            ar_txn, app_records, settings.books_company
        ),
    )
    return refresh.finish()
