"""Incremental refresh of the stored revenue ledger.

A posting may be backdated by months, which changes all later entries of its job but never affects other
jobs. The same applies to changes to a job's master row or unposted invoices. Each batch therefore recomputes
the affected jobs from their full history and overwrites only their partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.dates import timestamp_ntz_literal
from tallybeam.operators.joins import skew_join
from tallybeam.operators.shuffles import fits_one_task, repartition_by_row_count
from tallybeam.plans.job_cost.postings import clean_postings
from tallybeam.plans.revenue.changes import (
    find_changed_jobs,
    index_postings,
    job_digests,
)
from tallybeam.plans.revenue.days import JOB_DAY_SERIES
from tallybeam.plans.revenue.events import RevenueInputs
from tallybeam.plans.revenue.ledger import (
    LEDGER_TABLE,
    ledger_partition,
    build_revenue_ledger,
)
from tallybeam.settings import DEFAULTS, Settings
from tallybeam.sources.landing import (
    get_earliest_landing_time,
    list_landed_files,
    filter_landed_since,
)
from tallybeam.sources.tables import read_source, source_path
from tallybeam.storage.scratch import materialize
from tallybeam.storage.warehouse import Warehouse


class IncrementalLedger:
    """The incrementally maintained revenue ledger table for one target.

    Each commit stores, along with the rows, a watermark (the sync time up to which postings have been applied)
    and the version of the job digests used. A batch recomputes the jobs that have postings synced since the
    watermark or whose digest has changed. This also holds after a restart, and reapplying a batch is a no-op.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, settings: Settings
    ) -> None:
        warehouse = Warehouse(spark, settings)
        self.table = warehouse.table(LEDGER_TABLE, ledger_partition())
        self._settings = settings
        # List files before reading, so a file that lands in between is still treated as new on the next run.
        files = list_landed_files(spark, source_path(source_dir, "job_cost_txn"))
        self._job_cost_txn = read_source(spark, source_dir, "job_cost_txn")
        self._inputs = RevenueInputs.read(spark, source_dir, settings)
        self._index = index_postings(
            self._job_cost_txn, files, warehouse.table("state/posting_files")
        )

        self._digests = warehouse.table("state/job_digests")
        self._stamp = f"{self._digests.version() + 1} {uuid4().hex}"
        digests = job_digests(
            self._index, self._inputs, settings.as_of, settings.revenue
        )
        self._digests.replace(digests, stamp=self._stamp)

    def is_outdated(self) -> bool:
        """Return whether the table was written by another pipeline, or the digests it was built from are missing."""
        return self.table.exists() and self._built_from() is None

    def end_of_postings(self) -> datetime:
        last_synced = self._index.agg(F.max("last_synced")).first()[0] or datetime.min
        return last_synced + timedelta(microseconds=1)

    def advance(self, cutoff: datetime) -> None:
        """Update the table with the postings synced before ``cutoff``. The watermark never moves backwards."""
        previous_digests = self._built_from()
        if previous_digests is None:
            postings = clean_postings(
                self._job_cost_txn.where(
                    F.col("synced") < timestamp_ntz_literal(cutoff)
                )
            )
            self.table.replace(
                self._ledger(replace(self._inputs, postings=postings)),
                cutoff.isoformat(),
                self._stamp,
            )
            return

        watermark = datetime.fromisoformat(self.table.position())
        cutoff = max(cutoff, watermark)
        recent_postings = self._postings_in(
            self._index.where(F.col("last_synced") >= timestamp_ntz_literal(watermark)),
            cutoff,
        )
        newly_synced_jobs = recent_postings.where(
            F.col("synced") >= timestamp_ntz_literal(watermark)
        ).select("job")
        affected_jobs = materialize(
            newly_synced_jobs.union(
                find_changed_jobs(previous_digests, self._digests.read())
            ).distinct()
        )
        if partitions := self.table.partitions_of(affected_jobs):

            def filter_affected_jobs(df: DataFrame) -> DataFrame:
                return skew_join(df, affected_jobs, "job", "left_semi")

            postings = clean_postings(
                self._postings_in(filter_affected_jobs(self._index), cutoff)
            )
            affected_inputs = replace(self._inputs, postings=postings).narrowed(
                filter_affected_jobs
            )
            existing_rows = self.table.read(partitions)
            existing_count = existing_rows.count()
            # Each write task sorts its rows by partition, so bound the task size. Recomputed rows are already bounded.
            unchanged_rows = repartition_by_row_count(
                skew_join(existing_rows, affected_jobs, "job", "left_anti"),
                JOB_DAY_SERIES.block_keys,
                existing_count,
            )
            merged_rows = self._ledger(affected_inputs).union(unchanged_rows)
            fits_single_task = fits_one_task(existing_count)
            self.table.replace_partitions(
                merged_rows,
                partitions,
                cutoff.isoformat(),
                self._stamp,
                fits_single_task,
            )

    def _built_from(self) -> DataFrame | None:
        if self.table.position() is None:
            return None
        stamp = self.table.commit().stamp
        version = int(stamp.split()[0])
        return (
            self._digests.read(version=version)
            if self._digests.has_stamp(stamp, version)
            else None
        )

    def _postings_in(self, index_rows: DataFrame, cutoff: datetime) -> DataFrame:
        """Return postings synced before ``cutoff``, skipping files older than the earliest one in ``index_rows``."""
        return filter_landed_since(
            self._job_cost_txn, get_earliest_landing_time(index_rows)
        ).where(F.col("synced") < timestamp_ntz_literal(cutoff))

    def _ledger(self, inputs: RevenueInputs) -> DataFrame:
        return build_revenue_ledger(
            inputs, self._settings.as_of, self._settings.revenue
        )


def monthly_cutoffs(as_of: date) -> list[datetime]:
    """Return the starts of the previous and current months, so that batches align with the monthly close."""
    current_month_start = datetime(as_of.year, as_of.month, 1)
    return [
        (current_month_start - timedelta(days=1)).replace(day=1),
        current_month_start,
    ]


def get_latest_entries(ledger: DataFrame) -> DataFrame:
    """Return each job's latest entry. Entries are numbered consecutively, so the last number is also the row count."""
    return ledger.where(F.col("is_latest") == 1).select(
        "job",
        F.col("action_number").alias("row_count"),
        "latest_date",
        "contract_value",
        "jtd_cost",
        "jtd_revenue",
        "jtd_billed",
        "cost_overrun",
        "to_complete",
    )


def revenue_incremental_refresh(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    cutoffs: Sequence[datetime] | None = None,
) -> DataFrame:
    """Apply newly synced postings to the stored revenue ledger and return each job's latest entry.

    Postings are applied in one batch per cutoff, plus a final batch for the remainder. An outdated table
    is rebuilt in a single step, so readers never see it regress to an earlier cutoff.
    """
    ledger = IncrementalLedger(spark, source_dir, settings)
    final_cutoff = ledger.end_of_postings()
    if not ledger.is_outdated():
        for cutoff in sorted(
            monthly_cutoffs(settings.as_of) if cutoffs is None else cutoffs
        ):
            if cutoff < final_cutoff and not ledger.table.has_applied(
                cutoff.isoformat()
            ):
                ledger.advance(cutoff)
    ledger.advance(final_cutoff)
    return get_latest_entries(ledger.table.read())
