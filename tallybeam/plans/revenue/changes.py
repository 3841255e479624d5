"""Change detection for the revenue ledger, based on a digest of each job's inputs.

The digest is a sum of row hashes. It changes when a posting is inserted (regardless of its sync time), updated
or deleted. Moving a posting to another job changes the digests of both jobs.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybeam.plans.revenue.events import RevenueInputs
from tallybeam.settings import RevenueRules
from tallybeam.sources.landing import (
    file_metadata_columns,
    get_earliest_landing_time,
    filter_landed_since,
)
from tallybeam.storage.tables import Table

_POSTING_COLUMNS = (
    "row_id",
    "cost_code",
    "transaction_type",
    "transaction_date",
    "accounting_date",
    "amount",
    "date_stamp",
    "time_stamp",
    "deleted",
    "synced",
)


def _row_hash(*columns: str) -> Column:
    """Hash the given columns along with their null flags, since ``xxhash64`` skips nulls."""
    return F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(38,0)")


def index_postings(
    job_cost_txn: DataFrame, files: DataFrame, index: Table
) -> DataFrame:
    """Incrementally update and return ``index``, which summarises each job's postings in each of the ``files``."""
    existing_rows = (
        index.read().join(files, "file", "left_semi") if index.exists() else None
    )
    new_files = (
        files
        if existing_rows is None
        else files.join(existing_rows.select("file").distinct(), "file", "left_anti")
    )
    summaries = (
        filter_landed_since(job_cost_txn, get_earliest_landing_time(new_files))
        .select(*file_metadata_columns(), "job", *_POSTING_COLUMNS)
        .groupBy(*files.columns, "job")
        .agg(
            F.sum(_row_hash(*_POSTING_COLUMNS)).alias("digest"),
            F.max(F.greatest("transaction_date", "accounting_date")).alias("last_day"),
            F.max("synced").alias("last_synced"),
        )
    )
    new_rows = new_files.join(summaries, files.columns, "left")
    index.replace(
        new_rows if existing_rows is None else new_rows.unionByName(existing_rows)
    )
    return index.read()


def job_digests(
    index: DataFrame, inputs: RevenueInputs, as_of: date, rules: RevenueRules
) -> DataFrame:
    """Return one ``digest`` per ``job``, covering its inputs and the revenue rules.

    The as-of date is included only until the job has been idle long enough to count as stalled, so
    advancing the date does not invalidate jobs that finished long ago.
    """
    grace_end_date = F.date_add(
        "revised_comp_date", max(rules.rebuild_grace_days, rules.short_job_grace_days)
    )
    last_milestone_date = F.greatest("new_date", "actual_complete_date", grace_end_date)
    input_hashes = (
        index.select("job", "digest", "last_day")
        .union(
            inputs.unposted.select(
                "job", _row_hash("accounting_date", "amount"), "accounting_date"
            )
        )
        .union(
            inputs.terms.select(
                "job", _row_hash(*inputs.terms.columns), last_milestone_date
            )
        )
    )
    is_recent = F.max("last_day") >= as_of - timedelta(days=rules.stalled_after_days)
    digest = F.xxhash64(F.sum("digest"), F.lit(repr(rules)), F.when(is_recent, as_of))
    return (
        input_hashes.where(F.isnotnull("job"))
        .groupBy("job")
        .agg(digest.alias("digest"))
    )


def find_changed_jobs(
    previous_digests: DataFrame, current_digests: DataFrame
) -> DataFrame:
    """Return the jobs whose digest has changed or that appear in only one of the inputs."""
    return (
        previous_digests.union(current_digests)
        .groupBy("job", "digest")
        .count()
        .where(F.col("count") == 1)
        .select("job")
    )
