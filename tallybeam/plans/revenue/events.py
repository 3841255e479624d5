"""Events that change a job's cost, its contract, or the way its revenue is calculated.

Postings with the same job, type and second are summed into one event. This aggregation happens before the
shuffle and limits each job to a few events per second, regardless of the number of postings.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.dates import parse_time_to_seconds, seconds_of_day
from tallybeam.functions.money import (
    cast_to_total_type,
    coalesce_zero,
    total,
    sum_or_zero,
)
from tallybeam.operators.joins import skew_join
from tallybeam.operators.versions import get_latest_versions
from tallybeam.operators.windows import sort_key
from tallybeam.plans.job_cost.postings import (
    BILLING_TYPE,
    CONTRACT_TYPES,
    COST_TYPES,
    PROGRESS_TYPE,
    is_transaction_type,
    read_postings,
)
from tallybeam.plans.job_cost.vendor_invoices import get_open_cost_lines
from tallybeam.plans.jobs.cost_rates import with_cost_rates
from tallybeam.plans.jobs.master import active_jobs
from tallybeam.settings import DEFAULTS, CostRateRules, RevenueRules, Settings
from tallybeam.sources.tables import read_sources
from tallybeam.storage.scratch import materialize

# Event types, in addition to the transaction types of posted costs.
CONTRACT_VALUE = "Contract Value"
SIZE = "Size"
WORK_BILLED = "Work Billed"
PERCENT_COMPLETE = "Percent Complete"
COMPLETE_DATE = "Complete Date"
REBUILD_GRACE_ENDS = "Little Rule 04"
SHORT_JOB_GRACE_ENDS = "Little Rule non 04"
UNPOSTED = "Unposted"

EVENT_TYPES = (
    *COST_TYPES,
    UNPOSTED,
    CONTRACT_VALUE,
    SIZE,
    WORK_BILLED,
    PERCENT_COMPLETE,
    COMPLETE_DATE,
    REBUILD_GRACE_ENDS,
    SHORT_JOB_GRACE_ENDS,
)

EVENT_KEYS = ("job", "event_type", "event_date", "seconds")

_CONTRACT_EVENT_TYPES = (*CONTRACT_TYPES, BILLING_TYPE, PROGRESS_TYPE)

# Values of the cost_source column.
POSTED_SOURCE = "job_cost"
UNPOSTED_SOURCE = "unposted"


@dataclass(frozen=True)
class RevenueInputs:
    """Inputs to the revenue calculation, from ``clean_postings``, ``get_open_cost_lines`` and ``build_job_terms``."""

    postings: DataFrame
    unposted: DataFrame
    terms: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, source_dir: str, settings: Settings
    ) -> RevenueInputs:
        lazy_inputs = cls.plan(spark, source_dir, settings)
        return cls(
            lazy_inputs.postings, lazy_inputs.unposted, materialize(lazy_inputs.terms)
        )

    @classmethod
    def plan(
        cls, spark: SparkSession, source_dir: str, settings: Settings
    ) -> RevenueInputs:
        """Like ``read``, but leave the terms lazy so the ledger can materialize them while it reads the postings."""
        ap_history, job_master, bands = read_sources(
            spark, source_dir, "ap_history", "job_master", "cost_rate_bands"
        )
        terms = build_job_terms(job_master, bands, settings.cost_rates)
        return cls(
            read_postings(spark, source_dir), get_open_cost_lines(ap_history), terms
        )

    def narrowed(self, job_filter: Callable[[DataFrame], DataFrame]) -> RevenueInputs:
        return RevenueInputs(
            *map(job_filter, (self.postings, self.unposted, self.terms))
        )


def get_latest_job_masters(job_master: DataFrame) -> DataFrame:
    """Return the latest active master row per job number, deduplicating across companies that share a number."""
    return get_latest_versions(active_jobs(job_master), ["job"], "version_id")


def build_job_terms(
    job_master: DataFrame, cost_rate_bands: DataFrame, rules: CostRateRules
) -> DataFrame:
    """Return the job master attributes and cost rate needed to calculate each job's revenue."""
    return with_cost_rates(
        get_latest_job_masters(job_master), cost_rate_bands, rules
    ).select(
        "job",
        "description",
        "job_type_number",
        "size",
        "new_date",
        "revised_comp_date",
        "actual_complete_date",
        F.col("date_stamp").cast("date").alias("created_date"),
        seconds_of_day("date_stamp").alias("created_seconds"),
        "cost_rate",
    )


def read_job_terms(
    spark: SparkSession, source_dir: str, settings: Settings
) -> DataFrame:
    """Build the job terms and materialize them, since every revenue output reads them several times."""
    job_master, bands = read_sources(spark, source_dir, "job_master", "cost_rate_bands")
    return materialize(build_job_terms(job_master, bands, settings.cost_rates))


def with_event_keys(postings: DataFrame) -> DataFrame:
    """Add the ``EVENT_KEYS`` columns to each posting; ``event_type`` is null if the posting maps to no event.

    A job's billings on the same day form a single event, whose time comes from the job master.
    """
    is_cost = is_transaction_type(*COST_TYPES)
    is_billing = is_transaction_type(BILLING_TYPE)
    event_type = (
        F.when(is_cost, F.col("transaction_type"))
        .when(is_billing, WORK_BILLED)
        .when(is_transaction_type(PROGRESS_TYPE), PERCENT_COMPLETE)
        .when(
            is_transaction_type(*CONTRACT_TYPES) & (F.col("amount") != 0),
            CONTRACT_VALUE,
        )
    )
    return postings.withColumns(
        {
            "event_type": event_type,
            "event_date": F.when(
                is_cost | is_billing, F.col("accounting_date")
            ).otherwise(F.col("transaction_date")),
            "seconds": F.when(~is_billing, parse_time_to_seconds("time_stamp")),
        }
    )


def aggregate_posting_events(
    postings: DataFrame, unposted: DataFrame | None = None
) -> DataFrame:
    """Sum ``amount`` per event in a single pass over the postings.

    A percent-complete event has one row per ``override``. Unposted vendor costs are assigned to the
    start of their day.
    """
    override = F.struct(
        sort_key("date_stamp", "time_stamp", "row_id").alias("entered"),
        F.col("amount").alias("share"),
    )
    lines = with_event_keys(
        postings.where(is_transaction_type(*COST_TYPES, *_CONTRACT_EVENT_TYPES))
    ).where(F.isnotnull("event_type"))
    lines = lines.select(
        *EVENT_KEYS,
        "amount",
        F.when(is_transaction_type(PROGRESS_TYPE), override).alias("override"),
    )
    if unposted is not None:
        lines = lines.union(
            unposted.select(
                "job",
                F.lit(UNPOSTED),
                "accounting_date",
                F.lit(0),
                "amount",
                F.lit(None),
            )
        )
    # Overrides are rare, and grouping by them keeps this a hash aggregation; max(override) would sort all postings.
    return lines.groupBy(*EVENT_KEYS, "override").agg(total("amount").alias("amount"))


def is_cost_event() -> Column:
    return F.col("event_type").isin(*COST_TYPES, UNPOSTED)


def cost_source() -> Column:
    return F.when(F.col("event_type") == UNPOSTED, UNPOSTED_SOURCE).otherwise(
        POSTED_SOURCE
    )


def _events_from_postings(posting_events: DataFrame, terms: DataFrame) -> DataFrame:
    is_contract_change = F.col("event_type") == CONTRACT_VALUE
    is_billing = F.col("event_type") == WORK_BILLED
    events = (
        posting_events.where(~is_cost_event())
        .groupBy(*EVENT_KEYS)
        .agg(
            sum_or_zero(F.when(is_contract_change, F.col("amount"))).alias("amount"),
            total(F.when(is_billing, coalesce_zero("amount"))).alias("billed"),
            F.max("override").alias("override"),
        )
    )
    seconds = F.when(is_billing, F.col("created_seconds")).otherwise(F.col("seconds"))
    return (
        skew_join(events, terms, "job", "inner")
        .withColumn("seconds", seconds)
        .select(*events.columns, "cost_rate")
    )


def _events_from_master(terms: DataFrame, rules: RevenueRules) -> DataFrame:
    def build_event(event_type: str, event_date: Column, amount: Column) -> Column:
        type_column = F.lit(event_type).alias("event_type")
        return F.struct(
            type_column,
            event_date.alias("event_date"),
            cast_to_total_type(amount).alias("amount"),
        )

    def get_grace_end_date(grace_days: int, *job_types: str) -> Column:
        return F.when(
            F.col("job_type_number").isin(*job_types),
            F.date_add("revised_comp_date", grace_days),
        )

    zero_amount = F.lit(0)
    candidate_events = F.array(
        build_event(SIZE, F.col("new_date"), F.col("size")),
        build_event(COMPLETE_DATE, F.col("actual_complete_date"), zero_amount),
        build_event(
            REBUILD_GRACE_ENDS,
            get_grace_end_date(rules.rebuild_grace_days, rules.rebuild_job_type),
            zero_amount,
        ),
        build_event(
            SHORT_JOB_GRACE_ENDS,
            get_grace_end_date(rules.short_job_grace_days, *rules.short_job_types),
            zero_amount,
        ),
    )
    is_valid_event = F.when(
        F.col("event_type") == SIZE, F.col("amount") != 0
    ).otherwise(F.isnotnull("event_date"))
    events = terms.select(
        "job",
        F.inline(candidate_events),
        F.col("created_seconds").alias("seconds"),
        "cost_rate",
    )
    return events.where(is_valid_event)


def build_contract_events(
    posting_events: DataFrame, terms: DataFrame, rules: RevenueRules
) -> DataFrame:
    """Build contract events for jobs with a master row, from their terms and ``aggregate_posting_events`` output.

    Only the estimated size and changes to the scheduled value adjust the contract, by ``amount``. The other
    events mark days on which revenue or billing changes without a cost posting. Billing events carry the
    ``billed`` amount, and percent-complete events carry the most recently entered ``override``.
    """
    master_events = _events_from_master(terms, rules)
    return _events_from_postings(posting_events, terms).unionByName(
        master_events, allowMissingColumns=True
    )


def read_contract_events(
    spark: SparkSession, source_dir: str, settings: Settings
) -> DataFrame:
    terms = read_job_terms(spark, source_dir, settings)
    posting_events = aggregate_posting_events(
        read_postings(spark, source_dir).where(
            is_transaction_type(*_CONTRACT_EVENT_TYPES)
        )
    )
    return build_contract_events(posting_events, terms, settings.revenue).drop(
        "billed", "override"
    )


def contract_events(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all events that change a job's contract or trigger a recalculation of its revenue."""
    return read_contract_events(spark, source_dir, settings).select(
        *EVENT_KEYS, "amount", "cost_rate"
    )
