"""Audit the manually maintained cost rate mapping sheets for gaps and overlaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.money import coalesce_zero, total
from tallybeam.operators.bands import band_lookup, build_disjoint_ranges
from tallybeam.operators.joins import skew_join
from tallybeam.plans.jobs.cost_rates import sheet_conditions
from tallybeam.plans.jobs.master import read_active_jobs
from tallybeam.settings import DEFAULTS, CostRateRules, Settings
from tallybeam.sources.tables import read_source
from tallybeam.storage.scratch import materialize
from tallybeam.storage.warehouse import publish

GAP_OVERLAP_JOBS_TABLE = "prepared/cost_rate_misfit_jobs"

_SIZED_SHEETS = ("general", "normal")
_FLAT_SHEETS = ("division", "prevailing")
_JOIN_KEYS = ["mapping", "lookup_key"]


def _lookup_key(division_col: str, type_col: str) -> Column:
    return (
        F.when(F.col("mapping") == "division", F.col(division_col))
        .otherwise(F.col(type_col))
        .alias("lookup_key")
    )


def get_rate_bands(cost_rate_bands: DataFrame) -> DataFrame:
    """Return the valid rate bands. Flat-rate bands are unbounded; size-based bands require both limits."""
    is_sized = (
        F.col("mapping").isin(*_SIZED_SHEETS)
        & F.isnotnull("lower_limit")
        & F.isnotnull("upper_limit")
    )
    limits = (
        F.when(is_sized, F.col(name)).alias(name)
        for name in ("lower_limit", "upper_limit")
    )
    valid_bands = cost_rate_bands.where(is_sized | F.col("mapping").isin(*_FLAT_SHEETS))
    return valid_bands.select(
        "mapping", _lookup_key("division", "type_number"), *limits, "band_id", "rate"
    )


def match_jobs_to_sheets(jobs: DataFrame, rules: CostRateRules) -> DataFrame:
    """Explode jobs with a contract into one row per applicable mapping sheet, regardless of rate precedence."""
    sheets = F.array(
        *(
            F.when(condition, sheet)
            for sheet, condition in sheet_conditions(rules).items()
        )
    )
    lookup_key = _lookup_key("cost_account_prefix", "job_type_number")
    job_sheets = jobs.withColumn("mapping", F.explode(sheets))
    job_sheets = job_sheets.select(
        "version_id", "dbid", "job", "total_contract", "mapping", lookup_key
    )
    return job_sheets.dropna(subset=["total_contract", *_JOIN_KEYS])


def audit_bands(
    jobs: DataFrame, cost_rate_bands: DataFrame, rules: CostRateRules
) -> tuple[DataFrame, DataFrame]:
    """Return each sheet's ranges with job counts and contract totals, and the jobs in a gap or overlap."""
    job_sheets = materialize(match_jobs_to_sheets(jobs, rules))
    finding = (
        F.when(F.col("band_count") == 0, "gap")
        .when(F.col("band_count") == 1, "covered")
        .otherwise("overlap")
    )
    ranges = build_disjoint_ranges(
        get_rate_bands(cost_rate_bands), _JOIN_KEYS, "band_id", also_for=job_sheets
    ).select(
        *_JOIN_KEYS,
        "from_amount",
        "to_amount",
        "band_count",
        finding.alias("finding"),
        "band_id",
        "rate",
    )
    matched_jobs = band_lookup(
        job_sheets, ranges, _JOIN_KEYS, "total_contract", how="inner"
    )
    range_keys = [*_JOIN_KEYS, "from_amount"]
    totals = matched_jobs.groupBy(*range_keys).agg(
        F.count("*").alias("job_count"), total("total_contract").alias("contract_total")
    )
    audited_ranges = skew_join(ranges, totals, range_keys, nulls_match=True)
    zero_filled_cols = {
        name: coalesce_zero(name) for name in ("job_count", "contract_total")
    }
    return audited_ranges.withColumns(zero_filled_cols), matched_jobs.where(
        F.col("band_count") != 1
    )


def cost_rate_band_audit(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each cost rate range's coverage and contract value, and publish the jobs in gaps or overlaps."""
    bands = read_source(spark, source_dir, "cost_rate_bands")
    ranges, gap_overlap_jobs = audit_bands(
        read_active_jobs(spark, source_dir), bands, settings.cost_rates
    )
    publish(GAP_OVERLAP_JOBS_TABLE, gap_overlap_jobs, settings)
    return ranges
