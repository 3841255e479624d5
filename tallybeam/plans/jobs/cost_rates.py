"""Estimated cost rates: each job's expected cost as a share of its contract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallybeam.functions.codes import job_year
from tallybeam.functions.money import RATE_TYPE
from tallybeam.operators.joins import skew_join
from tallybeam.plans.jobs.master import read_active_jobs
from tallybeam.settings import DEFAULTS, CostRateRules, Settings
from tallybeam.sources.tables import read_source

# Jobs that pay prevailing wages are the ones that require daily time entry.
_PREVAILING_WAGE_CONTROL = "Require Daily Entry"


def _first_rate(mapping: str) -> Column:
    """Return the group's rate with the lowest ``band_id`` in the given mapping sheet."""
    return F.min_by("rate", F.when(F.col("mapping") == mapping, F.col("band_id")))


def _size_bands(mapping: str) -> Column:
    """Collect the group's size bands from the given mapping sheet into a small array sorted by ``band_id``."""
    band = F.struct("band_id", "lower_limit", "upper_limit", "rate")
    return F.sort_array(F.collect_list(F.when(F.col("mapping") == mapping, band)))


def _rate_for_contract(bands: str) -> Column:
    """Return the rate of the band containing the contract. On a shared boundary, the lower ``band_id`` is used."""
    matches = F.filter(
        bands,
        lambda band: F.col("total_contract").between(
            band["lower_limit"], band["upper_limit"]
        ),
    )
    return F.get(matches, 0)["rate"]


def _pays_prevailing_wages() -> Column:
    return F.col("daily_entry_control") == _PREVAILING_WAGE_CONTROL


def sheet_conditions(rules: CostRateRules) -> dict[str, Column]:
    """Return each mapping sheet's job predicate. Several may match; ``with_cost_rates`` resolves precedence."""
    year = job_year("job")
    last_year = rules.last_division_year
    has_own_sheets = F.col("dbid") == rules.own_sheet_company
    return {
        "division": year <= f"{last_year:02d}",
        "general": F.col("dbid").isin(*rules.general_companies)
        & (year >= f"{last_year + 1:02d}"),
        "normal": has_own_sheets,
        "prevailing": has_own_sheets & _pays_prevailing_wages(),
    }


def with_cost_rates(
    jobs: DataFrame, cost_rate_bands: DataFrame, rules: CostRateRules
) -> DataFrame:
    """Add each mapping sheet's rate and the effective ``cost_rate`` to ``active_jobs`` rows.

    The sheets are pre-aggregated to one row per division and one per job type, so the joins
    cannot fan out and the jobs need no re-aggregation.
    """
    by_division = cost_rate_bands.groupBy(
        F.col("division").alias("cost_account_prefix")
    ).agg(_first_rate("division").alias("division_rate"))
    by_type = cost_rate_bands.groupBy(
        F.col("type_number").alias("job_type_number")
    ).agg(
        _size_bands("general").alias("general_bands"),
        _size_bands("normal").alias("normal_bands"),
        _first_rate("prevailing").alias("prevailing_rate"),
    )
    conditions = sheet_conditions(rules)
    is_legacy_job = job_year("job").try_cast("int") <= rules.last_division_year

    job_rates = skew_join(
        skew_join(jobs, by_division, "cost_account_prefix"), by_type, "job_type_number"
    ).withColumns(
        {
            "division_rate": F.when(conditions["division"], F.col("division_rate")),
            "general_rate": F.when(
                conditions["general"], _rate_for_contract("general_bands")
            ),
            "normal_rate": F.when(
                conditions["normal"], _rate_for_contract("normal_bands")
            ),
            "prevailing_rate": F.when(
                conditions["prevailing"], F.col("prevailing_rate")
            ),
        }
    )
    effective_rate = F.coalesce(
        F.when(F.col("estimated_cost_override") > 0, F.col("estimated_cost_override")),
        F.when(
            (F.col("dbid") == rules.own_sheet_company) & is_legacy_job,
            F.lit(rules.own_sheet_flat_rate),
        ),
        "division_rate",
        "general_rate",
        F.when(_pays_prevailing_wages(), F.col("prevailing_rate")).otherwise(
            F.col("normal_rate")
        ),
    )
    return job_rates.withColumn("cost_rate", effective_rate.cast(RATE_TYPE)).drop(
        "general_bands", "normal_bands"
    )


def estimated_cost_rate(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each job's estimated cost rate and the candidate rates from the four mapping sheets."""
    bands = read_source(spark, source_dir, "cost_rate_bands")
    return with_cost_rates(
        read_active_jobs(spark, source_dir), bands, settings.cost_rates
    ).select(
        "version_id",
        "dbid",
        "job",
        "job_type_number",
        "total_contract",
        "division_rate",
        "general_rate",
        "normal_rate",
        "prevailing_rate",
        "cost_rate",
    )
