"""Revenue recognition rules that determine a job's percent complete and earned revenue on a given day."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybeam.functions import ColumnOrName
from tallybeam.functions.money import cast_to_total_type, divide_to_cents, share
from tallybeam.settings import RevenueRules

# Description suffixes that mark a job as voided or not sold.
UNSOLD_SUFFIXES = ("VOID", "JNS")


def earns_revenue() -> Column:
    """Return whether the job was sold, based on its description, or null if the description is null."""
    return ~reduce(
        or_, (F.col("description").endswith(suffix) for suffix in UNSOLD_SUFFIXES)
    )


def is_excluded(rules: RevenueRules) -> Column:
    return F.col("job").isin(list(rules.excluded_jobs))


def expected_cost(contract_value: ColumnOrName) -> Column:
    """Return the contract value times the job's ``cost_rate`` as a decimal, without rounding to cents."""
    return (cast_to_total_type(contract_value) * F.col("cost_rate")).cast(
        "decimal(38,6)"
    )


def completion_signals(rules: RevenueRules) -> dict[str, Column]:
    """Return named expressions that compare ``accounting_date`` with the job master's completion dates."""
    accounting_date = F.col("accounting_date")
    days_overdue = F.datediff(accounting_date, "revised_comp_date")
    is_short_job = F.col("job_type_number").isin(*rules.short_job_types)
    return {
        "days_overdue": days_overdue,
        "is_closed_out": F.col("actual_complete_date") <= accounting_date,
        "is_lapsed_short_job": is_short_job
        & (days_overdue >= rules.short_job_grace_days),
        "is_long_overdue": days_overdue >= rules.rebuild_grace_days,
    }


def with_revenue(df: DataFrame, rules: RevenueRules) -> DataFrame:
    """Add ``percent_actual``, ``percent_complete``, the ``deciding_rule`` that determined it, and ``jtd_revenue``.

    ``df`` must contain ``contract_value``, ``jtd_cost``, ``cost_rate``, ``percent_override`` and the
    ``completion_signals`` columns. A closed-out job is complete. Otherwise, a manual override takes precedence.
    Without one, the job is complete if it meets an overdue rule or its cost has reached the estimate. In all
    other cases, percent complete is the ratio of job-to-date cost to estimated cost.
    """
    contract_value = F.col("contract_value")
    cost = F.col("jtd_cost")
    rate = F.col("cost_rate")
    estimate = F.col("_estimate")
    cost_ratio = F.col("_spent")
    rule_percent = F.col("_decided")
    rule = F.col("deciding_rule")
    has_reached_estimate = cost >= estimate
    deciding_rule = (
        F.when(F.col("is_closed_out"), "completed")
        .when(F.col("percent_override") > 0, "override")
        .when(F.col("is_lapsed_short_job"), f"{rules.short_job_grace_days} days")
        .when(
            F.col("is_long_overdue") & (cost_ratio >= rules.nearly_done_share),
            f"{rules.rebuild_grace_days} days",
        )
        .when(has_reached_estimate, "cost reached")
        .otherwise("ratio")
    )
    rule_percent_expr = F.when(
        rule == "override", F.least("percent_override", F.lit(1))
    ).when(rule != "ratio", 1)
    # Since estimate = contract_value * rate, cost / estimate * contract_value simplifies to cost / rate.
    cost_based_revenue = F.when(estimate != 0, divide_to_cents(cost, rate)).when(
        cost_ratio == 0, 0
    )
    return (
        df.withColumn("_estimate", expected_cost(contract_value))
        .withColumn("_spent", share(cost, estimate))
        .withColumn("deciding_rule", deciding_rule)
        .withColumn("_decided", rule_percent_expr.cast("decimal(3,2)"))
        .withColumns(
            {
                "percent_actual": F.when(
                    F.col("is_closed_out") | has_reached_estimate, 1.0
                ).otherwise(cost_ratio),
                "percent_complete": F.coalesce(rule_percent.cast("double"), cost_ratio),
                "jtd_revenue": F.coalesce(
                    cast_to_total_type(rule_percent * contract_value),
                    cost_based_revenue,
                ),
            }
        )
        .drop("_estimate", "_spent", "_decided")
    )
