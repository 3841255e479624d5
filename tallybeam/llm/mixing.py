"""Data mixing with source weights that vary during training. Uses only built-in Spark functions.

A source's schedule lists its weight at evenly spaced points from the start of training (0) to the end (1),
with linear interpolation between them. The integral of the schedule is the source's cumulative demand: the
fraction of its target that should have been read by each point. The source's documents are concatenated in a
seeded order that repeats on every pass, and each is positioned where cumulative demand reaches its midpoint.
Sorting by that position interleaves the sources.

The running total within a source is computed per block, so no task holds an entire source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybeam.functions.money import coalesce_zero
from tallybeam.operators.joins import skew_join
from tallybeam.operators.windows import (
    SeriesSpec,
    preceding_frame,
    with_global_row_number,
    cumulative_frame,
    spread,
)
from tallybeam.storage.scratch import materialize

_BLOCKS_PER_PARTITION = 8
_SOURCE_SERIES = SeriesSpec(["source"], "block", ["draw", "doc_id", "size"])


def word_count(text_col: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def assign_schedules(
    documents: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, ordered by code point with nulls last."""
    sources = with_global_row_number(
        documents.select("source").distinct(), [F.asc_nulls_last("source")], "turn"
    )
    choices = F.array(
        *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return sources.select(
        "source",
        F.get(choices, ((F.col("turn") - 1) % len(schedules)).cast("int")).alias(
            "schedule"
        ),
    )


def plan_curriculum(
    documents: DataFrame,
    schedules: DataFrame,
    budget: float = 1.5,
    max_passes: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute when, and how often, each document is read during training.

    ``documents`` has ``doc_id``, ``source`` and ``size``, in words or tokens. ``schedules`` has one row per
    ``source``, whose ``schedule`` is a list of weights. ``budget`` times the total size is allocated to the sources
    by mean weight. Each target is capped at ``max_passes`` times the source size, and the excess is redistributed
    to the other sources by weight.

    Returns every row with ``source_size``, its source's ``target``, ``positions`` (one value in [0, 1] per read)
    and ``taken`` (its size times its read count). Documents are never truncated, so a source deviates from its
    target by at most half a document.

    A null source is treated as a regular source. Sources without a schedule are skipped, as are documents whose
    size is null or 0. Null or negative weights count as 0. Duplicate rows and rows with a null id are treated as
    separate documents. The result depends on the seed, but not on the order or partitioning of the input.
    """
    sized = documents.drop("source_size", "target", "positions", "taken").select(
        F.struct("*").alias("row"),
        "doc_id",
        "source",
        F.greatest("size", F.lit(0)).cast("long").alias("size"),
    )
    block_count = _BLOCKS_PER_PARTITION * int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hashed = sized.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "size"))
    hashed = hashed.withColumn("block", F.floor(F.col("draw") / 2.0**64 * block_count))
    blocks = materialize(
        hashed.groupBy(*_SOURCE_SERIES.block_keys).agg(F.sum("size").alias("size"))
    )

    totals = blocks.groupBy("source").agg(F.sum("size").alias("source_size"))
    scheduled = skew_join(
        totals, schedules.select("source", "schedule"), "source", nulls_match=True
    )
    sources = materialize(_add_cumulative_demand(scheduled))
    sources = sources.withColumn(
        "target", _allocate_budget(sources, budget, max_passes)
    )

    block_offsets = blocks.withColumn(
        "start",
        coalesce_zero(
            F.sum("size").over(preceding_frame(_SOURCE_SERIES.across_blocks))
        ),
    ).drop("size")
    end_offset = F.col("start") + F.sum("size").over(
        cumulative_frame(_SOURCE_SERIES.inside_block)
    )
    with_offsets = spread(hashed, block_offsets, _SOURCE_SERIES).withColumn(
        "end", end_offset
    )

    midpoint = F.col("end") - F.col("size") / 2
    read_offsets = F.array(
        *(midpoint + pass_idx * F.col("source_size") for pass_idx in range(max_passes))
    )
    selected_offsets = F.filter(
        read_offsets, lambda offset: (F.col("size") > 0) & (offset <= F.col("target"))
    )
    positions = F.transform(
        selected_offsets,
        lambda offset: _invert_cumulative_demand(offset / F.col("target")),
    )
    plan = skew_join(with_offsets, sources, "source", nulls_match=True).withColumn(
        "positions", positions
    )
    sampled_size = F.size("positions") * F.col("size")
    return plan.select(
        "row.*", "source_size", "target", "positions", sampled_size.alias("taken")
    )


def build_training_order(plan: DataFrame) -> DataFrame:
    """Explode the plan to one row per read, range-sorted by ``position`` with ties broken by source and id."""
    exploded = plan.withColumn("position", F.explode("positions")).drop("positions")
    return exploded.orderBy("position", "source", "doc_id")


def _add_cumulative_demand(sources: DataFrame) -> DataFrame:
    """Add the mean ``weight`` and ``demand``, the schedule's cumulative trapezoidal integral with unit spacing."""
    weights = F.transform(
        "schedule", lambda weight: F.greatest(weight.cast("double"), F.lit(0.0))
    )
    constant_schedule = F.array_repeat(F.coalesce(F.get(weights, 0), F.lit(0.0)), 2)
    schedule = F.col("schedule")
    demand = F.aggregate(
        F.sequence(F.lit(1), F.size(schedule) - 1),
        F.array(F.lit(0.0)),
        lambda acc, i: F.array_append(
            acc, F.element_at(acc, -1) + (schedule[i - 1] + schedule[i]) / 2
        ),
    )
    return (
        sources.withColumn(
            "schedule",
            F.when(F.size(weights) > 1, weights).otherwise(constant_schedule),
        )
        .withColumn("demand", demand)
        .withColumn("weight", F.element_at("demand", -1) / (F.size(schedule) - 1))
    )


def _allocate_budget(sources: DataFrame, budget: float, max_passes: int) -> Column:
    """Allocate the budget by water-filling: raise the rate per unit weight until uncapped sources use the remainder."""
    cap = max_passes * F.col("source_size")
    weight = F.col("weight")
    rate = 0.0
    while True:
        is_capped = cap <= rate * weight
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        (next_rate,) = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()
        if next_rate is None or next_rate <= rate:
            return F.least(cap.cast("double"), rate * weight)
        rate = next_rate


def _invert_cumulative_demand(fraction: Column) -> Column:
    """Return the training position at which demand reaches ``fraction``, in (0, 1], of its total.

    Demand is quadratic in time within each schedule step.
    """
    schedule = F.col("schedule")
    demand = F.col("demand")
    target_demand = fraction * F.element_at(demand, -1)
    step = F.size(F.filter(demand, lambda x: x < target_demand)) - 1
    residual = target_demand - demand[step]
    intercept = schedule[step]
    slope = schedule[step + 1] - schedule[step]
    offset = (
        2
        * residual
        / (
            intercept
            + F.sqrt(
                F.greatest(intercept * intercept + 2 * slope * residual, F.lit(0.0))
            )
        )
    )
    return (step + F.least(offset, F.lit(1.0))) / (F.size(schedule) - 1)
