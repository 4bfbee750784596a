"""Agent shift time, talk time and productivity metrics.

The dialler has reported shift lengths in hours, seconds and milliseconds without recording the
unit, so it is inferred from the 95th percentile of the positive shift lengths.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.functions.columns import sum_columns
from dialtally.functions.numbers import is_finite, ratio, round_half_even
from dialtally.operators.conform import TIME_MEASURES
from dialtally.operators.ordering import exact_percentile, interpolate
from dialtally.settings import Settings
from dialtally.storage.folders import checkpoint

SHIFT_PERCENTILE = 0.95

# Shift units per hour when the percentile exceeds each threshold: milliseconds, then seconds.
SHIFT_DIVISORS_BY_THRESHOLD = {10_000: 3_600_000, 100: 3_600}

# The sketch's relative rank error is 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000
SKETCH_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def shift_unit_aggs(merged: bool = False) -> list[Column]:
    """Return the aggregate expressions used to infer the shift unit.

    They compute the number of positive shifts and, for each threshold, the count at or below it
    and the nearest value on each side. With ``merged``, they combine existing partial aggregates.
    """
    shift = F.when(F.col("shift") > 0, F.col("shift"))
    agg_specs = {"shifts": (F.count, F.sum, shift)}
    for threshold in SHIFT_DIVISORS_BY_THRESHOLD:
        agg_specs[f"shifts_within_{threshold}"] = (
            F.count,
            F.sum,
            F.when(shift <= threshold, shift),
        )
        agg_specs[f"shift_below_{threshold}"] = (
            F.max,
            F.max,
            F.when(shift <= threshold, shift),
        )
        agg_specs[f"shift_above_{threshold}"] = (
            F.min,
            F.min,
            F.when(shift > threshold, shift),
        )
    return [
        (merge_fn(name) if merged else agg_fn(value)).alias(name)
        for name, (agg_fn, merge_fn, value) in agg_specs.items()
    ]


def infer_shift_unit(shift_stats: DataFrame) -> DataFrame:
    """Return one row with the ``divisor`` that converts shift lengths to hours.

    ``shift_stats`` must contain the ``shift_unit_aggs`` columns. The result matches the exact
    percentile without a sort: the count of shifts up to a threshold determines which side the
    percentile falls on. If it lies between the two values adjacent to the threshold, it is
    interpolated from them.
    """
    target_rank = (F.col("shifts") - 1) * SHIFT_PERCENTILE

    def percentile_exceeds(threshold: int) -> Column:
        count_within = F.col(f"shifts_within_{threshold}")
        below = F.col(f"shift_below_{threshold}")
        above = F.col(f"shift_above_{threshold}")
        interpolated = interpolate(below, above, target_rank - F.floor(target_rank))
        return (target_rank >= count_within) | (
            (target_rank > count_within - 1) & (interpolated > threshold)
        )

    totals = shift_stats.agg(*shift_unit_aggs(merged=True))
    return totals.select(_select_divisor(percentile_exceeds).alias("divisor"))


def shift_divisor(shift_stats: DataFrame, settings: Settings) -> Column:
    """Return the configured shift units per hour, or a scalar subquery that infers the value."""
    if settings.shift_units_per_hour:
        return F.lit(settings.shift_units_per_hour)
    return infer_shift_unit(shift_stats).scalar()


def infer_shift_units_by_product(raw_activity: DataFrame) -> DataFrame:
    """Infer the shift unit for each stored period and product to detect unit changes."""
    shift = F.col("shift")
    keys = ["period", "product_id"]
    shifts = raw_activity.dropna(subset=keys).select(
        *keys, F.when(is_finite(shift) & (shift > 0), shift).alias("shift")
    )
    return exact_percentile(shifts, keys, "shift", SHIFT_PERCENTILE).select(
        *keys,
        F.col("value_count").alias("positive_rows"),
        F.col("percentile").alias("p95"),
        _select_divisor(lambda threshold: F.col("percentile") > threshold).alias(
            "divisor"
        ),
    )


def agent_times(rollup: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate talk, available, handling and shift time, attempts and days worked per agent-month.

    ``rollup`` is scanned again to infer the shift unit, so it should be cached or checkpointed.
    """
    divisor = shift_divisor(rollup, settings)
    sum_aggs = sum_columns(*TIME_MEASURES, "attempts", "rows")
    return (
        # Repartition once so that neither aggregation needs its own shuffle.
        rollup.repartition("agent", "period")
        .groupBy("agent", "period", "month")
        .agg(*sum_aggs, F.bit_count(F.bit_or("days")).alias("days"))
        .groupBy("agent", "period")
        .agg(*sum_aggs, *sum_columns("days"))
        .select(
            "agent",
            "period",
            round_half_even(F.col("talk"), 2).alias("talk"),
            round_half_even(F.col("available"), 2).alias("available"),
            round_half_even(F.col("aht") / F.col("rows"), 1).alias("aht"),
            round_half_even(F.col("shift") / divisor, 1).alias("shift_hours"),
            "attempts",
            "days",
        )
    )


def compute_productivity(activity: DataFrame, settings: Settings) -> DataFrame:
    """Compute occupancy and output per shift hour for each agent and month, plus team occupancy."""
    aggs = [
        *sum_columns("shift", "talk", "attempts", "commitments"),
        *shift_unit_aggs(),
    ]
    agent_totals = checkpoint(activity.groupBy("agent", "period").agg(*aggs))
    # One row per month. A window partitioned by month would put all its agents in one task.
    team_totals = agent_totals.groupBy("period").agg(
        F.sum("talk").alias("team_talk"), F.sum("shift").alias("team_shift")
    )
    hours = F.col("shift") / F.col("divisor")
    team_hours = F.col("team_shift") / F.col("divisor")
    return (
        agent_totals.join(F.broadcast(team_totals), "period")
        .withColumn("divisor", shift_divisor(agent_totals, settings))
        .select(
            "agent",
            "period",
            hours.alias("shift_hours"),
            ratio(F.col("talk"), hours).alias("occupancy"),
            ratio(F.col("attempts"), hours).alias("attempts_per_hour"),
            ratio(F.col("commitments"), hours).alias("commitments_per_hour"),
            ratio(F.col("team_talk"), team_hours).alias("team_occupancy"),
        )
    )


def estimate_percentiles(activity: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 of positive handling, talk and shift times with mergeable sketches."""
    keys = ["period", "campaign"]
    quantiles = F.percentile_approx(
        "value", list(SKETCH_QUANTILES.values()), SKETCH_ACCURACY
    )
    return (
        activity.unpivot(keys, ["aht", "talk", "shift"], "measure", "value")
        .filter(F.col("value") > 0)
        .groupBy(*keys, "measure")
        .agg(
            F.count("*").alias("value_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(SKETCH_QUANTILES)
            ),
        )
    )


def _select_divisor(exceeds: Callable[[int], Column]) -> Column:
    candidates = (
        F.when(exceeds(threshold), divisor)
        for threshold, divisor in SHIFT_DIVISORS_BY_THRESHOLD.items()
    )
    return F.coalesce(*candidates, F.lit(1))
