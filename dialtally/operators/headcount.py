"""Agent headcount and turnover metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtally.functions.campaigns import ALL, explode_with_total
from dialtally.functions.dates import add_periods
from dialtally.functions.numbers import round_half_even
from dialtally.functions.text import UNKNOWN_AGENT

# 2^14 registers give a standard error of 0.8% in a sketch of at most 16 KB.
SKETCH_BITS = 14


def count_daily_agents(rollup: DataFrame) -> DataFrame:
    """Count distinct agents per stored period and day from the output of ``roll_up_activity``."""
    return (
        rollup.groupBy("agent", "period", "month")
        .agg(F.bit_or("days").alias("days"))
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(30))))
        .filter(F.bit_get("days", "bit") == 1)
        .groupBy("period", F.date_add("month", "bit").alias("day"))
        .agg(F.count("*").alias("headcount"))
    )


def summarize_monthly_headcount(rollup: DataFrame) -> DataFrame:
    """Compute the mean and peak daily headcount and the number of days per stored period."""
    return (
        count_daily_agents(rollup)
        .groupBy("period")
        .agg(
            round_half_even(F.avg("headcount"), 1).alias("avg_headcount"),
            F.max("headcount").alias("max_headcount"),
            F.count("*").alias("days"),
        )
    )


def compute_turnover(activity: DataFrame) -> DataFrame:
    """Count the known agents who stayed, joined, returned or departed in each month."""
    period = F.col("period")
    agent_window = Window.partitionBy("agent").orderBy("period")
    prev_period = F.lag(period).over(agent_window)
    next_period = F.lead(period).over(agent_window)
    entry_status = (
        F.when(prev_period.isNull(), "joined")
        .when(prev_period == add_periods(period, -1), "stayed")
        .otherwise("returned")
    )
    exit_status = F.when(~next_period.eqNullSafe(add_periods(period, 1)), "departed")

    def build_event(month: Column, status_col: str) -> Column:
        return F.struct(month.alias("period"), F.col(status_col).alias("move"))

    active_statuses = ("stayed", "joined", "returned")
    return (
        activity.select("agent", "period")
        .filter(F.col("agent") != UNKNOWN_AGENT)
        .distinct()
        .withColumns({"entered": entry_status, "left": exit_status})
        .select(
            F.inline(
                F.array(
                    build_event(period, "entered"),
                    build_event(add_periods(period, 1), "left"),
                )
            )
        )
        .groupBy("period")
        .agg(
            F.count_if(F.col("move").isin(*active_statuses)).alias("active"),
            *(
                F.count_if(F.col("move") == status).alias(status)
                for status in (*active_statuses, "departed")
            ),
        )
        .filter(F.col("active") > 0)
    )


def estimate_active_agents(activity: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Estimate distinct agents per campaign, both daily and over a trailing window.

    The activity is scanned once to build a HyperLogLog sketch per campaign and day. The
    cross-campaign total and the trailing counts merge those sketches to avoid another scan.
    """
    trailing_window = (
        Window.partitionBy("campaign")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - trailing_days, Window.currentRow)
    )
    return (
        activity.filter(F.col("day").isNotNull())
        .groupBy("campaign", "day")
        .agg(
            F.count("*").alias("rows"),
            F.hll_sketch_agg("agent", SKETCH_BITS).alias("agents"),
        )
        .withColumn("campaign", explode_with_total(F.col("campaign"), ALL))
        .groupBy("campaign", "day")
        .agg(
            F.sum("rows").alias("row_count"), F.hll_union_agg("agents").alias("agents")
        )
        .select(
            "campaign",
            "day",
            "row_count",
            F.hll_sketch_estimate("agents").alias("agents_day"),
            F.hll_sketch_estimate(
                F.hll_union_agg("agents").over(trailing_window)
            ).alias(f"agents_{trailing_days}d"),
        )
    )
