"""Attribute each agent's credited sales to the campaigns the agent worked on.

The label on a sale is less reliable than the dialler's record of what was offered, so an agent's
monthly sales are summed and then allocated by attempts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtally.functions.columns import sum_columns
from dialtally.functions.numbers import (
    round_to_long,
    null_to_zero,
    ratio,
    integer_divide,
)
from dialtally.settings import Settings

AGENT_MONTH_KEYS = ("agent", "period")
EFFORT_MEASURES = ("attempts", "contacts")
SALES_MEASURES = ("units", "amount")
TOTALLED_MEASURES = ("attempts", *SALES_MEASURES)
UNASSIGNED = "UNASSIGNED"


def attribute_sales(
    activity: DataFrame, sales: DataFrame, settings: Settings
) -> DataFrame:
    """Return effort and allocated sales per agent, month and campaign. Inputs may be aggregated."""
    return allocate_proportionally(aggregate_agent_totals(activity, sales), settings)


def union_effort_and_sales(activity: DataFrame, sales: DataFrame) -> DataFrame:
    """Union activity and sales, filling each side's missing measures with nulls."""
    effort = activity.select(*AGENT_MONTH_KEYS, "campaign", *EFFORT_MEASURES)
    return effort.unionByName(sales, allowMissingColumns=True)


def aggregate_agent_totals(activity: DataFrame, sales: DataFrame) -> DataFrame:
    """Sum effort and sales per agent, month and campaign, adding agent-month ``total_`` columns.

    A sum is null if its input has no rows for the group. Both inputs are partially aggregated
    before the shuffle and never joined, so a shared login with a third of all rows causes no skew.
    """
    agent_month_window = Window.partitionBy(*AGENT_MONTH_KEYS)
    return (
        union_effort_and_sales(activity, sales)
        .groupBy(*AGENT_MONTH_KEYS, "campaign")
        .agg(*sum_columns(*EFFORT_MEASURES, *SALES_MEASURES))
        .withColumns(
            {
                f"total_{name}": F.sum(name).over(agent_month_window)
                for name in TOTALLED_MEASURES
            }
        )
    )


def allocate_proportionally(tallies: DataFrame, settings: Settings) -> DataFrame:
    """Allocate sales by share of attempts, rounding each allocation to the nearest integer.

    This is the published attribution. It doesn't preserve totals; ``compute_leakage`` reports the
    difference. For agents without activity, sales keep their original labels, and those with the
    generic card label are dropped.
    """
    return tallies.filter(_is_published(settings)).select(
        *AGENT_MONTH_KEYS,
        "campaign",
        *(null_to_zero(name).alias(name) for name in EFFORT_MEASURES),
        *(_proportional_part(name).alias(name) for name in SALES_MEASURES),
    )


def sales_without_activity(tallies: DataFrame, settings: Settings) -> DataFrame:
    """Return the published sales of agents with no dialler activity in the month."""
    return allocate_proportionally(tallies.filter(~_has_activity()), settings).drop(
        *EFFORT_MEASURES
    )


def compute_leakage(tallies: DataFrame, settings: Settings) -> DataFrame:
    """Reconcile credited sales with ``allocate_proportionally`` output per month and measure."""
    is_generic = ~_has_activity() & (F.col("campaign") == settings.card_family)

    def build_breakdown(measure: str) -> Column:
        sold = F.col(measure)
        components = {
            "published": F.when(_is_published(settings), _proportional_part(measure)),
            "lost_idle": F.when(F.col("total_attempts") <= 0, sold),
            "lost_generic": F.when(is_generic, sold),
        }
        return F.struct(
            F.lit(measure).alias("measure"),
            F.sum(sold).alias("sold"),
            *(
                null_to_zero(F.sum(expr)).alias(name)
                for name, expr in components.items()
            ),
        )

    explained = F.col("published") + F.col("lost_idle") + F.col("lost_generic")
    return (
        tallies.filter(_has_sales())
        .groupBy("period")
        .agg(F.array(*map(build_breakdown, SALES_MEASURES)).alias("measures"))
        .select("period", F.inline("measures"))
        .withColumn("rounding", F.col("sold") - explained)
    )


def allocate_largest_remainder(tallies: DataFrame) -> DataFrame:
    """Allocate sales to campaigns with attempts, as integers that sum exactly to the total.

    Sales of an agent with no such campaign go to ``UNASSIGNED``. Every step reuses the input's
    partitioning, and each window partition holds one row per campaign.
    """
    attempts = F.col("attempts")
    allocations = (
        tallies.filter(_has_sales())
        .select(
            *AGENT_MONTH_KEYS,
            F.when(attempts > 0, F.col("campaign"))
            .otherwise(UNASSIGNED)
            .alias("campaign"),
            F.greatest(attempts, F.lit(0)).alias("attempts"),
            *(F.col(f"total_{name}").alias(name) for name in SALES_MEASURES),
        )
        .distinct()
        .withColumn(
            "attempted", F.sum(attempts).over(Window.partitionBy(*AGENT_MONTH_KEYS))
        )
        .filter((attempts > 0) | (F.col("attempted") == 0))
    )
    for name in SALES_MEASURES:
        allocations = _apportion(allocations, name)
    return allocations.select(
        *AGENT_MONTH_KEYS, "campaign", "attempts", *SALES_MEASURES
    )


def credited_sales(sales: DataFrame) -> DataFrame:
    """Sum sales per agent, month and original campaign label, before attribution."""
    return sales.groupBy(*AGENT_MONTH_KEYS, "campaign").agg(
        *sum_columns(*SALES_MEASURES)
    )


def _has_activity() -> Column:
    return F.col("total_attempts").isNotNull()


def _has_sales() -> Column:
    return F.col("total_units").isNotNull()


def _is_published(settings: Settings) -> Column:
    has_non_generic_sales = F.col("units").isNotNull() & (
        F.col("campaign") != settings.card_family
    )
    return F.col("attempts").isNotNull() | (~_has_activity() & has_non_generic_sales)


def _proportional_part(measure: str) -> Column:
    # Compute the share first. The order affects floating-point rounding: 11 * (15 / 22) is just
    # below 7.5, while 11 * 15 / 22 is exactly 7.5.
    share = ratio(F.col("attempts"), F.col("total_attempts"))
    allocation = null_to_zero(round_to_long(F.col(f"total_{measure}") * share))
    return F.when(_has_activity(), allocation).otherwise(F.col(measure))


def _apportion(df: DataFrame, total_col: str) -> DataFrame:
    """Replace ``total_col`` with each row's largest-remainder allocation.

    A row without attempts must be the only row for its agent and month.
    """
    abs_total = F.abs(total_col)
    weight = F.greatest("attempts", F.lit(1))
    total_weight = F.greatest("attempted", F.lit(1))
    # Decimal arithmetic is slow, so fall back to it only when amount * attempts overflows a bigint.
    products = (
        F.try_multiply(abs_total, weight),
        abs_total.cast("decimal(19,0)") * weight,
    )
    quotas = df.withColumns(
        {
            "quota": F.coalesce(
                *(integer_divide(product, total_weight) for product in products)
            ),
            "remainder": F.coalesce(
                *((product % total_weight).cast("bigint") for product in products)
            ),
        }
    )
    rank_window = Window.partitionBy(*AGENT_MONTH_KEYS).orderBy(
        F.desc("remainder"), "campaign"
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    should_round_up = F.row_number().over(rank_window) <= abs_total - F.sum(
        "quota"
    ).over(full_window)
    allocation = F.col("quota") + should_round_up.cast("bigint")
    return quotas.withColumn(
        total_col, F.when(F.col(total_col) < 0, -allocation).otherwise(allocation)
    )
