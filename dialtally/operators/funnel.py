"""Aggregate campaign sales funnel metrics and lead volumes."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.functions.campaigns import (
    ALL,
    ALL_AGENTS,
    ALL_PERIODS,
    explode_with_total,
    explode_family_with_total,
    campaign_family,
)
from dialtally.functions.columns import sum_columns
from dialtally.functions.dates import month_window, to_period
from dialtally.functions.numbers import null_to_zero, ratio
from dialtally.operators.conform import FUNNEL_MEASURES
from dialtally.settings import Settings


def aggregate_funnel(activity: DataFrame, *keys: str) -> DataFrame:
    """Sum the four funnel measures by ``keys``."""
    return activity.groupBy(*keys).agg(*sum_columns(*FUNNEL_MEASURES))


def aggregate_monthly(activity: DataFrame) -> DataFrame:
    """Aggregate the funnel per stored period and campaign, including rows with a null day."""
    return aggregate_funnel(activity, "period", "campaign")


def aggregate_daily(activity: DataFrame) -> DataFrame:
    """Aggregate the funnel per day and campaign, excluding rows with a null day."""
    return aggregate_funnel(
        activity.filter(F.col("day").isNotNull()), "day", "campaign"
    )


def conversion_rates() -> dict[str, Column]:
    """Return the funnel conversion rates, each null unless its denominator is positive."""
    return {
        "contact_rate": ratio(F.col("contacts"), F.col("attempts")),
        "commit_rate": ratio(F.col("commitments"), F.col("contacts")),
    }


def apply_report_filters(
    df: DataFrame,
    settings: Settings,
    periods: Collection[int] | None = None,
    family: str = ALL,
    agents: Collection[str] | None = None,
) -> DataFrame:
    """Apply the report's month, campaign and agent filters, and sort by newest month first."""
    if periods is not None:
        df = df.filter(F.col("period").isin(list(periods)))
    if family != ALL:
        df = df.filter(campaign_family(F.col("campaign"), settings) == family)
    if agents is not None:
        df = df.filter(F.col("agent").isin(list(agents)))
    tiebreakers = [name for name in ("campaign", "agent") if name in df.columns]
    return df.orderBy(F.desc("period"), *tiebreakers)


def aggregate_filter_combinations(activity: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate the funnel for every agent, month and family combination, including "all" totals.

    Rows are pre-aggregated per agent before being exploded into the total groups. Team totals are
    rolled up from the agent rows, which replaces a distinct count of agents with a plain count.
    """
    exploded = (
        aggregate_funnel(activity, "agent", "period", "campaign")
        .withColumn("family", explode_family_with_total(settings))
        .withColumn("period", explode_with_total(F.col("period"), ALL_PERIODS))
    )
    agent_totals = aggregate_funnel(exploded, "agent", "period", "family").withColumn(
        "agents", F.lit(1)
    )
    team_totals = (
        agent_totals.groupBy("period", "family")
        .agg(*sum_columns(*FUNNEL_MEASURES, "agents"))
        .withColumn("agent", F.lit(ALL_AGENTS))
    )
    return agent_totals.unionByName(team_totals).withColumns(conversion_rates())


def compare_months(monthly_funnel: DataFrame, settings: Settings) -> DataFrame:
    """Compare each family's monthly KPIs with the previous month and the prior three-month mean."""
    exploded = monthly_funnel.withColumn("family", explode_family_with_total(settings))
    return _compare_with_prior_months(
        aggregate_funnel(exploded, "family", "period"), "period", aligned_on=[]
    )


def compare_days(daily_funnel: DataFrame, settings: Settings) -> DataFrame:
    """Compare each family's daily KPIs with the same day of the month in prior months."""
    exploded = daily_funnel.withColumn("family", explode_family_with_total(settings))
    daily_totals = aggregate_funnel(exploded, "family", "day").withColumn(
        "period", to_period(F.col("day"))
    )
    return _compare_with_prior_months(
        daily_totals, "day", aligned_on=[F.dayofmonth("day")]
    )


def leads_monthly(leads: DataFrame) -> DataFrame:
    """Sum the lead records loaded for dialling per month."""
    return leads.groupBy("period").agg(*sum_columns("records"))


def leads_vs_attempts(leads: DataFrame, monthly_funnel: DataFrame) -> DataFrame:
    """Return total lead records and attempts for each month that has leads."""
    attempts = monthly_funnel.groupBy("period").agg(*sum_columns("attempts"))
    return leads_monthly(leads).join(attempts, "period", "left").fillna(0, ["attempts"])


def leads_by_family(
    leads: DataFrame, monthly_funnel: DataFrame, settings: Settings
) -> DataFrame:
    """Sum loads, records and attempts per month and family. Unmapped leads count under ``ALL``."""
    leads_and_attempts = (
        leads.groupBy("period", "campaign")
        .agg(F.count("*").alias("loads"), *sum_columns("records"))
        .unionByName(monthly_funnel, allowMissingColumns=True)
        .withColumn("family", explode_family_with_total(settings))
    )
    return (
        leads_and_attempts.groupBy("period", "family")
        .agg(
            *sum_columns("loads", "records"),
            null_to_zero(F.sum("attempts")).alias("attempts"),
        )
        .filter(F.col("family").isNotNull() & F.col("loads").isNotNull())
        .withColumn("attempts_per_record", ratio(F.col("attempts"), F.col("records")))
    )


def _compare_with_prior_months(
    metrics: DataFrame, time_col: str, aligned_on: Sequence[Column]
) -> DataFrame:
    keys = [name for name in metrics.columns if name not in FUNNEL_MEASURES]
    kpi_window = month_window("family", "kpi", *aligned_on)
    return metrics.unpivot(keys, list(FUNNEL_MEASURES), "kpi", "current_value").select(
        "family",
        time_col,
        "kpi",
        "current_value",
        F.max("current_value")
        .over(kpi_window.rangeBetween(-1, -1))
        .alias("previous_value"),
        F.avg("current_value").over(kpi_window.rangeBetween(-3, -1)).alias("avg_3m"),
    )
