"""Query plans for agent headcount, working time and productivity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialtally.operators import headcount, working_time
from dialtally.operators.rollup import roll_up_activity
from dialtally.plans.account import AccountSources
from dialtally.settings import DEFAULT_SETTINGS, Settings
from dialtally.storage.folders import checkpoint


def headcount_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count distinct active agents per stored period and day."""
    sources = AccountSources.open(spark, data_dir, settings)
    return headcount.count_daily_agents(roll_up_activity(sources.activity))


def headcount_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the average and maximum daily headcount per month."""
    sources = AccountSources.open(spark, data_dir, settings)
    return headcount.summarize_monthly_headcount(roll_up_activity(sources.activity))


def headcount_turnover(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the agents who stayed, joined, returned or departed in each month."""
    sources = AccountSources.open(spark, data_dir, settings)
    return headcount.compute_turnover(sources.activity)


def approx_active_agents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate distinct agents per campaign, daily and over a trailing 30-day window."""
    sources = AccountSources.open(spark, data_dir, settings)
    return headcount.estimate_active_agents(sources.activity)


def agent_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate talk, available, handling and shift time per agent and month."""
    sources = AccountSources.open(spark, data_dir, settings)
    rollup = checkpoint(
        roll_up_activity(sources.activity).drop("contacts", "commitments", "amount")
    )
    return working_time.agent_times(rollup, settings)


def agent_productivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute occupancy and output per shift hour by agent and month, plus team occupancy."""
    sources = AccountSources.open(spark, data_dir, settings)
    return working_time.compute_productivity(sources.activity, settings)


def approx_time_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate median and upper-percentile handling, talk and shift times by month and campaign."""
    sources = AccountSources.open(spark, data_dir, settings)
    return working_time.estimate_percentiles(sources.activity)
