"""Agent rankings, performance quartiles and scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialtally.operators import attribution, standings, working_time
from dialtally.operators.rollup import roll_up_activity
from dialtally.plans.account import AccountSources
from dialtally.settings import DEFAULT_SETTINGS, Settings
from dialtally.storage.folders import checkpoint


def top_agents(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top 15 agents by sales amount, with their attempts and contact rate."""
    account = AccountSources.open(spark, data_dir, settings)
    return standings.get_top_sellers(account.sales, account.activity)


def agent_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top 10 agents by sales per month and campaign family, including rollups."""
    account = AccountSources.open(spark, data_dir, settings)
    return standings.rank_agents_by_sales(account.agent_months, settings)


def agent_quartiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each agent a performance quartile per month and campaign family."""
    account = AccountSources.open(spark, data_dir, settings)
    return standings.assign_quartiles(account.agent_months, settings)


def quartile_moves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count agents' month-over-month transitions between quartiles of units sold."""
    account = AccountSources.open(spark, data_dir, settings)
    return standings.quartile_moves(account.agent_months)


def agent_lever_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the commitments each agent would gain at the campaign's median rates."""
    account = AccountSources.open(spark, data_dir, settings)
    return standings.compute_lever_gaps(account.activity)


def agent_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join funnel, sales, working time and quality metrics into one row per agent and month."""
    account = AccountSources.open(spark, data_dir, settings)
    rollup = checkpoint(
        roll_up_activity(account.activity).drop("commitments", "amount")
    )
    agent_months = attribution.attribute_sales(rollup, account.sales, settings)
    agent_times = working_time.agent_times(rollup, settings)
    return standings.build_scorecard(agent_months, agent_times, account.reviews)
