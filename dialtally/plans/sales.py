"""Agent sales and their attribution to campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialtally.operators import attribution, balancing
from dialtally.plans.account import AccountSources
from dialtally.settings import DEFAULT_SETTINGS, Settings


def credited_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum sales units and amount by agent, month and the campaign label they were booked under."""
    account = AccountSources.open(spark, data_dir, settings)
    return attribution.credited_sales(account.sales)


def agent_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return activity per agent, month and campaign, with sales allocated by share of attempts."""
    account = AccountSources.open(spark, data_dir, settings)
    return account.agent_months


def sales_without_activity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return sales for agent-months with no dialler activity, excluding the generic card label."""
    account = AccountSources.open(spark, data_dir, settings)
    return attribution.sales_without_activity(account.tallies, settings)


def allocation_leakage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down the monthly difference between attributed and actual sales by cause."""
    account = AccountSources.open(spark, data_dir, settings)
    return attribution.compute_leakage(account.tallies, settings)


def lossless_allocation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate sales by attempts, using largest-remainder integer rounding to preserve totals."""
    account = AccountSources.open(spark, data_dir, settings)
    return attribution.allocate_largest_remainder(account.tallies)


def balanced_allocation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Allocate units to approximate the client-reported campaign mix, preserving agent totals."""
    account = AccountSources.open(spark, data_dir, settings)
    return balancing.balance_units(
        account.activity, account.sales, account.log_months, settings
    )
