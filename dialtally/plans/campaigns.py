"""Campaign performance queries."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from dialtally.functions.campaigns import ALL
from dialtally.operators import funnel
from dialtally.plans.account import AccountSources
from dialtally.settings import DEFAULT_SETTINGS, Settings


def campaign_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate attempts, contacts, commitments and amount by month and campaign."""
    account = AccountSources.open(spark, data_dir, settings)
    return account.campaign_months


def campaign_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate attempts, contacts, commitments and amount by day and campaign."""
    account = AccountSources.open(spark, data_dir, settings)
    return funnel.aggregate_daily(account.activity)


def campaign_slice(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    periods: Collection[int] | None = None,
    family: str = ALL,
    agents: Collection[str] | None = None,
) -> DataFrame:
    """Return filtered funnel metrics per agent, month and campaign, latest month first."""
    account = AccountSources.open(spark, data_dir, settings)
    metrics = funnel.aggregate_funnel(account.activity, "period", "campaign", "agent")
    return funnel.apply_report_filters(metrics, settings, periods, family, agents)


def funnel_filter_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate funnel metrics for every combination of agent, month and campaign filters."""
    account = AccountSources.open(spark, data_dir, settings)
    return funnel.aggregate_filter_combinations(account.activity, settings)


def kpi_month_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare monthly funnel KPIs with the previous month and the trailing three-month mean."""
    account = AccountSources.open(spark, data_dir, settings)
    return funnel.compare_months(account.campaign_months, settings)


def kpi_day_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare daily funnel KPIs with the same day of the month in prior months."""
    account = AccountSources.open(spark, data_dir, settings)
    return funnel.compare_days(funnel.aggregate_daily(account.activity), settings)


def leads_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the number of lead records loaded for dialling per month."""
    account = AccountSources.open(spark, data_dir, settings)
    return funnel.leads_monthly(account.leads)


def leads_vs_attempts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare loaded lead records with call attempts per month."""
    account = AccountSources.open(spark, data_dir, settings)
    return funnel.leads_vs_attempts(account.leads, account.campaign_months)


def leads_by_campaign(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate lead loads by month and campaign family, with attempts per record."""
    account = AccountSources.open(spark, data_dir, settings)
    return funnel.leads_by_family(account.leads, account.campaign_months, settings)
