"""Client log queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialtally.operators import client_log, funnel
from dialtally.plans.account import AccountSources
from dialtally.settings import DEFAULT_SETTINGS, Settings


def client_log_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return monthly log totals and the insurance cross-sell rate for the reporting window."""
    account = AccountSources.open(spark, data_dir, settings)
    return account.log_months


def client_log_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return drill-down log rows in the reporting window, with measures truncated to integers."""
    account = AccountSources.open(spark, data_dir, settings)
    return client_log.build_daily_report(account.recent_log)


def product_mix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each product's share of monthly operations."""
    account = AccountSources.open(spark, data_dir, settings)
    return client_log.product_mix(account.log_months)


def log_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find runs of missing weekdays per branch; these gaps distort billing and projections."""
    account = AccountSources.open(spark, data_dir, settings)
    return client_log.find_reporting_gaps(account.log)


def commitment_lag_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Correlate commitments with sales in the client log for each lag in days."""
    account = AccountSources.open(spark, data_dir, settings)
    return client_log.correlate_commitment_lags(
        funnel.aggregate_daily(account.activity),
        client_log.build_daily_report(account.recent_log),
        settings,
    )
