"""Funnel metrics that drive client-confirmed sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialtally.operators import levers, reconciliation
from dialtally.plans.account import AccountSources
from dialtally.settings import DEFAULT_SETTINGS, Settings
from dialtally.small_tables import create_literal_table


def funnel_factors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute conversion rates from attempts to confirmed sales per work order and month."""
    account = AccountSources.open(spark, data_dir, settings)
    return _compute_factors(account)


def funnel_waterfall(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Attribute the monthly change in confirmed sales to volume and the three conversion rates."""
    account = AccountSources.open(spark, data_dir, settings)
    return levers.compute_waterfall(_compute_factors(account))


def funnel_diagnosis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the sales change, the worst-performing lever and the gain from restoring it."""
    account = AccountSources.open(spark, data_dir, settings)
    return levers.diagnose_sales_change(_compute_factors(account))


def kpi_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag conversion rates that have fallen well below their trailing three-month mean."""
    account = AccountSources.open(spark, data_dir, settings)
    return levers.detect_rate_drops(_compute_factors(account), settings)


def scenario_uplift(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    scenarios: DataFrame | None = None,
) -> DataFrame:
    """Estimate sales uplift and its tariff value per scenario (default: ``settings.scenarios``)."""
    account = AccountSources.open(spark, data_dir, settings)
    if scenarios is None:
        records = [scenario._asdict() for scenario in settings.scenarios]
        scenarios = create_literal_table(spark, records, levers.SCENARIO_SCHEMA)
    return levers.apply_scenarios(_compute_factors(account), scenarios, settings)


def sales_outlook(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast six months of confirmed sales per work order from the trend in closed months."""
    account = AccountSources.open(spark, data_dir, settings)
    return levers.forecast_sales_trend(_get_confirmed_sales(account), settings)


def _get_confirmed_sales(account: AccountSources) -> DataFrame:
    return reconciliation.with_client_count(
        account.billed_months, account.log_months, account.settings
    )


def _compute_factors(account: AccountSources) -> DataFrame:
    return levers.factors(_get_confirmed_sales(account), account.activity)
