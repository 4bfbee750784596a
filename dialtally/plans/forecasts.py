"""Month-end forecasts of index-linked billing and backtests of their accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialtally.operators import client_log, indexed_billing, nowcast, seasonal
from dialtally.plans.account import AccountSources
from dialtally.settings import DEFAULT_SETTINGS, Settings
from dialtally.storage.folders import checkpoint, new_work_folder
from dialtally.storage.report_folder import write_json

BRANCH_SERIES = ("branch_id", "series")


def billing_nowcast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    summary_dir: str | None = None,
) -> DataFrame:
    """Project the account's fees for the open month; empty if no rate is available.

    The nested summary is written as JSON to ``summary_dir``, by default a new shared directory.
    """
    account = AccountSources.open(spark, data_dir, settings)
    fees = checkpoint(_build_fee_series(account))
    if account.rate is not None:
        summary = nowcast.summary(fees, account.rate, settings.blend)
        write_json(summary, summary_dir or new_work_folder(spark, "nowcast-summary"))
    return nowcast.project_month_end(fees, ["series"], settings.blend)


def nowcast_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one nested record with the rate, month progress, forecasts and history."""
    account = AccountSources.open(spark, data_dir, settings)
    return nowcast.summary(_build_fee_series(account), account.rate, settings.blend)


def account_seasonal_nowcast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project the account's fees, blending in a trend and seasonality model."""
    account = AccountSources.open(spark, data_dir, settings)
    return nowcast.project_month_end_seasonal(
        _build_fee_series(account), ["series"], settings.blend
    )


def billing_growth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute month-over-month and year-over-year fee growth, projecting the open month."""
    account = AccountSources.open(spark, data_dir, settings)
    return nowcast.compute_growth(_build_fee_series(account), settings.blend)


def branch_nowcast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project each branch's fees for its own latest month."""
    account = AccountSources.open(spark, data_dir, settings)
    fees = _build_fee_series(account, "branch_id")
    return nowcast.project_month_end(
        fees, BRANCH_SERIES, settings.blend, per="log_rows"
    )


def seasonal_nowcast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project each branch's fees, blending in a trend and seasonality model."""
    account = AccountSources.open(spark, data_dir, settings)
    fees = _build_fee_series(account, "branch_id")
    return nowcast.project_month_end_seasonal(
        fees, BRANCH_SERIES, settings.blend, per="log_rows"
    )


def seasonal_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backtest the seasonal model with out-of-sample forecasts of historical total fees."""
    account = AccountSources.open(spark, data_dir, settings)
    fees = _build_fee_series(account, "branch_id").filter(
        F.col("series") == indexed_billing.TOTAL
    )
    return seasonal.backtest(fees, ["branch_id"])


def nowcast_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute branch projection errors at several cutoff days in each past month."""
    account = AccountSources.open(spark, data_dir, settings)
    return nowcast.compute_backtest_errors(
        nowcast.replay(account.priced_log, account.rate, settings)
    )


def nowcast_weight_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit the run-rate weight for each cutoff day from historical data."""
    account = AccountSources.open(spark, data_dir, settings)
    return nowcast.fit_weights(
        nowcast.replay(account.priced_log, account.rate, settings)
    )


def _build_fee_series(account: AccountSources, *keys: str) -> DataFrame:
    totals = client_log.aggregate_by_month(account.priced_log, *keys)
    return indexed_billing.build_fee_series(
        totals, account.rate, account.settings, *keys
    )
