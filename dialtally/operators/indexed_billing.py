"""Inflation-indexed billing: index units per operation plus a share of the amount.

Fees are linear in the log's measures, so the measures are aggregated before pricing.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtally.functions.columns import sum_columns
from dialtally.settings import Settings

TOTAL = "total"


def fees(rate: Column | float | None, settings: Settings) -> dict[str, Column]:
    """Build fee expressions for each series and their total from the log's measure columns."""
    unit_price = F.lit(rate).cast("double")
    series_fees = {
        fee.series: F.col(fee.ops) * fee.units_per_op * unit_price
        + F.col(fee.amount) * fee.amount_share
        for fee in settings.indexed_fees
    }
    return {**series_fees, TOTAL: reduce(add, series_fees.values())}


def fee_columns(rate: Column | float | None, settings: Settings) -> list[Column]:
    """Return the ``fees`` expressions aliased as ``<series>_fee``."""
    return [fee.alias(f"{series}_fee") for series, fee in fees(rate, settings).items()]


def filter_priceable_rows(df: DataFrame, rate: float | None) -> DataFrame:
    """Return all rows if a rate is available, otherwise an empty DataFrame."""
    return df.filter(F.lit(rate is not None))


def build_fee_series(
    monthly_totals: DataFrame, rate: float | None, settings: Settings, *keys: str
) -> DataFrame:
    """Return monthly fees in long format: ``keys``, series, period, days, log_rows and fee."""
    fee_structs = (
        F.struct(F.lit(name).alias("series"), fee.alias("fee"))
        for name, fee in fees(rate, settings).items()
    )
    return filter_priceable_rows(monthly_totals, rate).select(
        *keys, "period", "days", "log_rows", F.inline(F.array(*fee_structs))
    )


def history(
    monthly_totals: DataFrame, rate: float | None, settings: Settings
) -> DataFrame:
    """Return monthly measures and whole-peso fees at a single rate, flagging the latest month."""
    latest_period = monthly_totals.agg(F.max("period")).scalar()
    return filter_priceable_rows(monthly_totals, rate).select(
        "period",
        "days",
        *settings.indexed_measures,
        *(
            F.rint(fee).alias(f"{series}_fee")
            for series, fee in fees(rate, settings).items()
        ),
        (F.col("period") == latest_period).alias("is_current"),
    )


def compute_daily_fees(
    log: DataFrame, rate: float | None, settings: Settings
) -> DataFrame:
    """Compute daily fees across all branches, with a month-to-date total."""
    month_to_date_window = Window.partitionBy("period").orderBy("day")
    return (
        filter_priceable_rows(log, rate)
        .groupBy("period", "day")
        .agg(*sum_columns(*settings.indexed_measures))
        .select("day", "period", *fee_columns(rate, settings))
        .withColumn("fee_to_date", F.sum(f"{TOTAL}_fee").over(month_to_date_window))
    )


def compute_fees_at_daily_rates(
    log: DataFrame,
    daily_rates: DataFrame,
    current_rate: float | None,
    settings: Settings,
) -> DataFrame:
    """Compute monthly fees per branch, pricing the same rows at daily and current rates.

    ``daily_rates`` has one row per calendar day, so it is small enough to broadcast.
    """
    rate = F.col("rate")
    fee_at_current_rate = F.when(rate.isNotNull(), fees(current_rate, settings)[TOTAL])
    return (
        log.join(F.broadcast(daily_rates.select("day", "rate")), "day", "left")
        .groupBy("branch_id", "period")
        .agg(
            F.count(rate).alias("priced_rows"),
            F.count_if(rate.isNull()).alias("unpriced_rows"),
            F.sum(fees(rate, settings)[TOTAL]).alias("fee_at_daily_rate"),
            F.sum(fee_at_current_rate).alias("fee_at_current_rate"),
        )
    )
