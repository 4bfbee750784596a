"""Monthly forecasts for multiple series, using a linear trend times yearly seasonality.

The model uses running window aggregates, so a single pass forecasts each month from the preceding
months. The latest month holds the live forecast; earlier months form a backtest whose errors
determine the prediction interval. Each window partition has one row per month of one series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtally.functions.dates import month_window, month_index
from dialtally.functions.numbers import null_to_zero, ratio

# Half-width of a 90% prediction interval, in standard deviations.
INTERVAL_Z_SCORE = 1.645

# Weight, in years, of the prior that shrinks each calendar month's seasonal effect towards zero.
SEASONAL_PRIOR_YEARS = 0.5

# The interval uses a rolling window of forecast errors once it contains enough samples.
ERROR_WINDOW_SIZE = 12
MIN_ERROR_SAMPLES = 3


def with_forecast(monthly_fees: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add closed_months, model_point, model_low and model_high to rows of keys, period and fee.

    Each forecast uses only earlier months and is null for the first month of a series. Missing
    months are treated as gaps, not zeros.
    """
    month = month_index(F.col("period"))
    history_window = month_window(*keys).rowsBetween(Window.unboundedPreceding, -1)
    seasonal_window = month_window(*keys, month % 12).rowsBetween(
        Window.unboundedPreceding, -1
    )
    error_window = month_window(*keys).rowsBetween(-ERROR_WINDOW_SIZE, -1)

    mean_fee = F.avg("fee").over(history_window)
    mean_month = F.avg(month).over(history_window)
    slope = null_to_zero(F.regr_slope("fee", month).over(history_window))
    trend = mean_fee + slope * (month - mean_month)

    year_count = F.count("*").over(seasonal_window)
    seasonal_baseline = mean_fee + slope * (
        F.avg(month).over(seasonal_window) - mean_month
    )
    lift = null_to_zero(
        ratio(F.avg("fee").over(seasonal_window), seasonal_baseline) - 1
    )
    # The ratio is unstable when the trend is near zero, so clamp it to at most double the trend.
    clamped_lift = F.greatest(F.least(lift, F.lit(1.0)), F.lit(-1.0))
    seasonal_factor = 1 + clamped_lift * year_count / (
        year_count + SEASONAL_PRIOR_YEARS
    )

    forecast = F.col("model_point")
    squared_error = F.pow(F.col("fee") - forecast, 2)
    variance = F.when(
        F.count(squared_error).over(error_window) >= MIN_ERROR_SAMPLES,
        F.avg(squared_error).over(error_window),
    ).otherwise(F.var_pop("fee").over(history_window))
    margin = F.sqrt("variance") * INTERVAL_Z_SCORE
    return (
        monthly_fees.withColumns(
            {
                "closed_months": F.count("*").over(history_window),
                "model_point": trend * seasonal_factor,
            }
        )
        .withColumn("variance", variance)
        .withColumns({"model_low": forecast - margin, "model_high": forecast + margin})
        .drop("variance")
    )


def backtest(
    monthly_fees: DataFrame, keys: Sequence[str], min_history: int = 24
) -> DataFrame:
    """Return the actual fee, naive baseline and forecast for closed months with enough history.

    The naive baseline is the previous month's fee.
    """
    series_window = month_window(*keys)
    return (
        with_forecast(monthly_fees, keys)
        .withColumns(
            {
                "naive": F.max("fee").over(series_window.rangeBetween(-1, -1)),
                "closed": F.lead("period").over(series_window).isNotNull(),
            }
        )
        .filter(F.col("closed") & F.col("naive").isNotNull())
        .filter(F.col("closed_months") >= min_history)
        .select(
            *keys,
            "period",
            F.col("fee").alias("actual"),
            "naive",
            F.col("model_point").alias("forecast"),
            F.col("model_low").alias("low"),
            F.col("model_high").alias("high"),
        )
    )
