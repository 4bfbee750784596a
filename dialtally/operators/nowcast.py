"""Month-end fee projections for the open month.

Three estimates are blended: the current run rate, the previous month's run rate and a seasonal
model. The current run rate is weighted more heavily as the month progresses. Inputs have one row
per series and month, so window partitions are bounded by the number of months in a series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtally.functions.dates import month_window, count_distinct_days, format_period
from dialtally.functions.numbers import is_finite, null_to_zero, ratio, round_half_even
from dialtally.operators import indexed_billing, seasonal
from dialtally.settings import BlendConfig, Settings

WEIGHT_COLUMNS = ("w_run", "w_previous", "w_seasonal")
FORECAST_COLUMNS = ("actual", "projection", "low", "high")
MODEL_COLUMNS = ("model_point", "model_low", "model_high")
CUTOFF_DAYS = (5, 10, 15, 20, 25)

# Relative tolerance within which two estimates are treated as equal.
ESTIMATE_TOLERANCE = 1e-12


def project_month_end(
    monthly_fees: DataFrame, keys: Sequence[str], blend: BlendConfig, per: str = "days"
) -> DataFrame:
    """Project each series' latest month in whole pesos, using the run rate as the seasonal term.

    ``monthly_fees`` has the ``keys``, period, days and fee columns. Run rates are extrapolated
    from the fee divided by the ``per`` column.
    """
    latest = _project_months(monthly_fees, keys, blend, per).filter("is_current")
    return latest.select(
        *keys,
        "period",
        "days",
        "avg_days",
        "progress",
        *WEIGHT_COLUMNS,
        "run_rate",
        "previous",
        *FORECAST_COLUMNS,
    )


def project_month_end_seasonal(
    monthly_fees: DataFrame, keys: Sequence[str], blend: BlendConfig, per: str = "days"
) -> DataFrame:
    """Project each series' latest month, including the seasonal model in the blend.

    A series falls back to its run rate if it has fewer than two closed months, is missing the
    previous month, or has no finite forecast.
    """
    run_rate = F.col("run_rate")
    point_forecast = F.col("model_point")
    has_finite_bounds = is_finite(F.col("model_low")) & is_finite(F.col("model_high"))
    is_fitted = (
        (F.col("closed_months") >= 2)
        & F.col("previous_pace").isNotNull()
        & has_finite_bounds
    )
    capped_forecast = F.least(
        point_forecast, F.when(run_rate > 0, run_rate * blend.seasonal_cap)
    )
    blended_forecast = (
        F.col("w_run") * run_rate
        + F.col("w_previous") * F.col("previous")
        + F.col("w_seasonal") * capped_forecast
    )
    forecasts = _with_history_features(
        seasonal.with_forecast(monthly_fees, keys), keys, blend, per
    )
    return (
        _with_estimates(forecasts.filter("is_current"), blend, per)
        .withColumn("fitted", is_fitted)
        .withColumns(
            {
                name: F.when(is_fitted, F.col(name)).otherwise(run_rate)
                for name in MODEL_COLUMNS
            }
        )
        .select(
            *keys,
            "period",
            "closed_months",
            "fitted",
            F.col("fee").alias("actual"),
            "run_rate",
            *MODEL_COLUMNS,
            capped_forecast.alias("seasonal"),
            F.greatest("fee", blended_forecast).alias("projection"),
            F.greatest("fee", "model_low").alias("low"),
            F.col("model_high").alias("high"),
        )
    )


def compute_growth(monthly_fees: DataFrame, blend: BlendConfig) -> DataFrame:
    """Compute month-over-month and year-over-year growth per series, projecting the open month."""

    def compute_growth_rate(lag_months: int) -> Column:
        baseline = F.max("billed").over(
            month_window("series").rangeBetween(-lag_months, -lag_months)
        )
        return ratio(F.col("billed") - baseline, baseline)

    is_current = F.col("is_current")
    billed = F.when(is_current, F.col("projection")).otherwise(F.col("actual"))
    return (
        _project_months(monthly_fees, ["series"], blend, "days")
        .select(
            "series",
            "period",
            billed.alias("billed"),
            is_current.alias("is_projection"),
        )
        .withColumns(
            {
                "month_growth": compute_growth_rate(1),
                "year_growth": compute_growth_rate(12),
            }
        )
    )


def summary(
    monthly_fees: DataFrame, rate: float | None, blend: BlendConfig
) -> DataFrame:
    """Return the account's projection and history as one nested row, or no rows for empty input."""
    is_current = F.col("is_current")

    def get_current_value(name: str) -> Column:
        return F.max(F.when(is_current, F.col(name)))

    def collect_sorted(record: Column) -> Column:
        return F.sort_array(F.collect_list(record))

    weights = (
        round_half_even(get_current_value(name), 3).alias(name)
        for name in WEIGHT_COLUMNS
    )
    return (
        _project_months(monthly_fees, ["series"], blend, "days")
        .agg(
            round_half_even(F.lit(rate).cast("double"), 2).alias("rate"),
            format_period(get_current_value("period")).alias("month"),
            get_current_value("days").alias("days"),
            round_half_even(get_current_value("avg_days"), 1).alias("avg_days"),
            round_half_even(get_current_value("progress"), 4).alias("progress"),
            F.struct(*weights).alias("weights"),
            collect_sorted(
                F.when(is_current, F.struct("series", *FORECAST_COLUMNS))
            ).alias("forecasts"),
            collect_sorted(F.struct("period", "series", "actual", "is_current")).alias(
                "history"
            ),
        )
        .filter(F.col("days").isNotNull())
    )


def replay(
    log: DataFrame,
    rate: float | None,
    settings: Settings,
    cutoff_days: Sequence[int] = CUTOFF_DAYS,
) -> DataFrame:
    """Backtest the projection on each branch's closed months as of each cutoff day.

    A single aggregation computes all cutoff snapshots, which avoids duplicating or self-joining
    the log. Each case includes its estimates, its ``projection`` and the month's ``outcome``.
    """

    def build_snapshot_aggs(condition: Column) -> list[Column]:
        return [
            count_distinct_days(F.when(condition, F.col("day"))).alias("days"),
            F.count_if(condition).alias("log_rows"),
            F.sum(F.when(condition, F.col("fee"))).alias("fee"),
        ]

    snapshots = (
        F.struct(
            F.lit(day).alias("cutoff_day"),
            *build_snapshot_aggs(F.dayofmonth("day") <= day),
        )
        for day in cutoff_days
    )
    monthly_fees = (
        indexed_billing.filter_priceable_rows(log, rate)
        .withColumn("fee", indexed_billing.fees(rate, settings)[indexed_billing.TOTAL])
        .groupBy("branch_id", "period")
        .agg(*build_snapshot_aggs(F.lit(True)), F.array(*snapshots).alias("cutoffs"))
    )
    cases = (
        _with_history_features(monthly_fees, ["branch_id"], settings.blend, "log_rows")
        .filter(~F.col("is_current"))
        .withColumnRenamed("fee", "outcome")
        .select(
            "branch_id",
            "period",
            "avg_days",
            "previous_pace",
            "outcome",
            F.inline("cutoffs"),
        )
        .filter(F.col("log_rows") > 0)
    )
    estimates = _with_estimates(cases, settings.blend, "log_rows")
    return estimates.withColumn("projection", _projection_expr())


def compute_backtest_errors(cases: DataFrame) -> DataFrame:
    """Compute totals and mean absolute error per month and cutoff day from ``replay`` output."""
    return cases.groupBy("period", "cutoff_day").agg(
        F.count("*").alias("cases"),
        F.sum("projection").alias("projected"),
        F.sum("outcome").alias("outcome"),
        F.avg(F.abs(F.col("projection") - F.col("outcome"))).alias("mean_abs_error"),
    )


def fit_weights(cases: DataFrame) -> DataFrame:
    """Fit the least-squares run-rate weight per cutoff day, clamped to [0, 1].

    The previous month gets the remaining weight, so the squared error is quadratic in the weight.
    Both the optimal weight and its error have closed forms that need only a few sums.
    """
    run_rate = F.col("run_rate")
    previous = F.col("previous")
    outcome = F.col("outcome")
    estimates_differ = F.abs(run_rate - previous) > F.abs(previous) * ESTIMATE_TOLERANCE
    delta = F.when(estimates_differ, run_rate - previous).otherwise(0.0)
    cross_term = F.sum(delta * (outcome - previous))
    weight = F.greatest(
        F.least(null_to_zero(ratio(cross_term, F.sum(delta * delta))), F.lit(1.0)),
        F.lit(0.0),
    )
    squared_error = F.when(weight == 1, F.sum(F.pow(outcome - run_rate, 2))).otherwise(
        F.greatest(
            F.sum(F.pow(outcome - previous, 2)) - weight * cross_term, F.lit(0.0)
        )
    )
    return (
        cases.filter(F.col("previous_pace").isNotNull())
        .groupBy("cutoff_day")
        .agg(
            F.count("*").alias("cases"),
            weight.alias("weight"),
            F.sqrt(squared_error / F.count("*")).alias("rmse"),
        )
    )


def _project_months(
    monthly_fees: DataFrame, keys: Sequence[str], blend: BlendConfig, per: str
) -> DataFrame:
    forecast_exprs = {
        "actual": F.col("fee"),
        "projection": _projection_expr(),
        "low": F.greatest("fee", "run_rate"),
        "high": F.col("run_rate"),
    }
    estimates = _with_estimates(
        _with_history_features(monthly_fees, keys, blend, per), blend, per
    )
    return estimates.withColumns(
        {name: F.rint(value) for name, value in forecast_exprs.items()}
    )


def _with_history_features(
    monthly_fees: DataFrame, keys: Sequence[str], blend: BlendConfig, per: str
) -> DataFrame:
    series_window = month_window(*keys)
    prior_avg_days = F.avg("days").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return monthly_fees.withColumns(
        {
            "avg_days": F.coalesce(prior_avg_days, F.lit(blend.default_month_days)),
            "previous_pace": F.max(F.col("fee") / F.col(per)).over(
                series_window.rangeBetween(-1, -1)
            ),
            "is_current": F.lead("period").over(series_window).isNull(),
        }
    )


def _with_estimates(monthly_fees: DataFrame, blend: BlendConfig, per: str) -> DataFrame:
    progress = F.col("days") / F.col("avg_days")
    expected_days = F.greatest("avg_days", "days")
    run_weight = F.least(progress * blend.run_slope, F.lit(blend.run_cap))
    decayed_weight = (1 - progress / blend.seasonal_until) * blend.seasonal_start
    seasonal_weight = F.greatest(decayed_weight, F.lit(0.0))
    return monthly_fees.withColumns(
        {
            "progress": progress,
            "w_run": run_weight,
            "w_previous": 1 - run_weight - seasonal_weight,
            "w_seasonal": seasonal_weight,
            "run_rate": F.col("fee") / F.col(per) * expected_days,
            "previous": null_to_zero("previous_pace") * expected_days,
        }
    )


def _projection_expr() -> Column:
    weighted_run_rate = (F.col("w_run") + F.col("w_seasonal")) * F.col("run_rate")
    return F.greatest(
        "fee", weighted_run_rate + F.col("w_previous") * F.col("previous")
    )
