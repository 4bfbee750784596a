"""Driver and what-if analysis of confirmed sales, modelled as the product of four levers.

Everything downstream of ``factors`` operates on one row per work order and month.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.functions.columns import lookup
from dialtally.functions.dates import add_periods, month_window, month_index
from dialtally.functions.numbers import null_to_zero, ratio
from dialtally.operators import funnel, reconciliation
from dialtally.operators.conform import FUNNEL_COUNTS
from dialtally.operators.reconciliation import ORDER_MONTH_KEYS
from dialtally.settings import Settings

RATES = ["contact_rate", "commit_rate", "close_rate"]
LEVERS = ["attempts", *RATES]
SCENARIO_SCHEMA = "scenario string, " + ", ".join(f"{lever} double" for lever in LEVERS)


def factors(confirmed_sales: DataFrame, activity: DataFrame) -> DataFrame:
    """Build the funnel from attempts to confirmed sales, with each stage's conversion rate.

    ``confirmed_sales`` has the product and ``client_ops`` of each billed work order and month.
    """
    return (
        reconciliation.with_activity_metrics(
            confirmed_sales, funnel.aggregate_funnel(activity, *ORDER_MONTH_KEYS)
        )
        .select(*ORDER_MONTH_KEYS, "product", *FUNNEL_COUNTS, "client_ops")
        .withColumns(funnel.conversion_rates())
        .withColumn("close_rate", ratio(F.col("client_ops"), F.col("commitments")))
    )


def compute_waterfall(order_factors: DataFrame) -> DataFrame:
    """Attribute the month-over-month sales change to each lever by sequential substitution."""
    return _compute_waterfall_steps(order_factors).select(
        *ORDER_MONTH_KEYS, F.inline("steps")
    )


def diagnose_sales_change(order_factors: DataFrame) -> DataFrame:
    """Report the sales change, the worst lever and the sales recoverable by restoring it."""

    def build_negative_effect(index: int, lever: str) -> Column:
        step = F.col("steps")[index]
        other_levers = (F.col(other) for other in LEVERS if other != lever)
        recoverable_ops = _product(
            [step.previous_value - step.current_value, *other_levers]
        )
        fields = (step[name].alias(name) for name in ("effect", "step", "lever"))
        return F.when(
            step.effect < 0, F.struct(*fields, recoverable_ops.alias("regained"))
        )

    worst_step = F.least(
        *(build_negative_effect(index, lever) for index, lever in enumerate(LEVERS))
    )
    return (
        _compute_waterfall_steps(order_factors)
        .withColumn("worst", worst_step)
        .select(
            *ORDER_MONTH_KEYS,
            "client_ops",
            (F.col("client_ops") - F.col("before.client_ops")).alias("ops_change"),
            F.col("worst.lever").alias("worst_lever"),
            F.col("worst.effect").alias("worst_effect"),
            F.col("worst.regained").alias("recoverable_ops"),
        )
    )


def detect_rate_drops(order_factors: DataFrame, settings: Settings) -> DataFrame:
    """Find rates whose relative drop from the prior three-month mean exceeds the threshold."""
    current = F.col("current_value")
    baseline = F.col("baseline")
    baseline_window = month_window("ot", "lever").rangeBetween(-3, -1)
    return (
        order_factors.unpivot(ORDER_MONTH_KEYS, RATES, "lever", "current_value")
        .withColumn("baseline", F.avg(current).over(baseline_window))
        .filter((baseline > 0) & (current < baseline * (1 - settings.alert_threshold)))
        .withColumn("shortfall", 1 - current / baseline)
    )


def apply_scenarios(
    order_factors: DataFrame, scenarios: DataFrame, settings: Settings
) -> DataFrame:
    """Compute sales and billing uplift per scenario for every month with a complete funnel.

    ``scenarios`` can be any size and has a name and one multiplier per lever. A scenario applies
    to every work order in the account unless the optional ``ot`` column specifies one.
    """
    orders = F.lit(sorted(set(settings.work_orders))).cast("array<bigint>")
    if "ot" in scenarios.columns:
        orders = F.when(F.col("ot").isNull(), orders).otherwise(F.array("ot"))
    order_scenarios = scenarios.select(
        "scenario", *LEVERS, F.explode(orders).alias("ot")
    )
    # Safe to broadcast: a complete funnel requires activity, so there is at most one row per
    # configured work order and month.
    complete_months = order_factors.dropna(subset=RATES).select(
        *ORDER_MONTH_KEYS, "product", "client_ops"
    )

    scenario_ops = _product(map(F.col, ["client_ops", *LEVERS])).cast("double")
    uplift = scenario_ops - F.col("client_ops")
    price = lookup(
        F.col("product"), {tariff.product: tariff.price for tariff in settings.tariffs}
    )
    return order_scenarios.join(F.broadcast(complete_months), "ot").select(
        "scenario",
        *ORDER_MONTH_KEYS,
        "client_ops",
        scenario_ops.alias("scenario_ops"),
        uplift.alias("uplift_ops"),
        null_to_zero(uplift * price).alias("uplift_billing"),
    )


def forecast_sales_trend(
    confirmed_sales: DataFrame, settings: Settings, months_ahead: int = 6
) -> DataFrame:
    """Fit a linear trend to each work order's closed months and forecast from the run month."""
    run_period = F.lit(settings.period())
    month_offset = month_index(F.col("period")) - month_index(run_period)
    trends = (
        confirmed_sales.filter(F.col("period") < run_period)
        .groupBy("ot")
        .agg(
            F.count("*").alias("months_used"),
            F.avg(month_offset).alias("mean_month"),
            F.avg("client_ops").alias("mean_ops"),
            null_to_zero(F.regr_slope("client_ops", month_offset)).alias("slope"),
        )
    )
    forecast_offset = F.col("horizon") - 1
    predicted_ops = F.col("mean_ops") + F.col("slope") * (
        forecast_offset - F.col("mean_month")
    )
    return trends.withColumn(
        "horizon", F.explode(F.sequence(F.lit(1), F.lit(months_ahead)))
    ).select(
        "ot",
        add_periods(run_period, forecast_offset).alias("period"),
        "horizon",
        "months_used",
        F.greatest(predicted_ops, F.lit(0.0)).alias("projected_ops"),
    )


def _compute_waterfall_steps(order_factors: DataFrame) -> DataFrame:
    current = [F.col(lever).cast("double") for lever in LEVERS]
    previous = [F.col(f"before.{lever}").cast("double") for lever in LEVERS]

    def build_step(index: int, lever: str) -> Column:
        substituted = current[:index]
        remaining = previous[index + 1 :]
        return F.struct(
            F.lit(index + 1).alias("step"),
            F.lit(lever).alias("lever"),
            previous[index].alias("previous_value"),
            current[index].alias("current_value"),
            _product(
                [current[index] - previous[index], *substituted, *remaining]
            ).alias("effect"),
            _product([*substituted, current[index], *remaining]).alias("running_sales"),
        )

    prev_month_window = month_window("ot").rangeBetween(-1, -1)
    return (
        order_factors.dropna(subset=RATES)
        .withColumn(
            "before", F.first(F.struct(*LEVERS, "client_ops")).over(prev_month_window)
        )
        .filter(F.col("before").isNotNull())
        .withColumn(
            "steps",
            F.array(*(build_step(index, lever) for index, lever in enumerate(LEVERS))),
        )
    )


def _product(values: Iterable[Column]) -> Column:
    return reduce(mul, values)
