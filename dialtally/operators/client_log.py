"""Aggregate and analyse the sales log reported by the client."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtally.functions.columns import correlation, sum_columns
from dialtally.functions.dates import (
    month_window,
    count_distinct_days,
    is_weekday,
    weekday_at,
    weekdays_before,
)
from dialtally.functions.numbers import percent, ratio
from dialtally.settings import Settings
from dialtally.sources.layouts import LOG_MEASURES

# card_other appears only on the tariff statement.
REPORTED_MEASURES = tuple(name for name in LOG_MEASURES if name != "card_other")
OPERATIONS = tuple(name for name in REPORTED_MEASURES if not name.endswith("_amount"))


def aggregate_by_month(log: DataFrame, *keys: str) -> DataFrame:
    """Count distinct days and log rows, and sum each measure, per month and ``keys``."""
    return log.groupBy(*keys, "period").agg(
        count_distinct_days(F.col("day")).alias("days"),
        F.count("*").alias("log_rows"),
        *sum_columns(*LOG_MEASURES),
    )


def truncated_measures() -> list[Column]:
    """Return the reported measures, truncated toward zero."""
    return [F.col(name).cast("bigint").alias(name) for name in REPORTED_MEASURES]


def build_monthly_report(totals: DataFrame) -> DataFrame:
    """Truncate the measures from ``aggregate_by_month`` and add the cross-sell rate."""
    return _with_cross_sell(totals.select("period", "days", *truncated_measures()))


def build_daily_report(log: DataFrame) -> DataFrame:
    """Truncate each log row's measures and add the cross-sell rate."""
    return _with_cross_sell(
        log.select("branch_id", "day", "period", *truncated_measures())
    )


def aggregate_by_day(daily_log: DataFrame) -> DataFrame:
    """Sum ``build_daily_report`` output per day, across branches and duplicate reports."""
    return daily_log.groupBy("period", "day").agg(*sum_columns(*REPORTED_MEASURES))


def unpivot_by_product(totals: DataFrame, settings: Settings, *keys: str) -> DataFrame:
    """Unpivot measures to one row per billed product, with ``client_ops`` and ``client_amount``."""
    product_structs = (
        F.struct(
            F.lit(count.product).alias("product"),
            F.col(count.ops).alias("client_ops"),
            F.col(count.amount).alias("client_amount"),
        )
        for count in settings.client_counts
    )
    return totals.select(*keys, F.inline(F.array(*product_structs)))


def product_mix(monthly_log: DataFrame) -> DataFrame:
    """Compute each product's share of monthly operations and its share in the previous month."""
    previous_month_window = month_window("measure").rangeBetween(-1, -1)
    return (
        monthly_log.withColumn("total", sum(map(F.col, OPERATIONS)))
        .unpivot(["period", "total"], list(OPERATIONS), "measure", "ops")
        .select(
            "period",
            "measure",
            "ops",
            ratio(F.col("ops"), F.col("total")).alias("share"),
        )
        .withColumn("previous_share", F.max("share").over(previous_month_window))
    )


def find_reporting_gaps(log: DataFrame) -> DataFrame:
    """Find runs of weekdays with no report between each branch's first and last reported day.

    Gaps are found by counting weekdays between consecutive reports, so no calendar table is needed.
    Deduplication limits each branch's window partition to one row per day.
    """
    day = F.col("day")
    branch_window = Window.partitionBy("branch_id").orderBy("day")
    previous_day = F.lag(day).over(branch_window)
    # A weekend report doesn't split a gap, but it can be the branch's first or last day.
    is_gap_boundary = (
        is_weekday(day)
        | previous_day.isNull()
        | F.lead(day).over(branch_window).isNull()
    )
    return (
        log.select("branch_id", "day")
        .distinct()
        .withColumn("ends_a_run", is_gap_boundary)
        .filter("ends_a_run")
        .withColumns(
            {
                "start": weekdays_before(F.date_add(previous_day, 1)),
                "end": weekdays_before(day),
            }
        )
        .filter(F.col("start") < F.col("end"))
        .select(
            "branch_id",
            weekday_at(F.col("start")).alias("first_missing"),
            weekday_at(F.col("end") - 1).alias("last_missing"),
            (F.col("end") - F.col("start")).alias("weekdays"),
        )
    )


def correlate_commitment_lags(
    daily_funnel: DataFrame,
    daily_log: DataFrame,
    settings: Settings,
    max_lag_days: int = 14,
) -> DataFrame:
    """Correlate each campaign's weekday commitments with client operations ``lag_days`` later."""
    confirmed_sales = (
        unpivot_by_product(aggregate_by_day(daily_log), settings, "day")
        .filter(is_weekday(F.col("day")))
        .withColumnRenamed("product", "campaign")
    )
    return (
        daily_funnel.filter(is_weekday(F.col("day")))
        .withColumn("lag_days", F.explode(F.sequence(F.lit(0), F.lit(max_lag_days))))
        .withColumn("day", F.date_add("day", "lag_days"))
        .join(confirmed_sales, ["campaign", "day"])
        .groupBy("campaign", "lag_days")
        .agg(
            F.count("*").alias("pairs"),
            correlation("commitments", "client_ops").alias("correlation"),
        )
    )


def _with_cross_sell(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "cross_sell_pct", percent(F.col("insurance_ops"), F.col("advance_ops"))
    )
