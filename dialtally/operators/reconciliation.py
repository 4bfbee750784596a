"""Reconciliation of the ledger with the call centre's funnel and client-reported counts.

Each source is aggregated before joining. The funnel has one row per configured work order and
month, and the client counts have one per configured product and month. Both are broadcast, which
avoids skew when a work order has many portfolios.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dialtally.functions.campaigns import campaign_family
from dialtally.functions.columns import lookup, sum_columns
from dialtally.functions.numbers import null_to_zero, ratio
from dialtally.functions.text import order_label
from dialtally.operators import client_log
from dialtally.operators.conform import FUNNEL_MEASURES
from dialtally.settings import Settings

ORDER_MONTH_KEYS = ["ot", "period"]
LEDGER_AMOUNTS = ("provision", "invoiced")
CLIENT_METRICS = ["client_ops", "client_amount"]


def ledger_lines(billing: DataFrame, order_map: DataFrame) -> DataFrame:
    """Sum entries per mapped work order, month and portfolio, truncating to whole pesos.

    Entries with a null portfolio are excluded.
    """
    return (
        billing.filter(F.col("portfolio").isNotNull())
        .groupBy(*ORDER_MONTH_KEYS, "portfolio")
        .agg(
            F.count("*").alias("row_count"),
            *(F.sum(name).cast("bigint").alias(name) for name in LEDGER_AMOUNTS),
        )
        .join(order_map, "ot")
    )


def billed_months(billing: DataFrame, order_map: DataFrame) -> DataFrame:
    """Return the distinct work orders and months in ``ledger_lines``, with their product."""
    portfolio_entries = billing.filter(F.col("portfolio").isNotNull())
    return portfolio_entries.select(*ORDER_MONTH_KEYS).distinct().join(order_map, "ot")


def aggregate_activity_by_order(activity: DataFrame) -> DataFrame:
    """Sum funnel measures and count distinct agents per work order and month."""
    return activity.groupBy(*ORDER_MONTH_KEYS).agg(
        *sum_columns(*FUNNEL_MEASURES), F.count_distinct("agent").alias("agents")
    )


def with_activity_metrics(df: DataFrame, order_metrics: DataFrame) -> DataFrame:
    """Left-join activity metrics on work order and month, filling nulls with zero."""
    metric_cols = [
        name for name in order_metrics.columns if name not in ORDER_MONTH_KEYS
    ]
    return df.join(F.broadcast(order_metrics), ORDER_MONTH_KEYS, "left").fillna(
        0, metric_cols
    )


def with_client_count(
    df: DataFrame, monthly_log: DataFrame, settings: Settings
) -> DataFrame:
    """Left-join client-reported metrics on product and month, filling nulls with zero."""
    client_counts = client_log.unpivot_by_product(monthly_log, settings, "period")
    return (
        df.join(F.broadcast(client_counts), ["product", "period"], "left")
        .select(*df.columns, *CLIENT_METRICS)
        .fillna(0, CLIENT_METRICS)
    )


def reconcile(
    ledger: DataFrame, activity: DataFrame, monthly_log: DataFrame, settings: Settings
) -> DataFrame:
    """Enrich each ledger line with the funnel and client metrics for its work order and month.

    These metrics are repeated in full on every portfolio's line and must not be summed across lines.
    """
    label = order_label(F.col("portfolio"), F.col("product"), F.col("ot"))
    labelled_lines = ledger.select(
        *ORDER_MONTH_KEYS, "portfolio", "product", label.alias("label"), *LEDGER_AMOUNTS
    )
    enriched_lines = with_activity_metrics(
        labelled_lines, aggregate_activity_by_order(activity)
    )
    return with_client_count(enriched_lines, monthly_log, settings)


def variance(ledger: DataFrame) -> DataFrame:
    """Compute monthly and cumulative invoiced-versus-provisioned variance per work order."""
    cumulative_window = Window.partitionBy("ot").orderBy("period")
    return (
        ledger.groupBy(*ORDER_MONTH_KEYS, "product")
        .agg(*sum_columns(*LEDGER_AMOUNTS))
        .withColumn("difference", F.col("invoiced") - F.col("provision"))
        .withColumn("running_difference", F.sum("difference").over(cumulative_window))
        .withColumn("ratio", ratio(F.col("invoiced"), F.col("provision")))
    )


def build_daily_drilldown(
    billed_orders: DataFrame, daily_log: DataFrame, settings: Settings
) -> DataFrame:
    """Return client-reported metrics for each logged day of every billed work order and month."""
    product = F.col("product")
    count_configs = settings.client_counts
    operations = lookup(
        product, {config.product: F.col(config.ops) for config in count_configs}
    )
    amount = lookup(
        product, {config.product: F.col(config.amount) for config in count_configs}
    )
    month_to_date_window = Window.partitionBy(*ORDER_MONTH_KEYS).orderBy("day")
    return (
        billed_orders.join(client_log.aggregate_by_day(daily_log), "period")
        .withColumns(
            {
                "client_ops": null_to_zero(operations),
                "client_amount": null_to_zero(amount),
            }
        )
        .select(*ORDER_MONTH_KEYS, "day", "product", *CLIENT_METRICS)
        .withColumn("ops_to_date", F.sum("client_ops").over(month_to_date_window))
    )


def compare_sales_counts(
    campaign_months: DataFrame,
    sales: DataFrame,
    monthly_log: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compare commitments, credited units and confirmed operations per month and family.

    A source with no rows yields null rather than 0, so missing data isn't reported as a discrepancy.
    """
    committed = campaign_months.select("period", "campaign", "commitments")
    credited = sales.select(
        "period", "campaign", F.col("units").alias("credited_units")
    )
    confirmed = (
        client_log.unpivot_by_product(monthly_log, settings, "period")
        .select("period", F.col("product").alias("campaign"), "client_ops")
        .filter(
            F.col("campaign").isin([campaign.name for campaign in settings.campaigns])
        )
    )
    return (
        committed.unionByName(credited, allowMissingColumns=True)
        .unionByName(confirmed, allowMissingColumns=True)
        .groupBy("period", campaign_family(F.col("campaign"), settings).alias("family"))
        .agg(*sum_columns("commitments", "credited_units", "client_ops"))
        .withColumn("gap", F.col("credited_units") - F.col("client_ops"))
        .withColumn("gap_ratio", ratio(F.col("gap"), F.col("client_ops")))
    )
