"""Billing at a fixed price per operation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.functions.numbers import round_to_long, null_to_zero
from dialtally.settings import Settings, Tariff

LINES_TYPE = "array<struct<product:string, ops:bigint, billed:bigint>>"


def build_statements(
    monthly_totals: DataFrame, tariffs: Sequence[Tariff], settings: Settings
) -> DataFrame:
    """Build one nested statement per month with tariff line items, subtotal, fixed fees and total.

    Amounts are rounded to whole pesos last, so the line items can differ from the subtotal by a peso.
    """

    def operation_count(tariff: Tariff) -> Column:
        return F.col(tariff.measure).cast("bigint")

    def build_line_item(tariff: Tariff) -> Column:
        billed = round_to_long(operation_count(tariff) * tariff.price)
        return F.struct(F.lit(tariff.product), operation_count(tariff), billed)

    subtotal = sum(
        (operation_count(tariff) * tariff.price for tariff in tariffs), F.lit(0.0)
    )
    fixed_fees = F.lit(sum(settings.fixed_fees.values())).cast("bigint")
    return monthly_totals.select(
        "period",
        "log_rows",
        F.array(*map(build_line_item, tariffs)).cast(LINES_TYPE).alias("lines"),
        round_to_long(subtotal).alias("subtotal"),
        fixed_fees.alias("fixed_fees"),
        round_to_long(subtotal + fixed_fees).alias("total"),
    )


def explode_statement_lines(monthly_statements: DataFrame) -> DataFrame:
    """Flatten the output of ``build_statements`` into one row per line item."""
    return monthly_statements.select("period", F.inline("lines"))


def compare_with_invoiced(
    monthly_statements: DataFrame, billing: DataFrame, order_map: DataFrame
) -> DataFrame:
    """Reconcile tariff revenue with the ledger's invoiced amounts per work order and month."""
    keys = ["ot", "period", "product"]
    earned = (
        explode_statement_lines(monthly_statements)
        .join(order_map, "product")
        .select(*keys, F.col("billed").alias("earned"))
    )
    invoiced = (
        billing.groupBy("ot", "period")
        .agg(F.sum("invoiced").cast("bigint").alias("invoiced"))
        .join(order_map, "ot")
    )
    gap = null_to_zero("invoiced") - null_to_zero("earned")
    status = (
        F.when(F.col("invoiced").isNull(), "no_ledger")
        .when(F.col("earned").isNull(), "no_log")
        .when(gap < 0, "under")
        .when(gap > 0, "over")
        .otherwise("equal")
    )
    return earned.join(invoiced, keys, "full").withColumns(
        {"gap": gap, "status": status}
    )
