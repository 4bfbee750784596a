"""Audit the raw source rows that the report drops, double-counts or relabels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtally.functions.campaigns import normalize_campaign
from dialtally.functions.columns import sum_columns
from dialtally.functions.dates import parse_day, service_period
from dialtally.functions.numbers import null_to_zero
from dialtally.operators import conform
from dialtally.settings import Settings

OUTCOME_KEPT = "kept"


def with_outcome(raw: DataFrame, checks: conform.Checks) -> DataFrame:
    """Add an ``outcome`` column: the name of the first failed check, or ``OUTCOME_KEPT``."""
    failures = (
        F.when(~check.eqNullSafe(True), outcome) for outcome, check in checks.items()
    )
    return raw.withColumn("outcome", F.coalesce(*failures, F.lit(OUTCOME_KEPT)))


def activity_outcomes(
    raw: DataFrame, routes: DataFrame, settings: Settings
) -> DataFrame:
    """Tag each raw activity row with its outcome, without join fan-out."""
    routed_products = F.broadcast(routes.select("product_id").distinct())
    return _with_product_outcome(
        raw, conform.activity_checks(settings), routed_products
    )


def lead_outcomes(
    raw: DataFrame, client_product_ids: DataFrame, settings: Settings
) -> DataFrame:
    """Tag each raw lead load with its outcome, without join fan-out."""
    return _with_product_outcome(
        raw, conform.lead_checks(raw, settings), client_product_ids.distinct()
    )


def sales_outcomes(raw: DataFrame, settings: Settings) -> DataFrame:
    """Tag each raw sales row with its outcome."""
    return with_outcome(raw, conform.sales_checks(settings))


def review_outcomes(raw: DataFrame, settings: Settings) -> DataFrame:
    """Tag each raw review with its outcome."""
    day = parse_day(F.col("called_at"), settings.date_formats)
    return with_outcome(raw, conform.review_checks(raw, day, settings))


def log_outcomes(raw: DataFrame, settings: Settings) -> DataFrame:
    """Tag each raw client log row with its outcome."""
    day = parse_day(F.col("log_date"), settings.date_formats)
    return with_outcome(raw, {"bad_date": day.isNotNull()})


def billing_outcomes(raw: DataFrame, settings: Settings) -> DataFrame:
    """Tag each raw ledger entry with its outcome."""
    period = service_period(F.col("service_year"), F.col("service_month"))
    return with_outcome(raw, conform.billing_checks(raw, period, settings))


def count_outcomes(raw: DataFrame, dropped: DataFrame) -> DataFrame:
    """Count rows per outcome. The kept count is total minus dropped, to avoid rerunning checks."""
    kept_outcome = F.lit(OUTCOME_KEPT)
    return (
        dropped.select("outcome", F.lit(1).alias("row_count"))
        .union(raw.select(kept_outcome, F.lit(1)))
        .union(dropped.select(kept_outcome, F.lit(-1)))
        .groupBy("outcome")
        .agg(*sum_columns("row_count"))
        .filter(F.col("row_count") > 0)
    )


def audit_double_counting(
    raw_activity: DataFrame, routes: DataFrame, settings: Settings
) -> DataFrame:
    """Compare reported, source and deduplicated row and attempt counts per month and campaign.

    Rows that differ only in ``loaded_at`` are treated as duplicates.
    """
    dedup_columns = [name for name in raw_activity.columns if name != "loaded_at"]
    fan_out = routes.groupBy("product_id", "campaign").agg(*sum_columns("copies"))
    weights = {
        "reported": F.col("repeats") * F.col("copies"),
        "source": F.col("repeats"),
        "distinct": F.lit(1),
    }
    return (
        raw_activity.filter(conform.passes_checks(conform.activity_checks(settings)))
        .groupBy(*dedup_columns)
        .agg(F.count("*").alias("repeats"))
        .join(F.broadcast(fan_out), "product_id")
        .groupBy("period", "campaign")
        .agg(
            *(F.sum(weight).alias(f"{name}_rows") for name, weight in weights.items()),
            *(
                F.sum(weight * null_to_zero("attempts")).alias(f"{name}_attempts")
                for name, weight in weights.items()
            ),
        )
    )


def audit_campaign_labels(raw_sales: DataFrame, settings: Settings) -> DataFrame:
    """List each raw sales label with its normalised form, row count and total units."""
    return (
        raw_sales.filter(F.col("campaign").isNotNull())
        .groupBy(F.col("campaign").alias("raw_label"))
        .agg(
            F.count("*").alias("row_count"), null_to_zero(F.sum("units")).alias("units")
        )
        .select(
            "raw_label",
            normalize_campaign(F.col("raw_label"), settings).alias("campaign"),
            "row_count",
            "units",
        )
    )


def _with_product_outcome(
    raw: DataFrame, checks: conform.Checks, allowed_products: DataFrame
) -> DataFrame:
    flagged = raw.join(
        allowed_products.withColumn("is_listed", F.lit(True)), "product_id", "left"
    )
    checks = {**checks, "out_of_scope": checks["out_of_scope"] & F.col("is_listed")}
    return with_outcome(flagged, checks).select(*raw.columns, "outcome")
