"""Conform raw source rows to the typed, in-scope rows used by all downstream results.

Each source has one ordered set of named checks. Conforming keeps the rows that pass them all, and
the audit reports the first check that a row fails, so the two stay consistent. Nothing here
shuffles a fact table, and every function accepts a streaming DataFrame as its first argument.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtally.functions.campaigns import (
    classify_product,
    normalize_campaign,
    resolve_alias,
)
from dialtally.functions.columns import column_or_null, with_pushdown_barrier
from dialtally.functions.dates import is_period, parse_day, to_period, service_period
from dialtally.functions.numbers import (
    finite_or_zero,
    null_to_zero,
    parse_score,
    parse_integer,
)
from dialtally.functions.text import (
    BLANK_LABELS,
    agent_key,
    contains_ignore_case,
    normalize_key,
)
from dialtally.settings import Settings
from dialtally.sources.layouts import LOG_MEASURES, UNBOUND

FUNNEL_COUNTS = ("attempts", "contacts", "commitments")
FUNNEL_MEASURES = (*FUNNEL_COUNTS, "amount")
TIME_MEASURES = ("shift", "talk", "available", "aht")
ACTIVITY_SCHEMA = (
    "ot bigint, period int, day date, agent string, product_id bigint, campaign string,"
    " attempts bigint, contacts bigint, commitments bigint, amount bigint,"
    " shift double, talk double, available double, aht double"
)

Checks = dict[str, Column]
"""Ordered row predicates, each keyed by the outcome assigned to rows that fail it."""


def period_checks(settings: Settings) -> Checks:
    """Return checks that the stored period is a valid month in the rolling window."""
    period = F.col("period")
    return {"bad_period": is_period(period), "expired": period >= settings.first_period}


def activity_checks(settings: Settings) -> Checks:
    """Return the checks for raw activity. Rows also need a match in ``product_routes``."""
    in_scope = F.col("product_id").isin(settings.activity_products)
    return {**period_checks(settings), "out_of_scope": in_scope}


def lead_checks(raw: DataFrame, settings: Settings) -> Checks:
    """Return the checks for raw lead loads. Rows also need a match in ``client_products``."""
    is_allowed_kind = lacks(raw, "load_kind") | F.col("load_kind").isin(
        *settings.load_kinds
    )
    is_denied_product = F.col("product_id").isin(list(settings.denied_lead_products))
    is_allowed_product = lacks(raw, "product_id") | ~is_denied_product
    return {
        **period_checks(settings),
        "out_of_scope": is_allowed_kind & is_allowed_product,
    }


def sales_checks(settings: Settings) -> Checks:
    """Return the checks for raw sales."""
    return {
        **period_checks(settings),
        "out_of_scope": _sales_label().isin(*settings.sales_labels),
    }


def review_checks(raw: DataFrame, day: Column, settings: Settings) -> Checks:
    """Return the checks for raw reviews. Extracts without ``period`` skip the period checks."""
    checks = period_checks(settings) if "period" in raw.columns else {}
    if "campaign" in raw.columns:
        in_scope = _review_campaign(raw, settings).isNotNull()
    else:
        in_scope = F.col("product_id").isin(settings.campaign_products)
    return {
        **{outcome: lacks(raw, "period") | check for outcome, check in checks.items()},
        "bad_date": day.isNotNull(),
        "out_of_scope": in_scope,
    }


def billing_checks(raw: DataFrame, period: Column, settings: Settings) -> Checks:
    """Return the checks for raw ledger entries. Without a client column, all rows are in scope."""
    checks = {
        "bad_period": period.isNotNull(),
        "expired": period >= settings.first_period,
    }
    if "client" in raw.columns:
        checks["out_of_scope"] = contains_ignore_case(
            F.col("client"), settings.client_name
        )
    return checks


def lacks(raw: DataFrame, *columns: str) -> Column:
    """Return whether a row's source file or table is missing any of ``columns``."""
    if not set(columns) <= set(raw.columns):
        return F.lit(True)
    if UNBOUND not in raw.columns:
        return F.lit(False)
    return F.arrays_overlap(UNBOUND, F.lit(list(columns)))


def passes_checks(checks: Checks) -> Column:
    """Return whether a row passes every check."""
    return reduce(and_, checks.values())


def product_routes(
    products: DataFrame, work_orders: DataFrame, settings: Settings
) -> DataFrame:
    """Map each reported product to its work orders, returning product_id, campaign, ot and copies.

    ``copies`` is the fan-out of joining an activity row to both lookups, including duplicate keys.
    Counting instead of joining leaves at most one row per configured product and work order,
    regardless of lookup size. That bound makes the result safe to broadcast, which avoids
    shuffling the activity on a heavily skewed key with only a dozen values.
    """
    orders = work_orders.filter(F.col("ot").isin(*settings.work_orders)).select(
        "product_id", "ot"
    )
    product_ids = products.select("product_id")
    product_row_count = F.max(F.when(F.isnull("ot"), F.col("count"))).over(
        Window.partitionBy("product_id")
    )
    return (
        orders.unionByName(product_ids, allowMissingColumns=True)
        .filter(F.col("product_id").isin(settings.activity_products))
        .repartition("product_id")
        .groupBy("product_id", "ot")
        .count()
        .select(
            "product_id",
            classify_product(F.col("product_id"), settings).alias("campaign"),
            "ot",
            (F.col("count") * F.coalesce(product_row_count, F.lit(1)))
            .cast("int")
            .alias("copies"),
        )
        .filter(F.col("ot").isNotNull())
    )


def client_products(products: DataFrame, settings: Settings) -> DataFrame:
    """Return the IDs of products whose name contains the client name, including duplicates."""
    matches_client = contains_ignore_case(F.col("product_name"), settings.client_name)
    return products.filter(matches_client).select("product_id")


def activity(
    raw: DataFrame, routes: DataFrame, settings: Settings, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform agent activity to ``copies`` rows per route. Columns in ``keep`` pass through."""
    routed = (
        raw.drop("ot", "campaign")
        .filter(passes_checks(activity_checks(settings)))
        .join(F.broadcast(routes), "product_id")
        .withColumn("copy", F.explode(F.array_repeat(F.lit(True), F.col("copies"))))
    )
    return _cast_activity_columns(routed, settings, keep)


def conform_classified_activity(
    raw: DataFrame, settings: Settings, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform an activity extract that already has work order and campaign columns."""
    in_scope = F.col("ot").isin(*settings.work_orders) & F.col("campaign").isNotNull()
    labelled = raw.withColumn("campaign", _exported_campaign())
    valid_activity = labelled.filter(passes_checks(period_checks(settings)) & in_scope)
    return _cast_activity_columns(valid_activity, settings, keep)


def leads(
    raw: DataFrame,
    client_product_ids: DataFrame,
    settings: Settings,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Conform the lead loads for ``client_products``. Unmapped products get a null campaign.

    An extract without ``product_id`` or ``load_kind`` is assumed to be pre-filtered on that column.
    """
    return (
        raw.filter(passes_checks(lead_checks(raw, settings)))
        .join(
            client_product_ids.withColumn("of_client", F.lit(True)),
            "product_id",
            "left",
        )
        .filter(lacks(raw, "product_id") | F.col("of_client"))
        .select(
            "period",
            "product_id",
            "load_kind",
            classify_product(F.col("product_id"), settings).alias("campaign"),
            parse_integer(F.col("records")).alias("records"),
            *keep,
        )
    )


def sales(raw: DataFrame, settings: Settings, keep: Sequence[str] = ()) -> DataFrame:
    """Conform the sales credited to agents."""
    return raw.filter(passes_checks(sales_checks(settings))).select(
        agent_key(F.col("agent_code")).alias("agent"),
        "period",
        resolve_alias(_sales_label(), settings).alias("campaign"),
        null_to_zero("units").alias("units"),
        parse_integer(F.col("amount")).alias("amount"),
        *keep,
    )


def reviews(raw: DataFrame, settings: Settings, keep: Sequence[str] = ()) -> DataFrame:
    """Conform call reviews. The period comes from the call date; agent codes aren't normalised."""
    return (
        with_pushdown_barrier(
            raw, "day", parse_day(F.col("called_at"), settings.date_formats)
        )
        .filter(passes_checks(review_checks(raw, F.col("day"), settings)))
        .select(
            column_or_null(raw, "call_id", "bigint"),
            F.col("agent_code").alias("agent"),
            "day",
            to_period(F.col("day")).alias("period"),
            "cycle",
            _review_campaign(raw, settings).alias("campaign"),
            parse_score(F.col("score")).alias("score"),
            *keep,
        )
    )


def client_log(
    raw: DataFrame, settings: Settings, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform the full client log. Null measures and missing measure columns default to 0."""
    measures = (
        finite_or_zero(column_or_null(raw, name, "double")).alias(name)
        for name in LOG_MEASURES
    )
    return (
        with_pushdown_barrier(
            raw, "day", parse_day(F.col("log_date"), settings.date_formats)
        )
        .filter(F.col("day").isNotNull())
        .select(
            column_or_null(raw, "branch_id", "bigint"),
            "day",
            to_period(F.col("day")).alias("period"),
            *measures,
            *keep,
        )
    )


def conform_recent_client_log(raw: DataFrame, settings: Settings) -> DataFrame:
    """Conform the client log rows within the rolling window."""
    if not settings.date_formats:
        # ISO dates sort lexicographically, and padded values sort outside the digit range. Unlike a
        # filter on the parsed day, this one is pushed down to the scan and avoids parsing old rows.
        raw_date = F.col("log_date")
        raw = raw.filter(
            (raw_date >= settings.first_day.isoformat()) | (raw_date < "0")
        )
    return client_log(raw, settings).filter(F.col("day") >= settings.first_day)


def billing(raw: DataFrame, settings: Settings, keep: Sequence[str] = ()) -> DataFrame:
    """Conform the billing ledger. A missing ``portfolio`` column defaults to an empty string."""
    period = service_period(F.col("service_year"), F.col("service_month"))
    return (
        with_pushdown_barrier(raw, "period", period)
        .filter(passes_checks(billing_checks(raw, F.col("period"), settings)))
        .select(
            null_to_zero("ot").alias("ot"),
            "period",
            "portfolio" if "portfolio" in raw.columns else F.lit("").alias("portfolio"),
            finite_or_zero(F.col("provision")).alias("provision"),
            finite_or_zero(F.col("invoiced")).alias("invoiced"),
            *keep,
        )
    )


def order_map(raw: DataFrame, settings: Settings) -> DataFrame:
    """Map each work order to the normalised name of the product it bills."""
    return raw.select(
        "ot", normalize_campaign(F.col("product"), settings).alias("product")
    )


def _cast_activity_columns(
    df: DataFrame, settings: Settings, keep: Sequence[str] = ()
) -> DataFrame:
    return df.select(
        "ot",
        "period",
        parse_day(F.col("work_date"), settings.date_formats).alias("day"),
        agent_key(F.col("agent_code")).alias("agent"),
        column_or_null(df, "product_id", "bigint"),
        "campaign",
        *(null_to_zero(name).alias(name) for name in FUNNEL_COUNTS),
        parse_integer(F.col("committed_amount")).alias("amount"),
        *(finite_or_zero(F.col(name)).alias(name) for name in TIME_MEASURES),
        *keep,
    )


def _sales_label() -> Column:
    # Match the sales system's label comparison, which ignores only case and trailing spaces.
    return F.upper(F.rtrim("campaign"))


def _review_campaign(raw: DataFrame, settings: Settings) -> Column:
    """Return the review's campaign, derived from its product if the extract has no such column."""
    product_campaign = classify_product(
        column_or_null(raw, "product_id", "bigint"), settings
    )
    if "campaign" not in raw.columns:
        return product_campaign
    return F.when(lacks(raw, "campaign"), product_campaign).otherwise(
        _exported_campaign()
    )


def _exported_campaign() -> Column:
    label = normalize_key(F.col("campaign"))
    return F.when(~label.isin(*BLANK_LABELS), label)
