"""Agent performance comparisons: leaderboards, quartiles, conversion rate gaps and scorecards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dialtally.functions.campaigns import (
    ALL_PERIODS,
    explode_with_total,
    explode_family_with_total,
)
from dialtally.functions.columns import sum_columns
from dialtally.functions.dates import add_periods
from dialtally.functions.numbers import null_to_zero, percent
from dialtally.operators import funnel, quality
from dialtally.operators.attribution import (
    AGENT_MONTH_KEYS,
    EFFORT_MEASURES,
    SALES_MEASURES,
)
from dialtally.operators.ordering import exact_percentile, with_ntile
from dialtally.settings import Settings
from dialtally.storage.folders import checkpoint

QUARTILES = 4


def get_top_sellers(sales: DataFrame, effort: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the top agents by credited amount, with their attempts and contact rate.

    ``effort`` contains attempts and contacts by agent, at any grain. Only the ``top_n`` agents are
    broadcast and ranked, and only their effort is aggregated.
    """
    top_sellers = (
        sales.groupBy("agent")
        .agg(*sum_columns("amount"))
        .orderBy(F.desc("amount"), "agent")
        .limit(top_n)
    )
    top_seller_effort = (
        effort.join(F.broadcast(top_sellers), "agent", "left_semi")
        .groupBy("agent")
        .agg(*sum_columns(*EFFORT_MEASURES))
    )
    entry = F.struct(-F.col("amount"), "agent", "amount", *EFFORT_MEASURES)
    return (
        top_sellers.join(F.broadcast(top_seller_effort), "agent", "left")
        .select(
            F.posexplode(F.sort_array(F.collect_list(entry))).alias("index", "leader")
        )
        .select(
            (F.col("index") + 1).alias("place"),
            "leader.agent",
            "leader.amount",
            null_to_zero("leader.attempts").alias("attempts"),
            percent(F.col("leader.contacts"), F.col("leader.attempts")).alias(
                "contact_pct"
            ),
        )
    )


def rank_agents_by_sales(
    agent_months: DataFrame, settings: Settings, top_n: int = 10
) -> DataFrame:
    """Return the top agents in each family, by month and overall.

    The card family is ranked by units and all others by amount. Spark applies the limit on
    ``place`` within each task before the window shuffle.
    """
    exploded = agent_months.withColumn(
        "period", explode_with_total(F.col("period"), ALL_PERIODS)
    )
    rank_metric = F.when(_is_card_family(settings), F.col("units")).otherwise(
        F.col("amount")
    )
    rank_window = Window.partitionBy("period", "family").orderBy(
        rank_metric.desc(), "agent"
    )
    return (
        _aggregate_family_sales(exploded, settings)
        .select(
            "period",
            "family",
            F.row_number().over(rank_window).alias("place"),
            "agent",
            *SALES_MEASURES,
        )
        .filter(F.col("place") <= top_n)
    )


def assign_quartiles(agent_months: DataFrame, settings: Settings) -> DataFrame:
    """Compute each agent's score and quartile (1 is best) per month and family.

    The card family is scored by units. Other families weight units and amount equally, each
    scaled by its maximum absolute value within the month and family.
    """
    group_keys = ["period", "family"]
    family_sales = _aggregate_family_sales(agent_months, settings)
    # Small enough to broadcast: one row per month and family.
    group_maxima = family_sales.groupBy(*group_keys).agg(
        *(
            F.greatest(F.max(F.abs(name)), F.lit(1)).alias(f"top_{name}")
            for name in SALES_MEASURES
        )
    )
    combined_score = (
        F.col("units") / F.col("top_units") + F.col("amount") / F.col("top_amount")
    ) / 2
    score = F.when(_is_card_family(settings), F.col("units").cast("double")).otherwise(
        combined_score
    )
    scored = family_sales.join(F.broadcast(group_maxima), group_keys).select(
        "agent", *group_keys, *SALES_MEASURES, score.alias("score")
    )
    return with_ntile(
        scored, group_keys, [F.desc("score"), "agent"], QUARTILES, "quartile"
    )


def quartile_moves(agent_months: DataFrame) -> DataFrame:
    """Count agents' month-to-month transitions between quartiles of units; 0 means absent."""
    units = agent_months.groupBy(*AGENT_MONTH_KEYS).agg(*sum_columns("units"))
    ranked = with_ntile(
        units, ["period"], [F.desc("units"), "agent"], QUARTILES, "quartile"
    )

    def build_endpoint(period: Column, start: Column, end: Column) -> Column:
        return F.struct(period.alias("period"), start.alias("start"), end.alias("end"))

    period = F.col("period")
    quartile = F.col("quartile")
    absent = F.lit(0)
    transition_endpoints = F.array(
        build_endpoint(period, quartile, absent),
        build_endpoint(add_periods(period, -1), absent, quartile),
    )
    period_window = Window.partitionBy("period")
    has_both_months = (
        F.least(
            F.max("from_quartile").over(period_window),
            F.max("to_quartile").over(period_window),
        )
        > 0
    )
    return (
        ranked.select("agent", F.inline(transition_endpoints))
        .groupBy(*AGENT_MONTH_KEYS)
        .agg(F.max("start").alias("from_quartile"), F.max("end").alias("to_quartile"))
        .groupBy("period", "from_quartile", "to_quartile")
        .agg(F.count("*").alias("agents"))
        .withColumn("both_months", has_both_months)
        .filter("both_months")
        .drop("both_months")
    )


def compute_lever_gaps(activity: DataFrame) -> DataFrame:
    """Estimate the commitments each agent would gain by raising a rate to the campaign median."""
    peer_keys = ["period", "campaign"]
    rates = funnel.conversion_rates()
    agent_rates = checkpoint(
        funnel.aggregate_funnel(activity, "agent", *peer_keys)
        .drop("amount")
        .filter((F.col("attempts") > 0) & (F.col("contacts") > 0))
        .withColumns(rates)
    )
    unpivoted_rates = agent_rates.unpivot(peer_keys, list(rates), "lever", "rate")
    # Small enough to broadcast: one row per month and campaign.
    medians = (
        exact_percentile(unpivoted_rates, [*peer_keys, "lever"], "rate", 0.5)
        .groupBy(*peer_keys)
        .agg(
            *(
                F.max(F.when(F.col("lever") == name, F.col("percentile"))).alias(
                    f"median_{name}"
                )
                for name in rates
            )
        )
    )

    def gap_to_median(name: str) -> Column:
        return F.greatest(F.col(f"median_{name}") - F.col(name), F.lit(0.0))

    contact_gain = (
        F.col("attempts") * gap_to_median("contact_rate") * F.col("commit_rate")
    )
    return agent_rates.join(F.broadcast(medians), peer_keys).select(
        "agent",
        *peer_keys,
        *rates,
        *(f"median_{name}" for name in rates),
        contact_gain.alias("contact_gain"),
        (F.col("contacts") * gap_to_median("commit_rate")).alias("commit_gain"),
    )


def build_scorecard(
    agent_months: DataFrame, agent_times: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Combine funnel, sales, working time and call quality into one row per agent and month.

    All three inputs are aggregated by agent and month first, so the joins are one-to-one and need
    no additional shuffle.
    """
    keys = list(AGENT_MONTH_KEYS)
    totals = agent_months.groupBy(*keys).agg(
        *sum_columns(*EFFORT_MEASURES, *SALES_MEASURES)
    )
    scores = quality.aggregate_scores(quality.normalize_agent_keys(reviews), *keys)
    return (
        totals.join(agent_times.select(*keys, "shift_hours", "days"), keys, "left")
        .join(scores, keys, "full")
        .fillna(
            0, [*EFFORT_MEASURES, *SALES_MEASURES, "shift_hours", "days", "evaluations"]
        )
    )


def _aggregate_family_sales(agent_months: DataFrame, settings: Settings) -> DataFrame:
    exploded = agent_months.withColumn("family", explode_family_with_total(settings))
    return exploded.groupBy(*AGENT_MONTH_KEYS, "family").agg(
        *sum_columns(*SALES_MEASURES)
    )


def _is_card_family(settings: Settings) -> Column:
    return F.col("family") == settings.card_family
