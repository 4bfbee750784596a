"""Call quality metrics.

Scores are summed as integer hundredths and divided once, so means don't depend on row order and
mathematically equal means produce identical doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.functions.campaigns import (
    ALL,
    ALL_PERIODS,
    explode_with_total,
    explode_family_with_total,
)
from dialtally.functions.columns import correlation, sum_columns
from dialtally.functions.numbers import ratio
from dialtally.functions.text import UNKNOWN_AGENT, agent_key
from dialtally.operators import funnel
from dialtally.operators.ordering import with_dense_rank
from dialtally.settings import Settings

SCORE_TOTAL_COLUMNS = ("evaluations", "hundredths")


def score_total_aggs() -> list[Column]:
    """Return aggregate expressions for the score count and sum. Both can be re-aggregated."""
    return [
        F.count("score").alias("evaluations"),
        F.sum(_score_in_hundredths()).alias("hundredths"),
    ]


def with_score_totals(reviews: DataFrame) -> DataFrame:
    """Add the row-level equivalents of the ``score_total_aggs`` columns to each review."""
    evaluations = F.col("score").isNotNull().cast("bigint")
    return reviews.withColumns(
        {"evaluations": evaluations, "hundredths": _score_in_hundredths()}
    )


def review_totals(reviews: DataFrame) -> DataFrame:
    """Aggregate score totals per agent, month, campaign and review cycle."""
    return reviews.groupBy("agent", "period", "campaign", "cycle").agg(
        *score_total_aggs()
    )


def mean_score() -> Column:
    """Return the mean from the ``score_total_aggs`` columns, or null if there are no scores."""
    return ratio(F.col("hundredths"), F.col("evaluations") * 100)


def normalize_agent_keys(reviews: DataFrame) -> DataFrame:
    """Normalize the ``agent`` join key in reviews to match activity and sales."""
    return reviews.withColumn("agent", agent_key(F.col("agent")))


def aggregate_scores(reviews: DataFrame, *keys: str) -> DataFrame:
    """Compute the number of ``evaluations`` and their ``avg_score``, grouped by ``keys``."""
    totals = reviews.groupBy(*keys).agg(*score_total_aggs())
    return totals.select(*keys, "evaluations", mean_score().alias("avg_score"))


def summary(totals: DataFrame) -> DataFrame:
    """Compute mean scores per month and campaign in one scan: overall, by cycle and by agent.

    ``totals`` is the output of ``with_score_totals`` or ``review_totals``.
    """
    member_by_grain = {
        "campaign": F.lit(ALL),
        "cycle": F.col("cycle"),
        "agent": F.col("agent"),
    }
    grains = (
        F.struct(F.lit(grain).alias("grain"), member.cast("string").alias("member"))
        for grain, member in member_by_grain.items()
    )
    rounded_mean = (
        F.rint(ratio(F.col("hundredths") * 100, F.col("evaluations"))) / 10_000
    )
    keys = ("grain", "period", "campaign", "member")
    return (
        totals.select(
            "period", "campaign", *SCORE_TOTAL_COLUMNS, F.inline(F.array(*grains))
        )
        .filter(F.col("member").isNotNull())
        .groupBy(*keys)
        .agg(*sum_columns(*SCORE_TOTAL_COLUMNS))
        .select(*keys, rounded_mean.alias("avg_score"), "evaluations")
    )


def rank_agents_by_score(reviews: DataFrame, settings: Settings) -> DataFrame:
    """Rank agents by mean score within each campaign family, per month and overall."""
    group_cols = ["period", "family"]
    mean_scores = (
        reviews.filter(F.col("agent").isNotNull())
        .groupBy("agent", "period", "campaign")
        .agg(*score_total_aggs())
        .filter(F.col("evaluations") > 0)
        .withColumn("family", explode_family_with_total(settings))
        .withColumn("period", explode_with_total(F.col("period"), ALL_PERIODS))
        .groupBy(*group_cols, "agent")
        .agg(*sum_columns(*SCORE_TOTAL_COLUMNS))
        .select(*group_cols, "agent", "evaluations", mean_score().alias("avg_score"))
    )
    return with_dense_rank(mean_scores, group_cols, "avg_score", key="agent")


def compute_conversion_correlation(
    reviews: DataFrame, activity: DataFrame
) -> DataFrame:
    """Correlate agents' mean scores with their commitments per contact, by month and campaign."""
    keys = ["agent", "period", "campaign"]
    known_agent_reviews = normalize_agent_keys(reviews).filter(
        F.col("agent") != UNKNOWN_AGENT
    )
    scores = aggregate_scores(known_agent_reviews, *keys).filter(
        F.col("evaluations") > 0
    )
    rates = (
        funnel.aggregate_funnel(activity, *keys)
        .filter(F.col("contacts") > 0)
        .withColumns(funnel.conversion_rates())
    )
    return (
        scores.join(rates, keys)
        .groupBy("period", "campaign")
        .agg(
            F.count("*").alias("pairs"),
            F.avg("avg_score").alias("mean_score"),
            F.avg("commit_rate").alias("mean_commit_rate"),
            correlation("avg_score", "commit_rate").alias("correlation"),
        )
    )


def _score_in_hundredths() -> Column:
    return (F.col("score") * 100).cast("bigint")
