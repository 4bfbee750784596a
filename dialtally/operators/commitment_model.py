"""Predict the number of commitments from an agent's contacts.

An agent's rate is the campaign's median monthly rate times an agent skill factor shared across
campaigns. Skill is an empirical Bayes estimate in a gamma-Poisson model: the ratio of the agent's
observed commitments to those expected at the team's rates in the same months, shrunk toward 1.
Shrinkage is stronger when the agent has little history or the between-agent variance is low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.functions.columns import sum_columns
from dialtally.functions.numbers import null_to_zero, ratio
from dialtally.storage.folders import checkpoint

KEYS = ("agent", "period", "campaign")
COUNTS = ("contacts", "commitments")


def predict_commitments(activity: DataFrame, first_target_period: int) -> DataFrame:
    """Fit on the months before ``first_target_period`` and predict from that month onward.

    ``baseline`` is the prediction from the campaign's overall rate alone. Agents with no history
    fall back to the campaign's median monthly rate.
    """
    monthly_counts = checkpoint(activity.groupBy(*KEYS).agg(*sum_columns(*COUNTS)))
    training_data = monthly_counts.filter(F.col("period") < first_target_period)
    # Both rate tables are small enough to broadcast: one row per campaign-month or per campaign.
    team_rates = (
        training_data.groupBy("period", "campaign")
        .agg(*sum_columns(*COUNTS))
        .withColumn("team_rate", ratio(F.col("commitments"), F.col("contacts")))
    )
    campaign_rates = team_rates.groupBy("campaign").agg(
        ratio(F.sum("commitments"), F.sum("contacts")).alias("overall_rate"),
        F.median("team_rate").alias("typical_rate"),
    )
    agent_history = (
        training_data.join(
            F.broadcast(team_rates.drop(*COUNTS).dropna()), ["period", "campaign"]
        )
        .groupBy("agent")
        .agg(
            F.sum("commitments").alias("achieved"),
            F.sum(F.col("contacts") * F.col("team_rate")).alias("due"),
        )
        .filter(F.col("due") > 0)
    )

    variance = F.col("skill_variance")
    contacts = F.col("contacts")
    skill = F.coalesce(
        (1 + variance * F.col("achieved")) / (1 + variance * F.col("due")), F.lit(1.0)
    )
    rate = F.least(F.greatest(F.col("typical_rate") * skill, F.lit(0.0)), F.lit(1.0))
    return (
        monthly_counts.filter((F.col("period") >= first_target_period) & (contacts > 0))
        .join(F.broadcast(campaign_rates), "campaign", "left")
        .join(agent_history, "agent", "left")
        .withColumn("skill_variance", _skill_variance(agent_history))
        .select(
            *KEYS,
            *COUNTS,
            (contacts * null_to_zero("overall_rate")).alias("baseline"),
            (contacts * rate).alias("expected"),
        )
    )


def _skill_variance(agent_history: DataFrame) -> Column:
    """Estimate between-agent skill variance from overdispersion relative to a Poisson model."""
    expected = F.col("due")
    overdispersion = F.pow(F.col("achieved") - expected, 2) / expected - 1
    return agent_history.agg(
        F.greatest(ratio(F.sum(overdispersion), F.sum(expected)), F.lit(0.0))
    ).scalar()
