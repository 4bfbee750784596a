"""Agent models: identity resolution, segmentation and commitment prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialtally.operators import commitment_model as commitments
from dialtally.operators import identities, segments
from dialtally.plans.account import AccountSources
from dialtally.settings import DEFAULT_SETTINGS, Settings


def agent_identities(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Link logins by shared person IDs to detect rehires and reused logins that distort rankings."""
    account = AccountSources.open(spark, data_dir, settings)
    return identities.link_logins(
        account.raw("agent_activity", needing=["person_id"]),
        account.raw("call_reviews", needing=["person_id"]),
    )


def agent_segments(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cluster agents into up to four coaching segments by pace, contact rate and commitment rate."""
    account = AccountSources.open(spark, data_dir, settings)
    return segments.segment(segments.build_agent_features(account.activity))


def commitment_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    target_months: int = 3,
) -> DataFrame:
    """Predict commitment targets for the last ``target_months`` months, training on earlier ones."""
    account = AccountSources.open(spark, data_dir, settings)
    return commitments.predict_commitments(
        account.activity, settings.period(1 - target_months)
    )
