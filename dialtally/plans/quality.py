"""Call quality queries. All return an empty result if the reviews source is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialtally.operators import quality
from dialtally.plans.account import AccountSources
from dialtally.settings import DEFAULT_SETTINGS, Settings


def quality_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the mean score per month and campaign: overall, by review cycle and by agent."""
    account = AccountSources.open(spark, data_dir, settings)
    return quality.summary(quality.with_score_totals(account.reviews))


def quality_ranking(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank agents by mean score per month and campaign family, including rollups."""
    account = AccountSources.open(spark, data_dir, settings)
    return quality.rank_agents_by_score(account.reviews, settings)


def quality_conversion_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Correlate agents' quality scores with their contact-to-commitment conversion rates."""
    account = AccountSources.open(spark, data_dir, settings)
    return quality.compute_conversion_correlation(account.reviews, account.activity)
