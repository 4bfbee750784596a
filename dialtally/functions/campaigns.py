"""Map products and free-text labels to campaigns, and campaigns to report filter values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialtally.functions.columns import lookup
from dialtally.functions.text import normalize_label
from dialtally.settings import Settings

ALL = "ALL"
ALL_PERIODS = 0
# Agent keys are upper case, so this value cannot collide with a real agent.
ALL_AGENTS = "all"


def classify_product(product_id: Column, settings: Settings) -> Column:
    """Return the campaign for a product id, or null if it is unmapped."""
    return F.coalesce(
        *(
            F.when(product_id.isin(*campaign.product_ids), campaign.name)
            for campaign in settings.campaigns
        )
    )


def resolve_alias(label: Column, settings: Settings) -> Column:
    """Resolve a normalised alias to its campaign name. Other labels are returned unchanged."""
    return F.coalesce(lookup(label, settings.campaign_aliases), label)


def normalize_campaign(text: Column, settings: Settings) -> Column:
    """Return the canonical campaign or product name for a raw source label."""
    return resolve_alias(normalize_label(text), settings)


def campaign_family(campaign: Column, settings: Settings) -> Column:
    """Map a campaign to its family. Other labels, such as the generic card label, are unchanged."""
    families = {config.name: config.family for config in settings.campaigns}
    return F.coalesce(lookup(campaign, families), campaign)


def explode_with_total(dimension: Column, total_key: str | int) -> Column:
    """Emit each row under both ``dimension`` and ``total_key``, so grouping also yields a total."""
    return F.explode(F.array(dimension, F.lit(total_key)))


def explode_family_with_total(settings: Settings) -> Column:
    """Emit each row under both its ``campaign`` family and ``ALL``."""
    return explode_with_total(campaign_family(F.col("campaign"), settings), ALL)
