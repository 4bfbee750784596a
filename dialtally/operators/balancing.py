"""Balance sales attribution against agent and campaign totals by iterative proportional fitting.

Follows Deming and Stephan (1940). After any number of iterations, a fitted value equals its
attempts times a campaign factor and an agent factor, and the agent factor can be derived from the
campaign factors within the agent's row. The large table therefore never changes: each iteration
scans it once and carries forward only one factor per month and campaign.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.functions.numbers import null_to_zero, ratio
from dialtally.operators.attribution import AGENT_MONTH_KEYS, union_effort_and_sales
from dialtally.session import cache_tables
from dialtally.settings import Settings
from dialtally.storage.folders import checkpoint

BALANCING_ITERATIONS = 20

CampaignValuesByPeriod = Mapping[int, Sequence[float]]
"""Maps each period to one value per entry of ``Settings.client_counts``."""


def balance_units(
    activity: DataFrame,
    sales: DataFrame,
    monthly_log: DataFrame,
    settings: Settings,
    sweeps: int = BALANCING_ITERATIONS,
) -> DataFrame:
    """Allocate each agent's units so that the campaign mix approaches the client's reported mix.

    Runs ``sweeps`` iterations. Each scales campaigns to the client's operations and then agents to
    their units, so agent totals are always preserved. Only positive attempts, units and operations
    are included.
    """
    campaigns = [count.product for count in settings.client_counts]
    operations = F.array(*(count.ops for count in settings.client_counts))
    targets = dict(monthly_log.select("period", operations).collect())
    agents = checkpoint(
        _build_initial_weights(
            union_effort_and_sales(activity, sales), campaigns, targets
        )
    )

    attempts = [F.col("attempts")[i] for i in range(len(campaigns))]
    weights = [
        attempt_count * F.col("factors")[i] for i, attempt_count in enumerate(attempts)
    ]
    agent_factor = null_to_zero(ratio(F.col("units"), reduce(add, weights)))
    fitted = [weight * F.col("agent_factor") for weight in weights]
    initial_totals = F.array(*map(F.sum, weights))
    fitted_totals = F.array(*map(F.sum, fitted))

    def apply_factors(factors: CampaignValuesByPeriod) -> DataFrame:
        with_factors = agents.withColumn("factors", _lookup_by_period(factors))
        return with_factors.withColumn("agent_factor", agent_factor)

    factors = {period: [1.0] * len(campaigns) for period in targets}
    with cache_tables(agents):
        for iteration in range(sweeps):
            totals = fitted_totals if iteration else initial_totals
            factors = {
                period: _rescale(factors[period], targets[period], current_totals)
                for period, current_totals in apply_factors(factors)
                .groupBy("period")
                .agg(totals)
                .collect()
            }

    campaign_structs = (
        F.struct(
            F.lit(name).alias("campaign"),
            attempt_count.alias("attempts"),
            units.alias("units"),
        )
        for name, attempt_count, units in zip(campaigns, attempts, fitted, strict=True)
    )
    allocations = apply_factors(factors).select(
        *AGENT_MONTH_KEYS, F.inline(F.array(*campaign_structs))
    )
    return allocations.filter(F.col("attempts") > 0)


def _build_initial_weights(
    df: DataFrame, campaigns: Sequence[str], targets: CampaignValuesByPeriod
) -> DataFrame:
    """Return units and an array of eligible attempts by campaign for each agent and month."""
    attempt_sums = (
        F.sum(F.when(F.col("campaign") == name, F.col("attempts")))
        for name in campaigns
    )

    def zero_if_ineligible(attempts: Column, target: Column) -> Column:
        return F.when((attempts > 0) & (target > 0), attempts).otherwise(0)

    return (
        df.groupBy(*AGENT_MONTH_KEYS)
        .agg(F.sum("units").alias("units"), F.array(*attempt_sums).alias("attempts"))
        .withColumn(
            "attempts",
            F.zip_with("attempts", _lookup_by_period(targets), zero_if_ineligible),
        )
        .filter((F.col("units") > 0) & (F.array_max("attempts") > 0))
    )


def _rescale(
    factors: Sequence[float], targets: Sequence[float], current_totals: Sequence[float]
) -> list[float]:
    scaled = [
        factor * target / total if total > 0 else 0.0
        for factor, target, total in zip(factors, targets, current_totals, strict=True)
    ]
    # Only the ratios matter. Normalise so the scale can't diverge when the marginal totals differ.
    return [factor / max(scaled) for factor in scaled]


def _lookup_by_period(values: CampaignValuesByPeriod) -> Column:
    # A single literal for the whole map lets Spark reuse its generated code across iterations.
    map_literal = F.from_json(F.lit(json.dumps(values)), "map<string, array<double>>")
    return F.try_element_at(map_literal, F.col("period").cast("string"))
