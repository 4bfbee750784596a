"""Detection of closed-month metrics that changed between two reports."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.functions.numbers import null_to_zero
from dialtally.operators import indexed_billing, tariffs
from dialtally.operators.conform import FUNNEL_MEASURES
from dialtally.settings import Settings

METRIC_KEYS = ["dataset", "period", "member", "measure"]


def extract_metrics(datasets: Mapping[str, DataFrame], settings: Settings) -> DataFrame:
    """Unpivot the monthly funnel, tariff lines and index-linked fees to one ``value`` per row."""
    fee_cols = [f"{series}_fee" for series in indexed_billing.fees(None, settings)]

    def unpivot_measures(
        dataset_name: str, df: DataFrame, member: Column, measures: list[str]
    ) -> DataFrame:
        keys = [F.lit(dataset_name).alias("dataset"), "period", member.alias("member")]
        unpivoted = df.unpivot(keys, measures, "measure", "value")
        return unpivoted.withColumn("value", F.col("value").cast("bigint"))

    tariff_lines = tariffs.explode_statement_lines(datasets["tariff_billing"])
    metric_dfs = [
        unpivot_measures(
            "campaign_monthly",
            datasets["campaign_monthly"],
            F.col("campaign"),
            list(FUNNEL_MEASURES),
        ),
        unpivot_measures(
            "tariff_billing", tariff_lines, F.col("product"), ["ops", "billed"]
        ),
        unpivot_measures(
            "billing_history", datasets["billing_history"], F.lit("ALL"), fee_cols
        ),
    ]
    return reduce(DataFrame.union, metric_dfs)


def restatements(
    old_report: Mapping[str, DataFrame],
    new_report: Mapping[str, DataFrame],
    rate: float | None,
    settings: Settings,
) -> DataFrame:
    """Return metrics that changed or appear in only one report, with their ``difference``.

    ``rate_effect`` is the portion explained by repricing the old rows at the new ``rate``.
    """
    repriced_history = indexed_billing.history(
        old_report["billing_history"], rate, settings
    )
    versions = {
        "old_value": old_report,
        "new_value": new_report,
        "repriced": {**old_report, "billing_history": repriced_history},
    }
    metric_dfs = (
        extract_metrics(datasets, settings).withColumn("version", F.lit(name))
        for name, datasets in versions.items()
    )
    rate_effect = F.when(
        F.col("new_value").isNotNull(), F.col("repriced") - F.col("old_value")
    )
    return (
        reduce(DataFrame.union, metric_dfs)
        .groupBy(*METRIC_KEYS)
        .pivot("version", list(versions))
        .max("value")
        .filter(~F.equal_null("old_value", "new_value"))
        .select(
            *METRIC_KEYS,
            "old_value",
            "new_value",
            (null_to_zero("new_value") - null_to_zero("old_value")).alias("difference"),
            null_to_zero(rate_effect).alias("rate_effect"),
        )
    )
