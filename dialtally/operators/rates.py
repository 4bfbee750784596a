"""Daily index rates resolved from the stored responses of two providers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtally.functions.columns import with_pushdown_barrier
from dialtally.functions.dates import parse_day
from dialtally.functions.numbers import parse_local_number, parse_number
from dialtally.settings import Settings

PRIMARY_PROVIDER = "primary"
SECONDARY_PROVIDER = "secondary"
HTTP_OK = 200

RATE_FIELDS = ("provider", "rate", "rate_day")


def parse_responses(responses: DataFrame, settings: Settings) -> DataFrame:
    """Parse each response's first observation into ``rate``, ``rate_day`` and a ``usable`` flag.

    Primary rates are range-checked because a value like '40.844' parses as a decimal rather than
    as 40,844. The secondary provider is the final fallback, so its rates are not range-checked.
    """
    is_primary = F.col("provider") == PRIMARY_PROVIDER
    is_secondary = F.col("provider") == SECONDARY_PROVIDER
    raw_rate = F.when(is_primary, _extract_field("$.Series.Obs[0].value")).otherwise(
        _extract_field("$.serie[0].valor")
    )
    rate = F.when(is_primary, parse_local_number(F.col("written"))).when(
        is_secondary, parse_number(F.translate("written", ",", "."))
    )
    day = F.when(is_primary, F.col("requested_day")).otherwise(
        parse_day(_extract_field("$.serie[0].fecha"))
    )
    lower_bound, upper_bound = settings.plausible_rates
    has_rate = F.col("rate").isNotNull()
    is_plausible = (F.col("rate") > lower_bound) & (F.col("rate") < upper_bound)
    return (
        responses.withColumn("document", _parse_payload())
        .withColumn("written", raw_rate)
        .transform(with_pushdown_barrier, "rate", rate)
        .select(
            "response_id",
            "provider",
            "requested_day",
            F.when(has_rate, day).alias("rate_day"),
            "rate",
            (has_rate & (is_secondary | is_plausible)).alias("usable"),
        )
    )


def resolve_daily_rates(responses: DataFrame, settings: Settings) -> DataFrame:
    """Return the effective rate, or null, for each day from the first request to the run date."""
    run_date = F.lit(settings.run_date)
    calendar = (
        responses.filter(F.col("requested_day") <= run_date)
        .agg(F.min("requested_day").alias("first_day"))
        .select(F.explode(F.sequence("first_day", run_date)).alias("day"))
    )
    effective_rates = (
        _explode_rate_candidates(responses, settings)
        .groupBy("day")
        .agg(F.max_by(F.struct(*RATE_FIELDS), "precedence").alias("best"))
    )
    return calendar.join(effective_rates, "day", "left").select("day", "best.*")


def get_current_rate(responses: DataFrame, settings: Settings) -> float | None:
    """Return the effective rate on the run date, reading only responses in the lookback window."""
    lookback_start = settings.run_date - timedelta(days=settings.rate_lookback_days)
    recent_responses = responses.filter(
        F.col("requested_day").between(lookback_start, settings.run_date)
    )
    candidates = _explode_rate_candidates(recent_responses, settings).filter(
        F.col("day") == settings.run_date
    )
    best = candidates.orderBy(F.desc("precedence")).select("rate").first()
    return best.rate if best else None


def _explode_rate_candidates(responses: DataFrame, settings: Settings) -> DataFrame:
    """Explode usable responses to one row per valid day, making the as-of join an equi-join."""
    is_primary = F.col("provider") == PRIMARY_PROVIDER
    forward_fill_days = F.when(is_primary, settings.rate_lookback_days).otherwise(0)
    last_valid_day = F.date_add("requested_day", forward_fill_days)
    return (
        parse_responses(responses, settings)
        .filter("usable")
        .select(
            F.explode(F.sequence("requested_day", last_valid_day)).alias("day"),
            F.struct(is_primary, "requested_day", "response_id").alias("precedence"),
            *RATE_FIELDS,
        )
    )


def _parse_payload() -> Column:
    # The JSON parser stops after the first value. Wrap the payload in an array to detect
    # trailing content.
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), "payload", F.lit("]"))) == 1
    )
    return F.when(
        (F.col("http_status") == HTTP_OK) & is_single_value, F.try_parse_json("payload")
    )


def _extract_field(path: str) -> Column:
    return F.try_variant_get("document", path, "string")
