"""SQL definitions of the forecast queries that do not use the seasonal model."""

from dialtally.plans import fragments_sql as sql
from dialtally.plans.billing_sql import MEASURE_SUMS, MONTHLY_FEES, with_fees
from dialtally.plans.conformed_sql import CLEAN_CLIENT_LOG

_MONTH_INDEX = sql.month_index("period")
_MONTH_TO_DATE_AGGS = (
    f"count(DISTINCT day) AS days, count(*) AS divisor, {MEASURE_SUMS}"
)
_NOWCAST_COLUMNS = f"""period, days, avg_days, progress, w_run, w_previous, w_seasonal, run_rate, previous,
    {sql.round_half_even("fee")} AS actual, {sql.round_half_even("projected")} AS projection,
    {sql.round_half_even("greatest(fee, run_rate)")} AS low, {sql.round_half_even("run_rate")} AS high"""


def _unpivot_fees(fees_query: str) -> str:
    return f"""
SELECT *, {_MONTH_INDEX} AS month, unnest(['refi', 'advance', 'total']) AS series,
    unnest([refi_fee, advance_fee, total_fee]) AS fee
FROM ({fees_query})
"""


def _build_projection_query(open_months_query: str, history_query: str) -> str:
    """Build a query projecting each open month from prior months of its branch and series."""
    return f"""
WITH history AS ({history_query}),
context AS (
    SELECT o.*, coalesce(h.avg_days, 20) AS avg_days, h.previous_pace
    FROM ({open_months_query}) o, LATERAL (
        SELECT avg(e.days) AS avg_days,
            max(if(e.month = o.month - 1, e.fee / e.divisor, NULL)) AS previous_pace
        FROM history e WHERE e.branch_id = o.branch_id AND e.series = o.series AND e.month < o.month
    ) h
)
SELECT *, days / avg_days AS progress, least(0.85e0, 1.2e0 * progress) AS w_run,
    greatest(0, 0.15e0 * (1 - progress / 0.7e0)) AS w_seasonal,
    1 - w_run - w_seasonal AS w_previous,
    fee / divisor * greatest(avg_days, days) AS run_rate,
    coalesce(previous_pace, 0) * greatest(avg_days, days) AS previous,
    greatest(fee, (w_run + w_seasonal) * run_rate + w_previous * previous) AS projected
FROM context
"""


_LATEST_MONTHS = (
    "SELECT * FROM history QUALIFY month = max(month) OVER (PARTITION BY branch_id)"
)
_ACCOUNT_FEES = _unpivot_fees(
    f"SELECT *, 0 AS branch_id, days AS divisor FROM ({MONTHLY_FEES})"
)
_BRANCH_MONTHS = f"SELECT branch_id, period, {_MONTH_TO_DATE_AGGS} FROM ({CLEAN_CLIENT_LOG}) GROUP BY ALL"
BRANCH_FEES = _unpivot_fees(with_fees(_BRANCH_MONTHS))

BILLING_NOWCAST = f"SELECT series, {_NOWCAST_COLUMNS} FROM ({_build_projection_query(_LATEST_MONTHS, _ACCOUNT_FEES)})"

BRANCH_NOWCAST = f"SELECT branch_id, series, {_NOWCAST_COLUMNS} FROM ({_build_projection_query(_LATEST_MONTHS, BRANCH_FEES)})"

BILLING_GROWTH = f"""
WITH billing AS (
    SELECT series, period, month, coalesce(projection, {sql.round_half_even("fee")}) AS billed,
        projection IS NOT NULL AS is_projection
    FROM ({_ACCOUNT_FEES}) LEFT JOIN ({BILLING_NOWCAST}) USING (series, period)
)
SELECT b.* EXCLUDE (month), {sql.ratio("b.billed - m.billed", "m.billed")} AS month_growth,
    {sql.ratio("b.billed - y.billed", "y.billed")} AS year_growth
FROM billing b
LEFT JOIN billing m ON m.series = b.series AND m.month = b.month - 1
LEFT JOIN billing y ON y.series = b.series AND y.month = b.month - 12
"""

_TOTALS_AT_CUTOFF = f"""
SELECT branch_id, period, cutoff_day, {_MONTH_TO_DATE_AGGS}
FROM (SELECT *, unnest([5, 10, 15, 20, 25]) AS cutoff_day FROM ({CLEAN_CLIENT_LOG}))
WHERE day(day) <= cutoff_day GROUP BY ALL
"""

_CLOSED_AT_CUTOFF = f"""
SELECT * FROM ({_unpivot_fees(with_fees(_TOTALS_AT_CUTOFF))})
JOIN (
    SELECT branch_id, period, series, fee AS outcome FROM history WHERE series = 'total'
    QUALIFY month < max(month) OVER (PARTITION BY branch_id)
) USING (branch_id, period, series)
"""

_BACKTEST_CASES = _build_projection_query(_CLOSED_AT_CUTOFF, BRANCH_FEES)

NOWCAST_BACKTEST = f"""
SELECT period, cutoff_day, count(*) AS cases, sum(c.projected) AS projected,
    sum(c.outcome) AS outcome, avg(abs(c.projected - c.outcome)) AS mean_abs_error
FROM ({_BACKTEST_CASES}) c GROUP BY period, cutoff_day
"""

NOWCAST_WEIGHT_FIT = f"""
SELECT cutoff_day, count(*) AS cases, weight,
    sqrt(avg(pow(weight * run_rate + (1 - weight) * previous - outcome, 2))) AS rmse
FROM (
    SELECT *, sum((run_rate - previous) * (outcome - previous)) OVER cutoff AS pull,
        sum(pow(run_rate - previous, 2)) OVER cutoff AS spread,
        least(1, greatest(0, coalesce({sql.ratio("pull", "spread")}, 0))) AS weight
    FROM ({_BACKTEST_CASES}) WHERE previous_pace IS NOT NULL
    WINDOW cutoff AS (PARTITION BY cutoff_day)
)
GROUP BY cutoff_day, weight
"""
