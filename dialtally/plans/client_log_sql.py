"""SQL definitions of the client log queries."""

from dialtally.operators.client_log import OPERATIONS, REPORTED_MEASURES
from dialtally.plans import fragments_sql as sql
from dialtally.plans.campaigns_sql import CAMPAIGN_DAILY
from dialtally.plans.conformed_sql import CLEAN_CLIENT_LOG

TRUNCATED_SUMS = ", ".join(
    f"{sql.truncate(f'sum({name})')} AS {name}" for name in REPORTED_MEASURES
)
CAMPAIGN_OPS = """CASE campaign WHEN 'AVANCE' THEN advance_ops WHEN 'REFINANCIAMIENTO' THEN refi_ops
    WHEN 'TDC TITULAR' THEN card_main WHEN 'TDC ADICIONAL' THEN card_extra END"""

_CROSS_SELL = f"{sql.percent('insurance_ops', 'advance_ops')} AS cross_sell_pct"

CLIENT_LOG_MONTHLY = f"""
SELECT *, {_CROSS_SELL} FROM (
    SELECT period, count(DISTINCT day) AS days, {TRUNCATED_SUMS}
    FROM ({CLEAN_CLIENT_LOG}) WHERE period >= 202503 GROUP BY period
)
"""

CLIENT_LOG_DAILY = f"""
SELECT *, {_CROSS_SELL} FROM (
    SELECT branch_id, day, period,
        {", ".join(f"{sql.truncate(name)} AS {name}" for name in REPORTED_MEASURES)}
    FROM ({CLEAN_CLIENT_LOG}) WHERE day >= DATE '2025-03-01'
)
"""

PRODUCT_MIX = f"""
WITH shares AS (
    SELECT period, measure, ops, {sql.ratio("ops", "sum(ops) OVER (PARTITION BY period)")} AS share
    FROM ({CLIENT_LOG_MONTHLY}) UNPIVOT (ops FOR measure IN ({", ".join(OPERATIONS)}))
)
SELECT s.*, p.share AS previous_share
FROM shares s LEFT JOIN shares p ON p.measure = s.measure
    AND {sql.month_index("p.period")} = {sql.month_index("s.period")} - 1
"""

LOG_GAPS = f"""
WITH sent AS (SELECT DISTINCT branch_id, day FROM ({CLEAN_CLIENT_LOG})),
calendar AS (
    SELECT branch_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM sent GROUP BY branch_id
),
weekdays AS (
    SELECT c.*, s.day IS NULL AS missing,
        count(s.day) OVER (PARTITION BY c.branch_id ORDER BY c.day) AS reports_so_far
    FROM calendar c LEFT JOIN sent s ON s.branch_id = c.branch_id AND s.day = c.day
    WHERE isodow(c.day) <= 5
)
SELECT branch_id, min(day) AS first_missing, max(day) AS last_missing, count(*) AS weekdays
FROM weekdays WHERE missing GROUP BY branch_id, reports_so_far
"""

COMMITMENT_LAG_CORRELATION = f"""
SELECT campaign, lag_days, count(*) AS pairs,
    CASE WHEN count(*) >= 3 AND count(DISTINCT commitments) > 1 AND count(DISTINCT ops) > 1
        THEN corr(commitments, ops) END AS correlation
FROM (
    SELECT campaign, (l.day - c.day)::INT AS lag_days, commitments, {CAMPAIGN_OPS} AS ops
    FROM ({CAMPAIGN_DAILY}) c
    JOIN (SELECT day, {sql.sum_columns(*OPERATIONS)} FROM ({CLIENT_LOG_DAILY}) GROUP BY day) l
        ON l.day BETWEEN c.day AND c.day + 14
    WHERE isodow(c.day) <= 5 AND isodow(l.day) <= 5
)
GROUP BY campaign, lag_days
"""
