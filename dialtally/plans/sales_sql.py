"""SQL equivalents of the sales attribution queries."""

from dialtally.plans import fragments_sql as sql
from dialtally.plans.client_log_sql import CAMPAIGN_OPS, CLIENT_LOG_MONTHLY
from dialtally.plans.conformed_sql import CLEAN_ACTIVITY, CLEAN_SALES

CREDITED_SALES = f"""
SELECT agent, period, campaign, {sql.sum_columns("units", "amount")} FROM ({CLEAN_SALES}) GROUP BY ALL
"""

_ACTIVITY_AND_SALES_CTES = f"""
worked AS (
    SELECT agent, period, campaign, {sql.sum_columns("attempts", "contacts")}
    FROM ({CLEAN_ACTIVITY}) GROUP BY ALL
),
credited AS ({CREDITED_SALES}),
sold AS (SELECT agent, period, {sql.sum_columns("units", "amount")} FROM credited GROUP BY ALL)
"""

SALES_WITHOUT_ACTIVITY = f"""
WITH {_ACTIVITY_AND_SALES_CTES}
SELECT * FROM credited ANTI JOIN worked USING (agent, period) WHERE campaign <> 'TDC'
"""

AGENT_MONTHLY = f"""
WITH {_ACTIVITY_AND_SALES_CTES},
shares AS (
    SELECT *, {sql.ratio("attempts", "sum(attempts) OVER (PARTITION BY agent, period)")} AS share
    FROM worked
)
SELECT agent, period, campaign, attempts, contacts,
    {sql.truncate(sql.round_half_even("units * share"))} AS units,
    {sql.truncate(sql.round_half_even("amount * share"))} AS amount
FROM shares LEFT JOIN sold USING (agent, period)
UNION ALL
SELECT agent, period, campaign, 0, 0, units, amount
FROM credited ANTI JOIN worked USING (agent, period) WHERE campaign <> 'TDC'
"""

ALLOCATION_LEAKAGE = f"""
WITH {_ACTIVITY_AND_SALES_CTES},
made AS (
    SELECT period, measure, sum(figure)::BIGINT AS sold,
        coalesce(sum(figure) FILTER (attempts <= 0), 0)::BIGINT AS lost_idle,
        coalesce(sum(figure) FILTER (attempts IS NULL AND campaign = 'TDC'), 0)::BIGINT
            AS lost_generic
    FROM (SELECT * FROM credited UNPIVOT (figure FOR measure IN (units, amount)))
    LEFT JOIN (SELECT agent, period, {sql.sum_columns("attempts")} FROM worked GROUP BY ALL)
        USING (agent, period)
    GROUP BY ALL
),
shown AS (
    SELECT period, measure, sum(figure)::BIGINT AS attributed
    FROM ({AGENT_MONTHLY}) UNPIVOT (figure FOR measure IN (units, amount)) GROUP BY ALL
)
SELECT period, measure, sold, coalesce(attributed, 0) AS published, lost_idle, lost_generic,
    sold - published - lost_idle - lost_generic AS rounding
FROM made LEFT JOIN shown USING (period, measure)
"""

LOSSLESS_ALLOCATION = f"""
WITH {_ACTIVITY_AND_SALES_CTES},
attempted AS (SELECT * FROM worked WHERE attempts > 0),
quotas AS (
    SELECT *, abs(total)::HUGEINT * attempts // sum(attempts) OVER month AS quota,
        abs(total)::HUGEINT * attempts % sum(attempts) OVER month AS remainder
    FROM attempted
    JOIN (SELECT * FROM sold UNPIVOT (total FOR measure IN (units, amount))) USING (agent, period)
    WINDOW month AS (PARTITION BY agent, period, measure)
),
parts AS (
    SELECT *, sign(total) * (quota + (
        row_number() OVER (month ORDER BY remainder DESC, campaign)
            <= abs(total) - sum(quota) OVER month)::INT) AS part
    FROM quotas WINDOW month AS (PARTITION BY agent, period, measure)
)
SELECT agent, period, campaign, attempts, (sum(part) FILTER (measure = 'units'))::BIGINT AS units,
    (sum(part) FILTER (measure = 'amount'))::BIGINT AS amount
FROM parts GROUP BY ALL
UNION ALL
SELECT agent, period, 'UNASSIGNED', 0, units, amount
FROM sold ANTI JOIN attempted USING (agent, period)
"""

_IPF_ITERATION_CTES = ", ".join(f"""sweep_{iteration + 1} AS MATERIALIZED (
    SELECT * REPLACE (cell * total / sum(cell) OVER (PARTITION BY period, agent) AS cell) FROM (
        SELECT * REPLACE (cell * ops / sum(cell) OVER (PARTITION BY period, campaign) AS cell)
        FROM sweep_{iteration}))""" for iteration in range(20))

BALANCED_ALLOCATION = f"""
WITH {_ACTIVITY_AND_SALES_CTES},
sweep_0 AS (
    SELECT agent, period, campaign, attempts, units AS total, {CAMPAIGN_OPS} AS ops,
        attempts::DOUBLE AS cell
    FROM worked JOIN sold USING (agent, period) JOIN ({CLIENT_LOG_MONTHLY}) USING (period)
    WHERE attempts > 0 AND total > 0 AND ops > 0
),
{_IPF_ITERATION_CTES}
SELECT agent, period, campaign, attempts, cell AS units FROM sweep_20
"""
