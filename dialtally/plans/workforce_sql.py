"""SQL versions of the exact (non-approximate) headcount and working-time queries."""

from dialtally.plans import fragments_sql as sql
from dialtally.plans.conformed_sql import CLEAN_ACTIVITY

DIVISOR_OF_P95 = (
    "CASE WHEN p95 > 10000 THEN 3600000 WHEN p95 > 100 THEN 3600 ELSE 1 END"
)

SHIFT_DIVISOR = f"""(
    SELECT {DIVISOR_OF_P95}
    FROM (SELECT quantile_cont(shift, 0.95e0) AS p95 FROM ({CLEAN_ACTIVITY}) WHERE shift > 0)
)"""

HEADCOUNT_DAILY = f"""
SELECT period, day, count(DISTINCT agent) AS headcount
FROM ({CLEAN_ACTIVITY}) WHERE day IS NOT NULL GROUP BY ALL
"""

HEADCOUNT_MONTHLY = f"""
SELECT period, {sql.round_half_even("avg(headcount)", 10)} AS avg_headcount,
    max(headcount) AS max_headcount, count(*) AS days
FROM ({HEADCOUNT_DAILY}) GROUP BY period
"""

HEADCOUNT_TURNOVER = f"""
WITH present AS (
    SELECT DISTINCT agent, period, {sql.month_index("period")} AS month
    FROM ({CLEAN_ACTIVITY}) WHERE agent <> 'UNKNOWN'
),
months AS (
    SELECT period, month, count(*) AS active, count(*) FILTER (last_seen = month - 1) AS stayed,
        count(*) FILTER (last_seen IS NULL) AS joined,
        count(*) FILTER (last_seen < month - 1) AS returned
    FROM (
        SELECT *, (SELECT max(e.month) FROM present e WHERE e.agent = p.agent AND e.month < p.month)
            AS last_seen
        FROM present p
    )
    GROUP BY period, month
)
SELECT m.* EXCLUDE (month), coalesce(e.active, 0) - m.stayed AS departed
FROM months m LEFT JOIN months e ON e.month = m.month - 1
"""

AGENT_TIMES = f"""
SELECT agent, period, {sql.round_half_even("sum(talk)", 100)} AS talk,
    {sql.round_half_even("sum(available)", 100)} AS available,
    {sql.round_half_even("sum(aht) / count(*)", 10)} AS aht,
    {sql.round_half_even(f"sum(shift) / {SHIFT_DIVISOR}", 10)} AS shift_hours,
    {sql.sum_columns("attempts")}, count(DISTINCT day) AS days
FROM ({CLEAN_ACTIVITY}) GROUP BY agent, period
"""

AGENT_PRODUCTIVITY = f"""
SELECT agent, period, shift_hours, {sql.ratio("talk", "shift_hours")} AS occupancy,
    {sql.ratio("attempts", "shift_hours")} AS attempts_per_hour,
    {sql.ratio("commitments", "shift_hours")} AS commitments_per_hour,
    {sql.ratio("sum(talk) OVER team", "sum(shift_hours) OVER team")} AS team_occupancy
FROM (
    SELECT agent, period, sum(shift) / {SHIFT_DIVISOR} AS shift_hours, sum(talk) AS talk,
        {sql.sum_columns("attempts", "commitments")}
    FROM ({CLEAN_ACTIVITY}) GROUP BY agent, period
)
WINDOW team AS (PARTITION BY period)
"""
