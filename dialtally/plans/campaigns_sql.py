"""SQL definitions of the campaign queries."""

from dialtally.plans import fragments_sql as sql
from dialtally.plans.conformed_sql import CLEAN_ACTIVITY, CLEAN_LEADS

_FUNNEL_SUMS = sql.sum_columns(*sql.FUNNEL_COLUMNS)
_ACTIVITY_BY_FAMILY = sql.with_family_rollup(CLEAN_ACTIVITY)

CAMPAIGN_MONTHLY = (
    f"SELECT period, campaign, {_FUNNEL_SUMS} FROM ({CLEAN_ACTIVITY}) GROUP BY ALL"
)

CAMPAIGN_DAILY = f"""
SELECT day, campaign, {_FUNNEL_SUMS} FROM ({CLEAN_ACTIVITY}) WHERE day IS NOT NULL GROUP BY ALL
"""

CAMPAIGN_SLICE = f"SELECT period, campaign, agent, {_FUNNEL_SUMS} FROM ({CLEAN_ACTIVITY}) GROUP BY ALL"

FUNNEL_FILTER_TOTALS = f"""
SELECT *, {sql.ratio("contacts", "attempts")} AS contact_rate,
    {sql.ratio("commitments", "contacts")} AS commit_rate
FROM (
    SELECT coalesce(a.agent, 'all') AS agent, coalesce(a.period, 0) AS period,
        coalesce(a.family, 'ALL') AS family, {_FUNNEL_SUMS}, count(DISTINCT a.agent) AS agents
    FROM (SELECT *, {sql.FAMILY_EXPR} AS family FROM ({CLEAN_ACTIVITY})) a
    GROUP BY CUBE (a.agent, a.period, a.family) HAVING count(*) > 0
)
"""

KPI_MONTH_COMPARISON = f"""
WITH figures AS (
    SELECT *, {sql.month_index("period")} AS month
    FROM (SELECT family, period, {_FUNNEL_SUMS} FROM ({_ACTIVITY_BY_FAMILY}) GROUP BY ALL)
    UNPIVOT (figure FOR kpi IN (attempts, contacts, commitments, amount))
)
SELECT f.family, f.period, f.kpi, f.figure AS current_value,
    max(e.figure) FILTER (e.month = f.month - 1) AS previous_value, avg(e.figure) AS avg_3m
FROM figures f LEFT JOIN figures e
    ON e.family = f.family AND e.kpi = f.kpi AND f.month - e.month BETWEEN 1 AND 3
GROUP BY f.family, f.period, f.kpi, f.figure
"""

KPI_DAY_COMPARISON = f"""
WITH figures AS (
    SELECT *, year(day) * 12 + month(day) AS month
    FROM (SELECT family, day, {_FUNNEL_SUMS} FROM ({_ACTIVITY_BY_FAMILY}) WHERE day IS NOT NULL GROUP BY ALL)
    UNPIVOT (figure FOR kpi IN (attempts, contacts, commitments, amount))
)
SELECT f.family, f.day, f.kpi, f.figure AS current_value,
    max(e.figure) FILTER (e.month = f.month - 1) AS previous_value, avg(e.figure) AS avg_3m
FROM figures f LEFT JOIN figures e
    ON e.family = f.family AND e.kpi = f.kpi AND day(e.day) = day(f.day)
    AND f.month - e.month BETWEEN 1 AND 3
GROUP BY f.family, f.day, f.kpi, f.figure
"""

LEADS_MONTHLY = (
    f"SELECT period, {sql.sum_columns('records')} FROM ({CLEAN_LEADS}) GROUP BY ALL"
)

LEADS_VS_ATTEMPTS = f"""
SELECT period, records, coalesce(attempts, 0) AS attempts
FROM ({LEADS_MONTHLY})
LEFT JOIN (SELECT period, {sql.sum_columns("attempts")} FROM ({CLEAN_ACTIVITY}) GROUP BY ALL)
    USING (period)
"""

LEADS_BY_CAMPAIGN = f"""
SELECT period, family, loads, records, coalesce(made, 0) AS attempts,
    {sql.ratio("coalesce(made, 0)", "records")} AS attempts_per_record
FROM (
    SELECT period, family, count(*) AS loads, {sql.sum_columns("records")}
    FROM ({sql.with_family_rollup(CLEAN_LEADS)}) WHERE family IS NOT NULL GROUP BY ALL
)
LEFT JOIN (SELECT period, family, sum(attempts)::BIGINT AS made FROM ({_ACTIVITY_BY_FAMILY}) GROUP BY ALL)
    USING (period, family)
"""
