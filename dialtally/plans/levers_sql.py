"""SQL equivalents of the funnel lever queries."""

from dialtally.plans import fragments_sql as sql
from dialtally.plans.billing_sql import PRICES
from dialtally.plans.reconciliation_sql import BILLING_RECONCILIATION

FUNNEL_FACTORS = f"""
SELECT DISTINCT ot, period, product, attempts, contacts, commitments, client_ops,
    {sql.ratio("contacts", "attempts")} AS contact_rate,
    {sql.ratio("commitments", "contacts")} AS commit_rate,
    {sql.ratio("client_ops", "commitments")} AS close_rate
FROM ({BILLING_RECONCILIATION})
"""

_MONTHLY_FACTORS = (
    f"SELECT *, {sql.month_index('period')} AS month FROM ({FUNNEL_FACTORS})"
)
_COMPLETE_FUNNELS = f"SELECT * FROM ({_MONTHLY_FACTORS}) WHERE contact_rate + commit_rate + close_rate IS NOT NULL"

_WATERFALL_STEPS = f"""
WITH complete AS (
    SELECT *, [attempts::DOUBLE, contact_rate, commit_rate, close_rate] AS levers FROM ({_COMPLETE_FUNNELS})
),
pairs AS (
    SELECT c.ot, c.period, c.client_ops, c.client_ops - p.client_ops AS ops_change,
        c.levers AS new, p.levers AS old, unnest([1, 2, 3, 4]) AS step,
        unnest(['attempts', 'contact_rate', 'commit_rate', 'close_rate']) AS lever
    FROM complete c JOIN complete p ON p.ot = c.ot AND p.month = c.month - 1
)
SELECT *, old[step] AS previous_value, new[step] AS current_value,
    list_product([new[step] - old[step]] || new[:step - 1] || old[step + 1:]) AS effect,
    list_product(new[:step] || old[step + 1:]) AS running_sales,
    list_product([old[step] - new[step]] || new[:step - 1] || new[step + 1:]) AS regained
FROM pairs
"""

FUNNEL_WATERFALL = f"""
SELECT ot, period, step, lever, previous_value, current_value, effect, running_sales FROM ({_WATERFALL_STEPS})
"""

FUNNEL_DIAGNOSIS = f"""
SELECT ot, period, client_ops, ops_change, if(effect < 0, lever, NULL) AS worst_lever,
    if(effect < 0, effect, NULL) AS worst_effect, if(effect < 0, regained, NULL) AS recoverable_ops
FROM ({_WATERFALL_STEPS}) QUALIFY row_number() OVER (PARTITION BY ot, period ORDER BY effect, step) = 1
"""

KPI_ALERTS = f"""
WITH rates AS (
    SELECT ot, period, month, lever, rate
    FROM ({_MONTHLY_FACTORS}) UNPIVOT (rate FOR lever IN (contact_rate, commit_rate, close_rate))
)
SELECT r.ot, r.period, r.lever, r.rate AS current_value, avg(e.rate) AS baseline,
    1 - r.rate / avg(e.rate) AS shortfall
FROM rates r JOIN rates e ON e.ot = r.ot AND e.lever = r.lever AND r.month - e.month BETWEEN 1 AND 3
GROUP BY r.ot, r.period, r.lever, r.rate
HAVING avg(e.rate) > 0 AND r.rate < 0.9e0 * avg(e.rate)
"""

SCENARIO_UPLIFT = f"""
SELECT scenario, ot, period, client_ops, client_ops * multiplier AS scenario_ops,
    scenario_ops - client_ops AS uplift_ops, uplift_ops * coalesce(price, 0) AS uplift_billing
FROM (
    SELECT *,
        unnest(['more_attempts', 'better_contact', 'better_commit', 'weaker_close', 'all_levers'])
            AS scenario,
        unnest([1.1e0, 1.05e0, 1.15e0, 0.9e0, pow(1.05e0, 4)]) AS multiplier
    FROM ({_COMPLETE_FUNNELS})
) LEFT JOIN ({PRICES}) USING (product)
"""

_MONTH_OFFSET = f"month - {sql.month_index('202603')}"

SALES_OUTLOOK = f"""
SELECT ot, 202602 + horizon AS period, horizon, months_used,
    greatest(0, if(months_used = 1, mean, intercept + slope * (horizon - 1))) AS projected_ops
FROM (
    SELECT ot, count(*) AS months_used, avg(client_ops) AS mean,
        regr_slope(client_ops, {_MONTH_OFFSET}) AS slope,
        regr_intercept(client_ops, {_MONTH_OFFSET}) AS intercept,
        unnest([1, 2, 3, 4, 5, 6]) AS horizon
    FROM ({_MONTHLY_FACTORS}) WHERE period < 202603 GROUP BY ot
)
"""
