"""Reference SQL for the data quality checks on the raw source tables."""

from dialtally.plans import fragments_sql as sql
from dialtally.plans.conformed_sql import (
    CAMPAIGN_EXPR,
    CLEAN_ACTIVITY,
    COUNTED_LOAD_FILTER,
    WINDOW_FILTER,
    VALID_PERIOD_FILTER,
    REPORTED_LABEL_FILTER,
    SERVICE_PERIOD,
)
from dialtally.plans.workforce_sql import DIVISOR_OF_P95

_ROUTED_FILTER = f"""{CAMPAIGN_EXPR} IS NOT NULL
    AND product_id IN (SELECT product_id FROM work_orders WHERE ot BETWEEN 101 AND 108)"""
_CLIENT_PRODUCT_FILTER = (
    "product_id IN (SELECT product_id FROM products WHERE product_name ILIKE '%acme%')"
)
_PERIOD_OUTCOME_CASES = f"""WHEN ({VALID_PERIOD_FILTER}) IS NOT TRUE THEN 'bad_period'
    WHEN period < 202503 THEN 'expired'"""
_OUTCOME_CASE_END = "THEN 'kept' ELSE 'out_of_scope' END"

REJECTED_ROWS = f"""
SELECT table_name, outcome, count(*) AS row_count FROM (
    SELECT 'agent_activity' AS table_name, CASE {_PERIOD_OUTCOME_CASES} WHEN {_ROUTED_FILTER} {_OUTCOME_CASE_END} AS outcome
    FROM agent_activity
    UNION ALL
    SELECT 'lead_loads', CASE {_PERIOD_OUTCOME_CASES} WHEN {COUNTED_LOAD_FILTER} AND {_CLIENT_PRODUCT_FILTER} {_OUTCOME_CASE_END}
    FROM lead_loads
    UNION ALL
    SELECT 'agent_sales', CASE {_PERIOD_OUTCOME_CASES} WHEN {REPORTED_LABEL_FILTER} {_OUTCOME_CASE_END} FROM agent_sales
    UNION ALL
    SELECT 'call_reviews', CASE {_PERIOD_OUTCOME_CASES} WHEN {sql.day("called_at")} IS NULL THEN 'bad_date'
        WHEN {CAMPAIGN_EXPR} IS NOT NULL {_OUTCOME_CASE_END}
    FROM call_reviews
    UNION ALL
    SELECT 'client_log', if({sql.day("log_date")} IS NULL, 'bad_date', 'kept') FROM client_log
    UNION ALL
    SELECT 'billing_entries', CASE WHEN {SERVICE_PERIOD} IS NULL THEN 'bad_period'
        WHEN {SERVICE_PERIOD} < 202503 THEN 'expired' WHEN client ILIKE '%acme%' {_OUTCOME_CASE_END}
    FROM billing_entries
)
GROUP BY ALL
"""

ACTIVITY_DOUBLE_COUNTS = f"""
WITH contributing AS (
    SELECT * EXCLUDE (loaded_at), {CAMPAIGN_EXPR} AS campaign
    FROM agent_activity WHERE {WINDOW_FILTER} AND {_ROUTED_FILTER}
),
counted AS (
    SELECT way, period, campaign, count(*) AS size, coalesce(sum(attempts), 0)::BIGINT AS attempts
    FROM (
        SELECT 'reported' AS way, period, campaign, attempts FROM ({CLEAN_ACTIVITY})
        UNION ALL SELECT 'source', period, campaign, attempts FROM contributing
        UNION ALL
        SELECT 'distinct', period, campaign, attempts FROM (SELECT DISTINCT * FROM contributing)
    )
    GROUP BY way, period, campaign
)
SELECT period, campaign, r.size AS reported_rows, s.size AS source_rows, d.size AS distinct_rows,
    r.attempts AS reported_attempts, s.attempts AS source_attempts, d.attempts AS distinct_attempts
FROM counted r JOIN counted s USING (period, campaign) JOIN counted d USING (period, campaign)
WHERE r.way = 'reported' AND s.way = 'source' AND d.way = 'distinct'
"""

CAMPAIGN_LABELS = f"""
SELECT raw_label, {sql.normalize_campaign_label("raw_label")} AS campaign, count(*) AS row_count,
    coalesce(sum(units), 0)::BIGINT AS units
FROM (SELECT campaign AS raw_label, units FROM agent_sales WHERE campaign IS NOT NULL)
GROUP BY raw_label
"""

SHIFT_UNITS = f"""
SELECT period, product_id, count(positive) AS positive_rows, quantile_cont(positive, 0.95e0) AS p95,
    {DIVISOR_OF_P95} AS divisor
FROM (SELECT *, if({sql.finite_or_zero("shift")} > 0, shift, NULL) AS positive FROM agent_activity)
WHERE period IS NOT NULL AND product_id IS NOT NULL GROUP BY period, product_id
"""
