"""SQL definitions of the conformed source tables."""

from dialtally.plans import fragments_sql as sql
from dialtally.sources.layouts import LOG_MEASURES

VALID_PERIOD_FILTER = (
    "period BETWEEN 100001 AND 999912 AND period % 100 BETWEEN 1 AND 12"
)
WINDOW_FILTER = f"{VALID_PERIOD_FILTER} AND period >= 202503"

CAMPAIGN_EXPR = """CASE
    WHEN product_id IN (325, 333, 585) THEN 'AVANCE'
    WHEN product_id IN (569, 588, 589, 760, 761, 762) THEN 'REFINANCIAMIENTO'
    WHEN product_id = 444 THEN 'TDC ADICIONAL'
    WHEN product_id IN (499, 740, 784, 785) THEN 'TDC TITULAR' END"""

COUNTED_LOAD_FILTER = """load_kind IN (1, 7)
    AND product_id NOT IN (27, 36, 201, 221, 222, 321, 685, 735, 742, 763, 786, 792, 848, 872)"""

REPORTED_LABEL_FILTER = """upper(rtrim(campaign, ' ')) IN ('AVANCE', 'REFINANCIAMIENTO', 'TDC',
    'TDC TITULAR', 'TDC ADICIONAL', 'TC TITULAR', 'TC ADICIONAL')"""

_SERVICE_MONTH = (
    f"try_cast(regexp_extract({sql.trim('service_month')}, '^[0-9]+') AS INT)"
)
SERVICE_PERIOD = f"""(CASE WHEN service_year BETWEEN 1 AND 9999 AND {_SERVICE_MONTH} BETWEEN 1 AND 12
    THEN service_year * 100 + {_SERVICE_MONTH} END)::INT"""

ROUTED_ACTIVITY = f"""
SELECT ot, period, {sql.day("work_date")} AS day, {sql.agent("agent_code")} AS agent,
    product_id, {CAMPAIGN_EXPR} AS campaign,
    coalesce(attempts, 0) AS attempts, coalesce(contacts, 0) AS contacts,
    coalesce(commitments, 0) AS commitments, {sql.truncate(sql.number("committed_amount"))} AS amount,
    {sql.finite_or_zero("shift")} AS shift, {sql.finite_or_zero("talk")} AS talk,
    {sql.finite_or_zero("available")} AS available, {sql.finite_or_zero("aht")} AS aht, loaded_at
FROM agent_activity JOIN work_orders USING (product_id) LEFT JOIN products USING (product_id)
WHERE ot BETWEEN 101 AND 108 AND {VALID_PERIOD_FILTER} AND {CAMPAIGN_EXPR} IS NOT NULL
"""

CLEAN_ACTIVITY = (
    f"SELECT * EXCLUDE (loaded_at) FROM ({ROUTED_ACTIVITY}) WHERE {WINDOW_FILTER}"
)

CLEAN_LEADS = f"""
SELECT period, product_id, load_kind, {CAMPAIGN_EXPR} AS campaign,
    {sql.truncate(sql.number("records"))} AS records
FROM lead_loads JOIN products USING (product_id)
WHERE product_name ILIKE '%acme%' AND {COUNTED_LOAD_FILTER} AND {WINDOW_FILTER}
"""

CLEAN_SALES = f"""
SELECT {sql.agent("agent_code")} AS agent, period,
    replace(upper(rtrim(campaign, ' ')), 'TC ', 'TDC ') AS campaign,
    coalesce(units, 0) AS units, {sql.truncate(sql.number("amount"))} AS amount
FROM agent_sales WHERE {REPORTED_LABEL_FILTER} AND {WINDOW_FILTER}
"""

CLEAN_REVIEWS = f"""
SELECT call_id, agent_code AS agent, day, {sql.to_period("day")} AS period, cycle,
    {CAMPAIGN_EXPR} AS campaign,
    CASE WHEN {sql.number("score")} IS NOT NULL
        THEN try_cast({sql.trim("score")} AS DECIMAL(10, 2)) END AS score
FROM (SELECT *, {sql.day("called_at")} AS day FROM call_reviews WHERE {WINDOW_FILTER})
WHERE day IS NOT NULL AND {CAMPAIGN_EXPR} IS NOT NULL
"""

LOADED_CLIENT_LOG = f"""
SELECT branch_id, day, {sql.to_period("day")} AS period,
    {", ".join(f"{sql.finite_or_zero(name)} AS {name}" for name in LOG_MEASURES)}, loaded_at
FROM (SELECT *, {sql.day("log_date")} AS day FROM client_log) WHERE day IS NOT NULL
"""

CLEAN_CLIENT_LOG = f"SELECT * EXCLUDE (loaded_at) FROM ({LOADED_CLIENT_LOG})"

CLEAN_BILLING = f"""
SELECT coalesce(ot, 0) AS ot, {SERVICE_PERIOD} AS period, portfolio,
    {sql.finite_or_zero("provision")} AS provision, {sql.finite_or_zero("invoiced")} AS invoiced
FROM billing_entries WHERE client ILIKE '%acme%' AND {SERVICE_PERIOD} >= 202503
"""

ORDER_PRODUCTS = (
    f"SELECT ot, {sql.normalize_campaign_label('product')} AS product FROM order_map"
)
