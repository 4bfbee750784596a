"""SQL equivalents of the reconciliation queries."""

from dialtally.plans import fragments_sql as sql
from dialtally.plans.client_log_sql import CLIENT_LOG_DAILY, CLIENT_LOG_MONTHLY
from dialtally.plans.conformed_sql import (
    CLEAN_ACTIVITY,
    CLEAN_BILLING,
    CLEAN_SALES,
    ORDER_PRODUCTS,
)

_CLIENT_OPS = """CASE product WHEN 'AVANCE' THEN advance_ops WHEN 'REFINANCIAMIENTO' THEN refi_ops
    WHEN 'TDC TITULAR' THEN card_main WHEN 'TDC ADICIONAL' THEN card_extra
    WHEN 'PLAN ZERO PER' THEN plan_zero_ops ELSE 0 END"""

_CLIENT_AMOUNT = """CASE product WHEN 'AVANCE' THEN advance_amount
    WHEN 'REFINANCIAMIENTO' THEN refi_amount WHEN 'TDC TITULAR' THEN card_main
    WHEN 'TDC ADICIONAL' THEN card_extra WHEN 'PLAN ZERO PER' THEN per_ops ELSE 0 END"""

BILLING_BY_ORDER = f"""
SELECT ot, period, portfolio, count(*) AS row_count, {sql.truncate("sum(provision)")} AS provision,
    {sql.truncate("sum(invoiced)")} AS invoiced, product
FROM ({CLEAN_BILLING}) JOIN ({ORDER_PRODUCTS}) USING (ot)
WHERE portfolio IS NOT NULL GROUP BY ot, period, portfolio, product
"""

ACTIVITY_BY_ORDER = f"""
SELECT ot, period, {sql.sum_columns(*sql.FUNNEL_COLUMNS)}, count(DISTINCT agent) AS agents
FROM ({CLEAN_ACTIVITY}) GROUP BY ALL
"""

BILLING_RECONCILIATION = f"""
SELECT ot, period, portfolio, product,
    coalesce(nullif({sql.trim("portfolio")}, ''), product) || ' | OT ' || ot AS label,
    provision, invoiced,
    {", ".join(f"coalesce({name}, 0) AS {name}" for name in (*sql.FUNNEL_COLUMNS, "agents"))},
    coalesce({_CLIENT_OPS}, 0) AS client_ops, coalesce({_CLIENT_AMOUNT}, 0) AS client_amount
FROM ({BILLING_BY_ORDER})
LEFT JOIN ({ACTIVITY_BY_ORDER}) USING (ot, period)
LEFT JOIN ({CLIENT_LOG_MONTHLY}) USING (period)
"""

BILLING_VARIANCE = f"""
SELECT *, invoiced - provision AS difference,
    (sum(invoiced - provision) OVER (PARTITION BY ot ORDER BY period))::BIGINT
        AS running_difference,
    {sql.ratio("invoiced", "provision")} AS ratio
FROM (
    SELECT ot, period, product, {sql.sum_columns("provision", "invoiced")}
    FROM ({BILLING_BY_ORDER}) GROUP BY ALL
)
"""

RECONCILIATION_DRILLDOWN = f"""
SELECT *, (sum(client_ops) OVER (PARTITION BY ot, period ORDER BY day))::BIGINT AS ops_to_date
FROM (
    SELECT ot, period, day, product, sum({_CLIENT_OPS})::BIGINT AS client_ops,
        sum({_CLIENT_AMOUNT})::BIGINT AS client_amount
    FROM (SELECT DISTINCT ot, period, product FROM ({BILLING_BY_ORDER}))
    JOIN ({CLIENT_LOG_DAILY}) USING (period)
    GROUP BY ot, period, day, product
)
"""

SALES_COUNT_GAPS = f"""
SELECT *, credited_units - client_ops AS gap,
    {sql.ratio("credited_units - client_ops", "client_ops")} AS gap_ratio
FROM (
    SELECT period, {sql.FAMILY_EXPR} AS family, {sql.sum_columns("commitments")}
    FROM ({CLEAN_ACTIVITY}) GROUP BY ALL
)
FULL JOIN (
    SELECT period, {sql.FAMILY_EXPR} AS family, sum(units)::BIGINT AS credited_units
    FROM ({CLEAN_SALES}) GROUP BY ALL
) USING (period, family)
FULL JOIN (
    SELECT period, unnest(['AVANCE', 'REFINANCIAMIENTO', 'TDC']) AS family,
        unnest([advance_ops, refi_ops, card_main + card_extra]) AS client_ops
    FROM ({CLIENT_LOG_MONTHLY})
) USING (period, family)
"""
