"""SQL definitions of the tariff billing, index rate and index-linked billing queries."""

from dialtally.plans import fragments_sql as sql
from dialtally.plans.conformed_sql import (
    CLEAN_BILLING,
    CLEAN_CLIENT_LOG,
    ORDER_PRODUCTS,
)
from dialtally.sources.layouts import LOG_MEASURES

# Price list, ordered by statement line number.
PRICES = """
SELECT line, product, measure, price::DOUBLE AS price FROM (VALUES
    (1, 'AVANCE', 'advance_ops', '15438.801056'),
    (2, 'SEG. DESGRAVAMEN', 'insurance_ops', '12973.7824'),
    (3, 'REFINANCIAMIENTO', 'refi_ops', '15197.5697895'),
    (4, 'PLAN ZERO OPERA', 'plan_zero_ops', '24123.12665'),
    (5, 'PLAN ZERO PER', 'per_ops', '38597.00264'),
    (6, 'TDC TITULAR', 'card_main', '28947.75198'),
    (7, 'TDC ADICIONAL', 'card_extra', '33772.37731'),
    (8, 'TC DIGITAL', 'card_digital', '33772.37731'),
    (9, 'TC TSYS', 'card_other', '0')
) prices(line, product, measure, price)
"""

_PRICED_LINES = f"""
SELECT period, line, product, log_rows, ops, ops * price AS earned,
    {sql.truncate(sql.round_half_even("ops * price"))} AS billed
FROM (
    SELECT period, measure, count(*) AS log_rows, {sql.truncate("sum(figure)")} AS ops
    FROM ({CLEAN_CLIENT_LOG}) UNPIVOT (figure FOR measure IN ({", ".join(LOG_MEASURES)}))
    GROUP BY period, measure
) JOIN ({PRICES}) USING (measure)
"""

TARIFF_LINES = f"SELECT period, product, ops, billed FROM ({_PRICED_LINES})"

_SUBTOTAL = "sum(earned ORDER BY line)"

TARIFF_BILLING = f"""
SELECT period, log_rows, list(struct_pack(product, ops, billed) ORDER BY line) AS lines,
    {sql.truncate(sql.round_half_even(_SUBTOTAL))} AS subtotal, 18000000::BIGINT AS fixed_fees,
    {sql.truncate(sql.round_half_even(f"{_SUBTOTAL} + 18000000"))} AS total
FROM ({_PRICED_LINES}) GROUP BY period, log_rows
"""

TARIFF_VS_INVOICED = f"""
SELECT *, coalesce(invoiced, 0) - coalesce(earned, 0) AS gap,
    CASE WHEN invoiced IS NULL THEN 'no_ledger' WHEN earned IS NULL THEN 'no_log'
        WHEN invoiced < earned THEN 'under' WHEN invoiced > earned THEN 'over'
        ELSE 'equal' END AS status
FROM (
    SELECT ot, period, product, billed AS earned
    FROM ({TARIFF_LINES}) JOIN ({ORDER_PRODUCTS}) USING (product) WHERE period >= 202503
)
FULL JOIN (
    SELECT ot, period, product, {sql.truncate("sum(invoiced)")} AS invoiced
    FROM ({CLEAN_BILLING}) JOIN ({ORDER_PRODUCTS}) USING (ot) GROUP BY ot, period, product
) USING (ot, period, product)
"""

_RESPONSES = f"""
WITH documents AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(payload) THEN payload END AS document
    FROM rate_responses
),
texts AS (
    SELECT *, json_extract_string(document, '$.Series.Obs[0].value') AS plain,
        replace(replace(plain, '.', ''), ',', '.') AS local,
        replace(json_extract_string(document, '$.serie[0].valor'), ',', '.') AS valor,
        json_extract_string(document, '$.serie[0].fecha') AS fecha
    FROM documents
)
SELECT response_id, provider, requested_day,
    CASE provider WHEN 'primary' THEN coalesce({sql.number("plain")}, {sql.number("local")})
        WHEN 'secondary' THEN {sql.number("valor")} END AS rate,
    CASE WHEN rate IS NULL THEN NULL WHEN provider = 'primary' THEN requested_day
        ELSE {sql.day("fecha")} END AS rate_day,
    rate IS NOT NULL AND (provider = 'secondary' OR (rate > 10000 AND rate < 200000)) AS usable
FROM texts
"""

RATE_VALUES = (
    f"SELECT response_id, provider, rate_day, rate, usable FROM ({_RESPONSES})"
)

RATE_AS_OF = f"""
SELECT day, provider, rate, rate_day
FROM (
    SELECT unnest(generate_series(min(requested_day), DATE '2026-03-10', INTERVAL 1 DAY))::DATE
        AS day
    FROM rate_responses
)
LEFT JOIN (SELECT * FROM ({_RESPONSES}) WHERE usable)
    ON day BETWEEN requested_day AND requested_day + if(provider = 'primary', 7, 0)
QUALIFY row_number() OVER (
    PARTITION BY day ORDER BY provider, requested_day DESC, response_id DESC) = 1
"""

CURRENT_RATE = f"(SELECT rate FROM ({RATE_AS_OF}) WHERE day = DATE '2026-03-10')"
MEASURE_SUMS = """sum(refi_ops) AS refi_ops, sum(refi_amount) AS refi_amount,
    sum(advance_ops) AS advance_ops, sum(advance_amount) AS advance_amount"""


def with_fees(query: str) -> str:
    """Add refi, advance and total fees at the current rate; empty if no rate is available."""
    return f"""
SELECT *, refi_ops * 0.315e0 * rate + refi_amount * 0.01e0 AS refi_fee,
    advance_ops * 0.32e0 * rate + advance_amount * 0.0125e0 AS advance_fee,
    refi_fee + advance_fee AS total_fee
FROM (SELECT *, {CURRENT_RATE} AS rate FROM ({query})) WHERE rate IS NOT NULL
"""


_MONTHLY_TOTALS = f"""
SELECT period, count(DISTINCT day) AS days, {MEASURE_SUMS} FROM ({CLEAN_CLIENT_LOG}) GROUP BY period
"""
MONTHLY_FEES = with_fees(_MONTHLY_TOTALS)

BILLING_HISTORY = f"""
SELECT period, days, refi_ops, refi_amount, advance_ops, advance_amount,
    {sql.round_half_even("refi_fee")} AS refi_fee, {sql.round_half_even("advance_fee")} AS advance_fee,
    {sql.round_half_even("total_fee")} AS total_fee, period = max(period) OVER () AS is_current
FROM ({MONTHLY_FEES})
"""

INDEXED_BILLING_DAILY = f"""
SELECT day, period, refi_fee, advance_fee, total_fee,
    sum(total_fee) OVER (PARTITION BY period ORDER BY day) AS fee_to_date
FROM ({with_fees(f"SELECT day, period, {MEASURE_SUMS} FROM ({CLEAN_CLIENT_LOG}) GROUP BY ALL")})
"""

BILLING_AT_DAILY_RATES = f"""
SELECT branch_id, period, count(rate) AS priced_rows, count(*) - count(rate) AS unpriced_rows,
    sum(index_units * rate + pesos) AS fee_at_daily_rate,
    sum(index_units * {CURRENT_RATE} + pesos) FILTER (rate IS NOT NULL) AS fee_at_current_rate
FROM (
    SELECT *, refi_ops * 0.315e0 + advance_ops * 0.32e0 AS index_units,
        refi_amount * 0.01e0 + advance_amount * 0.0125e0 AS pesos
    FROM ({CLEAN_CLIENT_LOG})
) LEFT JOIN ({RATE_AS_OF}) USING (day)
GROUP BY branch_id, period
"""
