"""SQL definitions of the source extract queries."""

from dialtally.operators.client_log import REPORTED_MEASURES
from dialtally.plans import fragments_sql as sql
from dialtally.plans.client_log_sql import TRUNCATED_SUMS
from dialtally.plans.conformed_sql import SERVICE_PERIOD

# Rules per field, in priority order: '=' marks an exact match, '+' ANDs tokens, '!' negates one.
_HEADER_RULES = """
SELECT source, field, unnest(rules) AS rule, generate_subscripts(rules, 1) AS priority FROM (VALUES
    ('client_log', 'day', ['=FECHA']),
    ('client_log', 'advance_ops', ['NRO+!SEGUROS', 'AVANCE EXTERNO+NRO']),
    ('client_log', 'advance_amount', ['AVANCE+MONTO+!SEGUROS', 'AVANCE EXTERNO+MONTO']),
    ('client_log', 'insurance_ops', ['SEGUROS+NRO', 'DESGRAVAMEN+NRO']),
    ('client_log', 'refi_ops', ['PAGO FLEXIBLE+NRO', 'REFINANCIAMIENTO+NRO']),
    ('client_log', 'refi_amount', ['PAGO FLEXIBLE+MONTO', 'REFINANCIAMIENTO+MONTO']),
    ('client_log', 'plan_zero_ops', ['PLAN ZERO+NRO']),
    ('client_log', 'per_ops', ['PER+NRO']),
    ('client_log', 'card_main', ['TDC+TITULAR', 'TC+TITULAR']),
    ('client_log', 'card_extra', ['TDC+ADICIONAL', 'TC+ADICIONAL']),
    ('client_log', 'card_digital', ['TDC+DIGITAL', 'TC+DIGITAL']),
    ('client_log', 'card_other', ['TC+TSYS']),
    ('billing', 'ot', ['=OT']),
    ('billing', 'client', ['=CLIENTE']),
    ('billing', 'provision', ['IMPTE PROVISION', 'IMPTE_PROVISION']),
    ('billing', 'invoiced', ['IMPTE FACT. REAL', 'IMPTE_FACT_REAL']),
    ('billing', 'service_month', ['MES DEL SERVICIO', 'MES_DEL_SERVICIO']),
    ('billing', 'service_year',
        ['AÑO DEL SERVICIO', 'ANO DEL SERVICIO', 'ANO_DEL_SERVICIO', 'AÑO_DEL_SERVICIO']),
    ('billing', 'portfolio', ['CARTERA', 'CAMPAÑA', 'CAMPANA']),
    ('leads', 'period', ['=PERIODO']),
    ('leads', 'records', ['NREGISTROS', 'REGISTROS'])
) fields(source, field, rules)
"""

_BINDINGS = f"""
WITH headers AS (
    SELECT extract_id, col_no, {sql.trim("replace(written, chr(160), ' ')")} AS header
    FROM (
        SELECT extract_id, unnest(headers) AS written, generate_subscripts(headers, 1) AS col_no
        FROM source_extracts
    )
),
trials AS (
    SELECT extract_id, source, field, priority, col_no, header, coalesce(
        if(rule[1] = '=', header = rule[2:], list_bool_and([
            contains(upper(header), ltrim(token, '!')) = (token[1] <> '!')
            FOR token IN string_split(rule, '+')
        ])), false) AS met
    FROM source_extracts JOIN ({_HEADER_RULES}) USING (source) LEFT JOIN headers USING (extract_id)
)
SELECT extract_id, source, field, if(met, col_no, NULL)::INT AS col_no,
    if(met, header, NULL) AS header
FROM trials
QUALIFY row_number() OVER (
    PARTITION BY extract_id, field ORDER BY met DESC, priority, trials.col_no) = 1
"""

LOG_HEADER_BINDING = f"""
SELECT extract_id, field AS measure, col_no, header
FROM ({_BINDINGS}) WHERE source = 'client_log' AND field <> 'day'
"""

PATTERN_HEADER_BINDING = f"""
SELECT extract_id, field, col_no, header FROM ({_BINDINGS}) WHERE source <> 'client_log'
"""

EXTRACT_SCHEMA_CHECK = f"""
SELECT extract_id, source, CASE
    WHEN list_has_any(missing, ['day', 'period', 'records']) THEN 'fail'
    WHEN list_has_any(missing, ['advance_ops', 'advance_amount', 'refi_ops', 'refi_amount',
        'provision', 'invoiced', 'service_month', 'service_year']) THEN 'skip'
    WHEN list_contains(missing, 'ot') THEN 'fail'
    WHEN len(missing) > 0 THEN 'partial' ELSE 'ok' END AS verdict,
    missing, len(cells) AS row_count
FROM source_extracts JOIN (
    SELECT extract_id, coalesce(list(field ORDER BY field) FILTER (col_no IS NULL), []) AS missing
    FROM ({_BINDINGS}) GROUP BY extract_id
) USING (extract_id)
"""


def _rows(source: str) -> str:
    """Unnest a source's extracts: ``cell`` holds row values, ``place`` maps fields to indexes."""
    return f"""
SELECT extract_id, place, unnest(cells) AS cell
FROM source_extracts JOIN (
    SELECT extract_id, map(list(field), list(col_no)) AS place FROM ({_BINDINGS}) GROUP BY ALL
) USING (extract_id)
WHERE source = '{source}'
"""


def _cell(field: str) -> str:
    return f"cell[place['{field}']]"


EXTRACT_LOG_MONTHLY = f"""
SELECT extract_id, {sql.to_period("day")} AS period, count(DISTINCT day) AS days, {TRUNCATED_SUMS}
FROM (
    SELECT extract_id, {sql.day(_cell("day"))} AS day,
        {", ".join(f"{sql.number(_cell(name))} AS {name}" for name in REPORTED_MEASURES)}
    FROM ({_rows("client_log")})
)
WHERE day >= DATE '2025-03-01' GROUP BY extract_id, period
"""

EXTRACT_BILLING_MONTHLY = f"""
SELECT ot, {SERVICE_PERIOD} AS period, portfolio, count(*) AS row_count,
    {sql.truncate("sum(provision)")} AS provision, {sql.truncate("sum(invoiced)")} AS invoiced
FROM (
    SELECT {sql.truncate(sql.number(_cell("ot")))} AS ot,
        {sql.truncate(sql.number(_cell("service_year")))} AS service_year,
        {_cell("service_month")} AS service_month,
        if(place['portfolio'] IS NULL, '', {_cell("portfolio")}) AS portfolio,
        {sql.number(_cell("provision"))} AS provision, {sql.number(_cell("invoiced"))} AS invoiced
    FROM ({_rows("billing")}) JOIN ({EXTRACT_SCHEMA_CHECK}) USING (extract_id)
    WHERE verdict IN ('ok', 'partial')
        AND (place['client'] IS NULL OR {_cell("client")} ILIKE '%acme%')
)
WHERE period >= 202503 AND portfolio IS NOT NULL AND ot IN (SELECT ot FROM order_map)
GROUP BY ot, period, portfolio
"""
