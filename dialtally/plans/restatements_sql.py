"""SQL equivalent of the restatements query, comparing the 2026-02-10 and 2026-03-10 runs."""

from dialtally.plans.billing_sql import BILLING_HISTORY, TARIFF_LINES
from dialtally.plans.campaigns_sql import CAMPAIGN_MONTHLY

_EARLIER_SNAPSHOT_CTES = """
WITH agent_activity AS (FROM main.agent_activity WHERE loaded_at < DATE '2026-02-10'),
    client_log AS (FROM main.client_log WHERE loaded_at < DATE '2026-02-10')
"""


def _build_metrics_query(dataset: str, query: str, member: str, measures: str) -> str:
    return f"""
SELECT '{dataset}' AS dataset, period, member, measure, value::BIGINT AS value
FROM (SELECT period, {member} AS member, {measures} FROM ({query}))
UNPIVOT (value FOR measure IN ({measures}))
"""


_FUNNEL_COLUMNS = "attempts, contacts, commitments, amount"
_FEE_METRICS = _build_metrics_query(
    "billing_history", BILLING_HISTORY, "'ALL'", "refi_fee, advance_fee, total_fee"
)
_ALL_METRICS = "UNION ALL".join(
    [
        _build_metrics_query(
            "campaign_monthly", CAMPAIGN_MONTHLY, "campaign", _FUNNEL_COLUMNS
        ),
        _build_metrics_query("tariff_billing", TARIFF_LINES, "product", "ops, billed"),
        _FEE_METRICS,
    ]
)

REPORT_RESTATEMENTS = f"""
SELECT dataset, period, member, measure, earlier.value AS old_value, later.value AS new_value,
    coalesce(later.value, 0) - coalesce(earlier.value, 0) AS difference,
    coalesce(CASE WHEN later.value IS NOT NULL THEN repriced.value - earlier.value END, 0)
        AS rate_effect
FROM ({_EARLIER_SNAPSHOT_CTES} {_ALL_METRICS.replace("2026-03-10", "2026-02-10")}) earlier
LEFT JOIN ({_EARLIER_SNAPSHOT_CTES} {_FEE_METRICS}) repriced USING (dataset, period, member, measure)
FULL JOIN ({_ALL_METRICS}) later USING (dataset, period, member, measure)
WHERE period BETWEEN 202503 AND 202601 AND earlier.value IS DISTINCT FROM later.value
"""
