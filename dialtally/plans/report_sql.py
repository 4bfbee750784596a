"""SQL equivalents of the report's filter list and manifest queries."""

from dialtally.plans.billing_sql import BILLING_HISTORY, TARIFF_BILLING
from dialtally.plans.campaigns_sql import (
    CAMPAIGN_DAILY,
    CAMPAIGN_MONTHLY,
    LEADS_VS_ATTEMPTS,
)
from dialtally.plans.client_log_sql import CLIENT_LOG_DAILY, CLIENT_LOG_MONTHLY
from dialtally.plans.conformed_sql import CLEAN_REVIEWS, ORDER_PRODUCTS
from dialtally.plans.forecasts_sql import BILLING_NOWCAST
from dialtally.plans.quality_sql import QUALITY_REPORT
from dialtally.plans.reconciliation_sql import BILLING_RECONCILIATION
from dialtally.plans.sales_sql import AGENT_MONTHLY
from dialtally.plans.standings_sql import TOP_AGENTS
from dialtally.plans.workforce_sql import AGENT_TIMES, HEADCOUNT_MONTHLY

_MONTH_LABEL = """['ENE', 'FEB', 'MAR', 'ABR', 'MAY', 'JUN', 'JUL', 'AGO', 'SEP', 'OCT', 'NOV',
    'DIC'][choice % 100] || '-' || substr(choice::VARCHAR, 3, 2)"""


def _build_filter_list_query(name: str, column: str, query: str) -> str:
    label, direction = (
        (_MONTH_LABEL, "DESC") if column == "period" else ("choice::VARCHAR", "ASC")
    )
    return f"""
SELECT '{name}' AS list_name, choice::VARCHAR AS item, {label} AS label,
    (row_number() OVER (ORDER BY choice {direction}))::INT AS place
FROM (SELECT DISTINCT {column} AS choice FROM ({query})) WHERE choice IS NOT NULL
"""


def _build_manifest_entry_query(
    name: str, query: str, period: str = "period", least_rows: int = 1
) -> str:
    return f"""
SELECT '{name}' AS dataset, count(*) AS row_count, min({period})::INT AS first_period,
    max({period})::INT AS last_period
FROM ({query}) HAVING count(*) >= {least_rows}
"""


_LISTED_PRODUCTS = f"SELECT * FROM ({ORDER_PRODUCTS}) WHERE product <> 'PLAN ZERO PER'"

REPORT_FILTER_VALUES = "UNION ALL".join(
    [
        _build_filter_list_query("activity_month", "period", CAMPAIGN_MONTHLY),
        _build_filter_list_query("log_month", "period", CLIENT_LOG_MONTHLY),
        _build_filter_list_query("billing_month", "period", BILLING_RECONCILIATION),
        _build_filter_list_query("agent_campaign", "campaign", AGENT_MONTHLY),
        _build_filter_list_query("billing_product", "product", _LISTED_PRODUCTS),
        _build_filter_list_query("quality_campaign", "campaign", CLEAN_REVIEWS),
        _build_filter_list_query("quality_cycle", "cycle", CLEAN_REVIEWS),
    ]
)

PUBLISH_REPORT = "UNION ALL".join(
    [
        _build_manifest_entry_query("campaign_monthly", CAMPAIGN_MONTHLY, least_rows=0),
        _build_manifest_entry_query(
            "leads_vs_attempts", LEADS_VS_ATTEMPTS, least_rows=0
        ),
        _build_manifest_entry_query(
            "client_log_monthly", CLIENT_LOG_MONTHLY, least_rows=0
        ),
        _build_manifest_entry_query("agent_monthly", AGENT_MONTHLY, least_rows=0),
        _build_manifest_entry_query(
            "top_agents", TOP_AGENTS, period="NULL", least_rows=0
        ),
        _build_manifest_entry_query("quality_report", QUALITY_REPORT, least_rows=0),
        _build_manifest_entry_query(
            "report_filter_values", REPORT_FILTER_VALUES, period="NULL", least_rows=0
        ),
        _build_manifest_entry_query("campaign_daily", CAMPAIGN_DAILY, period="NULL"),
        _build_manifest_entry_query("client_log_daily", CLIENT_LOG_DAILY),
        _build_manifest_entry_query("headcount_monthly", HEADCOUNT_MONTHLY),
        _build_manifest_entry_query("agent_times", AGENT_TIMES),
        _build_manifest_entry_query("billing_reconciliation", BILLING_RECONCILIATION),
        _build_manifest_entry_query("tariff_billing", TARIFF_BILLING),
        _build_manifest_entry_query("billing_history", BILLING_HISTORY),
        _build_manifest_entry_query("billing_nowcast", BILLING_NOWCAST),
    ]
)
