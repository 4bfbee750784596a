"""SQL equivalents of the agent ranking, quartile and scorecard queries."""

from dialtally.plans import fragments_sql as sql
from dialtally.plans.campaigns_sql import CAMPAIGN_SLICE
from dialtally.plans.conformed_sql import CLEAN_ACTIVITY, CLEAN_SALES
from dialtally.plans.quality_sql import NORMALIZED_REVIEWS, MEAN_SCORE
from dialtally.plans.sales_sql import AGENT_MONTHLY
from dialtally.plans.workforce_sql import AGENT_TIMES

TOP_AGENTS = f"""
SELECT (row_number() OVER (ORDER BY amount DESC, agent))::INT AS place, agent, amount,
    coalesce(made, 0) AS attempts, {sql.percent("contacts", "made")} AS contact_pct
FROM (SELECT agent, {sql.sum_columns("amount")} FROM ({CLEAN_SALES}) GROUP BY agent)
LEFT JOIN (
    SELECT agent, sum(attempts)::BIGINT AS made, {sql.sum_columns("contacts")}
    FROM ({CLEAN_ACTIVITY}) GROUP BY agent
) USING (agent)
QUALIFY place <= 15
"""

AGENT_RANKING = f"""
SELECT period, family, (row_number() OVER board)::INT AS place, agent, units, amount
FROM (
    SELECT period, family, agent, {sql.sum_columns("units", "amount")}
    FROM ({sql.with_period_rollup(sql.with_family_rollup(AGENT_MONTHLY))}) GROUP BY ALL
)
WINDOW board AS (PARTITION BY period, family ORDER BY if(family = 'TDC', units, amount) DESC, agent)
QUALIFY place <= 10
"""

AGENT_QUARTILES = f"""
SELECT *, (ntile(4) OVER (PARTITION BY period, family ORDER BY score DESC, agent))::INT AS quartile
FROM (
    SELECT *, if(family = 'TDC', units::DOUBLE, (units / greatest(max(abs(units)) OVER board, 1)
        + amount / greatest(max(abs(amount)) OVER board, 1)) / 2) AS score
    FROM (
        SELECT agent, period, family, {sql.sum_columns("units", "amount")}
        FROM ({sql.with_family_rollup(AGENT_MONTHLY)}) GROUP BY ALL
    )
    WINDOW board AS (PARTITION BY period, family)
)
"""

QUARTILE_MOVES = f"""
WITH placed AS (
    SELECT agent, period, {sql.month_index("period")} AS month,
        (ntile(4) OVER (PARTITION BY period ORDER BY sum(units) DESC, agent))::INT AS quartile
    FROM ({AGENT_MONTHLY}) GROUP BY agent, period
),
followed AS (
    SELECT DISTINCT period, month FROM placed WHERE month + 1 IN (SELECT month FROM placed)
)
SELECT f.period, coalesce(a.quartile, 0) AS from_quartile, coalesce(b.quartile, 0) AS to_quartile,
    count(*) AS agents
FROM placed a FULL JOIN placed b ON b.agent = a.agent AND b.month = a.month + 1
JOIN followed f ON f.month = coalesce(a.month, b.month - 1)
GROUP BY ALL
"""

AGENT_LEVER_GAPS = f"""
SELECT agent, period, campaign, contact_rate, commit_rate,
    median(contact_rate) OVER peers AS median_contact_rate,
    median(commit_rate) OVER peers AS median_commit_rate,
    attempts * greatest(0, median_contact_rate - contact_rate) * commit_rate AS contact_gain,
    contacts * greatest(0, median_commit_rate - commit_rate) AS commit_gain
FROM (
    SELECT *, contacts / attempts AS contact_rate, commitments / contacts AS commit_rate
    FROM ({CAMPAIGN_SLICE}) WHERE attempts > 0 AND contacts > 0
)
WINDOW peers AS (PARTITION BY period, campaign)
"""

_ZERO_FILLED_COLUMNS = (
    "attempts",
    "contacts",
    "units",
    "amount",
    "shift_hours",
    "days",
    "evaluations",
)

AGENT_SCORECARD = f"""
SELECT agent, period, {", ".join(f"coalesce({name}, 0) AS {name}" for name in _ZERO_FILLED_COLUMNS)}, avg_score
FROM (
    SELECT agent, period, {sql.sum_columns("attempts", "contacts", "units", "amount")}
    FROM ({AGENT_MONTHLY}) GROUP BY ALL
)
LEFT JOIN (SELECT agent, period, shift_hours, days FROM ({AGENT_TIMES})) USING (agent, period)
FULL JOIN (
    SELECT agent, period, count(score) AS evaluations, {MEAN_SCORE} AS avg_score
    FROM ({NORMALIZED_REVIEWS}) GROUP BY agent, period
) USING (agent, period)
"""
