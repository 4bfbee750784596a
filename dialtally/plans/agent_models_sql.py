"""Reference SQL for identity resolution. The fitted models have no fixed expected output."""

from dialtally.plans import fragments_sql as sql

AGENT_IDENTITIES = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT {sql.agent("agent_code")} AS agent, person_id
    FROM (
        SELECT agent_code, person_id FROM agent_activity
        UNION SELECT agent_code, person_id FROM call_reviews
    )
    WHERE agent <> 'UNKNOWN'
),
reach(agent, other) AS (
    SELECT agent, agent FROM uses
    UNION
    SELECT r.agent, b.agent
    FROM reach r JOIN uses a ON a.agent = r.other JOIN uses b ON b.person_id = a.person_id
)
SELECT r.agent, min(r.other) AS group_agent, count(DISTINCT r.other) AS group_agents,
    count(DISTINCT u.person_id) AS group_persons
FROM reach r JOIN uses u ON u.agent = r.other GROUP BY r.agent
"""
