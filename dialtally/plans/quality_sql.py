"""SQL equivalents of the call quality queries."""

from dialtally.plans import fragments_sql as sql
from dialtally.plans.conformed_sql import CLEAN_ACTIVITY, CLEAN_REVIEWS

MEAN_SCORE = sql.ratio("sum((score * 100)::BIGINT)", "count(score) * 100")
NORMALIZED_REVIEWS = (
    f"SELECT * REPLACE ({sql.agent('agent')} AS agent) FROM ({CLEAN_REVIEWS})"
)

QUALITY_REPORT = f"""
WITH reviews AS ({CLEAN_REVIEWS}),
grains AS (
    SELECT 'campaign' AS grain, 'ALL' AS member, * FROM reviews
    UNION ALL SELECT 'cycle', cycle::VARCHAR, * FROM reviews WHERE cycle IS NOT NULL
    UNION ALL SELECT 'agent', agent, * FROM reviews WHERE agent IS NOT NULL
)
SELECT grain, period, campaign, member,
    round_even({sql.ratio("sum((score * 10000)::BIGINT)", "count(score)")}, 0) / 10000 AS avg_score,
    count(score) AS evaluations
FROM grains GROUP BY grain, period, campaign, member
"""

QUALITY_RANKING = f"""
SELECT period, family, agent, count(*) AS evaluations, {MEAN_SCORE} AS avg_score,
    (dense_rank() OVER (PARTITION BY period, family ORDER BY {MEAN_SCORE} DESC))::INT AS place
FROM ({sql.with_period_rollup(sql.with_family_rollup(CLEAN_REVIEWS))})
WHERE agent IS NOT NULL AND score IS NOT NULL
GROUP BY period, family, agent
"""

QUALITY_CONVERSION_CORRELATION = f"""
SELECT period, campaign, count(*) AS pairs, avg(score) AS mean_score, avg(rate) AS mean_commit_rate,
    CASE WHEN count(*) >= 3 AND count(DISTINCT score) > 1 AND count(DISTINCT rate) > 1
        THEN corr(score, rate) END AS correlation
FROM (
    SELECT agent, period, campaign, {MEAN_SCORE} AS score
    FROM ({NORMALIZED_REVIEWS}) WHERE agent <> 'UNKNOWN' GROUP BY agent, period, campaign
)
JOIN (
    SELECT agent, period, campaign, {sql.ratio("sum(commitments)", "sum(contacts)")} AS rate
    FROM ({CLEAN_ACTIVITY}) GROUP BY agent, period, campaign
) USING (agent, period, campaign)
WHERE score IS NOT NULL AND rate IS NOT NULL
GROUP BY period, campaign
"""
