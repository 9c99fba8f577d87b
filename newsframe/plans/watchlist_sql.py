"""DuckDB SQL equivalents of the queries in `watchlist`."""

from newsframe.plans.shared_sql import CLASSIFIED_QUESTIONS, ENTITIES, to_utc_date

_MENTIONS_JOIN = (
    "FROM fact_articles JOIN watchlist ON contains(lower(title), lower(entity))"
)

DAILY_MENTIONS = f"""
SELECT entity_id, published_date, count(*) AS mentions {_MENTIONS_JOIN}
WHERE published_date IS NOT NULL GROUP BY entity_id, published_date
"""

WATCHLIST_DAILY_MENTIONS = f"""
SELECT m.*, mentions / (SELECT count(*) FROM fact_articles AS f
                        WHERE f.published_date IS NOT DISTINCT FROM m.published_date) AS share
FROM (
    SELECT entity_id, published_date, entity, count(*) AS mentions,
        count(DISTINCT source) AS sources
    {_MENTIONS_JOIN} GROUP BY entity_id, published_date, entity) AS m
"""

SELECT_RECENT_BY_KEYWORD = f"""
SELECT entity_id,
    row_number() OVER (PARTITION BY entity_id ORDER BY published_date DESC, id)::INT AS rank,
    id, url, title, published_date
{_MENTIONS_JOIN} WHERE language = 'id' AND published_date >= DATE '2024-01-24' QUALIFY rank <= 250
"""

WEEKLY_ENTITY_MOMENTUM = f"""
WITH weekly AS (
    SELECT entity_id, date_trunc('week', published_date)::DATE AS week_start,
        sum(mentions)::BIGINT AS n
    FROM ({DAILY_MENTIONS}) GROUP BY ALL
)
SELECT entity_id, week_start, coalesce(n, 0) AS mentions, coalesce(before, 0) AS previous,
    sign(mentions - previous)::INT AS direction, (mentions - before) / before AS growth
FROM weekly
FULL JOIN (SELECT entity_id, week_start + 7 AS week_start, n AS before FROM weekly)
USING (entity_id, week_start)
"""

ENTITY_MENTION_SPIKES = f"""
WITH daily AS ({DAILY_MENTIONS})
SELECT d.entity_id, d.published_date, d.mentions, avg(coalesce(b.mentions, 0)) AS baseline,
    stddev_pop(coalesce(b.mentions, 0)) AS deviation, (d.mentions - baseline) / deviation AS z
FROM (SELECT *, unnest(range(1, 29))::INT AS back FROM daily) AS d
LEFT JOIN daily AS b ON b.entity_id = d.entity_id AND b.published_date = d.published_date - back
GROUP BY d.entity_id, d.published_date, d.mentions
HAVING d.mentions >= 3 AND deviation > 0 AND round(z, 9) >= 3
"""

ENTITY_CO_MENTIONS = f"""
WITH named AS (
    SELECT id, entity_id, lower(entity) AS name, count(*) OVER (PARTITION BY entity_id) AS n
    {_MENTIONS_JOIN}
)
SELECT a.entity_id AS entity_a, b.entity_id AS entity_b, count(*) AS together,
    a.n AS mentions_a, b.n AS mentions_b,
    count(*) * (SELECT count(*) FROM fact_articles) / (a.n * b.n) AS lift
FROM named AS a JOIN named AS b ON a.id = b.id AND a.entity_id < b.entity_id
WHERE NOT contains(a.name, b.name) AND NOT contains(b.name, a.name)
GROUP BY a.entity_id, b.entity_id, a.n, b.n
"""

COMPARE_QUESTION_ENTITIES = f"""
SELECT *, rank() OVER (PARTITION BY question_id ORDER BY mentions DESC)::INT AS rank
FROM (
    SELECT question_id, w.entity_id, entity, coalesce(sum(d.mentions), 0)::BIGINT AS mentions
    FROM ({CLASSIFIED_QUESTIONS}) JOIN watchlist AS w ON contains(lower(question), lower(entity))
    LEFT JOIN ({DAILY_MENTIONS}) AS d ON d.entity_id = w.entity_id
        AND {to_utc_date("asked_at")} - published_date BETWEEN 0 AND 7
    WHERE intent = 'comparative' GROUP BY question_id, w.entity_id, entity)
"""

UNTRACKED_ENTITY_DEMAND = f"""
SELECT *, (SELECT count(*) FROM fact_articles WHERE contains(lower(title), term)) AS articles
FROM (
    SELECT replace(lower(entity), '_', ' ') AS term, count(DISTINCT request_id) AS requests,
        max(requested_at) AS last_requested_at
    FROM trend_requests GROUP BY term)
WHERE term <> '' AND term NOT IN (SELECT lower(entity) FROM ({ENTITIES}))
"""
