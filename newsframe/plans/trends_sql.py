"""DuckDB SQL equivalents of the queries in `trends`."""

from newsframe import lexicons
from newsframe.operators.tone import CLAUSE_DELIMITER_PATTERN
from newsframe.plans.shared_sql import (
    ENTITIES,
    select_clean_articles,
    daily_trends,
    tokens,
    trend_answers,
    to_utc_date,
)

DAILY_ENTITY_TRENDS = daily_trends(select_clean_articles("FROM raw_articles"))

FLAG_ENTITY_MENTIONS = """
SELECT id, contains(text, 'bank indonesia')::INT AS mentions_bank_indonesia,
    contains(text, 'bi rate')::INT AS mentions_bi_rate,
    contains(text, 'ihsg')::INT AS mentions_ihsg,
    contains(text, 'rupiah')::INT AS mentions_rupiah,
    contains(text, 'inflasi')::INT AS mentions_inflasi,
    contains(text, 'ojk')::INT AS mentions_ojk
FROM (SELECT id, coalesce(lower(title), '') AS text FROM fact_articles)
"""

REFRESH_TRENDS = daily_trends("FROM fact_articles")

MERGE_LATE_TRENDS = daily_trends(
    "FROM fact_articles",
    f"count(*) FILTER ({to_utc_date('created_at')} >= DATE '2024-01-25') AS added_articles",
    "CASE added_articles WHEN 0 THEN 'kept' WHEN total_articles THEN 'inserted'"
    " ELSE 'updated' END AS action",
)

RANK_ENTITIES = f"""
SELECT entity,
    ['Bank Indonesia', 'Bi Rate', 'Ihsg', 'Rupiah', 'Inflasi', 'Ojk'][priority] AS label, total,
    row_number() OVER (ORDER BY total DESC, priority)::INT AS rank
FROM (
    SELECT *, (SELECT count(*) FROM fact_articles
               WHERE contains(lower(title), lower(entity))) AS total
    FROM ({ENTITIES}))
"""

ANALYTICS_SUMMARY = f"""
SELECT (SELECT count(*) FROM fact_articles) AS total_articles,
    (SELECT count(*) FROM ({REFRESH_TRENDS})) AS days_analyzed,
    'mentions_' || replace(lower(entity), ' ', '_') AS top_entity, total AS top_total
FROM ({RANK_ENTITIES}) WHERE rank = 1
"""

ANSWER_TREND_REQUESTS = trend_answers("SELECT DISTINCT * FROM trend_requests")

ANSWER_TRENDS_FROM_DATABASE = f"""
SELECT request_id, entity, days, tracked, total,
    (SELECT count(DISTINCT published_date) FROM fact_articles
     WHERE tracked AND {to_utc_date("requested_at")} - published_date <= days) AS days_covered,
    direction, summary
FROM ({ANSWER_TREND_REQUESTS})
JOIN (SELECT DISTINCT request_id, requested_at FROM trend_requests) USING (request_id)
"""

SOURCE_ENTITY_SHARE = f"""
SELECT *, mentions / articles AS focus,
    mentions / nullif(sum(mentions) OVER (PARTITION BY entity), 0) AS voice,
    rank() OVER (PARTITION BY entity ORDER BY mentions DESC)::INT AS rank
FROM (
    SELECT source, entity, count(*) AS articles,
        count(*) FILTER (contains(lower(title), lower(entity))) AS mentions
    FROM (SELECT *, unnest({list(lexicons.TRACKED_ENTITIES)}) AS entity FROM fact_articles)
    GROUP BY source, entity)
"""

ENTITY_SENTIMENT_TREND = f"""
WITH titles AS (
    SELECT title, date_trunc('week', published_date)::DATE AS week_start,
        unnest({list(lexicons.TRACKED_ENTITIES)}) AS entity,
        string_split_regex(lower(title), '{CLAUSE_DELIMITER_PATTERN}') AS clauses
    FROM fact_articles WHERE published_date IS NOT NULL
), about AS (
    SELECT entity, week_start, array_to_string(list_filter(clauses, lambda clause, i:
        contains(clause, lower(entity)) OR trim(clauses[i - 1], ' ') = lower(entity)), ' ') AS said
    FROM titles WHERE contains(lower(title), lower(entity))
), judged AS (
    SELECT entity, week_start, sign(coalesce(list_sum(list_transform(words, lambda word, i:
        ((word IN {lexicons.POSITIVE_WORDS})::INT - (word IN {lexicons.NEGATIVE_WORDS})::INT
            + if(entity IN {lexicons.NEGATIVE_WHEN_RISING}, -1, 1)
            * ((word IN {lexicons.RISING_WORDS})::INT - (word IN {lexicons.FALLING_WORDS})::INT))
        * if(list_has_any(words[greatest(i - 2, 1):i], {list(lexicons.NEGATIONS)}), -1, 1))), 0))
        AS verdict
    FROM (SELECT *, {tokens("said")} AS words FROM about)
), weekly AS (
    SELECT entity, week_start, count(*) AS articles, count(*) FILTER (verdict > 0) AS positive,
        count(*) FILTER (verdict < 0) AS negative, (positive - negative) / articles AS tone
    FROM judged GROUP BY entity, week_start
)
SELECT w.*, p.tone AS previous_tone, sign(w.tone - p.tone)::INT AS direction
FROM weekly AS w LEFT JOIN weekly AS p ON w.entity = p.entity AND w.week_start = p.week_start + 7
"""

ROLLING_SOURCE_COUNT = """
SELECT id, source, published_date, count(*) OVER (
    PARTITION BY source ORDER BY published_date NULLS FIRST, id ROWS 6 PRECEDING
) AS rolling_7d_count
FROM fact_articles
"""

ROLLING_SOURCE_VOLUME_7D = """
SELECT source, published_date, count(*) AS articles, sum(count(*)) OVER (
    PARTITION BY source ORDER BY published_date RANGE INTERVAL 6 DAYS PRECEDING
)::BIGINT AS volume_7d
FROM fact_articles WHERE published_date IS NOT NULL GROUP BY source, published_date
"""
