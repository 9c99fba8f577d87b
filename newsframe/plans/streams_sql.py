"""DuckDB SQL equivalents of the queries in `streams`, run as a batch over the full input."""

from newsframe.plans.collection_sql import NOT_INDEXED_PREDICATE
from newsframe.plans.questions_sql import ANSWER_QUESTIONS
from newsframe.plans.shared_sql import (
    IS_VALID_ARTICLE,
    PASSAGE,
    QUESTION_ENTITY,
    daily_trends,
    with_parsed_dates,
    select_article_vectors,
    encoded,
    deduplicate_by_url,
    url_not_in,
    to_utc_date,
    with_query_vectors,
)

_DISTINCT_RECORDS = "SELECT DISTINCT * FROM raw_articles"

STREAM_INGEST_ARTICLES = f"""
SELECT url, seq, source, title, summary, published_date, language
FROM ({with_parsed_dates(deduplicate_by_url(f"FROM raw_articles WHERE {IS_VALID_ARTICLE}", "seq"))}) AS batch
WHERE {url_not_in("FROM fact_articles")}
"""

STREAM_SOURCE_VOLUME = f"""
SELECT source, {to_utc_date("fetched_at")} + ahead AS last_day, count(*) AS records,
    count(*) FILTER (coalesce(length(title), 0) <= 10) AS bad_titles
FROM (SELECT *, unnest(range(7))::INT AS ahead FROM ({_DISTINCT_RECORDS}))
GROUP BY source, last_day
"""

STREAM_DAILY_TRENDS = daily_trends("FROM fact_articles")

STREAM_ENTITY_BURSTS = f"""
SELECT entity_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(*) AS records
FROM (
    SELECT *, count(*) FILTER (quiet > 3600e6) OVER (PARTITION BY entity_id ORDER BY fetched_at)
        AS burst
    FROM (
        SELECT entity_id, fetched_at, epoch_us(fetched_at)
            - lag(epoch_us(fetched_at)) OVER (PARTITION BY entity_id ORDER BY fetched_at) AS quiet
        FROM ({_DISTINCT_RECORDS}) JOIN watchlist ON contains(lower(title), lower(entity))))
GROUP BY entity_id, burst
"""

STREAM_STALE_ANSWERS = f"""
SELECT question_id, entity, count(seq) AS fresh_records, min(fetched_at) AS first_fresh_at
FROM (SELECT *, {QUESTION_ENTITY} AS entity FROM questions)
LEFT JOIN ({_DISTINCT_RECORDS}) ON contains(lower(title), lower(entity)) AND fetched_at > asked_at
    AND epoch_us(fetched_at) <= epoch_us(asked_at) + 6 * 3600000000
WHERE entity IS NOT NULL GROUP BY question_id, entity
"""

STREAM_INDEX_ARTICLES = select_article_vectors(
    deduplicate_by_url(f"FROM fact_articles WHERE {NOT_INDEXED_PREDICATE}", "id")
)

STREAM_ANSWER_QUESTIONS = f"SELECT * EXCLUDE (context) FROM ({ANSWER_QUESTIONS})"

STREAM_SEARCH_ALERTS = f"""
WITH passages AS (SELECT id, {PASSAGE} AS text FROM fact_articles)
SELECT id, count(*) AS searches, first(request_id ORDER BY cosine DESC, request_id)
    AS best_request_id, max(cosine) AS best_cosine
FROM (
    SELECT id, request_id, round(list_cosine_similarity(a.vector, s.vector), 9) AS cosine
    FROM passages JOIN ({encoded("FROM passages")}) AS a USING (text)
    JOIN ({with_query_vectors("FROM search_requests", "query_text")}) AS s
        ON round(list_cosine_similarity(a.vector, s.vector), 9) >= 0.8)
GROUP BY id
"""
