"""DuckDB reference SQL for the expected results of the `ingestion` queries."""

from newsframe.plans.shared_sql import (
    IS_VALID_ARTICLE,
    appended,
    select_clean_articles,
    daily_trends,
    with_parsed_dates,
    deduplicate_by_url,
    url_not_in,
    to_utc_date,
)

COLLECT_API_ARTICLES = """
SELECT response_id, position::INT AS position, coalesce(member ->> 'domain', 'gdelt') AS source,
    member ->> 'title' AS title, coalesce(member ->> 'url', '') AS url, '' AS summary,
    coalesce(member ->> 'seendate', '') AS published_at, 'id' AS language
FROM (
    SELECT response_id, unnest(members) AS member, generate_subscripts(members, 1) AS position
    FROM (SELECT *, json_extract(if(json_valid(body), body, NULL), '$.articles[*]') AS members
          FROM api_responses))
WHERE (member ->> 'title') <> ''
"""

READ_ARTICLE_FILES = """
SELECT file_id, position::INT AS position, member ->> 'source' AS source,
    member ->> 'title' AS title, member ->> 'url' AS url, member ->> 'summary' AS summary,
    member ->> 'published_at' AS published_at, member ->> 'language' AS language
FROM (
    SELECT file_id, unnest(members) AS member, generate_subscripts(members, 1) AS position
    FROM (SELECT *, json_extract(if(json_valid(body), body, NULL), '$[*]') AS members
          FROM article_files)
    WHERE list_bool_and(list_transform(members, lambda m: json_type(m) = 'OBJECT')))
"""

NORMALIZE_PUBLISHED_DATE = f"""
SELECT DISTINCT seq, published_date, date_form FROM ({with_parsed_dates("FROM raw_articles")})
"""

_WITH_COPIES = "SELECT *, count(*) OVER (PARTITION BY url) AS copies FROM raw_articles"
DEDUP_BY_URL = f"SELECT * {deduplicate_by_url(_WITH_COPIES, 'seq')}"

CLEAN_ARTICLES = select_clean_articles("FROM raw_articles")

INGESTION_OUTCOMES = f"""
SELECT seq, url, kept_seq,
    CASE WHEN seq <> kept_seq THEN 'duplicate'
        WHEN coalesce(length(title), 0) <= 10 THEN 'bad_title'
        WHEN NOT {IS_VALID_ARTICLE} THEN 'too_long'
        WHEN {url_not_in("FROM fact_articles")} THEN 'new' ELSE 'already_stored' END AS outcome
FROM (SELECT DISTINCT *, min(seq) OVER (PARTITION BY url) AS kept_seq FROM raw_articles) AS batch
"""

INGESTION_STATS = f"""
SELECT run_date, count(*) AS initial_count, count(*) FILTER (place > 1) AS url_duplicates,
    count(*) FILTER (place = 1 AND NOT acceptable) AS quality_rejects,
    count(*) FILTER (place = 1 AND acceptable) AS final_count,
    initial_count - final_count AS duplicates_removed
FROM (
    SELECT {to_utc_date("fetched_at")} AS run_date, {IS_VALID_ARTICLE} AS acceptable,
        row_number() OVER (PARTITION BY run_date, url ORDER BY seq) AS place
    FROM raw_articles)
GROUP BY run_date
"""

INGEST_ARTICLES = f"""
SELECT id AS stored_id, url, source, title, summary, published_date, language FROM fact_articles
UNION ALL
SELECT NULL, * {appended("FROM raw_articles")}
"""

_USABLE_RECORDS = f"FROM raw_articles WHERE url <> '' AND {IS_VALID_ARTICLE}"
UPSERT_EDITED_ARTICLES = f"""
WITH batch AS ({with_parsed_dates(deduplicate_by_url(_USABLE_RECORDS, "fetched_at DESC, seq DESC"))})
SELECT id AS stored_id, f.url, f.source, if(seq IS NULL, f.title, batch.title) AS title,
    if(seq IS NULL, f.summary, batch.summary) AS summary, f.published_date, f.language,
    if(seq IS NULL OR (f.title IS NOT DISTINCT FROM batch.title
        AND f.summary IS NOT DISTINCT FROM batch.summary), 'kept', 'updated') AS action
FROM fact_articles AS f LEFT JOIN batch ON f.url = batch.url
UNION ALL
SELECT NULL, url, source, title, summary, published_date, language, 'inserted'
FROM batch WHERE {url_not_in("FROM fact_articles")}
"""

_IN_MARCH = f"{to_utc_date('fetched_at')} >= DATE '2024-03-01'"
DAILY_REFRESH = f"""
WITH after_first AS (
    SELECT url, title, published_date, false AS is_added FROM fact_articles
    UNION ALL
    SELECT url, title, published_date, true {appended(f"FROM raw_articles WHERE NOT {_IN_MARCH}")}
), after_second AS (
    FROM after_first
    UNION ALL
    SELECT url, title, published_date, true
    {appended(f"FROM raw_articles WHERE {_IN_MARCH}", "FROM after_first")}
)
""" + daily_trends(
    "SELECT *, url <> '' AND url NOT IN (SELECT url FROM article_vectors) AS is_embedded"
    " FROM after_second",
    "count(*) FILTER (is_added) AS added_articles",
    "count(*) FILTER (is_embedded) AS added_vectors",
)

REFRESH_WAREHOUSE_DATABASE = daily_trends(
    INGEST_ARTICLES, "sum(length(concat(title, summary)))::BIGINT AS text_length"
)
