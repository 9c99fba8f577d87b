"""DuckDB SQL equivalents of the queries in `search`."""

from newsframe.plans.collection_sql import INDEX_ARTICLES
from newsframe.plans.shared_sql import (
    NO_SEARCH_HITS,
    SEARCH_TEXT,
    parse_iso_date,
    hits,
    to_utc_date,
    with_query_vectors,
)

_REQUEST_SEARCH_ARGS = ("FROM search_requests", "request_id", "query_text")
_RESULT_LIMIT = "coalesce(n_results, 5)"
_OUTPUT_COLUMNS = "request_id, rank, url, title, source, date, relevance_score, snippet"

EMBED_QUERIES = f"""
SELECT question_id, vector::FLOAT[] AS embedding, coalesce(known_tokens, 0) AS known_tokens
FROM questions LEFT JOIN ({with_query_vectors("FROM questions", "question")}) USING (question_id)
"""

SEMANTIC_SEARCH = (
    f"SELECT {_OUTPUT_COLUMNS} FROM ({hits(*_REQUEST_SEARCH_ARGS, _RESULT_LIMIT)})"
)

_DATE_FILTER = (
    f"coalesce(date_filter, '') = '' OR day >= {parse_iso_date('date_filter')}"
)
SEMANTIC_SEARCH_SINCE = f"SELECT {_OUTPUT_COLUMNS} FROM ({hits(*_REQUEST_SEARCH_ARGS, _RESULT_LIMIT, _DATE_FILTER)})"

ANSWER_SEARCH_REQUESTS = f"""
SELECT request_id, query_text, coalesce(listed, {NO_SEARCH_HITS}) AS results
FROM search_requests
LEFT JOIN (SELECT request_id, {SEARCH_TEXT} AS listed FROM ({SEMANTIC_SEARCH}) GROUP BY request_id)
USING (request_id)
"""

_AGE_DAYS = f"({to_utc_date('asked_at')} - day)"
SEARCH_AS_OF_QUESTION = f"""
SELECT question_id, rank, url, relevance_score, {_AGE_DAYS}::INT AS age_days
FROM ({hits("FROM questions", "question_id", "question", "5", f"{_AGE_DAYS} BETWEEN 0 AND 7")})
"""

_UPDATED_COLLECTION = f"""
SELECT *, false AS is_new FROM article_vectors UNION ALL SELECT *, true FROM ({INDEX_ARTICLES})
"""
INDEX_THEN_SEARCH = f"""
SELECT request_id, rank, url, title, cosine, is_new
FROM ({hits(*_REQUEST_SEARCH_ARGS, "5", collection=_UPDATED_COLLECTION)})
"""

SEARCH_RELEVANCE_REPORT = f"""
SELECT {to_utc_date("requested_at")} AS request_date, count(DISTINCT request_id) AS requests,
    count(url) AS hits, avg(relevance_score) AS mean_relevance,
    avg(relevance_score) FILTER (rank = 1) AS mean_top_relevance,
    requests - count(DISTINCT request_id) FILTER (relevance_score >= 0.85) AS weak_requests
FROM search_requests LEFT JOIN ({SEMANTIC_SEARCH}) USING (request_id)
GROUP BY request_date
"""

KEYWORD_SEARCH_GAP = f"""
SELECT entity_id,
    (SELECT count(*) FROM article_vectors
     WHERE contains(lower(title), lower(entity))) AS literal_total,
    count(*) FILTER (literal) AS literal_hits, count(*) FILTER (NOT literal) AS other_hits,
    arg_min(url, rank) FILTER (NOT literal) AS best_other_url
FROM watchlist LEFT JOIN (
    SELECT entity_id, url, rank, contains(lower(title), lower(entity)) AS literal
    FROM ({hits("FROM watchlist", "entity_id", "entity", "20")})) USING (entity_id)
GROUP BY entity_id, entity
"""
