"""DuckDB SQL equivalent of the exact query in `similarity`."""

from newsframe.plans.shared_sql import parse_iso_date

STORY_THREADS = f"""
WITH RECURSIVE entries AS (
    SELECT url, source, embedding::DOUBLE[] AS vector, {parse_iso_date("published_date")} AS day
    FROM article_vectors
), links AS MATERIALIZED (
    SELECT a.url AS one, b.url AS other
    FROM entries AS a JOIN entries AS b ON b.day BETWEEN a.day - 1 AND a.day + 1
    WHERE round(list_cosine_similarity(a.vector, b.vector), 9) >= 0.95
), reached(url, other) AS (
    SELECT url, url FROM entries
    UNION
    SELECT url, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT url, story_url, count(*) OVER story AS articles,
    count(DISTINCT source) OVER story AS sources,
    min(day) OVER story AS first_date, max(day) OVER story AS last_date
FROM entries JOIN (SELECT url, min(other) AS story_url FROM reached GROUP BY url) USING (url)
WINDOW story AS (PARTITION BY story_url)
"""
