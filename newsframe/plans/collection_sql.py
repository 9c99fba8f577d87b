"""DuckDB reference SQL for the expected results of the `collection` queries."""

from newsframe.plans.shared_sql import (
    PASSAGE,
    with_parsed_dates,
    select_article_vectors,
    deduplicate_by_url,
)

NOT_INDEXED_PREDICATE = "url <> '' AND url NOT IN (SELECT url FROM article_vectors)"

_ARTICLE_PER_URL = deduplicate_by_url("FROM fact_articles WHERE url <> ''", "id")

INDEX_ARTICLES = select_article_vectors(
    with_parsed_dates(
        deduplicate_by_url(f"FROM raw_articles WHERE {NOT_INDEXED_PREDICATE}", "seq")
    )
)

INDEX_STATS = """
SELECT 'article_vectors' AS collection_name, 'ok' AS status, count(*) AS total_documents
FROM article_vectors
"""

RECONCILE_INDEX = f"""
SELECT if(id IS NULL, v.source, coalesce(a.source, '')) AS source,
    count(*) FILTER (document = passage) AS in_sync,
    count(*) FILTER (document IS NULL) AS missing,
    count(*) FILTER (document <> passage) AS outdated,
    count(*) FILTER (id IS NULL) AS orphaned
FROM (SELECT *, {PASSAGE} AS passage {_ARTICLE_PER_URL}) AS a
FULL JOIN article_vectors AS v USING (url)
GROUP BY 1
"""

REBUILD_COLLECTION = select_article_vectors(_ARTICLE_PER_URL)

SYNC_INDEX = f"""
WITH wanted AS ({REBUILD_COLLECTION})
SELECT v.*, 'kept' AS action FROM article_vectors AS v SEMI JOIN wanted USING (url, document)
UNION ALL
SELECT w.*, if(v.url IS NULL, 'inserted', 'updated')
FROM wanted AS w LEFT JOIN article_vectors AS v ON w.url = v.url
WHERE w.document IS DISTINCT FROM v.document
"""
