"""DuckDB SQL reference implementations for a subset of `queries`."""

BOILERPLATE_REMOVED = r"""
WITH lines AS (
    SELECT *, trim(line, E' \t\r\f' || chr(11)) AS content FROM (
        SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
            generate_subscripts(string_split(text, chr(10)), 1) AS position
        FROM documents)
), bodies AS (
    SELECT doc_id, string_agg(content, chr(10) ORDER BY position) AS body
    FROM lines WHERE content <> '' GROUP BY doc_id
), originals AS (
    SELECT min(doc_id) AS doc_id FROM bodies GROUP BY body
), shared AS (
    SELECT content, true AS doomed
    FROM (SELECT DISTINCT content, source FROM lines JOIN originals USING (doc_id))
    WHERE content <> ''
    GROUP BY content HAVING count(*) >= 5
), cleaned AS (
    SELECT doc_id, count(doomed) AS lines_removed,
        coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (doomed IS NULL), '') AS text
    FROM lines LEFT JOIN shared USING (content) GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(lines_removed, 0)::INT AS lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS steps FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.steps, c.steps)::BIGINT AS score
    FROM vectors AS q JOIN vectors AS c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""
