"""DuckDB SQL fragments shared by multiple queries."""

from newsframe.functions.entities import mention_column_name
from newsframe.lexicons import INTENT_KEYWORDS, QUESTION_ENTITIES, TRACKED_ENTITIES

IS_VALID_ARTICLE = """(coalesce(length(title), 0) > 10
    AND coalesce(length(source), 0) <= 100 AND coalesce(length(language), 0) <= 10)"""

PASSAGE = "concat('passage: ', title, '. ', summary)"

ENTITIES = f"""
SELECT unnest(names) AS entity, generate_subscripts(names, 1) AS priority
FROM (SELECT {list(TRACKED_ENTITIES)} AS names)
"""

QUESTION_ENTITY = f"list_filter({list(QUESTION_ENTITIES)}, lambda e: contains(lower(question), lower(e)))[1]"

_INTENT_SCORE_COLUMNS = ", ".join(
    f"len(list_filter({list(keywords)}, lambda w: contains(lower(question), w)))::INT AS {intent}"
    for intent, keywords in INTENT_KEYWORDS.items()
)
CLASSIFIED_QUESTIONS = f"""
SELECT *, CASE greatest(trend_analysis, entity_news, comparative, factual_query)
    WHEN 0 THEN 'factual_query' WHEN trend_analysis THEN 'trend_analysis'
    WHEN entity_news THEN 'entity_news' WHEN comparative THEN 'comparative'
    ELSE 'factual_query' END AS intent
FROM (SELECT *, {_INTENT_SCORE_COLUMNS} FROM questions)
"""


def to_utc_date(timestamp: str) -> str:
    """Build an expression that converts a timestamp to its UTC date."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def parse_iso_date(text: str) -> str:
    """Build an expression that strictly parses a yyyy-MM-dd date, returning null if invalid."""
    return rf"""(CASE WHEN regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d')
        AND {text} NOT LIKE '0000%' THEN try_cast({text} AS DATE) END)"""


def tokens(text: str) -> str:
    """Build an expression that splits text into lowercase alphanumeric tokens."""
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def with_parsed_dates(records: str) -> str:
    """Add `published_date` and `date_form` to the records by parsing `published_at`."""
    return rf"""
    SELECT * EXCLUDE (iso, compact, feed),
        CASE WHEN year(coalesce(iso, compact, feed)) > 0
            THEN coalesce(iso, compact, feed)::DATE END AS published_date,
        CASE WHEN published_date IS NULL THEN NULL WHEN iso IS NOT NULL THEN 'iso'
            WHEN compact IS NOT NULL THEN 'compact' ELSE 'feed' END AS date_form
    FROM (
        SELECT *,
            try_strptime(regexp_extract(published_at,
                '^ *(\d\d\d\d-\d\d-\d\d)([T ]|$)', 1), '%Y-%m-%d') AS iso,
            try_strptime(regexp_extract(published_at, '^ *(\d{{8}})T', 1), '%Y%m%d') AS compact,
            try_strptime(regexp_extract(published_at,
                '^ *([A-Za-z]{{3}}, )?(\d\d? [A-Za-z]{{3}} \d\d\d\d)( |$)', 2), '%d %b %Y') AS feed
        FROM ({records}))
    """


def deduplicate_by_url(rows: str, order: str) -> str:
    """Select the first row for each URL, ordered by `order`."""
    return f"FROM ({rows}) QUALIFY row_number() OVER (PARTITION BY url ORDER BY {order}) = 1"


def url_not_in(existing: str) -> str:
    """Build a null-safe anti-join predicate on `url` between the `batch` alias and `existing`."""
    return f"NOT EXISTS (FROM ({existing}) AS s WHERE s.url IS NOT DISTINCT FROM batch.url)"


def select_clean_articles(records: str, order: str = "seq") -> str:
    """Select the deduplicated, valid articles that would be loaded into an empty table."""
    return f"""
    SELECT url, source, title, summary, published_date, language
    FROM ({with_parsed_dates(deduplicate_by_url(records, order))}) WHERE {IS_VALID_ARTICLE}
    """


def appended(records: str, existing: str = "FROM fact_articles") -> str:
    """Select the new articles that loading `records` would append to `existing`."""
    return (
        f"FROM ({select_clean_articles(records)}) AS batch WHERE {url_not_in(existing)}"
    )


def daily_trends(articles: str, *extra_aggregates: str) -> str:
    """Select daily article and entity mention counts, plus any extra aggregates."""
    mention_counts = [
        f"count(*) FILTER (contains(lower(title), '{entity.lower()}')) AS {mention_column_name(entity)}"
        for entity in TRACKED_ENTITIES
    ]
    return f"""
    SELECT published_date, count(*) AS total_articles, {", ".join([*mention_counts, *extra_aggregates])}
    FROM ({articles}) GROUP BY published_date
    """


def encoded(texts: str) -> str:
    """Select each distinct `text` that can be embedded, with its `vector` and `known_tokens`."""
    return f"""
    WITH numbered AS MATERIALIZED (
        SELECT text, row_number() OVER () AS number FROM (SELECT DISTINCT text FROM ({texts}))
    ), weights AS (
        SELECT number, unnest(embedding) AS weight, generate_subscripts(embedding, 1) AS place
        FROM (SELECT number, unnest({tokens("text")}) AS token FROM numbered)
        JOIN token_vectors USING (token)
    ), sums AS (
        SELECT number, max(uses)::INT AS known_tokens, list(part ORDER BY place) AS total,
            sqrt(sum(part * part)) AS size
        FROM (SELECT number, place, sum(weight::DOUBLE) AS part, count(*) AS uses
              FROM weights GROUP BY number, place)
        GROUP BY number
    )
    SELECT text, known_tokens, list_transform(total, lambda x: x / size) AS vector
    FROM numbered JOIN sums USING (number) WHERE size > 0
    """


def select_article_vectors(articles: str) -> str:
    """Embed the articles and project them to the vector collection schema."""
    return f"""
    WITH passages AS (SELECT *, {PASSAGE} AS text FROM ({articles}))
    SELECT url, vector::FLOAT[] AS embedding, text AS document, coalesce(source, '') AS source,
        coalesce(published_date::VARCHAR, '') AS published_date, coalesce(title, '') AS title
    FROM passages LEFT JOIN ({encoded("FROM passages")}) USING (text)
    """


def with_query_vectors(rows: str, text_column: str) -> str:
    """Add the query `vector` for `text_column`, dropping rows that cannot be embedded."""
    return f"""
    WITH asked AS (SELECT *, 'query: ' || {text_column} AS text FROM ({rows}))
    FROM asked JOIN ({encoded("FROM asked")}) USING (text)
    """


def hits(
    queries: str,
    id_column: str,
    text_column: str,
    k: str,
    predicate: str = "true",
    collection: str = "FROM article_vectors",
) -> str:
    """Select each query's `k` nearest entries matching `predicate`, using brute-force search."""
    return f"""
    WITH searches AS MATERIALIZED ({with_query_vectors(queries, text_column)}), entries AS MATERIALIZED (
        SELECT *, {parse_iso_date("published_date")} AS day, embedding::DOUBLE[] AS stored,
            row_number() OVER (ORDER BY url) AS place
        FROM ({collection}) WHERE embedding IS NOT NULL
    ), ranked AS (
        SELECT *, row_number() OVER (
            PARTITION BY {id_column} ORDER BY round(cosine, 9) DESC, place)::INT AS rank
        FROM (
            SELECT {id_column}, {k} AS wanted, place, list_cosine_similarity(vector, stored) AS cosine
            FROM searches JOIN entries ON {predicate})
        QUALIFY rank <= wanted
    )
    SELECT *, published_date AS date, left(document, 200) AS snippet,
        round_even(cosine, 3) + 0.0 AS relevance_score
    FROM ranked JOIN searches USING ({id_column}) JOIN entries USING (place)
    """


def trend_answers(requests: str) -> str:
    """Select the answers to trend requests (`request_id`, `entity`, `days`, `requested_at`)."""
    return f"""
    SELECT request_id, entity, days, tracked, total,
        CASE WHEN NOT tracked THEN 0 WHEN total > 2 THEN 1 ELSE -1 END AS direction,
        concat('Dalam ', days, ' hari terakhir, ''', entity, ''' disebut ', total, ' kali. Tren: ',
            if(total > 2, 'meningkat', 'menurun'), '.') AS summary
    FROM (
        SELECT request_id, r.entity, coalesce(days, 7) AS days, e.entity IS NOT NULL AS tracked,
            (SELECT count(*) FROM fact_articles WHERE contains(lower(title), lower(e.entity))
             AND {to_utc_date("requested_at")} - published_date <= coalesce(r.days, 7)) AS total
        FROM ({requests}) AS r LEFT JOIN ({ENTITIES}) AS e
            ON replace(lower(r.entity), ' ', '_') = replace(lower(e.entity), ' ', '_'))
    """


# Aggregate expressions that format the output of `hits` as text.
SEARCH_TEXT = """string_agg(
    concat('[', source, ' | ', date, ' | score: ', relevance_score, ']', chr(10),
        'Judul: ', title, chr(10), 'URL: ', url), chr(10) || chr(10) ORDER BY rank)"""
TOPIC_TEXT = """concat('Artikel terkait ''', any_value(question), ''':', chr(10),
    string_agg(concat('- ', title, ' (', source, ', ', date, ')'), chr(10) ORDER BY rank))"""

NO_SEARCH_HITS = "'Tidak ada artikel yang relevan ditemukan.'"
NO_TOPIC_HITS = "'Tidak ada artikel yang relevan untuk diringkas.'"
