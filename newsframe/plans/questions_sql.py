"""DuckDB reference SQL for the expected results of the rule-based `questions` queries."""

from newsframe.lexicons import INTENTS
from newsframe.plans.shared_sql import (
    CLASSIFIED_QUESTIONS,
    NO_SEARCH_HITS,
    NO_TOPIC_HITS,
    QUESTION_ENTITY,
    SEARCH_TEXT,
    TOPIC_TEXT,
    hits,
    trend_answers,
)

_QUESTION_SEARCH_ARGS = (CLASSIFIED_QUESTIONS, "question_id", "question")
_BLANK_LINE = "chr(10) || chr(10)"

CLASSIFY_INTENT = f"SELECT * EXCLUDE (question, asked_at) FROM ({CLASSIFIED_QUESTIONS})"

_CONFIDENCE_COLUMNS = ", ".join(
    f"round_even(100 * {intent} / greatest({' + '.join(INTENTS)}, 1), 0) / 100"
    f" AS confidence_{intent}"
    for intent in INTENTS
)
INTENT_CONFIDENCE = f"""
SELECT question_id, intent, {_CONFIDENCE_COLUMNS}, 'rule_based' AS method FROM ({CLASSIFIED_QUESTIONS})
"""

EXTRACT_QUESTION_ENTITY = rf"""
SELECT question_id,
    coalesce(named, regexp_extract_all(question, '[^\t-\r\x85\pZ]+')[-1]) AS entity,
    named IS NOT NULL AS matched
FROM (SELECT *, {QUESTION_ENTITY} AS named FROM questions)
"""

INTENT_ACCURACY = f"""
SELECT *, questions / sum(questions) OVER (PARTITION BY label) AS share_of_label,
    sum(if(label = predicted, questions, 0)) OVER () / sum(questions) OVER () AS accuracy
FROM (
    SELECT label, intent AS predicted, count(*) AS questions
    FROM ({CLASSIFIED_QUESTIONS}) JOIN (
        SELECT question_id, first(intent ORDER BY labelled_at DESC, intent) AS label
        FROM intent_labels WHERE intent IS NOT NULL GROUP BY question_id) USING (question_id)
    GROUP BY label, intent)
"""

TOPIC_SUMMARY = f"""
SELECT question_id, coalesce(topic, {NO_TOPIC_HITS}) AS summary
FROM questions LEFT JOIN (
    SELECT question_id, {TOPIC_TEXT} AS topic FROM ({hits(*_QUESTION_SEARCH_ARGS, "3")}) GROUP BY question_id
) USING (question_id)
"""

RAG_CONTEXT = f"""
SELECT question_id, coalesce(snippets, '') AS context,
    concat_ws({_BLANK_LINE}, 'Kamu analis pasar.', 'Konteks:' || chr(10) || context,
        'Pertanyaan: ' || question, 'Jawab dengan ringkas.') AS prompt
FROM questions LEFT JOIN (
    SELECT question_id, string_agg(concat('[', source, ' | ', date, ']', chr(10), snippet),
        {_BLANK_LINE} ORDER BY rank) AS snippets
    FROM ({hits(*_QUESTION_SEARCH_ARGS, "5")}) GROUP BY question_id
) USING (question_id)
"""

_CITED_HITS = hits(
    *_QUESTION_SEARCH_ARGS,
    "CASE intent WHEN 'trend_analysis' THEN 0 WHEN 'entity_news' THEN 5 ELSE 3 END",
)

ARTICLE_CITATIONS = f"""
SELECT url, source, count(*) AS citations, count(*) FILTER (rank = 1) AS first_places,
    max(asked_at) AS last_cited_at
FROM ({_CITED_HITS}) GROUP BY url, source
"""

_TREND_REQUESTS = f"""
SELECT question_id AS request_id, entity, 7 AS days, asked_at AS requested_at
FROM questions JOIN ({EXTRACT_QUESTION_ENTITY}) USING (question_id)
"""
ANSWER_QUESTIONS = f"""
WITH texts AS (
    SELECT question_id, intent, summary AS trend, coalesce(listed, {NO_SEARCH_HITS}) AS listed,
        coalesce(topic, {NO_TOPIC_HITS}) AS topic
    FROM ({CLASSIFIED_QUESTIONS})
    LEFT JOIN (SELECT question_id, {SEARCH_TEXT} AS listed, {TOPIC_TEXT} AS topic
               FROM ({_CITED_HITS}) GROUP BY question_id) USING (question_id)
    JOIN ({trend_answers(_TREND_REQUESTS)}) ON request_id = question_id
)
SELECT question_id, intent,
    CASE intent WHEN 'trend_analysis' THEN trend WHEN 'entity_news' THEN listed
        WHEN 'comparative' THEN listed || {_BLANK_LINE} || topic ELSE topic END AS context,
    'Berdasarkan data terkini:' || chr(10) || left(context, 300) || '...' AS answer,
    length(context)::INT AS context_length
FROM texts
"""

BUILD_PROMPTS = f"""
SELECT question_id, intent,
    concat_ws({_BLANK_LINE}, 'Kamu analis pasar.', 'Pertanyaan: ' || question,
        'Konteks:' || chr(10) || context, 'Jawab dalam 2-3 kalimat.') AS prompt,
    length(prompt)::INT AS prompt_length
FROM questions JOIN ({ANSWER_QUESTIONS}) USING (question_id)
"""

GENERATE_ANSWERS_FAILOVER = f"""
SELECT question_id,
    ['A:' || prompt_length, 'B:' || prompt_length, answer][failures + 1] AS answer,
    ['first', 'second', 'fallback'][failures + 1] AS answered_by, failures
FROM (SELECT *, (prompt_length > 500)::INT + (prompt_length > 1200)::INT AS failures
      FROM ({BUILD_PROMPTS}))
JOIN ({ANSWER_QUESTIONS}) USING (question_id)
"""
