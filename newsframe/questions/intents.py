"""Rule-based intent classification and entity extraction for questions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsframe.functions.entities import find_first_entity
from newsframe.functions.text import count_matching_phrases
from newsframe.lexicons import DEFAULT_INTENT, INTENT_KEYWORDS, QUESTION_ENTITIES

Keywords = Mapping[str, Sequence[str]]

# Matches the last token delimited by Unicode whitespace, in linear time.
_LAST_WORD = r"(?U)(?<!\S)(\S++)\s*+\z"


def score_intents(
    questions_df: DataFrame, keywords: Keywords = INTENT_KEYWORDS
) -> DataFrame:
    """Add a column per intent with the number of its keywords in `question`, ignoring case."""
    scores = {
        intent: count_matching_phrases("question", phrases)
        for intent, phrases in keywords.items()
    }
    return questions_df.withColumns(scores)


def classify_intent(
    questions_df: DataFrame, keywords: Keywords = INTENT_KEYWORDS
) -> DataFrame:
    """Add the scores and the highest-scoring `intent`, breaking ties by order in `keywords`."""
    scores = F.array(*keywords)
    max_score = F.array_max(scores)
    top_intent = F.get(
        F.lit(list(keywords)), F.array_position(scores, max_score).cast("int") - 1
    )
    intent = F.when(max_score > 0, top_intent).otherwise(DEFAULT_INTENT)
    return score_intents(questions_df, keywords).withColumn("intent", intent)


def intent_confidence(
    questions_df: DataFrame, keywords: Keywords = INTENT_KEYWORDS
) -> DataFrame:
    """Add `intent`, `method` and each intent's normalized score as `confidence_<intent>`."""
    total_score = F.greatest(sum(map(F.col, keywords)), F.lit(1))
    confidences = {
        f"confidence_{intent}": F.bround(F.col(intent) / total_score, 2)
        for intent in keywords
    }
    return (
        classify_intent(questions_df, keywords)
        .withColumns({**confidences, "method": F.lit("rule_based")})
        .drop(*keywords)
    )


def extract_question_entity(
    questions_df: DataFrame, entities: Sequence[str] = QUESTION_ENTITIES
) -> DataFrame:
    """Add `entity`, the first of `entities` found in the question, and a `matched` flag.

    Falls back to the question's last word if no entity matches.
    """
    last_word = F.nullif(F.regexp_extract("question", _LAST_WORD, 1), F.lit(""))
    return questions_df.withColumn(
        "entity", find_first_entity("question", entities)
    ).withColumns(
        {
            "entity": F.coalesce("entity", last_word),
            "matched": F.col("entity").isNotNull(),
        }
    )


def get_latest_labels(labels_df: DataFrame) -> DataFrame:
    """Return each question's latest non-null intent as `label`, breaking ties lexicographically."""
    latest_first = F.struct(-F.unix_micros("labelled_at"), "intent")
    return (
        labels_df.dropna(subset="intent")
        .groupBy("question_id")
        .agg(F.min_by("intent", latest_first).alias("label"))
    )


def intent_accuracy(classified_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the confusion matrix of predicted intents against labels, with overall accuracy."""
    confusion_df = (
        classified_df.select("question_id", F.col("intent").alias("predicted"))
        .join(get_latest_labels(labels_df), "question_id")
        .groupBy("label", "predicted")
        .agg(F.count("*").alias("questions"))
    )
    label_total = F.sum("questions").over(Window.partitionBy("label"))
    accuracy = confusion_df.agg(
        _share_of_questions(F.col("label") == F.col("predicted"))
    ).scalar()
    return confusion_df.withColumn(
        "share_of_label", F.col("questions") / label_total
    ).withColumn("accuracy", accuracy)


def _share_of_questions(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("questions")).otherwise(0)) / F.sum(
        "questions"
    )
