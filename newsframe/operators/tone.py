"""Lexicon-based, clause-level sentiment analysis of headlines about the tracked entities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsframe import lexicons
from newsframe.functions.dates import week_start
from newsframe.functions.entities import find_entities
from newsframe.functions.text import tokens

# Clauses end at conjunctions or punctuation, but not at the separator in a number like 4,85.
CLAUSE_DELIMITER_PATTERN = (
    rf"[,.] |[;:!?—–|\n]| (?:-|{'|'.join(lexicons.CONJUNCTIONS)}) "
)


def score_headline_sentiment(
    articles: DataFrame,
    entities: Sequence[str] = lexicons.TRACKED_ENTITIES,
    negative_when_rising: Sequence[str] = lexicons.NEGATIVE_WHEN_RISING,
) -> DataFrame:
    """Return one row per article and `entity` in its title, with a `tone` of 1, 0 or -1.

    Only clauses that mention the entity are scored. If a clause is just the entity name, as in
    "IHSG dan rupiah menguat", the next clause is included too. Positive and negative words have a
    fixed polarity. The polarity of movement words depends on the entity: a rising currency is
    positive and rising inflation is negative. A negation up to two words before a word flips its
    polarity.
    """
    entity_name = F.lower("entity")
    clauses = F.col("clauses")

    def is_about_entity(clause: Column, index: Column) -> Column:
        return clause.contains(entity_name) | F.trim(
            F.get(clauses, index - 1)
        ).eqNullSafe(entity_name)

    rising_polarity = F.when(F.col("entity").isin(*negative_when_rising), -1).otherwise(
        1
    )

    def score_word(word: Column, index: Column) -> Column:
        preceding_words = F.array(
            *(F.get("words", index - offset) for offset in (1, 2))
        )
        is_negated = F.arrays_overlap(preceding_words, F.lit(list(lexicons.NEGATIONS)))
        sentiment = _word_polarity(
            word, lexicons.POSITIVE_WORDS, lexicons.NEGATIVE_WORDS
        )
        movement = _word_polarity(word, lexicons.RISING_WORDS, lexicons.FALLING_WORDS)
        return (sentiment + rising_polarity * movement) * F.when(
            is_negated, -1
        ).otherwise(1)

    total_score = F.reduce(
        F.transform("words", score_word), F.lit(0), lambda acc, x: acc + x
    )
    return (
        articles.withColumn("entity", F.explode(find_entities("title", entities)))
        .withColumn("clauses", F.split(F.lower("title"), CLAUSE_DELIMITER_PATTERN))
        .withColumn(
            "words", tokens(F.array_join(F.filter(clauses, is_about_entity), " "))
        )
        .withColumn("tone", F.signum(total_score).cast("int"))
        .drop("clauses", "words")
    )


def entity_sentiment_trend(
    articles: DataFrame, entities: Sequence[str] = lexicons.TRACKED_ENTITIES
) -> DataFrame:
    """Compute each entity's weekly article counts by sentiment, mean `tone` and trend direction.

    `previous_tone` and `direction` are null if the previous calendar week has no articles.
    """
    previous_week_window = (
        Window.partitionBy("entity")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    tone = F.col("tone")
    return (
        score_headline_sentiment(
            articles.filter(F.col("published_date").isNotNull()), entities
        )
        .groupBy("entity", week_start("published_date").alias("week_start"))
        .agg(
            F.count("*").alias("articles"),
            F.count_if(tone > 0).alias("positive"),
            F.count_if(tone < 0).alias("negative"),
            F.avg(tone).alias("tone"),
        )
        .withColumn("previous_tone", F.max(tone).over(previous_week_window))
        .withColumn("direction", F.signum(tone - F.col("previous_tone")).cast("int"))
    )


def _word_polarity(
    word: Column, positive: Sequence[str], negative: Sequence[str]
) -> Column:
    return word.isin(*positive).cast("int") - word.isin(*negative).cast("int")
