"""Explicit schemas for the inputs and main stores. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
VECTOR = ArrayType(FloatType())


def record(**columns: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ARTICLE_FIELDS = ("source", "title", "url", "summary", "published_at", "language")

FEED_PAYLOADS = record(payload_id=LONG, source=TEXT, fetched_at=TIMESTAMP, body=TEXT)
API_RESPONSES = record(
    response_id=LONG, search_term=TEXT, fetched_at=TIMESTAMP, body=TEXT
)
ARTICLE_FILES = record(file_id=LONG, file_name=TEXT, fetched_at=TIMESTAMP, body=TEXT)
RAW_ARTICLES = record(
    seq=LONG, **dict.fromkeys(ARTICLE_FIELDS, TEXT), fetched_at=TIMESTAMP
)

FACT_ARTICLES = record(
    id=LONG,
    source=TEXT,
    title=TEXT,
    url=TEXT,
    summary=TEXT,
    published_date=DATE,
    language=TEXT,
    created_at=TIMESTAMP,
)
ARTICLE_VECTORS = record(
    url=TEXT,
    embedding=VECTOR,
    document=TEXT,
    source=TEXT,
    published_date=TEXT,
    title=TEXT,
)

TOKEN_VECTORS = record(token=TEXT, embedding=VECTOR)
WATCHLIST = record(entity_id=LONG, entity=TEXT, sector=TEXT)

QUESTIONS = record(question_id=LONG, question=TEXT, asked_at=TIMESTAMP)
INTENT_LABELS = record(question_id=LONG, intent=TEXT, labelled_at=TIMESTAMP)
SEARCH_REQUESTS = record(
    request_id=LONG,
    query_text=TEXT,
    n_results=INT,
    date_filter=TEXT,
    requested_at=TIMESTAMP,
)
TREND_REQUESTS = record(request_id=LONG, entity=TEXT, days=INT, requested_at=TIMESTAMP)

# Schemas of the tables in a dataset directory, keyed by table name.
DATASET_SCHEMAS = {
    "feed_payloads": FEED_PAYLOADS,
    "api_responses": API_RESPONSES,
    "article_files": ARTICLE_FILES,
    "raw_articles": RAW_ARTICLES,
    "fact_articles": FACT_ARTICLES,
    "article_vectors": ARTICLE_VECTORS,
    "token_vectors": TOKEN_VECTORS,
    "watchlist": WATCHLIST,
    "questions": QUESTIONS,
    "intent_labels": INTENT_LABELS,
    "search_requests": SEARCH_REQUESTS,
    "trend_requests": TREND_REQUESTS,
}
