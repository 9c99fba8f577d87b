"""The command line: one command per job, each printing its figures as a line of JSON."""

import argparse
import json
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsframe import schemas
from newsframe.jobs import answers, collect, daily, indexing, ingest, trends, warehouse
from newsframe.lexicons import TRACKED_ENTITIES
from newsframe.plans.catalog import all_queries
from newsframe.questions.hosted import chat_generator
from newsframe.scale.scratch import scratch_scope
from newsframe.session import build_session
from newsframe.sources.article_files import read_articles_json_lines
from newsframe.sources.database import Database
from newsframe.sources.stores import article_table, vector_collection
from newsframe.vectors.encoders import Encoder, TokenEncoder
from newsframe.vectors.neural import onnx_encoder

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], dict]

# Every option that a command can have, as keyword arguments of `add_argument`.
CLI_OPTIONS = {
    "input": {"required": True, "help": "the file or folder to read"},
    "output": {"required": True, "help": "a new folder for the result"},
    "raw-folder": {"required": True, "help": "the folder in which raw records land"},
    "articles": {"required": True, "help": "the location of the article table"},
    "trends": {"required": True, "help": "the location of the daily trends"},
    "collection": {"required": True, "help": "the location of the vector collection"},
    "checkpoint": {
        "required": True,
        "help": "the folder that remembers the files already read",
    },
    "rejects": {"help": "the location of a table that lists unreadable input"},
    "entities": {
        "nargs": "+",
        "default": TRACKED_ENTITIES,
        "help": "the tracked entities",
    },
    "format": {
        "choices": ("parquet", "json", "json-lines"),
        "default": "parquet",
        "help": "of the input; a json file holds one array of articles",
    },
    "encoder": {
        "required": True,
        "help": "a Parquet table of token vectors, or onnx:FOLDER for a neural model",
    },
    "model": {
        "nargs": 3,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "URL", "KEY_VARIABLE"),
        "help": "a hosted model and the environment variable with its key; repeat for failover",
    },
    "search-index": {"required": True, "help": "the location of the approximate index"},
    "with-index": {
        "help": "the location of an approximate index to keep up to date as well"
    },
    "probes": {
        "type": int,
        "help": "the cells to look in; more give better recall for more work",
    },
    "hits": {"required": True, "help": "the location of the table of hits"},
    "labels": {"required": True, "help": "a Parquet table of the questions' intents"},
    "hold-out-from": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the first test day",
    },
    "intent-model": {"help": "a trained model to use before the keyword rules"},
    "jdbc-url": {"required": True, "help": "the address of the database"},
    "password-variable": {
        "help": "the environment variable with the database password"
    },
    "name": {"required": True, "choices": sorted(all_queries()), "metavar": "QUERY"},
}

COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def register_command(*options: str) -> Callable[[Command], Command]:
    """Offer a function as the command of its name, with these options."""

    def register(run: Command) -> Command:
        COMMANDS[run.__name__.replace("_", "-")] = (run, options)
        return run

    return register


@register_command("input", "raw-folder", "rejects")
def collect_feeds(spark: SparkSession, args: Arguments) -> dict:
    """Turn a table of RSS and Atom payloads into raw records."""
    payloads = _read_input(spark, args, schemas.FEED_PAYLOADS)
    return collect.collect_feed_articles(
        payloads, args.raw_folder, args.rejects
    ).figures


@register_command("input", "raw-folder", "rejects")
def collect_replies(spark: SparkSession, args: Arguments) -> dict:
    """Turn a table of search service replies into raw records."""
    replies = _read_input(spark, args, schemas.API_RESPONSES)
    return collect.collect_api_articles(replies, args.raw_folder, args.rejects).figures


@register_command("input", "format", "articles", "rejects")
def load(spark: SparkSession, args: Arguments) -> dict:
    """Append the new articles among raw records to the article table."""
    if args.format == "json":
        return ingest.ingest_article_files(
            spark, args.input, args.articles, args.rejects
        ).figures
    if args.format == "json-lines":
        records = read_articles_json_lines(spark, args.input)
    else:
        records = _read_input(spark, args, schemas.RAW_ARTICLES)
    return ingest.ingest_articles(records, args.articles).figures


@register_command("input", "articles")
def upsert(spark: SparkSession, args: Arguments) -> dict:
    """Merge raw records into the article table, taking over edited titles and summaries."""
    return ingest.upsert_articles(
        _read_input(spark, args, schemas.RAW_ARTICLES), args.articles
    ).figures


@register_command("articles", "trends", "entities")
def refresh_trends(spark: SparkSession, args: Arguments) -> dict:
    """Rebuild the daily trends from the whole article table."""
    return trends.refresh_trends(
        spark, args.articles, args.trends, args.entities
    ).figures


@register_command("input", "jdbc-url", "password-variable", "entities")
def refresh_warehouse(spark: SparkSession, args: Arguments) -> dict:
    """Load raw records into a relational database and rebuild the trends there."""
    records = _read_input(spark, args, schemas.RAW_ARTICLES)
    return warehouse.refresh_warehouse(
        records, _connect_database(spark, args), args.entities
    ).figures


@register_command("input", "jdbc-url", "password-variable", "entities", "output")
def look_up_warehouse(spark: SparkSession, args: Arguments) -> dict:
    """Answer a table of trend requests from the trends in a relational database."""
    requests = _read_input(spark, args, schemas.TREND_REQUESTS)
    database = _connect_database(spark, args)
    return _write_output(
        warehouse.answer_trend_requests(requests, database, args.entities), args
    )


@register_command("input", "collection", "encoder")
def index(spark: SparkSession, args: Arguments) -> dict:
    """Embed the raw records that the vector collection lacks."""
    records = _read_input(spark, args, schemas.RAW_ARTICLES)
    return indexing.index_articles(
        records, args.collection, _encoder(spark, args)
    ).figures


@register_command("articles", "collection", "encoder")
def sync_index(spark: SparkSession, args: Arguments) -> dict:
    """Make the vector collection agree with the article table."""
    return indexing.sync_index(
        spark, args.articles, args.collection, _encoder(spark, args)
    ).figures


@register_command("articles", "collection", "encoder")
def rebuild_collection(spark: SparkSession, args: Arguments) -> dict:
    """Embed all stored articles anew, as after a change of encoder."""
    encoder = _encoder(spark, args)
    return indexing.rebuild_collection(
        spark, args.articles, args.collection, encoder
    ).figures


@register_command("collection", "search-index")
def build_search_index(spark: SparkSession, args: Arguments) -> dict:
    """Create or update an approximate index, which `ask` and `search` accept as a collection."""
    return indexing.build_search_index(
        spark, args.collection, args.search_index
    ).figures


@register_command("articles", "collection")
def compact(spark: SparkSession, args: Arguments) -> dict:
    """Rewrite both large stores in few files, and list the folders that they no longer need."""
    tables = [
        article_table(spark, args.articles),
        vector_collection(spark, args.collection),
    ]
    for table in tables:
        table.compact()
    return {"superseded": [folder for table in tables for folder in table.superseded()]}


@register_command(
    *("raw-folder", "checkpoint", "articles", "trends", "collection"),
    *("with-index", "encoder", "entities"),
)
def daily_refresh(spark: SparkSession, args: Arguments) -> dict:
    """Load newly landed raw records, then update the trends and the vector collection."""
    return daily.daily_refresh(
        spark,
        raw_folder=args.raw_folder,
        checkpoint=args.checkpoint,
        articles=args.articles,
        trends=args.trends,
        collection=args.collection,
        encoder=_encoder(spark, args),
        search_index=args.with_index,
        entities=args.entities,
    )


@register_command("input", "labels", "hold-out-from", "output")
def train_intents(spark: SparkSession, args: Arguments) -> dict:
    """Train an intent model on a table of questions, and test it on the later ones."""
    questions = _read_input(spark, args, schemas.QUESTIONS)
    labels = spark.read.schema(schemas.INTENT_LABELS).parquet(args.labels)
    return answers.train_intent_model(
        questions, labels, args.output, args.hold_out_from
    ).figures


@register_command(
    "input",
    "trends",
    "collection",
    "encoder",
    "intent-model",
    "model",
    "entities",
    "output",
)
def ask(spark: SparkSession, args: Arguments) -> dict:
    """Answer a table of questions."""
    generators = [
        chat_generator(name, url, name, os.getenv(key)) for name, url, key in args.model
    ]
    questions = _read_input(spark, args, schemas.QUESTIONS)
    encoder = _encoder(spark, args)
    if args.intent_model:
        questions = answers.classify_questions(questions, args.intent_model)
    answered = answers.answer_questions(
        questions,
        args.trends,
        args.collection,
        encoder,
        generators,
        entities=args.entities,
    )
    return _write_output(answered, args)


@register_command("input", "collection", "encoder", "output")
def search(spark: SparkSession, args: Arguments) -> dict:
    """Answer a table of search requests."""
    requests = _read_input(spark, args, schemas.SEARCH_REQUESTS)
    encoder = _encoder(spark, args)
    return _write_output(
        answers.answer_search_requests(requests, args.collection, encoder), args
    )


@register_command("input", "search-index", "encoder", "probes", "hits")
def store_hits(spark: SparkSession, args: Arguments) -> dict:
    """Store the hits of a table of search requests, each with its own count and date floor."""
    requests = _read_input(spark, args, schemas.SEARCH_REQUESTS)
    encoder = _encoder(spark, args)
    stored = answers.store_search_hits(
        requests, args.search_index, args.hits, encoder, args.probes
    )
    return stored.figures


@register_command("input", "trends", "entities", "output")
def look_up_trends(spark: SparkSession, args: Arguments) -> dict:
    """Answer a table of trend requests."""
    requests = _read_input(spark, args, schemas.TREND_REQUESTS)
    return _write_output(
        answers.answer_trend_requests(requests, args.trends, args.entities), args
    )


@register_command("collection")
def health(spark: SparkSession, args: Arguments) -> dict:
    """Report how many documents the vector collection holds."""
    return indexing.index_stats(spark, args.collection).first().asDict()


@register_command("name", "input", "output")
def query(spark: SparkSession, args: Arguments) -> dict:
    """Run a ready-made query over a dataset folder."""
    return _write_output(all_queries()[args.name](spark, args.input), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="newsframe", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (run, options) in COMMANDS.items():
        own = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        own.set_defaults(run=run)
        for option in options:
            own.add_argument(f"--{option}", **CLI_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("newsframe").setLevel(logging.INFO)
    with scratch_scope():
        print(
            json.dumps(
                args.run(SparkSession.getActiveSession() or build_session(), args)
            )
        )


def _read_input(spark: SparkSession, args: Arguments, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(args.input, recursiveFileLookup=True)


def _write_output(result: DataFrame, args: Arguments) -> dict:
    result.write.parquet(args.output)
    return {
        "rows": result.sparkSession.read.schema(result.schema)
        .parquet(args.output)
        .count()
    }


def _connect_database(spark: SparkSession, args: Arguments) -> Database:
    login = (
        {"password": os.environ[args.password_variable]}
        if args.password_variable
        else {}
    )
    return Database(spark, args.jdbc_url, login)


def _encoder(spark: SparkSession, args: Arguments) -> Encoder:
    if args.encoder.startswith("onnx:"):
        return onnx_encoder(args.encoder.removeprefix("onnx:"))
    return TokenEncoder(spark.read.schema(schemas.TOKEN_VECTORS).parquet(args.encoder))
