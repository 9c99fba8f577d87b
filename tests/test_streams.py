"""Test that streaming results are independent of batch boundaries and survive failures."""

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from newsframe import schemas
from newsframe.jobs.collect import collect_feed_articles
from newsframe.plans import streams, streams_sql
from newsframe.plans.workspace import Workspace
from newsframe.scale.settings import BATCH_BYTES
from newsframe.sources.dataset import read_stream
from newsframe.sources.table import Table
from newsframe.streaming import articles, mentions, search
from newsframe.vectors.alerts import SavedSearches
from tests.support import (
    arrow,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    read_rows,
    collect_rows,
    collect_sorted_tuples,
)


class StreamReplayHarness:
    """Run a streaming job over three input batches, injecting commit failures and a replay."""

    def __init__(self, spark, dataset: str, base_dir: Path, monkeypatch):
        self.spark = spark
        self.dataset = dataset
        self.folder = base_dir
        self.work = Workspace(spark, dataset)
        self.monkeypatch = monkeypatch

    def location(self, name: str) -> str:
        return str(self.folder / name)

    def stream(self, table_name: str):
        return read_stream(
            self.spark, self.location(table_name), schemas.DATASET_SCHEMAS[table_name]
        )

    def land(self, table_name: str, rows: list[dict]) -> None:
        landing_dir = self.folder / table_name
        landing_dir.mkdir(exist_ok=True)
        filename = f"{len(list(landing_dir.iterdir()))}.parquet"
        pq.write_table(
            arrow(rows, schemas.DATASET_SCHEMAS[table_name]), landing_dir / filename
        )

    def run(self, start, *table_names: str, order: str | None = None) -> None:
        """Run `start(checkpoint)` after each batch. Rows keep source order unless sorted by `order`."""
        checkpoint = self.location("checkpoint")
        rewound_checkpoint = self.location("rewound")
        self.land_part(0, table_names, order)
        start(checkpoint).awaitTermination()

        # Fail once per table written by the second batch, just before the commit completes.
        self.land_part(1, table_names, order)
        failed_locations = []
        original_finish = Table._finish

        def fail_once(table, commit):
            if table.location not in failed_locations:
                failed_locations.append(table.location)
                raise OSError("stopped by the test")
            original_finish(table, commit)

        with self.monkeypatch.context() as patch:
            patch.setattr(Table, "_finish", fail_once)
            while self.is_stopped(start(checkpoint)):
                pass
        assert failed_locations

        # Write the third batch, then restart from a checkpoint missing its commit to replay it.
        self.land_part(2, table_names, order)
        start(checkpoint).awaitTermination()

        def ignore_last_commit(directory, filenames):
            return ["2", ".2.crc"] if Path(directory).name == "commits" else []

        shutil.copytree(checkpoint, rewound_checkpoint, ignore=ignore_last_commit)
        replay_query = start(rewound_checkpoint)
        replay_query.awaitTermination()
        assert replay_query.recentProgress[0].batchId == 2

    def land_part(self, batch_index: int, table_names, order) -> None:
        for table_name in table_names:
            rows = read_rows(self.dataset, table_name)
            if order:
                rows.sort(key=lambda row: row[order])
            self.land(
                table_name,
                rows[batch_index * len(rows) // 3 : (batch_index + 1) * len(rows) // 3],
            )

    @staticmethod
    def is_stopped(query) -> bool:
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            assert "stopped by the test" in str(error)
            return True
        return False


@pytest.fixture
def replay(spark, odd_dataset, tmp_path, monkeypatch):
    return StreamReplayHarness(spark, odd_dataset, tmp_path, monkeypatch)


def test_feed_entries(spark, replay):
    register_path = replay.location("register")
    rejects_path = replay.location("rejects")

    def start(checkpoint):
        payloads_df = replay.stream("feed_payloads")
        return articles.stream_feed_entries(
            payloads_df, register_path, checkpoint, rejects_path
        )

    replay.run(start, "feed_payloads")
    assert_same_rows(
        collect_rows(
            articles.feed_register_table(spark, register_path)
            .read()
            .drop("first_payload_id")
        ),
        collect_rows(streams.stream_feed_entries(spark, replay.dataset)),
    )
    rejects_df = Table(
        spark, rejects_path, schemas.record(origin_id=schemas.TEXT)
    ).read()
    assert sorted(
        int(origin_id) for (origin_id,) in collect_sorted_tuples(rejects_df)
    ) == [7, 8, 9, 10, 11]


def test_ingest_articles(replay, either_scale):
    table = replay.work.articles

    def start(checkpoint):
        raw_path = replay.location("raw_articles")
        return articles.stream_ingest_articles(
            replay.spark, raw_path, table.location, checkpoint
        )

    replay.run(start, "raw_articles", order="seq")
    appended_df = table.appended_since(1).select(
        "url", "seq", "source", "title", "summary", "published_date", "language"
    )
    assert_matches_sql(appended_df, replay.dataset, streams_sql.STREAM_INGEST_ARTICLES)
    assert table.read().select("id").distinct().count() == table.read().count()


def test_source_volume(spark, replay, either_scale):
    volume_path = replay.location("volume")
    ledger_path = replay.location("ledger")

    def start(checkpoint):
        raw_df = replay.stream("raw_articles")
        return articles.stream_source_volume(
            raw_df, volume_path, ledger_path, checkpoint
        )

    replay.run(start, "raw_articles")
    result_df = articles.source_volume_table(spark, volume_path).read()
    assert_matches_sql(result_df, replay.dataset, streams_sql.STREAM_SOURCE_VOLUME)


def test_deduplication_keeps_lowest_seq_and_id_regardless_of_batch_size(
    spark, replay, configure
):
    configure({BATCH_BYTES.key: 1})
    for seq in (2, 1, 3):
        record = {"seq": seq, "id": seq, "url": "u", "title": f"Judul salinan {seq}"}
        replay.land("raw_articles", [record])
        replay.land("fact_articles", [record])
    raw_path, fact_path, table_path, index_path = map(
        replay.location, ("raw_articles", "fact_articles", "a", "n")
    )
    articles.stream_ingest_articles(
        spark, raw_path, table_path, replay.location("c1")
    ).awaitTermination()
    encoder = replay.work.encoder
    checkpoint = replay.location("c2")
    search.stream_index_articles(
        spark, fact_path, index_path, encoder, checkpoint
    ).awaitTermination()
    for location in (table_path, index_path):
        titles_df = Table(spark, location, schemas.record(title=schemas.TEXT)).read()
        assert collect_sorted_tuples(titles_df) == [("Judul salinan 1",)]


def test_collected_records_are_counted_once_for_any_payload_id(spark, replay):
    payload_ids = (7, 2**62, 2**63 - 1, -(2**63))
    body = f"<rss><channel>{'<item/>' * 5}</channel></rss>"
    raw_path, volume_path, ledger_path, checkpoint = map(
        replay.location, ("raw_articles", "v", "l", "c")
    )
    for delivered_ids in (payload_ids[:2], payload_ids):
        payloads = [
            {
                "payload_id": n,
                "source": str(n),
                "fetched_at": at("2024-02-01T12:00"),
                "body": body,
            }
            for n in delivered_ids
        ]
        collect_feed_articles(make_df(spark, payloads, schemas.FEED_PAYLOADS), raw_path)
    raw_df = replay.stream("raw_articles")
    articles.stream_source_volume(
        raw_df, volume_path, ledger_path, checkpoint
    ).awaitTermination()
    counts = collect_sorted_tuples(
        articles.source_volume_table(spark, volume_path).read(), "source", "records"
    )
    assert set(counts) == {(str(n), 5) for n in payload_ids}


def test_daily_trends(replay):
    trends_table = replay.work.trends

    def start(checkpoint):
        articles_df = replay.stream("fact_articles")
        return mentions.stream_daily_trends(
            articles_df, trends_table.location, checkpoint
        )

    replay.run(start, "fact_articles")
    assert_matches_sql(
        trends_table.read(), replay.dataset, streams_sql.STREAM_DAILY_TRENDS
    )


def test_entity_bursts(spark, replay):
    table_paths = replay.location("bursts"), replay.location("ledger")

    def start(checkpoint):
        raw_df = replay.stream("raw_articles")
        watchlist_df = replay.work.read("watchlist")
        return mentions.stream_entity_bursts(
            raw_df, watchlist_df, *table_paths, checkpoint
        )

    replay.run(start, "raw_articles")
    result_df = mentions.burst_table(spark, table_paths[0]).read()
    assert_matches_sql(result_df, replay.dataset, streams_sql.STREAM_ENTITY_BURSTS)


def test_late_record_merges_adjacent_bursts(spark, replay):
    bursts_path, ledger_path, checkpoint = map(
        replay.location, ("bursts", "ledger", "checkpoint")
    )
    watchlist_df = make_df(
        spark, [{"entity_id": 1, "entity": "OJK"}], schemas.WATCHLIST
    )
    noon = at("2024-02-01T12:00")
    hour = timedelta(hours=1)
    microsecond = timedelta(microseconds=1)

    def ingest_and_get_bursts(**fetch_times):
        records = [
            {"seq": ord(key), "title": "ojk", "fetched_at": fetched_at}
            for key, fetched_at in fetch_times.items()
        ]
        replay.land("raw_articles", records)
        mentions.stream_entity_bursts(
            replay.stream("raw_articles"),
            watchlist_df,
            bursts_path,
            ledger_path,
            checkpoint,
        ).awaitTermination()
        return collect_sorted_tuples(
            mentions.burst_table(spark, bursts_path).read(), "first_seen", "records"
        )

    next_burst_start = noon + 2 * hour + microsecond
    assert ingest_and_get_bursts(a=noon - hour, b=noon + hour, c=next_burst_start) == [
        (noon - hour, 1),
        (noon + hour, 1),
        (next_burst_start, 1),
    ]
    assert ingest_and_get_bursts(d=noon, a=noon - hour) == [
        (noon - hour, 3),
        (next_burst_start, 1),
    ]


def test_stale_answers(spark, replay, either_scale):
    table_paths = replay.location("freshness"), replay.location("ledger")

    def start(checkpoint):
        questions_df = replay.stream("questions")
        raw_df = replay.stream("raw_articles")
        return mentions.stream_stale_answers(
            questions_df, raw_df, *table_paths, checkpoint
        )

    replay.run(start, "questions", "raw_articles")
    result_df = (
        mentions.freshness_table(spark, table_paths[0]).read().drop("asked_at", "slot")
    )
    assert_matches_sql(result_df, replay.dataset, streams_sql.STREAM_STALE_ANSWERS)


def test_late_record_affects_only_questions_within_staleness_horizon(spark, replay):
    start_time = at("2024-02-01T11:00")
    day = timedelta(days=1)
    questions = [
        {
            "question_id": n,
            "entity": ["OJK", "IHSG"][n % 2],
            "asked_at": start_time + n // 2 * day,
        }
        for n in range(60)
    ]
    table = mentions.freshness_table(spark, replay.location("freshness"))
    questions_df = make_df(spark, questions, table.schema).withColumn(
        "slot", mentions.to_time_slot("asked_at")
    )
    late_mentions = [
        ("OJK", start_time + days * day + timedelta(hours=6)) for days in (0, 29)
    ]
    mentions_df = spark.createDataFrame(
        late_mentions, "entity string, fetched_at timestamp"
    )
    empty_df = table.append(questions_df).limit(0)
    affected_df = mentions.get_affected_questions(
        empty_df, mentions_df, table, mentions.STALENESS_HORIZON
    )
    assert collect_sorted_tuples(affected_df, "question_id") == [(0,), (58,)]


def test_index_articles(replay):
    collection = replay.work.collection
    encoder = replay.work.encoder

    def start(checkpoint):
        paths = replay.location("fact_articles"), collection.location
        return search.stream_index_articles(replay.spark, *paths, encoder, checkpoint)

    replay.run(start, "fact_articles", order="id")
    appended_df = collection.appended_since(1)
    assert_matches_sql(appended_df, replay.dataset, streams_sql.STREAM_INDEX_ARTICLES)


def test_answer_questions(spark, replay):
    workspace = replay.work
    answers_path = replay.location("answers")
    table_paths = workspace.current_trends.location, workspace.collection.location

    def start(checkpoint):
        questions_df = replay.stream("questions")
        return search.stream_answer_questions(
            questions_df, answers_path, *table_paths, workspace.encoder, checkpoint
        )

    replay.run(start, "questions")
    result_df = (
        search.answer_table(spark, answers_path).read().drop("answered_by", "errors")
    )
    assert_matches_sql(result_df, replay.dataset, streams_sql.STREAM_ANSWER_QUESTIONS)


def test_search_alerts(spark, replay):
    alerts_path = replay.location("alerts")
    saved_searches = SavedSearches(
        replay.work.read("search_requests"), replay.work.encoder
    )

    def start(checkpoint):
        articles_df = replay.stream("fact_articles")
        return search.stream_search_alerts(
            articles_df, saved_searches, alerts_path, checkpoint
        )

    replay.run(start, "fact_articles")
    result_df = search.alert_table(spark, alerts_path).read()
    assert_matches_sql(result_df, replay.dataset, streams_sql.STREAM_SEARCH_ALERTS)


def test_backlog_is_processed_in_bounded_batches(replay, configure):
    configure({BATCH_BYTES.key: 1})
    for batch_index in range(3):
        replay.land_part(batch_index, ["fact_articles"], order=None)
    trends_table = replay.work.trends
    articles_df = replay.stream("fact_articles")
    query = mentions.stream_daily_trends(
        articles_df, trends_table.location, replay.location("state")
    )
    query.awaitTermination()
    assert len(trends_table.commits()) == 3
    assert_matches_sql(
        trends_table.read(), replay.dataset, streams_sql.STREAM_DAILY_TRENDS
    )


def test_query_with_trigger_interval_keeps_running(replay):
    trends_table = replay.work.trends
    replay.land("fact_articles", [{"id": 1, "title": "IHSG"}])
    query = mentions.stream_daily_trends(
        replay.stream("fact_articles"),
        trends_table.location,
        replay.location("state"),
        every="1 second",
    )
    try:
        query.processAllAvailable()
        replay.land("fact_articles", [{"id": 2, "title": "OJK"}])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(
        trends_table.read(), "published_date", "total_articles"
    ) == [(None, 2)]
