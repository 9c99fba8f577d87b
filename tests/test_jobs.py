"""Jobs report accurate metrics and are idempotent."""

import json
from datetime import date

import pytest

from newsframe import schemas
from newsframe.jobs import answers, cold_start, collect, daily, ingest, trends
from newsframe.jobs.report import PARSE_ERROR_SCHEMA
from newsframe.operators.trends import daily_entity_trends
from newsframe.plans import collection_sql, ingestion, ingestion_sql, questions_sql
from newsframe.plans.workspace import Workspace
from newsframe.sources.records import land_records
from newsframe.sources.stores import article_table, trends_table
from newsframe.sources.table import Table
from newsframe.vectors.index import VectorIndex
from newsframe.vectors.search import SearchSpec
from tests.support import (
    assert_matches_sql,
    make_df,
    read_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
    write_dataset,
)

# Synthetic records: duplicate URLs, 10- and 11-character titles, near matches and all date formats.
RECORDS = [
    ("IHSG dan rupiah menguat", "u1", "2024-01-01T08:00:00.123456"),
    ("IHSG dan rupiah menguat lagi", "u1", "2024-01-02T08:00:00"),
    ("IHSG turun", "u2", "2024-01-01"),
    ("IHSG turun tajam", "u2", "2024-01-01"),
    ("IHSG, IHSG!", "u3", "2024-01-01"),
    (None, "u4", "2024-01-01"),
    ("Disinflasi dan POJK baru", "u5", "Mon, 08 Jan 2024 05:30:00 +0700"),
    ("Bank Indonesia tahan BI Rate", "u6", "20240108T053000Z"),
    ("BI-rate tidak berubah", "", ""),
    ("Rupiah tanpa tautan", "", "2024-01-03"),
    ("Proyeksi IHSG akhir bulan", "u7", "2024-01-20T23:30:00-07:00"),
]
EXPECTED_TRENDS = [
    (None, 1, 0, 0, 0, 0, 0, 0),
    (date(2024, 1, 1), 2, 0, 0, 2, 1, 0, 0),
    (date(2024, 1, 8), 2, 1, 1, 0, 0, 1, 1),
    (date(2024, 1, 20), 1, 0, 0, 1, 0, 0, 0),
]


def make_raw_rows(records=RECORDS):
    return [
        {"seq": seq, "title": title, "url": url, "published_at": published_at}
        for seq, (title, url, published_at) in enumerate(records)
    ]


@pytest.fixture
def records(spark):
    return make_df(spark, make_raw_rows(), schemas.RAW_ARTICLES)


@pytest.fixture
def work(spark, odd_dataset):
    return Workspace(spark, odd_dataset)


def test_ingest_and_refresh_trends(spark, work, records):
    articles_path = work.location("fresh")
    assert ingest.ingest_articles(records, articles_path).figures == {
        "initial_count": 11,
        "url_duplicates": 3,
        "quality_rejects": 2,
        "final_count": 6,
        "duplicates_removed": 5,
        "appended": 6,
    }
    stored = collect_sorted_tuples(article_table(spark, articles_path).read())
    assert ingest.ingest_articles(records, articles_path).figures["appended"] == 0
    assert collect_sorted_tuples(article_table(spark, articles_path).read()) == stored

    report = trends.refresh_trends(spark, articles_path, work.current_trends.location)
    assert collect_sorted_tuples(work.trends.read()) == EXPECTED_TRENDS
    assert report.figures == {
        "total_articles": 6,
        "days_analyzed": 4,
        "top_entity": "mentions_ihsg",
        "top_total": 3,
        "entity_totals": {
            "Bank Indonesia": 1,
            "BI rate": 1,
            "IHSG": 3,
            "rupiah": 1,
            "inflasi": 1,
            "OJK": 1,
        },
    }


def test_strict_ingest_raises_on_existing_urls(spark, work, records):
    articles_path = work.location("fresh")
    ingest.ingest_articles(
        records.filter("url = 'u1'"), articles_path, fail_on_stored=True
    )
    with pytest.raises(ValueError, match="'u1' is already stored"):
        ingest.ingest_articles(records, articles_path, fail_on_stored=True)
    assert collect_sorted_tuples(
        article_table(spark, articles_path).read(), "url", "seq"
    ) == [("u1", 0)]


def test_assigns_unique_ids_when_max_int64_id_is_in_use(spark, work, records):
    table = article_table(spark, work.location("fresh"))
    table.append(
        make_df(
            spark,
            [{"id": existing_id} for existing_id in (-(2**63), 0, 2**63 - 1)],
            table.schema,
        )
    )
    ingest.ingest_articles(records.filter("seq < 5"), table.location)
    ingest.ingest_articles(records, table.location)
    assert (
        len(set(collect_sorted_tuples(table.read(), "id"))) == table.read().count() == 9
    )


def test_empty_ingest_reports_zero_counts(work, records):
    metrics = ingest.ingest_articles(records.limit(0), work.articles.location).figures
    assert (
        metrics["initial_count"] == metrics["final_count"] == metrics["appended"] == 0
    )


def test_files_without_ids_are_ingested_in_path_order(spark, work, tmp_path):
    (tmp_path / "b.json").write_text(json.dumps(make_raw_rows(RECORDS[1:])))
    (tmp_path / "a.json").write_text(json.dumps(make_raw_rows(RECORDS[:1])))
    (tmp_path / "cut.json").write_text(json.dumps(make_raw_rows())[:-5])
    rejects_path = work.location("rejects")
    report = ingest.ingest_article_files(
        spark, str(tmp_path), work.location("fresh"), rejects_path
    )
    assert collect_sorted_tuples(daily_entity_trends(report.rows)) == EXPECTED_TRENDS
    assert (report.figures["initial_count"], report.figures["unreadable"]) == (11, 1)
    ((origin, path, error),) = collect_sorted_tuples(
        Table(spark, rejects_path, PARSE_ERROR_SCHEMA).read()
    )
    assert (origin, path.rpartition("/")[2], error) == ("file", "cut.json", "malformed")


def test_upsert_articles_is_idempotent(work):
    first_report = ingest.upsert_articles(
        work.read("raw_articles"), work.articles.location
    )
    merged = collect_sorted_tuples(work.articles.read())
    assert set(first_report.figures) == {"inserted", "updated"}
    assert len({row[0] for row in merged}) == len(merged)
    assert (
        ingest.upsert_articles(
            work.read("raw_articles"), work.articles.location
        ).figures
        == {}
    )
    assert collect_sorted_tuples(work.articles.read()) == merged


def test_merge_load_into_trends_is_idempotent(work, records):
    ingested_df = ingest.ingest_articles(records, work.location("fresh")).rows
    for _ in range(2):
        trends.merge_load_into_trends(ingested_df, "monday", work.trends.location)
    assert collect_sorted_tuples(work.trends.read()) == EXPECTED_TRENDS


def test_trends_update_incrementally_on_append_and_rebuild_on_other_changes(
    spark, work
):
    def update_and_verify(*entities):
        report = trends.update_trends(
            spark, work.articles.location, work.trends.location, entities
        )
        stored_df = trends_table(spark, work.trends.location, entities).read()
        assert collect_sorted_tuples(stored_df) == collect_sorted_tuples(
            daily_entity_trends(work.articles.read(), entities)
        )
        return report.figures["days_written"]

    def make_batch(title):
        return make_df(
            spark, make_raw_rows([(title, "late", "1970-01-01")]), schemas.RAW_ARTICLES
        )

    total_days = update_and_verify("IHSG")
    ingest.ingest_articles(make_batch("IHSG datang terlambat"), work.articles.location)
    assert [update_and_verify("IHSG"), update_and_verify("IHSG")] == [1, 0]
    ingest.upsert_articles(
        make_batch("Judul diralat, PT A.B `x`"), work.articles.location
    )
    assert update_and_verify("IHSG") == total_days
    assert [
        update_and_verify("IHSG", "PT A.B `x`"),
        update_and_verify("IHSG", "PT A.B `x`"),
    ] == [total_days, 0]


def run_daily_refresh(workspace, **kwargs):
    return daily.daily_refresh(
        workspace.spark,
        raw_folder=workspace.location("raw"),
        checkpoint=workspace.location("checkpoint"),
        articles=workspace.location("fresh"),
        trends=workspace.trends.location,
        collection=workspace.location("news"),
        encoder=workspace.encoder,
        retry_delay=0,
        **kwargs,
    )


def inject_transient_failures(monkeypatch, target, attr_name, times):
    original, calls = getattr(target, attr_name), []

    def flaky(*args):
        calls.append(attr_name)
        if len(calls) <= times:
            raise OSError("stopped by the test")
        return original(*args)

    monkeypatch.setattr(target, attr_name, flaky)
    return calls


def test_daily_refresh_retries_each_stage_once(work, records, monkeypatch):
    land_records(records, work.location("raw"))
    stages = ["ingest_articles", "update_trends", "update_index"]
    calls_per_stage = [
        inject_transient_failures(monkeypatch, daily, stage, times=1)
        for stage in stages
    ]
    metrics = run_daily_refresh(work)
    assert [len(calls) for calls in calls_per_stage] == [2, 2, 2]
    # One of the six articles has an empty URL, so it is stored but not indexed.
    assert (metrics["load"]["appended"], metrics["index"]["added"]) == (6, 5)
    assert collect_sorted_tuples(work.trends.read()) == EXPECTED_TRENDS


def test_daily_refresh_ingests_collector_output(work):
    feed_report = collect.collect_feed_articles(
        work.read("feed_payloads"), work.location("raw")
    )
    api_report = collect.collect_api_articles(
        work.read("api_responses"), work.location("raw")
    )
    landed_count = feed_report.figures["records"] + api_report.figures["records"]
    assert (feed_report.figures["unreadable"], api_report.figures["unreadable"]) == (
        5,
        4,
    )
    assert (
        feed_report.rows.union(api_report.rows)
        .select("seq")
        .dropna()
        .distinct()
        .count()
        == landed_count
    )
    assert run_daily_refresh(work)["load"]["initial_count"] == landed_count


def test_daily_refresh_adds_new_articles_to_search_index(spark, work, monkeypatch):
    index_path = work.location("index")
    for run in range(3):
        batch = make_raw_rows(
            [(f"IHSG dan rupiah, hari {run}", f"u{run}", "2024-01-01")]
        )
        land_records(make_df(spark, batch, schemas.RAW_ARTICLES), work.location("raw"))
        with monkeypatch.context() as patch:
            # The first two runs each fail once between writing the entries and writing the tree.
            inject_transient_failures(patch, VectorIndex, "_store", times=run < 2)
            run_daily_refresh(work, search_index=index_path)
        query_df = spark.sql("SELECT 1 AS id, 'ihsg' AS text")
        hits_df = answers.open_searcher(spark, index_path, work.encoder).hits(
            query_df, SearchSpec("id", "text")
        )
        assert collect_sorted_tuples(hits_df, "url") == [
            (f"u{i}",) for i in range(run + 1)
        ]
    assert run_daily_refresh(work, search_index=index_path)["search_index"] == {}


def test_cold_start_answers_from_all_sources_and_is_idempotent(spark, work, tmp_path):
    source_tables = {
        "feed": "feed_payloads",
        "api": "api_responses",
        "file": "article_files",
    }
    sort_keys = {
        (origin, payload_id): (payload["fetched_at"], precedence, payload_id)
        for precedence, (origin, table) in enumerate(source_tables.items())
        for payload in read_rows(work.folder, table)
        for payload_id in [next(iter(payload.values()))]
    }
    records = collect_rows(ingestion.combine_sources(spark, work.folder))
    records.sort(
        key=lambda row: (sort_keys[row["origin"], row["origin_id"]], row["position"])
    )
    reference_tables = {
        name: read_rows(work.folder, name) for name in ("questions", "token_vectors")
    }
    reference_tables["raw_articles"] = [
        row | {"seq": seq} for seq, row in enumerate(records)
    ]
    for name, sql in [
        ("fact_articles", ingestion_sql.CLEAN_ARTICLES),
        ("article_vectors", collection_sql.REBUILD_COLLECTION),
    ]:
        rows = run_sql(write_dataset(tmp_path, **reference_tables), sql).to_pylist()
        reference_tables[name] = [
            row | {"id": n} for n, row in enumerate(rows) if row.get("embedding", True)
        ]

    input_dfs = [work.read(name) for name in (*source_tables.values(), "questions")]
    output_paths = {
        name: work.location(f"new {name}")
        for name in ("articles", "trends", "collection")
    }
    for expected_appended in (len(reference_tables["fact_articles"]), 0):
        answers_df, metrics = cold_start.run_cold_start_pipeline(
            *input_dfs, **output_paths, encoder=work.encoder
        )
        assert (
            metrics["load"]["appended"] == expected_appended
            and metrics["load"]["unreadable"] > 0
        )
        actual_df = answers_df.select(
            "question_id", "intent", "context", "answer", "context_length"
        )
        assert_matches_sql(
            actual_df,
            write_dataset(tmp_path, **reference_tables),
            questions_sql.ANSWER_QUESTIONS,
        )
