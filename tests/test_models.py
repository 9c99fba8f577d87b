"""Trained models generalize to held-out data."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from newsframe import schemas
from newsframe.jobs.answers import classify_questions, train_intent_model
from newsframe.lexicons import INTENTS, TRACKED_ENTITIES
from newsframe.plans import questions, watchlist
from newsframe.plans.watchlist_sql import DAILY_MENTIONS
from newsframe.questions.intent_model import classify_intent_gated
from newsframe.sources.dataset import Dataset
from newsframe.sources.table import Table
from newsframe.vectors.themes import (
    CENTROIDS_SCHEMA,
    assign_themes,
    fit_themes,
    write_centroids,
)
from tests.support import (
    at,
    make_df,
    read_rows,
    collect_rows,
    run_sql,
    collect_sorted_tuples,
    write_dataset,
)


@pytest.fixture(scope="module")
def large_sample(data_root):
    return str(data_root / "sf0.1")


def test_intent_model_accuracy_on_holdout_set(spark, large_sample, tmp_path):
    dataset = Dataset(spark, large_sample)
    split_date = date(2024, 2, 5)
    report = train_intent_model(
        dataset.read("questions"),
        dataset.read("intent_labels"),
        str(tmp_path / "model"),
        split_date,
    )
    predictions = {row["question_id"]: row for row in collect_rows(report.rows)}
    holdout_rows = [
        row
        for row in read_rows(large_sample, "questions")
        if row["asked_at"].date() >= split_date
    ]
    assert set(predictions) == {row["question_id"] for row in holdout_rows}
    assert all(0.25 <= row["model_score"] <= 1 for row in predictions.values())
    distinct_predictions = set(
        collect_sorted_tuples(report.rows, "question", "model_label", "model_score")
    )
    assert len(distinct_predictions) == len({row["question"] for row in holdout_rows})

    distinct_labels = {
        tuple(row.values()) for row in read_rows(large_sample, "intent_labels")
    }
    is_correct = [
        predictions[question_id]["model_label"] == intent
        for question_id, intent, _ in distinct_labels
        if question_id in predictions and intent in INTENTS
    ]
    assert report.figures["accuracy"] == pytest.approx(np.mean(is_correct))
    assert np.mean(is_correct) >= 0.88


def test_holdout_labels_do_not_leak_into_predictions(spark, odd_dataset, tmp_path):
    question_rows = read_rows(odd_dataset, "questions")
    holdout_ids = {
        row["question_id"]
        for row in question_rows
        if row["asked_at"] >= at("2024-02-05")
    }
    labels = [
        {**row, "intent": "factual_query"} if row["question_id"] in holdout_ids else row
        for row in read_rows(odd_dataset, "intent_labels")
    ]
    relabelled_dataset = write_dataset(
        tmp_path, questions=question_rows, intent_labels=labels
    )
    predictions = collect_sorted_tuples(
        questions.train_intent_model(spark, odd_dataset)
    )
    assert len(predictions) == len(holdout_ids) > 0
    assert (
        collect_sorted_tuples(questions.train_intent_model(spark, relabelled_dataset))
        == predictions
    )


def test_model_trained_on_single_example_predicts_its_intent(spark, tmp_path):
    question_rows = [
        {"question_id": 1, "question": "emas vs perak", "asked_at": at("2024-02-01")},
        {"question_id": 2, "question": "", "asked_at": at("2024-02-05")},
    ]
    labels = [
        {"question_id": 1, "intent": "comparative", "labelled_at": at("2024-02-09")}
    ]
    dataset = write_dataset(tmp_path, questions=question_rows, intent_labels=labels)
    ((question_id, label, score),) = collect_sorted_tuples(
        questions.train_intent_model(spark, dataset)
    )
    assert (question_id, label) == (2, "comparative") and 0.25 <= score <= 1


def test_confidence_gated_intent_accuracy(spark, large_sample):
    result = collect_rows(questions.classify_intent_gated(spark, large_sample))
    intents = {row["question_id"]: row["intent"] for row in result}
    assert len(intents) == len(result) == len(read_rows(large_sample, "questions"))
    is_correct = [
        intents[row["question_id"]] == row["intent"]
        for row in read_rows(large_sample, "intent_labels")
        if row["question_id"] in intents and row["intent"] in INTENTS
    ]
    assert np.mean(is_correct) >= 0.88


def test_confidence_threshold_is_inclusive(spark):
    predictions_df = spark.range(1).select(
        F.lit("berita IHSG").alias("question"),
        F.lit("comparative").alias("model_label"),
        F.explode(F.lit([None, 0.699, 0.7])).alias("model_score"),
    )
    assert collect_sorted_tuples(
        classify_intent_gated(predictions_df), "model_score", "intent", "method"
    ) == [
        (None, "entity_news", "rule_based"),
        (0.699, "entity_news", "rule_based"),
        (0.7, "comparative", "model"),
    ]


@pytest.mark.parametrize("damaged", [False, True])
def test_falls_back_to_rules_when_model_fails_to_load(spark, tmp_path, damaged):
    if damaged:
        # Simulate a saved model with truncated metadata.
        (tmp_path / "metadata").mkdir()
        (tmp_path / "metadata" / "part-00000").write_text('{"class": ')
    questions_df = make_df(
        spark, [{"question_id": 1, "question": "tren IHSG"}], schemas.QUESTIONS
    )
    classified_df = classify_questions(questions_df, str(tmp_path))
    assert collect_sorted_tuples(
        classified_df, "model_label", "model_score", "intent", "method"
    ) == [(None, None, "trend_analysis", "rule_based")]


def assert_converged(result_df, collection, cells_used):
    assignments = {row["url"]: row for row in collect_rows(result_df)}
    assert len(assignments) == len(collection)
    vectors = np.array([row["embedding"] for row in collection])
    cells, cosines, cell_sizes = (
        np.array([assignments[row["url"]][column] for row in collection])
        for column in ("cell", "cosine", "cell_size")
    )
    assert set(cells) == set(range(cells_used))
    assert np.array_equal(cell_sizes, np.bincount(cells)[cells])
    assert len({(*vector, cell) for vector, cell in zip(vectors, cells)}) == len(
        np.unique(vectors, axis=0)
    )
    centroids = np.array(
        [vectors[cells == cell].mean(axis=0) for cell in range(cells_used)]
    )
    similarities = vectors @ centroids.T / np.linalg.norm(centroids, axis=1)
    similarities /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assigned_similarities = similarities[np.arange(len(cells)), cells]
    assert np.allclose(cosines, assigned_similarities, rtol=0, atol=1e-10)
    assert np.mean(similarities.max(axis=1) <= assigned_similarities + 1e-6) >= 0.98


def test_clustering_with_fewer_distinct_vectors_than_cells(spark, tmp_path):
    distinct_vectors = [[1.0, 0.0], [0.0, 1.0], [-1.0, 0.0]]
    rows = [{"url": str(n), "embedding": distinct_vectors[n % 3]} for n in range(20)]
    collection_df = make_df(spark, rows, schemas.ARTICLE_VECTORS)
    themes = fit_themes(collection_df)
    assert_converged(assign_themes(collection_df, themes), rows, cells_used=3)
    write_centroids(spark, str(tmp_path), themes)
    stored = collect_sorted_tuples(
        Table(spark, str(tmp_path), CENTROIDS_SCHEMA).read(), "centre"
    )
    assert [centroid for (centroid,) in stored] == sorted(distinct_vectors)


def test_forecast_outperforms_mean_baseline(spark, large_sample):
    daily_mentions = Counter()
    for row in run_sql(large_sample, DAILY_MENTIONS).to_pylist():
        daily_mentions[row["entity_id"], row["published_date"]] = row["mentions"]
    result = collect_sorted_tuples(
        watchlist.forecast_entity_mentions(spark, large_sample)
    )
    start_date = date(2024, 1, 22)
    assert [row[:2] for row in result] == [
        (entity_id, start_date + timedelta(days_ahead))
        for entity_id in sorted(
            row["entity_id"] for row in read_rows(large_sample, "watchlist")
        )
        for days_ahead in range(7)
    ]
    for entity_id, day, actual, baseline, forecast in result:
        assert actual == daily_mentions[entity_id, day] and forecast >= 0
        assert (
            baseline
            == sum(
                daily_mentions[entity_id, start_date - timedelta(n + 1)]
                for n in range(28)
            )
            / 28
        )

    actual, baseline, forecast = (
        np.array([row[2:] for row in result]).reshape(-1, 7, 3).T
    )
    forecast_errors = forecast - actual
    baseline_errors = baseline - actual
    assert (forecast_errors**2).sum() <= (baseline_errors**2).sum()
    assert (forecast_errors.sum(axis=1) ** 2).sum() < (
        baseline_errors.sum(axis=1) ** 2
    ).sum()


def test_future_data_does_not_leak_into_forecast(spark, odd_dataset, tmp_path):
    history_rows = [
        row
        for row in read_rows(odd_dataset, "fact_articles")
        if row["published_date"] and row["published_date"] < date(2024, 1, 22)
    ]
    watchlist_rows = read_rows(odd_dataset, "watchlist")
    history_dataset = write_dataset(
        tmp_path, fact_articles=history_rows, watchlist=watchlist_rows
    )
    with_future, without_future = (
        collect_sorted_tuples(
            watchlist.forecast_entity_mentions(spark, dataset).drop("actual")
        )
        for dataset in (odd_dataset, history_dataset)
    )
    assert with_future == without_future
