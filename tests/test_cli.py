"""End-to-end tests of the CLI commands, from raw payloads to answers."""

import json

import pytest

from newsframe.cli import main


@pytest.fixture
def run(spark, odd_dataset, tmp_path, capsys):
    """Return a CLI runner that expands DATA to the dataset path and HERE to a temp directory."""

    def run_command(command: str) -> dict:
        main(
            command.replace("DATA", odd_dataset).replace("HERE", str(tmp_path)).split()
        )
        return json.loads(capsys.readouterr().out)

    return run_command


def test_pipeline_end_to_end(run):
    vector_args = "--collection HERE/news --encoder DATA/token_vectors.parquet"
    trend_args = "--trends HERE/trends --entities IHSG emas"
    feed_metrics = run(
        "collect-feeds --input DATA/feed_payloads.parquet --raw-folder HERE/raw"
    )
    api_metrics = run(
        "collect-replies --input DATA/api_responses.parquet --raw-folder HERE/raw"
    )
    refresh_metrics = run(
        f"daily-refresh --raw-folder HERE/raw --checkpoint HERE/seen --articles HERE/articles"
        f" {trend_args} {vector_args} --with-index HERE/index"
    )
    assert (
        refresh_metrics["load"]["initial_count"]
        == feed_metrics["records"] + api_metrics["records"]
    )
    assert (
        run("health --collection HERE/news")["total_documents"]
        == refresh_metrics["index"]["added"]
        > 0
    )
    store_command = (
        "store-hits --input DATA/search_requests.parquet --search-index HERE/index --probes 4"
        " --encoder DATA/token_vectors.parquet --hits HERE/hits"
    )
    assert (
        refresh_metrics["search_index"]
        and run(store_command)["hits"] > 0 == run(store_command)["hits"]
    )

    # Dummy endpoint. Its API key is not set, so it is never called.
    model_args = "--model small https://models.example/chat NEWSFRAME_UNSET_KEY"
    question_args = "--input DATA/questions.parquet"
    label_args = "--labels DATA/intent_labels.parquet"
    train_metrics = run(
        f"train-intents {question_args} {label_args} --hold-out-from 2024-02-05 --output HERE/m"
    )
    assert 0 <= train_metrics["accuracy"] <= 1
    ask_metrics = run(
        f"ask {question_args} {trend_args} {vector_args} --intent-model HERE/m {model_args} --output HERE/a"
    )
    search_metrics = run(
        f"search --input DATA/search_requests.parquet {vector_args} --output HERE/s"
    )
    lookup_metrics = run(
        f"look-up-trends --input DATA/trend_requests.parquet {trend_args} --output HERE/t"
    )
    assert [ask_metrics, search_metrics, lookup_metrics] == [
        {"rows": 60},
        {"rows": 50},
        {"rows": 90},
    ]


@pytest.mark.parametrize(
    "kind, layout", [("json", "[{},{}]"), ("json-lines", "{}\n{}")]
)
def test_load_supports_json_formats(run, tmp_path, kind, layout):
    record = json.dumps({"title": "Judul yang cukup panjang", "url": "u1"})
    (tmp_path / "a.json").write_text(layout.format(record, record))
    metrics = run(f"load --input HERE/a.json --format {kind} --articles HERE/articles")
    assert (metrics["initial_count"], metrics["appended"]) == (2, 1)


def test_runs_predefined_query(run):
    assert run("query --name rank_entities --input DATA --output HERE/ranks") == {
        "rows": 6
    }
