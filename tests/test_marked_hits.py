"""Annotating hits with their articles' change status does not recompute the search."""

import pytest

from newsframe.plans import ingestion
from newsframe.scale.settings import HOT_KEY_ROWS
from newsframe.vectors.index import IndexSearcher
from tests.support import collect_rows


@pytest.mark.parametrize("query", [ingestion.daily_refresh_then_search])
def test_each_hit_is_computed_once(spark, odd_dataset, configure, monkeypatch, query):
    original_nearest = IndexSearcher.nearest
    hit_dfs = []
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    def instrumented_nearest(*args):
        hit_dfs.append(original_nearest(*args))
        return hit_dfs[-1].mapInArrow(count_rows, hit_dfs[-1].schema)

    monkeypatch.setattr(IndexSearcher, "nearest", instrumented_nearest)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1, HOT_KEY_ROWS.key: 100})
    assert collect_rows(query(spark, odd_dataset))
    assert row_counter.value == sum(hits_df.count() for hits_df in hit_dfs)
