"""Distributed connected components for graphs of any size and diameter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsframe.scale.joins import skew_join
from newsframe.scale.scratch import materialize
from newsframe.scale.settings import TILE_ROWS

# Edges are small, so a task can hold this multiple of `TILE_ROWS` in memory.
_EDGES_PER_TILE_ROW = 8


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with a representative node as its `component`.

    Each iteration contracts every node into its lowest-hash neighbour, shrinking the graph by a
    constant factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    Once the remaining edges fit in a single task, they are labelled in memory.
    """
    max_in_memory_edges = _EDGES_PER_TILE_ROW * TILE_ROWS.get(edges_df.sparkSession)
    edges_df = materialize(edges_df.select("a", "b"))
    mappings = []
    while edges_df.count() > max_in_memory_edges:
        mapping_df = materialize(_map_to_min_neighbours(edges_df, step=len(mappings)))
        edges_df = materialize(_contract_edges(edges_df, mapping_df))
        mappings.append(mapping_df)

    labels_df = edges_df.repartition(1).mapInArrow(
        _label_components_in_memory, edges_df.toDF("node", "component").schema
    )
    for mapping_df in reversed(mappings):
        labels_df = skew_join(
            mapping_df, labels_df.toDF("into", "component"), ["into"], "node"
        ).select("node", F.coalesce("component", "into").alias("component"))
    return labels_df


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each (`left`, `right`) pair with union-find and return the new roots."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _map_to_min_neighbours(edges_df: DataFrame, step: int) -> DataFrame:
    def with_hash(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(step), endpoint).alias("lot"),
            F.col(endpoint).alias("node"),
        )

    min_endpoint = F.least(with_hash("a"), with_hash("b"))
    return (
        edges_df.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("lower")
        )
        .groupBy("node")
        .agg(F.min("lower")["node"].alias("into"))
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    a_mapped_df = skew_join(
        edges_df, mapping_df.toDF("a", "new_a"), ["a"], spread_by="b"
    )
    mapped_df = skew_join(
        a_mapped_df, mapping_df.toDF("b", "new_b"), ["b"], spread_by="a"
    )
    return (
        mapped_df.filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )


def _label_components_in_memory(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        endpoints = pa.concat_arrays(
            [batch[column] for column in "ab" for batch in edge_batches]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        roots = union_sets(
            np.arange(len(nodes)), *np.split(endpoints.indices.to_numpy(), 2)
        )
        yield pa.record_batch({"node": nodes, "component": nodes.take(roots)})
