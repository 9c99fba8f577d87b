"""Task-local traversal of one level of a cell tree, from a set of nodes to their children."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsframe.vectors.arrays import (
    COSINE_DECIMALS,
    group_indices,
    find_nearest_centroids,
    iter_row_chunks,
    to_matrix,
    normalize_rows,
)
from newsframe.vectors.pairs import NO_PAIRS, Pairs

# Regions are built by merging the closest pairs of children; this many pairs per child are tried.
_LINKS_PER_CHILD = 32


class TreeLevel:
    """The `children` of nodes at one tree level. A row's `visits` list the nodes it has reached.

    Visits to any other nodes are handled by the tasks that hold those nodes.
    """

    def __init__(self, nodes: pa.Table):
        nodes = nodes.sort_by("cell")
        children = nodes["children"].combine_chunks().flatten()
        self._nodes = nodes["cell"].combine_chunks()
        self._starts = np.r_[
            0, pc.list_value_length(nodes["children"]).to_numpy().cumsum()
        ]
        # The trailing 0 is the child count for index -1, the sentinel for a missing node.
        self._widths = np.r_[np.diff(self._starts), 0]
        self._cells = children.field("cell")
        self._days = children.field("days")
        self._centres = normalize_rows(to_matrix(children.field("centre")))

    def nearest_child(self, rows: pa.Table) -> pa.Table:
        """Replace each row's single visit with the `cell` of that node's nearest child."""
        vectors = to_matrix(rows["embedding"])
        nodes = self._visited(rows)[:, 0]
        child_idx = np.full(len(rows), -1)
        for group in group_indices(nodes):
            if (node := nodes[group[0]]) >= 0:
                start, stop = self._starts[node : node + 2]
                child_idx[group] = start + find_nearest_centroids(
                    vectors[group], self._centres[start:stop]
                )
        assigned = rows.drop_columns("visits").filter(child_idx >= 0)
        return assigned.append_column(
            "cell", self._cells.take(child_idx[child_idx >= 0])
        )

    def offer(self, queries: pa.Table, usual: int) -> pa.Table:
        """Replace `visits` with `offers`: the nearest children that together hold `wanted` entries.

        Only entries in the query's date range are counted. Each child's count is capped at twice
        the typical size `usual`, so that duplicates of one story cannot end a search early.
        """
        vectors = to_matrix(queries["embedding"])
        nodes = self._visited(queries)
        first_day, last_day, wanted = (
            queries[c].to_numpy() for c in ("first_day", "last_day", "wanted")
        )
        day_child_idx = pc.list_parent_indices(self._days).to_numpy()
        days, daily_counts = (
            column.to_numpy() for column in self._days.flatten().flatten()
        )
        max_children = self._widths[nodes].sum(axis=1).max(initial=1)

        results = [(*NO_PAIRS, np.zeros(0, np.int64))]
        for group in group_indices(first_day, last_day):
            in_range_counts = daily_counts * (
                (first_day[group[0]] <= days) & (days <= last_day[group[0]])
            )
            child_sizes = np.bincount(
                day_child_idx, in_range_counts, len(self._cells)
            ).astype(np.int64)
            child_sizes = np.minimum(child_sizes, 2 * usual)
            if not child_sizes.any():
                continue
            for chunk in iter_row_chunks(len(group), max_children):
                query_idx = group[chunk]
                row_idx, child_idx, cosines = self._nearest(
                    vectors[query_idx], nodes[query_idx], child_sizes, wanted[query_idx]
                )
                results.append(
                    (query_idx[row_idx], child_idx, cosines, child_sizes[child_idx])
                )

        query_idx, child_idx, cosines, child_sizes = map(np.concatenate, zip(*results))
        fields = {
            "cell": self._cells.take(child_idx),
            "cosine": cosines,
            "entries": child_sizes,
        }
        candidates = pa.StructArray.from_arrays(fields.values(), fields)
        offsets = (
            np.bincount(query_idx + 1, minlength=len(queries) + 1)
            .cumsum()
            .astype(np.int32)
        )
        candidates = pa.ListArray.from_arrays(
            offsets, candidates.take(np.argsort(query_idx, stable=True))
        )
        return queries.drop_columns("visits").append_column("offers", candidates)

    def regions(self, max_entries: int) -> dict[int, int]:
        """Map each child's cell to a region, merging the closest first up to `max_entries`."""
        day_child_idx = pc.list_parent_indices(self._days).to_numpy()
        daily_counts = self._days.flatten().field("entries").to_numpy()
        regions = np.arange(len(self._cells))
        sizes = np.bincount(day_child_idx, daily_counts, len(regions))
        pairs = np.triu_indices(len(regions), 1)
        pair_order = np.argsort(-(self._centres @ self._centres.T)[pairs], stable=True)
        for pair in np.transpose(pairs)[pair_order[: _LINKS_PER_CHILD * len(regions)]]:
            target, source = regions[pair]
            if target != source and sizes[target] + sizes[source] <= max_entries:
                regions[regions == source] = target
                sizes[target] += sizes[source]
        return dict(zip(self._cells.to_pylist(), regions.tolist()))

    def _visited(self, rows: pa.Table) -> np.ndarray:
        """Return the indices of each row's `visits` among these nodes, padded with -1."""
        visits = rows["visits"].combine_chunks()
        lengths = visits.value_lengths().to_numpy()
        nodes = np.full((len(rows), lengths.max(initial=1)), -1)
        node_idx = pc.index_in(visits.flatten(), self._nodes).fill_null(-1)
        nodes[np.arange(nodes.shape[1]) < lengths[:, None]] = node_idx.to_numpy()
        return nodes

    def _cosines(
        self, vectors: np.ndarray, nodes: np.ndarray, child_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cosines to its nodes' children, and each visit's flat start offset.

        Empty children and the padding of short rows are set to -inf.
        """
        ends = self._widths[nodes].cumsum(axis=1)
        width = ends.max(initial=1)
        visit_offsets = (
            ends - self._widths[nodes] + width * np.arange(len(nodes))[:, None]
        ).ravel()
        cosines = np.full(len(nodes) * width, -np.inf)
        for visit_idx in group_indices(nodes.ravel()):
            if (node := nodes.flat[visit_idx[0]]) >= 0:
                start, stop = self._starts[node : node + 2]
                scores = (
                    vectors[visit_idx // nodes.shape[1]] @ self._centres[start:stop].T
                )
                scores[:, child_sizes[start:stop] == 0] = -np.inf
                flat_idx = visit_offsets[visit_idx, None] + np.arange(stop - start)
                cosines[flat_idx] = scores.round(COSINE_DECIMALS)
        return cosines.reshape(-1, width), visit_offsets

    def _nearest(
        self,
        vectors: np.ndarray,
        nodes: np.ndarray,
        child_sizes: np.ndarray,
        wanted: np.ndarray,
    ) -> Pairs:
        """Select children for each vector, nearest first, until they hold `wanted` entries."""
        cosines, visit_offsets = self._cosines(vectors, nodes, child_sizes)
        # Few children are needed, so sort only the top k, increasing k for rows that fall short.
        k = int(2 * np.median(wanted) / child_sizes[child_sizes > 0].mean()) + 1
        pending, results = np.arange(len(vectors)), []
        while len(pending):
            k = min(k, cosines.shape[1])
            thresholds = np.partition(cosines, -k, axis=1)[:, -k].clip(
                np.finfo(float).min
            )
            row_idx, col_idx = divmod(
                np.flatnonzero(cosines >= thresholds[:, None]), cosines.shape[1]
            )
            flat_idx = pending[row_idx] * cosines.shape[1] + col_idx
            visit_idx = np.searchsorted(visit_offsets, flat_idx, "right") - 1
            child_idx = (
                self._starts[nodes.ravel()[visit_idx]]
                + flat_idx
                - visit_offsets[visit_idx]
            )
            done = (
                np.bincount(row_idx, child_sizes[child_idx], len(pending))
                >= wanted[pending]
            )
            done |= k == cosines.shape[1]
            results.append(
                [
                    values[done[row_idx]]
                    for values in (
                        pending[row_idx],
                        child_idx,
                        cosines[row_idx, col_idx],
                    )
                ]
            )
            pending, cosines, k = pending[~done], cosines[~done], 4 * k

        row_idx, child_idx, cosines = map(np.concatenate, zip(*results))
        order = np.lexsort((child_idx, -cosines, row_idx))
        row_idx, child_idx, cosines = row_idx[order], child_idx[order], cosines[order]
        prefix_sums = child_sizes[child_idx].cumsum() - child_sizes[child_idx]
        is_needed = (
            prefix_sums - prefix_sums[np.searchsorted(row_idx, row_idx)]
            < wanted[row_idx]
        )
        return row_idx[is_needed], child_idx[is_needed], cosines[is_needed]
