"""Task-local accumulators that track the running top-k entries for each query."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsframe.vectors.arrays import (
    COSINE_DECIMALS,
    group_indices,
    positions_in_runs,
    iter_row_chunks,
)
from newsframe.vectors.pairs import (
    NO_PAIRS,
    Pairs,
    Probes,
    Vectors,
    kth_score_lower_bound,
)

# Near-ties can produce far more than k candidates. Batches above this size are trimmed to the top k
# immediately to bound memory.
_CANDIDATE_COUNT_THRESHOLD = 1024

# Candidates are buffered until they outnumber both this limit and the current hits, then ranked.
_MAX_BUFFERED_CANDIDATES = 2**17

# Maximum number of hits materialized at once with all their columns.
_MAX_HITS_PER_BATCH = 8192


class TopKAccumulator:
    """Track each query's `k` nearest entries within its date range across blocks of entries.

    Queries have `embedding`, `k`, `first_day` and `last_day`, and optionally `floor`, a known lower
    bound on their k-th cosine. Entries have `embedding`, `day`, `url` and any passthrough columns.
    Each entry is stored once, however many queries it matches; a hit is stored as just a query
    index, an entry index and a cosine.
    """

    def __init__(self, queries: pa.Table):
        self._queries = queries
        self._k = queries["k"].to_numpy()
        self._listed: pa.Table | None = None
        self._best = NO_PAIRS
        self.floors = np.full(len(queries), -np.inf)
        if "floor" in queries.column_names:
            self.floors[:] = queries["floor"].to_numpy()
        self._first = queries["first_day"].to_numpy()
        self._last = queries["last_day"].to_numpy()

    def show(self, entries: pa.Table) -> TopKAccumulator:
        """Update each query's top k with a block of entries."""
        output_columns = [
            c for c in entries.column_names if c not in ("embedding", "day", "cell")
        ]
        buffer, num_buffered = [], 0
        for pairs in self._contenders(entries) if len(entries) else []:
            buffer.append(pairs)
            num_buffered += len(pairs[0])
            if num_buffered > max(_MAX_BUFFERED_CANDIDATES, len(self._best[0])):
                self._admit(entries.select(output_columns), buffer)
                buffer, num_buffered = [], 0
        self._admit(entries.select(output_columns), buffer)
        return self

    def hits(self, row_slice: slice = slice(None)) -> pa.Table:
        """Return the current top-k entries, each with its `cosine` and its query's `search` and `k`."""
        query_rows, entry_rows, cosines = (values[row_slice] for values in self._best)
        queries = self._queries.select(["search", "k"]).take(query_rows)
        hits = self._listed.take(entry_rows).append_column("cosine", [cosines])
        return hits.append_column("search", queries["search"]).append_column(
            "k", queries["k"]
        )

    def hit_batches(self) -> Iterator[pa.RecordBatch]:
        """Yield the `hits` as record batches of bounded size."""
        for start in range(0, len(self._best[0]), _MAX_HITS_PER_BATCH):
            yield from self.hits(slice(start, start + _MAX_HITS_PER_BATCH)).to_batches()

    def _admit(self, entries: pa.Table, candidates: list[Pairs]) -> None:
        """Merge candidates into the current top k and drop entries that are no longer referenced."""
        query_rows, entry_rows, cosines = map(
            np.concatenate, zip(NO_PAIRS, *candidates)
        )
        entries, entry_rows = _compact_table(entries, entry_rows)
        if self._listed is not None:
            new_pairs = query_rows, entry_rows + len(self._listed), cosines
            query_rows, entry_rows, cosines = map(
                np.concatenate, zip(self._best, new_pairs)
            )
            entries = pa.concat_tables([self._listed, entries])

        ranks = _rank_within_query(
            query_rows, cosines, np.argsort(_sort_indices(entries["url"]))[entry_rows]
        )
        is_kth = ranks == self._k[query_rows]
        in_top_k = ranks <= self._k[query_rows]
        self.floors[query_rows[is_kth]] = cosines[is_kth].round(COSINE_DECIMALS)
        self._listed, entry_rows = _compact_table(entries, entry_rows[in_top_k])
        self._best = query_rows[in_top_k], entry_rows, cosines[in_top_k]

    @cached_property
    def _by_period(self) -> list[tuple[int, int, np.ndarray, Probes]]:
        vectors = self._queries.select(["embedding"]).combine_chunks()
        return [
            (
                self._first[rows[0]],
                self._last[rows[0]],
                rows,
                Probes(Vectors.of(vectors.take(rows))),
            )
            for rows in group_indices(self._first, self._last)
        ]

    def _contenders(self, entries: pa.Table) -> Iterator[Pairs]:
        vectors = Vectors.of(entries)
        urls = entries["url"].combine_chunks()
        days = entries["day"].to_numpy()
        eligible_rows = _select_candidates_by_day(
            vectors.exact, days, urls, self._k.max()
        )
        vectors = vectors[eligible_rows]
        days = days[eligible_rows]
        for first_day, last_day, query_rows, probes in self._by_period:
            start = np.searchsorted(days, first_day)
            stop = np.searchsorted(days, last_day, "right")
            members = vectors[start:stop]
            k = self._k[query_rows]
            for probe_idx, member_idx, _ in probes.candidates(
                members, self.floors[query_rows], k
            ):
                cosines = probes.vectors.cosines(probe_idx, members, member_idx)
                pairs = (
                    query_rows[probe_idx],
                    eligible_rows[start + member_idx],
                    cosines,
                )
                if len(probe_idx) > _CANDIDATE_COUNT_THRESHOLD:
                    in_top_k = (
                        _rank_within_query(probe_idx, cosines, urls.take(pairs[1]))
                        <= k[probe_idx]
                    )
                    pairs = tuple(values[in_top_k] for values in pairs)
                yield pairs


class CellTopKAccumulator(TopKAccumulator):
    """Top-k accumulator that scores each entry only against the queries that probe its `cell`.

    Cells are small, so each is scored against its queries with a plain matrix product.
    """

    def __init__(self, queries: pa.Table, queries_by_cell: Mapping[int, np.ndarray]):
        super().__init__(queries)
        self._visitors = queries_by_cell
        self._vectors = Vectors.of(queries)

    def _contenders(self, entries: pa.Table) -> Iterator[Pairs]:
        vectors = Vectors.of(entries)
        urls = entries["url"].combine_chunks()
        days = entries["day"].to_numpy()
        cells = entries["cell"].to_numpy()
        thresholds = np.maximum(self.floors - vectors.margin, -2).astype(np.float32)
        needs_date_filter = (self._first > days.min()) | (self._last < days.max())
        for members in group_indices(cells):
            cell_queries = self._visitors.get(cells[members[0]], [])
            for batch in (
                cell_queries[chunk]
                for chunk in iter_row_chunks(len(cell_queries), len(members))
            ):
                scores = self._vectors.rough[batch] @ vectors.rough[members].T
                if needs_date_filter[batch].any():
                    first_day = self._first[batch, None]
                    last_day = self._last[batch, None]
                    scores[(days[members] < first_day) | (last_day < days[members])] = (
                        -np.inf
                    )
                can_improve = scores.max(axis=1) >= thresholds[batch]
                if not can_improve.any():
                    continue
                batch, scores, k = (
                    batch[can_improve],
                    scores[can_improve],
                    self._k[batch][can_improve],
                )
                thresholds[batch] = np.maximum(
                    thresholds[batch], kth_score_lower_bound(scores, k) - vectors.margin
                )
                probe_idx, member_idx = divmod(
                    np.flatnonzero(scores >= thresholds[batch, None]), len(members)
                )
                query_rows = batch[probe_idx]
                entry_rows = members[member_idx]
                pairs = (
                    query_rows,
                    entry_rows,
                    self._vectors.cosines(query_rows, vectors, entry_rows),
                )
                if len(entry_rows) > _CANDIDATE_COUNT_THRESHOLD + 2 * k.sum():
                    in_top_k = (
                        _rank_within_query(query_rows, pairs[2], urls.take(entry_rows))
                        <= k[probe_idx]
                    )
                    pairs = tuple(values[in_top_k] for values in pairs)
                yield pairs


def _select_candidates_by_day(
    vectors: np.ndarray, days: np.ndarray, urls: pa.Array, k: int
) -> np.ndarray:
    """Return row indices sorted by day, keeping the k smallest urls among same-day duplicate vectors."""
    signatures = np.einsum("ij,j->i", vectors, np.linspace(1, 2, vectors.shape[1]))
    order = _sort_indices(days, signatures, urls)
    vectors, days = vectors[order], days[order]
    is_run_start = (vectors[1:] != vectors[:-1]).any(axis=1) | (days[1:] != days[:-1])
    return order[positions_in_runs(np.r_[True, is_run_start]) < k]


def _compact_table(
    table: pa.Table, row_indices: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Filter the table to the referenced rows and return it with the remapped indices."""
    is_referenced = np.bincount(row_indices, minlength=len(table)) > 0
    return table.filter(is_referenced), (is_referenced.cumsum() - 1)[row_indices]


def _rank_within_query(
    query_rows: np.ndarray, cosines: np.ndarray, urls: pa.Array | np.ndarray
) -> np.ndarray:
    """Return each pair's 1-based rank within its query, by rounded cosine descending, then url."""
    order = _sort_indices(query_rows, -cosines.round(COSINE_DECIMALS), urls)
    ranks = np.empty(len(order), np.int64)
    ranks[order] = positions_in_runs(np.diff(query_rows[order], prepend=-1) != 0) + 1
    return ranks


def _sort_indices(*columns: np.ndarray | pa.Array) -> np.ndarray:
    table = pa.table(
        {str(i): column for i, column in enumerate(columns)}
    ).combine_chunks()
    order = pc.sort_indices(table, [(name, "ascending") for name in table.column_names])
    return order.to_numpy().astype(np.int64)
