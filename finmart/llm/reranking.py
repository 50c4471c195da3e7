"""Exact cosine reranking of query candidates within one tile of hash buckets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from finmart.llm.arrays import concat_ranges, offsets_to_segment_ids
from finmart.llm.pstable import l2_normalize

# At or above this size, one matrix product per bucket is faster than row-by-row scoring.
_LARGE_BUCKET_ROWS = 32
_COMPONENTS_PER_BATCH = 1 << 16
_ROUNDING_TOLERANCE = 1e-9


class BucketTile:
    """Non-zero ``vectors`` with their ``ids`` and ``buckets``, sorted by bucket and id."""

    def __init__(self, buckets: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        self.buckets = buckets
        self.ids = ids
        self.vectors = vectors
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.most_repeats = np.diff(
            _find_run_starts(buckets, ids), append=len(ids)
        ).max()

    def nearest(
        self,
        ids: np.ndarray,
        queries: np.ndarray,
        probes: np.ndarray,
        offsets: np.ndarray,
        k: int,
    ) -> list[np.ndarray]:
        """Return query ids, neighbor ids and cosine similarities for each query's top ``k``.

        ``probes`` holds the buckets to search, split per query by ``offsets``. Self-matches are
        excluded and neighbors are deduplicated by id.
        """
        shortlists = self._shortlists(
            queries, offsets_to_segment_ids(offsets), probes, k + 1
        )
        query_idx, rows = map(np.concatenate, zip(*shortlists))
        not_self = self.ids[rows] != ids[query_idx]
        query_idx = query_idx[not_self]
        rows = rows[not_self]
        neighbor_ids = self.ids[rows]
        cosines = self._cosines(queries, query_idx, rows)

        order = np.lexsort((-cosines, neighbor_ids, query_idx))
        order = order[_find_run_starts(query_idx[order], neighbor_ids[order])]
        order = order[
            np.lexsort((neighbor_ids[order], -cosines[order], query_idx[order]))
        ]
        ranks = np.arange(len(order)) - query_idx[order].searchsorted(query_idx[order])
        top_k = order[ranks < k]
        return [ids[query_idx[top_k]], neighbor_ids[top_k], cosines[top_k]]

    def _shortlists(
        self, queries: np.ndarray, query_idx: np.ndarray, probes: np.ndarray, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, row) index arrays covering each query's top ``k`` ids, including ties."""
        starts = self.buckets.searchsorted(probes)
        sizes = self.buckets.searchsorted(probes, "right") - starts
        min_rows = k * self.most_repeats
        small = sizes < max(min_rows, _LARGE_BUCKET_ROWS)
        yield np.repeat(query_idx[small], sizes[small]), concat_ranges(
            starts[small], sizes[small]
        )

        large_probes = np.flatnonzero(~small)
        large_probes = large_probes[np.argsort(starts[large_probes])]
        unit_queries = l2_normalize(queries)
        thresholds = np.full(len(queries), -np.inf)
        for probe_idx in np.split(large_probes, _find_run_starts(starts[large_probes]))[
            1:
        ]:
            bucket_queries = query_idx[probe_idx]
            start = starts[probe_idx[0]]
            bucket = slice(start, start + sizes[probe_idx[0]])
            scores = (
                unit_queries[bucket_queries]
                @ self.vectors[bucket].T
                / self.lengths[bucket]
            )
            cutoffs = (
                np.partition(scores, -min_rows, axis=1)[:, -min_rows]
                - _ROUNDING_TOLERANCE
            )
            thresholds[bucket_queries] = np.maximum(thresholds[bucket_queries], cutoffs)
            query_pos, row_pos = np.nonzero(scores >= thresholds[bucket_queries, None])
            yield bucket_queries[query_pos], start + row_pos

    def _cosines(
        self, queries: np.ndarray, query_idx: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute cosines row by row, since a matrix product rounds equal vectors differently."""
        products = np.empty(len(rows))
        batch_size = _COMPONENTS_PER_BATCH // queries.shape[1] + 1
        for start in range(0, len(rows), batch_size):
            batch = slice(start, start + batch_size)
            products[batch] = (
                self.vectors[rows[batch]] * queries[query_idx[batch]]
            ).sum(axis=1)
        return products / (
            self.lengths[rows] * np.linalg.norm(queries, axis=1)[query_idx]
        )


def _find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_first = np.ones(len(columns[0]), bool)
    is_first[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_first)
