"""P-stable LSH tables with multi-probe ordering and parameter tuning.

Each hash quantises a Gaussian projection into a slot (Datar et al., 2004). A neighbour outside the
query's bucket most likely lies across the slot boundaries nearest to the query, so buckets are
probed by ascending sum of squared distances to the crossed boundaries (Lv et al., "Multi-Probe
LSH", 2007). Vectors are L2-normalised before hashing, so Euclidean and cosine distance rank pairs
identically.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from finmart.llm.arrays import mix64

MAX_PROBES = 256
_HASH_COUNT_CANDIDATES = (1, 2, 4, 8, 12, 16, 20, 24)
_WIDTH_PER_DISTANCE = 3.0
_MIN_DISTANCE = 0.01
# Approximate cost of sending and looking up one probe, relative to scoring one candidate.
_PROBE_COST = 2.0
# Cost of shuffling one copy of a vector, in the same unit.
_REPLICATION_COST = 200.0


@dataclass(frozen=True)
class HashTables:
    """A set of p-stable LSH tables.

    Each table has projection ``directions`` and ``shifts`` in units of slot width, and ``factors``
    that combine its slots into one key. ``probes`` is the number of buckets probed per table.
    """

    directions: np.ndarray
    shifts: np.ndarray
    factors: np.ndarray
    probes: int = 1

    @classmethod
    def draw(
        cls, dimensions: int, tables: int, hashes: int, width: float, seed: int = 0
    ):
        """Create random tables. With no hashes, there is a single bucket and search is exact."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.standard_normal((dimensions, tables, hashes)) / width,
            rng.random((tables, hashes)),
            rng.integers(0, 2**64, (tables, hashes), np.uint64),
        )

    @property
    def dimensions(self) -> int:
        return len(self.directions)

    @property
    def tables(self) -> int:
        return len(self.shifts)

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's key per table and its fractional offset within each slot."""
        projections = (
            np.tensordot(l2_normalize(vectors), self.directions, 1) + self.shifts
        )
        slots = np.floor(projections)
        keys = (slots.astype(np.int64).view(np.uint64) * self.factors).sum(axis=2)
        return keys + np.arange(self.tables, dtype=np.uint64), projections - slots

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each vector in each table."""
        return mix64(self._locate(vectors)[0]).view(np.int64)

    def probe_order(self, vectors: np.ndarray) -> np.ndarray:
        """Return the top ``probes`` buckets per vector and table, best first.

        Scores are additive over the hashes, so pruning to the best partial perturbations after
        each hash gives the exact result.
        """
        keys, offsets = self._locate(vectors)
        keys, scores = keys[..., None], np.zeros((*keys.shape, 1))
        for hash_index in range(self.shifts.shape[1]):
            offset = offsets[..., [hash_index]]
            factor = self.factors[:, [hash_index]]
            keys = np.concatenate([keys, keys - factor, keys + factor], axis=2)
            scores = np.concatenate(
                [scores, scores + offset**2, scores + (1 - offset) ** 2], axis=2
            )
            top_indices = np.argsort(scores, axis=2, kind="stable")[..., : self.probes]
            keys, scores = (
                np.take_along_axis(arr, top_indices, axis=2) for arr in (keys, scores)
            )
        return mix64(keys).view(np.int64)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Rows must be non-zero."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def tune_hash_tables(
    sample: np.ndarray,
    query_indices: np.ndarray,
    neighbours: np.ndarray,
    *,
    corpus_rows: int,
    queries_per_row: float,
    table_counts: Sequence[int],
    recall: float,
) -> HashTables:
    """Return the lowest-cost tables that reach the target ``recall`` on the sample.

    ``neighbours[i]`` is a true neighbour of ``sample[query_indices[i]]``.

    More hashes per table give smaller buckets but need more probes or more tables, and every
    table adds a copy of the corpus to shuffle. That replication cost is amortised over the queries.
    """
    distances = np.linalg.norm(
        l2_normalize(sample)[query_indices] - l2_normalize(neighbours), axis=1
    )
    width = _WIDTH_PER_DISTANCE * max(np.quantile(distances, recall), _MIN_DISTANCE)
    best_tables = HashTables.draw(sample.shape[1], 1, 0, width)
    best_cost = np.inf
    for num_tables in table_counts:
        for num_hashes in _HASH_COUNT_CANDIDATES:
            trial = HashTables.draw(sample.shape[1], num_tables, num_hashes, width)
            probe_order = replace(trial, probes=MAX_PROBES).probe_order(sample)
            hits = (
                probe_order[query_indices] == trial.buckets(neighbours)[..., None]
            ).any(axis=1)
            recall_by_probe = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
            if recall_by_probe[-1] < recall:
                break
            num_probes = int(np.argmax(recall_by_probe >= recall)) + 1
            scoring_cost = (
                _estimate_candidate_fraction(probe_order[..., :num_probes])
                * corpus_rows
            )
            cost = scoring_cost + num_tables * (
                _PROBE_COST * num_probes + _REPLICATION_COST / queries_per_row
            )
            if cost < best_cost:
                best_tables = replace(trial, probes=num_probes)
                best_cost = cost
    return best_tables


def _estimate_candidate_fraction(probed_buckets: np.ndarray) -> float:
    """Estimate the fraction of the corpus scored per query from bucket collisions in the sample."""
    indexed_buckets = np.sort(probed_buckets[..., 0], axis=None)
    collisions = (
        indexed_buckets.searchsorted(probed_buckets, "right")
        - indexed_buckets.searchsorted(probed_buckets)
    ).sum()
    return (collisions - len(indexed_buckets)) / len(probed_buckets) ** 2
