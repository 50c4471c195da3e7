"""Shingle sets, their prefixes, and the filter-and-verify step for one tile of a Jaccard join."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from finmart.llm.arrays import (
    list_column,
    flatten_list_array,
    lengths_to_offsets,
    rolling_hashes,
    mix64,
    offsets_to_segment_ids,
)
from finmart.llm.text import TextBatch

_PREFILTER_PREFIX_EXTENSION = 20
_COLUMNS_PER_BATCH = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts by Jaccard similarity.

    Two texts match if their sets of ``shingle_words``-word shingles are at least ``percent``
    percent similar. Candidates must share a prefix shingle in rarest-first order and under each
    of ``random_orders`` additional permutations. These affect performance, never the result.
    """

    shingle_words: int = 5
    percent: int = 80
    random_orders: int = 2

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.random_orders < 0
        ):
            raise ValueError(f"not a usable similarity: {self}")

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of shingles a set of this size shares with any match."""
        return (size * self.percent + 99) // 100

    def prefix_length(self, size: int) -> int:
        """Return the prefix length at which matching sets must overlap under any common order."""
        return size - self.least_overlap(size) + 1

    def screen_overlap(self, size: int) -> int:
        """Return the prefix overlap required by the prefilter.

        Extending both prefixes by one guarantees one more shared shingle, up to this count.
        """
        return self.least_overlap(size) // _PREFILTER_PREFIX_EXTENSION + 1


def build_shingle_sets(batch: TextBatch, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order.

    A non-empty text with fewer than ``shingle_words`` words forms a single shingle.
    """
    hashes = rolling_hashes(batch.word_hashes, shingle_words)
    sets = []
    for start, end in pairwise(batch.word_offsets.tolist()):
        if end - start >= shingle_words:
            ordered = np.sort(hashes[start : end - shingle_words + 1])
            sets.append(ordered[np.append(True, ordered[1:] != ordered[:-1])])
        else:
            sets.append(
                rolling_hashes(batch.word_hashes[start:end], max(end - start, 1))
            )
    return [shingles.view(np.int64) for shingles in sets]


def fingerprint(shingles: np.ndarray) -> bytes:
    """Return a 128-bit hash of a sorted shingle set."""
    return hashlib.sha256(shingles.tobytes()).digest()[:16]


def outline(batch: TextBatch, similarity: SimilarityConfig) -> dict[str, Sequence]:
    """Return each set's size, fingerprint and extended prefix in hash order.

    A set has no matches if more than ``private_limit`` shingles of that prefix appear in no
    other set's prefix.
    """
    sets = build_shingle_sets(batch, similarity.shingle_words)
    prefixes, limits = [], []
    for shingles in sets:
        size = len(shingles)
        length = similarity.prefix_length(size) + similarity.screen_overlap(size) - 1
        min_match_size = similarity.least_overlap(size)
        prefixes.append(shingles[:length])
        limits.append(length - similarity.screen_overlap(min_match_size))
    return {
        "n_shingles": [len(shingles) for shingles in sets],
        "fingerprint": [fingerprint(shingles) for shingles in sets],
        "private_limit": limits,
        "prefix": list_column(prefixes),
    }


def whole_sets(batch: TextBatch, similarity: SimilarityConfig) -> dict[str, Sequence]:
    """Return each text's full shingle set and its fingerprint."""
    sets = build_shingle_sets(batch, similarity.shingle_words)
    return {"fingerprint": list(map(fingerprint, sets)), "shingles": list_column(sets)}


class Tile:
    """Shingle sets from one block or a pair of blocks, compared in a single task."""

    def __init__(self, rows: pa.Table, similarity: SimilarityConfig):
        rows = rows.sort_by("set_id")
        self.similarity = similarity
        self.ids = rows["set_id"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        self.blocks = rows["block"].to_numpy()
        self.within_block = rows["low_block"][0] == rows["high_block"][0]
        self.rare_prefixes = flatten_list_array(rows["rare_prefix"])
        self.shingles, self.offsets = flatten_list_array(rows["shingles"])
        self.sizes = np.diff(self.offsets)

    def candidates(self) -> np.ndarray:
        """Return an upper-triangular mask of pairs passing the size and all prefix filters."""
        smaller = np.minimum.outer(self.sizes, self.sizes)
        larger = np.maximum.outer(self.sizes, self.sizes)
        mask = np.triu(100 * smaller >= self.similarity.percent * larger, 1)
        if not self.within_block:
            mask &= np.not_equal.outer(self.blocks, self.blocks)
        for prefixes in self._prefixes():
            if not mask.any():
                break
            mask &= _pairwise_intersects(*prefixes)
        return mask

    def _prefixes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield self.rare_prefixes
        lengths = self.similarity.prefix_length(self.sizes)
        sort_keys = self.shingles.view(np.uint64)
        for _ in range(self.similarity.random_orders):
            sort_keys = mix64(sort_keys)
            prefixes = [
                np.sort(sort_keys[start:end])[:length]
                for start, end, length in zip(self.offsets, self.offsets[1:], lengths)
            ]
            yield np.concatenate(prefixes), lengths_to_offsets(lengths)

    def links(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (row, matching later rows, similarities) for each row that has such matches."""
        candidates = self.candidates()
        if not candidates.any():
            return
        vocabulary, codes = np.unique(self.shingles, return_inverse=True)
        sets = np.split(codes, self.offsets[1:-1])
        in_current_set = np.zeros(len(vocabulary), bool)
        for row in np.flatnonzero(candidates.any(axis=1)):
            others = np.flatnonzero(candidates[row])
            in_current_set[sets[row]] = True
            hits = in_current_set[np.concatenate([sets[other] for other in others])]
            in_current_set[sets[row]] = False
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(self.sizes[others])[:-1], dtype=np.int64
            )
            union = self.sizes[row] + self.sizes[others] - overlap
            is_match = 100 * overlap >= self.similarity.percent * union
            if is_match.any():
                yield row, others[is_match], (overlap / union)[is_match]

    def forest(self) -> pa.Table:
        """Return each matched set's root and its number of matching documents in this tile.

        The root is the smallest id in the set's tile-local connected component.
        """
        roots = self.ids.copy()
        match_counts = np.zeros(len(roots), np.int64)
        for row, matches, _ in self.links():
            match_counts[row] += self.copies[matches].sum()
            match_counts[matches] += self.copies[row]
            roots_to_merge = np.append(roots[matches], roots[row])
            if roots_to_merge.min() != roots_to_merge.max():
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        matched = match_counts > 0
        return pa.table(
            {
                "set_id": self.ids[matched],
                "root": roots[matched],
                "partners": match_counts[matched],
            }
        )

    def pairs(self) -> pa.Table:
        """Return every matching pair and its Jaccard similarity, with the smaller id first."""
        left = [self.ids[:0]]
        right = [self.ids[:0]]
        jaccard = [np.zeros(0)]
        for row, matches, similarities in self.links():
            left.append(np.full(len(matches), self.ids[row]))
            right.append(self.ids[matches])
            jaccard.append(similarities)
        columns = [np.concatenate(parts) for parts in (left, right, jaccard)]
        return pa.table(columns, ["left_id", "right_id", "jaccard"])


def _pairwise_intersects(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a boolean matrix of which segments intersect. The diagonal is not meaningful."""
    num_segments = len(offsets) - 1
    _, codes, frequencies = np.unique(elements, return_inverse=True, return_counts=True)
    is_shared = frequencies > 1
    mask = is_shared[codes]
    rows = offsets_to_segment_ids(offsets)[mask]
    columns = (np.cumsum(is_shared) - 1)[codes[mask]]
    width = int(is_shared.sum())
    intersects = np.zeros((num_segments, num_segments), bool)
    for start in range(0, width, _COLUMNS_PER_BATCH):
        in_batch = (columns >= start) & (columns < start + _COLUMNS_PER_BATCH)
        incidence = np.zeros(
            (num_segments, min(_COLUMNS_PER_BATCH, width - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersects |= incidence @ incidence.T > 0
    return intersects
