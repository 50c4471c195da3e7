"""NumPy helpers for hashing and segmented arrays (flat values plus ``offsets``, as in Arrow)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a fixed pseudorandom permutation of uint64 values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return one hash per sliding window of ``window_size`` consecutive ``hashes``."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = hashes[:num_windows]
    for offset in range(1, window_size):
        combined = combined * GOLDEN_GAMMA + hashes[offset : offset + num_windows]
    return mix64(combined)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def list_column(segments: Sequence[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list column from one or more arrays."""
    offsets = lengths_to_offsets([len(segment) for segment in segments])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.concatenate(segments)
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a column of non-null lists."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )
