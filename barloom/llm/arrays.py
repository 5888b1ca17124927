"""NumPy helpers for the ragged arrays and hashes that tasks work on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# An odd multiplier for polynomial hashes modulo 2**64: the golden ratio's fraction.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into unsigned 64-bit hashes, with the SplitMix64 finaliser."""
    hashes = values.astype(np.uint64) + HASH_MULTIPLIER
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


def hash_ngrams(symbols: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive symbols, by the run's start."""
    count = max(len(symbols) - length + 1, 0)
    hashes = np.full(count, length, np.uint64)
    for step in range(length):
        hashes *= HASH_MULTIPLIER
        hashes += symbols[step : step + count]
    return splitmix64(hashes)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive lists starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of some consecutive lists, the number of its list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each of the consecutive lists that make up ``values``; 0 for an empty one."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    filled = np.diff(offsets) > 0
    totals[filled] = np.add.reduceat(values, offsets[:-1][filled], dtype=totals.dtype)
    return totals


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """The offsets of the runs within which all ``keys`` stay the same."""
    is_start = np.zeros(len(keys[0]) + 1, bool)
    is_start[[0, -1]] = True
    for key in keys:
        is_start[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and the offsets of an Arrow column of lists. A null list is empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """The inverse of :func:`from_lists`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
