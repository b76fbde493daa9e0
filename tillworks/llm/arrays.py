"""Hashing and slicing of NumPy arrays, for use inside tasks."""

import numpy as np

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def hash_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Spread hashes over the indices of a table with ``2 ** bits`` rows."""
    return ((hashes * GOLDEN_RATIO_64) >> (64 - bits)).view(np.int64)


def hash_to_uniform(keys: np.ndarray) -> np.ndarray:
    """A number strictly between 0 and 1 for each key, the same in every task and every retry."""
    return ((mix64(keys) >> 12) + 0.5) / 2.0**52


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` consecutive items, by the position of its first."""
    count = max(len(hashes) - length + 1, 0)
    runs = hashes[:count].copy()
    for step in range(1, length):
        runs *= GOLDEN_RATIO_64
        runs += hashes[step : step + count]
    return mix64(runs)


def segment_starts(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches begins."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The indices of several ranges, one range after the other."""
    return np.repeat(starts - segment_starts(lengths), lengths) + np.arange(
        lengths.sum()
    )


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each item of some consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(lengths)), lengths)


def sum_by_group(groups: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """The sum of the values in each of ``size`` groups, exact for integers."""
    totals = np.zeros(size, values.dtype)
    np.add.at(totals, groups, values)
    return totals


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order. Sorting is much faster here than ``np.unique``."""
    values = np.sort(values)
    return np.delete(values, np.flatnonzero(values[1:] == values[:-1]))


def unique_with_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct hashes, and where each hash is among them.

    Sorting values is much faster than sorting indices. The indices therefore ride along in the
    lowest bits, which leaves a second sort next to nothing to put right.
    """
    flat = hashes.ravel()
    bits = hashes.size.bit_length()
    order = np.sort(flat >> bits << bits | np.arange(flat.size, dtype=np.uint64))
    order = order.view(np.int64) & (2**bits - 1)
    ordered = flat[order]
    if (ordered[1:] < ordered[:-1]).any():
        order = order[np.argsort(ordered, kind="stable")]
        ordered = flat[order]
    is_first = np.ones(flat.size, bool)
    is_first[1:] = ordered[1:] != ordered[:-1]
    places = np.empty(flat.size, np.int64)
    places[order] = np.cumsum(is_first) - 1
    return ordered[is_first], places.reshape(hashes.shape)
