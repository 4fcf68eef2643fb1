"""NumPy array helpers for processing a single block. NaN represents null."""

from __future__ import annotations

from itertools import pairwise

import numpy as np


def get_start_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    return np.repeat(starts - get_start_offsets(sizes), sizes) + np.arange(sizes.sum())


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])
    return starts, np.diff(starts, append=len(values))


def split_by_cost(costs: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices that each cost less than ``limit``, excluding their last element."""
    starts, _ = find_runs(get_start_offsets(costs) // limit)
    return [slice(*bounds) for bounds in pairwise([*starts, len(costs)])]


def find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def known(values: np.ndarray) -> np.ndarray:
    return np.where(np.isnan(values), 0.0, values)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort`` of integers. Packs each index into the low bits, as a plain sort is far faster."""
    order = indices = np.arange(len(keys))
    if not len(keys):
        return order
    min_key = int(keys.min())
    index_bits = len(keys).bit_length()
    offset_keys = keys.astype(np.int64) - min_key
    digit_bits = 63 - index_bits
    for shift in range(0, (int(keys.max()) - min_key).bit_length(), digit_bits):
        digits = (offset_keys[order] >> shift) & ((1 << digit_bits) - 1)
        order = order[
            np.sort((digits << index_bits) | indices) & ((1 << index_bits) - 1)
        ]
    return order


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and their sums. Nulls are ignored; an all-null group sums to null."""
    order = stable_argsort(keys)
    keys, values = keys[order], values[order]
    starts, sizes = find_runs(keys)
    group_ids = np.repeat(np.arange(len(starts)), sizes)
    is_null = np.isnan(values)
    all_null = np.bincount(group_ids[is_null], minlength=len(starts)) == sizes
    return keys[starts], np.where(
        all_null, np.nan, np.bincount(group_ids, known(values))
    )


def to_sort_keys(values: np.ndarray, digits: int | None) -> np.ndarray:
    """Return sort keys, rounded to ``digits`` significant digits if given. Nulls sort lowest."""
    if digits is not None:
        with np.errstate(all="ignore"):
            scale = 10.0 ** (digits - 1 - np.floor(np.log10(abs(values))))
            rounded = np.rint(values * scale) / scale
        values = np.where(np.isnan(rounded), values, rounded)
    return np.where(np.isnan(values), -np.inf, values)


def running_min(values: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return each group's cumulative minimum, preserving nulls. Rows must be consecutive from position 1."""
    minima, stride = values.copy(), 1
    while len(indices := np.flatnonzero(positions > stride)):
        minima[indices] = np.fmin(minima[indices], minima[indices - stride])
        stride *= 2
    return np.where(np.isnan(values), np.nan, minima)


def top_k_per_group(
    group_ids: np.ndarray, scores: np.ndarray, tie_break: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and 1-based positions of the top ``limits[g]`` rows per group, by score, then lowest tie-break."""
    order = np.lexsort((tie_break, -scores, group_ids))
    positions = np.arange(1, len(order) + 1) - np.repeat(*find_runs(group_ids[order]))
    in_top_k = positions <= limits[group_ids[order]]
    return order[in_top_k], positions[in_top_k]
