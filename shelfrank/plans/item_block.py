"""Per-task scoring for ``BlockSearch``: multiply a block of queries by a block of items.

Short posting lists are scanned in full. Long ones, such as a best seller's, are truncated to their
highest-scoring entries (the head), and candidate scores are completed by lookups in the full list.
A query scans deeper while an unseen item could still enter its top k.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from shelfrank.functions.arrays import (
    find_sorted_indices,
    known,
    top_k_per_group,
    to_sort_keys,
    find_runs,
    split_by_cost,
    spans,
    stable_argsort,
    get_start_offsets,
    sum_by_key,
)
from shelfrank.plans.packed import to_numpy_arrays

_FIRST_DEPTH, _DEPTH_GROWTH = 16, 4
# A posting list is truncated only if its length exceeds this multiple of the scan depth.
_MIN_HEADS = 4
_ENTRY_BATCH_SIZE = 250_000
# List entries that agree to this many significant digits differ only by floating point noise.
_SIGNIFICANT_DIGITS = 13
# Relative tolerance for comparisons against rounded scores.
_ROUNDING_MARGIN = 2e-8


class ItemBlock:
    """An inverted index with ``items`` sorted by ``place``, ``lists`` by key and ``entries`` by list and item."""

    def __init__(
        self,
        items: pa.Table,
        lists: pa.Table,
        entries: pa.Table,
        shelves: int,
        digits: int | None,
    ):
        self.ids = items["item"]
        self.shelves = shelves
        self.digits = digits
        self.place, self.boost, self.tie = to_numpy_arrays(
            items, "place", "boost", "tie"
        )
        self.keys, self.sizes = to_numpy_arrays(lists, "key", "size")
        self.item, self.value = to_numpy_arrays(entries, "item", "value")
        self.starts = get_start_offsets(self.sizes)
        self.width = len(items)
        self.owner = np.repeat(np.arange(len(lists)), self.sizes)
        self.gain = known(self.value * self.boost[self.item])
        self.highest, self.lowest = np.zeros((2, len(lists)))
        np.maximum.at(self.highest, self.owner, self.gain)
        np.minimum.at(self.lowest, self.owner, self.gain)

    def best(self, probes: pa.Table, limits: pa.Table) -> pa.Table:
        """Return (query, item, dot, boost) for each query's top-k items that score at least its ``floor``."""
        query, key, coefficient = to_numpy_arrays(probes, "query", "key", "coefficient")
        k, min_score = to_numpy_arrays(limits, "length", "floor")
        in_block = np.flatnonzero(
            (key >= self.place[0] * self.shelves)
            & (key < (self.place[-1] + 1) * self.shelves)
        )
        source_item = find_sorted_indices(self.place, key[in_block] // self.shelves)
        excluded_codes = np.sort(
            (query[in_block] * self.width + source_item)[source_item >= 0]
        )
        list_idx = find_sorted_indices(self.keys, key)
        query, list_idx, coefficient = (
            column[list_idx >= 0] for column in (query, list_idx, coefficient)
        )
        is_active = np.bincount(
            query, self._most(list_idx, coefficient), len(min_score)
        ) >= _relax_threshold(min_score)

        results = [(query[:0], list_idx[:0], np.empty(0))]
        depth = _FIRST_DEPTH
        while len(pending := np.flatnonzero(is_active[query])):
            pending = pending[stable_argsort(query[pending])]
            query, list_idx, coefficient = (
                query[pending],
                list_idx[pending],
                coefficient[pending],
            )
            (starts, counts), size = find_runs(query), self.sizes[list_idx]
            truncate = size > _MIN_HEADS * depth
            full_cost = np.add.reduceat(size, starts)
            head_cost = np.add.reduceat(np.where(truncate, depth, size), starts) * (
                1 + np.add.reduceat(truncate, starts)
            )
            truncate &= np.repeat(head_cost < full_cost, counts)
            for batch in split_by_cost(
                np.minimum(head_cost, full_cost), _ENTRY_BATCH_SIZE
            ):
                query_ids, rows = query[starts[batch]], spans(
                    starts[batch], counts[batch]
                )
                batch_probes = (
                    np.repeat(np.arange(len(query_ids)), counts[batch]),
                    list_idx[rows],
                    coefficient[rows],
                )
                full, truncated = (
                    [column[mask] for column in batch_probes]
                    for mask in (~truncate[rows], truncate[rows])
                )
                query_idx, item, dot = self._dots(
                    full, truncated, depth, len(query_ids)
                )

                eligible = np.flatnonzero(
                    ~(
                        dot * self.boost[item]
                        < _relax_threshold(min_score[query_ids])[query_idx]
                    )
                )
                eligible = eligible[
                    find_sorted_indices(
                        excluded_codes,
                        query_ids[query_idx[eligible]] * self.width + item[eligible],
                    )
                    < 0
                ]
                query_idx = query_idx[eligible]
                item = item[eligible]
                dot = dot[eligible]
                score = to_sort_keys(dot * self.boost[item], self.digits)
                threshold = min_score[query_ids]
                top_idx, rank = top_k_per_group(
                    query_idx, score, self.tie[item], k[query_ids]
                )
                meets_threshold = score[top_idx] >= threshold[query_idx[top_idx]]
                kth_idx = top_idx[
                    meets_threshold & (rank == k[query_ids][query_idx[top_idx]])
                ]
                kth_tie = np.full(len(query_ids), np.inf)
                threshold[query_idx[kth_idx]], kth_tie[query_idx[kth_idx]] = (
                    score[kth_idx],
                    self.tie[item[kth_idx]],
                )

                is_active[query_ids] = self._rivalled(
                    truncated, depth, threshold, kth_tie
                )
                top_idx = top_idx[
                    meets_threshold & ~is_active[query_ids[query_idx[top_idx]]]
                ]
                results.append(
                    (query_ids[query_idx[top_idx]], item[top_idx], dot[top_idx])
                )
            depth *= _DEPTH_GROWTH
        query, item, dot = map(np.concatenate, zip(*results))
        return pa.table(
            {
                "query": query,
                "item": self.ids.take(item),
                "dot": dot,
                "boost": self.boost[item],
            }
        )

    def _most(self, list_idx: np.ndarray, coefficient: np.ndarray) -> np.ndarray:
        """Return an upper bound on each probe's contribution to any score."""
        return known(
            np.maximum(
                coefficient * self.highest[list_idx],
                coefficient * self.lowest[list_idx],
            )
        )

    @cached_property
    def _codes(self) -> np.ndarray:
        return self.owner * self.width + self.item

    @cached_property
    def _by_gain(self) -> tuple[np.ndarray, np.ndarray]:
        """Entry indices of each long list by descending gain, and each entry's gap to the next lower gain or to 0."""
        long_entries = np.flatnonzero(
            (self.sizes > _MIN_HEADS * _FIRST_DEPTH)[self.owner]
        )
        list_idx = self.owner[long_entries]
        gain_key = to_sort_keys(self.gain[long_entries], _SIGNIFICANT_DIGITS)
        order = np.lexsort((self.tie[self.item[long_entries]], -gain_key, list_idx))
        gain = self.gain[long_entries[order]].clip(0)
        starts, sizes = find_runs(gain_key[order])
        next_run = np.repeat(starts + sizes, sizes)
        next_gain = np.where(
            np.append(list_idx, -1)[next_run] == list_idx,
            np.append(gain, 0.0)[next_run],
            0.0,
        )
        entry_idx = np.zeros(len(self.item), np.intp)
        gap = np.zeros(len(self.item))
        entry_idx[long_entries], gap[long_entries] = (
            long_entries[order],
            gain - next_gain,
        )
        return entry_idx, gap

    def _dots(
        self,
        full: list[np.ndarray],
        truncated: list[np.ndarray],
        depth: int,
        num_queries: int,
    ) -> tuple[np.ndarray, ...]:
        """Return query, item and exact dot product for items in ``full`` lists or the heads of ``truncated`` ones."""
        query, list_idx, coefficient = full
        size = self.sizes[list_idx]
        entry_idx = spans(self.starts[list_idx], size)
        codes = np.repeat(query * self.width, size) + self.item[entry_idx]
        terms = np.repeat(coefficient, size) * self.value[entry_idx]
        query, list_idx, coefficient = truncated
        if len(query):
            head_entries = self._by_gain[0][
                self.starts[list_idx][:, None] + np.arange(depth)
            ]
            num_truncated = np.bincount(query, minlength=num_queries)
            head_codes = query[:, None] * self.width + self.item[head_entries]
            candidates = np.sort(
                np.append(codes[num_truncated[codes // self.width] > 0], head_codes)
            )
            candidates = candidates[find_runs(candidates)[0]]
            query_idx = candidates // self.width
            probe_idx = spans(
                get_start_offsets(num_truncated)[query_idx], num_truncated[query_idx]
            )
            candidates = np.repeat(candidates, num_truncated[query_idx])
            entry_idx = find_sorted_indices(
                self._codes, list_idx[probe_idx] * self.width + candidates % self.width
            )
            codes = np.append(codes, candidates[entry_idx >= 0])
            terms = np.append(
                terms, (coefficient[probe_idx] * self.value[entry_idx])[entry_idx >= 0]
            )
        codes, dot = sum_by_key(codes, terms)
        return *np.divmod(codes, self.width), dot

    def _rivalled(
        self,
        truncated: list[np.ndarray],
        depth: int,
        threshold: np.ndarray,
        kth_tie: np.ndarray,
    ) -> np.ndarray:
        """Return whether an unseen item could outrank each query's k-th result, which scores ``threshold``.

        An unseen item either ties with the first unread entry of every truncated list, and then
        cannot precede any of them in the tie-break, or trails one by at least that list's gain gap.
        """
        query, list_idx, coefficient = truncated
        has_truncated = np.bincount(query, minlength=len(threshold)) > 0
        if not len(query):
            return has_truncated
        entry_idx, gap = (
            column[self.starts[list_idx] + depth] for column in self._by_gain
        )
        probe_bound = np.where(
            coefficient > 0,
            coefficient * self.gain[entry_idx].clip(0),
            self._most(list_idx, coefficient),
        )
        tail_bound = np.bincount(query, probe_bound, len(threshold))
        contributes = probe_bound > 0
        min_gap = np.full(len(threshold), np.inf)
        unread_tie = np.full(len(threshold), -1)
        np.minimum.at(
            min_gap, query[contributes], (coefficient * gap)[contributes].clip(0)
        )
        np.maximum.at(
            unread_tie, query[contributes], self.tie[self.item[entry_idx[contributes]]]
        )
        upper_bound = to_sort_keys(tail_bound, self.digits)
        next_bound = to_sort_keys(tail_bound - min_gap, self.digits)
        return has_truncated & (
            (upper_bound > threshold)
            | (next_bound >= threshold)
            | ((upper_bound == threshold) & (unread_tie <= kth_tie))
        )


def _relax_threshold(threshold: np.ndarray) -> np.ndarray:
    return threshold - abs(threshold) * _ROUNDING_MARGIN
