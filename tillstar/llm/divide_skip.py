"""T-occurrence search over the inverted index of a block of sets, using DivideSkip (Li, Lu and Lu, 2008).

A set that shares at least T elements with a query appears in at least T of the query's posting lists. The L
longest lists are excluded from the merge. The short lists are merged with a heap, skipping ids that cannot appear
in T - L of them, and each remaining candidate is looked up in the long lists by binary search.
"""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

from tillstar.llm.ragged import Ragged, run_start_mask

# The paper's coefficient for the number of long lists: L = T / (mu * log M + 1), where M is the maximum list length.
_MU = 0.0085


class InvertedIndex:
    """Maps each element to a sorted posting list of the ids of the sets that contain it."""

    def __init__(self, sets: Ragged):
        self.sizes = sets.lengths
        order = np.argsort(sets.values, kind="stable")
        is_list_start = run_start_mask(sets.values[order])
        set_ids = sets.owners()
        self._lists = Ragged(
            set_ids[order], np.append(np.flatnonzero(is_list_start), len(order))
        )
        self._lengths = self._lists.lengths
        list_ids = np.cumsum(is_list_start) - 1
        # Flatten all posting lists into one sorted array so a single call can probe many of them.
        self._entries = list_ids * len(sets) + self._lists.values

        element_list_ids = np.empty_like(list_ids)
        element_list_ids[order] = list_ids
        shared_idx = np.flatnonzero(self._lengths[element_list_ids] > 1)
        self._shared_lists = Ragged.of_owners(
            element_list_ids[shared_idx], set_ids[shared_idx], len(sets)
        )
        self._n_shared = self._shared_lists.lengths

    def similar_before(
        self, query: int, threshold_pct: int, candidate_mask: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield (set id, overlap) for earlier sets with Jaccard similarity to ``query`` of at least ``threshold_pct``.

        Only sets flagged in ``candidate_mask`` are considered. The caller may clear flags during iteration.
        """
        min_overlap = -(
            -threshold_pct
            * (self.sizes[:query] + self.sizes[query])
            // (100 + threshold_pct)
        )
        is_candidate = np.frombuffer(candidate_mask, bool)
        is_candidate &= min_overlap <= np.minimum(
            self._n_shared[:query], self._n_shared[query]
        )
        if not is_candidate.any():
            return
        min_count = int(min_overlap[is_candidate].min())
        list_ids = self._shared_lists[query]
        list_ids = list_ids[np.argsort(self._lengths[list_ids], kind="stable")]
        n_long = min(
            min_count - 1,
            int(min_count / (_MU * log2(self._lengths[list_ids[-1]]) + 1)),
        )
        short_lists, long_lists = np.split(list_ids, [len(list_ids) - n_long])
        bounds = zip(
            self._lists.offsets[short_lists].tolist(),
            self._lists.offsets[short_lists + 1].tolist(),
        )
        for candidate, count in merge_skip(
            memoryview(self._lists.values), bounds, min_count - n_long, candidate_mask
        ):
            if count + n_long >= min_overlap[candidate]:
                probes = long_lists * len(self.sizes) + candidate
                count += np.count_nonzero(
                    self._entries.take(self._entries.searchsorted(probes), mode="clip")
                    == probes
                )
                if count >= min_overlap[candidate]:
                    yield candidate, int(count)


def merge_skip(
    entries: Sequence[int],
    bounds: Iterator[tuple[int, int]],
    min_count: int,
    candidate_mask: bytearray,
) -> Iterator[tuple[int, int]]:
    """Yield (id, count) for candidates found in at least ``min_count`` of the sorted lists ``entries[start:end]``."""
    heap = [(entries[start], start, end) for start, end in bounds]
    heapify(heap)
    while len(heap) >= min_count:
        popped = [heappop(heap) for _ in range(min_count - 1)]
        # Ids smaller than the top of the heap can appear only in the popped lists, so they can be skipped.
        target = candidate_mask.find(1, heap[0][0])
        if target < 0:
            return
        while heap and heap[0][0] <= target:
            popped.append(heappop(heap))
        count = 0
        for _, cursor, end in popped:
            cursor = bisect_left(entries, target, cursor, end)
            if cursor < end and entries[cursor] == target:
                count, cursor = count + 1, cursor + 1
            if cursor < end:
                heappush(heap, (entries[cursor], cursor, end))
        if count >= min_count:
            yield target, count


def all_links(sets: Ragged, threshold_pct: int) -> Iterator[tuple[int, int, int]]:
    """Yield every pair of similar sets as (smaller id, larger id, overlap)."""
    index = InvertedIndex(sets)
    for query in range(1, len(sets)):
        for match_id, overlap in index.similar_before(
            query, threshold_pct, bytearray([1]) * query
        ):
            yield match_id, query, overlap


def find_component_roots(
    sets: Ragged, threshold_pct: int, n_connected: int = 1
) -> np.ndarray:
    """Return the smallest id in each set's connected component, treating the first ``n_connected`` as connected.

    A query skips sets already in its component, so a group of near-duplicates costs about one probe per set.
    """
    index = InvertedIndex(sets)
    roots = np.arange(len(sets))
    roots[:n_connected] = 0
    for query in range(max(n_connected, 1), len(sets)):
        candidate_mask = bytearray([1]) * query
        for match_id, _ in index.similar_before(query, threshold_pct, candidate_mask):
            in_component = (roots == roots[query]) | (roots == roots[match_id])
            roots[in_component] = min(roots[query], roots[match_id])
            np.frombuffer(candidate_mask, bool)[in_component[:query]] = False
    return roots
