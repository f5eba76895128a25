"""Threshold retrieval from an inverted index with block-max WAND (Ding and Suel, 2011).

Retrieval is vectorised over a batch of queries: each step is one array operation over the cursors
of all active queries, so no Python code runs per query.
"""

from typing import NamedTuple, Self

import numpy as np

from vitrine.llm.words import run_start_mask, sorted_distinct

POSTINGS_PER_BLOCK = 16
PREFILTER_BITS = 22
# Prevents floating-point error from pruning an entry whose score equals the threshold.
EPSILON = 1e-9


class InvertedIndex(NamedTuple):
    """Posting lists with per-list and per-block maximum weights.

    Postings are keyed by `list_id * stride + entry`, so all seeks use one sorted array. Each list
    ends with a zero-weight sentinel posting for the nonexistent entry `stride - 1`.
    """

    sieve: np.ndarray
    terms: np.ndarray
    stride: int
    keys: np.ndarray
    weights: np.ndarray
    list_maxima: np.ndarray
    block_ends: np.ndarray
    block_maxima: np.ndarray

    @classmethod
    def build(cls, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray) -> Self:
        """Build an index from parallel arrays of uint64 term hashes, entry IDs and weights."""
        vocabulary, list_ids = np.unique(terms, return_inverse=True)
        stride = int(entries.max(initial=0)) + 2
        keys = np.append(
            list_ids * stride + entries, np.arange(1, len(vocabulary) + 1) * stride - 1
        )
        order = np.argsort(keys)
        keys = keys[order]
        weights = np.append(weights, np.zeros(len(vocabulary)))[order]

        list_starts = np.flatnonzero(run_start_mask(keys // stride))
        offsets = np.arange(len(keys)) - list_starts[keys // stride]
        block_starts = np.flatnonzero(offsets % POSTINGS_PER_BLOCK == 0)
        prefilter = np.zeros(2**PREFILTER_BITS, bool)
        prefilter[vocabulary >> 64 - PREFILTER_BITS] = True
        return cls(
            prefilter,
            vocabulary,
            stride,
            keys,
            weights,
            list_maxima=np.maximum.reduceat(weights, list_starts),
            block_ends=np.maximum.reduceat(keys, block_starts),
            block_maxima=np.maximum.reduceat(weights, block_starts),
        )

    def look_up(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input positions of the terms found in the index and their posting list IDs."""
        positions = np.flatnonzero(self.sieve[terms >> 64 - PREFILTER_BITS])
        list_ids = np.minimum(
            np.searchsorted(self.terms, terms[positions]), len(self.terms) - 1
        )
        is_found = self.terms[list_ids] == terms[positions]
        return positions[is_found], list_ids[is_found]

    def retrieve(
        self, query_ids: np.ndarray, list_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query, entry, score) that meets `threshold`, which must be positive.

        `query_ids` and `list_ids` pair each query with its terms. Duplicate terms count once.
        """
        query_ids, list_ids = np.divmod(
            sorted_distinct(query_ids << 32 | list_ids), 2**32
        )
        cursors = np.searchsorted(self.keys, list_ids * self.stride)
        sentinel, results = self.stride - 1, []
        while len(query_ids):
            order = np.argsort(
                query_ids * self.stride + self.keys[cursors] % self.stride
            )
            query_ids, cursors = query_ids[order], cursors[order]
            list_ids, entries = np.divmod(self.keys[cursors], self.stride)
            query_groups = _Runs(query_ids)

            # No entry before the pivot can reach the threshold, even at each list's maximum weight.
            can_reach_threshold = (
                query_groups.running_sum(self.list_maxima[list_ids])
                >= threshold - EPSILON
            )
            pivots = query_groups.reduce(
                np.minimum, np.where(can_reach_threshold, entries, sentinel)
            )
            at_or_before_pivot = entries <= pivots
            pivot_keys = list_ids * self.stride + pivots
            blocks = np.searchsorted(self.block_ends, pivot_keys)
            block_bounds = query_groups.reduce(
                np.add, self.block_maxima[blocks] * at_or_before_pivot
            )
            is_candidate = (block_bounds >= threshold - EPSILON) & (pivots < sentinel)

            scores = query_groups.reduce(
                np.add, self._weights_at(pivot_keys, is_candidate & at_or_before_pivot)
            )
            hits = query_groups.starts[
                scores[query_groups.starts] >= threshold - EPSILON
            ]
            results += zip(
                *(column[hits].tolist() for column in (query_ids, pivots, scores))
            )

            # If the block maxima sum to less than the threshold, skip to the earliest block end.
            skip_targets = np.where(
                at_or_before_pivot, self.block_ends[blocks] % self.stride + 1, entries
            )
            targets = np.where(
                is_candidate, pivots + 1, query_groups.reduce(np.minimum, skip_targets)
            )
            targets = np.clip(targets, entries, sentinel)
            cursors = np.searchsorted(self.keys, list_ids * self.stride + targets)
            is_active = self.keys[cursors] % self.stride < sentinel
            query_ids, cursors = query_ids[is_active], cursors[is_active]
        return results

    def score(self, list_ids: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Score the given entries against a single query. Duplicate terms count once."""
        keys = np.add.outer(np.unique(list_ids) * self.stride, entries)
        postings = np.searchsorted(self.keys, keys)
        return (self.weights[postings] * (self.keys[postings] == keys)).sum(axis=0)

    def _weights_at(self, keys: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return each key's weight, or zero if it is not in the index or not selected by `mask`."""
        postings = np.searchsorted(self.keys, keys[mask])
        weights = np.zeros(len(keys))
        weights[mask] = self.weights[postings] * (self.keys[postings] == keys[mask])
        return weights


class _Runs:
    """Grouped reductions and running sums over runs of equal keys in a sorted array."""

    def __init__(self, sorted_keys: np.ndarray):
        is_start = run_start_mask(sorted_keys)
        self.starts = np.flatnonzero(is_start)
        self._runs = np.cumsum(is_start) - 1

    def reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        return operation.reduceat(values, self.starts)[self._runs]

    def running_sum(self, values: np.ndarray) -> np.ndarray:
        sums = np.cumsum(values)
        return sums - (sums - values)[self.starts][self._runs]
