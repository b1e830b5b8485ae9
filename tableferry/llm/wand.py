"""Batched threshold retrieval from an inverted index using block-max WAND (Ding and Suel, 2011)."""

from collections.abc import Iterator

import numpy as np

POSTINGS_PER_BLOCK = 8


class InvertedIndex:
    """Concatenated posting lists, each terminated by a zero-weight sentinel past the last entry.

    A cursor is the rank of its posting among all postings ordered by entry, so sorting a query's cursors as
    integers gives the order WAND requires.
    """

    def __init__(self, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray):
        """Build the index. Term and entry ids must be contiguous from 0, with one positive weight per pair."""
        term_count = terms.max() + 1
        self._end = entries.max() + 1
        keys = np.concatenate(
            [self._key(terms, entries), self._key(np.arange(term_count), self._end)]
        )
        order = keys.argsort()
        self._keys = keys[order]
        self._terms, self._entries = np.divmod(self._keys, self._end + 1)
        self._weights = np.concatenate([weights, np.zeros(term_count)])[order]

        list_starts = self._seek(np.arange(term_count), 0)
        is_block_start = (
            np.arange(len(keys)) - list_starts[self._terms]
        ) % POSTINGS_PER_BLOCK == 0
        is_block_start |= self._entries == self._end
        block_starts = np.flatnonzero(is_block_start)
        block_ids = is_block_start.cumsum() - 1
        self._block_max = np.maximum.reduceat(self._weights, block_starts)[block_ids]
        self._block_last = np.maximum.reduceat(self._entries, block_starts)[block_ids]

        suffix_max, stride = self._weights.copy(), 1
        while (same_list := self._terms[:-stride] == self._terms[stride:]).any():
            suffix_max[:-stride] = np.maximum(
                suffix_max[:-stride], suffix_max[stride:] * same_list
            )
            stride *= 2
        self._posting_at = self._entries.argsort(kind="stable")
        self._exhausted = len(terms)
        self._cursor_of = np.minimum(
            self._posting_at.argsort(), self._exhausted
        ).astype(np.int32)
        self._bound_at, self._entry_at = (
            suffix_max[self._posting_at],
            self._entries[self._posting_at],
        )
        self._cursor_after = np.searchsorted(
            self._entry_at, np.arange(self._end), "right"
        ).astype(np.int32)
        self._first_cursor = np.append(
            self._cursor_of[list_starts], np.int32(self._exhausted)
        )

    def search(
        self, queries: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every (query, entry, score) with a score of at least ``threshold``, which must be positive.

        ``queries`` has one row of term ids per query, padded with -1. Duplicate terms count once.
        """
        cursors = np.sort(
            self._first_cursor[np.pad(queries, ((0, 0), (0, 1)), constant_values=-1)]
        )
        cursors[:, 1:][cursors[:, 1:] == cursors[:, :-1]] = self._exhausted
        query_ids = np.arange(len(queries))
        while len(query_ids):
            cursors.sort()
            cursors = cursors[:, : (cursors.min(axis=0) < self._exhausted).sum() + 1]
            # No entry before the pivot can reach the threshold, even with each list's maximum remaining weight.
            meets_threshold = self._bound_at.take(cursors).cumsum(axis=1) >= threshold
            active = meets_threshold[:, -1]
            query_ids = query_ids[active]
            cursors = cursors[active]
            pivot_column = meets_threshold.argmax(axis=1)[active]
            if len(query_ids):
                pivots = self._entry_at[
                    cursors[np.arange(len(query_ids)), pivot_column]
                ]
                scores = self._score_and_advance(cursors, pivots, threshold)
                is_match = scores >= threshold
                yield from zip(
                    query_ids[is_match].tolist(),
                    pivots[is_match].tolist(),
                    scores[is_match].tolist(),
                )

    def _score_and_advance(
        self, cursors: np.ndarray, pivots: np.ndarray, threshold: float
    ) -> np.ndarray:
        """Score each pivot and advance the cursors past it, skipping blocks whose maxima sum below the threshold."""
        at_or_before_pivot = cursors < self._cursor_after[pivots, None]
        counts = at_or_before_pivot.argmin(axis=1)
        query_offsets = counts.cumsum() - counts
        cursor_pivots = pivots.repeat(counts)
        postings = self._advance(
            self._posting_at.take(cursors[at_or_before_pivot]), cursor_pivots
        )
        is_candidate = (
            np.add.reduceat(self._block_max[postings], query_offsets) >= threshold
        )
        on_pivot = self._entries[postings] == cursor_pivots
        scores = np.add.reduceat(self._weights[postings] * on_pivot, query_offsets)

        next_list_entries = self._entry_at[cursors[np.arange(len(pivots)), counts]]
        skip_targets = np.minimum(
            np.minimum.reduceat(self._block_last[postings], query_offsets) + 1,
            next_list_entries,
        )
        targets = np.where(is_candidate, pivots + 1, skip_targets).repeat(counts)
        cursors[at_or_before_pivot] = self._cursor_of[
            self._advance(postings + on_pivot, targets)
        ]
        return scores

    def _advance(self, postings: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the first posting at or after the target in each list.

        Try a single step first, which is usually enough and avoids a binary search.
        """
        postings = postings + (self._entries[postings] < targets)
        needs_seek = np.flatnonzero(self._entries[postings] < targets)
        postings[needs_seek] = self._seek(
            self._terms[postings[needs_seek]], targets[needs_seek]
        )
        return postings

    def _seek(self, terms: np.ndarray, entries: np.ndarray | int) -> np.ndarray:
        return np.searchsorted(self._keys, self._key(terms, entries))

    def _key(self, terms: np.ndarray, entries: np.ndarray | int) -> np.ndarray:
        return terms.astype(np.int64) * (self._end + 1) + entries
