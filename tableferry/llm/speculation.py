"""Vectorized byte-pair encoding (BPE) that tokenizes words speculatively and then verifies the result.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is unchanged when re-encoded in
isolation (Berglund and van der Merwe, 2023). The encoder proposes tokens by greedy longest match, validates all
adjacent pairs at once, and falls back to standard BPE merging only for words with an invalid pair.

Words are concatenated. The working array has one entry per byte: the token that starts there, or ``_INSIDE``.
"""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

_INSIDE = -1
# Vectorized merging takes one pass per merge, so its quadratic cost is too high for longer words.
_MAX_SHORT_WORD_LENGTH = 64


class SpeculativeEncoder:
    def __init__(self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]):
        """``merges`` must be in rank order, and each must create a new token from bytes or earlier tokens."""
        merge_rules = [
            (ids[left], ids[right], ids[left + right]) for left, right in merges
        ]
        left_ids, right_ids, self._merged = (
            np.array(merge_rules, np.int64).reshape(-1, 3).T
        )
        self._size = max(ids.values()) + 1
        self._never = len(merges)
        self._byte_tokens = np.array([ids[bytes([byte])] for byte in range(256)])
        self._lengths = np.zeros(self._size, np.int64)
        self._lengths[list(ids.values())] = list(map(len, ids))

        self._pairs = pd.Index(left_ids * self._size + right_ids)
        self._rank_of_pair = {
            (left, right): rank for rank, (left, right, _) in enumerate(merge_rules)
        }
        ranks = np.arange(len(merges))
        self._made_at, self._left_part, self._right_part = np.full((3, self._size), -1)
        self._made_at[self._merged] = ranks
        self._left_part[self._merged], self._right_part[self._merged] = (
            left_ids,
            right_ids,
        )
        max_part_ranks = np.maximum(self._made_at[left_ids], self._made_at[right_ids])
        if (self._made_at[self._merged] != ranks).any() or (
            max_part_ranks >= ranks
        ).any():
            raise ValueError(
                "every token must come from one merge, which follows those of its parts"
            )

        is_reachable = self._encodes_itself(left_ids, right_ids)
        vocab = {
            token: token_id for token, token_id in ids.items() if is_reachable[token_id]
        }
        prefixes = list(
            {
                token[:length]: None
                for token in vocab
                for length in range(2, len(token) + 1)
            }
        )
        nodes = {
            prefix: node
            for node, prefix in enumerate(
                [*(bytes([byte]) for byte in range(256)), *prefixes]
            )
        }
        self._trie_edges = pd.Index(
            np.array(
                [nodes[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes], np.int64
            )
        )
        self._token_at_node = np.array([vocab.get(prefix, _INSIDE) for prefix in nodes])

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode non-empty words. Return the tokens, word offsets into them, and a mask of words that fell back."""
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[offsets] = True
        tokens = self._propose(data, is_word_start)

        starts = np.flatnonzero(tokens != _INSIDE)
        within_word = ~is_word_start[starts[1:]]
        left_starts = starts[:-1][within_word]
        right_starts = starts[1:][within_word]
        invalid_starts = left_starts[
            ~self.compatible(tokens[left_starts], tokens[right_starts])
        ]
        needs_fallback = np.zeros(len(offsets) - 1, bool)
        needs_fallback[np.searchsorted(offsets, invalid_starts, "right") - 1] = True

        lengths = np.diff(offsets)
        is_short = lengths <= _MAX_SHORT_WORD_LENGTH
        tokens = np.where(
            needs_fallback.repeat(lengths), self._byte_tokens[data], tokens
        )
        self._merge_side_by_side(
            tokens,
            np.flatnonzero((needs_fallback & is_short).repeat(lengths)),
            is_word_start,
        )
        for word in np.flatnonzero(needs_fallback & ~is_short):
            tokens[offsets[word] : offsets[word + 1]] = self._merge_by_heap(
                tokens[offsets[word] : offsets[word + 1]].tolist()
            )
        starts = np.flatnonzero(tokens != _INSIDE)
        return tokens[starts], np.searchsorted(starts, offsets), needs_fallback

    def compatible(
        self,
        left_ids: np.ndarray,
        right_ids: np.ndarray,
        rank_limits: np.ndarray | None = None,
    ) -> np.ndarray:
        """Check that no merge crosses each pair's boundary, considering only ranks below ``rank_limits`` if given.

        Merges are undone in reverse order. The two tokens then adjacent to the boundary must not have a merge that
        would have been applied before the one just undone. Merges of equal rank are applied left to right.
        """
        is_compatible = np.ones(len(left_ids), bool)
        pending_pairs = np.arange(len(left_ids))
        limits = (
            np.full(len(left_ids), self._never) if rank_limits is None else rank_limits
        )
        while len(pending_pairs):
            is_valid = self._ranks(left_ids, right_ids) >= limits
            is_compatible[pending_pairs[~is_valid]] = False
            left_ranks = self._made_at[left_ids]
            right_ranks = self._made_at[right_ids]
            left_is_later = left_ranks > right_ranks
            limits = np.where(left_is_later, left_ranks, right_ranks + 1)
            left_ids = np.where(left_is_later, self._right_part[left_ids], left_ids)
            right_ids = np.where(left_is_later, right_ids, self._left_part[right_ids])
            active = np.flatnonzero(is_valid & (limits > 0))
            pending_pairs = pending_pairs[active]
            left_ids = left_ids[active]
            right_ids = right_ids[active]
            limits = limits[active]
        return is_compatible

    def _encodes_itself(
        self, left_ids: np.ndarray, right_ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of reachable tokens. A vocabulary token whose own bytes merge differently is never emitted."""
        is_reachable = np.zeros(self._size, bool)
        is_reachable[self._byte_tokens] = True
        is_compatible = self.compatible(left_ids, right_ids, np.arange(len(left_ids)))
        while (
            frontier := is_compatible
            & is_reachable[left_ids]
            & is_reachable[right_ids]
            & ~is_reachable[self._merged]
        ).any():
            is_reachable[self._merged[frontier]] = True
        return is_reachable

    def _propose(self, data: np.ndarray, is_word_start: np.ndarray) -> np.ndarray:
        """Find the longest trie match at every byte offset at once, then greedily tokenize each word from its start."""
        longest_match = self._byte_tokens[data]
        starts = np.arange(len(data))
        nodes = data.astype(np.int64)
        depth = 0
        while len(starts):
            depth += 1
            active = np.flatnonzero(~is_word_start[starts + depth])
            starts = starts[active]
            trie_edges = self._trie_edges.get_indexer(
                nodes[active] * 256 + data[starts + depth]
            )
            active = np.flatnonzero(trie_edges >= 0)
            starts = starts[active]
            nodes = trie_edges[active] + 256
            matches = self._token_at_node[nodes]
            longest_match[starts] = np.where(
                matches == _INSIDE, longest_match[starts], matches
            )

        tokens = np.full(len(data), _INSIDE)
        positions = np.flatnonzero(is_word_start[:-1])
        while len(positions):
            tokens[positions] = longest_match[positions]
            positions = positions + self._lengths[longest_match[positions]]
            positions = positions[~is_word_start[positions]]
        return tokens

    def _merge_side_by_side(
        self, tokens: np.ndarray, positions: np.ndarray, is_word_start: np.ndarray
    ) -> None:
        """Merge the words at ``positions`` in place, one lowest-rank merge per word per pass, until none remain."""
        while len(positions):
            current_tokens = tokens[positions]
            word_starts = np.flatnonzero(is_word_start[positions])
            ranks = self._ranks(current_tokens, np.roll(current_tokens, -1))
            ranks[word_starts - 1] = self._never
            min_ranks, merge_idx = np.divmod(
                np.minimum.reduceat(
                    ranks * len(ranks) + np.arange(len(ranks)), word_starts
                ),
                len(ranks),
            )
            has_merge = min_ranks < self._never
            merge_idx = merge_idx[has_merge]
            tokens[positions[merge_idx]], tokens[positions[merge_idx + 1]] = (
                self._merged[min_ranks[has_merge]],
                _INSIDE,
            )
            is_active = has_merge.repeat(np.diff(word_starts, append=len(positions)))
            is_active[merge_idx + 1] = False
            positions = positions[is_active]

    def _merge_by_heap(self, tokens: list[int]) -> list[int]:
        """Apply BPE merges to one long word using a min-heap, skipping stale entries whose tokens have changed."""
        end = len(tokens)
        tokens.append(_INSIDE)
        next_pos = list(range(1, end + 2))
        prev_pos = list(range(-1, end))

        def get_rank(pos: int) -> int | None:
            return (
                self._rank_of_pair.get((tokens[pos], tokens[next_pos[pos]]))
                if pos >= 0
                else None
            )

        heap = sorted(
            (rank, pos) for pos in range(end) if (rank := get_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                right_pos = next_pos[pos]
                tokens[pos], tokens[right_pos] = int(self._merged[rank]), _INSIDE
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                for neighbour in (prev_pos[pos], pos):
                    if (rank := get_rank(neighbour)) is not None:
                        heapq.heappush(heap, (rank, neighbour))
        return tokens[:end]

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left_ids * self._size + right_ids)
        return np.where(ranks < 0, self._never, ranks)
