"""A segment tree over a document's pre-tokens, where each node stores its subtree's character and token counts."""

import numpy as np


def group_pieces(prefix_sums: np.ndarray, n_leaves: int) -> np.ndarray:
    """Group pre-tokens evenly into ``n_leaves`` leaves, given the prefix sums of their (character, token) counts."""
    bounds = prefix_sums[np.arange(n_leaves + 1) * (len(prefix_sums) - 1) // n_leaves]
    return bounds[1:] - bounds[:-1]


class CountTree:
    """Array-backed segment tree rooted at node 1. Node ``n`` has children ``2n`` and ``2n + 1``; leaves may be empty."""

    def __init__(self, sums: np.ndarray):
        self._sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> "CountTree":
        width = 1 << (len(leaves) - 1).bit_length()
        tree = cls(np.zeros((2 * width, 2), "<i4"))
        tree._store(0, leaves)
        return tree

    @classmethod
    def from_bytes(cls, packed: bytes) -> "CountTree":
        return cls(np.frombuffer(packed, "<i4").reshape(-1, 2).copy())

    def to_bytes(self) -> bytes:
        return self._sums.tobytes()

    @property
    def tokens(self) -> int:
        return self._sums.item(1, 1)

    @property
    def _width(self) -> int:
        return len(self._sums) // 2

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the index and start and stop character offsets of the leaf at ``position``, clamped to the text."""
        position = max(0, min(position, self._sums.item(1, 0) - 1))
        node, start = 1, 0
        while node < self._width:
            node *= 2
            if position >= start + self._sums.item(node, 0):
                start += self._sums.item(node, 0)
                node += 1
        return node - self._width, start, start + self._sums.item(node, 0)

    def replace(self, start: int, stop: int, leaves: np.ndarray) -> None:
        """Replace the leaf range ``[start, stop)`` with ``leaves``, rebuilding the tree to fit if the count differs."""
        if len(leaves) == stop - start:
            self._store(start, leaves)
        else:
            old_leaves = self._sums[self._width :]
            spliced = np.concatenate([old_leaves[:start], leaves, old_leaves[stop:]])
            self._sums = CountTree.over(spliced[spliced[:, 0] > 0])._sums

    def _store(self, start: int, leaves: np.ndarray) -> None:
        """Write the leaves and recompute only their ancestors' sums."""
        low = self._width + start
        high = self._width + start + len(leaves)
        self._sums[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            self._sums[low:high] = (
                self._sums[2 * low : 2 * high : 2]
                + self._sums[2 * low + 1 : 2 * high : 2]
            )
