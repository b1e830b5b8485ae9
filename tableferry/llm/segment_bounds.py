"""Top-k inner product search within score bands, using segment statistics to prune candidate pairs.

Over a segment of n components, the inner product of x and y lies within ``n * (mean(x) * mean(y) +/- std(x) * std(y))``.
Shorter segments cost more but give tighter bounds, so each level checks only the pairs that passed the previous one.
"""

import io
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import zstandard

# Arrays with a row per vector: ``id``, ``label``, the integer ``vector``, and ``means_N`` and ``deviations_N`` for each
# segment length N. Anchors also have ``lows`` and ``stops``: band b holds the scores in ``range(lows[b], stops[b])``.
Block = dict[str, np.ndarray]

MAX_SCORE = 1 << 62

_ANCHORS_PER_BATCH = 128
_ROWS_PER_BATCH = 512
_COMPONENTS_PER_GATHER = 1 << 16
# Gathering the operands of one inner product costs about as much as this many products in a matrix multiplication.
_GATHER_COST = 16


def with_summaries(block: Block, segment_lengths: Sequence[int]) -> Block:
    """Add segment means and standard deviations, scaled by sqrt(segment length) so bounds are plain inner products.

    An extra deviation term, proportional to the vector's norm, covers all rounding error in the float32 bounds.
    """
    vectors = block["vector"].astype(np.float64)
    num_vectors, dimension = vectors.shape
    squared_norms = np.square(vectors).sum(axis=1)
    if squared_norms.max(initial=0) >= MAX_SCORE / 2:
        raise OverflowError(
            "these scores would not fit into 64 bits; choose a smaller scale"
        )
    error_margin = np.sqrt(squared_norms * (dimension + 16) * 2.0**-22)
    summaries = {}
    for length in segment_lengths:
        segments = np.pad(vectors, ((0, 0), (0, -dimension % length))).reshape(
            num_vectors, -1, length
        ) * np.sqrt(length)
        summaries[f"means_{length}"] = segments.mean(axis=2).astype(np.float32)
        summaries[f"deviations_{length}"] = np.column_stack(
            [segments.std(axis=2), error_margin]
        ).astype(np.float32)
    return block | summaries


def pack_block(block: Block) -> bytes:
    min_dtype = np.min_scalar_type(-np.abs(block["vector"]).max(initial=0) - 1)
    archive = io.BytesIO()
    np.savez(archive, **block | {"vector": block["vector"].astype(min_dtype)})
    return zstandard.compress(archive.getvalue())


def unpack_blocks(payloads: Iterable[bytes]) -> Block:
    """Deserialize packed blocks and concatenate them into one block sorted by id."""
    blocks = [
        dict(np.load(io.BytesIO(zstandard.decompress(payload)))) for payload in payloads
    ]
    combined = {
        name: np.concatenate([block[name] for block in blocks]) for name in blocks[0]
    }
    order = combined["id"].argsort()
    return {name: array[order] for name, array in combined.items()}


class BandSearch:
    """Finds the top ``count`` same-label or different-label rows per anchor and band, excluding the anchor itself."""

    def __init__(self, count: int, same_label: bool, segment_lengths: Sequence[int]):
        self._count = count
        self._same_label = same_label
        self._segment_lengths = segment_lengths
        self.pairs_by_level = np.zeros(len(segment_lengths) + 1, np.int64)

    def best(self, anchors: Block, candidates: Block) -> np.ndarray:
        """Return (anchor id, band, id, score) rows. Ties go to the smaller id; ``candidates`` must be sorted by id."""
        return np.concatenate(
            [
                self._best_of_few(batch, candidates)
                for batch in _steps(anchors, _ANCHORS_PER_BATCH)
            ]
        )

    def _best_of_few(self, anchors: Block, candidates: Block) -> np.ndarray:
        """Search one anchor batch. Once a band is full, raise its lower bound above its lowest score to prune more."""
        lows = anchors["lows"].copy()
        stops = anchors["stops"]
        num_bands = lows.shape[1]
        top_k = np.zeros((3, 0), np.int64)
        for batch in _steps(candidates, _ROWS_PER_BATCH):
            anchor_idx, candidate_idx = self._survivors(anchors, batch, lows, stops)
            scores = _paired_products(
                anchors["vector"], batch["vector"], anchor_idx, candidate_idx
            )
            pair, band = np.nonzero(
                (lows[anchor_idx] <= scores[:, None])
                & (scores[:, None] < stops[anchor_idx])
            )
            top_k = np.hstack(
                [
                    top_k,
                    [
                        anchor_idx[pair] * num_bands + band,
                        batch["id"][candidate_idx[pair]],
                        scores[pair],
                    ],
                ]
            )
            top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
            rank = np.arange(1, top_k.shape[1] + 1) - np.searchsorted(
                top_k[0], top_k[0]
            )
            full_slots, _, kth_scores = top_k[:, rank == self._count]
            lows.flat[full_slots] = kth_scores + 1
            top_k = top_k[:, rank <= self._count]
        slots, ids, scores = top_k
        return np.column_stack(
            [anchors["id"][slots // num_bands], slots % num_bands, ids, scores]
        )

    def _survivors(
        self, anchors: Block, candidates: Block, lows: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the index pairs whose score bounds overlap the span of the anchor's open bands at every level."""
        is_open = lows < stops
        min_scores = np.where(is_open, lows, np.inf).min(axis=1).astype(np.float32)
        max_scores = np.where(is_open, stops, -np.inf).max(axis=1).astype(np.float32)
        label_mask = (
            anchors["label"][:, None] == candidates["label"]
        ) == self._same_label
        anchor_idx, candidate_idx = np.nonzero(
            label_mask & (anchors["id"][:, None] != candidates["id"])
        )
        self.pairs_by_level[0] += len(anchor_idx)
        for level, length in enumerate(self._segment_lengths, 1):
            estimate, margin = (
                _summary_products(
                    anchors[name], candidates[name], anchor_idx, candidate_idx
                )
                for name in (f"means_{length}", f"deviations_{length}")
            )
            remaining = np.flatnonzero(
                (estimate + margin >= min_scores.take(anchor_idx))
                & (estimate - margin <= max_scores.take(anchor_idx))
            )
            anchor_idx, candidate_idx = anchor_idx.take(remaining), candidate_idx.take(
                remaining
            )
            self.pairs_by_level[level] += len(remaining)
        return anchor_idx, candidate_idx


def _steps(block: Block, batch_size: int) -> Iterator[Block]:
    for start in range(0, len(block["id"]), batch_size):
        batch = {
            name: array[start : start + batch_size] for name, array in block.items()
        }
        yield batch | {"vector": batch["vector"].astype(np.int64)}


def _summary_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    if len(left_idx) * _GATHER_COST > len(left) * len(right):
        return (left @ right.T).take(left_idx * len(right) + right_idx)
    return _paired_products(left, right, left_idx, right_idx)


def _paired_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    products = np.empty(len(left_idx), left.dtype)
    batch_size = max(1, _COMPONENTS_PER_GATHER // left.shape[1])
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i",
            left.take(left_idx[batch], axis=0),
            right.take(right_idx[batch], axis=0),
        )
    return products
