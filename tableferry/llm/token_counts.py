"""Incrementally maintain exact token counts without re-encoding entire documents after edits.

``count_tokens`` builds a segment tree per document whose leaves are short runs of pre-tokens. Persist its output and
update it with ``apply_edits``: each edit re-encodes only the affected leaves and updates their ancestors' sums.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tableferry.frames import aggregate, lookup_join
from tableferry.functions.sql import ident
from tableferry.llm.count_tree import CountTree, group_pieces
from tableferry.llm.documents import text_bytes, get_column_type
from tableferry.llm.encoding import PieceEncoder, BroadcastEncoder
from tableferry.llm.tasks import map_columns, split_batches, values
from tableferry.operators.ordering import split_into_passes
from tableferry.session import materialize

LEAF_PIECES = 32

_EDIT_RESULT_SCHEMA = (
    StructType()
    .add("text", "string")
    .add("n_tokens", "long")
    .add("tree", "binary")
    .add("cost", "long")
)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``text`` (empty if null), ``n_tokens`` (excluding special tokens) and count ``tree``.

    Rows are processed independently with no shuffle, including those with null or duplicate ids. Cost is linear in
    text length. Other columns are ignored, and empty input returns no rows.
    """
    broadcast_encoder = BroadcastEncoder(docs.sparkSession, tokenizer_path)

    def count_partition(batches: Iterator[list[list]]) -> Iterator[tuple]:
        for doc_ids, texts in batches:
            for doc_id, text, offsets in zip(
                doc_ids, texts, _compute_piece_offsets(broadcast_encoder.local(), texts)
            ):
                tree = CountTree.over(group_pieces(offsets, _count_leaves(offsets)))
                yield doc_id, text, tree.tokens, tree.to_bytes()

    texts = docs.selectExpr(
        f"{ident(id_column)} AS id", f"{text_bytes(text_column)} AS text"
    )
    schema = f"{ident(id_column)} {get_column_type(texts, 'id')}, text STRING, n_tokens BIGINT, tree BINARY"
    return map_columns(texts, count_partition, schema)


def apply_edits(
    counts: DataFrame,
    edits: DataFrame,
    tokenizer_path: str,
    *,
    edits_per_pass: int = 50_000,
    id_column: str = "doc_id",
) -> DataFrame:
    """Apply ``edits`` to ``counts``, adding ``n_tokens_before``, ``n_edits`` and ``reencoded_chars`` columns.

    Each edit has a document id, ``edit_no``, ``start``, ``stop`` and ``replacement``. It replaces the zero-based code
    point range ``[start, stop)`` in the text produced by earlier edits. Edits run in ``edit_no`` order, with ties
    broken by the other three values. Positions are clamped to the text bounds. A null ``stop`` is an insertion and a
    null ``replacement`` is a deletion.

    Edits with a null id or start are ignored, and identical edits are deduplicated. An edit applies to every row with
    a matching id. The tokenizer must be the one used to build the trees. A document's edits are order-dependent, so
    they are split into sequential passes and no task holds more than ``edits_per_pass`` of them.
    """
    broadcast_encoder = BroadcastEncoder(counts.sparkSession, tokenizer_path)
    change_expr = "struct(edit_no, start, coalesce(stop, start) AS stop, coalesce(replacement, '') AS replacement)"
    changes = (
        edits.where("start IS NOT NULL")
        .selectExpr(f"{ident(id_column)} AS id", f"{change_expr} AS change")
        .dropna()
    )
    state = counts.selectExpr(
        *(f"{ident(id_column)} AS id", "text", "n_tokens", "tree"),
        *("n_tokens AS n_tokens_before", "0L AS n_edits", "0L AS reencoded_chars"),
    )

    @F.arrow_udf(_EDIT_RESULT_SCHEMA)
    def edit_documents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(map(pa.RecordBatch.from_struct_array, batches)):
            docs = [
                row[-1] and _PendingDocument(*row)
                for row in zip(*map(values, batch.columns))
            ]
            _apply_pending_edits(
                [doc for doc in docs if doc], broadcast_encoder.local()
            )
            results = [
                doc and (doc.text, doc.tree.tokens, doc.tree.to_bytes(), doc.cost)
                for doc in docs
            ]
            yield pa.array(results, to_arrow_type(_EDIT_RESULT_SCHEMA))

    for pass_idx, pass_edits in enumerate(
        split_into_passes(
            materialize(changes.distinct()), ["id"], ["change"], edits_per_pass
        )
    ):
        changes_by_doc = aggregate(
            pass_edits, ["id"], "sort_array(collect_list(change)) AS changes"
        )
        pending = lookup_join(
            materialize(state) if pass_idx else state, changes_by_doc, ["id"]
        )
        # Serialize text and trees to the Python worker only for documents that have edits.
        udf_inputs = (
            F.expr(f"IF(changes IS NULL, NULL, {name}) AS {name}")
            for name in ("text", "tree")
        )
        state = pending.select(
            "*", edit_documents(F.struct(*udf_inputs, "changes")).alias("edited")
        ).selectExpr(
            "id",
            *(
                f"coalesce(edited.{name}, {name}) AS {name}"
                for name in ("text", "n_tokens", "tree")
            ),
            "n_tokens_before",
            "n_edits + coalesce(array_size(changes), 0) AS n_edits",
            "reencoded_chars + coalesce(edited.cost, 0) AS reencoded_chars",
        )
    return state.withColumnRenamed("id", id_column)


def _compute_piece_offsets(
    encoder: PieceEncoder, texts: Sequence[bytes]
) -> list[np.ndarray]:
    """Return the cumulative (character, token) offsets at the piece boundaries of each text."""
    encoded = encoder.encode(texts)
    offsets = np.stack([encoded.char_edges(), encoded.token_edges], axis=1)
    return [
        offsets[first : last + 1]
        for first, last in pairwise(encoded.text_edges.tolist())
    ]


def _count_leaves(offsets: np.ndarray) -> int:
    return (len(offsets) - 1) // LEAF_PIECES + 1


class _PendingDocument:
    """A document and its unapplied edits."""

    def __init__(self, text: str, tree: bytes, changes: list[dict]):
        self.text = text
        self.tree = CountTree.from_bytes(tree)
        self.pending = changes[::-1]
        self.cost = 0

    def edit_next(self) -> tuple[int, int, str]:
        """Apply the next edit to the text, and return the invalidated leaf range and the text to re-encode."""
        change = self.pending.pop()
        start = min(max(change["start"], 0), len(self.text))
        stop = min(max(change["stop"], start), len(self.text))
        # A piece boundary depends on one preceding and two following characters. Choose a region for which the edit
        # leaves those characters unchanged at both ends.
        first_leaf, region_start, _ = self.tree.leaf_at(start - 2)
        last_leaf, _, region_stop = self.tree.leaf_at(stop)
        region = (
            self.text[region_start:start]
            + change["replacement"]
            + self.text[stop:region_stop]
        )
        self.text = self.text[:region_start] + region + self.text[region_stop:]
        self.cost += len(region)
        return first_leaf, last_leaf + 1, region


def _apply_pending_edits(docs: list[_PendingDocument], encoder: PieceEncoder) -> None:
    """Apply all pending edits in rounds of one per document, encoding each round's regions in a single batch."""
    while docs:
        regions = [doc.edit_next() for doc in docs]
        region_offsets = _compute_piece_offsets(
            encoder, [text.encode() for _, _, text in regions]
        )
        for doc, (start, stop, _), offsets in zip(docs, regions, region_offsets):
            needs_split = _count_leaves(offsets) > 2 * (stop - start)
            doc.tree.replace(
                start,
                stop,
                group_pieces(
                    offsets, _count_leaves(offsets) if needs_split else stop - start
                ),
            )
        docs = [doc for doc in docs if doc.pending]
