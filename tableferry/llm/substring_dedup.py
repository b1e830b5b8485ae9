"""Exact substring deduplication across a corpus, using relative Lempel-Ziv parsing.

Parsing every document against the whole corpus would be quadratic, so the reference is partitioned by content. The
*anchor* of a word window is its minimizer: the n-gram with the lowest hash. Equal windows have equal anchors, and
adjacent windows usually share one, so a document splits into a few *passages*, each a run of windows with one anchor.

1. Count the anchors. A passage whose anchor occurs once in the corpus cannot match anything and is not shuffled.
2. Group passages by anchor into reference blocks. Each passage is greedily factorized against the block's index of
   preceding text. A factor at least one window long and its source are both duplicate spans.
3. Salt skewed anchors across several blocks. Each block emits its distinct windows once, and a window emitted by two
   blocks is also a duplicate, so the split loses no matches.
"""

import hashlib
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tableferry.frames import aggregate, lookup_join
from tableferry.functions.sql import ident
from tableferry.llm.documents import text_bytes, get_column_type
from tableferry.llm.tasks import map_rows
from tableferry.session import materialize


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = 35,
    block_words: int = 40_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_words``, ``n_removed``, ``kept_text`` and the removed ``spans`` of word positions.

    A word is removed if it is in a sequence of ``window`` words that also starts elsewhere, in the same or another
    document. All occurrences are removed, including the first and those in duplicate rows. Words must match exactly.
    ``kept_text`` joins the remaining words with single spaces. Null text or text shorter than a window loses no words.
    ``block_words`` sets the reference block size and does not affect the result. Cost is linear in text length, even
    for a text that repeats one line throughout. Other columns are ignored, and empty input produces empty output.
    """
    if min(window, block_words) < 1:
        raise ValueError("windows and blocks have at least one word")
    splitter = _AnchorSplitter(window)
    texts_df = docs.selectExpr(
        f"{ident(id_column)} AS id", f"{text_bytes(text_column)} AS text"
    )
    texts_df = texts_df.selectExpr("xxhash64(id, text) AS doc", "id", "text")
    spans_df = _find_duplicate_spans(
        _find_shared_passages(texts_df, splitter, block_words), window
    )
    joined_df = lookup_join(
        texts_df,
        aggregate(spans_df, ["doc"], "collect_set(struct(start, stop, id)) AS spans"),
        ["doc"],
    )
    # The 64-bit ``doc`` hash can collide, so match spans on the document id as well.
    matched_df = joined_df.selectExpr(
        "id", "text", "sort_array(filter(spans, span -> span.id <=> id)) AS spans"
    )
    schema = f"""{ident(id_column)} {get_column_type(texts_df, "id")}, n_words BIGINT, n_removed BIGINT, kept_text STRING,
        spans ARRAY<STRUCT<start: INT, stop: INT>>"""
    return map_rows(
        matched_df.selectExpr("id", "text", "spans.start", "spans.stop"),
        _remove_spans,
        schema,
    )


class _AnchorSplitter:
    """Splits texts into runs of consecutive windows with the same anchor."""

    def __init__(self, window: int):
        self.window = window
        ngram_size = max(1, window // 3)
        self._phrases_per_window = window - ngram_size + 1
        self._multipliers = np.frombuffer(
            hashlib.shake_128(b"anchor").digest(8 * ngram_size), "<u8"
        ) | np.uint64(1)

    def runs(
        self, words: list[bytes]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each run's anchor, its start and stop word offsets, and whether the anchor recurs within it."""
        hashes = np.correlate(
            np.fromiter(map(zlib.crc32, words), np.uint64, len(words)),
            self._multipliers,
        )
        rolling_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, self._phrases_per_window - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width += step
        positions = rolling_min.view(np.int64) & 0xFFFFFFFF
        anchors = hashes.view(np.int64)[positions]
        boundaries = np.concatenate(
            ([True], anchors[1:] != anchors[:-1], [True])
        ).nonzero()[0]
        first, last = boundaries[:-1], boundaries[1:] - 1
        return (
            anchors[first],
            first,
            last + self.window,
            positions[first] != positions[last],
        )

    def summaries(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_hash, text in rows:
            if len(words := text.split()) >= self.window:
                anchors, starts, stops, recurs = self.runs(words)
                yield doc_hash, anchors, stops - starts, recurs

    def passages(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_hash, doc_id, text, shared_anchors, block_counts in rows:
            if len(words := text.split()) >= self.window:
                block_count_by_anchor = dict(zip(shared_anchors, block_counts))
                for anchor, start, stop in zip(
                    *(column.tolist() for column in self.runs(words)[:3])
                ):
                    if num_blocks := block_count_by_anchor.get(anchor):
                        block_id = hash((doc_hash, start)) % num_blocks
                        yield anchor, block_id, num_blocks > 1, doc_hash, doc_id, start, b" ".join(
                            words[start:stop]
                        )


def _find_shared_passages(
    texts_df: DataFrame, splitter: _AnchorSplitter, block_words: int
) -> DataFrame:
    """Return the passages whose anchor occurs more than once, each assigned to a reference block."""
    schema = (
        "doc BIGINT, anchor ARRAY<BIGINT>, size ARRAY<BIGINT>, recurs ARRAY<BOOLEAN>"
    )
    summaries_df = map_rows(texts_df.select("doc", "text"), splitter.summaries, schema)
    runs_df = materialize(
        summaries_df.selectExpr("doc", "inline(arrays_zip(anchor, size, recurs))")
    )
    anchor_counts_df = aggregate(
        runs_df, ["anchor"], "sum(IF(recurs, 2, 1)) AS occurrences", "sum(size) AS size"
    )
    shared_anchors_df = anchor_counts_df.filter("occurrences > 1").selectExpr(
        "anchor", f"ceil(size / {block_words}) AS blocks"
    )
    doc_anchors_df = aggregate(
        lookup_join(
            runs_df.select("doc", "anchor"), shared_anchors_df, ["anchor"], "inner"
        ),
        ["doc"],
        "collect_set(struct(anchor, blocks)) AS shared",
    )
    schema = f"""anchor BIGINT, block BIGINT, is_split BOOLEAN, doc BIGINT, id {get_column_type(texts_df, "id")}, start INT,
        passage BINARY"""
    candidates_df = lookup_join(texts_df, doc_anchors_df, ["doc"], "inner").select(
        "doc", "id", "text", "shared.anchor", "shared.blocks"
    )
    return map_rows(candidates_df, splitter.passages, schema)


def _find_duplicate_spans(passages_df: DataFrame, window: int) -> DataFrame:
    blocks_df = passages_df.repartition("anchor", "block").sortWithinPartitions(
        "anchor", "block"
    )
    schema = f"doc BIGINT, id {get_column_type(passages_df, 'id')}, start INT, stop INT, digest BINARY"
    parsed_df = map_rows(blocks_df, partial(_parse_blocks, window), schema)
    # Each block emits a digest at most once. Spans with a null digest are partitioned by document to avoid skew.
    count_expr = (
        "count(*) OVER (PARTITION BY digest, IF(digest IS NULL, doc, 0)) AS reports"
    )
    return parsed_df.selectExpr("*", count_expr).filter("digest IS NULL OR reports > 1")


class _Passage(NamedTuple):
    doc: int
    doc_id: object
    start: int
    words: tuple[bytes, ...]

    def span(self, offset: int, length: int) -> tuple:
        return self.doc, self.doc_id, self.start + offset, self.start + offset + length


def _parse_blocks(window: int, rows: Iterator[tuple]) -> Iterator[tuple]:
    for (_, _, is_split), block_rows in groupby(rows, itemgetter(0, 1, 2)):
        index, spans = {}, set()
        for *_, doc_hash, doc_id, start, text in block_rows:
            spans.update(
                _factorize_passage(
                    _Passage(doc_hash, doc_id, start, tuple(text.split())),
                    index,
                    window,
                )
            )
        yield from ((*span, None) for span in spans)
        if is_split:
            for words, (passage, offset) in index.items():
                yield *passage.span(offset, window), hashlib.blake2b(
                    b" ".join(words), digest_size=16
                ).digest()


def _factorize_passage(passage: _Passage, index: dict, window: int) -> Iterator[tuple]:
    """Yield the spans of a passage's greedy factors and their sources. Unmatched windows are added to ``index``."""
    words, offset = passage.words, 0
    while offset + window <= len(words):
        occurrence = passage, offset
        first_occurrence = index.setdefault(words[offset : offset + window], occurrence)
        if first_occurrence is occurrence:
            offset += 1
            continue
        source, source_offset = first_occurrence
        length = window + _common_prefix_length(
            words, offset + window, source.words, source_offset + window
        )
        yield passage.span(offset, length)
        yield source.span(source_offset, length)
        # Windows that cross the end of this factor may match elsewhere, so resume parsing at the first of them.
        offset += length - window + 1


def _common_prefix_length(
    left: tuple, left_start: int, right: tuple, right_start: int
) -> int:
    """Count consecutive matching words from the given offsets. Cost is linear in the match length only."""
    max_length = min(len(left) - left_start, len(right) - right_start)
    length = 0
    while (
        length < max_length and left[left_start + length] == right[right_start + length]
    ):
        length += 1
    return length


def _remove_spans(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text, starts, stops in rows:
        words = text.split()
        n_words = len(words)
        spans = _merged(zip(starts or (), stops or ()))
        for start, stop in reversed(spans):
            del words[start:stop]
        yield doc_id, n_words, n_words - len(words), b" ".join(words), spans


def _merged(sorted_spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, stop in sorted_spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged
