"""Benchmark decontamination for training documents: BM25 retrieval followed by n-gram overlap verification.

Spark builds a BM25 index of the benchmark items. Each document passage is used as a query and retrieves every item
that reaches a minimum fraction of its self-match score. Each candidate item is then verified against the full document,
with the question and answer checked separately. Matching ignores case and punctuation.

The index holds *phrases* of three consecutive terms (trigrams). Unigrams would match every passage to nearly every
item, whereas a passage shares trigrams with only a few, so query cost barely grows with the size of the benchmark.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tableferry.frames import aggregate, lookup_join
from tableferry.functions.sql import ident
from tableferry.llm.documents import (
    document_key,
    wrap_rows_with_key,
    text_bytes,
    get_column_type,
)
from tableferry.llm.tasks import (
    WorkerCache,
    map_rows,
    create_output_folder,
    open_input,
    open_output,
    resolve_shared_path,
)
from tableferry.llm.terms import extract_terms
from tableferry.llm.wand import InvertedIndex
from tableferry.session import materialize, new_scratch_path

BM25_K1 = 1.2
BM25_B = 0.75
PHRASE_TERMS = 3

_PHRASE_MULTIPLIERS = np.array(
    [xxhash.xxh64_intdigest(bytes([position])) | 1 for position in range(PHRASE_TERMS)],
    np.uint64,
)
_QUERIES_PER_BATCH = 1024
_PHRASES_PER_BATCH = 1 << 20
_MAX_CACHED_SHARDS = 4


@dataclass(frozen=True)
class Benchmark:
    """Benchmark items. Without an answer column, each is a completion task whose last quarter is the answer."""

    items: DataFrame
    id_column: str = "item_id"
    question_column: str = "text"
    answer_column: str | None = None


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds that determine whether a benchmark item has leaked into a document.

    Items are indexed in parts of at most ``part_terms`` phrases. Passages are twice that length with 50% overlap, so
    any copy of a part falls entirely within one passage. A part is retrieved when it reaches ``min_score`` of its BM25
    self-match score. This is lower than ``min_overlap`` because half of an item's terms, matched in minimum-length
    spans, cover only 30% of its phrases.

    An item's term is *matched* if it lies in an n-gram of ``run_terms`` terms that also occurs in the document. An item
    has leaked if the document contains all of it or, regardless of item length, a contiguous excerpt of
    ``min_excerpt_terms``. It has also leaked if matched terms make up ``min_question_overlap`` of the question, or
    ``min_overlap`` of the question and answer combined, and number at least ``min_found_terms``. A boilerplate question
    (``is_stock``), shared by items with different answers, is not evidence of a leak, so only the answer counts for
    those items. An item shorter than a phrase leaks only if it is the document's entire text.
    """

    part_terms: int = 64
    min_score: float = 0.25
    run_terms: int = 5
    min_overlap: float = 0.5
    min_question_overlap: float = 0.8
    min_excerpt_terms: int = 64
    min_found_terms: int = 8

    def __post_init__(self):
        if self.min_score <= 0 or not 0 < self.run_terms <= self.part_terms:
            raise ValueError(
                "the score threshold must be positive, and a run must fit into a part"
            )


def find_leaks(
    docs: DataFrame,
    benchmark: Benchmark,
    criteria: LeakCriteria = LeakCriteria(),
    *,
    index_terms: int = 500_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> "Leaks":
    """Search the full text of each document for benchmark items, in a single pass without shuffling the documents.

    Tasks build the index in shards of about ``index_terms`` phrases and write them to the shared folder. Each worker
    caches a few shards and reads the rest one at a time. Null texts, questions and answers are treated as empty, and
    items with no terms never match. Items are deduplicated. Cost is linear in text length. Other columns are ignored,
    and either table may be empty.
    """
    shard_paths = _write_index(_split_items(benchmark, criteria), index_terms)
    shard_cache = WorkerCache(
        docs.sparkSession,
        shard_paths[:_MAX_CACHED_SHARDS],
        lambda paths: list(map(_read_shard, paths)),
    )

    def search_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for passages in _batch_passages(rows, criteria.part_terms):
            for shard in chain(
                shard_cache.local(), map(_read_shard, shard_paths[_MAX_CACHED_SHARDS:])
            ):
                for row_index, scores in shard.retrieve(passages, criteria).items():
                    key, text = passages.rows[row_index]
                    document = _Runs(extract_terms(text.decode()), criteria.run_terms)
                    for item_hash, score in scores.items():
                        item_id, question, answer, is_boilerplate = shard.items[
                            item_hash
                        ]
                        if overlaps := _verify_leak(
                            document,
                            question.split(),
                            answer.split(),
                            is_boilerplate,
                            criteria,
                        ):
                            yield key, item_id, round(score, 9), *overlaps

    key = document_key(id_column, text_column)
    texts = docs.selectExpr(f"{key} AS key", f"{text_bytes(text_column)} AS text")
    schema = f"""key {get_column_type(texts, "key")}, item_id {get_column_type(benchmark.items, benchmark.id_column)}, score DOUBLE,
        overlap DOUBLE, question_overlap DOUBLE, answer_overlap DOUBLE"""
    return Leaks(
        wrap_rows_with_key(docs, key),
        materialize(map_rows(texts, search_partition, schema)),
        id_column,
    )


@dataclass(frozen=True)
class Leaks:
    """Results of a leak search. Duplicate rows share a verdict, and rows with a null id are handled like any other."""

    rows: DataFrame
    found: DataFrame
    id_column: str

    def pairs(self) -> DataFrame:
        """Return each document id and leaked ``item_id`` pair, with its BM25 ``score`` and three overlap ratios."""
        return self.found.distinct().selectExpr(
            f"key.id AS {ident(self.id_column)}", "* EXCEPT (key)"
        )

    def verdicts(self) -> DataFrame:
        """Return each row's id, ``contaminated``, ``n_items`` and the metrics of its highest-overlap item."""
        evidence = "struct(overlap, question_overlap, answer_overlap, score, item_id)"
        top_matches = aggregate(
            self.found.distinct(),
            ["key"],
            "count(*) AS n_items",
            f"max({evidence}) AS evidence",
        )
        return lookup_join(self.rows.select("key"), top_matches, ["key"]).selectExpr(
            f"key.id AS {ident(self.id_column)}",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "evidence.*",
        )

    def clean_documents(self) -> DataFrame:
        """Return the uncontaminated rows with all their original columns."""
        return self.rows.join(self.found.select("key"), "key", "left_anti").select(
            "row.*"
        )


def _phrases(terms: list[bytes]) -> np.ndarray:
    """Return the hash of each phrase. Input shorter than a phrase is zero-padded to a single phrase."""
    hashes = np.zeros(max(len(terms), PHRASE_TERMS), np.uint64)
    hashes[: len(terms)] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms)
    )
    return np.correlate(hashes, _PHRASE_MULTIPLIERS).view(np.int64)


def _split_items(benchmark: Benchmark, criteria: LeakCriteria) -> DataFrame:
    """Return each distinct item's space-joined terms, boilerplate flag (``is_stock``) and ``parts`` to index."""
    has_answers = benchmark.answer_column is not None

    def split_into_parts(terms: list[bytes]) -> list[list[int]]:
        phrases = _phrases(terms).tolist()
        n_parts = math.ceil(len(phrases) / criteria.part_terms)
        return [
            phrases[start:stop]
            for start, stop in pairwise(
                i * len(phrases) // n_parts for i in range(n_parts + 1)
            )
        ]

    def tokenize_items(rows: Iterator[tuple]) -> Iterator[tuple]:
        for item_hash, item_id, question_text, answer_text in rows:
            question = extract_terms(question_text.decode())
            if terms := question + extract_terms(answer_text.decode()):
                question_length = (
                    len(question) if has_answers else len(terms) - len(terms) // 4
                )
                parts = split_into_parts(terms)
                # Also index a short question on its own, since its long answer would dominate the score.
                if criteria.run_terms <= question_length < len(parts[0]) / 2:
                    parts += split_into_parts(question)
                yield item_hash, item_id, b" ".join(terms[:question_length]), b" ".join(
                    terms[question_length:]
                ), parts

    raw_items = benchmark.items.selectExpr(
        f"{ident(benchmark.id_column)} AS item_id",
        f"{text_bytes(benchmark.question_column)} AS question",
        (
            f"{text_bytes(benchmark.answer_column)} AS answer"
            if has_answers
            else "X'' AS answer"
        ),
    )
    hashed_items = raw_items.distinct().selectExpr(
        "xxhash64(item_id, question, answer) AS item", "*"
    )
    schema = f"""item BIGINT, item_id {get_column_type(raw_items, "item_id")}, question BINARY, answer BINARY,
        parts ARRAY<ARRAY<BIGINT>>"""
    items = materialize(map_rows(hashed_items, tokenize_items, schema))
    if not has_answers:
        return items.selectExpr("*", "false AS is_stock")
    boilerplate_expr = "min(xxhash64(answer)) != max(xxhash64(answer)) AS is_stock"
    return lookup_join(
        items, aggregate(items, ["question"], boilerplate_expr), ["question"]
    )


def _build_postings(items: DataFrame) -> DataFrame:
    """Compute the BM25 ``weight`` of each phrase (the ``term`` column) per part, using benchmark-wide statistics."""
    parts = items.selectExpr("item", "posexplode(parts) AS (part, terms)")
    n_parts, mean_length = parts.selectExpr(
        "count(*)", "coalesce(avg(size(terms)), 1)"
    ).first()
    occurrences = parts.selectExpr(
        "item", "part", "size(terms) AS length", "explode(terms) AS term"
    )
    term_frequencies = aggregate(
        occurrences, occurrences.columns, "count(*) AS frequency"
    )
    idf = aggregate(
        term_frequencies,
        ["term"],
        f"ln(1 + ({n_parts} - count(*) + 0.5D) / (count(*) + 0.5D)) AS idf",
    )
    saturation = f"frequency + {BM25_K1}D * (1 - {BM25_B}D + {BM25_B}D * length / {mean_length}D)"
    return lookup_join(term_frequencies, idf, ["term"]).selectExpr(
        "length",
        "item",
        "part",
        "term",
        f"idf * frequency * ({BM25_K1}D + 1) / ({saturation}) AS weight",
    )


def _write_index(items: DataFrame, index_terms: int) -> list[str]:
    """Build and write each index shard within a single task, and return the shard paths."""
    spark = items.sparkSession
    folder = resolve_shared_path(spark, new_scratch_path(spark, "benchmark-index"))
    create_output_folder(folder)

    def write_shard(postings: pa.Table, shard_items: pa.Table) -> pa.Table:
        path = f"{folder}/shard-{postings['shard'][0]}"
        with open_output(path) as stream:
            stream.write(cloudpickle.dumps(_Shard(postings, shard_items)))
        return pa.table({"path": [path]})

    n_phrases = items.selectExpr("coalesce(sum(size(flatten(parts))), 1)").first()[0]
    shard_expr = f"pmod(item, {math.ceil(n_phrases / index_terms)}) AS shard"
    postings = materialize(_build_postings(items).selectExpr(shard_expr, "*"))
    shards = postings.groupBy("shard").cogroup(
        items.selectExpr(shard_expr, "* EXCEPT (parts)").groupBy("shard")
    )
    return sorted(
        row.path for row in shards.applyInArrow(write_shard, "path STRING").collect()
    )


def _read_shard(path: str) -> "_Shard":
    with open_input(path) as stream:
        return pickle.load(stream)


class _PassageBatch(NamedTuple):
    """Concatenated ``phrases`` of ``rows``, padded per row to whole strides. ``owners`` maps each stride to its row."""

    rows: Sequence[tuple]
    phrases: np.ndarray
    owners: np.ndarray


def _batch_passages(rows: Iterator[tuple], stride: int) -> Iterator[_PassageBatch]:
    batch_rows = []
    phrases = []
    stride_counts = []
    batch_size = 0
    for row in chain(rows, [None]):
        if row:
            row_phrases = _phrases(extract_terms(row[1].decode()))
            batch_rows.append(row)
            stride_counts.append(max(2, math.ceil(len(row_phrases) / stride)))
            phrases += [
                row_phrases,
                np.zeros(stride_counts[-1] * stride - len(row_phrases), np.int64),
            ]
            batch_size += stride_counts[-1] * stride + len(row[1]) // 8
        if batch_rows and (not row or batch_size >= _PHRASES_PER_BATCH):
            yield _PassageBatch(
                batch_rows,
                np.concatenate(phrases),
                np.arange(len(batch_rows)).repeat(stride_counts),
            )
            batch_rows = []
            phrases = []
            stride_counts = []
            batch_size = 0


class _Shard:
    """A subset of items and their inverted index. Each part's weights sum to one, so one threshold fits all parts.

    Parts are ordered by length so that similar weights share a block, which keeps the block-max bounds tight.
    """

    def __init__(self, postings: pa.Table, items: pa.Table):
        postings = postings.sort_by(
            [(name, "ascending") for name in ("length", "item", "part", "term")]
        )
        item_hashes, part_ids, terms, weights = (
            postings[name].to_numpy() for name in ("item", "part", "term", "weight")
        )
        is_entry_start = np.append(
            True,
            (item_hashes[1:] != item_hashes[:-1]) | (part_ids[1:] != part_ids[:-1]),
        )
        entry_ids = is_entry_start.cumsum() - 1
        self._phrases, phrase_ids = np.unique(terms, return_inverse=True)
        self._index = InvertedIndex(
            phrase_ids, entry_ids, weights / np.bincount(entry_ids, weights)[entry_ids]
        )
        self._item_of_entry = item_hashes[is_entry_start].tolist()
        # Prefilter on the low bits of the hash to reject most unindexed phrases without a binary search.
        self._may_know = np.zeros(16 << len(self._phrases).bit_length(), bool)
        self._may_know[self._phrases & (len(self._may_know) - 1)] = True
        columns = (
            items[name].to_pylist()
            for name in ("item", "item_id", "question", "answer", "is_stock")
        )
        self.items = {item_hash: fields for item_hash, *fields in zip(*columns)}

    def retrieve(
        self, passages: _PassageBatch, criteria: LeakCriteria
    ) -> dict[int, dict[int, float]]:
        """Return the best passage-to-part score by row index and item hash, omitting scores below the threshold."""
        stride = criteria.part_terms
        row_indices = passages.owners
        positions = np.flatnonzero(
            self._may_know[passages.phrases & (len(self._may_know) - 1)]
        )
        candidate_ids = np.searchsorted(self._phrases[:-1], passages.phrases[positions])
        phrase_ids = np.full(len(passages.phrases), -1, np.int32)
        phrase_ids[positions] = np.where(
            self._phrases[candidate_ids] == passages.phrases[positions],
            candidate_ids,
            -1,
        )
        windows = sliding_window_view(phrase_ids, 2 * stride)[::stride]
        queries = np.flatnonzero(
            (row_indices[:-1] == row_indices[1:]) & (windows.max(axis=1) >= 0)
        )
        best_scores = {}
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = queries[start : start + _QUERIES_PER_BATCH]
            for query, entry_id, score in self._index.search(
                windows[batch], criteria.min_score * (1 - 1e-9)
            ):
                scores = best_scores.setdefault(int(row_indices[batch[query]]), {})
                item_hash = self._item_of_entry[entry_id]
                scores[item_hash] = max(score, scores.get(item_hash, 0))
        return best_scores


def _verify_leak(
    document: "_Runs",
    question: list[bytes],
    answer: list[bytes],
    is_boilerplate: bool,
    criteria: LeakCriteria,
) -> tuple | None:
    """Return the item, question and answer overlap ratios if the item has leaked, otherwise None."""
    terms = question + answer
    question_hits, answer_hits, item_hits = map(
        document.found, (question, answer, terms)
    )

    def meets_threshold(hits: int, min_ratio: float, target_terms: list[bytes]) -> bool:
        return hits >= max(criteria.min_found_terms, min_ratio * len(target_terms))

    if is_boilerplate:
        has_min_overlap = meets_threshold(answer_hits, criteria.min_overlap, answer)
    else:
        has_question_match = meets_threshold(
            question_hits, criteria.min_question_overlap, question
        )
        has_min_overlap = has_question_match or meets_threshold(
            item_hits, criteria.min_overlap, terms
        )
    if not (
        has_min_overlap
        or document.quotes(terms)
        or document.longest_excerpt(terms) >= criteria.min_excerpt_terms
    ):
        return None
    return (
        item_hits / len(terms),
        question_hits / len(question) if question else None,
        answer_hits / len(answer) if answer else None,
    )


class _Runs:
    """A document's term n-grams, hashed once and reused for every candidate item."""

    def __init__(self, terms: list[bytes], ngram_size: int):
        self._length = ngram_size
        self._text, self._hashes = b" ".join([b"", *terms, b""]), set(
            self._hashed(terms)
        )

    def quotes(self, terms: list[bytes]) -> bool:
        return b" ".join([b"", *terms, b""]) in self._text

    def found(self, terms: list[bytes]) -> int:
        """Count the ``terms`` covered by n-grams in the document. Input shorter than an n-gram must match in full."""
        if len(terms) < self._length:
            return len(terms) if self.quotes(terms) else 0
        starts = (
            start
            for start, ngram_hash in enumerate(self._hashed(terms))
            if ngram_hash in self._hashes
        )
        return len(
            {start + offset for start in starts for offset in range(self._length)}
        )

    def longest_excerpt(self, terms: list[bytes]) -> int:
        """Return the length of the longest span of ``terms`` whose n-grams all occur in the document."""
        spans = groupby(
            ngram_hash in self._hashes for ngram_hash in self._hashed(terms)
        )
        return max(
            (
                sum(matches) + self._length - 1
                for is_match, matches in spans
                if is_match
            ),
            default=0,
        )

    def _hashed(self, terms: list[bytes]) -> Iterator[int]:
        return map(
            hash, zip(*(islice(terms, offset, None) for offset in range(self._length)))
        )
