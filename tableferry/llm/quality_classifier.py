"""Grade documents with an ordinal regression model over hashed text features, trained on graded ratings."""

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tableferry.functions.sql import ident, literal
from tableferry.llm.documents import (
    sample_labelled_documents,
    text_bytes,
    get_column_type,
)
from tableferry.llm.ordinal import fit_cumulative_link
from tableferry.llm.tasks import map_rows
from tableferry.llm.terms import extract_terms
from tableferry.session import materialize

STEM_BYTES = 5

_BYTES_PER_FEATURE = 8
_STEM_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = string.ascii_letters.encode() + bytes(range(0xC0, 0x100))
_SHAPES = bytes.maketrans(
    _LETTERS + string.digits.encode(), b"A" * len(_LETTERS) + b"D" * len(string.digits)
)
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class GradeModel:
    """A fitted model: ascending ``grades``, ``thresholds`` for all but the lowest, and one weight per hash bucket."""

    grades: tuple[float, ...]
    thresholds: tuple[float, ...]
    weights: np.ndarray


def extract_hashed_features(
    text: bytes, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed feature indices and values for a full text's length, terms, stems, word shapes and bigram repeats.

    A stem is a term prefix, which lets the model generalize to unseen inflections. Each of the five feature groups is
    L2-normalized, so its norm does not depend on the text length.
    """
    terms = extract_terms(text.decode())
    term_hashes = np.fromiter(map(zlib.crc32, terms), np.int64)
    stem_hashes = (
        np.array(terms, f"S{STEM_BYTES}").astype("S8").view("<u8") * _STEM_MULTIPLIER
        >> 32
    )
    shape_hashes = np.fromiter(
        map(zlib.crc32, text.translate(_SHAPES, _CONTINUATION_BYTES).split()), np.int64
    )
    _, bigram_counts = np.unique(
        term_hashes[1:] << 31 ^ term_hashes[:-1], return_counts=True
    )
    feature_groups = (
        np.array([zlib.crc32(b"Length") + len(shape_hashes).bit_length()]),
        term_hashes,
        stem_hashes.astype(np.int64),
        shape_hashes,
        zlib.crc32(b"Recurrence")
        + np.repeat(np.frexp(bigram_counts)[1].astype(np.int64), bigram_counts),
    )
    bucket_counts = [
        np.unique(hashes % n_buckets, return_counts=True)
        for hashes in feature_groups
        if len(hashes)
    ]
    values = np.concatenate(
        [np.sqrt(counts / counts.sum()) for _, counts in bucket_counts],
        dtype=np.float32,
    )
    return (
        np.concatenate([indices for indices, _ in bucket_counts], dtype=np.int32),
        values,
    )


def train_grader(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    max_examples: int = 8_000,
    max_feature_bytes: int = 64 << 20,
    n_buckets: int = 1 << 18,
    penalty: float = 0.05,
    max_steps: int = 100,
    grade_column: str = "grade",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> GradeModel:
    """Fit the model to the rated documents. Higher grades are better.

    Documents are sampled in id-hash order until ``max_examples`` or ``max_feature_bytes`` is reached, and only their
    features are collected to the driver. Null ratings are ignored; if a document has several, the lowest is used.
    With fewer than two distinct grades, training is skipped and all weights are zero.
    """

    def featurize(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (rank, grade, *extract_hashed_features(text, n_buckets))
            for rank, grade, text in rows
        )

    sample_df = sample_labelled_documents(
        docs, ratings, grade_column, max_examples, id_column, text_column
    )
    schema = "rank BIGINT, grade DOUBLE, features ARRAY<INT>, amounts ARRAY<FLOAT>"
    features_df = map_rows(
        sample_df.selectExpr("rank", "label", f"{text_bytes('text')} AS text"),
        featurize,
        schema,
    )
    examples = (
        _limit_examples_by_bytes(materialize(features_df), max_feature_bytes)
        .toArrow()
        .sort_by("rank")
    )
    grades, labels = np.unique(examples["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return GradeModel(tuple(grades.tolist()), (), np.zeros(n_buckets, np.float32))
    feature_lists = examples["features"].combine_chunks()
    indptr = feature_lists.offsets.to_numpy()
    indices = feature_lists.values.to_numpy().astype(np.intp)
    scales = (
        _grade_contrast(
            indices,
            np.repeat(labels, np.diff(indptr)),
            np.bincount(labels) / len(labels),
        )
        ** 2
    )
    values = examples["amounts"].combine_chunks().values.to_numpy() * scales[indices]
    weights, thresholds = fit_cumulative_link(
        indptr, indices, values, labels, penalty, max_steps
    )
    weights = np.pad(weights * scales, (0, n_buckets - len(weights))).astype(np.float32)
    return GradeModel(tuple(grades.tolist()), tuple(thresholds.tolist()), weights)


def _limit_examples_by_bytes(examples: DataFrame, max_bytes: int) -> DataFrame:
    """Keep the examples with the lowest ``rank`` that fit in ``max_bytes``. Sorts only the sizes, not the features."""
    cumulative_bytes = (
        f"sum(size(features)) OVER (ORDER BY rank) * {_BYTES_PER_FEATURE} AS filled"
    )
    return examples.join(
        examples.selectExpr("rank", cumulative_bytes).filter(f"filled <= {max_bytes}"),
        "rank",
        "left_semi",
    )


def _grade_contrast(
    indices: np.ndarray, labels: np.ndarray, class_priors: np.ndarray
) -> np.ndarray:
    """Measure how well each feature discriminates between grades, as the range of its log-count ratios.

    Scaling by this (Wang and Manning, 2012) lets a few informative words outweigh the thousands unique to one example.
    """
    feature_counts = np.bincount(indices)
    ratios = [
        (np.bincount(indices[labels == label], minlength=len(feature_counts)) + 1)
        / (feature_counts * prior + 1)
        for label, prior in enumerate(class_priors)
    ]
    return np.ptp(np.log(ratios, dtype=np.float32), axis=0)


def grade_documents(
    docs: DataFrame,
    model: GradeModel,
    min_grade: float,
    *,
    min_probability: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``score``, ``expected_grade``, ``tail_probability`` and ``kept`` flag.

    A document is kept if its tail probability, P(grade >= ``min_grade``), is at least ``min_probability``. Rows are
    scored independently without a shuffle, and null text is treated as empty. A model with no grades returns null
    estimates and keeps every row. Scoring a text requires sorting its terms. Other columns are ignored, and empty
    input yields no rows.
    """
    weights = model.weights

    def score_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            indices, values = extract_hashed_features(text, len(weights))
            yield doc_id, float((weights[indices] * values).sum(dtype=np.float64))

    texts_df = docs.selectExpr(
        f"{ident(id_column)} AS id", f"{text_bytes(text_column)} AS text"
    )
    scores_df = map_rows(
        texts_df, score_rows, f"id {get_column_type(texts_df, 'id')}, score DOUBLE"
    )
    tail_probs = [
        "1D",
        *(
            f"1 / (1 + exp({literal(threshold)} - score))"
            for threshold in model.thresholds
        ),
    ]
    grade_deltas = np.diff(model.grades, prepend=0.0).tolist()
    expected_grade = " + ".join(
        f"{literal(delta)} * {prob}" for delta, prob in zip(grade_deltas, tail_probs)
    )
    tail_prob = next(
        (prob for grade, prob in zip(model.grades, tail_probs) if grade >= min_grade),
        "0D",
    )
    if not model.grades:
        expected_grade = tail_prob = "CAST(NULL AS DOUBLE)"
    return scores_df.selectExpr(
        f"id AS {ident(id_column)}",
        "score",
        f"{expected_grade} AS expected_grade",
        f"{tail_prob} AS tail_probability",
        f"coalesce({tail_prob} >= {literal(float(min_probability))}, true) AS kept",
    )
