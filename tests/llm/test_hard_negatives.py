import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from tableferry.llm import queries
from tableferry.llm.hard_negatives import (
    SEGMENT_LENGTHS,
    MiningCriteria,
    mine_hard_negatives,
)
from tableferry.llm.segment_bounds import (
    MAX_SCORE,
    BandSearch,
    pack_block,
    unpack_blocks,
    with_summaries,
)
from tableferry.sources.files import read_table
from tests.llm.corpus import read_table_rows, expected_training_triples
from tests.support import assert_same_rows, data_dir, get_physical_plan

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT"


def make_vector_block(vectors: np.ndarray, **extra_columns: np.ndarray) -> dict:
    ids = np.arange(len(vectors))
    return unpack_blocks(
        [
            pack_block(
                with_summaries(
                    {"id": ids, "label": ids, "vector": vectors, **extra_columns},
                    SEGMENT_LENGTHS,
                )
            )
        ]
    )


@pytest.mark.parametrize("magnitude", [3, 300, 10**8])
def test_bounds_contain_all_scores_even_when_tight(magnitude):
    samples = np.random.default_rng(0).integers(-magnitude, magnitude, (40, 70))
    vectors = np.vstack([samples, -samples, samples[:, :1].repeat(70, axis=1)])
    block = make_vector_block(vectors)
    scores = vectors @ vectors.T
    widths = []
    for length in SEGMENT_LENGTHS:
        centre, radius = (
            block[f"{name}_{length}"] @ block[f"{name}_{length}"].T
            for name in ("means", "deviations")
        )
        assert (centre - radius <= scores).all() and (scores <= centre + radius).all()
        widths.append(radius.astype(float).sum())
    assert widths == sorted(widths, reverse=True)


def test_search_prunes_at_each_level_and_scores_few_pairs():
    random_walks = np.random.default_rng(1).normal(size=(6000, 64)).cumsum(axis=1)
    vectors = np.floor(
        256 * random_walks / np.linalg.norm(random_walks, axis=1, keepdims=True)
    ).astype(np.int64)
    anchors = make_vector_block(
        vectors[:150],
        lows=np.full((150, 1), -MAX_SCORE),
        stops=np.full((150, 1), MAX_SCORE),
    )
    search = BandSearch(3, False, SEGMENT_LENGTHS)
    top_matches = search.best(anchors, make_vector_block(vectors))

    scores = vectors[:150] @ vectors.T
    np.fill_diagonal(scores, -MAX_SCORE)
    assert (
        top_matches[:, 2].tolist()
        == np.argsort(-scores, kind="stable")[:, :3].ravel().tolist()
    )
    assert (np.diff(search.pairs_by_level) < 0).all() and search.pairs_by_level[
        -1
    ] < search.pairs_by_level[0] / 8


@pytest.mark.parametrize("lane_components", [1 << 22, 1000])
def test_matches_brute_force_with_ties_and_skewed_data(documents, lane_components):
    rng = np.random.default_rng(2)
    rows = [
        (n, (rng.integers(-2, 3, 5) / 4).tolist(), int(rng.choice([0, 0, 1, 2, 3])))
        for n in range(-50, 850)
    ]
    rows = [
        (n, rows[0][1] if n % 3 == 0 else vector, label) for n, vector, label in rows
    ]
    triplets_df = mine_hard_negatives(
        documents(rows, VECTOR_SCHEMA),
        "vec_id % 4 = 0",
        lane_components=lane_components,
    )
    assert_same_rows(triplets_df, expected_training_triples(rows, every=4))
    assert not any(
        join in get_physical_plan(triplets_df) for join in ("Cartesian", "NestedLoop")
    )


def test_ignores_invalid_and_duplicate_rows(documents):
    valid_rows = [
        (0, [1.0, 0.0], 1),
        (1, [100 / 256], 1),
        (2, [], 1),
        (3, [-1.0, 9.0, 9.0], 1),
        (10, [1.0], 7),
    ]
    valid_rows += [(n, [n / 256, 1.0], 2) for n in (49, 50, 95, 96)] + [
        (5, [0.001, 5.0], 3)
    ]
    ignored_rows = [
        (11, None, 2),
        (12, [0.3], None),
        (None, [0.3], 2),
        (95, [0.3], 5),
        (20, [None], 1),
        *valid_rows,
    ]
    ignored_rows += [
        (n, [0.3, x], 2)
        for n, x in enumerate([None, math.nan, math.inf, -math.inf], 13)
    ]
    triplets_df = mine_hard_negatives(
        documents(valid_rows + ignored_rows, VECTOR_SCHEMA), "vec_id IN (0, 10, 20)"
    )
    assert_same_rows(
        triplets_df,
        [
            (0, 1, 1, 95, 25600, 95 * 256),
            (0, 1, 2, 50, 25600, 50 * 256),
            (0, 2, 1, 5, 0, 0),
        ],
    )


def test_supports_custom_criteria_column_names_and_label_types(table):
    vectors_df = table(
        zip(range(1, 6), ([4], [3], [2], [3], [3]), "aaabc"),
        "n INT, v ARRAY<INT>, c STRING",
    )
    criteria = MiningCriteria(
        positives=1, negatives=1, min_percent=0, max_percent=100, scale=1
    )
    triplets_df = mine_hard_negatives(
        vectors_df,
        "n = 1",
        criteria,
        id_column="n",
        vector_column="v",
        label_column="c",
    )
    assert_same_rows(triplets_df, [(1, 2, 1, 4, 12, 12)])


def test_raises_on_int64_score_overflow(documents):
    with pytest.raises(PythonException, match="smaller scale"):
        mine_hard_negatives(documents([(0, [1e30], 1)], VECTOR_SCHEMA), "true")


def test_empty_input_or_no_anchors_returns_no_rows(documents):
    assert mine_hard_negatives(documents([], VECTOR_SCHEMA), "true").collect() == []
    assert (
        mine_hard_negatives(documents([(1, [], 1)], VECTOR_SCHEMA), "NULL").collect()
        == []
    )


def test_job_matches_brute_force(spark):
    expected = expected_training_triples(
        read_table_rows("sf0.1", "embeddings", "vec_id", "embedding", "label"), every=50
    )
    triplets_df = queries.build_training_triplets(
        read_table(spark, data_dir("sf0.1"), "embeddings")
    )
    assert len(expected) > 400 and dict(triplets_df.dtypes) == dict.fromkeys(
        triplets_df.columns, "bigint"
    ) | {"rank": "int"}
    assert_same_rows(triplets_df, expected)
