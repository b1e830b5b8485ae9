"""Hard negative mining for contrastive learning: triplets of an anchor, a positive and a close-scoring negative.

Vectors are stored in small blocks with their segment summaries. Anchors and candidate rows are each hashed into
bounded-size partitions (the ``lane`` columns), and each task compares one anchor partition with one candidate
partition. Nothing is broadcast, and frequent labels or vectors cannot cause task skew. The search is exact, with cost
proportional to the number of anchors times the number of rows.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tableferry.frames import aggregate
from tableferry.functions.sql import ident, literal
from tableferry.llm.segment_bounds import (
    MAX_SCORE,
    BandSearch,
    pack_block,
    unpack_blocks,
    with_summaries,
)
from tableferry.session import materialize

SEGMENT_LENGTHS = (32, 8, 2)
PARTITION_COMPONENTS = 1 << 22

_BLOCKS_PER_PARTITION = 128


@dataclass(frozen=True)
class MiningCriteria:
    """Triplet selection settings. Scores are inner products of vectors quantized with ``floor(scale * x)``.

    An anchor's ``positives`` are the top-scoring other rows with the same label. Each positive's ``negatives`` are the
    top-scoring rows with a different label that fall between ``min_percent`` and ``max_percent`` of its score. The
    upper bound excludes rows that are probably mislabelled. A positive that scores below zero has no such band.
    """

    positives: int = 5
    negatives: int = 3
    min_percent: int = 50
    max_percent: int = 95
    scale: float = 256.0

    def __post_init__(self):
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.min_percent <= self.max_percent <= 200
        ):
            raise ValueError(
                "ask for at least one positive and negative, in a band between 0 and 200 percent"
            )


def mine_hard_negatives(
    vectors: DataFrame,
    anchor_predicate: str,
    criteria: MiningCriteria = MiningCriteria(),
    *,
    segment_lengths: Sequence[int] = SEGMENT_LENGTHS,
    lane_components: int = PARTITION_COMPONENTS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Mine training triplets for the rows that match ``anchor_predicate``.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores. Matches are ranked by descending
    score, with ties going to the smaller id. Rows with a null id, label or vector, or with a null or non-finite
    component, are dropped. Rows are deduplicated by id, keeping the smallest label and vector. Short and empty vectors
    are zero-padded. Other columns are ignored, and empty input produces no rows. The job fails if components are large
    enough that a score could overflow 64 bits.
    """
    rows = materialize(
        _quantize_vectors(
            vectors,
            anchor_predicate,
            criteria.scale,
            id_column,
            vector_column,
            label_column,
        )
    )
    n_rows, n_anchors, dimension = rows.selectExpr(
        "count(*)", "count_if(is_anchor)", "max(size(vector))"
    ).first()
    dimension = max(dimension or 0, 1)
    index = _SummaryIndex(
        rows.drop("is_anchor"), n_rows, dimension, segment_lengths, lane_components
    )
    anchors = rows.filter("is_anchor").drop("is_anchor")

    unbounded_anchors = anchors.selectExpr(
        "*", f"array({-MAX_SCORE}L) AS lows", f"array({MAX_SCORE}L) AS stops"
    )
    neighbours = index.search(
        unbounded_anchors, n_anchors, bands=1, count=criteria.positives, same_label=True
    )
    positives = materialize(
        neighbours.selectExpr(
            "anchor_id", "rank - 1 AS band", "id AS positive_id", "score"
        )
    )

    def scale_score(percent: int) -> str:
        return f"CAST(score AS DECIMAL(19, 0)) * {percent} / 100"

    scores = aggregate(
        positives,
        ["anchor_id AS id"],
        "sort_array(collect_list(score), false) AS scores",
    )
    banded_anchors = anchors.join(scores, "id").selectExpr(
        *anchors.columns,
        f"transform(scores, score -> bigint(ceil({scale_score(criteria.min_percent)}))) AS lows",
        f"transform(scores, score -> bigint(floor({scale_score(criteria.max_percent)})) + 1) AS stops",
    )
    negatives = index.search(
        banded_anchors,
        n_anchors,
        bands=criteria.positives,
        count=criteria.negatives,
        same_label=False,
    )
    return negatives.join(
        positives.withColumnRenamed("score", "positive_score"), ["anchor_id", "band"]
    ).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantize_vectors(
    vectors: DataFrame,
    anchor_predicate: str,
    scale: float,
    id_column: str,
    vector_column: str,
    label_column: str,
) -> DataFrame:
    """Return one quantized row per valid id. Labels of any type are hashed to 64 bits, collision-free for integers."""
    input_df = vectors.selectExpr(
        f"bigint({ident(id_column)}) AS id",
        f"{ident(label_column)} AS label",
        f"{ident(vector_column)} AS vector",
        f"coalesce({anchor_predicate}, false) AS is_anchor",
    )
    is_finite = "forall(vector, x -> abs(double(x)) < double('Infinity'))"
    quantize_expr = (
        f"transform(vector, x -> floor({literal(float(scale))} * double(x))) AS vector"
    )
    valid_df = input_df.filter(f"id IS NOT NULL AND label IS NOT NULL AND {is_finite}")
    quantized_df = valid_df.selectExpr(
        "id", f"struct(label, {quantize_expr}) AS row", "is_anchor"
    )
    deduplicated_df = aggregate(
        quantized_df, ["id"], "min(row) AS row", "bool_or(is_anchor) AS is_anchor"
    )
    return deduplicated_df.selectExpr(
        "id", "xxhash64(row.label) AS label", "row.vector", "is_anchor"
    )


class _SummaryIndex:
    def __init__(
        self,
        rows: DataFrame,
        n_rows: int,
        dimension: int,
        segment_lengths: Sequence[int],
        lane_components: int,
    ):
        self._dimension = dimension
        self._segment_lengths = tuple(segment_lengths)
        self._lane_rows = max(1, lane_components // dimension)
        self._lanes = max(
            math.ceil(n_rows / self._lane_rows),
            rows.sparkSession.sparkContext.defaultParallelism,
        )
        self._blocks = materialize(self._summarised(rows, self._lanes))

    def search(
        self,
        anchors: DataFrame,
        n_anchors: int,
        *,
        bands: int,
        count: int,
        same_label: bool,
    ) -> DataFrame:
        """Return the top ``count`` rows per ``anchor_id`` and ``band``, with ``id``, ``score`` and ``rank``."""
        n_partitions = max(1, math.ceil(n_anchors / self._lane_rows))
        segment_lengths = self._segment_lengths
        schema = StructType.fromDDL(
            "anchor_id BIGINT, band BIGINT, id BIGINT, score BIGINT"
        )

        def search_partition_pair(
            anchor_table: pa.Table, candidate_table: pa.Table
        ) -> pa.Table:
            matches = np.zeros((0, len(schema)), np.int64)
            if len(anchor_table) and len(candidate_table):
                blocks = (
                    unpack_blocks(table["block"].to_pylist())
                    for table in (anchor_table, candidate_table)
                )
                matches = BandSearch(count, same_label, segment_lengths).best(*blocks)
            return pa.table(list(matches.T), schema.names)

        def replicate_and_group(
            blocks: DataFrame, partition_column: str, other_column: str, n_replicas: int
        ):
            replicated = blocks.selectExpr(
                f"lane AS {partition_column}",
                f"explode(sequence(0, {n_replicas - 1})) AS {other_column}",
                "block",
            )
            return replicated.groupBy("anchor_lane", "row_lane")

        anchor_groups = replicate_and_group(
            self._summarised(anchors, n_partitions, bands),
            "anchor_lane",
            "row_lane",
            self._lanes,
        )
        matches = anchor_groups.cogroup(
            replicate_and_group(self._blocks, "row_lane", "anchor_lane", n_partitions)
        ).applyInArrow(search_partition_pair, schema)
        rank_expr = "row_number() OVER (PARTITION BY anchor_id, band ORDER BY score DESC, id) AS rank"
        return matches.selectExpr("*", rank_expr).filter(f"rank <= {count}")

    def _summarised(
        self, rows: DataFrame, n_partitions: int, bands: int = 0
    ) -> DataFrame:
        """Pack rows into summarised blocks, assigning each to a partition (``lane``) by the hash of its first id."""
        widths = {"vector": self._dimension, "lows": bands, "stops": bands}
        block_size = max(1, self._lane_rows // _BLOCKS_PER_PARTITION)
        segment_lengths = self._segment_lengths

        def column_to_numpy(chunk: pa.RecordBatch, name: str) -> np.ndarray:
            return (
                _pad_to_matrix(chunk[name], widths[name])
                if name in widths
                else chunk[name].to_numpy()
            )

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[start : start + block_size]
                for batch in batches
                for start in range(0, len(batch), block_size)
            ):
                block = with_summaries(
                    {name: column_to_numpy(chunk, name) for name in chunk.schema.names},
                    segment_lengths,
                )
                yield pa.record_batch(
                    {"first_id": chunk["id"][:1], "block": [pack_block(block)]}
                )

        blocks = rows.mapInArrow(build_blocks, "first_id BIGINT, block BINARY")
        return blocks.selectExpr(
            f"int(pmod(xxhash64(first_id), {n_partitions})) AS lane", "block"
        )


def _pad_to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(lists), width), np.int64)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = (
        lists.flatten().to_numpy()
    )
    return matrix
