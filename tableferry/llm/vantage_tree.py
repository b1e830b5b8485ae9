"""Find all pairs of 64-bit fingerprints within a small Hamming distance using a vantage-point tree.

Each node partitions its fingerprints by distance from a vantage point. By the triangle inequality, that distance
differs by at most ``r`` for fingerprints at most ``r`` bits apart, so only those near the boundary need both sides.

Spark builds the top of the tree level by level, replicating fingerprints just outside a boundary into the inner
shard. Each shard then fits in one task, which builds and searches the remaining subtree. With ``r = 2``, about a fifth
of a node is replicated per level. This fraction grows with ``r``, so the method suits distances up to about 4.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tableferry.frames import aggregate, lookup_join, union_all
from tableferry.session import materialize, materialize_with_counts

MIN_SHARD_SIZE = 4096
MAX_SHARD_SIZE = 1 << 20
_MAX_OVERLAP = 0.3
_DENSE_SHARD_FACTOR = 4
_LEAF_SIZE = 256
_QUERIES_PER_BATCH = 4096


def find_close_pairs(
    points: DataFrame, max_distance: int, shard_size: int | None = None
) -> DataFrame:
    """Return each pair ``low < high`` of the distinct ``fingerprint`` values within ``max_distance`` bits, once."""

    def find_shard_pairs(shard: pa.Table) -> pa.Table:
        fingerprints, replica_levels = _sorted_columns(
            shard, "fingerprint", "guest_levels"
        )
        low, high = np.concatenate(
            [np.empty((2, 0), np.intp), *_search_tree(fingerprints, max_distance)],
            axis=1,
        )
        # Skip pairs replicated across the same boundary, since the outer subtree already emits them.
        keep_mask = (replica_levels[low] & replica_levels[high]) == 0
        return pa.table(
            {"high": fingerprints[high[keep_mask]], "low": fingerprints[low[keep_mask]]}
        )

    return (
        _build_shards(points, max_distance, shard_size)
        .groupBy("node")
        .applyInArrow(find_shard_pairs, "high BIGINT, low BIGINT")
    )


def find_spanning_edges(
    points: DataFrame, max_distance: int, shard_size: int | None = None
) -> DataFrame:
    """Return edges spanning the connected components of ``find_close_pairs``, at most one per fingerprint and shard."""

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        (fingerprints,) = _sorted_columns(shard, "fingerprint")
        parents = list(range(len(fingerprints)))

        def find_root(idx: int) -> int:
            while parents[idx] != idx:
                parents[idx] = idx = parents[parents[idx]]
            return idx

        for pairs in _search_tree(fingerprints, max_distance):
            for pair in pairs.T.tolist():
                low_root, high_root = sorted(map(find_root, pair))
                parents[high_root] = low_root
        roots = fingerprints[list(map(find_root, range(len(fingerprints))))]
        return pa.table(
            {
                "high": fingerprints[roots != fingerprints],
                "low": roots[roots != fingerprints],
            }
        )

    return (
        _build_shards(points, max_distance, shard_size)
        .groupBy("node")
        .applyInArrow(find_shard_edges, "high BIGINT, low BIGINT")
    )


def _build_shards(
    points: DataFrame, max_distance: int, shard_size: int | None
) -> DataFrame:
    """Split nodes near their median distance until each has at most ``shard_size`` fingerprints.

    ``shard_size`` defaults to the number of fingerprints per core, clamped to fixed limits. Node ``n`` has children
    ``2n`` and ``2n + 1`` and uses the hash of ``n`` as its vantage point. Medians adapt to the data, so dense clusters
    are split too. However, much of a dense cluster lies near any boundary, so its size limit is a few times larger.
    """
    if not 0 <= max_distance <= 64:
        raise ValueError("fingerprints differ in 0 to 64 bits")
    assigned, (n_points,) = materialize_with_counts(
        points.selectExpr("fingerprint", "1L AS node", "0L AS guest_levels"), "true"
    )
    if shard_size is None:
        points_per_core = (
            n_points // points.sparkSession.sparkContext.defaultParallelism
        )
        shard_size = min(max(points_per_core, MIN_SHARD_SIZE), MAX_SHARD_SIZE)
    distance_expr = "bit_count(fingerprint ^ xxhash64(node))"
    leaf_shards = []
    for level in range(62):
        splits, (n_splits,) = materialize_with_counts(
            _choose_splits(assigned, distance_expr, max_distance, shard_size), "true"
        )
        if not n_splits:
            break
        leaf_shards.append(lookup_join(assigned, splits, ["node"], "left_anti"))
        children_expr = f"""array_compact(array(
            IF({distance_expr} <= radius + {max_distance}, 2 * node, NULL), IF({distance_expr} > radius, 2 * node + 1, NULL)))"""
        replica_bit = (
            f"IF(child = 2 * node AND {distance_expr} > radius, {1 << level}L, 0L)"
        )
        exploded = lookup_join(assigned, splits, ["node"], "inner").selectExpr(
            "*", f"explode({children_expr}) AS child"
        )
        next_level = exploded.selectExpr(
            "fingerprint",
            "child AS node",
            f"guest_levels | {replica_bit} AS guest_levels",
        )
        assigned = materialize(next_level)
    return union_all([*leaf_shards, assigned])


def _choose_splits(
    assigned: DataFrame, distance_expr: str, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each ``node`` to split and the ``radius`` that minimizes the size of its larger child."""
    histogram = aggregate(
        assigned, ["node", f"{distance_expr} AS radius"], "count(*) AS n"
    )
    window_prefix = "PARTITION BY node ORDER BY radius RANGE BETWEEN"
    candidates = histogram.selectExpr(
        "*",
        "sum(n) OVER (PARTITION BY node) AS size",
        f"sum(n) OVER ({window_prefix} UNBOUNDED PRECEDING AND {max_distance} FOLLOWING) AS near",
        f"sum(n) OVER ({window_prefix} 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS far",
    )
    best_split_expr = "min(struct(greatest(near, far) AS larger, near + far - size AS copied, radius, size)) AS best"
    best_splits = aggregate(
        candidates.filter("near < size"), ["node"], best_split_expr
    ).select("node", "best.*")
    size_limit = (
        f"{shard_size} * IF(copied > {_MAX_OVERLAP} * size, {_DENSE_SHARD_FACTOR}, 1)"
    )
    return best_splits.filter(f"size > {size_limit}").select("node", "radius")


def _sorted_columns(shard: pa.Table, *names: str) -> list[np.ndarray]:
    sorted_shard = shard.sort_by("fingerprint")
    return [sorted_shard[name].to_numpy() for name in names]


def _search_tree(fingerprints: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Yield index pairs ``low < high`` within ``max_distance`` bits, querying all fingerprints in one traversal."""
    bits = fingerprints.view(np.uint64)
    stack = [(np.arange(len(bits)), np.arange(len(bits)))]
    while stack:
        members, queries = stack.pop()
        vantage_point = bits[members[len(members) // 2]]
        distances = np.bitwise_count(bits[members] ^ vantage_point)
        if len(members) > _LEAF_SIZE and distances.any():
            radius = min(int(np.median(distances)), int(distances.max()) - 1)
            query_distances = np.bitwise_count(bits[queries] ^ vantage_point).astype(
                np.int16
            )
            stack.append(
                (
                    members[distances <= radius],
                    queries[query_distances - max_distance <= radius],
                )
            )
            stack.append(
                (
                    members[distances > radius],
                    queries[query_distances + max_distance > radius],
                )
            )
            continue
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            query_batch = queries[start : start + _QUERIES_PER_BATCH]
            is_close = (
                np.bitwise_count(bits[query_batch, None] ^ bits[members])
                <= max_distance
            )
            query_idx, member_idx = np.divmod(np.flatnonzero(is_close), len(members))
            pairs = np.stack([query_batch[query_idx], members[member_idx]])
            yield pairs[:, pairs[0] < pairs[1]]
