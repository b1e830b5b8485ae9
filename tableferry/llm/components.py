"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from tableferry.frames import aggregate, lookup_join
from tableferry.session import materialize, materialize_with_counts

_NUM_SALTS = 64


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Run a ``lookup_join`` salted with a hash of the ``salt_by`` column, spreading skewed keys across tasks.

    Each lookup row is replicated only for the salts that occur with its key.
    """
    salted_df = df.selectExpr("*", f"pmod(xxhash64({salt_by}), {_NUM_SALTS}) AS salt")
    replicated_df = lookup_join(
        salted_df.select(join_key, "salt").distinct(), lookup_df, [join_key]
    )
    return lookup_join(salted_df, replicated_df, [join_key, "salt"]).drop("salt")


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Edges must have ``high`` > ``low``.

    Roots themselves are omitted. An iteration never increases the edge count or collects a node's neighbors in a
    single task, and the number of iterations is logarithmic in the size of the largest component.
    """
    edges_df = materialize(edges_df.select("high", "low").distinct())
    while True:
        neighbors_df = edges_df.selectExpr(
            "stack(2, high, low, low, high) AS (node, other)"
        )
        nodes_df = aggregate(
            neighbors_df,
            ["node"],
            "least(node, min(other)) AS root",
            "count(*) AS degree",
        )
        nodes_df, (n_internal_nodes,) = materialize_with_counts(
            nodes_df, "root < node AND degree > 1"
        )
        if not n_internal_nodes:
            return edges_df.selectExpr("high AS node", "low AS root")
        large_star_df = salted_lookup_join(
            edges_df.toDF("high", "node"), nodes_df, "node", "high"
        ).selectExpr("high", "root AS low")
        roots_df = aggregate(large_star_df, ["high"], "min(low) AS root")
        small_star_df = lookup_join(large_star_df, roots_df, ["high"]).selectExpr(
            "IF(low = root, high, low) AS high", "root AS low"
        )
        edges_df = materialize(small_star_df.distinct())
