"""Compute load order, load levels, cycles and transitive dependencies for every database in a catalog.

The input has one row per column with ``db_name``, ``table_name`` and ``ref_table``; any edge list with those columns
works. All databases are processed together with iterative joins, regardless of size. Each iteration is materialized to
the shared folder and keeps only unresolved tables, so the work shrinks as tables and databases are resolved.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tableferry.frames import aggregate, lookup_join, union_all
from tableferry.operators.forests import NODE_KEY, PARENT_KEY, forest_ranks
from tableferry.operators.ordering import number_rows
from tableferry.session import materialize, materialize_with_counts

MAX_SORT_KEY_NAMES = 24

_MAX_PATH_LENGTH = 2**30 - 1
_MAX_FAN_OUT = 8


class _PathMeasure(NamedTuple):
    """SQL for the value of one node (``itself``), one edge (``link``), and an upper plus a lower path (``joined``)."""

    name: str
    itself: str
    link: str
    joined: str


_LOAD_LEVEL = _PathMeasure(
    "load_level", "0", "1", f"least({{upper}} + {{lower}}, {_MAX_PATH_LENGTH})"
)


def _sort_key(max_names: int) -> _PathMeasure:
    """Build the sort key measure: take the greatest parent key, drop names smaller than the table's, append its name.

    The key lists the ancestors that block the table longest, so sorting by it gives the lexicographic topological
    order. Keys are truncated to the first ``max_names`` names, which do not depend on the remaining ones.
    """
    concat_expr = f"slice(concat(filter({{upper}}, name -> name > {{lower}}[0]), {{lower}}), 1, {max_names})"
    return _PathMeasure(
        "sort_key", "array(table_name)", "array(table_name)", concat_expr
    )


def dependency_edges(catalog: DataFrame) -> DataFrame:
    """Return one row per table and direct parent, ignoring self-references and references to unknown tables."""
    edges = catalog.filter("ref_table != table_name").selectExpr(
        *NODE_KEY, "ref_table AS parent_table"
    )
    return lookup_join(
        edges.distinct(), _as_parent(catalog).distinct(), PARENT_KEY, "left_semi"
    )


def load_order(catalog: DataFrame, key_names: int = MAX_SORT_KEY_NAMES) -> DataFrame:
    """Number each database's tables in lexicographic topological order. Tables in or downstream of a cycle get null.

    Tables are sorted by a key of at most ``key_names`` names. Tables deep in a chain of descending names share the
    same truncated key, so a rank breaks the tie. The resulting order does not depend on the key length.
    """
    keyed = _compute_max_paths(catalog, _sort_key(key_names)).selectExpr(
        "*", "sort_key IS NULL AS is_unplaced"
    )
    tied = keyed.filter(f"size(sort_key) = {key_names}").selectExpr(
        *NODE_KEY, "element_at(sort_key, -1) AS head"
    )
    ranked = (
        keyed.selectExpr("*", "0L AS rank")
        if tied.isEmpty()
        else lookup_join(keyed, _ranks(tied, catalog), NODE_KEY)
    )
    numbered = number_rows(
        ranked,
        ["db_name"],
        ["is_unplaced", "sort_key", "rank", "table_name"],
        "position",
    )
    db_status = aggregate(
        keyed, ["db_name"], "NOT bool_or(is_unplaced) AS order_complete"
    )
    position_expr = "IF(is_unplaced, NULL, CAST(position AS INT)) AS load_position"
    return lookup_join(
        numbered.selectExpr(*NODE_KEY, "parent_count", position_expr),
        db_status,
        ["db_name"],
    )


def compute_load_levels(catalog: DataFrame) -> DataFrame:
    """Assign each table its parents' maximum level plus one. Tables at the same level can be loaded in parallel."""
    levels = _compute_max_paths(catalog, _LOAD_LEVEL)
    wave_sizes = aggregate(
        levels, ["db_name", "load_level"], "nullif(count(load_level), 0) AS wave_size"
    )
    return lookup_join(levels, wave_sizes, ["db_name", "load_level"]).selectExpr(
        *NODE_KEY, "load_level", "load_level IS NOT NULL AS is_resolved", "wave_size"
    )


def find_cycle_groups(catalog: DataFrame) -> DataFrame:
    """Find the strongly connected components (SCCs) of two or more tables, each named after its smallest member.

    Only tables without a load level are searched. Each is labelled with its smallest ancestor and descendant. Tables in
    an SCC share both labels, so edges between differently labelled tables are dropped, and a table whose two labels are
    equal belongs to that label's SCC. Each pass resolves at least one SCC per connected component and splits the rest.
    """
    unresolved = _as_parent(
        _compute_max_paths(catalog, _LOAD_LEVEL).filter("load_level IS NULL")
    )
    edges, (pending_count,) = materialize_with_counts(
        lookup_join(dependency_edges(catalog), unresolved, PARENT_KEY, "left_semi"),
        "true",
    )
    scc_edges = [
        edges.filter("false").selectExpr(*NODE_KEY, "parent_table AS group_name")
    ]
    while pending_count:
        labels = _propagate_min_labels(edges)
        same_label_edges = edges.join(labels, NODE_KEY).join(
            _as_parent(labels, "above", "below"), [*PARENT_KEY, "above", "below"]
        )
        same_label_edges, (pending_count,) = materialize_with_counts(
            same_label_edges, "above != below"
        )
        scc_edges.append(
            same_label_edges.filter("above = below").selectExpr(
                *NODE_KEY, "above AS group_name"
            )
        )
        edges = same_label_edges.filter("above != below").select(
            *NODE_KEY, "parent_table"
        )
    members = aggregate(
        union_all(scc_edges), [*NODE_KEY, "group_name"], "count(*) AS parents_in_group"
    )
    sizes = aggregate(members, ["db_name", "group_name"], "count(*) AS group_size")
    groups = lookup_join(members, sizes, ["db_name", "group_name"])
    return groups.select(*NODE_KEY, "group_name", "group_size", "parents_in_group")


def find_transitive_dependencies(catalog: DataFrame) -> DataFrame:
    """Return each table's direct and transitive dependencies, with the shortest distance to each.

    Runs a breadth-first search from all tables at once. A table is dropped from the state when its search finishes.
    """
    edges, (frontier_size,) = materialize_with_counts(
        dependency_edges(catalog).selectExpr("*", "1 AS distance"), "true"
    )
    next_hops = _as_parent(edges, "parent_table AS beyond")
    visited, frontiers = edges, [edges]
    while frontier_size:
        expanded = (
            frontiers[-1].join(next_hops, PARENT_KEY).filter("beyond != table_name")
        )
        reached = visited.join(
            frontiers[-1].select(*NODE_KEY).distinct(), NODE_KEY, "left_semi"
        ).unionByName(
            expanded.selectExpr(
                *NODE_KEY, "beyond AS parent_table", "distance + 1 AS distance"
            )
        )
        is_new = f"distance = {len(frontiers) + 1}"
        min_distances = aggregate(
            reached, [*NODE_KEY, "parent_table"], "min(distance) AS distance"
        )
        visited, (frontier_size,) = materialize_with_counts(min_distances, is_new)
        frontiers.append(visited.filter(is_new))
    return union_all(frontiers).withColumnRenamed("parent_table", "required_table")


def _as_parent(nodes: DataFrame, *values: str) -> DataFrame:
    return nodes.selectExpr("db_name", "table_name AS parent_table", *values)


def _ranks(tied: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute a tie-breaking ``rank`` for tables with the same ``head``.

    These tables are consecutive in the load order, so only the edges between them matter. Each table keeps a single
    parent and the resulting forest is ranked. If no table precedes one of its other parents, the order is also the
    lexicographically smallest for the full graph. Otherwise each table switches to its last-ranked parent, which can
    only increase the keys. The initial choice is the deepest parent, which is usually correct.
    """
    outgoing_edges = lookup_join(dependency_edges(catalog), tied, NODE_KEY, "inner")
    internal_edges = lookup_join(
        outgoing_edges, _as_parent(tied, "head"), [*PARENT_KEY, "head"], "left_semi"
    )
    edges = materialize(internal_edges.select(*NODE_KEY, "parent_table"))
    graph = tied.select(*NODE_KEY).unionByName(
        edges.toDF(*NODE_KEY, "ref_table"), allowMissingColumns=True
    )

    def select_last_parents(ranks: DataFrame) -> tuple[DataFrame, list[int]]:
        parents = lookup_join(
            edges, _as_parent(ranks, "rank AS parent_rank"), PARENT_KEY
        )
        last_parents = aggregate(
            parents, NODE_KEY, "max(struct(parent_rank, parent_table)) AS last"
        )
        return materialize_with_counts(
            lookup_join(ranks, last_parents, NODE_KEY).select(
                *NODE_KEY, "rank", "last.*"
            ),
            "parent_rank > rank",
        )

    forest, _ = select_last_parents(
        _compute_max_paths(graph, _LOAD_LEVEL).selectExpr(
            *NODE_KEY, "load_level AS rank"
        )
    )
    order_violations = True
    while order_violations:
        forest, (order_violations,) = select_last_parents(forest_ranks(forest))
    return forest.select(*NODE_KEY, "rank")


def _compute_max_paths(catalog: DataFrame, measure: _PathMeasure) -> DataFrame:
    """Compute each table's ``parent_count`` and the maximum ``measure`` over all paths from its ancestors.

    The measure is null in or downstream of a cycle. The state has one row per table, with the ``best`` value so far and
    the pending ``paths``, each with a ``parent_table`` and a ``value``. A table is resolved when no paths are pending.
    """
    is_pending = "size(paths) > 0"
    edges = dependency_edges(catalog).selectExpr(
        *NODE_KEY, f"struct(parent_table, {measure.link} AS value) AS path"
    )
    graph = catalog.select(*NODE_KEY).unionByName(edges, allowMissingColumns=True)
    tables = aggregate(
        graph, NODE_KEY, f"{measure.itself} AS best", "collect_list(path) AS paths"
    )
    tables, (pending_count,) = materialize_with_counts(tables, is_pending)
    results = [
        tables.selectExpr(
            *NODE_KEY,
            "size(paths) AS parent_count",
            f"IF({is_pending}, NULL, best) AS best",
        )
    ]
    prev_pending_count = None
    # In an acyclic graph every iteration resolves at least one table, so no progress indicates a cycle.
    while pending_count and pending_count != prev_pending_count:
        prev_pending_count = pending_count
        tables, (pending_count,) = materialize_with_counts(
            _extend_paths(tables, measure), is_pending
        )
        results.append(
            tables.filter(f"NOT {is_pending}").selectExpr(
                *NODE_KEY, "0 AS parent_count", "best"
            )
        )
    agg_exprs = "max(parent_count) AS parent_count", f"max(best) AS {measure.name}"
    return materialize(aggregate(union_all(results), NODE_KEY, *agg_exprs))


def _extend_paths(tables: DataFrame, measure: _PathMeasure) -> DataFrame:
    """Extend each path with its parent's paths, using one join and one aggregation. Each iteration halves a chain.

    To limit fan-out, a path is not extended while its parent has too many pending paths. A resolved table stays in the
    state only while some path ends at it. A table's children are never collected, however many there are.
    """

    def combine_measures(upper: str) -> str:
        return measure.joined.format(upper=upper, lower="value")

    parent_states = _as_parent(
        tables.filter(f"size(paths) <= {_MAX_FAN_OUT}"), "struct(best, paths) AS far"
    )
    joined = tables.selectExpr(*NODE_KEY, "best", "inline(paths)").join(
        parent_states, PARENT_KEY, "left"
    )
    extended_path = f"named_struct('parent_table', path.parent_table, 'value', {combine_measures('path.value')})"
    child = f"""struct(table_name, IF(far IS NULL, best, greatest(best, {combine_measures("far.best")})) AS best,
        IF(far IS NULL, array(struct(parent_table, value)), transform(far.paths, path -> {extended_path})) AS paths)"""
    resolved_parent = "IF(size(far.paths) = 0, struct(parent_table AS table_name, far.best, far.paths), NULL)"
    updates = joined.selectExpr(
        "db_name", f"inline(array_compact(array({child}, {resolved_parent})))"
    )
    merged = aggregate(
        updates,
        NODE_KEY,
        "max(best) AS best",
        "sort_array(flatten(collect_set(paths))) AS paths",
    )
    max_path_per_parent = "filter(paths, (path, k) -> NOT path.parent_table <=> get(paths, k + 1).parent_table)"
    return merged.selectExpr(*NODE_KEY, "best", f"{max_path_per_parent} AS paths")


def _propagate_min_labels(edges: DataFrame) -> DataFrame:
    """Label each table with the smallest name among its ancestors and among its descendants, both including itself.

    Labels propagate along edges and along one ``hop`` pointer per table. Pointer doubling speeds up long cycles.
    """
    both_directions = """stack(2, true, parent_table, table_name, false, table_name, parent_table)
        AS (above, table_name, onward)"""
    adjacency = edges.selectExpr("db_name", both_directions)
    endpoints = adjacency.selectExpr(
        "db_name",
        "above",
        "stack(2, onward, table_name, table_name, NULL) AS (table_name, hop)",
    )
    labels = aggregate(
        endpoints,
        [*NODE_KEY, "above"],
        "table_name AS label",
        "true AS changed",
        "min(hop) AS hop",
    )
    changes = True
    while changes:
        hop_labels = labels.selectExpr(
            "db_name",
            "above",
            "table_name AS hop",
            "label AS far_label",
            "hop AS far_hop",
        )
        after_hop = lookup_join(
            labels, hop_labels, ["db_name", "above", "hop"]
        ).selectExpr(
            *NODE_KEY,
            "above",
            "least(label, far_label) AS label",
            "coalesce(far_label < label, false) AS changed",
            "coalesce(far_hop, hop) AS hop",
        )
        messages = adjacency.join(
            labels.filter("changed"), [*NODE_KEY, "above"]
        ).selectExpr(
            "db_name",
            "onward AS table_name",
            "above",
            "label",
            "changed",
            "NULL AS hop",
        )
        agg_exprs = "min(struct(label, changed)) AS best", "max(hop) AS hop"
        min_labels = aggregate(
            after_hop.unionByName(messages), [*NODE_KEY, "above"], *agg_exprs
        )
        labels, (changes,) = materialize_with_counts(
            min_labels.selectExpr(*NODE_KEY, "above", "best.*", "hop"), "changed"
        )
    return aggregate(
        labels,
        NODE_KEY,
        "min(IF(above, label, NULL)) AS above",
        "min(IF(above, NULL, label)) AS below",
    )
