"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.operators.lookup import lookup
from bankloom.scratch import materialize


def connected_components(memberships: DataFrame, member: str, group: str) -> DataFrame:
    """Assign each ``member`` a ``component``: the smallest member connected to it through shared groups.

    Null groups create no edges. Each group is expanded into a star graph rather than into all pairs.
    """
    hubs = memberships.groupBy(group).agg(F.expr(f"min({member}) AS b"))
    star_edges = (
        lookup(memberships, hubs, [group])
        .selectExpr(f"{member} AS a", "b")
        .filter("a != b")
    )
    leaders = find_component_leaders(star_edges.distinct())
    min_nodes = leaders.groupBy("leader").agg(F.expr("min(node) AS smallest"))
    components = lookup(leaders, min_nodes, ["leader"]).selectExpr(
        f"node AS {member}", "smallest"
    )
    members = memberships.select(member).distinct()
    return members.join(components, member, "left").selectExpr(
        member, f"coalesce(smallest, {member}) AS component"
    )


def find_component_leaders(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edge_list`` to the ``leader`` representing its connected component.

    Each iteration merges every node into its neighbour of lowest random rank, which shrinks any graph by a
    constant factor (Bögeholz et al., "In-database connected component analysis", 2020). That neighbour is
    selected with a partial aggregate, so high-degree nodes do not cause skew.
    """
    edges = materialize(edge_list.toDF("a", "b"))
    leaders_by_iteration: list[DataFrame] = []
    while not edges.isEmpty():
        leaders_by_iteration.append(_select_leaders(edges, len(leaders_by_iteration)))
        edges = materialize(_contract_edges(edges, leaders_by_iteration[-1]))
    if len(leaders_by_iteration) > 1:
        return materialize(reduce(_propagate_leaders, reversed(leaders_by_iteration)))
    return (
        leaders_by_iteration[0]
        if leaders_by_iteration
        else edges.toDF("node", "leader")
    )


def merge_rank(node: str, iteration: int = 0) -> Column:
    """Return a node's rank in an iteration. A star whose hub has the lowest initial rank merges in one iteration."""
    return F.xxhash64(node, F.lit(iteration))


def _select_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Select each node's leader: the lowest-ranked node among itself and its neighbours."""
    symmetric_edges = edges.selectExpr(
        "inline(array((a AS node, b AS other), (b AS node, a AS other)))"
    )
    ranked_neighbour, ranked_node = (
        F.struct(merge_rank(n, iteration).alias("rank"), F.col(n).alias("id"))
        for n in ("other", "node")
    )
    return materialize(
        symmetric_edges.groupBy("node").agg(
            F.least(F.min(ranked_neighbour), ranked_node).id.alias("leader")
        )
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "new_a"), "a")
        .join(leaders.toDF("b", "new_b"), "b")
        .filter("new_a != new_b")
        .selectExpr("greatest(new_a, new_b) AS a", "least(new_a, new_b) AS b")
        .distinct()
    )


def _propagate_leaders(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Replace the leaders from an earlier iteration with the leaders they later merged into."""
    joined = earlier.join(later.toDF("leader", "final"), "leader", "left")
    return joined.selectExpr("node", "coalesce(final, leader) AS leader")


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Follow ``edges`` (``node``, ``parent``; one per node) to each node's root, the first id with no parent.

    Returns ``node``, ``root`` and ``depth``; the last two are null for a node that leads into a
    cycle. Uses pointer jumping, so each iteration doubles the distance covered by unresolved nodes.
    Once an iteration resolves no nodes, all remaining nodes lead into cycles.
    """
    inner_nodes = edges.selectExpr("node AS parent", "true AS is_inner")
    paths = materialize(
        edges.join(inner_nodes, "parent", "left").selectExpr(
            "node", "parent AS reached", "1L AS depth", "is_inner IS NULL AS is_done"
        )
    )
    prev_n_unresolved = None
    while (n_unresolved := paths.filter("NOT is_done").count()) not in (
        0,
        prev_n_unresolved,
    ):
        extended = (
            paths.filter("NOT is_done")
            .join(paths.toDF("reached", "beyond", "further", "ends"), "reached")
            .selectExpr(
                "node",
                "beyond AS reached",
                "depth + further AS depth",
                "ends AS is_done",
            )
        )
        paths = materialize(paths.filter("is_done").unionByName(extended))
        prev_n_unresolved = n_unresolved
    return paths.selectExpr(
        "node",
        "IF(is_done, reached, NULL) AS root",
        "IF(is_done, depth, NULL) AS depth",
    )
