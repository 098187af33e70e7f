"""Connected components and nearest-source search using iterative joins on materialized tables."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthbook.operators.skew import lookup_join
from hearthbook.sources.scratch import materialize, materialize_and_measure


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with ``component`` and ``size``.

    The component ID is its smallest node. Each iteration contracts the graph by mapping
    every node to the lowest-hash node among itself and its neighbours. This removes a
    constant fraction of the nodes, so the iteration count is logarithmic even for a long
    chain, and no iteration has to collect an entire component.
    """
    edges = materialize(edges)
    contractions = []
    for iteration in count():
        leaders = (
            edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, near)")
            .groupBy("node")
            .agg(
                F.expr(f"min(struct(xxhash64({iteration}, near), near)).near AS leader")
            )
        )
        contractions.append(leaders)
        relabelled = lookup_join(edges, leaders.toDF("a", "new_a"), ["a"], "inner")
        relabelled = lookup_join(relabelled, leaders.toDF("b", "new_b"), ["b"], "inner")
        edges = materialize(
            relabelled.filter("new_a != new_b")
            .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b")
            .distinct()
        )
        if edges.isEmpty():
            break

    roots = contractions.pop()
    for leaders in reversed(contractions):
        resolved = lookup_join(leaders, roots.toDF("leader", "root"), ["leader"])
        roots = resolved.selectExpr("node", "coalesce(root, leader) AS leader")
    roots = materialize(roots)
    components = roots.groupBy("leader").agg(
        F.expr("min(node) AS component"), F.expr("count(*) AS size")
    )
    return lookup_join(roots, components, ["leader"], "inner").drop("leader")


def find_nearest_sources(members: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the nearest ``source`` and ``hops`` for each ``node`` reachable from ``sources``.

    ``members`` holds unique (``node``, ``link``) pairs, and a node may have many links. Nodes
    sharing a link are one hop apart. Ties go to the smallest source. Each iteration propagates
    improved distances through the link groups, without enumerating the pairs in a group.

    Two-node groups become directed arcs instead. Each iteration also applies pointer jumping
    to arcs that end inside a chain, collapsing any chain in a logarithmic number of iterations.
    """
    members = materialize(members)
    groups = materialize(
        members.groupBy("link")
        .agg(
            F.expr("count(*) AS n"), F.expr("min(node) AS a"), F.expr("max(node) AS b")
        )
        .filter("n > 1")
    )
    hyperedges = materialize(
        lookup_join(members, groups.filter("n > 2").select("link"), ["link"], "semi")
    )
    arc_metrics = F.expr("count(onward) AS n_open"), F.expr("count(*) AS n")
    arcs, counts = materialize_and_measure(
        _build_initial_arcs(groups, hyperedges, sources), *arc_metrics
    )
    paths = sources.selectExpr(
        "node", "struct(0L AS hops, node AS source) AS way", "true AS is_new"
    )
    arcs_changed = True
    for iteration in count():
        frontier = paths.filter("is_new")
        by_link = (
            hyperedges.join(frontier, "node")
            .groupBy("link")
            .agg(F.expr("min(way) AS way"))
        )
        endpoints = (paths if arcs_changed else frontier).selectExpr(
            "node AS end", "way"
        )
        candidate_paths = (
            lookup_join(hyperedges, by_link, ["link"], "inner")
            .selectExpr("node", "way", "1L AS length")
            .union(
                lookup_join(arcs, endpoints, ["end"], "inner").select(
                    "node", "way", "length"
                )
            )
            .selectExpr("node", "struct(way.hops + length AS hops, way.source)", "true")
        )
        paths, progress = materialize_and_measure(
            paths.selectExpr("node", "way", "false AS is_new")
            .union(candidate_paths)
            .groupBy("node")
            .agg(F.expr("min(struct(way, is_new)) AS least"))
            .select("node", "least.*"),
            F.expr("count_if(is_new) AS n_new"),
        )
        if not progress["n_new"]:
            return paths.selectExpr("node", "way.source", "int(way.hops) AS hops")
        # Stop pointer jumping on cycles: an arc longer than the total arc count must be in one.
        arcs_changed = counts["n_open"] > 0 and 2**iteration < counts["n"]
        if arcs_changed:
            arcs, counts = materialize_and_measure(
                _apply_pointer_jumping(arcs), *arc_metrics
            )


def build_star_edges(members: DataFrame) -> DataFrame:
    """Connect each ``node`` to the smallest node sharing its ``link``, avoiding all-pairs edges."""
    hubs = members.groupBy("link").agg(
        F.expr("min(node) AS a"), F.expr("count(*) AS n")
    )
    spokes = lookup_join(members, hubs.filter("n > 1"), ["link"], "inner").filter(
        "a != node"
    )
    return spokes.selectExpr("a", "node AS b")


def _build_initial_arcs(
    groups: DataFrame, hyperedges: DataFrame, sources: DataFrame
) -> DataFrame:
    """Build an arc in each direction for every two-node group.

    An arc runs from ``node`` to ``end``, with ``via`` as its first hop. If ``end`` is not a
    source and has exactly one other neighbour, ``onward`` holds that next node in the chain.
    """
    arcs = (
        groups.filter("n = 2")
        .selectExpr("stack(2, a, b, b, a) AS (node, via)")
        .distinct()
    )
    interior_nodes = (
        arcs.groupBy("node")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(via) AS one"),
            F.expr("max(via) AS other"),
        )
        .filter("n = 2")
        .join(hyperedges.select("node").union(sources.select("node")), "node", "anti")
        .withColumnRenamed("node", "via")
    )
    return lookup_join(arcs, interior_nodes, ["via"]).selectExpr(
        "node",
        "via",
        "via AS end",
        "if(one = node, other, one) AS onward",
        "1L AS length",
    )


def _apply_pointer_jumping(arcs: DataFrame) -> DataFrame:
    """Extend each arc that ends inside a chain with its successor arc."""
    successors = arcs.toDF("end", "onward", "next_end", "next_onward", "next_length")
    extended = arcs.join(successors, ["end", "onward"]).selectExpr(
        "node", "via", "next_end", "next_onward", "length + next_length"
    )
    return arcs.filter("onward IS NULL").union(extended)
