"""Iterative graph algorithms. Each iteration is written to shared storage to truncate lineage."""

from itertools import count

from pyspark.sql import DataFrame

from tillwatch.functions.sql import aliased_columns
from tillwatch.operators.joins import lookup
from tillwatch.operators.reshape import union_by_name
from tillwatch.operators.sizing import materialize_compacted
from tillwatch.operators.skew import find_hot_groups
from tillwatch.operators.windows import with_running_aggregates
from tillwatch.sources.scratch import materialize

# Most searches converge within the initial single-hop passes. Longer ones use periodic path doubling.
_PLAIN_PASSES = 8
_PASSES_PER_DOUBLING = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, given undirected ``source``/``target`` edges.

    A component is identified by one of its nodes. Uses randomised contraction (Boegeholz, Brand
    and Todor, 2020): each node merges into the node with the lowest hash among itself and its
    neighbours. The graph shrinks by a constant factor per iteration, so even a long chain
    converges in a logarithmic number of iterations.
    """
    bidirectional_expr = (
        "array((source AS node, target AS other), (target AS node, source AS other))"
    )
    adjacency = materialize(edges.selectExpr(f"inline({bidirectional_expr})"))
    contractions = []
    for iteration in count():
        node_key, neighbour_key = (
            f"(xxhash64({n}, {iteration}) AS draw, {n} AS node)"
            for n in adjacency.columns
        )
        representative = aliased_columns(
            heir=f"min(least({node_key}, {neighbour_key})).node"
        )
        contraction = materialize_compacted(
            adjacency.groupBy("node").agg(*representative)
        )
        contractions.append(contraction)
        # Edges are symmetric, so both endpoint columns have the same hot keys.
        hot_nodes = find_hot_groups(adjacency, ["node"])
        for _ in range(2):
            relabelled = lookup(adjacency, contraction, ["node"], "inner", hot_nodes)
            adjacency = relabelled.selectExpr("other AS node", "heir AS other")
        adjacency = materialize_compacted(adjacency.filter("node != other").distinct())
        if adjacency.isEmpty():
            break

    components = contractions.pop().withColumnRenamed("heir", "component")
    for contraction in reversed(contractions):
        resolved = lookup(
            contraction, components.withColumnRenamed("node", "heir"), ["heir"]
        )
        components = resolved.selectExpr(
            "node", "coalesce(component, heir) AS component"
        )
    return components


def find_earliest_arrivals(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the earliest ``time`` at which each ``node`` is reachable from ``start_nodes``.

    ``start_nodes`` has ``node`` and ``time``; ``edges`` has ``source``, ``target`` and ``time``.
    Paths can be any length, but their times must be non-decreasing. Each iteration expands only
    the frontier: nodes whose arrival time just improved. Long searches add shortcuts by path
    doubling, so a chain does not need one iteration per edge. Edges into sink nodes are traversed
    once, at the end.
    """
    hops = edges.selectExpr(
        "source AS node", "target", "time AS departure", "time AS arrival"
    )
    non_sink_nodes = hops.selectExpr("node AS target", "true AS leads_on").distinct()
    flagged_hops = materialize(lookup(hops, non_sink_nodes, ["target"]))
    hot_nodes = find_hot_groups(flagged_hops, ["node"])

    def traverse(paths: DataFrame, arrivals: DataFrame) -> DataFrame:
        valid_paths = lookup(paths, arrivals, ["node"], "inner", hot_nodes).filter(
            "departure >= time"
        )
        return valid_paths.selectExpr("target AS node", "arrival")

    paths = flagged_hops.filter("leads_on").select(hops.columns)
    visited = frontier = materialize(_min_time_per_node(start_nodes))
    for iteration in count():
        if frontier.isEmpty():
            break
        if iteration == _PLAIN_PASSES:
            paths = materialize(paths.distinct())
            longest_paths = paths.selectExpr("*", "explode(array(-1, 1)) AS leaning")
        if iteration >= _PLAIN_PASSES and iteration % _PASSES_PER_DOUBLING == 0:
            visited = materialize(_min_time_per_node(visited))
            if not longest_paths.isEmpty():
                longest_paths = materialize(_extend_paths(longest_paths))
                paths = paths.unionByName(longest_paths.drop("leaning"))
        aggregates = aliased_columns(time="min(arrival)", known="min(time)")
        candidates = (
            union_by_name([visited, traverse(paths, frontier)])
            .groupBy("node")
            .agg(*aggregates)
        )
        frontier = materialize(
            candidates.filter("known IS NULL OR time < known").drop("known")
        )
        visited = visited.unionByName(frontier)
    visited = materialize(_min_time_per_node(visited))
    sink_arrivals = traverse(flagged_hops.filter("leads_on IS NULL"), visited)
    return _min_time_per_node(
        visited.unionByName(sink_arrivals.withColumnRenamed("arrival", "time"))
    )


def _min_time_per_node(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("node").agg(*aliased_columns(time="min(time)"))


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Extend each path with a single outbound path, so the number of paths never grows.

    ``leaning`` selects the outbound path with the earliest (-1) or latest (1) arrival.
    """
    extension_expr = (
        "struct(leaning * bigint(arrival) AS appeal, arrival, target) AS leg"
    )
    outbound = paths.selectExpr(
        "node AS via", "leaning", "departure AS time", extension_expr
    )
    inbound = paths.selectExpr(
        "target AS via", "leaning", "arrival AS time", "node", "departure"
    )
    events = union_by_name([outbound, inbound])
    # Order by time descending. Outbound paths have a null ``node``, so they sort first on ties.
    groups = find_hot_groups(
        events, ["via", "leaning"], ["-bigint(time)", "node", "leg.target"]
    )
    return (
        with_running_aggregates(events, groups, maxima={"best": "leg"})
        .filter("node != best.target")
        .select("node", "best.target", "departure", "best.arrival", "leaning")
        .distinct()
    )
