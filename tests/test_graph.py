"""Tests for connected components and time-respecting paths on random graphs and long chains."""

import random

import pytest

from tests.helpers import create_df, values
from tillwatch.operators import graph

EDGES_SCHEMA = "source long, target long, time int"


def collect_component_members(components_df):
    members = {}
    for node, component in values(components_df):
        members.setdefault(component, set()).add(node)
    return sorted(map(sorted, members.values()))


def brute_force_earliest_arrivals(starts, edges):
    """Compute earliest arrival times by relaxing edges until convergence."""
    arrival_times = dict(starts)
    while candidates := [
        (time, target)
        for source, target, time in edges
        if arrival_times.get(source, time + 1)
        <= time
        < arrival_times.get(target, time + 1)
    ]:
        time, target = min(candidates)
        arrival_times[target] = time
    return sorted(arrival_times.items())


def test_chain_star_and_self_loop_form_three_components(spark, either_way):
    chain = [(n, n + 1, 0) if n % 2 else (n + 1, n, 0) for n in range(99)]
    star = [(n, 200, 0) for n in range(201, 300)] * 2
    components_df = graph.connected_components(
        create_df(spark, EDGES_SCHEMA, [*chain, *star, (500, 500, 0)])
    )
    assert collect_component_members(components_df) == [
        list(range(100)),
        list(range(200, 300)),
        [500],
    ]


def test_earliest_arrivals_follow_only_time_respecting_paths(spark):
    edges = [
        (1, 2, 5),
        (2, 3, 4),
        (2, 4, 5),
        (4, 1, 9),
        (4, 5, 7),
        (1, 5, 8),
        (6, 1, 0),
    ]
    starts_df = create_df(spark, "node long, time int", [(1, 5), (1, 6)])
    arrivals_df = graph.find_earliest_arrivals(
        starts_df, create_df(spark, EDGES_SCHEMA, edges)
    )
    assert values(arrivals_df) == [(1, 5), (2, 5), (4, 5), (5, 7)]


def test_shortcut_edges_preserve_earliest_arrivals(spark, either_way, monkeypatch):
    monkeypatch.setattr(graph, "_PLAIN_PASSES", 0)
    rng = random.Random(5)
    nodes = [0] * 20 + list(range(60))
    edges = [
        (rng.choice(nodes), rng.choice(nodes), rng.randrange(8)) for _ in range(200)
    ]
    starts = [(1, 0), (2, 3), (3, 0)]
    arrivals_df = graph.find_earliest_arrivals(
        create_df(spark, "node long, time int", starts),
        create_df(spark, EDGES_SCHEMA, edges),
    )
    assert values(arrivals_df) == brute_force_earliest_arrivals(starts, edges)


@pytest.mark.parametrize(
    "dead_end", [0, 2], ids=["plain", "an earlier dead end at each node"]
)
def test_long_chain_converges_in_far_fewer_iterations_than_edges(
    spark, monkeypatch, dead_end
):
    lookup_calls, original_lookup = [], graph.lookup
    monkeypatch.setattr(
        graph, "lookup", lambda *args: lookup_calls.append(1) or original_lookup(*args)
    )
    edges = [(n, n + 1, 2 * n + 1 if dead_end else n // 3) for n in range(300)] + [
        (300, 301, 0)
    ]
    for depth in range(dead_end):
        edges += [(n + 1000 * depth, n + 1000 * (depth + 1), 2 * n) for n in range(300)]
    starts_df = create_df(spark, "node long, time int", [(0, 0)])
    arrivals_df = graph.find_earliest_arrivals(
        starts_df, create_df(spark, EDGES_SCHEMA, edges)
    )
    assert values(arrivals_df) == brute_force_earliest_arrivals([(0, 0)], edges)
    assert len(lookup_calls) < 30
