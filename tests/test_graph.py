"""Station graph algorithms on a hand-built graph and against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from dockflow.operators import graph
from dockflow.plans import graph_reports


@pytest.fixture(scope="module")
def small_graph(spark):
    # Trips 1->2 twice, 2->3, 3->1, 3->3 and 3->4.
    trips = spark.createDataFrame([(1, 2), (1, 2), (2, 3), (3, 1), (3, 3), (3, 4)],
                                  "start_station_id int, end_station_id int")
    return graph.station_edges(trips)


def test_edges_and_degrees(small_graph):
    assert {(r.src, r.dst): r.weight for r in small_graph.collect()} == {
        (1, 2): 2, (2, 3): 1, (3, 1): 1, (3, 3): 1, (3, 4): 1}
    degrees = {r.id: (r.in_degree, r.out_degree, r.degree) for r in graph.vertex_degrees(small_graph).collect()}
    assert degrees == {1: (1, 1, 2), 2: (1, 1, 2), 3: (2, 3, 5), 4: (1, 0, 1)}
    assert {r.id for r in graph.out_degrees(small_graph).collect()} == {1, 2, 3}


def test_components_and_triangles(small_graph):
    strong = {r.id: r.component for r in graph.strong_components(small_graph).collect()}
    assert strong == {1: 1, 2: 1, 3: 1, 4: 4}
    weak = {r.id: r.component for r in graph.weak_components(small_graph).collect()}
    assert weak == {1: 1, 2: 1, 3: 1, 4: 1}
    triangles = {r.id: r["count"] for r in graph.triangle_counts(small_graph).collect()}
    assert triangles == {1: 1, 2: 1, 3: 1, 4: 0}
    hops = {r.id: r.hops for r in graph.hop_distances(small_graph, 1).collect()}
    assert hops == {1: 0, 2: 1, 3: 2, 4: 3}


def test_strong_components_fail_instead_of_partial_labels(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(i + 1, i) for i in range(1, 40, 2)],
                                  "src int, dst int").withColumn("weight", graph.F.lit(1))
    with pytest.raises(graph.ComponentsNotConverged):
        graph.strong_components(chain, max_iter=1)


def test_strong_components_of_long_chains(spark):
    one_way = [(i, i + 1) for i in range(1, 36)]
    loops = [(i, i + 1) for i in range(101, 140)] + [(i + 1, i) for i in range(101, 140, 2)]
    edges = spark.createDataFrame(one_way + loops, "src int, dst int").withColumn("weight", graph.F.lit(1))
    got = {r.id: r.component for r in graph.strong_components(edges).collect()}
    assert got == {i: i for i in range(1, 37)} | {i: i - (i + 1) % 2 for i in range(101, 141)}


def test_components_match_brute_force(spark):
    rng = np.random.default_rng(5)
    pairs = {(int(a), int(b)) for a, b in rng.integers(1, 60, (75, 2))}
    edges = spark.createDataFrame(sorted(pairs), "src int, dst int").withColumn("weight", graph.F.lit(1))
    ids = sorted({v for pair in pairs for v in pair})

    def reachable(links):
        reach = {v: {v} for v in ids}
        for _ in ids:
            for a, b in links:
                reach[a] |= reach[b]
        return reach

    directed, undirected = reachable(pairs), reachable(pairs | {(b, a) for a, b in pairs})
    strong = {r.id: r.component for r in graph.strong_components(edges).collect()}
    assert strong == {v: min(u for u in directed[v] if v in directed[u]) for v in ids}
    weak = {r.id: r.component for r in graph.weak_components(edges).collect()}
    assert weak == {v: min(undirected[v]) for v in ids}


def _power_iteration(vertices, edges, d=0.85):
    index = {v: i for i, v in enumerate(sorted(vertices))}
    n = len(index)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[index[t], index[s]] += w
        out[index[s]] += w
    for j in range(n):
        if out[j] > 0:
            m[:, j] /= out[j]
    dangling = out == 0
    r = np.full(n, 1.0 / n)
    for _ in range(5000):
        nr = (1 - d) / n + d * (m @ r + r[dangling].sum() / n)
        if np.abs(nr - r).max() < 1e-15:
            r = nr
            break
        r = nr
    return {v: r[i] for v, i in index.items()}


def test_pagerank_matches_dense_solution(spark, small):
    edges = graph_reports.edges_of(spark, small)
    got = {r.id: r.rank for r in graph.pagerank(edges).collect()}
    rows = edges.collect()
    want = _power_iteration({r.src for r in rows} | {r.dst for r in rows}, [(r.src, r.dst, r.weight) for r in rows])
    assert got.keys() == want.keys()
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v, rank in want.items():
        assert abs(got[v] - rank) <= 1e-6 * rank


def test_pagerank_spreads_dangling_mass(spark, small_graph):
    got = {r.id: r.rank for r in graph.pagerank(small_graph).collect()}
    want = _power_iteration({1, 2, 3, 4}, [(r.src, r.dst, r.weight) for r in small_graph.collect()])
    for v, rank in want.items():
        assert abs(got[v] - rank) <= 1e-6 * rank


def test_degree_sums_equal_edge_count(spark, small):
    edges = graph_reports.edges_of(spark, small)
    degrees = graph.vertex_degrees(edges).collect()
    n_edges = edges.count()
    assert sum(r.in_degree for r in degrees) == sum(r.out_degree for r in degrees) == n_edges
