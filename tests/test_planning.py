"""Planning jobs against plain one-by-one versions of their rules."""

from __future__ import annotations

import heapq
import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockflow.operators import clusters, communities, planning, routes
from dockflow.operators.change_points import best_periods
from dockflow.operators.cleaning import clean_trips
from dockflow.operators.demand import station_net_flow_daily
from dockflow.operators.graph import station_edges
from dockflow.plans import planning_reports, station_reports
from dockflow.plans.trip_reports import cleaned
from dockflow.sources.tables import read_point_layer, table_path
from tests.helpers import raw_lines


def haversine(a, b) -> float:
    """Metres between two (longitude, latitude) points on a sphere."""
    (lon1, lat1), (lon2, lat2) = [map(math.radians, p) for p in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6_371_000 * math.asin(min(1, math.sqrt(h)))


def test_rebalancing_takes_the_nearest_pair_first(spark, odd):
    dimension = station_reports.load_station_dimension(spark, odd)
    at = {r.station_id: (r.longitude, r.latitude) for r in dimension.collect() if None not in (r.longitude, r.latitude)}
    days = defaultdict(dict)
    for row in station_net_flow_daily(cleaned(spark, odd)).filter("net <> 0").collect():
        if row.station_id in at:
            days[row.day][row.station_id] = row.net
    apart = {(a, b): round(haversine(at[a], at[b])) for a in at for b in at}
    want = set()
    for day, net in days.items():
        while True:
            pairs = [(apart[a, b], a, b) for a in net if net[a] > 0 for b in net if net[b] < 0]
            if not pairs:
                break
            metres, a, b = min(pairs)
            moved = min(net[a], -net[b])
            net[a] -= moved
            net[b] += moved
            want.add((day, a, b, moved, metres))
    got = planning_reports.rebalancing_plan(spark, odd).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want


def rides(spark, times):
    """Cleaned trips of one link each, from made-up (start, end, start station, end station)."""
    return clean_trips(raw_lines(spark, [
        {"rental_id": str(i), "start_rental_date_time": f"2017-03-{s}", "end_rental_date_time": f"2017-03-{e}",
         "start_station_id": str(a), "end_station_id": str(b)} for i, (s, e, a, b) in enumerate(times)]))


def test_bikes_in_use_between_hours_and_over_quiet_ones(spark):
    trips = rides(spark, [("01 10:30:00", "01 11:00:00", 1, 2), ("01 10:45:00", "01 10:50:00", 1, 2),
                          ("01 10:50:00", "01 10:55:00", 1, 2),  # starts as the last one ends
                          ("01 22:30:00", "02 01:15:00", 1, 2), ("03 05:00:00", "03 05:00:00", 1, 2)])
    rows = planning.bikes_in_use(trips.union(trips.limit(1))).orderBy("hour").collect()
    assert [(r.hour.day, r.hour.hour, r.peak_in_use) for r in rows] == [(1, 10, 2), (1, 22, 1), (1, 23, 1), (2, 0, 1), (2, 1, 1)]
    assert [r.mean_in_use for r in rows] == pytest.approx([40 / 60, 0.5, 1, 1, 0.25])


def test_stock_needs_follow_the_balance_of_the_day(spark):
    trips = rides(spark, [("01 08:00:00", "01 09:00:00", 1, 2), ("01 08:10:00", "01 09:00:00", 1, 2),
                          ("01 09:00:00", "01 12:00:00", 2, 1),  # leaves as the two others arrive
                          ("01 23:50:00", "02 00:10:00", 1, 1)])
    rows = planning.station_stock_needs(trips).orderBy("station_id", "day").collect()
    assert [(r.station_id, r.day.day, r.bikes_needed, r.docks_needed) for r in rows] == [(1, 1, 2, 0), (1, 2, 0, 1), (2, 1, 0, 1)]


@pytest.mark.parametrize("block", [16, 256])
def test_travel_times_are_shortest_routes(spark, small, block):
    trips = cleaned(spark, small).filter((F.col("end_station_id") % 3 > 0) | (F.col("start_station_id") % 5 == 0))
    durations = defaultdict(list)
    for row in trips.select("start_station_id", "end_station_id", "duration").collect():
        if row[0] != row[1] and 0 < row[2] < math.inf:
            durations[row[0], row[1]].append(row[2])
    links = defaultdict(dict)
    for (a, b), values in durations.items():
        links[a][b] = float(np.median(values))
    want = {}
    for start in links:
        best, queue = {}, [(0.0, start)]
        while queue:
            seconds, at = heapq.heappop(queue)
            if at not in best:
                best[at] = seconds
                for to, more in links.get(at, {}).items():
                    heapq.heappush(queue, (seconds + more, to))
        want |= {(start, to): (seconds, links[start].get(to)) for to, seconds in best.items() if to != start}
    got = {(r[0], r[1]): (r[2], r[3]) for r in routes.link_travel_times(trips, block).collect()}
    assert got.keys() == want.keys()
    assert any(direct is None for _, direct in want.values())
    for link in want:
        assert got[link][0] == pytest.approx(want[link][0]) and got[link][1] == want[link][1]


def modularity(weights: np.ndarray, groups: np.ndarray) -> float:
    total, same = weights.sum(), groups[:, None] == groups[None, :]
    ends = weights.sum(axis=1)
    return weights[same].sum() / total - np.outer(ends, ends)[same].sum() / total ** 2


def moved_one_by_one(weights: np.ndarray, seed: int) -> np.ndarray:
    """Groups found by moving single stations, in random order, for as long as that helps."""
    random, n, ends = np.random.default_rng(seed), len(weights), weights.sum(axis=1)
    groups = random.integers(0, 6, n)
    moved = True
    while moved:
        moved = False
        for v in random.permutation(n):
            rest = np.arange(n) != v
            gain = [weights[v, rest & (groups == g)].sum() - ends[v] * ends[rest & (groups == g)].sum() / weights.sum() for g in range(n)]
            if max(gain) > gain[groups[v]] + 1e-6:
                groups[v], moved = int(np.argmax(gain)), True
    return groups


def test_communities_are_as_good_as_an_independent_search(spark, small):
    edges = station_edges(cleaned(spark, small))
    found = {r.id: r.community for r in communities.station_communities(edges).collect()}
    ids = sorted(found)
    weights = np.zeros((len(ids), len(ids)))
    for row in edges.filter("src <> dst").collect():
        a, b = ids.index(row.src), ids.index(row.dst)
        weights[a, b] += row.weight
        weights[b, a] += row.weight
    best = max(modularity(weights, moved_one_by_one(weights, seed)) for seed in range(10))
    assert modularity(weights, np.array([found[i] for i in ids])) >= 0.97 * best
    assert all(min(i for i in ids if found[i] == name) == name for name in set(found.values()))


def test_stations_without_links_are_their_own_community(spark):
    edges = spark.createDataFrame([(1, 1, 5), (2, 3, 4), (3, 2, 1), (4, 5, 3), (3, 4, 1)], "src int, dst int, weight long")
    rows = communities.station_communities(edges).orderBy("id").collect()
    assert list(map(tuple, rows)) == [(1, 1), (2, 2), (3, 2), (4, 4), (5, 4)]
    assert communities.station_communities(edges.filter("src = dst")).collect() == [(1, 1)]


def poi_rows(spark, folder):
    pois = read_point_layer(spark, table_path(folder, "pois"))
    return pois, [(r.osm_id, r.longitude, r.latitude) for r in pois.collect()]


def test_poi_clusters_equal_density_clustering_by_hand(spark, odd):
    pois, rows = poi_rows(spark, odd)
    placed = [r for r in rows if None not in r]
    near = [[k for k, b in enumerate(placed) if haversine(a[1:], b[1:]) <= 150] for a in placed]
    core = [len(n) >= 5 for n in near]
    name = {}
    for first in range(len(placed)):
        if core[first] and first not in name:
            group, todo = {first}, [first]
            while todo:
                fresh = {k for k in near[todo.pop()] if core[k]} - group
                group |= fresh
                todo += fresh
            name |= dict.fromkeys(group, min(placed[k][0] for k in group))
    want = Counter((r[0], None, False) for r in rows if None in r)
    for k, poi in enumerate(placed):
        nearest = min(((round(haversine(poi[1:], placed[c][1:]), 6), placed[c][0], c) for c in near[k] if core[c]), default=None)
        want[poi[0], name[k] if core[k] else name[nearest[2]] if nearest else None, core[k]] += 1
    assert len(set(name.values())) > 3 and not all(core)
    assert Counter(map(tuple, clusters.poi_clusters(pois, radius=150).collect())) == want


def test_new_sites_follow_the_greedy_rule(spark, odd):
    pois, rows = poi_rows(spark, odd)
    placed = [r for r in rows if None not in r]
    dimension = station_reports.load_station_dimension(spark, odd)
    stations = [(r.longitude, r.latitude) for r in dimension.collect() if None not in (r.longitude, r.latitude)]
    unserved = {k for k, poi in enumerate(placed) if all(haversine(poi[1:], s) > 200 for s in stations)}
    reach = [{k for k in unserved if haversine(site[1:], placed[k][1:]) <= 200} for site in placed]
    want = []
    while unserved:
        loss, osm_id, site = min((-len(reach[k] & unserved), placed[k][0], k) for k in range(len(placed)))
        want.append((len(want) + 1, *placed[site], -loss))
        unserved -= reach[site]
    assert sorted(map(tuple, clusters.new_station_sites(pois, dimension).collect())) == want


def test_periods_have_the_least_cost_of_all_divisions():
    random = np.random.default_rng(5)
    for n in (1, 2, 5, 9, 11):
        series = np.round(random.normal(5, 1, n) + 6 * (np.arange(n) > n // 2))
        noise = (np.diff(series) ** 2).sum() / max(2 * (n - 1), 1)

        def cost(periods):
            return sum(((series[a:b + 1] - series[a:b + 1].mean()) ** 2).sum() + 3 * noise * math.log(n) for a, b in periods)

        divisions = [list(zip((0, *cuts), (*[c - 1 for c in cuts], n - 1)))
                     for k in range(n) for cuts in itertools.combinations(range(1, n), k)]
        assert cost(best_periods(series)) == pytest.approx(min(map(cost, divisions)))
    assert best_periods(np.full(30, 4.0)) == [(0, 29)]


def test_planted_change_of_demand_is_found(spark):
    lines = [(f"{day:02d} 10:00:00", f"{day:02d} 10:05:00", 1, 2) for day in range(1, 31) if day != 4
             for _ in range((9 if day > 12 else 2) + day % 2)]  # made up: more trips from the 13th on, none on the 4th
    (a, b) = planning_reports.change_points.demand_change_points(rides(spark, lines)).orderBy("from_day").collect()
    assert (a.from_day.day, a.to_day.day, b.from_day.day, b.to_day.day) == (1, 12, 13, 30)
    assert (a.mean_departures, b.mean_departures) == pytest.approx((28 / 12, 9.5))


def test_poi_demand_correlation(spark, odd):
    rows = planning_reports.poi_demand_correlation(spark, odd).collect()
    dimension = station_reports.load_station_dimension(spark, odd).filter("x IS NOT NULL AND y IS NOT NULL")
    starts = defaultdict(Counter)
    for r in cleaned(spark, odd).groupBy("start_station_id", "start_time_of_day").count().collect():
        starts[r[0]][r[1]] = r[2]
    ids = [r.station_id for r in dimension.collect() if r.station_id in starts]
    nearby = Counter((r.station_id, r.building_category) for r in station_reports.near_pairs(spark, odd).collect())
    assert len(rows) == len({r[:2] for r in rows}) == 55 and {r.n_stations for r in rows} == {len(ids)}
    for r in rows:
        counts = [nearby[i, r.building_category] for i in ids]
        shares = [starts[i][r.start_time_of_day] / starts[i].total() for i in ids]
        if min(counts) == max(counts) or min(shares) == max(shares):
            assert r.correlation is None
        else:
            assert r.correlation == pytest.approx(np.corrcoef(counts, shares)[0, 1])
