"""Tests for the graph jobs, checked against single-machine reference algorithms."""

import heapq
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest

from spokelake.network import queries
from spokelake.network.grouping import networks, service_zones
from spokelake.network.importance import page_rank
from spokelake.network.paths import times_from_hub
from spokelake.network.rebalancing import plan_overnight_moves
from spokelake.operators import lookups
from spokelake.ready_made import get_package_queries
from tests.building import make_published_df, trip
from tests.comparing import collect_rows, run_sql

KNOWN_ROUTE_FILTER = "start_station_id IS NOT NULL AND end_station_id IS NOT NULL"


def read_links(data_dir):
    links_sql = f"SELECT start_station_id, end_station_id FROM loaded_trips WHERE {KNOWN_ROUTE_FILTER}"
    return run_sql(data_dir, links_sql)


def make_trips_from_links(spark, links):
    return make_published_df(spark, [trip(route=link) for link in links])


def exact_page_rank(links):
    stations = sorted({station for link in links for station in link})
    transitions = np.zeros((len(stations), len(stations)))
    for (start, end), count in Counter(links).items():
        transitions[stations.index(start), stations.index(end)] = count
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(stations), 0.15 / len(stations))
    return dict(
        zip(
            stations,
            np.linalg.solve(np.eye(len(stations)) - 0.85 * transitions.T, teleport),
        )
    )


@pytest.mark.parametrize("tables", ["awkward", "medium_sample"])
def test_page_rank_is_within_one_percent_of_exact_solution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores = dict(collect_rows(queries.station_importance(spark, data_dir)))
    assert scores == pytest.approx(exact_page_rank(read_links(data_dir)), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


def test_page_rank_converges_with_long_path_cycle_and_dangling_node(spark):
    links = [(n, n + 1) for n in range(30)] + [(30, 29), (40, 41), (42, 42)]
    scores = dict(collect_rows(page_rank(make_trips_from_links(spark, links))))
    assert scores == pytest.approx(exact_page_rank(links), rel=0.01)


def dijkstra(rides):
    starts = Counter(start for start, _, _ in rides)
    durations = defaultdict(lambda: defaultdict(list))
    for start, end, minutes in rides:
        durations[start][end].append(minutes)
    shortest = {}
    queue = [(0, 0, min(starts, key=lambda station: (-starts[station], station)))]
    while queue:
        minutes, hops, station = heapq.heappop(queue)
        if station not in shortest:
            shortest[station] = (station, minutes, hops)
            for end, times in durations[station].items():
                heapq.heappush(
                    queue, (minutes + statistics.median_low(times), hops + 1, end)
                )
    return sorted(shortest.values())


@pytest.mark.parametrize("tables", ["awkward", "medium_sample"])
def test_shortest_paths_match_dijkstra(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rides_sql = f"SELECT start_station_id, end_station_id, duration_minutes FROM rides WHERE {KNOWN_ROUTE_FILTER}"
    expected = dijkstra(run_sql(data_dir, rides_sql))
    assert collect_rows(queries.quickest_times_from_hub(spark, data_dir)) == expected


def test_shortest_paths_prefer_lowest_time_then_fewest_hops(spark):
    edges = [(n, n + 1, 1) for n in range(15)] + [(0, 15, 99), (0, 3, 3), (50, 0, 1)]
    trips = make_published_df(
        spark, [trip(route=(start, end), minutes=time) for start, end, time in edges]
    )
    times = collect_rows(times_from_hub(trips))
    assert times == dijkstra(edges)
    assert (times[3], times[-1]) == ((3, 3, 1), (15, 15, 13))


@pytest.mark.parametrize(
    "broadcast_cells", [150, 0], ids=["stations fit", "nothing fits"]
)
def test_iterative_algorithms_are_correct_without_broadcasting_routes(
    spark, monkeypatch, broadcast_cells
):
    monkeypatch.setattr(lookups, "BROADCAST_CELLS", broadcast_cells)
    rng = random.Random(1)
    edges = [
        (rng.randrange(20), rng.randrange(20), rng.randint(1, 30)) for _ in range(150)
    ]
    trips = make_published_df(
        spark, [trip(route=(start, end), minutes=time) for start, end, time in edges]
    )

    assert collect_rows(times_from_hub(trips)) == dijkstra(edges)
    expected_scores = exact_page_rank([edge[:2] for edge in edges])
    assert dict(collect_rows(page_rank(trips))) == pytest.approx(
        expected_scores, rel=0.01
    )


def test_connected_components_handle_long_chain_and_isolated_stations(spark):
    chain = random.Random(1).sample(range(100, 400), 300)
    links = [*zip(chain, chain[1:]), (1, 1), (2, None), (None, 3), (None, None), (5, 4)]
    expected = [(1, 1, 1), (2, 2, 1), (3, 3, 1), (4, 4, 2), (5, 4, 2)]
    expected += [(station, 100, 300) for station in range(100, 400)]
    assert collect_rows(networks(make_trips_from_links(spark, links))) == expected


def test_zones_detect_communities_connected_by_few_trips(spark):
    rng = random.Random(1)
    communities = [range(first, first + 6) for first in (10, 20, 30)]
    links = [
        tuple(rng.sample(community, 2)) for community in communities for _ in range(200)
    ]
    links += [(10, 20), (21, 31), (32, 12), (99, None)]
    zones = collect_rows(service_zones(make_trips_from_links(spark, links)))

    expected = [
        (station, community[0], 6) for community in communities for station in community
    ]
    assert [zone[:3] for zone in zones[:-1]] == expected
    assert zones[-1] == (99, 99, 1, 0, None)


def test_zones_have_high_intra_zone_share_and_modularity(spark, medium_sample):
    links = read_links(medium_sample)
    stations = queries.station_service_zones(spark, medium_sample).collect()
    zone_by_station = {row.station_id: row.zone_id for row in stations}
    intra_zone_share = sum(
        zone_by_station[start] == zone_by_station[end] for start, end in links
    ) / len(links)
    zone_degrees = Counter(
        zone_by_station[station] for link in links for station in link
    )
    modularity = intra_zone_share - sum(
        (count / (2 * len(links))) ** 2 for count in zone_degrees.values()
    )

    assert len(zone_by_station) == len(stations)
    assert intra_zone_share > 0.7
    assert modularity > 0.58
    reported_share = sum(
        row.trip_ends * (row.inside_share or 0) for row in stations
    ) / (2 * len(links))
    assert reported_share == pytest.approx(intra_zone_share)


def test_rebalancing_stays_within_zone_and_uses_depot_for_remainder(spark):
    links = [(1, 2)] * 3 + [(1, 3)] * 2 + [(4, 3)] * 2 + [(1, 9), (5, 5)]
    zones = spark.range(1, 10).selectExpr(
        "id AS station_id", "if(id < 9, 1L, 9L) AS zone_id"
    )
    moves = [
        row[1:]
        for row in collect_rows(
            plan_overnight_moves(make_trips_from_links(spark, links), zones)
        )
    ]
    assert moves == [
        (1, None, 4, 1),
        (1, 2, 1, 2),
        (1, 2, 4, 1),
        (1, 3, 1, 4),
        (9, 9, None, 1),
    ]


def test_rebalancing_clears_daily_imbalances_with_bounded_move_count(spark, awkward):
    rides_sql = "SELECT start_time::DATE, start_station_id, end_time::DATE, end_station_id FROM rides"
    net_flow = Counter()
    for start_day, start, end_day, end in run_sql(awkward, rides_sql):
        net_flow[start_day, start] -= 1
        net_flow[end_day, end] += 1

    def get_unbalanced_keys():
        return [key for key, bikes in net_flow.items() if bikes and key[1] is not None]

    moves = collect_rows(queries.overnight_rebalancing_plan(spark, awkward))
    assert 0 < len(moves) <= len(get_unbalanced_keys())
    for day, _, from_station, to_station, bikes in moves:
        assert bikes > 0
        net_flow[day, from_station] -= bikes
        net_flow[day, to_station] += bikes
    assert get_unbalanced_keys() == []


@pytest.mark.parametrize("name", get_package_queries("network"))
def test_empty_input_returns_no_rows(spark, no_rows, name):
    assert get_package_queries("network")[name](spark, no_rows).collect() == []
