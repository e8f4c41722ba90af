from collections import Counter
from datetime import time, timedelta
from itertools import combinations
from unittest.mock import create_autospec

import pytest

from tests import brute_force
from tests.comparison import assert_matches_sql, assert_rows
from tests.samples import (
    MONDAY,
    add_row_ids,
    make_requests_df,
    make_trip,
    make_trips_df,
    make_zones_df,
)
from tripatlas.graphs.communities import zone_communities
from tripatlas.graphs.components import zone_components
from tripatlas.graphs.journeys import cheapest_connections, earliest_arrival
from tripatlas.graphs.rank import zone_rank
from tripatlas.operators.requests import requested_keys
from tripatlas.queries import networks
from tripatlas.session import LINKS_PER_TASK
from tripatlas.sources.data_folder import DataFolder
from tripatlas.storage.workspace import IterationStateStore


def test_cheapest_connections_match_dijkstra(spark, data):
    keys = [tuple(key) for key in requested_keys(data.requests()).collect()]
    expected = brute_force.cheapest_connections(data.trips().dropna().collect(), keys)
    assert_rows(networks.cheapest_connections(spark, data.path), expected)


def test_cheapest_path_can_traverse_every_zone(spark):
    trip_rows = [make_trip(zone, zone + 1, amount=1) for zone in range(1, 265)] + [
        make_trip(1, 265, amount=500)
    ]
    requests = make_requests_df(
        spark, add_row_ids([(1, 0, 1, 265, MONDAY), (1, 0, 265, 1, MONDAY)])
    )
    expected = [("monday", 0, 1, 265, 264.0, 500.0), ("monday", 0, 265, 1, None, None)]
    assert_rows(
        cheapest_connections(make_trips_df(spark, trip_rows), requests), expected
    )


def test_earliest_arrivals_match_dijkstra(spark, data):
    expected = brute_force.earliest_arrival(
        data.trips().dropna().collect(), start=8 * 60
    )
    assert_rows(networks.earliest_arrival(spark, data.path), expected)


def test_earliest_arrival_waits_for_faster_trip_and_wraps_to_next_week(spark):
    trip_rows = [
        make_trip(1, 2, minutes=120),
        make_trip(1, 2, MONDAY + timedelta(hours=1), 5),
    ]
    trip_rows += [make_trip(2, 3, minutes=2), make_trip(2, 3, minutes=3)]
    arrivals = earliest_arrival(
        make_trips_df(spark, trip_rows), weekday_number=1, start=time(0, 59)
    )
    assert_rows(arrivals, [(1, 2, 6), (2, 3, 3), (1, 3, 7 * 24 * 60 - 59 + 3)])


def test_zone_rank_matches_power_iteration(spark, data):
    assert_rows(
        networks.zone_rank(spark, data.path),
        brute_force.zone_rank(data.trips().dropna().collect(), 0.85),
    )


@pytest.fixture
def tangle(spark, configure):
    """Return trips for one small hour and one over the per-task edge limit, with cycles, a chain and a self-loop."""
    configure(LINKS_PER_TASK.name, 2)
    edges = [
        (5, 6),
        (5, 6),
        (6, 7),
        (7, 5),
        (1, 5),
        (7, 3),
        (3, 4),
        (4, 3),
        (4, 2),
        (9, 9),
        (-1, 1),
    ]
    return make_trips_df(
        spark,
        [
            *(make_trip(*edge) for edge in edges),
            make_trip(1, 2, MONDAY + timedelta(hours=1)),
        ],
    )


def test_zone_rank_uses_joins_for_hours_over_edge_limit(tangle):
    assert_rows(
        zone_rank(tangle, damping=0.4), brute_force.zone_rank(tangle.collect(), 0.4)
    )


def test_join_based_zone_rank_matches_power_iteration(spark, tiny_dir, configure):
    configure(LINKS_PER_TASK.name, 0)
    trips = DataFolder(spark, tiny_dir).trips()
    assert_rows(zone_rank(trips), brute_force.zone_rank(trips.dropna().collect(), 0.85))


def test_thousands_of_unknown_zones_need_no_iterative_joins(spark, monkeypatch):
    monkeypatch.delattr(IterationStateStore, "save")
    cycle, chain = range(3000), range(3000, 5000)
    edges = [(zone, (zone + 1) % len(cycle)) for zone in cycle] + [
        (zone - 1, zone) for zone in chain
    ]
    trips = make_trips_df(spark, [make_trip(*edge) for edge in edges])
    assert_rows(zone_rank(trips), brute_force.zone_rank(trips.collect(), 0.85))
    expected = [("monday", 0, zone, 0, len(cycle)) for zone in cycle] + [
        ("monday", 0, zone, zone, 1) for zone in chain
    ]
    assert_rows(zone_components(trips), expected)


def test_zone_rank_extrapolation_limits_state_saves_on_cyclic_graph(
    spark, configure, monkeypatch
):
    configure(LINKS_PER_TASK.name, 0)
    save_spy = create_autospec(
        IterationStateStore.save_and_measure,
        side_effect=IterationStateStore.save_and_measure,
    )
    monkeypatch.setattr(IterationStateStore, "save_and_measure", save_spy)
    trips = make_trips_df(
        spark,
        [
            make_trip(*edge)
            for edge in [(9, 1), (1, 2), (2, 1), (9, 3), (3, 4), (4, 5), (5, 3)]
        ],
    )
    assert_rows(zone_rank(trips), brute_force.zone_rank(trips.collect(), 0.85))
    assert save_spy.call_count == 3


def test_zone_components_use_joins_for_hours_over_edge_limit(tangle):
    components = [
        (0, [5, 6, 7]),
        (0, [3, 4]),
        (0, [1]),
        (0, [2]),
        (0, [9]),
        (0, [-1]),
        (1, [1]),
        (1, [2]),
    ]
    expected = [
        ("monday", hour, zone, zones[0], len(zones))
        for hour, zones in components
        for zone in zones
    ]
    assert_rows(zone_components(tangle), expected)


def test_join_based_components_match_sql_on_edge_cases(spark, odd_dir, configure):
    configure(LINKS_PER_TASK.name, 0)
    assert_matches_sql(
        networks.zone_components(spark, odd_dir), networks.ZONE_COMPONENTS_SQL, odd_dir
    )


def test_no_move_or_merge_improves_community_modularity(spark, data):
    rows = networks.zone_communities(spark, data.path).collect()
    trips = data.trips().dropna().filter("pickup_id != dropoff_id").collect()
    route_counts = Counter((trip.pickup_id, trip.dropoff_id) for trip in trips)
    degrees = Counter(zone for route in route_counts.elements() for zone in route)
    assert {row.zone_id: row.trip_ends for row in rows} == degrees

    labels = {row.zone_id: row.community_id for row in rows}
    members = brute_force.group_values(labels, labels.get)
    assert all(community_id == min(zones) for community_id, zones in members.items())
    modularity = brute_force.modularity(route_counts, labels)
    districts = {zone.zone_id: zone.district for zone in data.zones().collect()}
    assert modularity >= brute_force.modularity(
        route_counts, {zone: districts.get(zone) for zone in labels}
    )
    moves = (
        {**labels, zone: target} for zone in labels for target in (*members, "alone")
    )
    merges = (
        {**labels, **dict.fromkeys(members[source], target)}
        for source, target in combinations(members, 2)
    )
    assert all(
        brute_force.modularity(route_counts, candidate) <= modularity + 1e-4
        for candidate in (*moves, *merges)
    )


@pytest.mark.parametrize(
    "district_of", [str, lambda zone: str(zone % 2), lambda zone: str(zone // 2)]
)
def test_detects_two_dense_communities_regardless_of_districts(spark, district_of):
    cliques = [range(0, 6), range(10, 16)]
    trip_rows = [
        make_trip(*pair) for clique in cliques for pair in combinations(clique, 2)
    ] * 3 + [make_trip(5, 10)]
    zones = make_zones_df(
        spark, {zone: district_of(zone) for clique in cliques for zone in clique}
    )
    communities = zone_communities(make_trips_df(spark, trip_rows), zones).drop(
        "trip_ends"
    )
    assert_rows(
        communities, [(zone, clique[0]) for clique in cliques for zone in clique]
    )
