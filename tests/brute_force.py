"""Brute-force reference implementations of the network jobs. All take complete trips as rows."""

import heapq
import math
from collections import Counter, defaultdict
from fractions import Fraction

from tripatlas.schema import WEEKDAYS


def slot_of(trip):
    return WEEKDAYS[trip.pickup_datetime.weekday()], trip.pickup_datetime.hour


def key_of(trip):
    return (*slot_of(trip), trip.pickup_id, trip.dropoff_id)


def minutes_of(trip):
    return int((trip.dropoff_datetime - trip.pickup_datetime).total_seconds() / 60)


def group_values(items, key_fn, value_fn=lambda item: item):
    groups = defaultdict(list)
    for item in items:
        groups[key_fn(item)].append(value_fn(item))
    return groups


def mean_leg_weights(trips, metric_fn):
    """Average a metric per key over trips between distinct known zones, keeping only positive means."""
    valid_trips = (
        t
        for t in trips
        if t.pickup_id != t.dropoff_id
        and 0 < t.pickup_id < 266
        and 0 < t.dropoff_id < 266
    )
    means = {
        key: Fraction(sum(values)) / len(values)
        for key, values in group_values(valid_trips, key_of, metric_fn).items()
    }
    return {key: mean for key, mean in means.items() if mean > 0}


def dijkstra(origin, start, get_neighbours):
    """Return the minimum cost per reachable zone. ``get_neighbours(zone, cost)`` yields (neighbour, total cost)."""
    min_costs, queue = {}, [(start, origin)]
    while queue:
        cost, zone = heapq.heappop(queue)
        if zone not in min_costs:
            min_costs[zone] = cost
            for neighbour, total_cost in get_neighbours(zone, cost):
                heapq.heappush(queue, (total_cost, neighbour))
    return min_costs


def cheapest_connections(trips, keys):
    costs = {
        key: float(cost)
        for key, cost in mean_leg_weights(trips, lambda trip: trip.amount).items()
    }
    outgoing_legs = group_values(costs, lambda key: key[:3])

    def find_min_cost(weekday, hour, origin, target):
        def get_neighbours(zone, path_cost):
            return (
                (leg[3], path_cost + costs[leg])
                for leg in outgoing_legs[weekday, hour, zone]
            )

        return dijkstra(origin, 0.0, get_neighbours).get(target)

    return [
        (*key, find_min_cost(*key), costs.get(key)) for key in keys if key[2] != key[3]
    ]


def earliest_arrival(trips, start):
    durations = mean_leg_weights(trips, minutes_of)
    outgoing_legs = group_values(
        durations, lambda key: key[2], lambda key: (*key, math.ceil(durations[key]))
    )

    def get_neighbours(zone, now):
        for weekday, hour, _, target, minutes in outgoing_legs[zone]:
            slot_offset = (now - (WEEKDAYS.index(weekday) * 24 + hour) * 60) % 10_080
            yield target, now + (
                0 if slot_offset < 60 else 10_080 - slot_offset
            ) + minutes

    return [
        (origin, target, arrival - start)
        for origin in list(outgoing_legs)
        for target, arrival in dijkstra(origin, start, get_neighbours).items()
        if target != origin
    ]


def zone_rank(trips, damping):
    rows = []
    for slot, edges in group_values(
        trips, slot_of, lambda trip: (trip.pickup_id, trip.dropoff_id)
    ).items():
        zones = {zone for edge in edges for zone in edge}
        out_degree = Counter(origin for origin, _ in edges)
        ranks = dict.fromkeys(zones, 1 / len(zones))
        for _ in range(200):
            teleport_mass = 1 - damping * sum(ranks[zone] for zone in out_degree)
            next_ranks = dict.fromkeys(zones, teleport_mass / len(zones))
            for origin, target in edges:
                next_ranks[target] += damping * ranks[origin] / out_degree[origin]
            ranks = next_ranks
        rows += [(*slot, zone, score) for zone, score in ranks.items()]
    return rows


def modularity(route_counts, community):
    """Compute modularity. ``route_counts`` maps each pair of distinct zones to its trip count."""
    total_weight = sum(route_counts.values())
    internal_weight, community_degrees = 0, Counter()
    for (origin, target), count in route_counts.items():
        internal_weight += count * (community[origin] == community[target])
        community_degrees[community[origin]] += count
        community_degrees[community[target]] += count
    return internal_weight / total_weight - sum(
        (degree / (2 * total_weight)) ** 2 for degree in community_degrees.values()
    )
