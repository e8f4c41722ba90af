from datetime import timedelta

import pytest

from tests.comparison import assert_rows
from tests.samples import (
    CLEAN_INDEX,
    MONDAY,
    make_index_df,
    add_row_ids,
    make_requests_df,
    make_trip,
    make_trips_df,
)
from tripatlas.operators import estimates
from tripatlas.operators.index import build_minute_index
from tripatlas.operators.lookup import (
    lookup,
    lookup_batch,
    lookup_in_sql,
    lookup_minute,
)
from tripatlas.operators.requests import Request, validate_requests
from tripatlas.session import HOT_KEY_ROWS


def make_lookup_requests(spark, *keys):
    return make_requests_df(spark, add_row_ids((*key, MONDAY) for key in keys))


@pytest.mark.parametrize(
    ("question", "expected"),
    [
        ((1, 0, 41, 24), CLEAN_INDEX[0:1]),
        ((1, 0, 24, 41), CLEAN_INDEX[2:3]),
        ((7, 23, 1, 265), CLEAN_INDEX[3:4]),
        ((2, 0, 41, 24), []),
    ],
)
def test_dataframe_sql_and_batch_lookups_match(spark, question, expected):
    index = make_index_df(spark, CLEAN_INDEX)
    assert_rows(lookup(index, Request(*question)), expected)
    assert_rows(lookup_in_sql(index, Request(*question)), expected)
    assert_rows(
        lookup_batch(index, make_lookup_requests(spark, question)).drop("request_id"),
        expected,
    )


@pytest.mark.parametrize(
    ("question", "fault"),
    [
        ((0, 24, 41, 24), "weekday_number"),
        ((8, 0, 41, 24), "weekday_number"),
        ((True, 0, 41, 24), "weekday_number"),
        ((1, 24, 41, 24), "pickup_hour"),
        ((1, 0.5, 41, 24), "pickup_hour"),
        ((3, 9, 300, 24), "pickup_id"),
        # Simulated SQL injection attempt.
        ((1, 0, "41' OR '1' = '1", 24), "pickup_id"),
        ((1, 0, 41, None), "dropoff_id"),
    ],
)
def test_request_rejects_invalid_fields(question, fault):
    with pytest.raises(ValueError, match=fault):
        Request(*question)


def test_invalid_requests_are_flagged_and_excluded_from_lookup(spark):
    requests = make_lookup_requests(
        spark,
        (1, 0, 41, 24),
        (0, 24, 41, 24),
        (1, 24, 41, 24),
        (3, 9, 300, 24),
        (1, 0, 41, None),
    )
    errors = [None, "weekday_number", "pickup_hour", "pickup_id", "dropoff_id"]
    assert_rows(
        validate_requests(requests.union(requests)).select("request_id", "error"),
        enumerate(errors, 1),
    )
    assert_rows(
        lookup_batch(make_index_df(spark, CLEAN_INDEX), requests),
        [(1, *CLEAN_INDEX[0])],
    )


def test_minute_lookup_falls_back_from_quarter_hour_to_hour(spark):
    trip_rows = [make_trip(minutes=10)] * 3 + [
        make_trip(start=MONDAY + timedelta(minutes=29), minutes=30)
    ]
    index = build_minute_index(make_trips_df(spark, trip_rows))
    key = ("monday", 0, 41, 24)
    request = Request(1, 0, 41, 24)
    assert_rows(lookup_minute(index, request, 15), [(*key, "step", 1, 30.0, 10.0)])
    assert_rows(lookup_minute(index, request, 30), [(*key, "hour", 4, 15.0, 10.0)])
    assert_rows(lookup_minute(index, Request(1, 1, 41, 24), 0), [])
    with pytest.raises(ValueError, match="minute"):
        lookup_minute(index, request, 60)


def test_nearest_hour_wraps_around_the_week_and_prefers_earlier(spark):
    index = make_index_df(
        spark,
        [
            ("sunday", 23, 1, 2, 1.0, None),
            ("monday", 1, 1, 2, 2.0, 2.0),
            ("monday", 0, 3, 4, 3.0, 3.0),
        ],
    )
    requests = make_lookup_requests(
        spark, (1, 0, 1, 2), (1, 1, 1, 2), (4, 12, 3, 4), (4, 13, 3, 4), (1, 0, 2, 1)
    )
    expected = [
        (1, -1, 1.0, None),
        (2, 0, 2.0, 2.0),
        (3, -84, 3.0, 3.0),
        (4, 83, 3.0, 3.0),
    ]
    assert_rows(estimates.lookup_nearest_hour(index, requests), expected)


def test_fallback_averages_are_weighted_by_trip_count(spark):
    trip_rows = [make_trip(minutes=10)] * 3 + [
        make_trip(start=MONDAY + timedelta(days=1), minutes=30)
    ]
    trip_rows += [make_trip(start=MONDAY + timedelta(hours=5), minutes=40)]
    requests = make_lookup_requests(
        spark, (1, 0, 41, 24), (5, 0, 41, 24), (5, 9, 41, 24), (1, 0, 24, 41)
    )
    result = estimates.lookup_with_fallback(
        make_trips_df(spark, trip_rows), requests
    ).drop("amount")
    assert_rows(
        result,
        [
            (1, "key", 3, 10.0),
            (2, "route_hour", 4, 15.0),
            (3, "route", 5, 20.0),
            (4, "none", 0, None),
        ],
    )


def test_transfer_lookup_breaks_ties_by_lowest_zone_id(spark):
    legs = [
        (1, 9, 5),
        (9, 2, 5),
        (1, 7, 4),
        (7, 2, 6),
        (1, 300, 1),
        (300, 2, 1),
        (1, 3, 0),
        (3, 2, 1),
    ]
    trips = make_trips_df(
        spark,
        [
            make_trip(pickup, dropoff, minutes=minutes)
            for pickup, dropoff, minutes in legs
        ],
    )
    journeys = estimates.lookup_via_transfer(
        trips, make_lookup_requests(spark, (1, 0, 1, 2), (1, 0, 1, 9), (1, 1, 1, 2))
    )
    assert_rows(journeys, [("monday", 0, 1, 2, 7, 10.0, 20.0)])


def test_as_of_lookup_includes_trips_received_at_or_before_request(spark):
    first = MONDAY + timedelta(days=1)
    second = MONDAY + timedelta(days=30)
    trips = make_trips_df(
        spark,
        [make_trip(minutes=10, received=first), make_trip(minutes=20, received=second)],
    )
    request_times = [
        first - timedelta(microseconds=1),
        first,
        second - timedelta(seconds=1),
        second,
    ]
    requests = make_requests_df(
        spark, add_row_ids((1, 0, 41, 24, timestamp) for timestamp in request_times)
    )
    result = estimates.lookup_as_of(trips, requests).drop("amount")
    assert_rows(result, [(1, 0, None), (2, 1, 10.0), (3, 1, 10.0), (4, 2, 15.0)])


@pytest.mark.parametrize("hot_key_rows", [2, 1_000])
@pytest.mark.parametrize("loaded_together", [3, 39])
def test_as_of_lookup_handles_nulls_duplicates_and_tied_timestamps(
    spark, configure, hot_key_rows, loaded_together
):
    configure(HOT_KEY_ROWS.name, hot_key_rows)
    load_time = MONDAY + timedelta(days=1)
    later_time = MONDAY + timedelta(days=2)
    undated_trip = (*make_trip(minutes=50, amount=50)[:-1], None)
    trip_rows = [make_trip(received=load_time)] * loaded_together + [
        undated_trip,
        make_trip(amount=None),
        make_trip(pickup_id=None),
    ]
    request_rows = add_row_ids(
        (1, 0, 41, 24, timestamp)
        for timestamp in (MONDAY, load_time, load_time, later_time, None)
    )
    request_rows += [
        request_rows[1],
        (6, 2, 0, 41, 24, load_time),
        (7, 1, 0, None, 24, load_time),
    ]
    trip_count = loaded_together + 1
    loaded_stats = (trip_count, 10 + 40 / trip_count, 10 + 40 / trip_count)
    result = estimates.lookup_as_of(
        make_trips_df(spark, trip_rows), make_requests_df(spark, request_rows)
    )
    assert_rows(
        result,
        [
            (1, 1, 50.0, 50.0),
            (2, *loaded_stats),
            (3, *loaded_stats),
            (4, *loaded_stats),
            (6, 0, None, None),
        ],
    )
