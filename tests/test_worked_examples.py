"""Test reports and audits against hand-computed results on small inputs covering ties, nulls and boundary values."""

from datetime import date, datetime, timedelta

import pytest

from tests.comparison import assert_rows
from tests.samples import (
    MONDAY,
    make_csv_line,
    make_line_rows,
    add_row_ids,
    make_trip,
    write_data_folder,
)
from tripatlas.queries.catalog import all_queries
from tripatlas.sources.trip_csv import HEADER

KEY = ("monday", 0, 41, 24)
REVERSE_KEY = ("monday", 0, 24, 41)
SECOND, HOUR, DAY, WEEK = (
    timedelta(**{unit: 1}) for unit in ("seconds", "hours", "days", "weeks")
)
ZONES = [(41, "North", "Park", "core"), (24, None, None, None)]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, trips=(), **tables):
        return all_queries()[name].run(
            spark,
            write_data_folder(
                tmp_path, trips=add_row_ids(trips), zones=ZONES, **tables
            ),
        )

    return run_query


def make_index_line(
    weekday="monday", hour="00", pickup="41", dropoff="24", means="5.0, 7.0", pair=False
):
    key = (weekday, hour, str(pickup), str(dropoff))
    return f"{key} ({means})" if pair else f"({key}, ({means}))"


def make_index_tables(*records):
    return {"index_tuple_lines": make_line_rows({"part": records})}


def test_stddev_of_single_identical_and_distinct_values(run):
    trips = [
        make_trip(1),
        *[make_trip(2, amount=0.1)] * 7,
        *(make_trip(3, minutes=n, amount=2 * n) for n in (1, 3, 5)),
    ]
    spread_df = run("index_spread", trips).select(
        "pickup_id", "min_duration", "stddev_duration", "stddev_amount"
    )
    assert sorted(spread_df.collect()) == [
        (1, 10, None, None),
        (2, 10, 0, 0),
        (3, 1, 2, 4),
    ]


def test_stddev_of_identical_values_is_exactly_zero(run):
    trips = [
        make_trip(zone, amount=round(0.37 * zone, 2))
        for zone in range(1, 200)
        for _ in range(2 + zone % 11)
    ]
    assert (
        run("index_spread", trips)
        .filter("stddev_amount != 0 OR stddev_duration != 0")
        .collect()
        == []
    )


def test_percentiles_use_lower_value_without_interpolation(run):
    trips = [make_trip(minutes=n, amount=11 - n) for n in range(1, 11)] + [
        make_trip(24, 41, minutes=n) for n in (3, 8)
    ]
    assert_rows(
        run("index_percentiles", trips),
        [(*KEY, 10, 5, 9, 5, 9), (*REVERSE_KEY, 2, 3, 8, 10, 10)],
    )


def test_outliers_exclude_boundary_values_and_low_volume_routes(run):
    trips = [make_trip(minutes=n) for n in (19, 18, 4, 10, 10, 10, 12, 12, 12)] + [
        make_trip(amount=10.01)
    ]
    trips += [make_trip(1)] * 8 + [make_trip(1, minutes=900)]
    assert_rows(
        run("trip_outliers", trips).select("trip_id", "far_duration", "far_amount"),
        [(1, 1, 0), (10, 0, 1)],
    )


def test_rollup_means_are_weighted_by_trip_count(run):
    rollup_df = run(
        "index_rollup",
        [make_trip(minutes=1)] * 3 + [make_trip(start=MONDAY + DAY, minutes=9)],
    )
    assert_rows(
        rollup_df.filter("weekday IS NULL"),
        [
            (*group, 4, 3.0, 10.0)
            for group in (
                ("route_hour", None, 0, 41, 24),
                ("route", None, None, 41, 24),
            )
        ]
        + [("all", None, None, None, None, 4, 3.0, 10.0)],
    )
    assert rollup_df.count() == 9


def test_unmatched_zones_and_null_districts_are_grouped_as_unknown(run):
    districts_df = run(
        "district_index", [make_trip(minutes=2), make_trip(41, 999, minutes=5)]
    )
    assert_rows(districts_df, [("monday", 0, "North", "unknown", 2, 3.5, 10.0)])


def test_weekly_windows_account_for_empty_weeks(run):
    trips = [
        make_trip(start=MONDAY + week * WEEK, minutes=minutes)
        for week, minutes in ((0, 2), (3, 4), (4, 8))
    ]
    weeks = [date(2018, 1, day) for day in (1, 22, 29)]
    rolling_df = run("rolling_index", trips).select(
        "week_start", "trip_count", "average_duration"
    )
    assert_rows(rolling_df, zip(weeks, (1, 2, 2), (2.0, 3.0, 6.0), strict=True))
    trend_df = run("weekly_route_trend", trips).select(
        "week_start", "previous_count", "previous_duration"
    )
    assert_rows(trend_df, zip(weeks, (0, 0, 1), (None, None, 4.0), strict=True))


def test_best_departure_hour_breaks_ties_by_earliest_hour(run):
    trips = [
        make_trip(start=MONDAY + h * HOUR, minutes=m, amount=a)
        for h, m, a in ((9, 5, -1), (4, 5, 3), (2, 6, 3))
    ]
    assert_rows(
        run("best_departure_hour", trips), [("monday", 41, 24, 3, 4, 5.0, 9, -1.0)]
    )


def test_busiest_routes_break_ties_by_lowest_zone_id(run):
    busiest_df = run(
        "busiest_routes",
        [make_trip()] * 2 + [make_trip(7, zone) for zone in range(12, 0, -1)],
    )
    expected = [(1, 24, "Park", None)] + [
        (zone + 1, zone, None, None) for zone in range(1, 10)
    ]
    assert_rows(
        busiest_df.select("place", "dropoff_id", "pickup_name", "dropoff_name"),
        expected,
    )


def test_slowdown_is_null_for_zero_duration_routes(run):
    trips = [make_trip(minutes=2)] * 3 + [
        make_trip(start=MONDAY + HOUR, minutes=10),
        make_trip(24, 41, minutes=0),
    ]
    expected = [
        (*KEY, 3, 2.0, 4.0, 0.5),
        ("monday", 1, 41, 24, 1, 10.0, 4.0, 2.5),
        (*REVERSE_KEY, 1, 0.0, 0.0, None),
    ]
    assert_rows(run("route_congestion", trips), expected)


def test_direction_without_trips_has_null_means(run):
    assert_rows(
        run("route_asymmetry", [make_trip(), make_trip(5, 5)]),
        [(*REVERSE_KEY, 0, None, None, 1, 10.0, 10.0)],
    )


def test_arrivals_are_grouped_by_dropoff_hour(run):
    flows_df = run(
        "zone_flow_balance", [make_trip(start=MONDAY - SECOND), make_trip(24, 24)]
    )
    assert_rows(flows_df, [(41, "sunday", 23, 1, 0, -1), (24, "monday", 0, 1, 2, 1)])


def test_back_to_back_trips_are_not_concurrent(run):
    intervals = [(-60, 60), (-30, 240), (0, 30), (30, 15), (180, 6), (10, 0), (20, -5)]
    trips = [
        make_trip(start=MONDAY + start * HOUR / 60, minutes=minutes)
        for start, minutes in intervals
    ]
    expected = [
        (MONDAY - HOUR, 2, 2, 1.5),
        (MONDAY, 2, 2, 1.75),
        (MONDAY + 3 * HOUR, 1, 2, 0.6),
    ]
    assert_rows(run("trips_under_way", trips), expected)


def test_trip_file_audit_assigns_each_line_one_category(run):
    files = {
        "a": [
            HEADER,
            "",
            " ",
            make_csv_line(),
            HEADER,
            make_csv_line(pickup="2009-01-01 00:00:00", amount=-1),
        ],
        "b": ["", "x"],
    }
    expected = [
        ("a", 6, 1, 2, 2, 1, datetime(2009, 1, 1), MONDAY + HOUR / 3, 4.75),
        ("b", 2, 1, 0, 0, 1, *[None] * 3),
    ]
    assert_rows(run("audit_trip_files", trip_lines=make_line_rows(files)), expected)


def test_overflowing_zone_ids_parse_as_records_with_invalid_zones(run):
    overflow_id = "9" * 20
    overflow_lines = [
        make_index_line(pickup=zone)
        for zone in (overflow_id, f"0{overflow_id}", f"{overflow_id}9")
    ]
    index = make_index_tables(
        make_index_line(),
        make_index_line(pickup="041", means="nan, 1"),
        *overflow_lines,
        ",1",
    )
    assert_rows(run("audit_index_files", **index), [("tuple", "part", 6, 5, 1, 3, 2)])
    assert_rows(
        run("read_index_tuple", **index).select("pickup_id"),
        [(41,)] * 2 + [(None,)] * 3,
    )


def test_builders_differ_only_on_malformed_lines(run):
    lines = [
        HEADER,
        make_csv_line(),
        make_csv_line(pickup_id=1) + ",x",
        make_csv_line(pickup_id=2),
        make_csv_line(pickup_id=2, amount="void"),
    ]
    diff_df = run("compare_builders", trip_lines=make_line_rows({"a": lines})).drop(
        "weekday", "hour", "dropoff_id"
    )
    assert_rows(
        diff_df,
        [
            (1, 0, 1, 1, None, 3.0, 3.0, None, 5.75),
            (2, 1, 1, 2, 3.0, 3.0, 3.0, 5.75, 5.75),
        ],
    )


def test_saved_means_are_compared_numerically(run):
    tuple_tables = make_index_tables(
        make_index_line(means="nan, 1e1"),
        make_index_line(pickup=1),
        make_index_line(pickup=2, means="None, None"),
    )
    pair_lines = [
        make_index_line(pickup="041", means="None, np.float64(10.0)", pair=True)
    ]
    pair_lines += [make_index_line(pickup=1, means="5, nan", pair=True)]
    diff_df = run(
        "diff_saved_indexes",
        **tuple_tables,
        index_pair_lines=make_line_rows({"part": pair_lines}),
    )
    expected = [
        (1, "changed", 5.0, 7.0, 5.0, None),
        (2, "only_tuple", None, None, None, None),
    ]
    assert_rows(diff_df.drop("weekday", "hour", "dropoff_id"), expected)


def test_quality_violations_exclude_boundary_values(run):
    noon = MONDAY + 12 * HOUR
    trips = [
        make_trip(minutes=minutes, received=noon) for minutes in (0, -1, 1440, 1441)
    ]
    trips += [make_trip(0, 999, amount=0), make_trip(None, amount=None)]
    trips += [
        make_trip(start=pickup_time, received=noon)
        for pickup_time in (noon, noon + SECOND)
    ]
    assert_rows(
        run("trip_quality_by_day", trips), [(MONDAY.date(), 8, 1, 1, 1, 1, 1, 1)]
    )


def test_duplicates_and_refunds(run):
    trips = [
        make_trip(amount=-10),
        make_trip(),
        make_trip(received=MONDAY + DAY),
        make_trip(amount=-4),
    ]
    trips += [make_trip(amount=None), make_trip(amount=None), make_trip(amount=0)]
    duplicates_df = run("duplicate_trips", trips).select(
        "first_trip_id", "copies", "last_received_at"
    )
    assert_rows(duplicates_df, [(2, 2, MONDAY + DAY)])
    assert_rows(run("refunded_trips", trips), [(1, 2, -10), (4, None, -4)])
    assert_rows(run("build_index_net", trips), [(*KEY, 2, 10.0, 5.0)])


def test_clean_index_enforces_valid_ranges(run):
    trips = [make_trip(minutes=minutes) for minutes in (0.99, 1, 1, 180.99, 181)] + [
        make_trip(amount=0),
        make_trip(0),
        make_trip(41, 266),
    ]
    assert_rows(run("build_index_clean", trips), [(*KEY, 2, 90.5, 10.0)])


def test_ingestion_lag_is_truncated_before_threshold_comparison(run):
    lags = (-1.5, 3600.9, 3601, 86_400, 86_401)
    trips = [
        make_trip(minutes=0, amount=None, received=MONDAY + lag * SECOND)
        for lag in (*lags, *[0] * 95)
    ]
    assert_rows(
        run("late_arrivals", trips), [(MONDAY.date(), 100, 3, 1, 86_400, 86_401)]
    )


def test_indexed_key_with_null_means_counts_as_hit(run):
    requests = add_row_ids(
        [(1, 0, 41, 24, MONDAY), (5, 0, 1, 1, MONDAY), (2, 0, 1, 1, MONDAY)]
    )
    requests += [(4, None, 0, 1, 1, MONDAY + DAY)]
    tables = {
        "requests": requests + requests[1:2],
        **make_index_tables(make_index_line(means="nan, nan")),
    }
    expected_coverage = [
        (date(2018, 1, 1), 3, 0, 1, 2, 1 / 3),
        (date(2018, 1, 2), 1, 1, 0, 0, None),
    ]
    assert_rows(run("request_coverage", **tables), expected_coverage)
    assert_rows(
        run("top_missed_keys", **tables),
        [("tuesday", 0, 1, 1, 1, 1), ("friday", 0, 1, 1, 1, 2)],
    )


def test_drift_only_compares_trips_with_both_index_means(run):
    trips = [
        make_trip(minutes=2),
        make_trip(minutes=4),
        make_trip(start=MONDAY + HOUR),
        make_trip(24, 41),
    ]
    drift_df = run(
        "index_drift",
        trips,
        **make_index_tables(
            make_index_line(), make_index_line(hour="01", means="1, nan")
        ),
    )
    assert_rows(
        drift_df,
        [(41, 24, 3, 2, 3.0, 5.0, 10.0, 7.0), (24, 41, 1, 0, None, None, None, None)],
    )


def test_backtest_holdout_starts_at_midnight(run):
    cutoff = datetime(2018, 3, 1)
    trips = [
        make_trip(start=cutoff - WEEK),
        make_trip(start=cutoff, minutes=13, amount=6),
        make_trip(start=cutoff, minutes=9),
    ]
    backtest_df = run(
        "index_backtest",
        [*trips, make_trip(start=cutoff - SECOND), make_trip(start=cutoff + DAY)],
    )
    assert_rows(
        backtest_df,
        [(cutoff.date(), 2, 2, 2.0, 2.0), (date(2018, 3, 2), 1, 0, None, None)],
    )


def test_filters_compare_numerically_and_respect_route_direction(run):
    duplicate_key_lines = [
        make_index_line("sunday", "00", "0246", 239),
        make_index_line("sunday", "00", 246, 239, "nan, 1"),
    ]
    index = make_index_tables(
        make_index_line("monday", "10", 239, 246), *duplicate_key_lines
    )
    sunday_rows = [
        ("sunday", 0, 246, 239, 5.0, 7.0),
        ("sunday", 0, 246, 239, None, 1.0),
    ]
    for name, expected in {
        "route": sunday_rows,
        "hour": sunday_rows,
        "weekday": [("monday", 10, 239, 246, 5.0, 7.0)],
    }.items():
        assert_rows(
            run(f"filter_{name}", **index).drop("file_name", "line_no"), expected
        )
    week_df = run("lookup_route_week", **index)
    assert week_df.count() == 168
    assert_rows(
        week_df.filter("indexed OR duration IS NOT NULL"),
        [("sunday", 0, True, 5.0, 7.0)],
    )


def test_views_count_incomplete_trips_and_retain_keys_without_trips(run):
    index = make_index_tables(make_index_line(), make_index_line(pickup=24, dropoff=41))
    counts_df = run(
        "register_views", [make_trip(), make_trip(amount=None), make_trip(1)], **index
    )
    assert_rows(counts_df, [(*KEY, 5.0, 7.0, 2), (*REVERSE_KEY, 5.0, 7.0, 0)])


def test_strips_only_parentheses_single_quotes_and_whitespace(run):
    stripped_df = run(
        "strip_punctuation", **make_index_tables(make_index_line() + "\t", "", '["é"]')
    )
    assert_rows(
        stripped_df.select("bare_text"),
        [("monday,00,41,24,5.0,7.0",), ("",), ('["é"]',)],
    )


def test_empty_quarter_hour_falls_back_to_hourly_aggregate(run):
    trips = [
        make_trip(start=MONDAY + offset * SECOND, minutes=minutes)
        for offset, minutes in ((899, 1), (900, 4), (1799, 7))
    ]
    requests = add_row_ids(
        [(1, 0, 41, 24, MONDAY, minute) for minute in (14, 15, 59, 60, None)]
    )
    requests += [(6, 1, 0, 24, 41, MONDAY, 31)]
    expected = [
        (1, 0, "quarter_hour", 1, 1.0),
        (2, 15, "quarter_hour", 2, 5.5),
        (3, 45, "hour", 3, 4.0),
    ]
    result_df = run(
        "lookup_quarter_hour_batch", trips, minute_requests=requests * 2
    ).drop("amount")
    assert_rows(result_df, [*expected, (6, 30, "none", 0, None)])
