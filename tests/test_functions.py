from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tripatlas.functions import clock, parsing
from tripatlas.functions.sql import register_sql_functions
from tripatlas.functions.totals import sum_of_list


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [result for (result,) in df.select(function("value")).collect()]


@pytest.mark.parametrize(
    "session_zone", ["UTC", "America/New_York", "America/Havana", "Asia/Kathmandu"]
)
def test_clock_functions_ignore_session_time_zone(spark, configure, session_zone):
    configure("spark.sql.session.timeZone", session_zone)
    # The first timestamp falls in Havana's DST gap, and the second in New York's.
    timestamps = [datetime(2018, 3, 11, 0, 30), datetime(2018, 3, 11, 2, 30), None]

    def apply_to_timestamps(function):
        return apply_column_function(spark, function, timestamps, "timestamp_ntz")

    assert apply_to_timestamps(clock.weekday_name) == ["sunday", "sunday", None]
    assert apply_to_timestamps(clock.hour_of) == [0, 2, None]
    assert apply_to_timestamps(clock.hour_start) == [
        datetime(2018, 3, 11, 0),
        datetime(2018, 3, 11, 2),
        None,
    ]
    assert apply_to_timestamps(clock.week_start) == [
        date(2018, 3, 5),
        date(2018, 3, 5),
        None,
    ]
    assert apply_to_timestamps(clock.month_name) == ["2018-03", "2018-03", None]
    end = clock.timestamp_ntz_literal(datetime(2018, 3, 11, 3, 10))
    assert apply_to_timestamps(lambda start: clock.trip_minutes(start, end)) == [
        160,
        40,
        None,
    ]


def test_minutes_truncate_toward_zero_in_column_api_and_sql(spark):
    end_times = ["12:01:59", "12:00:59.999", "11:59:01", "11:58:30", "11:58:00"]
    df = spark.createDataFrame(
        [("2018-01-02 12:00:00", f"2018-01-02 {end}") for end in end_times],
        "a string, b string",
    )
    register_sql_functions(spark)
    expected = [("tuesday", 12, minutes) for minutes in (1, 0, 0, -1, -2)]
    columns = clock.weekday_name("a"), clock.hour_of("a"), clock.trip_minutes("a", "b")
    assert df.select(*columns).collect() == expected
    assert (
        df.selectExpr("trip_weekday(a)", "trip_hour(a)", "trip_minutes(a, b)").collect()
        == expected
    )


@pytest.mark.parametrize(
    ("start", "end", "minutes"),
    [
        ("2018-03-11 01:50:00", "2018-03-11 03:10:00", 20),
        ("2018-03-11 02:30:00", "2018-03-11 03:40:00", 10),
        ("2018-11-04 01:30:00", "2018-11-04 02:00:00", 90),
    ],
)
def test_elapsed_minutes_use_offset_before_dst_transition(spark, start, end, minutes):
    elapsed = clock.trip_minutes(lit(start), lit(end), "America/New_York")
    assert spark.range(1).select(elapsed).first()[0] == minutes


def test_out_of_range_weekday_numbers_return_null(spark):
    names = apply_column_function(
        spark, clock.weekday_from_number, [1, 7, 0, 8, -1, -(2**31), None], "int"
    )
    assert names == ["monday", "sunday", None, None, None, None, None]


def test_hour_of_week_round_trips(spark):
    hours_df = spark.range(168).select("id", *clock.split_hour_of_week("id"))
    assert hours_df.filter(clock.hour_of_week() == col("id")).count() == 168


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_malformed_text_parses_to_null_without_raising(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    # Synthetic malformed values.
    malformed = [
        "",
        " ",
        ".",
        "-",
        "nan",
        "1e-999999999x",
        "1e999999999",
        "0x10",
        "1_000",
        "9" * 5000,
        None,
    ]
    for parse in (
        parsing.parse_timestamp,
        parsing.parse_integer,
        parsing.parse_amount,
        parsing.parse_finite,
    ):
        assert apply_column_function(spark, parse, malformed) == [None] * len(malformed)
    assert apply_column_function(spark, parsing.parse_amount, ["1e-999999999"]) == [
        None
    ]


def test_parses_padded_and_signed_numbers(spark):
    assert apply_column_function(
        spark, parsing.parse_integer, ["041", " 7 ", "-1", "+2"]
    ) == [41, 7, -1, 2]
    amounts = apply_column_function(
        spark, parsing.parse_amount, [" 9.8 ", "-.5", "5.", "1e2"]
    )
    assert amounts == [Decimal("9.8"), Decimal("-0.5"), 5, 100]


def test_sum_of_list_preserves_six_decimal_places(spark):
    lists = [[Decimal("0.000001"), Decimal("0.000002")], []]
    assert apply_column_function(spark, sum_of_list, lists, "array<decimal(18,6)>") == [
        Decimal("0.000003"),
        0,
    ]
