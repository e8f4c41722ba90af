"""Fuzz tests comparing the Spark parsers with pure Python reference parsers on corrupted synthetic lines."""

import math
import random
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.comparison import assert_rows
from tests.samples import make_csv_line, make_lines_df
from tripatlas.schema import WEEKDAYS
from tripatlas.sources.index_text import PAIR, TUPLE, parse_records
from tripatlas.sources.trip_csv import HEADER, project_trips


def generate_corrupted_lines(originals, count=20_000):
    rng = random.Random(11)
    corrupted_lines = []
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *"00123456789 ,.-+:eE()'Tdé٣\t"])
                + text[pos + rng.randint(0, 1) :]
            )
        corrupted_lines.append(text)
    return corrupted_lines


def reference_parse_number(text, convert):
    if set(text) - set("0123456789+-.eE "):
        raise ValueError(text)
    return convert(text)


def reference_parse_timestamp(text):
    parsed = datetime.fromisoformat(text)
    if parsed.replace(tzinfo=None).isoformat(" ", "seconds") != text:
        raise ValueError(text)
    return parsed


def reference_parse_trip(text):
    try:
        (
            _,
            pickup,
            dropoff,
            _,
            _,
            _,
            _,
            pickup_id,
            dropoff_id,
            _,
            _,
            _,
            _,
            _,
            _,
            _,
            raw_amount,
        ) = text.split(",")
        amount = reference_parse_number(raw_amount, Decimal).quantize(
            Decimal("1e-6"), ROUND_HALF_UP
        )
        trip = (
            reference_parse_timestamp(pickup),
            reference_parse_timestamp(dropoff),
            reference_parse_number(pickup_id, int),
            reference_parse_number(dropoff_id, int),
            amount,
        )
    except (ValueError, ArithmeticError):
        return None
    return trip if abs(amount) < 10**12 else None


def plain_mean(text):
    try:
        value = reference_parse_number(text, float)
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def reference_parse_record(text, record_format):
    match = re.fullmatch(
        "([^,]+)".join(map(re.escape, record_format.template.split("{}"))),
        text.rstrip(" \t"),
    )
    if not match:
        return None
    weekday, hour, *zones = match.groups()[:4]
    means = [
        re.sub(r"^np\.float64\((.*)\)$", r"\1", mean) for mean in match.groups()[4:]
    ]
    if (
        weekday in WEEKDAYS
        and hour in [f"{valid_hour:02d}" for valid_hour in range(24)]
        and all(zone.isascii() and zone.removeprefix("-").isdigit() for zone in zones)
        and all(mean and not set(mean) & set("()") for mean in means)
    ):
        return weekday, int(hour), *map(int, zones), *map(plain_mean, means)
    return None


def test_trip_parser_matches_reference(spark):
    lines = [
        HEADER,
        *generate_corrupted_lines(
            [
                make_csv_line(),
                make_csv_line(
                    "2016-02-29 23:59:59", "2018-12-31 20:50:50", "041", -1, "1e1"
                ),
            ]
        ),
    ]
    expected = [
        ("f", line_no, *trip)
        for line_no, text in enumerate(lines, 1)
        if (trip := reference_parse_trip(text))
    ]
    assert 2_000 < len(expected) < 18_000
    assert_rows(project_trips(make_lines_df(spark, {"f": lines})), expected)


@pytest.mark.parametrize("form", [TUPLE, PAIR], ids=lambda form: form.name)
def test_index_parser_matches_reference(spark, form):
    values = [
        ("friday", "07", "12", "-140", "9.5", "1e30"),
        ("monday", "23", "041", "2", "np.float64(9.5)", "nan"),
    ]
    lines = generate_corrupted_lines(
        [form.template.format(*record) for record in values]
    )
    expected = [
        ("f", line_no, *record)
        for line_no, text in enumerate(lines, 1)
        if (record := reference_parse_record(text, form))
    ]
    assert 1_000 < len(expected) < 18_000
    assert_rows(parse_records(make_lines_df(spark, {"f": lines}), form), expected)
