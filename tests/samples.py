"""Small test datasets. All data is synthetic, including the intentionally malformed lines."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tripatlas.schema import (
    INDEX_SCHEMA,
    LINES_SCHEMA,
    REQUESTS_SCHEMA,
    TRIPS_SCHEMA,
    WEEKDAYS,
    ZONES_SCHEMA,
)
from tripatlas.sources.trip_csv import HEADER

MONDAY = datetime(2018, 1, 1)

_TIMESTAMP_TYPE = pa.timestamp("us")
_LINE_TYPES = {
    "file_name": pa.string(),
    "line_no": pa.int64(),
    "line_text": pa.string(),
}
_REQUEST_TYPES = {
    "request_id": pa.int64(),
    "weekday_number": pa.int32(),
    "pickup_hour": pa.int32(),
    "pickup_id": pa.int64(),
    "dropoff_id": pa.int64(),
    "requested_at": _TIMESTAMP_TYPE,
}
_ARROW_TYPES = {
    "trips": {
        "trip_id": pa.int64(),
        "pickup_datetime": _TIMESTAMP_TYPE,
        "dropoff_datetime": _TIMESTAMP_TYPE,
        "pickup_id": pa.int64(),
        "dropoff_id": pa.int64(),
        "amount": pa.decimal128(18, 6),
        "received_at": _TIMESTAMP_TYPE,
    },
    "requests": _REQUEST_TYPES,
    "minute_requests": {**_REQUEST_TYPES, "pickup_minute": pa.int32()},
    "zones": {
        "zone_id": pa.int64(),
        "district": pa.string(),
        "zone_name": pa.string(),
        "service_area": pa.string(),
    },
    "trip_lines": _LINE_TYPES,
    "index_tuple_lines": _LINE_TYPES,
    "index_pair_lines": _LINE_TYPES,
}


def make_trip(
    pickup_id=41, dropoff_id=24, start=MONDAY, minutes=10, amount=10, received=None
):
    """Build a trip row without its trip_id."""
    end = start + timedelta(minutes=minutes)
    return (
        start,
        end,
        pickup_id,
        dropoff_id,
        None if amount is None else Decimal(str(amount)),
        received or end,
    )


def add_row_ids(rows, first=1):
    return [(row_id, *row) for row_id, row in enumerate(rows, first)]


def make_csv_line(
    pickup="2018-01-01 00:20:00",
    dropoff="2018-01-01 00:23:18",
    pickup_id=41,
    dropoff_id=24,
    amount=5.75,
):
    return (
        f"1,{pickup},{dropoff},0,0,0,0,{pickup_id},{dropoff_id},0,0,0,0,0,0,0,{amount}"
    )


def make_line_rows(files):
    return [
        (file_name, line_no, line)
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def make_arrow_table(table_name, rows):
    column_types = _ARROW_TYPES[table_name]
    return pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows],
        pa.schema(column_types),
    )


def make_trips_df(spark, trips):
    return spark.createDataFrame(
        make_arrow_table("trips", add_row_ids(trips)), TRIPS_SCHEMA
    )


def make_requests_df(spark, rows):
    return spark.createDataFrame(make_arrow_table("requests", rows), REQUESTS_SCHEMA)


def make_zones_df(spark, district_by_zone):
    rows = [
        (zone_id, district, f"Zone {zone_id}", "core")
        for zone_id, district in district_by_zone.items()
    ]
    return spark.createDataFrame(make_arrow_table("zones", rows), ZONES_SCHEMA)


def make_lines_df(spark, files):
    return spark.createDataFrame(
        make_arrow_table("trip_lines", make_line_rows(files)), LINES_SCHEMA
    )


def make_index_df(spark, rows):
    return spark.createDataFrame(rows, INDEX_SCHEMA)


def write_files(output_dir, files):
    output_dir.mkdir(parents=True, exist_ok=True)
    for file_name, lines in files.items():
        (output_dir / file_name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(output_dir)


def write_data_folder(output_dir, **tables):
    """Write each table as Parquet and return the directory path. Omitted tables are written empty."""
    for table_name in _ARROW_TYPES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


CLEAN_LINES = [
    HEADER,
    "",
    make_csv_line(),
    make_csv_line("2018-01-08 00:59:59", "2018-01-08 01:04:58", amount=8.25),
    make_csv_line("2018-01-01 02:00:00", "2018-01-01 02:10:00", 246, 239, 12.5),
    make_csv_line("2018-01-01 02:00:00", "2018-01-01 02:10:00", 246, 239, 12.5),
    make_csv_line("2018-01-15 02:30:00", "2018-01-15 02:43:00", 246, 239, 20),
    HEADER,
    make_csv_line("2018-01-01 00:10:30", "2018-01-01 00:11:29", 24, 41, 3),
    make_csv_line("2018-01-07 23:55:00", "2018-01-08 00:15:00", 1, 265, 52),
    make_csv_line("2018-01-02 12:00:00", "2018-01-02 11:58:30", 7, 7, -4.5),
    make_csv_line("2018-01-03 09:00:00", "2018-01-04 10:00:00", 300, 24, 0),
]
CLEAN_INDEX = [
    ("monday", 0, 41, 24, 3.5, 7.0),
    ("monday", 2, 246, 239, 11.0, 15.0),
    ("monday", 0, 24, 41, 0.0, 3.0),
    ("sunday", 23, 1, 265, 20.0, 52.0),
    ("tuesday", 12, 7, 7, -1.0, -4.5),
    ("wednesday", 9, 300, 24, 1500.0, 0.0),
]

# Synthetic malformed lines, each mapped to the first validation check it fails.
MALFORMED_LINES = {
    "   ": "field_count",
    make_csv_line().rpartition(",")[0]: "field_count",
    make_csv_line() + ",": "field_count",
    make_csv_line() + ",extra": "field_count",
    make_csv_line() + make_csv_line(): "field_count",
    make_csv_line(pickup_id='"4,1"'): "field_count",
    "ñ∂ø¡ " * 4000: "field_count",
    "," * 16: "pickup_datetime",
    make_csv_line(pickup="2018-02-30 00:00:00"): "pickup_datetime",
    make_csv_line(pickup="2018-02-29 00:00:00", amount="void"): "pickup_datetime",
    make_csv_line(pickup="2018-1-1 0:20:00"): "pickup_datetime",
    make_csv_line(pickup="2018-01-01T00:20:00"): "pickup_datetime",
    make_csv_line(pickup='"2018-01-01 00:20:00"'): "pickup_datetime",
    make_csv_line(pickup=" 2018-01-01 00:20:00"): "pickup_datetime",
    make_csv_line(pickup="2018-01-01 00:20:00\u2028"): "pickup_datetime",
    make_csv_line(pickup="2018-01-01 0:2:00.5"): "pickup_datetime",
    make_csv_line(pickup="2018-01-01 00:20:0Z"): "pickup_datetime",
    make_csv_line(pickup="0000-01-01 00:20:00"): "pickup_datetime",
    make_csv_line(dropoff="2018-01-01 24:00:00"): "dropoff_datetime",
    make_csv_line(dropoff="2018-01-01 23:59:60"): "dropoff_datetime",
    make_csv_line(dropoff="2018-01-01 00:23"): "dropoff_datetime",
    make_csv_line(dropoff=""): "dropoff_datetime",
    make_csv_line(pickup_id=""): "pickup_id",
    make_csv_line(pickup_id="4.0"): "pickup_id",
    make_csv_line(pickup_id="٤١"): "pickup_id",
    make_csv_line(dropoff_id="zóne"): "dropoff_id",
    make_csv_line(dropoff_id="2 4"): "dropoff_id",
    make_csv_line(dropoff_id="9" * 19): "dropoff_id",
    make_csv_line(amount=""): "amount",
    make_csv_line(amount="nan"): "amount",
    make_csv_line(amount="$9.8"): "amount",
    make_csv_line(amount="9d"): "amount",
    make_csv_line(amount="٣"): "amount",
    make_csv_line(amount="1" + "0" * 12): "amount",
}
# Valid lines with unusual formatting or edge-case values.
NONCANONICAL_LINES = [
    make_csv_line(pickup_id="041", dropoff_id=" 24 ", amount=" 7.5 "),
    make_csv_line(pickup_id="+41", dropoff_id=-1, amount="1e2"),
    make_csv_line(amount=".5").replace(",0,0,0,0,", ',",ñ\x00\r,,#,', 1),
    make_csv_line(
        "2018-03-11 02:30:00", "2018-03-11 03:10:00", amount="999999999999.999999"
    ),
    make_csv_line("2016-02-29 23:59:59", "1969-12-31 23:59:59", 2**40, 0, "-0"),
]

# Synthetic index lines that are invalid in both the tuple and pair formats.
_MALFORMED_INDEX_LINES = [
    "",
    ",1",
    "(('mon",
    "ß∂ƒ" * 3000,
    "(('monday', '24', '1', '2'), (1.0, 2.0))",
    "(('Monday', '02', '1', '2'), (1.0, 2.0))",
    "(('moonday', '02', '1', '2'), (1.0, 2.0))",
    "(('monday', '2', '1', '2'), (1.0, 2.0))",
    "(('monday', '02', '1', ''), (1.0, 2.0))",
    " (('monday', '02', '1', '2'), (1.0, 2.0))",
    "(('monday', '02', '1', '2'), (1.0, 2.0)) x",
    "(('monday', '02', '1', '2'), (1.0,2.0))",
    "(('monday', '02', '1', '2'), (np.float64(), 2.0))",
    "(('monday', '02', '1', '2'), (1np.float64(1), 2.0))",
    "(('monday', '02', '1', '2'), (1.0, 2.0))\u2028",
    "('monday', '02', '1', '2')  (1.0, 2.0)",
]
_EDGE_CASE_MEANS = [
    "nan",
    "None",
    "inf",
    "1e999",
    "5d",
    "np.float64(nan)",
    "0",
    "-0.0",
    "-3.5",
    "2.5e-05",
    "1E+2",
    " 4",
]


def generate_edge_case_tables(seed=7):
    """Generate rows for every table, with skewed keys and boundary values for the column types."""
    rng = random.Random(seed)
    zone_ids = [41, 24, 246, 239, 1, 265]
    start_times = [
        MONDAY,
        MONDAY + timedelta(hours=2),
        datetime(2018, 1, 22, 2),
        datetime(2018, 1, 29),
        datetime(2018, 2, 25, 23),
        datetime(2018, 3, 5),
        datetime(2018, 3, 11, 1),
        datetime(2018, 3, 11, 2),
        datetime(2018, 11, 4, 1),
        datetime(1969, 12, 28, 23),
    ]
    trips = [make_trip(246, 239, MONDAY + timedelta(hours=2), 12, 14.5)] * 150
    for _ in range(400):
        start = rng.choice(start_times) + timedelta(
            seconds=rng.choice([0, 59.5, 900, 1799, 1800, 3599])
        )
        minutes = rng.choice(
            [0, 0.99, -0.99, -1.5, 1, 7, 7, 12, 30, 180, 181, 1440, 1440.01, 9000]
        )
        received_offset = timedelta(
            minutes=minutes,
            seconds=rng.choice([0, 3600, 3600.5, 3601, 86401, -5000, 3e6]),
        )
        route = rng.choices([*zone_ids, 0, -1, 266, 2**40], [6] * 6 + [1] * 4, k=2)
        trips.append(
            make_trip(
                *route,
                start,
                minutes,
                rng.choice([0, 0.000001, 5, 5, 9.8, 14.5, 7000]),
                start + received_offset,
            )
        )
    trips += [(*row[:4], -row[4], row[5]) for row in rng.choices(trips, k=60)]
    trips += [make_trip(7, 8, amount="999999999999.999999")] * 2 + [
        make_trip(8, 7, amount=-3)
    ]
    trips += [
        (*row[:null_index], None, *row[null_index + 1 :])
        for null_index in range(5)
        for row in rng.sample(trips, 4)
    ]
    rng.shuffle(trips)

    requests = [
        (
            request_id,
            rng.choice([1, 1, 1, 1, 7, 7, 4, 0, 8, -1, None]),
            rng.choice([0, 0, 2, 2, 1, 23, 12, 14, 24, None]),
            *rng.choices([*zone_ids, 100, 0, 266, None], [6] * 6 + [1] * 4, k=2),
            rng.choice(trips)[5],
        )
        for request_id in range(600)
    ]

    def generate_index_lines(primary_format):
        records = []
        for _ in range(120):
            key = (
                rng.choice(WEEKDAYS[:1] * 3 + WEEKDAYS[-1:]),
                rng.choice(["00", "02", "23"]),
                *rng.choices(["41", "041", "24", "246", "239", "266", "-1"], k=2),
            )
            means = ", ".join(
                rng.choices([*_EDGE_CASE_MEANS, *["3.5", "np.float64(6.0)"] * 12], k=2)
            )
            line_format = rng.choices([primary_format, "tuple", "pair"], [20, 1, 1])[0]
            line = (
                f"({key}, ({means}))" if line_format == "tuple" else f"{key} ({means})"
            )
            records.append(line + rng.choice(["", "\t", "  "]))
        return make_line_rows(
            {
                "b": records[:60],
                "B 2": records[60:] + records[:5],
                "junk": _MALFORMED_INDEX_LINES,
            }
        )

    trip_files = {
        "trips_2018-01.csv": [*CLEAN_LINES, *MALFORMED_LINES, HEADER.upper()],
        "trips 2018-02+é%20.csv": [
            HEADER.upper(),
            *NONCANONICAL_LINES,
            HEADER,
            make_csv_line(pickup_id=5, amount=""),
            make_csv_line(),
        ],
        "_no=header.csv": [make_csv_line(), make_csv_line(amount=1), make_csv_line()],
        "001": ["", HEADER, make_csv_line(amount=2)],
        "only-header": [HEADER],
    }
    return {
        "trips": [
            (trip_id * 70_001 - 9_000_000, *row) for trip_id, *row in add_row_ids(trips)
        ],
        "requests": requests + rng.choices(requests, k=50) + requests[:1] * 200,
        "minute_requests": [
            (*row, (0, 14, 15, 29, 30, 59, 60, -1, None)[row[0] % 9])
            for row in requests * 2
        ],
        "zones": [
            (41, "North", "Park", "core"),
            (24, "north ", "Park", None),
            (246, "unknown", None, "outer"),
            (239, None, "O'Hare, Süd ", "terminal"),
            (1, "North", "Dock", "core"),
            (77, "South", "Unvisited", "outer"),
        ],
        "trip_lines": make_line_rows(trip_files),
        "index_tuple_lines": generate_index_lines("tuple"),
        "index_pair_lines": generate_index_lines("pair"),
    }
