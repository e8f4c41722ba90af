"""Taxi trip duration and fare estimates by weekday, hour and route, built on Apache Spark."""

from tripatlas.functions.clock import hour_of, trip_minutes, weekday_name
from tripatlas.functions.sql import register_sql_functions
from tripatlas.operators.index import build_index
from tripatlas.operators.lookup import lookup, lookup_batch
from tripatlas.operators.requests import Request, validate_requests
from tripatlas.sources.index_text import (
    PAIR,
    TUPLE,
    read_index_text,
    read_saved_index,
    write_index_text,
)
from tripatlas.sources.tables import read_index_table, write_index_table
from tripatlas.sources.trip_csv import LineRules, read_trips

__all__ = [
    "PAIR",
    "TUPLE",
    "LineRules",
    "Request",
    "build_index",
    "hour_of",
    "lookup",
    "lookup_batch",
    "read_index_table",
    "read_index_text",
    "read_saved_index",
    "read_trips",
    "register_sql_functions",
    "trip_minutes",
    "validate_requests",
    "weekday_name",
    "write_index_table",
    "write_index_text",
]
