"""Index lookup requests and their range validation."""

from dataclasses import dataclass
from numbers import Integral

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tripatlas.functions.clock import weekday_from_number
from tripatlas.functions.columns import all_of, first_failed_check
from tripatlas.schema import MIN_ZONE_ID, KEY_COLUMNS, MAX_ZONE_ID, WEEKDAYS

# Inclusive range of each request field, in validation order.
REQUEST_RANGES = {
    "weekday_number": (1, 7),
    "pickup_hour": (0, 23),
    "pickup_id": (MIN_ZONE_ID, MAX_ZONE_ID),
    "dropoff_id": (MIN_ZONE_ID, MAX_ZONE_ID),
}


def require_in_range(**values: int) -> None:
    """Raise ``ValueError`` for the first given request field that is not an integer within its range."""
    for name, value in values.items():
        min_value, max_value = REQUEST_RANGES[name]
        if (
            isinstance(value, bool)
            or not isinstance(value, Integral)
            or not min_value <= value <= max_value
        ):
            raise ValueError(
                f"{name} must be an integer from {min_value} to {max_value}, not {value!r}"
            )


@dataclass(frozen=True)
class Request:
    """A single lookup request. Weekday 1 is Monday. Out-of-range values raise ``ValueError``."""

    weekday_number: int
    pickup_hour: int
    pickup_id: int
    dropoff_id: int

    def __post_init__(self) -> None:
        require_in_range(**vars(self))

    @property
    def key(self) -> dict[str, str | int]:
        """The request's index key, as a mapping of key column to value."""
        numeric_values = map(int, (self.pickup_hour, self.pickup_id, self.dropoff_id))
        return dict(
            zip(
                KEY_COLUMNS,
                (WEEKDAYS[self.weekday_number - 1], *numeric_values),
                strict=True,
            )
        )


# Two early Monday requests used to smoke test a newly built index.
MIDNIGHT_REQUEST = Request(1, 0, 41, 24)
EARLY_MORNING_REQUEST = Request(1, 2, 246, 239)
EXAMPLE_REQUESTS = (MIDNIGHT_REQUEST, EARLY_MORNING_REQUEST)


def is_valid() -> Column:
    """Return a predicate that checks all request fields are non-null and in range. Never evaluates to null."""
    return all_of(
        col(name).isNotNull() & check for name, check in _range_checks().items()
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate requests and add ``error``: the name of the first invalid column, or null for a valid request."""
    distinct_requests = requests.select("request_id", *REQUEST_RANGES).distinct()
    return distinct_requests.withColumn("error", first_failed_check(_range_checks()))


def add_request_keys(requests: DataFrame) -> DataFrame:
    """Add the ``weekday`` and ``hour`` index key columns. Both are null for an invalid request."""
    return requests.withColumns(
        {
            "weekday": when(is_valid(), weekday_from_number("weekday_number")),
            "hour": when(is_valid(), col("pickup_hour")),
        }
    )


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the valid requests with key columns added. Duplicates are kept."""
    return requests.filter(is_valid()).withColumns(
        {"weekday": weekday_from_number("weekday_number"), "hour": col("pickup_hour")}
    )


def distinct_valid_requests(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the ID, key and ``extra_columns`` of each distinct valid request. Rows sharing an ID are duplicates."""
    return (
        filter_valid_requests(requests)
        .select("request_id", *KEY_COLUMNS, *extra_columns)
        .distinct()
    )


def requested_keys(requests: DataFrame) -> DataFrame:
    """Return the distinct keys of valid requests (at most 168 x 265 x 265 rows)."""
    return filter_valid_requests(requests).select(*KEY_COLUMNS).distinct()


def _range_checks() -> dict[str, Column]:
    return {name: col(name).between(*bounds) for name, bounds in REQUEST_RANGES.items()}
