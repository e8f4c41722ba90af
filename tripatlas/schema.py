"""Column names, value ranges and table schemas shared by every job."""

# Weekday names ordered by a request's weekday_number, where 1 is Monday.
WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)
HOURS_PER_WEEK = 7 * 24

# Valid zone ID range for requests. Trips may have zone IDs outside it.
MIN_ZONE_ID = 1
MAX_ZONE_ID = 265

TIME_SLOT_COLUMNS = ("weekday", "hour")
ROUTE_COLUMNS = ("pickup_id", "dropoff_id")
KEY_COLUMNS = (*TIME_SLOT_COLUMNS, *ROUTE_COLUMNS)
MEASURE_COLUMNS = ("duration", "amount")
MEAN_COLUMNS = ("average_duration", "average_amount")
TRIP_VALUE_COLUMNS = ("pickup_datetime", "dropoff_datetime", *ROUTE_COLUMNS, "amount")
LINE_ID_COLUMNS = ("file_name", "line_no")

AMOUNT_TYPE = "decimal(18,6)"

KEY_SCHEMA = "weekday string, hour int, pickup_id bigint, dropoff_id bigint"
INDEX_SCHEMA = f"{KEY_SCHEMA}, average_duration double, average_amount double"
TRIP_VALUES_SCHEMA = (
    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    f"pickup_id bigint, dropoff_id bigint, amount {AMOUNT_TYPE}"
)
TRIPS_SCHEMA = f"trip_id bigint, {TRIP_VALUES_SCHEMA}, received_at timestamp_ntz"
LINE_ID_SCHEMA = "file_name string, line_no bigint"
LINES_SCHEMA = f"{LINE_ID_SCHEMA}, line_text string"
REQUESTS_SCHEMA = (
    "request_id bigint, weekday_number int, pickup_hour int, "
    "pickup_id bigint, dropoff_id bigint, requested_at timestamp_ntz"
)
MINUTE_REQUESTS_SCHEMA = f"{REQUESTS_SCHEMA}, pickup_minute int"
ZONES_SCHEMA = "zone_id bigint, district string, zone_name string, service_area string"
