"""DuckDB SQL fragments shared across queries."""

KEY = "weekday, hour, pickup_id, dropoff_id"
TRIP_VALUES = "pickup_datetime, dropoff_datetime, pickup_id, dropoff_id, amount"
WEEKDAYS = (
    "['monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday']"
)

WEEKDAY = "lower(dayname(pickup_datetime))"
HOUR = "CAST(hour(pickup_datetime) AS INTEGER)"
DURATION = "CAST(trunc((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60e6) AS BIGINT)"
WEEK_START = "CAST(date_trunc('week', pickup_datetime) AS DATE)"

MEAN_DURATION = "CAST(sum(duration) AS DOUBLE) / nullif(count(duration), 0)"
MEAN_AMOUNT = "CAST(sum(amount) AS DOUBLE) / nullif(count(amount), 0)"
MEANS = f"{MEAN_DURATION} AS average_duration, {MEAN_AMOUNT} AS average_amount"
COUNTED_MEANS = f"count(*) AS trip_count, {MEANS}"
INDEX_COLUMNS = f"{KEY}, average_duration, average_amount"
MATCH_COLUMNS = (
    "weekday, hour, pickup_id AS pu_id, dropoff_id AS do_id, average_duration AS duration, "
    "average_amount AS amount"
)

# Row predicates for the `parsed` CTE in PARSED_LINES_CTE.
_REQUIRED_FIELDS_NOT_NULL = "pickup_datetime NOTNULL AND dropoff_datetime NOTNULL AND pickup_id NOTNULL AND dropoff_id NOTNULL"
OPTIONAL_AMOUNT = f"(field_count >= 17 AND {_REQUIRED_FIELDS_NOT_NULL})"
EXTRA_FIELDS = f"(field_count >= 17 AND {_REQUIRED_FIELDS_NOT_NULL} AND amount NOTNULL)"
EXACT_FIELDS = f"(field_count = 17 AND {_REQUIRED_FIELDS_NOT_NULL} AND amount NOTNULL)"

MIDNIGHT_RIDE = (
    "(weekday = 'monday' AND hour = 0 AND pickup_id = 41 AND dropoff_id = 24)"
)
SMALL_HOURS_RIDE = (
    "(weekday = 'monday' AND hour = 2 AND pickup_id = 246 AND dropoff_id = 239)"
)

KEYED_TRIPS_CTE = f"""keyed AS (
    SELECT *, {WEEKDAY} AS weekday, {HOUR} AS hour, {DURATION} AS duration
    FROM trips WHERE {_REQUIRED_FIELDS_NOT_NULL} AND amount NOTNULL)"""

BUILT_INDEX_CTE = f"{KEYED_TRIPS_CTE}, built AS (SELECT {KEY}, {COUNTED_MEANS} FROM keyed GROUP BY ALL)"

IS_VALID_REQUEST = """coalesce(weekday_number BETWEEN 1 AND 7 AND pickup_hour BETWEEN 0 AND 23
    AND pickup_id BETWEEN 1 AND 265 AND dropoff_id BETWEEN 1 AND 265, false)"""

REQUESTS_CTE = f"""checked AS (
    SELECT DISTINCT *, {IS_VALID_REQUEST} AS valid, {WEEKDAYS}[weekday_number] AS weekday, pickup_hour AS hour
    FROM requests),
asked AS (SELECT * FROM checked WHERE valid)"""

_NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"


def _parse_timestamp_sql(expr: str) -> str:
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} AND {expr} >= '0001' THEN {parsed} END"


def _cast_if_matches_sql(expr: str, pattern: str, data_type: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast(trim({expr}) AS {data_type}) END"


PARSED_LINES_CTE = f"""split_lines AS (
    SELECT *, string_split(line_text, ',') AS fields, coalesce(
        line_text = max(line_text) FILTER (line_no = 1) OVER (PARTITION BY file_name), false) AS is_header
    FROM trip_lines),
typed_lines AS (
    SELECT *, len(fields) AS field_count,
           {_parse_timestamp_sql("fields[2]")} AS pickup_datetime,
           {_parse_timestamp_sql("fields[3]")} AS dropoff_datetime,
           {_cast_if_matches_sql("fields[8]", " *[+-]?[0-9]+ *", "BIGINT")} AS pickup_id,
           {_cast_if_matches_sql("fields[9]", " *[+-]?[0-9]+ *", "BIGINT")} AS dropoff_id,
           {_cast_if_matches_sql("fields[17]", _NUMBER_PATTERN, "DECIMAL(18, 6)")} AS amount
    FROM split_lines),
parsed AS (SELECT *, {WEEKDAY} AS weekday, {HOUR} AS hour, {DURATION} AS duration FROM typed_lines),
body AS (SELECT * FROM parsed WHERE line_text <> '' AND NOT is_header)"""


def _build_records_cte(format_name: str, template: str) -> str:
    """Build the CTEs that parse a text index.

    ``<format_name>_all_records`` holds every parsed record, ``<format_name>_records`` keeps those whose zone IDs
    fit in a BIGINT, and ``<format_name>_index`` keeps the first record per key.
    """
    key_pattern = r"\(''([a-z]+)'', ''(\d\d)'', ''(-?\d+)'', ''(-?\d+)''\)"
    mean_pattern = r"(np\.float64\([^,()]+\)|[^,()]+)"
    pattern = (
        "^"
        + template.format(key=key_pattern, means=rf"\({mean_pattern}, {mean_pattern}\)")
        + r"\s*$"
    )

    def parse_finite_sql(expr: str) -> str:
        number = _cast_if_matches_sql(
            rf"regexp_replace({expr}, '^np\.float64\((.*)\)$', '\1')",
            _NUMBER_PATTERN,
            "DOUBLE",
        )
        return f"CASE WHEN isfinite({number}) THEN {number} END"

    return f"""{format_name}_parts AS (
    SELECT *, regexp_extract(line_text, '{pattern}', ['w', 'h', 'p', 'd', 'minutes', 'money']) AS part
    FROM index_{format_name}_lines),
{format_name}_all_records AS (
    SELECT file_name, line_no, line_text, part['w'] AS weekday, try_cast(part['h'] AS INTEGER) AS hour,
           try_cast(part['p'] AS BIGINT) AS pickup_id, try_cast(part['d'] AS BIGINT) AS dropoff_id,
           {parse_finite_sql("part['minutes']")} AS average_duration,
           {parse_finite_sql("part['money']")} AS average_amount,
           [regexp_replace(zone, '^-?0+$|^(-?)0+', '\\1') FOR zone IN [part['p'], part['d']]] AS zone_digits
    FROM {format_name}_parts
    WHERE list_contains({WEEKDAYS}, weekday) AND hour < 24),
{format_name}_records AS (
    SELECT * EXCLUDE (zone_digits) FROM {format_name}_all_records WHERE pickup_id NOTNULL AND dropoff_id NOTNULL),
{format_name}_index AS (
    SELECT {INDEX_COLUMNS}, true AS saved FROM {format_name}_records
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY file_name, line_no) = 1)"""


TUPLE_INDEX_CTE = _build_records_cte("tuple", r"\({key}, {means}\)")
PAIR_INDEX_CTE = _build_records_cte("pair", "{key} {means}")
