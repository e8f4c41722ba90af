"""Data quality audits for raw trip files and saved index files."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    regexp_replace,
    row_number,
    struct,
    when,
)

from tripatlas.functions.columns import all_of, all_not_null
from tripatlas.schema import (
    MIN_ZONE_ID,
    KEY_COLUMNS,
    MAX_ZONE_ID,
    MEAN_COLUMNS,
    MEASURE_COLUMNS,
    ROUTE_COLUMNS,
)
from tripatlas.sources.index_text import RecordFormat, parse_all_records
from tripatlas.sources.text_lines import flag_headers
from tripatlas.sources.trip_csv import EXACT_FIELDS, parse_lines

_LINE_CLASSES = ("empty", "header", "good", "bad")


def audit_trip_files(lines: DataFrame) -> DataFrame:
    """Return per-file line counts by class, plus the pick-up time range and total amount of the valid lines."""
    line_class = (
        when(col("line_text") == "", "empty")
        .when(col("is_header"), "header")
        .when(EXACT_FIELDS.fault().isNull(), "good")
        .otherwise("bad")
    )
    is_valid = col("line_class") == "good"
    return (
        parse_lines(flag_headers(lines))
        .withColumn("line_class", line_class)
        .groupBy("file_name")
        .agg(
            count("*").alias("total_lines"),
            *(
                count_if(col("line_class") == name).alias(f"{name}_lines")
                for name in _LINE_CLASSES
            ),
            F.min(when(is_valid, col("pickup_datetime"))).alias("first_pickup"),
            F.max(when(is_valid, col("pickup_datetime"))).alias("last_pickup"),
            F.sum(when(is_valid, col("amount"))).alias("total_amount"),
        )
    )


def audit_index_files(lines_by_format: Mapping[RecordFormat, DataFrame]) -> DataFrame:
    """Count the lines, records, null means, invalid zones and duplicate keys in each file of each index."""
    return reduce(
        DataFrame.union,
        (
            _audit_index(lines, record_format)
            for record_format, lines in lines_by_format.items()
        ),
    )


def diff_indexes(
    left: DataFrame, right: DataFrame, names: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Return the keys that differ between two indexes (null-safe). ``status`` is ``only_<name>`` or ``changed``."""
    left_name, right_name = names
    joined = left.select(*KEY_COLUMNS, struct(*MEAN_COLUMNS).alias(left_name)).join(
        right.select(*KEY_COLUMNS, struct(*MEAN_COLUMNS).alias(right_name)),
        list(KEY_COLUMNS),
        "full",
    )
    status = (
        when(isnull(right_name), f"only_{left_name}")
        .when(isnull(left_name), f"only_{right_name}")
        .otherwise("changed")
    )
    return joined.filter(~col(left_name).eqNullSafe(col(right_name))).select(
        *KEY_COLUMNS,
        status.alias("status"),
        *(
            col(side)[f"average_{name}"].alias(f"{side}_{name}")
            for side in names
            for name in MEASURE_COLUMNS
        ),
    )


def _audit_index(lines: DataFrame, record_format: RecordFormat) -> DataFrame:
    # Every record of a key counts as a duplicate, except one in the first file that contains the key.
    in_first_file = (
        row_number().over(Window.partitionBy(*KEY_COLUMNS).orderBy("file_name")) == 1
    )
    count_columns = ("record_lines", "null_means", "bad_zones", "repeated_keys")
    # Keep zone IDs as strings without leading zeros, so arbitrarily large IDs can be compared.
    normalized_zones = {
        zone: regexp_replace(zone, "^-?0+$|^(-?)0+", "$1") for zone in ROUTE_COLUMNS
    }
    in_range = all_of(
        col(zone).try_cast("bigint").between(MIN_ZONE_ID, MAX_ZONE_ID)
        for zone in ROUTE_COLUMNS
    )
    record_counts = (
        parse_all_records(lines, record_format, zones_as="string")
        .withColumns(normalized_zones)
        .groupBy("file_name", *KEY_COLUMNS)
        .agg(
            count("*").alias("record_lines"),
            count_if(~all_not_null(*MEAN_COLUMNS)).alias("null_means"),
            count_if(~in_range.eqNullSafe(True)).alias("bad_zones"),
        )
        .withColumn("repeated_keys", col("record_lines") - in_first_file.cast("int"))
        .groupBy("file_name")
        .agg(*(F.sum(name).alias(name) for name in count_columns))
    )
    line_counts = lines.groupBy("file_name").agg(count("*").alias("total_lines"))
    return (
        line_counts.join(record_counts, "file_name", "left")
        .fillna(0)
        .select(lit(record_format.name).alias("form"), "*")
    )
