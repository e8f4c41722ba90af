"""Text readers and writers for indexes and lookup matches."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    split,
    struct,
    substring_index,
)

from tripatlas.functions.clock import format_hour
from tripatlas.functions.columns import compute_once, fill_template, all_not_null
from tripatlas.functions.parsing import parse_finite
from tripatlas.schema import (
    KEY_COLUMNS,
    LINE_ID_COLUMNS,
    MEAN_COLUMNS,
    ROUTE_COLUMNS,
    WEEKDAYS,
)
from tripatlas.sources.text_lines import read_lines, scan_text
from tripatlas.storage.files import publishing

_KEY = rf"\('(?:{'|'.join(WEEKDAYS)})', '(?:[01]\d|2[0-3])', '-?\d++', '-?\d++'\)"
# A mean is either a NumPy repr, np.float64(...), or a plain value.
_MEAN_PATTERN = r"(?:np\.float64\([^,()]++\)|[^,()]++)"

_MATCHES_SCHEMA = "weekday string, hour string, pu_id bigint, do_id bigint, duration double, amount double, marker int"


@dataclass(frozen=True)
class RecordFormat:
    """A line format for index records, with a template for writing and a regex for reading."""

    name: str
    template: str
    pattern: str


# (('monday', '02', '246', '239'), (11.0, 15.0))
TUPLE = RecordFormat(
    "tuple",
    "(('{}', '{}', '{}', '{}'), ({}, {}))",
    rf"\A\({_KEY}, \({_MEAN_PATTERN}, {_MEAN_PATTERN}\)\)\s*\z",
)
# ('monday', '02', '246', '239') (11.0, 15.0)
PAIR = RecordFormat(
    "pair",
    "('{}', '{}', '{}', '{}') ({}, {})",
    rf"\A{_KEY} \({_MEAN_PATTERN}, {_MEAN_PATTERN}\)\s*\z",
)

RECORD_FORMATS = {form.name: form for form in (TUPLE, PAIR)}


def filter_index_lines(lines: DataFrame, form: RecordFormat) -> DataFrame:
    """Keep the lines that fully match the record format."""
    return lines.filter(col("line_text").rlike(form.pattern))


def parse_records(lines: DataFrame, form: RecordFormat) -> DataFrame:
    """Parse lines with ``parse_all_records``, dropping records where a zone ID overflows bigint."""
    return parse_all_records(lines, form).filter(all_not_null(*ROUTE_COLUMNS))


def parse_all_records(
    lines: DataFrame, form: RecordFormat, *, zones_as: str = "bigint"
) -> DataFrame:
    """Parse ``line_text`` into key and mean columns, skipping lines that do not match the record format.

    Zone IDs are cast to integers, so ``041`` becomes 41 and an ID that overflows becomes null;
    ``zones_as="string"`` keeps the raw text. A mean that is not a finite number becomes null.
    """
    # Splitting on single quotes puts the key fields at indexes 1, 3, 5 and 7, and both means in the remainder.
    parts = col("pieces")
    means_text = substring_index(get(parts, 8), ",", -2)
    records = compute_once(
        filter_index_lines(lines, form), pieces=split("line_text", "'", 9)
    ).select(
        *(name for name in LINE_ID_COLUMNS if name in lines.columns),
        get(parts, 1).alias("weekday"),
        get(parts, 3).try_cast("int").alias("hour"),
        get(parts, 5).try_cast(zones_as).alias("pickup_id"),
        get(parts, 7).try_cast(zones_as).alias("dropoff_id"),
        _strip_parentheses(substring_index(means_text, ",", 1)).alias(
            "average_duration"
        ),
        _strip_parentheses(substring_index(means_text, ",", -1)).alias(
            "average_amount"
        ),
    )
    return records.withColumns({name: parse_finite(name) for name in MEAN_COLUMNS})


def deduplicate_by_key(records: DataFrame) -> DataFrame:
    """Keep the first record for each key, ordered by file name and line number."""
    first_record = F.min(struct(*LINE_ID_COLUMNS, *MEAN_COLUMNS)).alias("first")
    return (
        records.groupBy(*KEY_COLUMNS)
        .agg(first_record)
        .select(*KEY_COLUMNS, *(f"first.{name}" for name in MEAN_COLUMNS))
    )


def format_record(form: RecordFormat) -> Column:
    """Format an index row as a text line. Means keep full precision, and null means are written as ``None``."""
    means = (coalesce(col(name).cast("string"), lit("None")) for name in MEAN_COLUMNS)
    return fill_template(
        form.template, "weekday", format_hour("hour"), *ROUTE_COLUMNS, *means
    )


def read_index_text(
    spark: SparkSession, path: str, form: RecordFormat = TUPLE
) -> DataFrame:
    """Read every record of a text index from a file, directory or glob."""
    return parse_records(scan_text(spark, path), form)


def read_saved_index(
    spark: SparkSession, path: str, form: RecordFormat = TUPLE
) -> DataFrame:
    """Read a text index and deduplicate it, since joins require unique keys."""
    return deduplicate_by_key(parse_records(read_lines(spark, path), form))


def write_index_text(
    index: DataFrame, path: str, form: RecordFormat = TUPLE, *, replace: bool = False
) -> None:
    """Write an index as a directory of text files."""
    with publishing(index.sparkSession, path, replace=replace) as output_dir:
        index.select(format_record(form)).write.text(output_dir)


def write_matches(matches: DataFrame, path: str, *, replace: bool = False) -> None:
    """Save lookup hits as headerless CSV, such as ``monday,02,246,239,11.0,15.0,1``.

    The last field is always 1, and a null mean is an empty field.
    """
    csv_rows = matches.select(
        "weekday", format_hour("hour"), "pu_id", "do_id", "duration", "amount", lit(1)
    )
    with publishing(matches.sparkSession, path, replace=replace) as output_dir:
        csv_rows.write.csv(output_dir)


def read_matches(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_matches``, keeping the hour as a zero-padded string."""
    return spark.read.schema(_MATCHES_SCHEMA).csv(path)


def _strip_parentheses(text: Column) -> Column:
    """Extract the text after the last ``(`` and before the next ``)``. Either parenthesis may be absent."""
    return substring_index(substring_index(text, "(", -1), ")", 1)
