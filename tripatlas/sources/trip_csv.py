"""Parse, validate and write the raw trip CSV format.

Spark's CSV reader is not used because it interprets quotes, which have no special meaning in this format,
keeps headers repeated within a file, and stops checking the field count once columns are pruned.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    count,
    get,
    inline,
    lit,
    raise_error,
    size,
    struct,
    when,
    xxhash64,
)

from tripatlas.functions.columns import (
    compute_once,
    first_failed_check,
    row_index_in_partition,
)
from tripatlas.functions.parsing import (
    parse_amount,
    parse_integer,
    parse_timestamp,
    split_fields,
)
from tripatlas.scaling.joins import LookupTable
from tripatlas.schema import LINE_ID_COLUMNS, TRIP_VALUE_COLUMNS
from tripatlas.sources.text_lines import (
    file_id,
    flag_file_headers,
    flag_headers,
    read_lines,
    scan_splits,
    scan_text,
)
from tripatlas.storage.files import publishing
from tripatlas.storage.workspace import materialize, materialize_with_metrics

# The fields of a trip line, in order. Only the five in _PARSERS are parsed.
FIELDS = (
    "operator",
    "pickup_datetime",
    "dropoff_datetime",
    "passengers",
    "distance",
    "rate_code",
    "held_flag",
    "pickup_id",
    "dropoff_id",
    "payment_code",
    "fare",
    "extra",
    "tax",
    "tip",
    "tolls",
    "surcharge",
    "amount",
)
HEADER = ",".join(FIELDS)

_PARSERS = {
    "pickup_datetime": parse_timestamp,
    "dropoff_datetime": parse_timestamp,
    "pickup_id": parse_integer,
    "dropoff_id": parse_integer,
    "amount": parse_amount,
}


@dataclass(frozen=True)
class LineRules:
    """Validation rules for trip lines, optionally allowing extra fields or a missing amount."""

    extra_fields: bool = False
    missing_amount: bool = False

    def fault(self) -> Column:
        """Return the name of the first check that a ``parse_lines`` row fails, or null if the row is valid."""
        field_count = col("field_count")
        checks = {
            "field_count": (
                field_count >= len(FIELDS)
                if self.extra_fields
                else field_count == len(FIELDS)
            )
        }
        checks |= {name: col(name).isNotNull() for name in TRIP_VALUE_COLUMNS}
        if self.missing_amount:
            del checks["amount"]
        return first_failed_check(checks)


EXACT_FIELDS = LineRules()
EXTRA_FIELDS = LineRules(extra_fields=True)
OPTIONAL_AMOUNT = LineRules(extra_fields=True, missing_amount=True)


def read_trip_lines(
    spark: SparkSession,
    path: str,
    header: bool | str = True,
    *,
    numbered: bool = False,
    root: str | None = None,
) -> DataFrame:
    """Read the lines of a trip file, directory or glob and add an ``is_header`` flag.

    By default, the first line of each file is its header. Pass the header text, or ``False`` for files without
    one, to skip the header detection pass. ``numbered`` adds ``file_name`` (relative to ``root``) and ``line_no``
    using ``read_lines``; numbering and header detection share one pass.
    """
    if header is True and numbered:
        return read_lines(spark, path, root=root, headers=True)
    lines = read_lines(spark, path, root=root) if numbered else scan_text(spark, path)
    if header is True:
        return flag_file_headers(lines, path)
    return lines.withColumn(
        "is_header", col("line_text") == header if header else lit(False)
    )


def read_trips(
    spark: SparkSession,
    path: str,
    rules: LineRules = EXACT_FIELDS,
    *,
    strict: bool = False,
    header: bool | str = True,
) -> DataFrame:
    """Read typed trip records from a file, directory or glob. See ``read_trip_lines`` and ``project_trips``."""
    return project_trips(read_trip_lines(spark, path, header), rules, strict=strict)


def aggregate_trip_files(
    spark: SparkSession,
    path: str,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    header: bool | str = True,
) -> DataFrame:
    """Eagerly apply ``aggregate_fn`` to the parsed data lines of a trip file, directory or glob in one pass.

    ``aggregate_fn`` must ignore lines that are invalid under every rule set. A header then affects the result only
    if it parses as a trip, so the pass just observes whether any file starts with a valid trip. If so, the
    aggregation is rerun with those headers excluded.
    """
    if header is not True:
        return materialize(
            aggregate_fn(parse_data_lines(read_trip_lines(spark, path, header)))
        )
    lines = scan_splits(spark, path).select("file_path", "line_text", "opens_file")
    file_line_hash = xxhash64(file_id(), "line_text")
    observation = Observation()
    value_cols = ("field_count", *TRIP_VALUE_COLUMNS)
    valid_df = parse_lines(lines).filter(OPTIONAL_AMOUNT.fault().isNull())
    observed_df = valid_df.select(
        *value_cols, when(col("opens_file"), file_line_hash).alias("header")
    )
    # Collects at most eight bytes per file, far less than Spark's own file listing.
    observed_df = observed_df.observe(
        observation, collect_set("header").alias("headers")
    )
    totals, metrics = materialize_with_metrics(
        aggregate_fn(observed_df), size=count("*")
    )
    # Spark drops the observation from a plan that turns out empty; in that case no header was counted either.
    if not metrics["size"] or not (header_hashes := observation.get["headers"]):
        return totals
    header_lookup = LookupTable.of(
        spark.createDataFrame(zip(header_hashes), "header bigint"), ["header"]
    )
    return materialize(
        aggregate_fn(
            header_lookup.join_to(
                valid_df.select(*value_cols, file_line_hash.alias("header")),
                "left_anti",
            )
        )
    )


def drop_header(lines: DataFrame) -> DataFrame:
    """Drop each file's header line, including any repeats within the file."""
    return flag_headers(lines).filter(~col("is_header")).drop("is_header")


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop empty lines. Whitespace-only lines count as malformed rather than blank and are kept."""
    return lines.filter(col("line_text") != "")


def filter_field_count(lines: DataFrame) -> DataFrame:
    """Keep lines that have exactly the expected number of fields."""
    return lines.filter(size(split_fields("line_text")) == len(FIELDS))


def extract_fields(lines: DataFrame) -> DataFrame:
    """Add ``field_count`` and a raw ``<name>_text`` column per trip value, null where the line is too short."""
    fields = col("fields")
    text_cols = {
        f"{name}_text": get(fields, FIELDS.index(name)) for name in TRIP_VALUE_COLUMNS
    }
    split_df = compute_once(lines, fields=split_fields("line_text"))
    return split_df.withColumns({"field_count": size(fields), **text_cols}).drop(
        "fields"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``field_count`` and the five typed trip columns, each null where parsing fails."""
    parsed_cols = {name: parse(f"{name}_text") for name, parse in _PARSERS.items()}
    return compute_once(extract_fields(lines), **parsed_cols).select(
        *lines.columns, "field_count", *TRIP_VALUE_COLUMNS
    )


def parse_data_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and blank lines, then apply ``parse_lines``."""
    return parse_lines(drop_blank_lines(drop_header(lines)))


def project_trips(
    lines: DataFrame, rules: LineRules = EXACT_FIELDS, *, strict: bool = False
) -> DataFrame:
    """Return a typed trip record per valid line. Invalid lines are dropped, or fail the job if ``strict``."""
    id_cols = [name for name in LINE_ID_COLUMNS if name in lines.columns]
    parsed_df = parse_data_lines(lines)
    failed_check = rules.fault()
    if not strict:
        return parsed_df.filter(failed_check.isNull()).select(
            *id_cols, *TRIP_VALUE_COLUMNS
        )
    # The validation expression must produce the output values. If it were a separate filter or column, Spark could
    # run a downstream filter first or prune it, and an invalid line would go undetected.
    location_cols = id_cols or [name for name in lines.columns if name == "file_path"]
    error_expr = raise_error(
        concat_ws(": ", lit("bad trip line"), failed_check, *location_cols, "line_text")
    )
    validated_values = when(
        failed_check.isNull(), array(struct(*TRIP_VALUE_COLUMNS))
    ).otherwise(error_expr)
    return parsed_df.select(*id_cols, inline(validated_values))


def bad_lines(lines: DataFrame, rules: LineRules = EXACT_FIELDS) -> DataFrame:
    """Return the raw lines that ``project_trips`` rejects, with the first failed check as ``reason``."""
    checked_df = parse_data_lines(lines).select(
        *LINE_ID_COLUMNS, rules.fault().alias("reason"), "line_text"
    )
    return checked_df.filter(col("reason").isNotNull())


def write_trip_files(lines: DataFrame, path: str, *, replace: bool = False) -> None:
    """Write ``line_text`` unchanged as trip CSV files, each starting with the header."""
    # Each partition becomes one file.
    text = concat_ws("\n", when(row_index_in_partition() == 0, HEADER), "line_text")
    with publishing(lines.sparkSession, path, replace=replace) as output_dir:
        lines.select(text).write.option("maxRecordsPerFile", 0).text(output_dir)
