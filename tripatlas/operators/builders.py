"""Three index builders for raw files, whose results differ only in which malformed lines they accept."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from tripatlas.functions.totals import mean
from tripatlas.operators.index import add_trip_keys
from tripatlas.schema import KEY_COLUMNS, MEAN_COLUMNS, MEASURE_COLUMNS
from tripatlas.sources.index_text import PAIR, TUPLE, RecordFormat
from tripatlas.sources.trip_csv import (
    EXACT_FIELDS,
    EXTRA_FIELDS,
    OPTIONAL_AMOUNT,
    LineRules,
    parse_data_lines,
)


@dataclass(frozen=True)
class Builder:
    """Line validation rules and output record format for an index build."""

    name: str
    rules: LineRules
    form: RecordFormat

    def index_from(self, builds: DataFrame) -> DataFrame:
        """Extract this builder's index from the output of ``build_all``."""
        keys_with_trips = builds.filter(col(f"{self.name}_trips") > 0)
        return keys_with_trips.select(
            *KEY_COLUMNS, *(f"{self.name}_{measure}" for measure in MEASURE_COLUMNS)
        ).toDF(*KEY_COLUMNS, *MEAN_COLUMNS)


# Ordered from strictest to most lenient: each builder accepts every line that the previous one does.
BUILDERS = (
    Builder("pair", EXACT_FIELDS, PAIR),
    Builder("csv", EXTRA_FIELDS, TUPLE),
    Builder("sql", OPTIONAL_AMOUNT, TUPLE),
)


def build_all(parsed: DataFrame) -> DataFrame:
    """Aggregate ``parse_data_lines`` output by key into each builder's ``<name>_trips`` and mean ``<name>_<measure>``."""
    aggregates = []
    for builder in BUILDERS:
        is_valid = builder.rules.fault().isNull()
        aggregates.append(count_if(is_valid).alias(f"{builder.name}_trips"))
        for measure in MEASURE_COLUMNS:
            value = when(is_valid, col(measure))
            aggregates.append(
                mean(F.sum(value), count(value)).alias(f"{builder.name}_{measure}")
            )
    valid_trips = parsed.filter(BUILDERS[-1].rules.fault().isNull())
    return add_trip_keys(valid_trips).groupBy(*KEY_COLUMNS).agg(*aggregates)


def compare_builders(lines: DataFrame) -> DataFrame:
    """Return each builder's aggregates for the keys where their accepted line counts differ."""
    names = [builder.name for builder in BUILDERS]
    return (
        build_all(parse_data_lines(lines))
        .filter(col("pair_trips") != col("sql_trips"))
        .select(
            *KEY_COLUMNS,
            *(f"{name}_trips" for name in names),
            *(f"{name}_duration" for name in names),
            "pair_amount",
            "csv_amount",
        )
    )
