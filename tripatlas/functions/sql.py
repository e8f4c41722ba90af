"""Spark SQL equivalents of the date and time functions in ``clock``."""

from pyspark.sql import SparkSession

from tripatlas.schema import WEEKDAYS

_WEEKDAY_LITERALS = ", ".join(f"'{name}'" for name in WEEKDAYS)

_FUNCTION_DEFINITIONS = (
    f"""trip_weekday(pickup TIMESTAMP_NTZ) RETURNS STRING
        RETURN get(array({_WEEKDAY_LITERALS}), weekday(CAST(pickup AS DATE)))""",
    """trip_hour(pickup TIMESTAMP_NTZ) RETURNS INT
        RETURN hour(pickup)""",
    """trip_minutes(pickup TIMESTAMP_NTZ, dropoff TIMESTAMP_NTZ) RETURNS BIGINT
        RETURN CAST(dropoff - pickup AS BIGINT) DIV 60""",
)


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``trip_weekday(t)``, ``trip_hour(t)`` and ``trip_minutes(from, to)`` for this session.

    These are SQL UDFs, which Spark inlines and compiles as part of the calling query.
    """
    for definition in _FUNCTION_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
