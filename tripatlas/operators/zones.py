"""Lookup joins that enrich routes with pickup and drop-off zone attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tripatlas.scaling.joins import LookupTable

UNKNOWN_DISTRICT = "unknown"
DISTRICT_COLUMNS = ("pickup_district", "dropoff_district")


def build_zone_lookup(zones: DataFrame, value: Column) -> LookupTable:
    """Build a lookup table from zone id to ``value``, for use with ``attach_zone_attribute``."""
    return LookupTable.of(zones.select("zone_id", value.alias("value")), ["zone_id"])


def attach_zone_attribute(
    df: DataFrame, zone_lookup: LookupTable, name: str
) -> DataFrame:
    """Add the lookup value as ``pickup_<name>`` and ``dropoff_<name>``. Unmatched zones get null."""
    for endpoint in ("pickup", "dropoff"):
        df = zone_lookup.renamed(
            zone_id=f"{endpoint}_id", value=f"{endpoint}_{name}"
        ).join_to(df, "left")
    return df


def attach_districts(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pickup_district`` and ``dropoff_district``, filling missing districts with ``unknown``."""
    with_districts = attach_zone_attribute(
        df, build_zone_lookup(zones, col("district")), "district"
    )
    return with_districts.fillna(UNKNOWN_DISTRICT, list(DISTRICT_COLUMNS))
