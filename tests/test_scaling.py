"""Test that the skew helpers match reference results and distribute hot keys across partitions."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, floor, spark_partition_id

from tests.brute_force import group_values
from tests.comparison import assert_rows
from tripatlas.scaling.joins import LookupTable
from tripatlas.scaling.ordered import compute_exact_percentiles, compute_running_totals
from tripatlas.session import BROADCAST_BYTES, HOT_KEY_ROWS


@pytest.fixture
def fixed_partitions(configure):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


def max_partition_share(df):
    """Return the fraction of rows in the largest partition. Collects all columns so no plan step is pruned."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_unsalted_join(spark, configure, fixed_partitions, how):
    configure(BROADCAST_BYTES.name, 100)
    configure(HOT_KEY_ROWS.name, 20)
    facts_df = spark.range(6_000).selectExpr(
        "id", "CASE WHEN id < 2000 THEN 7 WHEN id < 4000 THEN id % 500 END AS key"
    )
    lookup_df = spark.range(400).selectExpr("id AS key", "string(id * 2) AS value")
    joined_df = LookupTable.of(lookup_df, ["key"]).join_to(facts_df, how)
    assert_rows(joined_df, facts_df.join(lookup_df, "key", how).collect())
    assert max_partition_share(joined_df) < 0.25


def test_lookup_table_size_includes_string_bytes(spark):
    lookup_df = spark.range(10).selectExpr("id", "repeat('é', 500) AS name")
    assert LookupTable.of(lookup_df, ["id"]).size_bytes == 10 * (24 + 1000)


def test_running_totals_accumulate_across_blocks(spark, configure, fixed_partitions):
    configure(HOT_KEY_ROWS.name, 100)
    rng = random.Random(2)
    rows = [
        ("hot" if position % 10 else "cold", position, rng.randint(-5, 9))
        for position in range(-500, 1500)
    ]
    df = spark.createDataFrame(rows, "name string, at int, value int")
    totals_df = compute_running_totals(
        df, ["name"], "at", floor(col("at") / 16), ["value"]
    )
    expected = [
        (name, row[1], total)
        for name, group in group_values(rows, lambda row: row[0]).items()
        for row, total in zip(group, accumulate(row[2] for row in group), strict=True)
    ]
    assert_rows(totals_df, expected)
    assert max_partition_share(totals_df) < 0.25


def test_exact_percentiles_match_nearest_rank(spark):
    rng = random.Random(4)
    groups = {
        size: sorted(
            rng.choice([-1, 1]) * int(10 ** rng.uniform(-1, 6)) for _ in range(size)
        )
        for size in (1, 2, 3, 10, 99, 100, 101, 700)
    }
    groups[4] = [-(2**63), 2**63 - 3, 2**63 - 2, 2**63 - 1]
    rows = [(size, value) for size in groups for value in groups[size]]
    df = spark.createDataFrame(rows, "size int, value bigint")
    percents = (1, 7, 25, 50, 90, 99, 100)

    def percentile(sorted_values, percent):
        return next(
            value
            for rank, value in enumerate(sorted_values, 1)
            if rank * 100 >= percent * len(sorted_values)
        )

    expected = [
        (size, size, *(percentile(groups[size], percent) for percent in percents))
        for size in groups
    ]
    assert_rows(
        compute_exact_percentiles(
            df.groupBy("size", "value").count(), ["size"], percents
        ),
        expected,
    )
