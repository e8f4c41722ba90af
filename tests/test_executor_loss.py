"""Tests that results are unchanged when shuffle output is lost, as happens on executor failure."""

import pytest

from tests.comparison import assert_rows
from tests.faults import losing_shuffle_output
from tripatlas.queries.catalog import all_queries


@pytest.mark.parametrize(
    "name", ["ingest_trips", "sample_trip_lines", "refunded_trips", "earliest_arrival"]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, odd_dir, name):
    run_query = all_queries()[name].run
    expected = run_query(spark, odd_dir).collect()
    with losing_shuffle_output(spark):
        assert_rows(run_query(spark, odd_dir), expected)
