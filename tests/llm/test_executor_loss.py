"""Test that results are unchanged when a simulated executor failure loses shuffle output."""

import pytest

from tests.comparison import assert_rows
from tests.faults import losing_shuffle_output
from tripatlas.llm import queries


@pytest.mark.parametrize(
    "run", [queries.export_token_ids, queries.exact_copies, queries.nearest_vectors]
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, tiny_dir, run):
    expected = run(spark, tiny_dir).collect()
    with losing_shuffle_output(spark):
        assert_rows(run(spark, tiny_dir), expected)
