"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Nothing that a later step needs lives only on an executor, so executors may be lost at any time.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tripatlas.storage import files

DataFrameWithMetrics = tuple[DataFrame, dict[str, Any]]

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, fall back to a temporary one in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tripatlas-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def generate_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory, for output that is read after the job returns."""
    return f"{get_checkpoint_root(spark)}/tripatlas/{files.generate_unique_name(label)}"


def scratch_directory(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Return a context manager for a temporary directory under the checkpoint directory, deleted on exit."""
    return files.temporary_folder(
        spark, f"{get_checkpoint_root(spark)}/tripatlas", label
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute the DataFrame and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> DataFrameWithMetrics:
    """Materialize the DataFrame and return it with the named aggregate metrics, computed in the same pass."""
    return _observe_metrics(rows, aggregates, materialize)


class IterationStateStore:
    """Persists the state of each iteration of a loop as a Parquet table.

    A checkpoint inherits Spark's size estimate, and every join multiplies the estimates. In a loop they soon
    reach millions of digits and stall query planning. A Parquet table reports its actual size instead.
    """

    def __init__(self, base_dir: str):
        self._paths = (f"{base_dir}/step-{step}" for step in count())

    def save(self, rows: DataFrame) -> DataFrame:
        path = next(self._paths)
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def save_and_measure(
        self, rows: DataFrame, **aggregates: Column
    ) -> DataFrameWithMetrics:
        return _observe_metrics(rows, aggregates, self.save)


@contextmanager
def step_tables(spark: SparkSession) -> Iterator[IterationStateStore]:
    """Yield a state store whose tables are deleted on exit; ``materialize`` the loop's result before then."""
    with scratch_directory(spark, "steps") as scratch_dir:
        yield IterationStateStore(scratch_dir)


def _observe_metrics(
    rows: DataFrame,
    aggregates: dict[str, Column],
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> DataFrameWithMetrics:
    observation = Observation()
    observed_df = rows.observe(
        observation, *(column.alias(name) for name, column in aggregates.items())
    )
    return materialize_fn(observed_df), observation.get
