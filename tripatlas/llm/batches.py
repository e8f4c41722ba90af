"""Running NumPy and Arrow code in tasks, on slices of text that are small enough to bound its memory."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripatlas.storage.shipping import ship_package

Columns = Mapping[str, Any]

# Working arrays take some tens of bytes for each byte of text. A longer text is a slice of its own.
SLICE_BYTES = 1 << 19


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a function that yields its results as columns by name."""
    ship_package(rows.sparkSession)
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)
        # Workers outlive their tasks, and Arrow would keep what the hungriest of them needed.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, result_type)


def map_texts(
    rows: DataFrame, function: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply a function to each slice of rows that have a ``text`` column without nulls."""
    return map_batches(
        rows, lambda batches: map(function, slice_text_batches(batches)), schema
    )


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in the same order, about ``SLICE_BYTES`` of text at a time."""
    for batch in batches:
        for start, stop in split_by_budget(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch.slice(start, stop - start)


def split_by_budget(sizes: np.ndarray, budget: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of items, each of which exceeds the budget by less than its last item."""
    if len(sizes):
        cuts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // budget)) + 1
        yield from pairwise([0, *cuts.tolist(), len(sizes)])


def sizes_to_offsets(sizes: Any) -> np.ndarray:
    """Where each of these consecutive items starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For all members of many ranges: the number of each one's range, and the member itself."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return (
        owners,
        np.arange(len(owners)) + (starts - sizes_to_offsets(sizes)[:-1])[owners],
    )


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def binary_array(data: Any, offsets: np.ndarray) -> pa.BinaryArray:
    """The values that lie between consecutive byte offsets of one buffer."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
