"""An exactly-once streaming sink table with one Parquet directory per micro-batch."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from tripatlas.storage import files

_COMMIT_MARKER = "_COMMITTED"


class BatchTable:
    """A table of ``batches-<first>-<last>`` directories. A batch replayed after a restart overwrites its output.

    Without ``combine``, the table is the union of all batches. With it, each batch holds changes, and ``combine``
    merges any number of them into one row per key with the same schema. Compaction is tiered: every ``fan_in``
    batches are merged into one directory, every ``fan_in`` of those into another, and so on. Readers open only the
    directories covering the widest batch ranges, and the full history is not rewritten at a fixed interval.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] | None = None,
        fan_in: int = 32,
    ):
        if fan_in < 2:
            raise ValueError(f"fan_in must be at least 2, not {fan_in}")
        self.spark = spark
        self.path = path
        self.schema = schema
        self.combine = combine
        self.fan_in = fan_in

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._commit(df, batch_id, batch_id)
        compaction_size = 1
        while (batch_id + 1) % (compaction_size * self.fan_in) == 0:
            compaction_size *= self.fan_in
        if self.combine and compaction_size > 1:
            first_id = batch_id + 1 - compaction_size
            self._commit(self._read_from(first_id), first_id, batch_id)

    def read(self) -> DataFrame:
        """Return a snapshot of the table from the currently committed batches."""
        return self._read_from(0)

    def _read_from(self, min_batch_id: int) -> DataFrame:
        batch_dirs = []
        for first_id, last_id, batch_dir in sorted(
            self._committed(), key=lambda commit: (commit[0], -commit[1])
        ):
            if first_id >= min_batch_id:
                batch_dirs.append(batch_dir)
                min_batch_id = last_id + 1
        df = files.read_parquet_directories(self.spark, self.schema, batch_dirs)
        return self.combine(df) if self.combine and len(batch_dirs) > 1 else df

    def _commit(self, df: DataFrame, first_id: int, last_id: int) -> None:
        with files.publishing(
            self.spark,
            f"{self.path}/batches-{first_id:09d}-{last_id:09d}",
            replace=True,
        ) as batch_dir:
            df.write.parquet(batch_dir)
            files.write_note(self.spark, f"{batch_dir}/{_COMMIT_MARKER}")

    def _committed(self) -> Iterator[tuple[int, int, str]]:
        for marker_path in files.find(
            self.spark, f"{self.path}/batches-*/{_COMMIT_MARKER}"
        ):
            batch_dir = marker_path.removesuffix(f"/{_COMMIT_MARKER}")
            _, first_id, last_id = batch_dir.rsplit("-", 2)
            yield int(first_id), int(last_id), batch_dir
