"""Resumable backfill of an index partitioned by pickup month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from tripatlas.functions.clock import MONTH_PATTERN, in_months, month_name
from tripatlas.operators.index import totals_to_means, aggregate_totals
from tripatlas.schema import KEY_COLUMNS, KEY_SCHEMA, MEAN_COLUMNS
from tripatlas.storage import files

_MONTH_COLUMN = "pickup_month"
_FINISHED_MARKER = "_FINISHED"
_SCHEMA = f"{_MONTH_COLUMN} string, {KEY_SCHEMA}, trip_count bigint, average_duration double, average_amount double"


class MonthlyIndex:
    """A Parquet table partitioned by month. A partition is visible only once it has a completion marker."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path.rstrip("/")

    def finished_months(self) -> list[str]:
        markers = files.find(self._spark, f"{self._folder('*')}/{_FINISHED_MARKER}")
        return [
            marker.removesuffix(f"/{_FINISHED_MARKER}").rsplit("=", 1)[1]
            for marker in markers
        ]

    def backfill(self, trips: DataFrame, months_per_step: int = 12) -> list[str]:
        """Build every unfinished month that has trips, and return those months.

        Pending months are found by scanning only the pickup timestamps. Each step then reads its own
        ``months_per_step`` months, as far as Parquet predicate pushdown can skip the rest. An interrupted run
        loses at most one step.
        """
        pending_trips = trips.filter(
            isnotnull("pickup_datetime")
            & ~in_months("pickup_datetime", self.finished_months())
        )
        pending_months = sorted(
            month
            for (month,) in pending_trips.select(month_name("pickup_datetime"))
            .distinct()
            .collect()
        )
        for start in range(0, len(pending_months), months_per_step):
            self.rebuild(trips, pending_months[start : start + months_per_step])
        return pending_months

    def rebuild(self, trips: DataFrame, months: list[str]) -> None:
        """Overwrite the partitions for ``months`` (``yyyy-MM``), finished or not. Other partitions are unchanged."""
        if malformed := [
            month for month in months if not MONTH_PATTERN.fullmatch(month)
        ]:
            raise ValueError(f"months must be written yyyy-MM, not {malformed}")
        selected_trips = trips.filter(in_months("pickup_datetime", months)).withColumn(
            _MONTH_COLUMN, month_name("pickup_datetime")
        )
        # Stage inside the table directory so that moving a partition into place is a rename.
        with files.temporary_folder(self._spark, self._path, "_step") as staging_dir:
            totals_to_means(
                aggregate_totals(selected_trips, [_MONTH_COLUMN, *KEY_COLUMNS])
            ).write.partitionBy(_MONTH_COLUMN).parquet(f"{staging_dir}/months")
            for month in months:
                staged_partition = f"{staging_dir}/months/{_MONTH_COLUMN}={month}"
                files.ensure_directory(self._spark, staged_partition)
                files.swap_directory(self._spark, staged_partition, self._folder(month))
                files.write_note(
                    self._spark, f"{self._folder(month)}/{_FINISHED_MARKER}"
                )

    def read(self) -> DataFrame:
        """Read the finished months. Filters on ``pickup_month`` use partition pruning."""
        partition_paths = [self._folder(month) for month in self.finished_months()]
        table = files.read_parquet_directories(
            self._spark, _SCHEMA, partition_paths, basePath=self._path
        )
        return table.select(_MONTH_COLUMN, *KEY_COLUMNS, "trip_count", *MEAN_COLUMNS)

    def _folder(self, month: str) -> str:
        return f"{self._path}/{_MONTH_COLUMN}={month}"
