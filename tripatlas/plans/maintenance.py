"""Stored indexes that are updated incrementally, without a full rebuild.

Each update commits the new index and the metadata describing its contents as a single version of a
``VersionedStore``. A run that is interrupted at any point is safe to retry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, struct, xxhash64

from tripatlas.functions.clock import MONTH_PATTERN, in_months, month_bounds, month_name
from tripatlas.functions.columns import all_of, coalesce_zero
from tripatlas.functions.totals import (
    TOTALS,
    TOTALS_SCHEMA,
    mean_columns,
    summed_totals,
    trip_totals,
)
from tripatlas.operators.index import (
    build_index,
    totals_to_means,
    get_indexable_trips,
    aggregate_totals,
    upsert_means,
)
from tripatlas.scaling.joins import LookupTable
from tripatlas.schema import INDEX_SCHEMA, KEY_COLUMNS, KEY_SCHEMA, MEAN_COLUMNS
from tripatlas.sources.trip_csv import project_trips
from tripatlas.storage import files
from tripatlas.storage.versions import Version, VersionedStore
from tripatlas.storage.workspace import scratch_directory

_KEY_TOTALS_SCHEMA = f"{KEY_SCHEMA}, {TOTALS_SCHEMA}"


class IncrementalIndex:
    """An index built by merging named batches of trips. It stores totals, so its means match a full rebuild."""

    _SCHEMA = f"{_KEY_TOTALS_SCHEMA}, last_batch string"

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = VersionedStore(spark, path)

    def merged_batches(self) -> list[str]:
        return self._batches_in(self._folder.current())

    def merge(self, batch: str, trips: DataFrame) -> bool:
        """Merge a batch of trips. Return False without reading them if that batch name is already merged."""
        if batch in self.merged_batches():
            return False
        self._merge_totals(batch, aggregate_totals(trips), {})
        return True

    def merge_by_month(self, trips: DataFrame) -> list[str]:
        """Merge new trips by ``received_at`` month, in chronological order, and return the merged months.

        Each month is committed with a high watermark, its latest ``(received_at, trip_id)``, so a month that is
        still open can be merged repeatedly. The trips are scanned once, and Parquet predicate pushdown skips
        those already merged.
        """
        latest = F.max(struct("received_at", "trip_id"))
        new_trips = get_indexable_trips(self.unmerged(trips)).withColumn(
            "batch", month_name("received_at")
        )
        totals = new_trips.groupBy("batch", *KEY_COLUMNS).agg(
            *trip_totals(), latest.alias("latest")
        )
        with scratch_directory(self._spark, "monthly-totals") as scratch_dir:
            totals.write.partitionBy("batch").parquet(f"{scratch_dir}/totals")
            totals = self._spark.read.schema(totals.schema).parquet(
                f"{scratch_dir}/totals"
            )
            watermarks_df = totals.groupBy("batch").agg(
                F.max("latest").cast("struct<time: string, trip_id: bigint>")
            )
            watermarks = dict(sorted(watermarks_df.collect()))
            for batch, watermark in watermarks.items():
                self._merge_totals(
                    batch,
                    totals.filter(col("batch") == batch).select(*KEY_COLUMNS, *TOTALS),
                    {batch: watermark},
                )
        return list(watermarks)

    def unmerged(self, trips: DataFrame) -> DataFrame:
        """Return the trips that ``merge_by_month`` would add. Months merged by name are treated as complete."""
        current_version = self._folder.current()
        received_at = col("received_at")
        watermarks = self._reached_in(current_version)
        complete_months = [
            name
            for name in self._batches_in(current_version)
            if MONTH_PATTERN.fullmatch(name) and name not in watermarks
        ]
        conditions = [~in_months(received_at, complete_months)]
        for month, (timestamp, trip_id) in watermarks.items():
            watermark_ts = lit(timestamp).cast("timestamp_ntz")
            is_after_watermark = (received_at > watermark_ts) | (
                (received_at == watermark_ts) & (col("trip_id") > trip_id)
            )
            conditions.append(
                (received_at < month_bounds(month)[0]) | is_after_watermark
            )
        return trips.filter(all_of(conditions))

    def read(self) -> DataFrame:
        """Return each key's trip count and means, and the latest batch that contributed to it."""
        return self._totals_in(self._folder.current()).select(
            *KEY_COLUMNS, "trip_count", *mean_columns(), "last_batch"
        )

    def _merge_totals(
        self, batch: str, totals: DataFrame, watermarks: dict[str, tuple[str, int]]
    ) -> None:
        base_version = self._folder.current()
        merged_totals = (
            self._totals_in(base_version)
            .unionByName(totals.withColumn("last_batch", lit(batch)))
            .groupBy(*KEY_COLUMNS)
            .agg(*summed_totals(), F.max("last_batch").alias("last_batch"))
        )
        batches = list(dict.fromkeys([*self._batches_in(base_version), batch]))
        self._folder.commit(
            base_version,
            {"totals": merged_totals},
            batches=batches,
            reached=self._reached_in(base_version) | watermarks,
        )

    def _totals_in(self, version: Version | None) -> DataFrame:
        if version is None:
            return files.read_parquet_directories(self._spark, self._SCHEMA, [])
        return version.table("totals", self._SCHEMA)

    @staticmethod
    def _batches_in(version: Version | None) -> list[str]:
        return version.notes["batches"] if version else []

    @staticmethod
    def _reached_in(version: Version | None) -> dict[str, tuple[str, int]]:
        return version.notes.get("reached", {}) if version else {}


class RetractableIndex:
    """An index that tracks its raw trip files by name and checksum, so that individual files can be retracted."""

    _FILES_SCHEMA = "file_name string, checksum bigint"

    def __init__(self, spark: SparkSession, path: str):
        self._folder = VersionedStore(spark, path)

    def build(self, lines: DataFrame) -> None:
        """Build and commit an index from the given file lines, replacing any existing index."""
        tables = {
            "totals": aggregate_totals(project_trips(lines)),
            "files": self._checksums(lines),
        }
        self._folder.commit(self._folder.current(), tables)

    def retract(self, lines: DataFrame) -> DataFrame:
        """Subtract the totals of whole files, passed as ``lines``, and delete keys with no remaining trips.

        Files that were never indexed or are already retracted are ignored. Returns every previously stored
        key with its ``removed_count`` and the count and means of its remaining trips.
        """
        base_version = self._folder.require_current()
        old_totals = base_version.table("totals", _KEY_TOTALS_SCHEMA)
        indexed_files = base_version.table("files", self._FILES_SCHEMA)
        retracted_files = self._held_files_among(lines, indexed_files)
        retracted_totals = aggregate_totals(
            project_trips(retracted_files.join_to(lines, "left_semi"))
        )
        signed_totals = old_totals.union(
            retracted_totals.withColumns({name: -col(name) for name in TOTALS})
        )
        tables = {
            "totals": signed_totals.groupBy(*KEY_COLUMNS)
            .agg(*summed_totals())
            .filter(col("trip_count") > 0),
            "files": indexed_files.join(retracted_files.rows, "file_name", "left_anti"),
        }
        new_totals = self._folder.commit(base_version, tables).table(
            "totals", _KEY_TOTALS_SCHEMA
        )
        joined = old_totals.select(
            *KEY_COLUMNS, col("trip_count").alias("count_before")
        ).join(new_totals, list(KEY_COLUMNS), "left")
        removed_count = col("count_before") - coalesce_zero("trip_count")
        return joined.select(
            *KEY_COLUMNS,
            removed_count.alias("removed_count"),
            coalesce_zero("trip_count"),
            *mean_columns(),
        )

    def read(self) -> DataFrame:
        return totals_to_means(
            self._folder.require_current().table("totals", _KEY_TOTALS_SCHEMA)
        )

    def _held_files_among(
        self, lines: DataFrame, indexed_files: DataFrame
    ) -> LookupTable:
        """Return the indexed files present in ``lines``, raising ``ValueError`` on a checksum mismatch.

        Subtracting lines that differ from those indexed would silently corrupt the totals.
        """
        input_checksums = self._checksums(lines).withColumnRenamed(
            "checksum", "offered_checksum"
        )
        matched_files = LookupTable.of(
            indexed_files.join(input_checksums, "file_name"), ["file_name"]
        )
        if mismatch := matched_files.rows.filter(
            col("checksum") != col("offered_checksum")
        ).first():
            raise ValueError(
                f"{mismatch.file_name} is not the file that was indexed under that name"
            )
        return matched_files

    @staticmethod
    def _checksums(lines: DataFrame) -> DataFrame:
        return lines.groupBy("file_name").agg(
            bit_xor(xxhash64("line_no", "line_text")).alias("checksum")
        )


class RefreshableIndex:
    """An index that stores means without counts, so newer trips overwrite a key's means instead of accumulating."""

    _SCHEMA = f"{INDEX_SCHEMA}, outcome string"

    def __init__(self, spark: SparkSession, path: str):
        self._folder = VersionedStore(spark, path)

    def store(self, index: DataFrame) -> None:
        """Commit an index with one row per key, replacing any existing index."""
        records = index.select(
            *KEY_COLUMNS, *MEAN_COLUMNS, lit("inserted").alias("outcome")
        )
        self._folder.commit(self._folder.current(), {"index": records})

    def refresh(self, trips: DataFrame) -> None:
        """Upsert the means of these trips by key. Keys with no new trips keep their existing means."""
        base_version = self._folder.require_current()
        self._folder.commit(
            base_version,
            {
                "index": upsert_means(
                    base_version.table("index", self._SCHEMA), build_index(trips)
                )
            },
        )

    def read(self) -> DataFrame:
        """Return the index, with the ``outcome`` of the latest update for each key."""
        return self._folder.require_current().table("index", self._SCHEMA)
