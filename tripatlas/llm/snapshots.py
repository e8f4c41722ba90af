"""Immutable snapshots of deduplicated content, with membership filters that cheaply rule out non-matches.

A snapshot directory contains the ``entries`` table, bucketed by SHA-256 digest; the ``filters`` table, with one
binary fuse filter per digest shard; and the ``_sealed`` commit marker, which is written last.

Bucketing by digest shuffles all content, which pays off when many batches are checked against the snapshot.
A single-job snapshot instead leaves the content in a ``ContentStore`` and fetches only what passes a filter.
"""

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from tripatlas.functions.columns import row_index_in_partition
from tripatlas.llm.fuse_filter import FINGERPRINT_DTYPE, FuseFilter
from tripatlas.session import clone_session, get_shuffle_partitions
from tripatlas.storage import files
from tripatlas.storage.shipping import ship_package

_FILTERS_SCHEMA = "shard bigint, seed bigint, segment_length bigint, slots binary"
_CONTENTS_SCHEMA = "task int, place bigint, content binary"
_ADDRESS_COLUMNS = ("task", "place")
# Target digests per task when building or probing a filter. A filter of this size takes 1.2 MB.
_DIGESTS_PER_TASK = 500_000
# Without this, Spark shuffles a table that is bucketed by only a subset of the join keys.
_BUCKETED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class ContentStore:
    """A table bucketed by the writing task's partition id, so each task writes one file without a shuffle.

    ``rows`` has an ``address`` column in place of ``content``, which stays in the store until it is fetched.
    """

    rows: DataFrame
    contents: DataFrame

    @classmethod
    def write(cls, df: DataFrame, path: str) -> Self:
        spark = df.sparkSession
        path = files.qualify_path(spark, path)
        buckets = get_shuffle_partitions(spark)
        addressed_df = df.withColumns(
            {"task": spark_partition_id(), "place": row_index_in_partition()}
        )
        _write_bucketed_table(addressed_df, path, "task", buckets)
        metadata_df = spark.read.schema(addressed_df.drop("content").schema).parquet(
            path
        )
        contents = _read_bucketed_table(
            clone_session(spark, _BUCKETED_JOIN_CONF),
            path,
            _CONTENTS_SCHEMA,
            "task",
            buckets,
        )
        return cls(
            metadata_df.withColumn("address", struct(*_ADDRESS_COLUMNS)).drop(
                *_ADDRESS_COLUMNS
            ),
            contents,
        )

    def fetch(self, df: DataFrame) -> DataFrame:
        """Replace each ``address`` with its content, shuffling only the addresses and streaming the bucketed side.

        This join plan depends on the result's own session, so materialize the result before using it in another query.
        """
        addresses = df.select("*", "address.*").hint("shuffle_hash")
        return self.contents.join(addresses, list(_ADDRESS_COLUMNS)).drop(
            "address", *_ADDRESS_COLUMNS
        )


@dataclass(frozen=True)
class Snapshot:
    """An immutable table of content keyed by digest.

    ``entries`` has ``size`` rows, each with a unique ``digest``, its ``content`` and any other columns.
    If ``store`` is set, entries have an ``address`` into the store instead of ``content``.
    """

    entries: DataFrame
    filters: DataFrame
    size: int
    shards: int
    store: ContentStore | None = None

    @classmethod
    def seal(
        cls, entries: DataFrame, path: str, store: ContentStore | None = None
    ) -> Self:
        """Write a snapshot to a new directory. Entries just grouped by digest are already partitioned by bucket."""
        spark = entries.sparkSession
        if files.exists(spark, path):
            raise FileExistsError(
                f"{path} already exists, and a snapshot never changes"
            )
        path = files.qualify_path(spark, path)
        buckets = get_shuffle_partitions(spark)
        metrics = Observation()
        _write_bucketed_table(
            entries.observe(metrics, count("*").alias("rows")),
            f"{path}/entries",
            "digest",
            buckets,
        )
        size = metrics.get["rows"]
        shards = max(buckets, math.ceil(size / _DIGESTS_PER_TASK))
        ship_package(spark)
        digests = (
            spark.read.schema("digest binary")
            .parquet(f"{path}/entries")
            .select(_digest_key(), _digest_shard(shards))
        )
        digests.groupBy("shard").applyInArrow(
            _build_filter, _FILTERS_SCHEMA
        ).write.parquet(f"{path}/filters")
        metadata = {
            "schema": entries.schema.toNullable().toDDL(),
            "buckets": buckets,
            "size": size,
            "shards": shards,
        }
        files.write_note(spark, f"{path}/_sealed", json.dumps(metadata))
        return cls.open(spark, path, store)

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, store: ContentStore | None = None
    ) -> Self:
        path = files.qualify_path(spark, path)
        if not files.exists(spark, f"{path}/_sealed"):
            raise FileNotFoundError(f"{path} is not a finished snapshot")
        metadata = json.loads(files.read_text_file(spark, f"{path}/_sealed"))
        entries = _read_bucketed_table(
            spark, f"{path}/entries", metadata["schema"], "digest", metadata["buckets"]
        )
        filters = spark.read.schema(_FILTERS_SCHEMA).parquet(f"{path}/filters")
        return cls(entries, filters, metadata["size"], metadata["shards"], store)

    def screen(self, incoming: Self) -> DataFrame:
        """Return the ``incoming`` digests that may be in this snapshot. Filters are cogrouped, not broadcast."""
        ship_package(self.filters.sparkSession)
        n_salts = max(1, math.ceil(incoming.size / self.shards / _DIGESTS_PER_TASK))
        salt = pmod(F.hash("digest"), lit(n_salts)).alias("part")
        digests = incoming.entries.select(
            "digest", _digest_key(), _digest_shard(self.shards), salt
        ).groupBy("shard", "part")
        filters = self.filters.withColumn(
            "part", explode(sequence(lit(0), lit(n_salts - 1)))
        )
        return digests.cogroup(filters.groupBy("shard", "part")).applyInArrow(
            _probe_filters, "digest binary"
        )

    def matches(self, incoming: Self) -> DataFrame:
        """Return byte-identical matches: the ``digest``, and each side's other columns as ``known`` and ``new``.

        Only digests that pass the filters are shuffled for the join. Bucketed content is not shuffled if both
        snapshots have the same bucket count. Content from a store is shuffled only for those candidate digests.
        """

        def prepare_side(entries: DataFrame, name: str) -> DataFrame:
            other_columns = struct(*entries.drop("digest", "content").columns)
            return entries.select(
                "digest",
                col("content").alias(f"{name}_content"),
                other_columns.alias(name),
            )

        candidates = self.screen(incoming)
        # Spark would treat a plain equality as a second join key and shuffle both tables despite their bucketing.
        same_bytes = col("new_content").between(
            col("known_content"), col("known_content")
        )
        pairs = prepare_side(incoming._among(candidates), "new").join(
            prepare_side(self._among(candidates), "known"), "digest"
        )
        return pairs.filter(same_bytes).select("digest", "known", "new")

    def _among(self, digests: DataFrame) -> DataFrame:
        """Return the entries matching ``digests``, including their content."""
        entries = self.entries.join(digests.hint("shuffle_hash"), "digest", "left_semi")
        return self.store.fetch(entries) if self.store else entries


def _write_bucketed_table(
    df: DataFrame, path: str, bucket_column: str, buckets: int
) -> None:
    with _temp_table_name(df.sparkSession) as table_name:
        df.write.format("parquet").bucketBy(buckets, bucket_column).option(
            "path", path
        ).saveAsTable(table_name)


def _read_bucketed_table(
    spark: SparkSession, path: str, schema: str, bucket_column: str, buckets: int
) -> DataFrame:
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({bucket_column}) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary name for an external table, then drop the table, leaving its files in place.

    The table is needed because Spark tracks bucketing only in the catalog.
    """
    table_name = f"snapshot_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _digest_key() -> Column:
    return xxhash64("digest").alias("key")


def _digest_shard(shards: int) -> Column:
    return pmod(xxhash64("digest"), lit(shards)).alias("shard")


def _keys_to_numpy(digests: pa.Table) -> np.ndarray:
    return digests["key"].to_numpy().view(np.uint64)


def _build_filter(digests: pa.Table) -> pa.Table:
    fuse = FuseFilter.of(_keys_to_numpy(digests))
    columns = {
        "seed": [fuse.seed],
        "segment_length": [fuse.segment_length],
        "slots": [fuse.slots.tobytes()],
    }
    return pa.table({"shard": digests["shard"][:1], **columns})


def _probe_filters(digests: pa.Table, filters: pa.Table) -> pa.Table:
    is_candidate = np.zeros(len(digests), bool)
    for row in filters.to_pylist():
        fuse = FuseFilter(
            row["seed"],
            row["segment_length"],
            np.frombuffer(row["slots"], FINGERPRINT_DTYPE),
        )
        is_candidate |= fuse.contains(_keys_to_numpy(digests))
    return digests.select(["digest"]).filter(is_candidate)
