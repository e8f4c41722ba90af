"""Joins between a large, skewed fact table and a lookup table with one row per key."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from tripatlas.session import BROADCAST_BYTES, HOT_KEY_ROWS
from tripatlas.storage.workspace import materialize_with_metrics

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Caps the broadcast list of hot keys. Any key cut off by the cap holds under 1/10,000 of the rows.
_MAX_SALTED_KEYS = 10_000


@dataclass(frozen=True)
class SkewedKeys:
    """Join keys with too many fact rows for one task, and the number of salt buckets each needs."""

    salts: DataFrame | None

    @classmethod
    def among(
        cls, sizes: DataFrame, key_columns: Sequence[str], count_column: str = "count"
    ) -> Self:
        """Find skewed keys in ``sizes``, which has one row per key and its fact row count in ``count_column``."""
        rows_per_salt = HOT_KEY_ROWS.get(sizes.sparkSession)
        hot_keys = (
            sizes.filter(col(count_column) > rows_per_salt)
            .select(
                _key_hash(key_columns),
                ceil(col(count_column) / rows_per_salt).alias("_salts"),
            )
            .orderBy(desc("_salts"))
            .limit(_MAX_SALTED_KEYS)
        )
        # Materialize so that both sides of a join see the same hot keys.
        salts, metrics = materialize_with_metrics(
            hot_keys.groupBy("_key_hash").agg(F.sum("_salts").alias("_salts")),
            keys=count("*"),
        )
        return cls(salts if metrics["keys"] else None)

    def join(
        self,
        facts: DataFrame,
        lookup: DataFrame,
        key_columns: Sequence[str],
        how: JoinType = "inner",
    ) -> DataFrame:
        """Shuffle join, salting the fact rows of hot keys and replicating the lookup rows of those keys only."""
        if self.salts is None:
            return facts.join(lookup, list(key_columns), how)
        num_salts = coalesce("_salts", lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            with_salts = df.select("*", _key_hash(key_columns)).join(
                broadcast(self.salts), "_key_hash", "left"
            )
            return with_salts.select(*df.columns, salt.alias("_salt"))

        # The salt must be deterministic across task retries, so hash only the non-floating-point columns.
        hash_columns = [
            name
            for name, data_type in facts.dtypes
            if data_type not in ("float", "double")
        ]
        salted_facts = add_salt(facts, pmod(xxhash64(*hash_columns), num_salts))
        replicated_lookup = add_salt(lookup, explode(sequence(lit(0), num_salts - 1)))
        return salted_facts.join(replicated_lookup, [*key_columns, "_salt"], how).drop(
            "_salt"
        )


@dataclass(frozen=True)
class LookupTable:
    """A materialized table with unique keys and a size estimate, for joining to facts of any size and skew."""

    rows: DataFrame
    key: tuple[str, ...]
    size_bytes: int

    @classmethod
    def of(cls, df: DataFrame, key_columns: Sequence[str]) -> Self:
        materialized, metrics = materialize_with_metrics(
            df, size=F.sum(_estimate_row_bytes(df))
        )
        return cls(materialized, tuple(key_columns), metrics["size"] or 0)

    def renamed(self, **renames: str) -> Self:
        """Return a copy with columns renamed (``old="new"``), so the table can be joined in a second role."""
        key_columns = tuple(renames.get(column, column) for column in self.key)
        return type(self)(
            self.rows.withColumnsRenamed(renames), key_columns, self.size_bytes
        )

    def unbounded(self) -> Self:
        """Return a copy that is never broadcast, for lookup tables that grow with the fact table."""
        return type(self)(self.rows, self.key, sys.maxsize)

    def join_to(
        self, facts: DataFrame, how: JoinType = "inner", sizes: DataFrame | None = None
    ) -> DataFrame:
        """Join ``facts`` to this table.

        A table within ``spark.tripatlas.broadcastBytes`` is broadcast, which avoids shuffling the facts.
        A larger one uses a shuffle join with hot keys salted. Detecting those keys takes an extra pass over
        the facts, unless ``sizes`` already provides the row ``count`` for each key.
        """
        if self.size_bytes <= BROADCAST_BYTES.get(facts.sparkSession):
            return facts.join(broadcast(self.rows), list(self.key), how)
        if sizes is None:
            sizes = facts.groupBy(*self.key).agg(count("*").alias("count"))
        return SkewedKeys.among(sizes, self.key).join(facts, self.rows, self.key, how)


def flag_skewed_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add ``is_hot``: whether a row's key has more than ``spark.tripatlas.hotKeyRows`` rows.

    If no key has, the column is a constant, and Spark drops whatever is planned for hot rows.
    """
    hashed = df.withColumn("_group", xxhash64(*key_columns))
    key_counts = hashed.groupBy("_group").agg(count("*").alias("_rows"))
    hot_keys = LookupTable.of(
        key_counts.filter(col("_rows") > HOT_KEY_ROWS.get(df.sparkSession)), ["_group"]
    )
    if not hot_keys.size_bytes:
        return df.withColumn("is_hot", lit(False))
    return hot_keys.join_to(hashed, "left").select(
        *df.columns, isnotnull("_rows").alias("is_hot")
    )


def _key_hash(key_columns: Sequence[str]) -> Column:
    """Hash the key columns. Unlike the raw key, the hash has a fixed size and is null-safe in joins."""
    return xxhash64(*key_columns).alias("_key_hash")


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a flat row's in-memory size: 8 bytes per column, 8 for the null bitmap, plus string bytes."""
    size = lit(8 * (len(df.columns) + 1)).cast("bigint")
    for name, data_type in df.dtypes:
        if data_type == "string":
            size += coalesce(octet_length(name), lit(0))
        elif data_type.startswith(("array", "map", "struct", "binary")):
            raise TypeError(f"cannot measure column {name} of type {data_type}")
    return size
