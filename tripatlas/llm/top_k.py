"""Exact top-k inner product search over quantized vectors, using a bit-sliced index.

Each component x is quantized to ``floor(scale * x)``. A row is excluded if its ``vec_id`` or ``embedding`` is null,
or if a component is null, non-finite, or above 2**53 in magnitude once quantized. Shorter vectors are zero-padded.

The index is a table of row blocks. Each pair of an index block and a query block (a tile) is searched independently,
so neither side is broadcast, and each tile emits up to k rows per query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from tripatlas.llm.batches import Columns, map_batches, expand_ranges
from tripatlas.llm.bit_slices import WORD_DTYPE, BitSlicedBlock
from tripatlas.session import get_shuffle_partitions
from tripatlas.storage.workspace import materialize, materialize_with_metrics

_MAX_EXACT_INTEGER = float(1 << 53)
_BLOCKS_SCHEMA = "block int, vec_ids array<bigint>, floors array<bigint>, slices binary"
_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "variant": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.decimal128(38),
    }
)
# Process queries in small batches so that the adder bitmaps stay in the CPU cache.
_WORDS_PER_BATCH = 1024


@dataclass(frozen=True)
class BitSlicedIndex:
    blocks: DataFrame
    n_blocks: int
    scale: float

    @classmethod
    def build(
        cls, vectors: DataFrame, scale: float = 256, block_rows: int = 8192
    ) -> Self:
        """Index rows of ``vec_id`` and ``embedding``, partitioned evenly across blocks. Duplicate rows are kept."""
        n_blocks = max(1, math.ceil(vectors.count() / block_rows))
        blocks = map_batches(
            _quantize_vectors(vectors, scale).repartition(n_blocks),
            _slice_block,
            _BLOCKS_SCHEMA,
        )
        return cls(materialize(blocks), n_blocks, scale)

    def search(self, queries: DataFrame, k: int, block_queries: int = 512) -> DataFrame:
        """Return up to k top matches per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Queries are rows of ``vec_id`` and ``embedding``. Rows with the query's own id are excluded, and ties go to
        the smaller id. Identical queries are deduplicated, while different vectors with the same id are searched
        separately. A score that overflows a bigint is ranked exactly but returned as null.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        deduped = (
            _quantize_vectors(queries, self.scale)
            .distinct()
            .withColumn("variant", xxhash64("vec_id", "values"))
        )
        query_vectors, metrics = materialize_with_metrics(deduped, queries=F.count("*"))
        n_groups = max(1, math.ceil(metrics["queries"] / block_queries))
        n_partitions = min(
            n_groups * self.n_blocks * 4, get_shuffle_partitions(queries.sparkSession)
        )

        def group_by_tile(df: DataFrame, group: Column, block: Column):
            tiled_df = df.withColumn("group", group).withColumn("block", block)
            # An explicit partition count stops Spark from coalescing tiles, which are small but compute-heavy.
            return tiled_df.repartition(n_partitions, "group", "block").groupBy(
                "group", "block"
            )

        hits = (
            group_by_tile(
                query_vectors,
                pmod("variant", lit(n_groups)).cast("int"),
                _explode_range(self.n_blocks),
            )
            .cogroup(group_by_tile(self.blocks, _explode_range(n_groups), col("block")))
            .applyInArrow(
                lambda tile_queries, blocks: pa.Table.from_batches(
                    _search_tile(tile_queries, blocks, k), _HITS_SCHEMA
                ),
                "query_id bigint, variant bigint, vec_id bigint, score decimal(38, 0)",
            )
        )
        rank = row_number().over(
            Window.partitionBy("query_id", "variant").orderBy(desc("score"), "vec_id")
        )
        top_hits = hits.withColumn("rank", rank).filter(col("rank") <= k)
        return top_hits.select(
            "query_id", "rank", "vec_id", col("score").try_cast("bigint").alias("score")
        )


def _quantize_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    scaled = transform("embedding", lambda x: x.cast("double") * float(scale))
    # Spark orders NaN above every number, so this check also rejects NaN.
    is_valid = forall(
        scaled, lambda x: coalesce(F.abs(x) <= _MAX_EXACT_INTEGER, lit(False))
    )
    values = transform(scaled, lambda x: floor(x))
    return vectors.filter(isnotnull("vec_id") & is_valid).select(
        col("vec_id").cast("bigint"), values.alias("values")
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _slice_block(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if partition_batches := list(batches):
        table = pa.Table.from_batches(partition_batches).sort_by("vec_id")
        n_dims = max(1, pc.max(pc.list_value_length(table["values"])).as_py())
        block = BitSlicedBlock.of(_to_padded_matrix(table["values"], n_dims))
        yield {
            "block": [TaskContext.get().partitionId()],
            "vec_ids": [table["vec_id"].to_numpy()],
            "floors": [block.floors],
            "slices": [block.slices.tobytes()],
        }


def _search_tile(
    queries: pa.Table, blocks: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    query_ids = queries["vec_id"].to_numpy()
    variants = queries["variant"].to_numpy()
    for record in blocks.to_pylist():
        vec_ids = np.array(record["vec_ids"])
        floors = np.array(record["floors"])
        n_words = math.ceil(len(vec_ids) / 64)
        block = BitSlicedBlock(
            floors,
            np.frombuffer(record["slices"], WORD_DTYPE).reshape(
                -1, len(floors), n_words
            ),
        )
        weights, batch_size = _to_padded_matrix(
            queries["values"], len(floors)
        ), math.ceil(_WORDS_PER_BATCH / n_words)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(weights), batch_size)
        ):
            query_idx, row_idx, scores = block.top_rows(
                weights[batch], query_ids[batch, None] != vec_ids, k
            )
            yield pa.record_batch(
                [
                    query_ids[batch][query_idx],
                    variants[batch][query_idx],
                    vec_ids[row_idx],
                    list(scores),
                ],
                _HITS_SCHEMA,
            )


def _to_padded_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    """Stack vectors as zero-padded rows. Components beyond ``n_dims`` would only multiply zeros and are dropped."""
    lengths = pc.list_value_length(vectors).to_numpy()
    row_idx, col_idx = expand_ranges(np.zeros_like(lengths), lengths)
    matrix = np.zeros((len(lengths), n_dims), np.int64)
    in_bounds = col_idx < n_dims
    matrix[row_idx[in_bounds], col_idx[in_bounds]] = pc.list_flatten(
        vectors
    ).to_numpy()[in_bounds]
    return matrix
