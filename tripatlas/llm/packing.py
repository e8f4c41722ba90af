"""Pack documents into as few fixed-length training sequences as possible, splitting only oversized documents.

Only the length histogram is collected to the driver. ``packing_plan`` converts it into slots, and each chunk is
assigned a slot based on its rank among chunks of the same length.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    from_json,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tripatlas.llm.batches import (
    Columns,
    binary_array,
    map_batches,
    map_texts,
    sizes_to_offsets,
    expand_ranges,
)
from tripatlas.llm.documents import select_texts
from tripatlas.llm.packing_plan import Configuration, plan_sequences
from tripatlas.llm.tokenizing import TOKEN_ID_DTYPE, encode_texts, read_tokenizer_json
from tripatlas.storage.workspace import materialize

# Chunks are ranked within salt buckets, each holding a single length and at most about 1/16,384 of all chunks.
_SALT_BUCKETS = 1 << 14


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into chunks of ``capacity`` tokens.

    The last chunk may be shorter. Output columns are ``doc_id``, ``piece`` (zero-based chunk index), ``start``
    (token offset in the document), ``length``, and ``ids`` (32-bit integers as binary). Null or empty text
    yields only the end id. Duplicate rows and rows with null ids also produce chunks.
    """
    tokenizer_json = read_tokenizer_json(tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> Columns:
        encoded = encode_texts(tokenizer_json, batch["text"].to_pylist(), end_id)
        token_counts = np.array(
            [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in encoded]
        )
        row_idx, chunk_idx = expand_ranges(
            np.zeros_like(token_counts), -(-token_counts // capacity)
        )
        lengths = np.minimum(token_counts[row_idx] - chunk_idx * capacity, capacity)
        return {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": chunk_idx,
            "start": chunk_idx * capacity,
            "length": lengths,
            "ids": binary_array(
                b"".join(encoded), sizes_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize
            ),
        }

    return map_texts(
        select_texts(docs),
        chunk_batch,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk a zero-based ``sequence_id`` and an ``offset``, leaving no gaps within a sequence.

    Each row must have a ``length`` between 1 and ``capacity``. All other columns are shuffled once, so drop the
    token ids first if only the layout is needed. Chunks of equal length are assigned slots in hash order,
    duplicate rows each get their own slot, and empty input produces no sequences.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    length = (
        when(col("length").between(1, capacity), col("length"))
        .otherwise(0)
        .cast("int")
        .alias("length")
    )
    demand = np.zeros(capacity + 1, np.int64)
    for size, count in chunks.groupBy(length).count().collect():
        demand[size] = count
    if demand[0]:
        raise ValueError(f"{demand[0]} pieces have no length between 1 and {capacity}")
    slots = _Slots.of(plan_sequences(demand))

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield {"row": batch["row"], **slots.at(batch["rank"].to_numpy())}

    ranked = _rank_by_length(chunks.select(struct("*").alias("row"), length), demand)
    schema = f"row struct<{chunks.schema.toDDL()}>, sequence_id bigint, offset bigint"
    return map_batches(ranked, assign_slots, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Build each sequence's ``ids`` and ``pieces`` (for attention masks) from packed chunks that include ids."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        )
    )


def _rank_by_length(df: DataFrame, demand: np.ndarray) -> DataFrame:
    """Assign a zero-based global rank ordered by length, salting frequent lengths to avoid partition skew."""
    bucket_counts = np.maximum(
        1, np.ceil(demand / max(demand.sum() / _SALT_BUCKETS, 64))
    ).astype(np.int32)
    bucket_counts_col = from_json(lit(str(bucket_counts.tolist())), "array<int>")
    df = df.withColumn("hash", xxhash64("row")).withColumn(
        "lane", pmod("hash", bucket_counts_col[col("length")])
    )
    # There are at most _SALT_BUCKETS + capacity buckets, which bounds this unpartitioned window and the broadcast.
    rank_offset = F.sum("count").over(Window.orderBy("length", "lane")) - col("count")
    bucket_offsets = (
        df.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("before"))
    )
    rank = (
        col("before")
        + row_number().over(Window.partitionBy("length", "lane").orderBy("hash"))
        - 1
    )
    return df.join(broadcast(bucket_offsets), ["length", "lane"]).select(
        "row", rank.alias("rank")
    )


@dataclass(frozen=True)
class _Slots:
    """A packing plan's slots, sorted by length and run-length encoded with one run per (length, configuration)."""

    first_rank: np.ndarray
    length: np.ndarray
    copies: np.ndarray
    first_sequence: np.ndarray
    first_offset: np.ndarray

    @classmethod
    def of(cls, plan: Counter[Configuration]) -> Self:
        runs, sequence_id = [], 0
        for configuration, count in sorted(plan.items()):
            offset = 0
            for length, copies in configuration:
                runs.append((length, copies, sequence_id, offset, copies * count))
                offset += length * copies
            sequence_id += count
        *columns, sizes = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        return cls(sizes_to_offsets(sizes)[:-1], *columns)

    def at(self, ranks: np.ndarray) -> Columns:
        run_idx = np.searchsorted(self.first_rank, ranks, side="right") - 1
        sequence_idx, copy_idx = np.divmod(
            ranks - self.first_rank[run_idx], self.copies[run_idx]
        )
        offset = self.first_offset[run_idx] + copy_idx * self.length[run_idx]
        return {
            "sequence_id": self.first_sequence[run_idx] + sequence_idx,
            "offset": offset,
        }
