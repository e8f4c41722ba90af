"""Link 64-bit fingerprints by Hamming distance: plan the probes, bucket the candidates, then verify each pair."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tripatlas.llm.batches import (
    Columns,
    split_by_budget,
    map_batches,
    sizes_to_offsets,
    expand_ranges,
)
from tripatlas.llm.components import build_star_edges, union_pairs
from tripatlas.llm.pigeonhole import (
    FINGERPRINT_BITS,
    SearchPlan,
    extract_bits,
    group_bits,
    partition_count,
    split_into_segments,
)
from tripatlas.scaling.joins import LookupTable

_BUCKET_KEY = ["part", "value"]
_TILE_KEY = [*_BUCKET_KEY, "tile"]
_PAIR_BATCH_SIZE = 1 << 19


def find_spanning_edges(
    fingerprints_df: DataFrame, max_distance: int, tile_size: int = 2048
) -> DataFrame:
    """Return ``node``/``other`` edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints_df`` must be materialised and unique on ``fingerprint``. Probes and index entries are bucketed
    by bit partition and value. Skewed buckets are split into tiles of about ``tile_size`` probes and ``tile_size``
    entries. Each task verifies all its candidates, but emits only a spanning forest of the matching pairs.
    """
    fingerprints_df = fingerprints_df.select("fingerprint")
    plan = plan_search(fingerprints_df, max_distance)

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for part, is_probe, values, fingerprints in plan.lookups(
                _unsigned_fingerprints(batch)
            ):
                yield {
                    "part": np.full(len(values), part, np.int8),
                    "value": values.view(np.int64),
                    "is_probe": np.full(len(values), is_probe),
                    "fingerprint": fingerprints.view(np.int64),
                }

    buckets_df = map_batches(
        fingerprints_df,
        assign_buckets,
        "part tinyint, value bigint, is_probe boolean, fingerprint bigint",
    )
    tiles_df = (
        _assign_tiles(buckets_df, tile_size)
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "is_probe")
    )
    return map_batches(
        tiles_df,
        lambda batches: (
            _verify_candidates(batch, max_distance)
            for batch in _align_batches_to_tiles(batches)
        ),
        "node bigint, other bigint",
    )


def plan_search(fingerprints_df: DataFrame, max_distance: int) -> SearchPlan:
    """Build a search plan from bit co-occurrence counts and segment histograms. Both statistics have a fixed size."""

    def count_bit_pairs(values: np.ndarray) -> np.ndarray:
        bits = (
            (values[:, None] >> np.arange(FINGERPRINT_BITS, dtype=np.uint64)) & 1
        ).astype(float)
        return np.append(bits.T @ bits, len(values)).astype(np.int64)

    *pair_counts, num_rows = _sum_batch_counts(
        fingerprints_df, count_bit_pairs, FINGERPRINT_BITS * FINGERPRINT_BITS + 1
    ).tolist()
    partitions = group_bits(
        np.reshape(pair_counts, (FINGERPRINT_BITS, FINGERPRINT_BITS)),
        num_rows,
        partition_count(num_rows, max_distance),
    )
    segments = [
        segment
        for partition in partitions
        for segment in split_into_segments(partition)
    ]
    offsets = sizes_to_offsets([1 << len(segment) for segment in segments])

    def count_segment_values(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(extract_bits(values, segment), minlength=1 << len(segment))
                for segment in segments
            ]
        )

    histograms = np.split(
        _sum_batch_counts(fingerprints_df, count_segment_values, offsets[-1]),
        offsets[1:-1],
    )
    return SearchPlan(
        max_distance, partitions, dict(zip(segments, histograms, strict=True))
    )


def _sum_batch_counts(
    fingerprints_df: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``count_fn`` to each batch and sum the resulting arrays of length ``size``."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = sum(
            (count_fn(_unsigned_fingerprints(batch)) for batch in batches),
            np.zeros(size, np.int64),
        )
        yield {"place": np.flatnonzero(counts), "count": counts[counts > 0]}

    subtotals_df = map_batches(
        fingerprints_df, sum_partition, "place int, count bigint"
    )
    table = subtotals_df.groupBy("place").agg(F.sum("count").alias("count")).toArrow()
    totals = np.zeros(size, np.int64)
    totals[table["place"].to_numpy()] = table["count"].to_numpy()
    return totals


def _assign_tiles(buckets_df: DataFrame, tile_size: int) -> DataFrame:
    """Replicate entries across a row of their bucket's grid and probes down a column, so each pair shares one tile."""
    grids_df = buckets_df.groupBy(*_BUCKET_KEY).agg(
        greatest(ceil(count_if(~col("is_probe")) / tile_size), lit(1)).alias("rows"),
        greatest(ceil(count_if("is_probe") / tile_size), lit(1)).alias("columns"),
    )
    skewed_buckets = LookupTable.of(
        grids_df.filter(col("rows") * col("columns") > 1), _BUCKET_KEY
    )
    num_rows = coalesce("rows", lit(1))
    num_columns = coalesce("columns", lit(1))
    row = pmod(xxhash64("fingerprint"), num_rows)
    column = pmod(xxhash64("fingerprint"), num_columns)
    tile_ids = when(
        col("is_probe"), sequence(column, num_rows * num_columns - 1, num_columns)
    ).otherwise(sequence(row * num_columns, (row + 1) * num_columns - 1))
    return skewed_buckets.join_to(buckets_df, "left").select(
        *buckets_df.columns, explode(tile_ids).alias("tile")
    )


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = _tile_starts(combined)[-1]
        pending = [combined.slice(last_tile_start)]
        if last_tile_start:
            yield combined.slice(0, last_tile_start)
    yield from pending


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.array([batch[name].to_numpy() for name in _TILE_KEY])
    return np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))


def _verify_candidates(batch: pa.RecordBatch, max_distance: int) -> Columns:
    """Compare each probe with its tile's entries, and link each fingerprint to the smallest one in its component."""
    values = _unsigned_fingerprints(batch)
    is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
    starts = _tile_starts(batch)
    probes = np.flatnonzero(is_probe)
    tile_idx = np.searchsorted(starts, probes, side="right") - 1
    entry_starts = starts[tile_idx]
    entry_counts = np.add.reduceat(~is_probe, starts, dtype=np.int64)[tile_idx]
    nodes, node_idx = np.unique(values, return_inverse=True)
    roots = np.arange(len(nodes))
    for start, stop in split_by_budget(entry_counts, _PAIR_BATCH_SIZE):
        range_idx, entry_idx = expand_ranges(
            entry_starts[start:stop], entry_counts[start:stop]
        )
        probe_idx = probes[start:stop][range_idx]
        is_match = (
            np.bitwise_count(values[probe_idx] ^ values[entry_idx]) <= max_distance
        )
        roots = union_pairs(
            roots, node_idx[probe_idx[is_match]], node_idx[entry_idx[is_match]]
        )
    return build_star_edges(nodes.view(np.int64), roots)


def _unsigned_fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)
