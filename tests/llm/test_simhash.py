"""Tests for SimHash fingerprints, pigeonhole search and connected components against brute-force references."""

import re
from itertools import product

import numpy as np
import pytest
import xxhash

from tests.brute_force import group_values
from tests.comparison import assert_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    write_documents_dir,
    make_documents_df,
    generate_text,
    read_table_rows,
)
from tripatlas.llm import queries
from tripatlas.llm.components import connected_components
from tripatlas.llm.hamming_links import find_spanning_edges
from tripatlas.llm.pigeonhole import (
    SearchPlan,
    allocate_thresholds,
    extract_bits,
    group_bits,
    partition_count,
    split_into_segments,
)
from tripatlas.llm.simhash import drop_near_duplicates, find_near_duplicates


def reference_fingerprint(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def find_near_pairs(fingerprints, max_distance):
    return fingerprints[
        np.argwhere(
            np.bitwise_count(
                fingerprints.view(np.uint64)[:, None] ^ fingerprints.view(np.uint64)
            )
            <= max_distance
        )
    ]


def clustered_fingerprints():
    """Generate random fingerprints, near-duplicates of some of them, and a skewed group sharing its low 40 bits."""
    rng = np.random.default_rng(5)
    uniform = rng.integers(2**64, size=300, dtype=np.uint64)
    flip_masks = np.bitwise_xor.reduce(
        np.uint64(1) << rng.integers(64, size=(3, 600), dtype=np.uint64)
    )
    skewed = rng.integers(2**24, size=1500, dtype=np.uint64) << 40
    return np.unique(
        np.concatenate([uniform, rng.choice(uniform[:100], 600) ^ flip_masks, skewed])
    )


def test_thresholds_minimize_cost_under_sum_constraint():
    costs = np.random.default_rng(0).random((3, 5, 40))
    thresholds = allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 3 - 3 + 1).all()
    for query in range(40):
        total_costs = [
            costs[range(3), allocation, query].sum()
            for allocation in product(range(5), repeat=3)
            if sum(allocation) == 4
        ]
        assert costs[range(3), thresholds[:, query] + 1, query].sum() == pytest.approx(
            min(total_costs)
        )


def test_partitions_group_correlated_bits_and_widen_with_dataset_size():
    rng = np.random.default_rng(1)
    bits = np.tile(rng.random((2000, 4)) < 0.5, 16) ^ (rng.random((2000, 64)) < 0.2)
    partitions = group_bits(bits.T.astype(int) @ bits, 2000, 4)
    assert sorted(map(sorted, partitions)) == [
        list(range(first_bit, 64, 4)) for first_bit in range(4)
    ]
    assert [partition_count(size, 3) for size in (10**5, 3 * 10**7, 10**9)] == [4, 3, 2]


@pytest.mark.parametrize("parts", [2, 3, 4])
def test_probes_find_all_near_pairs_for_any_partition_count(parts):
    fingerprints = clustered_fingerprints()
    partitions = [tuple(bits.tolist()) for bits in np.array_split(np.arange(64), parts)]
    segments = [
        segment
        for partition in partitions
        for segment in split_into_segments(partition)
    ]
    plan = SearchPlan(
        3,
        partitions,
        {
            s: np.bincount(extract_bits(fingerprints, s), minlength=1 << len(s))
            for s in segments
        },
    )
    buckets = {False: {}, True: {}}
    for partition_id, is_probe, keys, source_fingerprints in plan.lookups(fingerprints):
        for key, fingerprint in zip(
            keys.tolist(), source_fingerprints.tolist(), strict=True
        ):
            buckets[is_probe].setdefault(fingerprint, set()).add((partition_id, key))
    assert all(
        buckets[True][left] & buckets[False][right]
        for left, right in find_near_pairs(fingerprints, 3).tolist()
    )
    if parts == 4:
        assert (plan.thresholds(fingerprints[fingerprints << 24 == 0])[:2] == -1).all()


@pytest.mark.parametrize(
    ("distance", "tile_side"), [(0, 2048), (3, 2048), (3, 7), (6, 50)]
)
def test_spanning_edges_yield_same_components_as_near_pairs(
    spark, configure, distance, tile_side
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 700)
    fingerprints = clustered_fingerprints().view(np.int64)
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints.tolist()], "fingerprint bigint"
    ).coalesce(2)
    edges = find_spanning_edges(fingerprints_df, distance, tile_side).collect()
    actual, expected = (
        reference_components(fingerprints.tolist(), pairs)
        for pairs in (edges, find_near_pairs(fingerprints, distance).tolist())
    )
    assert set(actual.values()) == set(expected.values())


@pytest.mark.parametrize("links_per_task", [25, 1000])
def test_connected_components_of_path_and_star_graphs(spark, configure, links_per_task):
    configure("spark.tripatlas.hotKeyRows", 40)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(-1, -n) for n in range(2, 300)]
        + [(500, 501), (501, 500)]
    )
    rows = connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint"), links_per_task
    ).collect()
    components = group_values(rows, lambda row: row.root, lambda row: row.node).values()
    assert sorted(map(sorted, components)) == [
        list(range(-299, 0)),
        list(range(61)),
        [500, 501],
    ]


def test_near_duplicates_match_reference_on_real_edge_case_and_edited_documents(
    spark, tiny_dir, tmp_path, configure
):
    configure("spark.tripatlas.hotKeyRows", 10)
    edited_rows = [
        (1000 + n, f"{generate_text(1, 400)} {generate_text(n // 2, 3)}")
        for n in range(100)
    ]
    rows = read_table_rows(tiny_dir) + EDGE_CASE_ROWS + edited_rows
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = np.array(
        [fingerprint for _, fingerprint in doc_fingerprints], np.uint64
    )
    components = reference_components(
        fingerprints.tolist(), find_near_pairs(fingerprints, 3).tolist()
    )

    def get_min_doc_id(fingerprint):
        return min(
            (
                doc_id
                for doc_id, other in doc_fingerprints
                if other in components[fingerprint] and doc_id is not None
            ),
            default=None,
        )

    expected = [
        (doc_id, f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    ]
    assert_rows(
        queries.near_copies(spark, write_documents_dir(spark, tmp_path, rows)), expected
    )


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    retained_rows = [
        (2, generate_text(1, 3000)),
        (4, generate_text(2)),
        (4, generate_text(3)),
        (None, generate_text(4)),
        (6, None),
    ]
    duplicate_rows = [
        (3, f"{generate_text(1, 3000)} more"),
        (None, generate_text(2).upper()),
        (4, generate_text(2)),
        (7, " "),
    ]
    assert_rows(
        drop_near_duplicates(make_documents_df(spark, duplicate_rows + retained_rows)),
        [(*row, *CONFLICTING_COLUMNS) for row in retained_rows],
    )


def test_empty_input_has_no_near_duplicates(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
