"""Tests for fuse filters, snapshots and exact deduplication, including checks against reference SQL."""

import numpy as np
import pytest

from tests.comparison import assert_rows
from tests.counters import collect_stage_metrics
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    write_documents_dir,
    make_documents_df,
    generate_text,
    query_table_rows,
    read_table_rows,
)
from tripatlas.llm import queries
from tripatlas.llm.exact_dedup import (
    deduplicate_batch,
    drop_exact_duplicates,
    exact_duplicates,
)
from tripatlas.llm.fuse_filter import FuseFilter
from tripatlas.llm.snapshots import ContentStore, Snapshot


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys, absent_keys = np.split(
        np.random.default_rng(size).integers(
            2**64, size=size + 200_000, dtype=np.uint64
        ),
        [size],
    )
    fuse_filter = FuseFilter.of(np.tile(keys, 2))
    assert fuse_filter.contains(keys).all()
    assert fuse_filter.contains(absent_keys).sum() < 15
    assert len(fuse_filter.slots) < 1.2 * size + 500


def test_dedup_matches_sql_on_realistic_edge_case_and_skewed_data(
    spark, tiny_dir, tmp_path, configure
):
    configure("spark.tripatlas.hotKeyRows", 20)
    duplicates = [(1000 + n, "the same" + " " * (n % 4) + "text") for n in range(120)]
    data_dir = write_documents_dir(
        spark,
        tmp_path,
        read_table_rows(tiny_dir)
        + EDGE_CASE_ROWS
        + duplicates
        + [(2000, "the sametext")],
    )
    assert_rows(
        queries.exact_copies(spark, data_dir),
        query_table_rows(queries.EXACT_COPIES_SQL, data_dir, "documents"),
    )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(5, "a b"), (4, "ab"), (6, "a\nb"), (7, "c"), (7, "c"), (7, "d")]
    rows += [(None, "c"), (None, "e"), (9, None), (8, "")]
    expected = [(5, "a b"), (7, "c"), (7, "d"), (None, "e"), (8, "")]
    assert_rows(
        drop_exact_duplicates(make_documents_df(spark, rows), batches=3),
        [(*row, *CONFLICTING_COLUMNS) for row in expected],
    )


def test_deduplicates_new_batch_against_previous_snapshots(spark, tmp_path):
    previous_path = str(tmp_path / "monday's crawl")
    current_path = str(tmp_path / "tuesday")
    deduplicate_batch(
        make_documents_df(spark, [(1, "old news"), (2, "other")]), previous_path
    )
    batch_df = make_documents_df(spark, [(3, "oldnews"), (4, "fresh"), (5, "fre sh")])
    result_df = deduplicate_batch(
        batch_df, current_path, [Snapshot.open(spark, previous_path)]
    )
    assert_rows(
        result_df.drop("text_sha256"),
        [(3, 1, 2, False), (4, 5, 2, False), (5, 5, 2, True)],
    )
    with pytest.raises(FileExistsError):
        deduplicate_batch(batch_df, previous_path)
    with pytest.raises(FileNotFoundError):
        Snapshot.open(spark, str(tmp_path))


def test_snapshot_matching_excludes_hash_collisions_and_uses_bucketed_scans(
    spark, tmp_path, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)

    def create_snapshot(name, rows):
        return Snapshot.seal(
            spark.createDataFrame(rows, "digest binary, content binary, n int"),
            str(tmp_path / name),
        )

    existing = create_snapshot("known", [(b"1", b"same", 1), (b"2", b"this", 2)])
    incoming = create_snapshot(
        "incoming", [(b"1", b"same", 3), (b"2", b"that", 4), (b"3", b"new", 5)]
    )
    assert_rows(existing.screen(incoming), [(b"1",), (b"2",)])
    matches_df = existing.matches(incoming)
    assert (
        matches_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Bucketed: true")
        == 2
    )
    assert_rows(matches_df, [(b"1", (1,), (3,))])


def test_content_store_matching_excludes_hash_collisions(spark, tmp_path):
    def create_snapshot(name, rows):
        entries_df = spark.createDataFrame(rows, "digest binary, content binary, n int")
        store = ContentStore.write(entries_df, str(tmp_path / f"{name}'s contents"))
        return Snapshot.seal(store.rows, str(tmp_path / name), store)

    # Use fake digests to force a hash collision.
    existing = create_snapshot("known", [(b"2", b"this", 2), (b"1", b"same", 1)])
    incoming = create_snapshot(
        "incoming", [(b"1", b"same", 3), (b"2", b"that", 4), (b"3", b"new", 5)]
    )
    assert_rows(existing.matches(incoming), [(b"1", (1,), (3,))])


def test_texts_rejected_by_all_filters_are_not_shuffled(spark, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(n, generate_text(n % 290, 4_000)) for n in range(300)]
    data_dir = write_documents_dir(spark, tmp_path, rows)
    expected = query_table_rows(queries.EXACT_COPIES_SQL, data_dir, "documents")
    stages = collect_stage_metrics(
        spark, lambda: assert_rows(queries.exact_copies(spark, data_dir), expected)
    )
    assert (
        sum(stage.shuffleWriteBytes() for stage in stages)
        < sum(len(text) for _, text in rows) / 5
    )


@pytest.mark.parametrize("batches", [1, 3])
def test_groups_nulls_blanks_and_duplicates_regardless_of_batch_count(spark, batches):
    rows = [
        (1, None),
        (2, ""),
        (3, " "),
        (None, None),
        (7, "c"),
        (7, "c"),
        (7, "d"),
        (8, "d"),
        (None, "e"),
    ]
    expected_blank = [
        (1, 3, 4, False),
        (2, 3, 4, False),
        (3, 3, 4, True),
        (None, 3, 4, False),
    ]
    expected_nonblank = [
        (7, 7, 2, True),
        (7, 7, 2, False),
        (7, 7, 2, True),
        (8, 7, 2, False),
        (None, None, 1, True),
    ]
    result_df = exact_duplicates(make_documents_df(spark, rows), batches)
    assert result_df.sparkSession is spark
    assert_rows(result_df.drop("text_sha256"), expected_blank + expected_nonblank)


def test_exact_duplicates_handles_empty_input(spark):
    assert exact_duplicates(make_documents_df(spark, [])).collect() == []
