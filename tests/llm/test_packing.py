"""Test that packing assigns each chunk exactly once, leaves no gaps, and uses a near-optimal number of sequences."""

import math
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, spark_partition_id, when
from tokenizers import Tokenizer

from tests.brute_force import group_values
from tests.comparison import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_documents_dir,
    make_documents_df,
    read_table_rows,
)
from tripatlas.llm import queries
from tripatlas.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tripatlas.llm.packing_plan import plan_sequences, solve_relaxation
from tripatlas.llm.tokenizing import TOKEN_ID_DTYPE, vocabulary_path


def count_sequences(packed_rows, capacity):
    sequences = group_values(
        packed_rows, lambda row: row.sequence_id, lambda row: (row.offset, row.length)
    )
    for chunks in sequences.values():
        offsets, lengths = zip(*sorted(chunks), strict=True)
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]]
        assert sum(lengths) <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**11]), min_size=1, max_size=24)
)
@settings(max_examples=30, deadline=None)
def test_plan_satisfies_demand_exactly(counts):
    planned_counts = [0] * (len(counts) + 1)
    for configuration, count in plan_sequences(np.array([0, *counts])).items():
        assert (
            0 < sum(length * copies for length, copies in configuration) <= len(counts)
        )
        for length, copies in configuration:
            planned_counts[length] += count * copies
    assert planned_counts == [0, *counts]


def test_linear_program_solves_best_fit_decreasing_worst_case():
    demand = np.zeros(2049, np.int64)
    demand[[1034, 532, 522, 492]] = 600, 600, 600, 1200
    # Best fit alone needs 1,100 sequences.
    assert sum(plan_sequences(demand).values()) <= 901


def test_linear_program_is_used_when_no_sequence_can_be_nearly_full():
    demand = np.zeros(2049, np.int64)
    demand[[1040, 560, 520, 450]] = 600, 600, 600, 1200
    # No sequence holds more than 2,020 tokens, and best fit alone needs 1,050 sequences.
    assert sum(plan_sequences(demand).values()) <= 901


def test_lp_relaxation_and_rounded_plan_are_close_to_lower_bound():
    lengths = (
        np.random.default_rng(1).lognormal(6.3, 1, 200_000).astype(np.int64) % 2048 + 1
    )
    demand = np.bincount(lengths, minlength=2049)
    relaxation = solve_relaxation(demand)
    assert sum(relaxation.uses.values()) <= 1.01 * relaxation.lower_bound
    assert (
        relaxation.lower_bound
        <= sum(plan_sequences(demand).values())
        <= 1.001 * relaxation.lower_bound
    )


def test_chunks_and_packs_realistic_and_edge_case_documents(spark, tiny_dir, tmp_path):
    rows, expected = (
        read_table_rows(tiny_dir)
        + EDGE_CASE_ROWS
        + [(20, "a " * 2047), (21, "a " * 2048)],
        [],
    )
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_ID_DTYPE,
        )
        chunks = np.split(token_ids, range(2048, len(token_ids), 2048))
        expected += [
            (doc_id, n, n * 2048, len(chunk), zlib.crc32(chunk))
            for n, chunk in enumerate(chunks)
        ]
    packed_df = queries.pack_documents(
        spark, write_documents_dir(spark, tmp_path, rows)
    )
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        count_sequences(packed_df.collect(), 2048)
        <= math.ceil(sum(row[3] for row in expected) / 2048) + 1
    )


def test_skewed_chunk_lengths_are_ranked_across_multiple_tasks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    chunks_df = spark.range(9000).select(
        "id", when(col("id") % 3 == 0, 4).otherwise(3).alias("length")
    )
    packed_df = pack_chunks(
        chunks_df.withColumn("offset", lit("clash")), 10
    ).withColumn("task", spark_partition_id())
    rows = packed_df.collect()
    assert count_sequences(rows, 10) <= 3001
    assert np.bincount([row.task for row in rows]).max() < 2500


def test_assembled_sequences_preserve_chunk_token_ids(spark):
    chunks_df = chunk_documents(
        make_documents_df(spark, EDGE_CASE_ROWS[:12]),
        vocabulary_path("word_bpe_49k.json"),
        32,
        end_id=0,
    )
    extracted_chunks = [
        (
            chunk.doc_id,
            chunk.piece,
            sequence.ids[chunk.offset * 4 : (chunk.offset + chunk.length) * 4],
        )
        for sequence in assemble_sequences(pack_chunks(chunks_df, 32)).collect()
        for chunk in sequence.pieces
    ]
    assert_rows(chunks_df.select("doc_id", "piece", "ids"), extracted_chunks)


def test_packing_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        queries.summarize_packed_sequences(make_documents_df(spark, [])).collect() == []
    )
    with pytest.raises(ValueError, match="3 pieces have no length"):
        pack_chunks(
            spark.createDataFrame([(0,), (None,), (11,), (10,)], "length int"), 10
        )
