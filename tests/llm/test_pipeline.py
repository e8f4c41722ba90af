"""End-to-end pipeline tests on a corpus seeded with a synthetic test case for each stage."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_documents_dir,
    generate_text,
    read_table_rows,
)
from tripatlas.llm.queries import read_table


def write_labeled_data_dir(spark, tiny_dir, path, rows):
    read_table(spark, tiny_dir, "labels").filter("doc_id > 20").write.parquet(
        str(path / "labels.parquet")
    )
    return write_documents_dir(spark, path, rows)


def test_each_stage_processes_previous_stage_output(spark, tiny_dir, tmp_path):
    long_text = generate_text(1, 3000)
    seeded_texts = {
        1000: f"{generate_text(2)} you worthless idiot, you pathetic moron",
        1001: generate_text(3),
        1002: generate_text(3).replace(" ", " \n"),
        1003: long_text,
        1004: f"{long_text} more",
        1005: f"{generate_text(4)} someone@example.com",
    }
    rows = read_table_rows(tiny_dir)[21:] + EDGE_CASE_ROWS + list(seeded_texts.items())
    data_dir = write_labeled_data_dir(spark, tiny_dir, tmp_path, rows)
    docs = read_table(spark, data_dir, "documents")
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(spark, docs, data_dir)
        assert result_df.dtypes == docs.dtypes
        result_df.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(
            dict(
                docs.filter("doc_id BETWEEN 1000 AND 1005")
                .select("doc_id", "text")
                .collect()
            )
        )
    assert [set(seeded_texts) - set(output) for output in stage_outputs] == [
        {1000},
        {1000, 1001},
        *[{1000, 1001, 1004}] * 2,
    ]
    assert stage_outputs[-1] == {
        1002: seeded_texts[1002],
        1003: long_text,
        1005: f"{generate_text(4)} [email]",
    }
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir).filter("piece = 0")
    assert Counter(packed_df.select("doc_id").collect()) == Counter(
        docs.select("doc_id").collect()
    )


def test_masking_recomputes_n_chars(spark, tiny_dir):
    docs = spark.createDataFrame(
        [(1, "at 10.20.30.40", 14), (2, None, None)],
        "doc_id long, text string, n_chars long",
    )
    masked_df = corpus_pipeline.mask_personal_data(spark, docs, tiny_dir)
    assert sorted(masked_df.collect()) == [(1, "at [ip]", 7), (2, None, None)]


def test_pipeline_handles_empty_corpus(spark, tiny_dir, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_labeled_data_dir(spark, tiny_dir, tmp_path, [])
        ).collect()
        == []
    )
