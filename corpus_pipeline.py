"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last preserve the
input columns. Handling of nulls, duplicates and empty tables follows each stage's underlying operator.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tripatlas.llm.exact_dedup import drop_exact_duplicates
from tripatlas.llm.personal_data import sanitise_documents
from tripatlas.llm.queries import (
    TOXICITY_THRESHOLD,
    read_table,
    summarize_packed_sequences,
    train_toxicity_model,
)
from tripatlas.llm.simhash import drop_near_duplicates
from tripatlas.session import get_or_create_session
from tripatlas.sources.tables import write_table
from tripatlas.storage.workspace import generate_output_path, step_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the documents and the labels in ``sf_dir``, then drop the documents it flags."""
    return train_toxicity_model(docs, sf_dir).drop_toxic(docs, TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Null and blank texts count as duplicates of each other."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ID, per connected component of near-duplicates (SimHash distance <= 3)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute any integer ``n_chars`` column. All rows are kept, and null texts stay null."""
    masked_df = sanitise_documents(docs)
    if dict(docs.dtypes).get("n_chars") not in ("int", "bigint"):
        return masked_df
    return masked_df.withColumn("n_chars", coalesce(length("text"), "n_chars"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a training sequence and offset. An empty text yields only the end token."""
    return summarize_packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's output as Parquet.

    Write the cleaned ``documents`` and their ``layout`` to the new directory ``target``, and return the layout.
    """
    target = target or generate_output_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, mask_stage, pack_stage = (stage for _, stage in STAGES)
    with step_tables(spark) as steps:
        for stage in filter_stages:
            docs = steps.save(stage(spark, docs, sf_dir))
        docs = write_table(mask_stage(spark, docs, sf_dir), f"{target}/documents")
    return write_table(pack_stage(spark, docs, sf_dir), f"{target}/layout")


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "target",
        help="new folder for the cleaned documents and their layout in sequences",
    )
    options = parser.parse_args()
    run(get_or_create_session(), options.source, options.target)
