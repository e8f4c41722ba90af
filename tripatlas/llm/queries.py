"""Queries that run each operator on a full table in a data directory and return easily audited columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    try_element_at,
)

from tripatlas.llm import identifiers, secret_scan
from tripatlas.llm.byte_bpe import ByteVocabulary, encode_documents
from tripatlas.llm.exact_dedup import exact_duplicates
from tripatlas.llm.html_text import extract_pages
from tripatlas.llm.packing import chunk_documents, pack_chunks
from tripatlas.llm.personal_data import find_personal_data
from tripatlas.llm.simhash import find_near_duplicates
from tripatlas.llm.spans import Rule, format_spans
from tripatlas.llm.token_files import read_token_files, write_token_files
from tripatlas.llm.tokenizing import vocabulary_path
from tripatlas.llm.top_k import BitSlicedIndex
from tripatlas.llm.toxicity import ToxicityModel
from tripatlas.storage.workspace import generate_output_path

SEQUENCE_TOKENS = 2048
TOXICITY_THRESHOLD = 0.7

# DuckDB reference queries for `exact_copies` and `nearest_vectors`.
EXACT_COPIES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS size,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER best AS keep_id, count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best = 1 AS kept, text_sha256
FROM normalised
WINDOW best AS (PARTITION BY text_sha256 ORDER BY size DESC, doc_id NULLS LAST)
"""
NEAREST_VECTORS_SQL = """
WITH quantised AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.vector, other.vector)::BIGINT AS score
    FROM quantised AS asked JOIN quantised AS other ON asked.vec_id <> other.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def scan_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report secrets per document: match counts by rule, a digest of the rule-matched spans, and all spans."""
    return _span_report(
        secret_scan.find_secrets(read_table(spark, sf_dir, "documents")),
        secret_scan.RULES,
    )


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return summarize_packed_sequences(read_table(spark, sf_dir, "documents"))


def scan_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report PII per document: identifier counts by kind, a digest of the identifier spans, and all spans."""
    return _span_report(
        find_personal_data(read_table(spark, sf_dir, "documents")), identifiers.RULES
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five neighbours by quantised inner product for every fiftieth vector, excluding itself."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return BitSlicedIndex.build(vectors, scale=256).search(
        vectors.filter(col("vec_id") % 50 == 0), k=5
    )


def export_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as bit-packed token files, then read back each document's position and checksum."""
    path = generate_output_path(spark, "token-files")
    write_token_files(
        read_table(spark, sf_dir, "documents"),
        path,
        vocabulary_path("byte_bpe_50k.json"),
        end_id=2,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and whether the document is retained."""
    return exact_duplicates(read_table(spark, sf_dir, "documents"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its connected component (Hamming distance <= 3)."""
    groups = find_near_duplicates(
        read_table(spark, sf_dir, "documents"), shingle_words=3, max_distance=3
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the one-third holdout set."""
    docs = read_table(spark, sf_dir, "documents")
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return (
        train_toxicity_model(docs, sf_dir)
        .score(docs)
        .select("doc_id", _is_holdout().alias("held_out"), "score", predicted)
    )


def extract_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_pages(read_table(spark, sf_dir, "pages")).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def encode_and_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE ids and decoded text, with token and character counts."""
    vocabulary = ByteVocabulary.from_ranks(
        vocabulary_path("byte_bpe_multi_50k.tiktoken")
    )
    return encode_documents(
        read_table(spark, sf_dir, "documents"), vocabulary, decode=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        coalesce(try_element_at("ends", lit(-1)), lit(0))
        .cast("bigint")
        .alias("n_chars"),
    )


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def train_toxicity_model(docs: DataFrame, sf_dir: str) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using the labels in ``sf_dir``, excluding holdout labels."""
    return ToxicityModel.train(
        docs, read_table(docs.sparkSession, sf_dir, "labels").filter(~_is_holdout())
    )


def summarize_packed_sequences(docs: DataFrame) -> DataFrame:
    """Chunk and pack the documents, replacing each chunk's token ids with a checksum."""
    chunks = chunk_documents(
        docs, vocabulary_path("word_bpe_49k.json"), SEQUENCE_TOKENS, end_id=0
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _is_holdout() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def _span_report(spans_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return spans_df.select(
        "doc_id",
        *(
            size(filter_spans(rule.kind)).cast("bigint").alias(f"n_{rule.kind}")
            for rule in rules
        ),
        sha2(format_spans(filter_spans(*(rule.kind for rule in rules))), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )
