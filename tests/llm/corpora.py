"""Small test corpora. All texts, names, addresses and credentials are synthetic."""

import os
import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

# Names that may collide with an operator's internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "score",
    "spans",
    "count",
    "length",
    "digest",
    "fingerprint",
    "label",
    "batch",
    "a.b",
)

_SYLLABLES = "ka ri mo ten sul ba ne vo lin da pe ru sha mi to gal en or wu zi".split()


def generate_text(seed, num_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\v\f\r"),
    (4, "one"),
    (5, "Two  words"),
    (6, "ÉTÉ é 日本語 😀👍🏽 a b c\x1cd \x00 İ ß ΟΔΟΣ <|endoftext|> it's  \n\n 12345 "),
    (7, generate_text(7)),
    (7, generate_text(7)),
    (8, generate_text(8)),
    (8, generate_text(80)),
    (None, generate_text(9)),
    (None, None),
    (-(2**63), generate_text(10)),
    (2**63 - 1, generate_text(10)),
    (11, generate_text(11, 200_000)),
    (12, "x" * 30_000),
]


def make_documents_df(spark, rows, num_partitions=3):
    """Build a documents DataFrame that includes all of ``CONFLICTING_COLUMNS``."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def read_table_rows(data_dir, table="documents", columns=("doc_id", "text")):
    rows = pq.read_table(
        os.path.join(data_dir, f"{table}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def write_documents_dir(spark, path, rows):
    """Write the rows to ``documents.parquet`` under ``path`` and return the directory path."""
    make_documents_df(spark, rows).write.parquet(str(path / "documents.parquet"))
    return str(path)


def query_table_rows(statement, data_dir, table):
    """Run a DuckDB statement against one table in a data directory and return the rows."""
    with duckdb.connect() as connection:
        connection.register(
            table, pq.read_table(os.path.join(data_dir, f"{table}.parquet"))
        )
        return connection.sql(statement).fetchall()
