"""Read and write a corpus as bit-packed files of token ids, sorted by ascending ``doc_id``.

Each task attempt writes a uniquely named file. The ``manifest`` table, which Spark commits last, lists only the
files from successful attempts, so orphaned files from lost executors are never read.
"""

import re
import uuid
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from tokenizers import Tokenizer

from tripatlas.llm.batches import (
    SLICE_BYTES,
    Columns,
    binary_array,
    split_by_budget,
    map_batches,
    slice_text_batches,
)
from tripatlas.llm.bit_packing import PackedReader, PackedWriter, bits_needed
from tripatlas.llm.documents import select_texts
from tripatlas.llm.tokenizing import TOKEN_ID_DTYPE, encode_texts, read_tokenizer_json
from tripatlas.session import get_shuffle_partitions
from tripatlas.storage import files
from tripatlas.storage.workspace import materialize

_SHARDS_SCHEMA = "shard int, file string, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_ids bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each row's full text, append ``end_id`` and write the token ids to a new directory.

    Null or empty texts produce only ``end_id``. Null document ids sort first, rows with the same id are all
    written, ordered by text hash, and empty input produces an empty manifest. The text is range-partitioned by
    id in a single shuffle, and each non-empty partition becomes one file.
    """
    spark = docs.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    definition = read_tokenizer_json(tokenizer_path)
    bit_width = bits_needed(
        max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    )
    directory = files.qualify_path(spark, path)
    files.ensure_directory(spark, directory)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slices = slice_text_batches(batches)
        if (first_batch := next(slices, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"part-{shard_id:06d}-{uuid.uuid4().hex}.bits"
        file_system, base_path = _resolve_file_system(directory)
        with file_system.open_output_stream(f"{base_path}/{file_name}") as stream:
            writer = PackedWriter(stream, bit_width)
            for batch in chain([first_batch], slices):
                writer.append(
                    batch["doc_id"],
                    encode_texts(definition, batch["text"].to_pylist(), end_id),
                )
            writer.finish()
        yield {
            "shard": [shard_id],
            "file": [file_name],
            "first_doc_id": first_batch["doc_id"][:1],
            "last_doc_id": batch["doc_id"][-1:],
            "n_documents": [writer.n_documents],
            "n_ids": [writer.n_ids],
        }

    sort_keys = [col("doc_id"), xxhash64("text")]
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = materialize(map_batches(sorted_docs, write_shard, _SHARDS_SCHEMA))
    # The unpartitioned window is safe because there is only one row per file.
    start_offset = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
    shards.withColumn("start", start_offset).write.parquet(f"{directory}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file, with its document id range and its global token offset as ``start``."""
    return spark.read.schema(f"{_SHARDS_SCHEMA}, start bigint").parquet(
        f"{path}/manifest"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids`` (uint32 bytes)."""
    shards = read_manifest(spark, path).repartition(get_shuffle_partitions(spark))
    return _read_shards(shards, files.qualify_path(spark, path), None)


def read_document(spark: SparkSession, path: str, doc_id: int) -> DataFrame:
    """Return the ``read_token_files`` rows for ``doc_id``, reading only the files and blocks that contain them."""
    in_range = (coalesce("first_doc_id", lit(doc_id)) <= doc_id) & (
        col("last_doc_id") >= doc_id
    )
    return _read_shards(
        read_manifest(spark, path).filter(in_range),
        files.qualify_path(spark, path),
        doc_id,
    )


def _read_shards(shards: DataFrame, directory: str, doc_id: int | None) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        file_system, base_path = _resolve_file_system(directory)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{base_path}/{shard['file']}") as stream:
                reader = PackedReader(stream)
                for start_row, stop_row in _matching_row_ranges(reader, doc_id):
                    offsets = reader.bounds[start_row : stop_row + 1]
                    yield {
                        "doc_id": reader.doc_ids[start_row:stop_row],
                        "start": shard["start"] + offsets[:-1],
                        "n_tokens": offsets[1:] - offsets[:-1],
                        "ids": binary_array(
                            reader.read(offsets[0], offsets[-1]),
                            (offsets - offsets[0]) * TOKEN_ID_DTYPE.itemsize,
                        ),
                    }

    return map_batches(
        shards.select("file", "start"), read_partition, _DOCUMENTS_SCHEMA
    )


def _matching_row_ranges(
    reader: PackedReader, doc_id: int | None
) -> Iterator[tuple[int, int]]:
    if doc_id is None:
        return split_by_budget(reader.bounds[1:] - reader.bounds[:-1], SLICE_BYTES)
    return (
        (row, row + 1)
        for row in pc.indices_nonzero(pc.equal(reader.doc_ids, doc_id)).to_pylist()
    )


def _resolve_file_system(directory: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-qualified directory to an Arrow file system and path."""
    if directory.startswith("file:"):
        return fs.LocalFileSystem(), directory.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", directory))
