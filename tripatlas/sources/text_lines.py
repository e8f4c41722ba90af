"""Read text files into a DataFrame of lines and write them back.

Reads and writes are parallelized for files of any size. ``write_lines`` stores a file as chunks under
``file=<name>/from_line=<n>/part-*``, and the readers in this module treat those chunks as one logical file.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lag,
    lit,
    raise_error,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    substr,
    substring_index,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from tripatlas.functions.columns import row_index_in_partition, integer_divide
from tripatlas.scaling.joins import LookupTable
from tripatlas.schema import LINE_ID_COLUMNS
from tripatlas.session import LINES_PER_CHUNK, clone_session, get_shuffle_partitions
from tripatlas.storage import files

_CHUNK_PATH_PATTERN = r"/file=([^/]*)/from_line=(\d+)/[^/]*$"
_FILE_SYSTEM_PREFIX_PATTERN = "^[^/]*:(//[^/]*)?"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_MAX_PARTITION_NUM_KEY = "spark.sql.files.maxPartitionNum"


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob as ``file_path`` and ``line_text`` rows. Supports LF and CRLF line endings."""
    raw_df = spark.read.text(
        files.resolve_readable_path(spark, path), lineSep="\n", recursiveFileLookup=True
    )
    # Trimming decodes the whole line, so only trim lines that end in a carriage return.
    line_text = (
        r"if(endswith(value, '\r'), trim(TRAILING '\r' FROM value), value) AS line_text"
    )
    return raw_df.selectExpr("_metadata.file_path", line_text)


def scan_splits(spark: SparkSession, path: str) -> DataFrame:
    """Extend ``scan_text`` with ``split_start``, ``place`` (index in the split) and ``opens_file`` (first-line flag)."""
    # Setting the open cost to the max partition size gives each split its own partition and keeps split boundaries
    # stable across passes, regardless of executor count. A scan uses the config of the session that created it.
    scan_session = clone_session(
        spark,
        {
            _OPEN_COST_KEY: spark.conf.get(_MAX_PARTITION_BYTES_KEY),
            _MAX_PARTITION_NUM_KEY: str(2**31 - 1),
        },
    )
    split_start = col("_metadata.file_block_start").alias("split_start")
    indexed_df = scan_text(scan_session, path).select(
        "*", split_start, row_index_in_partition().alias("place")
    )
    is_first_chunk = col("file_path").contains("/from_line=1/") | ~col(
        "file_path"
    ).contains("/from_line=")
    is_first_line = (col("place") == 0) & (col("split_start") == 0) & is_first_chunk
    # Rebind to the caller's session: a union uses the session of its left input.
    rebound_df = (
        spark.sql("SELECT '', '', 0L, 0L LIMIT 0")
        .toDF(*indexed_df.columns)
        .union(indexed_df)
    )
    return rebound_df.withColumn("opens_file", is_first_line)


def file_id() -> Column:
    """Return a hash of ``file_path`` that is the same for all chunks of a file."""
    return xxhash64(substring_index("file_path", "/from_line=", 1)).alias("file_id")


def read_lines(
    spark: SparkSession, path: str, *, root: str | None = None, headers: bool = False
) -> DataFrame:
    """Extend ``scan_text`` with ``file_name``, a 1-based ``line_no`` and, if ``headers`` is set, ``is_header``.

    ``file_name`` is the path relative to ``root``, so ``jan/trips.csv`` and ``feb/trips.csv`` remain distinct.
    ``root`` defaults to ``path`` if that is a directory, otherwise to the directory containing the file or glob.

    A task cannot know how many lines precede its input split, so a first pass collects per-split line counts
    and header hashes. Joining this metadata back numbers the lines without shuffling or sorting them.
    """
    base_dir = files.get_base_directory(spark, files.resolve_readable_path(spark, path))
    root = files.get_base_directory(spark, root) if root else base_dir
    if not base_dir.startswith(root):
        raise ValueError(f"{path} does not lie under {root}")
    lines = scan_splits(spark, path).withColumn(
        "split_id", xxhash64("file_path", "split_start")
    )
    split_lookup = LookupTable.of(_compute_split_metadata(lines, root), ["split_id"])
    line_no = when(col("place") < col("count"), col("first_line_no") + col("place"))
    is_header = xxhash64("line_text").eqNullSafe(col("header_hash")).alias("is_header")
    return (
        split_lookup.join_to(lines, "left", sizes=split_lookup.rows)
        .withColumn(
            "line_no",
            line_no.otherwise(
                raise_error("the input files changed while they were read")
            ),
        )
        .select(
            "file_path",
            *LINE_ID_COLUMNS,
            "line_text",
            *([is_header] if headers else []),
        )
    )


def flag_file_headers(lines: DataFrame, path: str) -> DataFrame:
    """Add ``is_header`` to lines read from ``path``, true where a line equals the first line of its file.

    Headers are found in a separate parallel scan that requires no parsing or shuffle.
    """
    first_lines = scan_splits(lines.sparkSession, path).filter("opens_file")
    headers = first_lines.select(file_id(), col("line_text").alias("header"))
    return _compare_to_headers(lines.select("*", file_id()), headers, "file_id").drop(
        "file_id"
    )


def flag_headers(lines: DataFrame) -> DataFrame:
    """Add ``is_header`` to numbered lines if it is missing, true where a line equals line 1 of its file."""
    if "is_header" in lines.columns:
        return lines
    headers = lines.filter(col("line_no") == 1).select(
        "file_name", col("line_text").alias("header")
    )
    return _compare_to_headers(lines, headers, "file_name")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write numbered lines as text files in a new directory, filling gaps in the numbering with empty lines."""
    spark = lines.sparkSession
    chunk_size = LINES_PER_CHUNK.get(spark)
    partition_cols = ("file", "from_line")
    chunked_df = lines.select(
        url_encode("file_name").alias("file"),
        (integer_divide(col("line_no") - 1, chunk_size) * chunk_size + 1).alias(
            "from_line"
        ),
        "line_no",
        "line_text",
    ).repartition(get_shuffle_partitions(spark), *partition_cols)
    prev_line_no = lag("line_no").over(
        Window.partitionBy(*partition_cols).orderBy("line_no")
    )
    gap = col("line_no") - coalesce(prev_line_no + 1, col("from_line"))
    (
        chunked_df.withColumn(
            "value", concat(repeat(lit("\n"), gap.cast("int")), "line_text")
        )
        .sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "value")
        .write.option("maxRecordsPerFile", 0)
        .partitionBy(*partition_cols)
        .text(path)
    )


def _compare_to_headers(
    lines: DataFrame, headers: DataFrame, join_key: str
) -> DataFrame:
    joined_df = LookupTable.of(headers, [join_key]).join_to(lines, "left")
    return joined_df.select(
        *lines.columns, col("line_text").eqNullSafe(col("header")).alias("is_header")
    )


def _compute_split_metadata(lines: DataFrame, root: str) -> DataFrame:
    """Return one row per input split with its file name, line count, header hash and first line number."""
    splits = lines.groupBy("split_id", "file_path", "split_start").agg(
        count("*").alias("count"),
        F.max(when(col("opens_file"), xxhash64("line_text"))).alias("header_hash"),
    )
    # A chunk's file name is encoded three times: by write_lines, as a partition directory and as a URI.
    chunk_file_name = url_decode(
        _percent_decode(
            _percent_decode(regexp_extract("file_path", _CHUNK_PATH_PATTERN, 1))
        )
    )
    relative_path = substr(
        _percent_decode(regexp_replace("file_path", _FILE_SYSTEM_PREFIX_PATTERN, "")),
        lit(len(root) + 1),
    )
    from_line = coalesce(
        regexp_extract("file_path", _CHUNK_PATH_PATTERN, 2).try_cast("bigint"), lit(1)
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    return splits.select(
        "split_id",
        when(col("file_path").rlike(_CHUNK_PATH_PATTERN), chunk_file_name)
        .otherwise(relative_path)
        .alias("file_name"),
        "count",
        F.max("header_hash").over(Window.partitionBy(file_id())).alias("header_hash"),
        (from_line + cumulative_count - col("count")).alias("first_line_no"),
    )


def _percent_decode(text: Column) -> Column:
    """Decode percent-encoded text, preserving plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
