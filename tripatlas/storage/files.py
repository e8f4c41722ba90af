"""File and directory utilities built on the Hadoop FileSystem API, so they support any path Spark can write to."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

# Matches Spark and Hadoop job output: part files, partition directories, markers and checksums.
_JOB_OUTPUT = re.compile(r"part-.*|\w+=.*|_.*|\..*\.crc")
_GLOB = re.compile(r"[*?\[{\\]")
_OUTGOING = "outgoing"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def find(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in every process."""
    return _locate(spark, path)[1].toString()


def ensure_directory(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def read_parquet_directories(
    spark: SparkSession, schema: str, folders: Sequence[str], **options: str
) -> DataFrame:
    """Read the given Parquet directories, or return an empty DataFrame if there are none."""
    if not folders:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).options(**options).parquet(*folders)


def read_text_file(spark: SparkSession, path: str) -> str:
    """Return the text of a file written by ``write_note``."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, content: str | bytes = "") -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    temp_path = f"{path}.{generate_unique_name('draft')}"
    fs, hadoop_path = _locate(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(
            bytearray(content.encode() if isinstance(content, str) else content)
        )
    finally:
        stream.close()
    _rename(spark, temp_path, path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it when the context exits."""
    path = f"{parent}/{generate_unique_name(label)}"
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def publishing(spark: SparkSession, path: str, *, replace: bool) -> Iterator[str]:
    """Yield a directory to write to. On successful exit, ``path`` contains exactly that output.

    Raises ``FileExistsError`` if ``path`` exists and ``replace`` is not set. Existing output stays readable while
    its replacement is staged, and survives a failure. See ``swap_directory`` for how it is backed up afterwards.
    """
    _recover_swap(spark, path)
    if not exists(spark, path):
        yield path
        return
    if not replace:
        raise FileExistsError(f"{path} already exists; ask for it to be replaced")
    _require_job_output(spark, path)
    staging_dir = _get_hidden_path(spark, path, generate_unique_name("draft"))
    yield staging_dir
    swap_directory(spark, staging_dir, path)


def swap_directory(spark: SparkSession, draft: str, path: str) -> None:
    """Move the completed staging directory ``draft`` to ``path``.

    Existing output is never deleted. It is backed up in the sibling directory ``_aside`` as
    ``_<name>.replaced-<time>-<id>``, so a bad rebuild can be rolled back. The swap is not atomic: if it is interrupted
    between renames, ``resolve_readable_path`` still finds the previous directory and the next writer restores it.
    """
    _recover_swap(spark, path)
    if exists(spark, path):
        _rename(spark, path, _get_hidden_path(spark, path, _OUTGOING))
    _rename(spark, draft, path)
    _recover_swap(spark, path)


def resolve_readable_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or the location of its previous contents if an incomplete swap has left it missing."""
    if (
        not _GLOB.search(path)
        and not exists(spark, path)
        and exists(spark, outgoing_dir := _get_hidden_path(spark, path, _OUTGOING))
    ):
        return outgoing_dir
    return path


def get_base_directory(spark: SparkSession, path: str) -> str:
    """Return the deepest directory containing everything ``path`` matches, without the URI scheme or authority."""
    fs, hadoop_path = _locate(spark, path)
    while _GLOB.search(hadoop_path.toUri().getPath()) or fs.isFile(hadoop_path):
        hadoop_path = hadoop_path.getParent()
    return hadoop_path.toUri().getPath().rstrip("/") + "/"


def generate_unique_name(label: str) -> str:
    return f"{label}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def _recover_swap(spark: SparkSession, path: str) -> None:
    """Complete a pending swap if the new directory is in place; otherwise roll it back."""
    if exists(spark, outgoing_dir := _get_hidden_path(spark, path, _OUTGOING)):
        _rename(
            spark,
            outgoing_dir,
            (
                _get_hidden_path(spark, path, generate_unique_name("replaced"))
                if exists(spark, path)
                else path
            ),
        )


def _require_job_output(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _locate(spark, path)
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        if not _JOB_OUTPUT.fullmatch(name):
            raise FileExistsError(
                f"{path} holds {name}, which is not job output; refusing to replace it"
            )


def _get_hidden_path(spark: SparkSession, path: str, role: str) -> str:
    """Return a path in the sibling ``_aside`` directory that Spark readers skip, even when globbing the parent."""
    _, hadoop_path = _locate(spark, path)
    parent = hadoop_path.getParent().toString().rstrip("/")
    return f"{parent}/_aside/_{hadoop_path.getName()}.{role}"


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _locate(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(_locate(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)
