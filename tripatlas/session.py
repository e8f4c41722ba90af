"""SparkSession setup for the CLI, and library-specific session settings."""

from collections.abc import Mapping
from contextlib import suppress
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A size limit configurable with ``--conf`` or ``spark.conf.set``. It affects query plans, not results."""

    name: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Broadcast threshold for lookup tables, compared with their size after materialization.
BROADCAST_BYTES = Setting("spark.tripatlas.broadcastBytes", 128 << 20)
# A key with more rows than this is hot, and its rows are split across tasks.
HOT_KEY_ROWS = Setting("spark.tripatlas.hotKeyRows", 50_000)
# Number of lines per chunk of a text file. Each chunk is written by a single task.
LINES_PER_CHUNK = Setting("spark.tripatlas.linesPerPiece", 100_000)
# Maximum number of edges in an hourly zone graph for it to be solved within a single task.
LINKS_PER_TASK = Setting("spark.tripatlas.linksPerTask", 1 << 20)

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_or_create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName("tripatlas").config(
        map={**_SESSION_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Copy the config of ``spark`` to a new session and apply ``settings``, without affecting the original."""
    cloned = spark.newSession()
    inherited_conf = cloned.conf.getAll
    for name, value in spark.conf.getAll.items():
        if inherited_conf.get(name) != value:
            # getOrCreate on an existing session can leave it with core configs, which have no effect and cannot be set.
            with suppress(AnalysisException):
                cloned.conf.set(name, value)
    for name, value in settings.items():
        cloned.conf.set(name, value)
    return cloned


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
