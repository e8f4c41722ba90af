"""Versioned storage for tables whose updates read their own previous contents."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tripatlas.storage import files

_COMMIT_MARKER = "_COMMITTED"


@dataclass(frozen=True)
class Version:
    """A set of Parquet tables committed together, with the commit metadata in ``notes``."""

    spark: SparkSession
    path: str
    notes: Mapping[str, Any]

    def table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")


class VersionedStore:
    """A single-writer store of ``version-<n>`` directories.

    A version becomes visible once its commit marker exists. The marker is written last, so an interrupted update
    leaves the previous version current. Versions are immutable and never deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def current(self) -> Version | None:
        marker_paths = files.find(self.spark, f"{self.path}/version-*/{_COMMIT_MARKER}")
        if not marker_paths:
            return None
        metadata = json.loads(files.read_text_file(self.spark, marker_paths[-1]))
        return Version(
            self.spark, marker_paths[-1].removesuffix(f"/{_COMMIT_MARKER}"), metadata
        )

    def require_current(self) -> Version:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"nothing is stored in {self.path} yet")
        return version

    def commit(
        self,
        base_version: Version | None,
        tables: Mapping[str, DataFrame],
        **metadata: Any,
    ) -> Version:
        """Commit a new version on top of ``base_version``. Fail if another job has committed since then."""
        version_dirs = files.find(self.spark, f"{self.path}/version-*")
        version_number = (
            int(version_dirs[-1].rsplit("-", 1)[1]) + 1 if version_dirs else 1
        )
        path = f"{self.path}/version-{version_number:08d}"
        for name, df in tables.items():
            df.write.parquet(f"{path}/{name}")
        if self.current() != base_version:
            raise RuntimeError(
                f"{self.path} was updated by another job; run this update again"
            )
        files.write_note(self.spark, f"{path}/{_COMMIT_MARKER}", json.dumps(metadata))
        return self.current()
