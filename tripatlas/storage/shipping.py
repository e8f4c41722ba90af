"""Distribute this package to Python workers on nodes where it is not installed."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tripatlas.storage import files
from tripatlas.storage.workspace import generate_output_path

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and distribute it to current and future executors, once per application.

    Skipped if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    path = f"{generate_output_path(spark, 'code')}.zip"
    files.write_note(spark, path, buffer.getvalue())
    sc.addPyFile(files.qualify_path(spark, path))
    _shipped_contexts.add(sc)
