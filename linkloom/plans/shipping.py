"""Distribute the library to the Python workers on the executors."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from linkloom.plans.lineage import new_work_folder
from linkloom.sources.files import Folder

ARCHIVE = "linkloom-code.zip"
# Spark rejects a second archive with the same name, so sessions in different threads must not race.
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors through the shared folder, once per application."""
    with _shipping_lock:
        _ship_if_missing(spark)


def _ship_if_missing(spark: SparkSession) -> None:
    package = Path(__file__).resolve().parents[1]
    sc = spark.sparkContext
    # If the package is not a directory, it came from an archive already shipped by `--py-files`.
    if not package.is_dir() or any(name.endswith(ARCHIVE) for name in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(package.parent)), module.read_bytes()
            )
    folder = Folder(spark, new_work_folder(spark, "code"))
    folder.create_bytes(ARCHIVE, buffer.getvalue())
    sc.addPyFile(f"{folder.uri}/{ARCHIVE}")
