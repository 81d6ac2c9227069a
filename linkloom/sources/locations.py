"""Resolve table locations and allocate workspaces for new tables."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from linkloom.plans.lineage import new_work_folder
from linkloom.sources.database import Database, DatabaseTable
from linkloom.sources.files import Folder
from linkloom.sources.tables import CatalogTable, ParquetTable, Table
from linkloom.sources.text_files import TextFolder
from linkloom.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

REPORT_FILE = "report.json"


def open_table(spark: SparkSession, location: str) -> Table:
    """Open `table:NAME`, `database:NAME`, `versioned:PATH`, `text:PATH`, or a Parquet path."""
    scheme, _, name = location.partition(":")
    if scheme == "table":
        return CatalogTable(spark, name)
    if scheme == "database":
        return DatabaseTable(spark, Database.from_environment(), name)
    if scheme == "versioned":
        return VersionedTable(spark, name)
    if scheme == "text":
        return TextFolder(spark, name)
    return ParquetTable(spark, location)


class Workspace:
    """A new working directory on the cluster's shared storage for a single run's tables."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self.spark = spark
        self.folder = new_work_folder(spark, purpose)

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.folder}/{name}")

    def versioned(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/{name}")

    def store_report(self, report: Mapping[str, Any]) -> None:
        """Write the run report as JSON alongside the run's tables."""
        Folder(self.spark, self.folder).create_text(
            REPORT_FILE, json.dumps(report, indent=2)
        )
        log.info("the report is in %s/%s", self.folder, REPORT_FILE)
