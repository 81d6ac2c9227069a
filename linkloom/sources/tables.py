"""Table abstractions that jobs read and overwrite. All row I/O runs on the executors."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkloom.errors import SettingsError, VerificationError
from linkloom.plans.lineage import attach_observation
from linkloom.plans.tuning import bulk_settings
from linkloom.sources.files import Folder
from linkloom.sources.ranges import KeyProfile, KeyRange, profile_key
from linkloom.sources.schemas import conform_to_schema

log = logging.getLogger(__name__)

FILES_PER_BATCH = 1_000


class Table(ABC):
    """Base class for tables, independent of the storage backend."""

    # True if every read puts load on an external system, so jobs should read the table only once.
    is_remote = False

    @property
    @abstractmethod
    def location(self) -> str:
        """Unique identifier of the table, used in messages and to compare tables."""

    @abstractmethod
    def read(self, schema: StructType) -> DataFrame:
        """Read the table with exactly the columns in `schema`."""

    @abstractmethod
    def replace(self, df: DataFrame, batch_size: int | None = None) -> None:
        """Overwrite the table with `df`. Each task writes `batch_size` rows at a time."""

    def check_columns(self, schema: StructType) -> None:
        """Raise an error if the table is missing any column in `schema`."""
        self.read(schema)

    def count(self, schema: StructType) -> int:
        return self.read(schema).count()

    def key_profile(self, schema: StructType, key: str) -> KeyProfile:
        return profile_key(self.read(schema), key)

    def read_ranges(
        self, schema: StructType, key: str, ranges: Sequence[KeyRange]
    ) -> DataFrame:
        """Read the rows in the given key ranges, including duplicates.

        Spark already splits files across tasks, so all ranges are pushed down into a single scan.
        One scan per range would read the full table each time, unless it were sorted by the key.
        """
        return self.read(schema).where(
            reduce(or_, [key_range.holds(key) for key_range in ranges])
        )


@dataclass(frozen=True)
class ParquetTable(Table):
    """A plain Parquet file or directory. Unlike `VersionedTable`, overwrites are not atomic."""

    spark: SparkSession
    path: str
    partitioned_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.path:
            raise SettingsError("a Parquet table needs a path")

    @property
    def location(self) -> str:
        return Folder(self.spark, self.path).uri

    def read(self, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def replace(self, df: DataFrame, batch_size: int | None = None) -> None:
        # Overwrite mode clears the directory, so guard against a mistyped path first.
        folder = Folder(self.spark, self.path)
        if folder.count("[^_.]*") > folder.count("{part-*.parquet,[^_.]*=*}"):
            raise SettingsError(f"{self.location} holds more than a Parquet table")
        writer = df.write.mode("overwrite").options(
            **get_parquet_batch_options(batch_size)
        )
        writer.parquet(self.path, partitionBy=list(self.partitioned_by) or None)

    def check_columns(self, schema: StructType) -> None:
        # Check explicitly: the Parquet reader fills missing columns with nulls instead of failing.
        stored_columns = {
            name.lower() for name in self.spark.read.parquet(self.path).columns
        }
        missing = [name for name in schema.names if name not in stored_columns]
        if missing:
            raise SettingsError(
                f"{self.location} lacks the columns {', '.join(missing)}"
            )

    def partition(self, column: str, value: object) -> ParquetTable:
        """Return a partition as a table that can be overwritten on its own, even with no rows."""
        return ParquetTable(self.spark, f"{self.path}/{column}={value}")

    def stream(
        self, schema: StructType, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Read existing and newly arriving files as a stream, oldest file first."""
        if files_per_batch < 1:
            raise SettingsError(
                f"a batch needs at least one file, not {files_per_batch}"
            )
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        # The file stream source accepts a single file only if its path is a glob pattern.
        parent, _, name = self.location.rpartition("/")
        return reader.parquet(f"{parent}/{{{name}}}")


@dataclass(frozen=True)
class CatalogTable(Table):
    """A table or view registered in the session catalog."""

    spark: SparkSession
    name: str

    def __post_init__(self) -> None:
        if not self.name:
            raise SettingsError("a catalog table needs a name")

    @property
    def location(self) -> str:
        parts = self.name.split(".")
        namespace = [
            self.spark.catalog.currentCatalog(),
            self.spark.catalog.currentDatabase(),
        ]
        return "table:" + ".".join(namespace[: max(0, 3 - len(parts))] + parts).lower()

    def read(self, schema: StructType) -> DataFrame:
        return conform_to_schema(self.spark.table(self.name), schema)

    def replace(self, df: DataFrame, batch_size: int | None = None) -> None:
        df.write.mode("overwrite").options(
            **get_parquet_batch_options(batch_size)
        ).saveAsTable(self.name)


def get_parquet_batch_options(batch_size: int | None) -> dict[str, int]:
    """Return writer options that flush each batch as a row group, to avoid small files."""
    return {"parquet.block.row.count.limit": batch_size} if batch_size else {}


def validate_tables(**tables: Table | None) -> None:
    """Raise `SettingsError` if a table is not set or two table locations overlap."""
    for role, table in tables.items():
        if table is None:
            raise SettingsError(f"the {role} table is not set")
    locations = {role: table.location + "/" for role, table in tables.items()}
    for (role, location), (other_role, other_location) in combinations(
        locations.items(), 2
    ):
        if location.startswith(other_location) or other_location.startswith(location):
            raise SettingsError(
                f"the {role} and {other_role} tables overlap at {location}"
            )


def publish(
    df: DataFrame, table: Table, schema: StructType, batch_size: int | None = None
) -> int:
    """Overwrite `table` with `df` conformed to `schema`, then verify and return the row count."""
    df, observation = attach_observation(
        conform_to_schema(df, schema), rows=F.count("*")
    )
    with bulk_settings(df.sparkSession):
        table.replace(df, batch_size)
    stored_count = table.count(schema)
    verify_count(table.location, stored_count, observation.get["rows"])
    log.info("stored %d rows in %s", stored_count, table.location)
    return stored_count


def verify_count(label: str, actual: int, expected: int) -> None:
    """Raise `VerificationError` if the counts differ, meaning rows were lost or duplicated."""
    if actual != expected:
        raise VerificationError(f"{label}: found {actual} rows, expected {expected}")
