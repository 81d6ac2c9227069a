"""A versioned Parquet table with atomic overwrites.

Each version is written to its own directory and becomes visible only once a small commit file
references it. A job can therefore read the table while overwriting it, and a failed write leaves
the previous version intact. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from linkloom.errors import EmptyInputError, SettingsError
from linkloom.plans.tuning import get_int_setting
from linkloom.sources.files import Folder
from linkloom.sources.schemas import create_literal_df
from linkloom.sources.tables import ParquetTable, Table, get_parquet_batch_options

KEEP_VERSIONS_SETTING = "spark.linkloom.keepVersions"


@dataclass(frozen=True)
class VersionedTable(Table):
    """Stores versions in `<path>/data` and their commit files in `<path>/commits`."""

    spark: SparkSession
    path: str
    # Maps each version committed by this instance to its data directory.
    _made: dict[int, str] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def __post_init__(self) -> None:
        if not self.path:
            raise SettingsError("a versioned table needs a path")

    @property
    def location(self) -> str:
        return Folder(self.spark, self.path).uri

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        names = self._commits.names()
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def note(self, version: int) -> dict[str, Any]:
        """Return the custom metadata committed with a version."""
        return self._commit(version)["note"]

    def folders(self, version: int) -> list[str]:
        """Return a version's data directories, relative to the table path."""
        commit = self._commit(version)
        return commit.get("folders", [commit["data"]])

    def read(self, schema: StructType, version: int | None = None) -> DataFrame:
        """Read one version of the table, by default the latest."""
        version = self._latest() if version is None else version
        return self.read_folders(schema, self.folders(version))

    def read_all(self, schema: StructType) -> DataFrame:
        """Read the union of all versions. Intended for append-only tables."""
        return self.read_folders(
            schema, [self._commit(v)["data"] for v in self.versions()]
        )

    def read_folders(self, schema: StructType, folders: list[str]) -> DataFrame:
        if not folders:
            return create_literal_df(self.spark, [], schema).limit(0)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths).select(schema.names)

    def check_columns(self, schema: StructType) -> None:
        data_dir = self._commit(self._latest())["data"]
        ParquetTable(self.spark, f"{self.path}/{data_dir}").check_columns(schema)

    def replace(self, df: DataFrame, batch_size: int | None = None) -> None:
        self.commit(df, max(self.versions(), default=-1) + 1, batch_size=batch_size)

    def commit(
        self,
        df: DataFrame,
        version: int,
        metadata: dict[str, Any] | None = None,
        batch_size: int | None = None,
    ) -> None:
        """Store the rows as a version that does not exist yet."""
        data_dir = self._write(
            df.write.options(**get_parquet_batch_options(batch_size)), version
        )
        self._confirm(version, data_dir, note=metadata or {})

    def commit_parts(
        self, df: DataFrame, version: int, retained_dirs: list[str]
    ) -> None:
        """Commit `df` partitioned by `part`, along with `retained_dirs` from earlier versions."""
        data_dir = self._write(df.write.partitionBy("part"), version)
        names = Folder(self.spark, f"{self.path}/{data_dir}").names()
        new_dirs = [
            f"{data_dir}/{name}" for name in sorted(names) if name.startswith("part=")
        ]
        self._confirm(version, data_dir, note={}, folders=retained_dirs + new_dirs)

    def retire_old_versions(self) -> None:
        """Delete expired versions committed by this run, if the session sets a retention limit.

        At least two versions are retained, because a replayed batch reads the previous version.
        """
        versions_to_keep = get_int_setting(self.spark, KEEP_VERSIONS_SETTING, 0)
        if not versions_to_keep:
            return
        oldest_retained = self.versions()[-max(2, versions_to_keep) :][0]
        referenced_dirs = set(self.folders(oldest_retained))
        owned_dirs = tuple(self._made.values())
        for version in (
            v for v in self.versions() if v < oldest_retained and v in self._made
        ):
            unused = [
                folder
                for folder in self.folders(version)
                if folder not in referenced_dirs
            ]
            Folder(self.spark, f"{self.path}/commits/{version}.json").delete()
            for folder in unused:
                if folder.startswith(owned_dirs):
                    Folder(self.spark, f"{self.path}/{folder}").delete()

    @cached_property
    def _commits(self) -> Folder:
        return Folder(self.spark, f"{self.path}/commits")

    def _latest(self) -> int:
        if not (versions := self.versions()):
            raise EmptyInputError(f"nothing has been committed to {self.location}")
        return versions[-1]

    def _write(self, writer: DataFrameWriter, version: int) -> str:
        data_dir = f"data/{version}-{uuid.uuid4().hex}"
        writer.parquet(f"{self.path}/{data_dir}")
        return data_dir

    def _confirm(self, version: int, data_dir: str, **details: Any) -> None:
        self._commits.create_text(
            f"{version}.json", json.dumps({"data": data_dir, **details})
        )
        self._made[version] = data_dir

    def _commit(self, version: int) -> dict[str, Any]:
        return json.loads(self._commits.read_text(f"{version}.json"))
