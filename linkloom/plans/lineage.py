"""Truncate lineage in a way that survives executor loss.

All data is written to the shared folder configured in `spark.checkpoint.dir`: as a checkpoint
(`materialize`) for iteration state, or as Parquet (`materialize_to_parquet`) for link tables.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from linkloom.errors import SettingsError
from linkloom.plans.tuning import bulk_settings, session_settings
from linkloom.session import is_local_mode
from linkloom.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Upstream shuffle files are unused after truncation, but would remain until garbage collection.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Checkpoint path of each DataFrame returned by `materialize`.
_checkpoints: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Folders created by `materialize_to_parquet` in this thread's innermost `scratch_space`.
_scratch_folders: ContextVar[list[Folder] | None] = ContextVar("scratch", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not is_local_mode(spark):
            raise SettingsError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="linkloom-")
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/linkloom-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, preserving its partitions."""
    get_shared_folder(rows.sparkSession)
    with bulk_settings(rows.sparkSession), session_settings(
        rows.sparkSession, FREE_SHUFFLES
    ):
        # The setting applies only to DataFrames defined while it is in effect.
        checkpointed = rows.select("*").checkpoint()
    _checkpoints[checkpointed] = (
        checkpointed._jdf.logicalPlan().rdd().getCheckpointFile().get()
    )
    return checkpointed


def delete_checkpoints(*dfs: DataFrame) -> None:
    """Delete only the checkpoints that `materialize` created for these DataFrames.

    Neither they nor any unevaluated DataFrame derived from them can be read afterwards.
    """
    for df in dfs:
        if (path := _checkpoints.pop(df, None)) is not None:
            Folder(df.sparkSession, path).delete()


def attach_observation(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to be computed during the next action on the DataFrame."""
    observation = Observation()
    aggs = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *aggs), observation


def measure(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and compute the given aggregate metrics in the same pass."""
    rows, observation = attach_observation(rows, **metrics)
    return materialize(rows), observation.get


def tally(rows: DataFrame, /, **metrics: Column) -> dict[str, Any]:
    """Compute the given aggregate metrics in a single pass without a shuffle."""
    rows, observation = attach_observation(rows, **metrics)
    rows.select().write.format("noop").mode("append").save()
    return observation.get


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to a new Parquet folder and read it back.

    Compared with a checkpoint, ID columns take a tenth of the space and read three times as fast.

    Loops that self-join their state also need this. A checkpoint inherits the size estimate of its
    plan, and a self-join squares that estimate on every iteration until planning stalls.
    """
    path = new_work_folder(rows.sparkSession, "step")
    if (folders := _scratch_folders.get()) is not None:
        folders.append(Folder(rows.sparkSession, path))
    with bulk_settings(rows.sparkSession), session_settings(
        rows.sparkSession, FREE_SHUFFLES
    ):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_space() -> Iterator[None]:
    """On exit, delete only the folders that `materialize_to_parquet` created in this context.

    This bounds the disk usage of a long loop or a stream. Any result that must outlive the context
    has to be published, or checkpointed with `materialize`, before it exits.
    """
    folders: list[Folder] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            folder.delete()
