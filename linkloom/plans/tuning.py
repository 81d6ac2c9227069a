"""Spark tuning helpers and temporary session configuration overrides."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from linkloom.session import is_local_mode

PARTITIONS_SETTING = "spark.linkloom.partitions"
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 8_000_000
# Three times Spark's default, which has to allow for size estimates based on compressed files.
MEASURED_BROADCAST_LIMIT = "30m"

# Settings for scans of links or pages, where every task sees high-cardinality keys.
BULK_SETTINGS = {
    # Lets identical stages share one generated class, which is compiled and warmed up only once.
    "spark.sql.codegen.useIdInClassName": "false",
    # The small first-level hash map would overflow immediately and only add a probe per row.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # With this many keys, collect_list falls back to sort-based aggregation and would sort twice.
    "spark.sql.execution.useObjectHashAggregateExec": "false",
    # Links compress so well that a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": 256 * 1024,
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply the settings temporarily, restoring the previous values on exit.

    Settings are session-scoped, so threads that run jobs concurrently should each use their own
    `spark.newSession()`.
    """
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_int_setting(spark: SparkSession, name: str, default: int) -> int:
    """Return an integer linkloom setting from the session, or `default` if it is unset."""
    return int(spark.conf.get(name, None) or default)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes (the session's, if set); negative means disabled."""
    size = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
        or MEASURED_BROADCAST_LIMIT
    )
    size = size.strip().lower().removesuffix("b")
    exponent = "kmgtp".find(size[-1]) + 1
    return int(size[:-1] if exponent else size) * 1024**exponent


def choose_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Choose a partition count that uses all cores, caps task size and avoids tiny partitions."""
    num_cores = spark.sparkContext.defaultParallelism
    task_waves = math.ceil(num_rows / (MAX_ROWS_PER_TASK * num_cores))
    default_partitions = max(
        2, min(task_waves * num_cores, num_rows // MIN_ROWS_PER_TASK)
    )
    return get_int_setting(spark, PARTITIONS_SETTING, default_partitions)


def get_state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions for a streaming query.

    Each partition opens its own state stores, so local mode is capped at one per core.
    """
    if is_local_mode(spark):
        return min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    return get_shuffle_partitions(spark)


def bulk_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply the `BULK_SETTINGS` that the session has not set explicitly."""
    unset_names = [name for name in BULK_SETTINGS if spark.conf.get(name, None) is None]
    return session_settings(spark, {name: BULK_SETTINGS[name] for name in unset_names})


def fixed_partitioning(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily configure the session to keep the same hash partitioning across iterations.

    A checkpoint preserves its partitioning only if it was taken with adaptive execution disabled.
    Preserving it lets each iteration join the materialized graph without shuffling it.
    """
    return session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": num_partitions,
            "spark.sql.adaptive.enabled": "false",
            # Avoids reshuffling rows partitioned by page when page is only part of the join key.
            "spark.sql.requireAllClusterKeysForCoPartition": "false",
            # There are no filters to infer across iterations, and looking for them slows planning.
            "spark.sql.constraintPropagation.enabled": "false",
        },
    )
