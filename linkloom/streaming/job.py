"""Base class for streaming jobs: storage location, query lifecycle and access to results."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkloom.errors import SettingsError
from linkloom.plans.lineage import scratch_space
from linkloom.plans.tuning import session_settings, get_state_partitions
from linkloom.sources.files import Folder


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `folder`.

    Restarting a job with the same `folder` resumes it without data loss or duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        if not folder:
            raise SettingsError("a streaming job needs a folder")
        self.spark = spark
        self.folder = folder

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Return the single stream to process in micro-batches."""
        (stream,) = streams
        return stream

    @abstractmethod
    def take_batch(self, batch_df: DataFrame, version: int) -> None:
        """Apply a micro-batch to the job's tables as `version`, numbered from 1.

        Must be idempotent, because the last batch may be replayed after a restart.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output committed so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with the trigger interval `every`, such as '1 minute'.

        Without an interval, process only the data available now.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_space():
                self.take_batch(batch_df, batch_id + 1)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        shuffle_conf = {
            "spark.sql.shuffle.partitions": get_state_partitions(self.spark)
        }
        with session_settings(self.spark, shuffle_conf):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def run(self, *streams: DataFrame, every: str | None = None) -> DataFrame:
        """Start the job, wait for it to terminate, and return its result."""
        query = self.start(*streams, every=every)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def fixed_number(self, name: str, default_factory: Callable[[], int]) -> int:
        """Return an integer setting that is computed on the first run and fixed for later runs."""
        layout = Folder(self.spark, f"{self.folder}/layout")
        if name not in layout.names():
            layout.create_text(name, str(default_factory()))
        return int(layout.read_text(name))
