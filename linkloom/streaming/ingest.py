"""Ingestion of the change feed into a landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkloom.functions.changes import defect, is_late, operation, utc_day
from linkloom.sources.schemas import BOOLEAN, CHANGES_SCHEMA, STRING, columns
from linkloom.streaming.job import StreamJob
from linkloom.streaming.tables import PartitionedTable

VALID = "valid"
LANDED_SCHEMA = StructType([*CHANGES_SCHEMA, *columns(is_late=BOOLEAN, status=STRING)])


class ChangeIngest(StreamJob):
    """Stores each change exactly once, even with duplicate or late delivery.

    Valid and quarantined changes share a table and differ by `status`, so one commit covers both.
    The query is stateless: duplicates of a change fall in the same daily partition, so each batch
    is deduplicated against only the partitions it touches.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.landed = PartitionedTable(
            spark,
            f"{folder}/changes",
            LANDED_SCHEMA,
            ["change_id"],
            utc_day("changed_at"),
        )

    def take_batch(self, batch_df: DataFrame, version: int) -> None:
        self.land(batch_df, version)

    def land(self, changes: DataFrame, version: int) -> DataFrame:
        """Append and return the changes that are not in any earlier version."""
        derived_columns = {
            "op": F.when(defect().isNull(), operation()).otherwise(F.col("op")),
            "is_late": is_late(),
            "status": F.coalesce(defect(), F.lit(VALID)),
        }
        return self.landed.add_unseen(changes.withColumns(derived_columns), version)

    def result(self) -> DataFrame:
        """Return the valid changes, with a lowercase `op` and an `is_late` flag."""
        return (
            self.landed.read()
            .where(F.col("status") == VALID)
            .drop("received_at", "status")
        )

    def quarantined(self) -> DataFrame:
        """Return the invalid changes as received, with the rejection reason in `status`."""
        return self.landed.read().where(F.col("status") != VALID)
