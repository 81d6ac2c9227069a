"""Page outages, maintained incrementally from the fetch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.fetches import FETCH_ORDER, outages
from linkloom.plans.lineage import materialize_to_parquet
from linkloom.plans.skew import lookup
from linkloom.plans.tuning import get_state_partitions
from linkloom.sources.schemas import BIGINT, INT, TIMESTAMP, columns
from linkloom.streaming.job import StreamJob
from linkloom.streaming.tables import PartitionedTable, UpsertTable, hash_bucket

VISITS_SCHEMA = columns(
    fetch_id=BIGINT, page_id=BIGINT, fetched_at=TIMESTAMP, http_status=INT
)
OUTAGES_SCHEMA = columns(
    page_id=BIGINT,
    first_fetch_id=BIGINT,
    started_at=TIMESTAMP,
    failed_fetches=BIGINT,
    recovered_at=TIMESTAMP,
)
OUTAGE_KEYS = ["page_id", "first_fetch_id"]


class PageOutages(StreamJob):
    """Tracks runs of consecutive failed fetches per page, allowing arbitrarily late data.

    A late fetch can open, extend, split or close an outage. The job therefore stores fetches
    bucketed by page and recomputes a page's outages from the earliest one a batch could affect.
    An outage that no longer exists is kept as a tombstone (`failed_fetches` = 0) and excluded from
    the result.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        bucket = hash_bucket(
            self.fixed_number("parts", lambda: get_state_partitions(spark)), "page_id"
        )
        self.visits = PartitionedTable(
            spark, f"{folder}/fetches", VISITS_SCHEMA, ["fetch_id"], bucket
        )
        self.outages = UpsertTable(
            spark, f"{folder}/outages", OUTAGES_SCHEMA, OUTAGE_KEYS, bucket
        )

    def prepare(self, fetches: DataFrame) -> DataFrame:
        return fetches.select(VISITS_SCHEMA.names)

    def take_batch(self, batch_df: DataFrame, version: int) -> None:
        new_fetches = self.visits.add_unseen(batch_df, version)
        sort_key = F.struct(*FETCH_ORDER)
        min_since = F.min("since").alias("since")
        earliest_fetches = materialize_to_parquet(
            new_fetches.withColumn("since", sort_key).groupBy("page_id").agg(min_since)
        )
        affected_outages = materialize_to_parquet(
            lookup(
                self.outages.matching(earliest_fetches, ["page_id"], version),
                earliest_fetches,
                "page_id",
            )
            .where("recovered_at IS NULL OR recovered_at >= since.fetched_at")
            .drop("since")
        )
        outage_starts = affected_outages.select(
            "page_id", F.struct("started_at", "first_fetch_id")
        )
        recompute_from = (
            earliest_fetches.union(outage_starts).groupBy("page_id").agg(min_since)
        )
        history = self.visits.matching(earliest_fetches, ["page_id"], version + 1)
        recomputed = materialize_to_parquet(
            outages(
                lookup(history, recompute_from, "page_id").where(
                    sort_key >= F.col("since")
                )
            )
        )
        tombstones = affected_outages.join(recomputed, OUTAGE_KEYS, "anti").withColumn(
            "failed_fetches", F.lit(0)
        )
        self.outages.add(recomputed.unionByName(tombstones), version)

    def result(self) -> DataFrame:
        """Return one row per outage. `recovered_at` is null while the page is still down."""
        return self.outages.read().where("failed_fetches > 0")
