"""Jobs that maintain the link table, in-link counts and ranks from the change feed.

These jobs accept out-of-order and arbitrarily late changes. The queries are stateless: the stored
table holds the latest change for each pair, and keeps a removed pair as a tombstone (`copies` = 0)
so that an older addition cannot restore it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators.changes import CHANGE_ORDER, deciding_changes
from linkloom.operators.links import (
    ENDPOINT_COLUMNS,
    count_links_by_pair,
    inlink_counts,
)
from linkloom.operators.matrix import LinkMatrix
from linkloom.operators.pagerank import rank_graph
from linkloom.plans.lineage import materialize_to_parquet
from linkloom.plans.tuning import choose_num_partitions
from linkloom.sources.schemas import BIGINT, BOOLEAN, RANKS_SCHEMA, TIMESTAMP, columns
from linkloom.sources.versioned import VersionedTable
from linkloom.streaming.job import StreamJob
from linkloom.streaming.tables import UpsertTable, hash_bucket

PAIRS_SCHEMA = columns(
    from_page=BIGINT,
    to_page=BIGINT,
    copies=BIGINT,
    change_id=BIGINT,
    changed_at=TIMESTAMP,
)
INLINK_COUNTS_SCHEMA = columns(
    page_id=BIGINT, sources_before=BIGINT, sources_now=BIGINT, changed=BOOLEAN
)


class LiveLinks(StreamJob):
    """Maintains the current links. The table is seeded from `links`, which is not reread on resume."""

    def __init__(self, spark: SparkSession, folder: str, links: DataFrame) -> None:
        super().__init__(spark, folder)
        self.parts = self.fixed_number(
            "parts", lambda: choose_num_partitions(spark, links.count())
        )
        self.pairs = UpsertTable(
            spark,
            f"{folder}/links",
            PAIRS_SCHEMA,
            ENDPOINT_COLUMNS,
            hash_bucket(self.parts, *ENDPOINT_COLUMNS),
        )
        null_change_columns = {name: F.lit(None) for name in CHANGE_ORDER}
        self.pairs.add(
            count_links_by_pair(links).withColumns(null_change_columns), version=0
        )

    def take_batch(self, batch_df: DataFrame, version: int) -> None:
        self.follow_up(self.merge(batch_df, version), version)

    def result(self) -> DataFrame:
        """Return one row per linked pair, with its latest change, if any."""
        return (
            self.pairs.read()
            .where("copies > 0")
            .select(
                *ENDPOINT_COLUMNS,
                F.col("change_id").alias("last_change_id"),
                F.col("changed_at").alias("last_changed_at"),
            )
        )

    def merge(self, changes: DataFrame, version: int) -> DataFrame:
        """Upsert and return the changes that are newer than the stored rows.

        Changes are compared with the snapshot before `version`, so a batch replayed after a restart
        returns the same rows. `was_linked` indicates whether the pair was linked in that snapshot.
        """
        latest_changes = materialize_to_parquet(deciding_changes(changes))
        existing_pairs = self.pairs.matching(
            latest_changes, ENDPOINT_COLUMNS, version
        ).select(
            *ENDPOINT_COLUMNS,
            (F.col("copies") > 0).alias("was_linked"),
            F.struct(*CHANGE_ORDER).alias("known"),
        )
        is_newer = F.col("known").isNull() | (F.struct(*CHANGE_ORDER) > F.col("known"))
        updates = materialize_to_parquet(
            latest_changes.join(existing_pairs, ENDPOINT_COLUMNS, "left")
            .where(is_newer)
            .drop("known")
        )
        self.pairs.add(updates, version)
        return updates.fillna(False, ["was_linked"])

    def follow_up(self, merged_changes: DataFrame, version: int) -> None:
        """Update downstream tables to `version`. Must be idempotent, as batches may be replayed."""


class LiveInlinkCounts(LiveLinks):
    """Counts the distinct pages linking to each page, as a proxy for rank between runs."""

    def __init__(self, spark: SparkSession, folder: str, links: DataFrame) -> None:
        super().__init__(spark, folder, links)
        bucket = hash_bucket(self.parts, "page_id")
        self.counts = UpsertTable(
            spark, f"{folder}/counts", INLINK_COUNTS_SCHEMA, ["page_id"], bucket
        )
        initial_counts = inlink_counts(self.pairs.read(before=1))
        initial_counts = initial_counts.select(
            "page_id", "in_links", "in_links", F.lit(False)
        )
        self.counts.add(initial_counts.toDF(*INLINK_COUNTS_SCHEMA.names), version=0)

    def result(self) -> DataFrame:
        """Return the initial and current count for each page targeted by a change."""
        return self.counts.read().where("changed").drop("changed")

    def follow_up(self, merged_changes: DataFrame, version: int) -> None:
        delta = F.sum(F.col("copies") - F.col("was_linked").cast("long")).alias("gain")
        deltas = materialize_to_parquet(
            merged_changes.groupBy(F.col("to_page").alias("page_id")).agg(delta)
        )
        previous_counts = self.counts.matching(deltas, ["page_id"], version)
        joined = deltas.join(previous_counts, "page_id", "left").fillna(0)
        updates = {
            "sources_now": F.col("sources_now") + F.col("gain"),
            "changed": F.lit(True),
        }
        self.counts.add(joined.withColumns(updates), version)


class LiveRanks(LiveLinks):
    """Recomputes ranks from scratch and publishes them after every batch of changes."""

    def __init__(self, spark: SparkSession, folder: str, links: DataFrame) -> None:
        super().__init__(spark, folder, links)
        self.published = VersionedTable(spark, f"{folder}/ranks")

    def result(self) -> DataFrame:
        """Return the latest published ranks, or rank the initial links if no batch has run yet."""
        if not self.published.versions():
            return self._ranks(0)
        return self.published.read(RANKS_SCHEMA)

    def follow_up(self, merged_changes: DataFrame, version: int) -> None:
        if version not in self.published.versions():
            self.published.commit(self._ranks(version), version)
            self.published.retire_old_versions()

    def _ranks(self, version: int) -> DataFrame:
        links = self.pairs.read(before=version + 1).where("copies > 0")
        return rank_graph(LinkMatrix.of_counted(links)).select(RANKS_SCHEMA.names)
