"""Monitors and alerts over the changes that arrived on time.

No watermark is used, because it would drop late data. Each monitor stores the feed partitioned by
day and compares a batch's new rows with the neighbouring partitions. Rows can therefore arrive in
any order, and every change is either processed, flagged as late or quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.changes import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    elapsed_micros,
    utc_day,
)
from linkloom.operators.fetches import GONE_STATUSES
from linkloom.operators.links import ENDPOINT_COLUMNS, is_self_link
from linkloom.plans.lineage import materialize_to_parquet
from linkloom.plans.skew import tiled_join
from linkloom.sources.schemas import BIGINT, CHANGES_SCHEMA, TIMESTAMP, columns
from linkloom.streaming.ingest import VALID, ChangeIngest
from linkloom.streaming.tables import PartitionedTable, UpsertTable

MIN_SOURCES = 10
LOOKBACK_DAYS = 7
# Result tables are much smaller than the change table, so each partition spans multiple days.
DAYS_PER_PARTITION = 16

CHURN_SCHEMA = columns(
    hour_start=TIMESTAMP, adds=BIGINT, removes=BIGINT, changed_pages=BIGINT
)
BURSTS_SCHEMA = columns(window_start=TIMESTAMP, page_id=BIGINT, num_sources=BIGINT)
DEAD_PAGE_FETCHES_SCHEMA = columns(
    fetch_id=BIGINT, to_page=BIGINT, fetched_at=TIMESTAMP
)
DEAD_LINKS_SCHEMA = columns(
    change_id=BIGINT,
    fetch_id=BIGINT,
    from_page=BIGINT,
    to_page=BIGINT,
    changed_at=TIMESTAMP,
    fetched_at=TIMESTAMP,
)


def _filter_on_time_changes(changes: DataFrame) -> DataFrame:
    return changes.where((F.col("status") == VALID) & ~F.col("is_late"))


def _filter_additions(changes: DataFrame) -> DataFrame:
    return (
        _filter_on_time_changes(changes)
        .where(F.col("op") == "add")
        .select("change_id", *ENDPOINT_COLUMNS, "changed_at")
    )


def _partition_period(timestamp_col: str) -> Column:
    return F.floor(utc_day(timestamp_col) / DAYS_PER_PARTITION)


class HourlyChurn(ChangeIngest):
    """Counts additions, removals and changed pages per hour, to show when ranks go stale."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.hours = UpsertTable(
            spark,
            f"{folder}/hours",
            CHURN_SCHEMA,
            ["hour_start"],
            _partition_period("hour_start"),
        )
        self.late = PartitionedTable(
            spark,
            f"{folder}/late",
            CHANGES_SCHEMA,
            ["change_id"],
            _partition_period("received_at"),
        )

    def take_batch(self, batch_df: DataFrame, version: int) -> None:
        new_changes = self.land(batch_df, version)
        self.late.add(
            new_changes.where((F.col("status") == VALID) & F.col("is_late")), version
        )

        micros = F.unix_micros("changed_at")
        hour_start = F.timestamp_micros(micros - F.pmod(micros, MICROS_PER_HOUR))
        on_time_changes = _filter_on_time_changes(new_changes)
        previous_changes = _filter_on_time_changes(
            self.landed.matching(on_time_changes, ["from_page"], version)
        )
        deltas = materialize_to_parquet(
            on_time_changes.union(previous_changes.withColumn("op", F.lit("earlier")))
            .groupBy(hour_start.alias("hour_start"), "from_page")
            .agg(
                *[
                    F.count_if(F.col("op") == op).alias(op)
                    for op in ("add", "remove", "earlier")
                ]
            )
            .groupBy("hour_start")
            .agg(F.sum("add"), F.sum("remove"), F.count_if(F.col("earlier") == 0))
            .toDF(*CHURN_SCHEMA.names)
        )
        previous_totals = self.hours.matching(deltas, ["hour_start"], version)
        self.hours.add(
            deltas.union(previous_totals)
            .groupBy("hour_start")
            .sum()
            .toDF(*CHURN_SCHEMA.names),
            version,
        )

    def result(self) -> DataFrame:
        """Return one row per UTC hour. Recent hours appear immediately and may be incomplete."""
        return self.hours.read()

    def late_changes(self) -> DataFrame:
        """Return the valid changes that arrived too late to be counted."""
        return self.late.read()


class LinkBursts(ChangeIngest):
    """Emits an alert when a page gains links from at least `min_sources` pages within an hour."""

    def __init__(
        self, spark: SparkSession, folder: str, min_sources: int = MIN_SOURCES
    ) -> None:
        super().__init__(spark, folder)
        self.least_sources = min_sources
        self.alerts = UpsertTable(
            spark,
            f"{folder}/alerts",
            BURSTS_SCHEMA,
            BURSTS_SCHEMA.names[:2],
            _partition_period("window_start"),
        )

    def take_batch(self, batch_df: DataFrame, version: int) -> None:
        new_additions = _filter_additions(self.land(batch_df, version))
        # A window can span midnight, so also read the previous and next day's partitions.
        previous_additions = _filter_additions(
            self.landed.matching(new_additions, ["to_page"], version, reach=(-1, 0, 1))
        )
        window_start = F.window("changed_at", "1 hour", "15 minutes")["start"].alias(
            "window_start"
        )
        alerts = (
            new_additions.withColumn("fresh", F.lit(True))
            .union(previous_additions.withColumn("fresh", F.lit(False)))
            .where(~is_self_link())
            .groupBy(window_start, F.col("to_page").alias("page_id"))
            .agg(
                F.count_distinct("from_page").alias("num_sources"),
                F.max("fresh").alias("grew"),
            )
            .where(F.col("grew") & (F.col("num_sources") >= self.least_sources))
        )
        self.alerts.add(alerts, version)

    def result(self) -> DataFrame:
        """Return one alert per window and page, emitted as soon as the threshold is reached."""
        return self.alerts.read()


class DeadLinkAlerts(ChangeIngest):
    """Emits an alert for each new link and each recent prior fetch that found its target dead."""

    def __init__(
        self, spark: SparkSession, folder: str, lookback_days: int = LOOKBACK_DAYS
    ) -> None:
        super().__init__(spark, folder)
        self.lookback_days = lookback_days
        self.deaths = PartitionedTable(
            spark,
            f"{folder}/deaths",
            DEAD_PAGE_FETCHES_SCHEMA,
            ["fetch_id"],
            utc_day("fetched_at"),
        )
        self.alerts = PartitionedTable(
            spark,
            f"{folder}/alerts",
            DEAD_LINKS_SCHEMA,
            DEAD_LINKS_SCHEMA.names[:2],
            _partition_period("changed_at"),
        )

    def prepare(self, changes: DataFrame, fetches: DataFrame) -> DataFrame:
        dead_fetches = fetches.where(F.col("http_status").isin(*GONE_STATUSES))
        dead_fetches = dead_fetches.withColumnRenamed("page_id", "to_page").select(
            DEAD_PAGE_FETCHES_SCHEMA.names
        )
        return changes.unionByName(dead_fetches, allowMissingColumns=True)

    def take_batch(self, batch_df: DataFrame, version: int) -> None:
        """Join additions to dead-page fetches, emitting each match once both rows have arrived."""
        is_change = F.col("fetched_at").isNull()
        new_additions = _filter_additions(self.land(batch_df.where(is_change), version))
        new_dead_fetches = self.deaths.add_unseen(batch_df.where(~is_change), version)
        day_offsets = range(self.lookback_days + 1)
        all_dead_fetches = self.deaths.matching(
            new_additions.withColumnRenamed("changed_at", "fetched_at"),
            ["to_page"],
            version + 1,
            reach=[-offset for offset in day_offsets],
        )
        previous_changes = self.landed.matching(
            new_dead_fetches.withColumnRenamed("fetched_at", "changed_at"),
            ["to_page"],
            version,
            reach=day_offsets,
        )
        alerts = self._matches(new_additions, materialize_to_parquet(all_dead_fetches))
        self.alerts.add(
            alerts.union(
                self._matches(
                    materialize_to_parquet(_filter_additions(previous_changes)),
                    new_dead_fetches,
                )
            ),
            version,
        )

    def result(self) -> DataFrame:
        """Return one alert per matching change and fetch."""
        return self.alerts.read()

    def _matches(self, additions: DataFrame, dead_fetches: DataFrame) -> DataFrame:
        """Join on target page and day within the lookback window, splitting only skewed keys."""
        days = F.sequence(
            utc_day("fetched_at"), utc_day("fetched_at") + self.lookback_days
        )
        join_key = F.struct("to_page", "day")
        left = additions.withColumn("day", utc_day("changed_at")).withColumn(
            "meeting", join_key
        )
        right = dead_fetches.withColumn("day", F.explode(days)).withColumn(
            "meeting", join_key
        )
        micros_since_fetch = elapsed_micros("fetched_at", "changed_at")
        return (
            tiled_join(left.drop("day"), right.drop("day", "to_page"), "meeting")
            .where(micros_since_fetch.between(0, self.lookback_days * MICROS_PER_DAY))
            .select(DEAD_LINKS_SCHEMA.names)
        )
