"""Tests that stream output is unaffected by batching, arrival order, restarts and crashes."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from linkloom.plans.lineage import get_shared_folder, materialize_to_parquet
from linkloom.plans.tuning import session_settings
from linkloom.queries import streams_sql
from linkloom.sources.crawl import Crawl
from linkloom.sources.files import Folder
from linkloom.sources.schemas import CHANGES_SCHEMA, FETCHES_SCHEMA, RANKS_SCHEMA
from linkloom.sources.tables import ParquetTable
from linkloom.streaming.ingest import ChangeIngest
from linkloom.streaming.live_graph import LiveInlinkCounts, LiveLinks, LiveRanks
from linkloom.streaming.monitors import DeadLinkAlerts, HourlyChurn, LinkBursts
from linkloom.streaming.outages import PageOutages
from linkloom.streaming.tables import PartitionedTable, UpsertTable
from tests.comparing import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
    fetch_sql_rows,
)
from tests.crawls import (
    at,
    make_edge_case_changes,
    make_edge_case_crawl,
    make_edge_case_fetches,
    write_crawl,
    write_table,
)


class LandingFolder:
    """A streaming source directory that tests write Parquet files to, one per micro-batch."""

    def __init__(self, spark, folder: Path, schema):
        self.table = ParquetTable(spark, str(folder))
        self.folder = folder
        self.schema = schema
        folder.mkdir()

    def deliver(self, rows):
        write_table(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            rows,
            self.schema,
        )
        return self.table.stream(self.schema, files_per_batch=1)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


@pytest.fixture(scope="module")
def crawl(tmp_path_factory):
    return write_crawl(tmp_path_factory.mktemp("crawl"), **make_edge_case_crawl())


@pytest.fixture
def feed(spark, tmp_path):
    return LandingFolder(spark, tmp_path / "feed", CHANGES_SCHEMA)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def make_ordered_batches():
    """Split the change feed into three batches, with boundaries between duplicates and mid-burst."""
    rows = make_edge_case_changes()
    first_split = next(n for n in range(10, len(rows)) if rows[n] == rows[n - 1])
    second_split = [n for n, row in enumerate(rows) if row[2] == 33][14]
    first_split, second_split = sorted([first_split, second_split])
    return [rows[:first_split], rows[first_split:second_split], rows[second_split:]]


def make_out_of_order_batches(num_batches):
    rows = make_edge_case_changes()
    random.Random(3).shuffle(rows)
    return [rows[n::num_batches] for n in range(num_batches)]


def catch_up(job, *streams):
    """Run a job to completion and return its result as an Arrow table.

    Assert that the query has no stateful operators, whose state could grow or expire.
    """
    query = job.start(*streams)
    query.awaitTermination()
    assert not any(progress.stateOperators for progress in query.recentProgress)
    return job.result().toArrow()


def get_scanned_partitions(df):
    return {Path(file).parent.name for file in df.inputFiles()}


def fail_once_after(monkeypatch, target_class, method_name):
    """Patch a method so its next call completes and then raises, before the batch is committed."""
    original = getattr(target_class, method_name)

    def call_then_fail(*args):
        monkeypatch.setattr(target_class, method_name, original)
        original(*args)
        raise OSError("power cut")

    monkeypatch.setattr(target_class, method_name, call_then_fail)
    return pytest.raises(StreamingQueryException, match="power cut")


def test_each_change_is_ingested_or_quarantined_exactly_once(
    spark, crawl, feed, folder
):
    for batch in make_out_of_order_batches(3):
        ingested = ChangeIngest(spark, folder).run(feed.deliver(batch))
    assert_same_rows(
        ingested.toArrow(), run_sql(streams_sql.STREAM_INGEST_CHANGES, crawl)
    )
    stored_rows = collect_sorted_rows(ingested) + collect_sorted_rows(
        ChangeIngest(spark, folder).quarantined()
    )
    assert sorted(row[0] for row in stored_rows) == sorted(
        {row[0] for row in make_edge_case_changes()}
    )


def test_churn_recovers_from_crash_and_accounts_for_every_row(
    spark, crawl, feed, folder, monkeypatch
):
    first_batch, second_batch, third_batch = make_out_of_order_batches(3)
    HourlyChurn(spark, folder).run(feed.deliver(first_batch))
    with fail_once_after(monkeypatch, HourlyChurn, "take_batch"):
        HourlyChurn(spark, folder).run(feed.deliver(second_batch))
    job = HourlyChurn(spark, folder)
    hourly_churn = catch_up(job, feed.deliver(third_batch))
    assert_same_rows(hourly_churn, run_sql(streams_sql.STREAM_HOURLY_CHURN, crawl))
    late_ids = [
        row[0]
        for row in fetch_sql_rows(streams_sql.STREAM_INGEST_CHANGES, crawl)
        if row[-1]
    ]
    assert [row[0] for row in collect_sorted_rows(job.late_changes())] == sorted(
        late_ids
    )
    aggregated_count = sum(hourly_churn["adds"].to_pylist()) + sum(
        hourly_churn["removes"].to_pylist()
    )
    assert aggregated_count + len(late_ids) + job.quarantined().count() == len(
        set(make_edge_case_changes())
    )


@pytest.mark.parametrize(
    "deliveries", [make_ordered_batches(), make_out_of_order_batches(2)]
)
def test_bursts_are_detected_across_batches(spark, crawl, feed, folder, deliveries):
    for batch in deliveries:
        alerts = catch_up(LinkBursts(spark, folder), feed.deliver(batch))
    assert alerts.num_rows > 0
    assert_same_rows(alerts, run_sql(streams_sql.STREAM_LINK_BURSTS, crawl))


@pytest.mark.parametrize("ahead", ["changes", "fetches", "neither"])
def test_dead_link_alerts_are_independent_of_stream_arrival_order(
    spark, crawl, feed, folder, tmp_path, ahead
):
    fetch_log = LandingFolder(spark, tmp_path / "log", FETCHES_SCHEMA)
    fetches = make_edge_case_fetches()
    batch_pairs = {
        "changes": zip(
            [make_edge_case_changes(), [], []],
            [fetches[:5], fetches[5:-3], fetches[-3:]],
        ),
        "fetches": zip(make_ordered_batches(), [fetches, [], fetches[-9:]]),
        "neither": zip(make_out_of_order_batches(2), [fetches[1::2], fetches[::2]]),
    }
    for change_batch, fetch_batch in batch_pairs[ahead]:
        job = DeadLinkAlerts(spark, folder)
        alerts = catch_up(
            job, feed.deliver(change_batch), fetch_log.deliver(fetch_batch)
        )
    assert_same_rows(alerts, run_sql(streams_sql.STREAM_DEAD_LINK_ALERTS, crawl))


def test_late_fetches_open_extend_split_and_close_outages(
    spark, folder, tmp_path, monkeypatch
):
    fetch_log = LandingFolder(spark, tmp_path / "log", FETCHES_SCHEMA)

    def process_fetches(*events):
        fetches = [(hour, page, at(hour), status) for page, hour, status in events]
        return collect_sorted_rows(
            PageOutages(spark, folder).run(fetch_log.deliver(fetches))
        )

    unchanged_outages = [(1, 0, at(0), 1, at(1)), (2, 3, at(3), 1, None)]
    first_batch = [
        (1, 0, 500),
        (1, 1, 200),
        (2, 3, None),
        (1, 200, 404),
        (1, 400, 503),
        (1, 400, 503),
    ]
    assert process_fetches(*first_batch) == sorted(
        [*unchanged_outages, (1, 200, at(200), 2, None)]
    )
    with fail_once_after(monkeypatch, PartitionedTable, "add_unseen"):
        process_fetches((1, 100, 429), (1, 500, 301), (1, 200, 404))
    split_outages = [(1, 100, at(100), 2, at(300)), (1, 400, at(400), 1, at(500))]
    assert process_fetches((1, 300, 200)) == sorted(
        [*unchanged_outages, *split_outages]
    )


def test_fetch_arriving_days_late_still_triggers_alert(spark, feed, folder, tmp_path):
    fetch_log = LandingFolder(spark, tmp_path / "log", FETCHES_SCHEMA)
    job = DeadLinkAlerts(spark, folder)
    for index, hour in enumerate([2, 99, 99]):
        change = (index, 1, index, "add", at(hour), at(hour))
        job.run(feed.deliver([change]), fetch_log.deliver([(index, 9, at(hour), 200)]))
    alerts = job.run(feed.deliver([]), fetch_log.deliver([(77, 0, at(1), 404)]))
    assert collect_sorted_rows(alerts) == [(0, 77, 1, 0, at(2), at(1))]


def test_links_and_counts_recover_from_crash_between_writes(
    spark, crawl, feed, folder, monkeypatch
):
    links, (first_batch, second_batch, third_batch) = Crawl(
        spark, crawl
    ).links, make_out_of_order_batches(3)
    LiveInlinkCounts(spark, folder, links).run(feed.deliver(first_batch))
    with fail_once_after(monkeypatch, LiveLinks, "merge"):
        LiveInlinkCounts(spark, folder, links).run(feed.deliver(second_batch))
    counts = LiveInlinkCounts(spark, folder, links).run(feed.deliver(third_batch))
    assert_same_rows(counts.toArrow(), run_sql(streams_sql.STREAM_INLINK_COUNTS, crawl))
    current_links = LiveLinks(spark, folder, links).result()
    assert_same_rows(
        current_links.toArrow(), run_sql(streams_sql.STREAM_LINK_TABLE, crawl)
    )


def test_ranks_recover_from_crash_before_publishing(
    spark, crawl, feed, folder, monkeypatch
):
    links, (first_batch, second_batch) = Crawl(
        spark, crawl
    ).links, make_out_of_order_batches(2)
    with fail_once_after(monkeypatch, LiveLinks, "merge"):
        LiveRanks(spark, folder, links).run(feed.deliver(first_batch))
    job = LiveRanks(spark, folder, links)
    assert job.published.versions() == []
    ranks = job.run(feed.deliver(second_batch))
    assert job.published.versions() == [1, 2]
    assert_same_rows(ranks.toArrow(), run_sql(streams_sql.STREAM_RANK_REFRESH, crawl))


def make_ranks_table(spark, folder):
    return UpsertTable(
        spark,
        folder,
        RANKS_SCHEMA,
        ["page_id"],
        F.expr("page_id div 10"),
        most_layers=2,
    )


def test_upsert_table_reads_and_rewrites_only_affected_partitions(spark, frame, folder):
    ranks = make_ranks_table(spark, folder)
    assert ranks.read().isEmpty()
    for version in range(4):
        unchanged_rows = [(15, 0.0), (25, 0.0)] * (version == 0)
        ranks.add(
            frame([(version, 0.0), (9, float(version)), *unchanged_rows], RANKS_SCHEMA),
            version,
        )
    ranks.add(frame([(9, -1.0)], RANKS_SCHEMA), version=3)
    layers = [(int(path[5]), path[-6:]) for path in ranks.stored.folders(3)]
    assert layers == [(0, "part=1"), (0, "part=2"), (2, "part=0"), (3, "part=0")]
    zero_ranks = [(page, 0.0) for page in (0, 1, 2, 3, 15, 25)]
    assert collect_sorted_rows(ranks.read()) == sorted([*zero_ranks, (9, 3.0)])
    assert collect_sorted_rows(ranks.read(before=2)) == [
        *zero_ranks[:2],
        (9, 1.0),
        *zero_ranks[4:],
    ]
    matched_df = ranks.matching(
        frame([(15,), (16,)], RANKS_SCHEMA), ["page_id"], before=4
    )
    assert collect_sorted_rows(matched_df) == [(15, 0.0)] and get_scanned_partitions(
        matched_df
    ) == {"part=1"}
    assert "PushedFilters: [In(page_id" in get_physical_plan(matched_df)


def test_retention_deletes_only_versions_written_by_current_run(spark, frame, folder):
    make_ranks_table(spark, folder).add(frame([(1, 0.0), (15, 0.0)], RANKS_SCHEMA), 0)
    ranks = make_ranks_table(spark, folder)
    with session_settings(spark, {"spark.linkloom.keepVersions": 2}):
        for version in range(1, 5):
            ranks.add(frame([(1, float(version))], RANKS_SCHEMA), version)
    assert ranks.stored.versions() == [0, 3, 4]
    layers = Path(folder).glob("data/*/part=0")
    assert sorted(int(layer.parent.name[0]) for layer in layers) == [0, 2, 3, 4]
    assert collect_sorted_rows(ranks.read(before=4)) == [(1, 3.0), (15, 0.0)]


def test_stream_cleans_up_temporary_tables(spark, feed, folder):
    materialize_to_parquet(spark.range(1))
    shared_folder = Folder(spark, get_shared_folder(spark))
    initial_count = shared_folder.count("linkloom-step-*")
    ChangeIngest(spark, folder).run(feed.deliver(make_edge_case_changes()[:9]))
    assert shared_folder.count("linkloom-step-*") == initial_count
