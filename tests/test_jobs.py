"""Tests for batch job outputs, reports and input validation."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pytest import approx

from linkloom import SettingsError
from linkloom.jobs import crawling, generation, loading, maintenance, reporting
from linkloom.jobs.resumable import RunReport, rank_resumably
from linkloom.sources import schemas
from linkloom.sources.files import Folder
from linkloom.sources.schemas import (
    CHANGES_SCHEMA,
    COUNTED_LINKS_SCHEMA,
    LINKS,
    RANKS_SCHEMA,
)
from linkloom.sources.text_files import TextFolder
from linkloom.sources.versioned import VersionedTable
from tests import brute_force
from tests.comparing import collect_sorted_rows, to_tuples
from tests.crawls import at, url

SAMPLE_LINKS = [
    (0, 100),
    (0, 200),
    (0, 200),
    (100, 200),
    (200, 0),
    (349, 200),
    (100, 7),
]
STALE_RANKS = [(999, 5.0)]


@pytest.fixture
def versioned(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "versioned"))


def test_generation_report_matches_stored_links(spark, table):
    report = generation.load_generated_links(
        spark, table("links", [(-1, -1)]), num_pages=50
    )
    stored = collect_sorted_rows(table("links").read(schemas.LINKS_INT32))
    assert report.stored_rows == len(stored) and (-1, -1) not in stored
    assert len(report.preview) == 10 and set(report.preview) <= set(stored)


def test_generated_id_width_is_explicit_and_validated(spark, table):
    generation.load_generated_links(spark, table("wide"), num_pages=9, id_bits=64)
    assert pq.read_table(table("wide").path).schema.types == ["int64", "int64"]
    for settings in ({"num_pages": 2**31 + 1}, {"id_bits": 16}):
        with pytest.raises(SettingsError, match="bits"):
            generation.load_generated_links(spark, table("narrow"), **settings)


def test_run_resumes_after_last_committed_iteration(table, versioned, monkeypatch):
    source = table("links", SAMPLE_LINKS)
    published = table("ranks", STALE_RANKS, RANKS_SCHEMA)
    assert rank_resumably(source, versioned, published, 4, stop_after=2) == RunReport(
        0, 2, None
    )

    def fail_write(*_):
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "create_text", fail_write)
        rank_resumably(source, versioned, published, 4)
    assert len(list(Path(versioned.path).glob("data/3-*"))) == 1
    assert collect_sorted_rows(published.read(RANKS_SCHEMA)) == STALE_RANKS

    assert rank_resumably(source, versioned, published, 4) == RunReport(2, 4, 5)
    assert rank_resumably(source, versioned, published, 4) == RunReport(4, 4, 5)
    assert dict(collect_sorted_rows(published.read(RANKS_SCHEMA))) == approx(
        brute_force.ranks(SAMPLE_LINKS, 4)
    )


def test_rejects_checkpoint_from_different_run(table, versioned):
    source = table("links", SAMPLE_LINKS)
    published = table("ranks")
    rank_resumably(source, versioned, published, stop_after=1)
    other_links = table("other", [*SAMPLE_LINKS[1:], (0, 101)])
    mismatched_runs = [(source, 11, 0.85), (source, 10, 0.5), (other_links, 10, 0.85)]
    for links, iterations, damping in mismatched_runs:
        with pytest.raises(SettingsError, match="belongs to the run"):
            rank_resumably(links, versioned, published, iterations, damping)


def test_reports_on_stored_tables(table):
    ranks = table(
        "ranks", [(1, 2.0), (2, 0.5), (3, 0.5 + 1e-12), (4, 1.0)], RANKS_SCHEMA
    )
    links = table("links", [(2, 1), (2, 1), (None, 1), (1, 3), (4, 4)])
    assert reporting.report_top_pages(ranks, 3).collect() == [
        (1, 1, 2.0),
        (2, 4, 1.0),
        (3, 2, 0.5),
    ]
    ranks_with_inlinks = reporting.report_inlinks(ranks, links, 3).collect()
    assert ranks_with_inlinks == [(1, 2.0, 2), (4, 1.0, 1), (2, 0.5, 0)]
    averages = [
        tuple(row) for row in reporting.report_average_ranks(ranks, links).collect()
    ]
    assert averages == [(0, 0.5, 1), (1, approx(0.75), 2), (2, 2.0, 1)]


def test_custom_sql_can_query_ranks_and_links(table):
    ranks = table("ranks", [(1, 2.0), (2, 0.5)], RANKS_SCHEMA)
    links = table("links", [(2, 1), (2, 1)])
    statement = (
        "SELECT sum(rank) FROM pagerank_results JOIN page_links ON page_id = to_page"
    )
    assert collect_sorted_rows(reporting.report_sql(ranks, links, statement)) == [
        (4.0,)
    ]


def test_exported_ranking_is_sorted_across_files(as_if_huge, table):
    ranks = table("ranks", [(n, 1.0 + n % 7) for n in range(90)], RANKS_SCHEMA)
    reporting.export_ranking(ranks, table("out"))
    files = sorted(Path(table("out").path).glob("*.parquet"))
    positions = [
        position
        for path in files
        for position in pq.read_table(path)["place"].to_pylist()
    ]
    assert len(files) > 1 and positions == list(range(1, 91))


def test_loads_text_files_and_quarantines_malformed_lines(spark, table, tmp_path):
    # The malformed lines are synthetic test data.
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "a.csv").write_bytes(
        b"from_page,to_page\r\n1,2\r\n1,2\r\n3\r4,5\n"
    )
    (tmp_path / "text" / "b.csv").write_bytes(b"# second crawl\n\n6;7\n 8 , 9")
    loading.load_lines(
        TextFolder(spark, str(tmp_path / "text")), table("links"), table("bad")
    )
    assert collect_sorted_rows(table("links").read(LINKS)) == [(1, 2), (1, 2), (8, 9)]
    assert collect_sorted_rows(
        table("bad").read(schemas.REJECTED_LINES_SCHEMA).drop("line_id")
    ) == [
        ("a.csv", "3\r4,5", "not_integer"),
        ("b.csv", "6;7", "field_count"),
    ]


def test_cleaning_quarantines_each_invalid_row(table):
    source = table("links", [(1, 2), (1, 2), (3, 3), (3, 3), (None, None), (4, None)])
    report = loading.store_clean_links(source, table("clean"), table("bad"))
    assert report == loading.SplitReport(1, 4)
    reasons = [
        row[2]
        for row in collect_sorted_rows(table("bad").read(schemas.REJECTED_LINKS_SCHEMA))
    ]
    assert reasons == ["null_end", "self_link", "self_link", "null_end"]


def test_ids_outside_int32_range_are_quarantined_unchanged(table):
    out_of_range = [(None, -(2**31) - 1), (2**31, 1)]
    source = table("links", [*out_of_range, (None, 2**31 - 1)])
    loading.store_as_int32(source, table("narrow"), table("bad"))
    assert collect_sorted_rows(table("bad").read(LINKS)) == out_of_range
    assert pq.read_table(table("narrow").path).schema.types == ["int32", "int32"]


def test_merge_changes_is_idempotent(table, versioned):
    edits = [
        (1, 2, "ADD"),
        (3, 4, "remove"),
        (7, 8, "add"),
        (9, 9, "remove"),
        (5, 6, "touch"),
    ]
    changes = table(
        "changes",
        [(n, *edit, at(n), at(n)) for n, edit in enumerate(edits)],
        CHANGES_SCHEMA,
    )
    maintenance.store_links(
        table("links", [(1, 2), (1, 2), (3, 4), (5, 6), (5, 6)]), versioned
    )
    for _ in range(2):
        report = maintenance.merge_changes(versioned, changes, table("bad"))
        assert report == loading.SplitReport(3, 1)
        assert collect_sorted_rows(versioned.read(COUNTED_LINKS_SCHEMA)) == [
            (1, 2, 1),
            (5, 6, 2),
            (7, 8, 1),
        ]
    assert (
        table("bad").read(schemas.REJECTED_CHANGES_SCHEMA).first().reason
        == "unknown_op"
    )


def test_merge_recrawl_is_idempotent(table, versioned):
    fetch_rows = [
        (1, 1, at(1), 200, None, [(url(3), "", None)] * 2),
        (2, 2, at(1), 410, None, None),
    ]
    fetches = table("fetches", fetch_rows, schemas.FETCHES_SCHEMA)
    catalog = table("catalog", [(3, None, url(3))], schemas.CATALOG_SCHEMA)
    maintenance.store_links(table("links", [(1, 2), (2, 3), (3, 2)]), versioned)
    for _ in range(2):
        maintenance.merge_recrawl(versioned, fetches, catalog)
        assert collect_sorted_rows(versioned.read(COUNTED_LINKS_SCHEMA)) == [
            (1, 3, 2),
            (3, 2, 1),
        ]


def test_rank_stored_links_counts_duplicate_links(table, versioned):
    maintenance.store_links(table("links", SAMPLE_LINKS), versioned)
    assert maintenance.rank_stored_links(versioned, table("ranks")) == 5
    assert dict(collect_sorted_rows(table("ranks").read(RANKS_SCHEMA))) == approx(
        brute_force.ranks(SAMPLE_LINKS)
    )


def test_refresh_keeps_only_pages_in_updated_graph(table, frame, versioned):
    versioned.replace(frame([(1, 0.5), (2, 0.5)], RANKS_SCHEMA))
    edits = [(1, 1, 2, "remove", at(0), at(0)), (2, 1, 3, "add", at(0), at(0))]
    tables = (
        table("links", [(1, 2)]),
        table("changes", edits, CHANGES_SCHEMA),
        versioned,
    )
    assert maintenance.check_ranks(*tables).first()[:3] == (2, 1, 1)
    maintenance.refresh_ranks(*tables)
    assert dict(collect_sorted_rows(versioned.read(RANKS_SCHEMA))) == approx(
        brute_force.ranks([(1, 3)])
    )
    assert tuple(maintenance.check_ranks(*tables).first()) == approx((2, 0, 0, 0, 0, 0))


def test_backfill_overwrites_only_requested_date(table):
    first_date = date(2025, 3, 10)
    second_date = date(2025, 3, 17)
    history = table("history")
    links = table("links", [(1, 1)])
    removal = [(1, 1, 1, "remove", at(0), at(0))]
    maintenance.backfill_ranks(
        links, table("none", [], CHANGES_SCHEMA), history, [first_date, second_date]
    )
    changes = table("changes", removal, CHANGES_SCHEMA)
    counts_by_date = maintenance.backfill_ranks(links, changes, history, [second_date])
    assert counts_by_date == {second_date: 0}
    assert collect_sorted_rows(history.read(schemas.RANK_HISTORY_SCHEMA)) == [
        (first_date, 1, approx(1))
    ]


def test_merge_pages_writes_mapping_catalog_and_links(table):
    urls = [
        "http://a.test/x",
        " HTTP://A.test/x// #top",
        "http://a.test/É",
        "http://a.test/é",
    ]
    catalog_rows = [
        (page, 0, page_url)
        for page, page_url in enumerate([*urls, "#a", "/", None, None], 1)
    ]
    links = table("links", [(3, 1), (3, 2), (1, 2), (2, None), (9, 4)])
    outputs = merged, catalog, mapping = (
        table("merged"),
        table("smaller"),
        table("mapping"),
    )
    loading.merge_pages(
        links, table("catalog", catalog_rows, schemas.CATALOG_SCHEMA), *outputs
    )
    assert collect_sorted_rows(mapping.read(schemas.MERGED_PAGES_SCHEMA)) == [(2, 1)]
    assert collect_sorted_rows(catalog.read(schemas.CATALOG_SCHEMA)) == [
        catalog_rows[0],
        *catalog_rows[2:],
    ]
    assert collect_sorted_rows(merged.read(schemas.MERGED_LINKS_SCHEMA)) == [
        (1, 1, 1, 1),
        (3, 1, 2, 1),
        (9, 4, 1, 0),
    ]


def test_links_are_partitioned_by_source_page_shard(table):
    tables = (
        table("links", SAMPLE_LINKS),
        table("catalog", [], schemas.CATALOG_SCHEMA),
        table("out"),
        table("map"),
    )
    loading.store_shards(*tables, num_shards=2)
    shard_by_page = dict(
        collect_sorted_rows(table("map").read(schemas.PAGE_SHARDS_SCHEMA))
    )
    stored = [
        (*link, int(partition_dir.name[-1]))
        for partition_dir in Path(table("out").path).glob("shard_id=*")
        for link in to_tuples(pq.read_table(partition_dir, columns=LINKS.names))
    ]
    assert sorted(stored) == sorted(
        (*link, shard_by_page[link[0]]) for link in SAMPLE_LINKS
    )


def test_partial_crawl_diff_covers_only_crawled_source_pages(table):
    lines = table(
        "lines", [(1, "a.csv", "1,2"), (2, "a.csv", "1,4")], schemas.LINES_SCHEMA
    )
    crawling.diff_crawls(
        table("links", [(1, 2), (1, 3), (2, 3)]), lines, table("changes")
    )
    assert collect_sorted_rows(table("changes").read(schemas.LINK_EDITS_SCHEMA)) == [
        (1, 3, "remove"),
        (1, 4, "add"),
    ]


def test_crawl_queue_is_round_robin_by_site_and_written_in_order(as_if_huge, table):
    ranks = table("ranks", [(page, 9.0 - page) for page in range(6)], RANKS_SCHEMA)
    catalog = table(
        "catalog", [(n, n // 5, url(n)) for n in range(7)], schemas.CATALOG_SCHEMA
    )
    fetches = table("fetches", [], schemas.FETCHES_SCHEMA)
    crawling.plan_crawl(ranks, catalog, fetches, table("queue"), date(2025, 3, 31), 2)
    files = sorted(Path(table("queue").path).glob("*.parquet"))
    pages = [
        page for path in files for page in pq.read_table(path)["page_id"].to_pylist()
    ]
    assert pages == [0, 1, 5, 6, 2, 3, 4]
