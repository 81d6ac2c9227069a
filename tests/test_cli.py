"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pytest import approx

from linkloom.cli import JOBS, main
from linkloom.sources.schemas import CHANGES_SCHEMA
from tests.crawls import at


def test_generate_rank_and_report(spark, tmp_path, capsys):
    links = f"versioned:{tmp_path}/links"
    ranks = f"{tmp_path}/ranks"
    assert main(["generate", links, "--num-pages", "60", "--seed", "3"]) == 0
    assert main(["rank", links, ranks, "--iterations", "2", "--damping", "0.5"]) == 0
    assert sum(pq.read_table(ranks)["rank"].to_pylist()) == approx(60)
    capsys.readouterr()
    assert main(["report-inlinks", ranks, links, "--count", "1"]) == 0
    header, first_row = [
        line for line in capsys.readouterr().out.splitlines() if "|" in line
    ]
    assert "incoming_links" in header and first_row.startswith("|0 ")


def test_stream_processes_available_data_and_exits(table, tmp_path, capsys):
    changes = table("feed", [(77, 1, 2, "ADD", at(0), at(30))], CHANGES_SCHEMA)
    assert main(["ingest-changes", changes.path, f"{tmp_path}/job"]) == 0
    assert "|77 " in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["rank", "links", "ranks", "--damping", "2"], "damping"),
        (["rank", "links", ""], "needs a path"),
        (["report-top", "absent"], "does not exist"),
        (["rank-in-database", "links"], "LINKLOOM_DB_URL"),
        (["query", "nonsense", "crawl"], "no query"),
    ],
)
def test_invalid_settings_exit_with_error_message(
    spark, capsys, monkeypatch, arguments, message
):
    monkeypatch.delenv("LINKLOOM_DB_URL", raising=False)
    assert main(arguments) == 1
    assert message in capsys.readouterr().err


@pytest.mark.parametrize("command", JOBS)
def test_every_command_requires_table_arguments(command, capsys):
    with pytest.raises(SystemExit):
        main([command])
    assert "required" in capsys.readouterr().err


def test_lists_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    assert "The 20 pages with the highest rank." in capsys.readouterr().out
