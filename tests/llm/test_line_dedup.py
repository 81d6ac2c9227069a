"""Test boilerplate removal against exact counts of distinct sites per line."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from linkloom import SettingsError
from linkloom.llm.line_dedup import PADDING_CHARS, remove_boilerplate
from tests.llm.texts import (
    assert_clashing_columns_preserved,
    assert_no_python_udfs,
    collect_multiset,
    make_edge_case_documents,
    with_clashing_columns,
)

RESULT_COLUMNS = ["doc_id", "text", "n_lines", "removed_lines"]


def reference_line_dedup(rows, min_sites):
    sites_by_line = defaultdict(set)
    expected = Counter()
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            if site is not None and line.strip(PADDING_CHARS):
                sites_by_line[line.strip(PADDING_CHARS)].add(site)
    for doc_id, text, _ in rows:
        lines = [] if text is None else text.split("\n")
        kept_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(PADDING_CHARS)]) < min_sites
        ]
        expected[
            doc_id,
            text and "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        ] += 1
    return expected


def test_matches_reference_on_edge_cases(docs):
    rows = make_edge_case_documents() + [
        (10, "Menu\n\nown\n Menu\r", "a"),
        (10, "Menu\n\nown\n Menu\r", "a"),
        (10, "other\nMenu", ""),
        (None, "Menu", "c"),
        (11, "Menu\ntwo sites\n\n", None),
        (12, "two sites\n" * 50, "a"),
        (13, "two sites\n" + "Menu\nx\n" * 50_000, "b"),
    ]
    cleaned_df = remove_boilerplate(
        with_clashing_columns(docs(rows), "n_lines"), min_sites=3
    )
    assert collect_multiset(cleaned_df.select(RESULT_COLUMNS)) == reference_line_dedup(
        rows, 3
    )
    assert reference_line_dedup(rows, 3)[10, "\nown", 4, 2] == 2
    assert_clashing_columns_preserved(cleaned_df)
    assert_no_python_udfs(cleaned_df)


@pytest.mark.parametrize("precision", [6, 12])
def test_matches_reference_near_min_sites_threshold(docs, as_if_huge, precision):
    site_counts = [1, 30, *range(95, 106), 150, 300]
    rows = [
        (
            site,
            "\n".join(f"on {count} sites" for count in site_counts if site < count),
            str(site),
        )
        for site in range(300)
    ]
    cleaned_df = remove_boilerplate(
        docs(rows), site="doc_id", min_sites=100, precision=precision
    )
    assert collect_multiset(cleaned_df.select(RESULT_COLUMNS)) == reference_line_dedup(
        rows, 100
    )


def test_handles_empty_input_and_rejects_invalid_settings(docs):
    assert remove_boilerplate(docs([])).isEmpty()
    with pytest.raises(SettingsError):
        remove_boilerplate(docs([]), min_sites=1)
