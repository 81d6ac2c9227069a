"""Tests for URL filter rules and path template trees, using synthetic URLs."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pytest import approx

from linkloom import SettingsError
from linkloom.llm.path_templates import TemplateTree
from linkloom.llm.queries import URL_RULES
from linkloom.llm.url_filter import UrlRule, classify_urls
from linkloom.sources.schemas import BOOLEAN, STRING, columns
from tests.comparing import collect_sorted_rows
from tests.llm.texts import (
    assert_clashing_columns_preserved,
    collect_multiset,
    with_clashing_columns,
)

PAGES_SCHEMA = columns(url=STRING, spam=BOOLEAN)


def test_parses_urls_and_applies_longest_matching_rule(frame):
    deep_path = "/x" * 5_000
    expected = [
        ("http://A.Example.COM/en/1?q=/x", "a.example.com", "/en/1", "example.com/en/"),
        (
            "http://x.www.example.com/en/#a",
            "x.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/"),
        ("http://example.com?/en/", "example.com", "", None),
        ("http://example.com:80/en/", "example.com:80", "/en/", None),
        ("a://net/fr/\nb://c/", "net", "/fr/\nb://c/", "net/fr/"),
        ("://É.org" + deep_path, "É.org", deep_path, None),
        *[(url, "", "", None) for url in (None, None, "", "example.com/en/")],
    ]
    pages_df = with_clashing_columns(
        frame([row[:1] for row in expected], PAGES_SCHEMA), "Host"
    )
    classified_df = classify_urls(pages_df, URL_RULES, tree=TemplateTree(levels=3))
    assert collect_multiset(
        classified_df.select("url", "host", "path", "rule")
    ) == Counter(expected)
    verdict_by_rule = dict(
        collect_sorted_rows(
            classified_df.where("rule IS NOT NULL").select("rule", "verdict")
        )
    )
    assert (
        verdict_by_rule.items()
        <= {rule.name: rule.verdict for rule in URL_RULES}.items()
    )
    assert_clashing_columns_preserved(classified_df)


def test_templates_generalise_merge_and_block_spam(frame, as_if_huge):
    usernames = [
        a + b for a in "bcdfg" for b in ("ara", "eno", "iru", "olo", "uma", "yx")
    ]
    paths = [
        (f"/{kind}/{n}.html", True) for kind in ("bets", "pills") for n in range(20)
    ]
    paths += [(f"/news/{n}.html", n == 0) for n in range(40)]
    paths += [
        (f"/u/{name}/{tab}", tab == "links")
        for name in usernames
        for tab in ("bio", "links")
    ]
    unlabelled = ["/pills/777.html", "/news/777.html", "/u/zed/links", "/u/zed/bio"]
    rows = [(f"https://a.test{path}", spam) for path, spam in paths]
    rows += [
        (f"https://{host}.test{path}", None) for host in "ab" for path in unlabelled
    ]
    # Duplicates of a URL count as a single observation.
    rows += [("https://a.test/news/0.html", True)] * 200
    classified_df = classify_urls(frame(rows, PAGES_SCHEMA), is_bad=F.col("spam"))
    assert classified_df.count() == len(rows)
    assert collect_sorted_rows(
        classified_df.where("spam IS NULL").select("host", "template", "verdict")
    ) == [
        ("a.test", "/(bets..pills)/*", "block"),
        ("a.test", "/*/*/bio", "allow"),
        ("a.test", "/*/*/links", "block"),
        ("a.test", "/news/*", "allow"),
        *[("b.test", "/*/*", "allow")] * 2,
        *[("b.test", "/*/*/*", "allow")] * 2,
    ]


def test_smoothing_prevents_blocking_on_single_spam_label(frame):
    rows = [
        ("http://a.test/x", True),
        *[(f"http://b.test/{n}", False) for n in range(5)],
    ]
    spam_df = classify_urls(frame(rows, PAGES_SCHEMA), is_bad=F.col("spam")).where(
        "spam"
    )
    host_prior = (1 + 4 * (1 / 10)) / 5
    assert collect_sorted_rows(spam_df.select("verdict", "purity")) == [
        ("allow", approx((1 + 4 * host_prior) / 5))
    ]


def test_shape_splits_paths_and_masks_numbers_and_ids(frame):
    paths = [
        "",
        "/",
        "/a//b12/",
        "/f/3f2b8c1e-0a4d-4e8b-9c7d-1a2b3c4d5e6f.png",
        "/a/b/c/d/9",
    ]
    shapes_df = frame([(path,) for path in paths], columns(path=STRING)).select(
        TemplateTree(levels=3).shape(F.col("path"))
    )
    expected = [
        [""],
        [""],
        ["a/", "/", "b{n}/"],
        ["f/", "{id}.png"],
        ["a/", "b/", "c/d/{n}"],
    ]
    assert [shape for shape, in shapes_df.collect()] == expected


def test_handles_empty_input_and_rejects_invalid_rule(frame):
    assert classify_urls(frame([], PAGES_SCHEMA), URL_RULES).isEmpty()
    with pytest.raises(SettingsError):
        UrlRule("deny", "com")
