"""Tests that held-out pages are excluded from model training."""

from __future__ import annotations
from pytest import approx
from linkloom.models.spam import score_spam
from linkloom.sources.schemas import (
    BOOLEAN,
    CATALOG_SCHEMA,
    CHANGES_SCHEMA,
    DOUBLE,
    VERDICTS_SCHEMA,
    columns,
)
from tests.comparing import collect_sorted_rows
from tests.crawls import at, make_edge_case_crawl

SCORED_SCHEMA = columns(x=DOUBLE, label=BOOLEAN)


def test_held_out_labels_affect_metrics_but_not_scores(frame):
    crawl = make_edge_case_crawl()
    links = frame(crawl["page_links"])
    catalog = frame(crawl["page_catalog"], CATALOG_SCHEMA)
    labels = [(page, page > 39) for page in range(-5, 99)]
    flipped_labels = [(page, is_spam != (page % 5 == 0)) for page, is_spam in labels]
    baseline = score_spam(links, catalog, frame(labels, VERDICTS_SCHEMA))
    flipped = score_spam(links, catalog, frame(flipped_labels, VERDICTS_SCHEMA))
    scores = [
        dict(collect_sorted_rows(result.predictions.drop("held_out")))
        for result in (baseline, flipped)
    ]
    assert scores[0] == approx(scores[1])
    assert (
        baseline.quality["auc"] == approx(1 - flipped.quality["auc"])
        and baseline.quality["auc"] > 0.9
    )
