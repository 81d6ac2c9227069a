"""Check every query against its reference SQL, or else brute force, on a variety of crawls."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pytest import approx

from linkloom.queries import all_queries
from tests import worked_example
from tests.comparing import assert_same_rows, run_sql, get_reference_sql
from tests.conftest import LARGE_SCALE_CONF
from tests.crawls import make_edge_case_crawl, write_crawl
from tests.laws import PROPERTY_CHECKS

QUERIES = all_queries()
NULL_ENDPOINT_LINKS = [(1, None), (None, 2)]
CONF_BY_CRAWL = {
    "odd": {**LARGE_SCALE_CONF, "spark.sql.session.timeZone": "America/St_Johns"}
}
# Approximation quality can only be measured on a crawl with enough pages.
APPROXIMATE_QUERIES = [
    "random_walk_rank",
    "shard_link_graph",
]
CASES = [(crawl, name) for crawl in ("sample", "odd", "linkless") for name in QUERIES]
CASES += [("larger", name) for name in APPROXIMATE_QUERIES]


@pytest.fixture(scope="module")
def crawls(data_folder, tmp_path_factory):
    return {
        "sample": str(data_folder / "sf0.001"),
        "larger": str(data_folder / "sf0.01"),
        "odd": write_crawl(tmp_path_factory.mktemp("odd"), **make_edge_case_crawl()),
        "linkless": write_crawl(
            tmp_path_factory.mktemp("linkless"), page_links=NULL_ENDPOINT_LINKS
        ),
        "worked": write_crawl(
            tmp_path_factory.mktemp("worked"), **worked_example.CRAWL
        ),
        "lopsided": write_crawl(
            tmp_path_factory.mktemp("lopsided"), page_links=worked_example.SKEWED_LINKS
        ),
    }


@pytest.fixture(scope="module")
def results(request, spark, crawls):
    """Map each case to a future of its result rows and input files.

    Cases run concurrently because small jobs leave cores idle.
    """

    def run_query(crawl, name):
        session = spark.newSession()
        for key, value in CONF_BY_CRAWL.get(crawl, {}).items():
            session.conf.set(key, value)
        result = QUERIES[name](session, crawls[crawl])
        return result.toArrow(), result.inputFiles()

    tests = [item for item in request.session.items if "results" in item.fixturenames]
    selected_cases = [
        (item.callspec.params["crawl"], item.callspec.params["name"]) for item in tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_query, *case) for case in dict.fromkeys(selected_cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("crawl", "name"), CASES)
def test_query_matches_reference(results, crawls, crawl, name):
    (result, _), sql = results[crawl, name].result(), get_reference_sql(name)
    if sql:
        assert_same_rows(result, run_sql(sql, crawls[crawl]))
    else:
        PROPERTY_CHECKS[name](result, crawls[crawl])
