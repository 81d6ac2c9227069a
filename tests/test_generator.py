"""Tests for the power-law graph generator."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkloom import SettingsError
from linkloom.operators.generator import generate_power_law_links, cumulative_weight
from linkloom.plans.tuning import session_settings
from tests import brute_force
from tests.comparing import get_physical_plan, collect_sorted_rows


def test_closed_form_matches_cumulative_sum_of_weights(spark):
    weights_df = spark.range(5_000).select("id", cumulative_weight(F.col("id")))
    actual = [value for _, value in collect_sorted_rows(weights_df)]
    expected = np.cumsum([0, *np.arange(1, 5_000) ** -0.5])
    np.testing.assert_allclose(actual, expected, atol=1e-10, rtol=0)


def test_in_degrees_match_expected_distribution(spark):
    num_pages = 40_000
    in_degrees = dict(
        collect_sorted_rows(
            generate_power_law_links(spark, num_pages).groupBy("to_page").count()
        )
    )
    actual = np.array([in_degrees.get(page, 0) for page in range(num_pages)])
    expected = brute_force.expected_inlinks(num_pages)
    z_scores = (actual - expected) / np.sqrt(expected)
    assert np.abs(z_scores[:50]).max() < 4
    assert np.mean(z_scores**2) == pytest.approx(1, abs=0.05)


def test_links_depend_on_seed_but_not_partition_count(spark):
    baseline = collect_sorted_rows(generate_power_law_links(spark, 300, seed=5))
    with session_settings(spark, {"spark.linkloom.partitions": 7}):
        assert (
            collect_sorted_rows(generate_power_law_links(spark, 300, seed=5))
            == baseline
        )
    assert collect_sorted_rows(generate_power_law_links(spark, 300, seed=6)) != baseline


def test_out_degrees_stay_within_configured_bounds(spark):
    out_degrees = Counter(
        source
        for source, _ in collect_sorted_rows(generate_power_law_links(spark, 500, 0, 3))
    )
    assert set(out_degrees.values()) == {1, 2, 3} and len(out_degrees) < 500


@pytest.mark.parametrize(
    ("num_pages", "links"), [(0, []), (1, []), (2, [(0, 1), (1, 0)])]
)
def test_generates_graphs_with_up_to_two_pages(spark, num_pages, links):
    assert collect_sorted_rows(generate_power_law_links(spark, num_pages)) == links


@pytest.mark.parametrize("parameters", [(-1, 5, 20), (10, -1, 20), (10, 6, 5)])
def test_rejects_invalid_parameters(spark, parameters):
    with pytest.raises(SettingsError):
        generate_power_law_links(spark, *parameters)


def test_generation_does_not_shuffle(spark):
    assert "Exchange" not in get_physical_plan(generate_power_law_links(spark, 1_000))
