"""Tests that skew-safe plans match their plain equivalents and spread rows across partitions."""

from __future__ import annotations

from collections import Counter
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from linkloom import SettingsError
from linkloom.plans import skew
from linkloom.plans.lineage import measure, get_shared_folder, new_work_folder
from linkloom.plans.ordering import get_top_n, with_running_totals
from linkloom.plans.skew import (
    latest_per_key,
    lookup,
    repeat_rows,
    tiled_join,
    top_per_group,
)
from linkloom.plans.tuning import (
    MAX_ROWS_PER_TASK,
    get_broadcast_threshold,
    choose_num_partitions,
    session_settings,
)
from linkloom.sources.schemas import BIGINT, STRING, columns
from tests.comparing import get_physical_plan, collect_sorted_rows

FACTS_SCHEMA = columns(key=BIGINT, fact=BIGINT)
DETAILS_SCHEMA = columns(key=BIGINT, detail=STRING)
SKEWED_ROWS = (
    [(7, n) for n in range(300)] + [(n, 0) for n in range(30)] + [(None, 1)] * 40
)


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    rows = df.withColumn("partition", F.spark_partition_id()).collect()
    partition_sizes = Counter(row.partition for row in rows)
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(as_if_huge, frame, how):
    facts = frame(SKEWED_ROWS, FACTS_SCHEMA)
    details = frame([(7, "hot"), (8, None), (None, "x"), (99, "y")], DETAILS_SCHEMA)
    assert collect_sorted_rows(
        lookup(facts, details, "key", how)
    ) == collect_sorted_rows(facts.join(details, "key", how))


def test_lookup_spreads_hot_key_across_partitions(as_if_huge, frame):
    facts = frame(SKEWED_ROWS, FACTS_SCHEMA)
    details = frame([(7, "hot")], DETAILS_SCHEMA)
    assert max_partition_fraction(facts.join(details, "key")) == 1
    assert max_partition_fraction(lookup(facts, details, "key")) < 0.6


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (10_000, False)])
def test_lookup_broadcasts_based_on_measured_size(spark, frame, length, is_broadcast):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}):
        joined = lookup(
            frame(SKEWED_ROWS, FACTS_SCHEMA),
            frame([(7, "x" * length)], DETAILS_SCHEMA),
            "key",
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined)) == is_broadcast


@pytest.mark.parametrize(
    ("length", "join"), [(10, "ShuffledHashJoin"), (10_000, "SortMergeJoin")]
)
def test_lookup_uses_hash_join_only_when_build_side_fits_in_task(
    as_if_huge, frame, monkeypatch, length, join
):
    monkeypatch.setattr(skew, "MOST_HASHED_BYTES", 1_000)
    assert join in get_physical_plan(
        lookup(
            frame(SKEWED_ROWS, FACTS_SCHEMA),
            frame([(7, "x" * length)], DETAILS_SCHEMA),
            "key",
        )
    )


def test_tiled_join_spreads_key_skewed_on_both_sides(as_if_huge, frame):
    left = frame(
        [(7, n) for n in range(40)] + [(1, 1), (2, 2), (None, 3)], FACTS_SCHEMA
    )
    right = frame(
        [(7, str(n)) for n in range(25)] + [(1, "a"), (3, "b")], DETAILS_SCHEMA
    )
    joined = tiled_join(left, right, "key")
    assert collect_sorted_rows(joined) == collect_sorted_rows(left.join(right, "key"))
    assert max_partition_fraction(joined) < 0.6


def test_repeat_rows_spreads_copies_across_partitions(as_if_huge, frame):
    counts = {1: 0, 2: 1, 3: 8, 4: 9, 5: 200, 6: None}
    repeated = repeat_rows(frame(counts.items(), FACTS_SCHEMA), F.col("fact"), "nth")
    expected = [(key, n, nth) for key, n in counts.items() for nth in range(n or 0)]
    assert collect_sorted_rows(repeated) == expected
    assert max_partition_fraction(repeated) < 0.6


def test_running_totals_continue_across_blocks(as_if_huge, frame):
    values = range(100, 0, -1)
    df = frame([(0, n) for n in values], FACTS_SCHEMA)
    totals = with_running_totals(df, [F.desc("fact")], total=F.col("fact"))
    assert collect_sorted_rows(totals.select("total", "fact")) == list(
        zip(accumulate(values), values)
    )


def test_running_totals_restart_for_each_group(as_if_huge, frame):
    group_sizes = {None: 150, 1: 2, 2: 200, 3: 1}
    rows = [(key, n) for key, size in group_sizes.items() for n in range(size)]
    positions = with_running_totals(
        frame(rows, FACTS_SCHEMA), ["fact"], ["key"], position=F.lit(1)
    )
    assert collect_sorted_rows(positions) == [(key, n, n + 1) for key, n in rows]


def test_top_per_group_applies_limit_before_shuffle(frame):
    top_df = top_per_group(
        frame(SKEWED_ROWS, FACTS_SCHEMA).repartition(2), "key", [F.desc("fact")], 2
    )
    assert collect_sorted_rows(top_df.where("key = 7")) == [(7, 298, 2), (7, 299, 1)]
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


def test_top_n_avoids_full_sort(frame):
    top_df = get_top_n(frame(SKEWED_ROWS, FACTS_SCHEMA), [F.desc("fact")], 2)
    assert [tuple(row) for row in top_df.collect()] == [(7, 299, 1), (7, 298, 2)]
    assert "TakeOrderedAndProject" in get_physical_plan(top_df)


def test_latest_per_key(frame):
    df = frame([(1, 5), (1, 9), (1, 9), (2, 0)], FACTS_SCHEMA)
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["fact"])) == [
        (1, 9),
        (2, 0),
    ]


def test_measure_handles_empty_input(frame):
    df, metrics = measure(
        frame(SKEWED_ROWS, FACTS_SCHEMA).limit(0),
        count=F.count("*"),
        most=F.max("fact"),
    )
    assert df.isEmpty() and metrics == {"count": 0, "most": None}


def test_work_folders_are_unique_and_under_shared_folder(spark):
    first = new_work_folder(spark, "test")
    second = new_work_folder(spark, "test")
    assert first != second and first.startswith(get_shared_folder(spark) + "/")


def mock_session_without_checkpoint_dir(master):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(sparkContext=context, conf={})


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master.example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session_without_checkpoint_dir(master))


def test_checkpoint_dir_is_optional_in_local_mode():
    assert Path(
        get_shared_folder(mock_session_without_checkpoint_dir("local[2]"))
    ).is_dir()


def test_settings_are_restored_after_failure(spark):
    original_conf = spark.conf.getAll
    settings = {"spark.sql.shuffle.partitions": 1, "a.b": 2}
    with pytest.raises(KeyError), session_settings(spark, settings):
        raise KeyError
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    ("text", "limit"), [("-1", -1), ("500", 500), ("500b", 500), ("2MB", 2 << 20)]
)
def test_broadcast_threshold_parses_size_units(spark, text, limit):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": text}):
        assert get_broadcast_threshold(spark) == limit


def test_broadcast_threshold_has_default_for_measured_sizes(spark):
    assert get_broadcast_threshold(spark) == 30 << 20


def test_partition_count_scales_with_row_count(spark):
    assert choose_num_partitions(spark, 0) == 2
    assert choose_num_partitions(spark, 10**11) > 10_000


@pytest.mark.parametrize("rows", [10**8, 10**11, 10**13])
def test_rows_per_task_are_bounded_at_any_scale(spark, rows):
    assert rows / choose_num_partitions(spark, rows) <= MAX_ROWS_PER_TASK
