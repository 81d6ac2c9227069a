"""Personalised PageRank, seeded with trusted pages or with a topic's entry pages."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.matrix import LinkMatrix
from linkloom.operators.pagerank import Surfer, rank_graph
from linkloom.plans.lineage import materialize, measure
from linkloom.plans.ordering import with_running_totals
from linkloom.plans.reshaping import stack_variants
from linkloom.plans.skew import LookupTable, lookup

TOPICS_PER_PASS = 16


def compute_trust_rank(links: DataFrame, spam_labels: DataFrame) -> DataFrame:
    """Compute each page's rank and the portion that originates from pages labelled as not spam.

    A high rank with a low trusted share indicates a link farm.
    """
    trusted_pages = spam_labels.where(~F.col("is_spam")).select(
        "page_id", F.lit(1.0).alias("trust")
    )
    trust = F.coalesce("trust", F.lit(0.0))
    graph = LinkMatrix.build(links).annotate(trusted_pages)
    ranks = rank_graph(
        graph, Surfer(), Surfer("trusted_rank", start=trust, restart=trust)
    )
    share = F.col("trusted_rank") / F.col("rank")
    return ranks.select("page_id", "rank", "trusted_rank", share.alias("trusted_share"))


def rank_topics(links: DataFrame, topic_pages: DataFrame) -> DataFrame:
    """Compute personalised PageRank per topic, starting and restarting at its seed pages.

    Pages with zero rank for a topic get no row for it. Topics are ranked in batches of up to
    `TOPICS_PER_PASS`, which share each pass over the links.
    """
    graph = LinkMatrix.build(links)
    topics, preferences, num_topics = _build_topic_preferences(graph, topic_pages)
    batches = [
        preferences.select(
            "topic_no", "page_id", F.col("preference").alias("rank")
        ).limit(0)
    ]
    for batch_start in range(1, num_topics + 1, TOPICS_PER_PASS):
        topic_ids = range(
            batch_start, min(batch_start + TOPICS_PER_PASS, num_topics + 1)
        )
        batches.append(_rank_topic_batch(graph, preferences, topic_ids))
    ranks = reduce(DataFrame.unionByName, batches)
    topic_ranks = lookup(ranks, topics, "topic_no")
    return topic_ranks.select("topic", "page_id", "rank")


def _build_topic_preferences(
    graph: LinkMatrix, topic_pages: DataFrame
) -> tuple[LookupTable, DataFrame, int]:
    """Return the numbered topics, the seed weights normalized per topic, and the topic count."""
    weight = F.col("weight")
    valid_pages = topic_pages.where((weight > 0) & (weight < math.inf))
    seed_pages = materialize(valid_pages.join(graph.page_ids, "page_id", "left_semi"))
    # Fall back to scaled-down weights when the sum of the raw weights overflows.
    scaled_weight = weight / 2.0**64
    normalized_weight = F.when(
        F.col("total") < math.inf, weight / F.col("total")
    ).otherwise(F.try_divide(scaled_weight, "scaled_total"))
    totals = seed_pages.groupBy("topic").agg(
        F.sum(weight).alias("total"), F.sum(scaled_weight).alias("scaled_total")
    )
    numbered_topics = with_running_totals(totals, ["topic"], topic_no=F.lit(1))
    numbered_topics, metrics = measure(numbered_topics, topics=F.count("*"))
    topics = LookupTable.of_stored(numbered_topics)
    preferences = lookup(seed_pages, topics, "topic").withColumn(
        "preference", normalized_weight
    )
    return topics, preferences, metrics["topics"]


def _rank_topic_batch(
    graph: LinkMatrix, preferences: DataFrame, topic_ids: range
) -> DataFrame:
    topic_no = F.col("topic_no")
    pivot_columns = [
        F.sum(F.when(topic_no == topic_id, F.col("preference"))).alias(
            f"preference_{topic_id}"
        )
        for topic_id in topic_ids
    ]
    batch = preferences.where(topic_no.between(topic_ids[0], topic_ids[-1]))
    surfers = []
    for topic_id in topic_ids:
        preference = F.coalesce(f"preference_{topic_id}", F.lit(0.0))
        surfers.append(Surfer(f"rank_{topic_id}", start=preference, restart=preference))
    ranks = stack_variants(
        rank_graph(
            graph.annotate(batch.groupBy("page_id").agg(*pivot_columns)), *surfers
        ),
        [
            {"topic_no": F.lit(topic_id), "rank": F.col(f"rank_{topic_id}")}
            for topic_id in topic_ids
        ],
    )
    return ranks.where(F.col("rank") > 0).select("topic_no", "page_id", "rank")
