"""Link spam scoring based on the labels of neighbouring and same-site pages.

Spam pages tend to link to each other and share sites. The features count the labels of a page's
neighbours and same-site pages but exclude its own, which avoids target leakage and treats labelled
and unlabelled pages alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.models.evaluation import Outcome, area_under_curve, is_held_out
from linkloom.models.linear import fit_logistic
from linkloom.operators.links import (
    select_complete_links,
    join_endpoint_attributes,
    is_self_link,
    explode_endpoints,
    get_page_sites,
)
from linkloom.plans.lineage import materialize, materialize_to_parquet
from linkloom.plans.skew import lookup


def score_spam(links: DataFrame, catalog: DataFrame, verdicts: DataFrame) -> Outcome:
    """Assign each page a `spam_score` from 0 to 1. Held-out labels are used only for evaluation."""
    labels = verdicts.select("page_id", "is_spam").dropna()
    train_labels = labels.where(~is_held_out("page_id"))
    features = _build_features()
    pages = materialize(
        _count_neighbour_verdicts(links, train_labels)
        .join(_count_site_verdicts(catalog, train_labels), "page_id", "left")
        .fillna(0)
        .select("page_id", *[expr.alias(name) for name, expr in features.items()])
    )
    model = fit_logistic(
        pages.join(train_labels, "page_id"), list(features), F.col("is_spam")
    )
    scores = pages.select(
        "page_id",
        is_held_out("page_id").alias("held_out"),
        model.probability().alias("spam_score"),
    )
    held_out = scores.where("held_out").join(labels, "page_id")
    auc = area_under_curve(held_out, "spam_score", "is_spam")
    return Outcome(scores, model, {"auc": auc}).reported("the spam classifier")


def _build_features() -> dict[str, Column]:
    features = {}
    for relation in ("targets", "sources", "mates"):
        spam_count = F.col(f"spam_{relation}")
        non_spam_count = F.col(f"honest_{relation}")
        features[f"log_{relation}"] = F.log1p(relation)
        features[f"spam_lean_{relation}"] = (spam_count - non_spam_count) / (
            spam_count + non_spam_count + 1
        )
    return features


def _count_neighbour_verdicts(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Count each page's distinct targets and sources: total, labelled spam and labelled non-spam."""
    endpoints = explode_endpoints(
        join_endpoint_attributes(
            materialize_to_parquet(select_complete_links(links).distinct()),
            labels,
            "left",
        )
    )
    relations = {
        "targets": (F.col("is_source"), F.col("to_is_spam")),
        "sources": (~F.col("is_source"), F.col("from_is_spam")),
    }
    agg_exprs = []
    for relation, (matches_direction, is_spam) in relations.items():
        is_neighbour = matches_direction & ~is_self_link()
        agg_exprs += [
            F.count_if(is_neighbour).alias(relation),
            F.count_if(is_neighbour & is_spam).alias(f"spam_{relation}"),
            F.count_if(is_neighbour & ~is_spam).alias(f"honest_{relation}"),
        ]
    return endpoints.groupBy("page_id").agg(*agg_exprs)


def _count_site_verdicts(catalog: DataFrame, labels: DataFrame) -> DataFrame:
    """For each page with a site, count the site's other pages, in total and by spam label."""
    indicators = {
        "mates": F.lit(1),
        "spam_mates": F.col("is_spam").eqNullSafe(True).cast("int"),
        "honest_mates": F.col("is_spam").eqNullSafe(False).cast("int"),
    }
    pages = materialize(get_page_sites(catalog).join(labels, "page_id", "left"))
    site_totals = pages.groupBy("site").agg(
        *[F.sum(indicator).alias(name) for name, indicator in indicators.items()]
    )
    return lookup(pages, site_totals, "site").select(
        "page_id",
        *[
            (F.col(name) - indicator).alias(name)
            for name, indicator in indicators.items()
        ],
    )
