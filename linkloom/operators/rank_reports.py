"""Reports on a rank table with `page_id` and `rank` columns.

Some also need each page's `in_links`. `rank_graph` returns that column, and `with_inlinks` adds it
to stored ranks. The reports read their input more than once, so it should be materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.errors import SettingsError
from linkloom.functions.draws import DEFAULT_SEED, uniform_integer
from linkloom.functions.scores import quantize_score
from linkloom.operators.links import inlink_counts
from linkloom.plans.lineage import materialize, measure
from linkloom.plans.ordering import get_top_n, with_running_totals
from linkloom.plans.skew import LookupTable, lookup, repeat_rows, top_per_group

TOP_PAGES = 20
TIERS_PER_MILLE = (100, 250, 500, 750, 900, 990, 999)


def with_inlinks(ranks: DataFrame, links: DataFrame) -> DataFrame:
    """Add an `in_links` count, defaulting to 0. Links are aggregated before the join."""
    return ranks.join(inlink_counts(links), "page_id", "left").fillna(0, ["in_links"])


def _scored(ranks: DataFrame) -> DataFrame:
    return ranks.withColumn("_score", quantize_score("rank"))


def _rank_sort_order() -> list[Column]:
    return [F.desc("_score"), F.asc("page_id")]


def get_top_pages(ranks: DataFrame, top_n: int = TOP_PAGES) -> DataFrame:
    """Return the top-ranked pages with `place` as the first column. Ties go to the smaller id."""
    return get_top_n(_scored(ranks), _rank_sort_order(), top_n).select(
        "place", *ranks.columns
    )


def get_top_pages_with_inlinks(ranks: DataFrame, top_n: int = TOP_PAGES) -> DataFrame:
    """Return the top-ranked pages with their `incoming_links` counts."""
    pages = ranks.select("page_id", "rank", F.col("in_links").alias("incoming_links"))
    return get_top_pages(pages, top_n).drop("place")


def get_top_pages_per_site(
    ranks: DataFrame, catalog: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each site's top-ranked pages, with their URLs and shares of the site's total rank."""
    sites = catalog.select("page_id", "site_id").dropna()
    ranks_with_site = materialize(
        _scored(ranks.select("page_id", "rank").join(sites, "page_id"))
    )
    totals = ranks_with_site.groupBy("site_id").agg(F.sum("rank").alias("site_rank"))
    share = F.try_divide("rank", "site_rank").alias("site_share")
    return (
        top_per_group(ranks_with_site, "site_id", _rank_sort_order(), top_n)
        .join(totals, "site_id")
        .join(catalog.select("page_id", "url"), "page_id")
        .select("site_id", "place", "page_id", "url", "rank", share)
    )


def _aggregate_by_link_count(ranks: DataFrame) -> DataFrame:
    return ranks.groupBy(F.col("in_links").alias("link_count")).agg(
        F.avg("rank").alias("avg_rank"), F.count("*").alias("num_pages")
    )


def average_rank_by_inlinks(ranks: DataFrame) -> DataFrame:
    """Return the mean rank and page count for each in-link count, in ascending order."""
    return _aggregate_by_link_count(ranks).orderBy("link_count")


def find_rank_outliers(ranks: DataFrame, min_lift: float = 3.0) -> DataFrame:
    """Return pages whose rank exceeds `min_lift` times the mean for their in-link count."""
    pages = ranks.select("page_id", "rank", F.col("in_links").alias("link_count"))
    lift = F.try_divide("rank", "avg_rank")
    return (
        lookup(pages, _aggregate_by_link_count(ranks), "link_count")
        .where(F.round(lift, 6) > min_lift)
        .select("page_id", "rank", "link_count", "avg_rank", lift.alias("lift"))
    )


def ranking(ranks: DataFrame) -> DataFrame:
    """Return every page with its `place` and the cumulative share of rank (`running_share`)."""
    total = ranks.agg(F.sum("rank")).first()[0]
    ranked = with_running_totals(
        _scored(ranks.select("page_id", "rank")),
        _rank_sort_order(),
        place=F.lit(1),
        held=F.col("rank"),
    )
    share = F.try_divide("held", F.lit(total or 0.0))
    return ranked.select("page_id", "rank", "place", share.alias("running_share"))


def compute_rank_concentration(ranks: DataFrame) -> DataFrame:
    """Summarize rank inequality in one row: the top 1% and 10% shares and the Gini index."""
    num_pages = ranks.count()
    ranked = with_running_totals(
        ranks.select("page_id", "rank"), ["rank", "page_id"], position=F.lit(1)
    )
    total, position = F.sum("rank"), F.col("position")

    def top_quantile_share(num_quantiles: int) -> Column:
        cutoff = num_pages * (num_quantiles - 1) // num_quantiles
        return F.try_divide(F.sum(F.when(position > cutoff, F.col("rank"))), total)

    gini_numerator = F.sum((2 * position - num_pages - 1) * F.col("rank"))
    return ranked.agg(
        F.count("*").alias("num_pages"),
        total.alias("total_rank"),
        top_quantile_share(100).alias("top_1pct_share"),
        top_quantile_share(10).alias("top_10pct_share"),
        F.try_divide(gini_numerator, total * num_pages).alias("gini"),
    ).where(F.col("num_pages") > 0)


def compute_inlink_correlation(ranks: DataFrame) -> DataFrame:
    """Return one row with the Pearson and Spearman correlations between rank and in-link count.

    Both are null if either variable is constant across all pages.
    """
    pages = _scored(ranks.select("rank", "in_links"))
    ranked = _with_mean_positions(pages, ["_score", "in_links"])
    has_variance = (F.min("_score") < F.max("_score")) & (
        F.min("in_links") < F.max("in_links")
    )

    def correlation(x: str, y: str) -> Column:
        return F.when(
            has_variance,
            F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)),
        )

    return ranked.agg(
        F.count("*").alias("num_pages"),
        correlation("rank", "in_links").alias("pearson"),
        correlation("_score_position", "in_links_position").alias("spearman"),
    )


def _with_mean_positions(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `<column>_position` per column: the row's ascending sort position, averaged over ties."""
    value_counts = (
        df.unpivot([], columns, "column", "value").groupBy("column", "value").count()
    )
    value_counts = with_running_totals(
        value_counts, ["value"], ["column"], last=F.col("count")
    )
    positions = LookupTable.of(
        value_counts.withColumn("position", F.expr("last - (count - 1) / 2"))
    )
    for column in columns:
        aliases = {column: "value", f"{column}_position": "position"}
        df = lookup(
            df, positions.where(F.col("column") == column).select(**aliases), column
        )
    return df


def estimate_tier_thresholds(
    ranks: DataFrame, per_mille: Sequence[int] = TIERS_PER_MILLE, accuracy: int = 10_000
) -> DataFrame:
    """Return approximate rank quantiles, each off by at most `1 / accuracy` of the pages."""
    quantiles = F.percentile_approx(
        "rank", [tier / 1000 for tier in per_mille], accuracy
    )
    return (
        ranks.agg(quantiles.alias("thresholds"))
        .select(F.posexplode("thresholds").alias("tier", "threshold"))
        .select(F.get(F.lit(list(per_mille)), "tier").alias("per_mille"), "threshold")
    )


def sample_by_rank(
    ranks: DataFrame, num_draws: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample pages independently with replacement, with probability proportional to rank.

    Each page covers an interval of the cumulative weights, and each draw picks a random integer.
    Both are bucketed at about one draw per bucket, which turns the range join into an equi-join.
    """
    if num_draws < 0:
        raise SettingsError(f"the number of draws cannot be negative: {num_draws}")
    # Integer weights keep the sample reproducible despite floating-point noise between runs.
    weight = quantize_score("rank").cast("long")
    weighted_pages = ranks.select("page_id", "rank", weight.alias("tickets")).where(
        F.col("tickets") > 0
    )
    weighted_pages, metrics = measure(
        with_running_totals(weighted_pages, ["page_id"], end=F.col("tickets")),
        tickets=F.max("end"),
    )
    total_weight = metrics["tickets"] or 1
    bucket_size = max(1, total_weight // max(num_draws, 1))

    def get_bucket(offset: Column) -> Column:
        return F.call_function("div", offset, F.lit(bucket_size))

    first = F.col("end") - F.col("tickets")
    last = F.col("end") - 1
    page_buckets = repeat_rows(
        weighted_pages, get_bucket(last) - get_bucket(first) + 1, "nth"
    )
    page_buckets = page_buckets.withColumn("book", get_bucket(first) + F.col("nth"))
    draws = ranks.sparkSession.range(num_draws).select(
        uniform_integer(0, total_weight - 1, seed, "id").alias("ticket")
    )
    return (
        draws.withColumn("book", get_bucket(F.col("ticket")))
        .join(page_buckets, "book")
        .where(F.col("ticket").between(first, last))
        .groupBy("page_id", "rank")
        .agg(F.count("*").alias("draws"))
    )
