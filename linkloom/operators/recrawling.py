"""Schedule recrawls and compare crawl results with the stored links."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.errors import SettingsError
from linkloom.functions.changes import utc_day
from linkloom.functions.scores import quantize_score
from linkloom.operators.links import ENDPOINT_COLUMNS, select_complete_links
from linkloom.plans.lineage import materialize
from linkloom.plans.ordering import with_running_totals
from linkloom.plans.skew import lookup

REQUESTS_PER_ROUND = 10
# Cap on a page's age, also used for pages that have never been fetched.
MAX_AGE_DAYS = 30
# The rank of a page with no in-links.
MIN_RANK = 0.15


def build_crawl_queue(
    ranks: DataFrame,
    catalog: DataFrame,
    fetches: DataFrame,
    today: date,
    requests_per_round: int = REQUESTS_PER_ROUND,
) -> DataFrame:
    """Return the catalog pages that have a site and a URL, with their queue position in `place`.

    A page's `priority` is its rank times its `age_days`, the days since its last fetch. Each
    `crawl_round` takes the next highest-priority pages of every site, to avoid overloading a site.
    """
    if requests_per_round < 1:
        raise SettingsError(
            f"a round needs at least one request, not {requests_per_round}"
        )
    last_fetches = fetches.groupBy("page_id").agg(
        F.max(utc_day("fetched_at")).alias("visited")
    )
    age = F.coalesce(
        (today - date(1970, 1, 1)).days - F.col("visited"), F.lit(MAX_AGE_DAYS)
    )
    pages = materialize(
        catalog.dropna(subset=["site_id", "url"])
        .join(ranks.select("page_id", "rank"), "page_id", "left")
        .join(last_fetches, "page_id", "left")
        .withColumn(
            "age_days",
            F.greatest(F.least(age, F.lit(MAX_AGE_DAYS)), F.lit(0)).cast("int"),
        )
        .withColumn("priority", F.coalesce("rank", F.lit(MIN_RANK)) * F.col("age_days"))
        .drop("rank", "visited")
    )
    priority_order = [quantize_score("priority").desc(), "page_id"]
    site_positions = with_running_totals(
        pages, priority_order, ["site_id"], crawl_round=F.lit(1)
    )
    round_number = F.ceil(F.col("crawl_round") / requests_per_round).cast("int")
    scheduled = site_positions.withColumn("crawl_round", round_number)
    return with_running_totals(
        scheduled, ["crawl_round", *priority_order], place=F.lit(1)
    )


def compare_crawls(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each pair in either link table with its `old_copies`, `new_copies` and `status`.

    A pair in the new crawl is 'kept' or 'added'. Any other pair is 'removed' if the new crawl has
    other links from its source page, and 'unvisited' if it has none.
    """
    old = select_complete_links(old)
    new = select_complete_links(new)
    is_new = F.col("is_new")
    pairs = (
        old.withColumn("is_new", F.lit(False))
        .union(new.withColumn("is_new", F.lit(True)))
        .groupBy(*ENDPOINT_COLUMNS)
        .agg(
            F.count_if(~is_new).alias("old_copies"),
            F.count_if(is_new).alias("new_copies"),
        )
    )
    visited = new.select("from_page", F.lit(True).alias("visited")).distinct()
    status = (
        F.when(F.col("old_copies") == 0, "added")
        .when(F.col("new_copies") > 0, "kept")
        .when(F.col("visited"), "removed")
        .otherwise("unvisited")
    )
    enriched = lookup(pairs, visited, "from_page", "left", skew_of=old.union(new))
    return enriched.select(*pairs.columns, status.alias("status"))


def derive_link_changes(crawl_diff: DataFrame) -> DataFrame:
    """Return the changes that sync the old links with the new, with `op` 'add' or 'remove'."""
    op = F.when(F.col("status") == "added", "add").when(
        F.col("status") == "removed", "remove"
    )
    return crawl_diff.select(*ENDPOINT_COLUMNS, op.alias("op")).dropna(subset="op")
