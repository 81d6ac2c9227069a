"""Alternatives to the default ten-iteration PageRank, and convergence diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.operators import convergence, personalised, rank_tuning, site_ranks
from linkloom.operators.fetches import follow_redirects
from linkloom.operators.graph import Graph
from linkloom.operators.hits import hub_and_authority_scores
from linkloom.operators.matrix import LinkMatrix
from linkloom.operators.pagerank import pagerank, compute_rank_probabilities
from linkloom.operators.random_walks import walk_ranks
from linkloom.plans.lineage import materialize_to_parquet
from linkloom.sources.crawl import Crawl
from linkloom.sources.schemas import BIGINT, DOUBLE, INT, columns, create_literal_df

MASS_TRACE = columns(iteration=INT, total_rank=DOUBLE, num_pages=BIGINT)
CHANGE_TRACE = columns(iteration=INT, mean_change=DOUBLE, max_change=DOUBLE)
# (iteration count, damping factor) pairs, from zero iterations to a long run with a high factor.
SETTINGS = ((0, 0.85), (1, 0.85), (5, 0.5), (25, 0.9))


def rank_with_parameters(
    spark: SparkSession, folder: str, settings: tuple[tuple[int, float], ...] = SETTINGS
) -> DataFrame:
    """Compute PageRank for several combinations of iteration count and damping factor.

    Useful for comparing settings before choosing one. Returns `num_iterations`, `damping`,
    `page_id` and `rank`. Invalid settings are rejected before any computation starts.
    """
    return rank_tuning.rank_with_settings(Crawl(spark, folder).links, settings)


def rank_mass_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total rank after every second iteration, to show leakage at dangling pages.

    Without leakage, `total_rank` would equal `num_pages` at every `iteration`. A gap that suddenly
    widens between runs usually means that part of the crawl is missing.
    """
    _, trace_rows = convergence.rank_with_mass_trace(
        Graph.build(Crawl(spark, folder).links)
    )
    return create_literal_df(spark, trace_rows, MASS_TRACE)


def rank_convergence_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-iteration rank deltas, to show whether ten iterations are enough to converge.

    The total rank can be stable while individual ranks still oscillate. Returns `mean_change` and
    `max_change` over all pages for each `iteration`.
    """
    deltas = convergence.compute_rank_deltas(Graph.build(Crawl(spark, folder).links))
    trace_rows = [(iteration, *delta) for iteration, delta in enumerate(deltas, 1)]
    return create_literal_df(spark, trace_rows, CHANGE_TRACE)


def rank_until_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Run PageRank to convergence and return the ranks with the iteration count.

    Use this when ranks must not depend on an arbitrary iteration count. Stops once the mean rank
    change falls below 0.0001, or after 100 iterations.
    """
    ranks, iterations = convergence.rank_until_settled(
        LinkMatrix.build(Crawl(spark, folder).links)
    )
    return ranks.withColumn("num_iterations", F.lit(iterations))


def rank_without_leak(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ranks as probabilities, redistributing dangling pages' rank across all pages.

    The ranks sum to 1, so they can be read as visit probabilities and compared between crawls with
    different numbers of dangling pages.
    """
    return compute_rank_probabilities(Crawl(spark, folder).links)


def rank_damping_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the sensitivity of the ranks and the top 20 pages to the damping factor.

    Shows whether a conclusion depends on the factor. Returns one row each for 50, 70, 85 and 95
    percent; `mean_shift` and `top20_shared` are relative to the 85 percent baseline.
    """
    return rank_tuning.run_damping_sweep(Crawl(spark, folder).links)


def rank_weighted_links(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weighted PageRank, giving intra-site links a quarter of the weight of other links.

    Menu and footer links are a weaker signal than external links. A link is intra-site only if the
    catalog maps both endpoints to the same site.
    """
    crawl = Crawl(spark, folder)
    return site_ranks.rank_discounting_own_site(crawl.links, crawl.catalog)


def rank_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Compute personalised PageRank for each topic, restarting at its seed pages.

    Measures importance within a topic rather than globally. Restart probability is proportional to
    the seed weights, which must be finite and positive. Returns `topic`, `page_id` and `rank` for
    the pages reached from the topic's seeds.
    """
    crawl = Crawl(spark, folder)
    return personalised.rank_topics(crawl.links, crawl.topic_pages)


def trusted_rank_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each page's rank that comes from pages labeled non-spam (TrustRank).

    A link farm can inflate rank but not trust, so a high `rank` with a low `trusted_share` flags a
    page for review. Unlabeled pages are not trusted.
    """
    crawl = Crawl(spark, folder)
    return personalised.compute_trust_rank(crawl.links, crawl.verdicts)


def site_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute site-level PageRank from cross-site links.

    Intra-site links are excluded, so a site cannot boost its own rank. Returns `site_id`, `rank`,
    and the cross-site link counts `in_links` and `out_links`.
    """
    crawl = Crawl(spark, folder)
    return site_ranks.rank_sites(crawl.links, crawl.catalog)


def rank_after_redirects(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank after resolving redirects, so links to a moved page count for its new URL.

    Otherwise a page loses its rank whenever it moves. Redirecting pages get no rank, and links
    that lead into a redirect loop are dropped.
    """
    crawl = Crawl(spark, folder)
    return pagerank(
        materialize_to_parquet(follow_redirects(crawl.links, crawl.fetches))
    )


def hubs_and_authorities(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each page's HITS hub and authority scores.

    Unlike PageRank, the `hub` score credits a page for the quality of its out-links. Duplicates and
    self-links are ignored, and `hub` and `authority` each sum to 1.
    """
    return hub_and_authority_scores(Crawl(spark, folder).links)


def random_walk_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate converged PageRank from the visit counts of Monte Carlo random walks.

    An independent cross-check on power iteration, with accuracy that depends only on the number of
    walks. Returns `page_id` and `approx_rank`; results are deterministic.
    """
    return walk_ranks(Crawl(spark, folder).links)
