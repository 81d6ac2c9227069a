"""Generate random power-law link graphs in which pages with low ids receive the most links.

Each page samples its targets, with replacement, from the other pages; page `j` has weight
`1 / sqrt(j + 1)`. The resulting links are deduplicated.

Targets are chosen by inverse transform sampling over the cumulative weights. These have a closed
form, so sampling needs only arithmetic: no weight table, join or shuffle.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.errors import SettingsError
from linkloom.functions.draws import DEFAULT_SEED, uniform, uniform_integer
from linkloom.plans.skew import explode_range
from linkloom.plans.tuning import choose_num_partitions

NUM_PAGES = 1_000
MIN_LINKS = 5
MAX_LINKS = 20

# The Riemann zeta function at 1/2, which is the constant term of the cumulative weight series.
ZETA_HALF = -1.4603545088095868
# With at least this many terms, the cumulative weight series is accurate to ten decimal places.
EXACT_TERMS = 24


def generate_power_law_links(
    spark: SparkSession,
    num_pages: int = NUM_PAGES,
    min_links: int = MIN_LINKS,
    max_links: int = MAX_LINKS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate links among pages 0 to `num_pages - 1`, without self-links or duplicates.

    Each page samples `min_links` to `max_links` targets, so it can have fewer than `min_links`
    links after deduplication. The output is deterministic for a seed, regardless of partitioning.
    """
    if num_pages < 0:
        raise SettingsError(f"the number of pages cannot be negative: {num_pages}")
    if not 0 <= min_links <= max_links:
        raise SettingsError(
            f"not a range of links per page: {min_links} to {max_links}"
        )
    source = F.col("from_page")
    requested_draws = uniform_integer(min_links, max_links, seed, source)
    num_draws = F.least(requested_draws, F.lit(num_pages - 1))
    pages = (
        spark.range(
            0, num_pages, 1, choose_num_partitions(spark, num_pages * max_links)
        )
        .select(F.col("id").alias("from_page"))
        .where(num_draws > 0)
        .withColumns(
            {"below": cumulative_weight(source), "own": 1 / F.sqrt(source + 1)}
        )
    )

    # To avoid self-links, sample without the source's weight interval, then shift to skip over it.
    point = uniform(seed, source, "draw") * (
        cumulative_weight(F.lit(num_pages)) - F.col("own")
    )
    is_below_source = (F.col("point") < F.col("below")) | (source == num_pages - 1)
    shifted_point = F.col("point") + F.when(is_below_source, 0.0).otherwise(
        F.col("own")
    )
    # Clamp the target so rounding errors cannot produce a self-link or an id past the last page.
    target = F.when(is_below_source, F.least("found", source - 1)).otherwise(
        F.least(F.greatest("found", source + 1), F.lit(num_pages - 1))
    )
    return (
        pages.withColumn("draw", explode_range(num_draws))
        .withColumn("point", point)
        .withColumn("moved", shifted_point)
        .withColumn("boundary", _nearest_boundary(F.col("moved")))
        .withColumn("found", _page_at_point(F.col("boundary"), F.col("moved")))
        .select(source, target.alias("to_page"))
        .distinct()
    )


def cumulative_weight(page_id: Column) -> Column:
    """Return the total weight of all pages with a lower id, using the Euler-Maclaurin formula."""
    exact_sums = list(accumulate((k**-0.5 for k in range(1, EXACT_TERMS)), initial=0.0))
    n = F.greatest(page_id, F.lit(1)).cast("double")
    series = ZETA_HALF + (2 * n + 0.5 - 1 / (24 * n) + 1 / (384 * n * n * n)) / F.sqrt(
        n
    )
    index = F.least(page_id, F.lit(EXACT_TERMS)).cast("int")
    return F.coalesce(F.get(F.lit(exact_sums), index), series)


def _nearest_boundary(point: Column) -> Column:
    """Invert the series' leading terms to find the page whose interval starts nearest `point`."""
    root = (point - ZETA_HALF) / 2
    return F.floor(root * root)


def _page_at_point(boundary: Column, point: Column) -> Column:
    return F.when(cumulative_weight(boundary) <= point, boundary).otherwise(
        boundary - 1
    )
