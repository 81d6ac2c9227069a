"""Remove boilerplate lines, defined as lines that occur on many distinct sites.

Each task pre-aggregates its lines into one HyperLogLog sketch of sites per line hash. The sketches
are then merged, so even the most frequent line costs only one small row per task. Exact counts are
computed only for lines whose estimate is too close to the threshold to be reliable.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.errors import SettingsError
from linkloom.functions.draws import scramble
from linkloom.llm.rows import wrap_in_struct, document_key
from linkloom.plans.lineage import materialize_to_parquet
from linkloom.plans.skew import lookup

# Use two hashes, because a single 64-bit hash can collide at corpus scale.
LINE_HASH_COLUMNS = ["hash_a", "hash_b"]
PADDING_CHARS = " \t\r\x0b\x0c"
# Trust an estimate that is this many standard errors, plus one site, away from the threshold.
MARGIN_STD_ERRORS = 6
ADDED_COLUMNS = ["n_lines", "removed_lines"]


def remove_boilerplate(
    docs: DataFrame,
    *,
    site: Column | str = "source",
    min_sites: int = 5,
    precision: int = 12,
) -> DataFrame:
    """Remove from `text` every line found on `min_sites` or more distinct sites.

    Adds `n_lines` (the count before removal) and `removed_lines`. Lines are split on line feeds and
    trimmed for comparison. Each sketch has 2 ** `precision` registers; lower precision means more
    lines need an exact count. Repeats within a site, including duplicate rows, count once.

    Blank lines are kept. A null site is not counted, but its documents are still cleaned. Null text
    stays null and has zero lines; text with every line removed becomes empty. Each input row
    produces one output row regardless of `doc_id`, and empty input produces none. Other columns
    pass through unless their names conflict with an output column.
    """
    if min_sites < 2 or not 4 <= precision <= 21:
        raise SettingsError(
            "boilerplate needs two sites or more, and a precision from 4 to 21"
        )
    lines = materialize_to_parquet(
        _hash_lines(docs, F.col(site) if isinstance(site, str) else site)
    )
    removals = (
        lookup(
            lines,
            find_boilerplate_lines(lines, min_sites, precision),
            LINE_HASH_COLUMNS,
            "left_semi",
        )
        .groupBy("key")
        .agg(F.collect_set("number").alias("removed"))
    )
    rows = lookup(
        wrap_in_struct(docs, ADDED_COLUMNS, key=document_key()), removals, "key", "left"
    )
    rows = rows.withColumn("lines", F.split("row.text", "\n"))
    kept_indices = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed"
    )
    cleaned_text = F.array_join(
        F.transform(kept_indices, lambda i: F.get("lines", i)), "\n"
    )
    return rows.select(
        F.col("row")
        .withField("text", F.coalesce(cleaned_text, "row.text"))
        .alias("row"),
        F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce(F.array_size("removed"), F.lit(0)).alias("removed_lines"),
    ).select("row.*", *ADDED_COLUMNS)


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, precision: int
) -> DataFrame:
    """Return the hashes of lines with at least `min_sites` distinct `site` values."""
    error_margin = 1 + min_sites * MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**precision)
    site_lines = lines.where(F.col("site").isNotNull())
    approx_sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", precision)).alias(
        "spread"
    )
    candidates = materialize_to_parquet(
        site_lines.groupBy(*LINE_HASH_COLUMNS)
        .agg(approx_sites)
        .where(F.col("spread") >= min_sites - error_margin)
    )
    is_above_margin = F.col("spread") > min_sites + error_margin
    confirmed = (
        lookup(
            site_lines,
            candidates.where(~is_above_margin).select(LINE_HASH_COLUMNS),
            LINE_HASH_COLUMNS,
            "left_semi",
        )
        .groupBy(*LINE_HASH_COLUMNS)
        .agg(F.count_distinct("site").alias("spread"))
        .where(F.col("spread") >= min_sites)
    )
    return candidates.where(is_above_margin).union(confirmed).select(LINE_HASH_COLUMNS)


def _hash_lines(docs: DataFrame, site: Column) -> DataFrame:
    """Return the document key, site hash, line number and line hashes of each non-blank line."""
    # Hash the site name, because HLL sketches ignore empty strings.
    site = F.when(site.isNotNull(), F.xxhash64(site))
    hashes = [
        scramble(seed, "line").alias(name)
        for seed, name in enumerate(LINE_HASH_COLUMNS)
    ]
    return (
        docs.select(document_key().alias("key"), site.alias("site"), "text")
        .select(
            "key", "site", F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(PADDING_CHARS)))
        .where(F.col("line") != "")
        .select("key", "site", "number", *hashes)
    )
