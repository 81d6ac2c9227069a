"""Build a tree of path templates per host, with the rate of bad URLs under each template.

All trees are built together, one level per iteration, from per-branch aggregates. A host's URLs are
never collected in one place, so there is no limit on the number of URLs per host.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.errors import SettingsError
from linkloom.plans.lineage import materialize, measure
from linkloom.plans.skew import lookup

# Inherently variable tokens: hexadecimal identifiers (such as UUIDs) and numbers.
HEX_ID_PATTERN = (
    r"(?<![\w-])(?=[0-9a-f-]*[0-9])(?=[0-9a-f-]*[a-f])[0-9a-f-]{12,}(?![\w-])"
)
NUMBER_PATTERN = "[0-9]+"
COUNT_COLUMNS = ("paths", "labelled", "bad")


@dataclass(frozen=True)
class TemplateTree:
    """Configures and builds path template trees.

    A segment becomes the wildcard `*` if it has fewer than `min_paths` distinct paths under it, or
    if its bad-label rate is within `significance` standard errors of its parent's. The remaining
    siblings are merged, along with their subtrees, if their rates fall into the same one of `bands`
    equal-width bins. Each rate is smoothed with `smoothing` pseudo-counts at the parent's rate.
    Depth is capped at `levels`, and the last level holds the remainder of the path.
    """

    min_paths: int = 5
    significance: float = 2.0
    bands: int = 4
    smoothing: float = 4.0
    levels: int = 8

    def __post_init__(self) -> None:
        if (
            min(
                self.min_paths,
                self.significance,
                self.bands,
                self.smoothing,
                self.levels,
            )
            <= 0
        ):
            raise SettingsError("the settings of a template tree must be positive")

    def shape(self, path: Column) -> Column:
        """Split a path into segments, keeping trailing slashes and masking variable tokens."""
        masked_path = F.regexp_replace(
            F.regexp_replace(path, HEX_ID_PATTERN, "{id}"), NUMBER_PATTERN, "{n}"
        )
        return F.split(
            F.regexp_replace(masked_path, "^/", ""), r"(?<=/)(?!\z)", self.levels
        )

    def grow(self, urls: DataFrame) -> DataFrame:
        """Return the `template` and its `purity` (smoothed bad-label rate) per `host` and `shape`.

        `urls` needs `host`, `path` and `is_bad`, which is null for unlabelled rows. Duplicate paths
        count once, using the mean of their labels.
        """
        paths = urls.groupBy("host", "path").agg(
            F.avg(F.col("is_bad").cast("int")).alias("bad")
        )
        shapes, metrics = measure(
            paths.groupBy("host", self.shape(F.col("path")).alias("shape")).agg(
                F.count("*").alias("paths"),
                F.count("bad").alias("labelled"),
                F.coalesce(F.sum("bad"), F.lit(0.0)).alias("bad"),
            ),
            depth=F.max(F.size("shape")),
            purity=F.coalesce(
                F.sum("bad") / (F.sum("labelled") + self.smoothing), F.lit(0.0)
            ),
        )
        roots = _sum_counts(shapes, "host").select(
            "host", F.lit("/").alias("template"), self._purity(F.lit(metrics["purity"]))
        )
        frontier = lookup(shapes, roots, "host")
        completed = [frontier.limit(0)]
        for depth in range(1, (metrics["depth"] or 0) + 1):
            frontier = materialize(
                self._descend(frontier, F.element_at("shape", depth))
            )
            completed.append(frontier.where(F.size("shape") == depth))
            frontier = frontier.where(F.size("shape") > depth)
        return reduce(DataFrame.unionByName, completed).select(
            "host", "shape", "template", "purity"
        )

    def _descend(self, shapes: DataFrame, segment: Column) -> DataFrame:
        """Advance each shape from its current node (`template` and `purity`) to a child node."""
        node_keys = ["host", "template"]
        shapes = shapes.withColumn("segment", segment)
        branches = _sum_counts(shapes, *node_keys, "purity", "segment").withColumn(
            "child", self._child()
        )
        branches = materialize(branches)

        first, last = (
            F.rtrim(agg_fn("segment"), F.lit("/")) for agg_fn in (F.min, F.max)
        )
        child_name = (
            F.when(F.col("child.band").isNull(), "*")
            .when(first == last, first)
            .otherwise(F.format_string("(%s..%s)", first, last))
        )
        children = _sum_counts(
            branches, *node_keys, "purity", "child", name=child_name
        ).select(
            *node_keys,
            "child",
            F.concat("template", "name", "child.slash").alias("next_template"),
            self._purity(F.col("purity")).alias("next_purity"),
        )
        transitions = lookup(
            branches.select(*node_keys, "segment", "child"),
            children,
            [*node_keys, "child"],
        )
        return lookup(
            shapes, transitions.drop("child"), [*node_keys, "segment"]
        ).selectExpr(
            "host",
            "shape",
            *COUNT_COLUMNS,
            "next_template AS template",
            "next_purity AS purity",
        )

    def _child(self) -> Column:
        """Return the grouping key for merging sibling branches. The wildcard has a null band."""
        parent_rate = F.col("purity")
        residual = F.col("bad") - F.col("labelled") * parent_rate
        threshold = self.significance * F.sqrt(
            F.col("labelled") * parent_rate * (1 - parent_rate)
        )
        is_significant = (F.col("paths") >= self.min_paths) & (
            F.abs(residual) > threshold
        )
        band = F.least(
            F.floor(self._purity(parent_rate) * self.bands), F.lit(self.bands - 1)
        )
        slash = F.when(F.col("segment").endswith("/"), "/").otherwise("")
        return F.struct(
            F.when(is_significant, band).alias("band"), slash.alias("slash")
        )

    def _purity(self, prior: Column) -> Column:
        smoothed = (F.col("bad") + self.smoothing * prior) / (
            F.col("labelled") + self.smoothing
        )
        return smoothed.alias("purity")


def _sum_counts(df: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    aggs = {name: F.sum(name) for name in COUNT_COLUMNS} | extra_aggs
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])
