"""Allow or block URLs using explicit rules, falling back to learned path templates."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.errors import SettingsError
from linkloom.llm.path_templates import TemplateTree
from linkloom.llm.rows import wrap_in_struct
from linkloom.plans.skew import lookup

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
ADDED_COLUMNS = ["host", "path", "rule", "verdict", "template", "purity"]


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains with the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise SettingsError(
                f"a rule needs '{ALLOW}' or '{BLOCK}', and a host in lower case"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    is_bad: Column | None = None,
    tree: TemplateTree = TemplateTree(),
    reject_at: float = 0.7,
) -> DataFrame:
    """Add each `url`'s `host`, `path`, `rule`, `verdict`, `template` and the template's `purity`.

    The longest matching rule takes precedence, with ties going to block rules. If no rule matches,
    a URL is blocked when its template's purity is at least `reject_at`. The tree is trained on rule
    verdicts, falling back to the nullable `is_bad` labels.

    A URL that is null or lacks `://` gets an empty host and path. Without any labels, every purity
    is 0. Returns one row per input row, including duplicates, so empty input gives empty output.
    Input columns are preserved unless an added column has the same name.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    host, path = (
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    parsed = wrap_in_struct(
        pages,
        ADDED_COLUMNS,
        host=F.translate(host, string.ascii_uppercase, string.ascii_lowercase),
        path=path,
        label=F.lit(is_bad).cast("boolean"),
    )
    urls = parsed.withColumn(
        "ruling", _match_rule(rules, F.col("host"), F.col("path"))
    ).withColumns(
        {
            "is_bad": F.coalesce(F.col("ruling.verdict") == BLOCK, "label"),
            "shape": tree.shape(F.col("path")),
        }
    )
    template_verdict = F.when(F.col("purity") >= reject_at, BLOCK).otherwise(ALLOW)
    verdict_columns = {
        "rule": F.col("ruling.rule"),
        "verdict": F.coalesce("ruling.verdict", template_verdict),
    }
    with_templates = lookup(urls, tree.grow(urls), ["host", "shape"])
    return with_templates.withColumns(verdict_columns).select("row.*", *ADDED_COLUMNS)


def _match_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """Return the name and verdict of the highest-precedence matching rule, or null if none."""
    sorted_rules = sorted(
        rules, key=lambda r: (-len(r.name), r.verdict != BLOCK, r.name)
    )
    matches = [
        F.when(rule.fits(host, path), F.struct(F.lit(rule.name), F.lit(rule.verdict)))
        for rule in sorted_rules
    ]
    return F.coalesce(*matches, F.lit(None)).cast(
        "struct<rule: string, verdict: string>"
    )
