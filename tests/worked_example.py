"""A synthetic crawl small enough to compute the expected results by hand.

    11, 12, 13, 14, 15 --> 1 ==> 2 --> 4        site 10: pages 1 and 2
                           1 --> 3              site 20: pages 3, 4 and the unlinked 5
                           1 --> 4              3 redirects to 2, and 4 returns HTTP 404

The graph is acyclic, so its ranks converge after four iterations.
"""

from __future__ import annotations

import math

from pytest import approx

from tests.crawls import at, url

LEAF_PAGES = range(11, 16)
LINKS = [*[(leaf, 1) for leaf in LEAF_PAGES], (1, 2), (1, 2), (1, 3), (1, 4), (2, 4)]
EXTRACTED_LINKS = [
    (url(2), " Read  MORE", False),
    (url(2) + "#end", "read more", True),
    ("?", "x", False),
]
CRAWL = {
    "page_links": [*LINKS, (7, None)],
    "page_catalog": [(page, 10 if page < 3 else 20, url(page)) for page in range(1, 6)],
    "page_verdicts": [(11, False), (12, True), (13, None)],
    "link_changes": [(1, 2, 4, "remove", at(1), at(1)), (2, 4, 6, "ADD", at(2), at(2))],
    "link_lines": [
        (n, "a.csv", line) for n, line in enumerate(["1,2", " 1, +5", "2;4"])
    ],
    "page_fetches": [
        (1, 3, at(0), 301, 2, None),
        (2, 4, at(27 * 24), 404, None, None),
        (3, 1, at(18 * 24), 200, None, EXTRACTED_LINKS),
        (4, 11, at(0), 200, None, EXTRACTED_LINKS[:1]),
    ],
}
# Page 2 and ten low-rank pages all have in-degree 1, but page 2's source has a high in-degree.
SKEWED_LINKS = [
    (1, 2),
    *[(-n, 1) for n in range(20)],
    *[(99, n) for n in range(100, 110)],
]
OUTLIERS = [
    (2, 2.445, 1, (2.445 + 10 * 0.16275) / 11, 11 * 2.445 / (2.445 + 10 * 0.16275))
]

R1 = 0.7875
R2 = 0.4846875
R3 = 0.31734375
R4 = 0.729328125
TOTAL_RANK = 3.068859375
TRUST_RANKS = [0.1275, 0.0541875, 0.02709375, 0.073153125, 0.15, 0, 0, 0, 0]
# Unnormalized HITS scores after ten iterations. Each iteration multiplies the leaf hub scores by 5
# and updates those of pages 1 and 2 from (a, b) to (3a + b, a + b).
HUBS = [259_808, 107_616, 0, 0, *[5**10] * 5]
AUTHORITIES = [5**10, 76_096, 76_096, 107_616, *[0] * 5]


def pages(*columns):
    return list(zip([1, 2, 3, 4, *LEAF_PAGES], *columns))


def with_leaves(*values, leaf=0.15):
    return [*values, *[leaf] * 5]


def damped(damping_pct):
    d = damping_pct / 100
    rank1 = (1 - d) * (1 + 5 * d)
    rank2 = 1 - d + d * rank1 / 2
    rank3 = 1 - d + d * rank1 / 4
    ranks = with_leaves(rank1, rank2, rank3, rank3 + d * rank2, leaf=1 - d)
    return (
        damping_pct,
        sum(ranks),
        max(ranks),
        sum(abs(a - b) for a, b in zip(ranks, RANKS)) / 9,
        9,
    )


RANKS = with_leaves(R1, R2, R3, R4)
GINI = 2 * (15 * 0.15 + 6 * R3 + 7 * R2 + 8 * R4 + 9 * R1) / (9 * TOTAL_RANK) - 10 / 9
