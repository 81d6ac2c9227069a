"""Reference SQL for the PageRank variant queries."""

from linkloom.queries.common_sql import (
    DEGREES,
    LINKS,
    REDIRECT_ENDS,
    SIMPLE_LINKS,
    WITH_RANKS,
    rounded_score_sql,
    ranks,
    shares,
)

RANK_WITH_PARAMETERS = " UNION ALL ".join(f"""(
WITH RECURSIVE {LINKS}, {ranks(iterations=iterations, damping=damping)}
SELECT {iterations} AS num_iterations, {damping}::DOUBLE AS damping, page_id, rank FROM ranks
)""" for iterations, damping in ((0, 0.85), (1, 0.85), (5, 0.5), (25, 0.9)))

RANK_MASS_TRACE = f"""
{WITH_RANKS}
SELECT iteration, sum(rank) AS total_rank, count(*) AS num_pages
FROM ranks_steps WHERE iteration IN (2, 4, 6, 8, 10) GROUP BY iteration
"""

RANK_CONVERGENCE_TRACE = f"""
{WITH_RANKS}
SELECT iteration, avg(change) AS mean_change, max(change) AS max_change
FROM (
    SELECT iteration, abs(rank - lag(rank) OVER (PARTITION BY page_id ORDER BY iteration)) AS change
    FROM ranks_steps
)
WHERE iteration > 0 GROUP BY iteration
"""

RANK_UNTIL_CONVERGED = f"""
WITH RECURSIVE {LINKS}, {ranks(iterations=100)},
settled AS (
    SELECT now.iteration
    FROM ranks_steps now
    JOIN ranks_steps earlier
        ON earlier.page_id = now.page_id AND earlier.iteration = now.iteration - 1
    GROUP BY now.iteration HAVING avg(abs(now.rank - earlier.rank)) < 0.0001
)
SELECT page_id, rank, iteration AS num_iterations
FROM ranks_steps WHERE iteration = (SELECT coalesce(min(iteration), 100) FROM settled)
"""

RANK_WITHOUT_LEAK = f"""
WITH RECURSIVE {LINKS}, {DEGREES}, {shares("shares")},
steps (iteration, page_id, rank) AS (
    SELECT 0, page_id, 1 / count(*) OVER () FROM degrees
    UNION ALL
    SELECT iteration + 1, to_page,
        (0.15 + 0.85 * sum(sum(if(out_links = 0, rank, 0))) OVER ()) / count(*) OVER ()
        + 0.85 * sum(rank * share)
    FROM steps JOIN degrees USING (page_id) JOIN shares ON from_page = page_id
    WHERE iteration < 10
    GROUP BY iteration, to_page
)
SELECT page_id, rank FROM steps WHERE iteration = 10
"""

_DAMPING_PERCENTS = (50, 70, 85, 95)

_DAMPING_SELECTS = [
    f"SELECT {pct} AS damping_pct, * FROM at_{pct}" for pct in _DAMPING_PERCENTS
]

RANK_DAMPING_SWEEP = f"""
WITH RECURSIVE {LINKS}, {", ".join(ranks(f"at_{pct}", damping=pct / 100) for pct in _DAMPING_PERCENTS)},
placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY damping_pct ORDER BY {rounded_score_sql("rank")} DESC, page_id) AS place
    FROM ({" UNION ALL ".join(_DAMPING_SELECTS)})
)
SELECT p.damping_pct, sum(p.rank) AS total_rank, max(p.rank) AS max_rank,
    avg(abs(p.rank - usual.rank)) AS mean_shift,
    (count(*) FILTER (p.place <= 20 AND usual.place <= 20))::INT AS top20_shared
FROM placed p JOIN placed usual ON usual.page_id = p.page_id AND usual.damping_pct = 85
GROUP BY p.damping_pct
"""

_LINKS_WITH_SITES = """
sited AS MATERIALIZED (
    SELECT from_page, to_page, source.site_id AS from_site, target.site_id AS to_site
    FROM links
    LEFT JOIN page_catalog source ON source.page_id = from_page
    LEFT JOIN page_catalog target ON target.page_id = to_page
)"""

RANK_WEIGHTED_LINKS = f"""
WITH RECURSIVE {LINKS}, {_LINKS_WITH_SITES},
{ranks(links="sited", weight="if(from_site = to_site, 0.25, 1)")}
SELECT page_id, rank FROM ranks
"""

SITE_RANK = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT source.site_id AS from_page, target.site_id AS to_page
    FROM page_links
    JOIN page_catalog source ON source.page_id = from_page
    JOIN page_catalog target ON target.page_id = to_page
    WHERE source.site_id <> target.site_id
), {DEGREES}, {ranks()}
SELECT page_id AS site_id, rank, in_links, out_links FROM ranks JOIN degrees USING (page_id)
"""

RANK_BY_TOPIC = f"""
WITH RECURSIVE {LINKS}, {DEGREES}, {shares("shares")},
preferences AS MATERIALIZED (
    SELECT topic, page_id AS to_page,
        sum(weight) / sum(sum(weight)) OVER (PARTITION BY topic) AS preference
    FROM topic_pages SEMI JOIN degrees USING (page_id)
    WHERE isfinite(weight) AND weight > 0
    GROUP BY topic, page_id
),
steps (iteration, topic, page_id, rank) AS (
    SELECT 0, topic, to_page, preference FROM preferences
    UNION ALL
    SELECT iteration + 1, topic, to_page, 0.15 * coalesce(preference, 0) + 0.85 * inflow
    FROM (
        SELECT iteration, topic, to_page, sum(rank * share) AS inflow
        FROM steps JOIN shares ON from_page = page_id
        WHERE iteration < 10
        GROUP BY iteration, topic, to_page
    ) LEFT JOIN preferences USING (topic, to_page)
)
SELECT topic, page_id, rank FROM steps WHERE iteration = 10 AND rank > 0
"""

_TRUST_INDICATOR = (
    "(to_page IN (SELECT page_id FROM page_verdicts WHERE NOT is_spam))::INT"
)

TRUSTED_RANK_SHARE = f"""
{WITH_RANKS}, {ranks("from_trust", start=_TRUST_INDICATOR, restart=_TRUST_INDICATOR)}
SELECT page_id, ranks.rank, from_trust.rank AS trusted_rank,
    from_trust.rank / ranks.rank AS trusted_share
FROM ranks JOIN from_trust USING (page_id)
"""

RANK_AFTER_REDIRECTS = f"""
WITH RECURSIVE {LINKS}, {REDIRECT_ENDS},
followed AS MATERIALIZED (
    SELECT from_page, coalesce(final_page, to_page) AS to_page
    FROM links LEFT JOIN redirect_ends ON page_id = to_page
    WHERE from_page NOT IN (SELECT page_id FROM redirects) AND in_loop IS NOT TRUE
), {ranks(links="followed")}
SELECT page_id, rank FROM ranks
"""

HUBS_AND_AUTHORITIES = f"""
WITH RECURSIVE {SIMPLE_LINKS}, {DEGREES},
moves AS MATERIALIZED (
    SELECT 0 AS parity, from_page AS sender, to_page AS receiver FROM links
    UNION ALL SELECT 1, to_page, from_page FROM links
),
scores (half_step, page_id, score) AS (
    SELECT 0, page_id, 1::DOUBLE FROM degrees
    UNION ALL
    SELECT half_step + 1, receiver, sum(score) / sum(sum(score)) OVER ()
    FROM scores JOIN moves ON sender = page_id AND parity = half_step % 2
    WHERE half_step < 20
    GROUP BY half_step, receiver
)
SELECT page_id, coalesce(hubs.score, 0) AS hub, coalesce(authorities.score, 0) AS authority
FROM degrees
LEFT JOIN (FROM scores WHERE half_step = 20) hubs USING (page_id)
LEFT JOIN (FROM scores WHERE half_step = 19) authorities USING (page_id)
"""
