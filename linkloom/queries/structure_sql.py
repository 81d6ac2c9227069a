"""Reference SQL for the exact graph structure queries."""

from linkloom.queries.common_sql import DEGREES, LINKS, SIMPLE_LINKS

RECIPROCAL_LINKS = """
WITH pairs AS (SELECT from_page, to_page, count(*) AS copies FROM page_links GROUP BY ALL)
SELECT ab.from_page AS page_a, ab.to_page AS page_b, ab.copies AS links_ab, ba.copies AS links_ba
FROM pairs ab JOIN pairs ba ON ba.from_page = ab.to_page AND ba.to_page = ab.from_page
WHERE ab.from_page < ab.to_page
"""

PAGE_TRIANGLES = f"""
WITH links AS MATERIALIZED (
    SELECT DISTINCT greatest(from_page, to_page) AS from_page, least(from_page, to_page) AS to_page
    FROM page_links WHERE from_page <> to_page
), {DEGREES},
corners AS (
    SELECT unnest([ab.from_page, ab.to_page, bc.to_page]) AS page_id
    FROM links ab JOIN links bc ON bc.from_page = ab.to_page
    SEMI JOIN links ac ON ac.from_page = ab.from_page AND ac.to_page = bc.to_page
)
SELECT page_id, in_links + out_links AS neighbours, coalesce(found, 0) AS triangles,
    if(neighbours < 2, 0, 2 * triangles / (neighbours * (neighbours - 1))) AS clustering
FROM degrees LEFT JOIN (SELECT page_id, count(*) AS found FROM corners GROUP BY ALL) USING (page_id)
"""

COCITED_PAIRS = f"""
WITH {SIMPLE_LINKS}, {DEGREES},
pairs AS (
    SELECT a.to_page AS page_a, b.to_page AS page_b, count(*) AS common_sources
    FROM links a JOIN links b ON b.from_page = a.from_page AND a.to_page < b.to_page
    GROUP BY ALL HAVING count(*) >= 5
)
SELECT pairs.*, common_sources / (a.in_links + b.in_links - common_sources) AS similarity
FROM pairs JOIN degrees a ON a.page_id = page_a JOIN degrees b ON b.page_id = page_b
"""

MIRROR_PAGE_GROUPS = f"""
WITH {SIMPLE_LINKS}
SELECT from_page AS page_id, min(from_page) OVER same_set AS group_id,
    count(*) OVER same_set AS group_size, len(targets) AS num_targets
FROM (SELECT from_page, list(to_page ORDER BY to_page) AS targets FROM links GROUP BY from_page)
WINDOW same_set AS (PARTITION BY targets)
QUALIFY group_size > 1
"""

# Similar pages share at least four targets, so pruning the top three by in-degree drops no matches.
NEAR_MIRROR_PAGES = f"""
WITH {SIMPLE_LINKS}, {DEGREES},
target_sets AS MATERIALIZED (
    SELECT from_page, list(to_page) AS targets FROM links GROUP BY from_page HAVING count(*) >= 5
),
telling AS MATERIALIZED (
    SELECT from_page, to_page, len(targets) AS size FROM links JOIN target_sets USING (from_page)
    WHERE to_page NOT IN (SELECT page_id FROM degrees ORDER BY in_links DESC, page_id LIMIT 3)
),
pairs AS (
    SELECT a.from_page AS page_a, b.from_page AS page_b
    FROM telling a JOIN telling b ON b.to_page = a.to_page AND a.from_page < b.from_page
    GROUP BY page_a, page_b, a.size, b.size HAVING 9 * (count(*) + 3) >= 4 * (a.size + b.size)
)
SELECT page_a, page_b, len(list_intersect(a.targets, b.targets)) AS shared_targets,
    shared_targets / (len(a.targets) + len(b.targets) - shared_targets) AS similarity
FROM pairs JOIN target_sets a ON a.from_page = page_a JOIN target_sets b ON b.from_page = page_b
WHERE 9 * shared_targets >= 4 * (len(a.targets) + len(b.targets))
"""

WEAK_COMPONENTS = f"""
WITH RECURSIVE {LINKS}, {DEGREES},
edges AS MATERIALIZED (
    SELECT from_page, to_page FROM links UNION SELECT to_page, from_page FROM links
),
labels (page_id, component_id) USING KEY (page_id) AS (
    SELECT page_id, page_id FROM degrees
    UNION ALL
    SELECT to_page, min(changed.component_id)
    FROM labels changed
    JOIN edges ON from_page = changed.page_id
    JOIN recurring.labels known ON known.page_id = to_page
    WHERE changed.component_id < known.component_id
    GROUP BY to_page
)
SELECT page_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM labels
"""

CLICK_DEPTH = f"""
WITH RECURSIVE {LINKS}, {DEGREES},
reached (page_id, depth, entry_page) USING KEY (page_id) AS (
    SELECT page_id, 0, page_id FROM degrees SEMI JOIN topic_pages USING (page_id)
    UNION ALL
    SELECT to_page, min(depth) + 1, min(entry_page)
    FROM reached JOIN links ON from_page = page_id
    WHERE to_page NOT IN (SELECT page_id FROM recurring.reached)
    GROUP BY to_page
)
SELECT page_id, depth, entry_page FROM degrees LEFT JOIN reached USING (page_id)
"""
