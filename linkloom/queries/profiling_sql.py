"""Reference SQL for the profiling queries."""

from linkloom.queries.common_sql import DEGREES, LINKS, SIMPLE_LINKS

LINK_TABLE_PROFILE = f"""
WITH {LINKS}, {DEGREES}
SELECT min(from_page) AS min_page, max(from_page) AS max_page, count(*) AS total_rows,
    count(*) FILTER (from_page IS NULL OR to_page IS NULL) AS null_end_rows,
    (SELECT count(*) FROM links) AS num_links,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM links)) AS distinct_links,
    count(*) FILTER (from_page = to_page) AS self_links,
    (SELECT count(*) FROM degrees) AS num_pages,
    (SELECT count(*) FROM degrees WHERE out_links = 0) AS dangling_pages,
    (SELECT count(*) FROM degrees WHERE in_links = 0) AS unlinked_pages
FROM page_links
"""

LINK_RANGE_PLAN = """
WITH keys AS (
    SELECT min(from_page)::HUGEINT AS lo, max(from_page)::HUGEINT AS hi, hi - lo + 1 AS span,
        greatest(1, least(10, span // 100)) AS n, span // n AS width
    FROM page_links HAVING count(from_page) > 0
),
ranges AS (
    SELECT i::INT AS range_id, (lo + i * width)::BIGINT AS range_start,
        if(i = n - 1, hi, lo + (i + 1) * width - 1)::BIGINT AS range_end
    FROM (SELECT *, unnest(range(n::INT)) AS i FROM keys)
)
SELECT range_id, range_start, range_end, count(from_page) AS num_rows
FROM ranges LEFT JOIN page_links ON from_page BETWEEN range_start AND range_end
GROUP BY range_id, range_start, range_end
"""

PAGE_DEGREES = f"""
WITH {LINKS}, {DEGREES}
SELECT page_id, out_links, in_links,
    (SELECT count(DISTINCT to_page) FROM links WHERE from_page = page_id) AS distinct_targets,
    (SELECT count(DISTINCT from_page) FROM links WHERE to_page = page_id) AS distinct_sources
FROM degrees
"""

DEGREE_DISTRIBUTION = f"""
WITH {LINKS}, {DEGREES}
SELECT direction, degree, count(*) AS num_pages,
    sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
        / (SELECT count(*) FROM degrees) AS share_at_least
FROM (SELECT 'in' AS direction, in_links AS degree FROM degrees
      UNION ALL SELECT 'out', out_links FROM degrees)
GROUP BY direction, degree
"""

INLINK_POWER_LAW_FIT = f"""
WITH {SIMPLE_LINKS}, {DEGREES},
tails AS (
    SELECT min_links, in_links, count(*) OVER tail AS tail_pages,
        1 + count(*) OVER tail / sum(ln(in_links / (min_links - 0.5))) OVER tail AS alpha,
        cume_dist() OVER (tail ORDER BY in_links DESC) AS seen
    FROM degrees JOIN (VALUES (5), (10), (20), (50)) starts (min_links) ON in_links >= min_links
    WINDOW tail AS (PARTITION BY min_links)
)
SELECT min_links, tail_pages, max(alpha) AS alpha,
    max(abs(seen - pow((in_links - 0.5) / (min_links - 0.5), 1 - alpha))) AS max_gap
FROM tails GROUP BY min_links, tail_pages
"""

CATALOG_COVERAGE = f"""
WITH {LINKS}, {DEGREES}
SELECT page_id, site_id,
    CASE
        WHEN page_catalog.page_id IS NULL THEN 'unregistered'
        WHEN degrees.page_id IS NULL THEN 'unranked'
        WHEN page_id NOT IN (SELECT to_page FROM links WHERE from_page <> to_page) THEN 'orphan'
        ELSE 'linked'
    END AS status
FROM degrees FULL JOIN page_catalog USING (page_id)
"""

HEAVY_LINK_KEYS = f"""
WITH {LINKS}, {DEGREES}
SELECT * FROM (
    SELECT 'source' AS side, page_id, out_links AS approx_links FROM degrees
    UNION ALL SELECT 'target', page_id, in_links FROM degrees
)
WHERE approx_links * 1000 >= (SELECT count(*) FROM links)
"""
