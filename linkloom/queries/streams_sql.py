"""Reference SQL for the streaming jobs' output once all available input is processed."""

from linkloom.queries.common_sql import LINKS, VALID_CHANGES, changed_links_cte, ranks

STREAM_INGEST_CHANGES = f"WITH {VALID_CHANGES} SELECT * FROM valid_changes"

STREAM_HOURLY_CHURN = f"""
WITH {VALID_CHANGES}
SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
    count(*) FILTER (op = 'add') AS adds, count(*) FILTER (op = 'remove') AS removes,
    count(DISTINCT from_page) AS changed_pages
FROM valid_changes WHERE NOT is_late GROUP BY hour_start
"""

STREAM_LINK_BURSTS = f"""
WITH {VALID_CHANGES}
SELECT to_timestamp((floor(epoch(changed_at) / 900) - quarters_back) * 900) AS window_start,
    to_page AS page_id, count(DISTINCT from_page) AS num_sources
FROM (SELECT *, unnest(range(4)) AS quarters_back FROM valid_changes)
WHERE NOT is_late AND op = 'add' AND from_page <> to_page
GROUP BY window_start, to_page HAVING num_sources >= 10
"""

STREAM_DEAD_LINK_ALERTS = f"""
WITH {VALID_CHANGES}
SELECT DISTINCT change_id, fetch_id, from_page, to_page, changed_at, fetched_at
FROM valid_changes JOIN page_fetches ON page_id = to_page
WHERE NOT is_late AND op = 'add' AND http_status IN (404, 410)
    AND epoch_us(changed_at) - epoch_us(fetched_at) BETWEEN 0 AND 168 * 3600000000
"""

STREAM_PAGE_OUTAGES = """
WITH visits AS (
    SELECT DISTINCT fetch_id, page_id, fetched_at, coalesce(http_status >= 400, true) AS failed
    FROM page_fetches
), runs AS (
    SELECT *, lead(fetched_at) OVER by_page AS next_at, row_number() OVER by_page AS place,
        place - row_number() OVER (PARTITION BY page_id, failed ORDER BY fetched_at, fetch_id)
            AS run
    FROM visits WINDOW by_page AS (PARTITION BY page_id ORDER BY fetched_at, fetch_id)
)
SELECT page_id, arg_min(fetch_id, place) AS first_fetch_id, min(fetched_at) AS started_at,
    count(*) AS failed_fetches, arg_max_null(next_at, place) AS recovered_at
FROM runs WHERE failed GROUP BY page_id, run
"""

_WITH_MERGED = f"WITH RECURSIVE {LINKS}, {VALID_CHANGES}, {changed_links_cte('merged')}"

STREAM_LINK_TABLE = f"""
{_WITH_MERGED}
SELECT DISTINCT from_page, to_page, change_id AS last_change_id, changed_at AS last_changed_at
FROM merged LEFT JOIN merged_decisions USING (from_page, to_page)
"""

STREAM_INLINK_COUNTS = f"""
{_WITH_MERGED}
SELECT page_id,
    (SELECT count(DISTINCT from_page) FROM links WHERE to_page = page_id) AS sources_before,
    (SELECT count(DISTINCT from_page) FROM merged WHERE to_page = page_id) AS sources_now
FROM (SELECT DISTINCT to_page AS page_id FROM valid_changes)
"""

STREAM_RANK_REFRESH = (
    f"{_WITH_MERGED}, {ranks(links='merged')} SELECT page_id, rank FROM ranks"
)
