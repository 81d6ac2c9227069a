"""Reference SQL for the loading, cleaning and merging queries."""

from linkloom.queries.common_sql import (
    ADDRESSES,
    DEGREES,
    LINKS,
    REDIRECT_ENDS,
    VALID_CHANGES,
    WITH_RANKS,
    changed_links_cte,
    rounded_score_sql,
    latest_fetches_cte,
)

_WHITESPACE_CHARS = "' ' || chr(9) || chr(13)"

LOAD_LINK_LINES = f"""
WITH split AS (
    SELECT line_id, file_name, trim(raw_line, {_WHITESPACE_CHARS}) AS line,
        string_split(line, ',') AS fields,
        trim(fields[1], {_WHITESPACE_CHARS}) AS source, trim(fields[2], {_WHITESPACE_CHARS}) AS target
    FROM link_lines
)
SELECT line_id, file_name,
    CASE
        WHEN line IS NULL OR line IN ('', 'from_page,to_page') OR line LIKE '#%' THEN 'skipped'
        WHEN len(fields) <> 2 THEN 'field_count'
        WHEN NOT regexp_full_match(source || ',' || target, '[+-]?[0-9]+,[+-]?[0-9]+')
            THEN 'not_integer'
        WHEN try_cast(source AS BIGINT) IS NULL OR try_cast(target AS BIGINT) IS NULL
            THEN 'out_of_range'
        ELSE 'loaded'
    END AS status,
    if(status = 'loaded', try_cast(source AS BIGINT), NULL) AS from_page,
    if(status = 'loaded', try_cast(target AS BIGINT), NULL) AS to_page
FROM split
"""

CLEAN_LINKS = """
SELECT from_page, to_page, count(*) AS copies
FROM page_links WHERE from_page <> to_page GROUP BY from_page, to_page
"""

EXPORT_LINKS_INT32 = """
SELECT from_page::INT AS from_page, to_page::INT AS to_page
FROM page_links
WHERE try_cast(from_page AS INT) IS NOT DISTINCT FROM from_page
    AND try_cast(to_page AS INT) IS NOT DISTINCT FROM to_page
"""

RENUMBER_PAGES = f"""
WITH {LINKS}, {DEGREES},
numbered AS (SELECT page_id, row_number() OVER (ORDER BY page_id) - 1 AS number FROM degrees)
SELECT from_page, to_page, source.number AS from_index, target.number AS to_index
FROM links
JOIN numbered source ON source.page_id = from_page
JOIN numbered target ON target.page_id = to_page
"""

RESOLVE_FETCHED_LINKS = f"""
WITH {ADDRESSES},
entries AS (
    SELECT fetch_id, page_id, generate_subscripts(out_links, 1) - 1 AS link_index,
        unnest(out_links) AS entry
    FROM (SELECT DISTINCT ON (fetch_id) * FROM page_fetches WHERE http_status = 200)
)
SELECT fetch_id, link_index::INT AS link_index, page_id AS from_page, to_page
FROM entries LEFT JOIN addresses ON url = string_split(entry.href, '#')[1]
"""

RESOLVE_REDIRECTS = f"WITH RECURSIVE {REDIRECT_ENDS} SELECT * FROM redirect_ends"

MERGE_LINK_CHANGES = f"""
WITH {LINKS}, {VALID_CHANGES}, {changed_links_cte("merged")}
SELECT from_page, to_page, count(*) AS copies FROM merged GROUP BY from_page, to_page
"""

_IS_DECISIVE = (
    "http_status IN (404, 410) OR (http_status = 200 AND out_links IS NOT NULL)"
)

MERGE_RECRAWLED_LINKS = f"""
WITH {LINKS}, {ADDRESSES}, {latest_fetches_cte("revisits", _IS_DECISIVE)},
merged AS (
    SELECT from_page, to_page FROM links WHERE from_page NOT IN (SELECT page_id FROM revisits)
    UNION ALL
    SELECT page_id, to_page
    FROM (SELECT page_id, unnest(out_links) AS entry FROM revisits WHERE http_status = 200)
    JOIN addresses ON url = string_split(entry.href, '#')[1]
    WHERE entry.nofollow IS NOT TRUE
)
SELECT from_page, to_page, count(*) AS copies FROM merged GROUP BY from_page, to_page
"""

LINK_VALIDITY_HISTORY = f"""
WITH {LINKS}, {VALID_CHANGES},
states AS (
    SELECT DISTINCT from_page, to_page, 'add' AS op, NULL AS changed_at, NULL AS change_id
    FROM links
    UNION ALL SELECT from_page, to_page, op, changed_at, change_id FROM valid_changes
),
turns AS (
    SELECT * FROM states
    QUALIFY op <> lag(op, 1, 'remove') OVER (
        PARTITION BY from_page, to_page ORDER BY changed_at NULLS FIRST, change_id)
)
SELECT from_page, to_page, ((row_number() OVER in_order + 1) // 2)::INT AS period_no,
    changed_at AS valid_from, lead(changed_at) OVER in_order AS valid_to
FROM turns
WINDOW in_order AS (PARTITION BY from_page, to_page ORDER BY changed_at NULLS FIRST, change_id)
QUALIFY op = 'add'
"""

MERGE_DUPLICATE_PAGES = f"""
WITH {LINKS},
addresses AS (
    SELECT page_id, translate(
        rtrim(trim(split_part(url, '#', 1), ' '), '/'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
    FROM page_catalog
),
survivors AS MATERIALIZED (
    SELECT page_id, min(page_id) OVER (PARTITION BY address) AS survivor
    FROM addresses WHERE address <> ''
)
SELECT coalesce(a.survivor, l.from_page) AS from_page, coalesce(b.survivor, l.to_page) AS to_page,
    count(*) AS copies,
    count(*) FILTER (a.survivor <> l.from_page OR b.survivor <> l.to_page) AS moved_links
FROM links l
LEFT JOIN survivors a ON a.page_id = l.from_page LEFT JOIN survivors b ON b.page_id = l.to_page
GROUP BY 1, 2
"""

DIFF_LINK_CRAWLS = f"""
WITH {LINKS},
earlier AS (SELECT from_page, to_page, count(*) AS copies FROM links GROUP BY ALL),
later AS MATERIALIZED (
    SELECT from_page, to_page, count(*) AS copies
    FROM ({LOAD_LINK_LINES}) WHERE status = 'loaded' GROUP BY ALL
)
SELECT from_page, to_page,
    coalesce(earlier.copies, 0) AS old_copies, coalesce(later.copies, 0) AS new_copies,
    CASE
        WHEN new_copies > 0 THEN if(old_copies > 0, 'kept', 'added')
        WHEN earlier.from_page IN (SELECT from_page FROM later) THEN 'removed'
        ELSE 'unvisited'
    END AS status
FROM earlier FULL JOIN later USING (from_page, to_page)
"""

_PRIORITY_ORDER = f"{rounded_score_sql('priority')} DESC, page_id"

PLAN_NEXT_CRAWL = f"""
{WITH_RANKS},
visits AS (
    SELECT page_id, (max(fetched_at) AT TIME ZONE 'UTC')::DATE AS day FROM page_fetches GROUP BY ALL
),
due AS (
    SELECT page_id, site_id, url,
        greatest(0, least(30, coalesce(DATE '2025-03-31' - day, 30)))::INT AS age_days,
        coalesce(rank, 0.15) * age_days AS priority
    FROM page_catalog LEFT JOIN visits USING (page_id) LEFT JOIN ranks USING (page_id)
    WHERE site_id IS NOT NULL AND url IS NOT NULL
),
rounds AS (
    SELECT *,
        ((row_number() OVER (PARTITION BY site_id ORDER BY {_PRIORITY_ORDER}) + 9) // 10)::INT
            AS crawl_round
    FROM due
)
SELECT *, row_number() OVER (ORDER BY crawl_round, {_PRIORITY_ORDER}) AS place FROM rounds
"""
