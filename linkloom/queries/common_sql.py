"""Common table expressions (CTEs) shared by the reference SQL queries."""

LINKS = """
links AS MATERIALIZED (
    SELECT from_page, to_page FROM page_links WHERE from_page IS NOT NULL AND to_page IS NOT NULL
)"""

SIMPLE_LINKS = """
links AS MATERIALIZED (
    SELECT DISTINCT from_page, to_page FROM page_links WHERE from_page <> to_page
)"""

DEGREES = """
degrees AS MATERIALIZED (
    SELECT page_id, count(*) FILTER (is_source) AS out_links,
        count(*) FILTER (NOT is_source) AS in_links
    FROM (SELECT from_page AS page_id, true AS is_source FROM links
          UNION ALL SELECT to_page, false FROM links)
    GROUP BY page_id
)"""

VALID_CHANGES = """
valid_changes AS MATERIALIZED (
    SELECT DISTINCT change_id, from_page, to_page, lower(op) AS op, changed_at,
        epoch_us(received_at) - epoch_us(changed_at) > 86400000000 AS is_late
    FROM link_changes
    WHERE from_page IS NOT NULL AND to_page IS NOT NULL AND lower(op) IN ('add', 'remove')
)"""

ADDRESSES = """
addresses AS (SELECT url, min(page_id) AS to_page FROM page_catalog GROUP BY url)"""


def rounded_score_sql(score: str) -> str:
    """Return a SQL expression that rounds `score` to the precision used for sorting."""
    return f"round({score} + 1e-10, 6)"


def latest_fetches_cte(name: str, condition: str = "true") -> str:
    """Build the CTE `name` with each page's latest fetch among those matching `condition`."""
    return f"""
{name} AS MATERIALIZED (
    SELECT * FROM page_fetches WHERE {condition}
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
)"""


def changed_links_cte(name: str, condition: str = "true") -> str:
    """Build the CTE `name` that applies the `valid_changes` matching `condition` to `links`."""
    return f"""
{name}_decisions AS MATERIALIZED (
    SELECT * FROM valid_changes WHERE {condition}
    QUALIFY row_number() OVER (
        PARTITION BY from_page, to_page ORDER BY changed_at DESC, change_id DESC) = 1
),
{name} AS MATERIALIZED (
    SELECT from_page, to_page FROM links ANTI JOIN {name}_decisions USING (from_page, to_page)
    UNION ALL SELECT from_page, to_page FROM {name}_decisions WHERE op = 'add'
)"""


def shares(name: str, links: str = "links", weight: str = "1") -> str:
    """Build the CTE `name` of transition probabilities, plus a zero-weight self-link per page."""
    return f"""
{name} AS MATERIALIZED (
    SELECT from_page, to_page,
        {weight}::DOUBLE / sum({weight}) OVER (PARTITION BY from_page) AS share
    FROM {links}
    UNION ALL SELECT page_id, page_id, 0
    FROM (SELECT from_page AS page_id FROM {links} UNION SELECT to_page FROM {links})
)"""


def ranks(
    name: str = "ranks",
    links: str = "links",
    iterations: int = 10,
    damping: float = 0.85,
    weight: str = "1",
    start: str = "1",
    restart: str = "1",
) -> str:
    """Build the PageRank CTEs: `name` for final ranks and `<name>_steps` for per-iteration ranks.

    The `start` and `restart` expressions may reference the page as `to_page`.
    """
    return f"""{shares(f"{name}_shares", links, weight)},
{name}_steps (iteration, page_id, rank) AS (
    SELECT 0, to_page, ({start})::DOUBLE FROM (SELECT DISTINCT to_page FROM {name}_shares)
    UNION ALL
    SELECT iteration + 1, to_page,
        (1 - {damping}::DOUBLE) * ({restart}) + {damping}::DOUBLE * sum(rank * share)
    FROM {name}_steps JOIN {name}_shares ON from_page = page_id
    WHERE iteration < {iterations}
    GROUP BY iteration, to_page
),
{name} AS MATERIALIZED (SELECT page_id, rank FROM {name}_steps WHERE iteration = {iterations})"""


WITH_RANKS = f"WITH RECURSIVE {LINKS}, {DEGREES}, {ranks()}"

REDIRECT_ENDS = f"""{latest_fetches_cte("last_fetches")},
redirects AS MATERIALIZED (
    SELECT page_id, redirect_to FROM last_fetches
    WHERE http_status IN (301, 302, 307, 308) AND redirect_to IS NOT NULL
),
chains (page_id, reached, path) AS (
    SELECT page_id, redirect_to, [page_id] FROM redirects
    UNION ALL
    SELECT c.page_id, r.redirect_to, list_append(c.path, c.reached)
    FROM chains c JOIN redirects r ON r.page_id = c.reached
    WHERE NOT list_contains(c.path, c.reached)
),
redirect_ends AS MATERIALIZED (
    SELECT page_id, reached AS final_page, len(path)::INT AS hops, reached IS NULL AS in_loop
    FROM redirects
    LEFT JOIN (FROM chains WHERE reached NOT IN (SELECT page_id FROM redirects)) USING (page_id)
)"""
