"""Reference SQL for the PageRank reporting queries."""

from linkloom.queries.common_sql import (
    ADDRESSES,
    WITH_RANKS,
    rounded_score_sql,
    latest_fetches_cte,
)

_ORDER_BY_RANK = f"ORDER BY {rounded_score_sql('rank')} DESC, page_id"

TOP_PAGES = f"""
{WITH_RANKS}
SELECT (row_number() OVER ({_ORDER_BY_RANK}))::INT AS place, page_id, rank
FROM ranks ORDER BY place LIMIT 20
"""

RANK_VS_INLINKS = f"""
{WITH_RANKS}
SELECT page_id, rank, in_links AS incoming_links
FROM ranks JOIN degrees USING (page_id) {_ORDER_BY_RANK} LIMIT 20
"""

AVG_RANK_BY_INLINKS = f"""
{WITH_RANKS}
SELECT in_links AS link_count, avg(rank) AS avg_rank, count(*) AS num_pages
FROM ranks JOIN degrees USING (page_id) GROUP BY in_links ORDER BY in_links
"""

FULL_RANKING = f"""
{WITH_RANKS}
SELECT page_id, rank, row_number() OVER best_first AS place,
    sum(rank) OVER best_first / sum(rank) OVER () AS running_share
FROM ranks WINDOW best_first AS ({_ORDER_BY_RANK})
"""

RANK_CONCENTRATION = f"""
{WITH_RANKS}
SELECT n AS num_pages, sum(rank) AS total_rank,
    sum(rank) FILTER (i > n - ceil(n / 100)) / sum(rank) AS top_1pct_share,
    sum(rank) FILTER (i > n - ceil(n / 10)) / sum(rank) AS top_10pct_share,
    2 * sum(i * rank) / (n * sum(rank)) - (n + 1) / n AS gini
FROM (SELECT rank, row_number() OVER (ORDER BY rank) AS i, count(*) OVER () AS n FROM ranks)
GROUP BY n
"""

RANK_INLINK_CORRELATION = f"""
{WITH_RANKS},
placed AS (
    SELECT *,
        rank() OVER (ORDER BY score)
            + (count(*) OVER (PARTITION BY score) - 1) / 2 AS by_rank,
        rank() OVER (ORDER BY in_links)
            + (count(*) OVER (PARTITION BY in_links) - 1) / 2 AS by_links
    FROM (SELECT *, {rounded_score_sql("rank")} AS score FROM ranks JOIN degrees USING (page_id))
)
SELECT num_pages, if(varies, pearson, NULL) AS pearson, if(varies, spearman, NULL) AS spearman
FROM (
    SELECT count(*) AS num_pages, corr(rank, in_links) AS pearson,
        corr(by_rank, by_links) AS spearman,
        count(DISTINCT score) > 1 AND count(DISTINCT in_links) > 1 AS varies
    FROM placed
)
"""

RANK_OUTLIERS = f"""
{WITH_RANKS}
SELECT page_id, rank, in_links AS link_count, avg(rank) OVER (PARTITION BY in_links) AS avg_rank,
    rank / avg_rank AS lift
FROM ranks JOIN degrees USING (page_id) QUALIFY round(lift, 6) > 3
"""

TOP_PAGES_PER_SITE = f"""
{WITH_RANKS}
SELECT site_id, (row_number() OVER (PARTITION BY site_id {_ORDER_BY_RANK}))::INT AS place,
    page_id, url, rank, rank / sum(rank) OVER (PARTITION BY site_id) AS site_share
FROM ranks JOIN page_catalog USING (page_id) WHERE site_id IS NOT NULL QUALIFY place <= 3
"""

_CONTRIBUTIONS = """
contributions AS (
    SELECT from_page, to_page, count(*) AS links, rank * count(*) / out_links AS contribution
    FROM links JOIN ranks ON page_id = from_page JOIN degrees USING (page_id)
    GROUP BY from_page, to_page, rank, out_links
)"""

RANK_CONTRIBUTIONS = f"{WITH_RANKS}, {_CONTRIBUTIONS} SELECT * FROM contributions"

TOP_RANK_CONTRIBUTORS = f"""
{WITH_RANKS}, {_CONTRIBUTIONS}
SELECT to_page AS page_id, from_page,
    (row_number() OVER (
        PARTITION BY to_page ORDER BY {rounded_score_sql("contribution")} DESC, from_page))::INT AS place,
    contribution, contribution / sum(contribution) OVER (PARTITION BY to_page) AS share
FROM contributions QUALIFY place <= 3
"""

SITE_RANK_FLOWS = f"""
{WITH_RANKS}, {_CONTRIBUTIONS}
SELECT source.site_id AS from_site, target.site_id AS to_site, sum(c.links)::BIGINT AS num_links,
    count(DISTINCT from_page) AS source_pages, sum(contribution) AS rank_flow
FROM contributions c
JOIN page_catalog source ON source.page_id = from_page AND source.site_id IS NOT NULL
JOIN page_catalog target ON target.page_id = to_page AND target.site_id IS NOT NULL
GROUP BY source.site_id, target.site_id
"""

BROKEN_LINK_RANK_LOSS = f"""
{WITH_RANKS}, {latest_fetches_cte("last_fetches")}
SELECT page_id, out_links, count(*) AS broken_links, rank * count(*) / out_links AS wasted_rank
FROM links JOIN ranks ON page_id = from_page JOIN degrees USING (page_id)
WHERE to_page IN (SELECT page_id FROM last_fetches WHERE http_status IN (404, 410))
GROUP BY page_id, out_links, rank
"""

ANCHOR_TEXT_SCORES = rf"""
{WITH_RANKS}, {ADDRESSES}, {latest_fetches_cte("last_served", "http_status = 200")},
uses AS (
    SELECT DISTINCT page_id, to_page,
        trim(regexp_replace(lower(entry.anchor), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS anchor
    FROM (SELECT page_id, unnest(out_links) AS entry FROM last_served)
    JOIN addresses ON url = string_split(entry.href, '#')[1]
)
SELECT to_page AS page_id, anchor, count(*) AS num_sources, sum(coalesce(rank, 0)) AS score
FROM uses LEFT JOIN ranks USING (page_id) WHERE anchor <> '' GROUP BY to_page, anchor
"""
