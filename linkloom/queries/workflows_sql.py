"""Reference SQL for the end-to-end workflows."""

from linkloom.queries.common_sql import (
    LINKS,
    VALID_CHANGES,
    WITH_RANKS,
    changed_links_cte,
    ranks,
)

RANK_AND_PUBLISH = f"{WITH_RANKS} SELECT page_id, rank FROM ranks"

RANK_AND_PUBLISH_BY_RANGES = RANK_AND_PUBLISH

RANK_THROUGH_DATABASE = RANK_AND_PUBLISH

PUBLISH_RANKS_INT32 = f"""
{WITH_RANKS}
SELECT try_cast(page_id AS INT) AS page_id, rank
FROM ranks WHERE try_cast(page_id AS INT) IS NOT NULL
"""

RANK_RESUME_AFTER_STOP = (
    f"{WITH_RANKS} SELECT page_id, rank, 4 AS resumed_after FROM ranks"
)

REFRESH_RANKS_AFTER_CHANGES = f"""
{WITH_RANKS}, {VALID_CHANGES}, {changed_links_cte("merged")}, {ranks("fresh", "merged")}
SELECT page_id, ranks.rank AS old_rank, fresh.rank AS new_rank
FROM ranks FULL JOIN fresh USING (page_id)
"""

_PREVIOUS_RANK = "coalesce((SELECT rank FROM ranks WHERE page_id = to_page), 1)"

RANK_WARM_START = f"""
{WITH_RANKS}, {VALID_CHANGES}, {changed_links_cte("merged")},
{ranks("continued", "merged", iterations=3, start=_PREVIOUS_RANK)}
SELECT page_id, continued.rank, ranks.rank IS NULL AS is_new
FROM continued LEFT JOIN ranks USING (page_id)
"""

PUBLISHED_RANK_STALENESS = f"""
{WITH_RANKS}, {VALID_CHANGES}, {changed_links_cte("merged")},
{ranks("stepped", "merged", iterations=1, start=_PREVIOUS_RANK)}
SELECT count(*) AS num_pages, count(*) - count(ranks.rank) AS missing_pages,
    (SELECT count(*) FROM ranks ANTI JOIN stepped USING (page_id)) AS vanished_pages,
    avg(abs(stepped.rank - coalesce(ranks.rank, 1))) AS mean_drift,
    max(abs(stepped.rank - coalesce(ranks.rank, 1))) AS max_drift,
    mean_drift / 0.15 AS error_bound
FROM stepped LEFT JOIN ranks USING (page_id)
"""

WEEKLY_RANK_HISTORY = " UNION ALL ".join(f"""(
WITH RECURSIVE {LINKS}, {VALID_CHANGES},
{changed_links_cte("merged", f"changed_at < TIMESTAMPTZ '{day} 00:00:00+00'")},
{ranks("ranks", "merged")}
SELECT DATE '{day}' AS as_of, page_id, rank FROM ranks
)""" for day in ("2025-03-10", "2025-03-17", "2025-03-24", "2025-03-31"))
