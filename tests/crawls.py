"""Small crawl datasets for tests. All rows, URLs and text are synthetic."""

from __future__ import annotations

import math
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from itertools import pairwise, permutations, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkloom.sources import schemas

LEAST, GREATEST = -(2**63), 2**63 - 1
START = datetime(2025, 3, 3, tzinfo=UTC)
TABLE_SCHEMAS = {
    "page_links": schemas.LINKS,
    "page_catalog": schemas.CATALOG_SCHEMA,
    "link_changes": schemas.CHANGES_SCHEMA,
    "link_lines": schemas.LINES_SCHEMA,
    "page_fetches": schemas.FETCHES_SCHEMA,
    "page_verdicts": schemas.VERDICTS_SCHEMA,
    "topic_pages": schemas.TOPIC_PAGES_SCHEMA,
}


def at(hours: float, seconds: float = 0) -> datetime:
    return START + timedelta(hours=hours, seconds=seconds)


def url(page: int) -> str:
    return f"https://web.example/{page}"


def to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_table(path: Path, rows: Iterable[Sequence], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(rows, schema), path)
    return str(path)


def write_crawl(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every crawl table as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_table(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


def make_edge_case_links() -> list[tuple]:
    """Build a small web graph covering the structures and edge cases a link table can contain."""
    rng = random.Random(1)
    core = [(rng.randrange(30), int(30 * rng.random() ** 2)) for _ in range(140)]
    directories = list(product(range(40, 46), range(12, 24)))
    hub = [(12, page) for page in range(60)] + [(page, 7) for page in range(40)]
    mirrors = list(product((60, 61, 62), (1, 2, 3, 4, 5))) + list(
        product((63,), range(1, 7))
    )
    sink_cycle = [(3, 70), (3, 70), *pairwise([70, 71, 72, 70])]
    chained_cycles = list(pairwise([75, 76, 75, 77, 78, 79, 78, 5]))
    chain = list(pairwise([9, 88, 81, 86, 83, 84, 85, 82]))
    disconnected = [*permutations((90, 91, 92), 2), (93, 94)]
    int64_bounds = [
        (LEAST, GREATEST),
        (GREATEST, GREATEST - 1),
        (GREATEST - 1, -5),
        (2, LEAST),
    ]
    int32_bounds = [(4, 2**31 - 1), (4, 2**31), (-(2**31), 4), (-(2**31) - 1, 4)]
    bad_links = [
        (95, 95),
        (95, 95),
        (None, None),
        (96, None),
        (None, 97),
        (1, None),
        (None, 2**40),
    ]
    rows = (
        core
        + directories
        + hub
        + mirrors
        + sink_cycle
        + chained_cycles
        + chain
        + disconnected
    )
    rows += int64_bounds + int32_bounds + bad_links + [(8, 6)] * 120
    rng.shuffle(rows)
    return rows


def make_edge_case_changes() -> list[tuple]:
    """Build an arrival-ordered feed with duplicates, ties, late/early rows and a flapping link."""
    rng = random.Random(2)
    events = [
        (
            rng.randrange(14),
            rng.randrange(9),
            rng.choice(["add", "Add", "REMOVE"]),
            hours,
            delay,
        )
        for hours in range(0, 670, 7)
        for delay in [rng.choice([0, 0, 1, 24, 25, 100])]
    ]
    events += [(8, 6, rng.choice(["add", "remove"]), 50 + n // 3, 0) for n in range(60)]
    events += [
        (source, 33, "add", 100 + source / 16, source % 3) for source in range(20, 45)
    ]
    events += [(source, 34, "add", 671.9, 0) for source in range(10)]
    events += [(1, 2, op, 5, 0) for op in (None, "", " add", "add\n", "touch")]
    events += [
        (None, 2, "add", 6, 0),
        (1, None, "remove", 6, 30),
        (200, 200, "add", 168, 0),
    ]
    events += [(93, 94, "remove", 20, 0), (93, 94, "add", 10, 300)]
    events += [(GREATEST, LEAST, "add", 167.99, 0)]
    # Producer clocks skewed weeks ahead, and events around the start of daylight saving time.
    events += [
        (1, 201, "add", 600, -590),
        (2, 50, "add", 178, 0),
        (3, 50, "add", 178.01, 0),
    ]
    events += [
        (4, 50, "add", 10, 0),
        (5, 50, "add", 9.99, 0),
        (6, 50, "add", 140, 23.5),
    ]
    # Pre-1970 timestamps caused by a reset of the feed's own clock.
    events += [(source, 54, "add", -500_000, 0) for source in range(10)]
    rows = [
        (change_id, source, target, op, at(hours), at(hours + delay))
        for change_id, (source, target, op, hours, delay) in enumerate(events)
    ]
    return sorted(rows + rows[::9], key=lambda row: row[-1])


def make_edge_case_fetches() -> list[tuple]:
    """Build a time-ordered fetch log with redirect chains and loops, dead pages and bad links."""
    out_links = [
        (url(1), "Home", False),
        (url(1) + "#top#2", " \tHOME\r\n", None),
        (url(2), "ÉCOLE  x\x0b y", True),
        (url(3).upper(), "shouting", False),
        ("https://web.example/shared", "shared", False),
        ("#here", "empty address", False),
        (None, "no address", False),
        (url(4), None, False),
        (url(5), "  ", False),
        None,
    ]
    fetches = [
        (5, 1, 200, None, out_links),
        (5, 2, 200, None, out_links[::-1]),
        (300, 3, 200, None, out_links),
        (6, 1, 200, None, out_links),
        (6, 2, 200, None, None),
        (10, 1, 200, None, []),
        (12, 4, 200, None, [(url(7), "portal", False)] * 30),
        (11, 1, 404, None, out_links),
        (11, 2, 503, None, None),
        (50, 10, 410, None, None),
        (51, 5, 404, None, None),
        (51, 5, None, None, None),
        (52, 5, 301, None, None),
        (53, 5, 200, 1, None),
        (54, -500_001, 404, None, None),
        *[(7, hours, 404, None, None) for hours in range(0, 600, 90)],
        *[
            (page, 8, 301, target, None)
            for page, target in pairwise([*range(13, 19), LEAST])
        ],
        *[
            (page, 8, 302, target, None)
            for page, target in pairwise([20, 21, 22, 23, 21])
        ],
        (24, 8, 308, 24, None),
    ]
    rows = [
        (index, page, at(hours), *rest)
        for index, (page, hours, *rest) in enumerate(fetches)
    ]
    return sorted(rows + rows[::4], key=lambda row: row[2])


def make_edge_case_lines() -> list[tuple]:
    """Build edge-list lines, most of them deliberately malformed."""
    lines = [
        None,
        "",
        " \t\r",
        "# 1,2",
        "from_page,to_page",
        "from_page, to_page",
        "1,2",
        "1,2",
    ]
    lines += [" +1 ,\t-2\r", "1;2", "1,2,", ",", "1,", '"1",2', "1.0,2", "１,2"]
    lines += ["1,2\n", "1 1,2", "+,1"]
    lines += [
        f"{LEAST},{GREATEST}",
        f"{GREATEST + 1},1",
        f"1,{LEAST - 1}",
        f"{'9' * 5000},x",
    ]
    lines += [f"{'0' * 5000}7,-0", f"{'9' * 5000},1"]
    return [(index, f"part-{index % 2}.csv", line) for index, line in enumerate(lines)]


def make_edge_case_crawl() -> dict[str, list[tuple]]:
    catalog = [
        (page, None if page % 11 == 0 else page // 15, url(page))
        for page in range(1, 66)
    ]
    catalog += [
        (70, 9, "https://web.example/shared"),
        (71, 9, "https://web.example/shared"),
    ]
    catalog += [
        (72, 9, None),
        (95, LEAST, ""),
        (96, 1, url(96)),
        (GREATEST, GREATEST, url(0)),
    ]
    topics = [
        ("chess", 1, 2.0),
        ("chess", 1, 2.0),
        ("chess", 90, 0.5),
        ("Chess", 82, 1.0),
    ]
    topics += [
        ("música", page, weight) for page, weight in enumerate([None, 0.0, -1.0, 3.0])
    ]
    topics += [("música", 5, math.nan), ("música", 6, math.inf)]
    topics += [("kites", 96, 1.0), ("kites", None, 1.0)]
    verdicts = [
        (page, None if page % 7 == 0 else page > 39) for page in range(-5, 99, 2)
    ]
    return {
        "page_links": make_edge_case_links(),
        "page_catalog": catalog,
        "link_changes": make_edge_case_changes(),
        "link_lines": make_edge_case_lines(),
        "page_fetches": make_edge_case_fetches(),
        "page_verdicts": verdicts,
        "topic_pages": topics,
    }
