"""Command-line interface. Arguments and help text come from each job's signature and docstring."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pprint import pprint
from typing import Any, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from linkloom.errors import LinkloomError, SettingsError
from linkloom.jobs import (
    crawling,
    following,
    generation,
    loading,
    maintenance,
    ranking,
    reporting,
    resumable,
)
from linkloom.queries import all_queries
from linkloom.session import get_or_create_session
from linkloom.sources.database import Database
from linkloom.sources.locations import open_table
from linkloom.sources.tables import ParquetTable, Table, validate_tables, publish
from linkloom.sources.versioned import VersionedTable


def run_query(
    spark: SparkSession, name: str, crawl: str, output: str | None = None
) -> DataFrame:
    """Run a built-in query on a crawl directory and optionally write the result."""
    query = all_queries().get(name)
    if query is None:
        raise SettingsError(
            f"there is no query {name!r}; the command 'queries' lists them"
        )
    if output is None:
        return query(spark, crawl)
    destination = open_table(spark, output)
    validate_tables(crawl=ParquetTable(spark, crawl), output=destination)
    result = query(spark, crawl)
    publish(result, destination, result.schema)
    return destination.read(result.schema)


JOBS: dict[str, Callable[..., Any]] = {
    "generate": generation.load_generated_links,
    "load-test": generation.run_load_test,
    "rank": ranking.publish_ranks,
    "rank-by-ranges": ranking.publish_ranks_by_ranges,
    "rank-in-database": ranking.rank_in_database,
    "rank-resumably": resumable.rank_resumably,
    "preview": reporting.preview_links,
    "report-top": reporting.report_top_pages,
    "report-inlinks": reporting.report_inlinks,
    "report-average": reporting.report_average_ranks,
    "report-sql": reporting.report_sql,
    "export-ranking": reporting.export_ranking,
    "load-lines": loading.load_lines,
    "clean": loading.store_clean_links,
    "export-int32": loading.store_as_int32,
    "renumber": loading.store_renumbered,
    "merge-pages": loading.merge_pages,
    "shard": loading.store_shards,
    "plan-crawl": crawling.plan_crawl,
    "diff-crawls": crawling.diff_crawls,
    "store-links": maintenance.store_links,
    "merge-changes": maintenance.merge_changes,
    "merge-recrawl": maintenance.merge_recrawl,
    "rank-stored": maintenance.rank_stored_links,
    "check-ranks": maintenance.check_ranks,
    "refresh-ranks": maintenance.refresh_ranks,
    "update-ranks": maintenance.update_ranks,
    "link-history": maintenance.store_link_history,
    "backfill-ranks": maintenance.backfill_ranks,
    "ingest-changes": following.ingest_changes,
    "watch-churn": following.watch_churn,
    "watch-bursts": following.watch_bursts,
    "watch-dead-links": following.watch_dead_links,
    "watch-outages": following.watch_outages,
    "follow-links": following.follow_links,
    "follow-inlinks": following.follow_inlinks,
    "follow-ranks": following.follow_ranks,
    "query": run_query,
}

# Maps each parameter type to its argparse options.
ARGUMENT_OPTIONS: dict[Any, dict[str, Any]] = {
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat, "help": "as YYYY-MM-DD"},
    Sequence[date]: {"type": date.fromisoformat, "nargs": "+", "help": "as YYYY-MM-DD"},
    Table: {
        "help": "a Parquet path, table:NAME, database:NAME, versioned:PATH or text:PATH"
    },
    Table | None: {},
    ParquetTable: {"help": "a Parquet path"},
    VersionedTable: {"help": "the path of a versioned table"},
}

# Maps each table type to the factory that opens it once a SparkSession is available.
TABLE_FACTORIES: dict[Any, Callable[[SparkSession, str], Table]] = {
    Table: open_table,
    Table | None: open_table,
    ParquetTable: ParquetTable,
    VersionedTable: lambda spark, path: VersionedTable(
        spark, path.removeprefix("versioned:")
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per job. Required parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser(
        "linkloom", description="Link-graph analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to show"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("queries", help="List the ready-made queries.")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(job), description=inspect.getdoc(job)
        )
        type_hints = get_type_hints(job)
        for parameter in inspect.signature(job).parameters.values():
            options = ARGUMENT_OPTIONS.get(type_hints[parameter.name])
            if options is None:
                continue
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name, **options)
            else:
                flag = "--" + parameter.name.replace("_", "-")
                default_options = {
                    "default": parameter.default,
                    "help": "default: %(default)s",
                }
                subparser.add_argument(flag, **options, **default_options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in all_queries().items():
            print(f"{name:28} {_get_doc_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("linkloom").setLevel(logging.INFO)
    try:
        result = _run_job(
            JOBS[args.command], get_or_create_session(args.master), vars(args)
        )
    except (LinkloomError, AnalysisException) as error:
        print(f"linkloom: {error}", file=sys.stderr)
        return 1
    if isinstance(result, DataFrame):
        result.show(args.rows, truncate=False)
    else:
        pprint(result, width=100)
    return 0


def _run_job(
    job: Callable[..., Any], spark: SparkSession, cli_args: dict[str, Any]
) -> Any:
    type_hints, job_kwargs = get_type_hints(job), {}
    for name in inspect.signature(job).parameters:
        if type_hints[name] is SparkSession:
            job_kwargs[name] = spark
        elif type_hints[name] is Database:
            job_kwargs[name] = Database.from_environment()
        elif type_hints[name] in TABLE_FACTORIES and cli_args[name] is not None:
            job_kwargs[name] = TABLE_FACTORIES[type_hints[name]](spark, cli_args[name])
        else:
            job_kwargs[name] = cli_args[name]
    return job(**job_kwargs)


def _get_doc_summary(function: Callable[..., Any]) -> str:
    return inspect.getdoc(function).splitlines()[0]
