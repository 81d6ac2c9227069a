"""Readers for a crawl's tables, stored in a single directory as `<table>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from linkloom.sources import schemas
from linkloom.sources.tables import ParquetTable


@dataclass(frozen=True)
class Crawl:
    """Reads each crawl table with its declared schema."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{str(self.folder).rstrip('/')}/{name}.parquet"
        )

    @property
    def link_table(self) -> ParquetTable:
        return self.table("page_links")

    @property
    def catalog_table(self) -> ParquetTable:
        return self.table("page_catalog")

    @property
    def change_table(self) -> ParquetTable:
        return self.table("link_changes")

    @property
    def fetch_table(self) -> ParquetTable:
        return self.table("page_fetches")

    @property
    def line_table(self) -> ParquetTable:
        return self.table("link_lines")

    @property
    def links(self) -> DataFrame:
        """One row per crawled link; may contain null endpoints, duplicates and self-links."""
        return self.link_table.read(schemas.LINKS)

    @property
    def catalog(self) -> DataFrame:
        """The catalog of known pages, with their site IDs and URLs."""
        return self.catalog_table.read(schemas.CATALOG_SCHEMA)

    @property
    def changes(self) -> DataFrame:
        """Link additions and removals since the `links` snapshot."""
        return self.change_table.read(schemas.CHANGES_SCHEMA)

    @property
    def fetches(self) -> DataFrame:
        """The crawler's fetch log for recrawled pages."""
        return self.fetch_table.read(schemas.FETCHES_SCHEMA)

    @property
    def verdicts(self) -> DataFrame:
        """Spam or non-spam labels for reviewed pages."""
        return self.table("page_verdicts").read(schemas.VERDICTS_SCHEMA)

    @property
    def topic_pages(self) -> DataFrame:
        """The weighted seed pages for each topic."""
        return self.table("topic_pages").read(schemas.TOPIC_PAGES_SCHEMA)

    @property
    def change_stream(self) -> DataFrame:
        return self.change_table.stream(schemas.CHANGES_SCHEMA)

    @property
    def fetch_stream(self) -> DataFrame:
        return self.fetch_table.stream(schemas.FETCHES_SCHEMA)
