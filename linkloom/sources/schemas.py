"""Explicit schemas for all input and output tables. Schema inference is never used."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from linkloom.errors import SettingsError

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
DATE = DateType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def with_id_bits(schema: StructType, id_bits: int) -> StructType:
    """Return the link or rank schema with page IDs of the given bit width."""
    if id_bits not in (32, 64):
        raise SettingsError(f"ids are stored in 32 or 64 bits, not {id_bits}")
    type_map = {BIGINT: INT} if id_bits == 32 else {}
    return columns(
        **{field.name: type_map.get(field.dataType, field.dataType) for field in schema}
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to its types."""
    cast_cols = [
        F.col(field.name).cast(field.dataType).alias(field.name) for field in schema
    ]
    return df.select(cast_cols)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Build a small summary DataFrame from literals so reading it starts no Python workers."""
    records = [F.struct(*[F.lit(value) for value in row]).cast(schema) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.array(*records).cast(ArrayType(schema)))
    )


# Crawl input schemas.
LINKS = columns(from_page=BIGINT, to_page=BIGINT)
CATALOG_SCHEMA = columns(page_id=BIGINT, site_id=BIGINT, url=STRING)
CHANGES_SCHEMA = columns(
    change_id=BIGINT,
    from_page=BIGINT,
    to_page=BIGINT,
    op=STRING,
    changed_at=TIMESTAMP,
    received_at=TIMESTAMP,
)
LINES_SCHEMA = columns(line_id=BIGINT, file_name=STRING, raw_line=STRING)
FETCHES_SCHEMA = columns(
    fetch_id=BIGINT,
    page_id=BIGINT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    redirect_to=BIGINT,
    out_links=ArrayType(columns(href=STRING, anchor=STRING, nofollow=BOOLEAN)),
)
VERDICTS_SCHEMA = columns(page_id=BIGINT, is_spam=BOOLEAN)
TOPIC_PAGES_SCHEMA = columns(topic=STRING, page_id=BIGINT, weight=DOUBLE)

# Batch job output schemas.
RANKS_SCHEMA = columns(page_id=BIGINT, rank=DOUBLE)
WARM_START_RANKS_SCHEMA = columns(page_id=BIGINT, rank=DOUBLE, is_new=BOOLEAN)
RANK_HISTORY_SCHEMA = columns(as_of=DATE, page_id=BIGINT, rank=DOUBLE)
RANKING_SCHEMA = columns(
    page_id=BIGINT, rank=DOUBLE, place=BIGINT, running_share=DOUBLE
)
LINKS_INT32 = with_id_bits(LINKS, 32)
RANKS_INT32 = with_id_bits(RANKS_SCHEMA, 32)
COUNTED_LINKS_SCHEMA = columns(from_page=BIGINT, to_page=BIGINT, copies=BIGINT)
REJECTED_LINKS_SCHEMA = columns(from_page=BIGINT, to_page=BIGINT, reason=STRING)
REJECTED_LINES_SCHEMA = columns(
    line_id=BIGINT, file_name=STRING, raw_line=STRING, status=STRING
)
REJECTED_CHANGES_SCHEMA = StructType([*CHANGES_SCHEMA, StructField("reason", STRING)])
PAGE_INDEXES_SCHEMA = columns(page_id=BIGINT, index=BIGINT)
RENUMBERED_LINKS_SCHEMA = columns(
    from_page=BIGINT, to_page=BIGINT, from_index=BIGINT, to_index=BIGINT
)
LINK_PERIODS_SCHEMA = columns(
    from_page=BIGINT,
    to_page=BIGINT,
    period_no=INT,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)
LINK_EDITS_SCHEMA = columns(from_page=BIGINT, to_page=BIGINT, op=STRING)
MERGED_PAGES_SCHEMA = columns(page_id=BIGINT, survivor=BIGINT)
MERGED_LINKS_SCHEMA = columns(
    from_page=BIGINT, to_page=BIGINT, copies=BIGINT, moved_links=BIGINT
)
PAGE_SHARDS_SCHEMA = columns(page_id=BIGINT, shard_id=INT)
SHARDED_LINKS_SCHEMA = columns(
    from_page=BIGINT, to_page=BIGINT, to_shard=INT, shard_id=INT
)
CRAWL_QUEUE_SCHEMA = StructType(
    [
        *CATALOG_SCHEMA,
        *columns(age_days=INT, priority=DOUBLE, crawl_round=INT, place=BIGINT),
    ]
)
