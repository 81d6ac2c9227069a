"""Exact deduplication as a stateful stream over the files of a document table.

State is stored in RocksDB and never expires. For each digest it holds the id and locator (file and
row index) of the first document seen, called the *reference* and flagged by `is_witness`. Text is
excluded from the state and its shuffle. When another document has the same digest, both texts are
fetched by locator and compared byte by byte, so a hash collision cannot drop a document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkloom.llm.rows import wrap_in_struct, flag_membership, text_or_empty
from linkloom.plans.lineage import (
    measure,
    attach_observation,
    materialize_to_parquet,
    new_work_folder,
)
from linkloom.plans.pruning import build_pruning_filter
from linkloom.plans.skew import lookup
from linkloom.plans.tuning import session_settings
from linkloom.sources.schemas import BIGINT, STRING, columns, conform_to_schema
from linkloom.sources.tables import ParquetTable, verify_count
from linkloom.sources.versioned import VersionedTable
from linkloom.streaming.job import StreamJob

DOCUMENTS_SCHEMA = columns(doc_id=BIGINT, text=STRING)
# `variant` holds the text if it differs from the reference (a hash collision), otherwise null.
LEDGER_SCHEMA = columns(
    doc_id=BIGINT, digest=STRING, variant=STRING, file=STRING, row_index=BIGINT
)
LOCATOR_COLUMNS = ["file", "row_index"]
# Matches any run of ASCII whitespace except a single space, which is already normalised.
IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))"
# Each batch rereads the files containing its references, so process a backlog in few batches.
FILES_PER_BATCH = 250_000
STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
STATE_SETTINGS = {
    f"{STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only the state changes from each batch.
    f"{STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count metric would add a read to every write.
    f"{STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    # Otherwise every partition preallocates megabytes of disk, regardless of its size.
    f"{STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


class ExactDeduplicator(StreamJob):
    """Finds duplicate documents in an append-only Parquet folder. Files must remain in place.

    Texts are compared after collapsing each run of ASCII whitespace to one space; null is treated
    as empty. Each duplicate group keeps the row with the smallest id, regardless of arrival order.
    Null ids sort last, and exactly one of any identical rows is kept. Columns other than `doc_id`
    and `text` are ignored, and empty input produces no rows.
    """

    def __init__(
        self,
        documents: ParquetTable,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        super().__init__(documents.spark, folder)
        self.documents = documents
        self.digest = digest
        self.ledger = VersionedTable(self.spark, f"{folder}/ledger")

    def catch_up(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Ingest the files added since the last run and return `result()`."""
        return self.run(self.documents.stream(DOCUMENTS_SCHEMA, files_per_batch))

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        with session_settings(self.spark, STATE_SETTINGS):
            return super().start(*streams, every=every)

    def result(self) -> DataFrame:
        """Return `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and locator per document."""
        entries = self.ledger.read_all(LEDGER_SCHEMA).withColumn(
            "text", F.struct("digest", "variant")
        )
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("nameless"), "doc_id", *LOCATOR_COLUMNS
        )
        groups = entries.groupBy("text").agg(
            F.min(sort_key).alias("keeper"), F.count("*").alias("group_size")
        )
        canonical_key = F.coalesce("keeper", sort_key)
        return lookup(
            entries, groups.where(F.col("group_size") > 1), "text", "left"
        ).select(
            "doc_id",
            canonical_key["doc_id"].alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (canonical_key == sort_key).alias("kept"),
            "digest",
            *LOCATOR_COLUMNS,
        )

    def prepare(self, documents: DataFrame) -> DataFrame:
        """Union each batch's incoming rows with their digests' references from the state store."""
        entry = F.struct(
            F.current_timestamp().alias("arrived_at"), "doc_id", *LOCATOR_COLUMNS
        )
        incoming = self._texts(_with_locators(documents)).select(
            "digest", entry.alias("entry")
        )
        # Both branches below reuse this exchange, so each text is read and hashed once.
        incoming = incoming.repartition("entry")
        references = incoming.groupBy("digest").agg(F.min("entry").alias("entry"))
        return incoming.withColumn("is_witness", F.lit(False)).union(
            references.withColumn("is_witness", F.lit(True))
        )

    def take_batch(self, batch: DataFrame, version: int) -> None:
        """Verify a batch's duplicate candidates and commit all incoming rows to the ledger."""
        # A replayed batch must still be computed, or its state updates would be lost.
        rows = materialize_to_parquet(
            batch.select("digest", "entry.*", "is_witness").drop("arrived_at")
        )
        if version in self.ledger.versions():
            return
        incoming = rows.where(~F.col("is_witness"))
        references = rows.where("is_witness")
        candidates, metrics = measure(
            incoming.join(references, LOCATOR_COLUMNS, "left_anti"), count=F.count("*")
        )
        if metrics["count"]:
            collisions = self._variants(candidates, references, metrics["count"])
            entries = incoming.join(collisions, LOCATOR_COLUMNS, "left")
        else:
            entries = incoming.withColumn("variant", F.lit(None))
        self.ledger.commit(conform_to_schema(entries, LEDGER_SCHEMA), version)

    def _variants(
        self, candidates: DataFrame, references: DataFrame, expected_count: int
    ) -> DataFrame:
        """Return the locator and text of each candidate whose bytes differ from its reference."""
        matched_references = references.join(
            candidates.select("digest").distinct(), "digest"
        )
        reference_texts = self._fetch(
            materialize_to_parquet(matched_references)
        ).selectExpr("digest", "text AS original")
        pairs = lookup(
            self._fetch(candidates), reference_texts, "digest", skew_of=candidates
        )
        pairs, observation = attach_observation(pairs, count=F.count("*"))
        mismatches = pairs.where(F.col("text") != F.col("original"))
        collisions = materialize_to_parquet(
            mismatches.selectExpr(*LOCATOR_COLUMNS, "text AS variant")
        )
        verify_count(
            f"texts compared in {self.documents.location}",
            observation.get["count"],
            expected_count,
        )
        return collisions

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Read the documents at these locators. If they span few files, the rest are pruned."""
        table = locators.sparkSession.read.schema(DOCUMENTS_SCHEMA).parquet(
            self.documents.path
        )
        return self._texts(_filter_by_locators(_with_locators(table), locators))

    def _texts(self, rows: DataFrame) -> DataFrame:
        text = F.regexp_replace(text_or_empty(), IRREGULAR_WHITESPACE_PATTERN, " ")
        documents = rows.select("row.*", *LOCATOR_COLUMNS).withColumn("text", text)
        # Joining on a nullable digest would make Spark null-check it on every scanned row.
        return documents.withColumn(
            "digest", F.coalesce(self.digest(F.col("text")), F.lit(""))
        )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by `ExactDeduplicator`, preserving all columns regardless of name.

    Streaming and locators require files, so the input is first staged in the shared folder.
    """
    spark = docs.sparkSession
    folder = new_work_folder(spark, "copies")
    staging_table = ParquetTable(spark, f"{folder}/documents")
    docs.write.parquet(staging_table.path)
    duplicates = (
        ExactDeduplicator(staging_table, f"{folder}/job")
        .catch_up()
        .where(~F.col("kept"))
    )
    staged_df = _with_locators(
        spark.read.schema(docs.schema).parquet(staging_table.path)
    )
    return _filter_by_locators(staged_df, duplicates, is_wanted=False).select("row.*")


def _with_locators(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    return wrap_in_struct(
        df, file=metadata["file_path"], row_index=metadata["row_index"]
    )


def _filter_by_locators(
    rows: DataFrame, locators: DataFrame, *, is_wanted: bool = True
) -> DataFrame:
    # Hash the file path, which would otherwise be several times larger than the bitmap it keys.
    rows, locators = (
        df.withColumn("file_hash", F.xxhash64("file")) for df in (rows, locators)
    )
    if is_wanted:
        rows = rows.where(build_pruning_filter(locators, "file_hash"))
    flagged_df = flag_membership(rows, locators, "row_index", within=["file_hash"])
    return flagged_df.where(F.col("is_listed") == is_wanted)
