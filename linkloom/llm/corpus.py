"""Access to the tables of a corpus, stored in a single folder as `<table>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, FloatType

from linkloom.sources.schemas import BIGINT, INT, STRING, columns
from linkloom.sources.tables import ParquetTable

SCHEMAS = {
    "documents": columns(
        doc_id=BIGINT, text=STRING, lang=STRING, source=STRING, n_chars=BIGINT
    ),
    "labels": columns(doc_id=BIGINT, quality=INT, toxic=INT),
    "embeddings": columns(vec_id=BIGINT, embedding=ArrayType(FloatType())),
    "pages": columns(page_id=BIGINT, url=STRING, html=STRING),
    "conversations": columns(conv_id=BIGINT, turn=BIGINT, role=STRING, text=STRING),
}


@dataclass(frozen=True)
class Corpus:
    """Reads each table with its declared schema."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{str(self.folder).rstrip('/')}/{name}.parquet"
        )

    def read(self, name: str) -> DataFrame:
        return self.table(name).read(SCHEMAS[name])
