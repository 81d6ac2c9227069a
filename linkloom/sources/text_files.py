"""Edge lists stored as text files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkloom.errors import SettingsError
from linkloom.sources.files import Folder
from linkloom.sources.schemas import conform_to_schema
from linkloom.sources.tables import Table


@dataclass(frozen=True)
class TextFolder(Table):
    """A directory of text files, as a read-only table of `line_id`, `file_name` and `raw_line`."""

    spark: SparkSession
    path: str

    @property
    def location(self) -> str:
        return Folder(self.spark, self.path).uri

    def read(self, schema: StructType) -> DataFrame:
        # Split on line feeds only, so that validation can detect stray carriage returns.
        lines = self.spark.read.text(self.path, lineSep="\n").select(
            F.monotonically_increasing_id().alias("line_id"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("value").alias("raw_line"),
        )
        return conform_to_schema(lines, schema)

    def replace(self, df: DataFrame, batch_size: int | None = None) -> None:
        raise SettingsError(f"text files can only be read: {self.location}")
