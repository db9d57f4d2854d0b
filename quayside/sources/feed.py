"""An append-only directory of Parquet files used as a streaming source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.frames import create_append_writer
from quayside.sources.storage import Folder

# Spark's default maxFileAge silently skips files more than a week older than the newest file.
_NO_AGE_LIMIT = "36500d"


class Feed:
    """A Parquet feed with an explicit schema. ``files_per_batch`` limits the number of files per micro-batch."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.files_per_batch = files_per_batch
        self.folder = Folder.at(spark, location)
        self.folder.filesystem.create_dir(self.folder.path)

    def append(self, df: DataFrame) -> None:
        """Append rows, making them available to running streams and later runs."""
        create_append_writer(df).parquet(self.folder.uri)

    def read(self) -> DataFrame:
        """Read all rows appended so far as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(self.folder.uri)

    def stream(self) -> DataFrame:
        """Read the feed as a streaming DataFrame, starting from the oldest file."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFileAge", _NO_AGE_LIMIT
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder.uri)
