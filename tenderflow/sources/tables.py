"""Input table definitions. Each table is stored at ``<data_dir>/<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenderflow import schemas

# Limit the micro-batch size so that a backlog is processed in resumable steps.
MAX_BYTES_PER_BATCH = 64 * 2**30


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    # The file stream source only accepts a single file when it is given as a glob pattern.
    pattern = f"{parent}{separator}{{{name}}}" if name.endswith(".parquet") else path
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    return reader.parquet(pattern)


@dataclass(frozen=True)
class Table:
    """A named Parquet table with a declared schema."""

    name: str
    schema: StructType

    def path(self, data_dir: str) -> str:
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def watch(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return stream_parquet(spark, self.path(data_dir), self.schema)


ATTEMPTS = Table("payment_attempts", schemas.ATTEMPTS)
FEES = Table("provider_fees", schemas.FEES)
WORKBOOKS = Table("export_workbooks", schemas.WORKBOOKS)
EXPORT_LINES = Table("export_lines", schemas.EXPORT_LINES)
UPDATES = Table("attempt_updates", schemas.UPDATES)
REQUESTS = Table("scoring_requests", schemas.REQUESTS)
SUGGESTIONS = Table("suggestion_log", schemas.SUGGESTIONS)
