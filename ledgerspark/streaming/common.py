"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from ledgerspark.sources.snapshots import is_missing


def file_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing under ``source``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={int(batch_id)}"


def read_batches(spark: SparkSession, root: str, schema: StructType | None = None, before: int | None = None) -> DataFrame | None:
    """All batch folders under ``root`` (with their ``batch_id``), optionally only those before one."""
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(StructType(schema.fields + [StructField("batch_id", LongType())]))
        df = reader.parquet(root)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
    if before is not None:
        df = df.filter(F.col("batch_id") < F.lit(int(before)))
    return df


def run(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for a query started with an ``availableNow`` trigger to finish, re-raising its error."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
