"""Account registration from a stream of signup requests, in arrival order.

Each micro-batch is registered with the batch job against the starting accounts plus every
account accepted by earlier batches, so keys accepted once stay taken. Accepted accounts and
outcomes are appended under the batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.operators.signups import accepted_accounts, register_signups
from ledgerspark.sources.schemas import ACCOUNTS, SIGNUPS
from ledgerspark.streaming.common import batch_folder, file_stream, read_batches


def current_accounts(spark: SparkSession, out: str, accounts: DataFrame, before: int | None = None) -> DataFrame:
    added = read_batches(spark, f"{out}/accounts", ACCOUNTS, before)
    base = accounts.select(*ACCOUNTS.fieldNames())
    return base if added is None else base.unionByName(added.select(*ACCOUNTS.fieldNames()))


def start_signup_stream(
    spark: SparkSession, source: str, accounts: DataFrame, out: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start registering signup files under ``source`` against ``accounts``."""
    stream = file_stream(spark, source, SIGNUPS, max_files_per_trigger)

    def register_batch(batch: DataFrame, batch_id: int) -> None:
        known = current_accounts(spark, out, accounts, before=batch_id)
        batch = batch.persist()
        outcomes = register_signups(batch, known).persist()
        accepted_accounts(batch, outcomes).write.mode("overwrite").parquet(batch_folder(f"{out}/accounts", batch_id))
        outcomes.write.mode("overwrite").parquet(batch_folder(f"{out}/outcomes", batch_id))
        outcomes.unpersist()
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(register_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_signup_outcomes(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/outcomes").select("seq", "id", "username", "email", "status")
