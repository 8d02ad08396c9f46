"""Statement files validated and imported as they land, with quarantine and restarts.

Repeated lines are dropped by streaming deduplication on (file, line_no), whose state lives in
the checkpoint, so a file uploaded again later imports nothing twice. The ledger grows
append-only. Each micro-batch writes, under its batch id, its new entries, the accounts table with the
balances they raise, one row with the largest id
it used, its quarantined lines and its outcomes; a batch therefore costs in proportion to its own lines, not to everything imported
before it, apart from writing the accounts table with the raised balances (accounts are a small
fraction of the ledger). ``current_ledger`` assembles the ledger as of any batch for readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ledgerspark.operators.commands import raise_balances
from ledgerspark.operators.filters import ENTRY_COLUMNS
from ledgerspark.operators.imports import IMPORT_COLUMNS, import_statuses
from ledgerspark.operators.scan import global_rank
from ledgerspark.sources.schemas import ACCOUNTS, ENTRIES, IMPORT_ROWS
from ledgerspark.streaming.common import batch_folder, file_stream, read_batches

LAST_ID = StructType([StructField("last_id", LongType())])


def _latest_accounts(spark: SparkSession, out: str, accounts: DataFrame, before: int | None) -> DataFrame:
    written = read_batches(spark, f"{out}/accounts", ACCOUNTS, before)
    if written is None:
        return accounts
    last = written.agg(F.max("batch_id")).first()[0]
    if last is None:
        return accounts
    return written.filter(F.col("batch_id") == F.lit(int(last))).select(*ACCOUNTS.fieldNames())


def current_ledger(spark: SparkSession, out: str, accounts: DataFrame, entries: DataFrame, before: int | None = None):
    """(accounts, entries) after the batches written under ``out`` (all, or those before a batch)."""
    added = read_batches(spark, f"{out}/entries", ENTRIES, before)
    new_entries = entries if added is None else entries.unionByName(added.select(*ENTRY_COLUMNS))
    return _latest_accounts(spark, out, accounts, before), new_entries


def _last_id(spark: SparkSession, out: str, before: int, start: int) -> int:
    used = read_batches(spark, f"{out}/last_id", LAST_ID, before)
    if used is None:
        return start
    value = used.agg(F.max("last_id")).first()[0]
    return max(start, int(value)) if value is not None else start


def start_import_stream(
    spark: SparkSession, source: str, accounts: DataFrame, entries: DataFrame, out: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start importing statement lines from Parquet files under ``source`` into the given ledger."""
    lines = file_stream(spark, source, IMPORT_ROWS, max_files_per_trigger).dropDuplicates(["file", "line_no"])
    first_id = entries.agg(F.max("id")).first()[0] or 0
    names = accounts.select("username")

    def import_batch(batch: DataFrame, batch_id: int) -> None:
        statuses = import_statuses(batch, names).persist()
        start = _last_id(spark, out, batch_id, int(first_id))
        ok = statuses.filter(F.col("status") == F.lit("ok"))
        numbered = global_rank(spark, ok, ["file", "line_no"], "_n")
        new_entries = numbered.select(
            (F.lit(start + 1) + F.col("_n")).cast("long").alias("id"), *ENTRY_COLUMNS[1:]
        ).persist()
        new_entries.write.mode("overwrite").parquet(batch_folder(f"{out}/entries", batch_id))
        raised = raise_balances(_latest_accounts(spark, out, accounts, batch_id), new_entries)
        raised.write.mode("overwrite").parquet(batch_folder(f"{out}/accounts", batch_id))
        new_entries.agg(F.max("id").alias("last_id")).write.mode("overwrite").parquet(
            batch_folder(f"{out}/last_id", batch_id))
        statuses.filter(F.col("status") != F.lit("ok")).select(
            "file", "line_no", "username", "status", "raw_date", "raw_amount", "category", "transaction_type",
            "raw_recurrence", "description",
        ).write.mode("overwrite").parquet(batch_folder(f"{out}/quarantine", batch_id))
        statuses.select(*IMPORT_COLUMNS).write.mode("overwrite").parquet(batch_folder(f"{out}/outcomes", batch_id))
        new_entries.unpersist()
        statuses.unpersist()

    writer = lines.writeStream.foreachBatch(import_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_import_outcomes(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/outcomes").select(*IMPORT_COLUMNS)
