"""Monthly cash flow per owner, kept current while entries, or requests that change them, stream in.

``start_monthly_cashflow`` follows new entries. ``start_cashflow_changes`` follows the log of write requests,
where an edit or delete takes the old value back from its month.

A stateful streaming aggregation (no watermark: an entry dated months back still counts) emits,
per micro-batch, the full totals of every (owner, month) it touched. The sink merges them into the
table so far and writes that as a new version, so readers always find one row per owner and month.
The table is small next to the entries. Versions before the latest may be deleted once the stream has
committed a later batch and nobody reads them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.functions.formatting import month_start
from ledgerspark.operators.aggregates import EXPENSE, INCOME
from ledgerspark.operators.commands import LedgerChanges
from ledgerspark.sources.schemas import ENTRIES
from ledgerspark.sources.snapshots import EntryFolder, commit_version, folder_before, new_version_folder
from ledgerspark.streaming.commands import start_command_log
from ledgerspark.streaming.common import file_stream

RESULT = (
    "username string, month date, income decimal(38,2), expense decimal(38,2), net decimal(38,2), entries long"
)
# Later than every batch.
NOW = (1 << 63) - 1


def start_monthly_cashflow(
    spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over entry files under ``source``; totals land under ``out``."""
    entries = file_stream(spark, source, ENTRIES, max_files_per_trigger)
    dated = entries.filter(F.col("transaction_date").isNotNull()).withColumn("month", month_start("transaction_date"))
    totals = dated.groupBy("username", "month").agg(
        F.sum(F.when(F.col("transaction_type") == F.lit(INCOME), F.col("amount"))).alias("inc"),
        F.sum(F.when(F.col("transaction_type") == F.lit(EXPENSE), F.col("amount"))).alias("exp"),
        F.sum("amount").alias("net_sum"),
        F.count(F.lit(1)).alias("n"),
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "username", "month",
            F.coalesce(F.col("inc"), F.lit(0)).cast("decimal(38,2)").alias("income"),
            F.coalesce(F.abs(F.col("exp")), F.lit(0)).cast("decimal(38,2)").alias("expense"),
            F.col("net_sum").cast("decimal(38,2)").alias("net"),
            F.col("n").cast("long").alias("entries"),
        )
        # A retried batch starts again from the version before it.
        previous = folder_before(batch.sparkSession, out, batch_id)
        if previous:
            rows = merged(batch.sparkSession.read.schema(RESULT).parquet(previous), rows)
        folder = new_version_folder(out, batch_id)
        rows.write.parquet(folder)
        commit_version(batch.sparkSession, out, batch_id, folder)

    writer = totals.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def merged(table: DataFrame, changes: DataFrame) -> DataFrame:
    """``table`` with the rows of ``changes`` in place of its own for the same owner and month."""
    both = table.withColumn("changed", F.lit(False)).unionByName(changes.withColumn("changed", F.lit(True)))
    values = [c for c in table.columns if c not in ("username", "month")]
    latest = both.groupBy("username", "month").agg(F.max_by(F.struct(*values), "changed").alias("latest"))
    return latest.select("username", "month", "latest.*")


def read_monthly_cashflow(spark: SparkSession, out: str) -> DataFrame:
    """The current totals, one row per owner and month; empty before the first batch."""
    folder = folder_before(spark, out, NOW)
    return spark.read.schema(RESULT).parquet(folder) if folder else spark.createDataFrame([], RESULT)


# Sums that can be added and taken back: the expense keeps its sign.
SUMS = ("income", "expense", "net", "entries")


def signed_totals(entries: DataFrame) -> DataFrame:
    """Per owner and month of dated entries: sums of income, expense and all amounts, and their number."""
    dated = entries.filter(F.col("transaction_date").isNotNull())
    of_type = lambda kind: F.when(F.col("transaction_type") == F.lit(kind), F.col("amount")).otherwise(0)
    return dated.groupBy("username", month_start("transaction_date").alias("month")).agg(
        F.sum(of_type(INCOME)).cast("decimal(38,2)").alias("income"), F.sum(of_type(EXPENSE)).cast("decimal(38,2)").alias("expense"),
        F.sum("amount").cast("decimal(38,2)").alias("net"), F.count("*").alias("entries"))


def with_changes(totals: DataFrame, changes: LedgerChanges) -> DataFrame:
    """``totals`` after some requests: what they touched is taken back and counted anew. Emptied months go."""
    before, after = signed_totals(changes.touched), signed_totals(changes.after(changes.touched))
    taken_back = before.select("username", "month", *((-F.col(c)).alias(c) for c in SUMS))
    summed = totals.unionByName(taken_back).unionByName(after).groupBy("username", "month").agg(
        *(F.sum(c).cast(totals.schema[c].dataType).alias(c) for c in SUMS))
    return summed.filter("entries > 0")


def start_cashflow_changes(
    spark: SparkSession, source: str, accounts: DataFrame, entries: DataFrame, out: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True, stored: Sequence[EntryFolder] = (),
) -> StreamingQuery:
    """Apply request files under ``source`` to the ledger and keep the cash flow of what is left current.

    The ledger and the outcomes are kept as by ``start_command_log``. Every batch writes the table anew, from
    the version before it, so a retried batch changes nothing twice.
    """
    root = f"{out}/cashflow"

    def update(changes: LedgerChanges, batch_id: int) -> None:
        previous = folder_before(spark, root, batch_id)
        totals = spark.read.schema(RESULT).parquet(previous) if previous else signed_totals(entries)
        folder = new_version_folder(root, batch_id)
        with_changes(totals, changes).write.parquet(folder)
        commit_version(spark, root, batch_id, folder)

    return start_command_log(spark, source, accounts, entries, out, checkpoint, max_files_per_trigger, available_now,
                             stored, then=update)


def read_cashflow_changes(spark: SparkSession, out: str) -> DataFrame:
    """The current totals that ``start_cashflow_changes`` keeps; empty before the first batch."""
    return read_monthly_cashflow(spark, f"{out}/cashflow").withColumn("expense", F.abs("expense").cast("decimal(38,2)"))
