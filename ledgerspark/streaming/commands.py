"""The request log as a stream: entries and balances kept current as requests arrive.

Each micro-batch is applied with the batch job (``apply_command_log``) to the ledger left by the
previous batch. State between batches lives in tables, not in memory:

* ``ledger/v<batch>-<attempt>``: the snapshot after each batch, of which only the months are written in which
  entries were edited or deleted, and the added entries; committed in ``ledger/_versions``;
* ``outcomes/batch_id=<batch>``: one row per request of the batch;
* ``last_seq/batch_id=<batch>``: the highest ``seq`` applied so far.

A redelivered ``seq`` already has an outcome and is dropped, so no task keeps all numbers in memory;
a new ``seq`` below the highest one applied by an earlier batch is ``late`` and changes nothing.
Ids taken by earlier accepted adds stay taken even after their entries are deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from ledgerspark.config import cut_lineage
from ledgerspark.operators.commands import LedgerChanges, apply_command_log
from ledgerspark.sources.schemas import COMMANDS
from ledgerspark.sources.snapshots import (
    EntryFolder,
    commit_version,
    entry_folders,
    folder_before,
    new_version_folder,
    read_ledger_snapshot,
    write_replaced_entries,
)
from ledgerspark.streaming.common import batch_folder, file_stream, read_batches

OUTCOME_SCHEMA = "seq long, username string, op string, tx_id long, status string, balance_after decimal(38,2)"
OUTCOMES = StructType([
    StructField("seq", LongType()), StructField("username", StringType()), StructField("op", StringType()),
    StructField("tx_id", LongType()), StructField("status", StringType()),
    StructField("balance_after", DecimalType(38, 2)),
])
LAST_SEQ = StructType([StructField("last_seq", LongType())])


def start_command_log(
    spark: SparkSession, source: str, accounts: DataFrame, entries: DataFrame, out: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True, stored: Sequence[EntryFolder] = (),
    then: Callable[[LedgerChanges, int], None] | None = None,
) -> StreamingQuery:
    """Start applying request files under ``source`` to the given starting ledger.

    ``stored`` names the folders in which the starting entries lie, which then stay there. ``then`` gets the
    changes of every batch and its number, before the batch counts as done; a retried batch calls it again.
    """
    stream = file_stream(spark, source, COMMANDS, max_files_per_trigger)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        # Read twice, for the late requests and the others.
        batch = cut_lineage(batch)
        previous = folder_before(spark, f"{out}/ledger", batch_id)
        if previous is None:
            cur_accounts, cur_entries, folders = accounts, entries, stored
        else:
            cur_accounts, cur_entries = read_ledger_snapshot(spark, previous)
            folders = entry_folders(spark, previous)
        high = None
        applied = read_batches(spark, f"{out}/last_seq", LAST_SEQ, before=batch_id)
        if applied is not None:
            high = applied.agg(F.max("last_seq")).first()[0]
        judged = read_batches(spark, f"{out}/outcomes", OUTCOMES, before=batch_id)
        if high is not None:
            late = batch.filter(F.col("seq") < F.lit(int(high))).dropDuplicates(["seq"])
            late = late.join(judged.select("seq"), on="seq", how="left_anti")
            fresh = batch.filter(F.col("seq") > F.lit(int(high)))
        else:
            late = batch.filter(F.lit(False))
            fresh = batch
        # An id stays taken when its entry is deleted.
        used = None
        if judged is not None:
            used = judged.filter("op in ('add', 'delete') and status = 'ok'").select(F.col("tx_id").alias("id"))
        changes = apply_command_log(fresh, cur_accounts, cur_entries, used_ids=used)
        late_rows = late.select(
            "seq", "username", "op", "tx_id", F.lit("late").alias("status"),
            F.lit(None).cast("decimal(38,2)").alias("balance_after"),
        )
        outcomes = changes.outcomes.unionByName(late_rows)
        ledger = new_version_folder(f"{out}/ledger", batch_id)
        write_replaced_entries(changes.accounts, cur_entries, changes.touched, changes.renewed, ledger, folders)
        outcomes.write.mode("overwrite").parquet(batch_folder(f"{out}/outcomes", batch_id))
        last = fresh.agg(F.max("seq").alias("last_seq"))
        if high is not None:
            last = last.select(F.greatest(F.col("last_seq"), F.lit(int(high))).alias("last_seq"))
        last.write.mode("overwrite").parquet(batch_folder(f"{out}/last_seq", batch_id))
        if then is not None:
            then(changes, batch_id)
        commit_version(spark, f"{out}/ledger", batch_id, ledger)

    writer = stream.writeStream.foreachBatch(apply_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def read_command_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """All outcome rows written so far."""
    return spark.read.schema(OUTCOME_SCHEMA + ", batch_id long").parquet(f"{out}/outcomes").drop("batch_id")
