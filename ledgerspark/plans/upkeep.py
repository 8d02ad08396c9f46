"""Jobs that keep the stored ledger in order: repairs, and recurring entries that fall due."""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.config import cut_lineage
from ledgerspark.operators.commands import months_of, raise_balances
from ledgerspark.operators.filters import ENTRY_COLUMNS
from ledgerspark.operators.forecast import occurrences, repeats_until
from ledgerspark.operators.quality import orphan_entries, repeats_earlier
from ledgerspark.operators.scan import global_rank, prefix_sum, with_ranges
from ledgerspark.sources.snapshots import (
    EntryFolder,
    SnapshotError,
    entry_folders,
    highest_id,
    last_used_id,
    read_ledger_snapshot,
    read_manifest,
    write_changed_months,
    write_ledger_snapshot,
    write_manifest,
)


def repair_ledger(accounts: DataFrame, entries: DataFrame, folder: str, stored: Sequence[EntryFolder] = ()) -> DataFrame:
    """Return stray entries to their accounts, remove double submissions, and correct the balances.

    A stray entry goes to the only account whose name differs in case or outer spaces; without one it leaves.
    Then an entry leaves that repeats an earlier one. Writes ``ledger`` and ``quarantine`` (entries that left) under
    ``folder``. Returns ``id, username, new_username, action`` for every entry that moved or left.
    """
    owners = orphan_entries(accounts, entries).select("username", F.col("near_account").alias("new_username"), F.lit(True).alias("stray"))
    placed = entries.select(*ENTRY_COLUMNS).join(owners, "username", "left")
    # Entries without an account have no owner here, so they are only compared with each other.
    owner = F.when(F.col("stray"), F.col("new_username")).otherwise(F.col("username"))
    placed = placed.withColumn("owner", owner).withColumn("repeats", repeats_earlier("owner"))
    action = (F.when(F.col("owner").isNull(), F.lit("unknown_owner"))
              .when(F.col("repeats"), F.lit("repeated")).when(F.col("stray"), F.lit("moved")))
    found = cut_lineage(placed.withColumn("action", action).filter("action is not null").drop("stray", "owner", "repeats"))

    moved_in = found.filter("action = 'moved'").select(F.col("new_username").alias("username"), "amount")
    taken_out = found.filter("action = 'repeated' and new_username is null").select("username", (-F.col("amount")).alias("amount"))
    fixes = found.select("id", "new_username", "action")

    def change(part: DataFrame) -> DataFrame:
        fixed = part.select(*ENTRY_COLUMNS).join(fixes, "id", "left").filter("action is null or action = 'moved'")
        return fixed.withColumn("username", F.coalesce("new_username", "username")).select(*ENTRY_COLUMNS)

    write_changed_months(raise_balances(accounts, moved_in.unionByName(taken_out)), entries, change, months_of(found),
                         f"{folder}/ledger", stored, highest_id(entries))
    found.filter("action <> 'moved'").write.parquet(f"{folder}/quarantine")
    return found.select("id", "username", "new_username", "action")


POSTED = "source_id long, transaction_date timestamp_ntz, id long"


def with_first_numbers(sources: DataFrame, as_of) -> DataFrame:
    """Recurring entries with ``first_number``: how many postings up to ``as_of`` those with lower ids have."""
    counted = sources.withColumn("postings", F.greatest(repeats_until(as_of), F.lit(0))).filter("transaction_date is not null")
    ranges = with_ranges(counted.withColumn("every", F.lit(0)), "id", "part")
    return cut_lineage(prefix_sum(ranges, "postings", ["every"], "part", [F.col("id")], "up_to").select(
        *sources.columns, (F.col("up_to") - F.col("postings")).alias("first_number")))


def post_recurring(
    accounts: DataFrame, entries: DataFrame, as_of, folder: str, stored: Sequence[EntryFolder] = (),
    posted: Sequence[str] = (), last_id: int = 0,
) -> DataFrame:
    """Turn every repetition of a recurring entry up to ``as_of`` into an entry of its own, once ever.

    Only entries of accounts count. ``posted`` names the folders that record what earlier runs posted. Writes
    ``ledger`` and ``posted`` under ``folder``, and a manifest that names all records. Returns all postings, also
    earlier ones: ``source_id``, the due moment and the values of the recurring entry.
    """
    spark = entries.sparkSession
    # Postings can be many times the entries they come from, so they are made from these wherever they are read.
    sources = cut_lineage(entries.select(*ENTRY_COLUMNS).filter("recurrence > 0").join(accounts.select("username"), "username", "left_semi"))
    due = occurrences(sources, dt.datetime(1, 1, 1), as_of).select(
        F.col("id").alias("source_id"), F.col("at").alias("transaction_date"), "username", "amount", "category",
        "transaction_type", "description")
    last_id = max(last_id, highest_id(entries))
    if posted:
        done = spark.read.schema(POSTED).parquet(*posted).select("source_id", "transaction_date")
        new = due.join(done, ["source_id", "transaction_date"], "left_anti")
        added = global_rank(spark, new, ["source_id", "transaction_date"], "number")
    else:
        added = occurrences(with_first_numbers(sources, as_of), dt.datetime(1, 1, 1), as_of, "nth").select(
            F.col("id").alias("source_id"), F.col("at").alias("transaction_date"), "username", "amount", "category",
            "transaction_type", "description", (F.col("first_number") + F.col("nth") - 1).alias("number"))
    added = added.withColumns({"id": F.lit(last_id + 1) + F.col("number"), "recurrence": F.lit(0)})
    rows = added.select(*ENTRY_COLUMNS)
    write_ledger_snapshot(
        raise_balances(accounts, added), rows if stored else entries.select(*ENTRY_COLUMNS).unionByName(rows), f"{folder}/ledger",
        check_ids=False, unchanged=stored, last_id=last_id)
    added.select("source_id", "transaction_date", "id").write.parquet(f"{folder}/posted")
    write_manifest(spark, folder, kind="recurring", posted=json.dumps([*posted, f"{folder}/posted"]))
    return due


def continue_recurring(spark, previous: str, as_of, folder: str) -> DataFrame:
    """Post what fell due since the run that wrote ``previous``, into the ledger it left."""
    manifest = read_manifest(spark, previous)
    if manifest is None or manifest["kind"] != "recurring":
        raise SnapshotError(f"{previous} is not a complete run of recurring entries")
    accounts, entries = read_ledger_snapshot(spark, f"{previous}/ledger")
    return post_recurring(accounts, entries, as_of, folder, entry_folders(spark, f"{previous}/ledger"),
                          json.loads(manifest["posted"]), last_used_id(spark, f"{previous}/ledger", entries))
