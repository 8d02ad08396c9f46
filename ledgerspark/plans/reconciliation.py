"""Import only those statement lines that the ledger does not hold yet."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.config import cut_lineage
from ledgerspark.operators.commands import raise_balances
from ledgerspark.operators.filters import ENTRY_COLUMNS
from ledgerspark.operators.imports import import_statuses
from ledgerspark.operators.reconciliation import match_lines
from ledgerspark.plans.jobs import IMPORTED_LINES, new_entries_of_lines, quarantined
from ledgerspark.sources.snapshots import (
    MOST_FOLDERS,
    EntryFolder,
    SnapshotError,
    entry_folders,
    highest_id,
    last_used_id,
    read_ledger_snapshot,
    read_manifest,
    write_ledger_snapshot,
    write_manifest,
)


def reconcile_statements(
    rows: DataFrame, accounts: DataFrame, entries: DataFrame, folder: str, days: int = 5,
    stored: Sequence[EntryFolder] = (), settled: Sequence[str] = (), last_id: int = 0,
) -> DataFrame:
    """Match accepted statement lines with stored entries and append the lines that have none.

    ``settled`` names the folders in which earlier runs recorded the entry of each line, matched or appended;
    these lines keep their entry, and nothing else can match it. Writes ``ledger``, ``quarantine`` and ``settled``
    under ``folder``, and a manifest that names all records. Returns ``file, line_no, username, transaction_date,
    amount, entry_id`` for every accepted line, the last one null if this run appended it.
    """
    spark = rows.sparkSession
    statuses = cut_lineage(import_statuses(rows, accounts))
    ok = statuses.filter("status = 'ok'")
    earlier = spark.read.schema(IMPORTED_LINES).parquet(*settled) if settled else spark.createDataFrame([], IMPORTED_LINES)
    new = ok.join(earlier, ["file", "line_no"], "left_anti")
    matched = cut_lineage(match_lines(new, entries.join(earlier, "id", "left_anti"), days))
    last_id = max(last_id, highest_id(entries))
    added = new_entries_of_lines(new.join(matched, ["file", "line_no"], "left_anti"), last_id)
    added_rows = added.select(*ENTRY_COLUMNS)
    write_ledger_snapshot(
        raise_balances(accounts, added), added_rows if stored else entries.select(*ENTRY_COLUMNS).unionByName(added_rows),
        f"{folder}/ledger", check_ids=False, unchanged=stored, last_id=last_id)
    quarantined(statuses).write.parquet(f"{folder}/quarantine")
    matched.unionByName(added.select("file", "line_no", "id")).write.parquet(f"{folder}/settled")
    write_manifest(spark, folder, kind="reconciliation", settled=json.dumps([*settled, f"{folder}/settled"]))
    known = matched.unionByName(earlier).withColumnRenamed("id", "entry_id")
    return ok.join(known, ["file", "line_no"], "left").select(
        "file", "line_no", "username", "transaction_date", "amount", F.col("entry_id"))


def continue_reconciliation(rows: DataFrame, previous: str, folder: str, days: int = 5) -> DataFrame:
    """Reconcile statement lines with the ledger that the run in folder ``previous`` left."""
    spark = rows.sparkSession
    manifest = read_manifest(spark, previous)
    if manifest is None or manifest["kind"] != "reconciliation":
        raise SnapshotError(f"{previous} is not a complete reconciliation")
    accounts, entries = read_ledger_snapshot(spark, f"{previous}/ledger")
    stored = entry_folders(spark, f"{previous}/ledger")
    return reconcile_statements(rows, accounts, entries, folder, days, stored if len(stored) <= MOST_FOLDERS else (),
                                json.loads(manifest["settled"]), last_used_id(spark, f"{previous}/ledger", entries))
