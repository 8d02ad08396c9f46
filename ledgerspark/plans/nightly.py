"""Bring the stored ledger up to date from everything that arrived: signups, write requests, statement lines.

Inputs may be whole logs that only grow. Each run records what it applied in its own folder and names the
records of all earlier runs in its manifest, so nothing takes effect twice and no record is copied. The
manifest is written last; a run that dies before leaves nothing that a later run or a reader would see.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.config import cut_lineage
from ledgerspark.operators import commands as cmd
from ledgerspark.operators import imports as imp
from ledgerspark.operators import signups as reg
from ledgerspark.operators.filters import ENTRY_COLUMNS
from ledgerspark.plans.jobs import new_entries_of_lines, quarantined
from ledgerspark.sources.schemas import ACCOUNTS
from ledgerspark.sources.snapshots import (
    EntryFolder,
    SnapshotError,
    entry_folders,
    highest_id,
    last_used_id,
    read_ledger_snapshot,
    read_manifest,
    write_changed_months,
    write_manifest,
)

SIGNUP_OUTCOMES = "seq long, id long, username string, email string, status string"
REQUEST_OUTCOMES = "seq long, username string, op string, tx_id long, status string, balance_after decimal(38,2)"
LINE_OUTCOMES = ("file string, line_no int, username string, status string, transaction_date timestamp_ntz, "
                 "amount decimal(18,2), recurrence int")


def _recorded(spark: SparkSession, runs: Sequence[str], name: str, schema: str) -> DataFrame:
    """The outcomes ``name`` of all these runs."""
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{run}/{name}" for run in runs))


def _unseen(rows: DataFrame, seen: DataFrame, runs: Sequence[str], keys: list[str]) -> DataFrame:
    """``rows`` without those that earlier runs applied; the first run has no need to compare them."""
    return rows.join(seen.select(*keys), keys, "left_anti") if runs else rows


def update_ledger(
    signups: DataFrame, commands: DataFrame, lines: DataFrame, accounts: DataFrame, entries: DataFrame, folder: str,
    stored: Sequence[EntryFolder] = (), runs: Sequence[str] = (), last_id: int = 0,
) -> None:
    """Apply what is new in the three inputs to the ledger, one after the other, and write the result.

    Signups come first, then requests in ``seq`` order, then statement lines; each step sees what the one
    before left. ``runs`` are the folders of earlier runs, whose signups, requests and lines are left out.
    Writes under ``folder``: ``ledger`` (one snapshot of accounts and entries), ``signups``, ``requests`` and
    ``lines`` (the outcome of each new one), and ``quarantine`` (refused lines as uploaded).
    """
    spark = accounts.sparkSession
    seen_requests = _recorded(spark, runs, "requests", REQUEST_OUTCOMES)

    new_signups = _unseen(signups, _recorded(spark, runs, "signups", SIGNUP_OUTCOMES), runs, ["seq"])
    registered = cut_lineage(reg.register_signups(new_signups, accounts))
    accounts = cut_lineage(accounts.select(*ACCOUNTS.fieldNames()).unionByName(reg.accepted_accounts(new_signups, registered)))

    # An id stays taken when its entry is deleted, also for later runs.
    once_used = seen_requests.filter("op in ('add', 'delete') and status = 'ok'").select(F.col("tx_id").alias("id"))
    changes = cmd.apply_command_log(_unseen(commands, seen_requests, runs, ["seq"]), accounts, entries, used_ids=once_used)
    accounts = cut_lineage(changes.accounts)

    new_lines = _unseen(lines, _recorded(spark, runs, "lines", LINE_OUTCOMES), runs, ["file", "line_no"])
    statuses = cut_lineage(imp.import_statuses(new_lines, accounts))
    last_id = max(last_id, highest_id(entries), highest_id(changes.added))
    imported = new_entries_of_lines(statuses.filter("status = 'ok'"), last_id)

    registered.write.parquet(f"{folder}/signups")
    changes.outcomes.write.parquet(f"{folder}/requests")
    statuses.select(*imp.IMPORT_COLUMNS).write.parquet(f"{folder}/lines")
    quarantined(statuses).write.parquet(f"{folder}/quarantine")
    write_changed_months(
        cmd.raise_balances(accounts, imported), entries,
        lambda part: changes.after(part).unionByName(imported.select(*ENTRY_COLUMNS)), changes.changed_months(),
        f"{folder}/ledger", stored, last_id)
    write_manifest(spark, folder, kind="update", runs=json.dumps([*runs, folder]))


def continue_updates(signups: DataFrame, commands: DataFrame, lines: DataFrame, previous: str, folder: str) -> None:
    """Apply what is new since the run that wrote ``previous`` to the ledger it left."""
    spark = signups.sparkSession
    manifest = read_manifest(spark, previous)
    if manifest is None or manifest["kind"] != "update":
        raise SnapshotError(f"{previous} is not a complete update")
    accounts, entries = read_ledger_snapshot(spark, f"{previous}/ledger")
    update_ledger(signups, commands, lines, accounts, entries, folder, entry_folders(spark, f"{previous}/ledger"),
                  json.loads(manifest["runs"]), last_used_id(spark, f"{previous}/ledger", entries))


def account_overview(accounts: DataFrame, entries: DataFrame) -> DataFrame:
    """Every account with its balance, null counting as 0, and the number of entries it owns."""
    owned = entries.groupBy("username").agg(F.count("*").alias("entries"))
    return accounts.join(owned, "username", "left").select(
        "id", "username", F.coalesce("balance", F.lit(0)).cast("decimal(38,2)").alias("balance"),
        F.coalesce("entries", F.lit(0)).cast("long").alias("entries"))
