"""Jobs that change the ledger or the model and write their results as complete units.

Each job reads DataFrames, computes its result with the operators, writes new tables into the
folder it is given (never in place), and returns its published result read back from what was
written, so the answer a caller sees is the answer that was stored. ``stored`` names the folders in
which the given entries are stored: a job then writes only new entries and the months in which
entries change, and leaves the others where they are; without it, all entries are written.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.config import cut_lineage
from ledgerspark.operators import commands as cmd
from ledgerspark.operators import imports as imp
from ledgerspark.operators import intents as nlp
from ledgerspark.operators import signups as reg
from ledgerspark.operators.filters import ENTRY_COLUMNS
from ledgerspark.operators.scan import global_rank
from ledgerspark.operators.training import TrainedModel, loss_history, model_tables, train_intent_model
from ledgerspark.sources.schemas import ACCOUNTS
from ledgerspark.sources.snapshots import (
    MOST_FOLDERS,
    EntryFolder,
    SnapshotError,
    entry_folders,
    highest_id,
    last_used_id,
    load_model_bundle,
    read_ledger_snapshot,
    read_manifest,
    save_model_bundle,
    write_changed_months,
    write_ledger_snapshot,
    write_manifest,
)

IMPORTED_LINES = "file string, line_no int, id long"


def ledger_snapshot_load(accounts: DataFrame, entries: DataFrame, folder: str) -> DataFrame:
    """Write both tables as one snapshot (entries by month) and return the entries as written."""
    write_ledger_snapshot(accounts, entries, folder)
    _, written = read_ledger_snapshot(accounts.sparkSession, folder)
    return written.select(*ENTRY_COLUMNS, "month")


def _entries(df: DataFrame) -> DataFrame:
    return df.select(*ENTRY_COLUMNS)


def _write_with_added(
    accounts: DataFrame, entries: DataFrame, added: DataFrame | None, folder: str, stored: Sequence[EntryFolder],
    last_id: int = 0,
) -> None:
    """Write the ledger of ``entries`` and ``added``, of which ``entries`` may already be stored."""
    if not stored:
        added = _entries(entries) if added is None else _entries(entries).unionByName(_entries(added))
    write_ledger_snapshot(accounts, added, folder, check_ids=False, unchanged=stored, last_id=last_id)


def set_balances_job(
    commands: DataFrame, accounts: DataFrame, entries: DataFrame, folder: str, stored: Sequence[EntryFolder] = ()
) -> DataFrame:
    """Overwrite balances from set-balance requests; write the new ledger; return per-account balances."""
    result = cut_lineage(cmd.set_balances(commands, accounts))
    new_accounts = cmd.updated_accounts(accounts, result.filter("changed"))
    _write_with_added(new_accounts, entries, None, folder, stored)
    return result


def add_entries_job(
    commands: DataFrame, accounts: DataFrame, entries: DataFrame, folder: str, stored: Sequence[EntryFolder] = ()
) -> DataFrame:
    """Append accepted adds, raise owners' balances, write the new ledger; return the added rows."""
    added = cut_lineage(cmd.add_entries(commands, accounts, entries))
    new_accounts = cmd.raise_balances(accounts, added)
    _write_with_added(new_accounts, entries, added, folder, stored)
    return added


def edit_entries_job(
    commands: DataFrame, accounts: DataFrame, entries: DataFrame, folder: str, stored: Sequence[EntryFolder] = ()
) -> DataFrame:
    """Apply accepted edits, move owners' balances by the change, write the new ledger."""
    edited = cut_lineage(cmd.edit_entries(commands, entries))
    new_accounts = cmd.raise_balances(accounts, edited, value="amount_change")

    def change(part: DataFrame) -> DataFrame:
        return _entries(part).join(edited.select("id"), on="id", how="left_anti").unionByName(_entries(edited))

    write_changed_months(new_accounts, entries, change, cmd.months_of(edited), folder, stored)
    return edited


def delete_entries_job(
    commands: DataFrame, accounts: DataFrame, entries: DataFrame, folder: str, stored: Sequence[EntryFolder] = ()
) -> DataFrame:
    """Remove entries deleted by their owners, lower balances, write the new ledger."""
    gone = cut_lineage(cmd.deleted_entries(commands, entries).select("id", "username", "transaction_date", "amount"))
    result = cut_lineage(cmd.balances_without(accounts, gone))
    new_accounts = cmd.updated_accounts(accounts, result)

    def change(part: DataFrame) -> DataFrame:
        return _entries(part).join(gone.select("id"), on="id", how="left_anti")

    write_changed_months(new_accounts, entries, change, cmd.months_of(gone), folder, stored, highest_id(entries))
    return result


def command_log_job(
    commands: DataFrame, accounts: DataFrame, entries: DataFrame, folder: str, used_ids: DataFrame | None = None,
    stored: Sequence[EntryFolder] = (),
) -> DataFrame:
    """Apply the ordered request log; write the new ledger and the outcome table; return outcomes."""
    changes = cmd.apply_command_log(commands, accounts, entries, used_ids=used_ids)
    last_id = max(highest_id(entries), highest_id(changes.added))
    write_changed_months(changes.accounts, entries, changes.after, changes.changed_months(), f"{folder}/ledger", stored, last_id)
    changes.outcomes.write.mode("overwrite").parquet(f"{folder}/outcomes")
    spark = commands.sparkSession
    return spark.read.parquet(f"{folder}/outcomes")


def new_entries_of_lines(ok: DataFrame, last_id: int) -> DataFrame:
    """Accepted statement lines as entries, numbered after ``last_id`` in (file, line_no) order, and written."""
    numbered = global_rank(ok.sparkSession, ok, ["file", "line_no"], "_n")
    return cut_lineage(numbered.select(
        (F.lit(int(last_id) + 1) + F.col("_n")).cast("long").alias("id"), "username", "transaction_date", "amount",
        "category", "transaction_type", "recurrence", "description", "file", "line_no",
    ))


def quarantined(statuses: DataFrame) -> DataFrame:
    """The lines that were not accepted, as they were uploaded, with the reason."""
    return statuses.filter(F.col("status") != F.lit("ok")).select(
        "file", "line_no", "username", "status", "raw_date", "raw_amount", "category", "transaction_type",
        "raw_recurrence", "description",
    )


def bulk_import_job(
    rows: DataFrame, accounts: DataFrame, entries: DataFrame, folder: str, imported: Sequence[str] = (),
    stored: Sequence[EntryFolder] = (), last_id: int = 0,
) -> DataFrame:
    """Validate statement lines, append the good ones with new ids, quarantine the rest.

    ``imported`` names the folders that list the lines of earlier runs; these are judged like the others
    but not appended again. New ids continue after the highest id ever used, stored or given as
    ``last_id``. Writes ``ledger`` (new snapshot), ``quarantine``, ``imported`` (file, line_no, id) and a
    manifest that names all folders of imported lines. ``continue_import`` goes on from there.
    """
    spark = rows.sparkSession
    statuses = cut_lineage(imp.import_statuses(rows, accounts))
    ok = statuses.filter(F.col("status") == F.lit("ok"))
    if imported:
        earlier = spark.read.schema(IMPORTED_LINES).parquet(*imported)
        ok = ok.join(earlier.select("file", "line_no"), on=["file", "line_no"], how="left_anti")
    last_id = max(last_id, highest_id(entries))
    new_entries = new_entries_of_lines(ok, last_id)
    new_accounts = cmd.raise_balances(accounts, new_entries)
    _write_with_added(new_accounts, entries, new_entries, f"{folder}/ledger", stored, last_id)
    quarantined(statuses).write.parquet(f"{folder}/quarantine")
    new_entries.select("file", "line_no", "id").write.parquet(f"{folder}/imported")
    write_manifest(spark, folder, kind="import", imported=json.dumps([*imported, f"{folder}/imported"]))
    return statuses.select(*imp.IMPORT_COLUMNS)


def continue_import(rows: DataFrame, previous: str, folder: str) -> DataFrame:
    """Import statement lines into the ledger that an earlier import wrote to ``previous``.

    Lines that it or the imports before it appended are not appended again.
    """
    spark = rows.sparkSession
    manifest = read_manifest(spark, previous)
    if manifest is None:
        raise SnapshotError(f"{previous} is not a complete import")
    accounts, entries = read_ledger_snapshot(spark, f"{previous}/ledger")
    stored = entry_folders(spark, f"{previous}/ledger")
    return bulk_import_job(rows, accounts, entries, folder, imported=json.loads(manifest["imported"]),
                           stored=stored if len(stored) <= MOST_FOLDERS else (),
                           last_id=last_used_id(spark, f"{previous}/ledger", entries))


def register_job(signups: DataFrame, accounts: DataFrame, folder: str) -> DataFrame:
    """Register signups in order; write the accounts table with the new accounts; return outcomes."""
    outcomes = cut_lineage(reg.register_signups(signups, accounts))
    new_accounts = accounts.select(*ACCOUNTS.fieldNames()).unionByName(reg.accepted_accounts(signups, outcomes))
    new_accounts.write.mode("overwrite").parquet(f"{folder}/accounts")
    written = accounts.sparkSession.read.parquet(f"{folder}/accounts")
    repeats = written.groupBy("username").count().filter("count > 1").union(
        written.groupBy("email").count().filter("count > 1")
    )
    if not repeats.isEmpty():
        raise SnapshotError("registration produced a repeated username or email")
    return outcomes


def train_job(spark: SparkSession, intents: DataFrame, folder: str, **train_args) -> TrainedModel:
    """Train the classifier, write its bundle (layers, terms, tags) and its loss history."""
    trained = train_intent_model(spark, intents, **train_args)
    layers, terms, tags = model_tables(spark, trained.model)
    save_model_bundle(layers, terms, tags, f"{folder}/model")
    loss_history(spark, trained).coalesce(1).write.mode("overwrite").parquet(f"{folder}/loss")
    return trained


def retrain_and_answer(
    spark: SparkSession, intents: DataFrame, questions: DataFrame, folder: str, threshold: float = 0.75, **train_args
) -> DataFrame:
    """Train on the corpus, store the bundle, reload it and answer every question with it."""
    train_job(spark, intents, folder, **train_args)
    layers, terms, tags = load_model_bundle(spark, f"{folder}/model")
    model = nlp.load_model(layers, terms, tags)
    return nlp.answer_questions(spark, questions, model, tags, intents, threshold=threshold)


def model_roundtrip(layers: DataFrame, terms: DataFrame, tags: DataFrame, folder: str) -> DataFrame:
    """Save a classifier as one bundle, load it back (checking sizes) and return its layers."""
    save_model_bundle(layers, terms, tags, folder)
    loaded, _, _ = load_model_bundle(layers.sparkSession, folder)
    return loaded.select(
        "layer", F.size("weights").cast("int").alias("inputs"),
        F.size(F.col("weights")[0]).cast("int").alias("outputs"), "weights", "bias", "activation",
    )


# The same results in SQL, over tables registered under their own names.
LEDGER_SNAPSHOT_LOAD_SQL = """
SELECT id, username, transaction_date, amount, category, transaction_type, recurrence, description,
  CAST(date_trunc('month', transaction_date) AS DATE) AS month
FROM ledger_entries
"""

MODEL_ROUNDTRIP_SQL = """
SELECT layer, CAST(len(weights) AS INTEGER) AS inputs, CAST(len(weights[1]) AS INTEGER) AS outputs,
  weights, bias, activation
FROM net_layers
"""
