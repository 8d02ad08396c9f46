"""Updates that continue each other, rewritten months, and cash flow that follows edits and deletes."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from models import simulate_log, simulate_signups

from ledgerspark.operators import aggregates as agg
from ledgerspark.operators import commands as cmd
from ledgerspark.plans import jobs, nightly, runs
from ledgerspark.sources import tables as src
from ledgerspark.sources.schemas import ACCOUNTS, COMMANDS, ENTRIES
from ledgerspark.sources.snapshots import EntryFolder, SnapshotError, entry_folders, read_ledger_snapshot
from ledgerspark.streaming import cashflow, common


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_updates_over_the_same_inputs_change_nothing_more(spark, small_dir, out_dir):
    first = rows_of(runs.nightly_ledger_update(spark, small_dir, out=f"{out_dir}/1"))
    assert rows_of(runs.nightly_ledger_update(spark, small_dir, out=f"{out_dir}/2", previous=f"{out_dir}/1")) == first
    assert rows_of(runs.nightly_ledger_update(spark, small_dir, out=f"{out_dir}/3", previous=f"{out_dir}/2")) == first
    assert spark.read.parquet(f"{out_dir}/3/requests").isEmpty() and spark.read.parquet(f"{out_dir}/3/lines").isEmpty()

    # The same from the one-row-at-a-time models.
    signups = [r.asDict() for r in src.read_signups(spark, small_dir).collect()]
    stored = src.read_accounts(spark, small_dir).collect()
    status = simulate_signups([(a.username, a.email) for a in stored], signups)
    balances = {a.username: a.balance for a in stored} | {s["username"]: Decimal(0) for s in signups if status[s["seq"]] == "ok"}
    entries = {e.id: (e.username, e.amount) for e in src.read_entries(spark, small_dir).collect()}
    _, balances, entries = simulate_log(balances, entries, [r.asDict() for r in src.read_commands(spark, small_dir).collect()])
    owned = Counter(owner for owner, _ in entries.values())
    balances = {u: b or 0 for u, b in balances.items()}
    for line in spark.read.parquet(f"{out_dir}/1/lines").filter("status = 'ok'").collect():
        balances[line.username] += line.amount
        owned[line.username] += 1
    assert {u: (b, n) for _, u, b, n in first} == {u: (b, owned[u]) for u, b in balances.items()}


def test_an_unfinished_update_is_not_continued(spark, small_dir, out_dir):
    with pytest.raises(SnapshotError):
        runs.nightly_ledger_update(spark, small_dir, out=f"{out_dir}/2", previous=f"{out_dir}/1")


DAY = dt.datetime(2024, 1, 15)


@pytest.fixture()
def ledger(spark, out_dir):
    """Six entries of one account in three months and without a date, stored as a snapshot."""
    accounts = spark.createDataFrame([(1, "A", "B", "a@b.c", "ann", Decimal("100.00"))], ACCOUNTS)
    dates = [DAY, DAY, DAY.replace(month=2), DAY.replace(month=2), DAY.replace(month=3), None]
    entries = spark.createDataFrame(
        [(i + 1, "ann", d, Decimal("10.00"), "Food", "income", 0, None) for i, d in enumerate(dates)], ENTRIES)
    jobs.ledger_snapshot_load(accounts, entries, f"{out_dir}/start")
    return f"{out_dir}/start"


def request(seq, op, tx_id, amount="7", kind="income", ts=DAY):
    return (seq, ts, "ann", op, tx_id, amount, "Fun", kind, "0", "changed")


def written_months(folder):
    return {name.partition("=")[2] for name in os.listdir(f"{folder}/entries") if name.startswith("month=")}


def test_an_edit_writes_its_month_only(spark, ledger, out_dir):
    accounts, entries = read_ledger_snapshot(spark, ledger)
    edit = spark.createDataFrame([request(1, "edit", 3)], COMMANDS)
    jobs.edit_entries_job(edit, accounts, entries, f"{out_dir}/edited", entry_folders(spark, ledger))
    assert written_months(f"{out_dir}/edited") == {"2024-02-01"}
    accounts, entries = read_ledger_snapshot(spark, f"{out_dir}/edited")
    assert {r.id: r.amount for r in entries.collect()} == {i: 7 if i == 3 else 10 for i in range(1, 7)}

    log = spark.createDataFrame([request(2, "delete", 6), request(3, "delete", 1), request(4, "edit", 3, "5")], COMMANDS)
    jobs.command_log_job(log, accounts, entries, f"{out_dir}/log", stored=entry_folders(spark, f"{out_dir}/edited"))
    assert "2024-03-01" not in written_months(f"{out_dir}/log/ledger")
    accounts, entries = read_ledger_snapshot(spark, f"{out_dir}/log/ledger")
    assert {r.id: r.amount for r in entries.collect()} == {2: 10, 3: 5, 4: 10, 5: 10}
    assert accounts.first()["balance"] == 100 - 3 - 20 - 2


def test_ids_of_deleted_entries_are_not_given_out_again(spark, ledger, small_dir, out_dir):
    accounts, entries = read_ledger_snapshot(spark, ledger)
    signups, lines = src.read_signups(spark, small_dir).limit(0), src.read_import_rows(spark, small_dir)
    line = spark.createDataFrame([("f", 2, "ann", "2024-02-03 10:00:00.25", "3", "Food", "expense", None, None)], lines.schema)
    log = spark.createDataFrame([request(1, "delete", 6), request(2, "delete", 5)], COMMANDS)
    nightly.update_ledger(signups, log, lines.limit(0), accounts, entries, f"{out_dir}/1", entry_folders(spark, ledger))
    again = log.unionByName(spark.createDataFrame([request(3, "add", 5)], COMMANDS))
    nightly.continue_updates(signups, again, line, f"{out_dir}/1", f"{out_dir}/2")
    assert [r.status for r in spark.read.parquet(f"{out_dir}/2/requests").collect()] == ["duplicate_id"]
    left = {r.id: r.transaction_date for r in read_ledger_snapshot(spark, f"{out_dir}/2/ledger")[1].collect()}
    assert set(left) == {1, 2, 3, 4, 7} and left[7] == dt.datetime(2024, 2, 3, 10, 0, 0, 250_000)


def test_cash_flow_follows_edits_and_deletes(spark, ledger, out_dir):
    accounts, entries = read_ledger_snapshot(spark, ledger)
    batches = [
        [request(1, "edit", 1, "4", "expense"), request(2, "delete", 5), request(3, "add", 20, "9", "expense", DAY.replace(month=5))],
        [request(3, "add", 20, "9", "expense", DAY.replace(month=5)), request(4, "edit", 20, "8", "other"), request(5, "delete", 3)],
        [request(6, "delete", 4), request(7, "set_balance", None)],
    ]
    every = []
    for i, batch in enumerate(batches):
        every += batch
        spark.createDataFrame(batch, COMMANDS).coalesce(1).write.parquet(f"{out_dir}/in/{i}")
        # Every batch restarts the stream from its checkpoint.
        common.run(cashflow.start_cashflow_changes(spark, f"{out_dir}/in/*", accounts, entries, f"{out_dir}/out", f"{out_dir}/check",
                                                   stored=[EntryFolder(f"{ledger}/entries")]))
        left = cmd.apply_command_log(spark.createDataFrame(every, COMMANDS), accounts, entries).entries
        table = rows_of(cashflow.read_cashflow_changes(spark, f"{out_dir}/out"))
        assert table == rows_of(agg.monthly_cashflow(left))
    assert [(r[1].month, r[2], r[3], r[5]) for r in table] == [(1, 10, 4, 2), (5, 0, 0, 1)]


def test_a_retried_batch_takes_nothing_back_twice(spark, ledger, out_dir, monkeypatch):
    accounts, entries = read_ledger_snapshot(spark, ledger)
    spark.createDataFrame([request(1, "delete", 1)], COMMANDS).write.parquet(f"{out_dir}/in/0")
    start = lambda: common.run(cashflow.start_cashflow_changes(
        spark, f"{out_dir}/in/*", accounts, entries, f"{out_dir}/out", f"{out_dir}/check"))
    from ledgerspark.streaming import commands

    def die(*_):
        raise RuntimeError("made up: lost after writing, before the batch counts as done")

    with monkeypatch.context() as broken:
        broken.setattr(commands, "commit_version", die)
        with pytest.raises(Exception, match="made up"):
            start()
    start()
    table = rows_of(cashflow.read_cashflow_changes(spark, f"{out_dir}/out"))
    assert [(r[1].month, r[5]) for r in table] == [(1, 1), (2, 2), (3, 1)]
