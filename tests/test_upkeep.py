"""Repairs, recurring entries, versions of entries, and suggested categories."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

from models import parse_amount, signed
from sqlcheck import assert_matches_sql

from ledgerspark.operators import commands as cmd
from ledgerspark.operators import filing, quality
from ledgerspark.plans import runs, upkeep
from ledgerspark.sources import tables as src
from ledgerspark.sources.schemas import ACCOUNTS, ENTRIES
from ledgerspark.sources.snapshots import entry_folders, read_ledger_snapshot

AS_OF = dt.datetime(2025, 1, 1)
DAY = dt.datetime(2024, 12, 1, 9)


def test_repairs_leave_nothing_to_repair(spark, small_dir, out_dir):
    accounts, entries = src.read_accounts(spark, small_dir), src.read_entries(spark, small_dir)
    found = runs.repair_ledger(spark, small_dir, out=f"{out_dir}/1")
    left = found.filter("action <> 'moved'").count()
    new_accounts, new_entries = read_ledger_snapshot(spark, f"{out_dir}/1/ledger")
    assert found.count() > left > 0 and new_entries.count() == entries.count() - left
    assert spark.read.parquet(f"{out_dir}/1/quarantine").count() == left
    assert new_entries.join(accounts, "username", "left_anti").isEmpty()
    again = upkeep.repair_ledger(new_accounts, new_entries, f"{out_dir}/2", entry_folders(spark, f"{out_dir}/1/ledger"))
    assert again.isEmpty() and read_ledger_snapshot(spark, f"{out_dir}/2/ledger")[0].exceptAll(new_accounts).isEmpty()


def test_repairs_move_balances(spark, out_dir):
    accounts = spark.createDataFrame([(1, "A", "B", "a", "ann", None), (2, "A", "B", "b", "Bob", Decimal(50)), (3, "A", "B", "c", "bob", Decimal(5))], ACCOUNTS)
    owners = ["Ann ", "ann", "ann", "BOB", "zoe", "Bob", "ANN"]
    amounts = [3, 7, 7, 1, 1, 2, 7]
    entries = spark.createDataFrame([(i, o, DAY + dt.timedelta(seconds=i), Decimal(a), "x", "income", 0, None)
                                     for i, (o, a) in enumerate(zip(owners, amounts, strict=True))], ENTRIES)
    found = {tuple(r) for r in upkeep.repair_ledger(accounts, entries, out_dir).collect()}
    assert found == {(0, "Ann ", "ann", "moved"), (2, "ann", None, "repeated"), (3, "BOB", None, "unknown_owner"),
                     (4, "zoe", None, "unknown_owner"), (6, "ANN", "ann", "repeated")}
    balances = {r.username: r.balance for r in read_ledger_snapshot(spark, f"{out_dir}/ledger")[0].collect()}
    assert balances == {"ann": 3 - 7, "Bob": 50, "bob": 5}


def test_recurring_entries_are_posted_once(spark, out_dir):
    accounts = spark.createDataFrame([(1, "A", "B", "a", "ann", None)], ACCOUNTS)
    entries = spark.createDataFrame(
        [(i, o, d, Decimal(10), None, "income", r, "rent") for i, (o, d, r) in enumerate([
            ("ann", DAY, 10), ("ann", DAY, 0), ("ann", None, 5), ("Ann", DAY, 5), ("ann", AS_OF - dt.timedelta(days=7), 7), ("ann", AS_OF, 1)])], ENTRIES)
    first = upkeep.post_recurring(accounts, entries, AS_OF, f"{out_dir}/1")
    due = {(0, DAY + dt.timedelta(days=d)) for d in (10, 20, 30)} | {(4, AS_OF)}
    assert {(r.source_id, r.transaction_date) for r in first.collect()} == due
    again = upkeep.continue_recurring(spark, f"{out_dir}/1", AS_OF, f"{out_dir}/2")
    assert again.exceptAll(first).isEmpty() and again.count() == 4
    later = upkeep.continue_recurring(spark, f"{out_dir}/2", AS_OF + dt.timedelta(days=1), f"{out_dir}/3")
    assert {(r.source_id, r.transaction_date) for r in later.collect()} == due | {(5, AS_OF + dt.timedelta(days=1))}
    new_accounts, ledger = read_ledger_snapshot(spark, f"{out_dir}/3/ledger")
    assert sorted(r.id for r in ledger.collect()) == list(range(11)) and new_accounts.first()["balance"] == 50


def test_versions_follow_the_log(spark, small_dir):
    entries, commands = src.read_entries(spark, small_dir), src.read_commands(spark, small_dir)
    changes = cmd.apply_command_log(commands, src.read_accounts(spark, small_dir), entries)
    requests = {r.seq: r for r in commands.collect()}
    versions, amount = defaultdict(list), {e.id: e.amount for e in entries.collect()}
    for i in amount:
        versions[i].append([amount[i], None, None, None])
    for r in sorted((r for r in changes.outcomes.collect() if r.status == "ok" and r.op != "set_balance"), key=lambda r: r.seq):
        if r.op != "add":
            versions[r.tx_id][-1][2:] = [r.seq, r.op]
        if r.op != "delete":
            asked = requests[r.seq]
            versions[r.tx_id].append([signed(parse_amount(asked.amount), asked.transaction_type), r.seq, None, None])
    history = runs.entry_history(spark, small_dir)
    found = {(r.id, r.version): [r.amount, r.from_seq, r.to_seq, r.ended_by] for r in history.collect()}
    assert found == {(i, n): v for i, vs in versions.items() for n, v in enumerate(vs, 1)}
    current = history.filter("to_seq is null").select(*changes.entries.columns)
    assert current.exceptAll(changes.entries).isEmpty() and current.count() == changes.entries.count()


def test_suggested_categories_match_sql(spark, small_dir):
    assert assert_matches_sql(runs.suggest_categories(spark, small_dir), small_dir, filing.SUGGEST_CATEGORIES_SQL) > 0


def test_entries_to_delete_are_looked_up_once(spark, small_dir, monkeypatch):
    calls, find = [], cmd.deleted_entries
    monkeypatch.setattr(cmd, "deleted_entries", lambda *tables: calls.append(1) or find(*tables))
    assert runs.delete_entries(spark, small_dir).count() > 0 and len(calls) == 1


def test_repeats_are_those_that_pairs_of_submissions_name(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice("ab"), rng.choice([None, DAY + dt.timedelta(seconds=rng.randrange(40), microseconds=rng.choice([0, 1]))]), Decimal(rng.randrange(2)),
             rng.choice([None, "x"]), "income", 0, rng.choice([None, "x"])) for i in range(200)]
    entries = spark.createDataFrame(rows, ENTRIES)
    found = {r.id for r in entries.withColumn("repeats", quality.repeats_earlier()).filter("repeats").collect()}
    assert found == {r.id for r in quality.repeated_submissions(entries).collect()} and 0 < len(found) < 200


def test_first_postings_are_numbered_from_their_sources(spark, out_dir, monkeypatch):
    monkeypatch.setattr(upkeep, "global_rank", None)  # it would sort all postings
    accounts = spark.createDataFrame([(1, "A", "B", "a", "ann", None)], ACCOUNTS)
    entries = spark.createDataFrame([(i, "ann", AS_OF - dt.timedelta(days=i), Decimal(1), None, "income", 1 + i % 3, None) for i in range(40)], ENTRIES)
    postings = upkeep.post_recurring(accounts, entries, AS_OF, out_dir).count()
    assert postings == sum(i // (1 + i % 3) for i in range(40))
    assert sorted(r.id for r in read_ledger_snapshot(spark, f"{out_dir}/ledger")[1].collect()) == list(range(40 + postings))
