"""Document reader, payloads, and streaming jobs over small files they land themselves."""

import json
import os
from decimal import Decimal

from fixtures import accounts, entries

from ledgerspark.operators import aggregates as agg
from ledgerspark.operators.payloads import answer_json, parse_request_payloads
from ledgerspark.sources import tables as src
from ledgerspark.sources.schemas import COMMANDS
from ledgerspark.streaming import cashflow, commands, common


def test_intent_document_keeps_order(spark, out_dir):
    # a made-up corpus document
    doc = {"intents": [
        {"tag": "refund", "patterns": ["Where is my refund", "Refund status?"], "responses": ["It takes five days."]},
        {"tag": "budget", "patterns": [], "responses": ["Set a limit first.", "Budgets reset monthly."]},
        {"tag": "refund", "patterns": ["Money back"], "responses": []},
    ]}
    path = os.path.join(out_dir, "intents.json")
    with open(path, "w") as f:
        json.dump(doc, f, indent=2)
    rows = src.read_intent_document(spark, path).orderBy("intent_id").collect()
    assert [(r.intent_id, r.tag, len(r.patterns), len(r.responses)) for r in rows] == [
        (0, "refund", 2, 1), (1, "budget", 0, 2), (2, "refund", 1, 0)
    ]


def test_payloads_and_answer_json(spark):
    # made-up request bodies, one of them not JSON at all
    bodies = spark.createDataFrame(
        [(1, '{"username": "ana", "email": "a@b.c"}'), (2, '{"question": "hi"}'), (3, "{}"), (4, "oops")],
        "request_id long, body string",
    )
    got = {r.request_id: (r.username, r.email, r.question) for r in parse_request_payloads(bodies).collect()}
    assert got == {1: ("ana", "a@b.c", ""), 2: (None, None, "hi"), 3: (None, None, ""), 4: (None, None, "")}
    js = answer_json(spark.createDataFrame([("Yes.",), (None,)], "answer string")).collect()
    assert [r.answer_json for r in js] == ['{"answer":"Yes."}', '{"answer":null}']


def test_cashflow_stream_survives_restart(spark, out_dir):
    e = entries(spark)
    incoming, out, ckpt = f"{out_dir}/in", f"{out_dir}/out", f"{out_dir}/ckpt"
    e.filter("id <= 4").coalesce(1).write.parquet(f"{incoming}/a")
    common.run(cashflow.start_monthly_cashflow(spark, incoming + "/*", out, ckpt))
    e.filter("id > 4").coalesce(1).write.parquet(f"{incoming}/b")
    common.run(cashflow.start_monthly_cashflow(spark, incoming + "/*", out, ckpt))
    got = sorted(map(tuple, cashflow.read_monthly_cashflow(spark, out).collect()))
    assert got == sorted(map(tuple, agg.monthly_cashflow(e).collect()))
    assert len({row[:2] for row in got}) == len(got)


def test_cashflow_changes_replace_their_rows(spark):
    old = spark.createDataFrame([("ana", None, 1), (None, None, 2), ("ben", None, 3)],
                                "username string, month date, entries long")
    new = spark.createDataFrame([("ana", None, 5), (None, None, 6), ("eva", None, 7)], old.schema)
    assert {(r.username, r.entries) for r in cashflow.merged(old, new).collect()} == {
        ("ana", 5), (None, 6), ("ben", 3), ("eva", 7)}


def test_command_stream_drops_redeliveries_and_marks_late(spark, out_dir):
    import datetime as dt

    t = dt.datetime(2024, 4, 1, 9, 0)

    # made-up write requests, one redelivered and one arriving late
    def cmd(seq, op, tx, amount):
        return (seq, t, "ana", op, tx, amount, "Food", "expense", None, None)

    incoming, out, ckpt = f"{out_dir}/in", f"{out_dir}/out", f"{out_dir}/ckpt"
    spark.createDataFrame([cmd(10, "add", 100, "5"), cmd(20, "add", 101, "7")], COMMANDS).coalesce(1).write.parquet(
        f"{incoming}/a")
    def start():
        return commands.start_command_log(spark, incoming + "/*", accounts(spark), entries(spark), out, ckpt)

    common.run(start())
    spark.createDataFrame(
        [cmd(20, "add", 101, "7"), cmd(15, "add", 102, "9"), cmd(30, "delete", 100, None), cmd(40, "add", 100, "1")],
        COMMANDS,
    ).coalesce(1).write.parquet(f"{incoming}/b")
    common.run(start())
    got = {r.seq: (r.status, r.balance_after) for r in commands.read_command_outcomes(spark, out).collect()}
    assert got == {
        10: ("ok", Decimal("995.00")), 20: ("ok", Decimal("988.00")), 15: ("late", None),
        30: ("ok", Decimal("993.00")), 40: ("duplicate_id", Decimal("993.00")),
    }


def test_import_stream_appends_each_line_once(spark, small_dir, out_dir):
    from ledgerspark.operators.imports import bulk_import_entries
    from ledgerspark.streaming import imports

    a, e, rows = src.read_accounts(spark, small_dir), src.read_entries(spark, small_dir), src.read_import_rows(spark, small_dir)
    incoming, out, ckpt = f"{out_dir}/in", f"{out_dir}/out", f"{out_dir}/ckpt"
    rows.filter("line_no % 2 = 0").coalesce(1).write.parquet(f"{incoming}/a")
    common.run(imports.start_import_stream(spark, incoming + "/*", a, e, out, ckpt))
    rows.coalesce(1).write.parquet(f"{incoming}/b")  # the same file uploaded again, in full
    common.run(imports.start_import_stream(spark, incoming + "/*", a, e, out, ckpt))
    got = sorted(map(tuple, imports.read_import_outcomes(spark, out).collect()), key=repr)
    assert got == sorted(map(tuple, bulk_import_entries(rows, a).collect()), key=repr)
    new_a, new_e = imports.current_ledger(spark, out, a, e)
    ok = [r for r in got if r[3] == "ok"]
    assert new_e.count() == e.count() + len(ok)
    assert new_e.groupBy("id").count().filter("count > 1").count() == 0
    moved = new_a.join(a.withColumnRenamed("balance", "old"), ["id", "username"]).selectExpr(
        "sum(coalesce(balance, 0) - coalesce(old, 0))").first()[0]
    assert moved == sum(r[5] for r in ok)


def test_command_stream_recovers_from_a_failed_batch(spark, small_dir, out_dir, monkeypatch):
    import pytest
    from pyspark.errors import PySparkException

    from ledgerspark.operators.commands import apply_command_log
    from ledgerspark.streaming import commands as stream_commands

    a, e, c = src.read_accounts(spark, small_dir), src.read_entries(spark, small_dir), src.read_commands(spark, small_dir)
    incoming, out, ckpt = f"{out_dir}/in", f"{out_dir}/out", f"{out_dir}/ckpt"
    c.coalesce(1).write.parquet(f"{incoming}/a")
    real_commit = stream_commands.commit_version

    def fail_once(*args, **kwargs):
        monkeypatch.setattr(stream_commands, "commit_version", real_commit)
        raise RuntimeError("lost the job after writing the batch's tables")  # made-up failure for the test

    monkeypatch.setattr(stream_commands, "commit_version", fail_once)

    def start():
        return stream_commands.start_command_log(spark, incoming + "/*", a, e, out, ckpt)

    with pytest.raises((RuntimeError, PySparkException)):
        common.run(start())
    common.run(start())
    got = sorted(map(tuple, stream_commands.read_command_outcomes(spark, out).collect()), key=repr)
    expected = sorted(map(tuple, apply_command_log(c, a, e).outcomes.collect()), key=repr)
    assert got == expected


def test_request_numbers_are_not_kept_in_memory(spark, out_dir):
    import datetime as dt

    incoming, out, ckpt = f"{out_dir}/in", f"{out_dir}/out", f"{out_dir}/ckpt"

    # made-up write requests; the first part arrives last, and twice
    def land(name, *numbers):
        rows = [(n, dt.datetime(2024, 4, 1), "ana", "add", 100 + n, "5", "Food", "expense", None, None) for n in numbers]
        spark.createDataFrame(rows, COMMANDS).coalesce(1).write.parquet(f"{incoming}/{name}")
        query = commands.start_command_log(spark, incoming + "/*", accounts(spark), entries(spark), out, ckpt)
        common.run(query)
        return query.lastProgress["stateOperators"]

    assert [land("a", 3, 4, 4), land("b", 1, 1, 3), land("c", 1, 2, 5)] == [[], [], []]
    got = sorted((r.seq, r.status) for r in commands.read_command_outcomes(spark, out).collect())
    assert got == [(1, "late"), (2, "late"), (3, "ok"), (4, "ok"), (5, "ok")]


def test_replaced_entries_leave_stored_months_unshuffled(spark, out_dir, monkeypatch):
    from ledgerspark.sources import snapshots

    monkeypatch.setattr(snapshots, "MOST_IDS", 2)  # so that months are written in several groups
    rows = spark.range(1, 61).selectExpr(
        "id", "'ana' AS username", "CASE WHEN id % 6 > 0 THEN timestamp_ntz'2024-01-15 00:00:00' + make_interval(0, int(id % 6)) END AS transaction_date",
        "cast(id AS decimal(18,2)) AS amount", "'Food' AS category", "'expense' AS transaction_type", "0 AS recurrence", "'' AS description")
    snapshots.write_ledger_snapshot(accounts(spark), rows, f"{out_dir}/v0")
    _, stored = snapshots.read_ledger_snapshot(spark, f"{out_dir}/v0")
    replaced = stored.filter("id IN (1, 2, 7, 8, 12, 13, 18)")
    renewed = rows.filter("id IN (1, 12)").selectExpr("* EXCEPT (amount)", "cast(-5 AS decimal(18,2)) AS amount")
    snapshots.write_replaced_entries(accounts(spark), stored, replaced, renewed, f"{out_dir}/v1",
                                     snapshots.entry_folders(spark, f"{out_dir}/v0"))
    _, after = snapshots.read_ledger_snapshot(spark, f"{out_dir}/v1")
    expected = {i: i for i in range(1, 61) if i not in (2, 7, 8, 13, 18)} | {1: -5, 12: -5}
    assert sorted((r.id, int(r.amount)) for r in after.collect()) == sorted(expected.items())
    anew = spark.read.parquet(f"{out_dir}/v1/entries")
    assert {r.m for r in anew.selectExpr("id % 6 AS m").distinct().collect()} == {0, 1, 2}
