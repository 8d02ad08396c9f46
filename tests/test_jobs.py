"""Jobs that write: snapshots, imports, registration and model bundles."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerspark.operators import imports as imp
from ledgerspark.plans import jobs, runs
from ledgerspark.sources import tables as src
from ledgerspark.sources.snapshots import SnapshotError, read_ledger_snapshot, write_ledger_snapshot


def test_snapshot_round_trip_and_repeated_id_refusal(spark, small_dir, out_dir):
    a, e = src.read_accounts(spark, small_dir), src.read_entries(spark, small_dir)
    written = jobs.ledger_snapshot_load(a, e, f"{out_dir}/snap")
    assert written.count() == e.count()
    assert written.filter("month <> trunc(cast(transaction_date as date), 'month')").count() == 0
    same = written.drop("month").exceptAll(e.select(*written.drop("month").columns))
    assert same.count() == 0
    with pytest.raises(SnapshotError):
        jobs.ledger_snapshot_load(a, e.unionByName(e.limit(1)), f"{out_dir}/bad")
    with pytest.raises(SnapshotError):
        read_ledger_snapshot(spark, f"{out_dir}/bad")


def test_a_second_write_leaves_a_snapshot_as_it_is(spark, small_dir, out_dir):
    a, e = src.read_accounts(spark, small_dir), src.read_entries(spark, small_dir)
    write_ledger_snapshot(a, e, f"{out_dir}/snap")
    with pytest.raises(SnapshotError):
        write_ledger_snapshot(a.limit(1), e.limit(1), f"{out_dir}/snap")
    kept_a, kept_e = read_ledger_snapshot(spark, f"{out_dir}/snap")
    assert (kept_a.count(), kept_e.count()) == (a.count(), e.count())


def test_adding_entries_writes_only_the_new_ones(spark, small_dir, out_dir):
    e = src.read_entries(spark, small_dir)
    runs.set_balances(spark, small_dir, out=f"{out_dir}/balances")
    assert not os.path.exists(f"{out_dir}/balances/entries")
    assert read_ledger_snapshot(spark, f"{out_dir}/balances")[1].count() == e.count()
    added = runs.add_entries(spark, small_dir, out=f"{out_dir}/added")
    assert spark.read.parquet(f"{out_dir}/added/entries").count() == added.count() > 0
    ledger = read_ledger_snapshot(spark, f"{out_dir}/added")[1]
    assert ledger.count() == e.count() + added.count()
    assert ledger.filter("month <> trunc(cast(transaction_date as date), 'month')").count() == 0


def test_bulk_import_appends_once(spark, small_dir, out_dir):
    a, e, rows = src.read_accounts(spark, small_dir), src.read_entries(spark, small_dir), src.read_import_rows(spark, small_dir)
    out = jobs.bulk_import_job(rows, a, e, f"{out_dir}/first")
    n_ok = out.filter("status = 'ok'").count()
    new_a, new_e = read_ledger_snapshot(spark, f"{out_dir}/first/ledger")
    assert new_e.count() == e.count() + n_ok
    assert new_e.groupBy("id").count().filter("count > 1").count() == 0
    moved = new_a.join(a.withColumnRenamed("balance", "old"), ["id", "username"]).selectExpr(
        "sum(coalesce(balance, 0) - coalesce(old, 0))").first()[0]
    assert moved == out.filter("status = 'ok'").agg(F.sum("amount")).first()[0]
    for last, this in (("first", "second"), ("second", "third")):
        again = jobs.continue_import(rows, f"{out_dir}/{last}", f"{out_dir}/{this}")
        assert sorted(map(str, again.collect())) == sorted(map(str, out.collect()))
        later_a, later_e = read_ledger_snapshot(spark, f"{out_dir}/{this}/ledger")
        assert later_e.count() == new_e.count() and later_e.exceptAll(new_e).isEmpty()
        assert later_a.exceptAll(new_a).isEmpty()
    assert spark.read.parquet(f"{out_dir}/first/quarantine").count() == out.filter("status <> 'ok'").count()


def test_registration_job_keeps_keys_unique(spark, small_dir, out_dir):
    a, s = src.read_accounts(spark, small_dir), src.read_signups(spark, small_dir)
    outcomes = jobs.register_job(s, a, out_dir)
    written = spark.read.parquet(f"{out_dir}/accounts")
    assert written.count() == a.count() + outcomes.filter("status = 'ok'").count()


def test_model_roundtrip_is_bit_exact(spark, small_dir, out_dir):
    layers = src.read_table(spark, small_dir, "net_layers")
    terms = src.read_table(spark, small_dir, "net_terms")
    tags = src.read_table(spark, small_dir, "net_tags")
    back = {r.layer: r for r in jobs.model_roundtrip(layers, terms, tags, f"{out_dir}/m").collect()}
    for r in layers.collect():
        assert back[r.layer].weights == r.weights and back[r.layer].bias == r.bias
        assert back[r.layer].inputs == len(r.weights) and back[r.layer].outputs == len(r.weights[0])
    assert back[0].inputs == terms.count() and back[max(back)].outputs == tags.count()


def test_validation_strict_mode(spark):
    # made-up statement lines covering each rule
    rows = spark.createDataFrame(
        [("f", 2, "u", "2024-01-01", "12", " ", "income", "-1", None),
         ("f", 3, "u", "2024-01-01", "nan", "Food", "Expense", "2.5", None),
         ("f", 3, "u", "2024-01-01", "nan", "Food", "Expense", "2.5", None),
         ("f", 4, "u", "2024-01-01", "1e3", "Food", "expense", None, None),
         ("f", 5, "u", "2024-01-01", "1", "Food", "expense", "99999999999", None)],
        src.SCHEMAS["import_rows"],
    )
    loose = {r.line_no: r.errors for r in imp.validate_entry_rows(rows).collect()}
    strict = {r.line_no: r.errors for r in imp.validate_entry_rows(rows, strict=True).collect()}
    assert loose == {2: [], 3: ["amount", "recurrence"], 4: [], 5: []}
    assert strict == {2: ["category", "recurrence_negative"], 3: ["amount", "recurrence", "transaction_type"], 4: [],
                      5: []}


def test_command_line_runner(spark, small_dir, out_dir):
    from ledgerspark.__main__ import main
    from ledgerspark.plans import runs

    assert main(["monthly_cashflow", "--tables", small_dir, "--out", f"{out_dir}/cash"]) == 0
    assert spark.read.parquet(f"{out_dir}/cash").count() == runs.monthly_cashflow(spark, small_dir).count()
    assert main(["ledger_snapshot_load", "--tables", small_dir, "--out", f"{out_dir}/snap"]) == 0
    assert spark.read.parquet(f"{out_dir}/snap/result").count() == src.read_entries(spark, small_dir).count()
    assert read_ledger_snapshot(spark, f"{out_dir}/snap/tables")[1].count() == src.read_entries(spark, small_dir).count()
    assert main(["balance_series", "--tables", small_dir, "--out", f"{out_dir}/bal", "--period", "year",
                 "--as-of", "2025-01-01 00:00:00"]) == 0
    assert spark.read.parquet(f"{out_dir}/bal").count() == runs.balance_series(
        spark, small_dir, period="year", as_of="2025-01-01 00:00:00").count()
