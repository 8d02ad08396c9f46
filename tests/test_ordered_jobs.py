"""Ordered jobs checked against one-row-at-a-time models, on the small and the odd tables."""

import os

import pytest
from models import simulate_log, simulate_signups

from ledgerspark.operators import commands as cmd
from ledgerspark.operators import signups as reg
from ledgerspark.sources import tables as src


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_command_log_equals_sequential_model(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    a, e, c = src.read_accounts(spark, folder), src.read_entries(spark, folder), src.read_commands(spark, folder)
    changes = cmd.apply_command_log(c, a, e)
    got = {r.seq: (r.status, r.balance_after) for r in changes.outcomes.collect()}
    expected, balances, current = simulate_log(
        {r.username: r.balance for r in a.collect()},
        {r.id: (r.username, r.amount) for r in e.collect()},
        [r.asDict() for r in c.collect()],
    )
    assert got == expected
    assert {r.id: (r.username, r.amount) for r in changes.entries.collect()} == current
    assert {r.username: r.balance for r in changes.accounts.collect()} == balances


def test_command_log_is_independent_of_partitioning(spark, small_dir):
    a, e, c = src.read_accounts(spark, small_dir), src.read_entries(spark, small_dir), src.read_commands(spark, small_dir)
    one = {tuple(r) for r in cmd.apply_command_log(c, a, e).outcomes.collect()}
    other = {tuple(r) for r in cmd.apply_command_log(c.repartition(7, "username"), a.repartition(3), e.repartition(5)).outcomes.collect()}
    assert one == other


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_registration_equals_sequential_model(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    a, s = src.read_accounts(spark, folder), src.read_signups(spark, folder)
    got = {r.seq: r.status for r in reg.register_signups(s, a).collect()}
    assert got == simulate_signups([(r.username, r.email) for r in a.collect()], [r.asDict() for r in s.collect()])


def test_registration_long_conflict_chain(spark):
    # made-up requests: each shares its email with the previous one and its username with the next
    rows = [(i, i, "F", "L", f"e{i // 2}", f"u{(i + 1) // 2}", "password1", "password1", "0042") for i in range(1, 40)]
    s = spark.createDataFrame(rows, src.SCHEMAS["signups"])
    empty = spark.createDataFrame([], src.SCHEMAS["ledger_accounts"])
    got = {r.seq: r.status for r in reg.register_signups(s, empty).collect()}
    assert got == simulate_signups([], [r.asDict() for r in s.collect()])
