"""Properties: generated ledgers and logs against the sequential models, and the reports' laws."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from models import simulate_log, simulate_signups

from ledgerspark.operators import aggregates as agg
from ledgerspark.operators import balances as bal
from ledgerspark.operators import commands as cmd
from ledgerspark.operators import signups as reg
from ledgerspark.sources import tables as src

USERS = ["ana", "bo", "Ana", "cy "]
AMOUNTS = ["5", "-12.5", "0", "abc", "1e2", "", None, " 7 ", "nan", "0.005"]
OPS = ["add", "edit", "delete", "set_balance", "Add"]
TYPES = ["expense", "income", "Expense", None, "transfer"]
RECURRENCES = [None, "0", "30", "-7", "2.5"]

command = st.tuples(
    st.sampled_from(USERS), st.sampled_from(OPS), st.one_of(st.none(), st.integers(1, 8)),
    st.sampled_from(AMOUNTS), st.sampled_from(TYPES), st.sampled_from(RECURRENCES),
)
SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(log=st.lists(command, min_size=1, max_size=25), redeliver=st.lists(st.integers(0, 24), max_size=4))
def test_generated_logs_equal_sequential_model(spark, log, redeliver):
    # made-up ledger: three accounts (one with no stored balance), entries 1-4 with one orphan owner
    accounts = spark.createDataFrame(
        [(1, "A", "A", "a@x.y", "ana", Decimal("10.00")), (2, "B", "B", "b@x.y", "bo", None),
         (3, "C", "C", "c@x.y", "Ana", Decimal("-1.00"))], src.SCHEMAS["ledger_accounts"])
    t0 = dt.datetime(2024, 1, 1)
    entries = spark.createDataFrame(
        [(1, "ana", t0, Decimal("-3.00"), "Food", "expense", 0, None),
         (2, "bo", t0, Decimal("4.00"), "Pay", "income", 0, None),
         (3, "zed", t0, Decimal("1.00"), None, None, 0, None),
         (4, "ana", None, Decimal("2.00"), "Gift", "income", 0, "x")], src.SCHEMAS["ledger_entries"])
    rows = [(i + 1, t0, u, op, tx, a, "Food", k, r, None) for i, (u, op, tx, a, k, r) in enumerate(log)]
    rows += [rows[i] for i in redeliver if i < len(rows)]
    commands = spark.createDataFrame(rows, src.SCHEMAS["entry_commands"])
    got = {r.seq: (r.status, r.balance_after) for r in cmd.apply_command_log(commands, accounts, entries).outcomes.collect()}
    expected, _, _ = simulate_log(
        {r.username: r.balance for r in accounts.collect()},
        {r.id: (r.username, r.amount) for r in entries.collect()},
        [r.asDict() for r in commands.collect()],
    )
    assert got == expected


@SLOW
@given(reqs=st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3", "U1"]), st.sampled_from(["e1", "e2", "e3", None])),
                     min_size=1, max_size=30))
def test_generated_signups_equal_sequential_model(spark, reqs):
    # made-up registration requests and credentials
    rows = [(i + 1, 100 + i, "F", "L", e, u, "password1", "password1", "0042") for i, (u, e) in enumerate(reqs)]
    signups = spark.createDataFrame(rows, src.SCHEMAS["signups"])
    accounts = spark.createDataFrame([(1, "A", "A", "e3", "u3", Decimal("0.00"))], src.SCHEMAS["ledger_accounts"])
    got = {r.seq: r.status for r in reg.register_signups(signups, accounts).collect()}
    assert got == simulate_signups([("u3", "e3")], [r.asDict() for r in signups.collect()])


def test_report_laws(spark, mid_dir):
    a, e = src.read_accounts(spark, mid_dir), src.read_entries(spark, mid_dir)
    as_of = "2025-01-01 00:00:00"
    stored = {r.username: r.balance for r in a.collect()}
    series = defaultdict(list)
    for r in bal.balance_series(a, e, "year", as_of).collect():
        series[r.username].append(r)
    for user, rows in series.items():
        rows.sort(key=lambda r: (r.transaction_date is None, r.transaction_date, r.id))
        if stored[user] is not None:
            assert rows[-1].balance == stored[user]
            for prev, cur in zip(rows, rows[1:]):
                assert cur.balance - prev.balance == cur.amount
    for shares in (agg.income_shares(e, "all", as_of), agg.expense_shares(e, "all", as_of)):
        total = defaultdict(float)
        for r in shares.filter("share is not null").collect():
            total[r.username] += r.share
        assert all(abs(v - 1.0) < 1e-9 for v in total.values())
    for r in agg.expense_by_category(e, "all", as_of).collect():
        assert r.total >= 0
    periods = {p: {r.id for r in bal.running_total(e, p, as_of).collect()} for p in ("week", "month", "year")}
    assert periods["week"] <= periods["month"] <= periods["year"]
    cash = defaultdict(Decimal)
    for r in agg.monthly_cashflow(e).collect():
        cash[r.username] += r.net
    dated = defaultdict(Decimal)
    for r in e.filter("transaction_date is not null").collect():
        dated[r.username] += r.amount
    assert dict(cash) == {k: v for k, v in dated.items()}


def test_month_end_balances_end_on_the_stored_balance(spark, mid_dir):
    a, e = src.read_accounts(spark, mid_dir), src.read_entries(spark, mid_dir)
    stored = {r.username: r.balance for r in a.collect()}
    last = {}
    for r in bal.month_end_balances(a, e, "all", "2025-01-01").collect():
        if r.username not in last or r.month > last[r.username][0]:
            last[r.username] = (r.month, r.balance)
    undated = {r.username for r in e.filter("transaction_date is null").collect()}
    checked = 0
    for user, (_, balance) in last.items():
        if stored[user] is not None and user not in undated:
            assert balance == stored[user]
            checked += 1
    assert checked > 0
