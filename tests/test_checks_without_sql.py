"""Queries without a SQL statement of their result: rule tables, bounds and consistency laws."""

import math
from collections import defaultdict

import pytest
from models import simulate_log

from ledgerspark.operators import aggregates as agg
from ledgerspark.operators import balances as bal
from ledgerspark.operators import commands as cmd
from ledgerspark.operators import signups as reg
from ledgerspark.plans import jobs, reports
from ledgerspark.sources import tables as src


def signup_rows(spark, rows):
    full = []
    for i, r in enumerate(rows, start=1):
        base = {"first_name": "F", "last_name": "L", "email": "a@b.c", "username": "u", "password": "password1",
                "confirm_password": "password1", "security_code": "0042"}
        base.update(r)
        full.append((i, 100 + i, base["first_name"], base["last_name"], base["email"], base["username"],
                     base["password"], base["confirm_password"], base["security_code"]))
    return spark.createDataFrame(full, src.SCHEMAS["signups"])


def test_signup_rules(spark):
    # made-up registration requests, each breaking one or more form rules
    cases = [
        ({}, []),
        ({"email": "a@b"}, ["email_format"]),
        ({"email": "a b@c.d"}, ["email_format"]),
        ({"email": "a@@b.c"}, ["email_format"]),
        ({"email": " a@b.c\n"}, []),
        ({"email": "a@b.c x"}, ["email_format"]),
        ({"email": ""}, ["email_required"]),
        ({"email": "  "}, ["email_format"]),
        ({"password": "short77", "confirm_password": "short77"}, ["password_short"]),
        ({"confirm_password": "password2"}, ["password_mismatch"]),
        ({"confirm_password": None}, ["confirm_password_required"]),
        ({"security_code": "123"}, ["security_code_format"]),
        ({"security_code": "12a4"}, ["security_code_format"]),
        ({"security_code": "1234\n"}, ["security_code_format"]),
        ({"security_code": "١٢٣٤"}, ["security_code_format"]),
        ({"first_name": None, "username": ""}, ["first_name_required", "username_required"]),
        ({"password": "", "confirm_password": ""}, ["password_required", "confirm_password_required"]),
    ]
    df = signup_rows(spark, [c for c, _ in cases])
    got = {r.seq: (r.errors, r.valid) for r in reg.validate_signups(df).collect()}
    for i, (_, expected) in enumerate(cases, start=1):
        assert got[i] == (expected, not expected), (i, cases[i - 1])


def test_error_maps_follow_flags(spark, small_dir):
    s, a = src.read_signups(spark, small_dir), src.read_accounts(spark, small_dir)
    flags = {r.seq: r for r in reg.flag_taken_keys(s, a).collect()}
    for r in reg.signup_error_maps(s, a).collect():
        f = flags[r.seq]
        expected = {k: "taken" for k, on in (("username", f.username_taken), ("email", f.email_taken)) if on}
        assert r.errors == expected
        parts = [f'"{k}":"taken"' for k in ("username", "email") if k in expected]
        assert r.errors_json == "{" + ",".join(parts) + "}"


def test_quantiles_within_rank_bound(spark, mid_dir):
    e = src.read_entries(spark, mid_dir)
    values = defaultdict(list)
    for r in e.filter("transaction_type = 'expense' and category is not null").collect():
        values[r.category].append(abs(r.amount))
    for r in agg.category_amount_quantiles(e).collect():
        vs = values[r.category]
        n = len(vs)
        assert r.entries == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            below = sum(x < v for x in vs)
            at_most = sum(x <= v for x in vs)
            assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n


def test_distinct_spenders_within_five_percent(spark, mid_dir):
    e = src.read_entries(spark, mid_dir)
    exact = defaultdict(set)
    for r in e.filter("transaction_type = 'expense' and category is not null and transaction_date is not null").collect():
        exact[(r.transaction_date.date().replace(day=1), r.category)].add(r.username)
    got = {(r.month, r.category): r.spenders for r in agg.distinct_spenders_by_category(e).collect()}
    assert set(got) == set(exact)
    for key, users in exact.items():
        assert got[key] >= 1 and abs(got[key] - len(users)) <= 0.05 * len(users)


def test_outcome_counts_match_model(spark, small_dir):
    a, e, c = src.read_accounts(spark, small_dir), src.read_entries(spark, small_dir), src.read_commands(spark, small_dir)
    expected, _, _ = simulate_log({r.username: r.balance for r in a.collect()},
                                  {r.id: (r.username, r.amount) for r in e.collect()}, [r.asDict() for r in c.collect()])
    ops = {r.seq: r.op for r in c.collect()}
    counts = defaultdict(int)
    for seq, (status, _) in expected.items():
        counts[(ops[seq], status)] += 1
    got = {(r.op, r.status): r.commands for r in cmd.command_outcome_counts(cmd.apply_command_log(c, a, e).outcomes).collect()}
    assert got == dict(counts)


def test_report_all_kinds_agrees_with_its_parts(spark, small_dir):
    a, e = src.read_accounts(spark, small_dir), src.read_entries(spark, small_dir)
    as_of = "2025-01-01 00:00:00"
    out = reports.report_all_kinds(a, e, "year", as_of)
    assert {r.kind for r in out.select("kind").distinct().collect()} <= set(reports.KINDS)
    stats = {(r.username, r.label): r.value for r in out.filter("kind = 'balance_time' and section = 'stat'").collect()}
    for r in bal.balance_stats(a, e, "year", as_of).filter("has_data and last_balance is not null").collect():
        assert math.isclose(stats[(r.username, "last_balance")], float(r.last_balance))
        assert math.isclose(stats[(r.username, "highest")], float(r.highest))
    series = out.filter("kind = 'bar_category_expense' and section = 'series'")
    totals = {(r.username, r.category): float(r.total) for r in agg.expense_by_category(e, "year", as_of).collect()}
    assert {(r.username, r.label): r.value for r in series.collect()} == totals


def test_reports_from_shared_totals_equal_the_single_ones(spark, small_dir):
    a, e = src.read_accounts(spark, small_dir), src.read_entries(spark, small_dir)
    rows = lambda df: sorted(map(repr, df.collect()))
    for period in ("all", "month"):
        when = (period, "2025-01-01 00:00:00")
        totals = agg.ledger_totals(e, *when)
        types = agg.type_totals_from(totals)
        assert rows(agg.stats_of_types(a, types)) == rows(agg.income_expense_stats(a, e, *when))
        assert rows(agg.types_compared(a, types)) == rows(agg.income_vs_expense(a, e, *when))
        for kind in (agg.INCOME, agg.EXPENSE):
            by_category = agg.category_totals_from(totals, kind)
            assert rows(by_category) == rows(agg.category_totals(e, kind, *when))
            assert rows(agg.shares_of(by_category)) == rows(agg.category_shares(e, kind, *when))
            assert rows(agg.top_of(by_category)) == rows(agg.top_category(e, kind, *when))


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_retrain_and_answer_laws(spark, scale, out_dir):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    it, q = src.read_intents(spark, folder), src.read_questions(spark, folder)
    rows = jobs.retrain_and_answer(spark, it, q, out_dir).collect()
    assert len(rows) == q.count()
    tags = {r.tag for r in it.collect()}
    n_tags = len(tags)
    first = {}
    for r in it.orderBy("intent_id").collect():
        first.setdefault(r.tag, r.responses)
    patterns = defaultdict(set)
    for r in it.collect():
        for p in r.patterns:
            patterns[p].add(r.tag)
    texts = {r.question_id: r.question for r in q.collect()}
    hits = total = 0
    for r in rows:
        assert r.tag in tags
        assert 1.0 / n_tags - 1e-9 <= r.probability <= 1.0 + 1e-9
        assert r.answer is None or r.answer in first[r.tag]
        if texts[r.question_id] in patterns:
            total += 1
            hits += r.tag in patterns[texts[r.question_id]]
    assert total == 0 or hits >= 0.5 * total
    assert os.path.exists(os.path.join(out_dir, "model", "_manifest"))
