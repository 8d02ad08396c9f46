"""Hand-worked expectations on a tiny ledger."""

from decimal import Decimal

from fixtures import AS_OF, accounts, commands, entries, signups

from ledgerspark.operators import aggregates as agg
from ledgerspark.operators import balances as bal
from ledgerspark.operators import commands as cmd
from ledgerspark.operators import filters as flt
from ledgerspark.operators import signups as reg
from ledgerspark.plans import reports


def by_id(df, col):
    return {r.id: r[col] for r in df.collect()}


def test_balance_series_week_month_all(spark):
    a, e = accounts(spark), entries(spark)
    week = bal.balance_series(a, e, "week", AS_OF).filter("username = 'ana'")
    assert by_id(week, "balance") == {4: Decimal("985.00"), 5: Decimal("975.00"), 6: Decimal("1000.00")}
    month = bal.balance_series(a, e, "month", AS_OF).filter("username = 'ana'")
    assert by_id(month, "balance") == {
        2: Decimal("1065.00"), 3: Decimal("1025.00"), 4: Decimal("985.00"), 5: Decimal("975.00"), 6: Decimal("1000.00")
    }
    everything = bal.balance_series(a, e, "all", AS_OF).filter("username = 'ana'")
    assert [by_id(everything, "balance")[i] for i in range(1, 8)] == [
        Decimal(x) for x in ("870.00", "1070.00", "1030.00", "990.00", "980.00", "1005.00", "1000.00")
    ]


def test_balance_stats_month(spark):
    stats = {r.username: r for r in bal.balance_stats(accounts(spark), entries(spark), "month", AS_OF).collect()}
    ana = stats["ana"]
    assert (ana.first_balance, ana.last_balance, ana.highest, ana.lowest) == (
        Decimal("1065.00"), Decimal("1000.00"), Decimal("1065.00"), Decimal("975.00")
    )
    assert abs(ana.avg_change - (-16.25)) < 1e-9
    assert stats["bo"].entries == 1 and stats["bo"].avg_change is None
    assert stats["cy"].has_data is False and stats["cy"].first_balance is None


def test_income_expense_stats_month(spark):
    s = {r.username: r for r in agg.income_expense_stats(accounts(spark), entries(spark), "month", AS_OF).collect()}
    assert s["ana"].income_mean == 200.0 and s["ana"].income_total == Decimal("200.00")
    assert s["ana"].expense_mean == -30.0 and s["ana"].expense_total == Decimal("90.00")
    assert (s["cy"].income_mean, s["cy"].income_total, s["cy"].expense_mean, s["cy"].expense_total) == (0.0, 0, 0.0, 0)


def test_top_category_tie_goes_to_code_point_order(spark):
    top = {r.username: r for r in agg.top_expense_category(entries(spark), "month", AS_OF).collect()}
    assert top["ana"].category == "Books" and top["ana"].total == Decimal("40.00")


def test_expense_shares_and_zero_total(spark):
    shares = {(r.username, r.category): r.share for r in agg.expense_shares(entries(spark), "month", AS_OF).collect()}
    assert shares[("ana", "Books")] == 0.5 and shares[("ana", "Food")] == 0.5
    assert shares[("bo", "Misc")] is None


def test_income_vs_expense_percentages(spark):
    v = {r.username: r for r in agg.income_vs_expense(accounts(spark), entries(spark), "month", AS_OF).collect()}
    assert round(v["ana"].income_pct, 1) == 69.0 and round(v["ana"].expense_pct, 1) == 31.0
    assert v["bo"].income_pct is None and v["cy"].expense_pct is None


def test_account_summary_follows_search_not_period(spark):
    s = {r.username: r for r in agg.account_summary(accounts(spark), entries(spark), "").collect()}
    assert s["ana"].total_income == Decimal("700.00") and s["ana"].total_expense == Decimal("95.00")
    s = {r.username: r for r in agg.account_summary(accounts(spark), entries(spark), "pay").collect()}
    assert s["ana"].total_income == Decimal("700.00") and s["ana"].total_expense == Decimal("0.00")


def test_search_wildcards_case_and_backslash(spark):
    e = entries(spark)

    def ids(q):
        return sorted(r.id for r in flt.search_entries(e, q).filter("username = 'ana'").collect())

    assert ids("PAY") == [1, 2]
    assert ids("f__d") == [3, 7]
    assert ids("%") == [1, 2, 3, 4, 5, 6, 7]
    assert ids("café") == []
    assert ids("cafÉ") == [5]
    assert ids("a\\b") == [6]
    assert ids("") == list(range(1, 8))
    assert flt.search_entries(e, "").count() == 8


def test_statement_formats(spark):
    row = {r.id: r for r in flt.statement_export(entries(spark), "").collect()}[3]
    assert row.date_text == "03/10/2024" and row.amount_text == "$-40.00"


def test_command_log_statuses_and_balances(spark):
    changes = cmd.apply_command_log(commands(spark), accounts(spark), entries(spark))
    got = {r.seq: (r.status, r.balance_after) for r in changes.outcomes.collect()}
    assert got == {
        1: ("ok", Decimal("970.00")), 2: ("ok", Decimal("1025.00")), 3: ("not_authorized", Decimal("50.00")),
        4: ("ok", Decimal("100.00")), 5: ("ok", Decimal("85.00")), 6: ("not_found", Decimal("85.00")),
        7: ("invalid", Decimal("85.00")), 8: ("ok", Decimal("105.00")),
    }
    new_entries = {r.id: r.amount for r in changes.entries.collect()}
    assert new_entries[11] == Decimal("20.00") and 3 not in new_entries and new_entries[9] == Decimal("-30.00")


def test_registration_rejected_rows_reserve_nothing(spark):
    empty = accounts(spark).limit(0)
    got = {r.seq: r.status for r in reg.register_signups(signups(spark), empty).collect()}
    assert got == {1: "ok", 2: "username_taken", 3: "ok", 4: "email_taken", 5: "ok", 6: "username_taken"}


def test_report_narratives_cover_every_kind(spark):
    n = reports.report_narratives(accounts(spark), entries(spark), "month", AS_OF)
    rows = {(r.username, r.kind): r for r in n.collect()}
    assert len(rows) == 3 * len(reports.KINDS)
    assert rows[("cy", "balance_time")].has_data is False and rows[("cy", "balance_time")].stats == []
    assert rows[("cy", "income_expenses_time")].has_data is True
    assert any("69.0%" in line for line in rows[("ana", "pie_income_vs_expenses")].stats)
    assert any("$1065.00" in line for line in rows[("ana", "balance_time")].stats)
