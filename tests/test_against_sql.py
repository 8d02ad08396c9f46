"""Queries compared with the same question written in SQL and run by DuckDB, over the sf0.01 tables."""

import pytest
from sqlcheck import assert_matches_sql

from ledgerspark.functions.periods import period_sql
from ledgerspark.operators import aggregates as agg
from ledgerspark.operators import balances as bal
from ledgerspark.operators import commands as cmd
from ledgerspark.operators import filters as flt
from ledgerspark.operators import imports as imp
from ledgerspark.operators import intents as nlp
from ledgerspark.operators import quality as qual
from ledgerspark.operators import signups as reg
from ledgerspark.sources import tables as src

AS_OF = "2025-01-01 00:00:00"
PERIODS = ["week", "month", "year", "all"]


@pytest.fixture(scope="module")
def ledger(spark, mid_dir):
    return src.read_accounts(spark, mid_dir), src.read_entries(spark, mid_dir)


@pytest.mark.parametrize("period", PERIODS)
def test_balances(spark, mid_dir, ledger, period):
    a, e = ledger
    p = period_sql(period, AS_OF, "e.transaction_date")
    assert_matches_sql(bal.balance_series(a, e, period, AS_OF), mid_dir, bal.BALANCE_SERIES_SQL.format(period=p))
    assert_matches_sql(bal.running_total(e, period, AS_OF), mid_dir, bal.RUNNING_TOTAL_SQL.format(period=p))
    assert_matches_sql(bal.balance_change(a, e, period, AS_OF), mid_dir, bal.BALANCE_CHANGE_SQL.format(period=p))
    assert_matches_sql(bal.balance_stats(a, e, period, AS_OF), mid_dir, bal.BALANCE_STATS_SQL.format(period=p))
    assert_matches_sql(bal.month_end_balances(a, e, period, AS_OF), mid_dir,
                       bal.MONTH_END_BALANCES_SQL.format(period=p))


@pytest.mark.parametrize("period", ["month", "all"])
def test_report_aggregates(spark, mid_dir, ledger, period):
    a, e = ledger
    p = period_sql(period, AS_OF)
    checks = [
        (agg.income_expense_stats(a, e, period, AS_OF), agg.INCOME_EXPENSE_STATS_SQL),
        (agg.income_expense_series(e, period, AS_OF), agg.INCOME_EXPENSE_SERIES_SQL),
        (agg.income_by_category(e, period, AS_OF), agg.INCOME_BY_CATEGORY_SQL),
        (agg.expense_by_category(e, period, AS_OF), agg.EXPENSE_BY_CATEGORY_SQL),
        (agg.income_shares(e, period, AS_OF), agg.INCOME_SHARES_SQL),
        (agg.expense_shares(e, period, AS_OF), agg.EXPENSE_SHARES_SQL),
        (agg.top_income_category(e, period, AS_OF), agg.TOP_INCOME_CATEGORY_SQL),
        (agg.top_expense_category(e, period, AS_OF), agg.TOP_EXPENSE_CATEGORY_SQL),
        (agg.income_vs_expense(a, e, period, AS_OF), agg.INCOME_VS_EXPENSE_SQL),
        (flt.period_entries(e, period, AS_OF), flt.PERIOD_ENTRIES_SQL),
    ]
    for df, sql in checks:
        assert_matches_sql(df, mid_dir, sql.format(period=p))
    assert_matches_sql(flt.typed_entries(e, "income", period, AS_OF), mid_dir,
                       flt.TYPED_ENTRIES_SQL.format(kind="income", period=p))


@pytest.mark.parametrize("q", ["", "pay", "GRO", "%a_b%", "bill #1", "\\", "_"])
def test_search(spark, mid_dir, ledger, q):
    a, e = ledger
    s = flt.search_sql(q)
    assert_matches_sql(flt.search_entries(e, q), mid_dir, flt.SEARCH_ENTRIES_SQL.format(search=s))
    assert_matches_sql(agg.account_summary(a, e, q), mid_dir, agg.ACCOUNT_SUMMARY_SQL.format(search=s))
    assert_matches_sql(flt.statement_export(e, q), mid_dir, flt.STATEMENT_EXPORT_SQL.format(search=s))


def test_whole_ledger_aggregates(spark, mid_dir, ledger):
    a, e = ledger
    for df, sql in [
        (agg.monthly_cashflow(e), agg.MONTHLY_CASHFLOW_SQL),
        (agg.category_month_totals(e), agg.CATEGORY_MONTH_TOTALS_SQL),
        (agg.balance_drift(a, e), agg.BALANCE_DRIFT_SQL),
        (agg.account_activity(a, e), agg.ACCOUNT_ACTIVITY_SQL),
        (qual.orphan_entries(a, e), qual.ORPHAN_ENTRIES_SQL),
        (qual.repeated_submissions(e), qual.REPEATED_SUBMISSIONS_SQL),
    ]:
        assert_matches_sql(df, mid_dir, sql)


def test_lookups(spark, mid_dir, ledger):
    a, e = ledger
    c = src.read_commands(spark, mid_dir)
    ids = c.filter("op in ('edit', 'delete') and tx_id is not null").select("tx_id")
    assert_matches_sql(flt.entries_by_id(e, ids), mid_dir, flt.ENTRIES_BY_ID_SQL.format(
        ids="SELECT tx_id FROM entry_commands WHERE op IN ('edit', 'delete')"))
    assert_matches_sql(flt.entries_by_id(e, [1, 1, 2, -5]), mid_dir, flt.ENTRIES_BY_ID_SQL.format(ids="1, 2"))
    assert_matches_sql(flt.accounts_by_id(a, [5, 5, 7, 10**12]), mid_dir, flt.ACCOUNTS_BY_ID_SQL.format(ids="5, 7"))
    assert_matches_sql(flt.entries_for_user(e, "household.main"), mid_dir,
                       flt.ENTRIES_FOR_USER_SQL.format(user="'household.main'"))
    q = src.read_questions(spark, mid_dir)
    assert_matches_sql(flt.nonblank_questions(q), mid_dir, flt.NONBLANK_QUESTIONS_SQL)


def test_request_log_queries(spark, mid_dir, ledger):
    a, e = ledger
    c = src.read_commands(spark, mid_dir)
    for df, sql in [
        (cmd.parse_command_values(c), cmd.PARSE_COMMAND_VALUES_SQL),
        (cmd.signed_amounts(c), cmd.SIGNED_AMOUNTS_SQL),
        (cmd.command_ownership(c, e), cmd.COMMAND_OWNERSHIP_SQL),
        (cmd.set_balances(c, a), cmd.SET_BALANCES_SQL),
        (cmd.add_entries(c, a, e), cmd.ADD_ENTRIES_SQL),
        (cmd.edit_entries(c, e), cmd.EDIT_ENTRIES_SQL),
        (cmd.delete_entries(c, a, e), cmd.DELETE_ENTRIES_SQL),
        (cmd.late_commands(c, 3600), cmd.LATE_COMMANDS_SQL.format(limit_seconds=3600)),
        (cmd.late_commands(c, 0), cmd.LATE_COMMANDS_SQL.format(limit_seconds=0)),
        (cmd.late_commands(c, -60), cmd.LATE_COMMANDS_SQL.format(limit_seconds=-60)),
    ]:
        assert_matches_sql(df, mid_dir, sql)


def test_imports_and_signups(spark, mid_dir, ledger):
    a, e = ledger
    rows = src.read_import_rows(spark, mid_dir)
    s = src.read_signups(spark, mid_dir)
    assert_matches_sql(imp.bulk_import_entries(rows, a), mid_dir, imp.BULK_IMPORT_ENTRIES_SQL)
    assert_matches_sql(imp.import_quality_by_file(rows, a), mid_dir, imp.IMPORT_QUALITY_BY_FILE_SQL)
    assert_matches_sql(imp.validate_entry_rows(rows), mid_dir, imp.VALIDATE_ENTRY_ROWS_SQL)
    assert_matches_sql(reg.flag_taken_keys(s, a), mid_dir, reg.FLAG_TAKEN_KEYS_SQL)
    assert_matches_sql(reg.validate_signups(s), mid_dir, reg.VALIDATE_SIGNUPS_SQL)
    assert_matches_sql(reg.signup_error_maps(s, a), mid_dir, reg.SIGNUP_ERROR_MAPS_SQL)


def test_corpus_queries(spark, mid_dir):
    it = src.read_intents(spark, mid_dir)
    tags = src.read_table(spark, mid_dir, "net_tags")
    assert_matches_sql(nlp.training_examples(it), mid_dir, nlp.TRAINING_EXAMPLES_SQL)
    assert_matches_sql(nlp.read_intent_corpus(spark, it), mid_dir, nlp.READ_INTENT_CORPUS_SQL)
    assert_matches_sql(nlp.label_index(spark, it), mid_dir, nlp.LABEL_INDEX_SQL)
    assert_matches_sql(nlp.tag_responses(tags, it), mid_dir, nlp.TAG_RESPONSES_SQL)
    assert_matches_sql(nlp.conflicting_patterns(it), mid_dir, nlp.CONFLICTING_PATTERNS_SQL)
    assert_matches_sql(nlp.tokenize_texts(src.read_questions(spark, mid_dir)), mid_dir, nlp.TOKENIZE_TEXTS_SQL)


def test_time_arithmetic_ignores_session_time_zone(spark, mid_dir, ledger):
    a, e = ledger
    c = src.read_commands(spark, mid_dir)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_matches_sql(qual.repeated_submissions(e), mid_dir, qual.REPEATED_SUBMISSIONS_SQL)
        assert_matches_sql(cmd.late_commands(c, 60), mid_dir, cmd.LATE_COMMANDS_SQL.format(limit_seconds=60))
        p = period_sql("year", AS_OF, "e.transaction_date")
        assert_matches_sql(bal.balance_series(a, e, "year", AS_OF), mid_dir, bal.BALANCE_SERIES_SQL.format(period=p))
        assert_matches_sql(agg.monthly_cashflow(e), mid_dir, agg.MONTHLY_CASHFLOW_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("bucket", ["hour", "minute"])
def test_balance_scans_at_finer_buckets(spark, mid_dir, ledger, bucket):
    a, e = ledger
    p = period_sql("all", AS_OF, "e.transaction_date")
    assert_matches_sql(bal.balance_series(a, e, "all", AS_OF, bucket), mid_dir, bal.BALANCE_SERIES_SQL.format(period=p))
    assert_matches_sql(bal.running_total(e, "all", AS_OF, bucket), mid_dir, bal.RUNNING_TOTAL_SQL.format(period=p))
    assert_matches_sql(bal.balance_change(a, e, "all", AS_OF, bucket), mid_dir, bal.BALANCE_CHANGE_SQL.format(period=p))
