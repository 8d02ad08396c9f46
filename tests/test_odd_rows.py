"""Jobs over tables with nulls, repeated rows and repeated keys, when the test folder has them."""

import os

import pytest
from models import simulate_log, simulate_signups
from sqlcheck import assert_matches_sql

from ledgerspark.operators import aggregates as agg
from ledgerspark.operators import balances as bal
from ledgerspark.operators import commands as cmd
from ledgerspark.operators import imports as imp
from ledgerspark.operators import quality as qual
from ledgerspark.operators import signups as reg
from ledgerspark.functions.periods import period_sql
from ledgerspark.sources import tables as src


@pytest.fixture(scope="module")
def odd_dir():
    path = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables in the test folder")
    return path


def test_command_log_on_odd_rows(spark, odd_dir):
    a, e, c = src.read_accounts(spark, odd_dir), src.read_entries(spark, odd_dir), src.read_commands(spark, odd_dir)
    got = {r.seq: (r.status, r.balance_after) for r in cmd.apply_command_log(c, a, e).outcomes.collect()}
    expected, _, _ = simulate_log(
        {r.username: r.balance for r in a.collect()},
        {r.id: (r.username, r.amount) for r in e.collect()},
        [r.asDict() for r in c.collect()],
    )
    assert got == expected


def test_registration_on_odd_rows(spark, odd_dir):
    a, s = src.read_accounts(spark, odd_dir), src.read_signups(spark, odd_dir)
    got = {r.seq: r.status for r in reg.register_signups(s, a).collect()}
    assert got == simulate_signups([(r.username, r.email) for r in a.collect()], [r.asDict() for r in s.collect()])


def test_sql_on_odd_rows(spark, odd_dir):
    a, e = src.read_accounts(spark, odd_dir), src.read_entries(spark, odd_dir)
    rows = src.read_import_rows(spark, odd_dir)
    p = period_sql("year", "2025-01-01 00:00:00", "e.transaction_date")
    assert_matches_sql(bal.balance_stats(a, e, "year", "2025-01-01"), odd_dir, bal.BALANCE_STATS_SQL.format(period=p))
    assert_matches_sql(agg.monthly_cashflow(e), odd_dir, agg.MONTHLY_CASHFLOW_SQL)
    assert_matches_sql(qual.repeated_submissions(e), odd_dir, qual.REPEATED_SUBMISSIONS_SQL)
    assert_matches_sql(imp.bulk_import_entries(rows, a), odd_dir, imp.BULK_IMPORT_ENTRIES_SQL)
    assert_matches_sql(imp.import_quality_by_file(rows, a), odd_dir, imp.IMPORT_QUALITY_BY_FILE_SQL)
    c = src.read_commands(spark, odd_dir)
    assert_matches_sql(cmd.add_entries(c, a, e), odd_dir, cmd.ADD_ENTRIES_SQL)
    assert_matches_sql(cmd.edit_entries(c, e), odd_dir, cmd.EDIT_ENTRIES_SQL)
