"""Physical-plan properties the jobs rely on at scale, checked with broadcasts and adaptive execution off."""

import inspect

import pytest

from ledgerspark.operators import commands, history
from ledgerspark.operators.filters import period_entries
from ledgerspark.plans import reports, runs
from ledgerspark.sources import tables as src
from ledgerspark.sources.snapshots import read_ledger_snapshot, write_ledger_snapshot

AS_OF = "2025-01-01 00:00:00"
WRITERS = {"set_balances", "add_entries", "edit_entries", "delete_entries", "apply_command_log", "bulk_import_entries",
           "ledger_snapshot_load", "register_signups", "train_intent_model", "loss_history", "retrain_and_answer",
           "model_roundtrip", "command_outcome_counts"}


@pytest.fixture()
def planner(spark):
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def plan_of(df) -> str:
    """The formatted physical plan, as ``DataFrame.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def read_only_runs():
    for name, fn in inspect.getmembers(runs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        public = not name.startswith("_")
        if public and fn.__module__ == runs.__name__ and params[:2] == ["spark", "folder"] and name not in WRITERS:
            yield name, fn


def test_no_cartesian_nested_loop_or_row_udf(planner, small_dir):
    checked = 0
    for name, fn in read_only_runs():
        plan = plan_of(fn(planner, small_dir))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
            assert bad not in plan, (name, bad)
        checked += 1
    assert checked > 40


@pytest.mark.parametrize("name", ["period_entries", "balance_series", "income_expense_stats", "expense_shares"])
def test_period_bounds_reach_the_scan(planner, small_dir, name):
    plan = plan_of(getattr(runs, name)(planner, small_dir, period="month", as_of=AS_OF))
    assert "GreaterThanOrEqual(transaction_date" in plan and "LessThanOrEqual(transaction_date" in plan


def test_scan_reads_only_needed_columns(planner, small_dir):
    plan = plan_of(runs.monthly_cashflow(planner, small_dir))
    assert "ReadSchema: struct<username:string,transaction_date:timestamp_ntz,amount:decimal(18,2),transaction_type:string>" in plan


def test_running_sums_are_partitioned_by_account_and_bucket(planner, small_dir):
    plan = plan_of(runs.balance_series(planner, small_dir))
    windows = [line for line in plan.splitlines() if line.startswith("Arguments: [sum(amount")]
    assert windows, plan
    for line in windows:
        partition = line.split("windowspecdefinition(")[1]
        assert partition.startswith("username") and "_day" in partition.split("specifiedwindowframe")[0], line


def test_aggregates_combine_before_the_shuffle(planner, small_dir):
    plan = plan_of(runs.income_expense_stats(planner, small_dir))
    assert "partial_sum" in plan


def test_periods_open_only_their_months_of_a_snapshot(planner, small_dir, out_dir):
    stored = src.read_entries(planner, small_dir)
    write_ledger_snapshot(src.read_accounts(planner, small_dir), stored, f"{out_dir}/ledger")
    _, entries = read_ledger_snapshot(planner, f"{out_dir}/ledger")
    kept = period_entries(entries, "week", AS_OF)
    filters = next(line for line in plan_of(kept).splitlines() if line.startswith("PartitionFilters"))
    assert ">= 2024-12-01" in filters and "<= 2025-01-01" in filters
    assert sorted(kept.collect()) == sorted(period_entries(stored, "week", AS_OF).collect())


def test_reports_compute_the_balance_series_once(planner, small_dir):
    plan = plan_of(runs.report_all_kinds(planner, small_dir))
    assert "_first_day" not in plan  # the series comes from the table it was written to
    # Only the chart over time still reads entries, and once; the others share one table of totals.
    assert plan.count("ledger_entries.parquet") == 1


def test_requests_meet_their_entry_in_one_shuffle(planner, small_dir, monkeypatch):
    plans, balances = [], commands.running_balances
    monkeypatch.setattr(commands, "running_balances", lambda judged, accounts: plans.append(plan_of(judged)) or balances(judged, accounts))
    runs.command_outcome_counts(planner, small_dir)
    # Requests and what is stored of their entries are read in order together; nothing is joined by entry.
    assert plans[0].count("hashpartitioning(tx_id") == 1


def test_a_first_update_compares_requests_with_no_earlier_run(planner, small_dir, monkeypatch):
    plans, apply = [], commands.apply_command_log
    monkeypatch.setattr(commands, "apply_command_log", lambda new, *rest, **more: plans.append(plan_of(new)) or apply(new, *rest, **more))
    runs.nightly_ledger_update(planner, small_dir)
    assert "Join" not in plans[0] and "Exchange" not in plans[0]


def test_history_moves_entries_once(planner, small_dir, monkeypatch):
    plans, write = [], history.entry_history
    monkeypatch.setattr(history, "entry_history", lambda *tables: plans.append(write(*tables)) or plans[0])
    runs.entry_history(planner, small_dir)
    assert plan_of(plans[0]).count("ledger_entries.parquet") == 1


def test_a_forecast_sorts_no_account_in_one_task(planner, small_dir):
    plan = plan_of(runs.balance_forecast(planner, small_dir, as_of=AS_OF))
    # Only the result, one row an account, is joined by account alone.
    assert plan.count("Left keys [1]: [username") == 1


def test_income_and_expense_chart_moves_no_entries(planner, small_dir):
    accounts, entries = src.read_accounts(planner, small_dir), src.read_entries(planner, small_dir)
    chart, _ = reports.report(accounts, entries, "income_expenses_time", "all", AS_OF)
    assert "Exchange" not in plan_of(chart)
    assert chart.count() == entries.filter("transaction_type in ('income', 'expense')").count()
