"""Forecasts, unusual expenses, pattern suggestions and cross-validation against plain computations."""

import datetime as dt
import random
from decimal import Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F
from sqlcheck import assert_matches_sql

from ledgerspark.functions.parsing import parse_statement_date
from ledgerspark.operators import forecast, spending, training
from ledgerspark.plans import runs
from ledgerspark.sources import tables as src
from ledgerspark.sources.schemas import ACCOUNTS, ENTRIES

AS_OF = dt.datetime(2025, 1, 1)


def test_forecast_equals_going_through_the_days(spark):
    rng = random.Random(1)
    accounts = [(i, "A", "B", f"{i}@b.c", f"u{i}", None if i == 3 else Decimal(rng.randrange(-50, 400))) for i in range(12)]
    entries = [(i, f"u{rng.randrange(13)}", rng.choice([None, AS_OF + dt.timedelta(days=rng.randrange(-400, 60), hours=rng.choice([0, 0, 9]))]),
                Decimal(rng.randrange(-90, 60)), None, "income", rng.choice([None, -1, 0, 1, 7, 30, 365, 2**31 - 1]), None) for i in range(150)]
    found = forecast.balance_forecast(spark.createDataFrame(accounts, ACCOUNTS), spark.createDataFrame(entries, ENTRIES), AS_OF).collect()
    for row in found:
        balance = next(a[5] for a in accounts if a[4] == row.username)
        moves = {}
        for _, owner, date, amount, _, _, recurrence, _ in entries:
            if owner == row.username and date and (recurrence or 0) > 0:
                at = date
                while (at := at + dt.timedelta(days=recurrence) if recurrence < 10_000 else dt.datetime.max) <= AS_OF + dt.timedelta(days=90):
                    if at > AS_OF:
                        moves.setdefault(at, []).append(amount)
        assert row.occurrences == sum(map(len, moves.values()))
        if balance is None:
            assert (row.end_balance, row.lowest_balance, row.below_zero_at) == (None, None, None)
            continue
        level, lowest, below = balance, balance, AS_OF if balance < 0 else None
        for at in sorted(moves):
            level += sum(moves[at])
            lowest, below = min(lowest, level), below or (at if level < 0 else None)
        assert (row.end_balance, row.lowest_balance, row.below_zero_at) == (level, lowest, below)


def test_new_reports_match_sql(spark, mid_dir):
    assert_matches_sql(runs.balance_forecast(spark, mid_dir, as_of=AS_OF), mid_dir, forecast.BALANCE_FORECAST_SQL.format(as_of=AS_OF, days=90))
    assert_matches_sql(runs.unusual_expenses(spark, mid_dir), mid_dir, spending.UNUSUAL_EXPENSES_SQL.format(factor=10))
    for period, days in (("week", 7), ("month", 30), ("year", 365)):
        assert_matches_sql(runs.spending_change_by_category(spark, mid_dir, period, AS_OF), mid_dir,
                           spending.SPENDING_CHANGE_BY_CATEGORY_SQL.format(as_of=AS_OF, days=days))


def test_medians_are_exact_at_every_size(spark):
    rng = random.Random(2)
    groups = {g: [Decimal(rng.choice([rng.randrange(10**k), 0, 5])) / 100 for _ in range(rng.randrange(1, 60))] for g, k in enumerate([1, 3, 5, 9, 14, 18] * 5)}
    groups[99] = [Decimal(rng.randrange(100_000)) / 100 for _ in range(5001)]
    values = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g long, v decimal(18,2)")
    found = {r.g: r["median"] for r in spending.exact_medians(values, ["g"], "v").collect()}
    assert found == {g: median(vs) for g, vs in groups.items()}


def test_suggestions_name_every_unanswered_text_with_a_known_stem(spark, small_dir):
    rows = runs.suggest_patterns(spark, small_dir).collect()
    asked = {r.text: r.fallbacks for r in runs.fallback_questions(spark, small_dir, k=10**6).collect()}
    assert rows and all(asked[r.text] == r.fallbacks and 0 < r.similarity <= 1 for r in rows)
    patterns = {(r.intent_id, r.position): r.tag for r in runs.training_examples(spark, small_dir).collect()}
    assert all(patterns[r.intent_id, r.position] == r.tag for r in rows)


def test_no_text_is_both_learned_from_and_judged(spark, small_dir, monkeypatch):
    intents, learned = src.read_intents(spark, small_dir), []
    fit = training.fit_network

    def spy(session, others, **settings):
        learned.append({r.text for r in training.training_examples(others).collect()})
        return fit(session, others, **settings)

    monkeypatch.setattr(training, "fit_network", spy)
    rows = training.cross_validate_intents(spark, intents, folds=2, max_iter=5).collect()
    examples = {(r.intent_id, r.position): r for r in training.training_examples(intents).collect()}
    assert {(r.intent_id, r.position): r.tag for r in rows} == {k: e.tag for k, e in examples.items()} and len(rows) == len(examples)
    assert {r.predicted for r in rows} <= {e.tag for e in intents.collect()}
    for r in rows:
        assert examples[r.intent_id, r.position].text not in learned[r.fold]


def test_rates_add_up_to_the_demand(spark, small_dir):
    rates = runs.answer_rate_by_tag(spark, small_dir).collect()
    months = runs.tag_demand_by_month(spark, small_dir).groupBy("tag").agg(F.sum("asked").alias("a"), F.sum("answered").alias("b")).collect()
    assert {r.tag: (r.asked, r.answered) for r in rates if r.asked} == {m.tag: (m.a, m.b) for m in months}
    assert all(r.rate is None if not r.asked else r.rate == r.answered / r.asked for r in rates)


@pytest.mark.parametrize("text,micros", [("2024-10-28 10:25:57", 0), ("2024-10-28 10:25:57.5", 500_000), ("2024-10-28 10:25:57.000001", 1),
                                         ("2024-10-28 10:25:57.120", 120_000), ("2024-10-28 10:25:57.1234567", None), ("2024-10-28 10:25:57.", None)])
def test_statement_dates_keep_up_to_six_digits_of_a_fraction(spark, text, micros):
    found = spark.range(1).select(parse_statement_date(F.lit(text)).alias("d")).first()["d"]
    assert found == (None if micros is None else dt.datetime(2024, 10, 28, 10, 25, 57, micros))
