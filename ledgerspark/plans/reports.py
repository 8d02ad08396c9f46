"""The dashboard's seven report kinds, for every account at once.

Each kind yields a ``series`` (what the chart plots) and ``stats`` (the figures under it). The
narratives turn the stats into the sentence and lines the dashboard prints, with a no-data form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.config import cut_lineage
from ledgerspark.functions.formatting import money_text, percent_text
from ledgerspark.operators import aggregates as agg
from ledgerspark.operators import balances as bal

KINDS = (
    "balance_time", "income_expenses_time", "bar_category_income", "bar_category_expense",
    "pie_category_income", "pie_category_expense", "pie_income_vs_expenses",
)

SERIES_COLUMNS = ["username", "kind", "section", "at", "label", "value"]


def _series(df: DataFrame, kind: str, at: Column | None, label: Column, value: Column) -> DataFrame:
    return df.select(
        "username", F.lit(kind).alias("kind"), F.lit("series").alias("section"),
        (at if at is not None else F.lit(None)).cast("timestamp_ntz").alias("at"),
        label.cast("string").alias("label"), value.cast("double").alias("value"),
    )


def _stats(df: DataFrame, kind: str, figures: dict[str, Column]) -> DataFrame:
    """Figures as (label, value) rows, one per statistic per account."""
    pairs = F.array(*[F.struct(F.lit(k).alias("label"), v.cast("double").alias("value")) for k, v in figures.items()])
    out = df.select("username", F.inline(pairs))
    return out.select(
        "username", F.lit(kind).alias("kind"), F.lit("stat").alias("section"),
        F.lit(None).cast("timestamp_ntz").alias("at"), "label", "value",
    )


def report(
    accounts: DataFrame, entries: DataFrame, kind: str, period: str, as_of, totals: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """(series, stats) of one report kind for every account; both in the long report layout.

    ``totals`` are the ``ledger_totals`` of the period, for callers that build several reports.
    """
    totals = agg.ledger_totals(entries, period, as_of) if totals is None else totals
    if kind == "balance_time":
        # Written once, as both the chart and its figures read it.
        s = cut_lineage(bal.anchored_series(accounts, entries, period, as_of).drop("amount"))
        st = bal.series_stats(accounts, s).filter("has_data")
        return (
            _series(s, kind, F.col("transaction_date"), F.col("id"), F.col("balance")),
            _stats(st, kind, {
                "first_balance": F.col("first_balance"), "last_balance": F.col("last_balance"),
                "highest": F.col("highest"), "lowest": F.col("lowest"), "avg_change": F.col("avg_change"),
            }),
        )
    if kind == "income_expenses_time":
        s = agg.income_expense_entries(entries, period, as_of)
        st = agg.stats_of_types(accounts, agg.type_totals_from(totals))
        return (
            _series(s, kind, F.col("transaction_date"), F.col("transaction_type"), F.col("amount")),
            _stats(st, kind, {c: F.col(c) for c in ("income_mean", "income_total", "expense_mean", "expense_total")}),
        )
    if kind in ("bar_category_income", "bar_category_expense", "pie_category_income", "pie_category_expense"):
        which = agg.INCOME if kind.endswith("income") else agg.EXPENSE
        by_category = agg.category_totals_from(totals, which)
        if kind.startswith("bar"):
            s = by_category
            series = _series(s, kind, None, F.col("category"), F.col("total"))
        else:
            s = agg.shares_of(by_category)
            series = _series(s, kind, None, F.col("category"), F.col("share"))
        top = agg.top_of(by_category)
        stats = top.select(
            "username", F.lit(kind).alias("kind"), F.lit("stat").alias("section"),
            F.lit(None).cast("timestamp_ntz").alias("at"),
            F.concat(F.lit("top:"), F.col("category")).alias("label"), F.col("total").cast("double").alias("value"),
        )
        return series, stats
    if kind == "pie_income_vs_expenses":
        t = agg.types_compared(accounts, agg.type_totals_from(totals))
        series = t.select("username", F.inline(F.array(
            F.struct(F.lit("income").alias("label"), F.col("income_total").cast("double").alias("value")),
            F.struct(F.lit("expense").alias("label"), F.col("expense_total").cast("double").alias("value")),
        )))
        series = _series(series, kind, None, F.col("label"), F.col("value"))
        st = t.filter(F.col("income_pct").isNotNull())
        return series, _stats(st, kind, {"income_pct": F.col("income_pct"), "expense_pct": F.col("expense_pct")})
    raise ValueError(f"unknown report kind {kind!r}")


def report_all_kinds(accounts: DataFrame, entries: DataFrame, period: str, as_of) -> DataFrame:
    """All seven reports (series and stats) for every account in one DataFrame and one job."""
    totals = cut_lineage(agg.ledger_totals(entries, period, as_of))
    parts = []
    for kind in KINDS:
        series, stats = report(accounts, entries, kind, period, as_of, totals)
        parts += [series, stats]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _lines(*items: Column) -> Column:
    return F.array(*items)


def report_narratives(accounts: DataFrame, entries: DataFrame, period: str, as_of) -> DataFrame:
    """Per account and kind: whether there is data, a summary sentence and the statistic lines."""
    users = accounts.select("username")
    totals = cut_lineage(agg.ledger_totals(entries, period, as_of))
    types = agg.type_totals_from(totals)
    out = []

    b = bal.balance_stats(accounts, entries, period, as_of)
    out.append(b.select(
        "username", F.lit("balance_time").alias("kind"), F.col("has_data"),
        F.when(F.col("has_data"), F.concat(
            F.col("entries").cast("string"), F.lit(" ledger entries, closing at "),
            F.coalesce(money_text("last_balance"), F.lit("n/a")), F.lit("."),
        )).otherwise(F.lit("No transactions in this period.")).alias("summary"),
        F.when(F.col("has_data"), _lines(
            F.concat(F.lit("Opened at "), F.coalesce(money_text("first_balance"), F.lit("n/a")),
                     F.lit(", closed at "), F.coalesce(money_text("last_balance"), F.lit("n/a"))),
            F.concat(F.lit("Ranged between "), F.coalesce(money_text("lowest"), F.lit("n/a")),
                     F.lit(" and "), F.coalesce(money_text("highest"), F.lit("n/a"))),
            F.concat(F.lit("Moved by "), F.coalesce(money_text("avg_change"), F.lit("n/a")), F.lit(" an entry")),
        )).otherwise(F.array().cast("array<string>")).alias("stats"),
    ))

    s = agg.stats_of_types(accounts, types)
    out.append(s.select(
        "username", F.lit("income_expenses_time").alias("kind"), F.lit(True).alias("has_data"),
        F.concat(money_text("income_total"), F.lit(" came in, "), money_text("expense_total"),
                 F.lit(" went out.")).alias("summary"),
        _lines(
            F.concat(F.lit("In: "), money_text("income_total"), F.lit(", "), money_text("income_mean"), F.lit(" an entry")),
            F.concat(F.lit("Out: "), money_text("expense_total"), F.lit(", "), money_text("expense_mean"), F.lit(" an entry")),
        ).alias("stats"),
    ))

    tops = {
        which: users.join(agg.top_of(agg.category_totals_from(totals, which)), on="username", how="left")
        for which in (agg.INCOME, agg.EXPENSE)
    }
    for kind in ("bar_category_income", "pie_category_income", "bar_category_expense", "pie_category_expense"):
        which = agg.INCOME if kind.endswith("income") else agg.EXPENSE
        word = "income" if which == agg.INCOME else "spending"
        joined = tops[which]
        has = F.col("category").isNotNull()
        out.append(joined.select(
            "username", F.lit(kind).alias("kind"), has.alias("has_data"),
            F.when(has, F.concat(F.lit(f"Your top {word} category is "), F.col("category"), F.lit(" at "),
                                 money_text("total"), F.lit(".")))
            .otherwise(F.lit(f"No categorised {word} in this period.")).alias("summary"),
            F.when(has, _lines(
                F.concat(F.lit(f"Top {word} category: "), F.col("category")),
                F.concat(F.lit("Amount: "), money_text("total")),
            )).otherwise(F.array().cast("array<string>")).alias("stats"),
        ))

    v = agg.types_compared(accounts, types)
    has = F.col("income_pct").isNotNull()
    out.append(v.select(
        "username", F.lit("pie_income_vs_expenses").alias("kind"), has.alias("has_data"),
        F.when(has, F.concat(F.lit("Income is "), percent_text("income_pct"), F.lit(" and expenses "),
                             percent_text("expense_pct"), F.lit(" of your money flow.")))
        .otherwise(F.lit("No income or expenses in this period.")).alias("summary"),
        F.when(has, _lines(
            F.concat(F.lit("Income: "), money_text("income_total"), F.lit(" ("), percent_text("income_pct"), F.lit(")")),
            F.concat(F.lit("Expenses: "), money_text("expense_total"), F.lit(" ("), percent_text("expense_pct"), F.lit(")")),
        )).otherwise(F.array().cast("array<string>")).alias("stats"),
    ))

    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result.select("username", "kind", "has_data", "summary", "stats")
