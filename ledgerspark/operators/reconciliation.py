"""Match statement lines one-to-one with entries that are already in the ledger.

A line and an entry fit if owner and amount are equal and their dates lie close together. Of all fitting
pairs the closest in time is taken first, then the closest among those still free. Whole rounds of that
order can be taken at once: a pair in which each is the other's closest partner comes before every other
pair of either, so no earlier choice can break it up. Likewise all lines of one moment and all entries of
another pair off in order if the two moments are each other's closest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.config import cut_lineage
from ledgerspark.functions.periods import epoch_micros
from ledgerspark.operators.scan import global_rank

DAY_MICROS = 86_400_000_000
KEYS = ["username", "amount"]


def closest_partners(free: DataFrame, reach: int) -> DataFrame:
    """Add ``partner``, the ``rank`` of the closest row of the other side within ``reach`` microseconds.

    Rows without one are left out. Ties go to the lowest rank. ``partner_at`` is the partner's moment, null if
    another moment is as close, and ``nth`` numbers the rows of one side, key and moment. ``free`` holds the keys, ``at`` (microseconds),
    ``is_line`` and ``rank``. Each key is cut into spans of time as long as ``reach``, so a key with very many rows
    is spread over tasks; a span also gets the nearest rows of the spans beside it.
    """
    span = F.floor(F.col("at") / F.lit(max(reach, 1))).cast("long")
    rows = free.withColumns({"span": span, "guest": F.lit(False)})
    latest = F.struct("at", (-F.col("rank")).alias("order"))
    earliest = F.struct("at", F.col("rank").alias("order"))
    ends = rows.groupBy(*KEYS, "is_line", "span").agg(F.max(latest).alias("last"), F.min(earliest).alias("first"))
    guests = ends.select(*KEYS, "is_line", F.explode(F.array(
        F.struct((F.col("span") + 1).alias("span"), F.col("last.at").alias("at"), (-F.col("last.order")).alias("rank")),
        F.struct((F.col("span") - 1).alias("span"), F.col("first.at").alias("at"), F.col("first.order").alias("rank")),
    )).alias("g")).select(*KEYS, "is_line", "g.*", F.lit(True).alias("guest"))
    rows = rows.unionByName(guests)

    in_span = Window.partitionBy(*KEYS, "span")
    before, after = in_span.orderBy("at"), in_span.orderBy(F.col("at").desc())
    line, entry = F.col("is_line"), ~F.col("is_line")
    rows = rows.withColumns({
        "before": F.when(line, F.max(F.when(entry, latest)).over(before)).otherwise(F.max(F.when(line, latest)).over(before)),
        "after": F.when(line, F.min(F.when(entry, earliest)).over(after)).otherwise(F.min(F.when(line, earliest)).over(after)),
    }).filter(~F.col("guest"))
    # Null on a side that has no row of the other kind.
    gap_before, gap_after = F.col("at") - F.col("before.at"), F.col("after.at") - F.col("at")
    nearest = F.array_min(F.array_compact(F.array(
        F.when(F.col("before").isNotNull(), F.struct(gap_before.alias("gap"), (-F.col("before.order")).alias("rank"), "before.at")),
        F.when(F.col("after").isNotNull(), F.struct(gap_after.alias("gap"), F.col("after.order").alias("rank"), "after.at")),
    )))
    tied = (gap_before == gap_after) & (gap_before > 0)
    same_moment = Window.partitionBy(*KEYS, "span", "is_line", "at").orderBy("rank")
    found = rows.withColumns({"nearest": nearest, "nth": F.row_number().over(same_moment)}).filter(F.col("nearest.gap") <= reach)
    return found.select(*free.columns, "nth", F.col("nearest.rank").alias("partner"),
                        F.when(~F.coalesce(tied, F.lit(False)), F.col("nearest.at")).alias("partner_at"))


def settled_pairs(paired: DataFrame) -> DataFrame:
    """Pairs of ``rank`` (a line) and ``partner`` (an entry) that no other pair comes before."""
    lines = paired.filter("is_line")
    entries = paired.filter("not is_line").select(
        *KEYS, "nth", F.col("at").alias("partner_at"), F.col("partner_at").alias("at"), F.col("rank").alias("entry"), "partner")
    each_other = lines.select("rank", "partner").join(
        entries.select(F.col("partner").alias("rank"), F.col("entry").alias("partner")), ["rank", "partner"])
    in_order = lines.drop("partner").join(entries.drop("partner"), [*KEYS, "nth", "at", "partner_at"]).select("rank", F.col("entry").alias("partner"))
    return each_other.union(in_order).distinct()


def match_lines(lines: DataFrame, entries: DataFrame, days: int = 5) -> DataFrame:
    """Return ``file, line_no, id`` for every line that has its own entry in the ledger.

    ``lines`` are accepted statement lines (distinct ``file, line_no``). Dates lie at most ``days`` times 24 hours
    apart; entries without a date never match. Equally close pairs go by entry id, then file, then line.
    """
    spark, reach = lines.sparkSession, days * DAY_MICROS
    numbered = cut_lineage(global_rank(spark, lines.select("file", "line_no", *KEYS, "transaction_date"), ["file", "line_no"], "rank"))
    at = epoch_micros("transaction_date").alias("at")
    dated = entries.filter("transaction_date is not null").join(lines.select(*KEYS).distinct(), KEYS, "left_semi")
    free = numbered.select(*KEYS, at, F.lit(True).alias("is_line"), "rank").unionByName(
        dated.select(*KEYS, at, F.lit(False).alias("is_line"), F.col("id").alias("rank")))
    rounds = []
    while True:
        paired = cut_lineage(closest_partners(free, reach))
        if paired.isEmpty():
            break
        taken = cut_lineage(settled_pairs(paired))
        rounds.append(taken)
        both = taken.select(F.explode(F.array(
            F.struct(F.lit(True).alias("is_line"), "rank"), F.struct(F.lit(False).alias("is_line"), F.col("partner").alias("rank")),
        )).alias("t")).select("t.*")
        free = paired.select(*free.columns).join(both, ["is_line", "rank"], "left_anti")
    if not rounds:
        return spark.createDataFrame([], "file string, line_no int, id long")
    pairs = reduce(DataFrame.unionByName, rounds).withColumnRenamed("partner", "id")
    return numbered.join(pairs, "rank").select("file", "line_no", "id")
