"""Mix the documents of several sources to target weights by repeating them.

Each source gets a share of the corpus in proportion to its weight. A document of a source whose
share is ``rate`` times its size is taken ``floor(rate)`` times, and once more with the rate's
fractional part as probability, drawn from a hash of the document and a seed. Documents differ in length,
so one draw can miss the share of a small source by far. Each source gets the seed, out of several, with
which it comes nearest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.config import cut_lineage

# No document is repeated more often than this.
MOST_COPIES = 3
WEIGHTS = (1, 2, 3)
# Seeds that each source can choose from.
SEEDS = 32
NOT_SPACE = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text: stretches without ASCII white space. Null counts as 0.

    The text is cut down to one mark per word, which is cheaper than an array of the words.
    """
    return F.coalesce(F.regexp_count(text, F.lit(NOT_SPACE)), F.lit(0)).cast("long")


def with_positions(df: DataFrame, key: str) -> DataFrame:
    """Number the rows of ``df`` from 0 in the order of ``key``, nulls last, as ``position``.

    Rows are sorted in ranges; each range continues where the ones before it end, so no task
    holds more than its range.
    """
    ranges = cut_lineage(df.repartitionByRange(F.col(key).asc_nulls_last()).withColumn("part", F.spark_partition_id()))
    sizes = ranges.groupBy("part").count()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = sizes.select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("part").orderBy(F.col(key).asc_nulls_last()))
    return ranges.withColumn("row", within).join(starts, "part").select(
        *df.columns, (F.col("start") + F.col("row") - 1).alias("position"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources take the weights in turn, in the order of their names with null last, and share the
    total size by weight. A source stops at ``MOST_COPIES`` times its own size; what it leaves is
    shared among the others by weight, until none is above its limit.
    """
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("position") % len(weights) + 1).cast("int"))
    weighed = cut_lineage(with_positions(sizes, "source").select(
        "source", "source_size", turn.alias("weight"), (F.col("source_size") * MOST_COPIES).alias("limit")))
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    # Words per unit of weight. It only rises: each round adds sources that stop at their limit.
    level, full = 0.0, -1
    while True:
        stopped = F.col("limit") <= F.lit(level) * F.col("weight")
        taken, left, now_full = weighed.agg(
            F.sum(F.when(stopped, F.col("limit")).otherwise(0)), F.sum(F.when(~stopped, F.col("weight"))),
            F.count_if(stopped)).first()
        if now_full == full or not left:
            break
        level, full = (total - taken) / left, now_full
    return weighed.select("source", "source_size",
                          F.least(F.col("limit").cast("double"), F.lit(level) * F.col("weight")).alias("target"))


def extra_copy(draw: Column, seed: Column, rate: Column) -> Column:
    """Whether a document is taken once more: with the fractional part of ``rate`` as probability."""
    chance = F.pmod(F.xxhash64(seed, draw), F.lit(1 << 52)) / float(1 << 52)
    return chance < rate - F.floor(rate)


def with_best_seeds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``rate`` and the ``seed`` that takes the number of words nearest to each target.

    ``sizes`` has ``source, size, draw`` for each document. All seeds are tried in one pass.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rated = targets.withColumnRenamed("source", "target_source").withColumn("rate", rate)
    tried = sizes.join(rated, F.col("source").eqNullSafe(F.col("target_source"))).groupBy("target_source").agg(*(
        F.sum(F.when(extra_copy(F.col("draw"), F.lit(seed), F.col("rate")), F.col("size")).otherwise(0)).alias(f"extra{seed}")
        for seed in range(SEEDS))).withColumnRenamed("target_source", "tried_source")
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    nearest = F.array_min(F.array(*(
        F.struct(F.abs(F.col(f"extra{seed}") - wanted).alias("off"), F.lit(seed).alias("seed")) for seed in range(SEEDS))))
    return rated.join(tried, F.col("target_source").eqNullSafe(F.col("tried_source"))).select(
        "target_source", "source_size", "target", "rate", nearest["seed"].alias("seed"))


def plan_mixture(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 11) -> DataFrame:
    """Return each document with its source's sizes and the number of copies the mix takes.

    The columns are ``doc`` (the row of ``docs`` as a struct, so names cannot clash), ``size`` in
    words, ``source_size``, ``target`` and ``copies``. Null texts have size 0, null sources form a
    source of their own. The draw depends on id, source and text alone: reruns agree, repeated
    rows are taken equally often, and rows that share only their id are drawn apart.
    """
    sized = docs.select(F.struct("*").alias("doc"), F.col("source").alias("source"),
                        word_count(F.col("text")).alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("draw"))
    sizes = cut_lineage(sized.drop("doc"))
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = cut_lineage(with_best_seeds(sizes, source_targets(per_source, weights)))
    placed = sized.join(targets, F.col("source").eqNullSafe(F.col("target_source")))
    more = extra_copy(F.col("draw"), F.col("seed"), F.col("rate")).cast("long")
    copies = F.least(F.floor("rate") + more, F.lit(MOST_COPIES))
    return placed.select("doc", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 11) -> DataFrame:
    """The mixed corpus: every document as often as ``plan_mixture`` takes it, columns unchanged."""
    planned = plan_mixture(docs, weights, seed).where("copies > 0")
    return planned.select("doc", F.explode(F.array_repeat("copies", F.col("copies")))).select("doc.*")
