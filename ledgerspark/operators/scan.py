"""Ordered scans and global numbering that never put a whole hot key into one task.

A plain ``Window.partitionBy(key).orderBy(...)`` sorts every row of a key in a single task, and a
window with no partition sorts the whole table in one task. One account can own a third of all
entries, so these helpers split the work in two levels instead:

* rows are cut into ordered buckets (a day, a range of sequence numbers), and each
  ``(key, bucket)`` is scanned on its own;
* bucket totals form a table far smaller than the rows, and their prefix over buckets is added
  back with one join on ``(key, bucket)``, which reuses the scan's partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerspark.config import cut_lineage


def prefix_sum(
    df: DataFrame,
    value: Column | str,
    keys: list[str],
    bucket: str,
    order: list[Column],
    out: str,
    together: bool = False,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``keys`` up to and including this one.

    Rows are ordered by ``bucket`` (never null, ascending) and then by ``order``; ``bucket`` must
    rise with that order. The running sum is taken within each ``(keys, bucket)`` and offset by
    the totals of earlier buckets, computed on the aggregated bucket table. With ``together``, rows that
    are equal in ``order`` all get the sum that includes each of them.
    """
    val = F.col(value) if isinstance(value, str) else value
    rows = df.withColumn("_scan_value", val)
    totals = rows.groupBy(*keys, bucket).agg(F.sum("_scan_value").alias("_scan_bucket_sum"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *keys, bucket, F.coalesce(F.sum("_scan_bucket_sum").over(earlier), F.lit(0)).alias("_scan_before")
    )
    within = Window.partitionBy(*keys, bucket).orderBy(*order)
    within = (within.rangeBetween if together else within.rowsBetween)(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_scan_within", F.sum("_scan_value").over(within))
    return (
        rows.join(totals, on=[*keys, bucket], how="inner")
        .withColumn(out, F.col("_scan_before") + F.col("_scan_within"))
        .drop("_scan_value", "_scan_before", "_scan_within")
    )


def prefix_max_before(
    df: DataFrame,
    value: Column | str,
    bucket: str,
    order: list[Column],
    out: str,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among all rows strictly before this one in table order.

    Order is ``bucket`` then ``order`` over the whole table. The maxima of earlier buckets come
    from the aggregated bucket table (one row per bucket), so no task sorts more than one bucket.
    """
    val = F.col(value) if isinstance(value, str) else value
    rows = df.withColumn("_scan_value", val)
    per_bucket = rows.groupBy(bucket).agg(F.max("_scan_value").alias("_scan_bucket_max"))
    earlier = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(bucket, F.max("_scan_bucket_max").over(earlier).alias("_scan_before"))
    within = Window.partitionBy(bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_scan_within", F.max("_scan_value").over(within))
    return (
        rows.join(F.broadcast(per_bucket), on=bucket, how="inner")
        .withColumn(out, F.greatest("_scan_before", "_scan_within"))
        .drop("_scan_value", "_scan_before", "_scan_within")
    )


def in_ranges(df: DataFrame, column: str, out: str) -> DataFrame:
    """``df`` with ``out``, a number that rises with ``column`` and has about as many rows each time.

    Spark samples the column for the bounds, so outlying values do not crowd the others together. Another run
    could draw other bounds, so the result has to be written before it is read twice.
    """
    return df.repartitionByRange(column).withColumn(out, F.spark_partition_id().cast("long"))


def with_ranges(df: DataFrame, column: str, out: str) -> DataFrame:
    """``in_ranges``, written."""
    return cut_lineage(in_ranges(df, column, out))


def global_rank(spark: SparkSession, df: DataFrame, order: list[str], out: str) -> DataFrame:
    """Number rows 0..n-1 in ``order`` (a unique ordering) without sorting the table in one task.

    Rows are range-partitioned and sorted within partitions; each partition's row count is
    collected (one number per partition) and turned into a starting offset.
    """
    n = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("_rank_part", F.spark_partition_id()).withColumn(
        "_rank_mono", F.monotonically_increasing_id()
    )
    ordered = cut_lineage(ordered)
    counts = sorted(ordered.groupBy("_rank_part").count().collect())
    offsets, running = [], 0
    for part, count in counts:
        offsets.append((int(part), running))
        running += int(count)
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_rank_part int, _rank_offset long")
    low_bits = F.col("_rank_mono").bitwiseAND(F.lit((1 << 33) - 1))
    return (
        ordered.join(F.broadcast(offset_df), on="_rank_part", how="inner")
        .withColumn(out, F.col("_rank_offset") + low_bits)
        .drop("_rank_part", "_rank_mono", "_rank_offset")
    )
