"""Audit how the filters of a corpus interact: what each removes in every order they could run in.

What a filter removes depends only on which filters ran before it, not on their order. So for every filter
and every set of earlier ones, the documents it removes are a difference of id lists: those that fail it,
without those that failed before. The lists are kept per part of the corpus and range of ids, sorted, and
merged by galloping: each list is searched for the places of the other's ids instead of being read through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.config import cut_lineage
from ledgerspark.llm.batches import map_texts

FILTERS = "ABCDE"
FEWEST_WORDS, LEAST_DISTINCT, MOST_UPPER = 50, 65, 5
MARKS = re.compile(r"[#$%&*|]")
CAPITALS = bytes(range(65, 91))


def failed_by_text(texts: list[str]) -> list[list[bool]]:
    """For filters A to D, which texts fail them.

    A: fewer than 50 words. B: fewer than 65 % of the words are distinct. C: over 5 % of the characters are
    A-Z. D: holds one of ``#$%&*|``. Words are stretches without ASCII white space.
    """
    fails: list[list[bool]] = [[], [], [], []]
    for text in texts:
        raw = text.encode()
        words = raw.split()
        upper = len(raw) - len(raw.translate(None, CAPITALS))
        for column, failed in zip(fails, (
            len(words) < FEWEST_WORDS, 100 * len(set(words)) < LEAST_DISTINCT * len(words),
            100 * upper > MOST_UPPER * len(text), MARKS.search(text) is not None), strict=True):
            column.append(failed)
    return fails


def failed_filters(docs: DataFrame) -> DataFrame:
    """``doc_id, source, A, B, C, D, E`` for every row; E: an equal text has a smaller id.

    A null text counts as empty. Of equal texts, rows without an id fail E if any row has one.
    """
    judged = cut_lineage(map_texts(
        docs.select("doc_id", "source", F.xxhash64(F.coalesce("text", F.lit(""))).alias("hash"),
                    F.xxhash64(F.lit(1), F.coalesce("text", F.lit(""))).alias("other_hash"), "text"),
        ", ".join(f"{f} boolean" for f in FILTERS[:4]), lambda: failed_by_text))
    copied = judged.groupBy("hash", "other_hash").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    is_copy = F.coalesce(F.col("doc_id") > F.col("first"), F.col("doc_id").isNull() & F.col("first").isNotNull())
    return judged.join(copied, ["hash", "other_hash"], "left").select("doc_id", "source", *FILTERS[:4], is_copy.alias("E"))


def union(lists: list[np.ndarray]) -> np.ndarray:
    """All ids of sorted lists, the shorter ones merged into the longest."""
    lists = sorted(lists, key=len)
    merged = lists.pop() if lists else np.zeros(0, np.int64)
    for ids in reversed(lists):
        new = minus(ids, merged)
        merged = np.insert(merged, np.searchsorted(merged, new), new)
    return merged


def minus(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The ids that are not among ``others``; both are sorted."""
    if not len(others):
        return ids
    place = np.searchsorted(others, ids)
    return ids[others[np.minimum(place, len(others) - 1)] != ids]


COUNTS = ("documents", "failing", "earlier_union", "removed", "good", "toxic")


def list_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each part in a batch, the sizes of all differences. Rows come sorted by part and id."""
    for batch in batches:
        if not batch.num_rows:
            continue
        part = batch.column("part").dictionary_encode()
        codes = part.indices.to_numpy()
        flags = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in (*FILTERS, "is_good", "is_toxic")}
        edges = np.r_[0, np.flatnonzero(np.diff(codes)) + 1, len(codes)]
        rows = []
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            # Ids are replaced by their rank in the range, which tells repeated ids apart.
            posted = {name: np.flatnonzero(flag[start:end]) for name, flag in flags.items()}
            for earlier in range(1 << len(FILTERS)):
                before = union([posted[f] for i, f in enumerate(FILTERS) if earlier >> i & 1])
                for i, f in enumerate(FILTERS):
                    if not earlier >> i & 1:
                        removed = minus(posted[f], before)
                        lost = [len(removed) - len(minus(removed, posted[kind])) for kind in ("is_good", "is_toxic")]
                        rows.append((part.dictionary[codes[start]].as_py(), f, earlier, int(end - start), len(posted[f]),
                                     len(before), len(removed), *lost))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["part", "filter", "earlier", *COUNTS])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each value of ``source``, order of the filters, and step in it.

    The columns are ``part`` (the source, null as the empty string), ``filter_order``, ``step``, and numbers of
    documents: ``kept`` after the step, ``removed`` by it, ``redundant`` (they fail the filter but went earlier),
    ``unique_fails`` (they fail this filter only), ``good_lost`` and ``toxic_lost`` (removed, and labelled quality or
    toxic 1), and ``shapley``, what the filter removes summed over all orders. Filters are explained at
    ``failed_by_text`` and ``failed_filters``. Repeated rows count each; a document with several labels has each of
    them. Extra columns are ignored, and an empty table has no parts.
    """
    marked = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("is_good"), F.max(F.col("toxic") == 1).alias("is_toxic"))
    known = failed_filters(docs).join(marked, "doc_id", "left").select(
        F.coalesce("source", F.lit("")).alias("part"), "doc_id", *FILTERS,
        *(F.coalesce(c, F.lit(False)).alias(c) for c in ("is_good", "is_toxic")))
    ordered = known.repartitionByRange("part", "doc_id").sortWithinPartitions("part", "doc_id")
    sizes = ordered.mapInArrow(list_sizes, "part string, filter string, earlier long, " + ", ".join(f"{c} long" for c in COUNTS))
    sizes = cut_lineage(sizes.groupBy("part", "filter", "earlier").agg(*(F.sum(c).alias(c) for c in COUNTS)))

    # In so many orders, exactly these filters come before the given one.
    others = len(FILTERS) - 1
    orders = F.element_at(F.array(*(F.lit(factorial(k) * factorial(others - k)) for k in range(others + 1))),
                          F.bit_count("earlier") + 1)
    every = (1 << len(FILTERS)) - 1
    bit = F.expr(f"shiftleft(1L, instr('{FILTERS}', filter) - 1)")
    per_filter = sizes.groupBy("part", "filter").agg(
        F.sum(F.col("removed") * orders).alias("shapley"),
        F.sum(F.when(F.col("earlier") + bit == every, F.col("removed")).otherwise(0)).alias("unique_fails"))
    spark = docs.sparkSession
    steps = spark.createDataFrame([
        ("".join(order), k + 1, f, sum(1 << FILTERS.index(g) for g in order[:k]))
        for order in permutations(FILTERS) for k, f in enumerate(order)],
        "filter_order string, step int, filter string, earlier long")
    return sizes.join(steps, ["filter", "earlier"]).join(per_filter, ["part", "filter"]).select(
        "part", "filter_order", "step", (F.col("documents") - F.col("earlier_union") - F.col("removed")).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"), "shapley")
