"""Group documents whose SimHash fingerprints differ in few bits.

Fingerprints that may be close meet at anchors. The anchors are the words of a covering code: every
fingerprint has one of them close by, its home. A fingerprint is sent to each anchor that lies
within the code's covering radius plus the bits still allowed, so any close pair shares the home of
either one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.config import cut_lineage
from ledgerspark.llm.batches import map_texts
from ledgerspark.llm.components import connected_components

SHINGLE_WORDS, MAX_DISTANCE, SEED = 4, 4, 42
# The 64 bits are looked at in three views of 21 bits (the last bit is left out): of up to four
# differing bits, at most one falls into some view. In a view, the first 15 bits are covered by the
# Hamming code of that length, whose radius is 1; the other six belong to the anchor as they are.
VIEWS, VIEW_BITS, CODE_BITS = 3, 21, 15
# Larger anchors are dealt out in squares of this side.
SIDE = 4096
PAIRS_AT_ONCE = 1 << 22


def fingerprints(shingle_words: int = SHINGLE_WORDS):
    """A function from texts to fingerprints, as signed 64-bit numbers.

    Words are stretches without ASCII white space, with A-Z in lower case. Each shingle, repeats
    included, votes with the bits of its hash; a text with fewer words is one shingle.
    """
    def of(text: str) -> int:
        words = text.encode().lower().split()
        if not words:
            return 0
        joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
        starts = np.r_[0, ends[:-1]]
        width = min(shingle_words, len(words))
        spans = zip(starts[:len(words) - width + 1].tolist(), (ends[width - 1:] - 1).tolist(), strict=True)
        hashes = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in spans])
        rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
        ones = sum(np.unpackbits(rows[i:i + (1 << 16)], axis=1).sum(0, dtype=np.int64)
                   for i in range(0, len(rows), 1 << 16))
        return int.from_bytes(np.packbits(2 * ones > len(rows)).tobytes(), "big", signed=True)

    return lambda texts: [[of(t) for t in texts]]


def home_flips(syndrome: int) -> int:
    """The bits that turn a word with this syndrome into the nearest word of the code."""
    return 1 << (syndrome - 1) if syndrome else 0


def anchor_flips(syndrome: int) -> list[int]:
    """The bits that turn a word into each anchor it is sent to; its home comes first.

    These are the homes of the word itself and of all words that differ from it in one bit of the
    view. Flipping bit ``i`` of the coded part changes the syndrome by ``i + 1``.
    """
    coded = [(1 << i) ^ home_flips(syndrome ^ (i + 1)) for i in range(CODE_BITS)]
    free = [home_flips(syndrome) ^ (1 << i) for i in range(CODE_BITS, VIEW_BITS)]
    return list(dict.fromkeys([home_flips(syndrome), *coded, *free]))


def with_anchors(prints: DataFrame) -> DataFrame:
    """One row ``anchor, home, fingerprint`` for each anchor a fingerprint is sent to."""
    flips = F.array(*(F.array(*map(F.lit, anchor_flips(s))) for s in range(CODE_BITS + 1)))

    def anchors_in(view: int):
        bits = F.shiftrightunsigned("fingerprint", view * VIEW_BITS).bitwiseAND(F.lit((1 << VIEW_BITS) - 1))
        syndrome = F.lit(0)
        for k in range(CODE_BITS.bit_length()):
            checked = sum(1 << i for i in range(CODE_BITS) if (i + 1) >> k & 1)
            syndrome = syndrome + F.bit_count(bits.bitwiseAND(F.lit(checked))) % 2 * (1 << k)
        return F.transform(F.element_at(flips, syndrome + 1), lambda flip, i: F.struct(
            (bits.bitwiseXOR(flip.cast("long")) + F.lit(view << VIEW_BITS)).alias("anchor"), (i == 0).alias("home")))

    views = [anchors_in(view) for view in range(VIEWS)]
    sent = prints.select("fingerprint", F.explode(F.concat(*views)).alias("to"))
    return sent.select("to.anchor", "to.home", "fingerprint")


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from nodes to the smallest node they reach over the links ``a, b``."""
    nodes, ends = np.unique(np.r_[a, b], return_inverse=True)
    a, b, low = ends[:len(a)], ends[len(a):], np.arange(len(nodes))
    while True:
        least = np.minimum(low[a], low[b])
        new = low.copy()
        for end in (a, b, low[a], low[b]):
            np.minimum.at(new, end, least)
        new = new[new]
        if (new == low).all():
            away = np.flatnonzero(low != np.arange(len(nodes)))
            return nodes[away], nodes[low[away]]
        low = new


def close_links(cells: np.ndarray, homes: np.ndarray, prints: np.ndarray, max_distance: int):
    """Compare the homes of each cell with its other members, and yield links that join the close ones.

    The three arrays have a row per member, sorted by cell with the homes first.
    """
    first = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    size = np.diff(np.r_[first, len(cells)])
    home = np.flatnonzero(homes)
    cell_of = np.searchsorted(first, home, side="right") - 1
    after = home + 1
    others = first[cell_of] + size[cell_of] - after
    ends = np.cumsum(others)
    start = 0
    while start < len(home):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PAIRS_AT_ONCE)))
        n = others[start:stop]
        left = np.repeat(home[start:stop], n)
        right = np.repeat(after[start:stop] - np.r_[0, np.cumsum(n)[:-1]], n) + np.arange(n.sum())
        a, b = prints[left], prints[right]
        near = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (a != b)
        if near.any():
            yield spanning_links(a[near], b[near])
        start = stop


def fingerprint_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``max_distance`` bits into components.

    ``prints`` has distinct fingerprints. An anchor with many of them is dealt out: its homes and
    its members are split into parts, and each pair of parts is compared by itself.
    """
    if max_distance // VIEWS > 1:
        raise ValueError(f"the anchors find pairs of up to {2 * VIEWS - 1} differing bits")
    sent = with_anchors(prints)
    crowded = cut_lineage(sent.groupBy("anchor").count().where(F.col("count") > SIDE)
                          .select("anchor", F.ceil(F.col("count") / SIDE).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    every = F.sequence(F.lit(0), parts - 1)
    # As a home, a fingerprint meets all parts of the members; as a member, all parts of the homes.
    as_home = F.transform(every, lambda other: F.struct(part.alias("row"), other.alias("column"), F.lit(True).alias("home")))
    as_member = F.transform(every, lambda other: F.struct(other.alias("row"), part.alias("column"), F.lit(False).alias("home")))
    roles = F.when(~F.col("home"), as_member).when(parts == 1, as_home).otherwise(F.concat(as_home, as_member))
    dealt = sent.join(crowded, "anchor", "left").select("anchor", "fingerprint", F.explode(roles).alias("as"))
    cells = dealt.select(F.xxhash64("anchor", "as.row", "as.column").alias("cell"), "as.home", "fingerprint")

    def compare(batches):
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([waiting, table]) if waiting is not None else table
            # The last cell may go on in the next batch.
            cell = table.column(0).to_numpy()
            whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0
            waiting = table.slice(whole)
            yield from links(table.slice(0, whole))
        if waiting is not None:
            yield from links(waiting)

    def links(table):
        if len(table):
            cell, home, print_ = (c.to_numpy() for c in table.columns)
            for a, b in close_links(cell, home, print_, max_distance):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    ordered = cells.repartition("cell").sortWithinPartitions("cell", F.desc("home"))
    return ordered.mapInArrow(compare, "a long, b long")


def rows_with_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """The rows of ``docs`` with ``fingerprint``, ``root`` and ``component_id`` instead of the text, their last column.

    ``root`` is one fingerprint of the group and tells groups apart, also those without an id.
    """
    printed = cut_lineage(map_texts(docs, "fingerprint long", lambda: fingerprints(shingle_words)))
    distinct = cut_lineage(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")))
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), max_distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("smallest").alias("component_id")), "root")
    return printed.join(named.select("fingerprint", "root", "component_id"), "fingerprint")


def similar_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Fingerprints within ``max_distance`` bits are linked; ``component_id`` is the smallest id that
    links lead to, from the document itself on. Texts without words, null ones included, have
    fingerprint 0. A component without any id has a null ``component_id``. Fingerprints are
    written as 16 hexadecimal digits. Other columns are ignored.
    """
    return rows_with_groups(docs.select("doc_id", "text"), shingle_words, max_distance).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row of each group of ``docs``: the one with the smallest id.

    Of several with that id, a hash of the whole row decides. A row without an id stays only if no
    row of its group has one.
    """
    # Hashes skip nulls, so where they are is hashed as well.
    row_hash = F.xxhash64(*(F.col(name) for name in docs.columns), *(F.col(name).isNull() for name in docs.columns))
    grouped = rows_with_groups(docs.select("doc_id", row_hash.alias("row_hash"), "text"), shingle_words, max_distance)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_hash"))
    kept = grouped.groupBy("root").agg(first.alias("first")).select(
        F.col("first.doc_id").alias("kept_id"), F.col("first.row_hash").alias("kept_hash"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("own_id"), row_hash.alias("own_hash"))
    # Rows meet by their hash alone, so that repeated ones are together already when one of them is chosen.
    same_id = F.coalesce(F.col("own_id") == F.col("kept_id"), F.col("own_id").isNull() & F.col("kept_id").isNull())
    return (rows.join(kept, (F.col("own_hash") == F.col("kept_hash")) & same_id, "left_semi")
            .dropDuplicates(["own_hash", "own_id"]).select("doc.*"))
