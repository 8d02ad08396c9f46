"""Remove long strings that occur more than once anywhere in a corpus, whatever lines or words they cut.

Every string of ``LENGTH`` bytes is placed by bucket-pointer refinement. Strings start in buckets by
their first bytes; a bucket is refined by the buckets that its members find at a later offset, and the
refined buckets serve again as pointers in the next round, which doubles the length they tell apart.
Buckets are named by their content instead of their rank, so a pointer can be followed wherever the text
is, and only the names have to meet.

Names of all strings would be many times the size of the corpus. So neighbouring strings that contain
the same least bucket of ``GRAM`` bytes form a stretch. Equal strings have equal least buckets, so a
string can only occur again in a stretch with the same one. Most stretches are alone with theirs and are
done; others equal a whole stretch elsewhere. Only what is left has its strings compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.config import cut_lineage
from ledgerspark.llm.batches import blocks, map_texts

LENGTH, GRAM = 200, 32
# Texts are handled together up to this many bytes, which stay in a processor's cache.
TOGETHER = 1 << 17
# Stretches with the same least bucket are compared in one task up to this many.
CROWD = 4096

BYTE_NAMES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
MIX, STIR, HALF = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(32)


def refined(bucket: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Names of the buckets that hold what is in ``bucket`` and points to ``later``."""
    name = bucket * MIX
    name += later
    name ^= name >> HALF
    name *= STIR
    return name


def bucket_names(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the strings of ``GRAM`` and of ``LENGTH`` bytes at every offset of ``raw``."""
    names, width, grams = BYTE_NAMES[np.frombuffer(raw, np.uint8)], 1, None
    while width < LENGTH:
        step = min(width, LENGTH - width)
        names = refined(names[:-step], names[step:])
        width += step
        if width == GRAM:
            grams = names
    return grams, names


def least_buckets(grams: np.ndarray) -> np.ndarray:
    """For every string of ``LENGTH`` bytes, the least of the ``GRAM``-byte buckets in it."""
    width, most = 1, LENGTH - GRAM + 1
    while width < most:
        step = min(width, most - width)
        grams = np.minimum(grams[:-step], grams[step:])
        width += step
    return grams


def runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, marked, False]))
    return edges[::2], edges[1::2]


def together(texts: list[bytes]) -> Iterator[slice]:
    return blocks(texts, TOGETHER)


def stretches(texts: list[bytes]) -> list[list[np.ndarray]]:
    """Per text: the least bucket, the name and the start of each stretch, and runs of strings found twice in it.

    The stretches of a text follow each other without gaps; the last one ends with the last string.
    """
    nothing = np.zeros(0, np.int64)
    found = [[nothing] * len(texts) for _ in range(5)]
    for part in together(texts):
        sizes = np.array([len(t) for t in texts[part]])
        ends = np.cumsum(sizes)
        starts = ends - sizes
        own = np.flatnonzero(sizes >= LENGTH)
        if not len(own):
            continue
        grams, names = bucket_names(b"".join(texts[part]))
        least = least_buckets(grams)
        inside = np.zeros(len(names) + 1, np.int8)
        np.add.at(inside, starts[own], 1)
        np.add.at(inside, ends[own] - LENGTH + 1, -1)
        inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
        first = np.r_[True, least[1:] != least[:-1]]
        first[starts[own]] = True
        first = np.flatnonzero(first & inside)
        # A stretch is named by its first and last string, so these must touch.
        text_of = np.searchsorted(ends, first, side="right")
        size = np.minimum(np.r_[first[1:], len(names)], ends[text_of] - LENGTH + 1) - first
        if (size > LENGTH).any():
            pieces = -(-size // LENGTH)
            within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            size = np.minimum(np.repeat(size, pieces) - within * LENGTH, LENGTH)
            first, text_of = np.repeat(first, pieces) + within * LENGTH, np.repeat(text_of, pieces)
        columns = (least[first].view(np.int64), refined(names[first], names[first + size - 1]).view(np.int64),
                   first - starts[text_of])
        cuts = np.searchsorted(text_of, np.arange(1, len(sizes)))
        for k, column in enumerate(columns):
            found[k][part] = np.split(column, cuts)
        ordered = np.sort(names)
        if (ordered[1:] == ordered[:-1]).any():
            for i in own:
                twice = repeated(names[starts[i]:ends[i] - LENGTH + 1])
                if twice.any():
                    found[3][part.start + i], found[4][part.start + i] = runs(twice)
    return found


def repeated(names: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.sort(names)
    return np.isin(names, order[1:][order[1:] == order[:-1]])


def contexts_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the listed stretches out of each text: rows of ``key, text, reads`` become one row a stretch."""
    for batch in batches:
        for i in range(batch.num_rows):
            raw, reads = (batch.column("text")[i].as_py() or "").encode(), batch.column("reads")[i].as_py()
            if reads:
                yield pa.RecordBatch.from_pylist([
                    {"key": batch.column("key")[i].as_py(), "start": r["start"], "gram": r["gram"], "alone": r["alone"],
                     "crowded": r["crowded"], "bytes": raw[r["start"]:r["end"] + LENGTH - 1]} for r in reads],
                    schema=CONTEXT)


KEY = pa.struct([("a", pa.int64()), ("b", pa.int64())])
CONTEXT = pa.schema([("key", KEY), ("start", pa.int32()), ("gram", pa.int64()), ("alone", pa.bool_()),
                     ("crowded", pa.bool_()), ("bytes", pa.binary())])
CONTEXT_DDL = "key struct<a: long, b: long>, start int, gram long, alone boolean, crowded boolean, bytes binary"
RANGE = pa.schema([("key", KEY), ("start", pa.int32()), ("end", pa.int32())])
RANGE_DDL = "key struct<a: long, b: long>, start int, end int"


def names_in(contexts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of all strings in the contexts, the context of each, and its offset there."""
    raws = contexts.column("bytes").to_pylist()
    names, owner, offset = [], [], []
    for part in together(raws):
        sizes = np.array([len(r) for r in raws[part]])
        each = bucket_names(b"".join(raws[part]))[1]
        counts = sizes - LENGTH + 1
        at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        names.append(each[np.repeat(np.cumsum(sizes) - sizes, counts) + at])
        owner.append(np.repeat(np.arange(part.start, part.stop), counts))
        offset.append(at)
    return np.concatenate(names), np.concatenate(owner), np.concatenate(offset)


def compare_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ranges of the lone stretches that hold strings found again. Rows come sorted by ``gram``."""
    def ranges(contexts: pa.Table) -> Iterator[pa.RecordBatch]:
        if not len(contexts):
            return
        names, owner, offset = names_in(contexts)
        # Runs must not pass from one context to the next, so each gets a false value at its end.
        marked = np.zeros(len(names) + len(contexts), bool)
        marked[np.arange(len(names)) + owner] = repeated(names) & contexts.column("alone").to_numpy()[owner]
        first, end = runs(marked)
        place = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) + np.arange(len(contexts))
        of = np.searchsorted(place, first, side="right") - 1
        starts = contexts.column("start").to_numpy()[of] + first - place[of]
        yield pa.RecordBatch.from_arrays([
            contexts.column("key").combine_chunks().take(pa.array(of)), pa.array(starts, pa.int32()),
            pa.array(starts + (end - first) + LENGTH - 1, pa.int32())], schema=RANGE)

    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([waiting, table]) if waiting is not None else table
        # The last group may go on in the next batch.
        gram = table.column("gram").to_numpy()
        whole = int(np.searchsorted(gram, gram[-1])) if len(gram) else 0
        waiting = table.slice(whole)
        yield from ranges(table.slice(0, whole))
    if waiting is not None:
        yield from ranges(waiting)


def spread_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row ``gram, name, key, start`` for each string of the contexts; the key only if the stretch is alone."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            contexts = pa.Table.from_batches([batch.slice(at, 1000)])
            names, owner, offset = names_in(contexts)
            columns = [contexts.column(c).combine_chunks().take(pa.array(owner)) for c in ("gram", "alone", "key")]
            start = contexts.column("start").to_numpy()[owner] + offset
            yield pa.RecordBatch.from_arrays(
                [columns[0], pa.array(names.view(np.int64)), columns[1], columns[2], pa.array(start, pa.int32())],
                ["gram", "name", "alone", "key", "start"])


def text_key(text: Column) -> Column:
    """Two hashes of a text; equal texts share them, and so all that is found out about them."""
    whole = F.coalesce(text, F.lit(""))
    return F.struct(F.xxhash64(whole).alias("a"), F.xxhash64(F.lit(1), whole).alias("b"))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Return ``key, ranges``: byte ranges of each text that are covered by repeated strings, unordered."""
    schema = "grams array<long>, names array<long>, starts array<int>, twice_from array<int>, twice_to array<int>"
    listed = cut_lineage(map_texts(
        docs.select(text_key(F.col("text")).alias("key"), F.octet_length("text").alias("n_bytes"), "text"), schema,
        lambda: lambda texts: stretches([t.encode() for t in texts])))
    ends = F.concat(F.slice("starts", F.lit(2), F.size("starts")), F.array(F.col("n_bytes") - LENGTH + 1))
    every = listed.where(F.size("starts") > 0).select(
        "key", F.explode(F.arrays_zip("grams", "names", "starts", ends.alias("ends"))).alias("s")).select(
        "key", F.col("s.grams").alias("gram"), F.col("s.names").alias("name"), F.col("s.starts").alias("start"),
        F.col("s.ends").alias("end"))
    met = every.groupBy("gram").agg(F.count("*").alias("n"), F.min("name").alias("low"), F.max("name").alias("high"))
    shared = cut_lineage(every.join(met.where("n > 1").select("gram", (F.col("low") == F.col("high")).alias("equal")), "gram"))

    # Stretches with the same least bucket that differ: of each, one is read.
    mixed = shared.where(~F.col("equal"))
    different = cut_lineage(mixed.groupBy("gram", "name").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "start", "end")).alias("first")))
    crowds = different.groupBy("gram").count().where(F.col("count") > CROWD).select("gram", F.lit(True).alias("crowd"))
    reads = different.join(crowds, "gram", "left").groupBy("first.key").agg(F.collect_list(F.struct(
        "first.start", "first.end", "gram", (F.col("n") == 1).alias("alone"),
        F.coalesce("crowd", F.lit(False)).alias("crowded"))).alias("reads"))
    texts = docs.select(text_key(F.col("text")).alias("key"), "text")
    contexts = cut_lineage(texts.join(reads, "key").select("key", "text", "reads")
                           .mapInArrow(contexts_of, CONTEXT_DDL).dropDuplicates(["key", "start"]))
    compared = (contexts.where(~F.col("crowded")).repartition("gram").sortWithinPartitions("gram")
                .mapInArrow(compare_contexts, RANGE_DDL))
    # Crowds are not brought together; their strings meet by name.
    spread = contexts.where("crowded").mapInArrow(
        spread_names, "gram long, name long, alone boolean, key struct<a: long, b: long>, start int")
    again = spread.groupBy("gram", "name").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    in_crowds = spread.where("alone").join(again, ["gram", "name"], "left_semi").select(
        "key", "start", (F.col("start") + LENGTH).alias("end"))

    whole = shared.where("equal").select("key", "start", "end").unionByName(
        mixed.join(different.where("n > 1").select("gram", "name"), ["gram", "name"], "left_semi").select("key", "start", "end"))
    own = listed.where(F.size("twice_from") > 0).select(
        "key", F.explode(F.arrays_zip("twice_from", "twice_to")).alias("s")).select(
        "key", F.col("s.twice_from").alias("start"), F.col("s.twice_to").alias("end"))
    strings = whole.unionByName(own).select("key", "start", (F.col("end") + LENGTH - 1).alias("end"))
    ranges = strings.unionByName(compared).unionByName(in_crowds).distinct()
    return ranges.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def cut_ranges(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[int, int, bytes]:
    """How many bytes lie in the ranges, in how many runs, and the text without them."""
    depth = np.zeros(len(raw) + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    gone = np.cumsum(depth[:-1]) > 0
    return int(gone.sum()), len(runs(gone)[0]), np.frombuffer(raw, np.uint8)[~gone].tobytes()


def find_repeated_strings(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row of ``docs``.

    Each byte goes that lies in a string of ``LENGTH`` bytes which also starts elsewhere, in the same
    document or another one; no occurrence stays, so ties need no rule. ``n_spans`` counts the runs of removed
    bytes. A null text counts as empty. Repeated rows hold each other's strings, so long ones are emptied, as
    are other exact copies. Rows without an id are treated like others, extra columns are ignored, an empty
    table gives an empty one, and very long texts take time in proportion to their length.
    """
    ranges = repeated_ranges(docs)
    joined = docs.select("doc_id", text_key(F.col("text")).alias("key"), "text").join(ranges, "key", "left").select(
        "doc_id", F.col("ranges.start").alias("starts"), F.col("ranges.end").alias("ends"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for starts, ends, text in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
                raw, gone, spans = (text.as_py() or "").encode(), 0, 0
                size = len(raw)
                if starts.is_valid:
                    gone, spans, raw = cut_ranges(raw, starts.values.to_numpy(), ends.values.to_numpy())
                rows.append((size, gone, spans, hashlib.sha256(raw).hexdigest()))
            columns = [pa.array(c) for c in zip(*rows, strict=True)] if rows else [pa.array([], pa.int64())] * 3 + [pa.array([], pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
