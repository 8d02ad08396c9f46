"""Find benchmark items inside documents.

A document is looked at through windows as long as the items. Windows and items get SimHash
fingerprints over five-word shingles; an index of the fingerprints' four blocks finds every item
within the radius of a window, and the exact similarity of their shingles decides.

A window without any shingle of an item cannot be similar to it, and one that starts before its
first common shingle only gains by moving up to it. So it suffices to look at windows that start
with a shingle of some item, at the length of that item.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.config import cut_lineage

SHINGLE_WORDS, LEAST_SIMILARITY = 5, 0.8
# At a similarity of 0.8 the fingerprints of a window and an item differ in 10 bits on average, and
# in at most 15 for 97 of 100 pairs; closer pairs differ less, and equal ones not at all.
RADIUS = 15
BLOCKS, BLOCK_BITS = 4, 16


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text in lower case."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def shingle_at(hashes: Column, i: Column, words: int = SHINGLE_WORDS) -> Column:
    """Hash of the shingle that starts at word ``i``; shorter at the end of a short text."""
    return F.xxhash64(*(F.get(hashes, i + k) for k in range(words)))


def shingles(hashes: Column) -> Column:
    """Hashes of all shingles, repeats included. A text of fewer words is one shingle."""
    last = F.greatest(F.size(hashes) - SHINGLE_WORDS, F.lit(0))
    return F.when(F.size(hashes) > 0, F.transform(F.sequence(F.lit(0), last), lambda i: shingle_at(hashes, i)))


def with_fingerprint(df: DataFrame, key: str) -> DataFrame:
    """Add ``print``, the SimHash of the array ``shingles``; rows are told apart by ``key``.

    A bit is set if over half of the hashes have it. Two counters of 32 bits share a sum, enough
    for as many shingles as an array can hold.
    """
    counters = (1 << 32) + 1
    votes = df.select(key, F.size("shingles").alias("n"), F.explode("shingles").alias("h"))
    sums = votes.groupBy(key, "n").agg(*(
        F.sum(F.shiftrightunsigned("h", k).bitwiseAND(F.lit(counters))).alias(f"sum{k}") for k in range(32)))
    value = F.lit(0).cast("long")
    for k in range(32):
        for part in (0, 32):
            count = F.shiftrightunsigned(f"sum{k}", part).bitwiseAND(F.lit(0xFFFFFFFF))
            bit = F.shiftleft((2 * count > F.col("n")).cast("long"), k + part)
            value = value.bitwiseOR(bit)
    return df.join(sums.select(key, value.alias("print")), key)


def block_of(print_: Column, block: int) -> Column:
    """One block of a fingerprint, with the block's number above its bits."""
    bits = F.shiftrightunsigned(print_, block * BLOCK_BITS).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1))
    return bits + F.lit(block << BLOCK_BITS)


def within_radius(windows: DataFrame, items: DataFrame) -> DataFrame:
    """All pairs ``content, item_key`` whose fingerprints differ in at most ``RADIUS`` bits.

    Of two such fingerprints, some block differs in at most ``RADIUS // BLOCKS`` bits. The items are
    entered under every value that close to each of their blocks, the windows look up their own.
    """
    near = range(RADIUS // BLOCKS + 1)
    flips = F.array(*(F.lit(sum(1 << i for i in bits)) for n in near for bits in combinations(range(BLOCK_BITS), n)))
    blocks = lambda of: F.explode(F.array(*(block_of(F.col(of), b) for b in range(BLOCKS))))
    index = (items.select("item_key", F.col("print").alias("item_print"), blocks("print").alias("own"))
             .select("item_key", "item_print", "own", F.explode(flips).alias("flip"))
             .select("item_key", "item_print", F.col("own").bitwiseXOR(F.col("flip").cast("long")).alias("block")))
    probes = windows.select("content", "print", blocks("print").alias("block"))
    close = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    return probes.join(index, "block").where(close).select("content", "item_key").distinct()


def similarities(pairs: DataFrame, windows: DataFrame, items: DataFrame) -> DataFrame:
    """Add the similarity of each pair: common shingles over all shingles, weighted by how often they occur."""
    def weights(df: DataFrame, key: str, name: str) -> DataFrame:
        return (df.select(key, F.size("shingles").alias(f"{name}_size"), F.explode("shingles").alias("h"))
                .groupBy(key, f"{name}_size", "h").agg(F.count("*").alias(name)))

    common = (pairs.join(weights(windows, "content", "here"), "content")
              .join(weights(items, "item_key", "there"), ["item_key", "h"])
              .groupBy("content", "item_key", "here_size", "there_size")
              .agg(F.sum(F.least("here", "there")).alias("common")))
    return common.select("content", "item_key", (
        F.col("common") / (F.col("here_size") + F.col("there_size") - F.col("common"))).alias("similarity"))


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def leaks_by_row(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``row_key, doc_id, item_id, first_word, similarity`` of every item found in a document."""
    # Items may share an id or have none, so they are told apart by their words as well.
    items = benchmark.select("item_id", word_hashes(F.col("text")).alias("hashes")).select(
        F.xxhash64("item_id", "hashes").alias("item_key"), "item_id", F.size("hashes").alias("words"),
        shingles(F.col("hashes")).alias("shingles")).where("words > 0")
    items = cut_lineage(with_fingerprint(items.dropDuplicates(["item_key"]), "item_key"))
    starts = items.select(F.explode("shingles").alias("h"), "words").distinct()
    # An item of fewer words than a shingle is met only by shingles of its own length.
    short = [r["words"] for r in items.where(F.col("words") < SHINGLE_WORDS).select("words").distinct().collect()]
    here = [shingle_at(F.col("hashes"), F.col("at"), words) for words in (SHINGLE_WORDS, *short)]
    texts = docs.select(row_key().alias("row_key"), "doc_id", word_hashes(F.col("text")).alias("hashes"))
    hits = (texts.select("row_key", "hashes", F.posexplode("hashes").alias("at", "word"))
            .select("row_key", "at", (F.explode(F.array(*here)) if short else here[0]).alias("h")).join(starts, "h")
            .groupBy("row_key").agg(F.collect_set(F.struct("at", "words")).alias("hits")))
    found = texts.join(hits, "row_key").select("row_key", "doc_id", "hashes", F.explode("hits").alias("hit"))
    windows = found.select("row_key", "doc_id", F.col("hit.at").alias("at"), shingles(
        F.slice("hashes", F.col("hit.at") + 1, F.col("hit.words"))).alias("shingles"))
    windows = cut_lineage(windows.withColumn("content", F.xxhash64("shingles")))
    distinct = cut_lineage(with_fingerprint(
        windows.groupBy("content").agg(F.any_value("shingles").alias("shingles")), "content"))
    leaked = similarities(within_radius(distinct, items), distinct, items).where(F.col("similarity") >= LEAST_SIMILARITY)
    leaked = leaked.join(items.select("item_key", "item_id"), "item_key")
    best = F.max(F.struct("similarity", (-F.col("at")).alias("before")))
    return (windows.select("row_key", "doc_id", "at", "content").join(leaked, "content")
            .groupBy("row_key", "doc_id", "item_key", "item_id").agg(best.alias("best"))
            .select("row_key", "doc_id", "item_id", (-F.col("best.before")).alias("first_word"), "best.similarity"))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id, item_id, first_word, similarity`` for each benchmark item a document holds.

    An item is held if some window of its length has a similarity of at least ``LEAST_SIMILARITY``;
    ``first_word`` is where the most similar window starts. Letter case and white space do not
    count. Null and empty texts hold nothing, and repeated rows are reported once. Items that share
    an id, or have none, are each looked for and reported. Other columns are ignored.
    """
    return leaks_by_row(docs, benchmark).drop("row_key")


def drop_leaked(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with their columns as they are."""
    leaked = leaks_by_row(docs, benchmark).select(F.col("row_key").alias("leaked")).distinct()
    rows = docs.select(F.struct("*").alias("doc"), row_key().alias("own_key"))
    return rows.join(leaked, F.col("own_key") == F.col("leaked"), "left_anti").select("doc.*")
