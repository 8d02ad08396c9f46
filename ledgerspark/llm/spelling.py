"""Group the spelling variants of a corpus: words that differ from a far more frequent one by one edit.

Every word looks for its neighbours by trying all replacements and deletions of one letter. Almost none of
the results are words, so they are first looked up in Bloom filters, one for each word length, which every
task has in memory. Only what passes is joined with the vocabulary, which removes the filters' errors.
Insertions need no trying: the longer word of such a pair finds the shorter one by a deletion.

Words hold only letters up to U+00FF. They are kept as one byte a letter, which sorts like code points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.config import cut_lineage

LETTERS = r"A-Za-zÀ-ÿ"
LEAST_LETTERS, LEAST_COUNT = 7, 2
# A word is a variant of a neighbour that is this many times as frequent.
RATIO = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CHARSET = "ISO-8859-1"

# Filters are made of 64-bit blocks, one for every two words. All filters that tasks hold at a time have
# at most so many blocks, 16 MB. Larger vocabularies are looked up in several passes.
WORDS_A_BLOCK, FILTER_BLOCKS = 2, 1 << 21
# Words of this length and longer ones share a filter.
LONGEST = 64
MARKS = 1 << 16
PROBES_AT_ONCE = 1 << 19


def block_marks() -> np.ndarray:
    """The bits that a word sets in its block: six of 64, chosen by 16 bits of its hash."""
    bits = np.random.default_rng(5).integers(0, 64, (6, MARKS), dtype=np.uint64)
    return np.bitwise_or.reduce(np.uint64(1) << bits, 0)


def letter_names(place: np.ndarray, letter: np.ndarray) -> np.ndarray:
    """A 64-bit number for a letter at a place. A word's hash combines them by exclusive or."""
    x = place.astype(np.uint64) * np.uint64(256) + letter + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x


class Filters:
    """Where each length's filter begins among the blocks that tasks hold, and how many blocks it has.

    A length with more words than fit is split into ``parts`` by hash; only ``part`` is held then.
    """

    def __init__(self, sizes: dict[int, tuple[int, int, int]]):
        self.at, start = {}, 0
        for length, (blocks, part, parts) in sizes.items():
            self.at[length] = (start, blocks, part, parts)
            start += blocks
        self.blocks = start

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
        """Block and choice of bits of each hash, and which ones belong to the part that is held (None: all)."""
        start, blocks, part, parts = self.at[min(length, LONGEST)]
        block = ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)) + np.uint64(start)
        held = None if parts == 1 else (hashes >> np.uint64(16)) % np.uint64(1 << 16) % np.uint64(parts) == part
        return block.astype(np.intp), (hashes & np.uint64(MARKS - 1)).astype(np.intp), held

    def has(self, hashes: np.ndarray, length: int, bits: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """Which hashes are among the words whose marks are set in ``bits``, with few errors."""
        block, choice, held = self.place(hashes, length)
        own = marks[choice]
        found = bits[block] & own == own
        return found if held is None else found & held


def passes(counts: dict[int, int]) -> list[Filters]:
    """Deal the filters of all lengths out to as few passes as hold them. ``counts``: words by length."""
    pieces = []
    for length, words in sorted(counts.items()):
        parts = -(-words // (WORDS_A_BLOCK * FILTER_BLOCKS))
        blocks = -(-words // (WORDS_A_BLOCK * parts))
        pieces += [(length, (blocks, part, parts)) for part in range(parts)]
    out: list[dict] = []
    free = 0
    for length, piece in pieces:
        if piece[0] > free or length in out[-1]:
            out.append({})
            free = FILTER_BLOCKS
        out[-1][length] = piece
        free -= piece[0]
    return [Filters(sizes) for sizes in out]


def by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Groups of equally long words: the length, their positions, and their letters as a matrix."""
    words = words.cast(pa.large_binary())
    offsets = np.frombuffer(words.buffers()[1], np.int64)[words.offset:words.offset + len(words) + 1]
    data, sizes = np.frombuffer(words.buffers()[2] or b"", np.uint8), np.diff(offsets)
    for length in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == length)
        # Few at a time if they are long.
        for some in np.array_split(rows, -(-len(rows) * length // PROBES_AT_ONCE)):
            yield length, some, data[offsets[some][:, None] + np.arange(length)]


def edits(letters: np.ndarray, alphabet: np.ndarray, filters: Filters, bits: np.ndarray, marks: np.ndarray,
          ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``letters`` and what one edit makes of them, where a filter has that."""
    n, length = letters.shape
    place = np.arange(length)
    names = letter_names(place, letters)
    whole = np.bitwise_xor.reduce(names, 1)
    if min(length, LONGEST) in filters.at:
        step = max(1, PROBES_AT_ONCE // (n * len(alphabet)))
        for start in range(0, length, step):
            at = place[start:start + step]
            new = letter_names(at[:, None], alphabet)
            hits = filters.has((whole[:, None] ^ names[:, at])[:, :, None] ^ new, length, bits, marks)
            hits &= letters[:, at, None] != alphabet
            row, i, letter = np.nonzero(hits)
            made = letters[row]
            made[np.arange(len(row)), at[i]] = alphabet[letter]
            yield row, made
    if length > 1 and min(length - 1, LONGEST) in filters.at:
        before = np.bitwise_xor.accumulate(names, 1) ^ names
        moved = letter_names(place[:-1], letters[:, 1:])
        after = np.zeros_like(names)
        after[:, :-1] = np.bitwise_xor.accumulate(moved[:, ::-1], 1)[:, ::-1]
        hits = filters.has(before ^ after, length - 1, bits, marks)
        # Of equal letters in a row, it makes no difference which one goes.
        hits[:, 1:] &= letters[:, 1:] != letters[:, :-1]
        row, gone = np.nonzero(hits)
        yield row, letters[row[:, None], place[:-1] + (place[:-1] >= gone[:, None])]


def packed(matrix: np.ndarray) -> pa.Array:
    """The rows of a byte matrix as a binary column."""
    n, width = matrix.shape
    offsets = np.arange(n + 1, dtype=np.int32) * np.int32(width)
    return pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(matrix))])


def word_counts(docs: DataFrame) -> DataFrame:
    """Words of all texts and how often they occur, ``code, n``, from ``LEAST_LETTERS`` and ``LEAST_COUNT`` on.

    Words are letters that stand together, with A-Z in lower case.
    """
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{LEAST_LETTERS},}}"), F.lit(0))).alias("run"))
    word = F.when(F.col("run").rlike("[A-Z]"), F.translate("run", UPPER, LOWER)).otherwise(F.col("run"))
    counted = runs.groupBy(word.alias("word")).agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= LEAST_COUNT).select(F.encode("word", CHARSET).alias("code"), "n")


def filled(vocabulary: DataFrame, filters: Filters) -> np.ndarray:
    """The blocks with the bits of all words set, at most ``FILTER_BLOCKS``."""
    marks = block_marks()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, _, letters in by_length(batch.column(0)):
                if min(length, LONGEST) in filters.at:
                    hashes = np.bitwise_xor.reduce(letter_names(np.arange(length), letters), 1)
                    block, choice, held = filters.place(hashes, length)
                    own = slice(None) if held is None else held
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(block[own]), pa.array(choice[own])], ["block", "choice"])

    rows = vocabulary.select("code").mapInArrow(place, "block long, choice long").toArrow()
    bits = np.zeros(filters.blocks, np.uint64)
    np.bitwise_or.at(bits, rows.column("block").to_numpy(), marks[rows.column("choice").to_numpy()])
    return bits


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of words that differ by one edit, in both directions: ``code, n, near, near_n``."""
    spark = vocabulary.sparkSession
    size = F.least(F.length("code"), F.lit(LONGEST))
    counts = {r["size"]: r["count"] for r in vocabulary.groupBy(size.alias("size")).count().collect()}
    letters = vocabulary.select(F.explode(F.array_distinct(F.split(F.decode("code", CHARSET), "")))).distinct().collect()
    alphabet = np.array(sorted(ord(r[0]) for r in letters if r[0]), np.uint8)
    candidates = None
    for filters in passes(counts):
        shared = spark.sparkContext.broadcast((filled(vocabulary, filters), block_marks()))

        def probe(batches: Iterator[pa.RecordBatch], filters=filters, shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for length, rows, letters in by_length(batch.column(0)):
                    for row, made in edits(letters, alphabet, filters, *shared.value):
                        if len(row):
                            yield pa.RecordBatch.from_arrays(
                                [packed(letters[row]), batch.column(1).take(pa.array(rows[row])), packed(made)], ["code", "n", "near"])

        lengths = {x for size in filters.at for x in (size, min(size + 1, LONGEST))}
        found = cut_lineage(vocabulary.where(size.isin(*lengths)).mapInArrow(probe, "code binary, n long, near binary"))
        candidates = found if candidates is None else candidates.unionByName(found)
    if candidates is None:
        return vocabulary.select("code", "n", F.col("code").alias("near"), F.col("n").alias("near_n")).limit(0)
    pairs = candidates.join(vocabulary.select(F.col("code").alias("near"), F.col("n").alias("near_n")), "near")
    # A deletion is found from the longer word only.
    both = F.array(F.struct("code", "n", "near", "near_n"), F.when(F.length("near") < F.length("code"), F.struct(
        F.col("near").alias("code"), F.col("near_n").alias("n"), F.col("code").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(F.explode(F.array_compact(both)).alias("pair")).select("pair.*")


def follow(forms: DataFrame) -> DataFrame:
    """``code, root`` for links ``code, form``: where following them ends. Every round doubles the steps."""
    links, before = cut_lineage(forms.select("code", F.col("form").alias("root"))), None
    while True:
        state = links.agg(F.sum(F.xxhash64("code", "root").cast("decimal(38,0)"))).first()[0]
        if state == before:
            return links
        before = state
        further = links.select(F.col("code").alias("root"), F.col("root").alias("next"))
        links = cut_lineage(links.join(further, "root", "left").select("code", F.coalesce("next", "root").alias("root")))


def group_spellings(docs: DataFrame) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for every frequent enough word of the texts.

    ``n_near`` counts the words one edit away. ``form`` is the most frequent of them, of equally frequent ones the
    first in code-point order, if it is ``RATIO`` times as frequent as the word; else null. ``root`` is where forms
    lead to from the word on. Null and empty texts have no words, repeated rows count again, other columns are
    ignored, an empty table has no words, and a word may be as long as a text.
    """
    vocabulary = cut_lineage(word_counts(docs))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(vocabulary).groupBy("code").agg(F.count("*").alias("n_near"), best.alias("best"))
    judged = vocabulary.join(near, "code", "left")
    chosen = -F.col("best.order") >= F.col("n") * RATIO
    judged = cut_lineage(judged.select(
        "code", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(chosen, F.col("best.form")).alias("form"), F.when(chosen, -F.col("best.order")).alias("form_n")))
    roots = follow(judged.where("form is not null"))
    text = lambda column: F.decode(column, CHARSET)
    return judged.join(roots, "code", "left").select(
        text(F.col("code")).alias("word"), text(F.col("form")).alias("form"),
        text(F.coalesce("root", "code")).alias("root"), "n", "n_near", "form_n")
