"""Remove passages of lines that other documents already hold.

Rolling hashes over the hashes of neighbouring lines choose boundaries in each text. They depend on
nothing further away than the next line, so a passage gets the same boundaries wherever it stands.
The chunk around a boundary is two lines on each side of it. Where a boundary occurs in more than one
place, its chunk is compared with the one at the first place, byte by byte from the boundary outwards.
Lines found equal go, if they and the equal lines next to them make up a passage; a short line on its
own stays. Blank lines belong to the line above them and do not count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters of a passage: two full lines of a page. A line as long as that is a chunk of its own.
PASSAGE = 160


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def split_lines(text: Column) -> Column:
    """Cut a text into lines, each with the blank lines after it; they join by line ends to the text again."""
    return F.split(text, r"\n(?=[^\S\n]*\S)", -1)


def marked_lines(text: Column) -> Column:
    """The lines of a text: ``full`` with the blank lines after it, ``line``, its ``hash``, whether it is ``long``."""
    lines = F.transform(split_lines(text), lambda full: F.struct(
        full.alias("full"), F.substring_index(full, "\n", 1).alias("line")))
    return F.transform(lines, lambda row: F.struct(
        row["full"].alias("full"), row["line"].alias("line"), F.xxhash64(row["line"]).alias("hash"),
        (F.length(row["line"]) >= PASSAGE).alias("long")))


def rolling_hash(rows: Column, i: Column) -> Column:
    """Hash of line ``i`` and the next one; null after the last line and between two long ones."""
    here, after = F.get(rows, i), F.get(rows, i + 1)
    return F.when(~(here["long"] & after["long"]), F.xxhash64(here["hash"], after["hash"]))


def chunk_hashes(text: Column) -> Column:
    """Array of ``at, hash``: every long line, and every boundary by the line before it.

    Of two neighbouring places the one with the smaller rolling hash is a boundary, so three lines
    always have one between them. So have two lines that make up a passage.
    """
    def found(rows: Column) -> Column:
        return once(F.transform(rows, lambda row, i: rolling_hash(rows, i)), lambda rolled: F.flatten(F.transform(
            rows, lambda row, i: F.array(
                F.struct(i.alias("at"), F.when(row["long"] & (F.trim(row["line"]) != ""), row["hash"]).alias("hash")),
                F.struct(i.alias("at"), F.when(is_boundary(rows, rolled, i), F.get(rolled, i)).alias("hash"))))))

    def is_boundary(rows: Column, rolled: Column, i: Column) -> Column:
        smaller = lambda j: F.coalesce(F.get(rolled, i) <= F.get(rolled, j), F.lit(True))
        both = F.length(F.get(rows, i)["line"]) + 1 + F.length(F.get(rows, i + 1)["line"])
        return smaller(i - 1) | smaller(i + 1) | (both >= PASSAGE)

    return F.filter(once(marked_lines(text), found), lambda f: f["hash"].isNotNull())


def name(rows: Column, i: Column) -> Column:
    """What line ``i`` is compared by beside a boundary: a long line is compared as a whole elsewhere, here by its hash."""
    row = F.get(rows, i)
    return F.when(row["long"], row["hash"].cast("string")).otherwise(row["line"])


def chunks_at(text: Column, wanted: Column) -> Column:
    """The contents of chunks, from an array of ``hash, first``: a long line alone, or the four lines around a boundary."""
    def content(rows: Column, w: Column) -> Column:
        at = line_of(w["first"])
        is_line = F.get(rows, at)["long"] & (F.get(rows, at)["hash"] == w["hash"])
        return F.when(is_line, F.array(F.get(rows, at)["line"])).when(
            rolling_hash(rows, at) == w["hash"], F.array(*(name(rows, at + k) for k in (-1, 0, 1, 2))))

    return once(marked_lines(text), lambda rows: F.transform(wanted, lambda w: F.struct(
        w["hash"].alias("hash"), w["first"].alias("first"), content(rows, w).alias("chunk"))))


def without(text: Column, repeated: Column) -> Column:
    """A text without the passages that it shares with ``repeated``, an array of ``at, chunk``.

    A chunk of another content at that position shares only its hash with the first one, and stays.
    """
    def left(rows: Column) -> Column:
        alone = F.filter(repeated, lambda r: (F.size(r["chunk"]) == 1)
                         & (F.get(rows, r["at"])["line"] == F.get(r["chunk"], 0)))
        pairs = F.flatten(F.transform(F.filter(repeated, lambda r: F.size(r["chunk"]) > 1), lambda r: equal_pairs(rows, r)))
        return once(F.array_distinct(F.filter(pairs, lambda i: i.isNotNull())), lambda places: beside_passages(
            rows, places, F.transform(alone, lambda r: r["at"])))

    def equal_pairs(rows: Column, r: Column) -> Column:
        """The first lines of the pairs of neighbours that equal those of the chunk, from its boundary outwards."""
        equal = [name(rows, r["at"] + k - 1) == F.get(r["chunk"], k) for k in range(4)]
        both = equal[1] & equal[2]
        return F.array(F.when(both & equal[0], r["at"] - 1), F.when(both, r["at"]), F.when(both & equal[3], r["at"] + 1))

    def beside_passages(rows: Column, places: Column, alone: Column) -> Column:
        firsts = F.array_sort(F.array_except(places, F.transform(places, lambda i: i + 1)))
        lasts = F.array_sort(F.array_except(places, F.transform(places, lambda i: i - 1)))
        runs = F.transform(F.arrays_zip(firsts.alias("first"), lasts.alias("last")),
                           lambda run: F.sequence(run["first"], run["last"] + 1))
        passages = F.filter(runs, lambda run: F.length(F.array_join(
            F.transform(run, lambda i: F.get(rows, i)["line"]), "\n")) >= PASSAGE)
        removed = F.concat(alone, F.filter(F.flatten(passages), lambda i: ~F.get(rows, i)["long"]))
        stay = F.array_except(F.sequence(F.lit(0), F.size(rows) - 1), removed)
        return F.array_join(F.transform(stay, lambda i: F.get(rows, i)["full"]), "\n")

    return F.when(repeated.isNull(), text).otherwise(once(marked_lines(text), left))


# Places are ordered by id, then by line; a document has fewer lines than this.
LINES_PER_ID = 10 ** 10


def line_of(place: Column) -> Column:
    return F.pmod(place, F.lit(LINES_PER_ID)).cast("int")


def id_of(place: Column) -> Column:
    return ((place - F.pmod(place, F.lit(LINES_PER_ID))) / F.lit(LINES_PER_ID)).cast("long")


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Return ``docs`` with each repeated passage kept only where it first occurs.

    First is the smallest id, then the place in the text. Columns stay as they are, but for
    ``text``, and for ``n_chars`` where there is one, which follows the text. All rows stay; a
    document whose passages all stand elsewhere keeps an empty text, and a null text stays null.
    Repeated rows are one document and stay alike. A row without an id loses what a document with
    an id holds, and keeps the rest. Texts of any length are compared whole.
    """
    doc_id = F.col("doc_id").cast("long")
    row_key = F.xxhash64(doc_id, F.when(doc_id.isNull(), F.col("text")))
    found = (docs.select(row_key.alias("row_key"), doc_id.cast("decimal(20,0)").alias("id"),
                         F.explode(chunk_hashes(F.col("text"))).alias("found"))
             .select("row_key", "found.hash", "found.at",
                     (F.col("id") * F.lit(LINES_PER_ID) + F.col("found.at")).alias("place")))
    firsts = (found.groupBy("hash").agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .where("n > 1 and first is not null"))
    wanted = (firsts.groupBy(F.xxhash64(id_of(F.col("first"))).alias("row_key"))
              .agg(F.collect_list(F.struct("hash", "first")).alias("wanted")))
    # Both joins with this read one shuffle of the documents, as both ask for whole rows.
    moved = docs.select(F.struct("*").alias("doc"), row_key.alias("row_key"))
    chunks = (moved.join(wanted, "row_key")
              .select(F.explode(once(F.col("doc"), lambda doc: chunks_at(doc["text"], F.col("wanted")))).alias("c"))
              .groupBy("c.hash", "c.first").agg(F.min("c.chunk").alias("chunk")).where("chunk is not null"))
    elsewhere = found.join(chunks, "hash").where(~F.col("place").eqNullSafe(F.col("first")))
    repeated = elsewhere.groupBy("row_key").agg(F.collect_set(F.struct("at", "chunk")).alias("repeated"))
    texts = moved.join(repeated, "row_key", "left").select(
        "doc", once(F.col("doc"), lambda doc: without(doc["text"], F.col("repeated"))).alias("text"))
    values = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return texts.select(*(values.get(column, F.col("doc")[column]).alias(column) for column in docs.columns))
