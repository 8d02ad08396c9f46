"""Clean the assistant's corpus: one spelling per tag, each pattern once and under one tag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.parsing import strip_white_space
from ledgerspark.operators.scan import global_rank


def clean_tag(tag: str) -> Column:
    """The tag without outer white space, in lower case, with an underscore for each space."""
    return F.translate(F.lower(strip_white_space(tag)), " ", "_")


def settled_patterns(intents: DataFrame) -> DataFrame:
    """Return ``text, tag, occurrences, dropped``: every pattern text once, under the tag where it occurs most.

    Texts are compared trimmed and in lower case; null and blank ones go. Ties go to the first tag. ``occurrences``
    counts the text under its tag, ``dropped`` under all others.
    """
    texts = intents.select(clean_tag("tag").alias("tag"), F.explode("patterns").alias("pattern")).select(
        F.lower(strip_white_space("pattern")).alias("text"), "tag").filter("text <> ''")
    per_tag = texts.groupBy("text", "tag").agg(F.count("*").alias("n"))
    per_text = per_tag.groupBy("text").agg(
        F.min(F.struct((-F.col("n")).alias("fewest"), F.col("tag"))).alias("kept"), F.sum("n").alias("all"))
    occurrences = -F.col("kept.fewest")
    return per_text.select("text", F.col("kept.tag").alias("tag"), occurrences.alias("occurrences"),
                           (F.col("all") - occurrences).alias("dropped"))


def cleaned_intents(intents: DataFrame, patterns: DataFrame) -> DataFrame:
    """One intent per clean tag, in the form of the corpus table, numbered in the order of the tags.

    It has the patterns settled under its tag, maybe none, and all distinct answers of the intents it replaces.
    """
    tagged = intents.select(clean_tag("tag").alias("tag"), "responses")
    tags = tagged.select("tag", F.explode_outer("responses").alias("response")).groupBy("tag").agg(
        F.array_sort(F.collect_set("response")).alias("responses"))
    texts = patterns.groupBy("tag").agg(F.array_sort(F.collect_list("text")).alias("patterns"))
    merged = tags.join(texts, "tag", "left").withColumn("patterns", F.coalesce("patterns", F.array().cast("array<string>")))
    return global_rank(intents.sparkSession, merged, ["tag"], "intent_id").select("intent_id", "tag", "patterns", "responses")


CLEAN_INTENT_CORPUS_SQL = r"""
WITH i AS (
  SELECT replace(lower(regexp_replace(tag, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')), ' ', '_') AS tag,
    unnest(patterns) AS x
  FROM intent_sets
), p AS (
  SELECT lower(regexp_replace(x, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS text, tag, COUNT(*) AS n
  FROM i WHERE x IS NOT NULL GROUP BY 1, 2
)
SELECT text, tag, n AS occurrences, CAST(SUM(n) OVER (PARTITION BY text) - n AS BIGINT) AS dropped
FROM p WHERE text <> '' QUALIFY ROW_NUMBER() OVER (PARTITION BY text ORDER BY n DESC, tag COLLATE "binary") = 1
"""
