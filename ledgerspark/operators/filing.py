"""Suggest categories for entries without one, from how like entries were filed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.parsing import has_visible_text, strip_white_space


def suggest_categories(entries: DataFrame) -> DataFrame:
    """One row for each entry without a category that gets one suggested.

    Entries are alike if their types are equal and their descriptions too, but for case and outer white space.
    The owner's own like entries decide (``basis`` owner), else those of all owners (``all``), by the number of
    entries with a category; of equally frequent ones, the first in code-point order is suggested.
    """
    described = entries.filter(has_visible_text("description")).select(
        "id", "username", "category", F.coalesce(has_visible_text("category"), F.lit(False)).alias("filed"),
        # Null is a type of its own; a mark before the others keeps it apart from any text.
        F.coalesce(F.concat(F.lit("="), "transaction_type"), F.lit("")).alias("type"),
        F.lower(strip_white_space("description")).alias("like"))
    votes = described.filter("filed").groupBy("type", "like", "username", "category").agg(F.count("*").alias("n"))

    def winner(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
        best = F.min(F.struct((-F.col("n")).alias("order"), "category"))
        return counts.groupBy(*keys).agg(best.alias(name))

    everyone = votes.groupBy("type", "like", "category").agg(F.sum("n").alias("n"))
    open_entries = described.filter(~F.col("filed")).select("id", "username", "type", "like")
    judged = open_entries.join(winner(votes, ["type", "like", "username"], "own"), ["type", "like", "username"], "left").join(
        winner(everyone, ["type", "like"], "all"), ["type", "like"])
    chosen = F.coalesce("own", "all")
    return judged.select(
        "id", "username", chosen["category"].alias("category"),
        F.when(F.col("own").isNotNull(), F.lit("owner")).otherwise(F.lit("all")).alias("basis"), (-chosen["order"]).alias("votes"))


# The same query in SQL, over tables registered under their own names.
SUGGEST_CATEGORIES_SQL = r"""
WITH e AS (
  SELECT id, username, category, transaction_type AS kind,
    lower(regexp_replace(description, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g')) AS txt,
    COALESCE(regexp_matches(category, '[^\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]'), FALSE) AS filed
  FROM ledger_entries
),
d AS (SELECT * FROM e WHERE txt <> ''),
v AS (SELECT o.id, o.username, f.category, COUNT(*) FILTER (WHERE f.username = o.username) AS own, COUNT(*) AS n
      FROM d o JOIN d f ON f.txt = o.txt AND f.kind IS NOT DISTINCT FROM o.kind AND f.filed
      WHERE NOT o.filed GROUP BY o.id, o.username, f.category),
r AS (SELECT *, MAX(own) OVER (PARTITION BY id) > 0 AS has_own FROM v)
SELECT id, username, category, CASE WHEN has_own THEN 'owner' ELSE 'all' END AS basis, CASE WHEN has_own THEN own ELSE n END AS votes
FROM r QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY CASE WHEN has_own THEN own ELSE n END DESC, category COLLATE "binary") = 1
"""
