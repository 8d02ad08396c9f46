"""Every version that ledger entries have had, from the request log that changed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.operators.filters import ENTRY_COLUMNS

EDITED = ["amount", "category", "transaction_type", "recurrence", "description"]


def entry_history(entries: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per version of each entry: its values then, and the requests that began and ended it.

    ``accepted`` are those requests of a log that changed ``entries``. Versions are numbered from 1; stored entries
    begin without a request. Owner and date never change.
    """
    requests = accepted.select(
        F.col("tx_id").alias("id"), "seq", "op", "username", F.col("ts").alias("transaction_date"), F.col("signed").alias("amount"),
        "category", "transaction_type", F.col("recurrence_value").alias("recurrence"), "description")
    stored = entries.select(*ENTRY_COLUMNS).withColumns({"seq": F.lit(None).cast("long"), "op": F.lit("stored")})
    # Telling entries that no request names from the others would move all of them as well.
    in_order = Window.partitionBy("id").orderBy(F.col("seq").asc_nulls_first())
    versions = stored.unionByName(requests).select(
        "id", F.row_number().over(in_order).alias("version"), F.first("username").over(in_order).alias("username"),
        F.first("transaction_date").over(in_order).alias("transaction_date"), *EDITED, F.col("seq").alias("from_seq"),
        F.lead("seq").over(in_order).alias("to_seq"), F.lead("op").over(in_order).alias("ended_by"), "op")
    return versions.filter("op <> 'delete'").drop("op")
