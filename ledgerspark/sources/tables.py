"""Typed scans of the stored tables.

Each reader applies the declared schema instead of inferring one, so a scan reads only the footer
it needs, and filters and projections applied later reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside a folder of one Parquet dataset per table."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger_accounts")


def read_entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ledger_entries")


def read_commands(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "entry_commands")


def read_import_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "import_rows")


def read_signups(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "signups")


def read_intents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "intent_sets")


def read_questions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "questions")


INTENT_DOCUMENT = (
    "intents array<struct<tag: string, patterns: array<string>, responses: array<string>>>"
)


def read_intent_document(spark: SparkSession, path: str) -> DataFrame:
    """Read intent corpus documents (``{"intents": [{"tag", "patterns", "responses"}, ...]}``).

    Returns the ``intent_sets`` layout: one row per intent, ``intent_id`` its position in the
    document (from 0), so document order is kept. Each file holds one JSON document.
    """
    from pyspark.sql import functions as F

    docs = spark.read.schema(INTENT_DOCUMENT).json(path, multiLine=True)
    rows = docs.select(F.posexplode("intents").alias("intent_id", "intent"))
    return rows.select(
        F.col("intent_id").cast("long").alias("intent_id"), F.col("intent.tag").alias("tag"),
        F.coalesce(F.col("intent.patterns"), F.array().cast("array<string>")).alias("patterns"),
        F.coalesce(F.col("intent.responses"), F.array().cast("array<string>")).alias("responses"),
    )
