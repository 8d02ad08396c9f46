"""Declared schemas of every table the jobs read or write.

Money is exact cents (``decimal(18,2)``) and times are zone-free wall-clock timestamps, so no job
depends on the session time zone.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(38, 2)

ACCOUNTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("balance", MONEY),
])

ENTRIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("transaction_date", T.TimestampNTZType()),
    T.StructField("amount", MONEY),
    T.StructField("category", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("recurrence", T.IntegerType()),
    T.StructField("description", T.StringType()),
])

COMMANDS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("username", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("tx_id", T.LongType()),
    T.StructField("amount", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("recurrence", T.StringType()),
    T.StructField("description", T.StringType()),
])

IMPORT_ROWS = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("username", T.StringType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("amount", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("recurrence", T.StringType()),
    T.StructField("description", T.StringType()),
])

SIGNUPS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("password", T.StringType()),
    T.StructField("confirm_password", T.StringType()),
    T.StructField("security_code", T.StringType()),
])

INTENTS = T.StructType([
    T.StructField("intent_id", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("patterns", T.ArrayType(T.StringType())),
    T.StructField("responses", T.ArrayType(T.StringType())),
])

QUESTIONS = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("asked_at", T.TimestampNTZType()),
    T.StructField("username", T.StringType()),
    T.StructField("question", T.StringType()),
])

REQUEST_BODIES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("route", T.StringType()),
    T.StructField("body", T.StringType()),
])

NET_LAYERS = T.StructType([
    T.StructField("layer", T.IntegerType()),
    T.StructField("weights", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("bias", T.ArrayType(T.DoubleType())),
    T.StructField("activation", T.StringType()),
])

NET_TERMS = T.StructType([
    T.StructField("idx", T.IntegerType()),
    T.StructField("term", T.StringType()),
])

NET_TAGS = T.StructType([
    T.StructField("label", T.IntegerType()),
    T.StructField("tag", T.StringType()),
])

# Table name -> declared schema, as stored one Parquet dataset per table.
SCHEMAS = {
    "ledger_accounts": ACCOUNTS,
    "ledger_entries": ENTRIES,
    "entry_commands": COMMANDS,
    "import_rows": IMPORT_ROWS,
    "signups": SIGNUPS,
    "intent_sets": INTENTS,
    "questions": QUESTIONS,
    "request_bodies": REQUEST_BODIES,
    "net_layers": NET_LAYERS,
    "net_terms": NET_TERMS,
    "net_tags": NET_TAGS,
}
