"""Uploaded statement lines: validation, import statuses and per-file quality.

A statement file may be uploaded twice, so equal (file, line_no) rows are copies of one line and
count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.functions.parsing import (
    INTEGER_TEXT,
    parse_amount,
    parse_recurrence,
    parse_statement_date,
    signed_amount,
    strip_white_space,
)

IMPORT_COLUMNS = ["file", "line_no", "username", "status", "transaction_date", "amount", "recurrence"]


def distinct_lines(rows: DataFrame) -> DataFrame:
    return rows.dropDuplicates(["file", "line_no"])


def validate_entry_rows(rows: DataFrame, strict: bool = False) -> DataFrame:
    """Failed rule codes of each line; ``strict`` adds the entry form's rules."""
    checks = [
        F.when(parse_amount("amount").isNull(), F.lit("amount")),
        F.when(
            F.col("recurrence").isNotNull() & ~strip_white_space("recurrence").rlike(INTEGER_TEXT), F.lit("recurrence")
        ),
    ]
    if strict:
        checks += [
            F.when(F.coalesce(strip_white_space("category"), F.lit("")) == F.lit(""), F.lit("category")),
            F.when(~F.coalesce(F.col("transaction_type").isin("income", "expense"), F.lit(False)),
                   F.lit("transaction_type")),
            F.when(parse_recurrence("recurrence") < 0, F.lit("recurrence_negative")),
        ]
    errors = F.array_compact(F.array(*checks))
    out = distinct_lines(rows).select("file", "line_no", errors.alias("errors"))
    return out.withColumn("valid", F.size("errors") == 0)


def import_statuses(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per distinct line: unknown_account, invalid or ok, with the parsed, signed values of ok lines.

    Keeps ``transaction_type``, ``category`` and ``description`` for writing the accepted entries
    and the raw date, amount and recurrence text for the quarantine.
    """
    lines = distinct_lines(rows)
    names = accounts.select("username").distinct().withColumn("_known", F.lit(True))
    lines = lines.join(names, on="username", how="left")
    date = parse_statement_date("transaction_date")
    amount = parse_amount("amount")
    rec = parse_recurrence("recurrence")
    parsed = lines.select(
        "file", "line_no", "username", "category", F.col("transaction_type"), "description",
        F.col("transaction_date").alias("raw_date"), F.col("amount").alias("raw_amount"),
        F.col("recurrence").alias("raw_recurrence"),
        F.col("_known"), date.alias("_date"), amount.alias("_amount"), rec.alias("_rec"),
    )
    status = (
        F.when(F.col("_known").isNull(), F.lit("unknown_account"))
        .when(F.col("_date").isNull() | F.col("_amount").isNull() | F.col("_rec").isNull(), F.lit("invalid"))
        .otherwise(F.lit("ok"))
    )
    parsed = parsed.withColumn("status", status)
    ok = F.col("status") == F.lit("ok")
    return parsed.select(
        "file", "line_no", "username", "status",
        F.when(ok, F.col("_date")).alias("transaction_date"),
        F.when(ok, signed_amount("_amount", "transaction_type")).cast("decimal(18,2)").alias("amount"),
        F.when(ok, F.col("_rec")).cast("int").alias("recurrence"),
        "category", "transaction_type", "description", "raw_date", "raw_amount", "raw_recurrence",
    )


def bulk_import_entries(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """The import outcome of each distinct line (see ``import_statuses``), in its published columns."""
    return import_statuses(rows, accounts).select(*IMPORT_COLUMNS)


def import_quality_by_file(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per file: lines, distinct lines, repeats and the count of each import status."""
    counts = rows.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("line_no").alias("distinct_lines")
    )
    statuses = import_statuses(rows, accounts).groupBy("file").agg(
        *[F.count(F.when(F.col("status") == F.lit(s), F.lit(1))).alias(s) for s in ("ok", "invalid", "unknown_account")]
    )
    joined = counts.join(statuses, on="file", how="left")
    return joined.select(
        "file", F.col("lines").cast("long").alias("lines"), F.col("distinct_lines").cast("long").alias("distinct_lines"),
        (F.col("lines") - F.col("distinct_lines")).cast("long").alias("repeated"),
        *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s) for s in ("ok", "invalid", "unknown_account")],
    )


# The same queries in SQL, over tables registered under their own names.
_LINES_SQL = r"""
WITH d AS (SELECT * FROM import_rows QUALIFY ROW_NUMBER() OVER (PARTITION BY file, line_no ORDER BY file) = 1),
p AS (
  SELECT *,
    CASE WHEN regexp_matches(regexp_replace(amount, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'),
                             '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(regexp_replace(amount, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS DECIMAL(18,2)) END AS a,
    CASE WHEN recurrence IS NULL THEN 0
         WHEN regexp_matches(regexp_replace(recurrence, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'), '^[+-]?[0-9]+$')
         THEN TRY_CAST(regexp_replace(recurrence, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g') AS INTEGER) END AS r,
    CASE WHEN regexp_matches(transaction_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?$')
           THEN TRY_CAST(transaction_date AS TIMESTAMP)
         WHEN regexp_matches(transaction_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(transaction_date, '%Y-%m-%d')
         WHEN regexp_matches(transaction_date, '^[0-9]{2}/[0-9]{2}/[0-9]{4}$') THEN try_strptime(transaction_date, '%m/%d/%Y')
    END AS t,
    COALESCE(username IN (SELECT username FROM ledger_accounts), FALSE) AS known
  FROM d
),
s AS (
  SELECT *, CASE WHEN NOT known THEN 'unknown_account'
                 WHEN t IS NULL OR a IS NULL OR r IS NULL THEN 'invalid' ELSE 'ok' END AS status
  FROM p
)
"""

BULK_IMPORT_ENTRIES_SQL = _LINES_SQL + """
SELECT file, line_no, username, status,
  CASE WHEN status = 'ok' THEN CAST(t AS TIMESTAMP) END AS transaction_date,
  CASE WHEN status = 'ok' THEN CAST(CASE WHEN transaction_type = 'expense' THEN -ABS(a) ELSE ABS(a) END AS DECIMAL(18,2)) END AS amount,
  CASE WHEN status = 'ok' THEN r END AS recurrence
FROM s
"""

IMPORT_QUALITY_BY_FILE_SQL = _LINES_SQL + """
, c AS (SELECT file, COUNT(*) AS lines, COUNT(DISTINCT line_no) AS distinct_lines FROM import_rows GROUP BY file),
k AS (SELECT file, COUNT(*) FILTER (WHERE status = 'ok') AS ok, COUNT(*) FILTER (WHERE status = 'invalid') AS invalid,
             COUNT(*) FILTER (WHERE status = 'unknown_account') AS unknown_account FROM s GROUP BY file)
SELECT file, lines, distinct_lines, lines - distinct_lines AS repeated, ok, invalid, unknown_account
FROM c JOIN k USING (file)
"""

VALIDATE_ENTRY_ROWS_SQL = _LINES_SQL + r"""
SELECT file, line_no, errors, len(errors) = 0 AS valid
FROM (
  SELECT file, line_no, list_filter([
    CASE WHEN a IS NULL THEN 'amount' END,
    CASE WHEN recurrence IS NOT NULL AND NOT regexp_matches(
      regexp_replace(recurrence, '^[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+|[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]+$', '', 'g'),
      '^[+-]?[0-9]+$') THEN 'recurrence' END], lambda x: x IS NOT NULL) AS errors
  FROM s
)
"""
