"""Ledger snapshots and model bundles written as complete units.

Parquet tables cannot be updated in place, so every change writes a new snapshot folder. A
snapshot holds ``accounts``, the ``entries`` it adds (partitioned by calendar month), and a one-row
``_manifest`` table written last. The manifest names all folders whose entries make up the ledger, and
the months in them that a later folder holds anew: a change writes the months it touches and leaves
the others where they are, so those folders must be kept as long as a manifest names them. Readers only trust a folder whose manifest exists, and no
write touches an existing folder, so a job that dies half-way leaves nothing a reader would pick up.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ledgerspark.functions.formatting import month_start
from ledgerspark.sources.schemas import ACCOUNTS, ENTRIES, NET_LAYERS, NET_TAGS, NET_TERMS


# A ledger spread over more folders than this is written into one again by the next change.
MOST_FOLDERS = 32
# Ids of replaced entries that every task gets at a time: below 100 MB.
MOST_IDS = 1_000_000


class SnapshotError(RuntimeError):
    pass


@dataclass(frozen=True)
class EntryFolder:
    """A folder of entries, and its months that no longer count (ISO dates; None: undated entries)."""

    path: str
    replaced: tuple[str | None, ...] = ()

    def without(self, months: Iterable[str | None]) -> EntryFolder:
        return EntryFolder(self.path, tuple(sorted({*self.replaced, *months}, key=lambda m: m or "")))


def _has_repeats(df: DataFrame, key: str) -> bool:
    return not df.groupBy(key).count().filter(F.col("count") > 1).isEmpty()


def write_manifest(spark: SparkSession, folder: str, **fields) -> None:
    """Mark ``folder`` as complete; comes after all else that is written there."""
    row = {"written_at": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(), **fields}
    spark.createDataFrame([row]).coalesce(1).write.json(f"{folder}/_manifest")


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing has been written there yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_manifest(spark: SparkSession, folder: str) -> dict | None:
    try:
        rows = spark.read.json(f"{folder}/_manifest").collect()
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
    return rows[0].asDict() if rows else None


def entries_with_month(entries: DataFrame) -> DataFrame:
    """The eight entry columns plus ``month``, the first day of the entry's calendar month."""
    return entries.select(*ENTRIES.fieldNames()).withColumn("month", month_start("transaction_date"))


def write_ledger_snapshot(
    accounts: DataFrame, entries: DataFrame | None, folder: str, check_ids: bool = True,
    unchanged: Sequence[EntryFolder] = (), last_id: int = 0,
) -> None:
    """Write a snapshot into the new folder ``folder``; refuse (writing nothing) on a repeated id.

    ``unchanged`` names folders whose entries stay part of the ledger as they are; ``entries`` are
    the others, None if there are none. ``last_id`` is the highest id that any entry had before, also a
    deleted one. An existing folder is refused.
    """
    spark = accounts.sparkSession
    if read_manifest(spark, folder) is not None:
        raise SnapshotError(f"{folder} already holds a snapshot")
    if check_ids:
        if _has_repeats(accounts, "id"):
            raise SnapshotError("accounts repeat an id; nothing written")
        if _has_repeats(entries, "id"):
            raise SnapshotError("entries repeat an id; nothing written")
    accounts.select(*ACCOUNTS.fieldNames()).write.parquet(f"{folder}/accounts")
    if entries is not None:
        _write_entries(entries, f"{folder}/entries")
        unchanged = [*unchanged, EntryFolder(f"{folder}/entries")]
    parts = json.dumps([[part.path, part.replaced] for part in unchanged])
    write_manifest(spark, folder, kind="ledger", entries=parts, last_id=int(last_id))


def write_changed_months(
    accounts: DataFrame, entries: DataFrame, change: Callable[[DataFrame], DataFrame], months: Sequence[str | None],
    folder: str, stored: Sequence[EntryFolder] = (), last_id: int = 0,
) -> None:
    """Write the ledger after ``change``, which alters or removes entries of ``months`` only, and may add some.

    ``stored`` is where ``entries`` lie; their other months stay there. Without it, or if they lie in too many
    folders, all entries are written into one.
    """
    if stored and len(stored) <= MOST_FOLDERS:
        entries = entries.filter(_in_months(entries, months))
        stored = [part.without(months) for part in stored]
    else:
        stored = ()
    write_ledger_snapshot(accounts, change(entries), folder, check_ids=False, unchanged=stored, last_id=last_id)


def write_replaced_entries(
    accounts: DataFrame, entries: DataFrame, replaced: DataFrame, renewed: DataFrame, folder: str,
    stored: Sequence[EntryFolder] = (),
) -> None:
    """Write the ledger without the entries ``replaced`` (``id``, ``transaction_date``) and with ``renewed``.

    The months of replaced entries are written anew and the others stay in ``stored``, as with
    ``write_changed_months``. The stored files of a month become new ones as they are, without a shuffle: months are
    written in groups, each with so few replaced entries that every task can get their ids.
    """
    spark = accounts.sparkSession
    replaced = replaced.select("id", month_start("transaction_date").alias("month"))
    if not stored or len(stored) > MOST_FOLDERS:
        same = entries.join(replaced.select("id"), on="id", how="left_anti")
        write_ledger_snapshot(accounts, same.select(*ENTRIES.fieldNames()).unionByName(renewed), folder, check_ids=False)
        return
    counts = replaced.groupBy(F.col("month").cast("string").alias("month")).count().collect()
    for months in _month_groups({r["month"]: r["count"] for r in counts}):
        ids = replaced.filter(_in_months(replaced, months)).select("id")
        if sum(r["count"] for r in counts if r["month"] in months) <= MOST_IDS:
            ids = F.broadcast(ids)
        same = entries.filter(_in_months(entries, months)).join(ids, on="id", how="left_anti")
        entries_with_month(same).write.mode("append").partitionBy("month").parquet(f"{folder}/entries")
    unchanged = [part.without(r["month"] for r in counts) for part in stored]
    write_ledger_snapshot(accounts, renewed, folder, check_ids=False, unchanged=unchanged)


def _month_groups(counts: dict[str | None, int]) -> list[list[str | None]]:
    """The months in order, in groups that have at most ``MOST_IDS`` together; a larger month is alone."""
    groups, total = [], 0
    for month in sorted(counts, key=lambda m: m or ""):
        total += counts[month]
        if not groups or total > MOST_IDS:
            groups.append([])
            total = counts[month]
        groups[-1].append(month)
    return groups


def _in_months(entries: DataFrame, months: Iterable[str | None]) -> Column:
    """Whether an entry belongs to one of the months; a snapshot's ``month`` column opens only their folders."""
    month = F.col("month") if "month" in entries.columns else month_start("transaction_date")
    named = [dt.date.fromisoformat(m) for m in months if m is not None]
    return F.when(month.isNull(), F.lit(None in months)).otherwise(month.isin(named))


def _write_entries(entries: DataFrame, folder: str) -> None:
    # The rebalance hint clusters rows by month for the partitioned write and lets adaptive
    # execution split a month that is too big for one task (and merge small ones), so no month
    # lands whole in one task and files stay few and large, without a sampling pass.
    (
        entries_with_month(entries)
        .hint("rebalance", "month")
        .write.mode("append").partitionBy("month")
        .parquet(folder)
    )


def _ledger_manifest(spark: SparkSession, folder: str) -> dict:
    manifest = read_manifest(spark, folder)
    if manifest is None:
        raise SnapshotError(f"{folder} is not a complete snapshot")
    return manifest


def entry_folders(spark: SparkSession, folder: str) -> list[EntryFolder]:
    """The folders whose entries make up the ledger of a complete snapshot."""
    return [EntryFolder(path, tuple(replaced)) for path, replaced in json.loads(_ledger_manifest(spark, folder)["entries"])]


def last_used_id(spark: SparkSession, folder: str, entries: DataFrame) -> int:
    """The highest id that an entry of this ledger has or ever had."""
    return max(_ledger_manifest(spark, folder)["last_id"], highest_id(entries))


def highest_id(entries: DataFrame) -> int:
    return entries.agg(F.max("id")).first()[0] or 0


def read_ledger_snapshot(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(accounts, entries) of a complete snapshot; entries keep their ``month`` partition column."""
    parts = [_read_entries(spark, part) for part in entry_folders(spark, folder)]
    accounts = spark.read.schema(ACCOUNTS).parquet(f"{folder}/accounts")
    return accounts, reduce(DataFrame.unionByName, parts)


def _read_entries(spark: SparkSession, part: EntryFolder) -> DataFrame:
    """Entries with their month, from a folder partitioned by month or a plain table."""
    entries = _read_folder(spark, part.path)
    return entries.filter(~_in_months(entries, part.replaced)) if part.replaced else entries


def _read_folder(spark: SparkSession, folder: str) -> DataFrame:
    try:
        by_month = "month" in spark.read.parquet(folder).columns
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        by_month = True  # written by month, but without rows
    if not by_month:
        return entries_with_month(spark.read.schema(ENTRIES).parquet(folder))
    schema = T.StructType(ENTRIES.fields + [T.StructField("month", T.DateType())])
    return spark.read.schema(schema).parquet(folder)


# ---------------------------------------------------------------------------------------------
# Versioned folders for streaming jobs


def commit_version(spark: SparkSession, root: str, version: int, folder: str) -> None:
    """Record that ``folder`` holds a complete ``version``; a retried version adds another folder."""
    row = spark.createDataFrame([(int(version), folder)], "version long, folder string")
    row.write.mode("append").parquet(f"{root}/_versions")


def folder_before(spark: SparkSession, root: str, version: int) -> str | None:
    """The folder of the latest complete version before ``version``, None if there is none yet."""
    try:
        versions = spark.read.parquet(f"{root}/_versions")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None
    earlier = versions.filter(F.col("version") < F.lit(int(version)))
    row = earlier.agg(F.max(F.struct("version", "folder")).alias("last")).first()
    return row["last"]["folder"] if row["last"] else None


def new_version_folder(root: str, version: int) -> str:
    """A folder for one attempt at writing ``version``."""
    return f"{root}/v{int(version)}-{uuid.uuid4().hex[:12]}"


# ---------------------------------------------------------------------------------------------
# Model bundles


def save_model_bundle(layers: DataFrame, terms: DataFrame, tags: DataFrame, folder: str) -> None:
    """Write a classifier's layer, vocabulary and tag tables into a new folder, manifest last."""
    spark = layers.sparkSession
    layers.select(*NET_LAYERS.fieldNames()).coalesce(1).write.parquet(f"{folder}/layers")
    terms.select(*NET_TERMS.fieldNames()).coalesce(1).write.parquet(f"{folder}/terms")
    tags.select(*NET_TAGS.fieldNames()).coalesce(1).write.parquet(f"{folder}/tags")
    write_manifest(spark, folder, kind="model", layers=layers.count(), terms=terms.count(), tags=tags.count())


def load_model_bundle(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(layers, terms, tags) of a complete bundle whose layer sizes agree with its terms and tags."""
    manifest = read_manifest(spark, folder)
    if manifest is None or manifest.get("kind") != "model":
        raise SnapshotError(f"{folder} is not a complete model bundle")
    layers = spark.read.schema(NET_LAYERS).parquet(f"{folder}/layers")
    terms = spark.read.schema(NET_TERMS).parquet(f"{folder}/terms")
    tags = spark.read.schema(NET_TAGS).parquet(f"{folder}/tags")
    shapes = layers.select(
        "layer", F.size("weights").alias("inputs"), F.size(F.col("weights")[0]).alias("outputs")
    ).orderBy("layer").collect()
    n_terms, n_tags = terms.count(), tags.count()
    if not shapes or shapes[0].inputs != n_terms or shapes[-1].outputs != n_tags:
        raise SnapshotError("layer sizes disagree with the vocabulary and tag counts")
    for a, b in zip(shapes, shapes[1:]):
        if a.outputs != b.inputs:
            raise SnapshotError("a layer's outputs differ from the next layer's inputs")
    return layers, terms, tags
