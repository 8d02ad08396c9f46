"""The operators applied to a folder of tables, with their usual parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.config import scratch_folder
from ledgerspark.llm import (
    decontamination,
    filter_audit,
    languages,
    line_chunks,
    mixing,
    personal_data,
    quality_model,
    quality_rules,
    repeated_strings,
    simhash,
    token_counts,
    web_archive,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list the records read back from them."""
    target = scratch_folder(spark, "web-archive")
    web_archive.write_archive(table(spark, folder, "pages"), target)
    return web_archive.read_archive(spark, target, payloads=False).drop("url")


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is junk, and whether the classifier keeps it."""
    return quality_model.judge_quality(table(spark, folder, "documents"))


def quality_rules_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether they are ordinary enough to keep it."""
    judged = quality_rules.judge_statistics(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "anomaly")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, with the size and target of its source."""
    planned = mixing.plan_mixture(table(spark, folder, "documents"))
    return planned.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-copies it belongs to."""
    return simhash.similar_groups(table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, without the runs of lines that an earlier document already holds."""
    return line_chunks.drop_repeated_chunks(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that a document holds, and where."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of them, told by a checksum of the id, is never learned from."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    tree = languages.learn_languages(docs.where(~held_out))
    guessed = languages.predict_languages(docs, tree)
    return guessed.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many mail and IP addresses, card and phone numbers each document holds, and all spans found."""
    docs = table(spark, folder, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit_labels(docs))
    counts = [F.regexp_count("base_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")
              for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans",
                        F.regexp_count("spans", F.lit("[a-z]:")).cast("long").alias("n_spans"))


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How many bytes of each document lie in strings that occur elsewhere too, and a checksum of the rest."""
    return repeated_strings.find_repeated_strings(table(spark, folder, "documents"))


def audited_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from each source, at each step of every order."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))
