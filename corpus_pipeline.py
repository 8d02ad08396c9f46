"""Prepare a training corpus: from raw documents to a deduplicated, decontaminated mix.

Each stage takes what the one before it kept. ``run`` writes every stage's result to the shared
checkpoint folder, so a failure costs one stage.

Every stage takes texts of any length whole. A null or empty text goes through the stages like any
other: it holds no passage and no benchmark item, and all texts without words are copies of each other.
Repeated rows share their fate until near-copies go, when one of them stays. Empty tables stay empty,
and further columns come along unchanged, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.config import cut_lineage
from ledgerspark.llm.decontamination import drop_leaked
from ledgerspark.llm.line_chunks import drop_repeated_chunks
from ledgerspark.llm.mixing import mix_sources
from ledgerspark.llm.quality_model import keep_good
from ledgerspark.llm.simhash import keep_one_of_each_group


def reject_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier takes for junk."""
    return keep_good(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove runs of lines that an earlier document already holds."""
    return drop_repeated_chunks(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return keep_one_of_each_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return drop_leaked(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until each source has its target weight."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", reject_junk),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", keep_one_copy),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder))
    return docs
