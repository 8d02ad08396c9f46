"""Questions answered as they arrive, with a model loaded once and broadcast.

Answering is stateless per question, so the stream is a plain map plus a stream-static join with
the per-tag answers; the Parquet file sink with a checkpoint writes each answer exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerspark.operators.intents import IntentModel, answer_questions
from ledgerspark.sources.schemas import QUESTIONS
from ledgerspark.streaming.common import file_stream


def start_answer_stream(
    spark: SparkSession, source: str, model: IntentModel, tags: DataFrame, intents: DataFrame, out: str,
    checkpoint: str, threshold: float = 0.75, max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start answering question files under ``source``; answers are appended under ``out``."""
    questions = file_stream(spark, source, QUESTIONS, max_files_per_trigger)
    answers = answer_questions(spark, questions, model, tags, intents, threshold)
    writer = answers.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)
    writer = writer.outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_answers(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out)
