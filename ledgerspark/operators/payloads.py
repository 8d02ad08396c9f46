"""Raw JSON request bodies: the signup check's username and email, or the assistant's question."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = "username string, email string, question string"


def parse_request_payloads(requests: DataFrame, body: str = "body") -> DataFrame:
    """Extract ``username``, ``email`` and ``question`` from each JSON body.

    An absent or null question becomes the empty string; a body that is not a JSON object gives
    nulls for the other two fields. Every other column of ``requests`` is kept.
    """
    parsed = F.from_json(F.col(body), PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"})
    keep = [c for c in requests.columns if c != body]
    return requests.select(
        *keep,
        parsed["username"].alias("username"),
        parsed["email"].alias("email"),
        F.coalesce(parsed["question"], F.lit("")).alias("question"),
    )


def answer_json(answers: DataFrame, answer: str = "answer") -> DataFrame:
    """Add ``answer_json``: the reply object the chat endpoint returns, ``{"answer": ...}``.

    A missing answer is written as JSON null.
    """
    body = F.to_json(F.struct(F.col(answer).alias("answer")), {"ignoreNullFields": "false"})
    return answers.withColumn("answer_json", body)
