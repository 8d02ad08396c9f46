"""Answer logged requests of the application's two JSON routes in bulk."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.config import cut_lineage
from ledgerspark.operators.intents import IntentModel, answer_questions
from ledgerspark.operators.signups import signup_error_maps

FIELDS = ("username", "email", "question")


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


def request_fields(body: str | None) -> tuple[bool, str | None, str | None, str | None]:
    """Whether ``body`` is one JSON object, and the text under each of ``FIELDS``, null if it is not a text.

    The last of equal keys counts. Half of a surrogate pair becomes a replacement character. A body nested
    deeper than Python can read is refused.
    """
    try:
        # Numbers only need the right form here, and very long ones are slow to read as integers.
        found = json.loads(body or "", parse_int=float, parse_constant=_refuse)
    except (ValueError, RecursionError):
        found = None
    if not isinstance(found, dict):
        return False, None, None, None
    texts = (found.get(name) for name in FIELDS)
    return True, *(t.encode("utf-16", "surrogatepass").decode("utf-16", "replace") if isinstance(t, str) else None for t in texts)


@F.pandas_udf(T.StructType([T.StructField("valid", T.BooleanType()), *(T.StructField(name, T.StringType()) for name in FIELDS)]))
def _parsed(bodies: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([request_fields(b) for b in bodies], columns=["valid", *FIELDS])


def respond_to_requests(
    spark: SparkSession, requests: DataFrame, accounts: DataFrame, model: IntentModel, tags: DataFrame, intents: DataFrame,
    threshold: float = 0.75,
) -> DataFrame:
    """Return ``request_id, route, status, errors, tag, probability, answer`` for every request.

    ``errors`` names the keys of an account check that a stored account already has. ``tag``, ``probability`` and
    ``answer`` are the assistant's reply to a chat request. An unknown route, or a body that is not exactly one JSON
    object, is a ``bad_request`` with nothing else.
    """
    known = F.coalesce(F.col("route").isin("/check_user", "/chat"), F.lit(False))
    read = cut_lineage(requests.select("request_id", "route", _parsed("body").alias("sent")).select(
        "request_id", "route", F.when(known & F.col("sent.valid"), "ok").otherwise("bad_request").alias("status"), "sent.*"))
    ok = read.filter("status = 'ok'")
    checks = signup_error_maps(ok.filter("route = '/check_user'").withColumnRenamed("request_id", "seq"), accounts)
    chats = ok.filter("route = '/chat'").select(
        F.col("request_id").alias("question_id"), F.lit(None).cast("timestamp_ntz").alias("asked_at"),
        F.coalesce("question", F.lit("")).alias("question"))
    replies = answer_questions(spark, chats, model, tags, intents, threshold)
    lit = F.lit
    checked = checks.select(F.col("seq").alias("request_id"), lit("/check_user").alias("route"), lit("ok").alias("status"), "errors")
    answered = replies.select(F.col("question_id").alias("request_id"), lit("/chat").alias("route"), lit("ok").alias("status"),
                              "tag", "probability", "answer")
    refused = read.filter("status <> 'ok'").select("request_id", "route", "status")
    out = checked.unionByName(answered, allowMissingColumns=True).unionByName(refused, allowMissingColumns=True)
    return out.select("request_id", "route", "status", "errors", "tag", "probability", "answer")
