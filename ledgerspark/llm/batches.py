"""Run a per-text computation over a table in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

# Texts handed to one call, in characters. A single longer text makes a call of its own.
BLOCK_CHARS = 1 << 21


def blocks(texts: list[str], most: int = BLOCK_CHARS) -> Iterator[slice]:
    """Consecutive slices of ``texts`` of at most ``most`` characters, or of one text."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


def map_texts(docs: DataFrame, schema: str, start: Callable[[], Callable]) -> DataFrame:
    """Compute columns from the last column of ``docs``, a text; the other columns stay in front.

    ``start()`` runs once per task and returns a function from a list of texts (null: empty) to
    one sequence per column of ``schema``, so a task can keep a cache between batches.
    """
    kept = docs.schema[:-1]
    out = StructType([*kept.fields, *_parse_datatype_string(schema).fields])
    arrow = to_arrow_schema(out)

    def run(batches):
        compute = start()
        for batch in batches:
            texts = [t or "" for t in batch.column(batch.num_columns - 1).to_pylist()]
            for part in blocks(texts):
                columns = [c.slice(part.start, part.stop - part.start) for c in batch.columns[:-1]]
                made = compute(texts[part])
                columns += [pa.array(x, arrow.field(len(kept) + i).type) for i, x in enumerate(made)]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return docs.mapInArrow(run, out)


def is_sampled(text: str, share: float) -> Column:
    """Whether a text column's value is among about ``share`` of all texts, chosen by their hash."""
    return F.xxhash64(text) <= F.lit(int(min(share, 1.0) * 2 ** 64) - 2 ** 63 - 1)


def collect_described(texts: DataFrame, schema: str, describe: Callable) -> pa.Table:
    """What tasks find in the distinct texts of a one-column table, brought to the driver in a fixed order.

    The texts themselves stay in the tasks. For samples of bounded size only.
    """
    hashed = texts.distinct().select(F.xxhash64("text").alias("text_hash"), "text")
    return map_texts(hashed, schema, lambda: describe).toArrow().sort_by("text_hash")
