"""Write web pages to WARC archives and read them back.

Pages are sorted by id into shards. Each shard becomes a series of gzip archives that roll over at
a compressed size. Pages that share a payload store it once; the others are revisit records that
refer to it. A file gets its name only when it is complete, and the manifest, a Parquet table that
Spark commits at the end of the job, lists the files that make up the archive. The same pages give
the same bytes.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROLL_BYTES = 256 << 20
SHARD_BYTES = 1 << 30
# Payloads shorter than this are always stored.
LEAST_SHARED = 100
# Keys looked at per shard when the shards' bounds are chosen.
KEYS_PER_SHARD = 100
# Pages carry no fetch time; a fixed date keeps reruns equal.
NO_DATE = "1970-01-01T00:00:00Z"
MANIFEST = "file string, records long, bytes long, sha256 string"
RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
           "refers_to long, payload binary")


def header(kind: str, fields: dict[str, object]) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def one_line(text: str) -> str:
    """A header value without line ends, which would break the header."""
    return " ".join(text.split())


class ArchiveFile:
    """One archive under a temporary name until ``close`` gives it its own."""

    def __init__(self, store: fs.FileSystem, folder: str, name: str):
        self.store, self.name, self.final = store, name, f"{folder}/{name}"
        self.temporary = f"{folder}/_unfinished/{name}.{uuid.uuid4().hex}"
        store.create_dir(f"{folder}/_unfinished", recursive=True)
        self.out, self.digest, self.bytes, self.records = store.open_output_stream(self.temporary), hashlib.sha256(), 0, 0
        info = b"software: ledgerspark\r\nformat: WARC File Format 1.1\r\n"
        self.add(header("warcinfo", {"WARC-Date": NO_DATE, "WARC-Record-ID": f"<urn:x-archive:{name}>",
                                     "Content-Type": "application/warc-fields", "Content-Length": len(info)}), info)

    def add(self, head: bytes, block: bytes) -> None:
        """Append one record as a gzip member of its own, so readers can seek to it."""
        member = zlib.compressobj(6, wbits=31)
        packed = member.compress(head) + member.compress(block) + member.compress(b"\r\n\r\n") + member.flush()
        self.out.write(packed)
        self.digest.update(packed)
        self.bytes += len(packed)
        self.records += 1

    def close(self) -> tuple[str, int, int, str]:
        self.out.close()
        self.store.move(self.temporary, self.final)
        return self.name, self.records - 1, self.bytes, self.digest.hexdigest()


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to, number: int) -> tuple[bytes, bytes]:
    """Header and block of one page's record; ``refers_to`` is the page that stores the payload."""
    name = lambda page: f"<urn:x-page:{'none' if page is None else page}:{digest}>"
    own = name(page_id) if not number else name(page_id)[:-1] + f":{number}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind, block = ("response", http + payload) if refers_to is None else ("revisit", http)
    fields = {"WARC-Record-ID": own, "WARC-Date": NO_DATE, "WARC-Target-URI": None if url is None else one_line(url),
              "WARC-Payload-Digest": f"sha256:{digest}"}
    if kind == "revisit":
        fields |= {"WARC-Refers-To": name(refers_to[0]),
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    fields |= {"WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
               "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return header(kind, fields), block


def shard_bounds(keys: DataFrame, shards: int) -> np.ndarray:
    """Upper bounds that cut ``keys`` into ranges of about equal size.

    They are quantiles of the keys with the lowest hashes, so they depend on the data alone.
    """
    rows = keys.count()
    share = min(1.0, KEYS_PER_SHARD * shards / max(rows, 1))
    chosen = keys.where(F.pmod(F.xxhash64("key"), F.lit(1_000_000)) < int(np.ceil(share * 1_000_000))).distinct()
    found = np.sort(np.array([r["key"] for r in chosen.toLocalIterator()], "S48"))
    return np.unique(found[np.arange(1, shards) * len(found) // shards]) if len(found) else found


def write_archive(pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, roll_bytes: int = ROLL_BYTES) -> DataFrame:
    """Write ``page_id, url, html`` as archives in ``folder`` and return the manifest.

    ``folder`` is a new folder in a store that all executors reach. The payload is the html in
    UTF-8, empty if null. Of the pages with equal payloads of at least ``LEAST_SHARED`` bytes, the
    one with the smallest id stores the payload; of repeated rows of that page, the first. Pages
    without an id store a payload only if no page with an id has it. An empty table gives an empty
    manifest. Other columns are ignored.
    """
    spark = pages.sparkSession
    html = F.coalesce("html", F.lit("")).cast("binary")
    # Sorts like (page_id, digest) as text: the id's sign bit is flipped, null comes first.
    key = F.concat(F.coalesce(F.lpad(F.hex(F.col("page_id").bitwiseXOR(F.lit(-(2 ** 63)))), 16, "0"), F.lit("")),
                   F.lit("-"), F.substring("digest", 1, 16))
    digested = pages.select("page_id", "url", html.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    records = digested.withColumn("key", key)
    slim = records.select("page_id", "digest", "key", F.octet_length("payload").alias("size"))
    stored = (slim.where(F.col("size") >= LEAST_SHARED).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Payloads are moved once: what a page refers to travels beside them as a small row of its own.
    references = (slim.where(F.col("size") >= LEAST_SHARED).join(stored, "digest")
                  .where(~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull())
                  .select("key", F.lit(0).alias("kind"), "page_id", F.lit(None).cast("string").alias("url"),
                          F.lit(None).cast("binary").alias("payload"), "digest", "first").distinct())
    rows = references.unionByName(records.withColumns({"kind": F.lit(1), "first": F.lit(None).cast("long")}))
    total = slim.agg(F.sum("size")).first()[0] or 0
    shards = int(max(total // shard_bytes, spark.sparkContext.defaultParallelism))
    bounds = shard_bounds(slim.select("key"), shards)

    def shard_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, keys.to_numpy("S48"), side="left"), dtype="int32")

    shard_of.__annotations__ = {"keys": pd.Series, "return": pd.Series}
    placed = (rows.withColumn("shard", F.pandas_udf(shard_of, "int")("key")).repartitionByRange(shards, "shard")
              .sortWithinPartitions("shard", "key", "kind", F.col("url").asc_nulls_first()))

    def write(batches):
        store, path = fs.FileSystem.from_uri(folder)
        at, archive, last, refers_to, number, part = None, None, None, None, 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["shard"] != at:
                    if archive:
                        yield archive.close()
                    at, archive, part = row["shard"], None, 0
                if row["key"] != last:
                    last, refers_to, number = row["key"], None, 0
                if not row["kind"]:
                    refers_to = (row["first"],)
                    continue
                if archive is None:
                    archive, part = ArchiveFile(store, path, f"pages-{at:05d}-{part:05d}.warc.gz"), part + 1
                shared = refers_to or ((row["page_id"],) if number and len(row["payload"]) >= LEAST_SHARED else None)
                archive.add(*record(row["page_id"], row["url"], row["payload"], row["digest"], shared, number))
                number += 1
                if archive.bytes >= roll_bytes:
                    yield archive.close()
                    archive = None
        if archive:
            yield archive.close()

    def manifest(batches):
        for row in write(batches):
            yield pa.RecordBatch.from_pylist([dict(zip(("file", "records", "bytes", "sha256"), row, strict=True))])

    placed.mapInArrow(manifest, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def parsed_records(stream):
    """Records of an archive as dicts in the ``RECORDS`` layout; raises if a digest does not fit."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name] = value.strip()
        block = stream.read(int(fields["Content-Length"]))
        if fields["WARC-Type"] == "warcinfo":
            continue
        if fields["WARC-Block-Digest"] != f"sha256:{hashlib.sha256(block).hexdigest()}":
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        http, _, payload = block.partition(b"\r\n\r\n")
        page = lambda name: None if (x := fields[name].split(":")[2]) == "none" else int(x)
        revisit = fields["WARC-Type"] == "revisit"
        yield {"page_id": page("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
               "payload_bytes": int(http.rpartition(b"Content-Length:")[2]),
               "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
               "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To") if revisit else None,
               "payload": None if revisit else payload}


def read_archive(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the archives that the manifest in ``folder`` lists, one row per page.

    ``payload`` is null for revisits, and left out unless ``payloads``. Files are read record by
    record.
    """
    schema = RECORDS if payloads else RECORDS.removesuffix(", payload binary")
    names = [part.split()[0] for part in schema.split(", ")]

    def read(batches):
        store, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    held, size = [], 0
                    for row in parsed_records(stream):
                        held.append({n: row[n] for n in names})
                        size += row["payload_bytes"] if payloads else 100
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(held, arrow)
                            held, size = [], 0
                    yield pa.RecordBatch.from_pylist(held, arrow)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))
    files = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    return files.repartition(max(files.count(), 1), "file").mapInArrow(read, schema)
