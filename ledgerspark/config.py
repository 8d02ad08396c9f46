"""Session settings and shared folders.

Jobs never pick machine-local folders themselves: lineage is cut by tables written into the folder
that the cluster names in ``spark.checkpoint.dir``, and every written table goes to a
path the caller passes in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a ledger job relies on. Adaptive execution re-plans joins and coalesces small shuffle
# partitions at run time and splits skewed join partitions; the session time zone pins the few
# conversions between zoned and zone-free timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerspark", **conf: str) -> SparkSession:
    """Return a session with the recommended settings; extra keyword settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session, or raise if there is none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that cut lineage need a shared folder")
    return root.rstrip("/")


def cut_lineage(df):
    """Write ``df`` as a Parquet table under the shared checkpoint folder and read it back.

    Used where a plan would otherwise be recomputed from the start (iterative rounds, results
    read by several later stages). A written table survives the loss of an executor, and unlike
    ``DataFrame.checkpoint()`` it takes its size statistics from the files rather than from the
    estimate of the plan that made it, which in iterative jobs grows every round.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "lineage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/ledgerspark/{name}-{uuid.uuid4().hex[:12]}"
