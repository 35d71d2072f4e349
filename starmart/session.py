"""Session helpers: recommended configuration and shared storage locations."""

from __future__ import annotations

import uuid
from math import ceil

from pyspark.sql import DataFrame, SparkSession

# Settings every job in this package relies on. The session time zone pins
# date arithmetic on timestamps (create_ts) to UTC; AQE re-plans joins and
# coalesces small shuffle partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "starmart", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


ROWS_PER_TASK = 250_000


def deal_out(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt out by ``keys`` into tasks of about ``ROWS_PER_TASK`` rows.

    For grouping and joining by keys that rarely repeat: each group takes memory
    there, and file splits and shuffle partitions sized by compressed bytes may
    hold many millions of them.
    """
    # With fewer partitions than the session's default a join would deal the rows out again.
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, ceil(rows / ROWS_PER_TASK)), *keys)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context).

    Lineage cuts, staging tables and streaming checkpoints all live below it, so
    they survive the loss of any executor. The folder must be on storage every
    executor reaches (HDFS, S3, a shared mount), never a machine-local path.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder for checkpoints "
            "and staging tables before running warehouse jobs"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of ``purpose``."""
    return f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used before a table is overwritten from a plan that reads the same table, and
    to pin nondeterministic steps (such as id assignment) so a lost executor
    recomputes from stored data instead of re-running the whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint root and return the written table.

    Like ``cut_lineage``, but compressed and read by column: the better choice
    for tables that grow with the input. The folder stays until the checkpoint
    root is cleaned, since the result is read from it later.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
