"""Session settings and the shared work folder.

Jobs pin the session time zone to UTC, because every event time is a UTC
instant and Spark renders timestamps in the session zone.  Adaptive query
execution is left on so shuffle partitions coalesce and skewed join
partitions split at run time.

Tables a job writes on its own behalf (the clean events of the report suite,
prepared features, stream progress) live under the shared folder named by
`spark.checkpoint.dir`; it must be reachable from every executor, so no
machine-local default is ever assumed.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

def pin_utc(spark: SparkSession) -> None:
    """Render and parse zone-less times as UTC in this session."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder of `spark.checkpoint.dir`; raises when it is unset."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by the cluster "
            "for the tables and stream progress these jobs write"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A job's folder under the checkpoint root, keyed by the input it reads.

    Keying by input keeps runs over different tables apart while a rerun over
    the same input replaces its own output.
    """
    root = checkpoint_root(spark)
    parts = [root, "issuesift", job]
    if source is not None:
        parts.append(hashlib.sha1(source.encode("utf-8")).hexdigest()[:12])
    return "/".join(parts)


def run_path(spark: SparkSession, job: str) -> str:
    """A folder of this run alone, so that no later run changes a result still in use."""
    return work_path(spark, f"{job}/{uuid.uuid4().hex}")


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def spread_to_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to one partition per core when the input has fewer.

    For CPU-heavy per-row work (JSON validation, tokenizing, tree statistics)
    on an input stored as a few files.  With `keys`, rows of one key stay in
    one partition (for example one archive file, so each hour is written as
    one file).  Inputs that already span the cluster are returned unchanged,
    so large jobs pay no extra shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys)
