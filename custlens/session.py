"""Spark session defaults and shared-storage locations."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: naive timestamps are read and compared as UTC wall
# clock, adaptive execution re-plans joins and coalesces small shuffle partitions,
# and skewed join partitions are split at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Folders written by ``store`` in this process.
_stored: list[str] = []


def build_session(app_name: str = "custlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder in storage that the driver and every executor can reach.

    The folder lies below ``spark.checkpoint.dir``; where that is unset, below the
    session's checkpoint directory or else its warehouse. A fresh sub-folder per call
    keeps runs apart.
    """
    base = (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
            or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_scratch")
    return f"{base.rstrip('/')}/custlens-{purpose}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, purpose: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to shared storage once and return the stored rows, in one folder for each value of ``by``.

    Cuts the lineage: later steps read the files, and lost executors cost no recomputation.
    ``remove_stored`` deletes the files once no result needs them.
    """
    path = shared_dir(df.sparkSession, purpose)
    df.write.partitionBy(*by).parquet(path)
    _stored.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_stored(spark: SparkSession) -> None:
    """Delete the tables that ``store`` wrote in this process. Results that still read them must be saved first."""
    while _stored:
        path = spark._jvm.org.apache.hadoop.fs.Path(_stored.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


__all__ = ["DEFAULT_CONF", "build_session", "remove_stored", "shared_dir", "store"]
