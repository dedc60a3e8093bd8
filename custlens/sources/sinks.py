"""Writers for result tables and reports.

Every writer runs on the executors: results are written as Spark output folders,
never gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> str:
    """Persist a result as Parquet, optionally partitioned (e.g. by window)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_back(spark, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write a headed CSV table. ``single_file`` is for small, bounded results only."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", "true").csv(path)
    return path


def write_json(df: DataFrame, path: str) -> str:
    """Write rows as JSON lines (a one-row report becomes one JSON object)."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return path


def metric_rows(df: DataFrame, id_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot a report into (metric, value) rows; numeric columns become double."""
    value_cols = [c for c in df.columns if c not in id_cols]
    cast = df.select(*id_cols, *[F.col(c).cast("string").alias(c) for c in value_cols])
    return cast.unpivot(list(id_cols), value_cols, "metric", "value")


def write_report(df: DataFrame, path: str) -> str:
    """Write a report both as JSON and as metric/value CSV rows under ``path``."""
    write_json(df, f"{path}/json")
    write_csv(metric_rows(df), f"{path}/metrics", single_file=True)
    return path
