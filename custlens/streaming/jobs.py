"""Structured Streaming versions of the ingest and rollup jobs.

Sources are file streams with declared schemas: every new file in the landing folder
whose name, or whose folder's name, matches the table's pattern is a new piece of input. Progress lives in
a checkpoint, so a stopped job resumes where it left off.

Stateful rollups (monthly KPIs, customer state, loyalty baskets) use one pattern that
is exactly-once even when a micro-batch is replayed after a crash:

1. The batch is summarised at the grain that keeps distinct counts exact
   (month x customer x invoice, customer x invoice, basket) and written as the
   batch's own partition of a contributions table (``part=<p>/batch=<id>``), with
   dynamic partition overwrite, so a replay replaces rather than appends.
2. Only the state partitions the batch touched are recomputed from their
   contributions and overwritten in place. Late lines update the month, customer or
   basket they belong to; no line is ever dropped for lateness.

Partitions are months (KPIs) or hash buckets of the key (customer, basket), so one
batch rewrites a bounded slice of the state, and a hot key only makes its own bucket
larger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.columns import month_start
from custlens.sources.loyalty import BASKET_COLUMNS, BASKET_FIELDS, basket_aggregates
from custlens.sources.retail import canonical_lines, clean_retail
from custlens.sources.tables import LOYALTY_LINES, RETAIL_LINES

STATE_BUCKETS = 64


def file_stream(spark: SparkSession, landing_dir: str, pattern: str, schema,
                files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``landing_dir`` whose names match ``pattern``.

    A folder whose name matches counts as a table of many files, and all of them are read.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{landing_dir.rstrip('/')}/{pattern}")


def _overwrite_partitions(df: DataFrame, path: str, cols: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


def incremental_rollup(summarise: Callable[[DataFrame], DataFrame],
                       rollup: Callable[[DataFrame], DataFrame],
                       contrib_path: str, state_path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler: store the batch's contribution, then rebuild touched state.

    ``summarise(batch)`` returns rows with a ``part`` column; ``rollup(contributions)``
    returns the state rows (with ``part``) of the partitions it is given.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        contrib = summarise(batch).withColumn("batch", F.lit(int(batch_id)))
        _overwrite_partitions(contrib, contrib_path, ["part", "batch"])
        # the declared schema lets a first batch without any row pass
        stored = spark.read.schema(contrib.schema).parquet(contrib_path)
        touched = stored.filter(F.col("batch") == int(batch_id)).select("part").distinct()
        current = stored.join(F.broadcast(touched), "part", "left_semi")
        _overwrite_partitions(rollup(current), state_path, ["part"])
    return handle


def read_state(spark: SparkSession, path: str, summarise: Callable[[DataFrame], DataFrame],
               rollup: Callable[[DataFrame], DataFrame], source_schema) -> DataFrame:
    """The state table that ``incremental_rollup`` keeps, also while it has no rows."""
    schema = rollup(summarise(spark.createDataFrame([], source_schema))).schema
    return spark.read.schema(schema).parquet(path)


def run_stream(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    """Start a foreachBatch query; with ``available_now`` process what is there and stop."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# ----------------------------------------------------------------------------- ingest


def ingest_clean_lines(spark: SparkSession, landing_dir: str, out_path: str, checkpoint: str,
                       pattern: str = "retail_lines*.parquet", files_per_trigger: int | None = None,
                       available_now: bool = True):
    """Clean raw lines as files arrive and append them to the cleaned line table.

    The file sink commits each batch in its metadata log together with the source
    offsets, so restarts neither lose nor duplicate rows.
    """
    raw = file_stream(spark, landing_dir, pattern, RETAIL_LINES, files_per_trigger)
    clean = canonical_lines(clean_retail(raw))
    writer = (clean.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(out_path)


# ----------------------------------------------------------------------------- monthly KPIs


def _kpi_summary(batch: DataFrame) -> DataFrame:
    clean = clean_retail(batch)
    return clean.groupBy(month_start("InvoiceDate").alias("year_month"), "CustomerID", "Invoice").agg(
        F.sum("revenue").alias("revenue")).withColumn("part", F.date_format("year_month", "yyyy-MM"))


def _kpi_rollup(contrib: DataFrame) -> DataFrame:
    per = contrib.groupBy("part", "year_month").agg(
        F.countDistinct("CustomerID").alias("active_customers"),
        F.countDistinct("Invoice").alias("n_invoices"), F.sum("revenue").alias("rev"))
    return per.select(
        "part", "year_month", "active_customers", "n_invoices",
        F.round("rev", 2).cast("double").alias("revenue"),
        F.round(F.col("rev") / F.col("active_customers").cast("decimal(20,0)"), 2).cast("double")
        .alias("revenue_per_active"))


def monthly_kpis_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                        pattern: str = "retail_lines*.parquet", files_per_trigger: int | None = None,
                        available_now: bool = True):
    handler = incremental_rollup(_kpi_summary, _kpi_rollup, f"{out_dir}/contributions",
                                 f"{out_dir}/monthly_kpis")
    stream = file_stream(spark, landing_dir, pattern, RETAIL_LINES, files_per_trigger)
    return run_stream(stream, handler, f"{out_dir}/checkpoint", available_now)


def read_monthly_kpis(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_state(spark, f"{out_dir}/monthly_kpis", _kpi_summary, _kpi_rollup, RETAIL_LINES).select(
        "year_month", "active_customers", "n_invoices", "revenue", "revenue_per_active")


# ----------------------------------------------------------------------------- customer state


def _bucket(key: str, buckets: int = STATE_BUCKETS) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _customer_summary(batch: DataFrame) -> DataFrame:
    clean = clean_retail(batch)
    return clean.groupBy("CustomerID", "Invoice").agg(
        F.min("InvoiceDate").alias("first"), F.max("InvoiceDate").alias("last"),
        F.count(F.lit(1)).alias("n_lines"), F.sum("revenue").alias("revenue")).withColumn(
        "part", _bucket("CustomerID"))


def _customer_rollup(contrib: DataFrame) -> DataFrame:
    return contrib.groupBy("part", "CustomerID").agg(
        F.min("first").alias("first_purchase"), F.max("last").alias("last_purchase"),
        F.countDistinct("Invoice").alias("n_invoices"), F.sum("n_lines").alias("n_lines"),
        F.sum("revenue").cast("decimal(18,4)").alias("revenue"))


def customer_state_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                          pattern: str = "retail_lines*.parquet", files_per_trigger: int | None = None,
                          available_now: bool = True):
    handler = incremental_rollup(_customer_summary, _customer_rollup, f"{out_dir}/contributions",
                                 f"{out_dir}/customer_state")
    stream = file_stream(spark, landing_dir, pattern, RETAIL_LINES, files_per_trigger)
    return run_stream(stream, handler, f"{out_dir}/checkpoint", available_now)


def read_customer_state(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_state(spark, f"{out_dir}/customer_state", _customer_summary, _customer_rollup, RETAIL_LINES).select(
        F.col("CustomerID").alias("customer_id"), "first_purchase", "last_purchase", "n_invoices",
        "n_lines", "revenue")


# ----------------------------------------------------------------------------- loyalty baskets


def _basket_summary(batch: DataFrame) -> DataFrame:
    return batch.groupBy("client_id", "transaction_id").agg(*basket_aggregates()).withColumn(
        "part", _bucket("transaction_id"))


def _basket_rollup(contrib: DataFrame) -> DataFrame:
    return contrib.groupBy("part", "client_id", "transaction_id").agg(
        F.min("dt").alias("dt"), F.sum("qty").alias("qty"), F.sum("n_lines").alias("n_lines"),
        *[F.max(c).alias(c) for c in BASKET_FIELDS])


def basket_stream(spark: SparkSession, landing_dir: str, out_dir: str,
                  pattern: str = "loyalty_lines*.parquet", files_per_trigger: int | None = None,
                  available_now: bool = True):
    handler = incremental_rollup(_basket_summary, _basket_rollup, f"{out_dir}/contributions",
                                 f"{out_dir}/baskets")
    stream = file_stream(spark, landing_dir, pattern, LOYALTY_LINES, files_per_trigger)
    return run_stream(stream, handler, f"{out_dir}/checkpoint", available_now)


def read_baskets(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_state(spark, f"{out_dir}/baskets", _basket_summary, _basket_rollup, LOYALTY_LINES).select(*BASKET_COLUMNS)


# ----------------------------------------------------------------------------- jobs


def _out(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    from custlens.session import shared_dir
    return out_dir or shared_dir(spark, purpose)


def run_retail_stream_ingest(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest the retail line files of ``source_dir`` to completion and read the table back."""
    out = _out(spark, out_dir, "stream-ingest")
    ingest_clean_lines(spark, source_dir, f"{out}/clean_lines", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/clean_lines")


def run_streaming_monthly_kpis(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "stream-kpis")
    monthly_kpis_stream(spark, source_dir, out).awaitTermination()
    return read_monthly_kpis(spark, out)


def run_customer_state_upsert(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "stream-customers")
    customer_state_stream(spark, source_dir, out).awaitTermination()
    return read_customer_state(spark, out)


def run_loyalty_basket_stream(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    out = _out(spark, out_dir, "stream-baskets")
    basket_stream(spark, source_dir, out).awaitTermination()
    return read_baskets(spark, out)


CUSTOMER_STATE_UPSERT_SQL = """
SELECT CustomerID AS customer_id, MIN(InvoiceDate) AS first_purchase, MAX(InvoiceDate) AS last_purchase,
  COUNT(DISTINCT Invoice) AS n_invoices, COUNT(*) AS n_lines,
  CAST(SUM(CAST(CAST(Quantity AS DECIMAL(20,0)) * CAST(Price AS DECIMAL(18,4)) AS DECIMAL(18,4))) AS DECIMAL(18,4)) AS revenue
FROM retail_lines WHERE CustomerID IS NOT NULL AND Quantity > 0 AND Price > 0 GROUP BY 1"""
