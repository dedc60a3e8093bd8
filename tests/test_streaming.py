"""Streaming jobs: the final tables equal the batch results, whatever the arrival order,
batch boundaries and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from custlens.plans import descriptive
from custlens.sources import retail
from custlens.streaming import jobs
from conftest import compare_with_sql


def _land_in_pieces(src: str, name: str, pieces: int, reverse: bool = False) -> tuple[str, list[str]]:
    """Split one table into files written in a scratch landing folder (returned unlisted)."""
    table = pq.read_table(src)
    step = -(-table.num_rows // pieces)
    staged = tempfile.mkdtemp(prefix="stage-")
    paths = []
    for i in range(pieces):
        part = table.slice(i * step, step)
        p = os.path.join(staged, f"{name}-{i:04d}.parquet")
        pq.write_table(part, p)
        paths.append(p)
    if reverse:
        paths.reverse()
    return tempfile.mkdtemp(prefix="landing-"), paths


def _arrive(landing: str, path: str) -> None:
    os.link(path, os.path.join(landing, os.path.basename(path)))


def test_ingest_survives_restarts(spark, sf_dir, duck):
    landing, files = _land_in_pieces(f"{sf_dir}/retail_lines.parquet", "retail_lines", 4)
    out = tempfile.mkdtemp(prefix="ingest-")
    for i, f in enumerate(files):
        _arrive(landing, f)
        # each start processes what has arrived and stops: a restart per file
        jobs.ingest_clean_lines(spark, landing, f"{out}/clean", f"{out}/ck").awaitTermination()
        if i == 1:
            # a second start with nothing new must not duplicate anything
            jobs.ingest_clean_lines(spark, landing, f"{out}/clean", f"{out}/ck").awaitTermination()
    compare_with_sql(spark.read.parquet(f"{out}/clean"), duck, retail.CLEAN_LOAD_SQL)


def test_monthly_kpis_with_late_files(spark, sf_dir, duck):
    landing, files = _land_in_pieces(f"{sf_dir}/retail_lines.parquet", "retail_lines", 3, reverse=True)
    out = tempfile.mkdtemp(prefix="kpis-")
    for f in files:
        _arrive(landing, f)
        jobs.monthly_kpis_stream(spark, landing, out).awaitTermination()
    compare_with_sql(jobs.read_monthly_kpis(spark, out), duck, descriptive.MONTHLY_ACTIVE_SQL)


def test_customer_state_upsert(spark, sf_dir, duck):
    landing, files = _land_in_pieces(f"{sf_dir}/retail_lines.parquet", "retail_lines", 3, reverse=True)
    out = tempfile.mkdtemp(prefix="cust-")
    for f in files:
        _arrive(landing, f)
        jobs.customer_state_stream(spark, landing, out).awaitTermination()
    compare_with_sql(jobs.read_customer_state(spark, out), duck, jobs.CUSTOMER_STATE_UPSERT_SQL)


def test_first_batch_without_clean_lines(spark, sf_dir, duck):
    """A stream whose first file holds only lines without a customer goes on with the next."""
    lines = pq.read_table(f"{sf_dir}/retail_lines.parquet")
    guests = lines.filter(lines["CustomerID"].is_null())
    landing, staged = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stage-")
    out = tempfile.mkdtemp(prefix="kpis-")
    for name, part in [("retail_lines-0", guests), ("retail_lines-1", lines.filter(lines["CustomerID"].is_valid()))]:
        pq.write_table(part, f"{staged}/{name}.parquet")
        _arrive(landing, f"{staged}/{name}.parquet")
        jobs.monthly_kpis_stream(spark, landing, out).awaitTermination()
        if part is guests:
            assert jobs.read_monthly_kpis(spark, out).count() == 0
    compare_with_sql(jobs.read_monthly_kpis(spark, out), duck, descriptive.MONTHLY_ACTIVE_SQL)


def _as_folder(spark, sf_dir: str, name: str) -> str:
    """A source folder where the table is itself a folder of part files."""
    landing = tempfile.mkdtemp(prefix="landing-")
    spark.read.parquet(f"{sf_dir}/{name}.parquet").repartition(3).write.parquet(f"{landing}/{name}.parquet")
    return landing


def test_customer_state_of_table_in_parts(spark, sf_dir, duck):
    found = jobs.run_customer_state_upsert(spark, _as_folder(spark, sf_dir, "retail_lines"))
    compare_with_sql(found, duck, jobs.CUSTOMER_STATE_UPSERT_SQL)


def test_monthly_kpis_of_table_in_parts(spark, sf_dir, duck):
    found = jobs.run_streaming_monthly_kpis(spark, _as_folder(spark, sf_dir, "retail_lines"))
    compare_with_sql(found, duck, descriptive.MONTHLY_ACTIVE_SQL)


def test_ingest_of_table_in_parts(spark, sf_dir, duck):
    found = jobs.run_retail_stream_ingest(spark, _as_folder(spark, sf_dir, "retail_lines"))
    compare_with_sql(found, duck, retail.CLEAN_LOAD_SQL)
