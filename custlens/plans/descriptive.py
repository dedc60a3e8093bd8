"""Descriptive customer analytics over cleaned invoice lines.

Recency/frequency/monetary tables, cohorts and retention, country revenue, churn
candidates, monthly activity, quintile segments and the overview-page figures.

All per-customer work is a ``groupBy`` on the customer key (partial aggregation
runs map-side, so a customer holding a tenth of all lines is pre-combined before the
shuffle). Global orderings over customers use the distributed ranking of
``custlens.operators.ranking``; only bounded results (top-k lists, a few countries,
grid cells) use plain windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.functions.columns import calendar_days, elapsed_days, month_start
from custlens.operators.ranking import ntile, percentiles, rank_rows
from custlens.session import shared_dir
from custlens.sources.retail import UPLOAD_CLEAN_SQL, clean_lines, raw_lines, upload_lines
from custlens.sources.sinks import write_json

HOME_COUNTRY = "United Kingdom"
SEGMENT_RULES = [(13, "Champion"), (10, "Loyal"), (7, "At-Risk"), (5, "Lost")]
SEGMENT_OTHER = "New"
TIER_NAMES = ["Q1_Low", "Q2_MidLow", "Q3_MidHigh", "Q4_High"]
CHURN_SEGMENTS = ["At-Risk", "Lapsed", "Lost"]


def round_money(dec: F.Column, places: int = 2) -> F.Column:
    """Round a decimal half-up and return it as double."""
    return F.round(dec, places).cast("double")


def customer_totals(clean: DataFrame) -> DataFrame:
    """Per customer: exact revenue, distinct invoices, first/last time, usual country.

    The usual country is the most frequent one over the customer's lines, ties to the
    smallest text.
    """
    return clean.groupBy("CustomerID").agg(
        F.sum("revenue").alias("revenue_dec"),
        F.countDistinct("Invoice").alias("Frequency"),
        F.min("InvoiceDate").alias("first_ts"),
        F.max("InvoiceDate").alias("last_ts"),
        F.mode("Country", True).alias("Country"),
    )


def with_snapshot(customers: DataFrame, days_after: int = 1) -> DataFrame:
    """Attach snapshot = date of the latest purchase plus ``days_after`` days.

    The snapshot is a one-row aggregate broadcast to every row, so the plan stays lazy
    and nothing goes through the driver.
    """
    snap = customers.agg(F.date_add(F.to_date(F.max("last_ts")), days_after).alias("snapshot"))
    return customers.crossJoin(F.broadcast(snap))


def rfm_metrics(clean: DataFrame, snapshot: str | None = None) -> DataFrame:
    """Recency (calendar days), frequency, monetary and order value per customer."""
    cust = customer_totals(clean)
    cust = (with_snapshot(cust) if snapshot is None
            else cust.withColumn("snapshot", F.to_date(F.lit(snapshot))))
    return cust.filter(F.col("revenue_dec") > 0).select(
        F.col("CustomerID"),
        calendar_days("last_ts", "snapshot").cast("int").alias("Recency"),
        F.col("Frequency"),
        round_money(F.col("revenue_dec")).alias("Monetary"),
        round_money(F.col("revenue_dec") / F.col("Frequency").cast("decimal(20,0)"))
        .alias("AvgOrderValue"),
        F.to_date("first_ts").alias("FirstPurchase"),
        F.to_date("last_ts").alias("LastPurchase"),
        F.col("Country"),
    )


def cohort_activity(clean: DataFrame) -> DataFrame:
    """Distinct (customer, month) activity with each customer's first-purchase month."""
    active = clean.select("CustomerID", month_start("InvoiceDate").alias("obs_month")).distinct()
    first = active.groupBy("CustomerID").agg(F.min("obs_month").alias("cohort_month"))
    return active.join(first, "CustomerID")


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Active customers per (cohort month, observed month) with the month offset."""
    act = cohort_activity(clean)
    return act.groupBy("cohort_month", "obs_month").agg(
        F.count(F.lit(1)).alias("active_customers")).select(
        "cohort_month", "obs_month",
        (F.months_between("obs_month", "cohort_month")).cast("int").alias("month_offset"),
        "active_customers")


def retention_matrix(cohorts: DataFrame, max_offset: int = 12) -> DataFrame:
    """Cohort x offset grid of 100 x active / cohort size; null where nobody is active."""
    size = cohorts.filter(F.col("month_offset") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size"))
    grid = (cohorts.filter(F.col("month_offset").between(0, max_offset))
            .groupBy("cohort_month").pivot("month_offset", list(range(max_offset + 1)))
            .agg(F.first("active_customers")))
    out = grid.join(size, "cohort_month", "left")
    return out.select(
        "cohort_month", F.col("cohort_size").cast("bigint"),
        *[(F.col(str(k)) * 100.0 / F.col("cohort_size")).alias(f"m_{k}")
          for k in range(max_offset + 1)])


def top_customers(clean: DataFrame, k: int = 100) -> DataFrame:
    """The k highest-revenue customers with shares of the total of rounded revenues."""
    cust = customer_totals(clean).select(
        "CustomerID", round_money(F.col("revenue_dec")).alias("total_revenue"),
        F.col("Frequency").alias("n_invoices"),
        F.to_date("first_ts").alias("first_purchase"), F.to_date("last_ts").alias("last_purchase"),
        F.col("Country").alias("country"),
        F.round(F.col("revenue_dec"), 2).alias("rounded_dec"))
    total = cust.agg(F.sum("rounded_dec").cast("double").alias("grand_total"))
    top = cust.orderBy(F.col("total_revenue").desc(), F.col("CustomerID").asc()).limit(k)
    w = Window.orderBy(F.col("total_revenue").desc(), F.col("CustomerID").asc())
    ranked = top.crossJoin(F.broadcast(total)).select(
        F.row_number().over(w).cast("int").alias("rank"), "*",
        F.sum("total_revenue").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("_cum"))
    return ranked.select(
        "rank", "CustomerID", "total_revenue", "n_invoices", "first_purchase", "last_purchase",
        "country",
        F.round(F.col("total_revenue") * 100.0 / F.col("grand_total"), 3).alias("pct_of_total_revenue"),
        F.round(F.col("_cum") * 100.0 / F.col("grand_total"), 3).alias("cumulative_pct"))


def revenue_by_country(clean: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Customers, invoices, revenue and revenue share per exact country text."""
    per = clean.groupBy("Country").agg(
        F.countDistinct("CustomerID").alias("n_customers"),
        F.countDistinct("Invoice").alias("n_invoices"),
        F.sum("revenue").alias("rev"))
    # the country table is small (one row per country), so a global window is bounded
    w = Window.partitionBy(F.lit(0))
    return per.select(
        "Country", "n_customers", "n_invoices",
        round_money(F.col("rev")).alias("total_revenue"),
        round_money(F.col("rev") / F.col("n_customers").cast("decimal(20,0)"))
        .alias("revenue_per_customer"),
        F.round(F.col("rev").cast("double") * 100.0 / F.sum(F.col("rev").cast("double")).over(w), 3)
        .alias("pct_of_revenue"),
        F.when(F.col("Country") == home, "UK").otherwise("Non-UK").alias("region"))


def home_abroad_rollup(countries: DataFrame) -> DataFrame:
    """Home market versus the rest: summed customers and rounded revenue."""
    return countries.groupBy("region").agg(
        F.sum("n_customers").cast("bigint").alias("n_customers"),
        F.sum(F.col("total_revenue").cast("decimal(20,2)")).alias("_rev")).select(
        "region", "n_customers", F.col("_rev").cast("double").alias("total_revenue"),
        (F.col("_rev").cast("double") / F.col("n_customers")).alias("revenue_per_customer"))


def churn_candidates(clean: DataFrame) -> DataFrame:
    """Customers gone over 90 days, with revenue quartile tier over all customers."""
    cust = with_snapshot(customer_totals(clean)).select(
        "CustomerID", calendar_days("last_ts", "snapshot").cast("int").alias("recency_days"),
        F.col("Frequency").alias("frequency"), round_money(F.col("revenue_dec")).alias("monetary"))
    tiered = ntile(cust, "monetary", "CustomerID", 4, "_tile")
    tier = F.element_at(F.array(*[F.lit(t) for t in TIER_NAMES]), F.col("_tile"))
    return tiered.filter(F.col("recency_days") > 90).select(
        "CustomerID", "recency_days", "frequency", "monetary", tier.alias("monetary_tier"),
        F.when(F.col("recency_days") <= 180, "At-Risk")
        .when(F.col("recency_days") <= 365, "Lapsed").otherwise("Lost").alias("churn_segment"))


def churn_tier_crosstab(churn: DataFrame, clean: DataFrame) -> DataFrame:
    """Candidates per (churn segment, tier), zero-filled, and their share of all customers."""
    spark = churn.sparkSession
    cells = spark.createDataFrame(
        [(s, t) for s in CHURN_SEGMENTS for t in TIER_NAMES], "churn_segment string, monetary_tier string")
    counts = churn.groupBy("churn_segment", "monetary_tier").agg(F.count(F.lit(1)).alias("n"))
    share = churn.agg(F.count(F.lit(1)).alias("cand")).crossJoin(
        clean.agg(F.countDistinct("CustomerID").alias("all"))).select(
        (F.col("cand") / F.col("all")).alias("candidate_share"))
    return (F.broadcast(cells).join(counts, ["churn_segment", "monetary_tier"], "left")
            .crossJoin(F.broadcast(share))
            .select("churn_segment", "monetary_tier",
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n_customers"),
                    "candidate_share"))


def monthly_active(clean: DataFrame) -> DataFrame:
    """Per calendar month: distinct customers and invoices, revenue, revenue per customer."""
    per = clean.groupBy(month_start("InvoiceDate").alias("year_month")).agg(
        F.countDistinct("CustomerID").alias("active_customers"),
        F.countDistinct("Invoice").alias("n_invoices"),
        F.sum("revenue").alias("rev"))
    return per.select(
        "year_month", "active_customers", "n_invoices", round_money(F.col("rev")).alias("revenue"),
        round_money(F.col("rev") / F.col("active_customers").cast("decimal(20,0)"))
        .alias("revenue_per_active"))


def segment_name(score: F.Column) -> F.Column:
    expr = None
    for threshold, name in SEGMENT_RULES:
        expr = (F.when(score >= threshold, name) if expr is None
                else expr.when(score >= threshold, name))
    return expr.otherwise(SEGMENT_OTHER)


def rfm_segments(clean: DataFrame) -> DataFrame:
    """Quintile scores for recency (reversed), frequency and revenue, and the segment name."""
    base = rfm_metrics(clean).drop("FirstPurchase", "LastPurchase")
    scored = ntile(base, "Recency", "CustomerID", 5, "_r_tile")
    scored = ntile(scored, "Frequency", "CustomerID", 5, "F_score")
    scored = ntile(scored, "Monetary", "CustomerID", 5, "M_score")
    scored = scored.withColumn("R_score", (6 - F.col("_r_tile")).cast("int"))
    total = (F.col("R_score") + F.col("F_score") + F.col("M_score")).cast("int")
    return scored.select(
        "CustomerID", "Recency", "Frequency", "Monetary", "AvgOrderValue", "Country",
        "R_score", "F_score", "M_score", total.alias("RFM_score"),
        segment_name(total).alias("RFM_Segment"))


def segment_summary(segments: DataFrame) -> DataFrame:
    """Count, mean, total and quartiles of Monetary per segment, and the customer share."""
    stats = segments.groupBy("RFM_Segment").agg(
        F.count(F.lit(1)).alias("n_customers"), F.avg("Monetary").alias("mean_monetary"),
        F.sum(F.col("Monetary").cast("decimal(20,2)")).cast("double").alias("total_monetary"))
    q = percentiles(segments, "Monetary", [0.25, 0.5, 0.75], ["RFM_Segment"], id_col="CustomerID")
    total = segments.agg(F.count(F.lit(1)).alias("_all"))
    return stats.join(q, "RFM_Segment").crossJoin(F.broadcast(total)).select(
        "RFM_Segment", "n_customers", "mean_monetary", "total_monetary",
        F.col("p0").alias("p25"), F.col("p1").alias("median"), F.col("p2").alias("p75"),
        (F.col("n_customers") / F.col("_all")).alias("share_customers"))


def rfm_grid(segments: DataFrame) -> DataFrame:
    """All 25 recency-by-frequency cells with count and mean revenue, zero-filled."""
    spark = segments.sparkSession
    cells = spark.range(1, 6).select(F.col("id").cast("int").alias("R_score")).crossJoin(
        spark.range(1, 6).select(F.col("id").cast("int").alias("F_score")))
    agg = segments.groupBy("R_score", "F_score").agg(
        F.count(F.lit(1)).alias("n"), F.avg("Monetary").alias("mean_monetary"))
    return F.broadcast(cells).join(agg, ["R_score", "F_score"], "left").select(
        "R_score", "F_score", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "mean_monetary")


def rfm_cell_drilldown(segments: DataFrame, k: int = 20) -> DataFrame:
    """Top k customers by revenue in each recency-by-frequency cell, with the cell size.

    The cells are few, but each can be large, so ranks come from the distributed
    ranking grouped by cell rather than one window task per cell.
    """
    ranked = rank_rows(segments, [("Monetary", "desc"), ("CustomerID", "asc")],
                       group=["R_score", "F_score"], rank_col="rank", size_col="n_in_cell")
    return ranked.filter(F.col("rank") <= k).select(
        "R_score", "F_score", F.col("rank").cast("int"), "CustomerID", "Monetary", "Recency",
        "Frequency", "Country", "RFM_Segment", F.col("n_in_cell").cast("bigint"))


def dashboard_kpis(segments: DataFrame, monthly: DataFrame) -> DataFrame:
    """One row of overview figures from the segment table and the monthly table."""
    cust = segments.agg(
        F.sum(F.col("Monetary").cast("decimal(20,2)")).cast("double").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_customers"),
        F.avg("AvgOrderValue").alias("avg_order_value"),
        (F.avg(F.when(F.col("Recency") <= 90, 1.0).otherwise(0.0)) * 100.0).alias("retention_90d"))
    months = monthly.agg(F.sum("n_invoices").cast("bigint").alias("total_invoices"),
                         F.min("year_month").alias("month_min"),
                         F.max("year_month").alias("month_max"))
    return cust.crossJoin(months).select(
        "total_revenue", "total_customers", "total_invoices", "avg_order_value", "retention_90d",
        "month_min", "month_max")


RAW_COLUMNS = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price",
               "CustomerID", "Country"]


def data_profile(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """(metric, value) profile: counts, span, revenue at three grains, raw nulls."""
    counts = clean.agg(
        F.count(F.lit(1)).cast("double").alias("lines"),
        F.countDistinct("CustomerID").cast("double").alias("customers"),
        F.countDistinct("Invoice").cast("double").alias("baskets"),
        F.countDistinct("StockCode").cast("double").alias("products"),
        F.countDistinct("Country").cast("double").alias("countries"),
        calendar_days(F.min("InvoiceDate"), F.max("InvoiceDate")).cast("double").alias("span_days"))
    rows = [counts.unpivot([], counts.columns, "metric", "value")]
    grains = {
        "line": clean.select(F.col("revenue").cast("double").alias("v"),
                             F.xxhash64("Invoice", "StockCode", "InvoiceDate", "CustomerID",
                                        "Quantity", "Price").alias("_id")),
        "basket": clean.groupBy("Invoice").agg(F.sum("revenue").cast("double").alias("v"))
        .withColumnRenamed("Invoice", "_id"),
        "customer": clean.groupBy("CustomerID").agg(F.sum("revenue").cast("double").alias("v"))
        .withColumnRenamed("CustomerID", "_id"),
    }
    for grain, frame in grains.items():
        stats = frame.agg(F.avg("v").alias(f"{grain}_revenue_mean"),
                          F.max("v").alias(f"{grain}_revenue_max"))
        med = percentiles(frame, "v", [0.5], id_col="_id").select(
            F.col("p0").alias(f"{grain}_revenue_median"))
        both = stats.crossJoin(med).select(f"{grain}_revenue_mean", f"{grain}_revenue_median",
                                           f"{grain}_revenue_max")
        rows.append(both.unpivot([], both.columns, "metric", "value"))
    nulls = raw.agg(F.count(F.lit(1)).cast("double").alias("raw_lines"),
                    *[F.count_if(F.col(c).isNull()).cast("double").alias(f"nulls_{c}")
                      for c in RAW_COLUMNS])
    rows.append(nulls.unpivot([], nulls.columns, "metric", "value"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def top_countries(clean: DataFrame, k: int = 10) -> DataFrame:
    """Top k countries by line count and by revenue, with their share of the total."""
    per = clean.groupBy("Country").agg(F.count(F.lit(1)).cast("double").alias("lines"),
                                       F.sum("revenue").cast("double").alias("revenue"))
    long = per.unpivot(["Country"], ["lines", "revenue"], "measure", "value")
    # one row per country and measure: a bounded table, so plain windows are fine
    w = Window.partitionBy("measure").orderBy(F.col("value").desc(), F.col("Country").asc())
    ranked = long.select("measure", F.row_number().over(w).cast("int").alias("rank"), "Country",
                         "value", (F.col("value") * 100.0 / F.sum("value").over(
                             Window.partitionBy("measure"))).alias("share_pct"))
    return ranked.filter(F.col("rank") <= k)


def spend_histogram(clean: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width histograms of customer revenue on raw, log10 and log1p scales."""
    spark = clean.sparkSession
    x = clean.groupBy("CustomerID").agg(F.sum("revenue").cast("double").alias("x"))
    values = x.select(F.explode(F.array(
        F.struct(F.lit("raw").alias("transform"), F.col("x").alias("v")),
        F.struct(F.lit("log10").alias("transform"), F.when(F.col("x") > 0, F.log10("x")).alias("v")),
        F.struct(F.lit("log1p").alias("transform"), F.when(F.col("x") > 0, F.log1p("x")).alias("v")))).alias("t")).select(
        "t.transform", "t.v").filter(F.col("v").isNotNull())
    rng = values.groupBy("transform").agg(F.min("v").alias("lo0"), F.max("v").alias("hi0"))
    rng = rng.select(
        "transform",
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    binned = values.join(F.broadcast(rng), "transform").withColumn(
        "bin", F.least(F.floor((F.col("v") - F.col("lo")) / F.col("w")) + 1, F.lit(bins)).cast("int"))
    counts = binned.groupBy("transform", "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = F.broadcast(rng).crossJoin(
        spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")))
    return grid.join(counts, ["transform", "bin"], "left").select(
        "transform", "bin", (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def rfm_quartile_counts(clean: DataFrame) -> DataFrame:
    """Customers per quartile bucket of recency, frequency and revenue."""
    cust = clean.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("last_ts"), F.countDistinct("Invoice").alias("frequency"),
        F.sum("revenue").cast("double").alias("monetary"))
    snap = cust.agg((F.max("last_ts") + F.expr("INTERVAL 24 HOURS")).alias("snap"))
    cust = cust.crossJoin(F.broadcast(snap)).select(
        "CustomerID", elapsed_days("last_ts", "snap").cast("double").alias("recency"),
        "frequency", "monetary")
    parts = []
    for dim in ["recency", "monetary"]:
        edges = percentiles(cust, dim, [0.0, 0.25, 0.5, 0.75, 1.0], id_col="CustomerID").select(
            F.array_sort(F.array_distinct(F.array("p0", "p1", "p2", "p3", "p4"))).alias("edges"))
        b = cust.crossJoin(F.broadcast(edges)).select(
            F.lit(dim).alias("dimension"),
            (F.size(F.filter(F.slice("edges", 2, 4), lambda e: e < F.col(dim))) + 1)
            .cast("int").alias("bucket"))
        parts.append(b)
    ranked = rank_rows(cust, [("frequency", "asc"), ("CustomerID", "asc")], rank_col="_r",
                       size_col="_nn")
    parts.append(ranked.select(F.lit("frequency").alias("dimension"),
                               F.ceil(F.col("_r") * 4 / F.col("_nn")).cast("int").alias("bucket")))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.groupBy("dimension", "bucket").agg(F.count(F.lit(1)).alias("n_customers"))


def threshold_scores(df: DataFrame, value: str, id_col: str, out: str) -> DataFrame:
    """Score 1-5 by value thresholds t_p = sorted value at floor(p (n - 1)); ties share a score."""
    ranked = rank_rows(df.select(id_col, value), [(value, "asc"), (id_col, "asc")],
                       rank_col="_r", size_col="_nn")
    cuts = [0.2, 0.4, 0.6, 0.8]
    conds = [F.col("_r") == F.floor(F.lit(p) * (F.col("_nn") - 1)) + 1 for p in cuts]
    any_cut = conds[0] | conds[1] | conds[2] | conds[3]
    thresholds = ranked.filter(any_cut).agg(*[
        F.max(F.when(c, F.col(value))).alias(f"t{i}") for i, c in enumerate(conds)])
    scored = df.crossJoin(F.broadcast(thresholds))
    score = (F.when(F.col(value) <= F.col("t0"), 1).when(F.col(value) <= F.col("t1"), 2)
             .when(F.col(value) <= F.col("t2"), 3).when(F.col(value) <= F.col("t3"), 4).otherwise(5))
    return scored.withColumn(out, score.cast("int")).drop("t0", "t1", "t2", "t3")


def rfm_threshold_segments(upload: DataFrame) -> DataFrame:
    """Threshold-based RFM scores of cleaned upload rows (equal values share a score)."""
    cust = upload.groupBy("customer_id").agg(
        F.max("date").alias("last"), F.countDistinct("basket_id").alias("f"),
        F.sum("revenue").alias("m"))
    snap = cust.agg((F.max("last") + F.expr("INTERVAL 24 HOURS")).alias("snap"))
    cust = cust.crossJoin(F.broadcast(snap)).select(
        "customer_id", elapsed_days("last", "snap").alias("r"), "f", "m")
    scored = threshold_scores(cust, "r", "customer_id", "r_score")
    scored = threshold_scores(scored, "f", "customer_id", "f_score")
    scored = threshold_scores(scored, "m", "customer_id", "m_score")
    total = (6 - F.col("r_score")) + F.col("f_score") + F.col("m_score")
    return scored.select("customer_id", F.col("r").cast("bigint"), F.col("f").cast("bigint"),
                         F.col("m").cast("double"), "r_score", "f_score", "m_score",
                         segment_name(total).alias("segment"))


def systematic_sample(rfm: DataFrame, m: int = 1500) -> DataFrame:
    """Evenly spaced customers by id: position floor(i n / m) for i < m (all if n <= m)."""
    ranked = rank_rows(rfm, [("CustomerID", "asc")], rank_col="_r", size_col="_nn")
    pos = F.col("_r") - 1
    n = F.col("_nn")
    # position p is picked when some i has floor(i n / m) = p, i.e. i = ceil(p m / n) and i n < (p + 1) m
    i = F.ceil(pos * m / n)
    picked = F.when(n <= m, pos).when((i * n < (pos + 1) * m) & (i < m), i)
    return ranked.withColumn("sample_pos", picked.cast("int")).filter(
        F.col("sample_pos").isNotNull()).select("sample_pos", "CustomerID", "Recency", "Frequency",
                                                "Monetary")


# ----------------------------------------------------------------------------- jobs


def run_rfm_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_metrics(clean_lines(spark, source_dir))


def run_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return cohort_retention(clean_lines(spark, source_dir))


def run_top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_customers(clean_lines(spark, source_dir))


def run_revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_by_country(clean_lines(spark, source_dir))


def run_churn_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    return churn_candidates(clean_lines(spark, source_dir))


def run_monthly_active(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_active(clean_lines(spark, source_dir))


def run_rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_segments(clean_lines(spark, source_dir))


def run_retention_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention_matrix(cohort_retention(clean_lines(spark, source_dir)))


def run_home_abroad_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return home_abroad_rollup(revenue_by_country(clean_lines(spark, source_dir)))


def run_churn_tier_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = clean_lines(spark, source_dir)
    return churn_tier_crosstab(churn_candidates(clean), clean)


def run_segment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return segment_summary(rfm_segments(clean_lines(spark, source_dir)))


def run_rfm_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_grid(rfm_segments(clean_lines(spark, source_dir)))


def run_rfm_cell_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_cell_drilldown(rfm_segments(clean_lines(spark, source_dir)))


def run_dashboard_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = clean_lines(spark, source_dir)
    return dashboard_kpis(rfm_segments(clean), monthly_active(clean))


def run_data_profile(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the profile as a JSON report and return the report's rows."""
    profile = data_profile(raw_lines(spark, source_dir), clean_lines(spark, source_dir))
    path = write_json(profile, f"{out_dir or shared_dir(spark, 'profile')}/data_profile")
    return spark.read.schema(profile.schema).json(path)


def run_top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_countries(clean_lines(spark, source_dir))


def run_spend_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return spend_histogram(clean_lines(spark, source_dir))


def run_rfm_quartile_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_quartile_counts(clean_lines(spark, source_dir))


def run_rfm_threshold_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_threshold_segments(upload_lines(spark, source_dir))


def run_systematic_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return systematic_sample(rfm_metrics(clean_lines(spark, source_dir)))


# ----------------------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables (registered as views under their names) that
# state the same results; the tests compare each job with its statement.

CLEAN_CTE = """clean AS (
  SELECT *, CAST(CAST(Quantity AS DECIMAL(20,0)) * CAST(Price AS DECIMAL(18,4)) AS DECIMAL(18,4)) AS revenue
  FROM retail_lines WHERE CustomerID IS NOT NULL AND Quantity > 0 AND Price > 0)"""

# half-up rounding of a non-negative exact 4-place decimal divided by a positive count
def _ratio2(num: str, den: str) -> str:
    return f"((CAST({num} * 10000 AS HUGEINT) + 50 * ({den})) // (100 * ({den}))) / 100.0"


CUSTOMER_CTE = CLEAN_CTE + """,
country_counts AS (SELECT CustomerID, Country, COUNT(*) AS c FROM clean GROUP BY 1, 2),
usual AS (SELECT CustomerID, Country FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY CustomerID ORDER BY c DESC, Country ASC) AS rn
  FROM country_counts) WHERE rn = 1),
cust AS (
  SELECT c.CustomerID, SUM(revenue) AS rev, COUNT(DISTINCT Invoice) AS freq,
         MIN(InvoiceDate) AS first_ts, MAX(InvoiceDate) AS last_ts
  FROM clean c GROUP BY 1),
snap AS (SELECT CAST(MAX(last_ts) AS DATE) + 1 AS snapshot FROM cust),
rfm AS (
  SELECT cust.CustomerID, CAST(date_diff('day', CAST(last_ts AS DATE), snapshot) AS INTEGER) AS Recency,
         freq AS Frequency, CAST(ROUND(rev, 2) AS DOUBLE) AS Monetary,
         """ + _ratio2("rev", "freq") + """ AS AvgOrderValue,
         CAST(first_ts AS DATE) AS FirstPurchase, CAST(last_ts AS DATE) AS LastPurchase,
         usual.Country
  FROM cust JOIN usual USING (CustomerID), snap WHERE rev > 0)"""

RFM_METRICS_SQL = "WITH " + CUSTOMER_CTE + " SELECT * FROM rfm"

COHORT_RETENTION_SQL = "WITH " + CLEAN_CTE + """,
act AS (SELECT DISTINCT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS obs_month FROM clean),
first AS (SELECT CustomerID, MIN(obs_month) AS cohort_month FROM act GROUP BY 1)
SELECT cohort_month, obs_month,
  CAST((year(obs_month) - year(cohort_month)) * 12 + month(obs_month) - month(cohort_month) AS INTEGER) AS month_offset,
  COUNT(*) AS active_customers
FROM act JOIN first USING (CustomerID) GROUP BY 1, 2"""

TOP_CUSTOMERS_SQL = "WITH " + CUSTOMER_CTE + """,
t AS (SELECT cust.CustomerID, CAST(ROUND(rev, 2) AS DOUBLE) AS total_revenue, ROUND(rev, 2) AS rdec,
        freq AS n_invoices, CAST(first_ts AS DATE) AS first_purchase, CAST(last_ts AS DATE) AS last_purchase,
        usual.Country AS country FROM cust JOIN usual USING (CustomerID)),
g AS (SELECT CAST(SUM(rdec) AS DOUBLE) AS grand FROM t),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY total_revenue DESC, CustomerID) AS rank,
        SUM(total_revenue) OVER (ORDER BY total_revenue DESC, CustomerID ROWS UNBOUNDED PRECEDING) AS cum FROM t)
SELECT CAST(rank AS INTEGER) AS rank, CustomerID, total_revenue, n_invoices, first_purchase, last_purchase, country,
  ROUND(total_revenue * 100.0 / grand, 3) AS pct_of_total_revenue, ROUND(cum * 100.0 / grand, 3) AS cumulative_pct
FROM r, g WHERE rank <= 100"""

REVENUE_BY_COUNTRY_SQL = "WITH " + CLEAN_CTE + """,
p AS (SELECT Country, COUNT(DISTINCT CustomerID) AS n_customers, COUNT(DISTINCT Invoice) AS n_invoices,
        SUM(revenue) AS rev FROM clean GROUP BY 1)
SELECT Country, n_customers, n_invoices, CAST(ROUND(rev, 2) AS DOUBLE) AS total_revenue,
  """ + _ratio2("rev", "n_customers") + """ AS revenue_per_customer,
  ROUND(CAST(rev AS DOUBLE) * 100.0 / SUM(CAST(rev AS DOUBLE)) OVER (), 3) AS pct_of_revenue,
  CASE WHEN Country = 'United Kingdom' THEN 'UK' ELSE 'Non-UK' END AS region
FROM p"""

HOME_ABROAD_ROLLUP_SQL = "WITH c AS (" + REVENUE_BY_COUNTRY_SQL.replace("WITH ", "WITH ", 1) + """)
SELECT region, CAST(SUM(n_customers) AS BIGINT) AS n_customers, CAST(SUM(CAST(total_revenue AS DECIMAL(20,2))) AS DOUBLE) AS total_revenue,
  CAST(SUM(CAST(total_revenue AS DECIMAL(20,2))) AS DOUBLE) / SUM(n_customers) AS revenue_per_customer
FROM c GROUP BY 1"""

CHURN_CANDIDATES_SQL = "WITH " + CUSTOMER_CTE + """,
t AS (SELECT cust.CustomerID, CAST(date_diff('day', CAST(last_ts AS DATE), snapshot) AS INTEGER) AS recency_days,
        freq AS frequency, CAST(ROUND(rev, 2) AS DOUBLE) AS monetary FROM cust, snap),
q AS (SELECT *, NTILE(4) OVER (ORDER BY monetary, CustomerID) AS tile FROM t)
SELECT CustomerID, recency_days, frequency, monetary,
  ['Q1_Low', 'Q2_MidLow', 'Q3_MidHigh', 'Q4_High'][tile] AS monetary_tier,
  CASE WHEN recency_days <= 180 THEN 'At-Risk' WHEN recency_days <= 365 THEN 'Lapsed' ELSE 'Lost' END AS churn_segment
FROM q WHERE recency_days > 90"""

CHURN_TIER_CROSSTAB_SQL = "WITH ch AS (" + CHURN_CANDIDATES_SQL + "), " + CLEAN_CTE.replace("clean AS", "cl AS") + """,
cells AS (SELECT s AS churn_segment, t AS monetary_tier FROM (SELECT unnest(['At-Risk', 'Lapsed', 'Lost']) AS s)
          CROSS JOIN (SELECT unnest(['Q1_Low', 'Q2_MidLow', 'Q3_MidHigh', 'Q4_High']) AS t)),
cnt AS (SELECT churn_segment, monetary_tier, COUNT(*) AS n FROM ch GROUP BY 1, 2),
sh AS (SELECT (SELECT COUNT(*) FROM ch) / (SELECT COUNT(DISTINCT CustomerID) FROM cl) AS candidate_share)
SELECT churn_segment, monetary_tier, CAST(COALESCE(n, 0) AS BIGINT) AS n_customers, candidate_share
FROM cells LEFT JOIN cnt USING (churn_segment, monetary_tier), sh"""

MONTHLY_ACTIVE_SQL = "WITH " + CLEAN_CTE + """,
p AS (SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS year_month, COUNT(DISTINCT CustomerID) AS active_customers,
        COUNT(DISTINCT Invoice) AS n_invoices, SUM(revenue) AS rev FROM clean GROUP BY 1)
SELECT year_month, active_customers, n_invoices, CAST(ROUND(rev, 2) AS DOUBLE) AS revenue,
  """ + _ratio2("rev", "active_customers") + """ AS revenue_per_active FROM p"""

SEGMENTS_CTE = CUSTOMER_CTE + """,
tiles AS (SELECT *, 6 - NTILE(5) OVER (ORDER BY Recency, CustomerID) AS R_score,
            NTILE(5) OVER (ORDER BY Frequency, CustomerID) AS F_score,
            NTILE(5) OVER (ORDER BY Monetary, CustomerID) AS M_score FROM rfm),
seg AS (SELECT CustomerID, Recency, Frequency, Monetary, AvgOrderValue, Country,
          CAST(R_score AS INTEGER) AS R_score, CAST(F_score AS INTEGER) AS F_score, CAST(M_score AS INTEGER) AS M_score,
          CAST(R_score + F_score + M_score AS INTEGER) AS RFM_score,
          CASE WHEN R_score + F_score + M_score >= 13 THEN 'Champion' WHEN R_score + F_score + M_score >= 10 THEN 'Loyal'
               WHEN R_score + F_score + M_score >= 7 THEN 'At-Risk' WHEN R_score + F_score + M_score >= 5 THEN 'Lost'
               ELSE 'New' END AS RFM_Segment FROM tiles)"""

RFM_SEGMENTS_SQL = "WITH " + SEGMENTS_CTE + " SELECT * FROM seg"

RETENTION_MATRIX_SQL = "WITH c AS (" + COHORT_RETENTION_SQL + """),
s AS (SELECT cohort_month, active_customers AS cohort_size FROM c WHERE month_offset = 0)
SELECT cohort_month, CAST(cohort_size AS BIGINT) AS cohort_size, """ + ", ".join(
    f"100.0 * MAX(CASE WHEN month_offset = {k} THEN active_customers END) / cohort_size AS m_{k}" for k in range(13)) + """
FROM c JOIN s USING (cohort_month) GROUP BY cohort_month, cohort_size"""

SEGMENT_SUMMARY_SQL = "WITH " + SEGMENTS_CTE + """
SELECT RFM_Segment, COUNT(*) AS n_customers, AVG(Monetary) AS mean_monetary,
  CAST(SUM(CAST(Monetary AS DECIMAL(20,2))) AS DOUBLE) AS total_monetary,
  quantile_cont(Monetary, 0.25) AS p25, quantile_cont(Monetary, 0.5) AS median, quantile_cont(Monetary, 0.75) AS p75,
  COUNT(*) / (SELECT COUNT(*) FROM seg) AS share_customers
FROM seg GROUP BY 1"""

RFM_GRID_SQL = "WITH " + SEGMENTS_CTE + """,
cells AS (SELECT CAST(r AS INTEGER) AS R_score, CAST(f AS INTEGER) AS F_score FROM range(1, 6) a(r), range(1, 6) b(f)),
agg AS (SELECT R_score, F_score, COUNT(*) AS n, AVG(Monetary) AS mean_monetary FROM seg GROUP BY 1, 2)
SELECT R_score, F_score, CAST(COALESCE(n, 0) AS BIGINT) AS n, mean_monetary FROM cells LEFT JOIN agg USING (R_score, F_score)"""

RFM_CELL_DRILLDOWN_SQL = "WITH " + SEGMENTS_CTE + """,
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY R_score, F_score ORDER BY Monetary DESC, CustomerID) AS rank,
        COUNT(*) OVER (PARTITION BY R_score, F_score) AS n_in_cell FROM seg)
SELECT R_score, F_score, CAST(rank AS INTEGER) AS rank, CustomerID, Monetary, Recency, Frequency, Country, RFM_Segment,
  CAST(n_in_cell AS BIGINT) AS n_in_cell FROM r WHERE rank <= 20"""

DASHBOARD_KPIS_SQL = "WITH " + SEGMENTS_CTE + """,
m AS (""" + MONTHLY_ACTIVE_SQL.replace("WITH ", "WITH ", 1) + """)
SELECT CAST(SUM(CAST(Monetary AS DECIMAL(20,2))) AS DOUBLE) AS total_revenue, COUNT(*) AS total_customers,
  (SELECT CAST(SUM(n_invoices) AS BIGINT) FROM m) AS total_invoices, AVG(AvgOrderValue) AS avg_order_value,
  100.0 * AVG(CASE WHEN Recency <= 90 THEN 1.0 ELSE 0.0 END) AS retention_90d,
  (SELECT MIN(year_month) FROM m) AS month_min, (SELECT MAX(year_month) FROM m) AS month_max
FROM seg"""

DATA_PROFILE_SQL = "WITH " + CLEAN_CTE + """,
b AS (SELECT Invoice, CAST(SUM(revenue) AS DOUBLE) AS v FROM clean GROUP BY 1),
c AS (SELECT CustomerID, CAST(SUM(revenue) AS DOUBLE) AS v FROM clean GROUP BY 1),
l AS (SELECT CAST(revenue AS DOUBLE) AS v FROM clean)
SELECT metric, value FROM (
  SELECT 'lines' AS metric, CAST(COUNT(*) AS DOUBLE) AS value FROM clean
  UNION ALL SELECT 'customers', COUNT(DISTINCT CustomerID) FROM clean
  UNION ALL SELECT 'baskets', COUNT(DISTINCT Invoice) FROM clean
  UNION ALL SELECT 'products', COUNT(DISTINCT StockCode) FROM clean
  UNION ALL SELECT 'countries', COUNT(DISTINCT Country) FROM clean
  UNION ALL SELECT 'span_days', date_diff('day', CAST(MIN(InvoiceDate) AS DATE), CAST(MAX(InvoiceDate) AS DATE)) FROM clean
  UNION ALL SELECT 'line_revenue_mean', AVG(v) FROM l UNION ALL SELECT 'line_revenue_median', quantile_cont(v, 0.5) FROM l
  UNION ALL SELECT 'line_revenue_max', MAX(v) FROM l
  UNION ALL SELECT 'basket_revenue_mean', AVG(v) FROM b UNION ALL SELECT 'basket_revenue_median', quantile_cont(v, 0.5) FROM b
  UNION ALL SELECT 'basket_revenue_max', MAX(v) FROM b
  UNION ALL SELECT 'customer_revenue_mean', AVG(v) FROM c UNION ALL SELECT 'customer_revenue_median', quantile_cont(v, 0.5) FROM c
  UNION ALL SELECT 'customer_revenue_max', MAX(v) FROM c
  UNION ALL SELECT 'raw_lines', COUNT(*) FROM retail_lines
""" + "\n".join(f"  UNION ALL SELECT 'nulls_{c}', COUNT(*) - COUNT({c}) FROM retail_lines" for c in RAW_COLUMNS) + ")"

TOP_COUNTRIES_SQL = "WITH " + CLEAN_CTE + """,
p AS (SELECT Country, CAST(COUNT(*) AS DOUBLE) AS lines, CAST(SUM(revenue) AS DOUBLE) AS revenue FROM clean GROUP BY 1),
l AS (SELECT 'lines' AS measure, Country, lines AS value FROM p UNION ALL SELECT 'revenue', Country, revenue FROM p),
r AS (SELECT measure, CAST(ROW_NUMBER() OVER (PARTITION BY measure ORDER BY value DESC, Country) AS INTEGER) AS rank,
        Country, value, value * 100.0 / SUM(value) OVER (PARTITION BY measure) AS share_pct FROM l)
SELECT * FROM r WHERE rank <= 10"""

SPEND_HISTOGRAM_SQL = "WITH " + CLEAN_CTE + """,
x AS (SELECT CustomerID, CAST(SUM(revenue) AS DOUBLE) AS x FROM clean GROUP BY 1),
v AS (SELECT 'raw' AS transform, x AS v FROM x UNION ALL SELECT 'log10', log10(x) FROM x WHERE x > 0
      UNION ALL SELECT 'log1p', ln(1 + x) FROM x WHERE x > 0),
r0 AS (SELECT transform, MIN(v) AS lo0, MAX(v) AS hi0 FROM v GROUP BY 1),
r AS (SELECT transform, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo, CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
r2 AS (SELECT *, (hi - lo) / 50 AS w FROM r),
b AS (SELECT v.transform, CAST(LEAST(FLOOR((v - lo) / w) + 1, 50) AS INTEGER) AS bin FROM v JOIN r2 USING (transform)),
c AS (SELECT transform, bin, COUNT(*) AS n FROM b GROUP BY 1, 2),
g AS (SELECT r2.*, CAST(i AS INTEGER) AS bin FROM r2, range(1, 51) t(i))
SELECT g.transform, g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, CAST(COALESCE(n, 0) AS BIGINT) AS n
FROM g LEFT JOIN c USING (transform, bin)"""

RFM_QUARTILE_COUNTS_SQL = "WITH " + CLEAN_CTE + """,
c0 AS (SELECT CustomerID, MAX(InvoiceDate) AS last_ts, COUNT(DISTINCT Invoice) AS frequency, CAST(SUM(revenue) AS DOUBLE) AS monetary
       FROM clean GROUP BY 1),
s AS (SELECT MAX(last_ts) + INTERVAL 24 HOUR AS snap FROM c0),
c AS (SELECT CustomerID, CAST((epoch_us(snap) - epoch_us(last_ts)) // 86400000000 AS DOUBLE) AS recency, frequency, monetary FROM c0, s),
er AS (SELECT list_sort(list_distinct([quantile_cont(recency, 0.0), quantile_cont(recency, 0.25), quantile_cont(recency, 0.5),
        quantile_cont(recency, 0.75), quantile_cont(recency, 1.0)])) AS e FROM c),
em AS (SELECT list_sort(list_distinct([quantile_cont(monetary, 0.0), quantile_cont(monetary, 0.25), quantile_cont(monetary, 0.5),
        quantile_cont(monetary, 0.75), quantile_cont(monetary, 1.0)])) AS e FROM c),
b AS (
  SELECT 'recency' AS dimension, CAST(len(list_filter(e[2:], lambda x: x < recency)) + 1 AS INTEGER) AS bucket FROM c, er
  UNION ALL SELECT 'monetary', CAST(len(list_filter(e[2:], lambda x: x < monetary)) + 1 AS INTEGER) FROM c, em
  UNION ALL SELECT 'frequency', CAST(CEIL(ROW_NUMBER() OVER (ORDER BY frequency, CustomerID) * 4.0 / COUNT(*) OVER ()) AS INTEGER) FROM c)
SELECT dimension, bucket, COUNT(*) AS n_customers FROM b GROUP BY 1, 2"""

SYSTEMATIC_SAMPLE_SQL = "WITH " + CUSTOMER_CTE + """,
o AS (SELECT *, ROW_NUMBER() OVER (ORDER BY CustomerID) - 1 AS pos, COUNT(*) OVER () AS n FROM rfm),
idx AS (SELECT i FROM range(0, 1500) t(i))
SELECT CAST(pos AS INTEGER) AS sample_pos, CustomerID, Recency, Frequency, Monetary FROM o WHERE n <= 1500
UNION ALL
SELECT CAST(i AS INTEGER), CustomerID, Recency, Frequency, Monetary FROM o JOIN idx ON o.pos = (i * o.n) // 1500 WHERE n > 1500"""

def _threshold_score(v: str, arr: str) -> str:
    t = [f"{arr}[CAST(FLOOR({p} * (n - 1)) AS BIGINT) + 1]" for p in (0.2, 0.4, 0.6, 0.8)]
    return (f"CAST(CASE WHEN {v} <= {t[0]} THEN 1 WHEN {v} <= {t[1]} THEN 2 WHEN {v} <= {t[2]} THEN 3 "
            f"WHEN {v} <= {t[3]} THEN 4 ELSE 5 END AS INTEGER)")


RFM_THRESHOLD_SEGMENTS_SQL = "WITH up AS (" + UPLOAD_CLEAN_SQL + """),
c0 AS (SELECT customer_id, MAX(date) AS last, COUNT(DISTINCT basket_id) AS f, SUM(revenue) AS m FROM up GROUP BY 1),
s AS (SELECT MAX(last) + INTERVAL 24 HOUR AS snap FROM c0),
c AS (SELECT customer_id, CAST((epoch_us(snap) - epoch_us(last)) // 86400000000 AS BIGINT) AS r, CAST(f AS BIGINT) AS f,
        CAST(m AS DOUBLE) AS m FROM c0, s),
t AS (SELECT list_sort(list(r)) AS rs, list_sort(list(f)) AS fs, list_sort(list(m)) AS ms, COUNT(*) AS n FROM c),
sc AS (SELECT customer_id, r, f, m, """ + _threshold_score("r", "rs") + " AS r_score, " + _threshold_score("f", "fs") + \
    " AS f_score, " + _threshold_score("m", "ms") + """ AS m_score FROM c, t)
SELECT *, CASE WHEN 6 - r_score + f_score + m_score >= 13 THEN 'Champion' WHEN 6 - r_score + f_score + m_score >= 10 THEN 'Loyal'
  WHEN 6 - r_score + f_score + m_score >= 7 THEN 'At-Risk' WHEN 6 - r_score + f_score + m_score >= 5 THEN 'Lost' ELSE 'New' END AS segment
FROM sc"""
