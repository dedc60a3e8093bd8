"""Grocery household lines: normalisation to the canonical line schema, an audit for
value modelling, second-generation behaviour features, taste diversity and
week-number walk-forward windows.

The product dimension stops growing at a bounded size (tens of thousands of rows),
so it is broadcast; household lines are only ever grouped, never collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.columns import elapsed_days
from custlens.operators import graph
from custlens.operators.ranking import percentiles
from custlens.plans.features import day_gap_stats
from custlens.session import store
from custlens.sources.tables import read_table

DAY_ORIGIN = "2000-01-01"
OBS_END_WEEK = 78
# Week windows: (window_id, observed weeks, predicted weeks).
WEEK_WINDOWS = [("D1", 26, 8), ("D2", 39, 13), ("D3", 52, 13), ("D4", 78, 13)]


def normalise_grocery(lines: DataFrame, origin: str = DAY_ORIGIN) -> DataFrame:
    """Canonical lines: date = origin + DAY days; nothing is filtered."""
    date = F.timestamp_add("DAY", F.col("DAY"), F.lit(origin).cast("timestamp_ntz"))
    return lines.select(
        F.col("household_key").alias("customer_id"), F.col("BASKET_ID").cast("string").alias("basket_id"),
        date.alias("date"), F.col("PRODUCT_ID").cast("string").alias("product_id"),
        F.col("QUANTITY").cast("double").alias("quantity"),
        F.col("SALES_VALUE").cast("double").alias("revenue"), F.col("WEEK_NO").alias("week_no"))


def grocery_audit(lines: DataFrame, products: DataFrame, demographics: DataFrame) -> DataFrame:
    """One-row audit: counts, repeat behaviour, future-spend zero rate and skew, coverage."""
    base = lines.agg(
        F.countDistinct("household_key").alias("n_households"),
        F.countDistinct("BASKET_ID").alias("n_baskets"), F.countDistinct("PRODUCT_ID").alias("n_products"),
        F.count(F.lit(1)).alias("n_lines"), F.max("WEEK_NO").alias("week_max"),
        F.round(F.sum(F.col("SALES_VALUE").cast("decimal(18,4)")), 2).cast("double").alias("total_sales"))
    per_hh = lines.groupBy("household_key").agg(F.countDistinct("BASKET_ID").alias("b"))
    bstats = per_hh.agg(F.round(F.avg("b"), 2).alias("baskets_mean"),
                        *[F.round(F.avg((F.col("b") >= k).cast("double")), 4).alias(f"pct_ge_{k}")
                          for k in (2, 5, 10)])
    bmed = percentiles(per_hh, "b", [0.5], id_col="household_key").select(
        F.col("p0").alias("baskets_median"))
    obs_end = F.when(F.col("week_max") >= 90, F.lit(78)).otherwise(
        F.floor(F.col("week_max") * 0.75)).cast("int")
    cut = base.select(obs_end.alias("obs_end_week"))
    tagged = lines.crossJoin(F.broadcast(cut))
    fut = tagged.groupBy("household_key").agg(
        F.count_if(F.col("WEEK_NO") <= F.col("obs_end_week")).alias("_nobs"),
        F.sum(F.when(F.col("WEEK_NO") > F.col("obs_end_week"), F.col("SALES_VALUE"))).alias("_f")
    ).filter(F.col("_nobs") > 0).select(F.coalesce("_f", F.lit(0.0)).alias("future"))
    fstats = fut.agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.round(F.avg((F.col("future") <= 0).cast("double")), 4).alias("zero_future_rate"),
        F.count_if(F.col("future") > 0).alias("_npos"),
        F.skewness(F.when(F.col("future") > 0, F.col("future"))).alias("_skew"))
    fstats = fstats.select("n_obs", "zero_future_rate",
                           F.when(F.col("_npos") >= 3, F.round("_skew", 3)).alias("skew"))
    dims = products.agg(F.countDistinct("DEPARTMENT").alias("n_department"),
                        F.countDistinct("COMMODITY_DESC").alias("n_commodity"))
    hh = lines.select("household_key").distinct()
    covered = hh.join(demographics.select("household_key").distinct(), "household_key", "left_semi")
    cov = hh.agg(F.count(F.lit(1)).alias("_h")).crossJoin(covered.agg(F.count(F.lit(1)).alias("_c"))).select(
        F.round(F.col("_c") / F.col("_h"), 4).alias("demo_coverage"))
    out = (base.crossJoin(bstats).crossJoin(bmed).crossJoin(cut).crossJoin(fstats).crossJoin(dims)
           .crossJoin(cov))
    return out.select(
        "n_households", "n_baskets", "n_products", "n_lines", "week_max", "total_sales", "baskets_mean",
        "baskets_median", "pct_ge_2", "pct_ge_5", "pct_ge_10", "obs_end_week", "n_obs",
        "zero_future_rate", "skew", "n_department", "n_commodity", "demo_coverage",
        F.when(F.col("n_households") < 1000, "REVIEW").otherwise("PASS").alias("decision"))


def audit_warnings(audit: DataFrame) -> DataFrame:
    """The audit row plus its warnings (few repeat buyers, extreme zero rate)."""
    warn = F.array_compact(F.array(
        F.when(F.col("pct_ge_2") < 0.5, F.lit("repeat share below 0.5")),
        F.when((F.col("zero_future_rate") < 0.05) | (F.col("zero_future_rate") > 0.95),
               F.lit("future-spend zero rate outside 0.05-0.95"))))
    return audit.withColumn("warnings", warn)


def observation_lines(lines: DataFrame, obs_end_week: int = OBS_END_WEEK) -> DataFrame:
    """Normalised lines of weeks <= obs_end_week, with snapshot = latest observed date."""
    obs = normalise_grocery(lines).filter(F.col("week_no") <= obs_end_week)
    snap = obs.agg(F.max("date").alias("snapshot"))
    return obs.crossJoin(F.broadcast(snap))


def _as_double(c: str) -> F.Column:
    return F.col(c).cast("double")


def behavioral_features(obs: DataFrame, products: DataFrame) -> DataFrame:
    """Second-generation behaviour per household (observation lines with a snapshot)."""
    cat = products.select(F.col("PRODUCT_ID").cast("string").alias("product_id"), "COMMODITY_DESC")
    withcat = obs.join(F.broadcast(cat), "product_id", "left")
    baskets = obs.groupBy("customer_id", "basket_id").agg(F.sum("revenue").alias("bv"),
                                                          F.sum("quantity").alias("bq"))
    bagg = baskets.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_baskets"),
                                              F.avg("bv").alias("avg_order_value"),
                                              F.avg("bq").alias("avg_basket_size"))
    agg = withcat.groupBy("customer_id", "snapshot").agg(
        F.min("date").alias("first"), F.max("date").alias("last"),
        F.countDistinct(F.to_date("date")).alias("active_days"),
        F.countDistinct("product_id").alias("product_diversity"),
        F.countDistinct("COMMODITY_DESC").alias("category_diversity"),
        F.sum("revenue").alias("spend"))
    gaps = day_gap_stats(obs, ["customer_id"], "date").select(
        "customer_id", F.col("v2_mean_gap").alias("avg_days_between_orders"),
        F.col("v2_regularity").alias("regularity"))
    out = agg.join(bagg, "customer_id").join(gaps, "customer_id", "left")
    return out.select(
        F.col("customer_id").alias("household_key"), _as_double("n_baskets").alias("n_baskets"),
        elapsed_days("first", "last").cast("double").alias("tenure_days"),
        _as_double("active_days").alias("active_days"), "avg_order_value", "avg_basket_size",
        _as_double("product_diversity").alias("product_diversity"),
        _as_double("category_diversity").alias("category_diversity"),
        elapsed_days("last", "snapshot").cast("double").alias("recency_to_snapshot"),
        "avg_days_between_orders", "regularity",
        (F.col("spend") / F.col("active_days")).alias("spend_per_active_day"))


def taste_diversity(obs: DataFrame, products: DataFrame) -> DataFrame:
    """exp(entropy) of positive per-product spend shares over known products; 0 if none."""
    known = products.select(F.col("PRODUCT_ID").cast("string").alias("product_id")).distinct()
    w = (obs.join(F.broadcast(known), "product_id", "left_semi")
         .groupBy("customer_id", "product_id").agg(F.sum("revenue").alias("w"))
         .filter(F.col("w") > 0))
    ent = w.groupBy("customer_id").agg(F.sum("w").alias("W"),
                                       F.sum(F.col("w") * F.log("w")).alias("WlnW"))
    households = obs.select("customer_id").distinct()
    out = households.join(ent, "customer_id", "left")
    value = F.when(F.col("W").isNull(), 0.0).otherwise(
        F.exp(F.log("W") - F.col("WlnW") / F.col("W")))
    return out.select(F.col("customer_id").alias("household_key"), value.alias("taste_diversity"))


def household_taste(norm: DataFrame, dimensions: int = 32, specs: Sequence[tuple] = WEEK_WINDOWS) -> tuple[DataFrame, list[str]]:
    """Taste of each (window, household): its spend-weighted mean product vector, and how far recent taste has moved.

    Returns the columns' names as well. Product vectors are learned from the weeks that every window
    has seen. ``taste_drift`` compares the last 13 observed weeks with all; null without spend in them.
    """
    known = norm.filter(F.col("week_no") <= min(weeks for _, weeks, _ in specs))
    baskets = graph.basket_products(known, "basket_id", "product_id")
    edges = graph.ppmi_by_edge_mass(graph.cooccurrence(known, "basket_id", "product_id"))
    vectors = graph.svd_vectors(graph.supported(baskets, 5), edges, dimensions)
    size = vectors.select(F.size("vector").alias("k")).first()
    names = [f"taste_{d}" for d in range(size["k"] if size else 0)]
    spend = store(norm.groupBy("customer_id", "product_id", "week_no").agg(F.sum("revenue").alias("revenue")), "weekly-spend")
    parts = []
    for window_id, weeks, _ in specs:
        seen = spend.filter(F.col("week_no") <= weeks)
        whole = graph.weighted_profile(seen, vectors, "customer_id", "product_id", "revenue")
        recent = graph.weighted_profile(seen.filter(F.col("week_no") > weeks - 13), vectors, "customer_id", "product_id", "revenue")
        parts.append(whole.join(recent.withColumnRenamed("profile", "_recent"), "customer_id", "left").select(
            F.lit(window_id).alias("window_id"), F.col("customer_id").alias("CustomerID"), *[F.col("profile")[d].alias(c) for d, c in enumerate(names)],
            graph.cosine_drift("profile", "_recent").alias("taste_drift")))
    return reduce(DataFrame.unionByName, parts), [*names, "taste_drift"]


def week_windows(spark: SparkSession, specs: Sequence[tuple] = WEEK_WINDOWS) -> DataFrame:
    return spark.createDataFrame([(w, o, o + p) for w, o, p in specs],
                                 "window_id string, obs_weeks int, pred_to int")


def week_window_labels(lines: DataFrame, windows: DataFrame) -> DataFrame:
    """Per (window, household observed): observation line count, future spend label."""
    norm = normalise_grocery(lines)
    tagged = norm.join(F.broadcast(windows), F.col("week_no") <= F.col("pred_to"), "inner")
    snap = tagged.filter(F.col("week_no") <= F.col("obs_weeks")).groupBy("window_id").agg(
        F.max("date").alias("snapshot"))
    per = tagged.groupBy("window_id", F.col("customer_id").alias("household_key")).agg(
        F.count_if(F.col("week_no") <= F.col("obs_weeks")).alias("n_obs_lines"),
        F.sum(F.when(F.col("week_no") > F.col("obs_weeks"), F.col("revenue"))).alias("_f"))
    label = F.coalesce("_f", F.lit(0.0))
    return per.filter(F.col("n_obs_lines") > 0).join(F.broadcast(snap), "window_id").select(
        "window_id", "household_key", "snapshot", "n_obs_lines", label.alias("label"),
        F.when(label > 0, 1).otherwise(0).alias("has_purchase"))


def context_summary(context: str, customers: DataFrame) -> DataFrame:
    """One summary row from (customer, label, frequency, recency_days, diversity) rows."""
    pos = customers.filter(F.col("label") > 0)
    main = customers.agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.round(F.avg((F.col("label") <= 0).cast("double")), 4).alias("zero_rate"),
        F.round(F.avg("label"), 2).alias("mean_label"),
        F.round(F.avg("frequency"), 2).alias("mean_frequency"),
        F.round(F.avg("recency_days"), 1).alias("mean_recency_days"),
        F.round(F.avg("diversity"), 1).alias("mean_product_diversity"))
    pstats = pos.agg(F.count(F.lit(1)).alias("_np"), F.skewness("label").alias("_sk"))
    med_pos = percentiles(pos, "label", [0.5], id_col="cid").select(
        F.round("p0", 2).alias("median_nonzero"))
    med_f = percentiles(customers, "frequency", [0.5], id_col="cid").select(
        F.col("p0").alias("median_frequency"))
    # no positive labels gives no median row; the left join keeps the summary row
    out = main.crossJoin(pstats).join(med_pos, how="left").crossJoin(med_f)
    return out.select(
        F.lit(context).alias("context"), "n_customers", "zero_rate", "mean_label", "median_nonzero",
        F.when(F.col("_np") >= 3, F.round("_sk", 2)).alias("skew_nonzero"), "mean_frequency",
        F.col("median_frequency").cast("double"), "mean_recency_days", "mean_product_diversity")


# ----------------------------------------------------------------------------- jobs


def grocery_inputs(spark: SparkSession, source_dir: str):
    return (read_table(spark, source_dir, "grocery_lines"),
            read_table(spark, source_dir, "grocery_products"))


def run_grocery_normalise(spark: SparkSession, source_dir: str) -> DataFrame:
    return normalise_grocery(read_table(spark, source_dir, "grocery_lines"))


def run_grocery_audit(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The audit row; the JSON report with warnings is written beside it."""
    from custlens.session import shared_dir
    from custlens.sources.sinks import write_json

    audit = grocery_audit(read_table(spark, source_dir, "grocery_lines"),
                          read_table(spark, source_dir, "grocery_products"),
                          read_table(spark, source_dir, "household_demographics"))
    write_json(audit_warnings(audit), f"{out_dir or shared_dir(spark, 'grocery-audit')}/audit")
    return audit


def run_behavioral_features(spark: SparkSession, source_dir: str) -> DataFrame:
    lines, products = grocery_inputs(spark, source_dir)
    return behavioral_features(observation_lines(lines), products)


def run_taste_diversity(spark: SparkSession, source_dir: str) -> DataFrame:
    lines, products = grocery_inputs(spark, source_dir)
    return taste_diversity(observation_lines(lines), products)


def run_grocery_week_window_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return week_window_labels(read_table(spark, source_dir, "grocery_lines"), week_windows(spark))


def run_dataset_context_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    from custlens.sources.retail import clean_lines

    clean = clean_lines(spark, source_dir)
    snap = "2022-05-31 23:59:59"
    end = F.lit(snap).cast("timestamp_ntz")
    horizon = F.timestamp_add("DAY", F.lit(91), end)
    obs = clean.filter(F.col("InvoiceDate") <= end)
    latest = obs.agg(F.max("InvoiceDate").alias("_latest"))
    robs = obs.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("_last"), F.countDistinct("Invoice").alias("frequency"),
        F.countDistinct("StockCode").alias("diversity"))
    rfut = clean.filter((F.col("InvoiceDate") > end) & (F.col("InvoiceDate") <= horizon)).groupBy(
        "CustomerID").agg(F.sum("revenue").cast("double").alias("_f"))
    retail = robs.crossJoin(F.broadcast(latest)).join(rfut, "CustomerID", "left").select(
        F.col("CustomerID").cast("string").alias("cid"), F.coalesce("_f", F.lit(0.0)).alias("label"),
        "frequency", elapsed_days("_last", "_latest").alias("recency_days"), "diversity")
    lines = read_table(spark, source_dir, "grocery_lines")
    norm = normalise_grocery(lines)
    gobs = norm.filter(F.col("week_no") <= OBS_END_WEEK)
    glatest = gobs.agg(F.max("date").alias("_latest"))
    gagg = gobs.groupBy("customer_id").agg(
        F.max("date").alias("_last"), F.countDistinct("basket_id").alias("frequency"),
        F.countDistinct("product_id").alias("diversity"))
    gfut = norm.filter(F.col("week_no") > OBS_END_WEEK).groupBy("customer_id").agg(
        F.sum("revenue").alias("_f"))
    grocery = gagg.crossJoin(F.broadcast(glatest)).join(gfut, "customer_id", "left").select(
        F.col("customer_id").cast("string").alias("cid"), F.coalesce("_f", F.lit(0.0)).alias("label"),
        "frequency", elapsed_days("_last", "_latest").alias("recency_days"), "diversity")
    return context_summary("retail", retail).unionByName(context_summary("grocery", grocery))


# ----------------------------------------------------------------------------- reference SQL

NORMALISED_CTE = """norm AS (SELECT household_key AS customer_id, CAST(BASKET_ID AS VARCHAR) AS basket_id,
  TIMESTAMP '2000-01-01' + to_days(DAY) AS date, CAST(PRODUCT_ID AS VARCHAR) AS product_id,
  CAST(QUANTITY AS DOUBLE) AS quantity, SALES_VALUE AS revenue, WEEK_NO AS week_no FROM grocery_lines)"""

GROCERY_NORMALISE_SQL = "WITH " + NORMALISED_CTE + " SELECT * FROM norm"

GROCERY_AUDIT_SQL = """
WITH base AS (SELECT COUNT(DISTINCT household_key) AS n_households, COUNT(DISTINCT BASKET_ID) AS n_baskets,
  COUNT(DISTINCT PRODUCT_ID) AS n_products, COUNT(*) AS n_lines, MAX(WEEK_NO) AS week_max,
  CAST(ROUND(SUM(CAST(SALES_VALUE AS DECIMAL(18,4))), 2) AS DOUBLE) AS total_sales FROM grocery_lines),
hh AS (SELECT household_key, COUNT(DISTINCT BASKET_ID) AS b FROM grocery_lines GROUP BY 1),
bs AS (SELECT ROUND(AVG(b), 2) AS baskets_mean, quantile_cont(b, 0.5) AS baskets_median,
  ROUND(AVG(CASE WHEN b >= 2 THEN 1.0 ELSE 0.0 END), 4) AS pct_ge_2, ROUND(AVG(CASE WHEN b >= 5 THEN 1.0 ELSE 0.0 END), 4) AS pct_ge_5,
  ROUND(AVG(CASE WHEN b >= 10 THEN 1.0 ELSE 0.0 END), 4) AS pct_ge_10 FROM hh),
cut AS (SELECT CAST(CASE WHEN week_max >= 90 THEN 78 ELSE floor(0.75 * week_max) END AS INTEGER) AS obs_end_week FROM base),
fut AS (SELECT household_key, COALESCE(SUM(SALES_VALUE) FILTER (WHERE WEEK_NO > obs_end_week), 0.0) AS future
        FROM grocery_lines, cut GROUP BY household_key HAVING COUNT(*) FILTER (WHERE WEEK_NO <= obs_end_week) > 0),
fp AS (SELECT future AS f FROM fut WHERE future > 0),
mo AS (SELECT AVG(f) AS mu, AVG((f - (SELECT AVG(f) FROM fp)) ^ 2) AS m2, AVG((f - (SELECT AVG(f) FROM fp)) ^ 3) AS m3, COUNT(*) AS np FROM fp),
fs AS (SELECT COUNT(*) AS n_obs, ROUND(AVG(CASE WHEN future <= 0 THEN 1.0 ELSE 0.0 END), 4) AS zero_future_rate FROM fut),
dims AS (SELECT COUNT(DISTINCT DEPARTMENT) AS n_department, COUNT(DISTINCT COMMODITY_DESC) AS n_commodity FROM grocery_products),
cov AS (SELECT ROUND(COUNT(*) FILTER (WHERE household_key IN (SELECT household_key FROM household_demographics)) / COUNT(*), 4) AS demo_coverage
        FROM (SELECT DISTINCT household_key FROM grocery_lines))
SELECT n_households, n_baskets, n_products, n_lines, week_max, total_sales, baskets_mean, baskets_median, pct_ge_2, pct_ge_5, pct_ge_10,
  obs_end_week, n_obs, zero_future_rate, CASE WHEN np >= 3 THEN ROUND(m3 / pow(m2, 1.5), 3) END AS skew, n_department, n_commodity,
  demo_coverage, CASE WHEN n_households < 1000 THEN 'REVIEW' ELSE 'PASS' END AS decision
FROM base, bs, cut, fs, mo, dims, cov"""

OBS_CTE = NORMALISED_CTE + """,
obs0 AS (SELECT * FROM norm WHERE week_no <= 78),
obs AS (SELECT *, (SELECT MAX(date) FROM obs0) AS snapshot FROM obs0)"""

BEHAVIORAL_FEATURES_SQL = "WITH " + OBS_CTE + """,
bk AS (SELECT customer_id, basket_id, SUM(revenue) AS bv, SUM(quantity) AS bq FROM obs GROUP BY 1, 2),
ba AS (SELECT customer_id, COUNT(*) AS n_baskets, AVG(bv) AS aov, AVG(bq) AS abs_ FROM bk GROUP BY 1),
cat AS (SELECT CAST(PRODUCT_ID AS VARCHAR) AS product_id, COMMODITY_DESC FROM grocery_products),
ag AS (SELECT customer_id, MIN(date) AS first, MAX(date) AS last, ANY_VALUE(snapshot) AS snapshot,
         COUNT(DISTINCT CAST(date AS DATE)) AS active_days, COUNT(DISTINCT obs.product_id) AS pd,
         COUNT(DISTINCT COMMODITY_DESC) AS cd, SUM(revenue) AS spend FROM obs LEFT JOIN cat USING (product_id) GROUP BY 1),
dd AS (SELECT DISTINCT customer_id, CAST(date AS DATE) AS d FROM obs),
dg AS (SELECT customer_id, CAST(date_diff('day', LAG(d) OVER (PARTITION BY customer_id ORDER BY d), d) AS DOUBLE) AS g FROM dd),
gs AS (SELECT customer_id, COUNT(g) + 1 AS nd, AVG(g) AS m, STDDEV_POP(g) AS sd FROM dg GROUP BY 1)
SELECT ag.customer_id AS household_key, CAST(n_baskets AS DOUBLE) AS n_baskets,
  CAST(floor((epoch_us(last) - epoch_us(first)) / 86400000000.0) AS DOUBLE) AS tenure_days, CAST(active_days AS DOUBLE) AS active_days,
  aov AS avg_order_value, abs_ AS avg_basket_size, CAST(pd AS DOUBLE) AS product_diversity, CAST(cd AS DOUBLE) AS category_diversity,
  CAST(floor((epoch_us(snapshot) - epoch_us(last)) / 86400000000.0) AS DOUBLE) AS recency_to_snapshot,
  CASE WHEN nd >= 2 THEN m END AS avg_days_between_orders, CASE WHEN nd >= 3 AND m <> 0 THEN 1.0 / (1.0 + sd / m) END AS regularity,
  spend / active_days AS spend_per_active_day
FROM ag JOIN ba USING (customer_id) JOIN gs USING (customer_id)"""

TASTE_DIVERSITY_SQL = "WITH " + OBS_CTE + """,
w AS (SELECT customer_id, product_id, SUM(revenue) AS w FROM obs WHERE product_id IN (SELECT CAST(PRODUCT_ID AS VARCHAR) FROM grocery_products)
      GROUP BY 1, 2 HAVING SUM(revenue) > 0),
e AS (SELECT customer_id, SUM(w) AS W, SUM(w * ln(w)) AS WlnW FROM w GROUP BY 1)
SELECT h.customer_id AS household_key, CASE WHEN W IS NULL THEN 0.0 ELSE exp(ln(W) - WlnW / W) END AS taste_diversity
FROM (SELECT DISTINCT customer_id FROM obs) h LEFT JOIN e USING (customer_id)"""

GROCERY_WEEK_WINDOW_LABELS_SQL = "WITH " + NORMALISED_CTE + """,
win AS (SELECT * FROM (VALUES ('D1', 26, 34), ('D2', 39, 52), ('D3', 52, 65), ('D4', 78, 91)) t(window_id, o, e)),
snap AS (SELECT window_id, MAX(date) AS snapshot FROM norm JOIN win ON week_no <= o GROUP BY 1),
per AS (SELECT window_id, customer_id AS household_key, COUNT(*) FILTER (WHERE week_no <= o) AS n_obs_lines,
          COALESCE(SUM(revenue) FILTER (WHERE week_no > o), 0.0) AS label FROM norm JOIN win ON week_no <= e GROUP BY 1, 2)
SELECT window_id, household_key, snapshot, n_obs_lines, label, CASE WHEN label > 0 THEN 1 ELSE 0 END AS has_purchase
FROM per JOIN snap USING (window_id) WHERE n_obs_lines > 0"""


def _context_sql(name: str, cte: str) -> str:
    return f"""(WITH {cte},
pos AS (SELECT label FROM c WHERE label > 0),
mo AS (SELECT AVG(label) AS mu FROM pos),
sk AS (SELECT AVG((label - mu) ^ 3) / pow(AVG((label - mu) ^ 2), 1.5) AS s, COUNT(*) AS np FROM pos, mo)
SELECT '{name}' AS context, COUNT(*) AS n_customers, ROUND(AVG(CASE WHEN label <= 0 THEN 1.0 ELSE 0.0 END), 4) AS zero_rate,
  ROUND(AVG(label), 2) AS mean_label, (SELECT ROUND(quantile_cont(label, 0.5), 2) FROM pos) AS median_nonzero,
  (SELECT CASE WHEN np >= 3 THEN ROUND(s, 2) END FROM sk) AS skew_nonzero, ROUND(AVG(frequency), 2) AS mean_frequency,
  CAST(quantile_cont(frequency, 0.5) AS DOUBLE) AS median_frequency, ROUND(AVG(recency_days), 1) AS mean_recency_days,
  ROUND(AVG(diversity), 1) AS mean_product_diversity FROM c)"""


_RETAIL_CONTEXT = """clean AS (SELECT *, CAST(CAST(Quantity AS DECIMAL(20,0)) * CAST(Price AS DECIMAL(18,4)) AS DECIMAL(18,4)) AS revenue
  FROM retail_lines WHERE CustomerID IS NOT NULL AND Quantity > 0 AND Price > 0),
o AS (SELECT * FROM clean WHERE InvoiceDate <= TIMESTAMP '2022-05-31 23:59:59'),
lt AS (SELECT MAX(InvoiceDate) AS latest FROM o),
f AS (SELECT CustomerID, CAST(SUM(revenue) AS DOUBLE) AS f FROM clean WHERE InvoiceDate > TIMESTAMP '2022-05-31 23:59:59'
      AND InvoiceDate <= TIMESTAMP '2022-05-31 23:59:59' + INTERVAL 91 DAY GROUP BY 1),
c AS (SELECT o.CustomerID, COALESCE(ANY_VALUE(f.f), 0.0) AS label, COUNT(DISTINCT Invoice) AS frequency,
        floor((epoch_us(ANY_VALUE(latest)) - epoch_us(MAX(InvoiceDate))) / 86400000000.0) AS recency_days,
        COUNT(DISTINCT StockCode) AS diversity FROM o LEFT JOIN f USING (CustomerID), lt GROUP BY o.CustomerID)"""

_GROCERY_CONTEXT = NORMALISED_CTE + """,
o AS (SELECT * FROM norm WHERE week_no <= 78),
lt AS (SELECT MAX(date) AS latest FROM o),
f AS (SELECT customer_id, SUM(revenue) AS f FROM norm WHERE week_no > 78 GROUP BY 1),
c AS (SELECT o.customer_id, COALESCE(ANY_VALUE(f.f), 0.0) AS label, COUNT(DISTINCT basket_id) AS frequency,
        floor((epoch_us(ANY_VALUE(latest)) - epoch_us(MAX(date))) / 86400000000.0) AS recency_days,
        COUNT(DISTINCT product_id) AS diversity FROM o LEFT JOIN f USING (customer_id), lt GROUP BY o.customer_id)"""

DATASET_CONTEXT_SUMMARY_SQL = ("SELECT * FROM " + _context_sql("retail", _RETAIL_CONTEXT)
                               + " UNION ALL SELECT * FROM " + _context_sql("grocery", _GROCERY_CONTEXT))
