"""Walk-forward windows, customer features, future-value labels and splits.

One plan serves every window: lines are joined to the small ``windows`` table by a
broadcast range condition (each line lands in every window whose observation or
prediction period holds it), and everything downstream is keyed by
(window_id, CustomerID). The overall date bounds are applied before the range join
so they reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.columns import elapsed_days, log1p_pos, month_index, unit_hash
from custlens.operators.ranking import percentiles, rank_rows
from custlens.operators.sequences import consecutive_pairs, month_series
from custlens.plans.descriptive import CLEAN_CTE
from custlens.sources.retail import clean_lines

HOME_COUNTRY = "United Kingdom"

# Expanding walk-forward windows on the retail calendar: (window_id, observation start,
# cut = end of observation and start of prediction, end of prediction); ends exclusive.
RETAIL_WINDOWS = [
    (1, "2020-12-01", "2021-12-01", "2022-03-01"),
    (2, "2020-12-01", "2022-03-01", "2022-06-01"),
    (3, "2020-12-01", "2022-06-01", "2022-12-01"),
    (4, "2020-12-01", "2021-09-01", "2021-12-01"),
    (5, "2020-12-01", "2022-09-01", "2022-12-01"),
]
MAX_SEQUENCE_MONTHS = 24
# Snapshot used by the snapshot-style features (inclusive observation end).
RETAIL_SNAPSHOT = "2022-05-31 23:59:59"


def windows_frame(spark: SparkSession, specs: Sequence[tuple] = RETAIL_WINDOWS) -> DataFrame:
    """The small window table: window_id, obs_start, cut, pred_end, n_months."""
    rows = [(int(w), s, c, e) for w, s, c, e in specs]
    df = spark.createDataFrame(rows, "window_id int, s string, c string, e string")
    df = df.select(
        "window_id", F.to_timestamp_ntz("s").alias("obs_start"),
        F.to_timestamp_ntz("c").alias("cut"), F.to_timestamp_ntz("e").alias("pred_end"))
    last_obs = F.col("cut") - F.expr("INTERVAL 1 MICROSECOND")
    n_months = F.least(month_index(last_obs) - month_index("obs_start") + 1,
                       F.lit(MAX_SEQUENCE_MONTHS))
    return df.withColumn("n_months", n_months.cast("int"))


def _bounds(specs: Sequence[tuple], part: str) -> tuple[str, str]:
    if part == "obs":
        return min(s for _, s, _, _ in specs), max(c for _, _, c, _ in specs)
    return min(c for _, _, c, _ in specs), max(e for _, _, _, e in specs)


def window_lines(clean: DataFrame, windows: DataFrame, part: str,
                 specs: Sequence[tuple] = RETAIL_WINDOWS, time_col: str = "InvoiceDate") -> DataFrame:
    """Lines of each window's observation (``part='obs'``) or prediction period."""
    lo, hi = _bounds(specs, part)
    t = F.col(time_col)
    pre = clean.filter((t >= F.lit(lo).cast("timestamp_ntz")) & (t < F.lit(hi).cast("timestamp_ntz")))
    w = F.broadcast(windows.alias("w"))
    if part == "obs":
        cond = (t >= F.col("w.obs_start")) & (t < F.col("w.cut"))
    else:
        cond = (t >= F.col("w.cut")) & (t < F.col("w.pred_end"))
    return pre.join(w, cond, "inner")


def profile_features(obs: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """First-generation profile per (window, customer), ages in floor days to the cut."""
    who = ["window_id", "CustomerID", "cut"]
    # Lines shrink to one row per invoice, month, product and country; counting distinct values
    # of several columns at once would copy every line for each of them.
    month = F.trunc(F.to_date("InvoiceDate"), "month").alias("month")
    # the most frequent country, ties to the first by name: home's place leaves a remainder of 1
    place = 3 * F.count("Country") + F.when(F.col("Country") < home, 2).when(F.col("Country") == home, 1).otherwise(0)
    facts = [obs.groupBy(*who, "Invoice").agg(F.max("InvoiceDate").alias("last"), F.min("InvoiceDate").alias("first"),
                                              F.sum("revenue").alias("rev")),
             obs.select(*who, month).distinct(), obs.select(*who, "StockCode").distinct(),
             obs.filter(F.col("Country").isNotNull()).groupBy(*who, "Country").agg(place.alias("place")).drop("Country")]
    agg = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), facts).groupBy(*who).agg(
        F.max("last").alias("last"), F.min("first").alias("first"), F.count("Invoice").alias("Frequency"),
        F.sum("rev").alias("rev"), F.count("month").alias("ActiveMonths"),
        F.count("StockCode").alias("ProductDiversity"), (F.max("place") % 3 == 1).alias("at_home"))
    monetary = F.col("rev").cast("double")
    tenure = elapsed_days("first", "cut").cast("int")
    return agg.select(
        "window_id", "CustomerID",
        elapsed_days("last", "cut").cast("int").alias("Recency"), "Frequency",
        monetary.alias("Monetary"), tenure.alias("Tenure"), "ActiveMonths", "ProductDiversity",
        (monetary / F.col("Frequency")).alias("AvgOrderValue"),
        F.when(F.col("at_home"), 1).otherwise(0).alias("IsUK"),
        tenure.alias("T_BGNBD"), elapsed_days("first", "last").cast("int").alias("Recency_BGNBD"))


def invoice_gap_stats(obs: DataFrame) -> DataFrame:
    """Mean floor-day gap between consecutive invoices and its coefficient of variation."""
    times = obs.groupBy("window_id", "CustomerID", "Invoice").agg(F.min("InvoiceDate").alias("t"))
    counts = times.groupBy("window_id", "CustomerID").agg(F.count(F.lit(1)).alias("n_invoices"))
    pairs = consecutive_pairs(times, ["window_id", "CustomerID"], "t", "Invoice")
    gaps = pairs.select("window_id", "CustomerID",
                        elapsed_days("prev_t", "next_t").cast("double").alias("g"))
    stats = gaps.groupBy("window_id", "CustomerID").agg(
        F.count(F.lit(1)).alias("n_gaps"), F.avg("g").alias("mean_g"),
        F.stddev_samp("g").alias("sd_g"))
    out = counts.join(stats, ["window_id", "CustomerID"], "left")
    regularity = (F.when(F.coalesce(F.col("n_gaps"), F.lit(0)) == 0, 0.0)
                  .when(F.col("mean_g") == 0, 0.0)
                  .when(F.col("n_gaps") == 1, F.lit(None).cast("double"))
                  .otherwise(F.col("sd_g") / F.col("mean_g")))
    return out.select("window_id", "CustomerID", "n_invoices",
                      F.coalesce("mean_g", F.lit(0.0)).alias("avg_days_between_orders"),
                      regularity.alias("regularity"))


def day_gap_stats(lines: DataFrame, group: Sequence[str], time_col: str) -> DataFrame:
    """Second-generation gaps between distinct calendar dates.

    avg gap is null under 2 dates; regularity = 1 / (1 + population sd / mean) is
    null under 3 dates or a zero mean.
    """
    group = list(group)
    days = lines.select(*group, F.to_date(time_col).alias("d")).distinct()
    n = days.groupBy(*group).agg(F.count(F.lit(1)).alias("n_dates"))
    pairs = consecutive_pairs(days.withColumn("_tie", F.lit(0)), group, "d", "_tie")
    gaps = pairs.select(*group, F.datediff("next_d", "prev_d").cast("double").alias("g"))
    stats = gaps.groupBy(*group).agg(F.avg("g").alias("mean_g"), F.stddev_pop("g").alias("sd_g"))
    out = n.join(stats, group, "left")
    return out.select(
        *group, "n_dates",
        F.when(F.col("n_dates") >= 2, F.col("mean_g")).alias("v2_mean_gap"),
        F.when((F.col("n_dates") >= 3) & (F.col("mean_g") != 0),
               1.0 / (1.0 + F.col("sd_g") / F.col("mean_g"))).alias("v2_regularity"))


def monthly_sequences(obs: DataFrame) -> DataFrame:
    """Zero-filled monthly revenue and invoice counts from each window's first month."""
    per = obs.withColumn("mi", (month_index("InvoiceDate") - month_index("obs_start")).cast("int"))
    per = per.groupBy("window_id", "CustomerID", "n_months", "mi").agg(
        F.sum("revenue").cast("double").alias("revenue_seq"),
        F.countDistinct("Invoice").alias("frequency_seq"))
    seq = month_series(per, ["window_id", "CustomerID", "n_months"], "mi", "n_months",
                       {"revenue_seq": "double", "frequency_seq": "bigint"})
    return seq.select("window_id", "CustomerID", "revenue_seq", "frequency_seq")


def _arr_mean(a: F.Column) -> F.Column:
    return F.try_divide(F.aggregate(a, F.lit(0.0), lambda acc, x: acc + x), F.size(a))


def series_summary(seq: DataFrame, col: str = "revenue_seq") -> DataFrame:
    """Level, spread, peak, last-3, active months and half-on-half trend of a series."""
    a = F.col(col)
    n = F.size(a)
    mean = _arr_mean(a)
    dev = F.aggregate(a, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    half_hi = F.ceil(n / 2).cast("int")
    half_lo = F.floor(n / 2).cast("int")
    last3 = F.slice(a, F.greatest(n - 2, F.lit(1)), 3)
    recent = F.slice(a, n - half_hi + 1, half_hi)
    older = F.slice(a, 1, half_lo)
    return seq.select(
        "window_id", "CustomerID", mean.alias("seq_mean"),
        F.sqrt(dev / n).alias("seq_std"),
        F.array_max(a).alias("seq_max"), _arr_mean(last3).alias("seq_recent3_mean"),
        F.array_max(last3).alias("seq_recent3_max"),
        F.size(F.filter(a, lambda x: x > 0)).cast("double").alias("seq_active_months"),
        (_arr_mean(recent) - _arr_mean(older)).alias("seq_trend"))


def ratio_features(profile: DataFrame, gaps: DataFrame) -> DataFrame:
    """Null-filled logs and ratio features in both published variants."""
    j = profile.join(gaps, ["window_id", "CustomerID"], "left")
    z = {c: F.coalesce(F.col(src).cast("double"), F.lit(0.0)) for c, src in [
        ("M", "Monetary"), ("F", "Frequency"), ("T", "Tenure"), ("A", "ActiveMonths"),
        ("AOV", "AvgOrderValue"), ("G", "avg_days_between_orders"), ("R", "regularity")]}
    return j.select(
        "window_id", "CustomerID", F.log1p(z["M"]).alias("log_Monetary"),
        F.log1p(z["F"]).alias("log_Frequency"), F.log1p(z["AOV"]).alias("log_AvgOrderValue"),
        (z["M"] / F.greatest(z["F"], F.lit(1.0))).alias("M_per_F"),
        (z["M"] / F.greatest(z["T"], F.lit(1.0))).alias("M_per_T"),
        (z["A"] / F.greatest(z["T"] / 30.0, F.lit(1.0))).alias("Active_ratio"),
        (z["M"] / (z["T"] + 1.0)).alias("M_per_T1"), (z["F"] / (z["T"] + 1.0)).alias("F_per_T1"),
        (z["A"] / (z["T"] / 30.0 + 1.0)).alias("Active_ratio1"), z["R"].alias("Regularity_filled"))


def future_value_labels(obs: DataFrame, pred: DataFrame) -> DataFrame:
    """Future revenue per observed customer; customers first seen later get no row."""
    seen = obs.select("window_id", "CustomerID").distinct()
    future = pred.groupBy("window_id", "CustomerID").agg(F.sum("revenue").alias("f"))
    out = seen.join(future, ["window_id", "CustomerID"], "left")
    clv = F.coalesce(F.col("f").cast("double"), F.lit(0.0))
    return out.select("window_id", "CustomerID", clv.alias("ActualCLV"),
                      F.when(clv > 0, 1).otherwise(0).alias("has_purchase"))


def vip_labels(labels: DataFrame, label: str = "ActualCLV", p: float = 0.9,
               group: Sequence[str] = ("window_id",), id_col: str = "CustomerID") -> DataFrame:
    """Flag rows whose label reaches the group's interpolated p-th percentile."""
    group = list(group)
    thr = percentiles(labels, label, [p], group, id_col=id_col).withColumnRenamed("p0", "threshold")
    out = labels.join(F.broadcast(thr) if len(group) <= 2 else thr, group, "inner")
    return out.withColumn("IsVIP", F.when(F.col(label) >= F.col("threshold"), 1).otherwise(0))


def stratified_split(df: DataFrame, strata: Sequence[str], id_col: str, fraction: float,
                     salt: str = "split", out: str = "part", picked: str = "test",
                     rest: str = "train") -> DataFrame:
    """Exactly round_half_up(fraction x n) rows of each stratum get ``picked``.

    Rows are ordered by the portable hash u(id, salt), then id; the choice does not
    depend on partitioning or row order, and a different salt gives another split.
    """
    keyed = df.withColumn("_u", unit_hash(id_col, salt))
    ranked = rank_rows(keyed, [("_u", "asc"), (id_col, "asc")], strata, rank_col="_k",
                       size_col="_sn")
    take = F.floor(F.col("_sn") * fraction + 0.5)
    return ranked.withColumn(out, F.when(F.col("_k") <= take, picked).otherwise(rest)).drop(
        "_u", "_k", "_sn")


def customer_split(vip: DataFrame, test_fraction: float = 0.2, salt: str = "split") -> DataFrame:
    """80/20 train/test split per window, stratified by the VIP flag."""
    return stratified_split(vip.select("window_id", "CustomerID", "IsVIP"),
                            ["window_id", "IsVIP"], "CustomerID", test_fraction, salt)


def train_median_fill(df: DataFrame, cols: Sequence[str], group: Sequence[str] = ("window_id",),
                      part_col: str = "part", id_col: str = "CustomerID") -> DataFrame:
    """Fill nulls with medians over training rows only (per group)."""
    group = list(group)
    train = df.filter(F.col(part_col) == "train")
    out = df
    for c in cols:
        med = percentiles(train, c, [0.5], group, id_col=id_col).withColumnRenamed("p0", f"_med_{c}")
        out = out.join(F.broadcast(med), group, "left").withColumn(
            c, F.coalesce(F.col(c), F.col(f"_med_{c}"))).drop(f"_med_{c}")
    return out


def train_standardize(profile: DataFrame, seq: DataFrame, parts: DataFrame,
                      cols: Sequence[str] = ("Recency", "Frequency", "Monetary", "Tenure")) -> DataFrame:
    """Z-scores with training means and population deviations; log1p series scaled alike."""
    j = (profile.join(seq, ["window_id", "CustomerID"], "inner")
         .join(parts.select("window_id", "CustomerID", "part"), ["window_id", "CustomerID"], "inner"))
    train = j.filter(F.col("part") == "train")
    stats = train.groupBy("window_id").agg(
        *[F.avg(F.col(c).cast("double")).alias(f"_mu_{c}") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"_sd_{c}") for c in cols])
    elems = train.select("window_id", F.explode(F.transform("revenue_seq", lambda x: F.log1p(x)))
                         .alias("v"))
    sstats = elems.groupBy("window_id").agg(F.avg("v").alias("_mu_s"), F.stddev_pop("v").alias("_sd_s"))
    out = j.join(F.broadcast(stats), "window_id").join(F.broadcast(sstats), "window_id")
    zs = [F.when(F.col(f"_sd_{c}") == 0, 0.0).otherwise(
        (F.col(c) - F.col(f"_mu_{c}")) / F.col(f"_sd_{c}")).alias(f"z_{c}") for c in cols]
    zseq = F.transform("revenue_seq", lambda x: (F.log1p(x) - F.col("_mu_s")) / (F.col("_sd_s") + 1e-6))
    return out.select("window_id", "CustomerID", "part", *zs, zseq.alias("z_seq"))


def column_summary(df: DataFrame, cols: Sequence[str], id_col: str = "CustomerID") -> DataFrame:
    """count, mean, sample std, min, quartiles, max and zero count per column."""
    long = df.select(id_col, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [id_col], list(cols), "column", "v")
    stats = long.groupBy("column").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"),
        F.count_if(F.col("v") == 0).alias("n_zero"))
    q = percentiles(long, "v", [0.25, 0.5, 0.75], ["column"], id_col=id_col)
    return stats.join(q, "column", "left").select(
        "column", "count", "mean", "std", "min", F.col("p0").alias("p25"), F.col("p1").alias("p50"),
        F.col("p2").alias("p75"), "max", "n_zero")


def vip_contrast(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean of each feature for VIP and other customers, and their ratio."""
    long = df.select("IsVIP", *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        ["IsVIP"], list(cols), "feature", "v")
    agg = long.groupBy("feature").agg(
        F.avg(F.when(F.col("IsVIP") == 1, F.col("v"))).alias("vip_mean"),
        F.avg(F.when(F.col("IsVIP") == 0, F.col("v"))).alias("nonvip_mean"))
    return agg.withColumn("ratio", F.col("vip_mean") / (F.col("nonvip_mean") + 1e-8))


def example_customers(df: DataFrame) -> DataFrame:
    """Top VIP by label, the middle VIP by id, and the first non-VIP by id."""
    cols = ["CustomerID", "ActualCLV", "Frequency", "Monetary", "Recency", "AvgOrderValue", "Tenure"]
    vip = df.filter(F.col("IsVIP") == 1)
    high = vip.agg(F.max_by(F.struct(*cols), F.struct(F.col("ActualCLV"), -F.col("CustomerID")))
                   .alias("s")).select(F.lit("VIP_High").alias("segment"), "s.*")
    ranked = rank_rows(vip.select(*cols), [("CustomerID", "asc")], rank_col="_k", size_col="_vn")
    mid = ranked.filter(F.col("_k") == F.floor(F.col("_vn") / 2) + 1).select(
        F.lit("VIP_Medium").alias("segment"), *cols)
    non = df.filter(F.col("IsVIP") == 0).agg(
        F.min_by(F.struct(*cols), F.col("CustomerID")).alias("s")).select(
        F.lit("Non_VIP").alias("segment"), "s.*")
    return high.unionByName(mid).unionByName(non).filter(F.col("CustomerID").isNotNull())


def snapshot_lines(clean: DataFrame, snapshot: str = RETAIL_SNAPSHOT) -> DataFrame:
    """Clean lines up to and including the snapshot time."""
    return clean.filter(F.col("InvoiceDate") <= F.lit(snapshot).cast("timestamp_ntz")).withColumn(
        "snapshot", F.lit(snapshot).cast("timestamp_ntz"))


def rfm_features_elapsed(obs: DataFrame, id_col: str = "CustomerID", basket: str = "Invoice",
                         time_col: str = "InvoiceDate", value: str = "revenue") -> DataFrame:
    """Elapsed-day recency, frequency, revenue and log transforms at a snapshot."""
    agg = obs.groupBy(id_col, "snapshot").agg(
        F.max(time_col).alias("last"), F.countDistinct(basket).alias("frequency"),
        F.sum(value).cast("double").alias("monetary"))
    return agg.select(
        F.col(id_col).alias("customer_id"), elapsed_days("last", "snapshot").alias("recency_days"),
        "frequency", "monetary", log1p_pos("monetary").alias("log_monetary"),
        F.log1p(F.col("frequency").cast("double")).alias("log_frequency"))


def trailing_series(obs: DataFrame, n_periods: int = 12, id_col: str = "CustomerID",
                    basket: str = "Invoice", time_col: str = "InvoiceDate",
                    value: str = "revenue") -> DataFrame:
    """Spend, basket and activity arrays over the n months ending with the snapshot month."""
    base = obs.withColumn("_pi", (month_index(time_col) - month_index("snapshot") + n_periods - 1)
                          .cast("int"))
    seen = obs.select(F.col(id_col).alias("customer_id")).distinct()
    recent = base.filter(F.col("_pi") >= 0).groupBy(F.col(id_col).alias("customer_id"), "_pi").agg(
        F.sum(value).cast("double").alias("spend"), F.countDistinct(basket).cast("double").alias("orders"))
    dense = month_series(recent.withColumn("_len", F.lit(n_periods)), ["customer_id", "_len"], "_pi",
                         "_len", {"spend": "double", "orders": "double"}).drop("_len")
    zeros = F.array_repeat(F.lit(0.0), n_periods)
    out = seen.join(dense, "customer_id", "left")
    spend = F.coalesce("spend", zeros)
    orders = F.coalesce("orders", zeros)
    return out.select("customer_id", spend.alias("spend"), orders.alias("orders"),
                      F.transform(orders, lambda x: F.when(x > 0, 1.0).otherwise(0.0)).alias("active"))


def _slope(a: str) -> F.Column:
    arr = F.col(a)
    n = F.size(arr)
    tm = (n - 1) / 2.0
    ym = _arr_mean(arr)
    num = F.aggregate(F.zip_with(arr, F.sequence(F.lit(0), n - 1), lambda y, t: (t - tm) * (y - ym)),
                      F.lit(0.0), lambda acc, x: acc + x)
    den = F.aggregate(F.sequence(F.lit(0), n - 1), F.lit(0.0), lambda acc, t: acc + (t - tm) * (t - tm))
    return F.try_divide(num, den)


def spend_trend(series: DataFrame) -> DataFrame:
    """Last period, recent half, recent-to-older ratio, active periods and OLS slopes."""
    n = F.size("spend")
    half = F.floor(n / 2).cast("int")
    recent = F.aggregate(F.slice("spend", n - half + 1, half), F.lit(0.0), lambda acc, x: acc + x)
    older = F.aggregate(F.slice("spend", 1, n - half), F.lit(0.0), lambda acc, x: acc + x)
    return series.select(
        "customer_id", F.element_at("spend", -1).alias("seq_spend_last_period"),
        recent.alias("seq_spend_recent_half"),
        ((recent + 1.0) / (older + 1.0)).alias("seq_recent_vs_older_ratio"),
        F.size(F.filter("orders", lambda x: x > 0)).cast("double").alias("seq_active_periods"),
        _slope("spend").alias("seq_spend_slope"), _slope("orders").alias("seq_orders_slope"))


# ----------------------------------------------------------------------------- building blocks


def retail_window_frames(spark: SparkSession, source_dir: str,
                         window_ids: Sequence[int] | None = None):
    """(clean lines, windows, observation lines, prediction lines) for the retail windows."""
    specs = [w for w in RETAIL_WINDOWS if window_ids is None or w[0] in window_ids]
    clean = clean_lines(spark, source_dir)
    windows = windows_frame(spark, specs)
    return (clean, windows, window_lines(clean, windows, "obs", specs),
            window_lines(clean, windows, "pred", specs))


def window_labels(spark: SparkSession, source_dir: str,
                  window_ids: Sequence[int] | None = None) -> DataFrame:
    _, _, obs, pred = retail_window_frames(spark, source_dir, window_ids)
    return future_value_labels(obs, pred)


def window_parts(spark: SparkSession, source_dir: str,
                 window_ids: Sequence[int] | None = None) -> DataFrame:
    return customer_split(vip_labels(window_labels(spark, source_dir, window_ids)))


def profile_with_labels(spark: SparkSession, source_dir: str, window_id: int = 3) -> DataFrame:
    _, _, obs, pred = retail_window_frames(spark, source_dir, [window_id])
    return profile_features(obs).join(vip_labels(future_value_labels(obs, pred)),
                                      ["window_id", "CustomerID"], "inner")


# ----------------------------------------------------------------------------- jobs


def run_customer_profile_features(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, obs, _ = retail_window_frames(spark, source_dir, [3])
    return profile_features(obs)


def run_basket_gap_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, obs, _ = retail_window_frames(spark, source_dir, [3])
    return invoice_gap_stats(obs)


def run_purchase_regularity(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, obs, _ = retail_window_frames(spark, source_dir, [3])
    v1 = invoice_gap_stats(obs).select(
        "CustomerID", F.col("avg_days_between_orders").alias("v1_mean_gap"),
        F.col("regularity").alias("v1_regularity"))
    v2 = day_gap_stats(obs, ["CustomerID"], "InvoiceDate").drop("n_dates")
    return v1.join(v2, "CustomerID", "inner")


def run_monthly_sequences(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Series for window 3, stored partitioned by window and read back."""
    from custlens.session import shared_dir
    from custlens.sources.sinks import write_table

    _, _, obs, _ = retail_window_frames(spark, source_dir, [3])
    path = f"{out_dir or shared_dir(spark, 'series')}/monthly_sequences"
    write_table(monthly_sequences(obs), path, partition_by=["window_id"])
    return spark.read.parquet(path).select("window_id", "CustomerID", "revenue_seq", "frequency_seq")


def run_series_summary_features(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, obs, _ = retail_window_frames(spark, source_dir, [3])
    return series_summary(monthly_sequences(obs))


def run_ratio_features(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, obs, _ = retail_window_frames(spark, source_dir, [3])
    return ratio_features(profile_features(obs), invoice_gap_stats(obs))


def run_future_value_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return window_labels(spark, source_dir)


def run_vip_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return vip_labels(window_labels(spark, source_dir)).select(
        "window_id", "CustomerID", "ActualCLV", "threshold", "IsVIP")


def run_stratified_customer_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return window_parts(spark, source_dir)


def run_train_median_impute(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, obs, pred = retail_window_frames(spark, source_dir, [3])
    parts = customer_split(vip_labels(future_value_labels(obs, pred)))
    gaps = invoice_gap_stats(obs).join(parts.select("window_id", "CustomerID", "part"),
                                       ["window_id", "CustomerID"], "inner")
    filled = train_median_fill(gaps, ["avg_days_between_orders", "regularity"])
    return filled.select("window_id", "CustomerID", "part", "avg_days_between_orders", "regularity")


def run_train_standardize(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, obs, pred = retail_window_frames(spark, source_dir, [3])
    parts = customer_split(vip_labels(future_value_labels(obs, pred)))
    return train_standardize(profile_features(obs), monthly_sequences(obs), parts)


PROFILE_SUMMARY_COLUMNS = ["Recency", "Frequency", "Monetary", "Tenure", "AvgOrderValue", "ActualCLV"]
VIP_CONTRAST_COLUMNS = ["Recency", "Frequency", "Monetary", "Tenure", "AvgOrderValue", "ActiveMonths"]


def run_column_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return column_summary(profile_with_labels(spark, source_dir), PROFILE_SUMMARY_COLUMNS)


def run_vip_feature_contrast(spark: SparkSession, source_dir: str) -> DataFrame:
    return vip_contrast(profile_with_labels(spark, source_dir), VIP_CONTRAST_COLUMNS)


def run_example_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return example_customers(profile_with_labels(spark, source_dir))


def run_rfm_features_elapsed(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm_features_elapsed(snapshot_lines(clean_lines(spark, source_dir)))


def run_trailing_monthly_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return trailing_series(snapshot_lines(clean_lines(spark, source_dir)))


def run_spend_trend_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return spend_trend(trailing_series(snapshot_lines(clean_lines(spark, source_dir))))


def walkforward_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (window, observed customer): profile, gaps, series summary, ratios, label, VIP."""
    _, _, obs, pred = retail_window_frames(spark, source_dir)
    key = ["window_id", "CustomerID"]
    profile = profile_features(obs)
    gaps = invoice_gap_stats(obs)
    seq = monthly_sequences(obs)
    labels = vip_labels(future_value_labels(obs, pred))
    return (profile.join(gaps.drop("n_invoices"), key, "left")
            .join(series_summary(seq), key, "left")
            .join(ratio_features(profile, gaps).drop("Regularity_filled"), key, "left")
            .join(seq, key, "left")
            .join(labels, key, "inner"))


def run_walkforward_feature_build(spark: SparkSession, source_dir: str,
                                  out_dir: str | None = None) -> DataFrame:
    """Build and store the five-window feature table, partitioned by window."""
    from custlens.session import shared_dir
    from custlens.sources.sinks import write_table

    path = f"{out_dir or shared_dir(spark, 'walkforward')}/window_features"
    write_table(walkforward_features(spark, source_dir), path, partition_by=["window_id"])
    return spark.read.parquet(path)


# ----------------------------------------------------------------------------- reference SQL


W3 = "TIMESTAMP '2020-12-01'", "TIMESTAMP '2022-06-01'"


def _days(a: str, b: str) -> str:
    return f"floor((epoch_us({b}) - epoch_us({a})) / 86400000000.0)"


OBS3_CTE = CLEAN_CTE + f""",
obs AS (SELECT * FROM clean WHERE InvoiceDate >= {W3[0]} AND InvoiceDate < {W3[1]})"""

_USUAL = """cc AS (SELECT CustomerID, Country, COUNT(*) AS c FROM obs GROUP BY 1, 2),
usual AS (SELECT CustomerID, Country FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY CustomerID ORDER BY c DESC, Country) AS rn
          FROM cc) WHERE rn = 1)"""

PROFILE_CTE = OBS3_CTE + ",\n" + _USUAL + f""",
pa AS (SELECT CustomerID, MAX(InvoiceDate) AS last, MIN(InvoiceDate) AS first, COUNT(DISTINCT Invoice) AS freq, SUM(revenue) AS rev,
         COUNT(DISTINCT date_trunc('month', InvoiceDate)) AS am, COUNT(DISTINCT StockCode) AS pd FROM obs GROUP BY 1),
profile AS (SELECT 3 AS window_id, CustomerID, CAST({_days('last', W3[1])} AS INTEGER) AS Recency, freq AS Frequency,
  CAST(rev AS DOUBLE) AS Monetary, CAST({_days('first', W3[1])} AS INTEGER) AS Tenure, am AS ActiveMonths, pd AS ProductDiversity,
  CAST(rev AS DOUBLE) / freq AS AvgOrderValue, CASE WHEN usual.Country = 'United Kingdom' THEN 1 ELSE 0 END AS IsUK,
  CAST({_days('first', W3[1])} AS INTEGER) AS T_BGNBD, CAST({_days('first', 'last')} AS INTEGER) AS Recency_BGNBD
  FROM pa JOIN usual USING (CustomerID))"""

CUSTOMER_PROFILE_FEATURES_SQL = "WITH " + PROFILE_CTE + " SELECT * FROM profile"

GAPS_CTE = OBS3_CTE + f""",
inv AS (SELECT CustomerID, Invoice, MIN(InvoiceDate) AS t FROM obs GROUP BY 1, 2),
gl AS (SELECT CustomerID, {_days('LAG(t) OVER (PARTITION BY CustomerID ORDER BY t, Invoice)', 't')} AS g FROM inv),
gs AS (SELECT CustomerID, COUNT(g) AS n_gaps, AVG(g) AS mean_g, STDDEV_SAMP(g) AS sd_g FROM gl GROUP BY 1),
gn AS (SELECT CustomerID, COUNT(*) AS n_invoices FROM inv GROUP BY 1),
gaps AS (SELECT 3 AS window_id, CustomerID, n_invoices, COALESCE(mean_g, 0.0) AS avg_days_between_orders,
  CASE WHEN COALESCE(n_gaps, 0) = 0 THEN 0.0 WHEN mean_g = 0 THEN 0.0 WHEN n_gaps = 1 THEN NULL ELSE sd_g / mean_g END AS regularity
  FROM gn LEFT JOIN gs USING (CustomerID))"""

BASKET_GAP_STATS_SQL = "WITH " + GAPS_CTE + " SELECT * FROM gaps"

PURCHASE_REGULARITY_SQL = "WITH " + GAPS_CTE + """,
dd AS (SELECT DISTINCT CustomerID, CAST(InvoiceDate AS DATE) AS d FROM obs),
dg AS (SELECT CustomerID, CAST(date_diff('day', LAG(d) OVER (PARTITION BY CustomerID ORDER BY d), d) AS DOUBLE) AS g FROM dd),
ds AS (SELECT CustomerID, COUNT(*) AS n_dates FROM dd GROUP BY 1),
dgs AS (SELECT CustomerID, AVG(g) AS m, STDDEV_POP(g) AS sd FROM dg GROUP BY 1)
SELECT CustomerID, avg_days_between_orders AS v1_mean_gap, regularity AS v1_regularity,
  CASE WHEN n_dates >= 2 THEN m END AS v2_mean_gap,
  CASE WHEN n_dates >= 3 AND m <> 0 THEN 1.0 / (1.0 + sd / m) END AS v2_regularity
FROM gaps JOIN ds USING (CustomerID) LEFT JOIN dgs USING (CustomerID)"""

SEQ_CTE = OBS3_CTE + """,
ms AS (SELECT CustomerID, (year(InvoiceDate) * 12 + month(InvoiceDate)) - (2020 * 12 + 12) AS mi,
         CAST(SUM(revenue) AS DOUBLE) AS rev, COUNT(DISTINCT Invoice) AS cnt FROM obs GROUP BY 1, 2),
grid AS (SELECT CustomerID, i FROM (SELECT DISTINCT CustomerID FROM obs), range(0, 18) t(i)),
seq AS (SELECT 3 AS window_id, grid.CustomerID, list(COALESCE(rev, 0.0) ORDER BY i) AS revenue_seq,
          list(COALESCE(cnt, 0) ORDER BY i) AS frequency_seq
        FROM grid LEFT JOIN ms ON grid.CustomerID = ms.CustomerID AND grid.i = ms.mi GROUP BY grid.CustomerID)"""

MONTHLY_SEQUENCES_SQL = "WITH " + SEQ_CTE + " SELECT * FROM seq"

SERIES_SUMMARY_FEATURES_SQL = "WITH " + SEQ_CTE + """
SELECT window_id, CustomerID, list_avg(revenue_seq) AS seq_mean, list_aggregate(revenue_seq, 'stddev_pop') AS seq_std,
  list_max(revenue_seq) AS seq_max, list_avg(list_slice(revenue_seq, len(revenue_seq) - 2, len(revenue_seq))) AS seq_recent3_mean,
  list_max(list_slice(revenue_seq, len(revenue_seq) - 2, len(revenue_seq))) AS seq_recent3_max,
  CAST(len(list_filter(revenue_seq, lambda x: x > 0)) AS DOUBLE) AS seq_active_months,
  list_avg(list_slice(revenue_seq, len(revenue_seq) - CAST(ceil(len(revenue_seq) / 2) AS BIGINT) + 1, len(revenue_seq)))
  - list_avg(list_slice(revenue_seq, 1, len(revenue_seq) // 2)) AS seq_trend
FROM seq"""

RATIO_FEATURES_SQL = "WITH " + PROFILE_CTE + ", " + GAPS_CTE.split(",\n", 2)[2].replace(
    "obs", "obs") + """,
j AS (SELECT p.window_id, p.CustomerID, COALESCE(Monetary, 0.0) AS M, COALESCE(CAST(Frequency AS DOUBLE), 0.0) AS F,
        COALESCE(CAST(Tenure AS DOUBLE), 0.0) AS T, COALESCE(CAST(ActiveMonths AS DOUBLE), 0.0) AS A,
        COALESCE(AvgOrderValue, 0.0) AS AOV, COALESCE(regularity, 0.0) AS R
      FROM profile p LEFT JOIN gaps USING (CustomerID))
SELECT window_id, CustomerID, ln(1 + M) AS log_Monetary, ln(1 + F) AS log_Frequency, ln(1 + AOV) AS log_AvgOrderValue,
  M / GREATEST(F, 1.0) AS M_per_F, M / GREATEST(T, 1.0) AS M_per_T, A / GREATEST(T / 30.0, 1.0) AS Active_ratio,
  M / (T + 1.0) AS M_per_T1, F / (T + 1.0) AS F_per_T1, A / (T / 30.0 + 1.0) AS Active_ratio1, R AS Regularity_filled
FROM j"""

WINDOWS_VALUES = ", ".join(
    f"({w}, TIMESTAMP '{s}', TIMESTAMP '{c}', TIMESTAMP '{e}')" for w, s, c, e in RETAIL_WINDOWS)

LABELS_CTE = CLEAN_CTE + f""",
win AS (SELECT * FROM (VALUES {WINDOWS_VALUES}) t(window_id, obs_start, cut, pred_end)),
seen AS (SELECT DISTINCT window_id, CustomerID FROM clean JOIN win ON InvoiceDate >= obs_start AND InvoiceDate < cut),
fut AS (SELECT window_id, CustomerID, SUM(revenue) AS f FROM clean JOIN win ON InvoiceDate >= cut AND InvoiceDate < pred_end GROUP BY 1, 2),
labels AS (SELECT CAST(window_id AS INTEGER) AS window_id, CustomerID, COALESCE(CAST(f AS DOUBLE), 0.0) AS ActualCLV,
  CASE WHEN COALESCE(f, 0) > 0 THEN 1 ELSE 0 END AS has_purchase FROM seen LEFT JOIN fut USING (window_id, CustomerID)),
thr AS (SELECT window_id, quantile_cont(ActualCLV, 0.9) AS threshold FROM labels GROUP BY 1),
vip AS (SELECT window_id, CustomerID, ActualCLV, threshold, CASE WHEN ActualCLV >= threshold THEN 1 ELSE 0 END AS IsVIP
        FROM labels JOIN thr USING (window_id)),
hashed AS (SELECT *, (('0x' || substr(md5(CAST(CustomerID AS VARCHAR) || ':split'), 1, 8))::BIGINT + 0.5) / 4294967296.0 AS u FROM vip),
parts AS (SELECT window_id, CustomerID, IsVIP,
  CASE WHEN ROW_NUMBER() OVER (PARTITION BY window_id, IsVIP ORDER BY u, CustomerID)
            <= floor(COUNT(*) OVER (PARTITION BY window_id, IsVIP) * 0.2 + 0.5) THEN 'test' ELSE 'train' END AS part FROM hashed)"""

FUTURE_VALUE_LABELS_SQL = "WITH " + LABELS_CTE + " SELECT * FROM labels"
VIP_LABELS_SQL = "WITH " + LABELS_CTE + " SELECT * FROM vip"
STRATIFIED_CUSTOMER_SPLIT_SQL = "WITH " + LABELS_CTE + " SELECT * FROM parts"

TRAIN_MEDIAN_IMPUTE_SQL = "WITH " + LABELS_CTE + ", " + GAPS_CTE.split(",\n", 1)[1] + """,
g AS (SELECT gaps.window_id, gaps.CustomerID, part, avg_days_between_orders, regularity FROM gaps JOIN parts USING (window_id, CustomerID)),
med AS (SELECT quantile_cont(avg_days_between_orders, 0.5) AS m1, quantile_cont(regularity, 0.5) AS m2 FROM g WHERE part = 'train')
SELECT window_id, CustomerID, part, COALESCE(avg_days_between_orders, m1) AS avg_days_between_orders, COALESCE(regularity, m2) AS regularity
FROM g, med"""

TRAIN_STANDARDIZE_SQL = "WITH " + LABELS_CTE + ", " + PROFILE_CTE.split(",\n", 1)[1] + ", " + SEQ_CTE.split(",\n", 2)[2] + """,
j AS (SELECT profile.*, seq.revenue_seq, part FROM profile JOIN seq USING (CustomerID) JOIN parts ON parts.window_id = 3 AND parts.CustomerID = profile.CustomerID),
st AS (SELECT AVG(Recency) AS mr, STDDEV_POP(Recency) AS sr, AVG(Frequency) AS mf, STDDEV_POP(Frequency) AS sf,
         AVG(Monetary) AS mm, STDDEV_POP(Monetary) AS sm, AVG(Tenure) AS mt, STDDEV_POP(Tenure) AS st_ FROM j WHERE part = 'train'),
el AS (SELECT AVG(ln(1 + v)) AS mu, STDDEV_POP(ln(1 + v)) AS sd FROM (SELECT unnest(revenue_seq) AS v FROM j WHERE part = 'train'))
SELECT window_id, CustomerID, part,
  CASE WHEN sr = 0 THEN 0.0 ELSE (Recency - mr) / sr END AS z_Recency, CASE WHEN sf = 0 THEN 0.0 ELSE (Frequency - mf) / sf END AS z_Frequency,
  CASE WHEN sm = 0 THEN 0.0 ELSE (Monetary - mm) / sm END AS z_Monetary, CASE WHEN st_ = 0 THEN 0.0 ELSE (Tenure - mt) / st_ END AS z_Tenure,
  list_transform(revenue_seq, lambda x: (ln(1 + x) - mu) / (sd + 1e-6)) AS z_seq
FROM j, st, el"""

PROFILE_LABEL_CTE = LABELS_CTE + ", " + PROFILE_CTE.split(",\n", 1)[1] + """,
pl AS (SELECT profile.*, vip.ActualCLV, vip.IsVIP FROM profile JOIN vip ON vip.window_id = 3 AND vip.CustomerID = profile.CustomerID)"""


def _summary_block(c: str) -> str:
    return (f"SELECT '{c}' AS \"column\", COUNT({c}) AS count, AVG({c}) AS mean, STDDEV_SAMP({c}) AS std, "
            f"CAST(MIN({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, "
            f"quantile_cont({c}, 0.75) AS p75, CAST(MAX({c}) AS DOUBLE) AS max, COUNT(*) FILTER (WHERE {c} = 0) AS n_zero FROM pl")


COLUMN_SUMMARY_SQL = "WITH " + PROFILE_LABEL_CTE + "\n" + "\nUNION ALL ".join(
    _summary_block(c) for c in PROFILE_SUMMARY_COLUMNS)

VIP_FEATURE_CONTRAST_SQL = "WITH " + PROFILE_LABEL_CTE + ", c AS (" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS feature, AVG(CASE WHEN IsVIP = 1 THEN {c} END) AS vip_mean, AVG(CASE WHEN IsVIP = 0 THEN {c} END) AS nonvip_mean FROM pl"
    for c in VIP_CONTRAST_COLUMNS) + ") SELECT feature, vip_mean, nonvip_mean, vip_mean / (nonvip_mean + 1e-8) AS ratio FROM c"

EXAMPLE_CUSTOMERS_SQL = "WITH " + PROFILE_LABEL_CTE + """,
v AS (SELECT *, ROW_NUMBER() OVER (ORDER BY CustomerID) - 1 AS pos, COUNT(*) OVER () AS nv FROM pl WHERE IsVIP = 1),
picks AS (
  SELECT 'VIP_High' AS segment, CustomerID FROM (SELECT CustomerID FROM pl WHERE IsVIP = 1 ORDER BY ActualCLV DESC, CustomerID LIMIT 1)
  UNION ALL SELECT 'VIP_Medium', CustomerID FROM v WHERE pos = nv // 2
  UNION ALL SELECT 'Non_VIP', CustomerID FROM (SELECT CustomerID FROM pl WHERE IsVIP = 0 ORDER BY CustomerID LIMIT 1))
SELECT segment, pl.CustomerID, ActualCLV, Frequency, Monetary, Recency, AvgOrderValue, Tenure FROM picks JOIN pl USING (CustomerID)"""

SNAP_CTE = CLEAN_CTE + """,
sobs AS (SELECT * FROM clean WHERE InvoiceDate <= TIMESTAMP '2022-05-31 23:59:59')"""

RFM_FEATURES_ELAPSED_SQL = "WITH " + SNAP_CTE + f"""
SELECT CustomerID AS customer_id, CAST({_days('MAX(InvoiceDate)', "TIMESTAMP '2022-05-31 23:59:59'")} AS BIGINT) AS recency_days,
  COUNT(DISTINCT Invoice) AS frequency, CAST(SUM(revenue) AS DOUBLE) AS monetary,
  ln(1 + GREATEST(CAST(SUM(revenue) AS DOUBLE), 0.0)) AS log_monetary, ln(1 + COUNT(DISTINCT Invoice)) AS log_frequency
FROM sobs GROUP BY 1"""

TRAILING_CTE = SNAP_CTE + """,
tp AS (SELECT CustomerID, (year(InvoiceDate) * 12 + month(InvoiceDate)) - (2022 * 12 + 5) + 11 AS pi,
         CAST(SUM(revenue) AS DOUBLE) AS sp, CAST(COUNT(DISTINCT Invoice) AS DOUBLE) AS od FROM sobs GROUP BY 1, 2),
tg AS (SELECT CustomerID, i FROM (SELECT DISTINCT CustomerID FROM sobs), range(0, 12) t(i)),
trail AS (SELECT tg.CustomerID AS customer_id, list(COALESCE(sp, 0.0) ORDER BY i) AS spend, list(COALESCE(od, 0.0) ORDER BY i) AS orders,
            list(CASE WHEN COALESCE(od, 0) > 0 THEN 1.0 ELSE 0.0 END ORDER BY i) AS active
          FROM tg LEFT JOIN tp ON tg.CustomerID = tp.CustomerID AND tg.i = tp.pi GROUP BY tg.CustomerID)"""

TRAILING_MONTHLY_SERIES_SQL = "WITH " + TRAILING_CTE + " SELECT * FROM trail"


def _slope_sql(a: str) -> str:
    return (f"list_sum(list_transform(generate_series(0, 11), lambda t: (t - 5.5) * ({a}[t + 1] - list_avg({a})))) "
            f"/ list_sum(list_transform(generate_series(0, 11), lambda t: (t - 5.5) * (t - 5.5)))")


SPEND_TREND_FEATURES_SQL = "WITH " + TRAILING_CTE + f"""
SELECT customer_id, spend[12] AS seq_spend_last_period, list_sum(list_slice(spend, 7, 12)) AS seq_spend_recent_half,
  (list_sum(list_slice(spend, 7, 12)) + 1.0) / (list_sum(list_slice(spend, 1, 6)) + 1.0) AS seq_recent_vs_older_ratio,
  CAST(len(list_filter(orders, lambda x: x > 0)) AS DOUBLE) AS seq_active_periods,
  {_slope_sql('spend')} AS seq_spend_slope, {_slope_sql('orders')} AS seq_orders_slope
FROM trail"""
