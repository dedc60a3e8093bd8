"""Evaluation of value scores: metrics per window, targeting simulations, leaderboards
and tests across windows.

The scores evaluated here are the past-revenue baseline (each customer's observation
revenue) and the training-mean baseline, on the walk-forward windows; any other
model's score table (window, model, customer, actual, score) goes through the same
functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.functions.columns import calendar_days
from custlens.functions.stats import (chi2_upper_udf, f_upper_udf, nan_to_null, normal_two_sided_udf,
                                      signed_rank_exact_udf, t_two_sided_udf)
from custlens.operators import metrics as m
from custlens.operators.ranking import average_ranks, rank_rows
from custlens.plans.descriptive import RFM_SEGMENTS_SQL, rfm_segments
from custlens.plans.features import (LABELS_CTE, RETAIL_WINDOWS, future_value_labels,
                                     retail_window_frames)
from custlens.session import store

KEY = ["window_id", "CustomerID"]
CURVE_KS = [0.01, 0.02, 0.05, 0.10, 0.20, 0.30, 0.50]


def past_revenue_scores(obs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score = the customer's observation revenue; actual = future revenue."""
    rev = obs.groupBy(*KEY).agg(F.sum("revenue").cast("double").alias("score"))
    return labels.join(rev, KEY).select(*KEY, F.col("ActualCLV").alias("actual"), "score")


def window_scores(spark: SparkSession, source_dir: str,
                  window_ids: Sequence[int] | None = None) -> DataFrame:
    """Past-revenue scores of every window; kept, as every metric ranks them again."""
    _, _, obs, pred = retail_window_frames(spark, source_dir, window_ids)
    return past_revenue_scores(obs, future_value_labels(obs, pred)).persist()


def baseline_suite_scores(scores: DataFrame) -> DataFrame:
    """Long (window, model, customer, actual, score) for past_revenue and the mean baseline."""
    mean = scores.groupBy("window_id").agg(F.avg("actual").alias("_mu"))
    mean_scores = scores.join(F.broadcast(mean), "window_id").select(
        *KEY, "actual", F.col("_mu").alias("score"))
    return (scores.withColumn("model", F.lit("past_revenue"))
            .unionByName(mean_scores.withColumn("model", F.lit("mean"))))


# ----------------------------------------------------------------------------- targeting


def strategy_scores(obs: DataFrame, labels: DataFrame, cut: str) -> DataFrame:
    """Simple rankings of customers: revenue, frequency, recency, RFM composite, oracle."""
    per = obs.groupBy(*KEY).agg(F.sum("revenue").cast("double").alias("M"),
                                F.countDistinct("Invoice").cast("double").alias("Fq"),
                                F.max("InvoiceDate").alias("_last"))
    per = per.withColumn("R", calendar_days("_last", F.to_date(F.lit(cut))).cast("double"))
    mx = per.agg(F.greatest(F.max("R"), F.lit(1.0)).alias("_mr"), F.greatest(F.max("Fq"), F.lit(1.0)).alias("_mf"),
                 F.greatest(F.max("M"), F.lit(1.0)).alias("_mm"))
    j = labels.join(per, KEY).crossJoin(F.broadcast(mx))
    rfm = ((1 - F.col("R") / F.col("_mr")) + F.col("Fq") / F.col("_mf") + F.col("M") / F.col("_mm")) / 3
    wide = j.select("CustomerID", F.col("ActualCLV").alias("actual"), F.col("M").alias("revenue"),
                    F.col("Fq").alias("frequency"), (-F.col("R")).alias("recency"), rfm.alias("rfm"),
                    F.col("ActualCLV").alias("oracle"))
    names = ["revenue", "frequency", "recency", "rfm", "oracle"]
    return wide.unpivot(["CustomerID", "actual"], names, "strategy", "score")


def strategy_revenue(long: DataFrame, k: float = 0.1) -> DataFrame:
    """Exact revenue in each strategy's top set (summed, not recomputed from a share)."""
    ranked = rank_rows(long, [("score", "desc"), ("CustomerID", "asc")], ["strategy"], rank_col="_k",
                       size_col="_n")
    size = F.greatest(F.lit(1), F.floor(F.col("_n") * k))
    agg = ranked.groupBy("strategy").agg(
        F.max(size).alias("size"), F.sum(F.when(F.col("_k") <= size, F.col("actual")).otherwise(0.0))
        .alias("revenue"), F.sum("actual").alias("_tot"))
    capture = F.when(F.col("_tot") == 0, 0.0).otherwise(100.0 * F.col("revenue") / F.col("_tot"))
    return agg.select("strategy", F.col("size").cast("bigint"), "revenue", capture.alias("capture"),
                      (capture / (100.0 * k)).alias("lift"))


PROFIT_MARGINS = [0.1, 0.2, 0.3]
PROFIT_COSTS = [1.0, 3.0, 5.0]


def targeting_profit_grid(comparison: DataFrame, long: DataFrame, k: float = 0.1,
                          margins: Sequence[float] = PROFIT_MARGINS,
                          costs: Sequence[float] = PROFIT_COSTS) -> DataFrame:
    """Profit and ROI of contacting floor(k n) customers under each strategy."""
    spark = comparison.sparkSession
    n = long.filter(F.col("strategy") == "oracle").agg(F.count(F.lit(1)).alias("_n"),
                                                       F.sum("actual").alias("_tot"))
    grid = spark.createDataFrame([(float(a), float(c)) for a in margins for c in costs],
                                 "margin double, cost double")
    j = comparison.crossJoin(F.broadcast(n)).crossJoin(F.broadcast(grid))
    contacts = F.floor(F.col("_n") * k).cast("bigint")
    captured = F.col("capture") / 100.0 * F.col("_tot")
    profit = F.col("margin") * captured - F.col("cost") * contacts
    return j.select("strategy", "margin", "cost", contacts.alias("contacts"), profit.alias("profit"),
                    F.when(contacts == 0, F.lit(None).cast("double"))
                    .otherwise(100.0 * profit / (F.col("cost") * contacts)).alias("roi"))


def campaign_target_list(pred: DataFrame, k: float = 0.1, margin: float = 0.3, cost: float = 5.0,
                         segment: str | None = None) -> DataFrame:
    """Top k% by prediction (optionally within one segment) with capture, profit and lift.

    ``pred``: CustomerID, prediction, actual, segment. size = half-even rounding of
    k x candidates, at least 1 when there are candidates.
    """
    cand = pred if segment is None else pred.filter(F.col("segment") == segment)
    ranked = rank_rows(cand, [("prediction", "desc"), ("CustomerID", "asc")], rank_col="rank",
                       size_col="_n")
    size = F.greatest(F.lit(1), F.bround(F.col("_n") * k, 0)).cast("bigint")
    tot = cand.agg(F.sum("actual").alias("_tot"))
    top = ranked.filter(F.col("rank") <= size).withColumn("_size", size)
    listed_sum = top.agg(F.sum("actual").alias("_listed"))
    top = top.crossJoin(F.broadcast(tot)).crossJoin(F.broadcast(listed_sum))
    listed = F.col("_listed")
    capture = F.when(F.col("_tot") == 0, 0.0).otherwise(100.0 * listed / F.col("_tot"))
    return top.select(F.col("rank").cast("int"), "CustomerID", "prediction", "actual", "segment",
                      capture.alias("capture"), (margin * listed - cost * F.col("_size")).alias("profit"),
                      (capture / (100.0 * k)).alias("lift"))


# ----------------------------------------------------------------------------- leaderboard and tests


def stack_results(*tables: DataFrame) -> DataFrame:
    """Stack result tables by column name; a column missing in one becomes null.

    ``table_no`` numbers the tables in the given order.
    """
    out = tables[0].withColumn("table_no", F.lit(0))
    for i, t in enumerate(tables[1:], 1):
        out = out.unionByName(t.withColumn("table_no", F.lit(i)), allowMissingColumns=True)
    return out


def model_leaderboard(results: DataFrame) -> DataFrame:
    """Mean and sample sd of Gini, capture and MAE per model across windows, ranked by Gini.

    Of repeated (window, model) rows the one from the first table counts; within a table, the
    one with the smallest values.
    """
    valid = results.filter(F.col("normalized_gini").isNotNull())
    w = Window.partitionBy("window_id", "model").orderBy(*[c for c in ["table_no"] if c in results.columns], "normalized_gini", "capture_10", "mae")
    first = valid.withColumn("_i", F.row_number().over(w)).filter(F.col("_i") == 1)
    agg = first.groupBy("model").agg(
        F.count(F.lit(1)).cast("int").alias("n_windows"), F.avg("normalized_gini").alias("gini_mean"),
        F.stddev_samp("normalized_gini").alias("gini_std"), F.avg("capture_10").alias("capture_10_mean"),
        F.stddev_samp("capture_10").alias("capture_10_std"), F.avg("mae").alias("mae_mean"),
        F.stddev_samp("mae").alias("mae_std"))
    # one row per model: a bounded table
    rank = F.row_number().over(Window.orderBy(F.col("gini_mean").desc(), F.col("model").asc()))
    return agg.select("model", rank.cast("int").alias("rank"), "n_windows", "gini_mean", "gini_std",
                      "capture_10_mean", "capture_10_std", "mae_mean", "mae_std")


def delta_vs_baseline(board: DataFrame, baseline: str = "past_revenue") -> DataFrame:
    base = board.filter(F.col("model") == baseline).select(
        F.col("gini_mean").alias("_g"), F.col("capture_10_mean").alias("_c"), F.col("mae_mean").alias("_m"))
    j = board.join(F.broadcast(base), how="left")
    gd = F.col("gini_mean") - F.col("_g")
    return j.select("model", "rank", gd.alias("gini_delta"),
                    (F.col("capture_10_mean") - F.col("_c")).alias("capture_delta"),
                    (F.col("mae_mean") - F.col("_m")).alias("mae_delta"), (gd > 0).alias("beats_baseline"))


def paired_ttest(results: DataFrame, metric: str = "normalized_gini") -> DataFrame:
    """Best model (highest mean) against each other model, paired by window."""
    means = results.groupBy("model").agg(F.avg(metric).alias("_mu"))
    best = means.orderBy(F.col("_mu").desc(), F.col("model").asc()).limit(1).select(
        F.col("model").alias("best_model"))
    b = results.join(F.broadcast(best), F.col("model") == F.col("best_model")).select(
        "window_id", "best_model", F.col(metric).alias("_b"))
    o = results.join(F.broadcast(best), F.col("model") != F.col("best_model")).select(
        "window_id", F.col("model").alias("other_model"), F.col(metric).alias("_o"))
    pairs = b.join(o, "window_id").filter(F.col("_b").isNotNull() & F.col("_o").isNotNull())
    d = F.col("_b") - F.col("_o")
    agg = pairs.groupBy("best_model", "other_model").agg(
        F.count(F.lit(1)).cast("int").alias("n"), F.avg(d).alias("mean_diff"), F.stddev_samp(d).alias("_sd"))
    ok = (F.col("n") >= 2) & (F.col("_sd") > 0)
    t = F.when(ok, F.col("mean_diff") / (F.col("_sd") / F.sqrt("n")))
    out = agg.withColumn("t", t).withColumn(
        "p_value", F.when(ok, nan_to_null(t_two_sided_udf(F.col("t"), (F.col("n") - 1).cast("double")))))
    return out.select("best_model", "other_model", "n", "mean_diff", "t", "p_value",
                      F.coalesce(F.col("p_value") < 0.05, F.lit(False)).alias("significant"))


def wilcoxon_test(diffs: DataFrame) -> DataFrame:
    """Signed-rank test of paired differences ``d`` (one row per window)."""
    diffs = diffs.persist()
    nz = diffs.filter(F.col("d") != 0).withColumn("_a", F.abs("d"))
    ranked = average_ranks(nz, "_a", "window_id", out="_r")
    agg = ranked.agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.sum(F.when(F.col("d") > 0, F.col("_r")).otherwise(0.0)).alias("w_plus"),
        F.sum(F.when(F.col("d") < 0, F.col("_r")).otherwise(0.0)).alias("w_minus"),
        F.max("_tie_n").alias("_maxtie"))
    tie = ranked.groupBy("_a").agg(F.count(F.lit(1)).alias("_t")).agg(
        F.sum(F.pow("_t", 3) - F.col("_t")).alias("_tc"))
    alld = diffs.agg(F.countDistinct("d").alias("_nd"))
    # one row of statistics: keep it, so the tail functions do not re-run the plan
    j = agg.crossJoin(tie).crossJoin(alld).persist()
    w = F.least("w_plus", "w_minus")
    nn = F.col("n").cast("double")
    mu = nn * (nn + 1) / 4
    var = nn * (nn + 1) * (2 * nn + 1) / 24 - F.coalesce(F.col("_tc"), F.lit(0.0)) / 48
    z = (w - mu) / F.sqrt(var)
    exact = (F.col("_maxtie") <= 1) & (F.col("n") <= 50)
    p = F.when(exact, signed_rank_exact_udf(nn, w)).otherwise(normal_two_sided_udf(z))
    defined = (F.col("_nd") > 1) & (F.col("n") > 0)
    rank_sum = lambda c: F.coalesce(c, F.lit(0.0)).alias(c)  # no difference, nothing to sum
    return j.select("n", rank_sum("w_plus"), rank_sum("w_minus"), F.when(defined, w).alias("w"),
                    F.when(defined, nan_to_null(p)).alias("p_value"))


def group_tests(df: DataFrame, group: str, value: str, id_col: str) -> DataFrame:
    """One-way ANOVA F and tie-corrected Kruskal-Wallis H across groups, with p-values."""
    ranks = average_ranks(df.select(group, value, id_col), value, id_col, out="_r")
    total = df.agg(F.count(F.lit(1)).alias("N"), F.avg(value).alias("_mu"), F.countDistinct(group).alias("k"))
    per = ranks.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.avg(value).alias("_m"),
                                   F.sum("_r").alias("_rs"), F.var_pop(value).alias("_vp"))
    ties = ranks.groupBy(value).agg(F.count(F.lit(1)).alias("_t")).agg(
        F.sum(F.pow("_t", 3) - F.col("_t")).alias("_tc"))
    j = per.crossJoin(F.broadcast(total))
    s = j.groupBy("N", "k", "_mu").agg(
        F.sum(F.col("_n") * (F.col("_m") - F.col("_mu")) ** 2).alias("_ssb"),
        F.sum(F.col("_n") * F.col("_vp")).alias("_ssw"),
        F.sum(F.col("_rs") ** 2 / F.col("_n")).alias("_r2")).crossJoin(ties)
    N = F.col("N").cast("double")
    k = F.col("k").cast("double")
    ok_f = (F.col("k") >= 2) & (F.col("N") > F.col("k")) & (F.col("_ssw") > 0)
    f = F.when(ok_f, (F.col("_ssb") / (k - 1)) / (F.col("_ssw") / (N - k)))
    h0 = 12.0 / (N * (N + 1)) * F.col("_r2") - 3 * (N + 1)
    corr = 1 - F.col("_tc") / (N * N * N - N)
    ok_h = (F.col("k") >= 2) & (corr > 0)
    h = F.when(ok_h, h0 / corr)
    out = s.select(F.col("k").cast("int"), F.col("N").cast("bigint").alias("n"), f.alias("f_stat"), h.alias("h_stat"))
    return out.select("k", "n", "f_stat",
                      nan_to_null(f_upper_udf(F.col("f_stat"), (F.col("k") - 1).cast("double"),
                                              (F.col("n") - F.col("k")).cast("double"))).alias("f_p"),
                      "h_stat", nan_to_null(chi2_upper_udf(F.col("h_stat"), (F.col("k") - 1).cast("double")))
                      .alias("h_p"))


# ----------------------------------------------------------------------------- jobs


def run_regression_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.regression_metrics(window_scores(spark, source_dir), ["window_id"])


def run_rank_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.spearman(window_scores(spark, source_dir), ["window_id"], "CustomerID")


def run_normalized_gini(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.normalized_gini(window_scores(spark, source_dir), ["window_id"], "CustomerID")


def run_capture_lift_at_k(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.capture_at_k(window_scores(spark, source_dir), ["window_id"], "CustomerID")


def run_decile_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.decile_table(window_scores(spark, source_dir), ["window_id"], "CustomerID")


def suite_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """All metrics per window and model. Scores and results are stored, so plans built on them stay short."""
    scores = store(baseline_suite_scores(window_scores(spark, source_dir)), "suite-scores")
    return store(m.metric_suite(scores, ["window_id", "model"], "CustomerID"), "suite-results")


def run_metric_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    return suite_results(spark, source_dir)


def run_capture_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.capture_curve(window_scores(spark, source_dir), "window_id", "CustomerID", CURVE_KS)


def run_vip_threshold_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.vip_threshold_metrics(window_scores(spark, source_dir), ["window_id"], "CustomerID")


def run_positive_spend_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return m.positive_spend_metrics(window_scores(spark, source_dir), ["window_id"])


def _window1_strategies(spark: SparkSession, source_dir: str) -> DataFrame:
    _, _, obs, pred = retail_window_frames(spark, source_dir, [1])
    return strategy_scores(obs, future_value_labels(obs, pred), RETAIL_WINDOWS[0][2])


def run_targeting_strategy_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return strategy_revenue(_window1_strategies(spark, source_dir))


def run_targeting_profit_grid(spark: SparkSession, source_dir: str) -> DataFrame:
    long = _window1_strategies(spark, source_dir)
    return targeting_profit_grid(strategy_revenue(long), long)


def window1_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    from custlens.sources.retail import clean_lines

    scores = window_scores(spark, source_dir, [1])
    seg = rfm_segments(clean_lines(spark, source_dir)).select("CustomerID", F.col("RFM_Segment").alias("segment"))
    return scores.join(seg, "CustomerID", "left").select(
        "CustomerID", F.col("score").alias("prediction"), "actual", "segment")


def run_campaign_target_list(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """The list, exported as headed CSV with a per-segment summary beside it."""
    from custlens.session import shared_dir
    from custlens.sources.sinks import write_csv

    out = out_dir or shared_dir(spark, "target-list")
    listing = campaign_target_list(window1_predictions(spark, source_dir))
    write_csv(listing, f"{out}/target_list", single_file=True)
    summary = listing.groupBy("segment").agg(F.count(F.lit(1)).alias("n_customers"),
                                             F.sum("actual").alias("revenue"))
    write_csv(summary, f"{out}/segments", single_file=True)
    return listing


def run_model_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_leaderboard(stack_results(suite_results(spark, source_dir)))


def run_delta_vs_past_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return delta_vs_baseline(model_leaderboard(suite_results(spark, source_dir)))


def run_paired_window_ttest(spark: SparkSession, source_dir: str) -> DataFrame:
    return paired_ttest(suite_results(spark, source_dir))


def run_wilcoxon_window_test(spark: SparkSession, source_dir: str) -> DataFrame:
    res = suite_results(spark, source_dir)
    a = res.filter(F.col("model") == "past_revenue").select("window_id", F.col("normalized_gini").alias("_a"))
    b = res.filter(F.col("model") == "mean").select("window_id", F.col("normalized_gini").alias("_b"))
    return wilcoxon_test(a.join(b, "window_id").select("window_id", (F.col("_a") - F.col("_b")).alias("d")))


def run_segment_label_tests(spark: SparkSession, source_dir: str) -> DataFrame:
    from custlens.sources.retail import clean_lines

    _, _, obs, pred = retail_window_frames(spark, source_dir, [3])
    labels = future_value_labels(obs, pred)
    seg = rfm_segments(clean_lines(spark, source_dir)).select("CustomerID", "RFM_Segment")
    rows = labels.join(seg, "CustomerID").select("CustomerID", "RFM_Segment", "ActualCLV")
    return group_tests(rows, "RFM_Segment", "ActualCLV", "CustomerID")


# ----------------------------------------------------------------------------- reference SQL

SCORES_CTE = LABELS_CTE + """,
orev AS (SELECT window_id, CustomerID, CAST(SUM(revenue) AS DOUBLE) AS score FROM clean JOIN win
           ON InvoiceDate >= obs_start AND InvoiceDate < cut GROUP BY 1, 2),
sc AS (SELECT labels.window_id, labels.CustomerID, ActualCLV AS actual, score FROM labels JOIN orev USING (window_id, CustomerID)),
suite AS (SELECT 'past_revenue' AS model, * FROM sc
          UNION ALL SELECT 'mean', window_id, CustomerID, actual, AVG(actual) OVER (PARTITION BY window_id) FROM sc)"""


def regression_sql(src: str, grp: str) -> str:
    return f"""(SELECT {grp}, COUNT(*) AS n, AVG(abs(actual - score)) AS mae, sqrt(AVG((actual - score) ^ 2)) AS rmse,
  CASE WHEN SUM((actual - mu) ^ 2) = 0 THEN 0.0 ELSE 1 - SUM((actual - score) ^ 2) / SUM((actual - mu) ^ 2) END AS r2
  FROM (SELECT *, AVG(actual) OVER (PARTITION BY {grp}) AS mu FROM {src}) GROUP BY {grp})"""


def spearman_sql(src: str, grp: str) -> str:
    return f"""(SELECT {grp}, COUNT(*) AS n,
  CASE WHEN COUNT(*) >= 2 AND STDDEV_POP(ra) > 0 AND STDDEV_POP(rs) > 0 THEN corr(ra, rs) ELSE 0.0 END AS spearman
  FROM (SELECT {grp}, AVG(p_a) OVER (PARTITION BY {grp}, actual) AS ra, AVG(p_s) OVER (PARTITION BY {grp}, score) AS rs
        FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {grp} ORDER BY actual, CustomerID) AS p_a,
                     ROW_NUMBER() OVER (PARTITION BY {grp} ORDER BY score, CustomerID) AS p_s FROM {src}))
  GROUP BY {grp})"""


def gini_sql(src: str, grp: str) -> str:
    g = "CASE WHEN {sy} = 0 THEN 0.0 ELSE ({syw} / {sy} - {off}) / n END"
    gs = g.format(sy="sy", syw="sws", off="n / 2.0")
    gp = g.format(sy="sy", syw="swp", off="n / 2.0")
    gs1 = g.format(sy="sy", syw="sws", off="(n + 1) / 2.0")
    gp1 = g.format(sy="sy", syw="swp", off="(n + 1) / 2.0")
    return f"""(SELECT {grp}, n, {gs} AS gini, {gp} AS gini_perfect,
  CASE WHEN {gp} = 0 THEN 0.0 ELSE ({gs}) / ({gp}) END AS normalized_gini,
  CASE WHEN {gp1} = 0 THEN 0.0 ELSE ({gs1}) / ({gp1}) END AS normalized_gini_alt
  FROM (SELECT {grp}, COUNT(*) AS n, SUM(actual) AS sy, SUM(actual * (cnt - rs + 1)) AS sws, SUM(actual * (cnt - rp + 1)) AS swp
        FROM (SELECT *, COUNT(*) OVER (PARTITION BY {grp}) AS cnt,
                ROW_NUMBER() OVER (PARTITION BY {grp} ORDER BY score ASC, CustomerID DESC) AS rs,
                ROW_NUMBER() OVER (PARTITION BY {grp} ORDER BY actual ASC, CustomerID DESC) AS rp FROM {src})
        GROUP BY {grp}))"""


def capture_sql(src: str, grp: str, ks) -> str:
    kv = ", ".join(f"({k})" for k in ks)
    return f"""(SELECT {grp}, k, CAST(MAX(mm) AS BIGINT) AS m,
  CASE WHEN SUM(actual) = 0 THEN 0.0 ELSE 100.0 * SUM(CASE WHEN rs <= mm THEN actual ELSE 0.0 END) / SUM(actual) END AS capture,
  CASE WHEN SUM(actual) = 0 THEN 0.0 ELSE 100.0 * SUM(CASE WHEN rs <= mm THEN actual ELSE 0.0 END) / SUM(actual) END / (100.0 * k) AS lift,
  COUNT(*) FILTER (WHERE rs <= mm AND ra <= mm) / MAX(mm) AS precision,
  AVG(CASE WHEN rs <= mm THEN abs(actual - score) / GREATEST((abs(actual) + abs(score)) / 2, 1.0) END) AS top_mape
  FROM (SELECT *, GREATEST(1, floor(cnt * k)) AS mm FROM
         (SELECT *, COUNT(*) OVER (PARTITION BY {grp}) AS cnt,
                 ROW_NUMBER() OVER (PARTITION BY {grp} ORDER BY score DESC, CustomerID ASC) AS rs,
                 ROW_NUMBER() OVER (PARTITION BY {grp} ORDER BY actual DESC, CustomerID ASC) AS ra FROM {src}),
         (SELECT * FROM (VALUES {kv}) t(k)))
  GROUP BY {grp}, k)"""


def decile_sql(src: str, grp: str) -> str:
    return f"""(SELECT {grp}, decile, score_mean, score_min, score_max, actual_mean, actual_sum, count,
  CASE WHEN SUM(actual_sum) OVER w = 0 THEN 0.0 ELSE 100.0 * SUM(actual_sum) OVER (PARTITION BY {grp} ORDER BY decile DESC
       ROWS UNBOUNDED PRECEDING) / SUM(actual_sum) OVER w END AS cumulative_pct,
  AVG(abs(actual_mean - score_mean) / GREATEST(actual_mean, 1.0)) OVER w AS decile_mape,
  MAX(CASE WHEN decile = dmax THEN actual_sum END) OVER w / GREATEST(COALESCE(MAX(CASE WHEN decile = 1 THEN actual_sum END) OVER w, 0.0), 0.01)
    AS top_bottom_ratio
  FROM (SELECT *, MAX(decile) OVER (PARTITION BY {grp}) AS dmax FROM
        (SELECT {grp}, decile, AVG(score) AS score_mean, MIN(score) AS score_min, MAX(score) AS score_max,
           AVG(actual) AS actual_mean, SUM(actual) AS actual_sum, COUNT(*) AS count FROM
           (SELECT *, CAST(CASE WHEN cnt <= 1 THEN 1 ELSE GREATEST(0, CEIL((r - 1) * 10.0 / (cnt - 1)) - 1) + 1 END AS INTEGER) AS decile
            FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY {grp} ORDER BY score ASC, CustomerID DESC) AS r,
                         COUNT(*) OVER (PARTITION BY {grp}) AS cnt FROM {src}))
           GROUP BY {grp}, decile))
  WINDOW w AS (PARTITION BY {grp}))"""


REGRESSION_METRICS_SQL = "WITH " + SCORES_CTE + " SELECT * FROM " + regression_sql("sc", "window_id")
RANK_CORRELATION_SQL = "WITH " + SCORES_CTE + " SELECT * FROM " + spearman_sql("sc", "window_id")
NORMALIZED_GINI_SQL = "WITH " + SCORES_CTE + " SELECT * FROM " + gini_sql("sc", "window_id")
CAPTURE_LIFT_AT_K_SQL = "WITH " + SCORES_CTE + " SELECT * FROM " + capture_sql("sc", "window_id", [0.05, 0.1, 0.2])
DECILE_TABLE_SQL = "WITH " + SCORES_CTE + " SELECT * FROM " + decile_sql("sc", "window_id")

SUITE_CTE = SCORES_CTE + f""",
r AS {regression_sql("suite", "window_id, model")},
s AS {spearman_sql("suite", "window_id, model")},
g AS {gini_sql("suite", "window_id, model")},
c AS {capture_sql("suite", "window_id, model", [0.05, 0.1, 0.2])},
d AS (SELECT window_id, model, MAX(decile_mape) AS decile_mape FROM {decile_sql("suite", "window_id, model")} GROUP BY 1, 2),
ms AS (SELECT r.window_id, r.model, r.n, mae, rmse, r2, spearman, normalized_gini,
  (SELECT capture FROM c WHERE c.window_id = r.window_id AND c.model = r.model AND c.k = 0.1) AS capture_10,
  (SELECT capture FROM c WHERE c.window_id = r.window_id AND c.model = r.model AND c.k = 0.2) AS capture_20,
  (SELECT lift FROM c WHERE c.window_id = r.window_id AND c.model = r.model AND c.k = 0.1) AS lift_10,
  (SELECT precision FROM c WHERE c.window_id = r.window_id AND c.model = r.model AND c.k = 0.1) AS precision_10,
  (SELECT top_mape FROM c WHERE c.window_id = r.window_id AND c.model = r.model AND c.k = 0.05) AS mape_top5,
  (SELECT top_mape FROM c WHERE c.window_id = r.window_id AND c.model = r.model AND c.k = 0.1) AS mape_top10, decile_mape
  FROM r JOIN s USING (window_id, model) JOIN g USING (window_id, model) JOIN d USING (window_id, model))"""

METRIC_SUITE_SQL = "WITH " + SUITE_CTE + " SELECT * FROM ms"

CAPTURE_CURVE_SQL = "WITH " + SCORES_CTE + f""",
mc AS {capture_sql("sc", "window_id", CURVE_KS)},
oc AS {capture_sql("(SELECT window_id, CustomerID, actual, actual AS score FROM sc)", "window_id", CURVE_KS)},
j AS (SELECT mc.k, mc.capture, oc.capture AS oracle FROM mc JOIN oc USING (window_id, k)),
a AS (SELECT k, AVG(capture) AS mean_capture, STDDEV_POP(capture) AS std_capture, AVG(oracle) AS oracle_capture FROM j GROUP BY k)
SELECT CAST(k AS DOUBLE) AS k, mean_capture, std_capture, mean_capture / (100.0 * k) AS mean_lift, oracle_capture,
  CASE WHEN oracle_capture - 100.0 * k = 0 THEN NULL ELSE (mean_capture - 100.0 * k) / (oracle_capture - 100.0 * k) END AS efficiency FROM a"""

VIP_THRESHOLD_METRICS_SQL = "WITH " + SCORES_CTE + """,
th AS (SELECT window_id, quantile_cont(score, 0.9) AS ts, quantile_cont(actual, 0.9) AS ta FROM sc GROUP BY 1),
a AS (SELECT window_id, COUNT(*) FILTER (WHERE score >= ts) AS n_pred, COUNT(*) FILTER (WHERE score >= ts AND actual >= ta) AS hit,
        SUM(CASE WHEN score >= ts THEN actual ELSE 0.0 END) AS cap, SUM(actual) AS tot FROM sc JOIN th USING (window_id) GROUP BY 1)
SELECT window_id, n_pred, CASE WHEN n_pred = 0 THEN 0.0 ELSE hit / n_pred END AS precision,
  CASE WHEN tot = 0 THEN 0.0 ELSE 100.0 * cap / tot END AS capture, CASE WHEN tot = 0 THEN 0.0 ELSE 100.0 * cap / tot END / 10.0 AS lift FROM a"""

POSITIVE_SPEND_METRICS_SQL = "WITH " + SCORES_CTE + """,
b AS (SELECT window_id, score, CASE WHEN actual > 0 THEN actual END AS actual FROM sc),
p AS (SELECT *, AVG(actual) OVER (PARTITION BY window_id) AS mu FROM b)
SELECT window_id, COUNT(actual) AS n_pos, ROUND(AVG(abs(actual - score)), 2) AS mae, ROUND(sqrt(AVG((actual - score) ^ 2)), 2) AS rmse,
  ROUND(CASE WHEN COUNT(actual) < 2 THEN NULL WHEN SUM((actual - mu) ^ 2) = 0 THEN 0.0 ELSE 1 - SUM((actual - score) ^ 2) / SUM((actual - mu) ^ 2) END, 4) AS r2,
  ROUND(100.0 * AVG(abs(actual - score) / actual), 2) AS mape FROM p GROUP BY 1"""

STRATEGY_CTE = SCORES_CTE + """,
o1 AS (SELECT CustomerID, CAST(SUM(revenue) AS DOUBLE) AS M, CAST(COUNT(DISTINCT Invoice) AS DOUBLE) AS Fq,
         CAST(date_diff('day', CAST(MAX(InvoiceDate) AS DATE), DATE '2021-12-01') AS DOUBLE) AS R
       FROM clean WHERE InvoiceDate >= TIMESTAMP '2020-12-01' AND InvoiceDate < TIMESTAMP '2021-12-01' GROUP BY 1),
mx AS (SELECT GREATEST(MAX(R), 1.0) AS mr, GREATEST(MAX(Fq), 1.0) AS mf, GREATEST(MAX(M), 1.0) AS mm FROM o1),
w1 AS (SELECT l.CustomerID, l.ActualCLV AS actual, M, Fq, R FROM labels l JOIN o1 USING (CustomerID) WHERE l.window_id = 1),
st AS (SELECT 'revenue' AS strategy, CustomerID, actual, M AS score FROM w1
  UNION ALL SELECT 'frequency', CustomerID, actual, Fq FROM w1
  UNION ALL SELECT 'recency', CustomerID, actual, -R FROM w1
  UNION ALL SELECT 'rfm', CustomerID, actual, ((1 - R / mr) + Fq / mf + M / mm) / 3 FROM w1, mx
  UNION ALL SELECT 'oracle', CustomerID, actual, actual FROM w1),
cmp AS (SELECT strategy, CAST(MAX(sz) AS BIGINT) AS size, SUM(CASE WHEN rk <= sz THEN actual ELSE 0.0 END) AS revenue,
          CASE WHEN SUM(actual) = 0 THEN 0.0 ELSE 100.0 * SUM(CASE WHEN rk <= sz THEN actual ELSE 0.0 END) / SUM(actual) END AS capture
        FROM (SELECT *, GREATEST(1, floor(COUNT(*) OVER (PARTITION BY strategy) * 0.1)) AS sz,
                ROW_NUMBER() OVER (PARTITION BY strategy ORDER BY score DESC, CustomerID) AS rk FROM st) GROUP BY 1)"""

TARGETING_STRATEGY_COMPARISON_SQL = "WITH " + STRATEGY_CTE + " SELECT strategy, size, revenue, capture, capture / 10.0 AS lift FROM cmp"

TARGETING_PROFIT_GRID_SQL = "WITH " + STRATEGY_CTE + """,
tot AS (SELECT COUNT(*) AS n, SUM(actual) AS t FROM w1),
grid AS (SELECT a AS margin, c AS cost FROM (VALUES (0.1), (0.2), (0.3)) x(a), (VALUES (1.0), (3.0), (5.0)) y(c))
SELECT strategy, CAST(margin AS DOUBLE) AS margin, CAST(cost AS DOUBLE) AS cost, CAST(floor(n * 0.1) AS BIGINT) AS contacts,
  margin * capture / 100.0 * t - cost * floor(n * 0.1) AS profit,
  CASE WHEN floor(n * 0.1) = 0 THEN NULL ELSE 100.0 * (margin * capture / 100.0 * t - cost * floor(n * 0.1)) / (cost * floor(n * 0.1)) END AS roi
FROM cmp, tot, grid"""

LEADERBOARD_CTE = SUITE_CTE + """,
lb AS (SELECT model, CAST(ROW_NUMBER() OVER (ORDER BY AVG(normalized_gini) DESC, model) AS INTEGER) AS rank,
         CAST(COUNT(*) AS INTEGER) AS n_windows, AVG(normalized_gini) AS gini_mean, STDDEV_SAMP(normalized_gini) AS gini_std,
         AVG(capture_10) AS capture_10_mean, STDDEV_SAMP(capture_10) AS capture_10_std, AVG(mae) AS mae_mean, STDDEV_SAMP(mae) AS mae_std
       FROM ms WHERE normalized_gini IS NOT NULL GROUP BY model)"""

MODEL_LEADERBOARD_SQL = "WITH " + LEADERBOARD_CTE + " SELECT * FROM lb"

DELTA_VS_PAST_REVENUE_SQL = "WITH " + LEADERBOARD_CTE + """,
b AS (SELECT gini_mean AS g, capture_10_mean AS c, mae_mean AS m FROM lb WHERE model = 'past_revenue')
SELECT model, rank, gini_mean - g AS gini_delta, capture_10_mean - c AS capture_delta, mae_mean - m AS mae_delta,
  gini_mean - g > 0 AS beats_baseline FROM lb LEFT JOIN b ON true"""

CAMPAIGN_TARGET_LIST_SQL = "WITH " + SCORES_CTE + """,
seg AS (""" + RFM_SEGMENTS_SQL + """),
p AS (SELECT sc.CustomerID, score AS prediction, actual, seg.RFM_Segment AS segment FROM sc LEFT JOIN seg USING (CustomerID)
      WHERE sc.window_id = 1),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY prediction DESC, CustomerID) AS rank, COUNT(*) OVER () AS n,
        SUM(actual) OVER () AS tot FROM p),
t AS (SELECT * FROM r WHERE rank <= GREATEST(1, round_even(n * 0.1, 0))),
l AS (SELECT SUM(actual) AS listed, MAX(GREATEST(1, round_even(n * 0.1, 0))) AS size FROM t)
SELECT CAST(rank AS INTEGER) AS rank, CustomerID, prediction, actual, segment,
  CASE WHEN tot = 0 THEN 0.0 ELSE 100.0 * listed / tot END AS capture, 0.3 * listed - 5.0 * size AS profit,
  CASE WHEN tot = 0 THEN 0.0 ELSE 100.0 * listed / tot END / 10.0 AS lift FROM t, l"""
