"""Evaluation metrics for value scores, computed per group (window, model, replicate).

Input is a long score table: group columns, an id, the realised value ``actual`` and
the ``score``. Every ordering uses the distributed ranking and ends with the id, so
ties (a constant score, or half the labels at zero) resolve the same way on every
run and never pile into one task. Top-k means the max(1, floor(n k)) highest scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custlens.operators.ranking import average_ranks, percentiles, rank_bucket, rank_rows

TOP_KS = [0.05, 0.10, 0.20]


def _valid(df: DataFrame, actual: str, score: str) -> DataFrame:
    return df.filter(F.col(actual).isNotNull() & F.col(score).isNotNull()
                     & ~F.isnan(F.col(actual)) & ~F.isnan(F.col(score)))


def regression_metrics(df: DataFrame, group: Sequence[str], actual: str = "actual",
                       score: str = "score") -> DataFrame:
    """n, MAE, RMSE and R2 (0 for a constant label); null pairs are skipped."""
    group = list(group)
    v = _valid(df, actual, score)
    mean = v.groupBy(*group).agg(F.avg(actual).alias("_mu"))
    j = v.join(F.broadcast(mean), group) if group else v.crossJoin(mean)
    e = F.col(actual) - F.col(score)
    agg = j.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"), F.sum(e * e).alias("_ss"),
        F.sum((F.col(actual) - F.col("_mu")) ** 2).alias("_st"))
    return agg.select(*group, "n", "mae", "rmse",
                      F.when(F.col("_st") == 0, 0.0).otherwise(1 - F.col("_ss") / F.col("_st")).alias("r2"))


def spearman(df: DataFrame, group: Sequence[str], id_col: str, actual: str = "actual",
             score: str = "score") -> DataFrame:
    """Pearson correlation of tie-averaged ranks; 0 when undefined."""
    group = list(group)
    v = _valid(df, actual, score).select(*group, id_col, actual, score)
    ra = average_ranks(v, actual, id_col, group, out="_ra").select(*group, id_col, "_ra")
    rs = average_ranks(v, score, id_col, group, out="_rs").select(*group, id_col, "_rs")
    j = ra.join(rs, [*group, id_col])
    agg = j.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("_ra").alias("_sa"),
                                F.stddev_pop("_rs").alias("_ss"), F.covar_pop("_ra", "_rs").alias("_cv"))
    ok = (F.col("n") >= 2) & (F.col("_sa") > 0) & (F.col("_ss") > 0)
    corr = F.try_divide(F.col("_cv"), F.col("_sa") * F.col("_ss"))
    return agg.select(*group, "n", F.when(ok, corr).otherwise(0.0).alias("spearman"))


def _gini_terms(df: DataFrame, group: Sequence[str], id_col: str, key: str, actual: str,
                prefix: str) -> DataFrame:
    """Sums needed for G(key): ascending key, ties by id descending."""
    ranked = rank_rows(df.select(*dict.fromkeys([*group, id_col, key, actual])), [(key, "asc"), (id_col, "desc")],
                       group, rank_col="_r", size_col="_n")
    return ranked.groupBy(*group).agg(
        F.max("_n").alias("n"), F.sum(F.col(actual)).alias(f"{prefix}_sy"),
        F.sum(F.col(actual) * (F.col("_n") - F.col("_r") + 1)).alias(f"{prefix}_syw"))


def _g(sy: str, syw: str, offset: F.Column) -> F.Column:
    return F.when(F.col(sy) == 0, 0.0).otherwise(
        (F.col(syw) / F.col(sy) - offset) / F.col("n"))


def normalized_gini(df: DataFrame, group: Sequence[str], id_col: str, actual: str = "actual",
                    score: str = "score") -> DataFrame:
    """G(score), G(actual), their ratio, and the ratio with the (n + 1)/2 offset."""
    group = list(group)
    v = _valid(df, actual, score)
    a = _gini_terms(v, group, id_col, score, actual, "s")
    b = _gini_terms(v, group, id_col, actual, actual, "p").drop("n")
    j = a.join(b, group) if group else a.crossJoin(b)
    half = F.col("n") / 2.0
    half1 = (F.col("n") + 1) / 2.0
    gs, gp = _g("s_sy", "s_syw", half), _g("p_sy", "p_syw", half)
    gs1, gp1 = _g("s_sy", "s_syw", half1), _g("p_sy", "p_syw", half1)
    return j.select(*group, F.col("n").cast("bigint"), gs.alias("gini"), gp.alias("gini_perfect"),
                    F.when(gp == 0, 0.0).otherwise(gs / gp).alias("normalized_gini"),
                    F.when(gp1 == 0, 0.0).otherwise(gs1 / gp1).alias("normalized_gini_alt"))


def capture_at_k(df: DataFrame, group: Sequence[str], id_col: str, ks: Sequence[float] = TOP_KS,
                 actual: str = "actual", score: str = "score") -> DataFrame:
    """Capture, lift, precision against the true top set, and error among the top, per k."""
    group = list(group)
    v = _valid(df, actual, score).select(*group, id_col, actual, score)
    rs = rank_rows(v, [(score, "desc"), (id_col, "asc")], group, rank_col="_rs", size_col="_n")
    ra = rank_rows(v.select(*group, id_col, actual), [(actual, "desc"), (id_col, "asc")], group,
                   rank_col="_ra", size_col=None).select(*group, id_col, "_ra")
    j = rs.join(ra, [*group, id_col])
    grid = df.sparkSession.createDataFrame([(float(k),) for k in ks], "k double")
    m = F.greatest(F.lit(1), F.floor(F.col("_n") * F.col("k")))
    x = j.crossJoin(F.broadcast(grid)).withColumn("_m", m)
    top = F.col("_rs") <= F.col("_m")
    ape = F.abs(F.col(actual) - F.col(score)) / F.greatest(
        (F.abs(F.col(actual)) + F.abs(F.col(score))) / 2, F.lit(1.0))
    agg = x.groupBy(*group, "k").agg(
        F.max("_m").alias("m"), F.sum(F.col(actual)).alias("_tot"),
        F.sum(F.when(top, F.col(actual)).otherwise(0.0)).alias("_cap"),
        F.count_if(top & (F.col("_ra") <= F.col("_m"))).alias("_hit"),
        F.avg(F.when(top, ape)).alias("top_mape"))
    capture = F.when(F.col("_tot") == 0, 0.0).otherwise(100.0 * F.col("_cap") / F.col("_tot"))
    return agg.select(*group, "k", F.col("m").cast("bigint"), capture.alias("capture"),
                      (capture / (100.0 * F.col("k"))).alias("lift"),
                      (F.col("_hit") / F.col("m")).alias("precision"), "top_mape")


def decile_table(df: DataFrame, group: Sequence[str], id_col: str, n_deciles: int = 10,
                 actual: str = "actual", score: str = "score") -> DataFrame:
    """Per score decile (10 = highest): score and actual summaries, cumulative capture."""
    group = list(group)
    v = _valid(df, actual, score)
    ranked = rank_rows(v.select(*group, id_col, actual, score), [(score, "asc"), (id_col, "desc")],
                       group, rank_col="_r", size_col="_n")
    dec = ranked.withColumn("decile", rank_bucket("_r", "_n", n_deciles))
    per = dec.groupBy(*group, "decile").agg(
        F.avg(score).alias("score_mean"), F.min(score).alias("score_min"),
        F.max(score).alias("score_max"), F.avg(actual).alias("actual_mean"),
        F.sum(actual).alias("actual_sum"), F.count(F.lit(1)).alias("count"))
    # at most n_deciles rows per group: bounded windows
    wg = Window.partitionBy(*group) if group else Window.partitionBy(F.lit(0))
    down = wg.orderBy(F.col("decile").desc()).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("actual_sum").over(wg)
    err = F.abs(F.col("actual_mean") - F.col("score_mean")) / F.greatest(F.col("actual_mean"), F.lit(1.0))
    top_sum = F.max(F.when(F.col("decile") == F.col("_dmax"), F.col("actual_sum"))).over(wg)
    bottom = F.coalesce(F.max(F.when(F.col("decile") == 1, F.col("actual_sum"))).over(wg), F.lit(0.0))
    return per.withColumn("_dmax", F.max("decile").over(wg)).select(
        *group, "decile", "score_mean", "score_min", "score_max", "actual_mean", "actual_sum", "count",
        F.when(total == 0, 0.0).otherwise(100.0 * F.sum("actual_sum").over(down) / total)
        .alias("cumulative_pct"),
        F.avg(err).over(wg).alias("decile_mape"),
        (top_sum / F.greatest(bottom, F.lit(0.01))).alias("top_bottom_ratio"))


def metric_suite(df: DataFrame, group: Sequence[str], id_col: str, actual: str = "actual",
                 score: str = "score") -> DataFrame:
    """All standard metrics in one row per group."""
    group = list(group)
    reg = regression_metrics(df, group, actual, score)
    sp = spearman(df, group, id_col, actual, score).drop("n")
    gi = normalized_gini(df, group, id_col, actual, score).select(*group, "normalized_gini")
    cap = capture_at_k(df, group, id_col, [0.05, 0.1, 0.2], actual, score)
    capw = cap.groupBy(*group).agg(
        F.max(F.when(F.col("k") == 0.1, F.col("capture"))).alias("capture_10"),
        F.max(F.when(F.col("k") == 0.2, F.col("capture"))).alias("capture_20"),
        F.max(F.when(F.col("k") == 0.1, F.col("lift"))).alias("lift_10"),
        F.max(F.when(F.col("k") == 0.1, F.col("precision"))).alias("precision_10"),
        F.max(F.when(F.col("k") == 0.05, F.col("top_mape"))).alias("mape_top5"),
        F.max(F.when(F.col("k") == 0.1, F.col("top_mape"))).alias("mape_top10"))
    dm = decile_table(df, group, id_col, 10, actual, score).groupBy(*group).agg(
        F.max("decile_mape").alias("decile_mape"))
    out = reg
    for part in (sp, gi, capw, dm):
        out = out.join(part, group) if group else out.crossJoin(part)
    return out.select(*group, "n", "mae", "rmse", "r2", "spearman", "normalized_gini", "capture_10",
                      "capture_20", "lift_10", "precision_10", "mape_top5", "mape_top10", "decile_mape")


def capture_curve(df: DataFrame, window_col: str, id_col: str, ks: Sequence[float],
                  actual: str = "actual", score: str = "score") -> DataFrame:
    """Model and oracle capture over a k grid, averaged over windows, with efficiency."""
    model = capture_at_k(df, [window_col], id_col, ks, actual, score).select(window_col, "k", "capture")
    oracle = capture_at_k(df.withColumn("_oracle", F.col(actual)), [window_col], id_col, ks, actual,
                          "_oracle").select(window_col, "k", F.col("capture").alias("oracle"))
    j = model.join(oracle, [window_col, "k"])
    agg = j.groupBy("k").agg(F.avg("capture").alias("mean_capture"),
                             F.stddev_pop("capture").alias("std_capture"),
                             F.avg("oracle").alias("oracle_capture"))
    den = F.col("oracle_capture") - 100.0 * F.col("k")
    return agg.select("k", "mean_capture", "std_capture",
                      (F.col("mean_capture") / (100.0 * F.col("k"))).alias("mean_lift"), "oracle_capture",
                      F.when(den == 0, F.lit(None).cast("double"))
                      .otherwise((F.col("mean_capture") - 100.0 * F.col("k")) / den).alias("efficiency"))


def vip_threshold_metrics(df: DataFrame, group: Sequence[str], id_col: str, p: float = 0.9,
                          actual: str = "actual", score: str = "score") -> DataFrame:
    """Precision, capture and lift with p-th percentile thresholds on score and on actual."""
    group = list(group)
    v = _valid(df, actual, score)
    ts = percentiles(v, score, [p], group, id_col=id_col).withColumnRenamed("p0", "_ts")
    ta = percentiles(v, actual, [p], group, id_col=id_col).withColumnRenamed("p0", "_ta")
    th = ts.join(ta, group) if group else ts.crossJoin(ta)
    j = v.join(F.broadcast(th), group) if group else v.crossJoin(F.broadcast(th))
    pred = F.col(score) >= F.col("_ts")
    agg = j.groupBy(*group).agg(
        F.count_if(pred).alias("n_pred"), F.count_if(pred & (F.col(actual) >= F.col("_ta"))).alias("_hit"),
        F.sum(F.when(pred, F.col(actual)).otherwise(0.0)).alias("_cap"), F.sum(actual).alias("_tot"))
    capture = F.when(F.col("_tot") == 0, 0.0).otherwise(100.0 * F.col("_cap") / F.col("_tot"))
    return agg.select(*group, "n_pred",
                      F.when(F.col("n_pred") == 0, 0.0).otherwise(F.col("_hit") / F.col("n_pred"))
                      .alias("precision"), capture.alias("capture"), (capture / 10.0).alias("lift"))


def classifier_metrics(df: DataFrame, group: Sequence[str], id_col: str, label: str = "label",
                       prob: str = "p") -> DataFrame:
    """ROC AUC (ties count half), average precision, F1 at 0.5, Brier, zero rate, positives."""
    group = list(group)
    v = df.select(*group, id_col, F.col(label).cast("double").alias("_y"), F.col(prob).alias("_p"))
    ranks = average_ranks(v, "_p", id_col, group, out="_ar")
    auc_parts = ranks.groupBy(*group).agg(
        F.sum("_y").alias("_np"), F.count(F.lit(1)).alias("_n"),
        F.sum(F.when(F.col("_y") == 1, F.col("_ar"))).alias("_rsum"))
    nneg = F.col("_n") - F.col("_np")
    auc = F.when((F.col("_np") > 0) & (nneg > 0),
                 (F.col("_rsum") - F.col("_np") * (F.col("_np") + 1) / 2) / (F.col("_np") * nneg))
    per_p = v.groupBy(*group, "_p").agg(F.sum("_y").alias("tp"), F.count(F.lit(1)).alias("c"))
    cum = rank_rows(per_p, [("_p", "desc")], group, rank_col="_k", size_col=None, running=["tp", "c"])
    totals = v.groupBy(*group).agg(F.sum("_y").alias("_pos"))
    cj = cum.join(totals, group) if group else cum.crossJoin(totals)
    ap = cj.groupBy(*group).agg(F.sum(F.when(F.col("_pos") > 0, F.col("tp") / F.col("_pos")
                                             * F.col("tp_cum") / F.col("c_cum"))).alias("_ap"))
    hat = F.col("_p") >= 0.5
    other = v.groupBy(*group).agg(
        F.count_if(hat & (F.col("_y") == 1)).alias("_tp"), F.count_if(hat).alias("_pp"),
        F.sum("_y").alias("_ap_pos"), F.avg((F.col("_p") - F.col("_y")) ** 2).alias("brier"),
        (1 - F.avg("_y")).alias("zero_rate"), F.sum("_y").cast("bigint").alias("n_positive"))
    f1 = F.when((F.col("_pp") + F.col("_ap_pos")) == 0, 0.0).otherwise(
        2.0 * F.col("_tp") / (F.col("_pp") + F.col("_ap_pos")))
    out = auc_parts.select(*group, auc.alias("auc"))
    for part in (ap, other):
        out = out.join(part, group) if group else out.crossJoin(part)
    return out.select(*group, F.round("auc", 4).alias("auc"),
                      F.round(F.coalesce("_ap", F.lit(0.0)), 4).alias("ap"), F.round(f1, 4).alias("f1"),
                      F.round("brier", 4).alias("brier"), F.round("zero_rate", 4).alias("zero_rate"),
                      "n_positive")


def positive_spend_metrics(df: DataFrame, group: Sequence[str], actual: str = "actual",
                           score: str = "score") -> DataFrame:
    """Error on rows with actual > 0: MAE, RMSE (2 dp), R2 (4 dp), MAPE (2 dp).

    A group without such rows has ``n_pos`` 0 and null errors.
    """
    group = list(group)
    # aggregates skip nulls, so other rows only keep their group alive
    v = _valid(df, actual, score).withColumn(actual, F.when(F.col(actual) > 0, F.col(actual)))
    mean = v.groupBy(*group).agg(F.avg(actual).alias("_mu"))
    j = v.join(F.broadcast(mean), group) if group else v.crossJoin(mean)
    e = F.col(actual) - F.col(score)
    agg = j.groupBy(*group).agg(
        F.count(actual).alias("n_pos"), F.avg(F.abs(e)).alias("_mae"), F.sqrt(F.avg(e * e)).alias("_rmse"),
        F.sum(e * e).alias("_ss"), F.sum((F.col(actual) - F.col("_mu")) ** 2).alias("_st"),
        F.avg(F.abs(e) / F.col(actual)).alias("_mape"))
    r2 = F.when(F.col("n_pos") < 2, F.lit(None).cast("double")).when(F.col("_st") == 0, 0.0).otherwise(
        1 - F.col("_ss") / F.col("_st"))
    return agg.select(*group, "n_pos", F.round("_mae", 2).alias("mae"), F.round("_rmse", 2).alias("rmse"),
                      F.round(r2, 4).alias("r2"), F.round(F.col("_mape") * 100.0, 2).alias("mape"))
