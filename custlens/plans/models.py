"""Customer value models on the walk-forward feature table.

Closed-form baselines are column expressions over statistics of the training rows
(broadcast one-row aggregates). Learned models are Spark ML estimators fitted on the
training part of each window; the loop runs over the few windows and models, never
over data. Every score is in currency units and non-negative.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.columns import calendar_days, unit_hash
from custlens.operators import metrics as m
from custlens.operators.intervals import conformal_quantiles
from custlens.operators.ranking import percentiles
from custlens.operators.zero_inflated import fit_heads
from custlens.plans.features import (customer_split, future_value_labels, invoice_gap_stats,
                                     monthly_sequences, profile_features, ratio_features,
                                     retail_window_frames, series_summary, stratified_split, train_median_fill,
                                     vip_labels)
from custlens.session import shared_dir, store
from custlens.sources.sinks import write_table

KEY = ["window_id", "CustomerID"]
RFM = ["Recency", "Frequency", "Monetary"]
PROFILE = ["Tenure", "ActiveMonths", "ProductDiversity", "AvgOrderValue", "avg_days_between_orders",
           "regularity", "IsUK"]
SEQUENCE = ["seq_mean", "seq_std", "seq_max", "seq_recent3_mean", "seq_recent3_max", "seq_active_months",
            "seq_trend"]
RATIOS = ["log_Monetary", "log_Frequency", "log_AvgOrderValue", "M_per_F", "M_per_T", "Active_ratio"]
FEATURES = RFM + PROFILE + SEQUENCE + RATIOS
# Boosting stops when a held-out slice of the training rows no longer improves; the number of
# rounds only bounds it.
GBT_ROUNDS, GBT_DEPTH, HELD_OUT = 200, 4, 0.15
# Deep forests keep each row's place in every tree, instead of finding it anew in each pass.
VALUE_TREES, VALUE_DEPTH = 300, 12
# The hurdle stages are refitted for every window and feature set.
FOREST_TREES, FOREST_DEPTH = 60, 6
# Fits that run at the same time; each is a chain of short jobs that leaves most cores idle.
PARALLEL_FITS = 6


def side_by_side(spark: SparkSession, fits: Sequence[Callable[[], DataFrame]]) -> list[DataFrame]:
    """Results of the given fits, in their order, with several running at once."""
    same_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        return list(pool.map(lambda fit: fit(), [same_session(fit) for fit in fits]))


def model_table(spark: SparkSession, source_dir: str, window_ids: Sequence[int] | None = None) -> DataFrame:
    """(window, customer) features, label, VIP flag and train/test part; nulls filled from train."""
    _, _, obs, pred = retail_window_frames(spark, source_dir, window_ids)
    # each of these feeds several steps, and is far smaller than the lines it comes from
    profile = store(profile_features(obs), "profiles")
    gaps = store(invoice_gap_stats(obs), "invoice-gaps")
    labels = store(vip_labels(store(future_value_labels(obs, pred), "future-values")), "labels")
    parts = customer_split(labels)
    table = (profile.join(gaps.drop("n_invoices"), KEY, "left")
             .join(series_summary(monthly_sequences(obs)), KEY, "left")
             .join(ratio_features(profile, gaps).select(*KEY, *RATIOS), KEY, "left")
             .join(labels.select(*KEY, "ActualCLV", "IsVIP"), KEY)
             .join(parts.select(*KEY, "part"), KEY))
    table = table.select(*KEY, *[F.col(c).cast("double").alias(c) for c in FEATURES], "ActualCLV", "IsVIP",
                         "part")
    return train_median_fill(store(table, "unfilled-features"), ["avg_days_between_orders", "regularity", "seq_trend"]).na.fill(
        0.0, subset=FEATURES)


def _train_stats(table: DataFrame, exprs: list) -> DataFrame:
    return table.filter(F.col("part") == "train").groupBy("window_id").agg(*exprs)


def baseline_scores(table: DataFrame) -> DataFrame:
    """Training mean, scaled past revenue, RFM score and z-scored RFM composite for test rows."""
    train = table.filter(F.col("part") == "train")
    test = table.filter(F.col("part") == "test")
    st = _train_stats(table, [F.avg("ActualCLV").alias("_mu"), F.max("Recency").alias("_rmax"),
                              F.max("Frequency").alias("_fmax"), F.max("Monetary").alias("_mmax")])
    med = percentiles(train, "ActualCLV", [0.5], ["window_id"], id_col="CustomerID").withColumnRenamed("p0", "_my")
    medm = percentiles(train, "Monetary", [0.5], ["window_id"], id_col="CustomerID").withColumnRenamed("p0", "_mm")

    def s_expr() -> F.Column:
        return ((1 - F.col("Recency") / F.greatest(F.col("_rmax"), F.lit(1.0)))
                + F.col("Frequency") / F.greatest(F.col("_fmax"), F.lit(1.0))
                + F.col("Monetary") / F.greatest(F.col("_mmax"), F.lit(1.0))) / 3
    mean_s = train.join(F.broadcast(st), "window_id").groupBy("window_id").agg(F.avg(s_expr()).alias("_ms"))
    zs = test.groupBy("window_id").agg(*[F.avg(c).alias(f"_zm_{c}") for c in RFM],
                                       *[F.stddev_samp(c).alias(f"_zs_{c}") for c in RFM])
    j = (test.join(F.broadcast(st), "window_id").join(F.broadcast(med), "window_id")
         .join(F.broadcast(medm), "window_id").join(F.broadcast(mean_s), "window_id").join(F.broadcast(zs), "window_id"))

    def z(c: str) -> F.Column:
        return F.when(F.coalesce(F.col(f"_zs_{c}"), F.lit(0.0)) == 0, 0.0).otherwise(
            (F.col(c) - F.col(f"_zm_{c}")) / F.col(f"_zs_{c}"))
    rfm_score = F.when(F.col("_ms") <= 0, s_expr() * F.col("_mu")).otherwise(s_expr() * F.col("_mu") / F.col("_ms"))
    return j.select(*KEY, F.col("ActualCLV").alias("actual"), F.col("_mu").alias("mean_score"),
                    (F.col("Monetary") * F.greatest(F.col("_my"), F.lit(1.0)) / F.greatest(F.col("_mm"), F.lit(1.0)))
                    .alias("monetary_score"), rfm_score.alias("rfm_score"),
                    (-z("Recency") + z("Frequency") + z("Monetary")).alias("z_rfm_score"))


def rfm_composite(obs: DataFrame, labels: DataFrame, cut: str) -> DataFrame:
    """-z(recency) + z(frequency) + z(monetary), population z-scores over the rows."""
    per = obs.groupBy(*KEY).agg(F.max("InvoiceDate").alias("_last"), F.countDistinct("Invoice").alias("f"),
                                F.sum("revenue").cast("double").alias("mo"))
    per = per.withColumn("r", calendar_days("_last", F.to_date(F.lit(cut))).cast("double"))
    j = labels.join(per, KEY)
    st = j.agg(*[F.avg(c).alias(f"_m{c}") for c in ("r", "f", "mo")],
               *[F.stddev_pop(c).alias(f"_s{c}") for c in ("r", "f", "mo")])

    def z(c: str) -> F.Column:
        return F.when(F.col(f"_s{c}") == 0, 0.0).otherwise((F.col(c) - F.col(f"_m{c}")) / F.col(f"_s{c}"))
    return j.crossJoin(F.broadcast(st)).select(*KEY, F.col("ActualCLV").alias("actual"),
                                               (-z("r") + z("f") + z("mo")).alias("score"))


def _assemble(features: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")


def _fit_predict(estimator, train: DataFrame, test: DataFrame, features: Sequence[str], label: str,
                 out: str, scale: bool = False, save_to: str | None = None) -> DataFrame:
    stages = [_assemble(features)]
    if scale:
        stages.append(StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True))
        estimator = estimator.setFeaturesCol("scaled")
    model = Pipeline(stages=[*stages, estimator.setLabelCol(label).setPredictionCol(out)]).fit(train)
    if save_to:
        model.save(save_to)
    return model.transform(test)


def hurdle_scores(train: DataFrame, test: DataFrame, features: Sequence[str] = FEATURES,
                  seed: int = 7, variant: str = "log1p", save_to: str | None = None) -> DataFrame:
    """p = P(label > 0) x conditional spend from a log-scale regression with lognormal correction.

    ``save_to`` names a folder for both fitted stages, ``purchase`` and ``spend``.
    """
    tr = train.withColumn("_buy", (F.col("ActualCLV") > 0).cast("double"))
    clf = RandomForestClassifier(numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH, seed=seed).setProbabilityCol(
        "_prob").setRawPredictionCol("_raw")
    p = _fit_predict(clf, tr, test, features, "_buy", "_cls", save_to=save_to and f"{save_to}/purchase").withColumn(
        "p_purchase", vector_to_array("_prob")[1]).drop("features", "_prob", "_raw", "_cls")
    pos = train.filter(F.col("ActualCLV") > 0)
    target = F.log1p("ActualCLV") if variant == "log1p" else F.log("ActualCLV")
    pos = pos.withColumn("_y", target).withColumn("_hold", unit_hash("CustomerID", f"hold{seed}") < 0.15)
    fit_rows, hold = pos.filter(~F.col("_hold")), pos.filter(F.col("_hold"))
    reg = RandomForestRegressor(numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH, seed=seed)
    pipe = Pipeline(stages=[_assemble(features), reg.setLabelCol("_y").setPredictionCol("_m")]).fit(fit_rows)
    if save_to:
        pipe.save(f"{save_to}/spend")
    resid_rows = hold if variant == "log1p" else fit_rows
    v = pipe.transform(resid_rows).agg(F.coalesce(F.var_pop(F.col("_y") - F.col("_m")), F.lit(0.0)).alias("_v"))
    scored = pipe.transform(p.drop("features")).crossJoin(F.broadcast(v))
    if variant == "log1p":
        value = F.col("p_purchase") * (F.exp("_m") - 1) * F.exp(F.col("_v") / 2)
    else:
        value = F.col("p_purchase") * F.exp(F.col("_m") + F.col("_v") / 2)
    return scored.select(*KEY, F.col("ActualCLV").alias("actual"), "p_purchase",
                         F.greatest(F.lit(0.0), F.coalesce(value, F.lit(0.0))).alias("score"))


def learned_scores(train: DataFrame, test: DataFrame, model: str, features: Sequence[str] = FEATURES,
                   seed: int = 7, save_to: str | None = None) -> DataFrame:
    """Test-row scores of one learned model, in currency units, clipped at 0.

    ``save_to`` names a new folder for the fitted model.
    """
    log_y = train.withColumns({"_ly": F.log1p("ActualCLV"), "_held": unit_hash("CustomerID", f"held{seed}") < HELD_OUT})
    boosted = GBTRegressor(maxIter=GBT_ROUNDS, maxDepth=GBT_DEPTH, seed=seed, validationIndicatorCol="_held")
    if model == "linear":
        out = _fit_predict(LinearRegression(solver="normal"), train, test, features, "ActualCLV", "_p", scale=True,
                           save_to=save_to)
        score = F.col("_p")
    elif model == "ridge_log":
        out = _fit_predict(LinearRegression(regParam=0.1, elasticNetParam=0.0, solver="normal"), log_y, test,
                           features, "_ly", "_p", scale=True, save_to=save_to)
        score = F.expm1("_p")
    elif model == "random_forest":
        out = _fit_predict(RandomForestRegressor(numTrees=VALUE_TREES, maxDepth=VALUE_DEPTH, seed=seed,
                                                 cacheNodeIds=True), log_y, test, features, "_ly", "_p", save_to=save_to)
        score = F.expm1("_p")
    elif model in ("boosted_raw", "boosted_trees"):
        out = _fit_predict(boosted, log_y, test, features, "ActualCLV", "_p", save_to=save_to)
        score = F.col("_p")
    elif model == "boosted_log":
        out = _fit_predict(boosted, log_y, test, features, "_ly", "_p", save_to=save_to)
        score = F.expm1("_p")
    elif model == "hurdle":
        return hurdle_scores(train, test, features, seed, save_to=save_to).drop("p_purchase")
    else:
        raise ValueError(f"unknown model {model}")
    return out.select(*KEY, F.col("ActualCLV").alias("actual"),
                      F.greatest(F.lit(0.0), F.coalesce(score, F.lit(0.0))).alias("score"))


def ziln_scores(train: DataFrame, test: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Zero-inflated lognormal value: each customer's purchase probability, and mean and spread of ln spend."""
    p, mu, sigma = fit_heads(train, features, "ActualCLV").columns()
    mu = F.least(F.greatest(mu, F.lit(-10.0)), F.lit(15.0))
    sigma = F.least(F.greatest(sigma, F.lit(0.01)), F.lit(3.0))
    scored = test.na.fill(0.0, subset=list(features)).select(*KEY, F.col("ActualCLV").alias("actual"), p.alias("p"), mu.alias("mu"), sigma.alias("sigma"))
    value = F.col("p") * F.exp(F.col("mu") + F.col("sigma") ** 2 / 2)
    return scored.withColumn("score", F.least(value, F.lit(200000.0)))


VALUE_MODELS = ["linear", "ridge_log", "random_forest", "boosted_raw", "boosted_log"]
BENCHMARK_MODELS = ["mean", "past_revenue", "rfm_score", "linear", "ridge_log", "random_forest",
                    "boosted_trees", "hurdle"]


def window_ids(table: DataFrame) -> list[int]:
    return sorted(r["window_id"] for r in table.select("window_id").distinct().collect())


def benchmark_scores(table: DataFrame, models: Sequence[str] = BENCHMARK_MODELS,
                     features: Sequence[str] = FEATURES) -> tuple[DataFrame, dict]:
    """Long (window, model, customer, actual, score) for every model; failures are recorded."""
    base = baseline_scores(table)
    parts = [base.select(*KEY, "actual", F.col("mean_score").alias("score")).withColumn("model", F.lit("mean")),
             base.select(*KEY, "actual", F.col("monetary_score").alias("score")).withColumn("model", F.lit("past_revenue")),
             base.select(*KEY, "actual", F.col("rfm_score").alias("score")).withColumn("model", F.lit("rfm_score"))]
    errors: dict = {}

    def fit(w, model: str) -> DataFrame | None:
        tw = table.filter(F.col("window_id") == w)
        try:
            return learned_scores(tw.filter(F.col("part") == "train"), tw.filter(F.col("part") == "test"), model,
                                  features).withColumn("model", F.lit(model))
        except Exception as exc:  # a failing model becomes an error row, the rest still run
            errors[(w, model)] = f"{type(exc).__name__}: {exc}"[:500]
            return None

    learned = [mo for mo in models if mo not in ("mean", "past_revenue", "rfm_score")]
    fitted = side_by_side(table.sparkSession, [partial(fit, w, mo) for w in window_ids(table) for mo in learned])
    out = reduce(DataFrame.unionByName, [*parts, *[f for f in fitted if f is not None]])
    return out.filter(F.col("model").isin(list(models))), errors


def benchmark_metrics(scores: DataFrame, errors: dict) -> DataFrame:
    """n_test, normalised Gini, capture at 10%, MAE and RMSE per (window, model)."""
    g = m.normalized_gini(scores, ["window_id", "model"], "CustomerID").select("window_id", "model", "n",
                                                                               "normalized_gini")
    c = m.capture_at_k(scores, ["window_id", "model"], "CustomerID", [0.1]).select(
        "window_id", "model", F.col("capture").alias("capture_10"))
    r = m.regression_metrics(scores, ["window_id", "model"]).select("window_id", "model", "mae", "rmse")
    out = g.join(c, ["window_id", "model"]).join(r, ["window_id", "model"]).select(
        "window_id", "model", F.col("n").alias("n_test"), "normalized_gini", "capture_10", "mae", "rmse",
        F.lit(None).cast("string").alias("error"))
    if errors:
        spark = scores.sparkSession
        wtype = "string" if any(isinstance(w, str) for w, _ in errors) else "int"
        err = spark.createDataFrame([(w, mo, er) for (w, mo), er in errors.items()],
                                    f"window_id {wtype}, model string, error string")
        out = out.unionByName(err, allowMissingColumns=True)
    return out


# ----------------------------------------------------------------------------- jobs


def run_baseline_value_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return baseline_scores(model_table(spark, source_dir, [3]))


def run_regression_value_models(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the regression models on window 3, save them and score its test customers."""
    out = out_dir or shared_dir(spark, "value-models")
    table = store(model_table(spark, source_dir, [3]), "value-features")
    train, test = table.filter(F.col("part") == "train"), table.filter(F.col("part") == "test")
    parts = side_by_side(spark, [partial(learned_scores, train, test, mo, save_to=f"{out}/{mo}")
                                 for mo in VALUE_MODELS])
    named = [p.withColumn("model", F.lit(mo)) for p, mo in zip(parts, VALUE_MODELS)]
    return reduce(DataFrame.unionByName, named).select("model", "CustomerID", "actual", "score")


def run_hurdle_clv_model(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the hurdle model on every window; both stages and the score table are stored."""
    out = out_dir or shared_dir(spark, "hurdle")
    table = store(model_table(spark, source_dir), "value-features")

    def fit(w) -> DataFrame:
        tw = table.filter(F.col("window_id") == w)
        return hurdle_scores(tw.filter(F.col("part") == "train"), tw.filter(F.col("part") == "test"),
                             save_to=f"{out}/models/window_{w}")
    scores = reduce(DataFrame.unionByName, side_by_side(spark, [partial(fit, w) for w in window_ids(table)]))
    scores = scores.select("window_id", "CustomerID", "actual", "p_purchase", "score")
    write_table(scores, f"{out}/scores")
    return spark.read.schema(scores.schema).parquet(f"{out}/scores")


def run_ziln_value_model(spark: SparkSession, source_dir: str) -> DataFrame:
    table = store(model_table(spark, source_dir, [3]), "value-features")
    return ziln_scores(table.filter(F.col("part") == "train"), table.filter(F.col("part") == "test")).select(
        "window_id", "CustomerID", "actual", "p", "mu", "sigma", "score")


def run_clv_walkforward_benchmark(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every model on every window; the score table and metrics table are stored."""
    out = out_dir or shared_dir(spark, "clv-benchmark")
    table = store(model_table(spark, source_dir), "value-features")
    scores, errors = benchmark_scores(table)
    write_table(scores.select("window_id", "model", "CustomerID", "actual", "score"), f"{out}/scores",
                partition_by=["window_id"])
    stored = spark.read.parquet(f"{out}/scores")
    metrics = benchmark_metrics(stored, errors)
    write_table(metrics, f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics").select("window_id", "model", "n_test", "normalized_gini",
                                                       "capture_10", "mae", "rmse", "error")


# ----------------------------------------------------------------------------- prediction intervals

# A leaf needs enough customers for its outer quantiles.
LEAF_ROWS, QUANTILE_DEPTH = 40, 5


def quantile_leaves(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add each row's ``leaf`` in its window's regression tree, grown on the rows whose role is "fit"."""
    tree = DecisionTreeRegressor(maxDepth=QUANTILE_DEPTH, minInstancesPerNode=LEAF_ROWS, seed=7, labelCol="_ly",
                                 predictionCol="_m", leafCol="leaf")

    def grow(w) -> DataFrame:
        here = rows.filter(F.col("window_id") == w)
        model = Pipeline(stages=[_assemble(features), tree]).fit(here.filter(F.col("role") == "fit"))
        return model.transform(here).select(*KEY, "role", "ActualCLV", "_ly", "leaf")
    fitted = window_ids(rows.filter(F.col("role") == "fit"))
    return reduce(DataFrame.unionByName, side_by_side(rows.sparkSession, [partial(grow, w) for w in fitted]))


def quantile_conformal(table: DataFrame, features: Sequence[str] = FEATURES, alpha: float = 0.05) -> DataFrame:
    """Conformalised quantile intervals of the test rows, per window.

    A tree over all features groups customers of similar future value; the quantiles of
    ln(1 + y) in its leaves are the raw interval. The calibration half of the training rows,
    which the tree never saw, corrects it.
    """
    train = table.filter(F.col("part") == "train")
    split = stratified_split(train, ["window_id", "IsVIP"], "CustomerID", 0.5, salt="calibration",
                             out="role", picked="calibration", rest="fit")
    columns = [*KEY, "role", "ActualCLV", *features]
    rows = split.select(*columns).unionByName(
        table.filter(F.col("part") == "test").withColumn("role", F.lit("test")).select(*columns))
    leaves = store(quantile_leaves(store(rows.withColumn("_ly", F.log1p("ActualCLV")), "roles", by=["window_id"]), features), "leaves")
    q = percentiles(leaves.filter(F.col("role") == "fit"), "_ly", [alpha / 2, 1 - alpha / 2], ["window_id", "leaf"],
                    id_col="CustomerID")
    raw = leaves.join(F.broadcast(q), ["window_id", "leaf"]).select(
        *KEY, "role", F.col("ActualCLV").alias("actual"), F.expm1("p0").alias("raw_lower"), F.expm1("p1").alias("raw_upper"))
    errors = raw.filter(F.col("role") == "calibration").select(
        *KEY, F.greatest(F.col("raw_lower") - F.col("actual"), F.col("actual") - F.col("raw_upper")).alias("e"))
    out = raw.filter(F.col("role") == "test").join(F.broadcast(conformal_quantiles(errors, alpha, ["window_id"])), "window_id")
    lower = F.greatest(F.lit(0.0), F.col("raw_lower") - F.col("q"))
    return out.select(*KEY, "actual", "raw_lower", "raw_upper", lower.alias("lower"),
                      F.greatest(F.col("raw_upper") + F.col("q"), lower).alias("upper"))


def run_quantile_conformal_intervals(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Intervals for every window's test customers; stores them and per-window coverage."""
    out = out_dir or shared_dir(spark, "intervals")
    table = store(model_table(spark, source_dir), "value-features")
    intervals = quantile_conformal(table)
    write_table(intervals, f"{out}/intervals", partition_by=["window_id"])
    stored = spark.read.parquet(f"{out}/intervals")
    cover = stored.groupBy("window_id").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg(((F.col("lower") <= F.col("actual")) & (F.col("actual") <= F.col("upper"))).cast("double")).alias("coverage"),
        F.avg(F.col("upper") - F.col("lower")).alias("mean_width"))
    write_table(cover, f"{out}/coverage")
    return stored.select("window_id", "CustomerID", "actual", "raw_lower", "raw_upper", "lower", "upper")


# ----------------------------------------------------------------------------- grocery benchmark

GROCERY_MODELS = ["mean", "past_revenue", "rfm_score", "ridge_log", "random_forest", "boosted_trees", "hurdle"]
GROCERY_BEHAVIOUR = ["n_baskets", "tenure_days", "active_days", "avg_order_value", "avg_basket_size",
                     "product_diversity", "category_diversity", "recency_to_snapshot", "avg_days_between_orders",
                     "regularity", "spend_per_active_day"]
GROCERY_TREND = ["seq_spend_last_period", "seq_spend_recent_half", "seq_recent_vs_older_ratio",
                 "seq_active_periods", "seq_spend_slope", "seq_orders_slope"]
GROCERY_FEATURES = RFM + ["log_monetary", "log_frequency"] + GROCERY_BEHAVIOUR + GROCERY_TREND


def grocery_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (week window, household): RFM, behaviour and trend features, label, VIP flag, part."""
    from custlens.plans.features import rfm_features_elapsed, spend_trend, trailing_series
    from custlens.plans.grocery import WEEK_WINDOWS, behavioral_features, normalise_grocery, week_window_labels, week_windows
    from custlens.sources.tables import read_table

    lines = read_table(spark, source_dir, "grocery_lines")
    products = read_table(spark, source_dir, "grocery_products")
    norm = normalise_grocery(lines)
    labels = week_window_labels(lines, week_windows(spark)).withColumnRenamed("household_key", "CustomerID")
    tables = []
    for wid, obs_weeks, _ in WEEK_WINDOWS:
        obs = norm.filter(F.col("week_no") <= obs_weeks)
        obs = obs.crossJoin(F.broadcast(obs.agg(F.max("date").alias("snapshot"))))
        rfm = rfm_features_elapsed(obs, "customer_id", "basket_id", "date", "revenue").select(
            F.col("customer_id").alias("CustomerID"), F.col("recency_days").alias("Recency"),
            F.col("frequency").alias("Frequency"), F.col("monetary").alias("Monetary"), "log_monetary",
            "log_frequency")
        beh = behavioral_features(obs, products).withColumnRenamed("household_key", "CustomerID")
        trend = spend_trend(trailing_series(obs, 12, "customer_id", "basket_id", "date", "revenue")).withColumnRenamed(
            "customer_id", "CustomerID")
        tables.append(rfm.join(beh, "CustomerID", "left").join(trend, "CustomerID", "left")
                      .withColumn("window_id", F.lit(wid)))
    feats = tables[0]
    for t in tables[1:]:
        feats = feats.unionByName(t)
    lab = store(vip_labels(store(labels.select("window_id", "CustomerID", F.col("label").alias("ActualCLV")), "future-values")), "labels")
    parts = customer_split(lab)
    table = (feats.join(lab.select(*KEY, "ActualCLV", "IsVIP"), KEY).join(parts.select(*KEY, "part"), KEY)
             .select(*KEY, *[F.col(c).cast("double").alias(c) for c in GROCERY_FEATURES], "ActualCLV", "IsVIP", "part"))
    return train_median_fill(store(table, "unfilled-features"), ["avg_days_between_orders", "regularity"]).na.fill(0.0, subset=GROCERY_FEATURES)


def run_grocery_walkforward_benchmark(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or shared_dir(spark, "grocery-benchmark")
    write_table(grocery_table(spark, source_dir), f"{out}/features", partition_by=["window_id"])
    table = spark.read.parquet(f"{out}/features").persist()
    scores, errors = benchmark_scores(table, GROCERY_MODELS, GROCERY_FEATURES)
    metrics = benchmark_metrics(scores, errors).select("window_id", "model", "n_test", "normalized_gini",
                                                       "capture_10", "mae", "error")
    write_table(metrics, f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def run_grocery_feature_build(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the grocery household feature table (all week windows), partitioned by window."""
    path = f"{out_dir or shared_dir(spark, 'grocery-features')}/features"
    write_table(grocery_table(spark, source_dir), path, partition_by=["window_id"])
    return spark.read.parquet(path)


# ----------------------------------------------------------------------------- permutation importance


def hurdle_models(train: DataFrame, features: Sequence[str] = FEATURES, seed: int = 7):
    """Fitted hurdle stages on a 'features' vector: (classifier, regressor, residual variance)."""
    from pyspark.ml.functions import array_to_vector

    vec = train.withColumn("features", array_to_vector(F.array(*[F.col(c) for c in features])))
    clf = RandomForestClassifier(numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH, seed=seed, labelCol="_buy",
                                 predictionCol="_cls").setProbabilityCol("_prob").setRawPredictionCol("_raw").fit(
        vec.withColumn("_buy", (F.col("ActualCLV") > 0).cast("double")))
    pos = vec.filter(F.col("ActualCLV") > 0).withColumn("_y", F.log1p("ActualCLV")).withColumn(
        "_hold", unit_hash("CustomerID", f"hold{seed}") < 0.15)
    reg = RandomForestRegressor(numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH, seed=seed, labelCol="_y",
                                predictionCol="_m").fit(pos.filter(~F.col("_hold")))
    v = reg.transform(pos.filter(F.col("_hold"))).agg(
        F.coalesce(F.var_pop(F.col("_y") - F.col("_m")), F.lit(0.0)).alias("_v")).collect()[0]["_v"]
    return clf, reg, float(v)


def score_vectors(df: DataFrame, clf, reg, v: float) -> DataFrame:
    """Hurdle score from a 'features' vector column."""
    p = clf.transform(df).withColumn("_p", vector_to_array("_prob")[1]).drop("_prob", "_raw", "_cls")
    s = reg.transform(p)
    return s.withColumn("score", F.greatest(F.lit(0.0), F.col("_p") * (F.exp("_m") - 1) * F.exp(F.lit(v / 2))))


def permutation_importance(train: DataFrame, test: DataFrame, features: Sequence[str] = FEATURES,
                           repeats: int = 10, seed: int = 7) -> DataFrame:
    """Gini loss when one feature is shuffled among test rows, mean and population sd over repeats.

    All (feature, repeat) permutations are stacked into one table and scored in one
    pass: the donor of each row is the row whose hash rank (u(id, feature:repeat))
    equals the row's id rank. Only donated values are ranked; whole rows join them afterwards.
    """
    from pyspark.ml.functions import array_to_vector
    from custlens.operators.ranking import rank_rows

    clf, reg, v = hurdle_models(train, features, seed)
    spark = test.sparkSession
    base = test.select("CustomerID", F.col("ActualCLV").alias("actual"),
                       F.array(*[F.col(c) for c in features]).alias("x"))
    base_scored = score_vectors(base.withColumn("features", array_to_vector("x")), clf, reg, v)
    g0 = m.normalized_gini(base_scored.select("CustomerID", "actual", "score"), [], "CustomerID").select(
        F.col("normalized_gini").alias("g0"))
    grid = spark.createDataFrame([(i, f, r) for i, f in enumerate(features) for r in range(repeats)],
                                 "fi int, feature string, rep int")
    by_id = store(rank_rows(base, [("CustomerID", "asc")], rank_col="_k", size_col=None), "placed-rows")
    keyed = base.crossJoin(F.broadcast(grid)).select(
        "fi", "feature", "rep", "CustomerID", F.element_at("x", F.col("fi") + 1).alias("_dv"),
        unit_hash(F.concat_ws(":", F.col("CustomerID").cast("string"), "feature", F.col("rep").cast("string")),
                  f"perm{seed}").alias("_u"))
    donors = rank_rows(keyed, [("_u", "asc"), ("CustomerID", "asc")], ["fi", "rep"], rank_col="_k", size_col=None)
    permuted = by_id.join(donors.select("fi", "feature", "rep", "_k", "_dv"), "_k").withColumn(
        "x", F.transform("x", lambda val, i: F.when(i == F.col("fi"), F.col("_dv")).otherwise(val)))
    scored = score_vectors(permuted.withColumn("features", array_to_vector("x")), clf, reg, v)
    g = m.normalized_gini(scored.select("fi", "feature", "rep", "CustomerID", "actual", "score"),
                          ["fi", "feature", "rep"], "CustomerID")
    loss = g.crossJoin(F.broadcast(g0)).select("feature", (F.col("g0") - F.col("normalized_gini")).alias("loss"))
    return loss.groupBy("feature").agg(F.avg("loss").alias("importance_mean"),
                                       F.stddev_pop("loss").alias("importance_std"))


def run_permutation_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    table = store(model_table(spark, source_dir, [3]), "value-features")
    return permutation_importance(table.filter(F.col("part") == "train"), table.filter(F.col("part") == "test"))
