"""Response and uplift learners on the campaign's subjects, and the targeting policies
built from their held-out scores.

Learners are Spark ML forests fitted on a 70% part stratified by (treatment, outcome);
the held-out 30% is scored by every learner. Policies are evaluated with the same
top-k machinery as uploaded campaign results.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.functions.columns import unit_hash
from custlens.operators.uplift import incremental_effects, policy_scores, qini_auc, topk_arm_stats
from custlens.plans.experiment import PURCHASE_FEATURES, uplift_features
from custlens.plans.features import stratified_split

CARD_FEATURES = ["age", "gender_code", "has_redeemed", "card_tenure_days", "redeem_latency_days"]
UPLIFT_FEATURES = PURCHASE_FEATURES + CARD_FEATURES
TREES, DEPTH = 60, 6
POLICY_KS = [round(0.05 + 0.025 * i, 3) for i in range(19)]


def uplift_split(table: DataFrame, held_out: float = 0.3, salt: str = "uplift") -> DataFrame:
    return stratified_split(table, ["treatment_flg", "target"], "client_id", held_out, salt,
                            picked="test", rest="train")


def _prepared(table: DataFrame) -> DataFrame:
    return table.select("client_id", "treatment_flg", "target",
                        *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c) for c in UPLIFT_FEATURES],
                        *[c for c in table.columns if c == "part"])


def _classifier(train: DataFrame, features: list[str], label: str, seed: int):
    stages = [VectorAssembler(inputCols=features, outputCol="features"),
              RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, labelCol=label)
              .setProbabilityCol("_prob").setRawPredictionCol("_raw").setPredictionCol("_cls")]
    return Pipeline(stages=stages).fit(train.withColumn(label, F.col(label).cast("double")))


def _p(model, df: DataFrame, out: str) -> DataFrame:
    return model.transform(df).withColumn(out, vector_to_array("_prob")[1]).drop("features", "_prob", "_raw", "_cls")


def _regressor(train: DataFrame, features: list[str], label: str, seed: int):
    stages = [VectorAssembler(inputCols=features, outputCol="features"),
              RandomForestRegressor(numTrees=TREES, maxDepth=DEPTH, seed=seed, labelCol=label, predictionCol="_r")]
    return Pipeline(stages=stages).fit(train)


def learner_scores(table: DataFrame, seed: int = 11) -> DataFrame:
    """Held-out scores of every learner: (model, client_id, treatment_flg, target, score)."""
    data = _prepared(table)
    train, test = data.filter(F.col("part") == "train"), data.filter(F.col("part") == "test")
    feats = list(UPLIFT_FEATURES)
    base = test.select("client_id", "treatment_flg", "target", *feats)
    out = []
    resp = _classifier(train, feats, "target", seed)
    out.append(_p(resp, base, "score").withColumn("model", F.lit("response")))
    out.append(base.withColumn("score", unit_hash("client_id", f"random{seed}")).withColumn("model", F.lit("random")))
    s_feats = feats + ["treatment_flg"]
    s_model = _classifier(train.withColumn("treatment_flg", F.col("treatment_flg").cast("double")), s_feats, "target",
                          seed)
    as_t = _p(s_model, base.withColumn("treatment_flg", F.lit(1.0)), "_p1").select("client_id", "_p1")
    as_c = _p(s_model, base.withColumn("treatment_flg", F.lit(0.0)), "_p0").select("client_id", "_p0")
    out.append(base.join(as_t, "client_id").join(as_c, "client_id").withColumn("score", F.col("_p1") - F.col("_p0"))
               .drop("_p1", "_p0").withColumn("model", F.lit("s_learner")))
    m1 = _classifier(train.filter(F.col("treatment_flg") == 1), feats, "target", seed)
    m0 = _classifier(train.filter(F.col("treatment_flg") == 0), feats, "target", seed)
    p1 = _p(m1, base, "_p1").select("client_id", "_p1")
    p0 = _p(m0, base, "_p0").select("client_id", "_p0")
    t_scores = base.join(p1, "client_id").join(p0, "client_id")
    out.append(t_scores.withColumn("score", F.col("_p1") - F.col("_p0")).drop("_p1", "_p0")
               .withColumn("model", F.lit("t_learner")))
    z = train.withColumn("_z", (F.col("target") == F.col("treatment_flg")).cast("double"))
    ct = _classifier(z, feats, "_z", seed)
    out.append(_p(ct, base, "_pz").withColumn("score", 2 * F.col("_pz") - 1).drop("_pz")
               .withColumn("model", F.lit("class_transform")))
    tr1 = _p(m0, train.filter(F.col("treatment_flg") == 1), "_p0").withColumn(
        "_d", F.col("target") - F.col("_p0"))
    tr0 = _p(m1, train.filter(F.col("treatment_flg") == 0), "_p1").withColumn(
        "_d", F.col("_p1") - F.col("target"))
    r1 = _regressor(tr1, feats, "_d", seed)
    r0 = _regressor(tr0, feats, "_d", seed)
    x1 = r1.transform(base).select("client_id", F.col("_r").alias("_x1"))
    x0 = r0.transform(base).select("client_id", F.col("_r").alias("_x0"))
    out.append(base.join(x1, "client_id").join(x0, "client_id").withColumn(
        "score", (F.col("_x1") + F.col("_x0")) / 2).drop("_x1", "_x0").withColumn("model", F.lit("x_learner")))
    res = out[0].select("model", "client_id", "treatment_flg", "target", "score")
    for o in out[1:]:
        res = res.unionByName(o.select("model", "client_id", "treatment_flg", "target", "score"))
    return res


def learner_qini(scores: DataFrame) -> DataFrame:
    return qini_auc(scores, "score", t="treatment_flg", y="target", group=["model"])


def policy_job(scores: DataFrame, table: DataFrame, cost: float = 100.0) -> DataFrame:
    """Random, RFM, value, best-uplift and uplift x value policies over the k grid."""
    q = learner_qini(scores.filter(~F.col("model").isin("response", "random")))
    best = q.orderBy(F.col("qini_auc").desc(), F.col("model").asc()).limit(1).select(F.col("model").alias("_best"))
    uplift = scores.join(F.broadcast(best), F.col("model") == F.col("_best")).select(
        "client_id", F.col("score").alias("uplift"))
    held = scores.filter(F.col("model") == "random").select("client_id", "treatment_flg", "target")
    feats = table.select("client_id", F.col("monetary").alias("value"), "recency_days", "n_transactions")
    rows = held.join(feats, "client_id").join(uplift, "client_id")
    st = rows.agg(*[F.avg(c).alias(f"_m{c}") for c in ("recency_days", "n_transactions", "value")],
                  *[F.stddev_pop(c).alias(f"_s{c}") for c in ("recency_days", "n_transactions", "value")])
    rows = rows.crossJoin(F.broadcast(st))

    def z(c: str) -> F.Column:
        return F.when(F.col(f"_s{c}") == 0, 0.0).otherwise((F.col(c) - F.col(f"_m{c}")) / F.col(f"_s{c}"))
    policies = {"random": unit_hash("client_id", "policy"), "rfm": -z("recency_days") + z("n_transactions") + z("value"),
                "value": F.col("value"), "uplift": F.col("uplift"),
                "uplift_x_value": F.col("uplift") * F.col("value")}
    long = policy_scores(rows.withColumnRenamed("treatment_flg", "treatment").withColumnRenamed("target", "converted"),
                         policies, ["client_id", "treatment", "converted", "value"])
    eff = incremental_effects(topk_arm_stats(long, [("score", "desc"), ("client_id", "asc")], POLICY_KS,
                                             group=["policy"]))
    return eff.select("policy", "k", "size", "incr_conversions", "incr_revenue",
                      (F.col("incr_revenue") - cost * F.col("size")).alias("profit"))


# ----------------------------------------------------------------------------- jobs


def _scores(spark: SparkSession, source_dir: str):
    table = uplift_split(uplift_features(spark, source_dir)).persist()
    return table, learner_scores(table).persist()


def run_uplift_model_scores(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the held-out subjects with every learner; store scores and the best learner."""
    from custlens.session import shared_dir
    from custlens.sources.sinks import write_table

    out = out_dir or shared_dir(spark, "uplift-scores")
    _, scores = _scores(spark, source_dir)
    write_table(scores, f"{out}/scores")
    stored = spark.read.parquet(f"{out}/scores")
    q = learner_qini(stored)
    write_table(q.orderBy(F.col("qini_auc").desc(), F.col("model").asc()).limit(1), f"{out}/best_learner")
    return stored


def run_uplift_policy_job(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    from custlens.session import shared_dir
    from custlens.sources.sinks import write_table

    table, scores = _scores(spark, source_dir)
    path = f"{out_dir or shared_dir(spark, 'uplift-policies')}/policies"
    write_table(policy_job(scores, table), path)
    return spark.read.parquet(path)
