"""Customer k-means segments in taste space and in standardised RFM space, and the
profile of each segment.

K-means is Spark ML's distributed Lloyd iteration with k-means|| seeding; several
seeded starts are fitted and the one with the lowest within-cluster cost is kept.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.operators import graph
from custlens.operators.ranking import percentiles
from custlens.plans.features import future_value_labels, profile_features, retail_window_frames, vip_labels
from custlens.plans.models import side_by_side
from custlens.plans.products import product_vectors
from custlens.session import store

K, STARTS = 6, 10
# Far more than k-means needs to settle.
MOST_ROUNDS = 10_000


def best_kmeans(points: DataFrame, k: int = K, starts: int = STARTS, seed: int = 0) -> DataFrame:
    """Cluster ids from the lowest-cost of several seeded k-means fits, which run side by side.

    Each goes on until no centre moves, so every centre is the mean of its members.
    """
    data = store(points.withColumn("features", array_to_vector("x")), "points")

    def fit(start: int):
        return KMeans(k=k, seed=seed + start, maxIter=MOST_ROUNDS, tol=0.0, featuresCol="features", predictionCol="cluster").fit(data)

    models = side_by_side(data.sparkSession, [partial(fit, s) for s in range(starts)])
    best = min(models, key=lambda model: model.summary.trainingCost)
    return best.transform(data).select("CustomerID", F.col("cluster").cast("int"))


def taste_points(obs: DataFrame, vectors: DataFrame) -> DataFrame:
    prof = graph.weighted_profile(obs, vectors, "CustomerID", "StockCode", "revenue")
    k = vectors.select(F.size("vector").alias("k")).limit(1)
    customers = obs.select("CustomerID").distinct().crossJoin(F.broadcast(k))
    return customers.join(prof, "CustomerID", "left").select(
        "CustomerID", F.coalesce("profile", F.array_repeat(F.lit(0.0), F.col("k"))).alias("x"))


def rfm_points(profile: DataFrame) -> DataFrame:
    cols = ["Recency", "Frequency", "Monetary"]
    st = profile.agg(*[F.avg(c).alias(f"_m{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s{c}") for c in cols])
    z = [F.when(F.col(f"_s{c}") == 0, 0.0).otherwise((F.col(c) - F.col(f"_m{c}")) / F.col(f"_s{c}")) for c in cols]
    return profile.crossJoin(F.broadcast(st)).select("CustomerID", F.array(*z).alias("x"))


def segments(spark: SparkSession, source_dir: str, spaces=("taste", "rfm")) -> DataFrame:
    clean, _, obs, _ = retail_window_frames(spark, source_dir, [3])
    out = []
    if "taste" in spaces:
        vectors = product_vectors(clean)
        out.append(best_kmeans(taste_points(obs, vectors)).withColumn("space", F.lit("taste")))
    if "rfm" in spaces:
        out.append(best_kmeans(rfm_points(profile_features(obs))).withColumn("space", F.lit("rfm")))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res.select("space", "CustomerID", "cluster")


def cluster_profile(clusters: DataFrame, profile: DataFrame, labels: DataFrame) -> DataFrame:
    j = clusters.join(profile, "CustomerID").join(labels.select("CustomerID", "ActualCLV", "IsVIP"), "CustomerID")
    # the counts and the median both read these rows
    j = store(j.select("cluster", "CustomerID", "Recency", "Frequency", "Monetary", "ActualCLV", "IsVIP"), "profiled")
    agg = j.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("n"), F.avg("Recency").alias("mean_recency"),
        F.avg("Frequency").alias("mean_frequency"), F.avg("Monetary").alias("mean_monetary"),
        F.avg("ActualCLV").alias("label_mean"), F.stddev_samp("ActualCLV").alias("label_std"),
        (100.0 * F.avg((F.col("ActualCLV") == 0).cast("double"))).alias("zero_pct"),
        (100.0 * F.avg((F.col("IsVIP") == 1).cast("double"))).alias("vip_pct"))
    med = percentiles(j, "ActualCLV", [0.5], ["cluster"], id_col="CustomerID").withColumnRenamed("p0", "label_median")
    return agg.join(med, "cluster").select("cluster", "n", "mean_recency", "mean_frequency", "mean_monetary",
                                           "label_mean", "label_median", "label_std", "zero_pct", "vip_pct")


def run_customer_kmeans_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments(spark, source_dir)


def run_cluster_profile(spark: SparkSession, source_dir: str, clusters: DataFrame | None = None) -> DataFrame:
    """Size, means and labels of each taste cluster; ``clusters`` are stored results of the segments job, fitted anew if not given."""
    _, _, obs, pred = retail_window_frames(spark, source_dir, [3])
    clusters = segments(spark, source_dir, ("taste",)) if clusters is None else clusters
    taste = clusters.where("space = 'taste'").drop("space")
    return cluster_profile(taste, profile_features(obs).drop("window_id"),
                           vip_labels(future_value_labels(obs, pred)).drop("window_id"))
