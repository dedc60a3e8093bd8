"""K-means settles on a local optimum, and cluster profiles match pandas. Made-up customers."""

from __future__ import annotations

import numpy as np
import pandas as pd

from custlens.plans import clusters


def test_centres_are_their_members_means(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(c, 1.0, (60, 2)) for c in ((0, 0), (9, 0), (0, 9), (9, 9))])
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "CustomerID long, x array<double>")
    got = clusters.best_kmeans(points, k=4, starts=4).toPandas().sort_values("CustomerID").cluster.to_numpy()
    centres = np.stack([x[got == c].mean(axis=0) for c in range(4)])
    assert (np.square(x[:, None] - centres).sum(axis=2).argmin(axis=1) == got).all()
    assert all(len(set(got[i:i + 60])) == 1 for i in range(0, 240, 60))


def test_profile_matches_pandas(spark):
    rng = np.random.default_rng(4)
    rows = pd.DataFrame({"CustomerID": range(50), "cluster": rng.integers(0, 3, 50), "Recency": rng.integers(0, 90, 50), "Frequency": rng.integers(1, 9, 50),
                         "Monetary": rng.random(50) * 100, "ActualCLV": np.where(rng.random(50) < 0.4, 0.0, rng.random(50) * 80), "IsVIP": rng.integers(0, 2, 50)})
    frame = spark.createDataFrame(rows)
    got = clusters.cluster_profile(frame.select("CustomerID", "cluster"), frame.select("CustomerID", "Recency", "Frequency", "Monetary"),
                                   frame.select("CustomerID", "ActualCLV", "IsVIP")).toPandas().sort_values("cluster")
    by = rows.groupby("cluster")
    expected = [by.size(), by.Recency.mean(), by.Frequency.mean(), by.Monetary.mean(), by.ActualCLV.mean(), by.ActualCLV.median(), by.ActualCLV.std(),
                100 * (rows.ActualCLV == 0).groupby(rows.cluster).mean(), 100 * by.IsVIP.mean()]
    assert np.allclose(got.drop(columns="cluster").T.astype(float), [e.astype(float) for e in expected])


def test_profile_reads_joined_customers_once(spark, tmp_path):
    rows = spark.createDataFrame([(i, i % 2, 1, 1, 2.0, float(i), 0) for i in range(6)],
                                 "CustomerID long, cluster int, Recency int, Frequency int, Monetary double, ActualCLV double, IsVIP int")
    rows.write.parquet(f"{tmp_path}/customers")
    customers = spark.read.parquet(f"{tmp_path}/customers")
    got = clusters.cluster_profile(customers.select("CustomerID", "cluster"), customers.select("CustomerID", "Recency", "Frequency", "Monetary"),
                                   customers.select("CustomerID", "ActualCLV", "IsVIP"))
    assert not [path for path in got.inputFiles() if str(tmp_path) in path]
