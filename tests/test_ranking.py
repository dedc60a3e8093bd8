"""The distributed ranking equals the plain window functions, whatever the bucket count."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from custlens.operators.ranking import ntile, percentiles, rank_rows, average_ranks


def _frame(spark):
    # made-up rows for the test: heavy ties on the score, one dominant group, string ids
    rows = []
    for i in range(3000):
        grp = "big" if i % 3 else f"g{i % 7}"
        score = 0.0 if i % 2 else float(i % 37)
        rows.append((grp, f"id{i:05d}", score, float(i % 11)))
    return spark.createDataFrame(rows, "grp string, id string, score double, v double")


def test_rank_matches_window_with_many_buckets(spark):
    df = _frame(spark)
    order = [("score", "desc"), ("id", "desc")]
    got = rank_rows(df, order, ["grp"], rank_col="r", size_col="n", running=["v"],
                    rows_per_bucket=97)
    w = Window.partitionBy("grp").orderBy(F.col("score").desc(), F.col("id").desc())
    exp = df.select("grp", "id", F.row_number().over(w).alias("r"),
                    F.count(F.lit(1)).over(Window.partitionBy("grp")).alias("n"),
                    F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("v_cum"))
    a = sorted(got.select("grp", "id", "r", "n", "v_cum").collect())
    b = sorted(exp.collect())
    assert a == b


def test_ntile_sizes_seven_rows(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(7)], "id long, v double")
    tiles = [r["t"] for r in ntile(df, "v", "id", 5, "t").orderBy("id").collect()]
    assert tiles == [1, 1, 2, 2, 3, 4, 5]


def test_percentiles_interpolate(spark):
    df = spark.createDataFrame([(1, 0.0), (2, 0.0), (3, 10.0), (4, 30.0)], "id long, v double")
    row = percentiles(df, "v", [0.9, 0.5], id_col="id").collect()[0]
    assert abs(row["p0"] - 24.0) < 1e-12 and abs(row["p1"] - 5.0) < 1e-12


def test_percentiles_bucketed_equals_small(spark):
    df = _frame(spark)
    a = percentiles(df, "score", [0.1, 0.5, 0.9], ["grp"], id_col="id")
    from custlens.operators import ranking
    old = ranking.ROWS_PER_BUCKET
    ranking.ROWS_PER_BUCKET = 50
    try:
        b = percentiles(df, "score", [0.1, 0.5, 0.9], ["grp"], id_col="id")
        assert sorted(a.collect()) == sorted(b.collect())
    finally:
        ranking.ROWS_PER_BUCKET = old


def test_average_ranks_ties(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 5.0), (3, 1.0), (4, 7.0)], "id long, v double")
    got = {r["id"]: r["_avg_rank"] for r in average_ranks(df, "v", "id").collect()}
    assert got == {3: 1.0, 1: 2.5, 2: 2.5, 4: 4.0}


def test_ranks_are_the_same_at_every_size(spark):
    """Null groups, null scores and a group with most rows: many buckets rank like one window."""
    rows = [(None if i % 5 == 0 else "big" if i % 7 else "small", None if i % 6 == 0 else float(i % 11), i) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, score double, id long")
    for direction in ("asc", "desc"):
        order = [("score", direction), ("id", "asc")]
        whole = rank_rows(df, order, ["g"], running=["id"])
        split = rank_rows(df, order, ["g"], running=["id"], rows_per_bucket=20)
        columns = ["id", "g", "_rank", "_n", "id_cum"]
        assert sorted(map(str, whole.select(columns).collect())) == sorted(map(str, split.select(columns).collect()))
