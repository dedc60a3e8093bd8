"""Campaign evaluation on uploaded results: balance, Qini and uplift areas, top-k
effects, policy comparison, policy overlap and profit sensitivity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.operators.ranking import rank_rows
from custlens.operators.uplift import (incremental_effects, policy_scores, qini_auc, qini_points,
                                       rate_difference, topk_arm_stats, uplift_auc)
from custlens.sources.campaign import PARSED_CTE, campaign_rows

ROW_COLUMNS = ["customer_ref", "treatment", "converted", "value", "uplift"]
# Tie-break after the score: the parsed row itself, descending.
TIE_ORDER = [("customer_ref", "desc"), ("treatment", "desc"), ("converted", "desc"), ("value", "desc")]
POLICY_KS = [round(0.05 + 0.025 * i, 3) for i in range(19)]
CONTACT_COST = 100.0


def upload_policies() -> dict[str, F.Column]:
    return {"value": F.col("value"), "uplift": F.col("uplift"),
            "value_adjusted": F.col("uplift") * F.col("value")}


def arm_balance(rows: DataFrame) -> DataFrame:
    """Arm response rates and the raw uplift with a 95% interval; null with an empty arm."""
    agg = rows.agg(F.count_if(F.col("treatment") == 1).alias("nt"),
                   F.count_if(F.col("treatment") == 0).alias("nc"),
                   F.avg(F.when(F.col("treatment") == 1, F.col("converted"))).alias("pt"),
                   F.avg(F.when(F.col("treatment") == 0, F.col("converted"))).alias("pc"))
    ok = (F.col("nt") > 0) & (F.col("nc") > 0)
    se = F.sqrt(F.col("pt") * (1 - F.col("pt")) / F.col("nt") + F.col("pc") * (1 - F.col("pc")) / F.col("nc"))
    raw = F.col("pt") - F.col("pc")
    return agg.select("nt", "nc", F.when(ok, F.col("pt")).alias("pt"), F.when(ok, F.col("pc")).alias("pc"),
                      F.when(ok, raw).alias("raw"), F.when(ok, raw - 1.96 * se).alias("lower"),
                      F.when(ok, raw + 1.96 * se).alias("upper"))


def uplift_at_k(rows: DataFrame, ks: Sequence[float] = (0.1, 0.2, 0.3)) -> DataFrame:
    stats = topk_arm_stats(rows, [("uplift", "desc"), *TIE_ORDER], ks)
    return rate_difference(stats).select(
        "k", "size", F.col("n_treated").cast("bigint"), F.col("n_control").cast("bigint"), "uplift_at_k")


def incremental_at_k(rows: DataFrame, ks: Sequence[float] = (0.1, 0.2, 0.3)) -> DataFrame:
    stats = incremental_effects(topk_arm_stats(rows, [("uplift", "desc"), *TIE_ORDER], ks))
    return stats.select("k", "size", "incr_conversions", "incr_revenue")


def policy_table(rows: DataFrame, ks: Sequence[float] = POLICY_KS,
                 policies: dict[str, F.Column] | None = None) -> DataFrame:
    """Top-k incremental effects for every policy; one ranking per policy serves all k."""
    long = policy_scores(rows, policies or upload_policies(), ROW_COLUMNS)
    stats = topk_arm_stats(long, [("score", "desc"), *TIE_ORDER], ks, group=["policy"])
    return incremental_effects(stats)


def policy_comparison(rows: DataFrame, ks: Sequence[float] = POLICY_KS,
                      cost: float = CONTACT_COST) -> DataFrame:
    eff = policy_table(rows, ks)
    return eff.select("policy", "k", "size", "incr_conversions", "incr_revenue",
                      (F.col("incr_revenue") - cost * F.col("size")).alias("profit"))


def policy_overlap(rows: DataFrame, ks: Sequence[float] = (0.1, 0.2)) -> DataFrame:
    """Shared share of two policies' top sets; rows match by content, as a multiset."""
    long = policy_scores(rows, upload_policies(), ROW_COLUMNS)
    ranked = rank_rows(long, [("score", "desc"), *TIE_ORDER], ["policy"], rank_col="_k", size_col="_n")
    grid = rows.sparkSession.createDataFrame([(float(k),) for k in ks], "k double")
    m = F.greatest(F.lit(1), F.floor(F.col("_n") * F.col("k")))
    top = ranked.join(F.broadcast(grid), F.col("_k") <= m, "inner")
    counts = top.groupBy("policy", "k", *ROW_COLUMNS).agg(F.count(F.lit(1)).alias("c"),
                                                           F.max(m).alias("m"))
    a = counts.select(F.col("policy").alias("policy_a"), "k", *ROW_COLUMNS, F.col("c").alias("ca"),
                      F.col("m"))
    b = counts.select(F.col("policy").alias("policy_b"), "k", *ROW_COLUMNS, F.col("c").alias("cb"))
    # rows with a null score column match on null too
    cond = [a.k == b.k] + [a[c].eqNullSafe(b[c]) for c in ROW_COLUMNS]
    shared = a.join(b, cond, "inner").filter(F.col("policy_a") < F.col("policy_b")).groupBy(
        "policy_a", "policy_b", a.k.alias("k")).agg(
        F.sum(F.least("ca", "cb")).alias("shared"), F.max("m").alias("m"))
    names = sorted(upload_policies())
    pairs = rows.sparkSession.createDataFrame(
        [(x, y, float(k)) for i, x in enumerate(names) for y in names[i + 1:] for k in ks],
        "policy_a string, policy_b string, k double")
    sizes = ranked.groupBy().agg(F.max("_n").alias("_n")).crossJoin(F.broadcast(grid)).select(
        "k", F.greatest(F.lit(1), F.floor(F.col("_n") * F.col("k"))).alias("m_all"))
    out = pairs.join(shared.drop("m"), ["policy_a", "policy_b", "k"], "left").join(sizes, "k")
    return out.select("policy_a", "policy_b", "k",
                      (F.coalesce("shared", F.lit(0)) / F.col("m_all")).alias("overlap"))


PROFIT_COSTS = [50.0, 100.0, 200.0]
PROFIT_MARGINS = [0.1, 0.2, 0.3]


def profit_sensitivity(rows: DataFrame, k: float = 0.1, costs: Sequence[float] = PROFIT_COSTS,
                       margins: Sequence[float] = PROFIT_MARGINS) -> DataFrame:
    """Winner per (cost, margin) cell at the top k, and how often each policy wins."""
    eff = policy_table(rows, [k]).select("policy", "size", "incr_revenue")
    grid = rows.sparkSession.createDataFrame(
        [(float(c), float(mg)) for c in costs for mg in margins], "cost double, margin double")
    cells = F.broadcast(grid).crossJoin(eff).withColumn(
        "profit", F.col("incr_revenue") * F.col("margin") - F.col("cost") * F.col("size"))
    names = list(upload_policies())
    wide = cells.groupBy("cost", "margin").agg(
        *[F.max(F.when(F.col("policy") == p, F.col("profit"))).alias(f"profit_{p}") for p in names])
    # a few grid cells times a few policies: a bounded table, so a plain window picks the
    # winner (largest profit, ties to the name that sorts first)
    best = cells.withColumn("_rk", F.row_number().over(
        Window.partitionBy("cost", "margin").orderBy(F.col("profit").desc(), F.col("policy").asc()))
    ).filter(F.col("_rk") == 1).select("cost", "margin", F.col("policy").alias("winner"))
    out = wide.join(best, ["cost", "margin"])
    wins = out.groupBy().agg(*[F.count_if(F.col("winner") == p).cast("int").alias(f"wins_{p}")
                               for p in names])
    return out.crossJoin(wins).select("cost", "margin", *[f"profit_{p}" for p in names], "winner",
                                      *[f"wins_{p}" for p in names])


# ----------------------------------------------------------------------------- jobs


def run_upload_campaign_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    return arm_balance(campaign_rows(spark, source_dir))


def run_qini_auc(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Qini area of the uploaded uplift score; the curve points are stored as a side table."""
    from custlens.session import shared_dir
    from custlens.sources.sinks import write_table

    rows = campaign_rows(spark, source_dir)
    write_table(qini_points(rows, "uplift"), f"{out_dir or shared_dir(spark, 'qini')}/qini_points")
    return qini_auc(rows, "uplift")


def run_uplift_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return uplift_auc(campaign_rows(spark, source_dir), "uplift")


def run_uplift_at_k(spark: SparkSession, source_dir: str) -> DataFrame:
    return uplift_at_k(campaign_rows(spark, source_dir))


def run_incremental_at_k(spark: SparkSession, source_dir: str) -> DataFrame:
    return incremental_at_k(campaign_rows(spark, source_dir))


def run_policy_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return policy_comparison(campaign_rows(spark, source_dir))


def run_policy_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    return policy_overlap(campaign_rows(spark, source_dir))


def run_profit_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    return profit_sensitivity(campaign_rows(spark, source_dir))


# ----------------------------------------------------------------------------- reference SQL

UPLOAD_CAMPAIGN_BALANCE_SQL = "WITH " + PARSED_CTE + """,
a AS (SELECT COUNT(*) FILTER (WHERE treatment = 1) AS nt, COUNT(*) FILTER (WHERE treatment = 0) AS nc,
        AVG(converted) FILTER (WHERE treatment = 1) AS pt, AVG(converted) FILTER (WHERE treatment = 0) AS pc FROM parsed)
SELECT nt, nc, CASE WHEN nt > 0 AND nc > 0 THEN pt END AS pt, CASE WHEN nt > 0 AND nc > 0 THEN pc END AS pc,
  CASE WHEN nt > 0 AND nc > 0 THEN pt - pc END AS raw,
  CASE WHEN nt > 0 AND nc > 0 THEN pt - pc - 1.96 * sqrt(pt * (1 - pt) / nt + pc * (1 - pc) / nc) END AS lower,
  CASE WHEN nt > 0 AND nc > 0 THEN pt - pc + 1.96 * sqrt(pt * (1 - pt) / nt + pc * (1 - pc) / nc) END AS upper
FROM a"""


def _curve_sql(score: str, value: str, source: str = "parsed") -> str:
    return f"""(SELECT x, {value} AS v, x - LAG(x, 1, 0) OVER (ORDER BY s DESC) AS dx,
       LAG({value}, 1, 0) OVER (ORDER BY s DESC) AS v0
     FROM (SELECT s, SUM(nt) OVER w + SUM(nc) OVER w AS x, SUM(nt) OVER w AS Nt, SUM(nc) OVER w AS Nc,
             SUM(yt) OVER w AS Yt, SUM(yc) OVER w AS Yc
           FROM (SELECT {score} AS s, SUM(treatment) AS nt, SUM(1 - treatment) AS nc, SUM(treatment * converted) AS yt,
                   SUM((1 - treatment) * converted) AS yc FROM {source} GROUP BY 1)
           WINDOW w AS (ORDER BY s DESC ROWS UNBOUNDED PRECEDING)))"""


QINI_V = "CASE WHEN Nc = 0 THEN Yt ELSE Yt - Yc * Nt / Nc END"
UPLIFT_V = ("((CASE WHEN Nt = 0 THEN 0.0 ELSE Yt / Nt END) - (CASE WHEN Nc = 0 THEN 0.0 ELSE Yc / Nc END)) * (Nt + Nc)")


def _auc_sql(value: str, perfect_score: str, name: str, extra_cte: str = "", source: str = "parsed") -> str:
    model = _curve_sql("uplift", value, source)
    perfect = _curve_sql(perfect_score, value, source)
    return ("WITH " + PARSED_CTE + extra_cte + f""",
m AS {model}, pf AS {perfect},
am AS (SELECT SUM(dx * (v + v0) / 2) AS area, arg_max(x * v / 2, x) AS random_area, MAX(x) AS n FROM m),
ap AS (SELECT SUM(dx * (v + v0) / 2) AS perfect_area FROM pf)
SELECT CAST(n AS BIGINT) AS n, area, random_area, perfect_area,
  CASE WHEN perfect_area - random_area = 0 THEN 0.0 ELSE (area - random_area) / (perfect_area - random_area) END AS {name}
FROM am, ap""")


QINI_AUC_SQL = _auc_sql(QINI_V, "converted * (2 * treatment - 1)", "qini_auc")

UPLIFT_AUC_SQL = _auc_sql(
    UPLIFT_V,
    "CASE WHEN cr > tn THEN (CASE WHEN converted = treatment THEN 2 ELSE 0 END) + converted "
    "ELSE (CASE WHEN converted = treatment THEN 2 ELSE 0 END) + treatment END",
    "uplift_auc",
    extra_cte=""",
cnt AS (SELECT COUNT(*) FILTER (WHERE treatment = 0 AND converted = 1) AS cr,
          COUNT(*) FILTER (WHERE treatment = 1 AND converted = 0) AS tn FROM parsed),
pj AS (SELECT parsed.*, cr, tn FROM parsed, cnt)""", source="pj")

_ORDER = "customer_ref DESC, treatment DESC, converted DESC, value DESC"


def _topk_sql(score: str, ks: Sequence[float], extra: str = "") -> str:
    kvals = ", ".join(f"({k})" for k in ks)
    return f"""r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY {score} DESC, {_ORDER}) AS rk, COUNT(*) OVER () AS n FROM parsed),
kg AS (SELECT * FROM (VALUES {kvals}) t(k)),
top AS (SELECT k, GREATEST(1, CAST(floor(n * k) AS BIGINT)) AS m, r.* FROM r, kg WHERE rk <= GREATEST(1, floor(n * k))),
st AS (SELECT k, CAST(MAX(m) AS BIGINT) AS size, SUM(treatment) AS n_treated, SUM(1 - treatment) AS n_control,
         SUM(treatment * converted) AS yt, SUM((1 - treatment) * converted) AS yc,
         SUM(treatment * converted * value) AS vt, SUM((1 - treatment) * converted * value) AS vc FROM top GROUP BY k){extra}"""


UPLIFT_AT_K_SQL = "WITH " + PARSED_CTE + ", " + _topk_sql("uplift", [0.1, 0.2, 0.3]) + """
SELECT k, size, CAST(n_treated AS BIGINT) AS n_treated, CAST(n_control AS BIGINT) AS n_control,
  (CASE WHEN n_treated = 0 THEN 0.0 ELSE yt / n_treated END) - (CASE WHEN n_control = 0 THEN 0.0 ELSE yc / n_control END) AS uplift_at_k
FROM st"""

_INCR = """CASE WHEN n_treated = 0 OR n_control = 0 THEN 0.0 ELSE (yt / n_treated - yc / n_control) * size END AS incr_conversions,
  CASE WHEN n_treated = 0 OR n_control = 0 THEN 0.0 ELSE (vt / n_treated - vc / n_control) * size END AS incr_revenue"""

INCREMENTAL_AT_K_SQL = "WITH " + PARSED_CTE + ", " + _topk_sql("uplift", [0.1, 0.2, 0.3]) + f"""
SELECT k, size, {_INCR} FROM st"""


def _policy_sql(ks: Sequence[float]) -> str:
    parts = []
    for name, expr in [("value", "value"), ("uplift", "uplift"), ("value_adjusted", "uplift * value")]:
        parts.append("SELECT '" + name + "' AS policy, * FROM (WITH " + _topk_sql(expr, ks)
                     + f" SELECT k, size, {_INCR} FROM st)")
    return "\nUNION ALL ".join(parts)


POLICY_COMPARISON_SQL = "WITH " + PARSED_CTE + ", pol AS (" + _policy_sql(POLICY_KS) + """)
SELECT policy, k, size, incr_conversions, incr_revenue, incr_revenue - 100.0 * size AS profit FROM pol"""

PROFIT_SENSITIVITY_SQL = "WITH " + PARSED_CTE + ", pol AS (" + _policy_sql([0.1]) + """),
grid AS (SELECT c AS cost, m AS margin FROM (VALUES (50.0), (100.0), (200.0)) a(c), (VALUES (0.1), (0.2), (0.3)) b(m)),
cells AS (SELECT cost, margin, policy, incr_revenue * margin - cost * size AS profit FROM grid, pol),
wide AS (SELECT cost, margin, MAX(profit) FILTER (WHERE policy = 'uplift') AS profit_uplift,
           MAX(profit) FILTER (WHERE policy = 'value') AS profit_value,
           MAX(profit) FILTER (WHERE policy = 'value_adjusted') AS profit_value_adjusted,
           arg_min(policy, (-profit, policy)) AS winner FROM cells GROUP BY 1, 2)
SELECT CAST(cost AS DOUBLE) AS cost, CAST(margin AS DOUBLE) AS margin, profit_value, profit_uplift, profit_value_adjusted, winner,
  CAST(SUM(CASE WHEN winner = 'value' THEN 1 ELSE 0 END) OVER () AS INTEGER) AS wins_value,
  CAST(SUM(CASE WHEN winner = 'uplift' THEN 1 ELSE 0 END) OVER () AS INTEGER) AS wins_uplift,
  CAST(SUM(CASE WHEN winner = 'value_adjusted' THEN 1 ELSE 0 END) OVER () AS INTEGER) AS wins_value_adjusted
FROM wide"""

POLICY_OVERLAP_SQL = "WITH " + PARSED_CTE + """,
pol AS (SELECT 'value' AS policy, value AS s, * FROM parsed UNION ALL SELECT 'uplift', uplift, * FROM parsed
        UNION ALL SELECT 'value_adjusted', uplift * value, * FROM parsed),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY policy ORDER BY s DESC, """ + _ORDER + """) AS rk,
        COUNT(*) OVER (PARTITION BY policy) AS n FROM pol),
kg AS (SELECT * FROM (VALUES (0.1), (0.2)) t(k)),
top AS (SELECT policy, k, customer_ref, treatment, converted, value, uplift, COUNT(*) AS c, MAX(GREATEST(1, floor(n * k))) AS m
        FROM r, kg WHERE rk <= GREATEST(1, floor(n * k)) GROUP BY ALL),
pairs AS (SELECT a.policy AS policy_a, b.policy AS policy_b, k FROM (SELECT DISTINCT policy FROM pol) a, (SELECT DISTINCT policy FROM pol) b, kg
          WHERE a.policy < b.policy),
sh AS (SELECT a.policy AS policy_a, b.policy AS policy_b, a.k, SUM(LEAST(a.c, b.c)) AS shared FROM top a JOIN top b
         ON a.k = b.k AND a.customer_ref IS NOT DISTINCT FROM b.customer_ref AND a.treatment = b.treatment AND a.converted = b.converted
         AND a.value = b.value AND a.uplift IS NOT DISTINCT FROM b.uplift AND a.policy < b.policy GROUP BY 1, 2, 3),
sz AS (SELECT k, MAX(m) AS m FROM top GROUP BY 1)
SELECT policy_a, policy_b, CAST(k AS DOUBLE) AS k, COALESCE(shared, 0) / m AS overlap
FROM pairs LEFT JOIN sh USING (policy_a, policy_b, k) JOIN sz USING (k)"""
