"""Homomorphic multiset fingerprints of documents.

A paragraph (a line) is a bag of features: its hash, and the hash of each pair of
neighbouring words, line start and end included. Every feature hashes to a wide vector
of lanes holding 0 or 1. A document's fingerprint is the sum of its paragraphs' vectors,
each lane modulo 2^16, with the number of features as one more lane. Hence

* paragraph order doesn't matter, and equal texts have equal fingerprints;
* adding or deleting a paragraph adds or subtracts that paragraph's fingerprint
  (``combine``), without the rest of the text;
* lanes read as +1/-1 are a random projection: the squared distance of two fingerprints
  estimates how many features differ, which gives a likeness from 0 to 1.

Everything is built-in functions in one shuffle of the texts. Two lanes share a long,
31 bits apart, so sums can't run over within one text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.session import store
from custlens.sources.tables import read_table

HALF = 31
PAIR_MASK = 1 | 1 << HALF
LANES = 2 * HALF
LANE_BITS = 16
# Documents that stand together in one sorted run.
RUN_ROWS = 1024
# Quantiles of the ids between which runs are cut evenly.
KNOTS = 32


def features(text: Column) -> Column:
    """Hashes of a text's paragraphs and of the neighbouring words in each of them."""
    lines = F.split(text, "\n", -1)
    words = F.split(F.concat(F.lit("\n "), F.replace(text, F.lit("\n"), F.lit(" \n ")), F.lit(" \n")), " ", -1)
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b))
    return F.concat(F.transform(lines, lambda p: F.xxhash64(p)), pairs)


def lane_sums(feature: str) -> list[Column]:
    """Aggregates that add up the lanes of all features; two lanes in each long."""
    h = F.col(feature)
    return [F.sum(F.shiftrightunsigned(h, j).bitwiseAND(F.lit(PAIR_MASK))).alias(f"_s{j}") for j in range(HALF)]


def lanes() -> Column:
    """The fingerprint as an array: number of features, then the lanes, modulo 2^16."""
    low, high = F.lit((1 << HALF) - 1), HALF
    parts = [F.col("_n")]
    for j in range(HALF):
        parts += [F.col(f"_s{j}").bitwiseAND(low), F.shiftrightunsigned(f"_s{j}", high)]
    return F.array(*[p.bitwiseAND(F.lit((1 << LANE_BITS) - 1)).cast("int") for p in parts])


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """Fingerprint after inserting (``sign`` 1) or deleting (-1) the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x + sign * y, F.lit(1 << LANE_BITS)))


def to_text(fingerprint: Column) -> Column:
    """Hexadecimal digits of all lanes, four each."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), LANE_BITS // 4, "0")), "")


def _squares(v: Column, n: Column) -> Column:
    """Mean square of the lanes read as +1/-1 sums over ``n`` features, in [-2^15, 2^15)."""
    top = 1 << (LANE_BITS - 1)
    signed = lambda x: (F.pmod(2 * x - n + top, F.lit(2 * top)) - top).cast("double")
    return F.aggregate(F.slice(v, 2, LANES), F.lit(0.0), lambda s, x: s + signed(x) * signed(x)) / LANES


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of features that two fingerprints have in common, 0 to 1; 1 if equal."""
    apart = _squares(combine(a, b, -1), a[0] - b[0])
    size = _squares(a, a[0]) + _squares(b, b[0])
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(
        F.lit(1.0), F.coalesce(1 - F.try_divide(apart, size), F.lit(0.0)))))


def _runs(docs: DataFrame) -> DataFrame:
    """Add ``_run``: a number that falls as ``_key`` rises, for about ``RUN_ROWS`` documents each."""
    at = F.percentile_approx("_key", F.array(*[F.lit(i / KNOTS) for i in range(KNOTS + 1)]), F.lit(1000))
    n, knots = docs.agg(F.count(F.lit(1)), at).first()
    knots = sorted(set(knots or [0]))
    per = max(1, -(-n // (RUN_ROWS * max(1, len(knots) - 1))))
    run = F.lit(0)
    for i, (lo, hi) in enumerate(zip(knots, knots[1:])):
        run = F.when(F.col("_key") > lo, i * per + F.least(
            F.lit(per - 1), F.floor((F.col("_key") - lo - 1) / F.lit(float(hi - lo)) * per))).otherwise(run)
    return docs.withColumn("_run", (-run).cast("long"))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint each document and an edited version of it.

    In the edited text, the last half of the characters is replaced by the first as many
    of the next document (by falling id; after the last comes the first). Returns
    ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint`` (lane arrays),
    ``near_edited`` and ``near_next``. A null text counts as empty; null ids come last;
    rows with equal ids are ordered by text and stay apart; other columns are ignored.
    """
    base = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    least = base.agg(F.min("doc_id")).first()[0] or 0
    base = _runs(base.withColumn("_key", F.coalesce("doc_id", F.lit(least - 1)).cast("long")))

    # the first document of the next run: one per run, found by id before its text is read
    tops = base.groupBy("_run").agg(F.max("_key").alias("_key"))
    order = Window.partitionBy().orderBy("_run")
    tops = store(tops.withColumn("_before", F.coalesce(F.lag("_run").over(order), F.max("_run").over(Window.partitionBy()))),
                 "fingerprint-runs")
    heads = (base.drop("_run").join(tops, "_key").groupBy(F.col("_before").alias("_run"))
             .agg(F.min("_text").alias("_head")))

    run = Window.partitionBy("_run").orderBy(F.col("_key").desc(), "_text")
    d = (base.withColumn("_no", F.row_number().over(run)).withColumn("_next", F.lead("_text").over(run))
         .join(heads, "_run").withColumn("_last", F.col("_next").isNull())
         .withColumn("_next", F.coalesce("_next", "_head"))
         .withColumn("n_chars", F.length("_text").cast("long")).withColumn("_cut", F.floor(F.col("n_chars") / 2).cast("int")))
    edited = F.concat(F.substring(F.col("_text"), F.lit(1), F.col("n_chars").cast("int") - F.col("_cut")),
                      F.substring(F.col("_next"), F.lit(1), F.col("_cut")))
    d = d.withColumn("_edited", edited)
    # the next document's own fingerprint stands in the next row, but for the last row of a run
    texts = F.array(F.struct(F.lit(0).alias("of"), F.col("_text").alias("text")),
                    F.struct(F.lit(1).alias("of"), F.col("_edited").alias("text")),
                    F.struct(F.lit(2).alias("of"), F.when(F.col("_last"), F.col("_next")).alias("text")))
    key = ["_run", "_no", "doc_id", "n_chars", "edited_sha256"]
    d = (d.select(*key[:4], F.sha2("_edited", 256).alias("edited_sha256"), F.explode(texts).alias("_t"))
         .where("_t.text IS NOT NULL").select(*key, "_t.of", F.explode(features(F.col("_t.text"))).alias("_f"))
         .groupBy(*key, "of").agg(F.count(F.lit(1)).alias("_n"), *lane_sums("_f")).withColumn("_v", lanes()))
    of = lambda k, name: F.max(F.when(F.col("of") == k, F.col("_v"))).alias(name)
    d = d.groupBy(*key).agg(of(0, "fingerprint"), of(1, "edited_fingerprint"), of(2, "_after"))
    after = F.coalesce("_after", F.lead("fingerprint").over(Window.partitionBy("_run").orderBy("_no")))
    return d.withColumn("_after", after).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("_after")).alias("near_next"))


def run_edit_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and its half-replaced version, with their likeness."""
    d = fingerprint_edits(read_table(spark, source_dir, "documents"))
    return d.withColumns({c: to_text(F.col(c)) for c in ("fingerprint", "edited_fingerprint")})
