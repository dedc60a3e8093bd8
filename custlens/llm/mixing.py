"""Mixing text sources to target weights by Sainte-Laguë apportionment.

The mix has as many words as the corpus. Each source gets a target from its weight, but
never more than ``max_repeats`` times its own size; what it can't take is shared among
the others by weight. The targets are then dealt out in blocks of equally many words:

1. Sources receive blocks by highest quotients ``target / (2 k + 1)``.
2. A source's documents lie in hash shards of bounded size; its blocks go to the shards
   by the same rule, with the shards' words as votes.
3. Within a shard, documents stand in a seeded random order on a ring of words. The
   shard's quota first goes round the ring in whole passes; the rest is a run of blocks
   from a seeded starting block.

Everything is a DataFrame plan. A source that holds most of the corpus is spread over
many shards, so no task sees more than one shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.session import store
from custlens.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Documents per shard, on average.
SHARD_ROWS = 2048
# The smallest source's target is cut into at least this many blocks, so that rounding
# to whole blocks moves no source by more than a fraction of a percent.
LEAST_BLOCKS = 512
MOST_BLOCK_WORDS = 1024


def word_count(text: str | Column) -> Column:
    """Words of a text: runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Add each source's ``target`` in words. ``sources``: one row each, ``_null``, ``_src``, ``source_size``.

    Weights repeat over the sources in code-point order, null last. Sources that would
    exceed their cap stop there; sorted by cap per weight they are a prefix, so one pass
    of running sums finds the level that the others share.
    """
    whole = Window.partitionBy()
    by_name = whole.orderBy("_null", "_src")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    s = (sources.withColumn("_no", F.row_number().over(by_name))
         .withColumn("_w", F.get(cycle, (F.col("_no") - 1) % len(weights)))
         .withColumn("_cap", F.lit(float(max_repeats)) * F.col("source_size"))
         .withColumn("_ratio", F.col("_cap") / F.col("_w")))
    up = whole.orderBy("_ratio", "_no")
    before = up.rowsBetween(Window.unboundedPreceding, -1)
    after = up.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    s = s.withColumn("_level", (F.sum("source_size").over(whole)
                                - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_w").over(after))
    level = F.min(F.when(F.col("_level") <= F.col("_ratio"), F.struct("_ratio", "_no", "_level"))).over(whole)
    return (s.withColumn("_share", level["_level"])
            .withColumn("target", F.coalesce(F.least("_cap", F.col("_share") * F.col("_w")), F.col("_cap")))
            .drop("_no", "_w", "_cap", "_ratio", "_level", "_share"))


def apportion(parties: DataFrame, votes: str, seats: Column, keys: Sequence[str], group: Sequence[str],
              out: str) -> DataFrame:
    """Sainte-Laguë: give ``seats`` (one number per group) to the parties with the highest quotients.

    All quotients above a threshold are counted by division. Two thresholds that bracket
    the right one leave about two quotients per party to rank, whatever the number of seats.
    """
    w = Window.partitionBy(*group)
    total, half = F.sum(votes).over(w), F.count(F.lit(1)).over(w) / 2
    p = (parties.withColumn("_seats", seats)
         .withColumn("_low", F.coalesce(F.try_divide(F.greatest(F.col("_seats") - half, F.lit(0.0)), total), F.lit(0.0)))
         .withColumn("_high", F.coalesce(F.try_divide(F.col("_seats") + half + 1, total), F.lit(0.0)))
         .withColumn("_sure", F.floor(F.col(votes) * F.col("_low") + 0.5))
         .withColumn("_most", F.floor(F.col(votes) * F.col("_high") + 0.5))
         .withColumn("_open", F.col("_seats") - F.sum("_sure").over(w)))
    ks = F.when(F.col("_most") > F.col("_sure"), F.sequence(F.col("_sure"), F.col("_most") - 1))
    rest = p.withColumn("_k", F.explode_outer(ks)).withColumn("_q", F.col(votes) / (2 * F.col("_k") + 1))
    rest = rest.withColumn("_place", F.row_number().over(w.orderBy(F.col("_q").desc_nulls_last(), *keys)))
    won = (F.col("_k").isNotNull() & (F.col("_place") <= F.col("_open"))).cast("long")
    kept = [c for c in parties.columns if c not in keys]
    return rest.groupBy(*keys).agg(*[F.first(c).alias(c) for c in kept],
                                   (F.first("_sure") + F.sum(won)).alias(out))


def _overlap(a: Column, b: Column, c: Column, d: Column) -> Column:
    return F.greatest(F.least(b, d) - F.greatest(a, c), F.lit(0))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3, seed: int = 11,
                row_col: str | None = None) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id, source, size, source_size, target, taken`` and how the words are made
    up: ``passes`` whole copies, then ``cut_size`` words from word ``cut_from`` on, then the
    first ``head_size`` words. A null text has size 0; null sources form one source; repeated
    rows count each; other columns are ignored, but ``row_col``, a key of the rows, is
    returned as well; an empty table gives no rows. The same rows give the same mix in any
    order and partitioning.
    """
    row = [] if row_col is None else [row_col]
    # rows without id are told apart by their text, or all would lie in one shard
    own = F.when(F.col(id_col).isNull(), F.xxhash64(F.col(text_col), F.lit(seed))).otherwise(F.xxhash64(F.col(id_col), F.lit(seed)))
    sized = store(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.col(source_col).isNull().alias("_null"), F.coalesce(source_col, F.lit("")).alias("_src"),
        word_count(text_col).alias("size"), own.alias("_h"), *row), "mix-sizes")

    sources = capped_targets(
        sized.groupBy("_null", "_src").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows")),
        weights, max_repeats)
    whole = Window.partitionBy()
    smallest = F.min(F.when(F.col("target") > 0, F.col("target"))).over(whole)
    sources = sources.withColumn("_block", F.coalesce(
        F.greatest(F.lit(1), F.least(F.lit(MOST_BLOCK_WORDS), F.floor(smallest / LEAST_BLOCKS))), F.lit(1)).cast("long"))
    sources = store(apportion(sources, "target", F.round(F.sum("source_size").over(whole) / F.col("_block")),
                              ["_null", "_src"], [], "_source_blocks"), "mix-sources")

    # the shard count of a source follows its rows, so shards have about the same size
    cells = (sized.join(sources, ["_null", "_src"])
             .withColumn("_shard", F.pmod(F.xxhash64("_h"), F.ceil(F.col("_rows") / SHARD_ROWS))))
    key = ["_null", "_src", "_shard"]
    shards = cells.groupBy(*key).agg(F.sum("size").alias("_words"), F.first("_source_blocks").alias("_source_blocks"))
    quotas = store(apportion(shards, "_words", F.col("_source_blocks"), key, ["_null", "_src"], "_blocks")
                   .select(*key, "_words", "_blocks"), "mix-quotas")

    ring = Window.partitionBy(*key).orderBy("_h", "doc_id", "size", *row).rowsBetween(Window.unboundedPreceding, 0)
    d = (cells.withColumn("_end", F.sum("size").over(ring)).join(quotas, key)
         .withColumn("_start", F.col("_end") - F.col("size"))
         .withColumn("_quota", F.least(F.col("_blocks") * F.col("_block"), F.col("_words") * max_repeats))
         .withColumn("passes", F.coalesce(F.try_divide(F.col("_quota"), F.col("_words")), F.lit(0)).cast("long"))
         .withColumn("_rest", F.col("_quota") - F.col("passes") * F.col("_words"))
         .withColumn("_from", F.col("_block") * F.pmod(F.xxhash64(*key, F.lit(seed)),
                                                       F.greatest(F.lit(1), F.floor(F.col("_words") / F.col("_block"))))))
    start, end, lo, hi = F.col("_start"), F.col("_end"), F.col("_from"), F.col("_from") + F.col("_rest")
    d = (d.withColumn("cut_size", _overlap(start, end, lo, hi))
         .withColumn("cut_from", F.greatest(lo - start, F.lit(0)))
         .withColumn("head_size", _overlap(start, end, lo - F.col("_words"), hi - F.col("_words"))))
    return d.select("doc_id", "source", "size", "source_size", "target",
                    (F.col("passes") * F.col("size") + F.col("cut_size") + F.col("head_size")).alias("taken"),
                    "passes", "cut_from", "cut_size", "head_size", *row)


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                    **options) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the input's columns.

    A document that the mix takes in part appears with just those words, spacing kept.
    Each row counts by itself, also with a repeated or missing id; documents without words aren't taken.
    """
    rows = store(docs.withColumn("_row", F.monotonically_increasing_id()), "mix-rows")
    mix = mix_sources(rows, id_col, text_col, source_col, row_col="_row", **options)
    one = lambda start, n: F.struct(start.cast("int").alias("start"), n.cast("int").alias("n"))
    copies = F.concat(F.array_repeat(one(F.lit(0), F.col("size")), F.col("passes").cast("int")),
                      F.array(one(F.col("cut_from"), F.col("cut_size")), one(F.lit(0), F.col("head_size"))))
    mix = mix.select("_row", F.col("size").alias("_size"), F.explode(copies).alias("_part")).where("_part.n > 0")
    pieces = F.regexp_extract_all(text_col, F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    part = F.when(F.col("_part.n") == F.col("_size"), F.col(text_col)).otherwise(
        F.array_join(F.slice(pieces, F.col("_part.start") + 1, F.col("_part.n")), ""))
    out = rows.join(mix, "_row").withColumn(text_col, part)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length(text_col).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def run_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 takes from every document."""
    return mix_sources(read_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")
