"""Passages that repeat across documents, found by MinHash over paragraphs.

Lines are cut into paragraphs of one sentence, so a passage copied into the middle of
another text falls into the same paragraphs there. Each
paragraph's word shingles give a MinHash signature in bands; the bands are few and short
enough to find nearly every pair of the wanted similarity. Equal paragraphs are merged
first. Of the others, all that share a band are compared by the exact Jaccard similarity
of their shingles. Similar paragraphs form components; in each, the first occurrence
stays and the others are marked for removal.

A short sentence says little by itself, so it is compared together with the words before it
and repeats where all of them do.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custlens.llm.components import connected_components
from custlens.session import store
from custlens.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
# At similarity 0.8, 7 bands of 3 miss 1 pair in 150; at 0.3, they pair 1 in 6.
BANDS, ROWS = 7, 3
# Shorter paragraphs are filled up to this length with the words before them, and must be equal to repeat.
LEAST_WORDS = 8
# Paragraphs whose text a task remembers to have kept.
REMEMBERED = 1_000_000
# Paragraphs of one band's bucket that are compared with each other in one go; larger buckets are
# cut into blocks, and every two blocks meet.
BLOCK_ROWS = 2000
# Repeated paragraphs count where they and their neighbours, at most GAP characters apart,
# have this many words; shorter passages repeat by chance or by custom.
PASSAGE_WORDS = 20
GAP = 120
SENTENCE = re.compile(r"[^\n]*?(?:[.!?](?=\s)|[\u3002\uff01\uff1f\uff61])|[^\n]+")
# Thai, Lao, Burmese, Khmer, Japanese and Chinese have no blanks between words: each character counts as one.
UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\s{UNSPACED}]+|[{UNSPACED}]")


def paragraphs(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each paragraph: a sentence, or what a line holds without one's end."""
    return (m.span() for m in SENTENCE.finditer(text))


def band_keys(texts: list[str], seed: int = 1) -> np.ndarray:
    """Keys of each paragraph's bands, a row per text of at least ``SHINGLE`` words."""
    words = [WORD.findall(text) for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    h = np.fromiter((zlib.crc32(w.encode()) for own in words for w in own), np.uint64, sizes.sum())
    mixed = np.zeros(len(h), dtype=np.uint64)
    for i in range(SHINGLE):
        mixed[:len(h) - i] = (mixed[:len(h) - i] ^ h[i:]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    # the last words of a paragraph start no shingle
    own = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(h)) >= SHINGLE
    starts = np.cumsum(sizes - SHINGLE + 1) - (sizes - SHINGLE + 1)
    rng, keys = np.random.default_rng(seed), np.zeros((len(texts), BANDS), dtype=np.uint64)
    mixed = mixed[own]
    for band in range(BANDS):
        for _ in range(ROWS):
            a, b = rng.integers(1, 2 ** 63, 2, dtype=np.uint64) | np.uint64(1)
            keys[:, band] = (keys[:, band] ^ np.minimum.reduceat(mixed * a + b, starts)) * np.uint64(0xC2B2AE3D27D4EB4F)
        keys[:, band] ^= np.uint64(band)
    return keys.view(np.int64)


def shingles(text: str) -> set[tuple[str, ...]]:
    """Distinct word shingles of a paragraph."""
    words = WORD.findall(text)
    return set(zip(*(words[i:] for i in range(SHINGLE))))


def bucket_links(bucket: Iterable[tuple[int, str]]) -> Iterator[tuple[int, int]]:
    """Links that join the same groups as all pairs of similar paragraphs (hash and text) in a bucket."""
    groups: list[list[tuple[int, set]]] = []
    for key, text in bucket:
        own = shingles(text)
        n, joined, apart = len(own), [(key, own)], []
        for group in groups:
            for other, there in group:
                # sets whose sizes differ too much can't be similar
                if SIMILARITY * n <= len(there) and SIMILARITY * len(there) <= n:
                    both = len(own & there)
                    if both >= SIMILARITY * (n + len(there) - both):
                        yield other, key
                        joined += group
                        break
            else:
                apart.append(group)
        groups = [joined, *apart]


def shared_bands(units: DataFrame) -> DataFrame:
    """Bands that different paragraphs share: ``key, hash, _n``, with the number of paragraphs in the band's bucket.

    All keys move once; those of a single paragraph, which is nearly all, go no further.
    """

    def bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"key": band_keys(list(batch["text"])).ravel(), "hash": np.repeat(batch["hash"].to_numpy(), BANDS)})

    bucket = Window.partitionBy("key")
    several = F.min("hash").over(bucket) < F.max("hash").over(bucket)
    return (units.select("hash", "text").mapInPandas(bands, "key long, hash long").withColumn("_several", several).where("_several")
            .select("key", "hash").distinct().withColumn("_n", F.count(F.lit(1)).over(bucket)))


def similar_pairs(units: DataFrame) -> DataFrame:
    """Links ``a, b`` between the hashes of different paragraphs that connect all similar ones that share a band.

    ``units`` holds ``hash, text``; rows may repeat.
    """
    shared = store(shared_bands(units), "bands")
    texts = units.join(shared.select("hash").distinct(), "hash", "left_semi").select("hash", "text").dropDuplicates(["hash"])
    own, blocks = F.pmod(F.xxhash64("hash"), F.col("_blocks")), F.sequence(F.lit(0), F.col("_blocks") - 1)
    meetings = F.when(F.col("_blocks") == 1, F.array(F.lit(0))).otherwise(F.transform(
        F.filter(blocks, lambda b: b != F.col("_own")),
        lambda b: F.least(b, "_own") * F.col("_blocks") + F.greatest(b, "_own")))
    dealt = (shared.withColumn("_blocks", F.ceil(F.col("_n") / BLOCK_ROWS)).withColumn("_own", own)
             .select("hash", "key", F.explode(meetings).alias("meeting")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in zip(batch["key"], batch["meeting"], batch["hash"], batch["text"]))
        links = []
        for _, bucket in groupby(rows, key=lambda row: row[:2]):
            links += bucket_links(row[2:] for row in bucket)
            if len(links) > 10_000:
                yield pd.DataFrame(links, columns=["a", "b"])
                links = []
        yield pd.DataFrame(links, columns=["a", "b"]).astype("int64")

    return (dealt.join(texts, "hash").repartition("key", "meeting").sortWithinPartitions("key", "meeting")
            .select("key", "meeting", "hash", "text").mapInPandas(compare, "a long, b long"))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every paragraph that has an equal or similar one elsewhere.

    Returns ``doc_id, start, end, passage_id, first_doc_id, removed``: positions in characters,
    the component, the document whose occurrence stays, and whether this occurrence goes. Null
    texts and those under ``PASSAGE_WORDS`` words have no passages; rows with null or repeated ids count as
    documents of their own, those without an id after all others; other columns are ignored.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            rows = []
            for at, text in enumerate(batch["text"]):
                before = []
                for start, end in paragraphs(text):
                    part = text[start:end].strip()
                    words = WORD.findall(part)
                    if not words:
                        continue
                    short = len(words) < LEAST_WORDS
                    compared = (before + words)[-LEAST_WORDS:] if short else words
                    key = xxhash.xxh64_intdigest(" ".join(compared).encode()) - (1 << 63)
                    # a task keeps the text of equal paragraphs once, as far as it remembers them
                    rows.append((at, start, end, len(words), key, None if short or key in seen else part))
                    seen.add(key)
                    before = compared[-LEAST_WORDS:]
                if len(seen) > REMEMBERED:
                    seen.clear()
            found = pd.DataFrame(rows, columns=["at", "start", "end", "words", "hash", "text"])
            at = found.pop("at").to_numpy(dtype=np.int64)
            yield pd.concat([found, batch[["doc_id", "no_id", "row"]].iloc[at].reset_index(drop=True)], axis=1)

    kind = docs.schema[id_col].dataType.simpleString()
    # ids can be missing or repeated, so rows get a key of their own
    docs = docs.where(F.col(text_col).isNotNull()).select(
        F.coalesce(F.col(id_col), F.lit("0").cast(kind)).alias("doc_id"), F.col(id_col).isNull().alias("no_id"),
        F.monotonically_increasing_id().alias("row"), F.col(text_col).alias("text"))
    found = store(docs.mapInPandas(
        cut, f"start int, end int, words int, hash long, text string, doc_id {kind}, no_id boolean, row long"), "paragraphs")
    groups = connected_components(similar_pairs(found.where("text IS NOT NULL")))
    counts = found.groupBy("hash").agg(F.count(F.lit(1)).alias("_n"))
    repeated = (counts.join(groups.withColumnRenamed("node", "hash"), "hash", "left")
                .where("_n > 1 OR component IS NOT NULL").select("hash", F.coalesce("component", "hash").alias("passage_id")))
    in_doc = Window.partitionBy("row").orderBy("start", "passage_id")
    new_run = (F.col("start") > F.lag("end").over(in_doc) + GAP).cast("int")
    places = (found.drop("text").join(repeated, "hash").drop("hash")
              .withColumn("_new", F.coalesce(new_run, F.lit(0))).withColumn("_run", F.sum("_new").over(in_doc))
              .withColumn("_words", F.sum("words").over(Window.partitionBy("row", "_run"))).where(F.col("_words") >= PASSAGE_WORDS))
    places = store(places.select("no_id", "doc_id", "row", "start", "end", "passage_id"), "passages")
    order = F.struct("no_id", "doc_id", "row", "start")
    first = places.groupBy("passage_id").agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    named = lambda no_id, doc_id: F.when(~F.col(no_id), F.col(doc_id))
    return places.join(first, "passage_id").select(
        named("no_id", "doc_id").alias("doc_id"), "start", "end", "passage_id",
        named("_first.no_id", "_first.doc_id").alias("first_doc_id"), (order != F.col("_first")).alias("removed"))


def run_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages that repeat across or within the documents, and which occurrences to remove."""
    return repeated_passages(read_table(spark, source_dir, "documents"))
