"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A 64-bit fingerprint has a bit set where over half of the text's shingle hashes have it.
Fingerprints within ``distance`` bits are linked; links chain into components.

Finding the links exactly: of two fingerprints at most ``d`` bits apart, one half of 32 bits
differs by at most ``d // 2``. Each half gets its own vantage-point tree: a node splits the
halves by their Hamming distance to a vantage point, at the median. By the triangle
inequality, partners of a half at distance x from the vantage point lie at x - r to x + r, so
only halves that near the boundary visit both sides. The small radius r = d // 2 keeps those
few. The upper levels of a tree, fitted on a bounded sample, cut the fingerprints into
shards; within a shard, the tree goes on until its leaves are small enough to compare all.

Only distinct fingerprints are compared, and a leaf returns links that connect its groups
instead of all pairs, so thousands of copies cost no more than a few rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm.components import connected_components, local_components
from custlens.llm.samples import sample_rows
from custlens.session import store
from custlens.sources.tables import read_table

SHINGLE = 3
DISTANCE = 3
SEED = 42
# Fingerprints per shard, and sampled halves per shard to fit the tree's upper levels. With this many
# shards at most, the sample and the tree stay below 10 MB; larger tables have larger shards.
SHARD_ROWS = 20_000
SAMPLES = 64
MOST_SHARDS = 16_384
# Halves in a leaf of a shard's own tree.
LEAF_ROWS = 512
WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Shingles whose bits are added up at once.
BLOCK = 1 << 16


def simhash(text: str | None, shingle: int = SHINGLE, seed: int = SEED) -> int:
    """64-bit SimHash of a whole text, as a signed integer; 0 without words."""
    words = WORD.findall((text or "").translate(UPPER))
    if not words:
        return 0
    if len(words) > shingle:
        parts = map(" ".join, zip(*(words[i:] for i in range(shingle))))
        n = len(words) - shingle + 1
    else:
        parts, n = [" ".join(words)], 1
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(p.encode(), seed) for p in parts), dtype="<u8", count=n)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, n, BLOCK):
        ones += np.unpackbits(hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def _split(halves: np.ndarray, rng: np.random.Generator) -> tuple[int, int] | None:
    """A vantage point and the distance at which it cuts ``halves`` most evenly; None if they are all equal."""
    best = None
    for point in rng.choice(halves, 4):
        d = np.bitwise_count(halves ^ point)
        cut = int(np.median(d))
        for c in (cut - 1, cut):
            inner = int((d <= c).sum())
            if 0 < inner < len(d) and (best is None or abs(2 * inner - len(d)) < best[0]):
                best = abs(2 * inner - len(d)), int(point), c
    return best and best[1:]


def grow_tree(sample: np.ndarray, leaves: int, seed: int) -> list[tuple[int, int, int, int]]:
    """Upper levels of a tree: (vantage point, cut, inner child, outer child); a negative child is shard -child - 1."""
    rng, nodes, shards = np.random.default_rng(seed), [], 0

    def grow(part: np.ndarray, n: int) -> int:
        nonlocal shards
        cut = _split(part, rng) if n > 1 and len(part) > 1 else None
        if cut is None:
            shards += 1
            return -shards
        at = len(nodes)
        nodes.append(None)
        near = np.bitwise_count(part ^ np.uint32(cut[0])) <= cut[1]
        nodes[at] = (*cut, grow(part[near], (n + 1) // 2), grow(part[~near], n // 2))
        return at

    grow(sample, leaves)
    return nodes


def visits(nodes: list, halves: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each shard: the positions of the halves that come there, and whether it is their own shard.

    Near a cut, halves of the outer side also visit the inner one. That is enough for two near halves
    on different sides to meet.
    """
    todo = [(0 if nodes else -1, np.arange(len(halves)), np.ones(len(halves), dtype=bool))]
    while todo:
        at, rows, home = todo.pop()
        if not len(rows):
            continue
        if at < 0:
            yield -at - 1, rows, home
            continue
        point, cut, inner, outer = nodes[at]
        d = np.bitwise_count(halves[rows] ^ np.uint32(point)).astype(np.int16)
        for child, comes, lives in ((inner, d - radius <= cut, d <= cut), (outer, d > cut, d > cut)):
            todo.append((child, rows[comes], (home & lives)[comes]))


def leaf_links(prints: np.ndarray, shift: int, distance: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among a shard's fingerprints that join the same groups as all its pairs within ``distance``."""
    halves = (prints >> np.uint64(shift)).astype(np.uint32)
    radius, rng = distance // 2, np.random.default_rng(seed)
    label, todo = np.arange(len(prints)), [np.arange(len(prints))]
    a, b = [], []
    while todo:
        rows = todo.pop()
        cut = _split(halves[rows], rng) if len(rows) > LEAF_ROWS else None
        if cut is not None:
            d = np.bitwise_count(halves[rows] ^ np.uint32(cut[0])).astype(np.int16)
            parts = rows[d - radius <= cut[1]], rows[d > cut[1]]
            if max(map(len, parts)) < 0.9 * len(rows):
                todo += parts
                continue
        for i in range(0, len(rows), LEAF_ROWS):
            block = prints[rows[i:i + LEAF_ROWS]]
            for j in range(i, len(rows), LEAF_ROWS):
                x, y = np.nonzero(np.bitwise_count(block[:, None] ^ prints[rows[j:j + LEAF_ROWS]][None, :]) <= distance)
                x, y = rows[x + i], rows[y + j]
                new = label[x] != label[y]
                if new.any():
                    label = local_components(len(label), label[x[new]], label[y[new]])[label]
    linked = label != np.arange(len(prints))
    a, b = np.flatnonzero(linked), label[linked]
    return a, b


def fingerprint_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``fingerprint``, long) that connect all near ones."""
    spark, n = prints.sparkSession, prints.count()
    shards = max(1, -(-n // SHARD_ROWS))
    # keep tasks busy on small tables as well
    shards = min(max(shards, min(16, -(-n // 1000))), MOST_SHARDS)
    sample = sample_rows(prints.select("fingerprint"), SAMPLES * shards)["fingerprint"].to_numpy(dtype=np.int64).view(np.uint64)
    trees = spark.sparkContext.broadcast([
        grow_tree((sample >> np.uint64(s)).astype(np.uint32), shards, s) for s in (0, 32)])

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy()
            for half, nodes in enumerate(trees.value):
                halves = (own.view(np.uint64) >> np.uint64(32 * half)).astype(np.uint32)
                for shard, rows, _ in visits(nodes, halves, distance // 2):
                    yield pd.DataFrame({"half": half, "shard": shard, "fingerprint": own[rows]})

    def link(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = np.sort(rows["fingerprint"].to_numpy())
        a, b = leaf_links(own.view(np.uint64), 32 * int(key[0]), distance, int(key[1]))
        return pd.DataFrame({"a": own[a], "b": own[b]})

    return (prints.mapInPandas(deal, "half int, shard int, fingerprint long")
            .groupBy("half", "shard").applyInPandas(link, "a long, b long"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE,
                    distance: int = DISTANCE) -> DataFrame:
    """Each document's fingerprint and component: ``doc_id, fingerprint, component_id``.

    ``component_id`` is the smallest id reachable over fingerprints that differ by at most
    ``distance`` bits. Texts that are null or without words have fingerprint 0 and are linked
    like any other; rows with a null id keep it and don't name a component; repeated rows
    stay; other columns are ignored.
    """
    @F.pandas_udf("long")
    def prints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([simhash(t, shingle) for t in batch], dtype="int64")

    rows = store(docs.select(F.col(id_col).alias("doc_id"), prints(F.col(text_col)).alias("fingerprint")), "simhash")
    distinct = store(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("_first")), "fingerprints")
    groups = connected_components(fingerprint_links(distinct.select("fingerprint"), distance))
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    least = named.groupBy("component").agg(F.min("_first").alias("component_id"))
    named = store(named.join(least, "component").select("fingerprint", "component_id"), "simhash-groups")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents without near-duplicates: of each component, one row with the smallest id stays.

    Repeated rows are near-duplicates like any other. A row without id stays where its component has no id.
    """
    # ids can be missing or repeated, so rows get a key of their own
    rows = store(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    order = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col("_row").alias("row"))
    groups = near_duplicates(rows.withColumn("_order", order), "_order", **options)
    kept = groups.where("doc_id.row = component_id.row").select(F.col("doc_id.row").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def run_simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, source_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
