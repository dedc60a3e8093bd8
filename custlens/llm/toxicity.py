"""Toxicity scores by compression distance.

Two zstandard dictionaries are trained from labelled texts. Both hold the most frequent
words of ordinary text; the toxic one also holds the word stems typical of toxic text,
where the ordinary one has filler of the same length. Each text is cut into short
overlapping windows that are compressed with both; a window that gets shorter with the
toxic dictionary holds something typical of toxic text. Differences up to a threshold are
noise. The sum of the others is the text's evidence, which a rising curve, calibrated on
labelled texts, turns into a probability.

The layout keeps the two lengths comparable: equal distances to the shared words, words
that begin with their space but don't end in one (so that no match takes the space in
front of a stem), and a tail known to both dictionaries after each window, because zstandard
stores a block as it is unless compression pays.

Stems are counted once a text and by distinct contexts (the word before), so neither one
long text nor one with thousands of copies decides what is typical.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm.samples import sample_rows
from custlens.sources.tables import read_table

# Labelled texts that the dictionaries and the curve are fitted on, at most.
TRAINING_ROWS = 6000
WINDOW, OVERLAP = 32, 12
TAIL = b" " + b"-=+*" * 10
COMMON_WORDS = 300
# A stem is typical of a class if it is this many times as frequent there.
LEAST_LIFT = 40
MOST_THRESHOLD = 6
# With its space, a stem this long is a match that stands out, and no longer than needed.
STEM = 5
WORD = re.compile(r"[^\W\d_]+")
SPACE = re.compile(r"\s+")


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries, the noise threshold of a window, and the curve from evidence to probability."""

    toxic: bytes
    ordinary: bytes
    threshold: int
    evidence: tuple[float, ...]
    probability: tuple[float, ...]

    def score(self, text: str | None) -> float:
        found = window_gains(text or "", self.toxic, self.ordinary) - self.threshold
        return float(np.interp(found[found > 0].sum(), self.evidence, self.probability))


@lru_cache(maxsize=4)
def _compressor(words: bytes) -> zstandard.ZstdCompressor:
    small = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0,
        strategy=zstandard.STRATEGY_GREEDY, min_match=5, window_log=12, hash_log=12, chain_log=12, search_log=4)
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=small)


def one_byte_each(text: str) -> bytes:
    """The text with one byte per character, so that a match is equally long in every script."""
    return text.encode("utf-16-le", "surrogatepass")[::2]


def window_gains(text: str, toxic: bytes, ordinary: bytes) -> np.ndarray:
    """Per window of the whole text: bytes that the toxic dictionary saves over the ordinary one."""
    data = one_byte_each(SPACE.sub(" ", f" {text} ".lower()))
    short, plain = _compressor(toxic).compress, _compressor(ordinary).compress
    step = WINDOW - OVERLAP
    windows = [data[i:i + WINDOW] + TAIL for i in range(0, max(1, len(data) - OVERLAP), step)]
    return np.array([len(plain(w)) - len(short(w)) for w in windows])


def typical_stems(toxic: Iterable[str], ordinary: Iterable[str]) -> list[str]:
    """Beginnings of words, 4 or 5 letters long, that are significantly more frequent in toxic text, the most typical first."""
    counts, totals = [], []
    for texts in (toxic, ordinary):
        seen: set[int] = set()
        words: Counter[str] = Counter()
        for text in texts:
            before, own = "", set()
            for word in WORD.findall(text.lower()):
                context = hash((before, word))
                if context not in seen and word[:STEM] not in own:
                    words[word[:12]] += 1
                seen.add(context)
                own.add(word[:STEM])
                before = word
        stems: Counter[str] = Counter()
        for word, n in words.items():
            for k in range(4, min(len(word), STEM) + 1):
                stems[word[:k]] += n
        counts.append(stems)
        totals.append(max(1, sum(words.values())))
    rare = totals[0] / sum(totals)
    found = []
    for stem, a in counts[0].items():
        b = counts[1][stem]
        if a / totals[0] > LEAST_LIFT * b / totals[1]:
            # log-likelihood ratio of the stem's share in toxic text
            ratio = 2 * (a * math.log(a / ((a + b) * rare)) + (b * math.log(b / ((a + b) * (1 - rare))) if b else 0))
            found.append((ratio, -abs(len(stem) - STEM), stem))
    significant = 2 * math.log(len(counts[0]) + len(counts[1]) + 1) + 4
    kept: list[str] = []
    for ratio, _, stem in sorted(found, reverse=True):
        if ratio > significant and not any(stem.startswith(k) or k.startswith(stem) for k in kept):
            kept.append(stem)
    return kept


def rising_curve(evidence: np.ndarray, labels: np.ndarray) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Share of label 1 by evidence, made non-decreasing by pooling neighbours; each level counts one of both more."""
    levels, at = np.unique(evidence, return_inverse=True)
    ones, all_ = np.bincount(at, labels), np.bincount(at)
    pools: list[list[float]] = []
    for x, a, n in zip(levels, ones, all_):
        pools.append([x, x, a, n])
        while len(pools) > 1 and pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]:
            _, last, a, n = pools.pop()
            pools[-1] = [pools[-1][0], last, pools[-1][2] + a, pools[-1][3] + n]
    xs, ps = [], []
    for first, last, a, n in pools:
        for x in sorted({first, last}):
            xs.append(float(x))
            ps.append(float((a + 0.5) / (n + 1)))
    return tuple(xs), tuple(float(p) for p in np.maximum.accumulate(ps))


def train_model(texts: list[str | None], labels: list[int]) -> ToxicityModel:
    """Fit the dictionaries on two thirds of the texts, threshold and curve on all.

    Without texts, or without any of one label, the score is the label's smoothed mean.
    """
    y = np.array(labels, dtype=float)
    texts = [t or "" for t in texts]
    fit = [i for i in range(len(texts)) if i % 3]
    toxic, ordinary = ([texts[i] for i in fit if labels[i] == k] for k in (1, 0))
    common = Counter(w for t in ordinary[:2000] for w in WORD.findall(t.lower())).most_common(COMMON_WORDS)
    entries = lambda words: one_byte_each("".join(f" {w}\0" for w in words[::-1]))
    base, stems = entries([w for w, _ in common]), entries(typical_stems(toxic, ordinary))
    content = base + stems + TAIL, base + b"\1" * len(stems) + TAIL
    gains = [window_gains(t, *content) for t in texts]
    best = None
    for threshold in range(MOST_THRESHOLD + 1):
        evidence = np.array([np.clip(g - threshold, 0, None).sum() for g in gains], dtype=float)
        if not len(evidence):
            evidence, y = np.zeros(1), np.full(1, 0.5)
        xs, ps = rising_curve(evidence, y)
        p = np.interp(evidence, xs, ps)
        loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
        if best is None or loss < best[0] - 1e-9:
            best = loss, threshold, xs, ps
    return ToxicityModel(*content, *best[1:])


def fit_on_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, id_col: str = "doc_id",
                  text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Train on a sample of at most ``rows`` labelled documents."""
    known = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label")))
    picked = docs.sparkSession.createDataFrame(sample_rows(known, rows), known.schema)
    data = sample_rows(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(picked), "_id"), rows)
    data = data.sort_values(["_id", "_label"])
    return train_model(list(data["_text"]), list(data["_label"]))


def score_texts(docs: DataFrame, model: ToxicityModel, text_col: str = "text", out: str = "score") -> DataFrame:
    """Add each whole text's toxicity from 0 to 1 as column ``out``. Null texts count as empty."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([model.score(t) for t in batch], dtype="float64")

    return docs.withColumn(out, score(F.col(text_col)))


def training_labels(labels: DataFrame) -> DataFrame:
    """The labels that training may see: four fifths, by a checksum of the id."""
    return labels.where(~held_out())


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose toxicity is below 0.5, columns unchanged."""
    scored = score_texts(docs, fit_on_labels(docs, training_labels(labels)), out="_toxicity")
    return scored.where("_toxicity < 0.5").drop("_toxicity")


def run_toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = read_table(spark, source_dir, "documents")
    model = fit_on_labels(docs, training_labels(read_table(spark, source_dir, "labels")))
    return score_texts(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
