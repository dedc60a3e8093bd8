"""Personal data in texts: e-mail and IP addresses, payment cards and phone numbers.

Formats with a strict definition are found by patterns. A character tagger
(``char_tagger``), trained from labelled spans, adds what is written more freely, such as
phone numbers without a country code. It reads windows that overlap by half; each
character's tag comes from the window where it stands in the middle, and spans are then
put together over the whole text, across windows.

Every kind of personal data here holds a digit or an @. The tagger therefore only reads
the surroundings of those; a window far from any could add no span.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.llm import char_tagger
from custlens.llm.samples import sample_rows
from custlens.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[^0-9]")
ANCHOR = re.compile(r"[0-9@]")
# The tagger reads CELL characters at a time, with half as many on both sides.
CELL = 48
MARGIN = CELL // 2
TRAINING_WINDOWS = 1200
# Texts whose words surround the training examples, at most.
SAMPLE_TEXTS = 300
LEAST_LENGTH = 7

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    twice = "0246813579"
    return sum(int(d) if i % 2 == 0 else int(twice[int(d)]) for i, d in enumerate(reversed(digits))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind that don't overlap, ordered by kind and start; time is linear in the text."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            free = found.end()
            spans.append(("email", start, free))
        at = text.find("@", max(at + 1, free))
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.sub("", m[0])) <= 15]
    return spans


def example(kind: str, rng: random.Random, word: str) -> str:
    """An invented item of a kind, in one of its usual spellings."""
    n = lambda k: "".join(rng.choice("0123456789") for _ in range(k))
    if kind == "email":
        return f"{word.lower()}{rng.choice(['', '.' + n(2), '_' + n(1)])}@{rng.choice(['mail', 'host'])}{n(1)}.example.{rng.choice(['com', 'org'])}"
    if kind == "ip":
        return ".".join(str(rng.randrange(256)) for _ in range(4))
    if kind == "card":
        body = rng.choice("3456") + n(14)
        digits = next(body + d for d in "0123456789" if passes_luhn(body + d))
        return rng.choice(["", " ", "-"]).join(digits[i:i + 4] for i in range(0, 16, 4))
    return rng.choice([f"+{n(1)} ({n(3)}) {n(3)}-{n(4)}", f"({n(3)}) {n(3)}-{n(4)}", f"{n(3)}-{n(3)}-{n(4)}", f"+{n(2)} {n(3)} {n(7)}"])


def labelled_windows(texts: list[str], n: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Windows of text with labelled spans: half hold an item, the others only look-alikes such as versions and keys."""
    rng = random.Random(seed)
    words = [w for t in texts for w in t[:5000].split() if not ANCHOR.search(w)] or ["text"]
    width = CELL + 2 * MARGIN
    x, tags = np.zeros((n, width), np.int64), np.zeros((n, width), np.int64)
    for row in range(n):
        kind = row % (2 * len(KINDS))
        if kind < len(KINDS):
            item = example(KINDS[kind], rng, re.sub(r"[^A-Za-z]", "", rng.choice(words)) or "name")
        else:
            item = rng.choice([f"{rng.randrange(9)}.{rng.randrange(9)}", f'"{rng.randbytes(20).hex()}"', str(rng.randrange(3000)),
                               str(rng.randrange(10 ** 15, 10 ** 16)), f"{rng.randrange(99)}%", f"{rng.randrange(10 ** 6)}"])
            while kind == 5 and "\"" not in item and len(item) == 16 and passes_luhn(item):
                item = str(rng.randrange(10 ** 15, 10 ** 16))
        before = " ".join(rng.choices(words, k=14))[-rng.randrange(2, width - 8):] + rng.choice([" ", " ", "\n"])
        text = (before + item + rng.choice([" ", ". ", ", "]) + " ".join(rng.choices(words, k=14)))[:width]
        x[row, :len(text)] = char_tagger.encode(text)
        if kind < len(KINDS):
            end = min(len(before) + len(item), width)
            tags[row, len(before):end] = 2 * kind + 2
            tags[row, len(before):len(before) + 1] = 2 * kind + 1
    return x, tags


def train_tagger(texts: list[str]) -> dict[str, np.ndarray]:
    """A tagger for the four kinds, trained on labelled windows made from the words of ``texts``."""
    return char_tagger.train(*labelled_windows(texts, TRAINING_WINDOWS), n_tags=1 + 2 * len(KINDS))


def _cells(text: str) -> list[int]:
    """Numbers of the cells that have a digit or @ in them or in their margins."""
    cells = set()
    for m in ANCHOR.finditer(text):
        cells.update(range(max(0, (m.start() - MARGIN) // CELL), (m.start() + MARGIN) // CELL + 1))
    return sorted(c for c in cells if c * CELL < len(text))


def tagged_spans(model: dict[str, np.ndarray], texts: list[str]) -> list[list[Span]]:
    """The tagger's spans in each whole text."""
    cells = [_cells(t) for t in texts]
    windows = ((t, c) for t, own in zip(texts, cells) for c in own)
    tags, width = [], CELL + 2 * MARGIN

    def read(batch: list[list[int]]) -> None:
        x = np.zeros((len(batch), width), np.int64)
        for row, ids in zip(x, batch):
            row[:len(ids)] = ids
        tags.extend(char_tagger.decode(model, x)[:, MARGIN:MARGIN + CELL])

    batch = []
    for text, c in windows:
        lead = max(0, MARGIN - c * CELL)
        batch.append([0] * lead + char_tagger.encode(text[max(0, c * CELL - MARGIN):c * CELL + CELL + MARGIN]))
        if len(batch) == 1024:
            read(batch)
            batch = []
    if batch:
        read(batch)
    found, rest = [], iter(tags)
    for text, own in zip(texts, cells):
        spans, kind, start, last = [], 0, 0, -1
        for c in own:
            for at, tag in enumerate(next(rest), c * CELL):
                now = (int(tag) + 1) // 2 if at < len(text) else 0
                if kind and (now != kind or tag % 2 or at != last + 1):
                    spans.append((KINDS[kind - 1], start, last + 1))
                    kind = 0
                if now and not kind:
                    kind, start = now, at
                last = at
        if kind:
            spans.append((KINDS[kind - 1], start, min(last + 1, len(text))))
        found.append(spans)
    return found


def plausible(kind: str, text: str) -> bool:
    """Whether a tagged span can be what it is said to be."""
    digits = DIGIT.sub("", text)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return "@" in text if kind == "email" else 4 <= len(digits) <= 15


def find_spans(model: dict[str, np.ndarray], texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans found by patterns, and those that the tagger adds where no pattern matched."""
    texts_with = [i for i, t in enumerate(texts) if ANCHOR.search(t)]
    out: list[tuple[list[Span], list[Span]]] = [([], []) for _ in texts]
    for i, extra in zip(texts_with, tagged_spans(model, [texts[i] for i in texts_with])):
        base = pattern_spans(texts[i])
        taken = sorted((a, b) for _, a, b in base)
        starts, ends = [a for a, _ in taken], np.maximum.accumulate([b for _, b in taken]) if taken else []
        added = []
        for kind, a, b in extra:
            before = np.searchsorted(starts, b)
            if b - a >= LEAST_LENGTH and plausible(kind, text := texts[i][a:b]) and text == text.strip() and not (before and ends[before - 1] > a):
                added.append((kind, a, b))
        out[i] = base, added
    return out


def join_spans(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def fit_on_words(docs: DataFrame, text_col: str = "text") -> dict[str, np.ndarray]:
    """Train a tagger with the words of at most ``SAMPLE_TEXTS`` documents around its examples."""
    texts = docs.where(F.col(text_col).isNotNull()).select(F.substring(text_col, 1, 5000).alias("t"))
    return train_tagger(list(sample_rows(texts, SAMPLE_TEXTS)["t"]))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans in each whole text: ``doc_id, base, added``, both as "kind:start:end" joined by commas.

    Positions count characters; the end is exclusive. A null text counts as empty; null ids
    and repeated rows stay; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_on_words(docs, text_col))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = find_spans(model.value, list(batch["text"]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "base": [join_spans(b) for b, _ in found],
                                "added": [join_spans(a) for _, a in found], "spans": [join_spans(a + b) for a, b in found]})

    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(find, f"doc_id {kind}, base string, added string, spans string")


def mask(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in capitals, in brackets; overlapping spans share one mark."""
    parts, at = [], 0
    for kind, a, b in sorted(spans, key=lambda s: s[1:]):
        if a >= at:
            parts += [text[at:a], f"[{kind.upper()}]"]
        at = max(at, b)
    return "".join([*parts, text[at:]])


def mask_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with personal data masked, columns unchanged; null texts stay null."""
    model = docs.sparkSession.sparkContext.broadcast(fit_on_words(docs, text_col))

    @F.pandas_udf("string")
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = [t or "" for t in batch]
            yield pd.Series([None if t is None else mask(t, base + added)
                             for t, (base, added) in zip(batch, find_spans(model.value, texts))], dtype="object")

    out = docs.withColumn(text_col, masked(F.col(text_col)))
    return out.withColumn("n_chars", F.length(text_col).cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def run_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: pattern matches counted by kind, and all spans."""
    counts = [F.regexp_count("base", F.lit(f"{k}:")).cast("long").alias(f"n_{k}") for k in KINDS]
    return personal_data(read_table(spark, source_dir, "documents")).select(
        "doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans", "added")
