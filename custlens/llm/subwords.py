"""SentencePiece encoding and decoding of whole texts with a byte-pair model.

Merges run in rounds over many words at once. The symbols of all words lie in one flat
array; a round looks up the rank of every adjacent pair, takes the least rank of each word
and merges its occurrences from the left, in all words at the same time. Then the array is
compacted. Words without any pair left are done.

In a very long word, such as encoded data without blanks, few pairs have the word's least
rank. There a pair merges as soon as no better one lies within a piece's length on either
side: nothing farther off can reach its symbols before.

Blanks stand only at the start of pieces, so texts are cut before blanks, and a worker
encodes each distinct word once while it stays in a bounded memory.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from custlens.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"
# Words up to this length are merged by their least rank, and remembered.
SHORT = 64
REMEMBERED = 400_000
# Words merged in one go; their arrays fit a processor's cache.
TOGETHER = 16_000
# Texts encoded in one go.
TEXTS = 200
# Rank of a pair that is no piece.
NONE = np.iinfo(np.int32).max


class Vocabulary(NamedTuple):
    """Pieces and the pairs that merge into them, sorted for look-up."""

    pieces: np.ndarray  # UTF-8 bytes by id
    chars: np.ndarray  # code points that are pieces, ascending
    char_ids: np.ndarray
    pairs: np.ndarray  # left id << 32 | right id, ascending
    merged: np.ndarray  # id of the joined piece
    ranks: np.ndarray  # 0 is merged first
    tied: np.ndarray  # by rank: whether several pieces share it
    byte_ids: np.ndarray  # id of each of the 256 bytes
    longest: int
    words: re.Pattern


@lru_cache(maxsize=1)
def load_vocabulary(path: str) -> Vocabulary:
    """The pieces and merges of a model file; ValueError where pieces hold inner blanks or line ends."""
    model = SentencePieceProcessor(model_file=path)
    ids = list(range(model.vocab_size()))
    names = model.id_to_piece(ids)
    plain = {names[i]: i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    if any(BLANK in name.lstrip(BLANK) or "\n" in name for name in plain):
        raise ValueError("pieces with blanks or line ends inside are not supported")
    scores = np.array(model.get_score(ids))
    values, by_score = np.unique(-scores, return_inverse=True)
    joins = sorted((plain[name[:k]] << 32 | plain[name[k:]], i) for name, i in plain.items()
                   for k in range(1, len(name)) if name[:k] in plain and name[k:] in plain)
    pairs, merged = np.array(joins, dtype=np.int64).reshape(-1, 2).T
    chars = sorted((ord(name), i) for name, i in plain.items() if len(name) == 1)
    codes, char_ids = np.array(chars, dtype=np.int64).reshape(-1, 2).T
    as_byte = {int(names[i][3:5], 16): i for i in ids if model.is_byte(i)}
    raw = [name.replace(BLANK, " ").encode() for name in names]
    for byte, i in as_byte.items():
        raw[i] = bytes([byte])
    shared = np.bincount(by_score[list(plain.values())], minlength=len(values)) > 1
    run = max((len(name) for name in plain if not name.strip(BLANK)), default=1)
    # longer runs of blanks fill the longest piece from the left
    words = re.compile(rf"{BLANK}{{{run}}}(?={BLANK})|{BLANK}{{0,{run}}}[^{BLANK}\n]+|{BLANK}+|\n")
    return Vocabulary(np.array(raw, dtype=object), codes, char_ids, pairs, merged, by_score[merged].astype(np.int32), shared,
                      np.array([as_byte.get(b, model.unk_id()) for b in range(256)]), max(map(len, plain)), words)


def least_within(ranks: np.ndarray, reach: int) -> np.ndarray:
    """The least rank among each position and its ``reach`` neighbours on both sides."""
    padded = np.concatenate([np.full(reach, NONE, ranks.dtype), ranks, np.full(reach, NONE, ranks.dtype)])
    width, span = 2 * reach + 1, 1
    while 2 * span <= width:
        padded = np.minimum(padded[:-span], padded[span:])
        span *= 2
    return np.minimum(padded[:len(ranks)], padded[width - span:][:len(ranks)])


def merge_words(vocabulary: Vocabulary, words: list[str], long: bool = False) -> list[bytes]:
    """Ids of each word as 32-bit integers. ``long`` compares each pair with its surroundings instead of its whole word."""
    v, n_pieces = vocabulary, len(vocabulary.pieces)
    codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.int64)
    word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    at = np.minimum(np.searchsorted(v.chars, codes), len(v.chars) - 1)
    # characters outside the vocabulary merge with nothing and are spelt in bytes at the end
    symbols = np.where(v.chars[at] == codes, v.char_ids[at], n_pieces + codes)
    joined, ranks = np.zeros(len(symbols), np.int64), np.full(len(symbols), NONE, np.int32)

    def look_up(left: np.ndarray) -> None:
        """Renew what the symbols at ``left`` and the ones after them merge into, and the rank of that."""
        pair = symbols[left] << 32 | symbols[left + 1]
        at = np.minimum(np.searchsorted(v.pairs, pair), len(v.pairs) - 1)
        joined[left] = v.merged[at]
        ranks[left] = np.where((v.pairs[at] == pair) & (word[left] == word[left + 1]), v.ranks[at], NONE)

    look_up(np.arange(len(symbols) - 1))
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        least = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(word)))
        left = least != NONE
        done.append((word[~left], symbols[~left]))
        symbols, word, joined, ranks, least = (a[left] for a in (symbols, word, joined, ranks, least))
        if not len(symbols):
            break
        best = (ranks != NONE) & (ranks == (least_within(ranks, v.longest) if long else least))
        # of overlapping equal pairs every second one merges, counted from the first
        here = np.arange(len(ranks))
        first = np.maximum.accumulate(np.where(ranks != np.append(NONE, ranks[:-1]), here, 0))
        barred = np.maximum.accumulate(np.where(best, -1, here))
        merges = best & (barred < first) & ((here - first) % 2 == 0)
        # pieces of equal rank may hold each other: there only the leftmost pair merges
        merges &= (here == first) | ~v.tied[np.where(best, ranks, 0)]
        symbols[merges] = joined[merges]
        kept = ~np.append(False, merges[:-1])
        symbols, word, joined, ranks = (a[kept] for a in (symbols, word, joined, ranks))
        new = np.flatnonzero(merges[kept])
        ranks[new[new == len(ranks) - 1]] = NONE
        look_up(np.concatenate([new[new < len(ranks) - 1], new[new > 0] - 1]))
    if not done:
        return []
    word, symbols = (np.concatenate(part) for part in zip(*done))
    order = np.argsort(word, kind="stable")
    word, symbols = word[order], symbols[order]
    unknown = symbols >= n_pieces
    if unknown.any():
        spelt = [chr(c).encode() for c in symbols[unknown] - n_pieces]
        sizes = np.ones(len(symbols), dtype=np.int64)
        sizes[unknown] = list(map(len, spelt))
        symbols, word, unknown = (np.repeat(a, sizes) for a in (symbols, word, unknown))
        symbols[unknown] = v.byte_ids[np.frombuffer(b"".join(spelt), dtype=np.uint8)]
    ends = (4 * np.cumsum(np.bincount(word, minlength=len(words)))).tolist()
    ids = symbols.astype(np.int32).tobytes()
    return [ids[a:b] for a, b in zip([0, *ends], ends)]


@lru_cache(maxsize=1)
def text_encoder(path: str) -> Callable[[list[str]], list[np.ndarray]]:
    """A function that gives the ids of whole texts, with a bounded memory of words it has met."""
    vocabulary, known = load_vocabulary(path), {}

    def encode(texts: list[str]) -> list[np.ndarray]:
        cut = [vocabulary.words.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        if len(known) > REMEMBERED:
            known.clear()
        new = set().union(*cut).difference(known)
        long = [w for w in new if len(w) > SHORT]
        short = list(new.difference(long))
        for at in range(0, len(short), TOGETHER):
            known.update(zip(short[at:at + TOGETHER], merge_words(vocabulary, short[at:at + TOGETHER])))
        known.update((w, merge_words(vocabulary, [w], long=True)[0]) for w in long)
        ids = [np.frombuffer(b"".join(map(known.__getitem__, words)), dtype=np.int32) for words in cut]
        for w in long:
            del known[w]
        return ids

    return encode


def decode_ids(vocabulary: Vocabulary, ids: np.ndarray) -> str:
    """The text of a row of ids, without the blank that encoding puts first."""
    return b"".join(vocabulary.pieces[ids]).decode("utf-8", "replace").removeprefix(" ")


def encode_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids, without begin or end ids, and the text they decode to: ``doc_id, ids, decoded``.

    A null text counts as empty and has no ids; null ids and repeated rows stay; other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, encoder = load_vocabulary(model_path), text_encoder(model_path)
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                ids = encoder(part.column("text").to_pylist())
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                     pa.array([decode_ids(vocabulary, i) for i in ids], pa.string())], names=["doc_id", "ids", "decoded"])

    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"doc_id {kind}, ids array<int>, decoded string")


def run_subword_encoding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text they decode to."""
    docs = read_table(spark, source_dir, "documents")
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
