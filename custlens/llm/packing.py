"""Best-fit packing of tokenized documents into sequences of equal capacity.

Exact-complement hashing: all that matters to a packing is how many pieces there are of
each length, at most ``capacity`` numbers. The plan starts a sequence with the longest
piece left and looks its gap up in an index of length sums: one piece, two or three that
fill it exactly and are available. Such a combination is used as often as the counts
allow, at once. Only when nothing fills the gap does the longest piece that fits go in,
and the search goes on with the smaller gap.

The plan says for each length which ranks take which place in which sequence, so every
piece finds its place from its rank among equally long ones. Those ranks come from
counting, task by task; the pieces themselves are never sorted or gathered.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from custlens.session import store
from custlens.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.tiktoken"
# How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_ID = 2
CAPACITY = 1024


@lru_cache(maxsize=1)
def load_tokenizer(path: str) -> tiktoken.Encoding:
    """A byte-pair tokenizer from its file of ranks and the special tokens in the JSON file beside it."""
    with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as file:
        special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=1)
def load_patient_tokenizer(path: str) -> Tokenizer:
    """The same tokenizer from the JSON file: slower, but without a limit on what one split can read."""
    return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


def token_ids(path: str, text: str) -> list[int]:
    """Ids of a text; the fast tokenizer gives up on runs of very many blanks."""
    try:
        return load_tokenizer(path).encode(text, allowed_special="all")
    except ValueError:
        return load_patient_tokenizer(path).encode(text, add_special_tokens=False).ids


def piece_table(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Tokenize and cut documents: one row per piece, with its rank among the task's pieces of that length."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.array(token_ids(tokenizer_path, text) + [end_id], dtype="<u4")
                n = len(ids)
                start, piece = 0, 0
                while start < n:
                    length = (n - start) % capacity or capacity if start == 0 else capacity
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start:start + length]),
                                 task, int(seen[length])))
                    seen[length] += 1
                    start, piece = start + length, piece + 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "_task", "_rank"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInPandas(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, _task int, _rank long")


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """How to pack ``counts[length]`` pieces of each length: (lengths of a sequence, how many such sequences).

    Each step uses up a length or leaves too few for another round, so the plan's size
    depends on the capacity, not on the number of pieces.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []

    def filling(gap: int) -> tuple[int, ...] | None:
        """One to three available lengths that sum to ``gap``, the longest first."""
        if left[gap]:
            return (gap,)
        here = np.flatnonzero(left[:gap])
        if not len(here):
            return None
        have = np.zeros(gap + 1, dtype=bool)
        have[here] = True
        pairs = here[have[gap - here] & ((2 * here != gap) | (left[here] > 1))]
        if len(pairs):
            return tuple(sorted((int(pairs[-1]), gap - int(pairs[-1])), reverse=True))
        for a in here[::-1]:
            rest = gap - int(a)
            b = here[here < rest]
            c = rest - b
            ok = have[c] & (left[b] > (b == a)) & (left[c] > (c == a).astype(int) + (c == b))
            if ok.any():
                return tuple(sorted((int(a), int(b[ok][-1]), int(c[ok][-1])), reverse=True))
        return None

    while True:
        there = np.flatnonzero(left)
        if not len(there):
            return plan
        chosen = [int(there[-1])]
        left[chosen[0]] -= 1
        gap = capacity - chosen[0]
        while gap:
            found = filling(gap)
            if found is None:
                fitting = np.flatnonzero(left[:gap + 1])
                if not len(fitting):
                    break
                found = (int(fitting[-1]),)
            for length in found:
                left[length] -= 1
                chosen.append(length)
            gap -= sum(found)
        uses = {n: chosen.count(n) for n in set(chosen)}
        more = min(int(left[n]) // k for n, k in uses.items())
        for n, k in uses.items():
            left[n] -= more * k
        plan.append((tuple(chosen), more + 1))


def place_ranks(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """The plan by length: from rank ``_first`` on, pieces go to sequence ``_sequence + rank - _first``, at ``offset``."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, times in plan:
        offset = 0
        for n in lengths:
            rows.append((n, used.get(n, 0), sequence, offset))
            used[n] = used.get(n, 0) + times
            offset += n
        sequence += times
    return pd.DataFrame(rows, columns=["length", "_first", "_sequence", "offset"]).sort_values(["length", "_first"])


def pack_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as the method finds.

    A document is its token ids and ``end_id``. Only documents longer than a sequence are
    cut; their first piece may be shorter. Returns ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset`` per piece. A null text counts as empty (one token); repeated rows
    and null ids are packed like any other; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    pieces = store(piece_table(docs, tokenizer_path, capacity, end_id), "pieces")
    by_task = pieces.groupBy("length", "_task").agg(F.count(F.lit(1)).alias("_n"))
    # at most one row per length reaches the driver
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    places = place_ranks(plan_sequences(counts, capacity))

    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_task.select("length", "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    table = (places["length"].to_numpy() << 44) + places["_first"].to_numpy(), places["_sequence"].to_numpy(), places["offset"].to_numpy()
    shared = spark.sparkContext.broadcast(table)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, sequence, offset = shared.value
        for batch in batches:
            own = (batch["length"].to_numpy() << 44) + batch["_before"].to_numpy() + batch["_rank"].to_numpy()
            at = np.searchsorted(keys, own, side="right") - 1
            yield (batch.drop(columns=["_task", "_rank", "_before"])
                   .assign(sequence_id=sequence[at] + own - keys[at], offset=offset[at]))

    kind = pieces.schema["doc_id"].dataType.simpleString()
    return pieces.join(offsets, ["length", "_task"]).select(*pieces.columns, "_before").mapInPandas(
        place, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def run_sequence_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return pack_documents(read_table(spark, source_dir, "documents"),
                          os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
