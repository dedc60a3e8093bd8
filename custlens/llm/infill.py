"""Fill-in-the-middle examples: a text is cut in three and its middle is moved to the end.

A text is read as units: runs of letters and single other characters. One match of the
repeated unit over the whole text keeps every repetition, so the ends of its captures give
the number of units and both places to cut.

Which documents change form, and where they are cut, follows from a digest of their id, so
reruns and other partitionings give the same examples.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlens.sources.tables import read_table

# The library's stack is bounded: a match takes up to a million units.
UNITS = regex.compile(r"([A-Za-z]++|[^A-Za-z]){0,1000000}+")
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
# Of 100 documents, how many change form, and of 100 of those, how many put the suffix first.
CHANGED, SUFFIX_FIRST = 90, 20
SEED = "1"


class Example(NamedTuple):
    """One document's example; ``prefix_chars`` and ``middle_chars`` are None where the text stays as it is."""

    n: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: str


def unit_ends(text: str) -> list[int]:
    """Where each unit ends, from one match; only texts of over a million units take several."""
    if whole := UNITS.fullmatch(text):
        return whole.ends(1)
    ends = []
    while not ends or ends[-1] < len(text):
        ends += UNITS.match(text, ends[-1] if ends else 0).ends(1)
    return ends


def rearrange(key: str, text: str) -> Example:
    """The example of a text whose cuts and form are drawn from ``key``."""
    digest = hashlib.sha256(key.encode()).hexdigest()
    first, second, form, order = (int(digest[i:i + 8], 16) for i in range(0, 32, 8))
    ends = unit_ends(text)
    n = len(ends)
    if not text or form % 100 >= CHANGED or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return Example(n, "plain", None, None, text)
    a, b = (ends[cut - 1] if cut else 0 for cut in sorted((first % (n + 1), second % (n + 1))))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if order % 100 < SUFFIX_FIRST:
        return Example(n, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}")
    return Example(n, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}")


def restore(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: str = SEED) -> DataFrame:
    """One example per document: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts units, the lengths count characters. Form ``psm`` is prefix, suffix, middle
    and ``spm`` is suffix, prefix, middle, each part after its mark. Form ``plain`` leaves the text
    as it is: by chance, or because it is empty or holds a mark. A null text counts as empty
    and a null id as an empty one; repeated rows give equal examples; other columns are ignored.
    """

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def example(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for keys, texts in batches:
            rows = pd.DataFrame([rearrange(key, text) for key, text in zip(keys, texts)], columns=Example._fields)
            yield rows.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    made = docs.select(F.col(id_col).alias("doc_id"), example(key, F.coalesce(text_col, F.lit(""))).alias("_made"))
    return made.select("doc_id", "_made.*")


def run_fill_in_middle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's example, with digests of it and of the text restored from it."""
    examples = fill_in_middle(read_table(spark, source_dir, "documents"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                           F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
