"""Corpus preparation as a chain of stages.

Each stage takes ``(spark, docs, source_dir)`` and returns a table. Its result is stored
and read again as the next stage's documents. All stages but the last keep the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from custlens.llm import mixing, packing, pii, simhash, toxicity
from custlens.session import store
from custlens.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on the stored labels finds toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, source_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data by marks of its kind."""
    return pii.mask_documents(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut and pack the documents into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prepare all documents: the places of their pieces in the training sequences."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, source_dir), name)
    return STAGES[-1][1](spark, docs, source_dir)
