"""The whole corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = "river stone cloud garden window bridge forest candle silver market letter summer".split()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Plain, toxic (invented insults), repeated, personal and null texts."""
    rng, folder = random.Random(1), f"file://{tmp_path_factory.mktemp('corpus')}"
    text = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))
    rows = [(i, text(80) + (" vilemuck vilemuckery rotpest" if i % 5 == 0 else ""), "en", f"s{i % 3}") for i in range(300)]
    rows += [(1000 + i, rows[1][1], "en", "s1") for i in range(20)] + [(2000, text(60) + " write to some.one@mail.example.com", "en", "s2"), (2001, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumn("n_chars", F.length("text"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, docs


def test_stages_keep_their_promises(spark, corpus):
    folder, docs = corpus
    stages = dict(corpus_pipeline.STAGES)
    clean = stages["toxicity"](spark, docs, folder)
    assert clean.where("doc_id < 300 AND doc_id % 5 = 0").count() < 6 and clean.where("doc_id % 5 > 0 OR doc_id >= 1000").count() > 250
    single = stages["near_duplicates"](spark, docs, folder)
    assert single.where("doc_id = 1 OR doc_id BETWEEN 1000 AND 1019").count() == 1
    masked = stages["personal_data"](spark, docs, folder).where("doc_id = 2000").first()["text"]
    assert "some.one" not in masked and masked.endswith("[EMAIL]")
    assert all(part.columns == docs.columns for part in (clean, single, stages["source_mix"](spark, docs, folder)))


def test_all_stages_in_a_row_pack_whole_sequences(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus[0]).toPandas()
    assert packed.groupby("sequence_id")["length"].sum().max() <= 1024
    assert len(packed) and not ((packed.doc_id < 300) & (packed.doc_id % 5 == 0)).sum() > 20
    assert packed[packed.doc_id.between(1000, 1019)].empty or 1 not in set(packed.doc_id)
