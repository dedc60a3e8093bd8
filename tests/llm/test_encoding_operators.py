"""Subword encoding, fill-in-middle examples and whitening against their definitions. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from custlens.llm import infill, subwords, whitening

DOCS = "doc_id long, text string, ids string, n string, output string"
ODD = ["a b", "", None, "  two  blanks ", "\n\tx\r\n", "<P> mark", "<s> </s> <unk> <0x41>", "naïve 中文 😀 é", "x" * 3000, " " * 50 + "y", "\x00", "�▁a"]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a null id, repeated rows and columns whose names the results use."""
    rows = [(i, t, "x", "x", "x") for i, t in enumerate(ODD)] + [(None, "no id", None, None, None), (3, ODD[3], "x", "x", "x")]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], subwords.MODEL_FILE)


def random_texts(library, n):
    """Texts of pieces, single characters and runs, which make pairs of every kind."""
    rng = random.Random(1)
    pieces = library.id_to_piece(list(range(300, library.vocab_size())))
    parts = lambda: rng.choice([rng.choice(pieces).replace("▁", " "), rng.choice("abeth .=0é中😀\n\t▁"), rng.choice("a =-") * rng.randrange(40)])
    return ["".join(parts() for _ in range(rng.randrange(50))) for _ in range(n)]


def test_ids_equal_the_library(model_file):
    library = SentencePieceProcessor(model_file=model_file)
    texts = random_texts(library, 3000) + [t or "" for t in ODD]
    vocabulary = subwords.load_vocabulary(model_file)
    for text, ids, expected in zip(texts, subwords.text_encoder(model_file)(texts), library.encode(texts)):
        assert ids.tolist() == expected, text
        assert subwords.decode_ids(vocabulary, ids) == library.decode(expected)


@pytest.mark.parametrize("text", ["z" * 300_000, " " * 300_000 + "z", "中" * 300_000, "qwertyuiop" * 30_000])
def test_texts_without_blanks_take_few_rounds(model_file, text):
    assert subwords.text_encoder(model_file)([text])[0].tolist() == SentencePieceProcessor(model_file=model_file).encode(text)


def test_documents_are_encoded_and_decoded(docs, model_file):
    library = SentencePieceProcessor(model_file=model_file)
    got = subwords.encode_documents(docs, model_file).collect()
    assert len(got) == docs.count()
    expected = {r["doc_id"]: library.encode(r["text"] or "") for r in docs.collect()}
    for row in got:
        assert row["ids"] == expected[row["doc_id"]] and row["decoded"] == library.decode(row["ids"])
    assert subwords.encode_documents(docs.limit(0), model_file).count() == 0


def by_hand(doc_id, text):
    """Form, lengths and output from the definition, unit by unit."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if h[3] % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if h[3] % 100 < 20 else "psm", len(prefix), len(middle), output


def test_examples_follow_the_definition_and_restore(spark, docs):
    rng = random.Random(2)
    rows = [(i, "".join(rng.choice(["word", "x", " ", "\n", "<", "<P", "S>", ">", "é", "7"]) for _ in range(rng.randrange(30)))) for i in range(20, 400)]
    for frame in (docs, spark.createDataFrame(rows, "doc_id long, text string")):
        texts = {r["doc_id"]: r["text"] or "" for r in frame.collect()}
        got = infill.fill_in_middle(frame).withColumn("restored", infill.restore(F.col("output"), F.col("form"))).collect()
        assert len(got) == frame.count()
        for row in got:
            assert tuple(row)[1:6] == by_hand(row["doc_id"], texts[row["doc_id"]])
            assert row["restored"] == texts[row["doc_id"]]
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_texts_of_millions_of_units():
    text = "a1" * 1_100_000
    assert infill.unit_ends(text) == list(range(1, len(text) + 1))


def whitened(spark, rows, **options):
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string, component string")
    return whitening.whiten(frame, **options)


def test_whitening_matches_dense_eigenvectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 20)) * np.linspace(3, 0.5, 20)
    vectors[100:200] = vectors[100]  # a third of the rows are equal
    rows = [(i, v.tolist(), "x", "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "", ""), (901, [float("nan")] * 20, "", ""), (902, [None] * 20, "", ""), (903, [1.0], "", ""), (904, [], "", ""),
           (905, [float("inf")] * 20, "", ""), (None, vectors[3].tolist(), "", ""), (5, vectors[5].tolist(), "", "")]
    got = whitened(spark, rows + odd).toPandas()
    assert len(got) == 302 * 16 and set(got.vec_id.dropna()) == set(range(300))
    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    variances, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    variances, axes = variances[::-1], axes[:, ::-1]
    got = got[got.vec_id.notna()]
    row, at = got.vec_id.to_numpy(int), got.component.to_numpy() - 1
    expected = (x - fit.mean(axis=0)) @ axes / np.sqrt(variances)
    assert np.allclose(np.abs(got.whitened), np.abs(expected[row, at]), atol=1e-8)
    assert np.allclose(got.explained, variances[at] / variances.sum(), rtol=1e-10)
    assert (got.deviation.to_numpy(int) == np.square(len(fit) * x - fit.sum(axis=0)).sum(axis=1)[row]).all()
    assert (got.n == len(fit)).all() and got.identity_error.max() < 1e-10


def test_whitening_of_few_or_flat_vectors(spark):
    assert whitened(spark, []).count() == 0
    assert whitened(spark, [(1, [1.0, 2.0], "", ""), (2, [1.0, 2.0], "", "")]).count() == 0
    flat = whitened(spark, [(i, [float(i), 7.0], "", "") for i in range(5)]).toPandas()
    assert len(flat) == 5 and set(flat.component) == {1} and flat.explained[0] == pytest.approx(1)
    huge = whitened(spark, [(i, [1e300 * i, float(i)], "", "") for i in range(3)]).toPandas()
    assert len(huge) and huge.deviation.isna().all()


@pytest.mark.parametrize("together", [1, 4, 16])
def test_bidiagonalisation_of_repeated_and_missing_values(together):
    rng = np.random.default_rng(6)
    for x in (np.vstack([np.eye(20), -np.eye(20)]), rng.normal(size=(9, 30)), rng.normal(size=(50, 12)) * np.logspace(0, -5, 12)):
        values, axes = whitening.bidiagonalise(lambda w: x.T @ (x @ w), x.shape[1], together)
        expected = np.linalg.svd(x, compute_uv=False)
        real = expected > 1e-6 * expected[0]
        assert np.allclose(values[:len(expected)][real], expected[real], rtol=1e-7)
        assert np.allclose(axes.T @ axes, np.eye(axes.shape[1]), atol=1e-12)
