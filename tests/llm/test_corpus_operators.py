"""Corpus operators against brute force, exact round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import io
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from custlens.llm import (char_tagger, components, html_text, mixing, multiset_hash, neighbours, packing, passages, pii,
                          simhash, toxicity, warc)

DOCS = "doc_id long, text string, source string, _text string"
WORDS = "river stone cloud garden window bridge forest candle silver market letter summer harbour island".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Null and empty texts, null ids and sources, repeated rows, a clashing column and a very long text."""
    rng = random.Random(1)
    rows = [(i, "\n".join(sentence(rng, rng.randrange(1, 60)) for _ in range(3)), f"s{i % 3}", "x") for i in range(40)]
    rows += [(100, None, "s1", None), (101, "", None, None), (None, "a b c", "s2", None), (7, rows[7][1], "s1", "x"),
             (102, sentence(rng, 30_000), None, None)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_mix_reaches_capped_targets(spark, docs, no_docs):
    got = mixing.mix_sources(docs).toPandas()
    assert len(got) == docs.count() and (got.taken <= 3 * got["size"]).all()
    by = got.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert by.target.sum() == pytest.approx(by["size"].sum())
    assert (by.target <= 3 * by["size"] + 1e-6).all()
    assert ((by.taken - by.target).abs() <= 0.02 * by.target + 2).all()
    again = mixing.mix_sources(docs.repartition(7)).toPandas()
    assert sorted(got.taken) == sorted(again.taken)
    assert mixing.mix_sources(no_docs).count() == 0


def test_apportionment_gives_seats_by_highest_quotients(spark):
    votes = {"a": 53000.0, "b": 24000.0, "c": 23000.0, "d": 100.0, "e": 0.0}
    parties = spark.createDataFrame(list(votes.items()), "name string, votes double")
    got = {r["name"]: r["seats"] for r in mixing.apportion(parties, "votes", F.lit(17), ["name"], [], "seats").collect()}
    quotients = sorted(((v / (2 * k + 1), n) for n, v in votes.items() for k in range(17)), reverse=True)[:17]
    assert got == {n: sum(m == n for _, m in quotients) for n in votes}


def test_mixed_documents_hold_the_words_taken(docs):
    unique = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    mixed = mixing.mixed_documents(unique)
    assert mixed.columns == unique.columns
    words = mixed.select(F.sum(mixing.word_count("text"))).first()[0]
    assert words == mixing.mix_sources(unique).select(F.sum("taken")).first()[0]


def test_mixed_documents_count_repeated_and_nameless_rows_by_themselves(docs):
    words = mixing.mixed_documents(docs).select(F.sum(mixing.word_count("text"))).first()[0]
    assert words == mixing.mix_sources(docs).select(F.sum("taken")).first()[0]


def test_fingerprints_of_edits(spark, docs, no_docs, monkeypatch):
    monkeypatch.setattr(multiset_hash, "RUN_ROWS", 5)
    unique = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    rows = sorted(((r["doc_id"], r["text"] or "") for r in unique.collect()), reverse=True)
    got = {r["doc_id"]: r for r in multiset_hash.fingerprint_edits(unique).collect()}
    for i, (doc_id, text) in enumerate(rows):
        cut, after = len(text) // 2, rows[(i + 1) % len(rows)][1]
        edited = text[:len(text) - cut] + after[:cut]
        assert got[doc_id]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= got[doc_id]["near_next"] <= 1
    long = [r for r in got.values() if r["n_chars"] > 200]
    assert np.mean([r["near_edited"] > r["near_next"] for r in long]) > 0.95
    assert multiset_hash.fingerprint_edits(docs).count() == docs.count()
    assert multiset_hash.fingerprint_edits(no_docs).count() == 0


def test_fingerprint_ignores_paragraph_order_and_takes_edits(spark):
    rows = spark.createDataFrame([(3, "one two\nthree four"), (2, "three four\none two"), (1, "one two")], "doc_id long, text string")
    f = {r["doc_id"]: r["fingerprint"] for r in multiset_hash.fingerprint_edits(rows).collect()}
    assert f[3] == f[2] != f[1]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def test_packing_is_a_gapless_round_trip(docs, no_docs, tokenizer_file):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(tokenizer_file.replace(".tiktoken", ".json"))
    got = packing.pack_documents(docs, tokenizer_file, capacity=128).toPandas()
    places = got.sort_values(["sequence_id", "offset"])
    before = places.groupby("sequence_id")["length"].cumsum() - places["length"]
    assert (before == places["offset"]).all() and places.groupby("sequence_id")["length"].sum().max() <= 128
    assert places["sequence_id"].nunique() <= -(-places["length"].sum() // 128) + 4
    for r in docs.where("doc_id IN (3, 100, 102)").collect():
        ids = np.array(reference.encode(r["text"] or "", add_special_tokens=False).ids + [2], dtype="<u4")
        own = got[got.doc_id == r["doc_id"]].sort_values("piece")
        assert own["length"].sum() == len(ids) and (own["length"][1:] == 128).all()
        assert [zlib.crc32(ids[a:a + n]) for a, n in zip(own["start"], own["length"])] == list(own["ids_crc32"])
    assert packing.pack_documents(no_docs, tokenizer_file).count() == 0


def test_special_tokens_in_a_text_have_their_own_ids(tokenizer_file):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(tokenizer_file.replace(".tiktoken", ".json"))
    for text in ("one <|endoftext|> two", "<|endoftext|><|endoftext|>\n x  <|endoftext", "a  <|endoftext|>  b"):
        ids = packing.load_tokenizer(tokenizer_file).encode(text, allowed_special="all")
        assert ids == reference.encode(text, add_special_tokens=False).ids


def test_packed_ids_of_special_tokens(spark, tokenizer_file):
    frame = spark.createDataFrame([(1, "<|endoftext|>")], "doc_id long, text string")
    assert [r["length"] for r in packing.pack_documents(frame, tokenizer_file).collect()] == [2]


def test_very_long_blanks_are_tokenized(tokenizer_file):
    from tokenizers import Tokenizer

    text = " " * 1_000_000 + "a"
    reference = Tokenizer.from_file(tokenizer_file.replace(".tiktoken", ".json"))
    assert packing.token_ids(tokenizer_file, text) == reference.encode(text, add_special_tokens=False).ids


def test_plan_fills_exact_complements():
    plan = packing.plan_sequences({60: 3, 40: 1, 25: 2, 15: 2, 100: 5}, 100)
    assert sum(times for _, times in plan) == 8
    assert sum(sum(lengths) * times for lengths, times in plan) == 60 * 3 + 40 + 50 + 30 + 500


def test_simhash_components_match_brute_force(spark, docs, no_docs):
    rng = random.Random(2)
    base = [sentence(rng, 80) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(base)] + [(1000 + i, f"{base[i % 9]} tail{i}") for i in range(200)] + [(5000, None), (5001, " ")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in simhash.near_duplicates(frame).collect()}
    prints = np.array([simhash.simhash(t) for _, t in rows]).view(np.uint64)
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)
    label = components.local_components(len(rows), a, b)
    ids = np.array([i for i, _ in rows])
    for i, (doc_id, _) in enumerate(rows):
        assert got[doc_id]["component_id"] == ids[label == label[i]].min()
    assert simhash.near_duplicates(docs).count() == docs.count()
    assert simhash.near_duplicates(no_docs).count() == 0


def test_one_row_of_each_component_stays(spark):
    rng = random.Random(9)
    a, b, c, d = (sentence(rng, 60) for _ in range(4))
    rows = [(1, a), (1, a), (1, a), (None, b), (None, c), (None, c), (None, d), (5, d), (4, d)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept) == sorted([(1, a), (0, b), (0, c), (4, d)])


def test_vantage_point_tree_loses_no_near_pair():
    rng = np.random.default_rng(4)
    prints = rng.integers(0, 2 ** 63, 3000, dtype=np.uint64)
    near = prints[:800] ^ (np.uint64(1) << rng.integers(0, 64, 800, dtype=np.uint64))
    halves = (np.concatenate([prints, near]) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    nodes = simhash.grow_tree(halves[::10], 16, 1)
    own = {}
    for shard, rows, _ in simhash.visits(nodes, halves, 1):
        for r in rows:
            own.setdefault(r, set()).add(shard)
    assert all(own[i] & own[3000 + i] for i in range(800))


def test_leaf_links_keep_chains_across_leaves():
    rng = np.random.default_rng(5)
    # each fingerprint is three bits from the one before, so few links are redundant
    steps = np.bitwise_or.reduce(np.uint64(1) << rng.permuted(np.tile(np.arange(64, dtype=np.uint64), (60, 40, 1)), axis=2)[..., :3], axis=2)
    steps[:, 0] = rng.integers(0, 2 ** 63, 60, dtype=np.uint64)
    prints = rng.permutation(np.unique(np.bitwise_xor.accumulate(steps, axis=1)))
    assert len(prints) > 4 * simhash.LEAF_ROWS
    near = np.nonzero(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 3)
    links = [simhash.leaf_links(prints, shift, 3, 1) for shift in (0, 32)]
    found = components.local_components(len(prints), *map(np.concatenate, zip(*links)))
    assert (found == components.local_components(len(prints), *near)).all()


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 40)] + [(100, 90), (7, 7)], "a long, b long")
    got = {r["node"]: r["component"] for r in components.connected_components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {90: 90, 100: 90}


def test_patterns_of_personal_data():
    text = "x a.b@c.de, 10.0.0.255 and 300.1.1.1; card 4111 1111 1111 1111, tel +1 (614) 555-8001. x" + "9" * 50_000
    found = [(k, text[a:b]) for k, a, b in pii.pattern_spans(text)]
    assert found == [("email", "a.b@c.de"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (614) 555-8001")]
    assert pii.mask(text[:22], pii.pattern_spans(text[:22])) == "x [EMAIL], [IP]"


def test_patterns_match_the_plain_expressions():
    def plain(text):
        spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
        for kind, pattern, least, most in (("card", r"[0-9]([ -]?[0-9])+", 13, 19), ("phone", r"\+[0-9][ ().0-9-]+[0-9]", 9, 15)):
            for m in re.finditer(pattern, text):
                digits = [int(c) for c in m[0] if c.isdigit()]
                luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
                if least <= len(digits) <= most and (kind == "phone" or luhn):
                    spans.append((kind, *m.span()))
        return spans

    rng = random.Random(14)
    for _ in range(5000):
        text = "".join(rng.choice(["a", "Z", "@", ".", "-", "+", " ", "(", ")", "\n", "00", "1.2.3", "4111 1111-1111 1111", str(rng.randrange(999))])
                       for _ in range(rng.randrange(25)))
        assert pii.pattern_spans(text) == plain(text), text
    assert pii.pattern_spans("0" * 5000 + ".1.1.1") == [("ip", 0, 5006)]


def test_tagger_finds_labelled_spans_and_keeps_patterns(spark, docs, no_docs):
    model = pii.train_tagger([" ".join(WORDS)] * 3)
    x, tags = pii.labelled_windows([" ".join(WORDS[::-1])], 300, seed=5)
    inside = tags > 0
    assert (char_tagger.decode(model, x)[inside] == tags[inside]).mean() > 0.8
    text = "call (614) 555-8001 or write to a.b@c.de today"
    base, added = pii.find_spans(model, [text])[0]
    assert base == [("email", 32, 40)] and all(b <= 32 or a >= 40 for _, a, b in added)
    assert pii.personal_data(docs).count() == docs.count()
    assert pii.mask_documents(no_docs).columns == no_docs.columns


def test_toxicity_on_held_out_texts():
    rng = random.Random(3)
    bad = ["nastygrub", "vilemuck", "rotpest"]  # invented insults

    def text(toxic):
        words = sentence(rng, 60).split()
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(bad) + rng.choice(["", "s", "ly"]))
        return " ".join(words)

    labels = [i % 4 == 0 for i in range(900)]
    texts = [text(y) for y in labels]
    model = toxicity.train_model(texts[:600], [int(y) for y in labels[:600]])
    right = [(model.score(t) >= 0.5) == y for t, y in zip(texts[600:], labels[600:])]
    assert np.mean(right) > 0.95
    assert 0 <= toxicity.train_model([], []).score(None) <= 1


def test_toxicity_of_a_table_never_sees_held_out_labels(spark, no_docs):
    rng = random.Random(15)
    texts = {i: sentence(rng, 40) + (" vilemuck vilemuckery rotpest" if i % 4 == 0 else "") for i in range(600)}  # invented insults
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 5 == 0}
    docs = spark.createDataFrame([(i, t, 7.0) for i, t in texts.items()] + [(None, None, 1.0), (3, texts[3], 7.0)], "doc_id long, text string, score double")
    labels = lambda flip: spark.createDataFrame([(i, int((i % 4 == 0) != (flip and i in held))) for i in texts], "doc_id long, toxic int")
    scores = [toxicity.score_texts(docs, toxicity.fit_on_labels(docs, toxicity.training_labels(labels(flip)))).toPandas() for flip in (False, True)]
    assert len(scores[0]) == 602 and (scores[0].score == scores[1].score).all() and scores[0].score.between(0, 1).all()
    seen = scores[0][scores[0].doc_id.isin(held)]
    assert ((seen.score >= 0.5) == (seen.doc_id % 4 == 0)).mean() > 0.95
    kept = toxicity.drop_toxic(docs, labels(False))
    assert kept.columns == docs.columns and kept.where("doc_id % 4 = 0").count() < 10
    assert toxicity.drop_toxic(no_docs, labels(False)).count() == 0


def test_repeated_passages(spark, no_docs):
    rng = random.Random(6)
    passage = ". ".join(sentence(rng, 12) for _ in range(6)) + "."
    rows = [(i, f"{sentence(rng, 40)}. {passage if i in (3, 8) else ''} {sentence(rng, 30)}.") for i in range(12)] + [(50, None), (None, passage)]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    ids = lambda part: set(part.doc_id.fillna(-1))
    assert ids(got) == {3, 8, -1} and ids(got[got.removed]) == {8, -1} and set(got.first_doc_id) == {3}
    assert passages.repeated_passages(no_docs).count() == 0


def test_passages_of_short_sentences_repeat(spark):
    rng = random.Random(7)
    short = "\n".join(sentence(rng, 4) + "." for _ in range(15))
    unspaced = "".join(chr(rng.randrange(0x4E00, 0x9000)) + "\u3002" * (i % 12 == 11) for i in range(96))
    rows = [(i, f"{sentence(rng, 30)}.\n{short if i in (1, 4) else unspaced if i in (2, 5) else ''}\n{sentence(rng, 5)}.") for i in range(7)]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).toPandas()
    assert set(got.doc_id) == {1, 2, 4, 5} and set(got[got.removed].doc_id) == {4, 5}
    for doc_id, passage in ((4, short), (5, unspaced)):
        own = got[got.doc_id == doc_id]
        assert (own.end - own.start).sum() > 0.8 * len(passage)


def test_all_paragraphs_of_a_bucket_are_compared(spark, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK_ROWS", 10)
    monkeypatch.setattr(passages, "band_keys", lambda texts: np.zeros((len(texts), passages.BANDS), dtype=np.int64))
    rng = random.Random(8)
    texts = [sentence(rng, 40) for _ in range(30)]
    texts += [t + " end" for t in texts]
    hashes = rng.sample(range(1000), 60)
    units = spark.createDataFrame([*zip(hashes, texts)] * 2, "hash long, text string")
    got = {frozenset(r) for r in passages.similar_pairs(units).collect()}
    assert got == {frozenset((hashes[i], hashes[i + 30])) for i in range(30)}


def test_bands_find_nearly_all_similar_paragraphs():
    rng = random.Random(12)
    texts = [sentence(rng, 45) for _ in range(1500)]
    near = [" ".join(t.split()[rng.randrange(5):]) for t in texts]
    a, b = passages.band_keys(texts), passages.band_keys(near)
    both = [(set(passages.shingles(x)), set(passages.shingles(y))) for x, y in zip(texts, near)]
    similar = np.array([len(x & y) >= passages.SIMILARITY * len(x | y) for x, y in both])
    assert similar.sum() > 1000 and (a == b).any(axis=1)[similar].mean() > 0.985
    assert not (a[1:] == b[:-1]).any() and (passages.band_keys(texts[5:6]) == a[5]).all()


def test_repeated_sentences_match_brute_force(spark):
    """Long documents of single-sentence lines, some copied or nearly copied, against a comparison of all pairs."""
    rng = random.Random(13)
    pool = [sentence(rng, 25) + "." for _ in range(60)]
    pool += [p[:-1] + " more." for p in pool[:20]]
    docs = [[rng.choice(pool) if rng.random() < 0.3 else sentence(rng, 25) + "." for _ in range(12)] for _ in range(40)]
    got = passages.repeated_passages(spark.createDataFrame([(i, "\n".join(d)) for i, d in enumerate(docs)], "doc_id long, text string")).toPandas()
    lines = [(i, sum(len(x) + 1 for x in d[:k]), x) for i, d in enumerate(docs) for k, x in enumerate(d)]
    sets = [passages.shingles(x) for _, _, x in lines]
    links = [(i, j) for i in range(len(lines)) for j in range(i) if len(sets[i] & sets[j]) >= passages.SIMILARITY * len(sets[i] | sets[j])]
    label = components.local_components(len(lines), *np.array(links).T)
    expected = {lines[i][:2]: label[i] for i in range(len(lines)) if (label == label[i]).sum() > 1}
    assert set(zip(got.doc_id, got.start)) == set(expected)
    groups = got.assign(own=[expected[key] for key in zip(got.doc_id, got.start)])
    assert (groups.groupby("passage_id").own.nunique() == 1).all() and (groups.groupby("own").passage_id.nunique() == 1).all()
    kept = got[~got.removed].set_index("passage_id")
    assert len(kept) == got.passage_id.nunique()
    for row in got.itertuples():
        assert (row.doc_id, row.start) >= (kept.doc_id[row.passage_id], kept.start[row.passage_id])


@pytest.mark.parametrize("page, text", [
    ("<p>One<p>Two &amp; <b>three</b>", "One\n\nTwo & three"),
    ("<ul><li>a<li>b<ol><li>c</ol></ul>", "- a\n- b\n  1. c"),
    ("<table><tr><td>aa<td>b<tr><th>c</th><th>dd</table>", "aa  b\nc   dd"),
    ("<title>t</title><div style='display: none'>no</div>x<script>'</p>'</script><!-- no -->y", "xy"),
    ("<html><head><meta charset=x><title>t</title><p>a<p>b", "a\n\nb"), ("<head><link rel=x>\n text", "text"),
    ("<table><tbody><td>a<td>b<tr><td>c</table>", "a  b\nc"), ("<table><td>a<td>b</table>", "a  b"),
    ("<table><tbody><form><tr><td>a<td>b</tr></form>loose</tbody></table>", "loose\na  b"),
    ("<math><mi>x</mi></math> <svg><defs/><desc>no</desc><text>y</text></svg> <textarea>a <b> &amp;</textarea>", "x y a <b> &"),
    ("<pre>x\n  y</pre>", "x\n  y"), (None, ""), ("", ""), ("a < b", "a < b"), ("<div>" * 5000 + "deep", "deep")])
def test_page_text(page, text):
    assert html_text.page_text(page) == text


@pytest.mark.parametrize("page, length", [("<a" * 100_000, 200_000), ('<a "' * 50_000 + ">x", 1), ("<b>x" + "<a " * 100_000, 300_000), ("x<!--" * 50_000, 1)])
def test_broken_markup_takes_linear_time(page, length):
    assert len(html_text.page_text(page)) == length


def test_shown_text_stays_and_wide_cells_do_not_pad_others():
    assert html_text.page_text('<p aria-hidden="true">seen <i hidden>not</i>') == "seen"
    page = "<table><tr><td>" + "w" * 20_000 + "<td>x" + "<tr><td>a<td>b" * 2000
    text = html_text.page_text(page)
    assert len(text) < len(page) and text.endswith("a  b")


def test_pages_of_a_table(spark):
    rows = [(1, "<p>a", "x"), (1, "<p>a", "x"), (None, None, None), (2, "", "y")]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    got = html_text.extract_text(pages).collect()
    assert sorted((r["page_id"] or 0, r["text"]) for r in got) == [(0, ""), (1, "a"), (1, "a"), (2, "")]
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(8)
    v = rng.normal(size=(600, 8))
    v[50:350] = v[50]  # half of all vectors are equal
    rows = [(i, [float(x) for x in w]) for i, w in enumerate(v)] + [(700, None), (800, [0.0] * 8), (900, [float("nan")] * 8), (None, [1.0] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(frame, frame.where("vec_id % 100 = 0"), k=5).toPandas()
    assert set(got.query_id) == {0, 100, 200, 300, 400, 500}
    hits = 0
    for q, own in got.groupby("query_id"):
        d = np.sqrt(np.square(v - v[q]).sum(axis=1))
        d[q] = np.inf
        hits += np.isclose(np.sort(d)[:5], own.sort_values("rank")["score"]).sum()
    assert hits >= 0.9 * 30
    assert neighbours.nearest_neighbours(frame.where("vec_id > 690"), frame).count() == 0


def test_repeated_vectors_leave_room_for_others(spark):
    rows = [(i, [1.0, float(i)]) for i in range(30) for _ in range(8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest_neighbours(frame, frame.where("vec_id = 0"), k=5).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [1, 2, 3, 4, 5]


def test_queries_are_sent_once_to_a_part(spark, monkeypatch):
    """Leaves share parts of bounded size; a query that visits them all costs a row for each part, not for each leaf."""
    places = neighbours.deal_leaves({0: 3, 1: 4, 2: 25, 4: 9, 5: 2}, 10)
    assert places == {0: (0, 1), 1: (0, 1), 2: (1, 3), 4: (4, 1), 5: (5, 1)}
    sent = []
    monkeypatch.setattr(neighbours, "_best", lambda found, k: sent.append(found) or found)
    rng = np.random.default_rng(3)
    frame = spark.createDataFrame([(i, [float(x) for x in rng.normal(size=32)]) for i in range(3000)], "vec_id long, embedding array<double>")
    neighbours.nearest_neighbours(frame, frame.where("vec_id % 100 = 0"), k=5)
    assert sent[-1].count() <= 30 * 5 * 2


def test_nearest_of_far_off_and_equal_vectors():
    """Distances that rounding blurs are told apart, equal ones go by id, and a query never finds itself."""
    vectors = np.array([[1e8, 0.0], [1e8, 1e-3], [1e8, 2e-3], [1e8, 1e-3], [0.0, 0.0], [1e200, 0.0]])
    asked = pd.DataFrame({"vec_id": [10], "vector": [vectors[0]]})
    got = neighbours._top(asked, np.array([10, 13, 12, 11, 14, 15]), vectors, 3)
    assert list(got["vec_id"]) == [11, 13, 12] and np.allclose(got["score"], [1e-3, 1e-3, 2e-3])


def test_walk_goes_on_until_leaves_hold_enough():
    nodes = [(np.arange(6.0)[:, None], [-1, -2, -3, -4, -5, -6])]
    assert neighbours.best_bins(nodes, np.zeros(1), 1, dict.fromkeys(range(6), 2), 5) == [0, 1, 2]


def test_archive_round_trip(spark, tmp_path):
    rows = [(4, "http://a/4", "<p>é</p>"), (2, "http://a/2", "<p>é</p>"), (3, None, None), (9, "u", ""), (None, "u", "z"), (5, "u v", "WARC/1.1\r\n\r\n" * 9)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in warc.archive_pages(frame, f"file://{tmp_path}/w").collect()}
    assert (got[4]["record_type"], got[4]["refers_to"], got[4]["payload_bytes"]) == ("revisit", 2, 9)
    assert got[2]["html"] == "<p>é</p>" and got[9]["refers_to"] == 3 and got[5]["html"] == rows[5][2]
    assert got[4]["payload_digest"] == warc.payload_digest("<p>é</p>".encode()) and len(got) == 6
    assert warc.archive_pages(frame.limit(0), f"file://{tmp_path}/none").count() == 0


def test_normalised_archive_has_a_member_per_record():
    parts = [warc.format_record(i, "u", b"x" * i * 1000, "D", None) for i in range(5)]
    zipper = zlib.compressobj(wbits=warc.GZIP)
    out = io.BytesIO()
    index = warc.normalise(io.BytesIO(zipper.compress(b"".join(parts)) + zipper.flush()), out)
    assert [zlib.decompress(out.getvalue()[o:o + n], warc.GZIP) for o, n in index] == parts
