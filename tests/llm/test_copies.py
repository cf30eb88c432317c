"""Near copies and repeated passages against brute force over small texts built here."""

from functools import partial
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerflow.llm import repeats, simhash
from ledgerflow.llm.common import components
from ledgerflow.llm.packing import pack
from ledgerflow.llm.repeats import remove_repeats

DOCS = "doc_id bigint, text string, kept string, fp string"


def test_fingerprint_counts_bits():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d", b"c d e")]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint(b" A b\tC d\ne ") % (1 << 64) == want
    assert simhash.fingerprint(b"  ") == 0
    assert simhash.fingerprint(b"one") % (1 << 64) == xxhash.xxh64_intdigest(b"one", 42)


def test_links_connect_all_close_fingerprints(spark, monkeypatch):
    rng = np.random.default_rng(5)
    values = {int(x) for x in rng.integers(-2**63, 2**63 - 1, 20)}
    for value in list(values)[:4]:
        for _ in range(25):
            bits = rng.choice(64, rng.integers(1, 5), replace=False)
            flipped = (value % (1 << 64)) ^ sum(1 << int(b) for b in bits)
            values.add(flipped - (flipped >> 63 << 64))
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in combinations(values, 2):
        if ((a ^ b) % (1 << 64)).bit_count() <= 2:
            a, b = sorted((top(a), top(b)))
            root[b] = a
    want = {v: top(v) for v in values if sum(top(v) == top(w) for w in values) > 1}
    prints = spark.createDataFrame([(v,) for v in values], "fp bigint")
    for small in (64, 3):
        monkeypatch.setattr(simhash, "SMALL_BLOCK", small)
        got = {r["node"]: r["component"] for r in components(simhash.close_links(prints)).collect()}
        assert got == want


def test_near_duplicates_with_copies_and_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(7, text), (3, text), (5, text), (1, "something else altogether here"), (9, None), (8, ""), (None, text)]
    out = simhash.near_duplicates(spark.createDataFrame([(*r, "x", "x") for r in rows], DOCS)).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in out) == [(0, 3), (1, 1), (3, 3), (5, 3), (7, 3), (8, 8), (9, 8)]
    assert simhash.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_documents_without_an_id_of_their_own_stay_apart(spark):
    text = lambda k: " ".join(f"{k}w{i}" for i in range(300))
    rows = [(None, text("a")), (None, text("b")), (1, text("c")), (1, text("d")), (2, text("e")), (3, text("e")), (3, text("e"))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("n_chars", F.length("text"))
    first = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted(r["text"] for r in first.collect()) == [text(k) for k in "abcde"]
    passage = " ".join(f"passage{i}" for i in range(100))
    docs = spark.createDataFrame([(1, f"one {passage}"), (1, f"two {passage}"), (None, "three")], "doc_id bigint, text string")
    out = corpus_pipeline.cut_repeats(spark, docs.withColumn("n_chars", F.length("text")), "").collect()
    assert sorted(r["text"].strip() for r in out) == ["one", "three", "two"]


def test_pipeline_returns_the_remaining_text(spark, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "pack", partial(pack, window=100))
    passage = " ".join(f"passage{i}" for i in range(60))
    rows = [(i, f"é{i} " * 90 + passage * (i % 2) + f"end{i}", "k", "l", "r") for i in range(8)] + [(None, None, "k", "l", "r"), (9, "", "k", "l", "r")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, KEY string, left string, rest string").withColumn("n_chars", F.length("text"))
    kept = corpus_pipeline.cut_repeats(spark, corpus_pipeline.drop_near_copies(spark, docs, ""), "")
    assert kept.columns == docs.columns
    want = {r["doc_id"]: r["text"] or "" for r in kept.collect()}
    assert sum("passage" not in text for text in want.values()) == len(want)
    got = {i: b"" for i in want}
    for r in sorted(corpus_pipeline.pack_sequences(spark, kept, "").collect(), key=lambda r: r["piece"]):
        assert len(r["content"]) == r["length"] <= r["width"]
        got[r["doc_id"]] += bytes(r["content"])
    assert {i: text.decode() for i, text in got.items()} == want


def cut(texts, least):
    seen = {}
    for text in texts:
        for p in range(len(text) - least + 1):
            seen[text[p:p + least]] = seen.get(text[p:p + least], 0) + 1
    for text in texts:
        gone = {q for p in range(len(text) - least + 1) if seen[text[p:p + least]] > 1 for q in range(p, p + least)}
        yield (bytes(b for i, b in enumerate(text) if i not in gone), len(gone),
               sum(q - 1 not in gone for q in gone))


@pytest.mark.parametrize("anchor_bytes", [0, 500, repeats.ANCHOR_BYTES])
def test_repeats_match_brute_force(spark, monkeypatch, anchor_bytes):
    monkeypatch.setattr(repeats, "ANCHOR_BYTES", anchor_bytes)
    rng = np.random.default_rng(2)
    word = lambda n: "".join(rng.choice(list("abé "), n))
    shared = [word(90), word(150), word(60)]
    texts = [word(rng.integers(0, 80)) + shared[i % 3] + word(40) + shared[i % 2][:75] for i in range(40)]
    texts += ["ab" * 100, "", None, "short", "z" * 64, "y" * 65, texts[0], texts[0]]
    df = spark.createDataFrame([(i, t, "x", "x") for i, t in enumerate(texts)], DOCS)
    out = {r["doc_id"]: r for r in remove_repeats(df, 64).collect()}
    assert len(out) == len(texts)
    for i, want in enumerate(cut([(t or "").encode() for t in texts], 64)):
        assert (bytes(out[i]["kept"]), out[i]["n_removed"], out[i]["n_spans"]) == want
    assert remove_repeats(spark.createDataFrame([], DOCS)).count() == 0
