"""Scores, tokens, languages and packing of small texts built here."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerflow.llm import byte_bpe, ppm
from ledgerflow.llm.language_id import PieceModel, identify_languages, piece_counts, pieces, vocabulary_path
from ledgerflow.llm.packing import bucket_widths, pack
from ledgerflow.llm.ppm import DISCOUNT, END, ORDER, START

DOCS = "doc_id bigint, text string, lang string, score string"


def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)


def test_chances_after_any_context_add_up_to_one():
    keys, counts = ppm.summed(ppm.strings([b"abracadabra", b"abrakadabra"], 3)[0], np.ones(24, np.int64))
    pairs = np.zeros((256, 256))
    triples = np.unique(keys & ppm.mask(2))
    np.add.at(pairs, ((triples >> 8) & 255, triples & 255), 1)
    for context in (b"abr", b"zzz", b"zab"):
        asked = (int.from_bytes(context, "big") << 8) + np.arange(256)
        every, number = ppm.summed(np.concatenate([keys, asked]), np.concatenate([counts, np.zeros(256, np.int64)]))
        logs = ppm.code_lengths(every, number, pairs, 3)
        assert (10 ** logs[np.isin(every, asked)]).sum() == pytest.approx(1)


def plain_model(texts, order):
    """log10 probability of a text by recursion over ever shorter contexts, from the counts of ``texts``."""
    counts = [Counter() for _ in range(order + 1)]
    padded = lambda text: [START] * order + list(text) + [END]
    for text in texts:
        symbols = padded(text)
        counts[order].update(tuple(symbols[i - order:i + 1]) for i in range(order, len(symbols)))
    for size in range(order - 1, -1, -1):       # a shorter context counts a byte once for each longer one that has seen it
        counts[size].update(string[1:] for string in counts[size + 1])

    def chance(context, byte, seen):
        size = len(context)
        here = {s[-1]: n for s, n in counts[size].items() if s[:-1] == context and s[-1] not in seen}
        total = sum(here.values())
        if byte in here:
            return (here[byte] - DISCOUNT) / total
        away = DISCOUNT * len(here) / total if here else 1.0
        seen = seen | here.keys()
        return away * (chance(context[1:], byte, seen) if size else 1 / (256 - len(seen)))

    def score(text):
        symbols = padded(text)
        return sum(math.log10(chance(tuple(symbols[i - order:i]), symbols[i], frozenset())) for i in range(order, len(symbols)))

    return score


def test_scores_equal_a_plain_recursive_model(spark, monkeypatch):
    rng = np.random.default_rng(12)
    rows = [(i, " ".join(rng.choice(["Tea", "tee", "é", "time", "to", "x"], rng.integers(0, 9))), None, "x") for i in range(70)]
    rows += [(700, "same id", None, "x"), (700, "same id", None, "x"), (None, "TEA time", None, "x"), (900, "y" * 40, None, "x")]
    learnt = [t for i, t, *_ in rows if i is None or zlib.crc32(str(i).encode()) % 5 != 1]
    assert 0 < len(learnt) < len(rows)
    score = plain_model([t.lower().encode() for t in learnt], ORDER)
    words = Counter(w for t in learnt for w in [*t.lower().split(), None])      # None: the end of a text
    rest = words.total() + 0.5 * (len(words) + 1)
    for block_bytes, slot_keys in ((1 << 20, 1 << 20), (15, 7)):                 # one block, then over 64 with parts answered in slots
        monkeypatch.setattr(ppm, "BLOCK_BYTES", block_bytes)
        monkeypatch.setattr(ppm, "SLOT_KEYS", slot_keys)
        out = {(r["doc_id"], r["n_tokens"]): r for r in ppm.score_texts(spark.createDataFrame(rows, DOCS)).collect()}
        for i, text, *_ in rows:
            tokens = [*text.lower().split(), None]
            got = out[i, len(tokens)]
            assert got["score"] == pytest.approx(score(text.lower().encode()), rel=1e-5)
            assert got["base_score"] == pytest.approx(sum(math.log10((words[w] + 0.5) / rest) for w in tokens))
            assert (got["n_known"], got["train_tokens"]) == (sum(words[w] > 0 for w in tokens), words.total())


def test_known_text_scores_higher(spark):
    line = "the quick brown fox jumps over the lazy dog "
    rows = [(i, line * 3, None, "x") for i in range(40)] + [(100, "zq xv jjk wpf", None, "x"), (101, None, None, "x")]
    out = {r["doc_id"]: r for r in ppm.score_texts(spark.createDataFrame(rows, DOCS)).collect()}
    assert len(out) == 42 and {r["held_out"] for r in out.values()} == {True, False}
    assert out[0]["n_tokens"] == 28 and out[0]["n_known"] == 28 and out[101]["n_tokens"] == 1
    assert out[0]["score"] / len(line * 3) > out[100]["score"] / 13
    assert ppm.score_texts(spark.createDataFrame([], DOCS)).count() == 0


def test_bpe_round_trip(spark):
    texts = ["", None, "Ein Käse, 42!  \n\n we'll ' s", "a" * 1000 + " " * 3 + "é", "　x \t", "<|endoftext|>"]
    df = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], DOCS)
    out = {r["doc_id"]: r for r in byte_bpe.encode_documents(df, rank_file()).collect()}
    with open(rank_file(), "rb") as f:
        whole = byte_bpe.encoding(f.read())
    for i, text in enumerate(texts):
        assert bytes(out[i]["decoded"]) == (text or "").encode()
        assert out[i]["ids"] == whole.encode_ordinary(text or "")


def test_long_texts_split_at_safe_places(monkeypatch):
    with open(rank_file(), "rb") as f:
        whole = byte_bpe.encoding(f.read())
    text = ("it's 12 o'clock  \n now...  " + " " * 90 + "x" * 70 + "é ") * 20
    want = whole.encode_ordinary(text)
    for size in (3, 10, 50):
        monkeypatch.setattr(byte_bpe, "LONG_TEXT", size)
        assert byte_bpe.encode(whole, text) == want


def test_word_chance_sums_all_segmentations():
    known = {bytes([b]): b for b in range(256)} | {b"ab": 256, b"bc": 257, b"abc": 258}
    counts = np.array([Counter({97: 3, 98: 2, 99: 1, 256: 4, 257: 2, 258: 1})[i] for i in range(259)], float)[None]
    model = PieceModel(["x"], np.ones(1), counts, known)
    p = (counts[0] + 0.05) / (counts[0] + 0.05).sum()
    want = p[97] * p[98] * p[99] + p[256] * p[99] + p[97] * p[257] + p[258]
    assert model.word_scores([b"abc"])[0, 0] == pytest.approx(np.log(want))
    assert np.isfinite(model.word_scores([b"abc" * 500])).all()


def test_long_pieces_count():
    with open(vocabulary_path(), "rb") as file:
        model = file.read()
    known = pieces(model)
    longest = max(known, key=len)
    counts = piece_counts({longest.decode().strip(): 1}, model)
    assert len(longest) > 12 and counts[known[longest]] == counts.sum() == 1
    scores = PieceModel(["x"], np.ones(1), counts[None], known).word_scores([longest, longest * 2])[:, 0]
    chance = np.log(1.05 / (1 + 0.05 * len(known)))
    assert scores == pytest.approx([chance, 2 * chance], abs=1e-6)


def test_languages_of_unseen_texts(spark):
    words = {"en": "the of and to in that was with for".split(), "de": "der die und den von das mit ist nicht".split()}
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(words[lang], 12)), lang, "x") for i in range(200) for lang in [("en", "de")[i % 2]]]
    rows += [(900, None, "en", "x"), (901, "12 !?", "en", "x"), (902, "", None, "x")]
    out = identify_languages(spark.createDataFrame(rows, DOCS), vocabulary_path()).collect()
    truth = {r[0]: r[2] for r in rows}
    assert all(r["lang_pred"] == truth[r["doc_id"]] for r in out if r["doc_id"] < 900)
    assert all((r["lang_pred"], r["score"]) == ("und", 0.0) for r in out if r["doc_id"] >= 900)


def test_bucket_widths_pad_least():
    lengths, counts = np.array([1, 2, 9, 10, 50]), np.array([5, 5, 1, 9, 2])
    assert bucket_widths(lengths, counts, 3) == [2, 10, 50]
    assert bucket_widths(lengths, counts, 9) == lengths.tolist()


def test_packed_pieces_cover_texts_and_fill_batches(spark):
    rows = [(i, "x" * (i % 37), None, "x") for i in range(300)] + [(999, None, None, "x")]
    out = pack(spark.createDataFrame(rows, DOCS), window=16, buckets=3, batch_tokens=64).collect()
    total = Counter()
    for r in out:
        total[r["doc_id"]] += r["length"]
        assert r["length"] <= r["width"] <= 16
    assert all(total[i] == len(t or "") for i, t, *_ in rows)
    batches = Counter((r["width"], r["batch_id"]) for r in out)
    assert all(w * n <= 64 for (w, _), n in batches.items())
    for width in {w for w, _ in batches}:
        assert sum(n < 64 // width for (w, _), n in batches.items() if w == width) <= 1
    assert pack(spark.createDataFrame([], DOCS)).count() == 0


def test_scores_do_not_depend_on_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"word{i % 7} of text number {i}") for i in range(200)], "doc_id bigint, text string")
    scores = lambda: sorted(tuple(round(x, 3) for x in r) for r in ppm.score_texts(docs).collect())
    whole = scores()
    monkeypatch.setattr(ppm, "BLOCK_BYTES", 4200 // (ppm.MERGE_FAN + 4))      # more blocks than one merge takes
    assert scores() == whole
