"""Source mixing and the divergence audit against plain Python over small texts built here."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm.divergence import audit, block_gaps
from ledgerflow.llm.mixing import WEIGHTS, mix, word_count

DOCS = "doc_id bigint, text string, lang string, source string, size string, docs string, taken string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", "x", "x") for r in rows], DOCS)


def fair_targets(sizes, total_share=1.5):
    """Deal the words out by weight, and again what exceeds twice a source's words, until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(names)}
    full, left = {}, total_share * sum(sizes.values())
    while True:
        rest = [s for s in names if s not in full]
        level = left / sum(weight[s] for s in rest) if rest else 0
        over = [s for s in rest if level * weight[s] > 2 * sizes[s]]
        if not over:
            return full | {s: level * weight[s] for s in rest}
        for s in over:
            full[s] = 2.0 * sizes[s]
            left -= full[s]


def test_word_count(spark):
    texts = [None, "", "  \t\n", "a", " a  b\x0bc d\r\ne ", "x" * 9]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(word_count(F.col("text"))).collect()
    assert [r[0] for r in rows] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(3)
    sources = ["hot"] * 400 + ["b", "B", "é", None, ""] * 60 + ["tiny"] * 3 + ["silent"] * 2
    rows = [(i, None if s == "silent" else "w " * int(rng.integers(0, 80)), "en", s) for i, s in enumerate(sources)]
    rows += [(None, "a b c", None, "b")] * 5 + [(7, "a b c", None, "b")] * 5
    docs = table(spark, rows)
    out = mix(docs).collect()
    assert len(out) == len(rows)
    assert sorted(map(str, out)) == sorted(map(str, mix(docs.repartition(5)).collect()))
    sizes, taken, target = Counter(), Counter(), {}
    source = dict(enumerate(sources))
    for r in out:
        s = source[r["doc_id"]] if r["size"] != 3 or r["doc_id"] not in (None, 7) else "b"
        sizes[s] += r["size"]
        taken[s] += r["taken"]
        target[s] = r["target"]
        assert r["taken"] == r["copies"] * r["size"] and 0 <= r["copies"] <= 2
    assert target == pytest.approx(fair_targets(sizes))
    for s in target:
        assert abs(taken[s] - target[s]) <= (2 if sizes[s] > 300 else 80)
    assert mix(table(spark, [])).count() == 0


def test_preferred_documents_come_more_often(spark):
    docs = spark.range(900).select(F.col("id").alias("doc_id"), F.concat(F.lit("one two "), "id").alias("text"), F.lit("s").alias("source"),
                                   F.when(F.col("id") % 3 == 0, 3).when(F.col("id") % 3 == 1, 1).alias("grade"))
    out = mix(docs, total_share=0.5, preference="grade").groupBy((F.col("doc_id") % 3).alias("kind")).agg(F.avg("copies").alias("copies")).collect()
    copies = {r["kind"]: r["copies"] for r in out}
    assert copies[0] == pytest.approx(0.9, abs=0.06) and copies[1] == pytest.approx(0.3, abs=0.08) and copies[2] == pytest.approx(0.3, abs=0.08)


def test_blocks_price_every_pair():
    prices = np.random.default_rng(1).integers(1, 9, (40, 5)) * 10**8
    want = {(g, h): sum((int(p) - int(q)) ** 2 // (int(p) + int(q)) for p, q in prices[:, [g, h]]) for g in range(5) for h in range(g + 1, 5)}
    assert {(g, h): v for g, h, v in block_gaps(prices)} == want


def plain_audit(rows, least, top):
    found, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        found[lang, source].update(terms)
        docs[lang].update(set(terms))
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = [s for known, s in groups if known == lang]

        def prices(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        q, of = prices(sum((found[lang, s] for s in sources), Counter())), {s: prices(found[lang, s]) for s in sources}
        gap = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(-sum(gap(of[s][t], of[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-gap(of[s][t], q[t]), t.encode()) for t in kept if found[lang, s][t] and of[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                yield from ((lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1))


def test_audit_matches_plain_python(spark):
    rng = np.random.default_rng(4)
    words = ["Ab", "aB", "é", "É", "x1y", "zu", "ça", "q", "日本", "it's", " ", "RARE"]
    rows = [(i, " ".join(rng.choice(words, rng.integers(0, 30))), ["en", "de", None][i % 3], ["a", "b", None, "B", "é"][i % 5]) for i in range(90)]
    rows += [(None, None, "xx", "a"), (1, "", "xx", "b"), (2, "only here", "yy", "a")] + [(3, "copy copy zu", "en", "a")] * 4
    got = [tuple(r) for r in audit(table(spark, rows), 3, 4).collect()]
    assert sorted(got) == sorted(plain_audit(rows, 3, 4))
    assert audit(table(spark, [])).count() == 0
