"""The trie of conversation beginnings against a plain dictionary of prefixes; all turns are made up for the test."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerflow.llm import prefix_trie

TURNS = "conv_id bigint, turn bigint, role string, text string, path string, slot string"


def plain_trie(talks):
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
            if d:
                children[turns[:d - 1]].add(turns[:d])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * len(node[-1][1] if node else "")
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        yield (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]), leaves[node], saved[node],
               hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("slot_turns", [5, 60, prefix_trie.SLOT_TURNS])
def test_trie_matches_plain_prefixes(spark, monkeypatch, slot_turns):
    monkeypatch.setattr(prefix_trie, "SLOT_TURNS", slot_turns)
    rng = np.random.default_rng(6)
    talks = {c: tuple((["user", "bot"][d % 2], "héy"[:rng.integers(0, 3)]) for d in range(rng.integers(0, 7))) for c in range(1, 120)}
    talks |= {c: (("user", "same start"), ("bot", "same end")) for c in range(2000, 2060)} | {-5: (("user", "x" * 3000),) * 50}
    rows = [(c, d, role, text, "x", "x") for c, turns in talks.items() for d, (role, text) in enumerate(turns)]
    rows += [(None, 0, "user", "nobody's", "x", "x"), (500, None, None, None, "x", "x"), (500, 3, "user", None, "x", "x")]
    talks[500] = (("", ""), ("user", ""))
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id bigint")
    got = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids)
    assert Counter(map(tuple, got.collect())) == Counter(plain_trie(talks))


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
    ids = spark.createDataFrame([(3,), (4,)], "conv_id bigint")
    alone = prefix_trie.prefix_trie(spark.createDataFrame([], TURNS), ids).collect()
    assert [tuple(r) for r in alone] == list(plain_trie({3: (), 4: ()}))
