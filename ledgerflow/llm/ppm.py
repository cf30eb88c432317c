"""Language-model scores by prediction by partial matching over byte contexts."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import byte_strings, fold_of, portions, record_batch, stored, table
from ledgerflow.sources.tables import read_table

ORDER = 5               # bytes of the longest context
DISCOUNT = 0.3          # taken from each count for the escape to shorter contexts
FOLDS, HELD_FOLD = 5, 1
BLOCK_BYTES = 12 << 20  # text whose strings one task gathers and scores
SLOT_KEYS = 4 << 20     # keys that one task looks up
CHUNK_BYTES = 1 << 20   # text whose strings are in memory at once
MERGE_FAN = 32          # tables of counts merged by one group
START, END = 0xFE, 0xFF # bytes that UTF-8 doesn't have: before a text and after it
STRINGS, WORDS = 0, 1   # kinds of counted keys


def strings(texts: list[bytes], order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with its context as one number, text after text, and where each text's numbers start.

    A text of n bytes has n + 1 of them: its end is predicted like a byte.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    gap = bytes([START]) * order
    data = np.frombuffer(b"".join(x for text in texts for x in (gap, text, bytes([END]))), np.uint8)
    n = len(data) - order
    keys = np.zeros(n, np.int64)
    for i in range(order + 1):
        keys <<= 8
        keys |= data[i:i + n]
    starts = np.cumsum(sizes) - sizes
    return keys[data[order:] != START], starts


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def packed(numbers: np.ndarray) -> bytes:
    """Numbers as planes of bytes, lowest first; differences of sorted keys and small counts then compress well."""
    return np.ascontiguousarray(numbers.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Keys in ascending order, as differences."""
    return packed(np.diff(keys, prepend=0))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data))


def pieces(groups: np.ndarray) -> list[np.ndarray]:
    """The places of each group's members, in their order."""
    by_group = np.argsort(groups, kind="stable")
    return np.split(by_group, np.flatnonzero(np.diff(groups[by_group])) + 1) if len(groups) else []


def places(keys: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Where ``asked`` stand among sorted ``keys``; looked up in order, as neighbours share most steps."""
    order = np.argsort(asked)
    found = np.empty(len(asked), np.int64)
    found[order] = np.searchsorted(keys, asked[order])
    return found


def slot_of(keys: np.ndarray, slots: int) -> np.ndarray:
    """Spreads the keys of a part evenly over slots."""
    return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(slots)


def word_keys(words) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64).view(np.int64)


def gathered(texts: list[bytes], learnt: list[bool], order: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Distinct strings and words of some texts, with their counts in those that are learnt from."""
    found = {STRINGS: [], WORDS: []}
    for train in (True, False):
        own = [t for t, x in zip(texts, learnt) if x == train]
        words: Counter = Counter()
        for part in portions(own, [len(t) for t in own], CHUNK_BYTES):
            keys = np.sort(strings(part, order)[0])
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            found[STRINGS].append((keys[first], np.diff(first, append=len(keys)) * train))
            for text in part:
                words.update(text.split())
        found[WORDS].append((word_keys(words), np.fromiter(words.values(), np.int64, len(words)) * train))
    return {kind: summed(*map(np.concatenate, zip(*parts))) for kind, parts in found.items()}


def part_of(kind: int, keys: np.ndarray, parts: int) -> np.ndarray:
    """Strings whose contexts end in the same two bytes go to one part, words to any."""
    own = (keys >> 8) & 0xFFFF if kind == STRINGS else keys & 0xFFFFFF
    return (own * 0x9E3779B1 >> 12) % parts


def mask(size: int) -> int:
    """Selects a byte and the ``size`` bytes before it."""
    return (1 << 8 * (size + 1)) - 1


def code_lengths(keys: np.ndarray, counts: np.ndarray, pairs: np.ndarray, order: int = ORDER) -> np.ndarray:
    """log10 probability of each string's last byte after its context, for all strings of a part.

    The longest context predicts first. If it has seen the byte, the byte's share is its count less a discount;
    what the discounts of all bytes seen leave is the chance to escape to the next shorter context, where the bytes already ruled out are excluded. Bytes that no context has seen share the last
    escape evenly. As in adaptive coding with update exclusion, a shorter context counts a byte once for each
    longer context that has seen it. ``pairs[a, b]`` has these counts for b after a in all learnt texts.
    """
    logs, open_ = np.zeros(len(keys)), np.ones(len(keys), bool)
    byte, last = keys & 0xFF, (keys >> 8) & 0xFF
    ruled_out = None            # per context of the next longer order: which bytes it has seen
    seen_before = np.zeros(len(keys))
    for size in range(order, -1, -1):
        excluded = np.zeros(len(keys))
        if size >= 2:
            own, row = np.unique(keys & mask(size), return_inverse=True)
            if size == order:
                number = np.bincount(row, counts, len(own))
            else:
                number = np.bincount(np.searchsorted(own, longer_keys[number > 0] & mask(size)), minlength=len(own))
            longer_keys = own
            _, context = np.unique(own >> 8, return_inverse=True)
            total, kinds = (np.bincount(context, x)[context][row] for x in (number, (number > 0).astype(float)))
            count = number[row]
        else:
            by_byte = pairs if size else (pairs > 0).sum(0, keepdims=True).astype(float)
            at = last if size else np.zeros_like(last)
            count, total, kinds = by_byte[at, byte], by_byte.sum(1)[at], (by_byte > 0).sum(1)[at]
        if size == 0:
            excluded = ((pairs > 0) @ by_byte[0])[last]
        elif ruled_out is not None:
            longer, its_context, its_row = ruled_out
            here = np.zeros(len(longer))
            here[its_row] = count
            excluded = np.bincount(its_context, here * (longer > 0))[its_context][its_row]
        left, new = total - excluded, kinds - seen_before
        with np.errstate(divide="ignore", invalid="ignore"):
            hit = open_ & (count > 0)
            logs[hit] += np.log10((count[hit] - DISCOUNT) / left[hit])
            open_ &= ~hit
            away = open_ & (new > 0)
            logs[away] += np.log10(DISCOUNT * new[away] / left[away])
        ruled_out = (number, context, row) if size >= 2 else None
        seen_before = kinds
    logs[open_] -= np.log10(np.maximum(1, 256 - seen_before[open_]))
    return logs


def score_texts(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Score every text by a model of all texts outside the held-out fold.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. ``score`` is the log10
    probability of the lower-cased text and its end under contexts of up to ``order`` bytes; ``base_score`` that
    under smoothed word frequencies. A null text is empty and consists of its end alone; repeated rows count
    each. With nothing to learn from, every byte is equally likely.

    Documents fall into blocks of about ``BLOCK_BYTES``. Each block gathers its distinct strings and words; their
    counts merge in a tree, part by part, into one model that no task holds whole; each block then gets back
    the values of just its own strings and words. A part that is asked for many keys answers from several tasks, each
    with a share of the keys, so every value of the model is sent once, however many blocks there are.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"),
                        (fold_of(F.col("doc_id"), FOLDS) == HELD_FOLD).alias("held_out"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES) or 1
    parts = min(1 << 16, 16 + blocks)       # a part is one of the 65,536 pairs of bytes at least
    texts = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int"))
    binary = {"keys": pa.binary(), "counts": pa.binary()}

    def gather(key, rows):
        out = []
        learnt = [not x for x in rows["held_out"].to_pylist()]
        found = gathered([t.lower() for t in byte_strings(rows["text"])], learnt, order)
        for kind, (keys, counts) in found.items():
            part = part_of(kind, keys, parts)
            out += [(key[0].as_py(), kind, int(part[own[0]]), packed_keys(keys[own]), packed(counts[own])) for own in pieces(part)]
        return table(out, {"block": pa.int32(), "kind": pa.int32(), "part": pa.int32(), **binary})

    asked = stored(texts.groupBy("block").applyInArrow(
        gather, "block int, kind int, part int, keys binary, counts binary"), "ppm-strings")

    def merge(key, rows):
        read = {"keys": unpacked_keys, "counts": unpacked}
        keys, counts = summed(*(np.concatenate([read[c](x) for x in rows[c].to_pylist()]) for c in binary))
        return table([(*(k.as_py() for k in key), packed_keys(keys), packed(counts))],
                     {"kind": pa.int32(), "part": pa.int32(), "team": pa.int32(), **binary})

    merged, teams = asked.withColumnRenamed("block", "team"), blocks
    while True:
        merged = (merged.withColumn("team", F.floor(F.col("team") / MERGE_FAN).cast("int"))
                  .groupBy("kind", "part", "team")
                  .applyInArrow(merge, "kind int, part int, team int, keys binary, counts binary"))
        teams = math.ceil(teams / MERGE_FAN)
        if teams == 1:
            break
    model = stored(merged, "ppm-model")

    def totals(batches):
        types = {"what": pa.int32(), "n": pa.int64()}
        for batch in batches:
            for kind, keys, counts in zip(*(batch[c].to_pylist() for c in ("kind", "keys", "counts"))):
                keys, counts = unpacked_keys(keys), unpacked(counts)
                if kind == STRINGS:
                    triples = np.unique(keys[counts > 0] & mask(2))
                    pair, n = summed(triples & mask(1), np.ones(len(triples), np.int64))
                    yield record_batch(list(zip(pair.tolist(), n.tolist())), types)
                else:
                    yield record_batch([(-1, int(counts.sum())), (-2, int((counts > 0).sum()))], types)

    # One number for each pair of neighbouring bytes, 65,536 at most, and two for the words.
    sums = {r["what"]: r["n"] for r in model.mapInArrow(totals, "what int, n bigint").groupBy("what")
            .agg(F.sum("n").alias("n")).collect()}
    pairs = np.zeros((256, 256))
    for pair, n in sums.items():
        if pair >= 0:
            pairs[pair >> 8, pair & 0xFF] = n
    ends = texts.where(~F.col("held_out")).count()
    n_tokens, n_kinds = sums.get(-1, 0) + ends, sums.get(-2, 0) + (ends > 0)

    wanted = asked.groupBy("kind", "part").agg(F.sum(F.octet_length("keys") / 8).alias("n"))
    # One number for each part that is asked for much.
    busy = {(r["kind"], r["part"]): math.ceil(r["n"] / SLOT_KEYS) for r in wanted.where(F.col("n") > SLOT_KEYS).collect()}
    slot = {"kind": pa.int32(), "part": pa.int32(), "slot": pa.int32()}

    def slots(kind, part, keys):
        """The places of the keys that each slot of a part looks up."""
        return [(int(slot_of(keys[own[:1]], busy.get((kind, part), 1))[0]), own) for own in pieces(slot_of(keys, busy.get((kind, part), 1)))]

    def valued(batches):
        for batch in batches:
            for kind, part, keys, counts in zip(*(batch[c].to_pylist() for c in ("kind", "part", "keys", "counts"))):
                keys, counts = unpacked_keys(keys), unpacked(counts)
                values = code_lengths(keys, counts, pairs, order) if kind == STRINGS else counts.astype(float)
                for number, own in slots(kind, part, keys):
                    yield record_batch([(kind, part, number, packed_keys(keys[own]), values[own].tobytes())],
                                       slot | {"known": pa.binary(), "values": pa.binary()})

    def split(batches):
        for batch in batches:
            for block, kind, part, packed_ in zip(*(batch[c].to_pylist() for c in ("block", "kind", "part", "keys"))):
                keys = unpacked_keys(packed_)
                yield record_batch([(kind, part, number, block, packed_keys(keys[own])) for number, own in slots(kind, part, keys)],
                                   slot | {"block": pa.int32(), "keys": pa.binary()})

    def answer(key, known, rows):
        keys, found = unpacked_keys(known["known"][0].as_py()), np.frombuffer(known["values"][0].as_py(), float)
        kind = key[0].as_py()
        out = []
        for block, own in zip(rows["block"].to_pylist(), rows["keys"].to_pylist()):
            value = found[np.searchsorted(keys, unpacked_keys(own))]
            out.append((block, kind, own, value.astype(np.float32 if kind == STRINGS else float).tobytes()))
        return table(out, {"at": pa.int32(), "sort": pa.int32(), "known": pa.binary(), "values": pa.binary()})

    place = "kind int, part int, slot int"
    values = model.select("kind", "part", "keys", "counts").mapInArrow(valued, f"{place}, known binary, values binary")
    questions = asked.select("block", "kind", "part", "keys").mapInArrow(split, f"{place}, block int, keys binary")
    answers = (values.groupBy("kind", "part", "slot").cogroup(questions.groupBy("kind", "part", "slot"))
               .applyInArrow(answer, "at int, sort int, known binary, values binary"))

    def look_up(known, kind):
        own = [i for i, x in enumerate(known["sort"].to_pylist()) if x == kind]
        keys = [unpacked_keys(known["known"][i].as_py()) for i in own]
        value = [np.frombuffer(known["values"][i].as_py(), np.float32 if kind == STRINGS else float) for i in own]
        keys, value = (np.concatenate(x) if x else np.zeros(0) for x in (keys, value))
        by_key = np.argsort(keys)
        return keys[by_key], value[by_key]

    def score(rows, known):
        (string_keys, logs), (words, counts) = look_up(known, STRINGS), look_up(known, WORDS)
        rest = n_tokens + 0.5 * (n_kinds + 1)
        out = []
        ids, held = rows["doc_id"].to_pylist(), rows["held_out"].to_pylist()
        own = [t.lower() for t in byte_strings(rows["text"])]
        for part in portions(list(range(len(own))), [len(t) for t in own], CHUNK_BYTES):
            keys, starts = strings([own[i] for i in part], order)
            distinct = pa.array(keys).dictionary_encode()
            value = logs[places(string_keys, distinct.dictionary.to_numpy())].astype(float)
            scores = np.add.reduceat(value[distinct.indices.to_numpy()], starts)
            split = [own[i].split() for i in part]
            here = list(set().union(*split))
            number = dict(zip(here, counts[places(words, word_keys(here))].tolist()))
            for i, tokens, total in zip(part, split, scores.tolist()):
                count = np.array([*map(number.__getitem__, tokens), ends], float)
                out.append((ids[i], held[i], len(count), int((count > 0).sum()), n_tokens,
                            float(np.log10((count + 0.5) / rest).sum()), total))
        return table(out, {"doc_id": pa.int64(), "held_out": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(),
                           "train_tokens": pa.int64(), "base_score": pa.float64(), "score": pa.float64()})

    return texts.groupBy("block").cogroup(answers.groupBy("at")).applyInArrow(
        score, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
               "base_score double, score double")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every stored document is under a model of the corpus."""
    return score_texts(read_table(spark, tables_dir, "documents"))
