"""Removal of long repeated passages, found by prefix intervals of a Burrows-Wheeler transform."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import byte_strings, portions, record_batch, stored, table
from ledgerflow.sources.tables import read_table

LEAST = 200             # bytes of a repeated string
ANCHOR = 32             # bytes whose hash anchors a string
SECTIONS = 2            # of the places that an anchor can have in a string
TASK_BYTES = 256 << 10  # text of one transform; its tables then fit a processor cache
ANCHOR_BYTES = 1 << 20  # distinct text up to which one anchor's passages meet in one transform
SCAN_BYTES = 1 << 20    # text searched for anchors at once
OFFSET_BITS = 23        # of an anchor's sort key
GAP = 0xFF              # a byte that UTF-8 doesn't have stands between passages


def hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes, a power of two from 8 on, that start at each position."""
    padded = np.concatenate([text, np.zeros(16, np.uint8)]).tobytes()
    found = np.empty(len(text) + 8, np.uint64)
    for shift in range(8):
        part = np.frombuffer(padded, "<u8", count=(len(padded) - shift) // 8, offset=shift)
        found[shift::8] = part[:len(found[shift::8])]
    found, width = found[:len(text)], 8
    while True:
        found = found * np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
        if width == size:
            return found
        found = found[:-width] * np.uint64(3) + found[width:]
        width *= 2


def smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring keys."""
    n = len(keys)
    rows = np.concatenate([keys, np.full(-n % width, np.iinfo(keys.dtype).max, keys.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def passages(texts: list[bytes], least: int) -> Iterator[tuple[int, int, int, int, int]]:
    """``(text, start, end, anchor, content)`` of the passages that the strings of ``least`` bytes fall into.

    Each string is anchored at the ``ANCHOR`` bytes in it with the smallest hash, so equal strings have equal
    anchors wherever they occur. A passage spans the neighbouring strings that have the same anchor in the same
    section of their length; every string lies in exactly one passage. ``anchor`` is a hash of the bytes that all
    strings with that anchor in that section share, well over half of them, and ``content`` one of the passage.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    begins = ends - sizes
    whole = b"".join(texts)
    view = memoryview(whole)
    step = 1 << (OFFSET_BITS - 1)
    width = -(-(least - ANCHOR + 1) // SECTIONS)
    digest = xxhash.xxh3_64_intdigest
    for base in range(0, max(0, len(whole) - least + 1), step):
        data = np.frombuffer(whole, np.uint8, min(len(whole) - base, step + least - 1), base)
        anchors = hashes(data, ANCHOR)
        offset = np.arange(len(anchors), dtype=np.uint64)
        low = np.uint64((1 << OFFSET_BITS) - 1)
        chosen = (smallest(anchors & ~low | offset, least - ANCHOR + 1) & low).astype(np.int64)
        start = np.arange(len(chosen))
        owner = np.repeat(np.arange(len(texts)), np.diff(np.clip(np.concatenate([[0], ends - base]), 0, len(chosen))))
        sound = np.flatnonzero(start[:len(owner)] + base + least <= ends[owner])
        if not len(sound):
            continue
        section = (chosen - start) // width
        fresh = np.flatnonzero((np.diff(chosen[sound]) != 0) | (np.diff(section[sound]) != 0)
                               | (np.diff(sound) != 1) | (np.diff(owner[sound]) != 0)) + 1
        first, last = sound[np.concatenate([[0], fresh])], sound[np.concatenate([fresh, [len(sound)]]) - 1]
        at, part = chosen[first] + base, section[first]
        left, right = at - part * width, at + least - np.minimum((part + 1) * width - 1, least - ANCHOR)
        own = owner[first]
        for text, a, b, begin, x, y, seed in zip(own.tolist(), (first + base).tolist(), (last + base + least).tolist(),
                                                 begins[own].tolist(), left.tolist(), right.tolist(), part.tolist()):
            anchor, content = digest(view[x:y], seed), digest(view[a:b])
            yield text, a - begin, b - begin, anchor - (anchor >> 63 << 64), content - (content >> 63 << 64)


def suffix_order(text: np.ndarray, least: int) -> np.ndarray:
    """Start positions of all suffixes, sorted by their first bytes, ``least`` of them or more."""
    wide = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    keys = np.zeros(len(text), np.uint64)
    for i in range(8):
        keys = keys << np.uint64(8) | wide[i:i + len(text)]
    width = 8
    while True:
        order = np.argsort(keys)
        ahead = keys[order]
        fresh = np.concatenate([[0], ahead[1:] != ahead[:-1]]).astype(np.int64)
        if width >= least or fresh.sum() == len(text) - 1:
            return order
        rank = np.empty(len(text), np.int64)
        rank[order] = np.cumsum(fresh) + 1
        later = np.zeros(len(text), np.int64)
        later[:-width] = rank[width:]
        keys = (rank * (len(text) + 2) + later).astype(np.uint64)
        width *= 2


def repeated_starts(text: np.ndarray, least: int) -> np.ndarray:
    """Whether the ``least`` bytes that start at each position also start at another one.

    Common prefixes of neighbouring suffixes are derived by increasing length. The suffixes whose prefixes share
    their first l bytes form an interval; putting a byte before them, which the transform does, gives an
    interval of prefixes of l + 1 bytes. A border found at one length thus yields the borders of the next.
    Borders that no length below ``least`` has reached separate nothing: the suffixes on either
    side share ``least`` bytes.
    """
    n = len(text)
    order = suffix_order(text, least)
    before = text[order - 1]                                    # the transform
    by_byte = np.argsort(before, kind="stable")
    moved = np.empty(n, np.int64)                               # where a suffix goes with its preceding byte
    moved[by_byte] = np.arange(n)
    earlier = np.full(n, -1, np.int64)                          # the previous suffix with that preceding byte
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    earlier[by_byte[1:][same]] = by_byte[:-1][same]
    border = np.zeros(n + 1, bool)
    counts = np.bincount(text, minlength=256)
    new = np.unique(np.concatenate([[0], np.cumsum(counts)[:-1]]))
    new = new[new < n]
    border[new] = border[n] = True
    for _ in range(least - 1):
        if not len(new):
            break
        borders = np.flatnonzero(border)
        sizes = borders[np.searchsorted(borders, new, "right")] - new
        starts = np.repeat(new, sizes)
        inside = starts + np.arange(len(starts)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        first = inside[earlier[inside] < starts]                # first in the interval with its preceding byte
        new = moved[first]
        new = new[~border[new]]
        border[new] = True
    found = np.zeros(n, bool)
    shared = ~border[:n]
    found[order[shared]] = True
    found[order[np.flatnonzero(shared) - 1]] = True
    return found


def covered(contents: list[bytes], copies: list[int], least: int) -> list[list[tuple[int, int]]]:
    """For each distinct passage, the ranges covered by strings that also start in another passage or copy.

    A passage counts with its number of copies: if there are several, every string in it starts again elsewhere.
    """
    text = np.frombuffer(bytes([GAP]).join(contents) + bytes([GAP]), np.uint8)
    found = repeated_starts(text, least)
    out, at = [], 0
    for content, number in zip(contents, copies):
        starts = np.flatnonzero(found[at:at + len(content) - least + 1] | (number > 1))
        breaks = np.flatnonzero(np.diff(starts) > least) + 1
        out.append([(int(part[0]), int(part[-1]) + least) for part in np.split(starts, breaks) if len(part)])
        at += len(content) + 1
    return out


def spread_ranges(texts: DataFrame, least: int) -> DataFrame:
    """``anchor, content, ranges`` of passages too many for one transform: each string is counted by itself.

    A string that thousands of passages share is counted before the shuffle, so no task meets all of them.
    """

    def strings(batches):
        types = {"anchor": pa.int64(), "content": pa.int64(), "copies": pa.int64(), "start": pa.int64(),
                 "string": pa.int64()}
        for batch in batches:
            rows = list(zip(*(batch[c].to_pylist() for c in ("anchor", "content", "copies", "passage"))))
            for part in portions(rows, [len(row[-1]) for row in rows], TASK_BYTES):
                keys = ((*row, i, xxhash.xxh3_64_intdigest(passage[i:i + least]))
                        for *row, passage in part for i in range(len(passage) - least + 1))
                yield record_batch([(*row, key - (key >> 63 << 64)) for *row, key in keys], types)

    found = stored(texts.mapInArrow(strings, "anchor bigint, content bigint, copies bigint, start bigint, string bigint"),
                   "spread-strings")
    again = stored(found.groupBy("string").agg(F.sum("copies").alias("n")).where("n > 1").select("string"), "spread-repeats")
    starts = F.array_sort(F.collect_set("start"))
    ends = F.filter("starts", lambda x: ~F.array_contains("starts", x + 1))
    runs = F.arrays_zip(F.filter("starts", lambda x: ~F.array_contains("starts", x - 1)),
                        F.transform(ends, lambda x: x + least))
    return (found.join(again, "string").groupBy("anchor", "content").agg(starts.alias("starts"))
            .select("anchor", "content", runs.cast("array<struct<a:bigint,b:bigint>>").alias("ranges")))


def repeated_ranges(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``doc, sign, ranges``: per text, the byte ranges covered by repeated strings of ``least`` bytes.

    ``doc`` and ``sign`` identify a text: its id and the hash of its content. Only passages whose anchor occurs more
    than once go on, and each distinct one only once. A passage that is alone with its anchor is repeated as a whole;
    others with one anchor meet in one transform, or are spread over tasks if they exceed ``ANCHOR_BYTES``.
    """
    keyed = keyed_texts(docs)

    def scanned(batches):
        types = {"doc": pa.int64(), "sign": pa.int64(), "start": pa.int64(), "end": pa.int64(),
                 "anchor": pa.int64(), "content": pa.int64()}
        for batch in batches:
            names = list(zip(batch["doc"].to_pylist(), batch["sign"].to_pylist()))
            texts = byte_strings(batch["text"])
            for part in portions(list(range(len(texts))), [len(t) for t in texts], SCAN_BYTES):
                yield record_batch([(*names[part[i]], *rest) for i, *rest in
                                    passages([texts[j] for j in part], least)], types)

    found = stored(keyed.mapInArrow(scanned, "doc bigint, sign bigint, start bigint, end bigint, anchor bigint, "
                                             "content bigint"), "passages")
    # Stored, as adaptive execution splits a frequent key only in joins of plain tables.
    again = stored(found.groupBy("anchor").count().where("count > 1").select("anchor"), "frequent-anchors")
    found = stored(found.join(again, "anchor"), "repeated-anchors")
    kinds = stored(found.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(
        F.struct("doc", "sign", "start", "end")).alias("at")).select("anchor", "content", "copies", "at.*"), "distinct-passages")
    size = F.col("end") - F.col("start")
    mixed = stored(kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum(size).alias("bytes"))
                   .where("kinds > 1").select("anchor", "bytes"), "mixed-anchors")
    whole = F.array(F.struct(F.lit(0).cast("bigint").alias("a"), size.alias("b")))
    alone = kinds.join(mixed, "anchor", "left_anti").select("anchor", "content", whole.alias("ranges"))
    texts = stored(kinds.join(mixed, "anchor").join(keyed, ["doc", "sign"])
                   .select("anchor", "content", "copies", "bytes",
                           F.substring(F.col("text").cast("binary"), F.col("start") + 1, size).alias("passage"))
                   .dropDuplicates(["anchor", "content"]), "passage-texts")
    light = F.col("bytes") <= ANCHOR_BYTES
    total = mixed.where(light).agg(F.sum("bytes")).first()[0] or 0
    tasks = math.ceil(total / TASK_BYTES) or 1

    def compared(rows):
        ranges = covered(rows["passage"].to_pylist(), rows["copies"].to_pylist(), least)
        return table([(a, c, [{"a": x, "b": y} for x, y in r]) for a, c, r in
                      zip(rows["anchor"].to_pylist(), rows["content"].to_pylist(), ranges) if r],
                     {"anchor": pa.int64(), "content": pa.int64(),
                      "ranges": pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))})

    met = (texts.where(light).groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks)).alias("task"))
           .applyInArrow(compared, "anchor bigint, content bigint, ranges array<struct<a:bigint,b:bigint>>"))
    hits = stored(alone.union(met).union(spread_ranges(texts.where(~light), least)), "repeated-ranges")
    return (found.join(hits, ["anchor", "content"])
            .select("doc", "sign", F.transform("ranges", lambda r: F.struct(
                (r["a"] + F.col("start")).alias("a"), (r["b"] + F.col("start")).alias("b"))).alias("ranges"))
            .groupBy("doc", "sign").agg(F.flatten(F.collect_set("ranges")).alias("ranges")))


def keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("doc"),
                       F.xxhash64("text").alias("sign"), "doc_id", "text")


def remove_repeats(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    Every byte covered by a string of ``least`` bytes that also starts anywhere else, in the same text or another,
    is removed, at each of its places; ``kept`` is what remains, ``n_spans`` the number of removed runs.
    Matches never cross texts. A null text is empty; rows that repeat a text remove it in each.
    """
    ranges = repeated_ranges(docs, least)

    def cut(batches):
        types = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(),
                 "kept": pa.binary()}
        for batch in batches:
            out = []
            for doc_id, text, spans in zip(batch["doc_id"].to_pylist(), byte_strings(batch["text"]),
                                           batch["ranges"].to_pylist()):
                kept, at, runs = [], 0, 0
                for a, b in sorted((r["a"], r["b"]) for r in spans or []):
                    if a > at or not runs:
                        kept.append(text[at:a])
                        runs += 1
                    at = max(at, b)
                kept = b"".join([*kept, text[at:]])
                out.append((doc_id, len(text), len(text) - len(kept), runs, kept))
            yield record_batch(out, types)

    return (keyed_texts(docs).join(ranges, ["doc", "sign"], "left").select("doc_id", "text", "ranges")
            .mapInArrow(cut, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"))


def repeat_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the removal of repeated passages leaves of every stored document."""
    return (remove_repeats(read_table(spark, tables_dir, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
