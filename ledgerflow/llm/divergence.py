"""How far the sources of a language differ in their words, and which words set each source apart."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import byte_strings, stored
from ledgerflow.sources.tables import read_table, sized_broadcast

LEAST_DOCS = 10         # documents of a language that hold a kept term
TOP_TERMS = 10
UNIT = 1_000_000_000    # prices are shares of this number
HELD_TERMS = 300_000    # distinct terms that a task counts before it hands them on
PIECE_BYTES = 1 << 20   # of a long text, taken apart at a time
BLOCK_TERMS = 512       # rows of one matrix product
TILE_COLUMNS = 2_048

# Only ASCII letters and everything beyond ASCII stay; capitals become small.
LETTERS = bytes(ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)) + bytes(range(128, 256))


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in lists, a piece of the text at a time."""
    text = text.translate(LETTERS)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, per language and source, summed within the task."""
    found, docs = defaultdict(Counter), defaultdict(Counter)

    def summed() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in found.items():
            of = docs[lang, source]
            for at in range(0, len(terms := list(counts)), 50_000):
                part = terms[at:at + 50_000]
                yield pa.record_batch({"lang": pa.array([lang] * len(part), pa.string()), "source": pa.array([source] * len(part), pa.string()),
                                       "term": pa.array(part, pa.binary()).cast(pa.string()),
                                       "n": pa.array([counts[t] for t in part], pa.int64()),
                                       "docs": pa.array([of[t] for t in part], pa.int64())})
        found.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), byte_strings(batch["text"])):
            seen: set[bytes] = set()
            for terms in terms_of(text):
                found[lang, source].update(terms)
                seen.update(terms)
            docs[lang, source].update(seen)
            if sum(map(len, found.values())) > HELD_TERMS:
                yield from summed()
    yield from summed()


def price(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term among all, in billionths, rounded down, plus one; exact for any count."""
    scaled = (count + 2).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", scaled, (total + 2 * terms).cast("decimal(20,0)")) + 1


def gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def block_gaps(prices: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(g, h, value)`` for g < h: gaps between groups g and h, summed over the block's terms (rows of ``prices``).

    Each distinct price of a group is a level. With a 0/1 column per group and level, the product of the transposed matrix
    and the matrix counts how many terms stand at level a of g and level b of h: the joint tables of all pairs of groups.
    Each cell is priced once. Counts and sums stay below 2^53, so they are exact as floating-point numbers.
    """
    columns, tiles = [], [[]]
    for group in range(prices.shape[1]):
        levels, at = np.unique(prices[:, group], return_inverse=True)
        hot = np.zeros((len(prices), len(levels)), np.float32)
        hot[np.arange(len(prices)), at] = 1
        columns.append((levels, hot))
        if tiles[-1] and sum(len(columns[g][0]) for g in tiles[-1]) + len(levels) > TILE_COLUMNS:
            tiles.append([])
        tiles[-1].append(group)

    def joined(tile: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (np.concatenate([columns[g][0] for g in tile]), np.repeat(np.arange(len(tile)), [len(columns[g][0]) for g in tile]),
                np.hstack([columns[g][1] for g in tile]))

    for i, tile in enumerate(tiles):
        p, of_p, left = joined(tile)
        for other in tiles[i:]:
            q, of_q, right = (p, of_p, left) if other is tile else joined(other)
            tables = left.T @ right
            a, b = np.nonzero(tables)
            values = (p[a] - q[b]) ** 2 // (p[a] + q[b]) * tables[a, b].astype(np.int64)
            sums = np.bincount(of_p[a] * len(other) + of_q[b], values, len(tile) * len(other))
            for at, value in enumerate(sums.astype(np.int64).tolist()):
                g, h = tile[at // len(other)], other[at % len(other)]
                if g < h:
                    yield g, h, value


def pair_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summed gaps per language and pair of its groups, for rows ``lang, prices`` sorted by language."""
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        codes, found = langs.indices.to_numpy(), Counter()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            rows = batch["prices"].take(pa.array(np.flatnonzero(codes == code)))
            prices = rows.flatten().to_numpy().reshape(len(rows), -1)
            for at in range(0, len(prices), BLOCK_TERMS):
                for g, h, value in block_gaps(prices[at:at + BLOCK_TERMS]):
                    found[lang, g, h] += value
        keys = list(found)
        yield pa.record_batch({"lang": pa.array([k[0] for k in keys], pa.string()), "g": pa.array([k[1] for k in keys], pa.int32()),
                               "h": pa.array([k[2] for k in keys], pa.int32()), "value": pa.array([found[k] for k in keys], pa.int64())})


def audit(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each language and source that occurs; nulls count as ''.

    Terms are runs of letters, capitals read as small ones; a language keeps those in at least ``least_docs`` of its
    documents. A group's price of a term is its smoothed share, and two prices p and q lie (p-q)^2/(p+q) apart.

    Part ``pair`` compares a source with each other source of its language (``item``), summed over all kept terms; without
    kept terms the value is 0. Part ``term`` names the ``top`` terms that a source has more of than its language as a whole.
    Ranks order by value, then item. Sources without a partner or without such terms have no rows in that part.

    Texts are counted where they are read, so a shuffled row is a term of a task. All sums over terms are sums over
    blocks of them, wherever they lie; only tables of groups are joined to them.
    """
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")], "text")
    counts = (named.mapInArrow(count_terms, "lang string, source string, term string, n bigint, docs bigint")
              .repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
              .groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"),
                                           F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source")))
    terms = stored(counts.where(F.col("docs") >= least_docs).drop("docs"), "audit-terms")

    each = terms.select("lang", F.explode("by_source").alias("source", "n"))
    groups = (named.select("lang", "source").distinct()
              .join(each.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
              .select("lang", F.struct("source", F.coalesce("total", F.lit(0)).alias("total")).alias("group")))
    langs = (groups.groupBy("lang").agg(F.array_sort(F.collect_list("group")).alias("groups"))
             .join(terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("total")), "lang", "left")
             .select("lang", "groups", F.coalesce("terms", F.lit(0)).alias("terms"), F.coalesce("total", F.lit(0)).alias("total")))
    langs = stored(langs, "audit-languages")

    known = terms.join(sized_broadcast(langs.withColumnRenamed("total", "lang_total")), "lang")
    count = lambda group: F.coalesce(F.try_element_at("by_source", group["source"]), F.lit(0))
    prices = known.select("lang", "n", F.transform("groups", lambda g: price(count(g), g["total"], F.col("terms"))).alias("prices"))
    sums = (prices.sortWithinPartitions("lang", "n").select("lang", "prices")
            .mapInArrow(pair_gaps, "lang string, g int, h int, value bigint").groupBy("lang", "g", "h").agg(F.sum("value").alias("value")))
    both = sums.union(sums.select("lang", F.col("h").alias("g"), F.col("g").alias("h"), "value"))
    pairs = (langs.select("lang", "groups", F.posexplode("groups").alias("g", "group"))
             .select("lang", "g", "group.source", F.posexplode("groups").alias("h", "other")).where("g <> h")
             .join(both, ["lang", "g", "h"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), F.col("other.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value")))

    own = (known.select("lang", "term", "terms", price(F.col("n"), F.col("lang_total"), F.col("terms")).alias("q"), "by_source",
                        F.explode("groups").alias("group"))
           .withColumn("count", count(F.col("group"))).where("count > 0")
           .withColumn("p", price(F.col("count"), F.col("group.total"), F.col("terms"))).where("p > q")
           .select("lang", "group.source", F.lit("term").alias("part"), F.col("term").alias("item"), gap(F.col("p"), F.col("q")).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(own.withColumn("rank", rank).where(F.col("rank") <= top))


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the sources of all stored documents, language by language."""
    return audit(read_table(spark, tables_dir, "documents"))
