"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import byte_strings, components, stored
from ledgerflow.sources.tables import read_table

WORDS = 3               # words of a shingle
MAX_BITS = 2            # bits in which linked fingerprints may differ
BLOCK_BITS = 16
SMALL_BLOCK = 64        # fingerprints of a block compared pair by pair; larger blocks link through shared flips


def fingerprint(text: bytes, words: int = WORDS) -> int:
    """The 64-bit SimHash of the word shingles of ``text``, repeats included; 0 if it has no word.

    A shingle's hash is XXH64 with seed 42; a bit is set if it is set in over half the hashes.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(words, len(tokens)) - 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in
                          zip(starts[:len(starts) - last].tolist(), ends[last:].tolist())), np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id, fp`` for every row; null text counts as empty."""

    def hashed(batches):
        for batch in batches:
            found = [fingerprint(text, words) for text in byte_strings(batch["text"])]
            yield pa.record_batch({"doc_id": batch["doc_id"], "fp": pa.array(found, pa.int64())})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(hashed, "doc_id bigint, fp bigint")


def close_links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints ``fp`` differing in at most two bits.

    Of four blocks of 16 bits, two such fingerprints share at least two; they therefore meet in one of the six
    pairs of blocks. In a small block every pair is compared. In a large one, which near copies of one text
    fill, each fingerprint names itself and every value one flip of a free bit away: fingerprints at two bits
    or fewer name a common value, and all that name a value are within two bits of each other, so linking them to
    the smallest connects the same fingerprints with a number of links in proportion to the block.
    """
    masks = []
    for pair in combinations(range(64 // BLOCK_BITS), 2):
        mask = sum(((1 << BLOCK_BITS) - 1) << (BLOCK_BITS * b) for b in pair)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    blocks = prints.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks]))
                           .alias("pair", "block"))
    sizes = blocks.groupBy("pair", "block").count().where("count > 1")
    blocks = stored(blocks.join(sizes, ["pair", "block"]), "simhash-blocks")
    few = blocks.where(F.col("count") <= SMALL_BLOCK)
    near = F.bit_count(F.col("x.fp").bitwiseXOR(F.col("y.fp"))) <= MAX_BITS
    pairs = (few.alias("x").join(few.alias("y"), ["pair", "block"]).where((F.col("x.fp") < F.col("y.fp")) & near)
             .select(F.col("x.fp").alias("a"), F.col("y.fp").alias("b")))
    flips = F.array(F.lit(0).cast("bigint"), *[F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64)])
    free = F.array(*[F.lit(m) for m in masks])[F.col("pair")]
    named = (blocks.where(F.col("count") > SMALL_BLOCK)
             .select("fp", free.alias("kept"), F.explode(flips).alias("flip"))
             .where(F.col("kept").bitwiseAND(F.col("flip")) == 0)
             .select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("value")).distinct())
    hubs = named.groupBy("value").agg(F.min("fp").alias("hub"), F.count("*").alias("n")).where("n > 1")
    stars = named.join(hubs, "value").where("fp <> hub").select(F.col("hub").alias("a"), F.col("fp").alias("b"))
    return pairs.union(stars).distinct()


def near_duplicates(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    Documents whose fingerprints differ in at most two bits are linked; ``component_id`` is the smallest ``doc_id``
    reachable over links. Texts without a word have fingerprint zero and link like any other. A fingerprint
    that occurs many times counts as one node, so copies cost no links. Rows without an id keep their
    fingerprint and join the component of the rows they are close to (null if none has an id).
    """
    prints = stored(fingerprints(docs, words), "simhash")
    nodes = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "simhash-nodes")
    links = close_links(nodes.where("first is not null").select("fp"))
    named = (links.join(nodes.select(F.col("fp").alias("a"), F.col("first").alias("x")), "a")
             .join(nodes.select(F.col("fp").alias("b"), F.col("first").alias("y")), "b"))
    groups = components(named.select(F.col("x").alias("a"), F.col("y").alias("b")))
    of = (nodes.join(groups.withColumnRenamed("node", "first"), "first", "left")
          .select("fp", F.coalesce("component", "first").alias("component_id")))
    return (prints.join(of, "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every stored document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
