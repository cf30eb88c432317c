"""Length buckets with the least padding, and batches of a fixed size inside them."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored
from ledgerflow.sources.tables import read_table

WINDOW = 8_192          # longest sequence; longer texts continue in further pieces
BUCKETS = 16
BATCH_TOKENS = 262_144  # tokens of one batch, padding included
GROUP_ROWS = 50_000     # sequences numbered by one task


def bucket_widths(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """At most ``buckets`` widths, ascending, for which padding each sequence to the next width costs least.

    ``lengths`` ascend. The best cost of covering the first lengths with b buckets follows from that of covering
    fewer lengths with b - 1 buckets.
    """
    number = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    n = len(lengths)
    best = np.concatenate([[0], np.full(n, np.inf)])
    cuts = []
    for _ in range(min(buckets, n)):
        cost, cut = np.full(n + 1, np.inf), np.zeros(n + 1, int)
        cost[0] = 0
        for end in range(1, n + 1):
            padded = best[:end] + lengths[end - 1] * (number[end] - number[:end])
            cut[end] = padded.argmin()
            cost[end] = padded[cut[end]]
        best = cost
        cuts.append(cut)
    widths, end = [], n
    for cut in reversed(cuts):
        if end:
            widths.append(int(lengths[end - 1]))
            end = cut[end]
    return widths[::-1]


def pack(docs: DataFrame, length: Column | None = None, window: int = WINDOW, buckets: int = BUCKETS,
         batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Sequences for training: ``doc_id, piece, start, length, width, batch_id``.

    ``length`` counts a document's tokens; by default its UTF-8 bytes, for byte-level models. A text longer than
    ``window`` yields several pieces, a null or empty one a single piece of length 0. ``width`` is the length to
    pad to; all sequences of a batch share it, and every batch of a width but its last is full.

    The histogram has at most ``window + 1`` rows, whatever the input. Sequences of a width are numbered in groups
    of about ``GROUP_ROWS`` whose offsets are added up, so a width that holds most rows is still many tasks.
    """
    size = F.coalesce(F.octet_length("text") if length is None else length, F.lit(0)).cast("bigint")
    last = F.greatest(F.ceil(F.col("size") / window), F.lit(1)) - 1
    pieces = (docs.select("doc_id", size.alias("size"))
              .select("doc_id", "size", F.explode(F.sequence(F.lit(0).cast("bigint"), last)).alias("piece"))
              .select("doc_id", "piece", (F.col("piece") * window).alias("start"),
                      F.least(F.col("size") - F.col("piece") * window, F.lit(window)).alias("length")))
    pieces = stored(pieces, "pieces")
    histogram = sorted((r["length"], r["count"]) for r in pieces.groupBy("length").count().collect())
    if not histogram:
        return pieces.select("*", F.lit(0).cast("bigint").alias("width"), F.lit(0).cast("bigint").alias("batch_id"))
    lengths, counts = map(np.array, zip(*histogram))
    widths = bucket_widths(lengths, counts, buckets)
    rows = [int(counts[(lengths <= w) & (lengths > below)].sum()) for below, w in zip([-1, *widths], widths)]
    each = [batch_tokens // max(1, w) or 1 for w in widths]
    firsts = np.concatenate([[0], np.cumsum([math.ceil(n / e) for n, e in zip(rows, each)])]).tolist()

    def of_width(values: list[int]) -> Column:
        return F.array(*[F.lit(int(v)).cast("bigint") for v in values])[F.col("bucket")]

    bucket = F.lit(len(widths) - 1)
    for i in range(len(widths) - 2, -1, -1):
        bucket = F.when(F.col("length") <= widths[i], i).otherwise(bucket)
    groups = [math.ceil(n / GROUP_ROWS) for n in rows]
    placed = (pieces.withColumn("bucket", bucket)
              .withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), of_width(groups))))
    parts = placed.groupBy("bucket", "part").count()
    before = F.sum("count").over(Window.partitionBy("bucket").orderBy("part")) - F.col("count")
    offsets = parts.select("bucket", "part", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("bucket", "part").orderBy("doc_id", "piece")) - 1
    return (placed.withColumn("place", place).join(offsets, ["bucket", "part"])
            .select("doc_id", "piece", "start", "length", of_width(widths).alias("width"),
                    (of_width(firsts[:-1]) + F.floor((F.col("before") + F.col("place")) / of_width(each))).alias("batch_id")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every stored document for a byte-level model."""
    return pack(read_table(spark, tables_dir, "documents"))
