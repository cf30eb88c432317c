"""Helpers shared by the corpus operators: bytes of text columns, hashing a held-out share, linked components."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.session import work_dir


DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def byte_strings(column: pa.ChunkedArray | pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def portions(items: list, sizes: list[int], most: int) -> Iterator[list]:
    """``items`` in order, in lists whose sizes add up to ``most`` at most, or of one larger item."""
    held, total = [], 0
    for item, size in zip(items, sizes):
        if held and total + size > most:
            yield held
            held, total = [], 0
        held.append(item)
        total += size
    if held:
        yield held


def record_batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    """Rows as one Arrow batch with the given column names and types."""
    return pa.record_batch([pa.array([row[i] for row in rows], t) for i, t in enumerate(types.values())],
                           names=list(types))


def table(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.Table:
    """Rows as an Arrow table with the given column names and types."""
    return pa.Table.from_batches([record_batch(rows, types)])


def fold_of(doc_id: Column, folds: int) -> Column:
    """A fold from the id alone, so that a document keeps it as the corpus grows; no id: fold 0."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)), F.lit(0))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back: later steps survive lost executors.

    Spark drops the shuffle files of the write as soon as it is done, instead of when memory runs low.
    """
    spark = df.sparkSession
    path, before = work_dir(spark, job), spark.conf.get(DROP_SHUFFLES, "false")
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """Connected components of links ``(a, b)``: one row ``(node, component)`` per node, the component being
    its smallest node.

    Alternating large-star and small-star steps replace each node's links by links to its smallest
    neighbour, until the links form stars. Each round is one stored table, so no lineage builds up; the
    number of rounds grows with the logarithm of the longest chain.
    """
    edges = stored(links.select("a", "b").where("a <> b").distinct(), "components")
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hubs = both.groupBy("a").agg(F.least("a", F.min("b")).alias("hub"))
        large = (both.join(hubs, "a").where("b > a").select(F.col("b").alias("a"), F.col("hub").alias("b"))
                 .distinct())
        hubs = large.groupBy("a").agg(F.min("b").alias("hub"))
        small = (large.join(hubs, "a")
                 .select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("hub").alias("b")),
                                           F.struct("a", F.col("hub").alias("b")))).alias("e"))
                 .select("e.a", "e.b").where("a <> b").distinct())
        edges = stored(small, "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    hubs = edges.select("b").distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(hubs.select(F.col("b").alias("node"), F.col("b").alias("component"))))
