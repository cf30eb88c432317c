"""Vector search in blocks: query tiles meet index shards, and per-shard top lists merge in a tree."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import table

MERGE_FAN = 16        # top lists merged by one group in each level of the tree


def usable_vectors(vectors: DataFrame, component: Callable[[Column], Column]) -> DataFrame:
    """``(vec_id, v)`` with ``component`` applied to every number, as double, of each usable vector.

    Rows without an id, with a null or empty vector, or with a null or non-finite component take no part.
    Rows that repeat an id count once, with the smallest of their vectors.
    """
    x = F.transform("embedding", lambda c: c.cast("double"))
    return (vectors.select("vec_id", x.alias("v"))
            .where(F.col("vec_id").isNotNull() & (F.size("v") > 0)
                   & F.forall("v", lambda c: F.coalesce(F.abs(c) < F.lit(math.inf), F.lit(False)) & ~F.isnan(c)))
            .groupBy("vec_id").agg(F.min("v").alias("v"))
            .select("vec_id", F.transform("v", component).alias("v")))


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors as rows, from the first two columns."""
    ids = table.column(0).to_numpy()
    rows = table.column(1).combine_chunks()
    flat = (rows if isinstance(rows, pa.Array) else pa.concat_arrays(rows.chunks)).flatten()
    order = np.argsort(ids, kind="stable")
    return ids[order], flat.to_numpy(zero_copy_only=False).reshape(len(ids), -1)[order]


def highest(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, best first, ties to the smaller id; ``ids`` ascend."""
    keep = np.arange(len(scores))
    if len(scores) > k:
        cut = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > cut)
        keep = np.concatenate([above, np.flatnonzero(scores == cut)[:k - len(above)]])
    return keep[np.lexsort((ids[keep], -scores[keep]))]


def search_blocks(index: DataFrame, queries: DataFrame, k: int, score_type: str, shard_rows: int, tile_rows: int,
                  search: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], object]) -> DataFrame:
    """The ``k`` best index rows of every query: ``query_id, rank, vec_id, score``.

    Ids deal the index into shards of about ``shard_rows`` and the queries into tiles of about ``tile_rows``; a
    task holds one tile and one shard, whatever the size of either table. ``search(ids, vectors, query_ids,
    query_vectors)`` yields for each query the ids and scores of its best rows in that shard. The lists of a
    query then merge by ``MERGE_FAN`` at a time. Vectors meet only vectors of the same length.
    """
    shards = max(1, math.ceil(index.count() / shard_rows))
    tiles = max(1, math.ceil(queries.count() / tile_rows))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cells = ["size", "tile", "shard"]
    left = index.select("*", F.size("v").alias("size"), deal(shards).alias("shard"), every(tiles).alias("tile"))
    right = queries.select(F.col("vec_id").alias("asked"), F.col("v").alias("asked_v"), F.size("v").alias("size"),
                           deal(tiles).alias("tile"), every(shards).alias("shard"))
    kind = {"double": pa.float64(), "bigint": pa.int64()}[score_type]

    def cell(key, rows, asked):
        found = []
        if rows.num_rows and asked.num_rows:
            found = [(q, key[2].as_py(), [{"down": -s, "vec_id": i} for i, s in zip(ids.tolist(), scores.tolist())])
                     for q, ids, scores in search(*matrix(rows), *matrix(asked))]
        hits = pa.list_(pa.struct([("down", kind), ("vec_id", pa.int64())]))
        return table(found, {"query_id": pa.int64(), "part": pa.int32(), "hits": hits})

    lists = left.groupBy(*cells).cogroup(right.groupBy(*cells)).applyInArrow(
        cell, f"query_id bigint, part int, hits array<struct<down:{score_type},vec_id:bigint>>")
    while True:
        shards = math.ceil(shards / MERGE_FAN)
        lists = (lists.groupBy("query_id", F.floor(F.col("part") / MERGE_FAN).cast("int").alias("part"))
                 .agg(F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias("hits")))
        if shards == 1:
            break
    return (lists.select("query_id", F.posexplode("hits"))
            .select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.down")).alias("score")))
