"""Exact top-k search by tiled matrix products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.vectors import highest, search_blocks, usable_vectors
from ledgerflow.sources.tables import read_table

SHARD_ROWS = 8_192
TILE_ROWS = 4_096
PRODUCT_ROWS = 256      # queries multiplied with a shard at once
LONG = 2 ** 63 - 1


def tile_products(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """Per query the best ``k`` rows of one shard by integer inner product, without the query's own row.

    Products run in double precision where every sum stays below 2^53 and is therefore exact, otherwise in
    whole numbers of any size; scores beyond a 64-bit integer are held at its limits.
    """
    exact = np.abs(rows).max() * np.abs(queries).max() * rows.shape[1] < 2 ** 53
    if not exact:
        rows, queries = (np.vectorize(int, otypes=[object])(x) for x in (rows, queries))
    for at in range(0, len(queries), PRODUCT_ROWS):
        products = queries[at:at + PRODUCT_ROWS] @ rows.T
        scores = (products if exact else np.clip(products, -LONG, LONG)).astype(np.int64)
        for query_id, row in zip(query_ids[at:at + PRODUCT_ROWS].tolist(), scores):
            others = ids != query_id
            own, row = ids[others], row[others]
            best = highest(row, own, k)
            yield query_id, own[best], row[best]


def exact_top_k(vectors: DataFrame, k: int = 20, every: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` highest integer inner products of every query with all other rows of ``vectors``.

    Each component x becomes ``floor(scale * x)``. Queries are the rows whose ``vec_id`` is divisible by
    ``every``. Returns ``query_id, rank, vec_id, score``, ties to the smaller ``vec_id``; fewer than ``k`` rows
    if there are fewer candidates, and none for an empty table. Unusable and repeated rows:
    see ``usable_vectors``; vectors of another length than the query's are no candidates.
    """
    index = usable_vectors(vectors, lambda c: F.floor(c * scale).cast("double"))
    return search_blocks(index, index.where(F.col("vec_id") % every == 0), k, "bigint", SHARD_ROWS, TILE_ROWS,
                         lambda *cell: tile_products(*cell, k))


def exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 quantised inner products for one in twenty stored embeddings."""
    return exact_top_k(read_table(spark, tables_dir, "embeddings"))
