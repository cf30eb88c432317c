"""Approximate nearest neighbours in a forest of sorted hash strings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.vectors import highest, search_blocks, usable_vectors
from ledgerflow.sources.tables import read_table

SHARD_ROWS = 8_192
TILE_ROWS = 4_096
TREES = 64
DEPTH = 24              # bits of a hash string
LEAST_FOUND = 4_000     # matches to gather over all trees of a shard, at least ...
LEAST_SHARE = 0.45      # ... and at least this share of the shard's rows


class PrefixForest:
    """Trees of sorted hash strings over the rows of one shard.

    A bit tells on which side of a random plane a vector lies. An extra component lifts every row to the
    length of the longest, so that the angle to a query orders rows as the inner product does.
    """

    def __init__(self, rows: np.ndarray, trees: int = TREES, depth: int = DEPTH, seed: int = 7):
        lengths = (rows ** 2).sum(1)
        lifted = np.column_stack([rows, np.sqrt(lengths.max() - lengths)])
        self.rows, self.depth = rows, depth
        self.planes = np.random.default_rng(seed).standard_normal((trees, lifted.shape[1], depth))
        strings = self.strings(lifted)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, 1)

    def strings(self, lifted: np.ndarray) -> np.ndarray:
        weights = 1 << np.arange(self.depth - 1, -1, -1, dtype=np.int64)
        return np.stack([(lifted @ planes > 0) @ weights for planes in self.planes])

    def candidates(self, queries: np.ndarray, least: int):
        """For each query, the rows that share its longest prefixes.

        The search starts at full-length matches in every tree and drops one bit in all trees at once until
        they hold ``least`` matches together.
        """
        strings = self.strings(np.column_stack([queries, np.zeros(len(queries))]))
        cut = np.arange(self.depth + 1)[:, None]                  # bits dropped
        low, high = (np.stack([np.searchsorted(tree, (own >> cut) + more << cut) for tree, own in
                               zip(self.sorted, strings)]) for more in (0, 1))
        enough = (high - low).sum(0) >= least
        level = np.where(enough.any(0), enough.argmax(0), self.depth)
        for query, at in enumerate(level):
            found = np.zeros(len(self.rows), bool)
            for order, a, b in zip(self.order, low[:, at, query], high[:, at, query]):
                found[order[a:b]] = True
            yield np.flatnonzero(found)


def forest_search(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """Per query the ``k`` nearest of the rows that the shard's forest finds, without the query's own row."""
    least = max(LEAST_FOUND, int(LEAST_SHARE * len(rows)))
    for query_id, query, found in zip(query_ids.tolist(), queries, PrefixForest(rows).candidates(queries, least)):
        found = found[ids[found] != query_id]
        scores = rows[found] @ query
        best = highest(scores, ids[found], k)
        yield query_id, ids[found][best], scores[best]


def nearest_by_forest(vectors: DataFrame, k: int = 20, every: int = 20) -> DataFrame:
    """About the ``k`` largest inner products of every query with all other rows of ``vectors``.

    Every row is indexed; each shard of the index has its own forest, which every query searches. Queries
    are the rows whose ``vec_id`` is divisible by ``every``. Returns ``query_id, rank, vec_id, score`` with exact
    inner products in double precision, ties to the smaller ``vec_id``; nothing for an empty table.
    Zero vectors take no part; other unusable and repeated rows: see ``usable_vectors``.
    """
    index = usable_vectors(vectors, lambda c: c).where(F.exists("v", lambda c: c != 0))
    return search_blocks(index, index.where(F.col("vec_id") % every == 0), k, "double", SHARD_ROWS, TILE_ROWS,
                         lambda *cell: forest_search(*cell, k))


def forest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest stored embeddings for one in twenty of them."""
    return nearest_by_forest(read_table(spark, tables_dir, "embeddings"))
