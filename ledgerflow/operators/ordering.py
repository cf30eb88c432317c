"""Ranks, running sums and neighbours in sorted tables of any size.

A table is cut into slices, consecutive ranges of its order with about equal numbers of rows. What a row needs from
outside its slice (rows and sums before it, the row after it) comes from one line per slice, so no task sorts or
holds a whole group, however large, and slices follow the data wherever its values crowd.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SLICE = "_slice"


def _order(order: str, descending: bool) -> Column:
    return F.col(order).desc() if descending else F.col(order).asc()


def sliced(df: DataFrame, keys: list[str], order: str, descending: bool = False) -> DataFrame:
    """``df`` with the number of its slice, rising with ``keys`` and, within them, in the given order.

    Rows that are equal in all of these share a slice. The number of slices follows the session's shuffle partitions. The
    result is stored, as slices drawn again might be cut elsewhere.
    """
    return df.repartitionByRange(*keys, _order(order, descending)).withColumn(SLICE, F.spark_partition_id()).checkpoint()


def running_sums(slices: DataFrame, keys: list[str], order: str, values: list[str], descending: bool = False) -> DataFrame:
    """``slices`` with ``cum_<value>``: the sum over the rows of the same ``keys`` up to this one.

    ``slices`` comes from :func:`sliced` and holds one row per ``keys`` and ``order``.
    """
    lines = slices.groupBy(*keys, SLICE).agg(*[F.sum(v).alias(f"_sum_{v}") for v in values])
    earlier = Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    before = lines.select(*[F.col(c).alias(f"_of_{c}") for c in [*keys, SLICE]],
                          *[F.coalesce(F.sum(f"_sum_{v}").over(earlier), F.lit(0)).alias(f"_before_{v}") for v in values])
    within = Window.partitionBy(*keys, SLICE).orderBy(_order(order, descending)).rowsBetween(Window.unboundedPreceding, 0)
    inner = slices.select("*", *[F.sum(v).over(within).alias(f"_within_{v}") for v in values])
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*keys, SLICE]]
    return inner.join(before, same).select(*slices.columns, *[(F.col(f"_before_{v}") + F.col(f"_within_{v}")).alias(f"cum_{v}") for v in values])


def with_next(slices: DataFrame, keys: list[str], order: str, values: list[str]) -> DataFrame:
    """``slices`` with ``next_<value>`` of the row that follows in ascending ``order`` among the same ``keys``, or NULL."""
    row = F.struct(order, *[v for v in values if v != order])
    later = Window.partitionBy(*keys).orderBy(SLICE)
    lines = slices.groupBy(*keys, SLICE).agg(F.min(row).alias("_first"))
    after = lines.select(*[F.col(c).alias(f"_of_{c}") for c in [*keys, SLICE]], F.lead("_first").over(later).alias("_after"))
    within = Window.partitionBy(*keys, SLICE).orderBy(order)
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*keys, SLICE]]
    return (slices.withColumn("_next", F.lead(row).over(within)).join(after, same)
            .select(*slices.columns, *[F.coalesce("_next", "_after")[v].alias(f"next_{v}") for v in values]))


def numbered(df: DataFrame, order: str, name: str) -> DataFrame:
    """``df`` with its rows numbered from 0 in the order of the distinct values of ``order``."""
    ranked = running_sums(sliced(df.withColumn("_one", F.lit(1)), [], order), [], order, ["_one"])
    return ranked.select(*df.columns, (F.col("cum__one") - 1).alias(name))


def value_slices(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Slices of the distinct values per group of ``keys`` with their counts ``n``; missing values don't count."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("n"))
    return sliced(counts, keys, value)


def quantiles(slices: DataFrame, keys: list[str], value: str, shares: dict[str, float]) -> DataFrame:
    """Exact quantiles per group of :func:`value_slices`, named by ``shares``, interpolated between neighbouring values."""
    ranked = running_sums(slices, keys, value, ["n"])
    totals = slices.groupBy(*keys).agg(F.sum("n").alias("_total"))
    first, last = F.col("cum_n") - F.col("n"), F.col("cum_n") - 1       # ranks from 0 that equal values fill
    picked = []
    for name, share in shares.items():
        place = F.lit(share) * (F.col("_total") - 1)
        at = lambda rank: F.max(F.when((first <= rank) & (rank <= last), F.col(value)))
        low, high = at(F.floor(place)), at(F.ceil(place))
        picked.append((low + (high - low) * F.max(place - F.floor(place))).alias(name))
    return ranked.join(totals, keys).groupBy(*keys).agg(*picked)
