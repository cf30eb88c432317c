"""Model feature transforms over the training set (column expressions plus fitted statistics).

Statistics and vocabularies are fitted on the training split only and applied to every split.
Fitted statistics are a handful of numbers; vocabularies are small tables joined back.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerflow.functions.hashing import bucket_hash
from ledgerflow.sources.tables import sized_broadcast

# Calendar features: column -> (period, offset); sin/cos of 2*pi*(x - offset)/period.
CYCLICAL = {"started_month": (12, 1), "started_day": (31, 1), "started_weekday": (7, 0),
            "first_started_month": (12, 1), "first_started_day": (31, 1), "first_started_weekday": (7, 0)}
SD_FLOOR = 1e-7
MINMAX_EPS = 1e-7
DESCRIPTION_BINS = 1000
CROSS_BINS = 5000
OOV_SLOTS = {"type": 2, "currency": 1}   # ids reserved for unseen values


def cyclical_columns(periods: dict[str, tuple[int, int]] = CYCLICAL) -> list[Column]:
    """sin and cos of ``2*pi*(x - offset)/period`` for each calendar column; NULL stays NULL."""
    cols = []
    for name, (period, offset) in periods.items():
        angle = (F.col(name).cast("double") - offset) * (2 * math.pi / period)
        cols += [F.sin(angle).alias(f"{name}_sin"), F.cos(angle).alias(f"{name}_cos")]
    return cols


def cyclical_features(df: DataFrame, periods: dict[str, tuple[int, int]] = CYCLICAL) -> DataFrame:
    return df.select("tid", *cyclical_columns(periods))


def amount_features(df: DataFrame, col: str = "amount") -> DataFrame:
    x = F.col(col).cast("double")
    return df.withColumns({"log_amount": F.log1p(F.abs(x)),
                           "is_credit": F.when(x >= 0, 1.0).when(x < 0, 0.0)})


def _train(df: DataFrame, split_col: str = "split_set", split: str = "train") -> DataFrame:
    return df.where(F.col(split_col) == F.lit(split))


def standardize(df: DataFrame, cols: list[str], suffix: str = "_z") -> DataFrame:
    """Z-scores with the training split's mean and population deviation (floored at 1e-7)."""
    stats = _train(df).agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                           *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = []
    for c in cols:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        sd = SD_FLOOR if sd is None or sd < SD_FLOOR else sd
        out.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(f"{c}{suffix}"))
    return df.select("*", *out)


def minmax_scale(df: DataFrame, cols: list[str], suffix: str = "_s") -> DataFrame:
    """``(x - min) / (max - min + 1e-7)`` with the training split's extremes; not clipped."""
    stats = _train(df).agg(*[F.min(c).alias(f"lo_{c}") for c in cols],
                           *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    out = [((F.col(c).cast("double") - F.lit(stats[f"lo_{c}"]))
            / F.lit(float(stats[f"hi_{c}"] - stats[f"lo_{c}"]) + MINMAX_EPS)).alias(f"{c}{suffix}") for c in cols]
    return df.select("*", *out)


def category_vocabulary(df: DataFrame, col: str, slots: int) -> DataFrame:
    """Training values ranked by falling count, then value; ids start after the reserved slots."""
    counts = _train(df).where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.orderBy(F.desc("n"), col)) - 1
    return counts.select(F.col(col).alias("_value"), (rank + slots).cast("bigint").alias("_id"))


def index_category(df: DataFrame, col: str, slots: int, out: str) -> DataFrame:
    """Integer id per value: a seen value gets its vocabulary id; unseen or NULL hash into the slots."""
    return apply_vocabulary(df, sized_broadcast(category_vocabulary(df, col, slots).checkpoint()), col, slots, out)


def apply_vocabulary(df: DataFrame, vocab: DataFrame, col: str, slots: int, out: str) -> DataFrame:
    """Look ``col`` up in a fitted ``(_value, _id)`` vocabulary; misses hash into the reserved slots."""
    joined = df.join(vocab, df[col].eqNullSafe(vocab["_value"]), "left")
    miss = F.when(F.col(col).isNull(), F.lit(0)).otherwise(bucket_hash(F.col(col), slots)).cast("bigint")
    return joined.withColumn(out, F.coalesce(F.col("_id"), miss)).drop("_value", "_id")


def index_categories(df: DataFrame, slots: dict[str, int] = OOV_SLOTS) -> DataFrame:
    for col, n in slots.items():
        df = index_category(df, col, n, f"{col}_id")
    return df


def hashed_description_features(df: DataFrame, bins: int = DESCRIPTION_BINS, cross_bins: int = CROSS_BINS,
                                onehot: bool = True) -> DataFrame:
    """Description hash bin, its cross with the type id, and the one-hot of the cross (width bins+1)."""
    out = df.withColumn("desc_bin", bucket_hash(F.col("description"), bins))
    cross_key = F.concat_ws("|", F.col("desc_bin").cast("string"), F.col("type_id").cast("string"))
    out = out.withColumn("cross_bin", bucket_hash(cross_key, cross_bins))
    if onehot:
        out = out.withColumn("cross_onehot", one_hot(F.col("cross_bin"), cross_bins + 1))
    return out


def one_hot(index: Column, size: int) -> Column:
    """Dense indicator array of ``size`` values with 1.0 at ``index``."""
    return F.transform(F.array_repeat(F.lit(0.0), size), lambda v, i: F.when(i == index, 1.0).otherwise(v))
