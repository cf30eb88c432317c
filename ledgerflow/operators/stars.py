"""Star positions to Cartesian points for a 3-D star field.

Input rows carry right ascension and declination in degrees and a parallax in milliarcseconds.
Distances are ``1000 / parallax`` (parsecs); the field is scaled so the farthest star sits at the
requested radius. The scale is one global maximum, a single aggregate value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def valid_stars(stars: DataFrame) -> DataFrame:
    """Rows with finite, non-NULL position and a positive parallax."""
    ok = F.lit(True)
    for c in ("ra", "dec", "parallax"):
        ok = ok & F.col(c).isNotNull() & ~F.isnan(c)
    return stars.where(ok & (F.col("parallax") > 0))


def star_coordinates(stars: DataFrame, radius: float = 100.0, key: str = "vec_id") -> DataFrame:
    """``(key, x, y, z)`` per valid star, scaled so the largest distance equals ``radius``."""
    kept = valid_stars(stars).select(key, F.radians("ra").alias("_ra"), F.radians("dec").alias("_dec"),
                                     (F.lit(1000.0) / F.col("parallax")).alias("_d"))
    farthest = kept.agg(F.max("_d")).first()[0]
    scale = F.lit(radius / farthest if farthest else 0.0)
    d = F.col("_d") * scale
    return kept.select(key, (d * F.cos("_dec") * F.cos("_ra")).alias("x"),
                       (d * F.cos("_dec") * F.sin("_ra")).alias("y"),
                       (d * F.sin("_dec")).alias("z"))


def write_points(points: DataFrame, path: str) -> DataFrame:
    """Write the points as JSON lines and return them as read back."""
    points.write.mode("overwrite").json(path)
    return points.sparkSession.read.schema(points.schema).json(path)
