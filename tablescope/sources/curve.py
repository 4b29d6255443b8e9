"""Noisy points on a 3-D arc, generated on the executors.

u is uniform and g1, g2, g3 standard normal, all derived from hashes of the row
id (Box-Muller), so any row can be regenerated alone:
a = 1.5*pi*u - 0.5; x = cos a + (sin a)/2 + noise*g1/2; y = 0.7 sin a + noise*g2/2;
z = w1*x + w2*y + noise*g3.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators.columns import col

_TWO_53 = float(2 ** 53)


def _uniform(key: Column, seed: int, stream: int) -> Column:
    """Uniform in (0, 1] from a 53-bit slice of a seeded hash of the key."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), key)
    return (F.shiftrightunsigned(h, 11).cast("double") + 1.0) / F.lit(_TWO_53)


def _normal(key: Column, seed: int, stream: int) -> Column:
    u1, u2 = _uniform(key, seed, 2 * stream), _uniform(key, seed, 2 * stream + 1)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def curve_points_for(ids: DataFrame, id_col: str, w1: float = 0.1, w2: float = 0.3, noise: float = 0.1,
                     seed: int = 42) -> DataFrame:
    """One curve point ``(id, x, y, z)`` per row of ``ids``."""
    key = col(id_col)
    a = F.lit(1.5 * math.pi) * _uniform(key, seed, 100) - 0.5
    x = F.cos(a) + F.sin(a) / 2 + F.lit(noise) * _normal(key, seed, 1) / 2
    y = F.lit(0.7) * F.sin(a) + F.lit(noise) * _normal(key, seed, 2) / 2
    pts = ids.select(key, x.alias("x"), y.alias("y"))
    return pts.withColumn("z", F.lit(w1) * F.col("x") + F.lit(w2) * F.col("y") + F.lit(noise) * _normal(key, seed, 3))


def generate_curve(spark: SparkSession, n: int = 200, w1: float = 0.1, w2: float = 0.3, noise: float = 0.1,
                   seed: int = 42) -> DataFrame:
    """``n`` points ``(id, x, y, z)`` as a distributed table source."""
    return curve_points_for(spark.range(n), "id", w1, w2, noise, seed)
