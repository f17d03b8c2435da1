"""All pairs of points within a distance of each other."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townframe.functions.geodesy import MIN_METRES_PER_DEGREE, WGS84_B, haversine_m, with_geodesic_m
from townframe.session import stored


def pairs_within(left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str], radius_m: float) -> DataFrame:
    """``left_keys, right_keys, dist_m`` for rows with columns ``lon, lat`` at most ``radius_m`` apart on the ellipsoid.

    The globe is divided into bands of latitude, and each band into cells at least as wide as
    the radius reaches there, so a point of ``left`` meets only the points of ``right`` in
    three cells of three bands. Points without coordinates take part in no pair. The pairs are
    written once: a filter on the distance would otherwise repeat its formula step by step.
    """
    height = radius_m / MIN_METRES_PER_DEGREE
    half = math.sin(min(math.pi / 2, radius_m / (2 * 0.99 * WGS84_B)))

    def cells_in(band: Column) -> Column:
        """Number of cells around a band; from the latitude nearest a pole that a pair may touch."""
        edge = F.radians(F.least(F.lit(90.0), F.greatest(F.abs((band - 1) * height), F.abs((band + 2) * height))))
        width = F.degrees(2 * F.asin(F.least(F.lit(1.0), half / F.greatest(F.cos(edge), F.lit(1e-12)))))
        return F.greatest(F.lit(1), F.floor(360 / width))

    def cell(lon: Column, count: Column) -> Column:
        return F.pmod(F.floor(F.pmod(lon, F.lit(360.0)) / 360 * count), count)

    def placed(df: DataFrame, keys: Sequence[str], side: str) -> DataFrame:
        known = df.where("lon IS NOT NULL AND lat IS NOT NULL")
        return known.select(*keys, F.col("lon").alias(f"_lon{side}"), F.col("lat").alias(f"_lat{side}"), F.floor(F.col("lat") / height).alias("_band"))

    near = placed(left, left_keys, "1").withColumn("_band", F.explode(F.transform(F.array(*map(F.lit, (-1, 0, 1))), lambda i: F.col("_band") + i)))
    near = near.withColumn("_n", cells_in(F.col("_band"))).withColumn("_cell", cell(F.col("_lon1"), F.col("_n")))
    around = F.array_distinct(F.array(*[F.pmod(F.col("_cell") + i, F.col("_n")) for i in (-1, 0, 1)]))
    near = near.withColumn("_cell", F.explode(around)).drop("_n")
    far = placed(right, right_keys, "2").withColumn("_cell", cell(F.col("_lon2"), cells_in(F.col("_band"))))
    # the sphere differs from the ellipsoid by less than one part in a hundred
    close = near.join(far, ["_band", "_cell"]).where(haversine_m("_lat1", "_lon1", "_lat2", "_lon2") <= 1.01 * radius_m)
    pairs = with_geodesic_m(close, "dist_m", "_lat1", "_lon1", "_lat2", "_lon2").select(*left_keys, *right_keys, "dist_m")
    return stored(pairs, "pairs").where(F.col("dist_m") <= radius_m)
