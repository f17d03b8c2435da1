"""Distances on the WGS84 ellipsoid as native Spark expressions.

``with_geodesic_m`` is Vincenty's inverse formula (Vincenty 1975). The iteration
on the auxiliary longitude runs a fixed number of steps, each its own
projection; once converged the step is a fixed point. Eight steps converge to
machine precision for lines up to a few thousand kilometres (regional distances
need five or six) and to well under a millimetre for longer ones. For nearly
antipodal points
Vincenty's method converges slowly or not at all: the result is then the value
after the last step and can be off by up to a few kilometres, which never
occurs between places of one region.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)
METRES_TO_MILES = 0.000621371  # miles per metre, as used for reporting distances
MIN_METRES_PER_DEGREE = 110_574.0 * 0.995  # shortest meridian degree, with margin
_ITERATIONS = 8


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reduced_latitude(lat) -> tuple[Column, Column]:
    """``(sin U, cos U)`` of the reduced latitude of a latitude in degrees."""
    u = F.atan((1 - WGS84_F) * F.tan(_col(lat) * (math.pi / 180)))
    return F.sin(u), F.cos(u)


_TMP = ("_g_su1", "_g_cu1", "_g_su2", "_g_cu2", "_g_l", "_g_lam", "_g_ss", "_g_cs")


def _sigma_terms(lam: Column):
    su1, cu1, su2, cu2 = (F.col(c) for c in _TMP[:4])
    sl, cl = F.sin(lam), F.cos(lam)
    sin_sig = F.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
    cos_sig = su1 * su2 + cu1 * cu2 * cl
    return sin_sig, cos_sig


def _alpha_terms(lam: Column, sin_sig: Column, cos_sig: Column):
    su1, cu1, su2, cu2 = (F.col(c) for c in _TMP[:4])
    sin_alpha = F.when(sin_sig == 0, F.lit(0.0)).otherwise(cu1 * cu2 * F.sin(lam) / sin_sig)
    cos2_alpha = 1 - sin_alpha * sin_alpha
    cos_2sm = F.when(cos2_alpha == 0, F.lit(0.0)).otherwise(cos_sig - 2 * su1 * su2 / cos2_alpha)
    return sin_alpha, cos2_alpha, cos_2sm


def with_geodesic_m(df: DataFrame, name: str, lat1, lon1, lat2, lon2, iterations: int = _ITERATIONS) -> DataFrame:
    """Add column ``name``: ellipsoidal distance in metres between two points in degrees.

    The fixed-point iteration is unrolled into successive projections. Each step
    refers to the previous step's value by column, and Spark does not merge
    projections that would repeat an expensive expression, so the plan grows
    linearly with the step count and every step runs in generated code.
    Columns named ``_g_*`` are used as scratch space and removed.
    """
    f = WGS84_F
    su1, cu1 = reduced_latitude(lat1)
    su2, cu2 = reduced_latitude(lat2)
    out = df.withColumns(
        {
            "_g_su1": su1,
            "_g_cu1": cu1,
            "_g_su2": su2,
            "_g_cu2": cu2,
            "_g_l": (_col(lon2) - _col(lon1)) * (math.pi / 180),
        }
    ).withColumn("_g_lam", F.col("_g_l"))
    lam = F.col("_g_lam")
    for _ in range(iterations):
        sin_sig, cos_sig = _sigma_terms(lam)
        out = out.withColumns({"_g_ss": sin_sig, "_g_cs": cos_sig})
        ss, cs = F.col("_g_ss"), F.col("_g_cs")
        sin_alpha, cos2_alpha, cos_2sm = _alpha_terms(lam, ss, cs)
        c = f / 16 * cos2_alpha * (4 + f * (4 - 3 * cos2_alpha))
        sig = F.atan2(ss, cs)
        out = out.withColumn(
            "_g_lam",
            F.col("_g_l") + (1 - c) * f * sin_alpha * (sig + c * ss * (cos_2sm + c * cs * (-1 + 2 * cos_2sm * cos_2sm))),
        )
    sin_sig, cos_sig = _sigma_terms(lam)
    out = out.withColumns({"_g_ss": sin_sig, "_g_cs": cos_sig})
    ss, cs = F.col("_g_ss"), F.col("_g_cs")
    _sa, cos2_alpha, cos_2sm = _alpha_terms(lam, ss, cs)
    u_sq = cos2_alpha * (WGS84_A**2 - WGS84_B**2) / WGS84_B**2
    big_a = 1 + u_sq / 16384 * (4096 + u_sq * (-768 + u_sq * (320 - 175 * u_sq)))
    big_b = u_sq / 1024 * (256 + u_sq * (-128 + u_sq * (74 - 47 * u_sq)))
    d_sig = big_b * ss * (
        cos_2sm
        + big_b / 4 * (cs * (-1 + 2 * cos_2sm * cos_2sm) - big_b / 6 * cos_2sm * (-3 + 4 * ss * ss) * (-3 + 4 * cos_2sm * cos_2sm))
    )
    dist = F.when(ss == 0, F.lit(0.0)).otherwise(WGS84_B * big_a * (F.atan2(ss, cs) - d_sig))
    return out.withColumn(name, dist).drop(*_TMP)


def with_geodesic_mi(df: DataFrame, name: str, lat1, lon1, lat2, lon2) -> DataFrame:
    """``with_geodesic_m`` converted to miles (metres x 0.000621371)."""
    return with_geodesic_m(df, name, lat1, lon1, lat2, lon2).withColumn(name, F.col(name) * METRES_TO_MILES)


def haversine_m(lat1, lon1, lat2, lon2, radius: float = 6_371_008.8) -> Column:
    """Great-circle distance on a sphere; cheap, used only for pruning."""
    rad = math.pi / 180
    p1, p2 = _col(lat1) * rad, _col(lat2) * rad
    dp = p2 - p1
    dl = (_col(lon2) - _col(lon1)) * rad
    h = F.sin(dp / 2) ** 2 + F.cos(p1) * F.cos(p2) * F.sin(dl / 2) ** 2
    return 2 * radius * F.asin(F.least(F.lit(1.0), F.sqrt(h)))
