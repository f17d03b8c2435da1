"""Exact nearest-neighbour join on the ellipsoid, without a full product.

Targets are keyed by ``(category, grid cell)`` and every origin looks up the
3 x 3 block of cells around its own, for every category. Anything outside that
block is farther than a guaranteed radius (from the block edges, with the
shortest meridian degree and the narrowest parallel of the block, both with a
safety margin), so when the closest candidate is strictly nearer than that
radius the answer is final, ties included.

Each category gets its own cell size, chosen so that a cell holds a few of its
targets on average: a dense category (schools) uses small cells and a sparse one
(level I trauma centres) large cells, so nearly every origin/category pair is
settled by the first level. Pairs that are not settled are retried with cells
four times wider; the last level has 120-degree cells whose 3 x 3 block is the
whole globe, so every pair ends settled and the result equals a brute-force
comparison of all pairs.

Every level is an equi-join on ``(category, cell)``: the shuffle is spread over
cells (a hot cell is split by adaptive skew handling), each origin meets only
its neighbourhood, and no Cartesian product is ever planned.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from townframe.functions.geodesy import MIN_METRES_PER_DEGREE, WGS84_B, with_geodesic_m

# Cell size of the last level; 360 / size is whole so longitude cells wrap at
# the antimeridian, and a 3 x 3 block of such cells covers the whole globe.
GLOBAL_SIZE = 120.0
# Target count per cell the first level aims for.
TARGETS_PER_CELL = 4.0
# Most target categories a nearest join accepts; every origin gets a row per
# category, so more categories would mean an output far wider than intended.
MAX_CATEGORIES = 2_000
_SPHERE_R = WGS84_B * 0.99


def _guard_m(lat: Column, lon: Column, size: Column) -> Column:
    """Distance from (lat, lon) below which nothing outside its 3x3 block can lie."""
    i = F.floor(lat / size)
    j = F.floor(lon / size)
    lat_lo, lat_hi = (i - 1) * size, (i + 2) * size
    d_lat = F.least(lat - lat_lo, lat_hi - lat)
    lat_guard = d_lat * MIN_METRES_PER_DEGREE
    phi_max = F.least(F.lit(90.0), F.greatest(F.abs(lat_lo), F.abs(lat_hi)))
    d_lon = F.least(lon - (j - 1) * size, (j + 2) * size - lon)
    cos_phi = F.greatest(F.lit(0.0), F.cos(F.radians(phi_max)))
    lon_guard = 2 * _SPHERE_R * F.asin(
        F.least(F.lit(1.0), cos_phi * F.sin(F.radians(F.least(d_lon, F.lit(180.0))) / 2))
    )
    return (
        F.when(size >= GLOBAL_SIZE, F.lit(float("inf")))
        .when(size * 3 >= 180, F.lit(0.0))
        .otherwise(F.least(lat_guard, lon_guard))
    )


def snap_size(size: float) -> float:
    """The nearest cell size not above ``size`` that divides 360 degrees."""
    if size >= GLOBAL_SIZE:
        return GLOBAL_SIZE
    return 360.0 / math.ceil(360.0 / max(size, 1e-4))


def first_cell_size(n_targets: int, lat_span: float, lon_span: float, per_cell: float = TARGETS_PER_CELL) -> float:
    """A cell size giving about ``per_cell`` targets per cell over the targets' extent."""
    if n_targets <= 0:
        return GLOBAL_SIZE
    area = max(lat_span, 1e-3) * max(lon_span, 1e-3)
    return snap_size(min(30.0, max(0.005, math.sqrt(area * per_cell / n_targets))))


def level_size(first: float, level: int) -> float:
    """Cell size at a level: fourfold growth from ``first``, the global size at last."""
    size = first * (4**level)
    return GLOBAL_SIZE if size > GLOBAL_SIZE / 4 else snap_size(size)


def _category_sizes(o: DataFrame, t: DataFrame, per_cell: float) -> dict[str, float]:
    """First-level cell size per category key, from one small aggregation.

    A category's cells are sized for about ``per_cell`` of its targets over the
    joint extent of origins and all targets, so a category with very few
    targets gets large cells and settles at once. The per-category table is
    collected only after its row count is checked against ``MAX_CATEGORIES``.
    """
    def extent(df: DataFrame, lat: str, lon: str, *keys) -> DataFrame:
        return df.groupBy(*keys).agg(F.count("*").alias("n"), F.min(lat).alias("lat0"), F.max(lat).alias("lat1"),
                                     F.min(lon).alias("lon0"), F.max(lon).alias("lon1"))

    # target statistics per category and the origins' extent, in one job
    stats = extent(t, "_tlat", "_tlon", "_ck").withColumn("_origin", F.lit(False)).unionByName(
        extent(o, "_olat", "_olon").withColumns({"_ck": F.lit(None).cast("string"), "_origin": F.lit(True)}))
    collected = stats.coalesce(1).limit(MAX_CATEGORIES + 2).collect()
    rows = [r for r in collected if not r["_origin"]]
    if len(rows) > MAX_CATEGORIES:
        raise ValueError(f"nearest_join: more than {MAX_CATEGORIES} target categories")
    if not rows:
        return {}
    ext = [r for r in collected if r["_origin"]][0]
    lat0 = min([r["lat0"] for r in rows] + [v for v in (ext["lat0"],) if v is not None])
    lat1 = max([r["lat1"] for r in rows] + [v for v in (ext["lat1"],) if v is not None])
    lon0 = min([r["lon0"] for r in rows] + [v for v in (ext["lon0"],) if v is not None])
    lon1 = max([r["lon1"] for r in rows] + [v for v in (ext["lon1"],) if v is not None])
    return {r["_ck"]: first_cell_size(r["n"], lat1 - lat0, lon1 - lon0, per_cell) for r in rows}


def nearest_join(
    origins: DataFrame,
    targets: DataFrame,
    origin_keys: Sequence[str],
    target_keys: Sequence[str],
    categories: Sequence[str] = (),
    origin_lat: str = "lat",
    origin_lon: str = "lon",
    target_lat: str = "lat",
    target_lon: str = "lon",
    per_cell: float = TARGETS_PER_CELL,
) -> DataFrame:
    """For each origin and target category, every target at the minimum distance.

    Returns ``origin_keys + categories + target_keys + [dist_m]``. Rows with a
    null coordinate on either side take no part; an origin gets rows only for
    categories that have targets. Key and category names must not clash between
    the two sides.

    After each level the unsettled pairs are checkpointed to
    ``spark.checkpoint.dir`` and counted before the next level is planned, so
    only the levels actually needed run (usually one), each level's plan stays
    small, and a lost executor never forces earlier levels to be redone.
    """
    from townframe.session import checkpoint_dir

    checkpoint_dir(origins.sparkSession)
    okeys, tkeys, cats = list(origin_keys), list(target_keys), list(categories)
    cat_key = F.to_json(F.struct(*[F.col(c) for c in cats])) if cats else F.lit("*")
    o = (
        origins.where(F.col(origin_lat).isNotNull() & F.col(origin_lon).isNotNull())
        .select(
            *okeys, F.col(origin_lat).alias("_olat"), F.col(origin_lon).alias("_olon"),
        )
        # one point per origin key; should a key carry several, the smallest wins, deterministically
        .groupBy(*okeys)
        .agg(F.min(F.struct("_olat", "_olon")).alias("_p"))
        .select(*okeys, "_p._olat", "_p._olon")
        .persist()
    )
    # both inputs are read by the size statistics and by every level
    t = targets.where(F.col(target_lat).isNotNull() & F.col(target_lon).isNotNull()).select(
        *tkeys, *cats, cat_key.alias("_ck"), F.col(target_lat).alias("_tlat"), F.col(target_lon).alias("_tlon"),
    ).persist()
    first = _category_sizes(o, t, per_cell)
    out_cols = [*okeys, *cats, *tkeys, "dist_m"]
    if not first:
        fields = [o.schema[c] for c in okeys] + [t.schema[c] for c in [*cats, *tkeys]]
        schema = StructType(fields + [StructField("dist_m", DoubleType())])
        return origins.sparkSession.createDataFrame([], schema)
    shifts = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a in (-1, 0, 1) for b in (-1, 0, 1)])
    pair_keys = [*okeys, "_ck"]
    # (origin, category) pairs still to settle, as origin rows carrying an
    # array of the category keys they still need.
    pending = o.withColumn("_cks", F.array(*[F.lit(k) for k in sorted(first)]))
    parts: list[DataFrame] = []
    level = 0
    while True:
        sizes = {k: level_size(s, level) for k, s in first.items()}
        size_map = F.create_map(*[x for k, s in sizes.items() for x in (F.lit(k), F.lit(s))])
        tc = t.withColumn("_size", F.element_at(size_map, F.col("_ck"))).select(
            *tkeys, *cats, "_ck", "_tlat", "_tlon",
            F.floor(F.col("_tlat") / F.col("_size")).alias("_ci"),
            F.pmod(F.floor(F.col("_tlon") / F.col("_size")), F.round(360.0 / F.col("_size"))).cast("long").alias("_cj"),
        )
        oc = pending.select(*okeys, "_olat", "_olon", F.explode("_cks").alias("_ck"))
        oc = oc.withColumn("_size", F.element_at(size_map, F.col("_ck"))).withColumn("_guard", _guard_m(F.col("_olat"), F.col("_olon"), F.col("_size")))
        oi = F.floor(F.col("_olat") / F.col("_size"))
        oj = F.floor(F.col("_olon") / F.col("_size"))
        ncols = F.round(360.0 / F.col("_size"))
        cells = F.array_distinct(
            F.transform(
                shifts,
                lambda s: F.struct((oi + s["a"]).alias("_ci"), F.pmod(oj + s["b"], ncols).cast("long").alias("_cj")),
            )
        )
        oc = oc.select(*okeys, "_ck", "_olat", "_olon", "_guard", F.inline(cells))
        cand = oc.join(tc, ["_ck", "_ci", "_cj"])
        cand = with_geodesic_m(cand, "_d", "_olat", "_olon", "_tlat", "_tlon")
        w = Window.partitionBy(*pair_keys)
        best = (
            cand.withColumn("_min", F.min("_d").over(w))
            .where((F.col("_d") == F.col("_min")) & (F.col("_min") < F.col("_guard")))
            .select(*okeys, "_ck", *cats, *tkeys, F.col("_d").alias("dist_m"))
            .persist()
        )
        parts.append(best)
        if all(s >= GLOBAL_SIZE for s in sizes.values()):
            break
        settled = best.groupBy(*okeys).agg(F.collect_set("_ck").alias("_done"))
        pending = (
            pending.join(settled, okeys, "left")
            .withColumn("_cks", F.array_except("_cks", F.coalesce("_done", F.array().cast("array<string>"))))
            .where(F.size("_cks") > 0)
            .drop("_done")
            .persist()
            .checkpoint()
        )
        if pending.isEmpty():
            break
        level += 1
    return reduce(DataFrame.unionByName, [p.select(*out_cols) for p in parts])
