"""The grid nearest join must equal a brute-force comparison of all pairs."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from townframe.functions.geodesy import with_geodesic_m
from townframe.operators.nearest import nearest_join
from townframe.plans import distances


def brute_force(origins, targets, okeys, tkeys, cats):
    pairs = origins.crossJoin(targets.withColumnRenamed("lat", "tlat").withColumnRenamed("lon", "tlon"))
    pairs = with_geodesic_m(pairs, "dist_m", "lat", "lon", "tlat", "tlon")
    w = Window.partitionBy(*okeys, *cats)
    return (
        pairs.withColumn("_m", F.min("dist_m").over(w))
        .where(F.col("dist_m") == F.col("_m"))
        .select(*okeys, *cats, *tkeys, "dist_m")
    )


def as_set(df):
    return sorted((tuple(r[:-1]), round(r[-1], 6)) for r in df.collect())


def test_random_points_with_ties_and_sparse_category(spark):
    rnd = random.Random(7)
    origins = [(i, 40 + rnd.random() * 4, -97 + rnd.random() * 7) for i in range(60)]
    # two origins far away, so coarse levels are needed
    origins += [(1000, -33.9, 18.4), (1001, 64.1, -21.9)]
    targets = []
    for j in range(40):
        lat, lon = 40 + rnd.random() * 4, -97 + rnd.random() * 7
        targets.append((j, "common", lat, lon))
    targets.append((100, "rare", 41.0, -93.0))
    # two targets at one point: both must come back
    targets.append((101, "common", 42.0, -94.0))
    targets.append((102, "common", 42.0, -94.0))
    origins.append((2000, 42.0001, -94.0001))
    o = spark.createDataFrame(origins, "oid int, lat double, lon double")
    t = spark.createDataFrame(targets, "tid int, cat string, lat double, lon double")
    got = nearest_join(o, t, ["oid"], ["tid"], ["cat"])
    want = brute_force(o, t, ["oid"], ["tid"], ["cat"])
    assert as_set(got.select("oid", "cat", "tid", "dist_m")) == as_set(want)
    tie = {r.tid for r in got.where("oid = 2000 and cat = 'common'").collect()}
    assert tie == {101, 102}


def test_null_coordinates_take_no_part(spark):
    o = spark.createDataFrame([(1, 42.0, -93.0), (2, None, -93.0)], "oid int, lat double, lon double")
    t = spark.createDataFrame([(1, 42.5, -93.0), (2, None, None)], "tid int, lat double, lon double")
    got = nearest_join(o, t, ["oid"], ["tid"]).collect()
    assert [(r.oid, r.tid) for r in got] == [(1, 1)]


def test_nearest_facility_any_equals_brute_force(spark, sf001):
    from townframe.plans.places import latest_towns

    towns = latest_towns(spark, sf001)
    fac = distances.all_facilities(spark, sf001)
    want = brute_force(towns.select("fips", "lat", "lon"), fac, ["fips"], ["facility_id"], ["kind"]).distinct()
    got = distances.nearest_facility_any(spark, sf001)
    got_rows = sorted((r.fips, r.kind, r.facility_id, round(r.dist_mi, 6)) for r in got.collect())
    want_rows = sorted((r.fips, r.kind, r.facility_id, round(r.dist_m * 0.000621371, 6)) for r in want.collect())
    assert got_rows == want_rows


def test_nearest_hospital_top_two(spark, sf001):
    df = distances.nearest_hospital(spark, sf001)
    per_town = {}
    for r in df.collect():
        per_town.setdefault(r.fips, {})[r.trauma_level] = (r.dist_mi, r.top_two)
    for levels in per_town.values():
        dists = sorted({d for d, _ in levels.values()}, reverse=True)
        cutoff = sorted([d for d, _ in levels.values()], reverse=True)[: 2][-1]
        for d, flag in levels.values():
            assert flag == (d >= cutoff)
        assert dists
