"""Panels, wide-to-long and back."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from townframe.operators.reshape import complete_panel, gather, spread, with_every_value
from townframe.plans.county import aid_long_to_wide, aid_wide_to_long


def test_zero_filled_month_gives_median_zero(spark):
    m = [dt.date(2019, 1, 1), dt.date(2019, 2, 1), dt.date(2019, 3, 1)]
    df = spark.createDataFrame([("A", m[0], 9.0), ("B", m[0], 1.0), ("B", m[1], 2.0), ("B", m[2], 3.0)],
                               "county string, month date, v double")
    panel = complete_panel(df, ["county"], "month", {"v": 0.0})
    assert panel.count() == 6
    med = {r.county: r.m for r in panel.groupBy("county").agg(F.median("v").alias("m")).collect()}
    assert med == {"A": 0.0, "B": 2.0}


def test_every_value_meets_every_row(spark):
    left = spark.createDataFrame([(1,), (1,), (2,)], "k int")
    right = spark.createDataFrame([("x",), ("y",), ("y",)], "v string")
    assert sorted(tuple(r) for r in with_every_value(left, right, "v").collect()) == [(1, "x"), (1, "y"), (2, "x"), (2, "y")]
    many = spark.range(2500).select(F.when(F.col("id") > 0, F.col("id")).alias("v"))
    found = with_every_value(left, many, "v")
    assert found.columns == ["k", "v"] and found.count() == found.distinct().count() == 5000 and found.where("v IS NULL").count() == 2
    assert with_every_value(left, right.limit(0), "v").count() == 0


def test_spread_undoes_gather_and_rejects_repeats(spark):
    df = spark.createDataFrame([(1, 1.0, float("nan")), (2, None, 4.0)], "id int, a double, b double")
    long = gather(df, ["id"], ["a", "b"], "key", "value")
    assert long.count() == 4
    back = {r.id: (r.a, r.b) for r in spread(long, ["id"], "key", "value", keys=["a", "b"]).collect()}
    assert back == {1: (1.0, None), 2: (None, 4.0)}
    twice = long.unionByName(long.where("id = 1"))
    with pytest.raises(Exception):
        spread(twice, ["id"], "key", "value", keys=["a", "b"]).collect()


def test_aid_round_trip(spark, sf001):
    long = aid_wide_to_long(spark, sf001)
    wide = aid_long_to_wide(long)
    raw = spark.read.parquet(f"{sf001}/aid_monthly.parquet")
    cols = ["cases", "households", "recipients", "grants", "allotments"]
    want = raw.select("program", "county_name", "cy", "month",
                      *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in cols])
    got = wide.select("program", "county_name", "cy", "month", *cols)
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
