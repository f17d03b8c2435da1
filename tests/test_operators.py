"""Generic operators on small built rows: readers, joins, windows, aggregates."""

import json
import os
import tempfile

from pyspark.sql import functions as F

from townframe.operators import joins, tables, windows
from townframe.sources import readers


def test_lines_and_csv_after_preamble(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    # a made-up export with two preamble lines and NA for missing values
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("Exported 2020\nSource: county office\nzip,name,n\n50001,Ames,3\n50002,NA,NA\n")
    lines = readers.read_lines(spark, folder)
    assert [(r.line_no, r.text) for r in lines.orderBy("line_no").collect()][:2] == [(1, "Exported 2020"), (2, "Source: county office")]
    assert lines.count() == 5
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    schema = StructType([StructField("zip", StringType()), StructField("name", StringType()), StructField("n", LongType())])
    rows = [(r.zip, r.name, r.n) for r in readers.read_csv_lines(spark, folder, schema, skip=2).orderBy("line_no").collect()]
    assert rows == [("50001", "Ames", 3), ("50002", None, None)]


def test_geojson_lines_split_and_flattened(spark):
    folder = tempfile.mkdtemp(prefix="geo-")
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"route": "A", "lanes": 2},
         "geometry": {"type": "MultiLineString", "coordinates": [[[0, 0, 5], [1, 1, 5]], [[2, 2, 5], [3, 3, 5]]]}},
        {"type": "Feature", "properties": {"route": "B", "lanes": 1},
         "geometry": {"type": "LineString", "coordinates": [[4, 4], [5, 5]]}},
    ]}
    with open(os.path.join(folder, "roads.json"), "w") as f:
        json.dump(doc, f)
    got = sorted((r.route, r.part, r.wkt) for r in readers.read_geojson(spark, folder).collect())
    assert got == [("A", 0, "LINESTRING (0.0 0.0, 1.0 1.0)"), ("A", 1, "LINESTRING (2.0 2.0, 3.0 3.0)"),
                   ("B", 0, "LINESTRING (4.0 4.0, 5.0 5.0)")]


def test_landed_json_records_flattened(spark):
    folder = tempfile.mkdtemp(prefix="json-")
    with open(os.path.join(folder, "page.json"), "w") as f:
        json.dump([{"id": 1, "loc": {"lat": 41.5, "lon": -93.6}}, {"id": 2, "loc": {"lat": 42.0, "lon": -92.0}}], f)
    df = readers.read_landed_json(spark, folder)
    assert sorted(df.columns) == ["id", "loc_lat", "loc_lon"] and df.count() == 2


def test_null_keys_match_in_natural_joins(spark):
    a = spark.createDataFrame([(None, 1), ("x", 2)], "k string, a int")
    b = spark.createDataFrame([(None, 10), ("x", 20)], "k string, b int")
    got = sorted((r.a, r.b) for r in joins.natural_left_joins(a, [b]).collect())
    assert got == [(1, 10), (2, 20)]
    strict = sorted((r.a, r.b) for r in joins.natural_left_joins(a, [b], null_safe=False).collect())
    assert strict == [(1, None), (2, 20)]


def test_full_join_merges_keys_and_complete_cases(spark):
    a = spark.createDataFrame([("1", 1.0), ("2", None)], "k string, a double")
    b = spark.createDataFrame([("2", 5.0), ("3", 6.0)], "k string, b double")
    assert sorted(r.k for r in joins.full_outer_join(a, b, ["k"]).collect()) == ["1", "2", "3"]
    assert joins.complete_case_join(a, b, ["k"]).count() == 0


def test_bind_columns_by_position(spark):
    a = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "i int, x string")
    b = spark.createDataFrame([(20, "B"), (10, "A"), (30, "C")], "j int, y string")
    assert sorted((r.x, r.y) for r in joins.bind_columns(a, b, ["i"], ["j"]).collect()) == [("a", "A"), ("b", "B"), ("c", "C")]


def test_window_helpers(spark):
    df = spark.createDataFrame([("f", 1, "a"), ("f", 2, None), ("f", 3, None)], "file string, n int, z string")
    assert [r.z for r in windows.lag_fill(df, "z", ["file"], "n").orderBy("n").collect()] == ["a", "a", None]
    d = spark.createDataFrame([("g", "p", 1.0), ("g", "q", 1.0), ("g", "r", 2.0), ("g", "s", 3.0)], "g string, id string, d double")
    assert sorted(r.id for r in windows.keep_group_min(d, "d", ["g"]).collect()) == ["p", "q"]
    assert sorted(r.id for r in windows.top_n_with_ties(d, "d", ["g"], 2).collect()) == ["r", "s"]
    assert sorted(r.id for r in windows.top_n_with_ties(d, "d", ["g"], 1, largest=False).collect()) == ["p", "q"]
    seg = windows.run_segments(d, F.col("d") >= 2, ["g"], "id")
    assert [r.segment for r in seg.orderBy("id").collect()] == [0, 0, 1, 2]


def test_aggregate_helpers(spark):
    df = spark.createDataFrame([("a", None, 10.0, 0.9, 0.0), ("a", None, 20.0, 0.1, 1.0), ("b", 1, None, None, 10.0),
                                ("b", None, None, None, None)], "g string, x int, v double, w double, r double")
    got = {r.g: r for r in df.groupBy("g").agg(
        tables.sum_skip_nulls("x").alias("s"), tables.sum_strict("x").alias("st"), tables.weighted_mean("v").alias("m"),
        tables.weighted_mean("v", "w").alias("wm"), tables.midrange("r").alias("mr")).collect()}
    assert got["a"].s == 0 and got["b"].st is None
    assert got["a"].m == 15.0 and abs(got["a"].wm - 11.0) < 1e-12
    three = spark.createDataFrame([(0.0,), (1.0,), (10.0,)], "r double").agg(tables.midrange("r")).first()[0]
    assert three == 5.0
    label = tables.classify_by_rules(F.col("s"), [("^exp_", "expense"), ("^rev_", "revenue")], "other")
    names = spark.createDataFrame([("exp_roads",), ("rev_fees",), ("size",)], "s string")
    assert [r[0] for r in names.select(label).collect()] == ["expense", "revenue", "other"]
    pc = tables.per_capita(spark.createDataFrame([(10.0, 0.0), (10.0, 5.0)], "rev_a double, pop double"), "^rev_", "pop", fill=0.0)
    assert [r.rev_a_pc for r in pc.collect()] == [0.0, 2.0]


def test_profile_equals_pandas(spark):
    import math

    import pandas as pd

    from townframe.plans.catalog import profile

    rows = [(1.0, "ab", 3), (float("nan"), None, 3), (None, "abcd", 5), (4.0, "ab", None), (4.0, "", 7)]
    df = spark.createDataFrame(rows, "x double, s string, k bigint")
    got = {r.column_name: r for r in profile(df).collect()}
    x = pd.Series([1.0, 4.0, 4.0])
    assert (got["x"].n_missing, got["x"].n_distinct) == (2, 3)
    assert math.isclose(got["x"].mean, x.mean()) and math.isclose(got["x"].sd, x.std())
    assert (got["x"].min, got["x"].p25, got["x"].p50, got["x"].p75, got["x"].max) == (1.0, 2.5, 4.0, 4.0, 4.0)
    assert (got["s"].n_missing, got["s"].n_distinct, got["s"].min_len, got["s"].max_len) == (1, 3, 0, 4)
    k = pd.Series([3, 3, 5, 7])
    assert (got["k"].n_missing, got["k"].n_distinct) == (1, 3) and math.isclose(got["k"].p50, k.median())
    approx = {r.column_name: r for r in profile(df, exact_quantiles=False).collect()}
    assert approx["x"].p50 == 4.0 and approx["s"].p50 is None
