"""Recipes about stores, towns and counties on small tables. All rows are made up for the tests."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from townframe.operators.windows import runs_by_gap
from townframe.plans import county, features, liquor, town_scores
from townframe.sources.publish import read_published
from townframe.sources.tables import SCHEMAS


def table(spark, name, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[name].fields) for r in rows], SCHEMAS[name])


def folder_of(spark, tmp_path, **tables):
    for name, rows in tables.items():
        table(spark, name, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def line(item, store=1, **values):
    return {"invoice_item": item, "store": store, "state": "ST", "date": "2015-03-01T00:00:00.000", "loaded_at": dt.datetime(2015, 3, 2), "city": "X", **values}


def test_usual_values_of_a_store(spark):
    a, b = "POINT (-93.5 42.0)", "POINT (-94.5 41.0)"
    rows = [line("1", zipcode="10005", city=" ft. dodge", store_location=a), line("1", zipcode="10005", city=" ft. dodge", store_location=a),
            line("2", zipcode="10005-1", city="FORT DODGE ", store_location=b), line("3", zipcode="12", city="Ames", state="XX"),
            line("4", city="  "), line("5", city=""), line("6", zipcode="10007", city="ames"), line("7", store=2, city=" ")]
    found = {r.store: tuple(r)[1:] for r in liquor.store_locations(table(spark, "liquor_sales", rows)).collect()}
    assert found == {1: (-94.5, 41.0, "10005", "Ames"), 2: (None, None, None, None)}


def test_runs_equal_a_plain_loop(spark):
    draw = random.Random(6)
    values = [draw.randrange(100_000) for _ in range(5000)] + [7] * 50
    wanted, number, last = [], 0, None
    for v in sorted(values):
        number += last is None or v - last > 20
        last = v
        wanted.append((v, number))
    found = runs_by_gap(spark.createDataFrame([(v,) for v in values], "v long").repartition(6), "v", 20)
    assert sorted(tuple(r) for r in found.collect()) == wanted
    assert runs_by_gap(spark.createDataFrame([], "v long"), "v", 20).count() == 0


def test_feed_runs(spark):
    day = dt.datetime(2015, 3, 2)
    times = [(8, 0), (8, 40), (9, 40), (11, 0), (11, 0)]
    rows = [line(str(i), loaded_at=day.replace(hour=h, minute=m), date=None if i == 3 else f"2015-02-0{i + 1}T00:00:00.000") for i, (h, m) in enumerate(times)]
    found = [tuple(r) for r in liquor.feed_runs(table(spark, "liquor_sales", rows)).orderBy("run_no").collect()]
    assert [(r[0], *r[3:]) for r in found] == [(1, 3, None, dt.date(2015, 2, 1)), (2, 2, 4800.0, dt.date(2015, 2, 5))]


def test_landing_reports_what_it_did(spark, tmp_path):
    raw = table(spark, "liquor_sales", [line("1"), line("1"), line("2", date="soon"), line("3", date=None)])
    for _ in range(2):
        assert tuple(liquor.land_liquor_sales(raw, str(tmp_path)).first()) == (4, 3, 1, 2)
    assert read_published(spark, str(tmp_path), "liquor_sales_clean").count() == 3
    assert {r.reason for r in read_published(spark, str(tmp_path), "liquor_sales_quarantine").collect()} == {"missing date", "unparseable date"}


def test_county_panel_merges_its_sources(spark, tmp_path):
    nan = float("nan")
    shape = lambda i, code, name: {"shape_id": i, "layer": "county", "area_code": code, "name": name}
    aid = lambda program, month, name, **v: {"program": program, "cy": 2015, "month": month, "county_name": name, **v}
    money = lambda source, **v: {"source": source, "county_fip": "19001", **v}
    folder = folder_of(
        spark, tmp_path, area_shapes=[shape(1, "19001", "Ada County"), shape(2, "19003", "Twin County"), shape(3, "19005", "twin county ")],
        medicaid_monthly=[{"county": "ADA", "county_fip": 1001, "report_as_of_date": "01/31/2015", "medneedy_elig": 4.0, "medneedy_recip": 1.0, "medneedy_pmt": 10.0}],
        aid_monthly=[aid("family", "March", " ADA county", cases=3.0), aid("family", "May", "Ada County", cases=6.0), aid("family", "June", "Ada County", cases=nan),
                     aid("food", "May", "Twin County", households=8.0), aid("food", "May", "Elsewhere", households=8.0)],
        public_finance=[money("unemployment_monthly", month_ending="2015-01-31T00:00:00.000", benefits_paid=5.0),
                        money("unemployment_monthly", month_ending="2015-02-28T00:00:00.000", benefits_paid=nan),
                        money("unemployment_monthly", month_ending="2016-02-29T00:00:00.000"), money("unemployment_monthly", benefits_paid=9.0),
                        money("sales_tax_quarterly", quarter_ending="20150331", taxable_sales=7.0), money("sales_tax_quarterly", quarter_ending="2015/06/30", taxable_sales=1.0)],
        child_welfare=[{"source": "child_abuse_occurrences", "fips_county_code": "19001", "year": 2015, "abused_children": 2},
                       {"source": "child_abuse_victims", "fips_county_code": "19001", "year": 2014, "abused_children": 2}])
    found = {(r[0], r[1]): tuple(r)[2:] for r in county.county_year_panel(spark, folder).collect()}
    assert found == {("01001", 2015): (4.0, 10.0, None, None, None, None, None), ("19001", 2015): (None, None, 4.5, None, 5.0, 2, 8.0),
                     ("19001", 2016): (None,) * 7}


def test_town_sales_match_short_spellings(spark, tmp_path):
    folder = folder_of(spark, tmp_path, liquor_sales=[line("1", city="Ft. Dodge", sale_dollars=10.0), line("2", city="FORT DODGE", sale_dollars=5.0)])
    towns = spark.createDataFrame([("a", "Fort Dodge"), ("b", "Ames")], "fips string, name string")
    assert {r.fips: r.median_sales for r in features.town_sales(spark, folder, towns).collect()} == {"a": 15.0, "b": None}


def test_lineage_follows_columns_through_joins_and_files(spark, tmp_path):
    left = features.traced(spark.range(3).withColumnRenamed("id", "fips").withColumn("beds", F.lit(1)), "zip", beds="hospitals")
    right = features.traced(spark.range(3).selectExpr("id AS fips", "id AS people"), "city", people="census")
    left.join(right, "fips", "left").write.parquet(str(tmp_path / "t"))
    back = spark.read.parquet(str(tmp_path / "t"))
    assert [tuple(r) for r in features.lineage_of(back).collect()] == [("beds", "hospitals", "zip"), ("people", "census", "city")]
    with pytest.raises(ValueError, match="other"):
        features.lineage_of(back.withColumn("other", F.lit(1)))


def test_predictions_move_onto_the_line(spark):
    rows = [("o", 1.0, 2.0), ("o", 3.0, 3.0), ("o", 9.0, None), ("flat", 1.0, 5.0), ("flat", 3.0, 5.0), ("lone", 3.0, None)]
    found = town_scores.corrected(spark.createDataFrame(rows, "outcome string, value double, prediction double")).collect()
    assert sorted([(r[0], r[1], r[3]) for r in found], key=str) == [
        ("flat", 1.0, 2.0), ("flat", 3.0, 2.0), ("lone", 3.0, None), ("o", 1.0, 1.0), ("o", 3.0, 3.0), ("o", 9.0, None)]
