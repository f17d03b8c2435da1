"""Reports over all sale lines. All rows are made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from townframe.plans import catalog, liquor
from townframe.sources.tables import SCHEMAS


def sale_lines(spark, folder, rows):
    """``rows`` as the table of sale lines under ``folder``; what a row does not name is null."""
    fields = SCHEMAS["liquor_sales"].fieldNames()
    spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS["liquor_sales"]).write.parquet(f"{folder}/liquor_sales.parquet")
    return str(folder)


def shuffled_columns(df, capsys):
    """Names of the columns that the plan of ``df`` groups or shuffles by."""
    df.explain()
    return set(re.findall(r"(\w+)#\d+", " ".join(re.findall(r"(?:keys=|hashpartitioning\()[^\n]*?[\])]", capsys.readouterr().out))))


def test_repeated_lines_are_compared_without_shuffling_them(spark, tmp_path, capsys):
    folder = sale_lines(spark, tmp_path, [
        {"invoice_item": "a", "city": "X"}, {"invoice_item": "a", "city": "X"},
        {"invoice_item": "b", "city": "X"}, {"invoice_item": "b", "county": "X"},
        {"invoice_item": "c", "sale_dollars": 0.0}, {"invoice_item": "c", "sale_dollars": -0.0}, {"invoice_item": "d"}])
    found = liquor.liquor_duplicate_lines(spark, folder)
    assert {tuple(r) for r in found.collect()} == {("a", 2, True), ("b", 2, False), ("c", 2, True)}
    assert shuffled_columns(found, capsys) == {"invoice_item"}


def test_distinct_rows_are_counted_without_shuffling_them(spark, tmp_path, capsys):
    folder = sale_lines(spark, tmp_path, [{"city": "X"}, {"city": "X"}, {"county": "X"}, {"city": "X", "county": "X"}, {}, {}])
    found = catalog.catalog_row_counts(spark, folder, ["liquor_sales"])
    assert [tuple(r) for r in found.collect()] == [("liquor_sales", 6, 22, 4)]
    assert shuffled_columns(found, capsys) <= {"_row_0", "_row_1"}


def test_quartiles_are_exact_without_all_values_in_one_task(spark, capsys):
    spread = "CASE WHEN id % 7 = 0 THEN NULL WHEN id % 11 = 0 THEN double('NaN') ELSE pow(hash(id) % 5000, 3) / 7 END"
    table = spark.range(30_000).selectExpr("id", f"{spread} AS x", "id % 3 AS few", "CAST(NULL AS double) AS none")
    found = catalog.profile(table, accuracy=1000)
    by = {r.column_name: r for r in found.collect()}
    for name in ("id", "x", "few", "none"):
        values = table.select(F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double")).alias("v"))
        expected = values.select(F.percentile("v", [0.25, 0.5, 0.75])).first()[0] or [None] * 3
        assert [by[name].p25, by[name].p50, by[name].p75] == [e if e is None else pytest.approx(e, rel=1e-12) for e in expected]
    found.explain()
    assert " percentile(" not in capsys.readouterr().out


def test_town_names_are_made_once_per_spelling(spark, tmp_path):
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def town(city):
        made.add(1)
        return city and city.lower()

    cities = ["AMES", "Ames", None]
    folder = sale_lines(spark, tmp_path, [
        {"invoice_item": f"i{i // 2}", "city": cities[i % 3], "state": "ST", "store": i % 5, "sale_dollars": 1.0, "date": "01/02/2015"} for i in range(600)])
    found = {r.city: (r.median_stores, r.median_sales) for r in liquor.sales_by_town(spark, folder, town("city")).where("coalesce(city, '') <> 'x'").collect()}
    assert found == {"ames": (5, 400.0), None: (5, 200.0)}
    assert made.value < 20
