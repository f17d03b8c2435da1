"""Cases in which names, keys or codes nearly clash."""

from townframe.functions.fips import split_fips
from townframe.operators.clean import repaired_names
from townframe.operators.joins import lookup_left_join
from townframe.plans.distances import all_facilities


def test_repaired_names_are_unique():
    assert repaired_names(["a", "A", "a_2", "a"]) == ["a", "a_2", "a_2_2", "a_3"]


def test_lookup_join_returns_a_shared_key_once(spark):
    left, right = spark.createDataFrame([(1, "x"), (2, "y")], "k int, v string"), spark.createDataFrame([(1, "z")], "k int, w string")
    found = lookup_left_join(left, right, {"k": "k"})
    assert found.columns == ["k", "v", "w"] and sorted(map(tuple, found.collect())) == [(1, "x", "z"), (2, "y", None)]


def test_place_codes_keep_five_digits(spark):
    df = spark.createDataFrame([("1912345",), ("19153",), ("1001",)], "c string")
    assert [tuple(r) for r in df.select(*split_fips("c")).collect()] == [("19", "12345"), ("19", "153"), ("01", "001")]


def test_schools_without_grades_are_facilities(spark, tmp_path, sf001):
    for name in ("hospitals", "fire_departments", "liquor_sales", "schools"):
        table = spark.read.parquet(f"{sf001}/{name}.parquet").limit(5)
        if name == "schools":
            one = spark.createDataFrame([(77, "POINT (-93.5 42.0)")], "district_school_id long, physical_location string")
            table = one.unionByName(table.limit(0), allowMissingColumns=True)
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    schools = all_facilities(spark, str(tmp_path)).where("kind = 'school'").collect()
    assert [tuple(r) for r in schools] == [("school", "77", -93.5, 42.0)]
