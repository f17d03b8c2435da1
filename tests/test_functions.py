from pyspark.sql import functions as F

from townframe.functions import dates
from townframe.functions import (
    grade_bands,
    normalize_place_name,
    parse_number,
    parse_point,
    parse_zip5,
    split_fips,
    title_case,
)
from townframe.functions.geodesy import with_geodesic_m
from townframe.plans.facilities import trauma_level


def one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_parse_number(spark):
    assert one(spark, [("8,708",), ("(-91.5",), ("n/a",), (None,)], "s string", parse_number("s")) == [
        8708.0, -91.5, None, None]


def test_parse_zip5(spark):
    got = one(spark, [("02134-1234",), ("712",), (" 10012.0",), (None,), ("ABCDE",)], "s string", parse_zip5("s"))
    assert got == ["02134", None, "10012", None, None]


def test_parse_point_signs_and_empty(spark):
    rows = [("POINT (-93.5 42.1)",), ("POINT (18.4 -33.9)",), ("POINT EMPTY",), (None,)]
    got = one(spark, rows, "s string", parse_point("s"))
    assert [tuple(g) if g else None for g in got] == [(-93.5, 42.1), (18.4, -33.9), None, None]
    lat_first = one(spark, [("POINT (42.1 -93.5)",)], "s string", parse_point("s", lat_first=True))
    assert tuple(lat_first[0]) == (-93.5, 42.1)


def test_split_fips(spark):
    df = spark.createDataFrame([(19153,)], "c long")
    state, county = split_fips("c")
    assert tuple(df.select(state, county).first()) == ("19", "153")


def test_title_case_hyphen(spark):
    assert one(spark, [("MELCHER-DALLAS",), ("a - b",)], "s string", title_case("s")) == ["Melcher-Dallas", "A - B"]


def test_normalize_place_name(spark):
    rows = [("FT. DODGE",), ("MCGREGOR",), ("ST. ANSGAR (pt.)",), ("  mt. vernon ",), ("West Holton",), ("melcher-dallas",)]
    got = one(spark, rows, "s string", normalize_place_name("s"))
    assert got == ["Fort Dodge", "McGregor", "St. Ansgar", "Mount Vernon", "West Holton", "Melcher-Dallas"]


def test_grade_bands(spark):
    rows = [("K", "6"), ("5", "8"), ("5", "6"), ("6", "6"), ("PK", "12"), ("8", "5"), (None, "5")]
    got = one(spark, rows, "s string, e string", grade_bands("s", "e"))
    assert got == [["Elementary"], ["Middle"], ["Elementary"], ["Middle"], ["Elementary", "Middle", "High"], [], []]


def test_trauma_level(spark):
    got = one(spark, [("LEVEL II",), ("LEVEL V",), (None,), ("level i",)], "s string", trauma_level("s"))
    assert got == [2, 5, 5, 5]


def test_vincenty_published_line(spark):
    # Vincenty's published test line (Flinders Peak to Buninyong): 54 972.271 m
    def dms(d, m, s):
        return (abs(d) + m / 60 + s / 3600) * (1 if d >= 0 else -1)

    df = spark.createDataFrame(
        [(dms(-37, 57, 3.72030), dms(144, 25, 29.52440), dms(-37, 39, 10.15610), dms(143, 55, 35.38390)),
         (10.0, 20.0, 10.0, 20.0)],
        "a double, b double, c double, d double",
    )
    got = [r.x for r in with_geodesic_m(df, "x", "a", "b", "c", "d").collect()]
    assert abs(got[0] - 54972.271) < 1e-3
    assert got[1] == 0.0


def test_dates_in_many_spellings(spark):
    cases = {"March 5, 2018": "2018-03-05", "MAR-05-2018": "2018-03-05", "3/5/2018": "2018-03-05", " may. 31 / 1999 ": "1999-05-31",
             "2/29/2020": "2020-02-29", "2/29/2019": None, "13/1/2018": None, "0/1/2018": None, "Sept 5 2018": None, "March 5 18": None, "March 2018": None,
             "5 March 2018": None, "Unknown": None, "": None, None: None, "3/5/2018 noon": None, "March 5th, 2018": None, "352018": None}
    rows = spark.createDataFrame([(k,) for k in cases], "t string").select("t", dates.parse_date("t").cast("string").alias("d")).collect()
    assert {r.t: r.d for r in rows} == cases
    assert str(spark.range(1).select(dates.parse_date(F.lit("2018.Dec.31"), "ymd")).first()[0]) == "2018-12-31"
