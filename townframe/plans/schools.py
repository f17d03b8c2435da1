"""Schools by grade band and distances from towns to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from townframe.functions.geodesy import METRES_TO_MILES, with_geodesic_mi
from townframe.functions.grades import GRADE_BANDS, grade_bands
from townframe.functions.points import parse_point
from townframe.functions.text import normalize_place_name
from townframe.operators.nearest import nearest_join
from townframe.plans.places import latest_towns
from townframe.sources.tables import read_table


def located_school_bands(spark: SparkSession, folder: str) -> DataFrame:
    """One row per located school and grade band it serves, with district."""
    s = read_table(spark, folder, "schools")
    pt = parse_point("physical_location")
    return s.where(pt.isNotNull()).select(
        "district_school_id",
        F.col("district_name").isNotNull().alias("public"),
        F.explode(grade_bands("grade_start", "grade_end")).alias("band"),
        pt["lon"].alias("lon"),
        pt["lat"].alias("lat"),
        "mailing_city",
        "district_name",
    )


def schools_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Located schools with public flag and coordinates, one row per grade band."""
    return located_school_bands(spark, folder).drop("district_name")


SCHOOL_KINDS = [(pub, band) for pub in (True, False) for band, _lo, _hi in GRADE_BANDS]


def _kind_column(public: bool, band: str) -> str:
    return f"dist_{'public' if public else 'private'}_{band.lower()}"


DISTANCE_COLUMNS = [_kind_column(p, b) for p, b in SCHOOL_KINDS]


def city_school_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Miles from each town centre to the nearest public and private school of each band."""
    towns = latest_towns(spark, folder)
    schools = schools_clean(spark, folder).select(
        "district_school_id", F.concat_ws("|", F.col("public").cast("string"), "band").alias("kind"), "lon", "lat"
    )
    near = nearest_join(towns, schools, ["fips"], ["district_school_id"], ["kind"])
    best = near.groupBy("fips", "kind").agg(F.min("dist_m").alias("d"))
    kinds = [f"{str(p).lower()}|{b}" for p, b in SCHOOL_KINDS]
    wide = best.groupBy("fips").pivot("kind", kinds).agg(F.first("d"))
    out = towns.select("fips", "name").join(wide, "fips", "left")
    return out.select(
        "fips", "name", *[(F.col(f"`{k}`") * METRES_TO_MILES).alias(_kind_column(p, b)) for k, (p, b) in zip(kinds, SCHOOL_KINDS)]
    )


def same_city_school_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest school per town, district, public flag and band among the town's own schools.

    Schools are matched to towns on the normalized mailing town (an equi-join,
    so each town meets only its own schools); ties are kept.
    """
    towns = latest_towns(spark, folder).select("fips", F.col("name").alias("_town"), F.col("lon").alias("tlon"), F.col("lat").alias("tlat"))
    schools = located_school_bands(spark, folder).select(
        "district_school_id",
        "public",
        "band",
        "lon",
        "lat",
        normalize_place_name("mailing_city").alias("_town"),
        F.coalesce("district_name", F.lit("Private")).alias("district"),
    )
    pairs = towns.join(schools, "_town").dropna()
    pairs = with_geodesic_mi(pairs, "dist_mi", "tlat", "tlon", "lat", "lon")
    w = Window.partitionBy("fips", "district", "public", "band")
    return (
        pairs.withColumn("_min", F.min("dist_mi").over(w))
        .where(F.col("dist_mi") == F.col("_min"))
        .select("fips", "district", "public", "band", "district_school_id", "dist_mi")
    )


def _grade_sql(g: str) -> str:
    return (f"CASE WHEN upper(trim({g})) IN ('PK', 'K') THEN 0 "
            f"WHEN regexp_full_match(upper(trim({g})), '[0-9]{{1,2}}') THEN CAST(trim({g}) AS INTEGER) END")


_POINT_RE = r"'^\s*POINT\s*\(\s*([-+0-9.eE]+)\s+([-+0-9.eE]+)\s*\)\s*$'"
_BANDS_SQL = ", ".join(
    f"{{'band': '{name}', 'n': least(e, {hi}) - greatest(s, {lo}) + 1}}" for name, lo, hi in GRADE_BANDS)

# Reference SQL (DuckDB) for located schools with one row per grade band served.
SCHOOLS_CLEAN_SQL = f"""
WITH g AS (
  SELECT district_school_id, district_name IS NOT NULL AS public, mailing_city,
         CAST(regexp_extract(physical_location, {_POINT_RE}, 1) AS DOUBLE) AS lon,
         CAST(regexp_extract(physical_location, {_POINT_RE}, 2) AS DOUBLE) AS lat,
         {_grade_sql("grade_start")} AS s, {_grade_sql("grade_end")} AS e
  FROM schools WHERE regexp_matches(physical_location, {_POINT_RE})),
t AS (SELECT *, list_filter([{_BANDS_SQL}], lambda x: x.n > 0) AS touched FROM g WHERE s IS NOT NULL AND e IS NOT NULL AND s <= e),
c AS (SELECT *, CASE WHEN len(touched) < 2 THEN touched
                     WHEN len(list_filter(touched, lambda x: x.n >= 2)) > 0 THEN list_filter(touched, lambda x: x.n >= 2)
                     ELSE [touched[1]] END AS chosen FROM t)
SELECT district_school_id, public, unnest(list_transform(chosen, lambda x: x.band)) AS band, lon, lat, mailing_city FROM c
"""
