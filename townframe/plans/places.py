"""Town names and yearly town populations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townframe.functions.points import parse_point
from townframe.functions.text import is_partial_place, normalize_place_name, strip_suffix, title_case
from townframe.plans.facilities import active_providers
from townframe.sources.tables import read_table

# Columns holding raw town spellings, per source table.
TOWN_TEXT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("city_population", "geo_name"),
    ("liquor_sales", "city"),
    ("fire_departments", "hq_city"),
    ("hospitals", "city"),
    ("child_care_providers", "community"),
    ("schools", "mailing_city"),
    ("town_survey", "city"),
)


def normalize_place_names(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical name for every distinct raw town spelling found in the sources."""
    parts = [
        read_table(spark, folder, table).select(F.col(column).alias("raw")).where(F.col("raw").isNotNull()).distinct()
        for table, column in TOWN_TEXT_COLUMNS
    ]
    raw = reduce(DataFrame.unionByName, parts).distinct()
    return raw.select("raw", normalize_place_name("raw").alias("name"), is_partial_place("raw").alias("partial"))


def is_balance_row(c) -> F.Column:
    """Rows for the unincorporated rest of a county ("Balance of X County")."""
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c)).startswith("balance of")


def population_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Town-part rows without county balance rows, with name, year and point."""
    cp = read_table(spark, folder, "city_population")
    pt = parse_point("primary_point")
    return cp.where(~is_balance_row("geo_name")).select(
        "fips",
        "county",
        "geo_name",
        normalize_place_name("geo_name").alias("name"),
        F.substring("year", 1, 4).try_cast("int").alias("year"),
        pt["lon"].alias("lon"),
        pt["lat"].alias("lat"),
        "estimate",
    )


def city_population_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Population per town and year: median per county part, summed over parts."""
    keys = ["fips", "name", "year", "lon", "lat"]
    per_part = population_parts(spark, folder).groupBy("fips", "county", *keys[1:]).agg(
        F.median("estimate").alias("_part")
    )
    return per_part.groupBy(*keys).agg(F.sum("_part").alias("population"))


def latest_towns(spark: SparkSession, folder: str) -> DataFrame:
    """Towns with a point in the latest year of the population table."""
    clean = city_population_clean(spark, folder).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    latest = clean.agg(F.max("year").alias("year"))
    return clean.join(latest, "year").select("fips", "name", "lon", "lat")


def towns_of_year(spark: SparkSession, folder: str, year: int) -> DataFrame:
    clean = city_population_clean(spark, folder).where(F.col("lon").isNotNull() & F.col("lat").isNotNull())
    return clean.where(F.col("year") == year).select("fips", "name", "lon", "lat")


def town_county(spark: SparkSession, folder: str) -> DataFrame:
    """Each town's county: that of its least populous part in the town's latest year.

    One aggregation: the smallest ``(-year, estimate, county)`` struct per town
    picks the latest year first, then the smallest part, then the county name.
    """
    parts = population_parts(spark, folder).withColumn("county", strip_suffix("county", " County"))
    best = parts.groupBy("fips").agg(
        F.min(F.struct((-F.col("year")).alias("ny"), "estimate", "county", "name")).alias("_b")
    )
    return best.select("fips", F.col("_b.name").alias("name"), F.col("_b.county").alias("county"))


def child_care_capacity_by_town(spark: SparkSession, folder: str) -> DataFrame:
    """Active child care slots per normalized town name."""
    return (
        active_providers(spark, folder)
        .groupBy(normalize_place_name("community").alias("town"))
        .agg(
            F.coalesce(F.sum("provider_capacity"), F.lit(0)).cast("bigint").alias("capacity"),
            F.count("*").alias("providers"),
        )
    )


def county_midrange_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """Per county, the centre of the bounding box of its town points."""
    cp = read_table(spark, folder, "city_population")
    pt = parse_point("primary_point")
    pts = cp.where(~is_balance_row("geo_name") & pt.isNotNull()).select(
        strip_suffix("county", " County").alias("county"), pt["lon"].alias("lon"), pt["lat"].alias("lat")
    )
    return pts.groupBy("county").agg(
        ((F.min("lon") + F.max("lon")) / 2).alias("lon"),
        ((F.min("lat") + F.max("lat")) / 2).alias("lat"),
        F.count_distinct("lon", "lat").alias("n_points"),
    )


__all__ = [
    "normalize_place_names",
    "city_population_clean",
    "latest_towns",
    "town_county",
    "child_care_capacity_by_town",
    "county_midrange_centroid",
    "title_case",
]


# Reference SQL (DuckDB) for the bounding-box centre of each county's town points.
COUNTY_MIDRANGE_CENTROID_SQL = r"""
WITH p AS (
  SELECT trim(regexp_replace(trim(county), ' County$', '')) AS county,
         CAST(regexp_extract(primary_point, '^\s*POINT\s*\(\s*([-+0-9.eE]+)\s+([-+0-9.eE]+)\s*\)\s*$', 1) AS DOUBLE) AS lon,
         CAST(regexp_extract(primary_point, '^\s*POINT\s*\(\s*([-+0-9.eE]+)\s+([-+0-9.eE]+)\s*\)\s*$', 2) AS DOUBLE) AS lat
  FROM city_population
  WHERE NOT starts_with(lower(trim(geo_name)), 'balance of')
    AND regexp_matches(primary_point, '^\s*POINT\s*\(\s*([-+0-9.eE]+)\s+([-+0-9.eE]+)\s*\)\s*$'))
SELECT county, (min(lon) + max(lon)) / 2 AS lon, (min(lat) + max(lat)) / 2 AS lat,
       count(DISTINCT (lon, lat)) AS n_points
FROM p GROUP BY county
"""


def _normalize_sql(x: str) -> str:
    """DuckDB expression applying the place-name rules of ``normalize_place_name`` to ``x``."""
    from townframe.plans.liquor import _title_sql

    s = _title_sql(f"trim(replace({x}, ' (pt.)', ''))")
    s = f"regexp_replace({s}, '\\pP', '', 'g')"
    for a, b in (("St ", "Saint "), ("Ft ", "Fort "), ("Mt ", "Mount "), ("MelcherDallas", "Melcher-Dallas")):
        s = f"replace({s}, '{a}', '{b}')"
    s = f"regexp_replace({s}, '^Saint ', 'St. ')"
    return f"(CASE WHEN regexp_matches(({s}), '^Mc[a-z]') THEN 'Mc' || upper(substr(({s}), 3, 1)) || substr(({s}), 4) ELSE ({s}) END)"


_POINT_RE = r"'^\s*POINT\s*\(\s*([-+0-9.eE]+)\s+([-+0-9.eE]+)\s*\)\s*$'"

# Reference SQL (DuckDB) for the canonical name of every raw town spelling.
NORMALIZE_PLACE_NAMES_SQL = f"""
WITH r AS (SELECT geo_name AS raw FROM city_population UNION SELECT city FROM liquor_sales
           UNION SELECT hq_city FROM fire_departments UNION SELECT city FROM hospitals
           UNION SELECT community FROM child_care_providers UNION SELECT mailing_city FROM schools
           UNION SELECT city FROM town_survey)
SELECT raw, {_normalize_sql("raw")} AS name, contains(raw, ' (pt.)') AS partial FROM r WHERE raw IS NOT NULL
"""

# Reference SQL (DuckDB) for active child care slots per normalized town.
CHILD_CARE_CAPACITY_BY_TOWN_SQL = f"""
SELECT {_normalize_sql("community")} AS town, CAST(coalesce(sum(provider_capacity), 0) AS BIGINT) AS capacity,
       count(*) AS providers
FROM child_care_providers WHERE lower(trim(is_active_ccaprovider)) = 'yes' GROUP BY 1
"""

_PARTS_SQL = f"""
  SELECT fips, county, geo_name, {_normalize_sql("geo_name")} AS name, CAST(substr(year, 1, 4) AS INTEGER) AS year,
         CASE WHEN regexp_matches(primary_point, {_POINT_RE}) THEN CAST(regexp_extract(primary_point, {_POINT_RE}, 1) AS DOUBLE) END AS lon,
         CASE WHEN regexp_matches(primary_point, {_POINT_RE}) THEN CAST(regexp_extract(primary_point, {_POINT_RE}, 2) AS DOUBLE) END AS lat,
         estimate
  FROM city_population WHERE NOT starts_with(lower(trim(geo_name)), 'balance of')"""

# Reference SQL (DuckDB) for populations per town and year, summing county parts.
CITY_POPULATION_CLEAN_SQL = f"""
WITH p AS ({_PARTS_SQL}),
m AS (SELECT fips, county, name, year, lon, lat, median(estimate)::DOUBLE AS part FROM p GROUP BY ALL)
SELECT fips, name, year, lon, lat, sum(part) AS population FROM m GROUP BY fips, name, year, lon, lat
"""

# Reference SQL (DuckDB) for each town's county: its least populous part in its latest year.
TOWN_COUNTY_SQL = f"""
WITH p AS ({_PARTS_SQL}),
l AS (SELECT fips, max(year) AS year FROM p GROUP BY fips)
SELECT fips, arg_min(name, (estimate, trim(regexp_replace(trim(county), ' County$', '')))) AS name,
       arg_min(trim(regexp_replace(trim(county), ' County$', '')), (estimate, trim(regexp_replace(trim(county), ' County$', '')))) AS county
FROM p JOIN l USING (fips, year) GROUP BY fips
"""
