"""The town feature table that joins every rollup, and the lineage of its columns.

Towns are the 2010 population towns and the surveyed towns (a full outer match
on place code). ZIP measures arrive through the bridge rollup, store sales and
school distances per town, finance and size from the survey. Each column carries
a note of its source table and aggregation level from where it is attached, and the
lineage table is read off the feature table's columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townframe.functions.text import normalize_place_name
from townframe.plans.areas import zip_to_city_rollup
from townframe.plans.liquor import sales_by_town
from townframe.plans.places import city_population_clean
from townframe.plans.schools import city_school_distances
from townframe.session import checkpoint_dir
from townframe.sources.publish import current_version, publish_table, read_published
from townframe.sources.tables import read_table

FEATURE_YEAR = 2010



def traced(df: DataFrame, level: str, **sources: str) -> DataFrame:
    """Notes on the named columns the table that they derive from and the level at which they were aggregated.

    Spark carries the note along with the column through joins, selections and files.
    """
    def noted(name: str) -> Column:
        note = {"initial_data": sources[name], "initial_aggregation_level": level} if name in sources else df.schema[name].metadata
        return F.col(name).alias(name, metadata=note)

    return df.select([noted(c) for c in df.columns])


def feature_towns(spark: SparkSession, folder: str, year: int = FEATURE_YEAR) -> DataFrame:
    """Populated towns of ``year`` fully matched with surveyed towns, without county balances."""
    pop = city_population_clean(spark, folder).where(F.col("year") == year).groupBy("fips").agg(
        F.min("name").alias("_pname"), F.sum("population").alias("population"))
    survey = read_table(spark, folder, "town_survey").select(
        F.col("fips_pl").alias("fips"), normalize_place_name("city").alias("_sname"),
        F.nanvl("exp_public_safety", F.lit(None).cast("double")).alias("exp_public_safety"),
        F.nanvl("population_finance", F.lit(None).cast("double")).alias("_popfin"),
        "size_finance")
    towns = pop.join(survey, "fips", "full").withColumn("name", F.coalesce("_pname", "_sname"))
    return towns.where(F.col("fips").isNotNull() & ~F.lower(F.trim(F.coalesce("name", F.lit("")))).startswith("balance of"))


def town_sales(spark: SparkSession, folder: str, towns: DataFrame) -> DataFrame:
    """``towns`` (with name) with the median of their yearly sales, lines being grouped by the normalized town name."""
    lines = sales_by_town(spark, folder, normalize_place_name("city"))
    return towns.join(lines.select(F.col("city").alias("name"), "median_sales"), "name", "left")


def features(spark: SparkSession, folder: str) -> DataFrame:
    """One row per town with ZIP rollups, store sales, population, school distance and survey finance."""
    towns = traced(feature_towns(spark, folder), "survey", exp_public_safety="town_survey", size_finance="town_survey")
    towns = traced(towns, "city", name="city_population", population="city_population")
    rollup = traced(zip_to_city_rollup(spark, folder).withColumnRenamed("city_fips", "fips"), "zip", hospital_beds="hospitals",
                    firefighters="fire_departments", n_post_offices="post_office_lines", liquor_stores="liquor_sales")
    schools = traced(city_school_distances(spark, folder).select("fips", "dist_public_high"), "city", dist_public_high="schools")
    out = traced(town_sales(spark, folder, towns), "city", median_sales="liquor_sales").join(rollup, "fips", "left").join(schools, "fips", "left")
    per_capita = F.when(F.col("_popfin") != 0, F.col("exp_public_safety") / F.col("_popfin"))
    return out.select(
        "fips", "name", "population", "hospital_beds", "firefighters", "n_post_offices", "liquor_stores",
        "median_sales", "dist_public_high", "exp_public_safety",
        per_capita.alias("exp_public_safety_pc", metadata=out.schema["exp_public_safety"].metadata), "size_finance")


def lineage_of(table: DataFrame, key: str = "fips") -> DataFrame:
    """``(variable, initial_data, initial_aggregation_level)`` for every non-key column, from the notes on the columns."""
    notes = [(f.name, f.metadata) for f in table.schema if f.name != key]
    missing = [name for name, note in notes if "initial_data" not in note]
    if missing:
        raise ValueError(f"no lineage recorded for {missing}")
    rows = [(name, note["initial_data"], note["initial_aggregation_level"]) for name, note in notes]
    return table.sparkSession.createDataFrame(rows, "variable string, initial_data string, initial_aggregation_level string")


def write_feature_snapshot(spark: SparkSession, folder: str, root: str) -> None:
    """Publish the feature table and its lineage under ``root`` for the model jobs."""
    table = features(spark, folder)
    publish_table(table, root, "city_feature_table")
    publish_table(lineage_of(table), root, "variable_lineage")


def city_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The town feature table, from the snapshot that this run writes to the shared folder beside its lineage."""
    root = f"{checkpoint_dir(spark)}/published"
    write_feature_snapshot(spark, folder, root)
    return read_published(spark, root, "city_feature_table")


def variable_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Source table and aggregation level of every column of the published feature table, which is written if there is none."""
    root = f"{checkpoint_dir(spark)}/published"
    if current_version(spark, root, "city_feature_table") is None:
        write_feature_snapshot(spark, folder, root)
    return lineage_of(read_published(spark, root, "city_feature_table"))
