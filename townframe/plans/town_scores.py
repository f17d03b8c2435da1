"""Explaining survey scores by all that is known of a town: finance, services, distances, sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townframe.operators import bagging
from townframe.plans.areas import areal_weights, roll_up, zip_measures
from townframe.plans.features import feature_towns, town_sales
from townframe.plans.learn import FEATURES, model_matrix, source_type
from townframe.plans.listings import assisted_living_by_zip, ems_by_zip
from townframe.plans.schools import DISTANCE_COLUMNS, city_school_distances
from townframe.session import checkpoint_dir, stored
from townframe.sources.publish import publish_table
from townframe.sources.tables import read_table

SERVICES = ("hospital_beds", "firefighters", "child_care_capacity", "median_rating", "liquor_stores", "n_post_offices",
            "ems_organizations", "assisted_living_occupancy")
PER_CAPITA = ("child_care_capacity", "median_sales")


def town_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Per place code: services of its ZIPs, school distances and store sales, as far as they are known."""
    pairs = areal_weights(spark, folder).select("city_fips", "zip5")
    for measures in (zip_measures, ems_by_zip, assisted_living_by_zip):
        pairs = pairs.join(measures(spark, folder), "zip5", "left")
    services = roll_up(pairs, "ems_organizations", "assisted_living_occupancy").select(F.col("city_fips").alias("fips_pl"), *SERVICES)
    distances = city_school_distances(spark, folder).select(F.col("fips").alias("fips_pl"), *DISTANCE_COLUMNS)
    sales = town_sales(spark, folder, feature_towns(spark, folder)).select(F.col("fips").alias("fips_pl"), "median_sales")
    return services.join(distances, "fips_pl", "full").join(sales, "fips_pl", "full")


def with_facts(matrix: DataFrame, facts: DataFrame, survey: DataFrame) -> DataFrame:
    """The model matrix with a town's facts as further features; what is missing or not a number is 0."""
    people = survey.select("fips_pl", F.col("population_finance").alias("_people"))
    rows = matrix.join(facts, "fips_pl", "left").join(people, "fips_pl", "left")

    def filled(name: str) -> Column:
        value = F.try_divide(name, F.nullif(F.nanvl("_people", F.lit(0.0)), F.lit(0.0))) if name in PER_CAPITA else F.col(name)
        if name == "n_post_offices":
            return F.coalesce(value, F.lit(0)).cast("bigint").alias(name)
        return F.coalesce(F.nanvl(value.cast("double"), F.lit(0.0)), F.lit(0.0)).alias(name)

    return rows.select(*matrix.columns, *[filled(c) for c in facts.columns if c != "fips_pl"])


def corrected(predictions: DataFrame) -> DataFrame:
    """Adds ``corrected_prediction``: the outcome's least-squares line of value on prediction.

    The mean value where all predictions are equal; null without a prediction.
    """
    known = F.when(F.col("prediction").isNotNull(), F.col("value"))
    lines = predictions.groupBy("outcome").agg(
        F.regr_slope("value", "prediction").alias("_b"), F.regr_intercept("value", "prediction").alias("_a"), F.avg(known).alias("_mean"),
        (F.min("prediction") == F.max("prediction")).alias("_flat"))
    line = F.when(F.col("_flat") | F.col("_b").isNull(), F.col("_mean")).otherwise(F.col("_a") + F.col("_b") * F.col("prediction"))
    rows = predictions.join(lines, "outcome")
    return rows.select(*predictions.columns, F.when(F.col("prediction").isNotNull(), line).alias("corrected_prediction"))


def fact_type(feature: str) -> Column:
    """Where a feature comes from: the finance survey's kinds, services, distances or sales."""
    name = F.col(feature)
    return F.coalesce(source_type(feature), F.when(name.startswith("dist_"), "distance").when(name == "median_sales", "sales").otherwise("service"))


def town_score_model(spark: SparkSession, folder: str, trees: int = 2000) -> DataFrame:
    """Held-out and bias-corrected predictions of every survey score from all features of the town.

    Also publishes each feature's permutation importance per outcome, with its type, as
    ``town_score_importance`` under the shared folder.
    """
    rows = stored(with_facts(model_matrix(spark, folder), town_facts(spark, folder), read_table(spark, folder, "town_survey")), "town-scores")
    names = [*FEATURES, *[c for c in rows.columns if c not in ("fips_pl", "outcome", "value", *FEATURES)]]
    predictions, importance = bagging.predictions_and_importances(rows, "fips_pl", names, trees)
    importance = bagging.ranked(importance.drop("draw"))
    publish_table(importance.withColumn("source_type", fact_type("feature")), f"{checkpoint_dir(spark)}/published", "town_score_importance")
    found = corrected(stored(predictions, "town-predictions"))
    return found.select("fips_pl", "outcome", "value", *names, "prediction", "corrected_prediction")
