"""Child welfare counts, and money paid, taxed and assessed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townframe.functions.fips import split_fips
from townframe.functions.points import parse_point
from townframe.operators.tables import sum_skip_nulls, sum_strict
from townframe.sources.tables import read_table

UNEMPLOYMENT_MEASURES = ("first_payments", "final_payments", "weeks_compensated", "benefits_paid")


def _finance(spark: SparkSession, folder: str, source: str) -> DataFrame:
    return read_table(spark, folder, "public_finance").where(F.col("source") == source)


def month_year(month_ending: str) -> Column:
    """Year of a month's last day; null where the text begins with none."""
    return F.substring(month_ending, 1, 4).try_cast("int")


def quarter_date(quarter_ending: str) -> Column:
    """A quarter's last day, written with hyphens, slashes or neither."""
    return F.try_to_date(F.substring(F.regexp_replace(F.trim(quarter_ending), "[-/]", ""), 1, 8), "yyyyMMdd")


def child_welfare_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences, victims by age group and assessments, told apart by ``source``, with codes split and coordinates."""
    state, county = split_fips("fips_county_code")
    point = parse_point("county_point")
    return read_table(spark, folder, "child_welfare").select(
        "source", state.alias("state_fips"), county.alias("county_fips"), "county", "year", "age_group",
        point["lon"].alias("lon"), point["lat"].alias("lat"),
        "child_population", "abused_children", "victims", "confirmed", "founded", "not_confirmed")


def unemployment_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sums of all benefit measures per county; missing values count as nothing."""
    state, county = split_fips("county_fip")
    return _finance(spark, folder, "unemployment_monthly").groupBy(
        month_year("month_ending").alias("year"), "county_name", "gnis_feature_id", state.alias("state_fips"), county.alias("county_fips")).agg(
        *(sum_skip_nulls(m).alias(m) for m in UNEMPLOYMENT_MEASURES))


def sales_tax_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Retail sales tax per town and quarter; dates are written with hyphens, slashes or neither."""
    state, county = split_fips("county_fip")
    return _finance(spark, folder, "sales_tax_quarterly").select(
        "county_number", "county_name", "city", state.alias("state_fips"), county.alias("county_fips"), "fiscal_year",
        quarter_date("quarter_ending").alias("quarter_ending"), "number_of_returns", "computed_tax", "taxable_sales")


def property_values_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Assessed values per tax district and year; these points have the latitude first."""
    state, county = split_fips("county_fip")
    point = parse_point("tax_district_location", lat_first=True)
    return _finance(spark, folder, "property_values").select(
        "tax_district_id", "tax_district", "assessment_year", state.alias("state_fips"), county.alias("county_fips"), "county_name",
        split_fips("city_fip")[1].alias("place_fips"), point["lon"].alias("lon"), point["lat"].alias("lat"),
        "residential", "commercial", "agricultural")


def school_revenue_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Positive amounts per fiscal year and district; a missing value per pupil makes that sum missing."""
    return _finance(spark, folder, "school_revenue").where("amount > 0").groupBy(
        "fiscal_year", "aea", "dist", "de_district", "district_name").agg(
        F.sum("amount").alias("amount"), sum_strict("revenues_per_pupil").alias("revenues_per_pupil"))
