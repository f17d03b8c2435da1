"""Explicit schemas of the raw source tables, and a loader that applies them.

Every raw table is read with its declared schema rather than an inferred one, so
a changed upstream file fails loudly instead of silently changing types. Tables
live in one folder as ``{folder}/{name}.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(spec: str) -> StructType:
    kinds = {"s": StringType(), "l": LongType(), "d": DoubleType(), "t": TimestampType()}
    fields = []
    for item in spec.split():
        name, kind = item.split(":")
        fields.append(StructField(name, kinds[kind], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    "liquor_sales": _schema(
        "invoice_item:s date:s store:l store_name:s address:s city:s zipcode:s state:s "
        "store_location:s county:s category_name:s item_number:l item_description:s "
        "vendor_name:s pack:l state_bottle_cost:d bottle_volume_ml:l state_bottle_retail:d "
        "bottles_sold:l sale_dollars:d volume_sold_liters:d loaded_at:t"
    ),
    "fire_departments": _schema(
        "fdid:s fd_name:s hq_location:s hq_city:s hq_zip:s county:s dept_type:s "
        "organization_type:s primary_agency_for_em:s number_stations:l "
        "active_firefighters_career:l active_firefighters_volunteer:l "
        "active_firefighters_paid_per_call:l"
    ),
    "hospitals": _schema(
        "hospital_id:l name:s address:s city:s state:s zip:s type:s status:s county:s "
        "countyfips:s trauma:s beds:l latitude:d longitude:d"
    ),
    "child_care_providers": _schema(
        "provider_id:l provider_name:s is_active_ccaprovider:s provider_zip_code:s "
        "community:s provider_capacity:l provider_qrs_rating:l"
    ),
    "post_office_lines": _schema("file_name:s line_no:l text:s"),
    "city_population": _schema("fips:s county:s geo_name:s year:s primary_point:s estimate:l"),
    "medicaid_monthly": _schema(
        "county:s county_fip:l report_as_of_date:s gnis_feature_id:s medneedy_elig:d "
        "medneedy_recip:d medneedy_pmt:d"
    ),
    "aid_monthly": _schema(
        "program:s cy:l month:s county_name:s service_area:s primary_county_coordinates:s "
        "cases:d households:d recipients:d grants:d allotments:d"
    ),
    "schools": _schema(
        "district_school_id:l school_name:s district_name:s co_name:s mailing_city:s "
        "mailing_zip_code:s physical_location:s grade_start:s grade_end:s"
    ),
    "area_shapes": _schema("shape_id:l layer:s area_code:s name:s pop_2010:l wkt:s"),
    "town_survey": _schema(
        "fips_pl:s city:s size_finance:s population_finance:d rev_property_tax:d "
        "rev_state_aid:d rev_fees:d exp_public_safety:d exp_roads:d exp_culture:d "
        "exp_general:d qol_overall_gvg14:d qol_health_gvg14:d qol_education_gvg14:d "
        "qol_safety_gvg14:d qol_jobs_gvg14:d qol_housing_gvg14:d qol_recreation_gvg14:d"
    ),
    "codebook_pages": _schema("url:s html:s"),
}

SOURCE_TABLES = tuple(SCHEMAS)

# Tables of several sources under each other, and the road layer; the catalog jobs do not list them.
SCHEMAS |= {
    "place_listings": _schema(
        "record_id:l source:s name:s state:s county:s fips:s zip:s longitude:d latitude:d naics_description:s "
        "address:s city:s point:s occupancy:l feature_class:s date_created:s date_edited:s"
    ),
    "child_welfare": _schema(
        "source:s fips_county_code:s county:s year:l age_group:s child_population:l abused_children:l "
        "county_point:s victims:l confirmed:l founded:l not_confirmed:l"
    ),
    "public_finance": _schema(
        "record_id:l source:s month_ending:s county_name:s county_fip:s first_payments:l final_payments:l "
        "weeks_compensated:l benefits_paid:d gnis_feature_id:s county_number:l city:s fiscal_year:l quarter_ending:s "
        "number_of_returns:l computed_tax:d taxable_sales:d report_status:s tax_district_id:l tax_district:s "
        "assessment_year:l city_fip:s tax_district_location:s residential:d commercial:d agricultural:d aea:s dist:s "
        "de_district:s district_name:s revenue_source:s amount:d revenues_per_pupil:d"
    ),
    "road_segments": _schema("segment_id:l feature:s"),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table; declared tables get their explicit schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    """Lazy frames for several tables, keyed by table name."""
    return {name: read_table(spark, folder, name) for name in names}
