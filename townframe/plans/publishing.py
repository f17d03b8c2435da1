"""Publishing clean tables: versioned Parquet tables and headed CSV exports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from townframe.plans import county, facilities, liquor, places, schools
from townframe.session import checkpoint_dir
from townframe.sources.publish import publish_table

# The clean recipes refreshed together, by published name stem.
CLEAN_RECIPES = {
    "ingest_liquor_sales": liquor.ingest_liquor_sales,
    "firefighters_by_zip": facilities.firefighters_by_zip,
    "hospitals_by_zip": facilities.hospitals_by_zip,
    "child_care_by_zip": facilities.child_care_by_zip,
    "post_offices_by_zip": facilities.post_offices_by_zip,
    "liquor_stores_by_zip": liquor.liquor_stores_by_zip,
    "city_population_clean": places.city_population_clean,
    "medicaid_by_county": county.medicaid_by_county,
    "family_aid_by_county": county.family_aid_by_county,
    "food_aid_by_county": county.food_aid_by_county,
    "schools_clean": schools.schools_clean,
    "zip_population": facilities.zip_population,
}


def publish_clean_tables_to(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Publish every clean recipe as ``{recipe}_clean`` under ``root``; rows written per table.

    Each table becomes current only after it is fully written, so a failure
    leaves the earlier version readable; rerunning publishes the same rows.
    """
    rows = [(f"{name}_clean", publish_table(fn(spark, folder), root, f"{name}_clean"))
            for name, fn in CLEAN_RECIPES.items()]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for this run's outputs under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def publish_clean_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the clean tables under the shared folder, in place of earlier versions, and report row counts."""
    return publish_clean_tables_to(spark, folder, f"{checkpoint_dir(spark)}/published")


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV with ``NA`` for null and no row numbers; fails if ``path`` exists."""
    df.write.mode("errorifexists").option("header", True).option("nullValue", "NA").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` back with the given column types."""
    return spark.read.schema(schema).option("header", True).option("nullValue", "NA").option(
        "enforceSchema", False).csv(path)


def export_csv_roundtrip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as headed CSV and return it read back with the same types.

    Raises when the read-back rows differ from the written ones (compared as a
    multiset with an anti-join in both directions).
    """
    write_csv(df, path)
    back = read_csv(df.sparkSession, path, df.schema)
    cols = [F.col(c) for c in df.columns]
    if not df.select(*cols).exceptAll(back.select(*cols)).isEmpty() or not back.exceptAll(df).isEmpty():
        raise ValueError(f"CSV at {path} does not read back to the written rows")
    return back


def export_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the per-ZIP hospital table as CSV in a fresh folder and read it back."""
    return export_csv_roundtrip(facilities.hospitals_by_zip(spark, folder), run_folder(spark, "hospitals_by_zip-csv"))
