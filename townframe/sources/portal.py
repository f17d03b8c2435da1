"""Landing the JSON pages of an open-data portal as raw tables.

A portal gives a data set page by page, each an array of records, and leaves out fields
that have no value. What a page holds therefore says nothing sure about types or columns;
the declared schema does.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from townframe.sources.publish import publish_table, read_published


def read_pages(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """One row per record of all JSON files under ``folder``, in no fixed order.

    Absent fields are null and fields that the schema lacks are left out. A page that is no
    JSON, or holds a value of another type, stops the read rather than losing records.
    """
    reader = spark.read.schema(schema).option("multiLine", True).option("recursiveFileLookup", True).option("mode", "FAILFAST")
    return reader.json(folder)


def land_data_sets(spark: SparkSession, pages: str, schemas: Mapping[str, StructType], root: str) -> DataFrame:
    """Stores each data set, found under ``{pages}/{name}``, as the raw table ``name`` under ``root``.

    A table replaces its earlier version once it is written whole. Returns, per data set:
    table_name, n_rows, n_columns and n_values (stored values that are not null).
    """
    found = []
    for name, schema in schemas.items():
        rows = publish_table(read_pages(spark, f"{pages}/{name}", schema), root, name)
        values = read_published(spark, root, name).agg(*[F.count(F.col(f"`{c}`")) for c in schema.names]).first()
        found.append((name, rows, len(schema), sum(values)))
    return spark.createDataFrame(found, "table_name string, n_rows bigint, n_columns int, n_values bigint")
