"""Readers and writers beyond the landed Parquet tables.

* ``read_lines``: text files as ``(file_name, line_no, text)`` in file order.
* ``read_csv_lines``: CSV after a preamble of ``skip`` lines, typed by a schema; quoted
  fields may hold line breaks, and large files are still read by several tasks.
* ``read_matching``: files of a folder whose names match a glob.
* ``read_jdbc`` / ``write_jdbc``: database tables, read in key ranges in parallel.
* ``read_folder_tables``: every ``*.parquet`` table of a folder as lazy frames.
* ``read_landed_json``: landed JSON pages of an open-data portal, one row per record,
  nested fields flattened.
* ``read_geojson``: GeoJSON feature collections, one row per point, line or polygon
  of a feature with its properties and 2D WKT.
* ``write_snapshot`` / ``read_snapshot``: named tables between stages as Parquet.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from townframe.sources.geojson import with_shapes, wkt_of
from townframe.sources.quotes import join_quoted_lines


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    """Lines of all files with file_name, block, first, line_no and text.

    Spark reads a large file in blocks, each by its own task. Within a block the row number
    that Spark gives rises by one from line to line; ``first`` is that of the block's first
    line, which no other block has. Lines stay in the order in which they are read.
    """
    meta = F.col("_metadata")
    raw = spark.read.option("lineSep", "\n").text(path).select(
        meta["file_path"].alias("file_name"), meta["file_block_start"].alias("block"), F.monotonically_increasing_id().alias("row"), F.col("value").alias("text"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = raw.groupBy("file_name", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"))
    blocks = blocks.select("file_name", "block", "first", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("earlier"))
    lines = raw.join(F.broadcast(blocks), ["file_name", "block"])  # a row per block
    return lines.select("file_name", "block", "first", (F.col("row") - F.col("first") + F.col("earlier") + 1).alias("line_no"), "text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line with its 1-based number, for each file under ``path``.

    Large files are read by several tasks; only line counts per block are gathered to number
    the lines. Lines end with a line feed, or a carriage return and a line feed.
    """
    return _blocks(spark, path).select("file_name", "line_no", F.regexp_replace("text", r"\r$", "").alias("text"))


def read_csv_records(spark: SparkSession, path: str, skip: int = 0) -> DataFrame:
    """(file_name, line_no, record): the CSV records after ``skip`` lines of preamble.

    A record goes on as long as a quote is open, over several lines and across the blocks
    in which tasks read a file. Whether a block begins inside quotes follows from the number
    of quotes in the blocks before it. Each task then joins the lines of its blocks; only the
    records that go on from block to block are shuffled. ``line_no`` is the line on which
    the record begins.
    """
    lines = _blocks(spark, path).where(F.col("line_no") > skip)
    quotes = F.length("text") - F.length(F.replace("text", F.lit('"')))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file_name", "block", "first").agg(F.sum(quotes).alias("quotes"))
    blocks = F.broadcast(blocks.select("file_name", "first", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2).alias("inside")))
    placed = lines.join(blocks.select("first", "inside"), "first").select("first", "inside", "line_no", "text")

    def joined(whole: bool) -> DataFrame:
        found = placed.mapInArrow(partial(join_quoted_lines, whole=whole), "first long, line_no long, begins boolean, record string")
        return found.join(blocks.select("first", "file_name"), "first")

    so_far = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    pieces = joined(False).withColumn("number", F.sum(F.col("begins").cast("int")).over(so_far))
    pieces = pieces.groupBy("file_name", "number").agg(F.array_sort(F.collect_list(F.struct("line_no", "record"))).alias("parts"))
    across = pieces.select("file_name", F.col("parts")[0]["line_no"].alias("line_no"), F.array_join("parts.record", "\n").alias("record"))
    records = joined(True).select("file_name", "line_no", "record").unionByName(across)
    return records.withColumn("record", F.regexp_replace("record", r"\r$", ""))


def read_csv_lines(spark: SparkSession, path: str, schema: StructType, skip: int = 0, header: bool = True,
                   sep: str = ",", null_value: str = "NA") -> DataFrame:
    """CSV whose first ``skip`` lines are a preamble (then a header line when ``header``).

    ``null_value`` without quotes is null; in quotes it is text. An empty field is null
    unless its type is text. Fields follow the order of the schema; a missing one is null,
    and a value of another type is an error.
    """
    records = read_csv_records(spark, path, skip).where((F.col("line_no") > skip + int(header)) & (F.col("record") != ""))
    one = re.escape(sep)
    quoted = r'"[^"]*+(?:""[^"]*+)*+"'
    fields = F.regexp_extract_all(F.concat("record", F.lit(sep)), F.lit(f"({quoted}|[^{one}]*+){one}"), 1)
    parsed = records.withColumn("fields", fields)

    def value(at: int, kind: DataType) -> Column:
        raw = F.get("fields", F.lit(at))
        bare = F.when(raw != null_value, raw)
        text = F.when(raw.startswith('"'), F.replace(raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))).otherwise(bare)
        return text if isinstance(kind, StringType) else F.nullif(text, F.lit("")).cast(kind)

    return parsed.select("file_name", "line_no", *[value(i, f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])


def read_matching(spark: SparkSession, folder: str, glob: str, fmt: str = "parquet", **options) -> DataFrame:
    """Files of ``folder`` whose names match ``glob``, read in one scan."""
    return spark.read.format(fmt).options(pathGlobFilter=glob, **options).load(folder)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None, column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """A database table; with ``column`` and bounds it is read as ``partitions`` key ranges in parallel."""
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=properties or {})
    return spark.read.jdbc(url, table, properties=properties or {})


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, replace: bool = True) -> None:
    """Write a table to a database, replacing it or failing if it exists."""
    df.write.jdbc(url, table, mode="overwrite" if replace else "errorifexists", properties=properties or {})


def read_folder_tables(spark: SparkSession, folder: str, names: Sequence[str] | None = None) -> dict[str, DataFrame]:
    """Every ``{name}.parquet`` under ``folder`` (or the given names) as lazy frames."""
    if names is None:
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(folder)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        names = sorted(s.getPath().getName()[: -len(".parquet")] for s in fs.listStatus(p)
                       if s.getPath().getName().endswith(".parquet"))
    return {n: spark.read.parquet(f"{folder.rstrip('/')}/{n}.parquet") for n in names}


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Nested struct fields become top-level columns named ``parent{sep}child``."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StructType):
            for sub in f.dataType.fields:
                cols.append(F.col(f"`{f.name}`.`{sub.name}`").alias(f"{f.name}{sep}{sub.name}"))
        else:
            cols.append(F.col(f"`{f.name}`"))
    out = df.select(*cols)
    if any(isinstance(f.dataType, StructType) for f in out.schema.fields):
        return flatten(out, sep)
    return out


def read_landed_json(spark: SparkSession, path: str, records: str | None = None) -> DataFrame:
    """Landed portal pages: one row per record (``records`` names an array field to explode)."""
    raw = spark.read.option("multiLine", True).json(path)
    if records is None and len(raw.columns) == 1 and isinstance(raw.schema.fields[0].dataType, ArrayType):
        records = raw.columns[0]
    if records is not None:
        raw = raw.select(F.explode(records).alias("_rec")).select("_rec.*")
    return flatten(raw)


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """One row per point, line or polygon of every feature, with 2D WKT; a feature without any keeps one row.

    Properties become columns; ``feature_no`` numbers features per file and ``part`` the
    shapes of a feature, members of collections included. Third and fourth coordinates
    (Z, M) are dropped.
    """
    inferred = spark.read.option("multiLine", True).json(path).schema
    props = inferred["features"].dataType.elementType["properties"].dataType
    # coordinates nest to different depths per geometry type: keep the geometry as JSON text
    schema = StructType().add("features", ArrayType(StructType().add("properties", props).add("geometry", "string")))
    raw = spark.read.option("multiLine", True).schema(schema).json(path)
    feats = with_shapes(raw.select(F.posexplode("features").alias("feature_no", "_f")).select("feature_no", "_f.*"), "geometry")
    out = feats.select("feature_no", "properties", F.get_json_object("geometry", "$.type").alias("geometry_type"),
                       F.posexplode_outer("shapes").alias("part", "_shape"))
    out = out.select("feature_no", "part", "geometry_type", wkt_of(F.col("_shape")).alias("wkt"), "properties")
    return flatten(out).withColumnsRenamed(
        {c: c[len("properties_"):] for c in flatten(out.select("properties")).columns})


def write_snapshot(tables: dict[str, DataFrame], folder: str) -> None:
    """Each table as ``{folder}/{name}`` Parquet; fails if one exists."""
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/{name}")


def read_snapshot(spark: SparkSession, folder: str, names: Sequence[str]) -> dict[str, DataFrame]:
    """Tables written by ``write_snapshot``."""
    return {n: spark.read.parquet(f"{folder.rstrip('/')}/{n}") for n in names}
