"""Versioned table publishing on any Hadoop file system.

A table ``name`` under ``root`` is a folder of versions that never change. Spark marks a
version complete, with a file ``_SUCCESS``, once all its rows are written; readers take
the newest complete one. A failed or interrupted write therefore never changes what they
see. Old versions are kept; retention is left to the operator.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    """Folder of the newest complete version of a table, or None when there is none."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/v*/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    return max((str(f.getPath().getParent().toString()) for f in found), default=None)


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The published version of a table."""
    folder = current_version(spark, root, name)
    if folder is None:
        raise FileNotFoundError(f"no published version of {name} under {root}")
    return spark.read.parquet(folder)


def publish_table(df: DataFrame, root: str, name: str) -> int:
    """Write ``df`` as the new version of ``name``; returns the rows written, counted in its files."""
    folder = f"{root}/{name}/v{time.time_ns():020d}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).count()
