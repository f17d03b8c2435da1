"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "townframe",
                  advisory_partition_bytes: str = "128m") -> SparkSession:
    """A session tuned for the recipes: AQE on, UI off, UTC session time zone.

    On a cluster, pass ``master=None`` and let ``spark-submit`` decide, and size
    ``shuffle_partitions`` to the largest shuffle (sale lines: about its input
    bytes / 128 MB, e.g. tens of thousands at 100 TB); AQE then coalesces small
    partitions toward ``advisory_partition_bytes`` and splits skewed ones (one
    store holds a tenth of all sale lines) at run time. Set
    ``spark.checkpoint.dir`` to a shared folder: the iterative jobs cut their
    lineage there.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name a folder that all executors share; without
    it the jobs that cut their lineage there stop with an error. A local session,
    whose executor is the driver itself, gets a fresh local folder instead.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="townframe-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the shared checkpoint folder and read again.

    Cuts the lineage, and fixes results that a second run could number or order otherwise.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
