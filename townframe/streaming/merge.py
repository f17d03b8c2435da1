"""A keyed table kept current by batches, safe to replay and restart.

Each batch is appended below ``{root}/{name}`` in a folder of its own,
``batch_id={n}``. Nothing written is changed or removed later. Readers take, per key,
the row with the largest ``order`` column, from the latest batch where several have it.
A batch that was stopped half way and is written again only adds equal rows, which this
choice leaves out, so no stop or replay loses or doubles a row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def append_batch(batch: DataFrame, batch_id: int, root: str, name: str) -> None:
    """Add one batch to the table; ``root`` and ``name`` say where it is."""
    batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").partitionBy("batch_id").parquet(f"{root}/{name}")


def read_current(spark: SparkSession, root: str, name: str, schema: StructType, keys: Sequence[str],
                 order: str = "batch_id") -> DataFrame:
    """The newest row of each key. ``schema`` has the columns of a batch; at least one must have been added."""
    columns = schema.fieldNames()
    rows = spark.read.schema(StructType(schema.fields).add("batch_id", "long")).parquet(f"{root}/{name}")
    newest = F.max_by(F.struct(*columns), F.struct(F.col(order).alias("order"), F.col("batch_id").alias("batch")))
    return rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(newest.alias("_row")).select("_row.*")
