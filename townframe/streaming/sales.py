"""Incremental maintenance of the sale-line tables from a stream of landed batches.

Sale lines land as Parquet files in a folder; Structured Streaming reads them
in arrival order (``maxFilesPerTrigger`` files per micro-batch) and records its
progress in a checkpoint folder, so a restarted job resumes after the last
committed batch.

* ``upsert_sale_lines`` keeps one row per invoice line, the one with the latest
  ``loaded_at`` (see ``merge``).
* ``daily_store_sales`` keeps sales per store and sale date. The invoice lines seen and
  the sums are streaming state without a time limit, so a line counts once however late
  it or its copies arrive. This state grows with the lines, so RocksDB keeps it on disk,
  unless ``spark.sql.streaming.stateStore.providerClass`` names another store.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townframe.functions.dates import parse_sale_date
from townframe.sources.tables import SCHEMAS
from townframe.streaming.merge import append_batch, read_current

UPSERT_COLUMNS = ["invoice_item", "date", "store", "zipcode", "bottles_sold", "sale_dollars", "loaded_at"]

_STORE = "spark.sql.streaming.stateStore"
#: State on disk, in bounded memory; a batch saves only what it changed.
STATE_ON_DISK = {
    f"{_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on disk, unless the session names a store itself."""
    before = {k: spark.conf.get(k, None) for k in STATE_ON_DISK}
    if before[f"{_STORE}.providerClass"] is not None:
        yield
        return
    for k, v in STATE_ON_DISK.items():
        if before[k] is None:
            spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)


def sale_line_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Sale lines landing as Parquet files under ``landing``, as a stream."""
    return (
        spark.readStream.schema(SCHEMAS["liquor_sales"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing)
    )


def run_to_end(rows: DataFrame, mode: str, root: str, name: str, checkpoint: str) -> None:
    """Add all that has landed to the table ``name``, batch by batch."""
    query = (
        rows.writeStream.outputMode(mode)
        .foreachBatch(lambda batch, batch_id: append_batch(batch, batch_id, root, name))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def upsert_sale_lines(spark: SparkSession, landing: str, root: str, checkpoint: str, name: str = "sale_lines",
                      files_per_batch: int = 1) -> DataFrame:
    """Take every landed batch into ``{root}/{name}`` by invoice line; returns the table.

    Runs until the files present have been processed (``availableNow``); run it
    again, with the same ``checkpoint``, to take in files landed since.
    """
    rows = sale_line_stream(spark, landing, files_per_batch).select(*UPSERT_COLUMNS)
    run_to_end(rows, "append", root, name, checkpoint)
    return read_current(spark, root, name, rows.schema, ["invoice_item"], "loaded_at")


def daily_store_sales(spark: SparkSession, landing: str, root: str, checkpoint: str, name: str = "daily_sales",
                      files_per_batch: int = 1) -> DataFrame:
    """Sales per store and sale date kept from the stream; returns the table."""
    lines = (
        sale_line_stream(spark, landing, files_per_batch)
        .dropDuplicates(["invoice_item"])
        .withColumn("sale_date", parse_sale_date("date"))
        .where(F.col("sale_date").isNotNull())
    )
    daily = lines.groupBy("store", "sale_date").agg(
        F.sum("bottles_sold").alias("bottles"),
        F.coalesce(F.sum("sale_dollars"), F.lit(0.0)).alias("dollars"),
        F.count("*").alias("lines"),
    )
    # Each batch holds the new totals of the days it changed, so the latest batch is right.
    with state_on_disk(spark):
        run_to_end(daily, "update", root, name, checkpoint)
    return read_current(spark, root, name, daily.schema, ["store", "sale_date"])
