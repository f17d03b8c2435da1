"""Batch merging: replays change nothing, restarts resume, stream results equal batch ones."""

import datetime as dt
import os
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from townframe.sources.publish import publish_table, read_published
from townframe.sources.tables import SCHEMAS
from townframe.streaming.merge import append_batch, read_current
from townframe.streaming.sales import daily_store_sales, upsert_sale_lines

SCHEMA = "k string, v bigint, t timestamp"


def ts(day):
    return dt.datetime(2020, 1, day)


def current(spark, root):
    return sorted(tuple(r)[:2] for r in read_current(spark, root, "t", spark.createDataFrame([], SCHEMA).schema, ["k"], "t").collect())


def test_newest_rows_stay_whatever_is_written_again(spark):
    root = tempfile.mkdtemp(prefix="merge-")
    first = spark.createDataFrame([("a", 1, ts(1)), ("b", 1, ts(1))], SCHEMA)
    second = spark.createDataFrame([("a", 2, ts(2)), ("c", 1, ts(2)), ("b", 0, ts(1)), (None, 5, None)], SCHEMA)
    append_batch(first, 0, root, "t")
    # a stop half way leaves some rows of the second batch; then it is written whole
    append_batch(second.where("k = 'a'"), 1, root, "t")
    assert current(spark, root) == [("a", 2), ("b", 1)]
    append_batch(second, 1, root, "t")
    want = [("a", 2), ("b", 0), ("c", 1)]
    rows = read_current(spark, root, "t", first.schema, ["k"], "t").collect()
    assert sorted((r.k, r.v) for r in rows if r.k) == want
    assert [(r.v, r.t) for r in rows if r.k is None] == [(5, None)]
    # replays of either batch change nothing
    append_batch(first, 0, root, "t")
    append_batch(second, 1, root, "t")
    again = read_current(spark, root, "t", first.schema, ["k"], "t")
    assert sorted((r.k, r.v) for r in again.where("k IS NOT NULL").collect()) == want
    assert again.count() == 4


def test_readers_see_the_newest_complete_version(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    assert publish_table(spark.range(3), root, "t") == 3
    assert publish_table(spark.range(5), root, "t") == 5
    # a write that was stopped leaves files without the mark of completion
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{root}/t/v9-stopped")
    assert read_published(spark, root, "t").count() == 5


def sale_rows(spark, rows):
    # made-up sale lines; only the listed columns matter to the stream jobs
    base = {f.name: None for f in SCHEMAS["liquor_sales"].fields}
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame(full, SCHEMAS["liquor_sales"])


def test_stream_jobs_resume_and_match_batch_results(spark):
    run = tempfile.mkdtemp(prefix="stream-")
    landing = os.path.join(run, "landing")
    first = [
        {"invoice_item": "I1", "date": "2019-01-05T00:00:00.000", "store": 1, "bottles_sold": 2, "sale_dollars": 10.0, "loaded_at": ts(1)},
        {"invoice_item": "I1", "date": "2019-01-05T00:00:00.000", "store": 1, "bottles_sold": 2, "sale_dollars": 10.0, "loaded_at": ts(1)},
        {"invoice_item": "I2", "date": "01/05/2019", "store": 1, "bottles_sold": -1, "sale_dollars": None, "loaded_at": ts(2)},
        {"invoice_item": "I3", "date": None, "store": 2, "bottles_sold": 5, "sale_dollars": 7.5, "loaded_at": ts(2)},
    ]
    second = [
        # a line for a sale more than a year earlier arrives late
        {"invoice_item": "I4", "date": "2017-12-31T00:00:00.000", "store": 1, "bottles_sold": 3, "sale_dollars": 4.0, "loaded_at": ts(20)},
        # a copy that was loaded long before the newest line, and one loaded late
        {"invoice_item": "I1", "date": "2019-01-05T00:00:00.000", "store": 1, "bottles_sold": 2, "sale_dollars": 10.0, "loaded_at": ts(1)},
        {"invoice_item": "I5", "date": "2019-01-05T00:00:00.000", "store": 1, "bottles_sold": 1, "sale_dollars": 1.0, "loaded_at": ts(21)},
    ]
    sale_rows(spark, first).coalesce(1).write.parquet(f"{landing}/a=1")
    up = upsert_sale_lines(spark, landing, f"{run}/tables", f"{run}/p-up")
    daily = daily_store_sales(spark, landing, f"{run}/tables", f"{run}/p-daily")
    assert up.count() == 3
    # restart with the same progress folders after more files landed
    sale_rows(spark, second).coalesce(1).write.parquet(f"{landing}/a=2")
    up = upsert_sale_lines(spark, landing, f"{run}/tables", f"{run}/p-up")
    daily = daily_store_sales(spark, landing, f"{run}/tables", f"{run}/p-daily")
    assert sorted(r.invoice_item for r in up.collect()) == ["I1", "I2", "I3", "I4", "I5"]
    got = {(r.store, str(r.sale_date)): (r.bottles, r.dollars, r.lines) for r in daily.collect()}
    assert got == {(1, "2019-01-05"): (2, 11.0, 3), (1, "2017-12-31"): (3, 4.0, 1)}
    # a line that was loaded weeks before the newest seen still counts
    sale_rows(spark, [{"invoice_item": "I6", "date": "01/07/2019", "store": 3, "bottles_sold": 1, "sale_dollars": 2.0, "loaded_at": ts(1)}]).write.parquet(f"{landing}/a=3")
    daily = daily_store_sales(spark, landing, f"{run}/tables", f"{run}/p-daily")
    assert daily.where("store = 3").first().lines == 1
    # nothing new: a rerun changes nothing
    again = upsert_sale_lines(spark, landing, f"{run}/tables", f"{run}/p-up")
    assert again.count() == 6
    again = upsert_sale_lines(spark, landing, f"{run}/tables", f"{run}/p-up")
    assert again.count() == 6
    assert daily.agg(F.sum("lines")).first()[0] == 5


def test_what_daily_sales_remember_is_kept_on_disk(spark, tmp_path):
    line = {"invoice_item": "I1", "date": "01/05/2019", "store": 1, "bottles_sold": 2, "sale_dollars": 10.0, "loaded_at": ts(1)}
    sale_rows(spark, [line]).write.parquet(f"{tmp_path}/landing/a=1")
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    assert daily_store_sales(spark, f"{tmp_path}/landing", f"{tmp_path}/tables", f"{tmp_path}/progress").count() == 1
    saved = {p.suffix for p in Path(tmp_path, "progress", "state").rglob("[0-9]*.*")}
    assert saved & {".changelog", ".zip"} and ".delta" not in saved
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) == before
