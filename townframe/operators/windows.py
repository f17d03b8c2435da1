"""Grouped window helpers: one-step fills, group minima, shares, top-n, run segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townframe.operators.joins import in_ranges


def lag_fill(df: DataFrame, column: str, partition: Sequence[str], order: str) -> DataFrame:
    """Fill a null from the previous row of its partition, one step only (not a forward fill)."""
    w = Window.partitionBy(*partition).orderBy(order)
    return df.withColumn(column, F.coalesce(F.col(column), F.lag(column).over(w)))


def keep_group_min(df: DataFrame, value: str, groups: Sequence[str]) -> DataFrame:
    """Rows holding their group's smallest non-null ``value``; ties all kept."""
    w = Window.partitionBy(*groups).orderBy(F.col(value).asc_nulls_last())
    return df.where(F.col(value).isNotNull()).withColumn("_rk", F.rank().over(w)).where("_rk = 1").drop("_rk")


def share_of_group(value: str, groups: Sequence[str]) -> Column:
    """``value`` divided by its group total (null when the total is 0 or null)."""
    return F.try_divide(F.col(value), F.sum(value).over(Window.partitionBy(*groups)))


def top_n_with_ties(df: DataFrame, value: str, groups: Sequence[str], n: int, largest: bool = True) -> DataFrame:
    """The ``n`` largest (or smallest) rows per group by ``value``, ties at the edge kept."""
    order = F.col(value).desc_nulls_last() if largest else F.col(value).asc_nulls_last()
    w = Window.partitionBy(*groups).orderBy(order)
    return df.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") <= n).drop("_rk")


def top_k_per_group(df: DataFrame, order: Sequence[Column], groups: Sequence[str], k: int) -> DataFrame:
    """Exactly ``k`` rows per group (fewer if the group is smaller) in the given order."""
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def run_segments(df: DataFrame, starts: Column, partition: Sequence[str], order: str, name: str = "segment") -> DataFrame:
    """Number runs of rows: a new segment begins at each row where ``starts`` is true.

    A running sum of the start flags over the partition's order gives the
    segment number (0 before the first start).
    """
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(name, F.sum(F.when(starts, 1).otherwise(0)).over(w))


def runs_by_gap(df: DataFrame, order: str, gap: int | float, name: str = "run_no", until: str | None = None) -> DataFrame:
    """Number the runs of one long sequence: a run begins with the first row and after every step above ``gap``.

    The sequence is the whole table in the order of the numeric column ``order``, which must
    not be null; where a row covers a stretch, ``until`` names the column with its end. It is dealt into ranges; each takes over the last value and the number of
    runs from the ranges before it, so only one row per range is gathered.
    """
    ranges, own = Window.orderBy("_part"), Window.partitionBy("_part").orderBy("_row")
    rows, end = in_ranges(df, [order]), until or order
    last = rows.groupBy("_part").agg(F.max(end).alias("_last")).select("_part", F.lag("_last").over(ranges).alias("_before"))
    step = F.col(order) - F.coalesce(F.lag(end).over(own), "_before")
    rows = rows.join(F.broadcast(last), "_part").withColumn("_starts", F.when(step <= gap, 0).otherwise(1))
    so_far = F.coalesce(F.sum("_starts").over(ranges.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_runs")
    earlier = rows.groupBy("_part").agg(F.sum("_starts").alias("_starts")).select("_part", so_far)
    number = F.sum("_starts").over(own.rowsBetween(Window.unboundedPreceding, 0)) + F.col("_runs")
    return rows.join(F.broadcast(earlier), "_part").select(*df.columns, number.alias(name))
