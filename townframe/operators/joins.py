"""Joins with the semantics of the recipes: null-safe keys, merged keys, complete cases."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from townframe.session import stored


def lookup_left_join(df: DataFrame, lookup: DataFrame, on: dict[str, str]) -> DataFrame:
    """Left join ``df`` to ``lookup`` on ``{df column: lookup column}``.

    The lookup's key columns are dropped from the output. Spark broadcasts the lookup
    when its size in bytes allows it.
    """
    keys = {r: f"_key_{i}" for i, r in enumerate(on.values())}
    right = lookup.withColumnsRenamed(keys)
    cond = reduce(lambda a, b: a & b, [df[l] == right[keys[r]] for l, r in on.items()])
    return df.join(right, cond, "left").drop(*keys.values())


def natural_left_joins(base: DataFrame, others: Sequence[DataFrame], null_safe: bool = True) -> DataFrame:
    """Left-join each table in turn on all column names it shares with the result so far.

    With ``null_safe`` a null key matches a null key (``<=>``), so rows with
    missing keys still find their partners; keys keep the left side's values.
    """
    out = base
    for other in others:
        keys = [c for c in other.columns if c in out.columns]
        if not keys:
            raise ValueError("natural join without shared columns")
        cond = reduce(lambda a, b: a & b,
                      [(out[k].eqNullSafe(other[k]) if null_safe else out[k] == other[k]) for k in keys])
        out = out.join(other, cond, "left").select(out["*"], *[other[c] for c in other.columns if c not in keys])
    return out


def full_outer_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join with the key columns merged (left value, else right value)."""
    l, r = left.alias("_l"), right.alias("_r")
    cond = reduce(lambda a, b: a & b, [F.col(f"_l.{k}") == F.col(f"_r.{k}") for k in keys])
    rest_l = [F.col(f"_l.{c}") for c in left.columns if c not in keys]
    rest_r = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    merged = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys]
    return l.join(r, cond, "full").select(*merged, *rest_l, *rest_r)


def complete_case_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows present on both sides with no null anywhere (a full join followed by dropping incomplete rows)."""
    return left.join(right, list(keys), "inner").dropna()


def in_ranges(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """``df`` dealt by ranges of ``order``, sorted and written once, with its partition (_part) and the row's order in it (_row)."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The number that Spark gives a row holds its partition above these bits, its place below.
    numbered = stored(ranged.withColumn("_row", F.monotonically_increasing_id()), "ranges")
    return numbered.withColumns({"_part": F.shiftright("_row", 33), "_row": F.col("_row").bitwiseAND((1 << 33) - 1)})


def with_position(df: DataFrame, order: Sequence[str], name: str = "_pos") -> DataFrame:
    """Add a dense 0-based position in the given order (ascending, nulls first).

    The table is dealt by ranges of the order, sorted and written once; a row's position
    is its place in its partition plus the rows of all partitions before. Only one count
    per partition is gathered. Rows equal in ``order`` are numbered in no fixed order,
    but always the same in what is returned.
    """
    numbered = in_ranges(df, order)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = numbered.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return numbered.join(F.broadcast(starts), "_part").select(*df.columns, (F.col("_row") + F.col("_start")).alias(name))


def bind_columns(left: DataFrame, right: DataFrame, order_left: Sequence[str], order_right: Sequence[str]) -> DataFrame:
    """Put two tables side by side by position, each in the order of its own columns."""
    a = with_position(left, order_left)
    b = with_position(right, order_right)
    return a.join(b, "_pos").drop("_pos")


def bind_rows(frames: Sequence[DataFrame]) -> DataFrame:
    """Append tables by column name; missing columns become null, repeats are kept."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
