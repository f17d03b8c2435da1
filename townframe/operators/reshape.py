"""Reshaping: wide to long, long to wide, dimension products, panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townframe.operators.joins import with_position

# Values of a panel dimension that are packed into one row.
BLOCK_VALUES = 1000


def gather(df: DataFrame, ids: Sequence[str], values: Sequence[str], key: str = "key", value: str = "value",
           value_type: str = "double") -> DataFrame:
    """Wide to long: one row per input row and value column; nulls kept, NaN to null.

    Value columns are cast to one type first, as ``unpivot`` needs a common type.
    """
    cast = df.select(
        *ids,
        *[F.nanvl(F.col(c).cast(value_type), F.lit(None).cast(value_type)).alias(c) if value_type == "double"
          else F.col(c).cast(value_type).alias(c) for c in values],
    )
    return cast.unpivot(list(ids), list(values), key, value)


def spread(df: DataFrame, ids: Sequence[str], key: str, value: str, keys: Sequence[str] | None = None,
           fill=None) -> DataFrame:
    """Long to wide: one column per key value; fails on a repeated ``(ids, key)``.

    ``keys`` lists the new columns; pass it to avoid a pass over the data to find
    them. ``fill`` replaces missing cells.
    """
    counted = df.groupBy(*ids, key).agg(F.count("*").alias("_n"), F.first(value, ignorenulls=False).alias("_v"))
    checked = counted.withColumn(
        "_v",
        F.when(F.col("_n") > 1, F.raise_error(F.lit("spread: repeated key in the long table"))).otherwise(F.col("_v")),
    )
    wide = checked.groupBy(*ids).pivot(key, list(keys) if keys is not None else None).agg(F.first("_v"))
    if fill is not None:
        wide = wide.fillna(fill, subset=[c for c in wide.columns if c not in ids])
    return wide


def with_every_value(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Every distinct row of ``left`` once for each distinct value of ``right[column]``, null included.

    The values are packed into blocks; each row meets each block by its number and unpacks
    it. Neither side is gathered or joined without a key, and what comes out is the
    product that the caller asked for.
    """
    values = with_position(right.select(column).distinct(), [column], "_at")
    blocks = values.groupBy(F.floor(F.col("_at") / BLOCK_VALUES).alias("_block")).agg(F.collect_list(F.struct(column)).alias("_values"))
    count = -(-values.count() // BLOCK_VALUES)
    numbers = F.sequence(F.lit(0).cast("long"), F.lit(count - 1)) if count else F.array().cast("array<bigint>")
    rows = left.distinct().withColumn("_block", F.explode(numbers))
    return rows.join(blocks, "_block").select(*left.columns, F.inline("_values"))


def complete_panel(df: DataFrame, dims: Sequence[str], along: str, fill: dict) -> DataFrame:
    """Add every combination of the rows of ``dims`` with the observed values of ``along``.

    Missing combinations get ``fill``, and existing nulls in the filled columns
    are filled as well.
    """
    grid = with_every_value(df.select(*dims), df.where(F.col(along).isNotNull()), along)
    return grid.join(df, [*dims, along], "left").fillna(fill)
