"""Table tidying: constant columns, column names, NaN handling."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def column_distinct_counts(df: DataFrame) -> DataFrame:
    """Per column, the number of distinct values counting null as one value.

    One aggregation over the table: ``count(DISTINCT c)`` plus one when the
    column holds any null.
    """
    exprs = []
    for c in df.columns:
        exprs.append(
            (F.count_distinct(F.col(c)) + F.when(F.count(F.lit(1)) > F.count(F.col(c)), 1).otherwise(0)).alias(c)
        )
    wide = df.agg(*exprs)
    stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return wide.selectExpr(f"stack({len(df.columns)}, {stack}) AS (column_name, n_distinct_with_null)")


def drop_constant_columns(df: DataFrame) -> DataFrame:
    """Keep only columns with at least two distinct values, null counting as a value."""
    counts = {r["column_name"]: r["n_distinct_with_null"] for r in column_distinct_counts(df).collect()}
    return df.select(*[c for c in df.columns if counts[c] >= 2])


def repair_name(name: str) -> str:
    """Lower snake case: runs of other characters become one ``_``; no leading digit."""
    s = re.sub(r"[^a-z0-9_]+", "_", name.lower()).strip("_")
    if s and s[0].isdigit():
        s = "x" + s
    return s


def repaired_names(names: Sequence[str]) -> list[str]:
    """Repaired names, made unique in column order with the first free suffix of ``_2``, ``_3``..."""
    out: list[str] = []
    for n in names:
        base = name = repair_name(n)
        number = 1
        while name in out:
            number += 1
            name = f"{base}_{number}"
        out.append(name)
    return out


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column to its repaired name."""
    return df.toDF(*repaired_names(df.columns))


def nan_to_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn NaN into null in floating columns (all of them by default)."""
    cols = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in cols})


def fill_missing(df: DataFrame, value, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and null by ``value`` in the given columns."""
    return df.withColumns({c: F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")), F.lit(value)) for c in columns})
