"""Column selection and rewriting, rule labels, scaled columns and grouped summaries."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def columns_matching(df: DataFrame, pattern: str, ignore_case: bool = True) -> list[str]:
    """Names of the columns matching a regular expression (``starts_with`` is ``^x``)."""
    rx = re.compile(pattern, re.IGNORECASE if ignore_case else 0)
    return [c for c in df.columns if rx.search(c)]


def select_by_pattern(df: DataFrame, pattern: str, keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus every column whose name matches ``pattern``."""
    return df.select(*keep, *[c for c in columns_matching(df, pattern) if c not in keep])


def transform_columns(df: DataFrame, fn: Callable[[Column], Column], columns: Sequence[str] | None = None,
                      when_type: type | None = None) -> DataFrame:
    """Apply ``fn`` to the named columns, or to every column of a type, in one projection."""
    chosen = set(columns or [])
    if when_type is not None:
        chosen |= {f.name for f in df.schema.fields if isinstance(f.dataType, when_type)}
    return df.select(*[fn(F.col(c)).alias(c) if c in chosen else F.col(c) for c in df.columns])


def classify_by_rules(value: Column, rules: Sequence[tuple[str, str]], default: str | None = None) -> Column:
    """Label of the first ``(regex, label)`` rule whose regex matches ``value``, else ``default``."""
    out = None
    for pattern, label in rules:
        out = F.when(value.rlike(pattern), F.lit(label)) if out is None else out.when(value.rlike(pattern), F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def per_capita(df: DataFrame, pattern: str, population: str, suffix: str = "_pc", fill: float | None = None) -> DataFrame:
    """Add ``{column}{suffix}`` = column / population for every column matching ``pattern``.

    A zero or null population gives null (or ``fill`` when given).
    """
    cols = columns_matching(df, pattern)
    pop = F.nullif(F.col(population), F.lit(0))
    made = {f"{c}{suffix}": F.try_divide(F.col(c), pop) for c in cols}
    if fill is not None:
        made = {k: F.coalesce(v, F.lit(fill)) for k, v in made.items()}
    return df.withColumns(made)


def sum_skip_nulls(c: str) -> Column:
    """Sum ignoring nulls; 0 when all are null."""
    return F.coalesce(F.sum(c), F.lit(0))


def sum_strict(c: str) -> Column:
    """Sum that is null as soon as one value is null."""
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c))


def min_strict(c: str) -> Column:
    """Minimum that is null as soon as one value is null."""
    return F.when(F.count(c) == F.count(F.lit(1)), F.min(c))


def median_nonzero(c: str, weight: str | None = None) -> Column:
    """Interpolated median over values that are not null and not 0; weighted when ``weight`` is given."""
    v = F.when(F.col(c) != 0, F.col(c))
    if weight is None:
        return F.median(v)
    return F.percentile(v, F.lit(0.5), F.col(weight).cast("long"))


def weighted_mean(value: str, weight: str | None = None) -> Column:
    """Mean of ``value``; with ``weight`` sum(v * w) / sum(w) over rows where both are not null."""
    if weight is None:
        return F.avg(value)
    both = F.col(value).isNotNull() & F.col(weight).isNotNull()
    return F.try_divide(F.sum(F.when(both, F.col(value) * F.col(weight))), F.sum(F.when(both, F.col(weight))))


def midrange(c: str) -> Column:
    """Centre of the range: (min + max) / 2."""
    return (F.min(c) + F.max(c)) / 2


def contingency_table(df: DataFrame, a: str, b: str) -> DataFrame:
    """Count of rows per observed ``(a, b)`` pair."""
    return df.groupBy(a, b).agg(F.count("*").alias("n"))


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """64-bit hash of a whole row, equal for equal rows. Nulls count by their place; other seeds give independent hashes."""
    # xxhash64 passes over nulls, so their places are hashed too.
    return F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in columns], *[F.col(f"`{c}`").isNull() for c in columns])
