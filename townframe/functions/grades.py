"""School grade ranges to grade bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grade bands served by a school: name, first grade, last grade (PK and K are 0).
GRADE_BANDS: tuple[tuple[str, int, int], ...] = (
    ("Elementary", 0, 5),
    ("Middle", 6, 8),
    ("High", 9, 12),
)


def grade_number(c) -> Column:
    """``PK`` and ``K`` are 0, ``1``..``12`` their number, anything else null."""
    t = F.upper(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.when(t.isin("PK", "K"), F.lit(0)).when(t.rlike("^[0-9]{1,2}$"), t.cast("int"))


def grade_bands(start, end, bands=GRADE_BANDS) -> Column:
    """Array of band names a grade range serves.

    The grades of the range inside each band are counted. When two or more bands
    are touched only those with at least two grades are kept, and if that leaves
    none the first band touched is kept (grades 5-6 give Elementary). A reversed
    range or a null grade gives an empty array.
    """
    s, e = grade_number(start), grade_number(end)
    table = F.array(*[F.struct(F.lit(n).alias("band"), F.lit(lo).alias("lo"), F.lit(hi).alias("hi")) for n, lo, hi in bands])
    counted = F.transform(
        table, lambda b: F.struct(b["band"].alias("band"), (F.least(e, b["hi"]) - F.greatest(s, b["lo"]) + 1).alias("n"))
    )
    touched = F.filter(counted, lambda x: x["n"] > 0)
    wide = F.filter(touched, lambda x: x["n"] >= 2)
    chosen = (
        F.when(F.size(touched) < 2, touched)
        .when(F.size(wide) > 0, wide)
        .otherwise(F.slice(touched, 1, 1))
    )
    valid = s.isNotNull() & e.isNotNull() & (s <= e)
    return F.when(valid, F.transform(chosen, lambda x: x["band"])).otherwise(F.array().cast("array<string>"))
