"""FIPS code splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_fips(c) -> tuple[Column, Column]:
    """``(state, rest)`` of a FIPS code: state is characters 1-2, the rest follows.

    A code that lost its leading zero gets it back: county codes have 5 digits, place
    codes 7. So 19153 gives ``19`` and ``153``, 1912345 gives ``19`` and ``12345``.
    """
    text = F.trim((F.col(c) if isinstance(c, str) else c).cast("string"))
    text = F.when(F.length(text) > 5, F.lpad(text, 7, "0")).otherwise(F.lpad(text, 5, "0"))
    return F.substring(text, 1, 2), F.substring(text, 3, 5)
