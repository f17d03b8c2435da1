"""Column builders: every function takes and returns ``pyspark.sql.Column``.

All of them are native Spark expressions (no Python UDF), so they stay inside
whole-stage code generation where Spark allows it.
"""

from townframe.functions.text import (
    normalize_place_name,
    parse_number,
    parse_zip5,
    replace_many,
    strip_suffix,
    title_case,
    zip_class,
)
from townframe.functions.points import parse_point
from townframe.functions.dates import parse_date_any, parse_mdy, parse_sale_date
from townframe.functions.fips import split_fips
from townframe.functions.grades import grade_bands, grade_number
from townframe.functions.geodesy import METRES_TO_MILES, with_geodesic_m, with_geodesic_mi

__all__ = [
    "normalize_place_name",
    "parse_number",
    "parse_zip5",
    "replace_many",
    "strip_suffix",
    "title_case",
    "zip_class",
    "parse_point",
    "parse_date_any",
    "parse_mdy",
    "parse_sale_date",
    "split_fips",
    "grade_bands",
    "grade_number",
    "METRES_TO_MILES",
    "with_geodesic_m",
    "with_geodesic_mi",
]
