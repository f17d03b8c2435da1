"""County panels: medicaid, family and food aid, FIPS lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from townframe.functions.dates import parse_mdy
from townframe.functions.text import strip_suffix, title_case
from townframe.operators.joins import bind_rows
from townframe.operators.reshape import gather, with_every_value
from townframe.plans.finance import month_year, quarter_date
from townframe.sources.tables import read_table

MEDICAID_MEASURES = ("medneedy_elig", "medneedy_recip", "medneedy_pmt")


def county_fips_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """State and county FIPS with the plain county name, from the county layer."""
    c = read_table(spark, folder, "area_shapes").where(F.col("layer") == "county")
    return c.select(
        F.substring("area_code", 1, 2).alias("state_fips"),
        F.substring("area_code", -3, 3).alias("county_fips"),
        strip_suffix("name", " County").alias("county"),
    )


def _medicaid_reports(spark: SparkSession, folder: str) -> DataFrame:
    m = read_table(spark, folder, "medicaid_monthly").withColumn(
        "month", F.trunc(parse_mdy("report_as_of_date"), "month")
    )
    w = Window.partitionBy("county_fip", "month").orderBy(*MEDICAID_MEASURES)
    return m.withColumn("report_no", F.row_number().over(w).cast("int"))


def medicaid_panel_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Every county x observed month, each report its own row, gaps as zeros."""
    reports = _medicaid_reports(spark, folder)
    counties = reports.groupBy("county_fip").agg(F.min("county").alias("county"))
    grid = with_every_value(counties, reports.where(F.col("month").isNotNull()), "month")
    joined = grid.join(reports.drop("county"), ["county_fip", "month"], "left")
    return joined.select(
        "county_fip",
        "county",
        "month",
        F.coalesce("report_no", F.lit(1)).alias("report_no"),
        *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in MEDICAID_MEASURES],
    )


def medicaid_panel_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Long county x month x measure panel with zero fill."""
    wide = medicaid_panel_wide(spark, folder)
    return gather(wide, ["county_fip", "month", "report_no"], list(MEDICAID_MEASURES), "measure", "value").select(
        "county_fip", "month", "measure", "report_no", "value"
    )


def medicaid_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly medians of monthly medically-needy measures, and payment per eligible."""
    wide = medicaid_panel_wide(spark, folder)
    agg = wide.groupBy("county_fip", F.year("month").alias("year")).agg(
        F.min("county").alias("county"),
        F.median("medneedy_elig").alias("med_elig"),
        F.median("medneedy_recip").alias("med_recip"),
        F.median("medneedy_pmt").alias("med_pmt"),
    )
    return agg.select(
        "county_fip", "county", F.col("year").cast("int"), "med_elig", "med_recip", "med_pmt",
        F.try_divide("med_pmt", "med_elig").alias("pmt_per_elig"),
    )


def _aid_by_county(spark: SparkSession, folder: str, program: str, measures: dict[str, str]) -> DataFrame:
    aid = read_table(spark, folder, "aid_monthly").where(F.col("program") == program)
    counties = (
        read_table(spark, folder, "area_shapes")
        .where(F.col("layer") == "county")
        .groupBy(F.lower(F.trim("name")).alias("_k"))
        .agg(F.min("area_code").alias("county_fips"))
    )
    rows = aid.select(
        F.lower(F.trim("county_name")).alias("_k"),
        title_case(F.lower(F.trim("county_name"))).alias("county_name"),
        "cy",
        *[F.nanvl(F.col(src), F.lit(None).cast("double")).alias(src) for src in measures],
    ).join(counties, "_k", "left")
    return rows.groupBy("county_name", "cy").agg(
        F.min("county_fips").alias("county_fips"),
        *[F.median(src).alias(dst) for src, dst in measures.items()],
    ).select("county_name", "county_fips", "cy", *measures.values())


def family_aid_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly median of monthly family-aid cases, recipients and grants per county."""
    return _aid_by_county(
        spark, folder, "family", {"cases": "avg_cases", "recipients": "avg_recipients", "grants": "avg_grants"}
    )


def food_aid_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly median of monthly food-aid households, recipients and allotments per county."""
    return _aid_by_county(
        spark,
        folder,
        "food",
        {"households": "med_households", "recipients": "med_recipients", "allotments": "med_allotments"},
    )


def _yearly_sum(rows: DataFrame, code: str, year: Column, value: str) -> DataFrame:
    """Sum of a column per county code and year; null and NaN are skipped, and rows without code or year."""
    known = F.nanvl(value, F.lit(None).cast("double")) if dict(rows.dtypes)[value] == "double" else F.col(value)
    rows = rows.select(F.col(code).alias("county_fips"), year.cast("long").alias("year"), known.alias(value)).dropna(subset=["county_fips", "year"])
    return rows.groupBy("county_fips", "year").agg(F.sum(value).alias(value))


def _median_by_code(spark: SparkSession, folder: str, program: str, measure: str, name: str) -> DataFrame:
    """Yearly median of a monthly aid measure per county code; names that fit no code or several are left out."""
    codes = read_table(spark, folder, "area_shapes").where("layer = 'county'").groupBy(F.lower(F.trim("name")).alias("_name")).agg(
        F.min("area_code").alias("county_fips"), F.max("area_code").alias("_other")).where("county_fips = _other")
    aid = read_table(spark, folder, "aid_monthly").where(F.col("program") == program).withColumn("_name", F.lower(F.trim("county_name")))
    known = F.nanvl(measure, F.lit(None).cast("double"))
    return aid.join(codes, "_name").groupBy("county_fips", F.col("cy").alias("year")).agg(F.median(known).alias(name))


def county_year_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Public aid, medical aid, unemployment, child abuse and retail sales side by side per county and year.

    Every source is reduced to one row per county and year, and the rows are put under each
    other and merged, so none is repeated or lost whatever the other sources hold.
    """
    finance, welfare = (read_table(spark, folder, t) for t in ("public_finance", "child_welfare"))
    medicaid = medicaid_by_county(spark, folder).select(
        F.lpad(F.col("county_fip").cast("string"), 5, "0").alias("county_fips"), F.col("year").cast("long").alias("year"), "med_elig", "med_pmt")
    parts = [
        medicaid,
        _median_by_code(spark, folder, "family", "cases", "avg_cases"),
        _median_by_code(spark, folder, "food", "households", "med_households"),
        _yearly_sum(finance.where("source = 'unemployment_monthly'"), "county_fip", month_year("month_ending"), "benefits_paid"),
        _yearly_sum(welfare.where("source = 'child_abuse_occurrences'"), "fips_county_code", F.col("year"), "abused_children"),
        _yearly_sum(finance.where("source = 'sales_tax_quarterly'"), "county_fip", F.year(quarter_date("quarter_ending")), "taxable_sales"),
    ]
    panel = bind_rows(parts)
    measures = ("med_elig", "med_pmt", "avg_cases", "med_households", "benefits_paid", "abused_children", "taxable_sales")
    return panel.groupBy("county_fips", "year").agg(*[F.max(m).alias(m) for m in measures])


# Reference SQL (DuckDB) for the county FIPS lookup.
COUNTY_FIPS_LOOKUP_SQL = """
SELECT substr(area_code, 1, 2) AS state_fips, right(area_code, 3) AS county_fips,
       trim(regexp_replace(trim(name), ' County$', '')) AS county
FROM area_shapes WHERE layer = 'county'
"""

# Reference SQL (DuckDB) for yearly medicaid medians with zero-filled months.
MEDICAID_BY_COUNTY_SQL = """
WITH r AS (SELECT *, date_trunc('month', try_strptime(trim(report_as_of_date), '%m/%d/%Y'))::DATE AS month FROM medicaid_monthly),
c AS (SELECT county_fip, min(county) AS county FROM r GROUP BY 1),
m AS (SELECT DISTINCT month FROM r WHERE month IS NOT NULL),
g AS (SELECT c.county_fip, c.county, m.month FROM c, m),
p AS (SELECT g.county_fip, g.county, g.month, coalesce(r.medneedy_elig, 0) AS e, coalesce(r.medneedy_recip, 0) AS rc,
             coalesce(r.medneedy_pmt, 0) AS pm
      FROM g LEFT JOIN r ON g.county_fip = r.county_fip AND g.month = r.month)
SELECT county_fip, min(county) AS county, CAST(year(month) AS INTEGER) AS year, median(e) AS med_elig,
       median(rc) AS med_recip, median(pm) AS med_pmt,
       CASE WHEN median(e) = 0 THEN NULL ELSE median(pm) / median(e) END AS pmt_per_elig
FROM p GROUP BY county_fip, year(month)
"""


AID_IDS = ("program", "county_name", "cy", "month")
AID_MEASURES = ("cases", "households", "recipients", "grants", "allotments")


def aid_wide_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly aid as one row per county, month and measure; NaN becomes null, nulls kept."""
    aid = read_table(spark, folder, "aid_monthly")
    return gather(aid, list(AID_IDS), list(AID_MEASURES), "measure", "value")


def aid_long_to_wide(long: DataFrame) -> DataFrame:
    """The inverse of ``aid_wide_to_long``; fails when an identifying row repeats."""
    from townframe.operators.reshape import spread

    return spread(long, list(AID_IDS), "measure", "value", keys=list(AID_MEASURES))


# Reference SQL (DuckDB) for the long form of the monthly aid table.
AID_WIDE_TO_LONG_SQL = """
WITH a AS (
  SELECT program, county_name, cy, month,
         CASE WHEN lower(CAST(cases AS VARCHAR)) LIKE '%nan' THEN NULL ELSE cases END AS cases,
         CASE WHEN lower(CAST(households AS VARCHAR)) LIKE '%nan' THEN NULL ELSE households END AS households,
         CASE WHEN lower(CAST(recipients AS VARCHAR)) LIKE '%nan' THEN NULL ELSE recipients END AS recipients,
         CASE WHEN lower(CAST(grants AS VARCHAR)) LIKE '%nan' THEN NULL ELSE grants END AS grants,
         CASE WHEN lower(CAST(allotments AS VARCHAR)) LIKE '%nan' THEN NULL ELSE allotments END AS allotments
  FROM aid_monthly)
SELECT program, county_name, cy, month, measure, value
FROM (FROM a UNPIVOT INCLUDE NULLS (value FOR measure IN (cases, households, recipients, grants, allotments)))
"""


def _aid_sql(program: str, measures: dict[str, str]) -> str:
    from townframe.plans.liquor import _title_sql

    nan_free = ", ".join(
        f"CASE WHEN lower(CAST({m} AS VARCHAR)) LIKE '%nan' THEN NULL ELSE {m} END AS {m}" for m in measures)
    medians = ", ".join(f"median({m})::DOUBLE AS {out}" for m, out in measures.items())
    return f"""
WITH c AS (SELECT lower(trim(name)) AS k, min(area_code) AS county_fips FROM area_shapes WHERE layer = 'county' GROUP BY 1),
a AS (SELECT lower(trim(county_name)) AS k, {_title_sql("lower(trim(county_name))")} AS county_name, cy, {nan_free}
      FROM aid_monthly WHERE program = '{program}')
SELECT a.county_name, min(c.county_fips) AS county_fips, a.cy, {medians}
FROM a LEFT JOIN c ON a.k = c.k GROUP BY a.county_name, a.cy
"""


# Reference SQL (DuckDB) for yearly family-aid medians per county.
FAMILY_AID_BY_COUNTY_SQL = _aid_sql("family", {"cases": "avg_cases", "recipients": "avg_recipients", "grants": "avg_grants"})

# Reference SQL (DuckDB) for yearly food-aid medians per county.
FOOD_AID_BY_COUNTY_SQL = _aid_sql(
    "food", {"households": "med_households", "recipients": "med_recipients", "allotments": "med_allotments"})
