"""Per-ZIP facility rollups: firefighters, hospital beds, child care, post offices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townframe.functions.dates import parse_mdy
from townframe.functions.text import parse_zip5
from townframe.sources.tables import read_table

# Trauma designations in rank order; anything else (including null) ranks 5.
TRAUMA_LEVELS = ("LEVEL I", "LEVEL II", "LEVEL III", "LEVEL IV")
UNKNOWN_TRAUMA_LEVEL = 5


def trauma_level(c) -> F.Column:
    """``LEVEL I``..``LEVEL IV`` give 1..4 (exact text); anything else 5."""
    pos = F.array_position(F.array(*[F.lit(x) for x in TRAUMA_LEVELS]), F.col(c) if isinstance(c, str) else c)
    return F.when(pos > 0, pos.cast("int")).otherwise(F.lit(UNKNOWN_TRAUMA_LEVEL))


def firefighters_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Active firefighters (career + volunteer + paid per call) per headquarters ZIP.

    One missing part voids that department's total; the ZIP total skips void
    departments and is 0 when all are void.
    """
    fd = read_table(spark, folder, "fire_departments")
    total = (
        F.col("active_firefighters_career")
        + F.col("active_firefighters_volunteer")
        + F.col("active_firefighters_paid_per_call")
    )
    return (
        fd.select(parse_zip5("hq_zip").alias("zip5"), total.alias("_ff"))
        .where(F.col("zip5").isNotNull())
        .groupBy("zip5")
        .agg(F.coalesce(F.sum("_ff"), F.lit(0)).cast("bigint").alias("firefighters"), F.count("*").alias("departments"))
    )


def hospitals_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Total beds (negative means unknown) and best trauma level per ZIP."""
    h = read_table(spark, folder, "hospitals")
    return (
        h.select(
            parse_zip5("zip").alias("zip5"),
            F.when(F.col("beds") >= 0, F.col("beds")).alias("_beds"),
            trauma_level("trauma").alias("_level"),
        )
        .where(F.col("zip5").isNotNull())
        .groupBy("zip5")
        .agg(
            F.coalesce(F.sum("_beds"), F.lit(0)).cast("bigint").alias("hospital_beds"),
            F.min("_level").cast("int").alias("hospital_trauma_level"),
            F.count("*").alias("hospitals"),
        )
    )


def active_providers(spark: SparkSession, folder: str) -> DataFrame:
    cc = read_table(spark, folder, "child_care_providers")
    return cc.where(F.lower(F.trim("is_active_ccaprovider")) == "yes")


def child_care_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Slots and the median non-zero quality rating per ZIP of active providers."""
    return (
        active_providers(spark, folder)
        .select(parse_zip5("provider_zip_code").alias("zip5"), "provider_capacity", "provider_qrs_rating")
        .where(F.col("zip5").isNotNull())
        .groupBy("zip5")
        .agg(
            F.coalesce(F.sum("provider_capacity"), F.lit(0)).cast("bigint").alias("child_care_capacity"),
            F.median(F.when(F.col("provider_qrs_rating") != 0, F.col("provider_qrs_rating"))).alias("median_rating"),
            F.count("*").alias("providers"),
        )
    )


PREAMBLE_LINES = 2


def office_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse office list lines into ``(offices, rejects)``.

    A line of four tab-separated fields is ``zip, name, established,
    discontinued``; one of three lacks the ZIP, which is then taken from the
    immediately preceding line of the same file, one step only. The preceding
    line is found by an equi-join on ``(file_name, line_no - 1)`` rather than a
    window over the file, so one huge file is not forced into one task. Lines
    after the preamble that match neither layout are returned as rejects.
    """
    body = lines.where(F.col("line_no") > PREAMBLE_LINES).withColumn("_f", F.split("text", "\t", -1))
    n = F.size("_f")
    parsed = body.select(
        "file_name",
        "line_no",
        "text",
        n.alias("_n"),
        F.when(n == 4, F.trim(F.col("_f")[0])).alias("_own_zip"),
        F.when(n == 4, F.col("_f")[1]).when(n == 3, F.col("_f")[0]).alias("_name"),
        F.when(n == 4, F.col("_f")[2]).when(n == 3, F.col("_f")[1]).alias("_est"),
        F.when(n == 4, F.col("_f")[3]).when(n == 3, F.col("_f")[2]).alias("_disc"),
    )
    rejects = parsed.where(~F.col("_n").isin(3, 4)).select(
        "file_name", "line_no", "text", F.lit("expected 3 or 4 tab-separated fields").alias("reason")
    )
    good = parsed.where(F.col("_n").isin(3, 4))
    prev = good.select(
        "file_name", (F.col("line_no") + 1).alias("line_no"), F.col("_own_zip").alias("_prev_zip")
    )
    filled = good.join(prev, ["file_name", "line_no"], "left")
    offices = filled.select(
        "file_name",
        "line_no",
        F.when(F.col("_n") == 4, F.col("_own_zip")).otherwise(F.col("_prev_zip")).alias("_zip_raw"),
        F.trim(F.regexp_replace(F.col("_name"), r" \(1\)\s*$", "")).alias("post_office"),
        parse_mdy(F.col("_est")).alias("established"),
        parse_mdy(F.col("_disc")).alias("discontinued"),
        (F.trim(F.coalesce(F.col("_disc"), F.lit(""))) == "").alias("active"),
    )
    offices = offices.withColumn("zip5", parse_zip5("_zip_raw")).select(
        "file_name", "line_no", "zip5", "post_office", "established", "discontinued", "active"
    )
    return offices, rejects


def post_offices_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Typed office rows with filled ZIPs and parsed dates."""
    return office_lines(read_table(spark, folder, "post_office_lines"))[0]


def post_office_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Office list lines that match neither layout."""
    return office_lines(read_table(spark, folder, "post_office_lines"))[1]


def post_offices_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Active office lines per ZIP."""
    return (
        post_offices_clean(spark, folder)
        .where(F.col("active") & F.col("zip5").isNotNull())
        .groupBy("zip5")
        .agg(F.count("*").alias("n_post_offices"))
    )


def zip_population(spark: SparkSession, folder: str) -> DataFrame:
    """ZIP with its 2010 population, from the ZIP polygon layer."""
    shapes = read_table(spark, folder, "area_shapes")
    return shapes.where(F.col("layer") == "zip").select(F.col("area_code").alias("zip5"), "pop_2010")


# Reference SQL (DuckDB) for firefighters per headquarters ZIP.
FIREFIGHTERS_BY_ZIP_SQL = """
SELECT substr(trim(hq_zip), 1, 5) AS zip5,
       CAST(coalesce(sum(active_firefighters_career + active_firefighters_volunteer + active_firefighters_paid_per_call), 0) AS BIGINT) AS firefighters,
       count(*) AS departments
FROM fire_departments WHERE regexp_matches(substr(trim(hq_zip), 1, 5), '^[0-9]{5}$') GROUP BY 1
"""

# Reference SQL (DuckDB) for beds and best trauma level per ZIP.
HOSPITALS_BY_ZIP_SQL = """
SELECT substr(trim(zip), 1, 5) AS zip5,
       CAST(coalesce(sum(CASE WHEN beds >= 0 THEN beds END), 0) AS BIGINT) AS hospital_beds,
       CAST(min(CASE trauma WHEN 'LEVEL I' THEN 1 WHEN 'LEVEL II' THEN 2 WHEN 'LEVEL III' THEN 3
                             WHEN 'LEVEL IV' THEN 4 ELSE 5 END) AS INTEGER) AS hospital_trauma_level,
       count(*) AS hospitals
FROM hospitals WHERE regexp_matches(substr(trim(zip), 1, 5), '^[0-9]{5}$') GROUP BY 1
"""

# Reference SQL (DuckDB) for active child care per ZIP.
CHILD_CARE_BY_ZIP_SQL = """
SELECT substr(trim(provider_zip_code), 1, 5) AS zip5,
       CAST(coalesce(sum(provider_capacity), 0) AS BIGINT) AS child_care_capacity,
       median(CASE WHEN provider_qrs_rating <> 0 THEN provider_qrs_rating END)::DOUBLE AS median_rating,
       count(*) AS providers
FROM child_care_providers
WHERE lower(trim(is_active_ccaprovider)) = 'yes' AND regexp_matches(substr(trim(provider_zip_code), 1, 5), '^[0-9]{5}$')
GROUP BY 1
"""

# Reference SQL (DuckDB) for active post offices per ZIP.
POST_OFFICES_BY_ZIP_SQL = """
WITH l AS (SELECT file_name, line_no, string_split(text, chr(9)) AS f FROM post_office_lines WHERE line_no > 2),
p AS (SELECT file_name, line_no, len(f) AS n, CASE WHEN len(f) = 4 THEN trim(f[1]) END AS own_zip,
             CASE WHEN len(f) = 4 THEN f[4] WHEN len(f) = 3 THEN f[3] END AS disc FROM l WHERE len(f) IN (3, 4)),
z AS (SELECT a.*, CASE WHEN a.n = 4 THEN a.own_zip ELSE b.own_zip END AS zraw
      FROM p a LEFT JOIN p b ON a.file_name = b.file_name AND b.line_no = a.line_no - 1)
SELECT substr(trim(zraw), 1, 5) AS zip5, count(*) AS n_post_offices FROM z
WHERE trim(coalesce(disc, '')) = '' AND regexp_matches(substr(trim(zraw), 1, 5), '^[0-9]{5}$')
GROUP BY 1
"""

# Reference SQL (DuckDB) for the ZIP population table.
ZIP_POPULATION_SQL = "SELECT area_code AS zip5, pop_2010 FROM area_shapes WHERE layer = 'zip'"

# Reference SQL (DuckDB) for the typed office rows.
POST_OFFICES_CLEAN_SQL = r"""
WITH l AS (SELECT file_name, line_no, string_split(text, chr(9)) AS f FROM post_office_lines WHERE line_no > 2),
p AS (SELECT file_name, line_no, len(f) AS n,
             CASE WHEN len(f) = 4 THEN trim(f[1]) END AS own_zip,
             CASE WHEN len(f) = 4 THEN f[2] WHEN len(f) = 3 THEN f[1] END AS name,
             CASE WHEN len(f) = 4 THEN f[3] WHEN len(f) = 3 THEN f[2] END AS est,
             CASE WHEN len(f) = 4 THEN f[4] WHEN len(f) = 3 THEN f[3] END AS disc
      FROM l WHERE len(f) IN (3, 4)),
z AS (SELECT a.*, CASE WHEN a.n = 4 THEN a.own_zip ELSE b.own_zip END AS zraw
      FROM p a LEFT JOIN p b ON a.file_name = b.file_name AND b.line_no = a.line_no - 1)
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(substr(trim(zraw), 1, 5), '[0-9]{5}') THEN substr(trim(zraw), 1, 5) END AS zip5,
       trim(regexp_replace(name, ' \(1\)\s*$', '')) AS post_office,
       try_strptime(trim(est), '%m/%d/%Y')::DATE AS established,
       try_strptime(trim(disc), '%m/%d/%Y')::DATE AS discontinued,
       trim(coalesce(disc, '')) = '' AS active
FROM z
"""

# Reference SQL (DuckDB) for office list lines matching neither layout.
POST_OFFICE_REJECTS_SQL = """
SELECT file_name, line_no, text, 'expected 3 or 4 tab-separated fields' AS reason
FROM post_office_lines WHERE line_no > 2 AND len(string_split(text, chr(9))) NOT IN (3, 4)
"""
