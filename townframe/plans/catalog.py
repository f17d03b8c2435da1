"""Table-level reports: row counts, ZIP quality, informative columns, profiles, coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from townframe.functions.dates import parse_mdy, parse_sale_date
from townframe.functions.text import zip_class
from townframe.operators.clean import column_distinct_counts, repaired_names
from townframe.operators.tables import row_hash
from townframe.sources.tables import SOURCE_TABLES, read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def catalog_row_counts(spark: SparkSession, folder: str, tables=SOURCE_TABLES) -> DataFrame:
    """Rows, columns and distinct rows of every source table.

    Rows are told apart by two independent 64-bit hashes, so no row is shuffled whole.
    """
    parts = []
    for name in tables:
        df = read_table(spark, folder, name)
        rows = df.select(*[row_hash(df.columns, seed).alias(f"_row_{seed}") for seed in (0, 1)])
        counts = rows.groupBy("_row_0", "_row_1").agg(F.count("*").alias("_n")).agg(
            F.sum("_n").alias("n_rows"), F.count("*").alias("n_distinct_rows"))
        parts.append(counts.select(
            F.lit(name).alias("table_name"), F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
            F.lit(len(df.columns)).cast("int").alias("n_columns"), "n_distinct_rows"))
    return _union(parts)


# Raw ZIP columns per source table.
ZIP_COLUMNS: tuple[tuple[str, str], ...] = (
    ("liquor_sales", "zipcode"),
    ("fire_departments", "hq_zip"),
    ("hospitals", "zip"),
    ("child_care_providers", "provider_zip_code"),
    ("schools", "mailing_zip_code"),
)


def zip_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count of raw ZIP values per table, column and class (null, zip5, zip9, short, other)."""
    parts = [
        read_table(spark, folder, t).groupBy(zip_class(c).alias("zip_class")).count().select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "zip_class", F.col("count").alias("n"))
        for t, c in ZIP_COLUMNS
    ]
    return _union(parts)


def drop_constant_columns(spark: SparkSession, folder: str,
                          tables=("fire_departments", "hospitals", "schools", "aid_monthly")) -> DataFrame:
    """Per table and column: distinct values counting null once, and whether the column is kept."""
    parts = [
        column_distinct_counts(read_table(spark, folder, t)).select(
            F.lit(t).alias("table_name"), "column_name", F.col("n_distinct_with_null").cast("bigint").alias("n_distinct_with_null"),
            (F.col("n_distinct_with_null") >= 2).alias("kept"))
        for t in tables
    ]
    return _union(parts)


def normalize_column_names(spark: SparkSession, folder: str,
                           tables=("aid_monthly", "medicaid_monthly", "town_survey")) -> DataFrame:
    """Repaired lower snake case names for each column of each table, in column order."""
    rows = []
    for t in tables:
        cols = spark.read.parquet(f"{folder.rstrip('/')}/{t}.parquet").columns
        rows += [(t, i + 1, c, n) for i, (c, n) in enumerate(zip(cols, repaired_names(cols)))]
    return spark.createDataFrame(rows, "table_name string, position int, original string, name string")


QUARTILES = (0.25, 0.5, 0.75)


def _enclosures(df: DataFrame, numeric: list[str], accuracy: int) -> DataFrame:
    """Per numeric column: a value below and one above each quartile, ``_low`` and ``_high``.

    Both are further from the quartile than an approximate quantile can err. Columns of at
    most ``accuracy`` values are enclosed whole.
    """
    step = 5 / accuracy
    values = {c: F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double")) for c in numeric}
    found = df.agg(*[agg for i, v in enumerate(values.values()) for agg in (
        F.count(v).alias(f"n_{i}"), F.percentile_approx(v, [p + side * step for side in (-1, 1) for p in QUARTILES], accuracy).alias(f"q_{i}"))])

    def ends(i: int, begin: int, all_: float) -> Column:
        return F.when(F.col(f"n_{i}") > accuracy, F.slice(f"q_{i}", begin, len(QUARTILES))).otherwise(F.array(*[F.lit(all_)] * len(QUARTILES)))

    rows = [F.struct(F.lit(c).alias("column_name"), ends(i, 1, float("-inf")).alias("_low"), ends(i, 1 + len(QUARTILES), float("inf")).alias("_high"))
            for i, c in enumerate(numeric)]
    return found.select(F.inline(F.array(*rows)))


def _enclosed(value: Column, count: Column, i: int) -> list[Column]:
    """How many values lie below the enclosure of quartile ``i``, and the values in it with their counts."""
    low, high = F.col("_low")[i], F.col("_high")[i]
    near = F.when((value >= low) & (value <= high), F.struct(value.alias("v"), count.alias("n")))
    return [F.coalesce(F.sum(F.when(value < low, count)), F.lit(0)).alias(f"_below_{i}"), F.collect_list(near).alias(f"_near_{i}")]


def _quantile(i: int, share: float) -> Column:
    """The interpolated quantile from what ``_enclosed`` found, ``_k`` being the number of values."""
    place = (F.col("_k") - 1) * share
    none = F.lit(None).cast("double")

    def step(at: Column, x: Column) -> Column:
        seen = at["seen"] + x["n"]
        return F.struct(seen.alias("seen"), *[F.when(at[name].isNull() & (seen > edge), x["v"]).otherwise(at[name]).alias(name)
                                              for name, edge in (("low", F.floor(place)), ("high", F.ceil(place)))])

    start = F.struct(F.col(f"_below_{i}").alias("seen"), none.alias("low"), none.alias("high"))
    return F.aggregate(F.array_sort(f"_near_{i}"), start, step, lambda at: F.when(at["low"] == at["high"], at["low"]).otherwise(
        (F.ceil(place) - place) * at["low"] + (place - F.floor(place)) * at["high"]))


def profile(df: DataFrame, exact_quantiles: bool = True, accuracy: int = 10_000) -> DataFrame:
    """One row per column: missing, distinct, numeric summary, string lengths.

    The table is unpivoted to ``(column_name, value)`` (numeric columns as
    doubles, the others as text) and every distinct value is counted once; a
    partial aggregation before the shuffle shrinks low-cardinality columns to a
    few rows per task. All figures come from those ``(value, count)`` rows:
    missing values (null, and NaN for numbers), distinct non-null values,
    count-weighted mean and sample deviation, extremes, string lengths, and
    interpolated quantiles: ``percentile_approx``, or exact ones when
    ``exact_quantiles``. For these the approximate quantiles just below and above
    a quantile enclose it, and only the few values between them are put in order.
    """
    fields = df.schema.fields
    numeric = [f.name for f in fields if isinstance(f.dataType, NumericType)]
    strings = [f.name for f in fields if isinstance(f.dataType, StringType)]
    others = [f.name for f in fields if f.name not in numeric]
    parts = []
    if numeric:
        nv = df.select(*[F.col(c).cast("double").alias(c) for c in numeric]).unpivot([], numeric, "column_name", "v")
        counted = nv.groupBy("column_name", "v").agg(F.count("*").alias("n"))
        bad = F.col("v").isNull() | F.isnan("v")
        good_v = F.when(~bad, F.col("v"))
        good_n = F.when(~bad, F.col("n"))
        exact = []
        if exact_quantiles:
            counted = counted.join(F.broadcast(_enclosures(df, numeric, accuracy)), "column_name")
            exact = [agg for i in range(len(QUARTILES)) for agg in _enclosed(good_v, good_n, i)]
        sums = counted.groupBy("column_name").agg(
            F.sum(F.when(bad, F.col("n"))).alias("n_missing"),
            F.count("v").alias("n_distinct"),
            F.sum(good_n).alias("_k"), F.sum(good_v * good_n).alias("_s"), F.sum(good_v * good_v * good_n).alias("_ss"),
            F.min(good_v).alias("min"), F.max(good_v).alias("max"), *exact,
        )
        if exact_quantiles:
            sums = sums.withColumn("_q", F.array(*[_quantile(i, p) for i, p in enumerate(QUARTILES)]))
        else:
            approx = nv.where(F.col("v").isNotNull() & ~F.isnan("v")).groupBy("column_name").agg(
                F.percentile_approx("v", list(QUARTILES), accuracy).alias("_q"))
            sums = sums.join(approx, "column_name", "left")
        mean = F.col("_s") / F.col("_k")
        var = F.when(F.col("_k") > 1, (F.col("_ss") - F.col("_k") * mean * mean) / (F.col("_k") - 1))
        parts.append(sums.select(
            "column_name", F.coalesce("n_missing", F.lit(0)).alias("n_missing"), "n_distinct", mean.alias("mean"),
            F.sqrt(F.greatest(var, F.lit(0.0))).alias("sd"), "min", F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"), "max",
            F.lit(None).cast("int").alias("min_len"), F.lit(None).cast("int").alias("max_len")))
    if others:
        sv = df.select(*[F.col(c).cast("string").alias(c) for c in others]).unpivot([], others, "column_name", "s")
        counted = sv.groupBy("column_name", "s").agg(F.count("*").alias("n"))
        is_str = F.col("column_name").isin(*strings) if strings else F.lit(False)
        sums = counted.groupBy("column_name").agg(
            F.sum(F.when(F.col("s").isNull(), F.col("n"))).alias("n_missing"),
            F.count("s").alias("n_distinct"),
            F.min(F.length("s")).alias("_lo"), F.max(F.length("s")).alias("_hi"),
        )
        parts.append(sums.select(
            "column_name", F.coalesce("n_missing", F.lit(0)).alias("n_missing"), "n_distinct",
            *[F.lit(None).cast("double").alias(c) for c in ("mean", "sd", "min", "p25", "p50", "p75", "max")],
            F.when(is_str, F.col("_lo")).alias("min_len"), F.when(is_str, F.col("_hi")).alias("max_len")))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        "column_name", F.col("n_missing").cast("bigint"), F.col("n_distinct").cast("bigint"), "mean", "sd", "min",
        "p25", "p50", "p75", "max", F.col("min_len").cast("int"), F.col("max_len").cast("int"))


def profile_table(spark: SparkSession, folder: str, table: str = "liquor_sales") -> DataFrame:
    """Column profile of one source table (the sale lines by default)."""
    return profile(read_table(spark, folder, table))


def temporal_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """First and last date covered, and row count, of each dated source table."""
    month_no = F.date_format(F.try_to_date(F.concat(F.lit("2000 "), F.initcap(F.trim("month"))), "yyyy MMMM"), "MM")
    dated = [
        ("liquor_sales", parse_sale_date("date")),
        ("city_population", F.try_to_date(F.substring("year", 1, 10), "yyyy-MM-dd")),
        ("medicaid_monthly", parse_mdy("report_as_of_date")),
        ("aid_monthly", F.try_to_date(F.concat_ws("-", F.col("cy").cast("string"), month_no, F.lit("01")), "yyyy-MM-dd")),
    ]
    parts = [
        read_table(spark, folder, t).select(d.alias("_d")).agg(
            F.min("_d").alias("first_date"), F.max("_d").alias("last_date"), F.count("*").alias("n_rows")
        ).select(F.lit(t).alias("table_name"), "first_date", "last_date", "n_rows")
        for t, d in dated
    ]
    return _union(parts)


def _catalog_sql() -> str:
    from townframe.sources.tables import SCHEMAS

    parts = [
        f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS n_rows, CAST({len(SCHEMAS[t].fields)} AS INTEGER) AS n_columns, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS n_distinct_rows"
        for t in SOURCE_TABLES
    ]
    return "\nUNION ALL\n".join(parts)


def _distinct_sql(tables=("fire_departments", "hospitals", "schools", "aid_monthly")) -> str:
    from townframe.sources.tables import SCHEMAS

    parts = []
    for t in tables:
        for f in SCHEMAS[t].fields:
            n = f"(count(DISTINCT \"{f.name}\") + CASE WHEN count(*) > count(\"{f.name}\") THEN 1 ELSE 0 END)"
            parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, {n} AS n_distinct_with_null, "
                         f"{n} >= 2 AS kept FROM {t}")
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB) for the per-table row, column and distinct-row counts.
CATALOG_ROW_COUNTS_SQL = _catalog_sql()

# Reference SQL (DuckDB) for distinct values per column, null counted once.
DROP_CONSTANT_COLUMNS_SQL = _distinct_sql()

# Reference SQL (DuckDB) for the classes of raw ZIP values.
ZIP_QUALITY_REPORT_SQL = """
WITH v AS (
  SELECT 'liquor_sales' AS t, 'zipcode' AS c, zipcode AS z FROM liquor_sales
  UNION ALL SELECT 'fire_departments', 'hq_zip', hq_zip FROM fire_departments
  UNION ALL SELECT 'hospitals', 'zip', zip FROM hospitals
  UNION ALL SELECT 'child_care_providers', 'provider_zip_code', provider_zip_code FROM child_care_providers
  UNION ALL SELECT 'schools', 'mailing_zip_code', mailing_zip_code FROM schools)
SELECT t AS table_name, c AS column_name,
       CASE WHEN z IS NULL OR trim(z) = '' THEN 'null'
            WHEN regexp_full_match(trim(z), '[0-9]{5}') THEN 'zip5'
            WHEN regexp_full_match(trim(z), '[0-9]{5}-[0-9]{4}') THEN 'zip9'
            WHEN regexp_full_match(trim(z), '[0-9]{1,4}') THEN 'short'
            ELSE 'other' END AS zip_class,
       count(*) AS n
FROM v GROUP BY ALL
"""

# Reference SQL (DuckDB) for the first and last dates of the dated tables.
TEMPORAL_COVERAGE_SQL = """
SELECT 'liquor_sales' AS table_name,
       min(d)::DATE AS first_date, max(d)::DATE AS last_date, count(*) AS n_rows
FROM (SELECT CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T')
                  THEN try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d')
                  ELSE try_strptime(trim(date), '%m/%d/%Y') END AS d FROM liquor_sales)
UNION ALL
SELECT 'city_population', min(d)::DATE, max(d)::DATE, count(*)
FROM (SELECT try_strptime(substr(year, 1, 10), '%Y-%m-%d') AS d FROM city_population)
UNION ALL
SELECT 'medicaid_monthly', min(d)::DATE, max(d)::DATE, count(*)
FROM (SELECT try_strptime(trim(report_as_of_date), '%m/%d/%Y') AS d FROM medicaid_monthly)
UNION ALL
SELECT 'aid_monthly', min(d)::DATE, max(d)::DATE, count(*)
FROM (SELECT try_strptime(CAST(cy AS VARCHAR) || ' ' || trim(month) || ' 1', '%Y %B %d') AS d FROM aid_monthly)
"""
