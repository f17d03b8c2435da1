"""Liquor sale lines: landing, per-ZIP and per-town store counts, store rollups.

The sale-line table is by far the largest input and one store can hold a large
share of all lines. Every recipe here deduplicates on ``invoice_item`` (a hash
shuffle on a uniformly spread key) and aggregates with partial, map-side
aggregation, so a hot store is combined inside each task before the shuffle.
No recipe partitions a window by store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from townframe.functions.dates import parse_sale_date, utc_date
from townframe.functions.points import parse_point
from townframe.functions.text import normalize_place_name, parse_zip5, title_case
from townframe.operators.tables import row_hash
from townframe.operators.windows import runs_by_gap
from townframe.session import checkpoint_dir, stored
from townframe.sources.publish import publish_table, read_published
from townframe.sources.tables import read_table

HOME_STATE = "ST"
LATE_AFTER_DAYS = 7


def sales(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "liquor_sales")


def with_parsed(raw: DataFrame) -> DataFrame:
    pt = parse_point("store_location")
    return raw.withColumns(
        {
            "sale_date": parse_sale_date("date"),
            "zip5": parse_zip5("zipcode"),
            "lon": pt["lon"],
            "lat": pt["lat"],
            "city_clean": title_case(F.trim("city")),
            "in_state": F.col("state") == HOME_STATE,
        }
    )


CLEAN_COLUMNS = [
    "invoice_item", "sale_date", "store", "city", "zip5", "lon", "lat", "in_state",
    "bottles_sold", "sale_dollars", "volume_sold_liters", "loaded_at",
]


def clean_sales(raw: DataFrame) -> DataFrame:
    """Typed, deduplicated sale lines (dates that do not parse stay null).

    Parsed first, then one row per invoice line as the ``distinct`` of the
    output columns (repeated lines are exact copies), a hash aggregation.
    """
    parsed = with_parsed(raw)
    return parsed.select(*[F.col("city_clean").alias("city") if c == "city" else F.col(c) for c in CLEAN_COLUMNS]).distinct()


def ingest_liquor_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sale-line table: one row per invoice line with date, ZIP and point."""
    return clean_sales(sales(spark, folder))


def quarantine(raw: DataFrame) -> DataFrame:
    """Distinct lines whose date is missing or does not parse, with a reason."""
    parsed = with_parsed(raw)
    return parsed.where(F.col("sale_date").isNull()).select(
        "invoice_item",
        "date",
        F.when(F.col("date").isNull(), F.lit("missing date")).otherwise(F.lit("unparseable date")).alias("reason"),
    ).distinct()


def liquor_sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sale lines held back from the clean table because their date is missing or bad."""
    return quarantine(sales(spark, folder))


def land_liquor_sales(raw: DataFrame, root: str) -> DataFrame:
    """Publish the clean table, its quarantine and a report under ``root``, replacing earlier versions.

    Returns the report: rows_read, rows_kept, rows_deduplicated and rows_quarantined.
    """
    kept = publish_table(clean_sales(raw), root, "liquor_sales_clean")
    bad = publish_table(quarantine(raw), root, "liquor_sales_quarantine")
    read = raw.count()
    report = raw.sparkSession.createDataFrame([(read, kept, read - kept, bad)], "rows_read long, rows_kept long, rows_deduplicated long, rows_quarantined long")
    publish_table(report, root, "liquor_sales_report")
    return report


def landed_liquor_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The clean sale-line table as published under the shared folder, with its quarantine and report beside it."""
    root = f"{checkpoint_dir(spark)}/published"
    land_liquor_sales(sales(spark, folder), root)
    return read_published(spark, root, "liquor_sales_clean")


def liquor_stores_by_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct in-state stores with at least one line in each ZIP."""
    raw = sales(spark, folder)
    z = parse_zip5("zipcode")
    return (
        raw.where((F.col("state") == HOME_STATE) & z.isNotNull())
        .select(z.alias("zip5"), "store")
        .groupBy("zip5")
        .agg(F.count_distinct("store").alias("liquor_stores"))
    )


def dated_lines(spark: SparkSession, folder: str, *columns) -> DataFrame:
    """Distinct dated lines with ``invoice_item``, ``sale_date`` and the given columns.

    Repeated lines are exact copies, so one row per invoice line is the
    ``distinct`` of the few columns a recipe needs. Parsing comes first, so the
    aggregation holds only the projected columns and stays hash-based (no sort),
    and the scan reads only those columns.
    """
    raw = sales(spark, folder)
    parsed = raw.select("invoice_item", parse_sale_date("date").alias("sale_date"), *columns)
    return parsed.where(F.col("sale_date").isNotNull()).distinct()


def sales_by_town(spark: SparkSession, folder: str, town: Column) -> DataFrame:
    """Median over years of the yearly store count and yearly sales, by the town that ``town`` makes of a line's city."""
    in_state = sales(spark, folder).where(F.col("state") == HOME_STATE)
    # Many lines share few spellings, so a town's name is made once per spelling and not per line.
    # Stored, or a later condition on the name would be checked on every line again.
    spellings = in_state.select("city").distinct()
    towns = stored(spellings.select(F.col("city").alias("_spelled"), town.alias("_town")), "town-names")
    yearly = (
        in_state.join(towns, F.col("city").eqNullSafe(F.col("_spelled")))
        .select("invoice_item", parse_sale_date("date").alias("sale_date"),
                F.col("_town").alias("city"), "store", "sale_dollars")
        .where(F.col("sale_date").isNotNull())
        .distinct()
        .groupBy("city", F.year("sale_date").alias("year"))
        .agg(
            F.count_distinct("store").alias("stores"),
            F.coalesce(F.sum("sale_dollars"), F.lit(0.0)).alias("sales"),
        )
    )
    return yearly.groupBy("city").agg(
        F.median("stores").alias("median_stores"),
        F.median("sales").alias("median_sales"),
        F.count("*").alias("n_years"),
    )


def liquor_sales_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Median over years of each town's yearly store count and yearly sales."""
    return sales_by_town(spark, folder, title_case(F.trim("city")))


def store_locations(raw: DataFrame) -> DataFrame:
    """One row per store: its most frequent point, ZIP and town over its distinct lines.

    Lines without a value do not count for it. Equally frequent points go by the smallest
    longitude, then latitude, ZIPs and towns by code point. Values are counted before they
    are compared, so a store with a tenth of all lines is no large group.
    """
    point, town = parse_point("store_location"), F.trim(normalize_place_name("city"))
    lines = raw.select("invoice_item", "store", point["lon"].alias("lon"), point["lat"].alias("lat"), parse_zip5("zipcode").alias("zip5"),
                       F.nullif(town, F.lit("")).alias("town")).distinct()
    none, text = F.lit(None).cast("double"), F.lit(None).cast("string")
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), lon.alias("lon"), lat.alias("lat"), value.alias("value")) for kind, lon, lat, value in (
        ("point", F.col("lon"), F.col("lat"), text), ("zip5", none, none, F.col("zip5")), ("town", none, none, F.col("town")))])
    counts = lines.select("store", F.inline(kinds)).groupBy("store", "kind", "lon", "lat", "value").agg((-F.count(F.lit(1))).alias("rarity"))

    def usual(kind: str, *columns: str) -> Column:
        known = (F.col("kind") == kind) & F.col(columns[0]).isNotNull()
        return F.min(F.when(known, F.struct("rarity", *columns)))

    found = counts.groupBy("store").agg(usual("point", "lon", "lat").alias("point"), usual("zip5", "value").alias("zip"), usual("town", "value").alias("place"))
    return found.select("store", "point.lon", "point.lat", F.col("zip.value").alias("zip5"), F.col("place.value").alias("town"))


def liquor_store_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The store table, published under the shared folder for the jobs that read it."""
    root = f"{checkpoint_dir(spark)}/published"
    publish_table(store_locations(sales(spark, folder)), root, "liquor_store_locations")
    return read_published(spark, root, "liquor_store_locations")


def feed_runs(raw: DataFrame, silence_s: int = 3600) -> DataFrame:
    """Runs of deliveries: one ends where nothing arrives for more than ``silence_s`` seconds.

    Lines that arrive in one slot of that length belong to one run in any case, so they are
    combined first, and only slots are put in order.
    """
    gap = silence_s * 1_000_000
    at = F.unix_micros("loaded_at")
    slots = raw.where("loaded_at IS NOT NULL").groupBy(F.floor(at / gap).alias("slot")).agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("rows_loaded"), F.min(parse_sale_date("date")).alias("oldest_sale"))
    runs = runs_by_gap(slots, "first", gap, until="last").groupBy("run_no").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("rows_loaded").alias("rows_loaded"), F.min("oldest_sale").alias("oldest_sale"))
    before = runs.select((F.col("run_no") + 1).alias("run_no"), F.col("last").alias("before"))
    return runs.join(before, "run_no", "left").select(
        "run_no", F.timestamp_micros("first").alias("first_loaded"), F.timestamp_micros("last").alias("last_loaded"), "rows_loaded",
        ((F.col("first") - F.col("before")) / 1e6).alias("silence_s"), "oldest_sale")


def sales_feed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """When the sale-line feed was delivering, how long it was silent, and how far back it reached."""
    return feed_runs(sales(spark, folder))


def store_yearly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, bottles, dollars and litres per store and year."""
    return (
        dated_lines(spark, folder, "store", "bottles_sold", "sale_dollars", "volume_sold_liters")
        .groupBy("store", F.year("sale_date").alias("year"))
        .agg(
            F.count("*").alias("lines"),
            F.sum("bottles_sold").alias("bottles"),
            F.coalesce(F.sum("sale_dollars"), F.lit(0.0)).alias("dollars"),
            F.sum("volume_sold_liters").alias("liters"),
        )
    )


def top_stores_per_county(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` stores with the highest sales per county and year, ties kept."""
    county = F.trim("county")
    lines = sales(spark, folder).where((F.col("state") == HOME_STATE) & county.isNotNull()).select(
        "invoice_item", parse_sale_date("date").alias("sale_date"), title_case(county).alias("county"), "store",
        "sale_dollars").where(F.col("sale_date").isNotNull()).distinct()
    per_store = (
        lines.groupBy("county", F.year("sale_date").alias("year"), "store")
        .agg(F.coalesce(F.sum("sale_dollars"), F.lit(0.0)).alias("sales"))
    )
    w = Window.partitionBy("county", "year").orderBy(F.desc("sales"))
    return per_store.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def county_sale_quantiles_approx(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of line amounts per county and year (rank error 1/accuracy)."""
    lines = dated_lines(spark, folder, title_case(F.lower(F.trim("county"))).alias("county"), "sale_dollars").where(
        F.col("sale_dollars").isNotNull() & F.col("county").isNotNull())
    q = F.percentile_approx("sale_dollars", [0.25, 0.5, 0.75], accuracy)
    return (
        lines.groupBy("county", F.year("sale_date").alias("year"))
        .agg(q.alias("_q"), F.count("*").alias("n"))
        .select("county", "year", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "n")
    )


def store_distinct_items_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct items per store and year."""
    lines = with_parsed(sales(spark, folder)).where(F.col("sale_date").isNotNull())
    return lines.groupBy("store", F.year("sale_date").alias("year")).agg(
        F.approx_count_distinct("item_number", rsd).alias("items")
    )


def liquor_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines that occur more than once, and whether all copies are equal.

    Only the invoice line and a hash of the whole row are shuffled. Copies are equal when
    their hashes are, which are compared within one invoice line only.
    """
    raw = sales(spark, folder)
    lines = raw.select("invoice_item", row_hash(raw.columns).alias("_row")).groupBy("invoice_item")
    found = lines.agg(F.count(F.lit(1)).alias("copies"), (F.min("_row") == F.max("_row")).alias("identical"))
    return found.where(F.col("copies") > 1)


def liquor_late_lines_report(spark: SparkSession, folder: str, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per month of arrival: all lines, late lines and the longest delay in days."""
    lines = dated_lines(spark, folder, "loaded_at")
    load_date = utc_date("loaded_at")
    lag = F.datediff(load_date, F.col("sale_date"))
    return (
        lines.select(F.trunc(load_date, "month").alias("load_month"), lag.alias("lag_days"))
        .groupBy("load_month")
        .agg(
            F.count("*").alias("lines"),
            F.count(F.when(F.col("lag_days") > late_after_days, 1)).alias("late_lines"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
    )


# Reference SQL (DuckDB) for the per-ZIP store count, used by the tests.
LIQUOR_STORES_BY_ZIP_SQL = """
SELECT substr(trim(zipcode), 1, 5) AS zip5, count(DISTINCT store) AS liquor_stores
FROM liquor_sales
WHERE state = 'ST' AND regexp_matches(substr(trim(zipcode), 1, 5), '^[0-9]{5}$')
GROUP BY 1
"""

# Reference SQL (DuckDB) for yearly store rollups over distinct, dated lines.
STORE_YEARLY_SALES_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_item) AS rn FROM liquor_sales) WHERE rn = 1),
p AS (
  SELECT *, CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T')
                 THEN try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d')
                 ELSE try_strptime(trim(date), '%m/%d/%Y') END AS sd
  FROM d)
SELECT store, CAST(year(sd) AS INTEGER) AS year, count(*) AS lines, CAST(sum(bottles_sold) AS BIGINT) AS bottles,
       coalesce(sum(sale_dollars), 0) AS dollars, sum(volume_sold_liters) AS liters
FROM p WHERE sd IS NOT NULL GROUP BY 1, 2
"""

# Reference SQL (DuckDB) for the late-line report by month of arrival.
LIQUOR_LATE_LINES_REPORT_SQL = """
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY invoice_item) AS rn FROM liquor_sales) WHERE rn = 1),
p AS (
  SELECT CAST(CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T')
                 THEN try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d')
                 ELSE try_strptime(trim(date), '%m/%d/%Y') END AS DATE) AS sd,
         CAST(timezone('UTC', loaded_at) AS DATE) AS ld
  FROM d)
SELECT date_trunc('month', ld)::DATE AS load_month, count(*) AS lines,
       count(*) FILTER (WHERE ld - sd > 7) AS late_lines, CAST(max(ld - sd) AS INTEGER) AS max_lag_days
FROM p WHERE sd IS NOT NULL GROUP BY 1
"""

# Reference SQL (DuckDB) for repeated invoice lines.
LIQUOR_DUPLICATE_LINES_SQL = """
SELECT invoice_item, count(*) AS copies, count(DISTINCT liquor_sales) = 1 AS identical
FROM liquor_sales GROUP BY invoice_item HAVING count(*) > 1
"""


def _title_sql(x: str) -> str:
    """DuckDB expression title-casing ``x`` the way ``title_case`` does (spaces and hyphens start words)."""
    return ("array_to_string(list_transform(string_split(lower(" + x + "), ' '), lambda w: array_to_string("
            "list_transform(string_split(w, '-'), lambda p: upper(left(p, 1)) || substr(p, 2)), '-')), ' ')")


_SALE_DATE_SQL = """CASE WHEN regexp_matches(trim(date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}T')
                 THEN try_strptime(substr(trim(date), 1, 10), '%Y-%m-%d')
                 ELSE try_strptime(trim(date), '%m/%d/%Y') END"""

# Reference SQL (DuckDB) for the yearly medians of stores and sales per town.
LIQUOR_SALES_BY_CITY_SQL = f"""
WITH d AS (SELECT DISTINCT invoice_item, {_SALE_DATE_SQL} AS sd, {_title_sql("trim(city)")} AS city, store, sale_dollars
           FROM liquor_sales WHERE state = 'ST'),
y AS (SELECT city, year(sd) AS yr, count(DISTINCT store) AS stores, coalesce(sum(sale_dollars), 0) AS sales
      FROM d WHERE sd IS NOT NULL GROUP BY 1, 2)
SELECT city, median(stores)::DOUBLE AS median_stores, median(sales)::DOUBLE AS median_sales, count(*) AS n_years
FROM y GROUP BY city
"""

# Reference SQL (DuckDB) for the ten largest stores per county and year, ties kept.
TOP_STORES_PER_COUNTY_SQL = f"""
WITH d AS (SELECT DISTINCT invoice_item, {_SALE_DATE_SQL} AS sd, {_title_sql("trim(county)")} AS county, store,
                  sale_dollars
           FROM liquor_sales WHERE state = 'ST' AND county IS NOT NULL),
s AS (SELECT county, CAST(year(sd) AS INTEGER) AS year, store, coalesce(sum(sale_dollars), 0) AS sales
      FROM d WHERE sd IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY county, year ORDER BY sales DESC) AS INTEGER) AS rank FROM s)
SELECT county, year, store, sales, rank FROM r WHERE rank <= 10
"""

_POINT_RE = r"'^\s*POINT\s*\(\s*([-+0-9.eE]+)\s+([-+0-9.eE]+)\s*\)\s*$'"

# Reference SQL (DuckDB) for the clean, typed sale-line table.
INGEST_LIQUOR_SALES_SQL = f"""
SELECT DISTINCT invoice_item, CAST({_SALE_DATE_SQL} AS DATE) AS sale_date, store, {_title_sql("trim(city)")} AS city,
       CASE WHEN regexp_full_match(substr(trim(zipcode), 1, 5), '[0-9]{{5}}') THEN substr(trim(zipcode), 1, 5) END AS zip5,
       CASE WHEN regexp_matches(store_location, {_POINT_RE}) THEN CAST(regexp_extract(store_location, {_POINT_RE}, 1) AS DOUBLE) END AS lon,
       CASE WHEN regexp_matches(store_location, {_POINT_RE}) THEN CAST(regexp_extract(store_location, {_POINT_RE}, 2) AS DOUBLE) END AS lat,
       state = 'ST' AS in_state, bottles_sold, sale_dollars, volume_sold_liters,
       CAST(timezone('UTC', loaded_at) AS TIMESTAMP) AS loaded_at
FROM liquor_sales
"""

# Reference SQL (DuckDB) for the quarantined sale lines.
LIQUOR_SALES_QUARANTINE_SQL = f"""
SELECT DISTINCT invoice_item, date,
       CASE WHEN date IS NULL THEN 'missing date' ELSE 'unparseable date' END AS reason
FROM liquor_sales WHERE ({_SALE_DATE_SQL}) IS NULL
"""
