"""Mixing sources to target weights by systematic sampling.

Each document has an expected number of copies. Laid end to end within a source,
these numbers form a line; after one random offset, a document is taken once for
every whole number that its stretch of the line crosses. So each document gets its
expected copies rounded down or up, and the source's total is met closely. Along
the line documents stand by size, which keeps the words taken near the target too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from townframe.llm.common import WORD, written

#: One copy in fixed-point units: sums of them are exact in any order.
UNIT = 1 << 24
_LEAVES = 256


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Adds ``target`` to a table of (source, source_size).

    Sources by code point, null last, take ``weights`` in turn and divide ``share``
    times all sizes by weight. A target stops at ``most`` times its source's size;
    the excess goes to the others by weight until none is above. The table has one
    row per source and is small, so one task ranks it.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    weighted = weighted.withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # Sources reach their caps in the order of cap / weight. Before each of them, the level is
    # what a unit of weight gets once the earlier ones are capped; the first level under its cap holds.
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    left = F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(after))
    held = F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))
    every = by_cap.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return levels.withColumn("held", F.first(held, ignorenulls=True).over(every)).select(
        "source", "source_size",
        F.least("cap", F.coalesce(F.col("held") * F.col("weight"), F.col("cap"))).alias("target"),
    )


def with_copies(docs: DataFrame, group: str, size: str, key: str, units: str, seed: int = 17) -> DataFrame:
    """Adds ``copies``: how often systematic sampling takes each row.

    ``units`` holds the expected copies times ``UNIT``, a whole number. The running
    total within a group is built in three levels (size class, hashed part of the
    class, row), so a group of any size is spread over many tasks.
    """
    docs = docs.withColumn("_class", F.floor(8 * F.log2(F.col(size) + 1)).cast("int"))
    docs = docs.withColumn("_leaf", F.pmod(F.xxhash64(F.lit(seed), key), F.lit(_LEAVES)).cast("int"))
    leaves = docs.groupBy(group, "_class", "_leaf").agg(F.sum(units).alias("_units"))
    classes = leaves.groupBy(group, "_class").agg(F.sum("_units").alias("_units"))

    def so_far(*by: str):
        return Window.partitionBy(*by[:-1]).orderBy(by[-1]).rowsBetween(Window.unboundedPreceding, -1)

    def before(total, window):
        return F.coalesce(F.sum(total).over(window), F.lit(0))

    classes = classes.select(F.col(group).alias("_group"), F.col("_class").alias("_of"),
                             before("_units", so_far(group, "_class")).alias("_classes_before"))
    leaves = leaves.withColumn("_leaves_before", before("_units", so_far(group, "_class", "_leaf")))
    starts = leaves.join(classes, leaves[group].eqNullSafe(classes["_group"]) & (leaves["_class"] == classes["_of"]))
    starts = starts.select("_group", "_of", F.col("_leaf").alias("_part"),
                           (F.col("_classes_before") + F.col("_leaves_before")).alias("_start"))
    rows = Window.partitionBy(group, "_class", "_leaf").orderBy(size, key).rowsBetween(Window.unboundedPreceding, -1)
    docs = docs.withColumn("_rows_before", before(units, rows))
    docs = docs.join(starts, docs[group].eqNullSafe(starts["_group"]) & (docs["_class"] == starts["_of"])
                     & (docs["_leaf"] == starts["_part"]))
    offset = F.pmod(F.xxhash64(F.lit(seed), group, F.lit("offset")), F.lit(UNIT))
    begin = F.col("_start") + F.col("_rows_before") + offset
    crossed = F.floor((begin + F.col(units)) / UNIT) - F.floor(begin / UNIT)
    return docs.withColumn("copies", crossed.cast("long")).drop(
        "_class", "_leaf", "_rows_before", "_group", "_of", "_part", "_start")


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 17) -> DataFrame:
    """Per document: key, source, size, source_size, target (its source's), copies, taken.

    ``size`` counts the words of the text; null and blank texts have none and take
    nothing. A null source is a source of its own. Repeated rows are separate
    documents; ties are broken by the key. An empty table gives an empty result. The
    choice depends on ``seed`` and the rows alone, so a rerun repeats it.
    """
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    # Sizes are needed several times; the texts are read once.
    sized = written(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), words.alias("size")), "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most).withColumnRenamed("source", "of")
    sized = sized.join(targets, sized["source"].eqNullSafe(targets["of"])).drop("of")
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sized = sized.withColumn("units", F.round(ratio * UNIT).cast("long"))
    return with_copies(sized, "source", "size", "key", "units", seed).select(
        F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of the whole ``documents`` table of ``folder`` takes of each document."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
