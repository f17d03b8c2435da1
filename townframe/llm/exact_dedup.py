"""Exact duplicates of texts, found through an extendible-hash index on shared files.

Every distinct text is an entry of the index under its 64-bit hash. A directory
names the bucket of each hash prefix: starting from one bucket, an overfull bucket
splits in two, and the directory doubles whenever a bucket needs one more bit.
The entries are written to the shared folder in the order of bucket and hash, so
that each task owns a range of keys. Texts that share a hash are chained: they are
told apart by comparing their bytes. All documents then look their entry up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townframe.llm.common import lower_ascii, written

#: The directory holds at most 2 to this power of slots, whatever the size of the input.
MAX_DEPTH = 16
#: A bucket over this many distinct texts splits.
BUCKET_ENTRIES = 20_000


def split_buckets(counts: dict[int, int], capacity: int, max_depth: int = MAX_DEPTH) -> tuple[int, list[int]]:
    """Directory of an extendible hash table: (depth, bucket number of each slot).

    ``counts`` gives the number of entries by the first ``max_depth`` bits of their
    hash. Bucket numbers rise with the hash, so a range of keys is a range of buckets.
    """
    below = [[counts.get(slot, 0) for slot in range(1 << max_depth)]]
    while len(below[-1]) > 1:
        last = below[-1]
        below.append([last[i] + last[i + 1] for i in range(0, len(last), 2)])
    below.reverse()
    leaves, open_buckets = [], [(0, 0)]
    while open_buckets:
        depth, prefix = open_buckets.pop()
        if depth < max_depth and below[depth][prefix] > capacity:
            open_buckets += [(depth + 1, 2 * prefix + 1), (depth + 1, 2 * prefix)]
        else:
            leaves.append(depth)
    depth = max(leaves)
    return depth, [number for number, own in enumerate(leaves) for _ in range(1 << (depth - own))]


def build_index(texts: DataFrame, text: str, key: str, capacity: int = BUCKET_ENTRIES) -> tuple[DataFrame, DataFrame]:
    """(entries, directory) over the column ``text``; the largest ``key`` of equal texts stays.

    Entries: hash, digest, keep_id, group_size, bucket. Directory: slot, bucket.
    """
    spark = texts.sparkSession
    chained = texts.groupBy("hash", text).agg(F.max(key).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    entries = written(chained.select("hash", F.sha2(text, 256).alias("digest"), "keep_id", "group_size"), "texts")
    counts = {row[0]: row[1] for row in entries.groupBy(_slot(MAX_DEPTH)).count().collect()}
    depth, buckets = split_buckets(counts, capacity)
    directory = spark.createDataFrame(list(enumerate(buckets)), "slot int, bucket int")
    placed = entries.withColumn("slot", _slot(depth)).join(F.broadcast(directory), "slot").drop("slot")
    index = placed.repartitionByRange("bucket", "hash").sortWithinPartitions("bucket", "hash")
    return written(index, "index"), directory


def _slot(depth: int):
    """The first ``depth`` bits of the hash."""
    return (F.shiftrightunsigned("hash", 63 - depth).bitwiseAND((1 << depth) - 1)).cast("int")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """Per document: key, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Of
    equal texts the row with the largest key stays. Rows that repeat a key are each
    returned, and all rows with the winning key count as kept. A null key never wins
    over another one. Other columns are not read, whatever their names. An empty
    table gives an empty result.
    """
    texts = docs.select(F.col(key).alias("key"), lower_ascii(F.col(text)).alias("body"))
    # The sign bit stays out of the slots, so that buckets follow the order of the hash.
    texts = texts.withColumn("hash", F.xxhash64("body").bitwiseAND((1 << 63) - 1))
    index, _ = build_index(texts, "body", "key", capacity)
    asked = texts.select("key", "hash", F.sha2("body", 256).alias("digest"))
    found = asked.join(index, ["hash", "digest"])
    return found.select(
        F.col("key").alias(key), "keep_id", "group_size",
        F.col("key").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"),
    )


def exact_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates over the whole ``documents`` table of ``folder``."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
