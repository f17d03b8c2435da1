"""From a folder of raw documents to token ids for training a language model.

Each stage gets what the one before it kept and returns it with the columns of
``documents``; the last returns token ids. Between stages the documents are written to
the shared checkpoint folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townframe.llm.bpe import encode_and_decode
from townframe.llm.common import lower_ascii, written
from townframe.llm.exact_dedup import exact_duplicates
from townframe.llm.jaccard_join import similar_documents
from townframe.llm.mixing import mix_sources
from townframe.llm.toxicity import fit_toxicity, toxicity_scores


def _as_rows(docs: DataFrame, **columns: Column) -> DataFrame:
    """Each document as one value ``row``, beside the columns that a stage needs; so their names never clash."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *[c.alias(name) for name, c in columns.items()])


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the classifier, learned from the folder's labels, scores 0.5 or more.

    Null and empty texts are scored like texts without words. Repeated rows share their score.
    """
    raw = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit_toxicity(raw, spark.read.parquet(f"{folder}/labels.parquet"))
    return toxicity_scores(_as_rows(docs, text=F.col("text")), model).where("score < 0.5").select("row.*")


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of each group of equal texts: that with the largest ``doc_id``; null texts are empty.

    Of rows alike in ``doc_id`` and text one stays. The rows to go are few and known by key
    and digest, so the texts themselves need not be shuffled again to drop them.
    """
    found = exact_duplicates(docs).groupBy(F.col("doc_id").alias("id"), F.col("text_sha256").alias("digest")).agg(
        F.first("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
    special = written(found.where("NOT kept OR rows > 1"), "copies")
    named = _as_rows(docs, key=F.col("doc_id"), body=F.sha2(lower_ascii(F.col("text")), 256))
    one = special.where("kept").select("id", "digest")
    same = lambda side: named["key"].eqNullSafe(side["id"]) & (named["body"] == side["digest"])
    repeated = named.join(one, same(one), "left_semi").dropDuplicates(["key", "body"])
    return named.join(special, same(special), "left_anti").unionByName(repeated).select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group linked by sharing four in five of their five-word sequences.

    Texts without words are linked with nothing and stay. Rows that share a ``doc_id`` stay or go together.
    """
    found = similar_documents(docs).groupBy(F.col("doc_id").alias("id")).agg(F.min("component_id").alias("first"))
    gone = written(found.where(~F.col("id").eqNullSafe(F.col("first"))).select("id"), "near-copies")
    named = _as_rows(docs, key=F.col("doc_id"))
    return named.join(gone, named["key"].eqNullSafe(gone["id"]), "left_anti").select("row.*")


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes each document as often as the source weights ask for; copies are repeated rows.

    Rows alike in ``doc_id`` and text count as one document. Texts without words take no part.
    """
    keyed = _as_rows(docs, key=F.struct("doc_id", F.xxhash64("text").alias("text")), source=F.col("source"), text=F.col("text"))
    taken = mix_sources(keyed, key="key").groupBy(F.col("key").alias("taken")).agg(F.sum("copies").alias("copies")).where("copies > 0")
    rows = keyed.select("row", "key").dropDuplicates(["key"]).join(taken, F.col("key") == F.col("taken"))
    return rows.select("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies").cast("long")))).select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, source, ids, exact): token ids, and whether they decode to the text again.

    The vocabulary is ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR.
    """
    coded = encode_and_decode(docs.select("doc_id", "source", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return coded.select("doc_id", "source", "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mixing", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
