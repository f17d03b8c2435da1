"""Exact top-k search by inner product with the three-phase uniform threshold method.

The score of a candidate is a sum of partial scores, one for each slice of the
vector's components. Queries and candidates are dealt into blocks. In each block

1. every slice lists its highest partial scores for each query; the k-th best total
   among the candidates on these lists is reached for certain. The best such total
   over all blocks is the query's safe cutoff, which every block is then told;
2. a candidate whose total reaches the cutoff has a slice with at least an equal share
   of it, so each slice collects its entries from that share up;
3. the totals of the collected entries are computed exactly, and the k highest stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from townframe.llm.common import written

#: Vectors in a block. A block pair holds a table of scores of this size squared.
BLOCK = 2048
SLICES = 4
_EXACT = float(1 << 53)


def _matrix(block: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, vectors) of a packed block."""
    rows = np.frombuffer(block, dtype=np.int64).reshape(-1, width + 1)
    return rows[:, 0], rows[:, 1:]


def _slices(queries: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Partial scores of every query and row, one table for each slice of components.

    Whole numbers are exact in floating point up to 2^53; beyond it, integers are used.
    """
    top = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * max(1, queries.shape[1])
    kind = np.float64 if top < _EXACT else np.int64
    parts = np.array_split(np.arange(queries.shape[1]), min(SLICES, max(1, queries.shape[1])))
    return [queries[:, p].astype(kind) @ rows[:, p].astype(kind).T for p in parts]


def _ahead(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of the k highest scores in each row, in no order."""
    if scores.shape[1] <= k:
        return np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    return np.argpartition(scores, scores.shape[1] - k, axis=1)[:, -k:]


def block_cutoffs(query_block: bytes, block: bytes, width: int, k: int) -> pd.DataFrame:
    """Phase 1 in one pair of blocks: a total that at least k candidates reach, for each query."""
    ids, queries = _matrix(query_block, width)
    own, rows = _matrix(block, width)
    parts = _slices(queries, rows)
    total = sum(parts)
    listed = np.zeros(total.shape, dtype=bool)
    for part in parts:
        np.put_along_axis(listed, _ahead(part, k + 1), True, axis=1)
    listed &= ids[:, None] != own[None, :]
    worst = total.min(initial=0) - 1
    seen = np.where(listed, total, worst)
    if seen.shape[1] < k:
        return pd.DataFrame({"query_id": ids[:0], "cutoff": np.zeros(0, dtype=np.int64)})
    at = np.partition(seen, seen.shape[1] - k, axis=1)[:, -k]
    full = listed.sum(axis=1) >= k
    return pd.DataFrame({"query_id": ids[full], "cutoff": at[full].astype(np.int64)})


def block_entries(query_block: bytes, block: bytes, cutoffs: dict[int, int], width: int, k: int) -> pd.DataFrame:
    """Phases 2 and 3 in one pair of blocks: the entries that can be among a query's k highest."""
    ids, queries = _matrix(query_block, width)
    own, rows = _matrix(block, width)
    parts = _slices(queries, rows)
    known = np.array([i in cutoffs for i in ids.tolist()])
    cut = np.array([cutoffs.get(i, 0) for i in ids.tolist()], dtype=np.int64)
    # A sum of n parts reaches the cutoff only if a part reaches its n-th, rounded down.
    enough = np.zeros(parts[0].shape, dtype=bool)
    for part in parts:
        enough |= part >= (cut // len(parts))[:, None]
    enough |= ~known[:, None]
    enough &= ids[:, None] != own[None, :]
    at, column = np.nonzero(enough)
    scores = sum(part[at, column] for part in parts).astype(np.int64)
    stays = ~known[at] | (scores >= cut[at])
    at, column, scores = at[stays], column[stays], scores[stays]
    order = np.lexsort((own[column], -scores, at))
    at, column, scores = at[order], column[order], scores[order]
    place = np.arange(len(at)) - np.searchsorted(at, at, side="left")
    best = place < k
    return pd.DataFrame({"query_id": ids[at[best]], "vec_id": own[column[best]], "score": scores[best]})


def _blocks(vectors: DataFrame, width: int, name: str) -> DataFrame:
    """(name, packed): vectors dealt into blocks of about ``BLOCK`` rows."""
    count = max(1, -(-vectors.count() // BLOCK))
    dealt = vectors.withColumn(name, F.pmod(F.xxhash64("id", F.lit(name)), F.lit(count)).cast("int"))

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        table = np.empty((len(rows), width + 1), dtype=np.int64)
        table[:, 0] = rows["id"]
        table[:, 1:] = np.stack(rows["vector"].to_numpy()) if width else 0
        return pd.DataFrame({name: rows[name].iloc[:1], f"{name}_rows": [table.tobytes()]})

    return dealt.groupBy(name).applyInPandas(pack, f"{name} int, {name}_rows binary")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of each query: query_id, rank, vec_id, score.

    Both inputs have ``id`` (long) and ``vector`` (array of long), all of one width;
    rows of another width than the widest are not comparable and raise an error. A row
    is never its own query's candidate. Ties go to the smaller id. With fewer than k
    candidates all are returned. Scores must fit in a long. Repeated rows count each.
    """
    spark = vectors.sparkSession
    widths = [row[0] for row in vectors.select(F.size("vector")).union(queries.select(F.size("vector"))).distinct().take(2)]
    if len(widths) > 1:
        raise ValueError("vectors differ in their number of components")
    width = widths[0] if widths else 0
    rows = written(_blocks(vectors, width, "block"), "blocks")
    asked = written(_blocks(queries, width, "ask"), "queries")
    numbers = F.sequence(F.lit(0), F.lit(max(0, -(-queries.count() // BLOCK) - 1)))
    pairs = rows.withColumn("ask", F.explode(numbers)).join(asked, "ask")
    pairs = pairs.repartition(F.col("ask"), F.col("block"))

    def cutoffs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                yield block_cutoffs(pair.ask_rows, pair.block_rows, width, k).assign(ask=pair.ask)

    local = pairs.mapInPandas(cutoffs, "query_id long, cutoff long, ask int")
    safe = local.groupBy("ask", "query_id").agg(F.max("cutoff").alias("cutoff"))
    # One row for each block of queries, so its size is bounded by the block's.
    told = safe.groupBy("ask").agg(F.map_from_entries(F.collect_list(F.struct("query_id", "cutoff"))).alias("cutoffs"))
    told = written(told, "cutoffs")

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                yield block_entries(pair.ask_rows, pair.block_rows, dict(pair.cutoffs or {}), width, k)

    found = pairs.join(told, "ask", "left").mapInPandas(entries, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled_vectors(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """(id, vector): components as floor(scale * x).

    Vectors that are null, or hold a null or non-finite component, are left out, as are
    rows without a key.
    """
    x = F.col(vector)
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    return embeddings.where(F.col(key).isNotNull() & x.isNotNull() & whole).select(
        F.col(key).cast("long").alias("id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("vector"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for each vector whose id is divisible by 20."""
    vectors = scaled_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return top_k(vectors, vectors.where(F.col("id") % 20 == 0))
