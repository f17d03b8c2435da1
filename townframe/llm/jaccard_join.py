"""Documents whose sets of word n-grams are similar, linked under many token orders.

A global order of all tokens gives every set a prefix: its first tokens. Here each
order puts one class of tokens (by hash) first, and a set's prefix is what it has of
this class. Two sets of similarity t differ in few tokens, so with more orders than
differences some of the prefixes must agree in full:

1. only sets that share a whole prefix under some order meet in a bucket;
2. there the filters of all orders are intersected: the number of orders under which
   the prefixes agree must reach what the similarity demands. This takes a sketch of a
   byte per order, a small part of the set itself;
3. only what passes is verified on the full sets.

Copies with equal sets are one set throughout. Within a group of near copies a set is
first verified against one or two close neighbours only; after that, only pairs that are
not connected yet are left to verify. So groups are linked without listing their pairs,
and no link between different groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townframe.llm.common import discard, lower_ascii, written
from townframe.llm.components import components
from townframe.llm.repeats import keyed_texts, slices
from townframe.llm.spans import Hashes, mixed, word_codes

#: Sets compared with each other at a time; larger buckets are compared in blocks.
_BLOCK = 1024


class Orders:
    """Size classes and the number of orders in each, for similarity ``percent`` / 100.

    Sets of sizes a and b with that similarity differ in at most (a + b)(100 - p)/(100 + p)
    tokens. Classes overlap so that the two sets of any link share one.
    """

    def __init__(self, percent: int):
        self.percent = percent
        edges = [1]
        while edges[-1] < 1 << 40:
            edges.append(edges[-1] * 5 // 4 + 1)
        self.edges = np.array(edges)

    def classes(self, size: int) -> set[int]:
        """The set's own class, and the next if a larger partner can be there."""
        return {int(np.searchsorted(self.edges, n, side="right")) - 1 for n in (size, size * 100 // self.percent)}

    def differences(self, number: int) -> int:
        """Most tokens in which two similar sets of a class differ."""
        return 2 * int(self.edges[number + 1] - 1) * (100 - self.percent) // (100 + self.percent)

    def most(self, size: int, number: int) -> int:
        """Most tokens in which a set of this size and a similar one of the class differ."""
        partner = min(int(self.edges[number + 1]) - 1, size * 100 // self.percent)
        return (size + partner) * (100 - self.percent) // (100 + self.percent)

    def fine(self, number: int) -> int:
        """Orders in the closer look: enough to tell a pair just below the bound from one above it."""
        return int(self.edges[number + 1]) * 3 // 5 + 8

    def keys(self, tokens: np.ndarray, number: int) -> np.ndarray:
        """Hashes of so many prefixes that similar sets of the class have one of them in common.

        All sets rank their prefixes alike: longest first, then by hash. Before the first
        one that two sets share stand at most as many as the tokens in which they differ.
        """
        differences = self.differences(number)
        found, length = self.prefixes(tokens, differences + 2 + differences // 4)
        place = np.arange(len(found), dtype=np.uint64) + np.uint64(number << 32)
        keys = mixed(found + mixed(place))
        return keys[np.lexsort((keys, -length))[: self.most(len(tokens), number) + 1]]

    def sketch(self, tokens: np.ndarray, number: int) -> bytes:
        """A byte for the prefix under each order of the closer look."""
        return (mixed(self.prefixes(tokens, self.fine(number))[0]) >> np.uint64(56)).astype(np.uint8).tobytes()

    def prefixes(self, tokens: np.ndarray, orders: int) -> tuple[np.ndarray, np.ndarray]:
        """(hash of the prefix under each of so many orders, its number of tokens)."""
        scattered = mixed(tokens)
        order = (scattered % np.uint64(orders)).astype(np.int64)
        by_order = np.argsort(order, kind="stable")
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(scattered ^ np.uint64(0x5851F42D4C957F2D))[by_order])))
        ends = np.searchsorted(order[by_order], np.arange(orders + 1))
        return total[ends[1:]] - total[ends[:-1]], np.diff(ends)


def shingle_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, np.ndarray]]:
    """(doc, hashes of its distinct n-grams) of lower-cased texts; fewer words than n count as one n-gram."""
    for rows, data, ends in slices(batches):
        codes, start, _ = word_codes(np.insert(data, ends[1:], 10))
        hashes, firsts = Hashes(codes), np.searchsorted(start, ends + np.arange(len(ends)))
        every = hashes.every(width) if len(codes) >= width else np.zeros(0, np.uint64)
        for doc, (begin, end) in zip(rows.column("doc").to_pylist(), pairwise(firsts.tolist()), strict=True):
            if end - begin >= width:
                yield doc, np.unique(every[begin : end - width + 1])
            else:
                yield doc, hashes.of(np.array([begin]), np.array([end])) if end > begin else every[:0]


def _frames(rows: Iterator[tuple], names: list[str], size: int = 4096) -> Iterator[pd.DataFrame]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pd.DataFrame(held, columns=names)
            held = []
    if held:
        yield pd.DataFrame(held, columns=names)


def close_pairs(doc: np.ndarray, size: np.ndarray, root: np.ndarray, table: np.ndarray, percent: int,
                connected: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(smaller doc, larger doc, orders that agree) for pairs of a bucket that pass all filters.

    ``table`` has the prefixes of each set; similar ones disagree under no more orders than
    they may differ in tokens. At first (not ``connected``), only the closest smaller doc of each row; then
    all pairs of different ``root``.
    """
    order = np.argsort(doc, kind="stable")
    doc, size, root, table = doc[order], size[order], root[order], table[order]
    found = []
    for i in range(1, len(doc)):
        agree = (table[:i] == table[i]).sum(axis=1)
        most = (size[:i] + size[i]) * (100 - percent) // (100 + percent)
        passed = (agree >= table.shape[1] - most) & (doc[:i] != doc[i]) & (root[:i] != root[i])
        passed &= 100 * np.minimum(size[:i], size[i]) >= percent * np.maximum(size[:i], size[i])
        at = np.flatnonzero(passed)
        if len(at) and not connected:
            at = at[[np.argmax(agree[at])]]
        found.append((doc[at], np.full(len(at), doc[i]), agree[at]))
    return tuple(np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True)) if found else (doc[:0],) * 3


def plausible(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, class) whose sketches agree under as many orders as similar sets must."""
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            differ = [np.count_nonzero(np.frombuffer(x, np.uint8) != np.frombuffer(y, np.uint8))
                      for x, y in zip(batch["left"], batch["right"], strict=True)]
            yield batch.loc[np.array(differ, np.int64) <= batch["sizes"] * (100 - percent) // (100 + percent), ["a", "b"]]

    both = pairs.join(sketches.toDF("a", "class", "size", "left"), ["a", "class"])
    both = both.join(sketches.toDF("b", "class", "other", "right"), ["b", "class"])
    return both.select("a", "b", (F.col("size") + F.col("other")).alias("sizes"), "left", "right").mapInPandas(
        check, "a long, b long")


def verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Written table of the pairs (a, b) whose sets are similar. Sets are built only for documents in a pair."""
    pairs = written(pairs, "pairs")
    names = written(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "names")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = ((doc, tokens.tobytes()) for doc, tokens in shingle_sets(batches, width))
        return (pa.RecordBatch.from_pandas(f, preserve_index=False) for f in _frames(packed, ["doc", "tokens"], 256))

    sets = texts.join(names, "doc").mapInArrow(pack, "doc long, tokens binary").dropDuplicates(["doc"])
    sets = written(sets, "tokens")
    discard(names)

    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.loc[keep, ["a", "b"]]

    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
    links = written(both.select("a", "b", "left", "right").mapInPandas(check, "a long, b long"), "links")
    discard(pairs, sets)
    return links


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                      percent: int = 80) -> DataFrame:
    """Per document: key, n_shingles, component_id.

    Documents link when the similarity of their sets of distinct ``width``-word
    n-grams, after lower-casing A-Z, is at least ``percent`` / 100. ``component_id`` is
    the smallest key reachable by links, the document's own included. A text of fewer
    words is one n-gram; one without words, or null, links with nothing. Rows that
    repeat a key are documents of their own with a common name. A null key comes before
    all others. Other columns are not read.
    """
    orders = Orders(percent)
    texts = keyed_texts(docs.select(F.col(key).alias("key"), lower_ascii(F.col(text)).alias("body")), "key", "body")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        def rows():
            for doc, tokens in shingle_sets(batches, width):
                low, high = (int(mixed(tokens + np.uint64(i)).sum().view(np.int64)) for i in (0, 1))
                yield doc, len(tokens), low, high
        return _frames(rows(), ["doc", "size", "low", "high"])

    def as_batches(function):
        return lambda batches: (pa.RecordBatch.from_pandas(f, preserve_index=False) for f in function(batches))

    described = written(texts.mapInArrow(as_batches(describe), "doc long, size long, low long, high long"), "sets")
    own = ["size", "low", "high"]
    distinct = written(described.where("size > 0").groupBy(*own).agg(F.min("doc").alias("first")), "distinct")

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        def rows():
            for doc, tokens in shingle_sets(batches, width):
                for number in orders.classes(len(tokens)) if len(tokens) else ():
                    if orders.differences(number):  # otherwise only equal sets are similar
                        yield doc, number, len(tokens), orders.keys(tokens, number).view(np.int64), orders.sketch(tokens, number)
        return _frames(rows(), ["doc", "class", "size", "keys", "sketch"], 256)

    # One text stands for all with its set. Two rows can share its key, but then also its set or they are told apart here.
    firsts = distinct.select(F.col("first").alias("doc")).distinct()
    chosen = texts.join(firsts, "doc")
    dealt = written(chosen.mapInArrow(as_batches(prefixes), "doc long, class long, size long, keys array<long>, sketch binary"), "prefixes")
    keys = dealt.select("doc", "class", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = written(shared, "shared")
    met = written(keys.join(shared, "key"), "met")
    sketches = written(dealt.select("doc", "class", "size", "sketch").dropDuplicates(["doc", "class"]), "sketches")
    discard(shared, dealt)

    # A bucket of many sets becomes cells: each set meets every block of the bucket once.
    blocks = F.ceil(F.col("members") / _BLOCK).cast("int")
    block = F.pmod(F.xxhash64("doc"), blocks).cast("int")
    cells = met.select("key", "doc", "class", block.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    cell = F.struct("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    cells = cells.select(cell.alias("cell"), "doc", "class")
    # Near copies meet in many buckets; of cells with the same sets one is enough.
    alike = cells.groupBy("cell").agg(F.sort_array(F.collect_list("doc")).alias("docs"), F.first("class").alias("class"))
    alike = alike.where(F.size("docs") > 1).groupBy(F.xxhash64("docs"), F.xxhash64(F.reverse("docs")), "class").agg(F.min("cell").alias("cell"))
    alike = written(alike.select("cell"), "alike")
    cells = written(cells.join(alike, "cell"), "cells")
    discard(met, alike)

    def with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
        found = rows.join(roots.toDF("doc", "root"), "doc", "left")
        return found.withColumn("root", F.coalesce("root", "doc"))

    def pairs(rooted: DataFrame, connected: bool) -> DataFrame:
        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
            def rows():
                for batch in batches:
                    ends = np.cumsum([0, *batch.column("members").value_lengths().to_pylist()])
                    inner = batch.column("members").flatten()
                    doc, size, root = (np.asarray(inner.field(i), dtype=np.int64) for i in range(3))
                    packed = inner.field(3).to_pylist()
                    for begin, end in pairwise(ends):
                        table = np.frombuffer(b"".join(packed[begin:end]), np.uint8).reshape(end - begin, -1)
                        part = slice(begin, end)
                        yield from zip(*(x.tolist() for x in close_pairs(
                            doc[part], size[part], root[part], table, percent, connected)), strict=True)
            return _frames(rows(), ["a", "b", "agree"])

        member = F.struct("doc", "size", "root", "prefixes")
        groups = rooted.groupBy("cell").agg(F.collect_list(member).alias("members"))
        found = groups.select("members").mapInArrow(as_batches(compare), "a long, b long, agree long")
        if connected:
            return found.select("a", "b").distinct()
        return found.groupBy("b").agg(F.max_by("a", F.struct("agree", "a")).alias("a"))

    # The smallest set of each cell, with the most cells in common, settles most copies cheaply.
    lead = cells.groupBy("cell").agg(F.min("doc").alias("a"))
    star = cells.join(lead, "cell").where("doc != a").groupBy("a", F.col("doc").alias("b"), "class").count()
    star = star.groupBy("b").agg(F.max(F.struct("count", "a", "class")).alias("best")).select("b", "best.a", "best.class")
    links = verified(plausible(star, sketches, percent), texts, width, percent)
    rooted = written(with_roots(cells, components(links)), "rooted")
    discard(cells)
    split = rooted.groupBy("cell").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    unsettled = written(rooted.join(written(split.select("cell"), "split"), "cell"), "unsettled")
    members = unsettled.join(sketches.withColumnRenamed("sketch", "prefixes"), ["doc", "class"])
    members = written(members, "members")
    discard(rooted, unsettled, sketches)
    links = written(links.unionByName(verified(pairs(members, connected=False), texts, width, percent)), "links")
    members = with_roots(members.drop("root"), components(links))
    links = links.unionByName(verified(pairs(members, connected=True), texts, width, percent))
    roots = components(links)
    named = distinct.join(roots.toDF("first", "root"), "first", "left").select(
        *own, F.coalesce("root", "first").alias("root"))
    found = described.join(written(named, "named"), own, "left")
    back = F.nullif(F.coalesce("root", "doc"), F.lit(-(1 << 63)))
    return found.select(F.nullif("doc", F.lit(-(1 << 63))).alias(key), F.col("size").alias("n_shingles"), back.alias("component_id"))


def similar_document_report(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` that share nine in ten of their three-word n-grams."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"), width=3, percent=90)
