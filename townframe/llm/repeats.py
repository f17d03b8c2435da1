"""Marks what long strings of a corpus repeat: the Spark side of :mod:`townframe.llm.spans`.

1. Texts are cut into runs of windows that share an anchor. A run whose anchor occurs
   once repeats nothing. A run whose whole content also stands earlier is repeated whole.
2. What is left is a run that meets others at its anchor but differs somewhere, as at
   the ends of a copied passage. Only there are single windows compared, in buckets.

Nothing is compared in pairs, and each grouping first combines equal keys in its own
task, so frequent passages load no task more than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townframe.llm.common import discard, written
from townframe.llm.spans import Hashes, runs, text_codes, word_codes

#: Bytes of text hashed at a time, and windows compared in one bucket.
_SLICE = 1 << 18
_BUCKET = 1 << 18


@dataclass(frozen=True)
class Unit:
    """What is compared: strings of ``window`` words or bytes, found by ``anchor`` of them.

    ``within``: a string also counts as repeated when it stands earlier in its own text.
    """

    words: bool
    window: int
    anchor: int
    within: bool


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with a column ``text`` in parts of about ``_SLICE`` bytes: (rows, bytes, start of each text and end)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column("text").cast(pa.large_binary())
        ends = np.frombuffer(text.buffers()[1], dtype=np.int64)[text.offset : text.offset + len(text) + 1]
        data = np.frombuffer(text.buffers()[2] or b"", dtype=np.uint8)
        begin = 0
        while begin < len(text):
            end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + _SLICE, side="right")) - 1)
            yield batch.slice(begin, end - begin), data[ends[begin] : ends[end]], ends[begin : end + 1] - ends[begin]
            begin = end


def hashed(unit: Unit, data: np.ndarray, ends: np.ndarray) -> tuple[Hashes, np.ndarray]:
    """(hashes of the units, number of the first unit of each text and of the last's end)."""
    if not unit.words:
        return Hashes(text_codes(data)), ends
    apart = np.insert(data, ends[1:], 10)
    codes, start, _ = word_codes(apart)
    return Hashes(codes), np.searchsorted(start, ends + np.arange(len(ends)))


def text_runs(docs: DataFrame, unit: Unit) -> DataFrame:
    """(doc, tag, start, count, anchor, content) for every run of the texts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in slices(batches):
            found = runs(*hashed(unit, data, ends), unit.window, unit.anchor)
            at = pa.array(found["of"])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc").take(at), rows.column("tag").take(at), pa.array(found["start"].astype(np.int32)),
                 pa.array(found["count"].astype(np.int32)), pa.array(found["anchor"]), pa.array(found["content"])],
                names=["doc", "tag", "start", "count", "anchor", "content"])

    return docs.mapInArrow(cut, "doc long, tag long, start int, count int, anchor long, content long")


def later(string: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Which of the strings also stand in a place with a smaller number."""
    order = np.argsort(string)
    new = np.ones(len(order), dtype=bool)
    new[1:] = string[order][1:] != string[order][:-1]
    first = np.minimum.reduceat(place[order], np.flatnonzero(new)) if len(order) else place
    repeated = np.zeros(len(order), dtype=bool)
    repeated[order] = place[order] != first[np.cumsum(new) - 1]
    return repeated


def ranks(ids: np.ndarray, by_tag: bool) -> np.ndarray:
    """Numbers the texts, whose (doc, tag) are the rows of ``ids``, in their order; equal ones share a number."""
    order = np.lexsort((ids[1], ids[0]))
    new = np.zeros(len(order), dtype=np.int64)
    new[1:] = ids[0][order][1:] != ids[0][order][:-1]
    if by_tag:
        new[1:] |= ids[1][order][1:] != ids[1][order][:-1]
    rank = np.zeros(len(order), dtype=np.int64)
    rank[order] = np.cumsum(new)
    return rank


def places(unit: Unit, ids: np.ndarray, of: np.ndarray, start: np.ndarray) -> np.ndarray:
    """A number for each string that rises with what counts as its place in the corpus."""
    if not unit.within:
        return ranks(ids, by_tag=False)[of]
    return (ranks(ids, by_tag=True)[of] << 32) | start


_PARCEL = ["number", "ids", "of", "start", "string"]
_PARCEL_SCHEMA = "number int, ids binary, of binary, start binary, string binary"


def parcels(number: np.ndarray, ids: np.ndarray, of: np.ndarray, start: np.ndarray, string: np.ndarray) -> pd.DataFrame:
    """One row of packed places for each ``number`` they are sent to."""
    order = np.argsort(number, kind="stable")
    rows = []
    for part in np.split(order, np.flatnonzero(np.diff(number[order])) + 1) if len(order) else ():
        own, index = np.unique(of[part], return_inverse=True)
        rows.append((int(number[part[0]]), np.ascontiguousarray(ids[:, own]).tobytes(), index.astype(np.int32).tobytes(),
                     start[part].astype(np.int32).tobytes(), string[part].tobytes()))
    return pd.DataFrame(rows, columns=_PARCEL)


def unpacked(group: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(ids, of, start, string) of all parcels in a group."""
    ids = [np.frombuffer(x, np.int64).reshape(2, -1) for x in group["ids"]]
    before = np.cumsum([0, *(i.shape[1] for i in ids)])
    of = np.concatenate([np.frombuffer(x, np.int32) + n for x, n in zip(group["of"], before, strict=False)])
    start, string = (np.concatenate([np.frombuffer(x, kind) for x in group[name]])
                     for name, kind in (("start", np.int32), ("string", np.int64)))
    return np.concatenate(ids, axis=1), of, start.astype(np.int64), string


def compare_windows(asked: DataFrame, unit: Unit, buckets: int) -> DataFrame:
    """Written table (doc, tag, marks): single windows, of the runs in the column ``asked``, that stand earlier too.

    ``marks`` packs their starts as 32-bit numbers. Windows go to buckets by content, what
    is found goes back by text; strings repeated within a slice are settled there.
    """
    def home(ids: np.ndarray) -> np.ndarray:
        return (ids[1].view(np.uint64) % np.uint64(buckets)).astype(np.int64)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in slices(batches):
            hashes, firsts = hashed(unit, data, ends)
            ids = np.stack([np.asarray(rows.column(c), dtype=np.int64) for c in ("doc", "tag")])
            of, start, count = in_lists(rows.column("asked"))
            first = np.cumsum(count) - count
            start = np.repeat(start - first, count) + np.arange(count.sum())
            of = np.repeat(of, count)
            string = hashes.of(firsts[of] + start, firsts[of] + start + unit.window).view(np.int64)
            known = later(string, places(unit, ids, of, start))
            bucket = (string.view(np.uint64) % np.uint64(buckets)).astype(np.int64)
            # Numbers from zero up are buckets to compare in, those below are texts to report to.
            number = np.where(known, -1 - home(ids)[of], bucket)
            yield pa.RecordBatch.from_pandas(parcels(number, ids, of, start, string), pa.schema(
                [("number", pa.int32()), *((name, pa.binary()) for name in _PARCEL[1:])]), preserve_index=False)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        ids, of, start, string = unpacked(group)
        known = later(string, places(unit, ids, of, start))
        return parcels(-1 - home(ids)[of[known]], ids, of[known], start[known], string[known])

    def report(group: pd.DataFrame) -> pd.DataFrame:
        ids, of, start, _ = unpacked(group)
        rank = ranks(ids, by_tag=True)
        order = np.argsort(rank[of], kind="stable")
        at = np.flatnonzero(np.diff(rank[of][order], prepend=-1))
        marks = [part.astype(np.int32).tobytes() for part in np.split(start[order], at[1:])] if len(at) else []
        return pd.DataFrame({"doc": ids[0][of[order[at]]], "tag": ids[1][of[order[at]]], "marks": marks})

    dealt = written(asked.mapInArrow(spread, _PARCEL_SCHEMA), "windows")
    found = dealt.where("number >= 0").groupBy("number").applyInPandas(compare, _PARCEL_SCHEMA)
    told = dealt.where("number < 0").unionByName(found)
    marks = written(told.groupBy("number").applyInPandas(report, "doc long, tag long, marks binary"), "marks")
    discard(dealt)
    return marks


def in_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, count) of all runs in a column of lists; null lists hold none."""
    lengths = np.asarray(lists.value_lengths().fill_null(0), dtype=np.int64)
    inner = lists.flatten()
    start, count = (np.asarray(inner.field(i), dtype=np.int64) for i in range(2))
    return np.repeat(np.arange(len(lists)), lengths), start, count


def with_repeats(docs: DataFrame, unit: Unit) -> DataFrame:
    """Adds ``whole`` (runs) and ``marks`` (packed single windows) that repeat earlier ones to (doc, tag, text).

    ``doc`` orders the texts. ``tag`` tells apart rows that share a ``doc``; rows alike
    in both must have the same text. All columns are non-null.
    """
    found = text_runs(docs, unit)
    anchors = found.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("times"), F.min("content").alias("one"), F.max("content").alias("other"))
    anchors = anchors.where("times > 1").select("anchor", (F.col("one") != F.col("other")).alias("differs"))
    anchors = written(anchors, "anchors")
    runs_met = written(found.join(anchors, "anchor").drop("anchor"), "runs")
    discard(anchors)
    place = F.struct("doc", "tag", "start") if unit.within else F.struct("doc")
    first = runs_met.groupBy("content").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times")).where("times > 1")
    # Written first, so that the join can split a content that very many texts share.
    firsts = written(first.drop("times"), "firsts")
    met = runs_met.join(firsts, "content", "left")
    whole = F.col("first").isNotNull() & (F.col("first") != place)
    run = F.struct("start", "count")
    marked = written(met.where(whole | F.col("differs")).groupBy("doc", "tag").agg(
        F.collect_list(F.when(whole, run)).alias("whole"), F.collect_list(F.when(~whole, run)).alias("asked")), "marked")
    discard(runs_met, firsts)
    windows = marked.select(F.sum(F.aggregate("asked", F.lit(0).cast("long"), lambda n, r: n + r["count"]))).first()[0]
    asked = docs.join(marked.where(F.size("asked") > 0).drop("whole"), ["doc", "tag"])
    single = compare_windows(asked, unit, max(1, (windows or 0) // _BUCKET))
    return docs.join(marked.drop("asked"), ["doc", "tag"], "left").join(single, ["doc", "tag"], "left")


def repeated_units(rows: pa.RecordBatch, firsts: np.ndarray, unit: Unit) -> np.ndarray:
    """Which units of the texts, laid end to end from ``firsts`` on, are covered by repeated windows."""
    change = np.zeros(int(firsts[-1]) + 1, dtype=np.int32)
    of, start, count = in_lists(rows.column("whole"))
    marks = rows.column("marks").cast(pa.large_binary())
    ends = np.frombuffer(marks.buffers()[1], dtype=np.int64)[marks.offset : marks.offset + len(marks) + 1]
    single = np.frombuffer(marks.buffers()[2] or b"", dtype=np.uint8)[ends[0] : ends[-1]].view(np.int32)
    of = np.concatenate([of, np.repeat(np.arange(len(marks)), np.diff(ends) // 4)])
    start = firsts[of] + np.concatenate([start, single])
    end = start + np.concatenate([count, np.ones(len(single), dtype=np.int64)]) + unit.window - 1
    np.add.at(change, start, 1)
    np.add.at(change, end, -1)
    return np.cumsum(change[:-1]) > 0


def per_text(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sum of the values of each text's units."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[firsts[1:]] - total[firsts[:-1]]


def keyed_texts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(doc, tag, text) for :func:`with_repeats`; null texts are empty, null keys come before all others."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("doc"),
                       F.xxhash64(body).alias("tag"), body.alias("text"))
