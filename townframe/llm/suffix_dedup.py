"""Removes long byte strings that stand earlier in the corpus, in the manner of a suffix array.

Suffixes fall into buckets, and one bucket is ordered at a time, so memory stays
bounded. Ordering them byte by byte would take long where texts agree for long; instead
a sample of positions is ranked first, chosen so that any two equal strings meet a
sampled position at the same distance from their start (a difference cover). Here the
sample depends on the content: the position with the smallest hash in each string. Two
suffixes that tie up to a sampled position are then told apart by its rank alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townframe.llm.repeats import Unit, keyed_texts, per_text, repeated_units, slices, with_repeats


def without_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 100) -> DataFrame:
    """Per document: key, n_bytes, n_removed, n_spans, kept (remaining UTF-8 bytes).

    A byte goes if a string of ``window`` bytes that covers it also starts earlier: in a
    document with a smaller key, or earlier in the same one. This is judged on the input.
    Strings never cross documents. ``n_spans`` counts the maximal stretches removed. Null
    texts are empty. Rows alike in key and text keep the same bytes. A null key comes
    before all others. Other columns are not read.
    """
    unit = Unit(words=False, window=window, anchor=max(1, window // 3), within=True)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, firsts in slices(batches):
            gone = repeated_units(rows, firsts, unit)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            begins[firsts[:-1][firsts[:-1] < len(gone)]] = gone[firsts[:-1][firsts[:-1] < len(gone)]]
            ends = np.concatenate(([0], np.cumsum(per_text(~gone, firsts)))).astype(np.int32)
            kept = pa.BinaryArray.from_buffers(pa.binary(), rows.num_rows, [None, pa.py_buffer(ends), pa.py_buffer(data[~gone])])
            counts = np.diff(firsts), per_text(gone, firsts), per_text(begins, firsts)
            yield pa.RecordBatch.from_arrays([rows.column("doc"), *map(pa.array, counts), kept],
                                             names=["doc", "n_bytes", "n_removed", "n_spans", "kept"])

    marked = with_repeats(keyed_texts(docs, key, text), unit)
    result = marked.mapInArrow(cut, "doc long, n_bytes long, n_removed long, n_spans long, kept binary")
    return result.select(F.nullif("doc", F.lit(-(1 << 63))).alias(key), "n_bytes", "n_removed", "n_spans", "kept")


def repeated_byte_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that each document of ``documents`` loses to earlier strings, with a digest of the rest."""
    cut = without_repeated_bytes(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
