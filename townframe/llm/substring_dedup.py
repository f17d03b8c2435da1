"""Removes long word sequences that documents with a smaller key contain too.

The texts form a de Bruijn graph: each sequence of 50 words is an edge, and edges
that follow each other are joined at 49 common words. Edges that share an anchor and
have no branch between them are compacted into one path, and a Spark join finds the
first document of each path. Where paths branch, the edges are compared one by one.
The places found are then cut from the source text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townframe.llm.repeats import Unit, keyed_texts, per_text, repeated_units, slices, with_repeats
from townframe.llm.spans import word_codes


def without_repeated_words(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """Per document: key, n_words, n_removed, kept (remaining words joined by one space).

    A word goes if a sequence of ``window`` words that covers it also stands in a
    document with a smaller key; this is judged on the input. Words end at ASCII white
    space and are compared unchanged. Null and blank texts have no words. Of repeated
    rows with one key none is smaller, so they lose nothing to each other. A null key
    comes before all others. Other columns are not read.
    """
    unit = Unit(words=True, window=window, anchor=max(1, window // 5), within=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, ends in slices(batches):
            apart = np.insert(data, ends[1:], 10)
            _, start, end = word_codes(apart)
            firsts = np.searchsorted(start, ends + np.arange(len(ends)))
            gone = repeated_units(rows, firsts, unit)
            # Each word that stays is copied with the blank behind it, but for a text's last.
            stays = np.flatnonzero(~gone)
            of = np.searchsorted(firsts, stays, side="right") - 1
            last = np.append(of[1:] != of[:-1], True)[: len(of)]
            apart[end] = 32
            change = np.zeros(len(apart) + 2, dtype=np.int8)
            change[start[stays]] += 1
            change[end[stays] + 1 - last] -= 1
            size = per_text(np.where(gone, 0, end - start + 1), firsts)
            offsets = np.concatenate(([0], np.cumsum(np.maximum(size - 1, 0)))).astype(np.int32)
            text = apart[np.cumsum(change[:-2]) > 0]
            kept = pa.StringArray.from_buffers(rows.num_rows, pa.py_buffer(offsets), pa.py_buffer(text))
            counts = np.diff(firsts), per_text(gone, firsts)
            yield pa.RecordBatch.from_arrays([rows.column("doc"), *map(pa.array, counts), kept],
                                             names=["doc", "n_words", "n_removed", "kept"])

    marked = with_repeats(keyed_texts(docs, key, text), unit)
    result = marked.mapInArrow(cut, "doc long, n_words long, n_removed long, kept string")
    return result.select(F.nullif("doc", F.lit(-(1 << 63))).alias(key), "n_words", "n_removed", "kept")


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document of ``documents`` loses to earlier ones, with a digest of the rest."""
    cut = without_repeated_words(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
