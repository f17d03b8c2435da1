"""Joining the lines of text that an open quote holds together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def join_quoted_lines(batches: Iterator[pa.RecordBatch], whole: bool) -> Iterator[pa.RecordBatch]:
    """Records of blocks of lines, given in order as (first, inside, line_no, text).

    ``first`` names the block and ``inside`` is 1 if it begins inside quotes. Returned are
    (first, line_no, begins, record): the records that begin and end in their block if
    ``whole``, else the pieces of those that don't, ``begins`` telling a record's first piece.
    """
    def out(block: int, lines: np.ndarray, begins: bool, records: pa.Array) -> pa.RecordBatch:
        n = len(records)
        columns = [pa.array(np.full(n, block, np.int64)), pa.array(lines, pa.int64()), pa.array(np.full(n, begins)), records.cast(pa.string())]
        return pa.RecordBatch.from_arrays(columns, ["first", "line_no", "begins", "record"])

    def join(text: pa.Array, starts: np.ndarray) -> pa.Array:
        ends = pa.array(np.append(starts, len(text)), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(ends, text), "\n")

    # Of the last record, while its quote is open: block, whether it began there, line numbers, texts.
    block, began, numbers, texts = None, True, [], []

    def rest() -> Iterator[pa.RecordBatch]:
        if texts and not whole:
            text = pa.concat_arrays(texts)
            yield out(block, numbers[0][:1], began, join(text, np.array([0])))

    for batch in batches:
        first, inside, number = (batch.column(i).to_numpy() for i in range(3))
        edges = np.flatnonzero(np.diff(first, prepend=first[:1] - 1))
        for begin, end in zip(edges, np.append(edges[1:], len(first)), strict=True):
            if first[begin] != block:
                yield from rest()
                block, began, numbers, texts = int(first[begin]), not inside[begin], [], []
                odd = int(inside[begin])
            text, lines = batch.column(3).slice(begin, end - begin), number[begin:end]
            after = (odd + np.cumsum(pc.count_substring(text, '"').to_numpy(zero_copy_only=False))) % 2
            starts = np.flatnonzero(np.append(odd, after[:-1]) == 0)
            odd = int(after[-1])
            head = starts[0] if len(starts) else len(text)
            if head:  # goes on with the open record
                numbers.append(lines[:head])
                texts.append(text.slice(0, head))
                if len(starts) or not odd:
                    if not began:
                        yield from rest()
                    elif whole:
                        yield out(block, numbers[0][:1], True, join(pa.concat_arrays(texts), np.array([0])))
                    began, numbers, texts = True, [], []
            if odd and len(starts):
                numbers, texts, began = [lines[starts[-1]:]], [text.slice(starts[-1])], True
                text, starts = text.slice(0, starts[-1]), starts[:-1]
            if whole and len(starts):
                yield out(block, lines[starts], True, join(text, starts))
    yield from rest()
