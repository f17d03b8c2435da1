"""Byte-pair encoding and decoding with a public byte-level vocabulary.

A piece of text is encoded without replaying merges. The encoding of every prefix
ends in exactly one token, and that token can be found from shorter prefixes: among
the vocabulary tokens that end at the position (an automaton over the vocabulary
lists them), it is the one that is compatible with the last token of the prefix
before it. Following these last tokens back from the end gives the exact ids.
"""

from __future__ import annotations

import gc
import json
import os
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

#: How byte-level vocabularies of this family cut text before encoding.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Documents encoded at a time, and encoded pieces remembered by a Python worker.
_SLICE = 256
_REMEMBERED = 500_000


def _printable() -> dict[str, int]:
    """The bytes behind the printable characters that vocabulary files write for them."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCoder:
    """Encodes and decodes text with the vocabulary of a tokenizers JSON file."""

    def __init__(self, vocabulary: str):
        """``vocabulary``: the JSON text, with ``model.vocab``, ``model.merges`` and ``added_tokens``."""
        spec = json.loads(vocabulary)
        byte_of = _printable()

        def raw(token: str) -> bytes:
            return bytes(byte_of[c] for c in token)

        ids = {raw(token): i for token, i in spec["model"]["vocab"].items()}
        self.bytes_of = {i: token for token, i in ids.items()}
        # Parts and rank of each token's merge; single bytes have none.
        self.parts: dict[int, tuple[int, int]] = {}
        self.rank = dict.fromkeys(self.bytes_of, -1)
        self.merged: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = (ids[raw(part)] for part in (merge.split(" ") if isinstance(merge, str) else merge))
            whole = ids[self.bytes_of[left] + self.bytes_of[right]]
            self.merged[left, right] = rank
            if whole not in self.parts:
                self.parts[whole], self.rank[whole] = (left, right), rank
        self.matches = ahocorasick.Automaton()
        for token, i in ids.items():
            if len(token) == 1 or i in self.parts:
                self.matches.add_word(token.decode("latin-1"), (len(token), i))
        self.matches.make_automaton()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_at = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if longest_first else None
        self.pieces = regex.compile(PIECES)
        self.gap = regex.compile(r"\s\s")
        self.known: dict[str, bytes] = {}
        self.after_space: dict[str, bytes] = {}
        self.fits: dict[int, bool] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stand side by side in the encoding of their joint bytes.

        They don't if, while both are built up by their merges, a merge across the border
        would have come first. The border is walked down from the later merges to the bytes.
        """
        latest = len(self.merged)
        while True:
            across = self.merged.get((left, right))
            if across is not None and across < latest:
                return False
            # Undo the later of the two merges; of equal ones the right, which merges last.
            if self.rank[left] > self.rank[right]:
                latest = self.rank[left]
                left = self.parts[left][1]
            elif self.rank[right] >= 0:
                latest = self.rank[right] + 1
                right = self.parts[right][0]
            else:
                return True

    def encode_piece(self, piece: str) -> array:
        """Ids of one piece of text."""
        data = piece.encode("utf-8", "surrogatepass").decode("latin-1")
        last, fits = [-1] * (len(data) + 1), self.fits
        for end, (length, token) in self.matches.iter(data):
            end += 1
            if last[end] >= 0:
                continue
            before = last[end - length]
            if end > length:
                pair = before << 32 | token
                fit = fits.get(pair)
                if fit is None:
                    if len(fits) >= _REMEMBERED:
                        fits.clear()
                    fit = fits[pair] = self.compatible(before, token)
                if not fit:
                    continue
            last[end] = token
        ids, at = array("i"), len(data)
        while at:
            ids.append(last[at])
            at -= len(self.bytes_of[last[at]])
        ids.reverse()
        return ids

    def encode(self, text: str) -> array:
        """Ids of a text; the strings of special tokens become these tokens."""
        ids = array("i")
        for part in self.special_at.split(text) if self.special_at else [text]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                self._encode_plain(part, ids)
        return ids

    def _encode_plain(self, text: str, ids: array) -> None:
        """Adds the ids of a text without special tokens.

        Where no two white spaces meet, a space always starts a piece, so that what stands
        between spaces can be encoded, and remembered, on its own.
        """
        if self.gap.search(text):
            for piece in self.pieces.findall(text):
                ids.frombytes(self._remembered(piece))
            return
        first, *rest = text.split(" ")
        for piece in self.pieces.findall(first):
            ids.frombytes(self._remembered(piece))
        known = self.after_space
        for word in rest:
            found = known.get(word)
            if found is None:
                pieces = self.pieces.findall(" " + word)
                if len(pieces) == 1:
                    found = self.encode_piece(pieces[0]).tobytes()
                else:
                    found = b"".join(map(self._remembered, pieces))
                if len(word) <= 32:
                    if len(known) >= _REMEMBERED:
                        known.clear()
                    known[word] = found
            ids.frombytes(found)

    def _remembered(self, piece: str) -> bytes:
        found = self.known.get(piece)
        if found is None:
            found = self.encode_piece(piece).tobytes()
            if len(piece) <= 32:
                if len(self.known) >= _REMEMBERED:
                    self.known.clear()
                self.known[piece] = found
        return found

    def decode(self, ids) -> str:
        """The text of the ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


_CODERS: dict[int, BytePairCoder] = {}


def _coder(vocabulary: str) -> BytePairCoder:
    """The worker's coder for a vocabulary, built once."""
    if hash(vocabulary) not in _CODERS:
        _CODERS.clear()
        _CODERS[hash(vocabulary)] = BytePairCoder(vocabulary)
        gc.freeze()  # its tables live as long as the worker; scanning them again and again is slow
    return _CODERS[hash(vocabulary)]


def encode_and_decode(docs: DataFrame, vocabulary_file: str, text: str = "text") -> DataFrame:
    """Adds ``ids`` (array of int) and ``decoded`` (string) to ``docs``.

    Whole texts are encoded; null counts as empty and has no ids. Existing columns
    named ``ids`` or ``decoded`` are replaced. An empty table stays empty.
    """
    with open(vocabulary_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    kept = docs.drop("ids", "decoded")
    schema = StructType(list(kept.schema.fields)).add("ids", ArrayType(IntegerType())).add("decoded", "string")

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, _SLICE):
                part = batch.slice(start, _SLICE)
                ids, ends, decoded = array("i"), [0], []
                for value in part.column(text).to_pylist():
                    own = coder.encode(value or "")
                    decoded.append(coder.decode(own))
                    ids.extend(own)
                    ends.append(len(ids))
                flat = pa.array(np.frombuffer(ids, dtype=np.int32) if ids else np.zeros(0, np.int32))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
                yield pa.RecordBatch.from_arrays([*part.columns, lists, pa.array(decoded, pa.string())],
                                                 names=[*part.schema.names, "ids", "decoded"])

    return kept.mapInArrow(code, schema)


def token_digests(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the decoded text.

    The vocabulary defaults to ``byte_bpe_50k.json`` in the folder named by TOKENIZER_DIR.
    """
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    coded = encode_and_decode(docs, vocabulary_file)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
