"""Quality of texts by a support vector machine over naive Bayes features.

A text is the set of n-grams that it holds: strings of two and of four bytes, hashed, and
the ways in which four words in a row repeat one another. Naive Bayes weighs every n-gram
by how much more often good texts hold it than bad ones (the log-count ratio); a linear
machine with hinge loss over these weights is then fitted by dual coordinate descent.
Margins become probabilities by a logistic curve over labelled texts that the fit left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from townframe.llm.repeats import slices
from townframe.llm.spans import word_codes

#: Labelled texts used for fitting, at most; chosen by the hash of their key.
MAX_LABELLED = 8000
_GRAMS = (2, 4)
_BUCKETS = 1 << 16
#: After the hashed n-grams: one feature for each pattern of equal neighbours among four words.
_FEATURES = _BUCKETS + 8


def _repetition(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bit p of a text's number tells whether four of its words in a row repeat in pattern p."""
    codes, start, _ = word_codes(np.insert(data, ends[1:], 10))
    firsts = np.searchsorted(start, ends + np.arange(len(ends)))
    found = np.zeros(len(ends) - 1, np.uint8)
    if len(codes) < 4:
        return found
    equal = (codes[1:] == codes[:-1]).astype(np.uint8)
    pattern = np.left_shift(np.uint8(1), 4 * equal[:-2] + 2 * equal[1:-1] + equal[2:])
    has = np.flatnonzero(np.diff(firsts) >= 4)
    if len(has):  # the words of a text up to its last but three, then those that reach into the next
        edges = np.stack([firsts[has], firsts[has + 1] - 3], axis=1).ravel()
        found[has] = np.bitwise_or.reduceat(np.append(pattern, np.uint8(0)), edges)[::2]
    return found


def features(data: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """The features of each of the texts laid end to end, ascending."""
    codes = []
    for n in _GRAMS:
        code = np.full(max(0, len(data) - n + 1), n, np.uint32)
        for i in range(n):
            code = (code ^ data[i : len(data) - n + 1 + i]) * np.uint32(0x01000193)
        codes.append(((code ^ (code >> np.uint32(15))) & np.uint32(_BUCKETS - 1)).astype(np.uint16))
    repeats = np.unpackbits(_repetition(data, ends)[:, None], axis=1, bitorder="little").astype(bool)
    for i, (begin, end) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
        held = np.zeros(_FEATURES, bool)
        for n, code in zip(_GRAMS, codes, strict=True):
            held[code[begin : max(begin, end - n + 1)]] = True
        held[_BUCKETS:] = repeats[i]
        yield np.flatnonzero(held)


def log_count_ratio(texts: list[np.ndarray], label: np.ndarray) -> np.ndarray:
    """Of each feature: log of its share among good texts' features over that among bad texts'."""
    count = np.ones((2, _FEATURES))
    for held, y in zip(texts, label, strict=True):
        count[y, held] += 1
    share = count / count.sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0])


def fit_hinge(rows: list[tuple[np.ndarray, np.ndarray]], sign: np.ndarray, width: int, cost: float = 1.0, rounds: int = 10,
              seed: int = 2) -> tuple[np.ndarray, float]:
    """(weights, bias) of least norm and hinge loss, by dual coordinate descent.

    ``rows`` holds the places and values of each unit vector. Every step solves one row's dual
    variable exactly and keeps the weights in step with it.
    """
    weights, bias, dual = np.zeros(width), 0.0, np.zeros(len(rows))
    draw = np.random.default_rng(seed)
    for _ in range(rounds):
        for i in draw.permutation(len(rows)):
            at, value = rows[i]
            slope = sign[i] * (weights[at] @ value + bias) - 1
            step = min(max(dual[i] - slope / 2, 0.0), cost) - dual[i]
            if step:
                dual[i] += step
                weights[at] += step * sign[i] * value
                bias += step * sign[i]
    return weights, bias


def fit_curve(margin: np.ndarray, label: np.ndarray, rounds: int = 30) -> tuple[float, float]:
    """(slope, offset) of the logistic curve from margins to probabilities, by Newton's method."""
    good, bad = label.sum(), len(label) - label.sum()
    aim = np.where(label == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    x = np.stack([margin, np.ones(len(margin))], axis=1)
    curve = np.zeros(2)
    for _ in range(rounds):
        p = _logistic(x @ curve)
        curve -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (p - aim) + 1e-3 * curve)
    return float(curve[0]), float(curve[1])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class QualityModel:
    """Fitted to the features of labelled texts; every fifth text sets the curve only."""

    def __init__(self, texts: list[np.ndarray], label: np.ndarray):
        apart = np.arange(len(texts)) % 5 == 4
        known = [t for t, a in zip(texts, apart, strict=True) if not a]
        ratio = log_count_ratio(known, label[~apart])
        rows = [(t, ratio[t] / (np.sqrt((ratio[t] ** 2).sum()) or 1.0)) for t in known]
        weights, self.bias = fit_hinge(rows, 2 * label[~apart] - 1, _FEATURES)
        self.value, self.square = ratio * weights, ratio**2
        self.slope, self.offset = fit_curve(np.array([self.margin(t) for t, a in zip(texts, apart, strict=True) if a]), label[apart])

    def margin(self, held: np.ndarray) -> float:
        return float(self.value[held].sum() / (np.sqrt(self.square[held].sum()) or 1.0) + self.bias)

    def scores(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Probability that each of the texts laid end to end is good."""
        return _logistic(self.slope * np.array([self.margin(held) for held in features(data, ends)]) + self.offset)


def held_out() -> F.Column:
    """Whether crc32 of the key as text is divisible by 5: such rows teach nothing."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> QualityModel:
    """A model from labelled rows that are not held out, ``most`` of them at most.

    Of a repeated key, the lowest label counts. Unlabelled rows teach nothing; without any
    label every text scores 0.5. Features are taken where the texts lie, and only they are
    gathered.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("quality").isNotNull() & ~held_out())
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(known), "doc_id")

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data, ends in slices(batches):
            packed = pa.array([f.astype(np.int32).tobytes() for f in features(data, ends)], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("quality"), packed], names=["doc_id", "quality", "held"])

    shape = StructType([rows.schema["doc_id"], rows.schema["quality"]]).add("held", "binary")
    found = sorted(rows.mapInArrow(held, shape).collect())
    return QualityModel([np.frombuffer(r.held, np.int32) for r in found], np.array([int(r.quality) for r in found], int))


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Adds ``score`` (0 to 1, higher is better) to ``docs``; a column of that name is replaced.

    Only ``text`` is read, whole. Null and empty texts score by the bias alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("score")
    names = [*kept.columns, "score"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.RecordBatch.from_arrays([batch.column("text").fill_null("")], names=["text"])
            found = [shared.value.scores(data, ends) for _, data, ends in slices(iter([text]))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([*found, np.zeros(0)]))], names=names)

    return kept.mapInArrow(score, StructType(list(kept.schema.fields)).add("score", "double"))


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every row of ``documents``, learned from ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = quality_scores(docs, fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
