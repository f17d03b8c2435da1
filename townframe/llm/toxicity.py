"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Every text is read in overlapping windows of words. A word enters the network as two
numbers: what its whole form and what its strongest character 5-gram say about toxic
texts in the labelled rows (log odds). The network, trained here in numpy, reads each
window in both directions, weighs its positions by attention and gives a score; the
highest window decides the text's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townframe.llm.common import lower_ascii
from townframe.llm.repeats import slices
from townframe.llm.spans import Hashes, text_codes, word_codes

#: Labelled texts used for fitting, at most; chosen by the hash of their key.
MAX_LABELLED = 8000
WINDOW, STEP = 32, 16
_BUCKETS = 1 << 18
_GRAM = 5
_HIDDEN = 6


def word_features(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(word bucket, gram buckets, first gram of each word, start of each word) of lower-cased bytes.

    The grams of a word start at each of its bytes and end at its end at the latest.
    """
    codes, start, end = word_codes(data)
    inside = np.repeat(np.arange(len(start)), end - start)
    at = np.arange(len(inside)) - np.repeat(np.cumsum(end - start) - (end - start), end - start) + np.repeat(start, end - start)
    last = np.maximum(end - _GRAM, start)[inside]
    at, inside = at[at <= last], inside[at <= last]
    grams = Hashes(text_codes(data)).of(at, np.minimum(at + _GRAM, end[inside]))
    first = np.searchsorted(inside, np.arange(len(start)))
    return (codes % np.uint64(_BUCKETS)).astype(np.int32), (grams % np.uint64(_BUCKETS)).astype(np.int32), first, start


def log_odds(toxic: np.ndarray, clean: np.ndarray, ratio: float) -> np.ndarray:
    """Shrunk log odds of buckets found in so many toxic and clean texts."""
    return np.log((toxic + 2) / (clean * ratio + 2)).astype(np.float32)


def windows(inputs: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(inputs of every window by position, text of each window); short texts are filled with zeros."""
    lengths = np.diff(firsts)
    count = np.maximum(1, -(-(lengths - WINDOW) // STEP) + 1)
    of = np.repeat(np.arange(len(lengths)), count)
    start = firsts[of] + (np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)) * STEP
    at = start[None, :] + np.arange(WINDOW)[:, None]
    known = at < firsts[of + 1]
    padded = np.concatenate([inputs, np.zeros((1, inputs.shape[1]), np.float32)])
    return padded[np.where(known, at, len(inputs))], of


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Two gated recurrent layers, one for each direction, pooled by attention."""

    def __init__(self, width: int = 2, hidden: int = _HIDDEN, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        self.p = {f"{name}{side}": draw.normal(0, 0.4, shape).astype(np.float32) for side in "fb" for name, shape in (
            ("x", (width, 3 * hidden)), ("h", (hidden, 2 * hidden)), ("c", (hidden, hidden)), ("b", (3 * hidden,)))}
        self.p |= {"v": np.zeros(2 * hidden, np.float32), "w": draw.normal(0, 0.4, 2 * hidden).astype(np.float32),
                   "o": np.zeros(1, np.float32)}

    def _read(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        n, p = self.hidden, self.p
        state, states, kept = np.zeros((x.shape[1], n), np.float32), [], []
        for row in x:
            into = row @ p["x" + side] + p["b" + side]
            gates = _sigmoid(into[:, : 2 * n] + state @ p["h" + side])
            update, reset = gates[:, :n], gates[:, n:]
            fresh = np.tanh(into[:, 2 * n :] + (reset * state) @ p["c" + side])
            kept.append((row, state, update, reset, fresh))
            state = state + update * (fresh - state)
            states.append(state)
        return np.stack(states), kept

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Logit of each window; ``x`` is position x window x input."""
        ahead, kept_f = self._read(x, "f")
        back, kept_b = self._read(x[::-1], "b")
        both = np.concatenate([ahead, back[::-1]], axis=2)
        score = both @ self.p["v"]
        weight = np.exp(score - score.max(axis=0))
        weight /= weight.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", weight, both)
        return pooled @ self.p["w"] + self.p["o"], (both, weight, pooled, kept_f, kept_b)

    def gradients(self, x: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean logistic loss."""
        logit, (both, weight, pooled, kept_f, kept_b) = self.forward(x)
        p, n = self.p, self.hidden
        error = ((_sigmoid(logit) - label) / len(label)).astype(np.float32)
        g = {"o": error.sum(keepdims=True), "w": pooled.T @ error}
        into = error[:, None] * p["w"]
        along = np.einsum("tnh,nh->tn", both, into)
        tilt = weight * (along - (weight * along).sum(axis=0))
        g["v"] = np.einsum("tn,tnh->h", tilt, both)
        states = weight[:, :, None] * into + tilt[:, :, None] * p["v"]
        for side, kept, grad in (("f", kept_f, states[:, :, :n]), ("b", kept_b, states[::-1, :, n:])):
            for name in "xhcb":
                g[name + side] = np.zeros_like(p[name + side])
            carry = np.zeros_like(grad[0])
            for (row, state, update, reset, fresh), own in zip(reversed(kept), grad[::-1], strict=True):
                carry = carry + own
                inner = carry * update * (1 - fresh**2)
                through = inner @ p["c" + side].T
                gates = np.concatenate([carry * (fresh - state) * update * (1 - update), through * state * reset * (1 - reset)], axis=1)
                all_in = np.concatenate([gates, inner], axis=1)
                g["x" + side] += row.T @ all_in
                g["b" + side] += all_in.sum(axis=0)
                g["h" + side] += state.T @ gates
                g["c" + side] += (reset * state).T @ inner
                carry = carry * (1 - update) + through * reset + gates @ p["h" + side].T
        return g

    def fit(self, x: np.ndarray, label: np.ndarray, steps: int = 400, batch: int = 256, rate: float = 0.02, seed: int = 3) -> None:
        """Adam on batches of windows, one in five from toxic texts."""
        draw = np.random.default_rng(seed)
        sides = [np.flatnonzero(label == y) for y in (0, 1)]
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            at = np.concatenate([draw.choice(s, n) for s, n in zip(sides, (batch * 4 // 5, batch // 5), strict=True) if len(s)])
            for k, g in self.gradients(x[:, at], label[at]).items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.p[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)


def best_cut(logit: np.ndarray, label: np.ndarray) -> float:
    """The logit that parts most texts rightly, half-way between its neighbours."""
    order = np.argsort(logit)
    wrong = np.concatenate(([0], np.cumsum(2 * label[order] - 1)))
    at = int(np.argmin(wrong))
    below = logit[order[at - 1]] if at else logit[order[0]] - 1
    above = logit[order[at]] if at < len(order) else logit[order[-1]] + 1
    return float(below + above) / 2


class ToxicityModel:
    """What the labelled rows say about words and grams, and the network over them."""

    def __init__(self, texts: list[str], labels: np.ndarray, folds: int = 5):
        """Fits to lower-cased texts. The inputs of a training text come from the other folds."""
        parts = [word_features(np.frombuffer(t.encode() + b"\n", np.uint8)) for t in texts]
        fold = np.arange(len(texts)) % folds
        found = np.zeros((folds, 2, 2, _BUCKETS), np.float32)
        for (word, gram, _, _), k, y in zip(parts, fold, labels, strict=True):
            for i, buckets in enumerate((word, gram)):
                found[k, y, i, np.unique(buckets)] += 1
        toxic = np.array([[(labels[fold == k] == y).sum() for y in (0, 1)] for k in range(folds)])
        total, sizes = found.sum(axis=0), toxic.sum(axis=0)
        self.tables = log_odds(total[1], total[0], max(1, sizes[1]) / max(1, sizes[0]))
        inputs, of = [], []
        for k in range(folds):
            left, (clean, dirty) = total - found[k], sizes - toxic[k]
            tables = log_odds(left[1], left[0], max(1, dirty) / max(1, clean))
            for i in np.flatnonzero(fold == k):
                own = self._inputs(parts[i], tables)
                cut, _ = windows(own, np.array([0, len(own)]))
                # A toxic text is toxic somewhere: the windows that speak for it most teach the network.
                strength = cut.sum(axis=2).max(axis=0)
                top = np.argsort(-strength)[:2]
                inputs.append(cut[:, top])
                of.append(np.full(len(top), labels[i]))
        self.network = Network()
        self.cut = 0.0
        if inputs:
            x, label = np.concatenate(inputs, axis=1), np.concatenate(of)
            self.network.fit(x, label)
            first = np.cumsum([0, *(i.shape[1] for i in inputs)])[:-1]
            self.cut = best_cut(np.maximum.reduceat(self.network.forward(x)[0], first), label[first])

    @staticmethod
    def _inputs(features, tables: np.ndarray) -> np.ndarray:
        word, gram, first, _ = features
        if not len(word):
            return np.zeros((0, 2), np.float32)
        return np.stack([tables[0][word], np.maximum.reduceat(tables[1][gram], first)], axis=1)

    def scores(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Score of each of the lower-cased texts laid end to end."""
        features = word_features(np.insert(data, ends[1:], 10))
        firsts = np.searchsorted(features[3], ends + np.arange(len(ends)))
        x, of = windows(self._inputs(features, self.tables), firsts)
        logit = np.concatenate([self.network.forward(x[:, i : i + 4096])[0] for i in range(0, x.shape[1], 4096)])
        best = np.maximum.reduceat(logit, np.searchsorted(of, np.arange(len(ends) - 1)))
        return _sigmoid(best.astype(np.float64) - self.cut)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = MAX_LABELLED) -> ToxicityModel:
    """A model from labelled rows whose crc32(doc_id as text) mod 5 is not 0, ``most`` of them at most.

    Of a repeated key, a row labelled toxic counts. Unlabelled rows teach nothing.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & (remainder() != 0))
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", lower_ascii(F.col("text")).alias("text")).join(F.broadcast(known), "doc_id")
    table = rows.toPandas().sort_values(["doc_id", "text"])
    return ToxicityModel(table["text"].tolist(), table["toxic"].to_numpy().astype(int))


def remainder():
    """crc32 of the key as text, modulo 5: 0 marks rows held out from learning."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5


_LOWER = np.arange(256, dtype=np.uint8) + 32 * np.isin(np.arange(256), np.arange(65, 91)).astype(np.uint8)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Adds ``score`` (0 to 1) to ``docs``; a column of that name is replaced.

    Only the text is read, and it alone is sent to the model: other columns, however wide, stay
    where they are. Null and blank texts get the score of a window without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = slices([pa.RecordBatch.from_arrays([texts], names=["text"])])
            yield pa.array(np.concatenate([np.zeros(0), *(shared.value.scores(_LOWER[data], ends) for _, data, ends in parts)]), pa.float64())

    # Not deterministic for the optimizer, which would otherwise score again in each filter on the score.
    scored = F.arrow_udf(score, "double").asNondeterministic()
    return docs.drop("score").withColumn("score", scored(F.coalesce(F.col(text), F.lit(""))))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every row of ``documents``, learned from ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = toxicity_scores(docs, model)
    return scored.select("doc_id", (remainder() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
