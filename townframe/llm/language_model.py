"""Log-probabilities of texts under a log-bilinear neural language model.

The model predicts a token from the two before it: vectors of the two are added, and a
token's score is the product of its own vector with this sum, plus a bias. Every word
that is frequent enough has vectors of its own; their number grows with the square root
of the training tokens. All rarer words share the vectors of their ending, and within an
ending a word has its smoothed share of the counts.

Probabilities are exact: tokens are dealt into groups of about equal frequency, and the
context gives first the probability of the group, then that of the token in its group.
With as many groups as tokens in a group, this takes about twice the square root of the
vocabulary a token. Training is in numpy: every partition of the training texts improves
the shared start, and Spark averages the results, each token's by how often it was seen.

Words are counted by a 64-bit hash over all training texts. Only frequent words are sent
to every task, which bounds their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townframe.llm.common import written
from townframe.llm.repeats import keyed_texts, slices
from townframe.llm.spans import Hashes, text_codes, word_codes

_FREQUENT = 1 << 20
#: Words counted at least sqrt(all tokens) / _OWN times have vectors of their own.
_OWN = 16
_ENDINGS, _WIDTH = 64, 16


def tokens(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, ending class, number of the first) of the words, with A-Z in lower case, in texts laid end to end."""
    apart = np.insert(data, ends[1:], 10)
    apart[(apart >= 65) & (apart <= 90)] += 32
    codes, start, end = word_codes(apart)
    tails = Hashes(text_codes(apart)).of(np.maximum(end - 3, start), end)
    return codes.view(np.int64), (tails % np.uint64(_ENDINGS)).astype(np.int64), np.searchsorted(start, ends + np.arange(len(ends)))


class Vocabulary:
    """Counts of the frequent words, sizes of the endings, and totals.

    Tokens of the model are numbered by falling frequency: words with vectors of their
    own, endings, a text's end, and last what is before its start.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray, ending_of: np.ndarray, endings: np.ndarray, texts: int, total: int, distinct: int):
        """``endings`` has, for each ending, (words counted, distinct words) of all its words."""
        order = np.argsort(codes)
        self.codes, self.counts, ending_of = codes[order], counts[order], ending_of[order]
        self.total, self.distinct, self.texts = total, distinct, texts
        top = self.counts * _OWN >= np.sqrt(total)
        self.sizes = endings.astype(np.float64)
        np.subtract.at(self.sizes[:, 0], ending_of[top], self.counts[top])
        np.subtract.at(self.sizes[:, 1], ending_of[top], 1)
        shares = np.concatenate((self.counts[top], self.sizes[:, 0], [texts])) + 0.5
        falling = np.argsort(-shares, kind="stable")
        number = np.argsort(falling)
        self.own = np.full(len(codes), -1)
        self.own[top] = number[: top.sum()]
        self.endings, self.end, self.start = number[top.sum() : -1], number[-1], len(number)
        self.shares = shares[falling] / shares.sum()

    def look_up(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(count, own number or -1) of each word; -1 for a count that is not held here."""
        if not len(self.codes):
            return np.full(len(codes), -1), np.full(len(codes), -1)
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        found = self.codes[at] == codes
        return np.where(found, self.counts[at], -1), np.where(found, self.own[at], -1)

    def with_ends(self, own: np.ndarray, endings: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(token, token before, token before that) of every place, a text's end included."""
        marks = firsts[1:]
        token = np.insert(np.where(own >= 0, own, self.endings[endings]), marks, self.end)
        begin = firsts[:-1] + np.arange(len(marks))
        near, far = np.roll(token, 1), np.roll(token, 2)
        near[begin] = far[begin] = self.start
        second = begin + 1
        far[second[(second < len(token)) & (np.diff(firsts) > 0)]] = self.start
        return token, near, far


class LogBilinear:
    """Vectors of tokens as targets and at two distances before them, and of groups as targets."""

    def __init__(self, shares: np.ndarray, seed: int = 11):
        """``shares`` are the frequencies of all tokens that can follow, falling."""
        draw, n = np.random.default_rng(seed), len(shares)
        before = np.cumsum(shares) - shares
        group = np.unique((before * np.ceil(np.sqrt(n))).astype(np.int64), return_inverse=True)[1]
        self.group, self.first = group, np.append(np.flatnonzero(np.diff(group, prepend=-1)), n)
        self.bias = np.log(np.append(shares, 1)).astype(np.float32)
        self.near, self.far, self.target = (draw.normal(0, 0.1, (n + 1, _WIDTH)).astype(np.float32) for _ in range(3))
        self.group_bias = np.log(np.add.reduceat(shares, self.first[:-1])).astype(np.float32)
        self.group_target = draw.normal(0, 0.1, (len(self.group_bias), _WIDTH)).astype(np.float32)

    def _runs(self, token: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int, int]]]:
        """Order of places by group, and for groups of several tokens (from, to) in this order and (from, to) in the vocabulary."""
        group = self.group[token]
        order = np.argsort(group.astype(np.int32), kind="stable")
        at = np.searchsorted(group[order], np.arange(len(self.first)))
        found = np.flatnonzero((np.diff(at) > 0) & (np.diff(self.first) > 1))
        return order, list(zip(at[found].tolist(), at[found + 1].tolist(), self.first[found].tolist(), self.first[found + 1].tolist(), strict=True))

    def fit(self, token: np.ndarray, near: np.ndarray, far: np.ndarray, memory: dict[str, np.ndarray],
            draw: np.random.Generator, batch: int = 16384, rate: float = 0.15) -> None:
        """One pass of gradient steps that shrink by what ``memory`` has gathered."""
        def step(name: str, at, gradient: np.ndarray) -> None:
            gradient = gradient / np.float32(batch)
            seen = memory[name][at] + gradient**2
            memory[name][at] = seen
            getattr(self, name)[at] += rate * gradient / (np.sqrt(seen) + np.float32(1e-6))

        shuffled = draw.permutation(len(token))
        for start in range(0, len(token), batch):
            at = shuffled[start : start + batch]
            order, runs = self._runs(token[at])
            at = at[order]
            w, a, b = token[at], near[at], far[at]
            context = self.near[a] + self.far[b]
            miss = _misses(context @ self.group_target.T + self.group_bias, self.group[w])
            move = miss @ self.group_target
            step("group_target", slice(None), miss.T @ context)
            step("group_bias", slice(None), miss.sum(axis=0))
            for i, j, low, high in runs:
                miss = _misses(context[i:j] @ self.target[low:high].T + self.bias[low:high], w[i:j] - low)
                move[i:j] += miss @ self.target[low:high]
                step("target", slice(low, high), miss.T @ context[i:j])
                step("bias", slice(low, high), miss.sum(axis=0))
            for name, index in (("near", a), ("far", b)):
                order = np.argsort(index, kind="stable")
                own, first = np.unique(index[order], return_index=True)
                step(name, own, np.add.reduceat(move[order], first))

    def log_probability(self, token: np.ndarray, near: np.ndarray, far: np.ndarray, batch: int = 1 << 17) -> np.ndarray:
        """Of each token after the two before it; those of all tokens in a context add up to one."""
        found = np.zeros(len(token))
        for start in range(0, len(token), batch):
            order, runs = self._runs(token[start : start + batch])
            at = order + start
            w, context = token[at], self.near[near[at]] + self.far[far[at]]
            value = _log_share(context, self.group_target, self.group_bias, self.group[w])
            for i, j, low, high in runs:
                value[i:j] += _log_share(context[i:j], self.target[low:high], self.bias[low:high], w[i:j] - low)
            found[at] = value
        return found


def _lower(scores: np.ndarray) -> None:
    """Shifts each row to a largest score of 0 if any score is too far from it for exponentials."""
    if scores.max() > 60 or scores.min() < -60:
        scores -= scores.max(axis=1, keepdims=True)


def _misses(scores: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One at the right column less the probabilities, by row."""
    _lower(scores)
    np.exp(scores, out=scores)
    scores *= (-1 / (scores @ np.ones(scores.shape[1], np.float32)))[:, None]
    scores[np.arange(len(right)), right] += 1
    return scores


def _log_share(context: np.ndarray, target: np.ndarray, bias: np.ndarray, right: np.ndarray, rows: int = 1024) -> np.ndarray:
    """Log-probability of the right target, by context; so many rows at once stay in the processor's cache."""
    found = np.empty(len(right), np.float32)
    for i in range(0, len(right), rows):
        scores = context[i : i + rows] @ target.T
        scores += bias
        _lower(scores)
        chosen = scores[np.arange(len(scores)), right[i : i + rows]]
        np.exp(scores, out=scores)
        found[i : i + rows] = chosen - np.log(scores @ np.ones(len(target), np.float32))
    return found


def count_words(texts: DataFrame) -> DataFrame:
    """(code, ending, count) of every word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, ends in slices(batches):
            codes, endings, _ = tokens(data, ends)
            own, first, times = np.unique(codes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(endings[first]), pa.array(times)], names=["code", "ending", "times"])

    counted = texts.mapInArrow(count, "code long, ending long, times long")
    return counted.groupBy("code").agg(F.first("ending").alias("ending"), F.sum("times").alias("count"))


def fit_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    """From the counts of all words and the number of training texts."""
    by_ending = counts.groupBy("ending").agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("v")).toPandas()
    endings = np.zeros((_ENDINGS, 2))
    endings[by_ending["ending"].to_numpy(int)] = by_ending[["n", "v"]].to_numpy(float)
    total = int(endings[:, 0].sum()) + texts
    # At most _FREQUENT words can each be so large a part of the whole, and _OWN * sqrt(total) have vectors.
    least = min(total / _FREQUENT, total**0.5 / _OWN)
    often = counts.where(F.col("count") >= least).toPandas()
    return Vocabulary(often["code"].to_numpy(), often["count"].to_numpy(), often["ending"].to_numpy(), endings, texts, total,
                      int(endings[:, 1].sum()) + (texts > 0))


def fit_model(texts: DataFrame, vocabulary: Vocabulary) -> LogBilinear:
    """A pass over all training texts, in each partition from the same start; then the mean of the results."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)
    columns = [f"v{i}" for i in range(3 * _WIDTH + 1)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, draw = shared.value, np.random.default_rng(23)
        model = LogBilinear(known.shares)
        memory = {name: np.zeros_like(part) for name, part in vars(model).items() if part.dtype == np.float32}
        seen = np.zeros(known.start + 1)
        for _, data, ends in slices(batches):
            codes, endings, firsts = tokens(data, ends)
            token, near, far = known.with_ends(known.look_up(codes)[1], endings, firsts)
            model.fit(token, near, far, memory, draw)
            seen += np.bincount(token, minlength=len(seen)) + np.bincount(near, minlength=len(seen))
        if seen.any():
            # Groups follow the tokens; they have no vectors before a token.
            groups = len(model.group_bias)
            rows = np.vstack((np.column_stack((model.bias, model.target, model.near, model.far)),
                              np.column_stack((model.group_bias, model.group_target, np.zeros((groups, 2 * _WIDTH))))))
            weight = np.append(seen, np.full(groups, seen.sum()))
            at = np.flatnonzero(weight)
            values = rows[at] * weight[at, None]
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weight[at]), *map(pa.array, values.T)], names=["at", "weight", *columns])

    learned = texts.mapInArrow(learn, ", ".join(["at long", "weight double", *(f"{c} double" for c in columns)])).groupBy("at").agg(
        *((F.sum(c) / F.sum("weight")).alias(c) for c in columns)).toPandas()
    model, at, values = LogBilinear(vocabulary.shares), learned["at"].to_numpy(int), learned[columns].to_numpy()
    token = at <= vocabulary.start
    model.bias[at[token]] = values[token, 0]
    for i, part in enumerate((model.target, model.near, model.far)):
        part[at[token]] = values[token, 1 + i * _WIDTH : 1 + (i + 1) * _WIDTH]
    group = at[~token] - vocabulary.start - 1
    model.group_bias[group], model.group_target[group] = values[~token, 0], values[~token, 1 : 1 + _WIDTH]
    return model


def _scored(*columns) -> pa.RecordBatch:
    names = ["doc", "tag", "code", "rows", "n_tokens", "n_known", "base_score", "score"]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)


def score_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, held_out, n_tokens, n_known, train_tokens, base_score, score.

    A-Z count as lower case. Tokens are the words and one end. Learns from rows whose
    crc32(key as text) mod 5 is not 1. ``base_score`` is the log10 probability by smoothed
    counts alone, ``score`` that of the model. A null text has just its end. Without
    training rows every count is zero. Each of several equal rows is returned.
    """
    texts = keyed_texts(docs, key, text)
    null = F.lit(-(1 << 63))
    name = F.coalesce(F.when(F.col("doc") != null, F.col("doc").cast("string")), F.lit(""))
    held = F.crc32(name.cast("binary")) % 5 == 1
    training = texts.where(~held)
    counts = written(count_words(training), "words")
    vocabulary = fit_vocabulary(counts, training.count())
    model = fit_model(training, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, learned = shared.value
        inside = np.log10(known.sizes[:, 0] + 0.5 * (known.sizes[:, 1] + 1))
        for rows, data, ends in slices(batches):
            codes, endings, firsts = tokens(data, ends)
            count, own = known.look_up(codes)
            by_model = learned.log_probability(*known.with_ends(own, endings, firsts)) / np.log(10)
            by_count = np.where(count >= 0, np.log10(np.maximum(count, 0) + 0.5), 0)
            last = firsts + np.arange(len(firsts))
            number = np.diff(firsts)

            def by_text(values, at):
                total = np.concatenate(([0.0], np.cumsum(values)))
                return total[at[1:]] - total[at[:-1]]

            shares = np.where(own >= 0, 0, by_count - inside[endings])
            found = by_text(by_model, last) + by_text(shares, firsts)
            base = by_text(by_count, firsts) + np.log10(known.texts + 0.5)
            yield _scored(rows.column("doc"), rows.column("tag"), np.zeros(len(number), np.int64), np.ones(len(number), np.int64),
                        number + 1, by_text(count > 0, firsts).astype(np.int64) + (known.texts > 0), base, found)
            # Counts of rare words are looked up by a join.
            of = np.repeat(np.arange(len(number)), number)[count < 0]
            rare = codes[count < 0]
            order = np.lexsort((rare, of))
            of, rare = of[order], rare[order]
            first = np.flatnonzero(np.append(True, (of[1:] != of[:-1]) | (rare[1:] != rare[:-1]))[: len(of)])
            times, zero = np.diff(np.append(first, len(of))), np.zeros(len(first), np.int64)
            at = pa.array(of[first])
            yield _scored(rows.column("doc").take(at), rows.column("tag").take(at), rare[first], zero, zero, times, zero * 0.0, zero * 0.0)

    shape = "doc long, tag long, code long, rows long, n_tokens long, n_known long, base_score double, score double"
    scored = texts.mapInArrow(score, shape)
    scored = written(scored, "scores")
    rare = scored.where("rows = 0").join(counts.select("code", "count"), "code", "left")
    share = F.col("n_known") * F.log10(F.coalesce("count", F.lit(0)) + 0.5)
    rare = rare.select("doc", "tag", "rows", "n_tokens", F.when(F.col("count") > 0, F.col("n_known")).otherwise(0).alias("n_known"),
                       share.alias("base_score"), share.alias("score"))
    # Equal rows share a sum, which is divided among them again.
    whole = scored.where("rows = 1").drop("code").unionByName(rare).groupBy("doc", "tag").agg(
        *(F.sum(c).alias(c) for c in ("rows", "n_tokens", "n_known", "base_score", "score")))
    each = whole.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows"))))
    base = F.log10(F.lit(vocabulary.total + 0.5 * (vocabulary.distinct + 1)))
    long = {c: (F.col(c) / F.col("rows")).cast("long") for c in ("n_tokens", "n_known")}
    return each.select(
        F.nullif("doc", null).alias(key), held.alias("held_out"), long["n_tokens"].alias("n_tokens"), long["n_known"].alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("base_score") / F.col("rows") - long["n_tokens"] * base).alias("base_score"), (F.col("score") / F.col("rows")).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every text in ``documents``."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))
