"""The quality classifier on held-out texts. All texts are made up for the tests."""

import random

import numpy as np

from tests.llm.rows import SHAPE, odd_documents
from townframe.llm.quality import features, fit_curve, fit_hinge, fit_quality, quality_scores


def texts_with_labels(n=600, seed=2):
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("aeinrst") for _ in range(draw.randrange(2, 7)))
    found = []
    for i in range(n):
        words = [word() for _ in range(draw.randrange(8, 60))]
        bad = i % 4
        if bad == 0:
            words = [w + "$$$" for w in words] if i % 8 else [w for w in words for _ in range(6)]
        found.append((i, " ".join(words), int(bad != 0)))
    return found


def test_hinge_fit_reaches_its_optimum():
    draw = np.random.default_rng(1)
    x = draw.normal(size=(200, 5))
    sign = np.sign(x @ np.array([1, -2, 0, 0.5, 0]) + 0.3 + draw.normal(0, 0.3, 200))
    rows = [(np.arange(5), v / np.linalg.norm(v)) for v in x]
    units = np.array([v for _, v in rows])

    def loss(w, b):
        return (w @ w + b * b) / 2 + np.maximum(0, 1 - sign * (units @ w + b)).sum()

    w, b = fit_hinge(rows, sign, 5, rounds=200)
    best = loss(w, b)
    assert all(best <= loss(w + d[:5], b + d[5]) + 1e-3 for d in draw.normal(0, 0.05, (200, 6)))


def test_curve_follows_the_shares():
    margin = np.repeat([-1.0, 1.0], 1000)
    label = np.concatenate([np.arange(1000) % 10 == 0, np.arange(1000) % 10 != 0]).astype(int)
    slope, offset = fit_curve(margin, label)
    assert abs(1 / (1 + np.exp(-(slope + offset))) - 0.9) < 0.01 and abs(1 / (1 + np.exp(slope - offset)) - 0.1) < 0.01


def test_features_do_not_cross_texts():
    texts = ["one two", "", "a", "b b b b", "same same", "same same same x", "né\n日本"]
    alone = [next(features(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())]))).tolist() for t in texts]
    ends = np.cumsum([0, *[len(t.encode()) for t in texts]])
    assert [f.tolist() for f in features(np.frombuffer("".join(texts).encode(), np.uint8), ends)] == alone
    assert alone[3][-1] == 65536 + 7 and alone[1] == []


def test_held_out_texts_are_told_apart(spark):
    rows = texts_with_labels()
    docs = spark.createDataFrame([(i, t, "s", "clash", 1) for i, t, _ in rows], SHAPE)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 3], "doc_id long, quality int")
    scored = quality_scores(docs, fit_quality(docs, labels)).collect()
    right = [(r.score >= 0.5) == bool(rows[r.doc_id][2]) for r in scored if r.doc_id % 3 == 0]
    assert np.mean(right) > 0.95


def test_odd_rows_get_scores(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (3, None), (5, 1), (6, 0), (900, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        model = fit_quality(docs, known)
        scored = quality_scores(docs.repartition(3), model)
        assert scored.columns == ["doc_id", "text", "source", "copies", "score"]
        found = scored.collect()
        assert len(found) == docs.count() and all(0 <= r.score <= 1 for r in found)
        assert quality_scores(docs.limit(0), model).count() == 0
