import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.rows import SHAPE, odd_documents, texts_of
from townframe.llm.bpe import BytePairCoder, encode_and_decode
from townframe.llm.language_model import LogBilinear, score_texts
from townframe.llm.mixing import mix_sources
from townframe.llm.private_data import KINDS, personal_data, span_text
from townframe.llm.top_k import scaled_vectors, top_k
from townframe.llm.toxicity import Network, ToxicityModel, toxicity_scores

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def test_coder_equals_the_tokenizers_library():
    coder, library = BytePairCoder(open(VOCABULARY, encoding="utf-8").read()), Tokenizer.from_file(VOCABULARY)
    parts = ["a", "the", " ", "  ", "\n", "\t", " ", "'s", "'ll", "<|endoftext|>", "é", "日", "🙂", "½", "_", "ing", "\x00", "́"]
    draw = random.Random(4)
    for _ in range(3000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(20)))
        ids = library.encode(text, add_special_tokens=False).ids
        assert list(coder.encode(text)) == ids
        assert coder.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_encoding_keeps_columns_and_decodes_to_the_text(spark):
    coded = encode_and_decode(odd_documents(spark), VOCABULARY)
    assert coded.columns == ["doc_id", "text", "source", "score", "copies", "ids", "decoded"]
    assert all(r.decoded == (r.text or "") for r in coded.collect())


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i % 40), f"s{i % 4}" if i % 4 else None, None, 1) for i in range(2000)]
    mix = mix_sources(spark.createDataFrame(rows, SHAPE)).toPandas()
    sources = mix.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert math.isclose(sources["target"].sum(), 1.5 * mix["size"].sum())
    assert (abs(sources["taken"] - sources["target"]) <= 80).all() and (sources["target"] <= 2 * sources["source_size"]).all()
    assert mix["copies"].between(0, 2).all()
    odd = mix_sources(odd_documents(spark))
    assert sorted(odd.collect(), key=str) == sorted(mix_sources(odd_documents(spark)).collect(), key=str)
    assert mix_sources(spark.createDataFrame([], SHAPE)).count() == 0


def test_language_model_counts_and_normalises(spark):
    docs = odd_documents(spark)
    texts = [(i, t.encode().translate(LOWER).split()) for i, t in texts_of(docs)]
    training = [w for i, w in texts if zlib.crc32(str(i).encode()) % 5 != 1]
    count = Counter(x for w in training for x in w)
    total = sum(count.values()) + len(training)
    whole = math.log10(total + 0.5 * (len(count) + 2))
    found = {r.doc_id: r for r in score_texts(docs).collect()}
    for i, w in texts:
        base = sum(math.log10(count[x] + 0.5) for x in w) + math.log10(len(training) + 0.5) - (len(w) + 1) * whole
        assert math.isclose(found[i].base_score, base, rel_tol=1e-9)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(w) + 1, sum(count[x] > 0 for x in w) + 1, total)
        assert found[i].score < 0
    model, every = LogBilinear(np.full(386, 1 / 386)), np.arange(386)
    for near, far in ((3, 9), (386, 386), (0, 386)):
        assert np.allclose(np.exp(model.log_probability(every, every * 0 + near, every * 0 + far)).sum(), 1, atol=1e-4)
    assert score_texts(spark.createDataFrame([], SHAPE)).count() == 0


def test_rarer_words_have_a_context_of_their_own(spark):
    # Invented words with one ending: every second one follows "le", the others "ri". 400 more words are twice as frequent.
    draw, texts = random.Random(8), []
    for _ in range(3000):
        picked = [draw.randrange(800) for _ in range(20)]
        texts.append(" ".join(f"{'ri' if i % 2 else 'le'} {i}ing f{draw.randrange(400)}x" for i in picked))
    fits, not_fits = " ".join(f"le {i}ing" for i in range(500, 700, 2)), " ".join(f"le {i}ing" for i in range(501, 701, 2))
    held = [i for i in range(4000, 5000) if zlib.crc32(str(i).encode()) % 5 == 1][:2]
    rows = [(i, t, None, None, 1) for i, t in [*enumerate(texts), *zip(held, (fits, not_fits), strict=True)]]
    found = {r.doc_id: r.score for r in score_texts(spark.createDataFrame(rows, SHAPE).coalesce(1)).collect()}
    assert found[held[0]] > found[held[1]] + 20


def test_network_gradients_equal_differences():
    draw, network = np.random.default_rng(0), Network()
    network.p = {k: v.astype(float) + 0.1 for k, v in network.p.items()}
    x, y = draw.normal(size=(7, 5, 2)), np.array([0, 1, 1, 0, 1])
    found = network.gradients(x, y)

    def loss():
        return np.mean(np.log1p(np.exp(-network.forward(x)[0] * (2 * y - 1))))

    for name, part in network.p.items():
        at = tuple(draw.integers(0, n) for n in part.shape)
        part[at] += 1e-4
        up = loss()
        part[at] -= 2e-4
        assert abs((up - loss()) / 2e-4 - found[name][at]) < 1e-6
        part[at] += 1e-4


def test_toxic_words_are_found_anywhere_in_new_texts(spark):
    # Invented words stand for insults.
    draw = random.Random(2)

    def text(n, toxic):
        words = ["w" + str(draw.randrange(400)) for _ in range(n)]
        for at in draw.sample(range(n), 3) if toxic else ():
            words[at] = draw.choice(["grumbolt", "snarfle"]) + draw.choice(["", "er", "s"])
        return " ".join(words)

    labels = np.array([i % 4 == 0 for i in range(600)]).astype(int)
    model = ToxicityModel([text(60, y) for y in labels], labels)
    fresh = [(i, text(500, i % 2), None, None, 1) for i in range(40)] + [(40, None, None, None, 1), (41, "", None, None, 1)]
    scores = {r.doc_id: r.score for r in toxicity_scores(spark.createDataFrame(fresh, SHAPE), model).collect()}
    assert np.mean([(scores[i] >= 0.5) == i % 2 for i in range(40)]) >= 0.95
    assert scores[40] < 0.5 and scores[41] < 0.5


# Invented addresses and numbers.
PRIVATE = ["a@b.c_d@e.f x@y", "é🙂 a@b.co, 1.2.3.4.5.6.7.8 256.1.1.1 001.02.3.0255", "4111 1111 1111 1111 5", "4111-1111-1111-1111",
           "+1 (017) 555-7713--", "+1((((((", "1" * 30000, "x" * 30000 + "@a.b", "", None]


def test_usual_forms_equal_plain_patterns(spark):
    forms = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+){3}", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return [True, kind == 1 and max(map(int, value.split("."))) <= 255, 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
                10 <= len(digits) <= 15][kind]

    def expected(text):
        spans = sorted((m.start(), k, m.end()) for k, form in enumerate(forms) for m in re.finditer(form, text) if valid(k, m[0]))
        return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)

    docs = spark.createDataFrame([(i, t, None, None, 1) for i, t in enumerate(PRIVATE)], SHAPE)
    found = {r[0]: r[1] for r in personal_data(docs).select("doc_id", span_text("base")).collect()}
    assert found == {i: expected(t or "") for i, t in enumerate(PRIVATE)}


def test_trusted_words_lead_to_unusual_forms(spark):
    texts = [f"write mailto: user{i}@mail.example now" for i in range(6)] + ["write mailto: user9(at)mail9 now", "the 17 cats"]
    docs = spark.createDataFrame([(i, t, None, None, 1) for i, t in enumerate(texts)], SHAPE)
    found = {r[0]: r[1] for r in personal_data(docs).select("doc_id", span_text("found")).collect()}
    assert found[6] == "email:14:28" and found[7] == ""


def discovered(spark, texts):
    docs = spark.createDataFrame([(i, t, None, None, 1) for i, t in enumerate(texts)], SHAPE)
    found = {r[0]: r[1] for r in personal_data(docs).select("doc_id", span_text("found")).collect()}
    return [[(s.split(":")[0], t[int(s.split(":")[1]) : int(s.split(":")[2])]) for s in found[i].split(",") if s] for i, t in enumerate(texts)]


# All numbers and addresses in the tests below are made up.
def test_found_strings_bring_contexts_of_their_own(spark):
    usual = [f"a{i} dial +1 201 555 01{i:02d} b{i}" for i in range(10, 30)]
    unusual = [f"c{i} dial 77x{i} d{i}" for i in range(6)]
    further = [f"e{i} my number is 77x{i} f{i}" for i in range(6)] + ["g my number is 88x5 h"]
    plain = [f"there is {w} k{i}" for i, w in enumerate(["rain", "snow", "time", "17", "hope"] * 8)]
    found = discovered(spark, usual + unusual + further + plain)
    assert found[20:26] == [[("phone", f"77x{i}")] for i in range(6)]
    assert found[32] == [("phone", "88x5")]
    assert not any(found[33:])


def test_groups_of_digits_are_one_string(spark):
    usual = [f"a{i} call +1 201 555 01{i:02d} b{i}" for i in range(10, 20)]
    found = discovered(spark, [*usual, "x call 020 7946 0958 y", "x call 020-7946 0958.", "x call 020  7946 y", "the 3 4th"])
    assert found[10:] == [[("phone", "020 7946 0958")], [("phone", "020-7946 0958")], [("phone", "020")], []]


def test_patterns_do_not_confirm_themselves(spark):
    usual = [f"a{i} code +1 201 555 01{i:02d} b{i}" for i in range(10, 20)]
    found = discovered(spark, usual + [f"c{i} code {i + 100} d{i}" for i in range(40)])
    assert all(len(spans) == 1 for spans in found[:10]) and not any(found[10:])


def test_top_k_equals_sorting_all_scores(spark):
    draw = random.Random(6)
    rows = [(i, [draw.choice([-1.0, 0.25, 0.5]) for _ in range(5)]) for i in range(150)]
    rows += [(200, None), (201, [1.0, None, 0.0, 0.0, 0.0]), (202, [float("nan")] * 5), (203, [float("inf")] * 5)]
    vectors = scaled_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    table = {r.id: r.vector for r in vectors.collect()}
    assert len(table) == 150
    found = top_k(vectors, vectors.where("id % 20 = 0"), k=7).collect()
    for query in range(0, 150, 20):
        scores = sorted((-sum(a * b for a, b in zip(table[query], v, strict=True)), i) for i, v in table.items() if i != query)
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == query] == scores[:7]
    assert top_k(vectors.limit(3), vectors.limit(1), k=7).count() == 2
    assert top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def sent_to_workers(df):
    """Bytes that the Python workers got while ``df`` was collected."""
    node, total = df._jdf.queryExecution().executedPlan(), 0
    while True:
        if node.metrics().contains("pythonDataSent"):
            total += node.metrics().apply("pythonDataSent").value()
        if node.children().isEmpty():
            return total
        node = node.children().apply(0)


def test_only_the_text_is_sent_to_be_scored(spark):
    docs = spark.range(20).select("id", F.lit("some words").alias("text"), F.repeat(F.lit("x"), 100_000).alias("page"))
    found = toxicity_scores(docs, ToxicityModel(["some words", "grumbolt"], np.array([0, 1])))
    assert all(len(r.page) == 100_000 and 0 <= r.score <= 1 for r in found.collect())
    assert 0 < sent_to_workers(found) < 100_000
