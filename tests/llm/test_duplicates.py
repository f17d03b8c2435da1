import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.rows import SHAPE, odd_documents, texts_of
from townframe.llm.exact_dedup import exact_duplicates, split_buckets
from townframe.llm.jaccard_join import similar_documents
from townframe.llm.spans import word_codes
from townframe.llm.substring_dedup import without_repeated_words
from townframe.llm.suffix_dedup import without_repeated_bytes

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def test_buckets_split_until_they_fit():
    depth, buckets = split_buckets({0: 5, 1: 5, 7: 1}, capacity=5, max_depth=3)
    assert (depth, buckets) == (3, [0, 1, 2, 2, 3, 3, 3, 3])
    assert split_buckets({}, capacity=5, max_depth=3) == (0, [0])


def test_exact_duplicates_equal_a_dictionary_of_texts(spark):
    docs = odd_documents(spark)
    groups = defaultdict(list)
    for i, t in texts_of(docs):
        groups[t.encode().translate(LOWER)].append(i)
    expected = {i: (max(g), len(g), i == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r)[1:] for r in exact_duplicates(docs, capacity=2).collect()} == expected


def brute_cut(texts, window, words):
    parts = [(i, t.encode().split() if words else t.encode()) for i, t in texts]
    strings = {(i, p): tuple(s[p : p + window]) for i, s in parts for p in range(len(s) - window + 1)}
    first = {}
    for (i, p), s in strings.items():
        place = (i, 0 if words else p)
        first[s] = min(first.get(s, place), place)
    result = {}
    for i, s in parts:
        gone = [False] * len(s)
        for p in range(len(s) - window + 1):
            if first[strings[i, p]] < (i, 0 if words else p):
                gone[p : p + window] = [True] * window
        kept = [x for x, g in zip(s, gone, strict=True) if not g]
        result[i] = len(s), sum(gone), b" ".join(kept) if words else bytes(kept)
    return result


def test_repeated_words_equal_brute_force(spark):
    docs = odd_documents(spark)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept.encode()) for r in without_repeated_words(docs).collect()}
    expected = brute_cut(texts_of(docs), 50, words=True)
    assert found == expected and sum(r[1] for r in expected.values()) > 3000


def test_repeated_bytes_equal_brute_force(spark):
    docs = odd_documents(spark)
    rows = without_repeated_bytes(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in rows} == brute_cut(texts_of(docs), 100, words=False)
    assert {r.doc_id: r.n_spans for r in rows}[13] == 1


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_equal_all_pairs(spark, width, percent):
    docs = odd_documents(spark)
    sets = {}
    for i, t in texts_of(docs):
        words = t.encode().translate(LOWER).split()
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r[0]: tuple(r)[1:] for r in similar_documents(docs, width=width, percent=percent).collect()}
    assert found == {i: (len(s), root[i]) for i, s in sets.items()}
    assert max(Counter(root.values()).values()) > 5


@pytest.mark.parametrize("operator", [exact_duplicates, without_repeated_words, without_repeated_bytes, similar_documents])
def test_empty_tables_and_null_keys(spark, operator):
    assert operator(spark.createDataFrame([], SHAPE)).count() == 0
    rows = operator(spark.createDataFrame([(None, "a b", None, None, 1), (3, None, None, None, 1), (3, None, None, None, 1)], SHAPE)).collect()
    assert sorted(str(r[0]) for r in rows) == ["3", "3", "None"]


def test_regular_words_do_not_share_a_hash():
    # Words of two letters laid out so that their polynomials agree modulo every power of two.
    word = "a"
    while len(word) < 1024:
        word += word.translate(str.maketrans("ab", "ba"))
    other = word.translate(str.maketrans("ab", "ba"))
    codes, _, _ = word_codes(np.frombuffer(f"{word} {other} {word}".encode(), np.uint8))
    assert codes[0] == codes[2] != codes[1]
