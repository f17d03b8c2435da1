"""Manifest proofs and conversation tries against plain Python versions. All rows are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.rows import SHAPE, odd_documents
from townframe.llm.manifest import check_rows, row_digest
from townframe.llm.prefix_trie import prefix_trie


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels(hashes):
    found = [hashes]
    while len(found[-1]) > 1:
        found.append([sha("".join(found[-1][i : i + 8])) for i in range(0, len(found[-1]), 8)])
    return found


def climb(tree, at, digest):
    siblings = ""
    for level in tree[:-1]:
        run, place = level[at // 8 * 8 : at // 8 * 8 + 8], at % 8
        siblings += "".join(run[:place] + run[place + 1 :])
        digest, at = sha("".join([*run[:place], digest, *run[place + 1 :]])), at // 8
    return siblings, digest


def proofs(rows):
    """Of (key, group, digest, claimed): what ``check_rows`` returns."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        trees[name] = levels([r[2] for r in groups[name]])
    top = levels([trees[name][-1][0] for name in names])
    found = []
    for place, name in enumerate(names):
        for at, (key, _, digest, claimed) in enumerate(groups[name]):
            below, folded = climb(trees[name], at, claimed)
            above, folded = climb(top, place, folded)
            found.append((key, digest, trees[name][-1][0], top[-1][0], sha(below + above), folded, folded == top[-1][0]))
    return sorted(found, key=str)


def checked(rows):
    found = check_rows(rows, "doc_id", "source", F.col("digest"), F.col("claimed"))
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    given = [(r.doc_id, r.source, r.digest, r.claimed) for r in rows.collect()]
    return sorted([tuple(r) for r in found.collect()], key=str), proofs(given)


def with_copies(docs):
    digest = row_digest([F.col("doc_id"), F.col("source"), F.col("text")])
    upper = row_digest([F.col("doc_id"), F.col("source"), F.upper("text")])
    return docs.select("doc_id", "source", digest.alias("digest"), F.when(F.col("doc_id") % 2 == 0, upper).otherwise(digest).alias("claimed"))


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([(None, "ab", "é"), ("a", "b", None), ("ab", "", "-")], "x string, y string, z string")
    found = [r[0] for r in rows.select(row_digest([F.col(c) for c in "xyz"])).collect()]
    assert found == [sha("-2:ab2:é"), sha("1:a1:b-"), sha("2:ab0:1:-")]


def test_proofs_equal_a_plain_climb(spark):
    odd = odd_documents(spark)
    many = spark.createDataFrame([(i // 2 if i % 97 else None, f"text {i // 2}", f"s{i % 3 * (i % 5)}" if i % 11 else None, None, 1) for i in range(1300)], SHAPE)
    found, wanted = checked(with_copies(odd.unionByName(odd.limit(3)).unionByName(many)))
    assert found == wanted
    assert {r[-1] for r in found} == {True, False}


def test_small_manifests(spark):
    for n in (1, 2, 8, 9):
        same_group = spark.createDataFrame([(i, f"T{i}", "s", None, 1) for i in range(n)], SHAPE)
        own_groups = spark.createDataFrame([(i, f"T{i}", f"s{i}", None, 1) for i in range(n)], SHAPE)
        for docs in (same_group, own_groups):
            found, wanted = checked(with_copies(docs))
            assert found == wanted
    assert checked(with_copies(spark.createDataFrame([], SHAPE)))[0] == []


def trie(turns, conversations):
    """Of {conversation: [(role, text)]}: what ``prefix_trie`` returns."""
    members, ends, kids, leaves, saved = (defaultdict(list) for _ in range(5))
    for name in conversations:
        said = tuple(turns.get(name, []))
        ends[said].append(name)
        for i in range(len(said) + 1):
            members[said[:i]].append(name)
    for node in members:
        if node:
            kids[node[:-1]].append(node)
    found = []
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in kids[node]) or 1
        saved[node] = sum(saved[k] for k in kids[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        found.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(kids[node]),
                      leaves[node], saved[node], sha(",".join(map(str, sorted(ends[node]))))))
    return sorted(found, key=str)


def test_trie_equals_a_plain_walk(spark):
    draw = random.Random(3)
    turns = {}
    for name in range(-5, 300):  # invented chat turns that often repeat an earlier conversation's beginning
        said = list(turns[draw.choice(list(turns))])[: draw.randrange(9)] if turns and draw.random() < 0.8 else []
        turns[name] = said + [(draw.choice(["user", ""]), draw.choice(["yes", "né 🙂", "", "no"])) for _ in range(draw.randrange(3))]
    turns[999] = [("user", "again")] * 150
    turns[5000] = turns[9000] = turns[999][:120]
    rows = [(name, None if i == 0 else i, role or None, text or None, 1) for name, said in turns.items() for i, (role, text) in enumerate(said)]
    rows.append((None, 1, "user", "of no conversation", 1))
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    names = spark.createDataFrame([(name,) for name in [*turns, 7000]], "conv_id long")
    found = prefix_trie(table, names)
    assert found.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted([tuple(r) for r in found.collect()], key=str) == trie(turns, [*turns, 7000])


def test_tries_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie(none, none).count() == 0
    assert [tuple(r) for r in prefix_trie(none, spark.createDataFrame([(4,), (3,)], "conv_id long")).collect()] == [(3, 0, None, 2, 0, 1, 0, sha("3,4"))]


def test_equal_turns_in_another_order_are_other_nodes(spark):
    rows = [(1, 1, "user", "a"), (1, 2, "user", "b"), (2, 1, "user", "b"), (2, 2, "user", "a")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert prefix_trie(table, table).count() == 5
