"""The corpus pipeline on small tables. All texts are made up for the tests."""

import random

import corpus_pipeline
from tests.llm.rows import odd_documents

COLUMNS = "doc_id long, text string, source string, score string, row int, key string"


def sentences(n, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("aeionrst") for _ in range(draw.randrange(2, 8))) for _ in range(n))


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, s, f"score {i}", 1, "k") for i, t, s in rows], COLUMNS)


def test_one_copy_stays_with_all_its_columns(spark):
    rows = [(1, "Same", "a"), (5, "sAME", "a"), (3, "same", "b"), (4, None, "a"), (2, "", "a"), (7, "alone", "a"), (7, "alone", "a"), (None, "lost", "a")]
    found = corpus_pipeline.without_copies(spark, docs_of(spark, rows), "")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(5, "sAME", "a", "score 5", 1, "k"), (4, None, "a", "score 4", 1, "k"), (7, "alone", "a", "score 7", 1, "k"), (None, "lost", "a", "score None", 1, "k")], key=str)


def test_one_near_copy_stays(spark):
    base = sentences(100, 1)
    rows = [(9, base, "a"), (4, base + " more", "a"), (6, "other " + base, "b"), (1, sentences(100, 2), "a"), (2, "", "a"), (3, None, "a")]
    found = corpus_pipeline.without_near_copies(spark, docs_of(spark, rows), "")
    assert found.columns == COLUMNS.replace(",", "").split()[::2] and {r.doc_id for r in found.collect()} == {1, 2, 3, 4}


def test_toxic_documents_go(spark, tmp_path):
    rows = [(i, sentences(30, i) + (" zzbadzz qqfoulqq" if i % 3 == 0 else ""), "a") for i in range(300)]
    docs = docs_of(spark, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    found = corpus_pipeline.without_toxic(spark, docs, str(tmp_path)).collect()
    kept = {r.doc_id for r in found}
    assert sum(i % 3 == 0 for i in kept) <= 5 and sum(i % 3 != 0 for i in kept) >= 195
    assert all(r.score == f"score {r.doc_id}" for r in found)


def test_copies_are_whole_rows(spark):
    rows = [(i, sentences(5 + i % 30, i), f"s{i % 3}") for i in range(120)]
    docs = docs_of(spark, rows)
    found = corpus_pipeline.mixed(spark, docs, "")
    assert found.columns == docs.columns and {tuple(r) for r in found.collect()} <= {tuple(r) for r in docs.collect()}
    words = lambda rows: sum(len(r.text.split()) for r in rows)
    assert abs(words(found.collect()) - 1.5 * words(docs.collect())) < 120


def test_stages_take_odd_and_empty_tables(spark, tmp_path):
    docs = odd_documents(spark)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 0), (4, 1)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for given in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            given = stage(spark, given, str(tmp_path))
        assert given.columns == ["doc_id", "source", "ids", "exact"] and all(r.exact for r in given.collect())
