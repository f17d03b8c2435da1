"""Text and CSV files read by several tasks. The files are made up for the tests."""

import csv
import io
import random
import re

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from townframe.sources.readers import read_csv_lines, read_csv_records, read_lines

SCHEMA = StructType().add("id", LongType()).add("text", StringType()).add("amount", DoubleType())


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 200)
    spark.conf.set("spark.sql.files.openCostInBytes", 0)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_line_numbers_over_many_blocks(spark, tmp_path, small_blocks):
    lines = {f: [f"{f} {i} " + "x" * (i * 7 % 50) for i in range(n)] for f, n in (("a", 300), ("b", 1), ("c", 40))}
    lines["c"][3] = lines["c"][-1] = ""
    for name, content in lines.items():
        (tmp_path / name).write_bytes(("\r\n" if name == "c" else "\n").join(content).encode() + b"\n" * (name == "a"))
    (tmp_path / "empty").write_text("")
    rows = read_lines(spark, str(tmp_path))
    assert rows.rdd.getNumPartitions() > 5
    found = {(r.file_name[-1], r.line_no): r.text for r in rows.collect()}
    assert found == {(f, i + 1): t for f, content in lines.items() for i, t in enumerate(content) if t or (f, i) != ("c", 39)}


def test_quoted_line_breaks_across_blocks(spark, tmp_path, small_blocks):
    draw = random.Random(4)
    parts = ["a", "\n", ",", '"', " ", "NA", "é", "\n\n", "\r", "long " * 12]
    wanted = []
    for file in range(3):
        rows = [(i, "".join(draw.choice(parts) for _ in range(draw.randrange(12))), draw.random()) for i in range(200)]
        rows[5] = (5, "one\n" * 400, 0.5)  # longer than many blocks
        wanted += rows
        out = io.StringIO()
        csv.writer(out, quoting=csv.QUOTE_NONNUMERIC, lineterminator="\r\n" if file else "\n").writerows(rows)
        (tmp_path / f"{file}.csv").write_bytes(b'two 5" lines\nof preamble\nid,text,amount\n' + out.getvalue().encode())
    found = read_csv_lines(spark, str(tmp_path), SCHEMA, skip=2)
    assert sorted((r.id, r.text, r.amount) for r in found.collect()) == sorted(wanted)


def test_nulls_texts_and_missing_fields(spark, tmp_path):
    (tmp_path / "x.csv").write_text('1,NA,NA\n2,"NA",\n3,,1e3\n4,"",""\n5\n\n6,"say ""hi""",0.1,more')
    found = read_csv_lines(spark, str(tmp_path), SCHEMA, header=False).orderBy("id").collect()
    assert [tuple(r)[2:] for r in found] == [(1, None, None), (2, "NA", None), (3, "", 1000.0), (4, "", None), (5, None, None), (6, 'say "hi"', 0.1)]


def test_only_records_across_blocks_are_shuffled(spark, tmp_path, capsys):
    (tmp_path / "x.csv").write_text("".join(f'{i},"a\n{i}",1\n' for i in range(50)))
    records = read_csv_records(spark, str(tmp_path))
    assert {r.line_no: r.record for r in records.collect()} == {2 * i + 1: f'{i},"a\n{i}",1' for i in range(50)}
    records.explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "SortMergeJoin" not in plan
    assert not re.search(r"block#\d+L?\], \[line_no", plan)  # no window over the lines of a block
