"""Landing of JSON pages. The pages are made up for the tests."""

import json

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from townframe.sources.portal import land_data_sets, read_pages
from townframe.sources.publish import read_published

SCHEMA = StructType().add("id", LongType()).add("zip", StringType()).add("note", StringType()).add("amount", DoubleType()).add("page", StringType())


def pages(folder, *contents):
    folder.mkdir(parents=True)
    for i, records in enumerate(contents):
        (folder / f"page={i}").mkdir()
        (folder / f"page={i}" / "part.json").write_text(json.dumps(records, indent=i or None))


def test_absent_fields_types_and_text_survive(spark, tmp_path):
    pages(tmp_path / "set", [{"id": 9007199254740993, "zip": "00501", "note": "a\n \"b\", c "}, {"note": "NaN", "amount": 0.1}],
          [], [{"id": 3, "zip": "", "page": "own", "unknown": [1]}, {"id": 3, "zip": "", "page": "own"}])
    found = sorted([tuple(r) for r in read_pages(spark, str(tmp_path / "set"), SCHEMA).collect()], key=str)
    assert found == [(3, "", None, None, "own")] * 2 + [(9007199254740993, "00501", "a\n \"b\", c ", None, None), (None, None, "NaN", 0.1, None)]


def test_a_new_landing_replaces_the_table(spark, tmp_path):
    pages(tmp_path / "old" / "set", [{"id": 1}, {"id": 2}])
    pages(tmp_path / "new" / "set", [{"id": 2, "zip": "1"}])
    pages(tmp_path / "empty" / "set", [])
    for name, wanted in (("old", ("set", 2, 5, 2)), ("new", ("set", 1, 5, 2)), ("new", ("set", 1, 5, 2)), ("empty", ("set", 0, 5, 0))):
        report = land_data_sets(spark, str(tmp_path / name), {"set": SCHEMA}, str(tmp_path / "raw")).collect()
        assert [tuple(r) for r in report] == [wanted]
        assert read_published(spark, str(tmp_path / "raw"), "set").count() == wanted[1]


def test_broken_pages_stop_the_landing(spark, tmp_path):
    pages(tmp_path / "set", [{"id": 1}], [{"id": "one"}])
    with pytest.raises(Exception, match="MALFORMED"):
        read_pages(spark, str(tmp_path / "set"), SCHEMA).collect()
