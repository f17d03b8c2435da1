"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string
import uuid
import weakref

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townframe.session import checkpoint_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


# The folder of each table that this process wrote and still holds.
_FOLDERS: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table in the shared checkpoint folder and read again.

    Cuts the lineage: work done so far survives lost executors and is not repeated.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Removes tables that :func:`written` made, once everything that reads them is written itself."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case; other letters stay. Null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # Most texts have only ASCII, where ``lower`` does the same in a fraction of the time.
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def same(left: DataFrame, right: DataFrame, *names: str) -> Column:
    """Join condition: the named columns are equal, nulls included."""
    condition = F.lit(True)
    for name in names:
        condition = condition & left[name].eqNullSafe(right[name])
    return condition
