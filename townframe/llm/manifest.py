"""Merkle manifest of a table: one digest for everything, and proofs for single rows.

Each row is a leaf. The leaves of a group (a language, say) are hashed together in runs
of eight, run digests again in runs of eight, up to the group's subroot; the subroots
are hashed in the same way up to the root. Every inner node is stored as a row that holds
its children's digests and points to its parent. A recursive query then climbs from each
leaf to the root and recomputes the root from the digest that a copy of the row gives:
it equals the stored root only if the copy is unchanged.

The leaves of a run share everything above it, so they climb side by side in one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townframe.llm.common import written
from townframe.operators.joins import with_position

#: So many consecutive nodes are hashed into one.
RUN = 8
#: Number of the tree over the subroots; the trees of the groups count from 0.
_TOP = -1
_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
_UP = ["up_tree", "up_level", "up_number", "place"]


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 (hex) of a row: each value as its length in bytes, a colon and its text; null is ``-``."""
    def field(c: Column) -> Column:
        text = c.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[field(c) for c in columns]), 256)


def _hash(digests: Column) -> Column:
    """Digest of digests that are laid end to end; they are hashed as hex text."""
    return F.unhex(F.sha2(F.lower(F.hex(digests)), 256))


def _joined(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda all_, one: F.concat(all_, one))


def _with_parent(nodes: DataFrame, groups: int) -> DataFrame:
    """Adds the parent's key and the node's place among its children; the root has none."""
    inside, joins_top = F.col("size") > 1, (F.col("tree") != _TOP) & F.lit(groups > 1)
    number = F.when(inside, F.col("number")).when(joins_top, F.col("tree"))
    return nodes.withColumns({
        "up_tree": F.when(inside, F.col("tree")).when(joins_top, F.lit(_TOP)).cast("long"),
        "up_level": F.when(inside, F.col("level") + 1).when(joins_top, 1).cast("int"),
        "up_number": F.floor(number / RUN).cast("long"),
        "place": (number % RUN).cast("int"),
    })


def _levels(nodes: DataFrame, groups: int) -> list[DataFrame]:
    """The inner nodes above ``nodes`` (tree, level, number, size, digest), level by level.

    ``size`` is the number of nodes that the tree has on that level.
    """
    found = []
    while not nodes.where("size > 1").isEmpty():
        runs = nodes.where("size > 1").groupBy("tree", "level", F.floor(F.col("number") / RUN).alias("run"), "size").agg(
            F.array_sort(F.collect_list(F.struct("number", "digest"))).alias("children"))
        above = runs.select("tree", (F.col("level") + 1).alias("level"), F.col("run").alias("number"),
                            F.ceil(F.col("size") / RUN).alias("size"), _joined(F.col("children.digest")).alias("children"))
        nodes = written(_with_parent(above.withColumn("digest", _hash(F.col("children"))), groups), "nodes")
        found.append(nodes)
    return found


# From the run of each leaf to the root. The children's digests to the left and right of
# the node just left are its siblings.
CLIMB_SQL = """
WITH RECURSIVE climb AS (
  SELECT tree, number, up_tree, up_level, up_number, place, folded, CAST('' AS BINARY) AS siblings FROM {runs}
  UNION ALL
  SELECT c.tree, c.number, n.up_tree, n.up_level, n.up_number, n.place,
         transform(c.folded, f -> unhex(sha2(lower(hex(concat(
           substring(n.children, 1, 32 * c.place), f, substring(n.children, 32 * c.place + 33)))), 256))),
         concat(c.siblings, substring(n.children, 1, 32 * c.place), substring(n.children, 32 * c.place + 33))
  FROM climb c JOIN {nodes} n ON c.up_tree = n.tree AND c.up_level = n.level AND c.up_number = n.number
)
SELECT tree, number, folded, siblings FROM climb WHERE up_tree IS NULL
"""


def _climb(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The runs at the root, with what their leaves fold to and all siblings on the way."""
    spark = runs.sparkSession
    limit = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, -1)
    try:  # the limit holds while the query runs, so it runs here
        return written(spark.sql(CLIMB_SQL, runs=runs, nodes=nodes), "climbed")
    finally:
        spark.conf.set(_ROW_LIMIT, limit)


def check_rows(rows: DataFrame, key: str, group: str, digest: Column, claimed: Column) -> DataFrame:
    """Proves for each row whether ``claimed``, the digest of a copy of it, belongs to the manifest.

    ``digest`` and ``claimed`` are hex digests of the row and of its copy. Returns per row:
    ``key``, leaf, subroot, root, proof_sha256 (hash of all siblings from the leaf to the
    root), folded_root (the root recomputed from the claimed digest) and verified.

    Leaves of a group are ordered by ``key``, nulls first, and where keys repeat by their
    digest; equal rows are leaves of their own. Groups are ordered by their value, null
    first, and null is a group. A lone leaf is its group's subroot, a lone subroot the
    root. An empty table gives an empty result. Other columns are not read.
    """
    leaves = rows.select(F.col(key).alias("key"), F.col(group).alias("grp"), F.unhex(digest).alias("leaf"), F.unhex(claimed).alias("claimed"))
    leaves = with_position(leaves, ["grp", "key", "leaf"], "at")
    trees = leaves.groupBy("grp").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("leaves"))
    trees = with_position(trees, ["grp"], "tree")
    groups = trees.count()

    placed = leaves.join(trees.withColumnRenamed("grp", "of"), F.col("grp").eqNullSafe(F.col("of"))).withColumn("number", F.col("at") - F.col("first"))
    runs = placed.groupBy("tree", F.floor(F.col("number") / RUN).alias("run"), "leaves").agg(
        F.array_sort(F.collect_list(F.struct("number", "key", "leaf", "claimed"))).alias("members"))
    runs = runs.select("tree", F.lit(1).alias("level"), F.col("run").alias("number"), F.ceil(F.col("leaves") / RUN).alias("size"),
                       (F.col("leaves") == 1).alias("lone"), "members", _joined(F.col("members.leaf")).alias("children"))
    runs = runs.withColumn("digest", F.when(F.col("lone"), F.col("children")).otherwise(_hash(F.col("children"))))
    runs = written(_with_parent(runs, groups), "runs")

    inner = _levels(runs.select("tree", "level", "number", "size", "digest"), groups)
    tops = reduce(DataFrame.unionByName, [n.where(f"size = 1 AND tree != {_TOP}").select("tree", "digest") for n in [runs, *inner]])
    top = tops.select(F.lit(_TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("number"),
                      F.lit(groups).cast("long").alias("size"), "digest")
    inner += _levels(top, groups)
    columns = ["tree", "level", "number", "children", "digest", *_UP]
    nodes = reduce(DataFrame.unionByName, [n.select(columns) for n in inner], runs.limit(0).select(columns))
    root = nodes.select("digest", "up_tree").unionByName(runs.select("digest", "up_tree")).where("up_tree IS NULL").select("digest").first()

    def fold(member: Column, place: Column) -> Column:
        own = F.concat(_left(F.col("children"), place), member["claimed"], _right(F.col("children"), place))
        return F.when(F.col("lone"), member["claimed"]).otherwise(_hash(own))

    climbed = _climb(runs.select("tree", "number", *_UP, F.transform("members", fold).alias("folded")), nodes)
    found = runs.select("tree", "number", "members", "children").join(climbed, ["tree", "number"])
    found = found.select("tree", "children", "folded", "siblings", F.posexplode("members").alias("i", "member"))
    proof = F.concat(_left(F.col("children"), F.col("i")), _right(F.col("children"), F.col("i")), F.col("siblings"))
    stored_root = F.lit(bytes(root["digest"]) if root else None).cast("binary")
    folded = F.get("folded", F.col("i"))
    return found.join(tops.withColumnRenamed("digest", "subroot"), "tree").select(
        F.col("member.key").alias(key), _hex(F.col("member.leaf")).alias("leaf"), _hex(F.col("subroot")).alias("subroot"),
        _hex(stored_root).alias("root"), F.sha2(_hex(proof), 256).alias("proof_sha256"),
        _hex(folded).alias("folded_root"), (folded == stored_root).alias("verified"))


def _hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def _left(digests: Column, place: Column) -> Column:
    return F.substring(digests, F.lit(1), place * 32)


def _right(digests: Column, place: Column) -> Column:
    return F.substring(digests, place * 32 + 33, F.lit(32 * RUN))
