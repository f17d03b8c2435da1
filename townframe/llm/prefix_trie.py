"""Trie of conversations that begin alike, with what sharing their beginnings would save.

A node stands for one distinct sequence of first turns. Totals over subtrees come from an
Euler tour: the tour enters every node, visits its children and exits it again. Its arcs
form one long list; once the list is ranked, the total over a subtree is the difference
of two sums, at the node's enter and exit arc. Nothing is walked level by level, so deep
and wide tries take the same few steps.

The smallest conversation below a node names it, and children are visited by that name.
A node and the child with the same name therefore follow each other in the tour: the nodes
of one name are entered in one run, and left in runs that end where other children hang.
The list is ranked run by run, by pointer jumping: each round doubles the reach.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from townframe.llm.common import written
from townframe.operators.joins import with_position

#: Identifiers joined to one text before hashing; longer lists are hashed text by text.
_BLOCK = 4096
_PREFIX = ["a", "b", "c"]
_NODE = ["depth", *_PREFIX]
#: Run of enter arcs; runs of exit arcs carry the depth of their first node.
_ENTER = -1


def _numbered(turns: DataFrame) -> DataFrame:
    """One row per turn: conv_id, depth, size of its text, sums that tell the sequence up to it, last."""
    turns = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).where("conv_id IS NOT NULL")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.withColumns({"depth": F.row_number().over(order), "last": F.lead("conv_id").over(order).isNull()})
    content = F.concat_ws(":", F.col("depth"), F.length("role"), "role", "text")
    rows = rows.withColumn("hash", F.sha2(content, 256))
    # Three sums of 40 bits each: 120 bits tell sequences apart, for up to 8 million turns.
    own = {p: F.conv(F.substring("hash", 1 + 10 * i, 10), 16, 10).cast("long") for i, p in enumerate(_PREFIX)}
    up_to = order.rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumns({f"own_{p}": c for p, c in own.items()}).select(
        "conv_id", "depth", "last", F.length("text").cast("long").alias("size"), *[F.sum(f"own_{p}").over(up_to).alias(p) for p in _PREFIX],
        *[f"own_{p}" for p in _PREFIX])


def _nodes(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per node: its key, conv_id, n_convs, size, and the conv_id of its parent (above)."""
    members = [F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")]
    before = [F.first(F.col(p) - F.col(f"own_{p}")).alias(f"up_{p}") for p in _PREFIX]
    below = rows.groupBy(*_NODE).agg(*members, F.first("size").alias("size"), *before)
    root = conversations.agg(*members).where("n_convs > 0").select(
        F.lit(0).alias("depth"), *[F.lit(0).cast("long").alias(p) for p in _PREFIX], "conv_id", "n_convs", F.lit(0).cast("long").alias("size"),
        *[F.lit(None).cast("long").alias(f"up_{p}") for p in _PREFIX])
    nodes = written(root.unionByName(below), "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), *[F.col(p).alias(f"up_{p}") for p in _PREFIX], F.col("conv_id").alias("above"))
    return written(nodes.join(parents, ["depth", *[f"up_{p}" for p in _PREFIX]], "left").select(*_NODE, "conv_id", "n_convs", "size", "above"), "named")


def _tour(nodes: DataFrame, kids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes with the run of their exit arc, the runs of the tour with what they weigh and the run that follows)."""
    path = Window.partitionBy("conv_id").orderBy("depth")
    rest = path.rowsBetween(0, Window.unboundedFollowing)
    nodes = nodes.join(kids, ["conv_id", "depth"], "left").withColumns({
        "bottom": F.lead("depth").over(path).isNull(), "own": (F.col("n_convs") - 1) * F.col("size")})
    nodes = nodes.withColumns({
        "exit_run": F.min(F.when(F.col("bottom") | F.col("hanging").isNotNull(), F.col("depth"))).over(rest),
        "before": F.coalesce(F.sum("own").over(path.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))})
    nodes = written(nodes, "path")

    # Children under other names than their parent's, next to each other if they share it.
    hung = nodes.where("conv_id != above").select("above", (F.col("depth") - 1).alias("at"), "conv_id")
    hung = with_position(hung, ["above", "at", "conv_id"], "place")
    following = hung.select("above", "at", (F.col("place") - 1).alias("place"), F.col("conv_id").alias("sibling"))
    hung = hung.join(following, ["above", "at", "place"], "left")
    after = hung.select("conv_id", F.coalesce("sibling", "above").alias("then"), F.when(F.col("sibling").isNull(), F.col("at")).otherwise(_ENTER).alias("then_run"))

    enter = nodes.groupBy("conv_id").agg(F.sum("own").alias("saved"), F.max_by(F.struct("hanging", "depth"), "depth").alias("end"))
    ends_hanging = F.col("end.hanging").isNotNull()
    enter = enter.select("conv_id", F.lit(_ENTER).alias("run"), F.when(ends_hanging, F.col("end.hanging")).otherwise(F.col("conv_id")).alias("to"),
                         F.when(ends_hanging, _ENTER).otherwise(F.col("end.depth")).alias("to_run"),
                         F.when(ends_hanging, 0).otherwise(1).cast("long").alias("leaves"), "saved")
    # An exit run ends below the next node that has other children; they come next.
    starts = nodes.where("exit_run = depth").withColumn("next_hanging", F.lag("hanging").over(path))
    leave = starts.join(after, "conv_id", "left").select(
        "conv_id", F.col("depth").alias("run"), F.coalesce("next_hanging", "then").alias("to"),
        F.when(F.col("next_hanging").isNotNull(), _ENTER).otherwise(F.col("then_run")).alias("to_run"),
        F.lit(0).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    return nodes, enter.unionByName(leave)


def ranked(runs: DataFrame) -> DataFrame:
    """(conv_id, run, leaves, saved): sums of the weights from each run to the end of the list.

    In every round a run takes over the sum and the successor of its successor.
    """
    runs = written(runs, "tour")
    while not runs.where("to IS NOT NULL").isEmpty():
        ahead = runs.select(F.col("conv_id").alias("to"), F.col("run").alias("to_run"), F.col("to").alias("next"), F.col("to_run").alias("next_run"),
                            F.col("leaves").alias("more_leaves"), F.col("saved").alias("more_saved"))
        moved = runs.where("to IS NOT NULL").join(ahead, ["to", "to_run"]).select(
            "conv_id", "run", F.col("next").alias("to"), F.col("next_run").alias("to_run"),
            (F.col("leaves") + F.col("more_leaves")).alias("leaves"), (F.col("saved") + F.col("more_saved")).alias("saved"))
        runs = written(runs.where("to IS NULL").unionByName(moved), "tour")
    return runs.drop("to", "to_run")


def _end_digests(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per node at which conversations end: SHA-256 of their identifiers, ascending and joined by commas.

    However many end at one node, a task holds one block of them at a time.
    """
    ends = rows.where("last").select(*_NODE, "conv_id")
    silent = conversations.join(ends.select("conv_id"), "conv_id", "left_anti")
    ends = ends.unionByName(silent.select(F.lit(0).alias("depth"), *[F.lit(0).cast("long").alias(p) for p in _PREFIX], "conv_id"))
    blocks = ends.groupBy(*_NODE, F.floor(F.col("conv_id") / _BLOCK).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if key == node:
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = key, hashlib.sha256(ids.encode())
            yield _batch(done)
        if node:
            yield _batch([(*node, state.hexdigest())])

    ordered = blocks.repartition(*_NODE).sortWithinPartitions(*_NODE, "block").select(*_NODE, "ids")
    return ordered.mapInArrow(digest, "depth int, a long, b long, c long, ends_sha256 string")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=[*_NODE, "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The trie of ``turns`` (conv_id, turn, role, text) as one row per node.

    ``conversations`` (conv_id) names the conversations; those without turns belong to the
    root alone. Turns are ordered by ``turn``, nulls first, and where it repeats by role and
    text. Null roles and texts are empty; rows without conv_id are left out. Repeated rows
    are turns of their own. Without conversations there is no node.

    Returns conv_id (smallest member), depth, parent_conv_id, n_convs (members), n_children,
    n_leaves (childless nodes in the subtree), saved_tokens (characters of the subtree's last
    texts that members after the first repeat) and ends_sha256 (members that end here).
    """
    rows = written(_numbered(turns), "turns")
    conversations = conversations.select("conv_id").unionByName(rows.select("conv_id")).where("conv_id IS NOT NULL").distinct()
    nodes = _nodes(rows, conversations)
    other: Column = F.when(F.col("conv_id") != F.col("above"), F.col("conv_id"))
    kids = nodes.where("above IS NOT NULL").groupBy("above", (F.col("depth") - 1).alias("at")).agg(
        F.count(F.lit(1)).alias("n_children"), F.min(other).alias("hanging")).toDF("conv_id", "depth", "n_children", "hanging")
    nodes, runs = _tour(nodes, kids)
    sums = ranked(runs)
    enter = sums.where(f"run = {_ENTER}").select("conv_id", F.col("leaves").alias("leaves_from"), F.col("saved").alias("saved_from"))
    leave = sums.where(f"run != {_ENTER}").select("conv_id", F.col("run").alias("exit_run"), "leaves", "saved")
    found = nodes.join(enter, "conv_id").join(leave, ["conv_id", "exit_run"]).join(_end_digests(rows, conversations), _NODE, "left")
    return found.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.col("above").alias("parent_conv_id"), "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"), (F.col("leaves_from") - F.col("leaves")).alias("n_leaves"),
        (F.col("saved_from") - F.col("before") - F.col("saved")).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
