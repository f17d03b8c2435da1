"""Forests of MLlib per outcome, for the proximity of rows, and the fit quality of predictions.

A long model table has one row per ``(unit, outcome)`` with the outcome value and feature
columns. For each outcome the rows are split into ``folds`` hashed folds; one forest of
``trees`` trees is fitted on all folds but one, for each held-out fold. MLlib's forests are
fitted on the cluster; the fits of different outcomes and folds are independent and are
submitted concurrently from a small driver thread pool. The fitted models stay in a
driver-side dict keyed by ``(outcome, fold)``. Predictions and importances come from
:mod:`townframe.operators.bagging`, whose trees know which rows they left out.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOLDS = 3
#: The deepest trees that MLlib grows.
MAX_DEPTH = 30
MIN_LEAF = 5
_THREADS = 8


def with_folds(df: DataFrame, unit: str, folds: int = FOLDS, seed: int = 7) -> DataFrame:
    """Fold number 0..folds-1 from a hash of the unit key, so a unit keeps its fold."""
    return df.withColumn("fold", F.pmod(F.xxhash64(F.col(unit), F.lit(seed)), F.lit(folds)).cast("int"))


def assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep").transform(df)


def fit_fold_forests(mm: DataFrame, features: Sequence[str], outcomes: Sequence[str], trees: int = 2000,
                     folds: int = FOLDS, seed: int = 11, max_depth: int = MAX_DEPTH,
                     min_leaf: int = MIN_LEAF, label: str = "value") -> dict:
    """One forest per outcome and held-out fold, fitted concurrently; keyed ``(outcome, fold)``."""
    data = assemble(mm, features).persist()

    def fit(key):
        outcome, fold = key
        train = data.where((F.col("outcome") == outcome) & (F.col("fold") != fold))
        rf = RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=trees,
                                   featureSubsetStrategy="onethird", maxDepth=max_depth,
                                   minInstancesPerNode=min_leaf, seed=seed + fold, subsamplingRate=1.0,
                                   bootstrap=True)
        return key, rf.fit(train)

    keys = [(o, f) for o in outcomes for f in range(folds)]
    with ThreadPoolExecutor(max_workers=_THREADS) as pool:
        models = dict(pool.map(fit, keys))
    data.unpersist()
    return models


def fit_quality(pred: DataFrame) -> DataFrame:
    """Per outcome: n, held-out MSE, share of variance explained, and the line of value on prediction."""
    err = (F.col("value") - F.col("prediction")) ** 2
    return pred.groupBy("outcome").agg(
        F.count("*").alias("n"),
        F.avg(err).alias("mse"),
        F.var_pop("value").alias("_var"),
        F.regr_slope("value", "prediction").alias("slope"),
        F.regr_intercept("value", "prediction").alias("intercept"),
    ).select("outcome", "n", "mse", (1 - F.try_divide(F.col("mse"), F.col("_var"))).alias("rsq"), "slope", "intercept")


def proximity_neighbours(mm: DataFrame, models: dict, unit: str, features: Sequence[str], k: int = 10) -> DataFrame:
    """Top ``k`` most proximate other units per outcome and unit.

    Every unit of an outcome is dropped down all trees of that outcome's fold
    forests (``leafCol`` gives the leaf per tree); units sharing ``(tree,
    leaf)`` are paired by an equi-join, and proximity is shared leaves / trees.
    Work per tree is the sum of squared leaf sizes, which deep trees with small
    leaves keep near linear in the number of units. Units that share no leaf have
    proximity 0 and fill up the ``k`` places in order of their keys.
    """
    data = assemble(mm, features)
    parts = []
    trees = {}
    for (o, f), m in models.items():
        m = m.copy().setLeafCol("_leaves")
        leaves = m.transform(data.where(F.col("outcome") == o)).select(
            unit, "outcome", F.posexplode(vector_to_array("_leaves")).alias("_tree", "_leaf"))
        parts.append(leaves.withColumn("_tree", F.col("_tree") + f * 1_000_000))
        trees[o] = trees.get(o, 0) + m.getNumTrees
    leaves = reduce(DataFrame.unionByName, parts)
    n_trees = F.create_map(*[x for o, n in trees.items() for x in (F.lit(o), F.lit(n))])
    a = leaves.select(F.col(unit).alias("_a"), "outcome", "_tree", "_leaf")
    b = leaves.select(F.col(unit).alias("_b"), "outcome", "_tree", "_leaf")
    pairs = a.join(b, ["outcome", "_tree", "_leaf"]).where(F.col("_a") != F.col("_b"))
    # Of the first k + 1 units by key, enough are left for one that has fewer than k neighbours.
    units = mm.select("outcome", F.col(unit).alias("_a")).distinct()
    first = units.withColumn("_at", F.row_number().over(Window.partitionBy("outcome").orderBy("_a"))).where(F.col("_at") <= k + 1)
    apart = units.join(first.select("outcome", F.col("_a").alias("_b")), "outcome").where(F.col("_a") != F.col("_b"))
    shared = pairs.groupBy("outcome", "_a", "_b").count().unionByName(apart.withColumn("count", F.lit(0).cast("long")))
    prox = shared.groupBy("outcome", "_a", "_b").agg(F.max("count").alias("count")).select(
        "outcome", F.col("_a").alias(unit), F.col("_b").alias("neighbour"),
        (F.col("count") / F.element_at(n_trees, F.col("outcome"))).alias("proximity"))
    w = Window.partitionBy("outcome", unit).orderBy(F.desc("proximity"), "neighbour")
    return prox.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
