"""Model jobs: exact steps on built inputs, and a planted signal the forests must find."""

import math
import random
from statistics import mean

from townframe.operators import forest


def test_trees_grow_as_deep_as_the_values_ask_for(spark):
    # Each split takes off the largest value that is left.
    rows = [(f"u{i}", "o", float(i % 30), 4.0 ** (i % 30)) for i in range(900)]
    table = spark.createDataFrame(rows, "unit string, outcome string, x double, value double")
    models = forest.fit_fold_forests(forest.with_folds(table, "unit"), ["x"], ["o"], trees=1)
    assert max(tree.depth for model in models.values() for tree in model.trees) > 20
