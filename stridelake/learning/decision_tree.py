"""A decision tree classifier trained with grouped aggregations, for any number of classes.

The purity of each side of a split is its sum of squared class counts divided by its row count. The
sum decomposes by class: as the threshold moves past a bin, each class in that bin contributes a
delta independent of the other classes. The class is therefore only needed as a grouping key. No
task holds a vector of class counts, and only one row per node is collected to the driver.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    least,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from stridelake.scratch import ScratchDirectory

# Relative purity gain that a split must exceed, so rounding error alone cannot trigger one.
_MIN_GAIN = 1e-9


class Split(NamedTuple):
    """A split rule: rows whose ``feature`` bin exceeds ``threshold`` go to the right child."""

    feature: int
    threshold: int


class Leaf(NamedTuple):
    """A leaf's most frequent ``label``, its count (``votes``) and the total rows (``size``)."""

    label: str
    votes: int
    size: int


@dataclass(frozen=True)
class DecisionTree:
    """A fitted tree. The root is node 1, and node ``n`` has children ``2n`` and ``2n + 1``."""

    splits: dict[int, Split]
    leaves: dict[int, Leaf]

    @classmethod
    def fit(cls, train_df: DataFrame, depth: int, min_leaf: int) -> Self:
        """Fit a tree level by level to predict ``label`` from ``bins``, an array of small integers.

        All rows are used, without sampling. Ties resolve to the first feature, the lowest threshold
        and the first label, so the tree is independent of row order and partitioning.
        """
        splits: dict[int, Split] = {}
        with ScratchDirectory(train_df.sparkSession, "tree") as scratch:
            counts_df = scratch.materialize(train_df.groupBy("bins", "label").count())
            for level in range(depth):
                if not (
                    new_splits := _find_best_splits(
                        _assign_nodes(counts_df, splits), 1 << level, min_leaf
                    )
                ):
                    break
                splits |= new_splits
            return cls(splits, _build_leaves(_assign_nodes(counts_df, splits)))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and smoothed ``confidence`` columns based on each row's ``bins``."""
        labels = {node: leaf.label for node, leaf in self.leaves.items()}
        confidences = {
            node: (leaf.votes + 1) / (leaf.size + 2)
            for node, leaf in self.leaves.items()
        }
        classes = sorted(set(labels.values()))
        class_idx = _lookup_by_node(
            {node: classes.index(label) for node, label in labels.items()}
        )
        output_cols = {
            "prediction": get(lit(classes), class_idx),
            "confidence": _lookup_by_node(confidences).cast("double"),
        }
        return _assign_nodes(df, self.splits).withColumns(output_cols).drop("node")


def _lookup_by_node(node_values: dict[int, float]) -> Column:
    """Look up the value for a row's ``node`` in a constant-folded array; null if missing."""
    literals = (
        str(node_values.get(node, "NULL")) for node in range(max(node_values) + 1)
    )
    return get(expr(f"array({', '.join(literals)})"), col("node"))


def _assign_nodes(df: DataFrame, splits: dict[int, Split]) -> DataFrame:
    """Route each row through the splits and add its leaf ID as ``node``."""
    df = df.withColumn("node", lit(1))
    if splits:
        feature, threshold = (
            _lookup_by_node(dict(zip(splits, values)))
            for values in zip(*splits.values())
        )
        child = 2 * col("node") + (get("bins", feature) > threshold).cast("int")
        for _ in range(max(splits).bit_length()):
            df = df.withColumn("node", coalesce(child, "node"))
    return df


def _find_best_splits(
    counts_df: DataFrame, first_node: int, min_leaf: int
) -> dict[int, Split]:
    """Return the split with the highest purity gain, if any, for each node >= ``first_node``."""
    # Avoid a filter: predicate pushdown would copy the entire routing expression into the scan.
    active_bins = when(col("node") >= first_node, col("bins"))
    histogram_df = (
        counts_df.select(
            "node", "label", "count", posexplode(active_bins).alias("feature", "bin")
        )
        .groupBy("node", "feature", "label", "bin")
        .agg(F.sum("count").cast("double").alias("rows"))
    )
    n_rows, (left, right) = col("rows"), _left_right_sums(
        "rows", ["node", "feature", "label"]
    )
    deltas = {
        "gained": n_rows * (2 * left - n_rows),
        "lost": n_rows * (2 * right + n_rows),
    }
    candidates_df = (
        histogram_df.withColumns(deltas)
        .groupBy("node", "feature", "bin")
        .agg(*(F.sum(name).alias(name) for name in ("rows", *deltas)))
    )
    (n_left, n_right), (left_squares, _), (removed_squares, right_squares) = (
        _left_right_sums(name, ["node", "feature"]) for name in ("rows", *deltas)
    )
    purity = left_squares / n_left + try_divide(right_squares, n_right)
    parent_purity = (removed_squares + right_squares) / (n_left + n_right)
    is_valid = (least(n_left, n_right) >= min_leaf) & (
        purity > parent_purity * (1 + _MIN_GAIN)
    )
    best_splits_df = (
        candidates_df.withColumn("cost", when(is_valid, -purity))
        .dropna(subset="cost")
        .groupBy("node")
        .agg(F.min(struct("cost", "feature", "bin")))
    )
    return {
        node: Split(split.feature, split.bin)
        for node, split in best_splits_df.collect()
    }


def _left_right_sums(col_name: str, keys: Sequence[str]) -> tuple[Column, Column]:
    """Return a column's cumulative sum through the current bin and its sum over higher bins."""
    window = Window.partitionBy(*keys)
    left_sum = F.sum(col_name).over(window.orderBy("bin"))
    return left_sum, F.sum(col_name).over(window) - left_sum


def _build_leaves(counts_df: DataFrame) -> dict[int, Leaf]:
    votes_df = counts_df.groupBy("node", "label").agg(F.sum("count").alias("votes"))
    top_class = F.min(struct(-col("votes"), "label", "votes"))
    leaves_df = votes_df.groupBy("node").agg(top_class, F.sum("votes"))
    return {
        node: Leaf(top.label, top.votes, size)
        for node, top, size in leaves_df.collect()
    }
