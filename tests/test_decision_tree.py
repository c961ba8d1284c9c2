import random
from collections import Counter

from pyspark.sql.functions import array, col, when

from stridelake.learning.decision_tree import DecisionTree
from tests.builders import make_df
from tests.compare import assert_rows, collect_sorted_rows

EXAMPLES_SCHEMA = "bins array<int>, label string"


def purity(rows):
    return sum(
        count**2 for count in Counter(label for _, label in rows).values()
    ) / len(rows)


def reference_predictions(rows, depth, min_leaf):
    """Fit a tree by exhaustive split search and append each row's prediction and confidence."""
    candidate_splits = []
    for feature in range(len(rows[0][0]) if depth else 0):
        for threshold in sorted({bins[feature] for bins, _ in rows}):
            left = [row for row in rows if row[0][feature] <= threshold]
            right = [row for row in rows if row[0][feature] > threshold]
            if min(len(left), len(right)) >= min_leaf:
                candidate_splits.append((purity(left) + purity(right), left, right))
    best_score, *children = max(
        candidate_splits, key=lambda split: split[0], default=[0]
    )
    if best_score > purity(rows) + 1e-6:
        return [
            row
            for child in children
            for row in reference_predictions(child, depth - 1, min_leaf)
        ]
    majority_label, majority_count = Counter(
        sorted(label for _, label in rows)
    ).most_common(1)[0]
    return [
        (*row, majority_label, (majority_count + 1) / (len(rows) + 2)) for row in rows
    ]


def test_distributed_fit_matches_exhaustive_search(spark, many_tasks):
    rng = random.Random(3)
    points = [[rng.randint(-4, 4) for _ in range(3)] for _ in range(400)]
    rows = [
        (
            bins,
            (
                "pure"
                if bins[2] > 2
                else str((bins[0] + bins[1] + rng.randint(0, 2)) // 2)
            ),
        )
        for bins in points
    ]
    examples = make_df(spark, EXAMPLES_SCHEMA, rows).repartition(5)
    tree = DecisionTree.fit(examples, depth=4, min_leaf=6)
    assert min(tree.leaves) < 8 and max(tree.leaves) >= 16
    assert_rows(tree.predict(examples), reference_predictions(rows, 4, 6))


def test_tree_size_is_bounded_with_high_cardinality_labels(spark):
    is_common = col("id") % 3 == 0
    examples = spark.range(150_000).select(
        array((col("id") % 3).cast("int"), (col("id") % 7).cast("int")).alias("bins"),
        when(is_common, "common").otherwise(col("id").cast("string")).alias("label"),
    )
    tree = DecisionTree.fit(examples, depth=2, min_leaf=1)
    assert (
        len(tree.leaves) <= 4
        and sum(leaf.size for leaf in tree.leaves.values()) == 150_000
    )
    predictions = (
        tree.predict(examples.where("label = 'common'")).select("prediction").distinct()
    )
    assert collect_sorted_rows(predictions) == [("common",)]


def test_identical_features_break_label_ties_by_sort_order(spark):
    examples = make_df(spark, EXAMPLES_SCHEMA, [([1], "b"), ([1], "")])
    tree = DecisionTree.fit(examples, depth=3, min_leaf=1)
    assert (
        collect_sorted_rows(tree.predict(examples), "prediction", "confidence")
        == [("", 0.5)] * 2
    )
