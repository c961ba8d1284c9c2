"""Shared training utilities: holdout split, deterministic partitioning and linear regression."""

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, greatest, least, lit, zeroifnull

SEED = 7

_HOLDOUT_MODULUS = 5
_ROWS_PER_TASK = 500_000
_MIN_TASKS = 4


@dataclass(frozen=True)
class Predictions:
    """Predicted rows, with model and naive baseline scores computed on the labelled ones."""

    rows: DataFrame
    metric: str
    score: float | None
    baseline: float | None

    @classmethod
    def assess(
        cls,
        df: DataFrame,
        prediction_col: str,
        metric: str,
        scorer: Callable[[Column], Column],
    ) -> "Predictions":
        """Evaluate ``prediction_col`` and the ``baseline`` column with the ``scorer`` aggregate."""
        score, baseline = df.agg(
            scorer(col(prediction_col)), scorer(col("baseline"))
        ).first()
        return cls(df.drop("baseline"), metric, score, baseline)

    def report(self) -> str:
        """Return a one-line summary of the holdout scores."""
        return f"held-out {self.metric}: {self.score}, against a baseline of {self.baseline}"


def is_training_row(has_label: Column) -> Column:
    """Check whether a row is in the training set. All other rows are used for inference.

    Every fifth activity is held out entirely, so models are evaluated on unseen activities.
    """
    is_holdout = col("activity_id") % _HOLDOUT_MODULUS == 0
    return coalesce(has_label, lit(False)) & ~is_holdout


def split_train_predict(
    df: DataFrame, has_label: Column
) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and inference sets, raising if the training set is empty."""
    is_train = is_training_row(has_label)
    if df.where(is_train).isEmpty():
        raise ValueError("there is no labelled row to learn from")
    return df.where(is_train), df.where(~is_train)


def repartition_deterministically(df: DataFrame, row_count: int) -> DataFrame:
    """Repartition and sort by activity ID so seeded sampling is independent of storage layout."""
    n_partitions = max(math.ceil(row_count / _ROWS_PER_TASK), _MIN_TASKS)
    return df.repartition(n_partitions, "activity_id").sortWithinPartitions(
        "activity_id"
    )


def as_vector(features: Sequence[Column]) -> Column:
    """Assemble non-null numeric columns into an MLlib vector."""
    return array_to_vector(array(*(feature.cast("double") for feature in features)))


def with_presence_indicator(value: Column) -> list[Column]:
    """Encode a nullable feature for a linear model as a zero-filled value and a non-null flag."""
    return [zeroifnull(value), value.isNotNull().cast("double")]


def piecewise_linear_basis(value: Column, knots: Sequence[float]) -> list[Column]:
    """Expand a value into piecewise linear basis features with breakpoints at ``knots``.

    The basis is constant beyond the outer knots, so outliers cannot cause extreme predictions.
    The last feature is a missing-value indicator.
    """
    zero, one = lit(0.0), lit(1.0)
    ramps = [(value - low) / (high - low) for low, high in pairwise(knots)]
    return [
        *(least(greatest(r, zero), one) for r in ramps),
        value.isNull().cast("double"),
    ]


def fit_linear(
    train_df: DataFrame, label: Column, features: Sequence[Column], weight: Column
) -> Column:
    """Fit a weighted ridge regression by normal equations and return its prediction expression."""
    input_df = train_df.select(
        label.alias("label"),
        weight.alias("weight"),
        as_vector(features).alias("features"),
    )
    model = LinearRegression(solver="normal", regParam=0.001, weightCol="weight").fit(
        input_df
    )
    coefficients = model.coefficients.toArray().tolist()
    return sum(map(operator.mul, features, coefficients), lit(model.intercept))
