"""L1-regularised logistic regression over any number of features, using a working-set method.

The lasso gives a feature a nonzero weight only if its loss gradient outweighs the penalty, which
holds for few features. Features therefore stay in a DataFrame, one per row. Spark scores them all
against the current residuals and collects those with the highest gain. Coordinate descent then
refits on these and the features with nonzero weights. Repeating this until no feature improves the
objective gives the fit over all features. Only the working set is collected to the driver.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from stridelake.llm.arrays import split_batches, unpack_binary
from stridelake.llm.linear import sigmoid
from stridelake.operators.shape import report_frame
from stridelake.schemas import STRING, struct_of

# The binary ``entries`` column packs one record per training row in which the feature is nonzero.
ENTRY_DTYPE = np.dtype([("row", "<i4"), ("value", "<f4")])

_FIRST_ADMISSIONS, _SWEEPS = 256, 40
# Gains are in units of log likelihood.
_MIN_GAIN = 0.02
# Penalty multiplier for negative weights. Without it, common words pick up small negative weights
# from noise, and benign padding can mask the informative features.
_AGAINST = 4


class LassoModels:
    """Lasso models that share ``labels``, each fitted on the rows selected by its ``trains`` mask.

    ``bias``, ``log_odds`` and each value in ``weights`` have one entry per model. A feature present
    in only one of a model's training rows gets zero weight there, as it would just memorise the row.
    """

    def __init__(self, labels: np.ndarray, trains: np.ndarray, penalty: float = 0.5):
        self._labels = np.nan_to_num(labels)
        self._trains = trains
        self._penalty = penalty
        self._columns: dict[str, np.ndarray] = {}
        self.weights: dict[str, np.ndarray] = {}
        self.bias = np.zeros(len(trains))
        self.log_odds = np.zeros(trains.shape)

    def fit(
        self, features_df: DataFrame, dense_features: Mapping[str, np.ndarray]
    ) -> None:
        """Fit on sparse features (``name``, ``entries``) and dense features with a value per row."""
        for name, values in dense_features.items():
            self._admit(name, np.array(list(enumerate(values)), ENTRY_DTYPE))
        max_new_features = _FIRST_ADMISSIONS
        while True:
            self._descend()
            for name in [
                name for name, weight in self.weights.items() if not weight.any()
            ]:
                if name not in dense_features:
                    del self._columns[name], self.weights[name]
            if not (names := self._most_to_gain(features_df, max_new_features)):
                return
            selected_df = report_frame(
                features_df.sparkSession, zip(names), struct_of(name=STRING)
            )
            entries_by_name = dict(
                features_df.join(selected_df, "name", "left_semi").collect()
            )
            for name in names:
                self._admit(
                    name,
                    np.sort(
                        np.frombuffer(entries_by_name.pop(name), ENTRY_DTYPE),
                        order="row",
                    ),
                )
            max_new_features = max(_FIRST_ADMISSIONS, 2 * len(self.weights))

    def _admit(self, name: str, entries: np.ndarray) -> None:
        self._columns[name], self.weights[name] = entries, np.zeros(len(self._trains))

    def _most_to_gain(self, features_df: DataFrame, limit: int) -> list[str]:
        predicted = sigmoid(self.log_odds)
        trains = self._trains
        row_stats = (
            (predicted - self._labels) * trains,
            predicted * (1 - predicted) * trains,
            trains,
        )
        score_batches = partial(
            _score_inactive_features, *row_stats, self._penalty, frozenset(self.weights)
        )
        gains_df = features_df.mapInArrow(score_batches, "name string, gain float")
        return [
            row.name
            for row in gains_df.orderBy(desc("gain"), "name").limit(limit).collect()
        ]

    def _descend(self) -> None:
        unconverged = []
        for sweep in range(_SWEEPS):
            is_full_sweep = not unconverged or sweep % 10 == 0
            for _ in range(3):
                self._step_bias()
            candidates = self._columns if is_full_sweep else unconverged
            unconverged = [
                name for name in candidates if self._step(name) > _MIN_GAIN / 50
            ]
            if is_full_sweep and sweep and not unconverged:
                return

    def _step_bias(self) -> None:
        # A featureless negative pseudo-observation favours the negative class when labels are lacking.
        predicted = sigmoid(self.log_odds)
        pseudo_prob = sigmoid(self.bias)
        gradient = ((predicted - self._labels) * self._trains).sum(axis=1) + pseudo_prob
        curvature = (predicted * (1 - predicted) * self._trains).sum(axis=1)
        step, _ = _newton_step(
            self.bias, gradient, curvature + pseudo_prob * (1 - pseudo_prob), 0
        )
        self.bias += step
        self.log_odds += step[:, None]

    def _step(self, name: str) -> float:
        rows = self._columns[name]["row"]
        values = self._columns[name]["value"]
        log_odds = self.log_odds.take(rows, axis=1)
        trains = self._trains.take(rows, axis=1)
        predicted = sigmoid(log_odds)
        gradient = (
            ((predicted - self._labels[rows]) * trains)
            @ values
            * (trains.sum(axis=1) > 1)
        )
        curvature = (predicted * (1 - predicted) * trains) @ (values * values)
        step, gain = _newton_step(
            self.weights[name], gradient, curvature, self._penalty
        )
        if step.any():
            self.weights[name] += step
            self.log_odds[:, rows] = log_odds + np.outer(step, values)
        return gain.max()


def _newton_step(
    weight: np.ndarray | float,
    gradient: np.ndarray,
    curvature: np.ndarray,
    penalty: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the proximal Newton step, clipped to [-1, 1], and its estimated gain."""
    curvature = curvature + 1e-3
    target = weight - gradient / curvature
    threshold = penalty / curvature
    soft_thresholded = np.maximum(target - threshold, 0) + np.minimum(
        target + _AGAINST * threshold, 0
    )
    step = np.minimum(np.maximum(soft_thresholded - weight, -1), 1)
    l1_before, l1_after = (
        np.maximum(value, -_AGAINST * value) for value in (weight, weight + step)
    )
    return step, -step * (gradient + curvature * step / 2) - penalty * (
        l1_after - l1_before
    )


def _score_inactive_features(
    residuals: np.ndarray,
    curvatures: np.ndarray,
    trains: np.ndarray,
    penalty: float,
    admitted: frozenset[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield features outside the working set that would improve a model, with their maximum gain."""
    for batch in split_batches(batches, "entries"):
        entries, bounds = unpack_binary(batch["entries"], ENTRY_DTYPE)
        rows, values = entries["row"].astype(np.intp), entries["value"]
        gradient, curvature, support = (
            np.add.reduceat(row_stat.take(rows, axis=1) * factor, bounds[:-1], axis=1)
            for row_stat, factor in (
                (residuals, values),
                (curvatures, values**2),
                (trains, 1),
            )
        )
        gains = _newton_step(0, gradient * (support > 1), curvature, penalty)[1].max(
            axis=0
        )
        candidate_indices = np.flatnonzero(gains > _MIN_GAIN)
        names = batch["name"].take(candidate_indices)
        is_inactive = pa.array(
            [name not in admitted for name in names.to_pylist()], pa.bool_()
        )
        yield pa.record_batch(
            {"name": names, "gain": gains[candidate_indices].astype("f")}
        ).filter(is_inactive)
