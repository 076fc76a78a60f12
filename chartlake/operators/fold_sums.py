"""Ridge regressions over folds from one pass over the data.

The pass sums the products of all pairs of columns per fold. A fit without some fold, on any choice of columns,
needs only the other folds' sums: adding them, filling gaps with the training mean, centring and scaling are all
linear in the columns. So any number of models costs one scan, and what reaches the driver has the size of the
matrix, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Strengths of the penalty to choose from, as shares of a column's variance.
PENALTIES = (0.001, 0.01, 0.03, 0.1, 0.3, 1.0, 3.0, 10.0)


def feature_matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """Rows of an array column as a matrix; null elements are NaN."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


#: Rows that are turned into matrices at a time; so a task's memory does not grow with the batches of large tables.
ROWS_AT_ONCE = 1000


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS_AT_ONCE``."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


SUM_FIELDS = "fold int, i int, v array<double>"


def add_up(parts: DataFrame) -> DataFrame:
    """Sum the arrays ``v`` that share a key (fold, i); each task holds the sums of its own keys only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for fold, i, values in zip(batch["fold"].to_pylist(), batch["i"].to_pylist(), batch["v"]):
                own = values.values.to_numpy()
                sums[fold, i] = sums[fold, i] + own if (fold, i) in sums else own
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in sums], pa.int32()), pa.array([k[1] for k in sums], pa.int32()), pa.array(list(sums.values()), pa.list_(pa.float64()))], ["fold", "i", "v"])

    return parts.repartition("fold", "i").mapInArrow(run, SUM_FIELDS)


@dataclass(frozen=True)
class RidgeModel:
    """Weights for some of the features, with the values that stand in for missing ones."""

    columns: np.ndarray
    fill: np.ndarray
    weights: np.ndarray
    intercept: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        own = x[:, self.columns]
        return np.where(np.isnan(own), self.fill, own) @ self.weights + self.intercept


@dataclass(frozen=True)
class FoldSums:
    """Sums of products of (1, features, whether each is missing, label), per fold."""

    width: int
    centre: np.ndarray
    scale: np.ndarray
    sums: np.ndarray

    def _joined(self, folds: Sequence[int], columns: np.ndarray, fill: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Products of (1, the chosen columns without gaps, label) over ``folds``, and what fills the gaps."""
        total = self.sums[list(folds)].sum(axis=0)
        if fill is None:
            present = total[0, 0] - total[0, 1 + self.width + columns]
            fill = total[0, 1 + columns] / np.maximum(1, present)
        n = len(columns)
        turn = np.zeros((len(total), n + 2))
        turn[0, 0] = turn[-1, -1] = 1
        turn[1 + columns, 1 + np.arange(n)] = 1
        turn[1 + self.width + columns, 1 + np.arange(n)] = fill
        return turn.T @ total @ turn, fill

    def fit(self, folds: Sequence[int], columns: Sequence[int], penalty: float | None = None, held_out: Sequence[int] = (),
            epochs: int = 60, tolerance: float = 1e-6) -> tuple[RidgeModel, list[tuple[float, float | None]]]:
        """Fit on ``folds`` by conjugate gradients; returns the model and each epoch's mean squared error on them and
        on ``held_out``. Without a ``penalty``, the one that does best on each of ``folds`` left out in turn is taken."""
        columns = np.asarray(columns)
        if penalty is None:
            penalty = self._best_penalty(folds, columns)
        products, fill = self._joined(folds, columns)
        n, mean, spread, within, towards = _standardised(products)
        validation = self._joined(held_out, columns, fill)[0] if held_out else None

        def error(weights: np.ndarray, over: np.ndarray) -> float | None:
            own = weights / spread
            full = np.concatenate([[mean[-1] - own @ mean[:-1]], own, [-1]])
            return float(full @ over @ full / over[0, 0]) if over[0, 0] else None

        weights = np.zeros(len(columns))
        rest = towards.copy()
        step, history = rest.copy(), []
        for _ in range(epochs):
            size = rest @ rest
            if size <= tolerance**2 * (towards @ towards):
                break
            along = within @ step + penalty * step
            by = size / (step @ along)
            weights = weights + by * step
            rest = rest - by * along
            step = rest + (rest @ rest) / size * step
            history.append((error(weights, products), None if validation is None else error(weights, validation)))
        own = weights / spread
        intercept = mean[-1] - own @ mean[:-1]
        centre, scale = self.centre[columns], self.scale[columns]
        return RidgeModel(columns, centre + scale * fill, own / scale, float(intercept - own @ (centre / scale))), history

    def _best_penalty(self, folds: Sequence[int], columns: np.ndarray) -> float:
        errors = np.zeros(len(PENALTIES))
        for left_out in folds:
            rest = [f for f in folds if f != left_out]
            if not rest:
                return PENALTIES[-1]
            products, fill = self._joined(rest, columns)
            over, _ = self._joined([left_out], columns, fill)
            _, mean, spread, within, towards = _standardised(products)
            values, vectors = np.linalg.eigh(within)
            for i, penalty in enumerate(PENALTIES):
                own = vectors @ (vectors.T @ towards / (np.maximum(values, 0) + penalty)) / spread
                full = np.concatenate([[mean[-1] - own @ mean[:-1]], own, [-1]])
                errors[i] += full @ over @ full
        return PENALTIES[int(np.argmin(errors))]


def _standardised(products: np.ndarray) -> tuple[float, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows, means, deviations (1 for constant columns), and the correlations within columns and towards the label."""
    n = max(1.0, products[0, 0])
    mean = products[0, 1:] / n
    covariance = products[1:, 1:] / n - np.outer(mean, mean)
    spread = np.sqrt(np.maximum(np.diag(covariance)[:-1], 0))
    constant = spread < 1e-9
    spread = np.where(constant, 1, spread)
    within = covariance[:-1, :-1] / np.outer(spread, spread)
    within[constant], within[:, constant] = 0, 0
    return n, mean, spread, within, np.where(constant, 0, covariance[:-1, -1] / spread)


def sum_folds(rows: DataFrame, width: int, n_folds: int = 5) -> FoldSums:
    """One pass over ``rows`` (fold int, features array<double> of ``width``, label double).

    Null and non-finite features count as missing; rows without a label are left out."""
    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((3, width))
        for batch in small_batches(batches):
            x = feature_matrix(batch["features"], width)
            some = np.isfinite(x)
            x = np.where(some, x, 0)
            total += [some.sum(axis=0), x.sum(axis=0), (x * x).sum(axis=0)]
        yield pa.RecordBatch.from_arrays([pa.array([0] * 3, pa.int32()), pa.array(range(3), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["fold", "i", "v"])

    rows = rows.where(F.col("label").isNotNull()).select("fold", "features", F.col("label").cast("double").alias("label"))
    total = np.zeros((3, width))
    for r in add_up(rows.mapInArrow(moments, SUM_FIELDS)).collect():
        total[r["i"]] = r["v"]
    n = np.maximum(1, total[0])
    centre = total[1] / n
    # Only to keep sums of columns of very different size exact; each fit centres and scales anew.
    scale = np.sqrt(np.maximum(total[2] / n - centre**2, 0))
    scale = np.where(scale > 1e-12 * np.maximum(1, np.abs(centre)), scale, 1)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_folds, 2 * width + 2, 2 * width + 2))
        for batch in small_batches(batches):
            x = (feature_matrix(batch["features"], width) - centre) / scale
            missing = ~np.isfinite(x)
            full = np.column_stack([np.ones(len(x)), np.where(missing, 0, x), missing, batch["label"].to_numpy()])
            fold = batch["fold"].to_numpy()
            for f in np.unique(fold):
                sums[f] += full[fold == f].T @ full[fold == f]
        for f in np.flatnonzero(sums[:, 0, 0]):
            yield pa.RecordBatch.from_arrays([pa.array([f] * len(sums[f]), pa.int32()), pa.array(range(len(sums[f])), pa.int32()), pa.array(list(sums[f]), pa.list_(pa.float64()))], ["fold", "i", "v"])

    sums = np.zeros((n_folds, 2 * width + 2, 2 * width + 2))
    for r in add_up(rows.mapInArrow(products, SUM_FIELDS)).toLocalIterator():
        sums[r["fold"], r["i"]] = r["v"]
    return FoldSums(width, centre, scale, sums)
