"""Autoencoders of several layers, trained by gradients that Spark sums up.

In each step every task works out the gradients of all networks on its own rows; Spark adds them, and the driver
moves the weights by a running mean of the gradients, scaled by their running size. So levels and folds share their
scans, and what reaches the driver has the size of the weights, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartlake.operators.fold_sums import add_up, feature_matrix, small_batches

RATE, MOMENTUM, SIZE_MEMORY = 0.006, 0.9, 0.99


@dataclass
class Autoencoder:
    """Dense layers around a code, with tanh between them; inputs are scaled to [0, 1] by ``low`` and ``high``, and cut off there.

    Missing inputs count as ``mean`` (scaled), which the output starts from."""

    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    sizes: Sequence[int]
    weights: list[np.ndarray] = field(default_factory=list)
    biases: list[np.ndarray] = field(default_factory=list)

    @property
    def code_layer(self) -> int:
        return int(np.argmin(self.sizes)) - 1

    def start(self, seed: int) -> "Autoencoder":
        """Directions at right angles to each other, so that the code first holds a projection of the inputs."""
        rng = np.random.default_rng(seed)
        for a, b in zip(self.sizes, self.sizes[1:]):
            self.weights.append(np.linalg.qr(rng.normal(size=(max(a, b), min(a, b))))[0].reshape(max(a, b), -1) if a >= b else np.linalg.qr(rng.normal(size=(b, a)))[0].T)
            self.biases.append(np.zeros(b))
        self.weights[-1] = self.weights[-1] * 0.1
        self.biases[-1] = self.mean.copy()
        return self

    def scaled(self, x: np.ndarray) -> np.ndarray:
        span = self.high - self.low
        return np.where(np.isfinite(x), np.clip((x - self.low) / np.where(span > 0, span, 1), 0, 1), self.mean)

    def _layers(self, x: np.ndarray) -> list[np.ndarray]:
        """Values of each layer for scaled inputs; the first ones are centred."""
        values = [x - self.mean]
        for i, (w, b) in enumerate(zip(self.weights, self.biases)):
            out = values[-1] @ w + b
            values.append(out if i in (self.code_layer, len(self.weights) - 1) else np.tanh(out))
        return values

    def codes(self, x: np.ndarray) -> np.ndarray:
        """The codes of unscaled rows."""
        return self._layers(self.scaled(x))[self.code_layer + 1]

    def rebuild(self, x: np.ndarray) -> np.ndarray:
        """Scaled rows after the way through the code."""
        return self._layers(self.scaled(x))[-1]

    def gradient(self, x: np.ndarray) -> tuple[np.ndarray, float]:
        """Gradient of the summed squared error of unscaled rows by all weights and biases, and that error."""
        x = self.scaled(x)
        values = self._layers(x)
        back = 2 * (values[-1] - x)
        error, parts = float((back**2).sum() / 4), []
        for i in reversed(range(len(self.weights))):
            parts += [back.sum(axis=0), (values[i].T @ back).ravel()]
            if i:
                back = back @ self.weights[i].T
                if i - 1 != self.code_layer:
                    back = back * (1 - values[i]**2)
        return np.concatenate(parts[::-1]), error

    def flat(self) -> np.ndarray:
        return np.concatenate([part.ravel() for pair in zip(self.weights, self.biases) for part in pair])

    def with_flat(self, values: np.ndarray) -> "Autoencoder":
        weights, biases, at = [], [], 0
        for a, b in zip(self.sizes, self.sizes[1:]):
            weights.append(values[at:at + a * b].reshape(a, b))
            biases.append(values[at + a * b:at + a * b + b])
            at += a * b + b
        return Autoencoder(self.low, self.high, self.mean, self.sizes, weights, biases)


@dataclass
class Fit:
    """One network in training: its folds, and the best weights by the error on the validation fold."""

    network: Autoencoder
    train: Sequence[int]
    validate: int
    best: np.ndarray | None = None
    least: float = np.inf
    waited: int = 0
    history: list[tuple[float, float]] = field(default_factory=list)


def fit_autoencoders(rows: DataFrame, fits: dict[str, Fit], epochs: int = 60, patience: int = 5) -> dict[str, Autoencoder]:
    """Train all networks together on ``rows`` (fold int, features array<double>), one Spark job per epoch.

    A network stops when the error on its validation fold has not fallen for ``patience`` epochs, and keeps its best weights.
    ``history`` of each fit gets the mean squared errors of every epoch on the training and the validation folds."""
    rows = rows.select("fold", "features").cache()
    names = list(fits)
    pace = {name: (np.zeros_like(f.network.flat()), np.zeros_like(f.network.flat())) for name, f in fits.items()}
    active = list(names)
    for epoch in range(epochs):
        now = {names.index(name): (fits[name].network, list(fits[name].train), fits[name].validate) for name in active}

        def step(batches: Iterator[pa.RecordBatch], now=now) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in small_batches(batches):
                folds = batch["fold"].to_numpy()
                for i, (network, train, validate) in now.items():
                    x = feature_matrix(batch["features"], network.sizes[0])
                    own, other = x[np.isin(folds, train)], x[folds == validate]
                    gradient, error = network.gradient(own)
                    missed = float(((network.rebuild(other) - network.scaled(other))**2).sum())
                    values = np.concatenate([gradient, [error, own.size, missed, other.size]])
                    sums[i] = sums[i] + values if i in sums else values
            yield pa.RecordBatch.from_arrays([pa.array([0] * len(sums), pa.int32()), pa.array(list(sums), pa.int32()), pa.array(list(sums.values()), pa.list_(pa.float64()))], ["fold", "i", "v"])

        for r in add_up(rows.mapInArrow(step, "fold int, i int, v array<double>")).toArrow().to_batches():
            for i, values in zip(r["i"].to_pylist(), r["v"]):
                fit, values = fits[names[i]], values.values.to_numpy()
                error, n, missed, n_other = values[-4:]
                loss, other = float(error / max(1, n)), float(missed / max(1, n_other))
                fit.history.append((loss, other))
                if other < fit.least * 0.995:
                    fit.best, fit.least, fit.waited = fit.network.flat(), other, 0
                else:
                    fit.waited += 1
                mean, size = pace[names[i]]
                gradient = values[:-4] / max(1, n / fit.network.sizes[0])
                mean += (1 - MOMENTUM) * (gradient - mean)
                size += (1 - SIZE_MEMORY) * (gradient**2 - size)
                moved = mean / (1 - MOMENTUM**(epoch + 1)) / (np.sqrt(size / (1 - SIZE_MEMORY**(epoch + 1))) + 1e-8)
                fit.network = fit.network.with_flat(fit.network.flat() - RATE * moved)
        active = [name for name in active if fits[name].waited < patience]
        if not active:
            break
    rows.unpersist()
    return {name: f.network if f.best is None else f.network.with_flat(f.best) for name, f in fits.items()}
