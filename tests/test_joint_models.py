"""Regressions from per-fold sums, layered autoencoders, and the jobs that predict later popularity with them."""

import numpy as np
import pyarrow as pa
from chartlake.operators.fold_sums import feature_matrix, small_batches, sum_folds
from chartlake.operators.networks import Autoencoder, Fit, fit_autoencoders


def table(spark, x, y, fold):
    rows = [(int(f), [None if np.isnan(v) else float(v) for v in row], float(label)) for f, row, label in zip(fold, x, y)]
    return spark.createDataFrame(rows, "fold int, features array<double>, label double").repartition(3)


def test_fits_from_sums_equal_fits_from_rows(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(200, 6)) * [1, 1e6, 1e-3, 1, 1, 0] + [0, 1e7, 0, 5, 0, 3]
    y = x @ [2, 1e-6, 500, -1, 0, 0] + rng.normal(size=200)
    x[rng.random(x.shape) < 0.05] = np.nan
    fold = np.arange(200) % 5
    sums = sum_folds(table(spark, x, y, fold), 6)
    columns = [0, 1, 3, 5]
    model, history = sums.fit([0, 1, 3, 4], columns, penalty=0.1, held_out=[2])

    own, label = x[fold != 2][:, columns], y[fold != 2]
    fill = np.nanmean(own, axis=0)
    own = np.where(np.isnan(own), fill, own)
    spread = np.where(own.std(axis=0) > 1e-9, own.std(axis=0), 1)
    z = (own - own.mean(axis=0)) / spread
    weights = np.linalg.solve(z.T @ z / len(z) + 0.1 * np.eye(4), z.T @ (label - label.mean()) / len(z))
    other = np.where(np.isnan(x[fold == 2][:, columns]), fill, x[fold == 2][:, columns])
    want = (other - own.mean(axis=0)) / spread @ weights + label.mean()
    np.testing.assert_allclose(model.predict(x[fold == 2]), want, rtol=1e-4)
    np.testing.assert_allclose(history[-1], [((z @ weights + label.mean() - label)**2).mean(), ((want - y[fold == 2])**2).mean()], rtol=1e-4)


def test_gradients_are_those_of_the_error():
    rng = np.random.default_rng(2)
    x = rng.random((7, 5))
    network = Autoencoder(np.zeros(5), np.ones(5), x.mean(axis=0), [5, 4, 2, 4, 5]).start(1)
    gradient, _ = network.gradient(x)
    flat = network.flat()
    for i in range(0, len(flat), 7):
        ahead, behind = flat.copy(), flat.copy()
        ahead[i] += 1e-6
        behind[i] -= 1e-6
        slope = (network.with_flat(ahead).gradient(x)[1] - network.with_flat(behind).gradient(x)[1]) / 2e-6
        assert abs(gradient[i] - slope) < 1e-5


def test_networks_learn_together_and_keep_their_best_weights(spark):
    rng = np.random.default_rng(3)
    x = np.clip(rng.random((200, 2)) @ rng.random((2, 12)) / 2, 0, 1)
    fold = np.arange(200) % 3
    start = lambda seed: Autoencoder(np.zeros(12), np.ones(12), x.mean(axis=0), [12, 8, 3, 8, 12]).start(seed)
    fits = {"a": Fit(start(1), [0], 1), "b": Fit(start(2), [1], 2)}
    trained = fit_autoencoders(table(spark, x, x[:, 0], fold), fits, epochs=25)
    for name, network in trained.items():
        other = x[fold == fits[name].validate]
        error = ((network.rebuild(other) - other)**2).mean()
        assert error < 0.5 * ((other - x.mean(axis=0))**2).mean()
        np.testing.assert_allclose(error, min(v for _, v in fits[name].history), rtol=1e-2)


def test_mixes_of_modalities_beat_the_mean(spark, data_root):
    from chartlake.plans.modalities import MIXES, compare_modalities

    got = compare_modalities(spark, f"{data_root}/sf0.01").toPandas()
    assert got["mix"].nunique() == len(MIXES) == 7 and not got.duplicated(["mix", "track_id"]).any()
    assert got.groupby("mix")["n_features"].first().to_dict() == {
        "metadata_models": 15, "audio_models": 207, "semantic_models": 6, "metadata_audio_models": 222,
        "semantic_metadata_models": 21, "semantic_audio_models": 213, "semantic_metadata_audio_models": 228}
    for mix in ("metadata_models", "semantic_metadata_audio_models"):
        own = got[got["mix"] == mix]
        error = (own["prediction"] - own["popularity"]).abs().mean()
        assert error <= 0.9 * (own["popularity"] - own["popularity"].mean()).abs().mean()


def test_large_batches_are_worked_through_in_parts():
    batch = pa.RecordBatch.from_pydict({"features": [[float(i), None] for i in range(2500)]})
    parts = list(small_batches([batch]))
    assert [p.num_rows for p in parts] == [1000, 1000, 500]
    assert np.concatenate([feature_matrix(p["features"], 2) for p in parts])[:, 0].tolist() == list(range(2500))
