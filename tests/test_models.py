"""Model operators on small built tables: the autoencoder learns, pipelines round-trip."""

import numpy as np
import pytest


def test_prediction_for_an_unknown_track_has_defaults(spark, data_root):
    from chartlake.plans.training import predict_popularity

    rows = predict_popularity(spark, f"{data_root}/sf0.001", ["no such track"]).collect()
    assert [tuple(r) for r in rows] == [("no such track", "-1", 0.0, 0.0, 0.0, "Unknown", ["Unknown"], "")]
