"""Evaluation operators against brute force on small built prediction tables with odd rows:
ties in the largest probability, classes never predicted, equal errors."""

import math

import pytest

from chartlake.operators import evaluation as ev

ROWS = [  # label, probabilities (made-up classifier output)
    (0, [0.7, 0.2, 0.1]), (0, [0.4, 0.4, 0.2]), (1, [0.2, 0.6, 0.2]), (1, [0.5, 0.3, 0.2]),
    (1, [0.1, 0.8, 0.1]), (2, [0.3, 0.6, 0.1]), (1, [0.0, 1.0, 0.0]),
]


@pytest.fixture()
def pred(spark):
    return spark.createDataFrame(ROWS, "label int, p array<double>")


def argmax(p):
    return p.index(max(p))


def test_classification_report(pred):
    got = {r["label"]: r for r in ev.classification_report(pred).collect()}
    n = len(ROWS)
    per = {}
    for c in range(3):
        tp = sum(1 for y, p in ROWS if y == c and argmax(p) == c)
        pp = sum(1 for _, p in ROWS if argmax(p) == c)
        sup = sum(1 for y, _ in ROWS if y == c)
        prec = tp / pp if pp else 0.0
        rec = tp / sup if sup else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        per[c] = (prec, rec, f1, sup)
        r = got[str(c)]
        assert (r["precision"], r["recall"], r["f1"], r["support"]) == pytest.approx(per[c])
    micro = sum(1 for y, p in ROWS if argmax(p) == y) / n
    assert got["micro avg"]["precision"] == pytest.approx(micro)
    assert got["macro avg"]["recall"] == pytest.approx(sum(v[1] for v in per.values()) / 3)
    assert got["weighted avg"]["f1"] == pytest.approx(sum(v[2] * v[3] for v in per.values()) / n)
    assert got["macro avg"]["support"] == n


def test_thresholded_and_classifier_metrics(pred):
    eps = 1e-7
    tp = sum(1 for y, p in ROWS if p[y] > 0.5)
    pp = sum(1 for _, p in ROWS for x in p if x > 0.5)
    prec, rec = tp / (pp + eps), tp / (len(ROWS) + eps)
    f1 = 2 * prec * rec / (prec + rec + eps)
    r = ev.thresholded_prf(pred).first()
    assert (r["precision"], r["recall"], r["f1"]) == pytest.approx((prec, rec, f1))
    m = ev.classifier_metrics(pred).first()
    loss = sum(-math.log(max(p[y], eps)) for y, p in ROWS) / len(ROWS)
    acc = sum(1 for y, p in ROWS if argmax(p) == y) / len(ROWS)
    assert (m["loss"], m["accuracy"], m["f1"]) == pytest.approx((loss, acc, f1))


def test_regression_metrics_and_best_worst(spark):
    # Exactly representable values, so that equal errors tie exactly (b and d).
    rows = [("a", 0.5, 0.5), ("b", 0.25, 0.5), ("c", 0.875, 0.125), ("d", 0.25, 0.0), ("e", 0.625, 0.625),
            ("f", 1.0, 0.0)]
    df = spark.createDataFrame(rows, "track_id string, y_true double, y_pred double")
    r = ev.regression_metrics(df).first()
    errs = [t - p for _, t, p in rows]
    assert (r["n"], r["mae"], r["mse"]) == pytest.approx(
        (6, sum(map(abs, errs)) / 6, sum(e * e for e in errs) / 6))
    bw = [(x["kind"], x["track_id"]) for x in ev.best_worst(df).collect()]
    assert sorted(bw) == sorted([("best", "a"), ("best", "e"), ("best", "b"),
                                 ("worst", "f"), ("worst", "c"), ("worst", "b")])
