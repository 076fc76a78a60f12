"""Training-history jobs against a brute-force reading of the stored JSON with Python's json
module, which accepts NaN and infinities."""

import json
import math
import re

import pyarrow.parquet as pq
import pytest

from chartlake.plans import history


def _histories(sf_dir):
    table = pq.read_table(f"{sf_dir}/fit_histories.parquet", columns=["path", "content"]).to_pylist()
    out = []
    for row in table:
        try:
            content = json.loads(row["content"])
        except ValueError:
            continue
        run, name = row["path"].rsplit("/", 1)
        fold = int(re.search(r"model_history_(\d+)\.json$", name).group(1))
        out.append((row["path"], run, fold, content))
    return out


def _kept(metric):
    return re.search(r"_\d+$", metric) is None


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == pytest.approx(b, rel=1e-9, abs=1e-12)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_training_history(spark, sf_dir):
    expected = {(run, fold, m, e + 1): v for _, run, fold, c in _histories(sf_dir)
                for m, vals in c.items() if _kept(m) for e, v in enumerate(vals)}
    got = {(r["run"], r["fold"], r["metric"], r["epoch"]): r["value"]
           for r in history.training_history(spark, sf_dir).collect()}
    assert set(got) == set(expected)
    assert all(_same(got[k], float(expected[k])) for k in expected)


def test_replace_non_finite(spark, sf_dir):
    expected = {}
    for path, _, _, c in _histories(sf_dir):
        for m, vals in c.items():
            fixed = [99.0 if not math.isfinite(v) else float(v) for v in vals]
            expected[(path, m)] = (fixed, sum(1 for v in vals if not math.isfinite(v)))
    got = {(r["path"], r["metric"]): (list(r["values"]), r["n_replaced"])
           for r in history.replace_non_finite(spark, sf_dir).collect()}
    assert got == expected


def test_cv_summary(spark, sf_dir):
    last = {}
    for _, run, fold, c in _histories(sf_dir):
        for m, vals in c.items():
            if _kept(m) and vals:
                last.setdefault((run, m), []).append(float(vals[-1]))
    got = {(r["run"], r["metric"]): (r["mean_last"], r["n_folds"]) for r in history.cv_summary(spark, sf_dir).collect()}
    assert set(got) == set(last)
    for k, vals in last.items():
        assert got[k][1] == len(vals)
        assert _same(got[k][0], sum(vals) / len(vals))


def test_learning_curves(spark, sf_dir):
    acc = {}
    for _, run, fold, c in _histories(sf_dir):
        for m in ("loss", "val_loss"):
            for e, v in enumerate(c.get(m, [])):
                acc.setdefault((run, e + 1), {}).setdefault(m, []).append(float(v) if math.isfinite(v) else 99.0)
    got = {(r["run"], r["epoch"]): r for r in history.learning_curves(spark, sf_dir).collect()}
    assert set(got) == set(acc)
    for k, ms in acc.items():
        for m in ("loss", "val_loss"):
            if m in ms:
                assert _same(got[k][m], sum(ms[m]) / len(ms[m]))


def test_early_stop_epochs(spark, sf_dir):
    expected = {}
    for _, run, fold, c in _histories(sf_dir):
        vals = c.get("val_loss")
        if vals is None:
            continue
        clean = [(i + 1, v) for i, v in enumerate(vals) if not math.isnan(v)]
        best = min(clean, key=lambda t: (t[1], t[0]))[0] if clean else None
        n = len(vals)
        patience = max(1, round(0.05 * n))
        stop, run_len, seen = None, 0, []
        for i, v in enumerate(vals):
            improves = all(v < s for s in seen)
            seen.append(v)
            run_len = 0 if improves else run_len + 1
            if run_len >= patience:
                stop = i + 1
                break
        expected[(run, fold)] = (best, stop)
    got = {(r["run"], r["fold"]): (r["best_epoch"], r["stop_epoch"])
           for r in history.early_stop_epochs(spark, sf_dir).collect()}
    assert got == expected
