"""Clip descriptors of the stored preview clips against a direct reading of their definitions,
with WAV files decoded independently by Python's wave module."""

import io
import re
import wave

import numpy as np
import pyarrow.parquet as pq
import pytest

from chartlake.plans import audio
from chartlake.sources.audio_files import CLIP_NAME


def decode(content):
    try:
        with wave.open(io.BytesIO(content)) as w:
            if w.getsampwidth() != 2 or w.getcomptype() != "NONE":
                return None
            ch, sr, n = w.getnchannels(), w.getframerate(), w.getnframes()
            raw = w.readframes(n)
    except (wave.Error, EOFError):
        return None
    frames = len(raw) // (2 * ch)
    if frames < 1:
        return None
    x = np.frombuffer(raw[:frames * 2 * ch], dtype="<i2").reshape(frames, ch) / 32768.0
    return sr, x.mean(axis=1).astype(np.float32).astype(np.float64)


def reference_features(y, sr):
    n = len(y)
    starts = [512 * t for t in range(n // 512 + 1)]
    edge = np.concatenate([np.full(1024, y[0]), y, np.full(1024, y[-1])])
    zcr = np.mean([np.sum((edge[s:s + 2048][1:] >= 0) != (edge[s:s + 2048][:-1] >= 0)) / 2048 for s in starts])
    refl = np.pad(y, 1024, mode="reflect")
    win = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(2048) / 2048)
    f = np.arange(1025) * sr / 2048
    cents, bws, r10, r85, rms = [], [], [], [], []
    for s in starts:
        S = np.abs(np.fft.rfft(refl[s:s + 2048] * win))
        tot = S.sum()
        c = (f * S).sum() / tot if tot > 0 else 0.0
        cents.append(c)
        bws.append(np.sqrt((S * (f - c) ** 2).sum() / tot) if tot > 0 else 0.0)
        cum = np.cumsum(S)
        r10.append(f[np.nonzero(cum >= 0.10 * tot)[0][0]] if tot > 0 else 0.0)
        r85.append(f[np.nonzero(cum >= 0.85 * tot)[0][0]] if tot > 0 else 0.0)
        p = S ** 2
        rms.append(np.sqrt((p[0] + p[-1] + 2 * p[1:-1].sum()) / 2048 ** 2))
    q = np.abs(np.asarray(rms) - np.mean(rms))
    ent = float(sum(v * np.log10(v) for v in q if v > 0))
    return {"ZCR": zcr, "spectral_centroid": cents[0], "spectral_bandwith": np.mean(bws),
            "spectral_rollOff_min": np.mean(r10), "spectral_rollOff_max": np.mean(r85), "entropy_energy": ent}


def test_scalar_descriptors_of_stored_clips(spark, data_root):
    sf_dir = f"{data_root}/sf0.1"
    files = {r["path"]: r["content"] for r in pq.read_table(f"{sf_dir}/clip_files.parquet").to_pylist()}
    got = {r["path"]: r for r in audio.audio_features(spark, sf_dir).collect()}
    readable = {p: decode(c) for p, c in files.items() if "/track_" in p}
    readable = {p: v for p, v in readable.items() if v is not None}
    assert set(got) == set(readable)
    for path, (sr, y) in readable.items():
        want = reference_features(y, sr)
        for name, value in want.items():
            assert got[path][name] == pytest.approx(value, rel=1e-6, abs=1e-9), (path, name)
        assert len(got[path]["mel"]) == 128 and len(got[path]["mfcc"]) == 48


def test_waveforms_and_labels(spark, data_root):
    sf_dir = f"{data_root}/sf0.1"
    files = {r["path"]: r["content"] for r in pq.read_table(f"{sf_dir}/clip_files.parquet").to_pylist()}
    waves = {r["path"]: r for r in audio.load_waveforms(spark, sf_dir).collect()}
    listed = {p for p in files if re.match(CLIP_NAME, p.rsplit("/", 1)[-1])}
    assert set(waves) == listed
    for path, r in waves.items():
        ref = decode(files[path])
        if ref is None:
            assert r["error"] is not None and r["samples"] is None and r["sample_rate"] is None
        else:
            sr, y = ref
            assert r["error"] is None and r["sample_rate"] == sr and r["n_samples"] == len(y)
            assert np.allclose(np.asarray(r["samples"]), y, atol=1e-7)
    labels = {r["path"]: r for r in audio.label_waveforms(spark, sf_dir).collect()}
    readable = {p for p, r in waves.items() if r["error"] is None}
    assert set(labels) <= readable
    for r in labels.values():
        assert r["popularity"] is None or 0 <= r["popularity"] <= 100


def test_large_clip_tables_are_spread_by_bytes(spark, monkeypatch):
    from chartlake.sources import audio_files

    files = spark.createDataFrame([(f"/clips/track_{i}.wav", 1000, bytes(1000)) for i in range(60)],
                                  "path string, length bigint, content binary").coalesce(1)
    monkeypatch.setattr(audio_files, "TASK_BYTES", 2000)
    waveforms = audio_files.load_waveforms(files)
    assert waveforms.rdd.getNumPartitions() == 30 and waveforms.count() == 60
