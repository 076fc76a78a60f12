"""Audio descriptors: known answers on analytic signals and WAV decoding of built files."""

import io
import struct
import wave

import numpy as np
import pytest

from chartlake.operators import audio as au
from chartlake.sources.audio_files import decode_wav

SR = 22050


def wav_bytes(samples: np.ndarray, sr: int = SR, channels: int = 1) -> bytes:
    buf = io.BytesIO()
    with wave.open(buf, "wb") as w:
        w.setnchannels(channels)
        w.setsampwidth(2)
        w.setframerate(sr)
        w.writeframes((np.clip(samples, -1, 1) * 32767).astype("<i2").tobytes())
    return buf.getvalue()


def tone(freq: float, seconds: float = 1.0, sr: int = SR) -> np.ndarray:
    return np.sin(2 * np.pi * freq * np.arange(int(sr * seconds)) / sr)


def test_decode_mono_and_stereo():
    y = tone(440.0, 0.1)
    rate, mono, err = decode_wav(wav_bytes(y))
    assert err is None and rate == SR and len(mono) == len(y)
    assert np.allclose(mono, (y * 32767).astype("<i2") / 32768, atol=1e-6)
    both = np.stack([y, -y], axis=1).ravel()
    rate, mixed, err = decode_wav(wav_bytes(both, channels=2))
    assert err is None and len(mixed) == len(y) and np.allclose(mixed, 0.0, atol=1e-4)


def test_decode_rejects_with_reason():
    # Made-up broken files for the test: not audio, an mp3 header, and a header without frames.
    assert decode_wav(b"hello world")[2] is not None
    assert decode_wav(b"ID3\x03\x00" + b"\x00" * 64)[2] is not None
    empty = wav_bytes(np.zeros(0))
    assert decode_wav(empty)[2] == "no sample frames"


def test_decode_truncated_keeps_whole_frames():
    data = wav_bytes(tone(440.0, 0.05))
    rate, y, err = decode_wav(data[:-3])
    assert err is None and len(y) == (len(data) - 3 - 44) // 2


def test_zero_crossing_rate_of_tone():
    y = tone(441.0)
    assert au.zero_crossing_rate(y) == pytest.approx(2 * 441.0 / SR, rel=0.05)


def test_zero_crossing_rate_brute_force():
    rng = np.random.default_rng(1)
    y = rng.normal(size=3000)
    padded = np.concatenate([np.full(1024, y[0]), y, np.full(1024, y[-1])])
    rates = []
    for t in range(len(y) // 512 + 1):
        s = padded[512 * t:512 * t + 2048] >= 0
        rates.append(np.sum(s[1:] != s[:-1]) / 2048)
    assert au.zero_crossing_rate(y) == pytest.approx(np.mean(rates))


def test_spectral_shape_of_tone():
    y = tone(1000.0)
    S = au.magnitude(y)
    f = au.bin_frequencies(SR)
    assert au.spectral_rolloff(S[5:-5], f, 0.85) == pytest.approx(1000.0, abs=2 * SR / 2048)
    assert au.spectral_bandwidth(S[5:-5], f) < 200.0


def test_silence_gives_zeros():
    feats = au.clip_features(np.zeros(4000, dtype=np.float32), 11025)
    for name in au.SCALAR_FEATURES:
        assert feats[name] == 0.0
    assert feats["chroma"] == [0.0] * 12


def test_energy_entropy_brute_force():
    rng = np.random.default_rng(2)
    y = rng.normal(size=5000) * np.linspace(0, 1, 5000)
    S = au.magnitude(y)
    frames = au.frame(y, "reflect") * au.hann()
    rms = np.sqrt((frames ** 2).sum(axis=1) / 2048)  # Parseval: same energy as the spectrum form
    q = np.abs(rms - rms.mean())
    expected = np.sum(np.where(q > 0, q * np.log10(np.where(q > 0, q, 1)), 0))
    assert au.energy_entropy(S) == pytest.approx(expected, rel=1e-9)


def test_tone_lands_in_right_mel_band_and_pitch_class():
    feats = au.clip_features(tone(440.0).astype(np.float32), SR)
    assert int(np.argmax(feats["chroma"])) == 9  # A
    edges = au.mel_to_hz(np.linspace(au.hz_to_mel(0), au.hz_to_mel(SR / 2), au.N_MELS + 2))
    band = int(np.argmax(feats["mel"]))
    assert edges[band] <= 440.0 <= edges[band + 2]
    assert len(feats["mfcc"]) == 48 and len(feats["tonnetz"]) == 6 and len(feats["contrast"]) == 7


def test_clip_queries_in_spark(spark):
    from chartlake.operators import clips
    from chartlake.sources.audio_files import load_waveforms

    rows = [
        ("/clips/track_AAA111.wav", wav_bytes(tone(440.0, 0.5))),
        ("/clips/track_BBB222.wav", wav_bytes(np.zeros(2000))),
        ("/clips/track_CCC333.mp3", b"ID3\x03" + b"\x00" * 100),
        ("/clips/notes.txt", b"not audio"),
    ]
    files = spark.createDataFrame([(p, None, len(c), c) for p, c in rows],
                                  "path string, modificationTime timestamp, length bigint, content binary")
    waves = {r["track_id"]: r for r in load_waveforms(files).collect()}
    assert set(waves) == {"AAA111", "BBB222", "CCC333"}
    assert waves["CCC333"]["error"] is not None and waves["CCC333"]["samples"] is None
    assert waves["AAA111"]["n_samples"] == int(SR * 0.5)
    feats = {r["track_id"]: r for r in clips.describe_clips(files).collect()}
    assert set(feats) == {"AAA111", "BBB222"}
    assert feats["BBB222"]["ZCR"] == 0.0
    medians = {r["track_id"]: r["mfcc"] for r in clips.describe_clips(files, families=("mfcc",), stat="median").collect()}
    for row in load_waveforms(files).where("error is null").collect():
        y = np.array(row["samples"], dtype=np.float32)
        frames = au.mfcc_frames(au.mel_frames(au.magnitude(y), row["sample_rate"]))
        assert np.allclose(medians[row["track_id"]], np.median(frames, axis=0), atol=1e-4)


@pytest.mark.parametrize("sr, n", [(SR, 9000), (8000, 300), (44100, 1)])
def test_constant_q_brute_force(sr, n):
    y = np.random.default_rng(3).normal(size=n)
    found = au.cqt_magnitude(y, sr)
    assert found.shape == (n // 512 + 1, 84)
    for k in (0, 11, 12, 40, 83):
        freq = au.CQT_FMIN * 2 ** (k / 12)
        length = int(np.ceil(sr / freq / (2 ** (1 / 12) - 1)))
        t = np.arange(length) - length // 2
        tone_k = np.hanning(length) * np.exp(-2j * np.pi * freq * t / sr) / length
        for frame in range(len(found)):
            at = 512 * frame + t
            inside = (at >= 0) & (at < n)
            expected = abs(np.sum(y[at[inside]] * tone_k[inside])) if freq < sr / 2 else 0.0
            assert found[frame, k] == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("note", range(3, 75, 7))
def test_tones_keep_their_pitch_class(note):
    chroma = au.chroma_frames(au.cqt_magnitude(tone(au.CQT_FMIN * 2 ** (note / 12)), SR))
    assert int(np.argmax(chroma.mean(axis=0))) == note % 12


def test_spectral_contrast_of_a_tone_is_high_in_its_band_only():
    noise = np.random.default_rng(4).normal(size=SR) * 1e-3
    contrast = au.contrast_frames(au.magnitude(tone(1000.0) + noise), SR).mean(axis=0)
    assert int(np.argmax(contrast)) == 3  # 800 to 1600 Hz
    flat = au.contrast_frames(au.magnitude(noise), SR).mean(axis=0)
    assert contrast[3] > flat[3] + 20
