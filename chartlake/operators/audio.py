"""Audio descriptors of preview clips.

The per-clip arithmetic lives in small NumPy functions; Spark distributes the clips. One pass
per clip builds the framed signal and its magnitude spectrum once and derives every family from
it (zero-crossing rate, spectral shape, energy entropy, mel bands, MFCC, chroma, tonnetz,
spectral contrast), so no family re-reads or re-frames the waveform.

Framing: frames of ``N_FFT`` = 2048 samples every ``HOP`` = 512 samples over the waveform padded
by 1024 samples on each side, t = 0 .. floor(n / 512). The spectrum pads by reflection and applies
the periodic Hann window; the zero-crossing rate pads by repeating the edge samples.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

N_FFT = 2048
HOP = 512
N_MELS = 128
N_MFCC = 48
N_CHROMA = 12
CONTRAST_BANDS = 6
CONTRAST_FMIN = 200.0
CONTRAST_QUANTILE = 0.02
# Constant-Q analysis for chroma: 7 octaves of 12 bins from C1.
CQT_FMIN = 32.70319566257483
CQT_BINS = 84
CQT_BINS_PER_OCTAVE = 12

SCALAR_FEATURES = ("ZCR", "spectral_centroid", "spectral_bandwith", "spectral_rollOff_min",
                   "spectral_rollOff_max", "entropy_energy")


def frame(y: np.ndarray, mode: str, n_fft: int = N_FFT, hop: int = HOP) -> np.ndarray:
    """``(frames, n_fft)`` view of ``y`` padded by ``n_fft // 2`` on each side (``'reflect'``
    or ``'edge'``)."""
    pad = n_fft // 2
    if mode == "reflect" and len(y) < 2:
        mode = "edge"
    padded = np.pad(y.astype(np.float64), pad, mode=mode)
    n_frames = len(y) // hop + 1
    idx = np.arange(n_fft)[None, :] + hop * np.arange(n_frames)[:, None]
    return padded[idx]


def hann(n: int = N_FFT) -> np.ndarray:
    """Periodic Hann window."""
    return 0.5 - 0.5 * np.cos(2.0 * np.pi * np.arange(n) / n)


def magnitude(y: np.ndarray, n_fft: int = N_FFT, hop: int = HOP) -> np.ndarray:
    """``(frames, bins)`` magnitude of the one-sided DFT of each windowed frame."""
    return np.abs(np.fft.rfft(frame(y, "reflect", n_fft, hop) * hann(n_fft), axis=1))


def bin_frequencies(sr: int, n_fft: int = N_FFT) -> np.ndarray:
    return np.arange(n_fft // 2 + 1) * sr / n_fft


def zero_crossing_rate(y: np.ndarray, n_fft: int = N_FFT, hop: int = HOP) -> float:
    """Mean over frames of the share of adjacent sample pairs whose signs differ (a sample is
    positive when >= 0), divided by the frame length."""
    signs = frame(y, "edge", n_fft, hop) >= 0
    return float((signs[:, 1:] != signs[:, :-1]).sum(axis=1).mean() / n_fft)


def _centroids(S: np.ndarray, f: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    tot = S.sum(axis=1)
    safe = np.where(tot > 0, tot, 1.0)
    return np.where(tot > 0, (S * f).sum(axis=1) / safe, 0.0), tot


def spectral_centroid(S: np.ndarray, f: np.ndarray) -> float:
    """Centroid of the first frame; 0 when that frame is silent."""
    return float(_centroids(S[:1], f)[0][0])


def spectral_bandwidth(S: np.ndarray, f: np.ndarray) -> float:
    """Mean over frames of the magnitude-weighted spread around each frame's centroid."""
    c, tot = _centroids(S, f)
    safe = np.where(tot > 0, tot, 1.0)
    bw = np.sqrt((S * (f[None, :] - c[:, None]) ** 2).sum(axis=1) / safe)
    return float(np.where(tot > 0, bw, 0.0).mean())


def spectral_rolloff(S: np.ndarray, f: np.ndarray, share: float) -> float:
    """Mean over frames of the lowest frequency whose cumulative magnitude reaches ``share`` of
    the frame's total; 0 for silent frames."""
    cum = np.cumsum(S, axis=1)
    tot = cum[:, -1]
    reached = cum >= share * tot[:, None]
    first = np.argmax(reached, axis=1)
    return float(np.where(tot > 0, f[first], 0.0).mean())


def energy_entropy(S: np.ndarray, n_fft: int = N_FFT) -> float:
    """Sum over frames of q log10 q, q = |rms - mean(rms)| with the frame RMS taken from the
    one-sided spectrum (bins 0 and n_fft/2 once, the others twice). Terms with q = 0 are 0."""
    power = S ** 2
    total = 2.0 * power.sum(axis=1) - power[:, 0] - power[:, -1]
    rms = np.sqrt(total / n_fft ** 2)
    q = np.abs(rms - rms.mean())
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(q > 0, q * np.log10(np.where(q > 0, q, 1.0)), 0.0)
    return float(terms.sum())


# --- mel, cepstrum -------------------------------------------------------------------------------

def hz_to_mel(f: np.ndarray) -> np.ndarray:
    """Slaney mel scale: linear below 1 kHz, logarithmic above."""
    f = np.asarray(f, dtype=np.float64)
    f_sp, min_log_hz = 200.0 / 3, 1000.0
    min_log_mel, logstep = min_log_hz / f_sp, np.log(6.4) / 27.0
    return np.where(f >= min_log_hz, min_log_mel + np.log(np.maximum(f, 1e-10) / min_log_hz) / logstep, f / f_sp)


def mel_to_hz(m: np.ndarray) -> np.ndarray:
    m = np.asarray(m, dtype=np.float64)
    f_sp, min_log_hz = 200.0 / 3, 1000.0
    min_log_mel, logstep = min_log_hz / f_sp, np.log(6.4) / 27.0
    return np.where(m >= min_log_mel, min_log_hz * np.exp(logstep * (m - min_log_mel)), f_sp * m)


@lru_cache(maxsize=8)
def mel_filterbank(sr: int, n_mels: int = N_MELS, n_fft: int = N_FFT) -> np.ndarray:
    """``(n_mels, bins)`` triangular filters equally spaced in mel from 0 to sr/2, each scaled
    to unit area (Slaney normalisation)."""
    fft_f = bin_frequencies(sr, n_fft)
    mel_f = mel_to_hz(np.linspace(hz_to_mel(0.0), hz_to_mel(sr / 2.0), n_mels + 2))
    fdiff = np.diff(mel_f)
    ramps = mel_f[:, None] - fft_f[None, :]
    lower = -ramps[:-2] / fdiff[:-1, None]
    upper = ramps[2:] / fdiff[1:, None]
    weights = np.maximum(0.0, np.minimum(lower, upper))
    return weights * (2.0 / (mel_f[2:n_mels + 2] - mel_f[:n_mels]))[:, None]


def power_to_db(p: np.ndarray, amin: float = 1e-10, top_db: float = 80.0) -> np.ndarray:
    db = 10.0 * np.log10(np.maximum(amin, p))
    return np.maximum(db, db.max() - top_db) if db.size else db


def dct_ortho(n_in: int, n_out: int) -> np.ndarray:
    """``(n_out, n_in)`` orthonormal DCT-II matrix."""
    k = np.arange(n_out)[:, None]
    n = np.arange(n_in)[None, :]
    m = np.cos(np.pi * k * (2 * n + 1) / (2 * n_in)) * np.sqrt(2.0 / n_in)
    m[0] /= np.sqrt(2.0)
    return m


def mel_frames(S: np.ndarray, sr: int) -> np.ndarray:
    """``(frames, n_mels)`` mel power per frame."""
    return (S ** 2) @ mel_filterbank(sr).T


def mfcc_frames(mel: np.ndarray) -> np.ndarray:
    """``(frames, N_MFCC)`` cepstral coefficients of the log mel power."""
    return power_to_db(mel) @ dct_ortho(mel.shape[1], N_MFCC).T


# --- chroma, tonnetz, contrast ---------------------------------------------------------------------

@lru_cache(maxsize=8)
def cqt_kernels(sr: int, hop: int, fmin: float, n_bins: int, bins_per_octave: int) -> list[tuple[int, int, np.ndarray]]:
    """Per octave: its number of tones, the samples that its longest kernel reaches before a frame's centre, and all
    its kernels cut into pieces of ``hop`` samples, as ``(hop, pieces * 2 * tones)`` real and imaginary parts. Tones above the
    Nyquist frequency have empty kernels."""
    q = 1.0 / (2.0 ** (1.0 / bins_per_octave) - 1.0)
    octaves = []
    for first in range(0, n_bins, bins_per_octave):
        freqs = fmin * 2.0 ** (np.arange(first, min(first + bins_per_octave, n_bins)) / bins_per_octave)
        lengths = np.ceil(q * sr / freqs).astype(int)
        before = int(lengths.max()) // 2
        pieces = -(-int(lengths.max()) // hop)
        kernels = np.zeros((pieces * hop, 2, len(freqs)))
        for k, (freq, length) in enumerate(zip(freqs, lengths)):
            if freq < sr / 2:
                t = np.arange(length) - length // 2
                tone = np.hanning(length) * np.exp(-2j * np.pi * freq * t / sr) / length
                kernels[before + t, 0, k] = tone.real
                kernels[before + t, 1, k] = tone.imag
        by_piece = kernels.reshape(pieces, hop, -1).transpose(1, 0, 2).reshape(hop, -1)
        octaves.append((len(freqs), before, np.ascontiguousarray(by_piece)))
    return octaves


def cqt_magnitude(y: np.ndarray, sr: int, hop: int = HOP, fmin: float = CQT_FMIN,
                  n_bins: int = CQT_BINS, bins_per_octave: int = CQT_BINS_PER_OCTAVE) -> np.ndarray:
    """``(frames, n_bins)`` constant-Q magnitude: each bin correlates the signal around every frame's centre with a
    Hann-windowed complex tone whose length holds Q periods. Bins above the Nyquist frequency are 0.

    Signal and kernels are cut into pieces of ``hop`` samples, so one matrix product per octave gives all products of
    pieces, and a frame is the sum of those of its consecutive pieces."""
    n_frames = len(y) // hop + 1
    out = []
    for n_tones, before, kernels in cqt_kernels(sr, hop, fmin, n_bins, bins_per_octave):
        n_pieces = kernels.shape[1] // (2 * n_tones)
        padded = np.zeros((n_frames + n_pieces) * hop)
        kept = y[:len(padded) - before]
        padded[before:before + len(kept)] = kept
        products = (padded.reshape(-1, hop) @ kernels).reshape(-1, n_pieces, 2, n_tones)
        parts = sum(products[j:j + n_frames, j] for j in range(n_pieces))
        out.append(np.hypot(parts[:, 0], parts[:, 1]))
    return np.concatenate(out, axis=1)


def chroma_frames(cqt: np.ndarray, bins_per_octave: int = CQT_BINS_PER_OCTAVE) -> np.ndarray:
    """``(frames, 12)`` pitch-class energy, bin 0 being C, each frame scaled to a maximum of 1."""
    per_class = bins_per_octave // N_CHROMA
    folded = np.zeros((cqt.shape[0], N_CHROMA))
    for k in range(cqt.shape[1]):
        folded[:, (k // per_class) % N_CHROMA] += cqt[:, k]
    peak = folded.max(axis=1, keepdims=True)
    return np.where(peak > 0, folded / np.where(peak > 0, peak, 1.0), 0.0)


def tonnetz_frames(chroma: np.ndarray) -> np.ndarray:
    """``(frames, 6)`` tonal centroid of each L1-normalised chroma frame: fifths, minor thirds
    and major thirds as three circles (radii 1, 1, 0.5)."""
    pc = np.arange(N_CHROMA)
    basis = np.stack([np.sin(pc * 7 * np.pi / 6), np.cos(pc * 7 * np.pi / 6),
                      np.sin(pc * 3 * np.pi / 2), np.cos(pc * 3 * np.pi / 2),
                      0.5 * np.sin(pc * 2 * np.pi / 3), 0.5 * np.cos(pc * 2 * np.pi / 3)])
    tot = chroma.sum(axis=1, keepdims=True)
    norm = np.where(tot > 0, chroma / np.where(tot > 0, tot, 1.0), 0.0)
    return norm @ basis.T


def contrast_frames(S: np.ndarray, sr: int, n_fft: int = N_FFT, n_bands: int = CONTRAST_BANDS,
                    fmin: float = CONTRAST_FMIN, quantile: float = CONTRAST_QUANTILE) -> np.ndarray:
    """``(frames, n_bands + 1)`` spectral contrast: per octave band (below fmin, then octaves
    from fmin, the last reaching the Nyquist frequency), the dB difference between the mean of
    the top and bottom ``quantile`` of the band's magnitudes."""
    f = bin_frequencies(sr, n_fft)
    edges = np.concatenate([[0.0], fmin * 2.0 ** np.arange(n_bands + 1)])
    out = np.zeros((S.shape[0], n_bands + 1))
    for b in range(n_bands + 1):
        lo, hi = edges[b], edges[b + 1]
        sel = (f >= lo) & (f <= hi)
        if sel.any() and b > 0:
            sel[max(int(np.argmax(sel)) - 1, 0)] = True
        if sel.any() and b == n_bands:
            sel[int(np.argmax(sel)):] = True
        band = np.sort(S[:, sel], axis=1)
        if band.shape[1] == 0:
            continue
        m = max(1, int(round(quantile * band.shape[1])))
        valley = band[:, :m].mean(axis=1)
        peak = band[:, -m:].mean(axis=1)
        out[:, b] = 10.0 * np.log10(np.maximum(1e-10, peak)) - 10.0 * np.log10(np.maximum(1e-10, valley))
    return out


# --- one pass per clip -----------------------------------------------------------------------------

def family_frames(y: np.ndarray, sr: int, S: np.ndarray, families: tuple[str, ...]) -> dict[str, np.ndarray]:
    """``(frames, bands)`` of each family asked for; what two of them need is computed once."""
    out = {}
    if {"mel", "mfcc"} & set(families):
        out["mel"] = mel_frames(S, sr)
    if "mfcc" in families:
        out["mfcc"] = mfcc_frames(out["mel"])
    if {"chroma", "tonnetz"} & set(families):
        out["chroma"] = chroma_frames(cqt_magnitude(y, sr))
    if "tonnetz" in families:
        out["tonnetz"] = tonnetz_frames(out["chroma"])
    if "contrast" in families:
        out["contrast"] = contrast_frames(S, sr)
    return {family: out[family] for family in families}


def pool(bands: np.ndarray, stat: str = "mean") -> np.ndarray:
    """One value per band: the mean over frames, or the median for any other statistic."""
    if bands.shape[0] == 0:
        return np.zeros(bands.shape[1])
    return bands.mean(axis=0) if stat == "mean" else np.median(bands, axis=0)


def clip_features(y: np.ndarray, sr: int, families: tuple[str, ...] = ("mel", "mfcc", "chroma", "tonnetz", "contrast"),
                  stat: str = "mean") -> dict[str, object]:
    """All descriptors of one clip: the six scalars and the pooled families requested."""
    S = magnitude(y)
    f = bin_frequencies(sr)
    out: dict[str, object] = {
        "ZCR": zero_crossing_rate(y),
        "spectral_centroid": spectral_centroid(S, f),
        "spectral_bandwith": spectral_bandwidth(S, f),
        "spectral_rollOff_min": spectral_rolloff(S, f, 0.10),
        "spectral_rollOff_max": spectral_rolloff(S, f, 0.85),
        "entropy_energy": energy_entropy(S),
    }
    for family, bands in family_frames(y, sr, S, families).items():
        out[family] = pool(bands, stat).tolist()
    return out
