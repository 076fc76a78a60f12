"""Spark stages over preview clips: decode and describe each clip where it is stored.

Clips are decoded and described in one Python pass per Arrow batch (``mapInPandas``), so the
sample arrays never travel back to the JVM between decoding and feature extraction. Clip rows
are independent, so the stages are narrow: no shuffle, and a lost executor only recomputes its
own files. Clips are first spread over tasks of a bounded number of bytes, which keeps worker memory bounded.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame

from chartlake.operators import audio as au
from chartlake.sources.audio_files import decode_wav, spread_clips

FAMILY_WIDTH = {"mfcc": au.N_MFCC, "chroma": au.N_CHROMA, "mel": au.N_MELS, "tonnetz": 6,
                "contrast": au.CONTRAST_BANDS + 1}
ALL_FAMILIES = ("mfcc", "chroma", "mel", "tonnetz", "contrast")


def describe_clips(files: DataFrame, families: tuple[str, ...] = ALL_FAMILIES, stat: str = "mean") -> DataFrame:
    """``path, track_id, sample_rate, <6 scalar descriptors>, <one array per family>`` for
    every readable clip of a binary-file listing. A family has one value per band: its mean over the
    frames, or its median for any other ``stat``; frames never leave the task. Unreadable files are left out (see
    ``load_waveforms`` for the reasons)."""
    cols = ["path", "track_id", "sample_rate", *au.SCALAR_FEATURES, *families]
    schema = ", ".join(["path string", "track_id string", "sample_rate int"]
                       + [f"{c} double" for c in au.SCALAR_FEATURES]
                       + [f"{fam} array<double>" for fam in families])

    def run(batches):
        for pdf in batches:
            rows = []
            for path, tid, content in zip(pdf["path"], pdf["track_id"], pdf["content"]):
                rate, y, err = decode_wav(content)
                if err is not None:
                    continue
                feats = au.clip_features(y, rate, families, stat)
                rows.append([path, tid, rate] + [feats[c] for c in au.SCALAR_FEATURES]
                            + [feats[fam] for fam in families])
            yield pd.DataFrame(rows, columns=cols)

    return spread_clips(files).mapInPandas(run, schema)
