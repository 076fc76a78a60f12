"""Stored audio preview clips: listing and decoding.

Clips arrive as a binary-file table (``path, modificationTime, length, content``), as Spark's
``binaryFile`` source produces. Decoding is 16-bit PCM WAV only; every other file keeps its row
with a reason, so no clip disappears silently.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from chartlake.session import spread_for_cpu

CLIP_NAME = r"^track_([0-9A-Za-z]+)\.([^./]+)$"


def read_clip_folder(spark: SparkSession, path: str, glob: str = "track_*") -> DataFrame:
    """List clip files of a folder tree with Spark's binary-file source."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").load(path))


def scan_audio_files(files: DataFrame, *extra: str) -> DataFrame:
    """``path, track_id, ext, bytes`` (plus ``extra`` columns of the listing) for files named
    ``track_<id>.<ext>``; other files are dropped. One narrow pass, no shuffle."""
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    return (files.select("path", name.alias("_name"), "length", *extra)
            .where(F.col("_name").rlike(CLIP_NAME))
            .select("path", F.regexp_extract("_name", CLIP_NAME, 1).alias("track_id"),
                    F.lower(F.regexp_extract("_name", CLIP_NAME, 2)).alias("ext"),
                    F.col("length").alias("bytes"), *extra))


def decode_wav(content: bytes | None) -> tuple[int | None, np.ndarray | None, str | None]:
    """``(sample_rate, mono float32 samples, error)`` of a 16-bit PCM RIFF WAVE file.

    Channels are averaged and samples divided by 32768. A data chunk cut short by truncation
    yields the complete sample frames present."""
    if content is None or len(content) < 12 or content[:4] != b"RIFF" or content[8:12] != b"WAVE":
        return None, None, "not a RIFF WAVE file"
    pos, fmt, data = 12, None, None
    while pos + 8 <= len(content):
        cid = content[pos:pos + 4]
        size = int.from_bytes(content[pos + 4:pos + 8], "little")
        body = content[pos + 8:pos + 8 + size]
        if cid == b"fmt ":
            fmt = body
        elif cid == b"data":
            data = body
            break
        pos += 8 + size + (size & 1)
    if fmt is None or len(fmt) < 16:
        return None, None, "no format chunk"
    tag, channels, rate, _, _, bits = struct.unpack("<HHIIHH", fmt[:16])
    if tag == 0xFFFE and len(fmt) >= 26:
        tag = int.from_bytes(fmt[24:26], "little")
    if tag != 1 or bits != 16:
        return None, None, f"unsupported encoding (format {tag}, {bits} bits)"
    if channels < 1 or rate < 1:
        return None, None, "invalid format chunk"
    if data is None:
        return None, None, "no data chunk"
    frames = len(data) // (2 * channels)
    if frames < 1:
        return None, None, "no sample frames"
    x = np.frombuffer(data[:frames * 2 * channels], dtype="<i2").reshape(frames, channels)
    mono = (x.astype(np.float64) / 32768.0).mean(axis=1).astype(np.float32)
    return int(rate), mono, None


#: Bytes of clips for one task, about, and samples handed to Spark at a time.
TASK_BYTES, SAMPLES_AT_ONCE = 32 << 20, 1 << 21


def spread_clips(files: DataFrame) -> DataFrame:
    """``path, track_id, content`` of the listed clips, in tasks of about ``TASK_BYTES`` and at least one per core. Files of many
    short clips would otherwise reach a Python worker in one batch."""
    total = files.agg(F.sum("length")).first()[0] or 0
    listed = scan_audio_files(files, "content").select("path", "track_id", "content")
    return spread_for_cpu(listed, max(files.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_BYTES)))


WAVEFORM_SCHEMA = ("path string, track_id string, sample_rate int, n_samples int, "
                   "samples array<float>, error string")


def load_waveforms(files: DataFrame, with_samples: bool = True) -> DataFrame:
    """Decoded mono waveform per listed clip, or a reason in ``error``. Without
    ``with_samples`` only the rate and length are returned (``samples`` is null), which keeps
    large arrays out of the JVM when only clip metadata is needed."""
    names = ["path", "track_id", "sample_rate", "n_samples", "samples", "error"]

    def decode(batches):
        for pdf in batches:
            out, held = [], 0
            for path, tid, content in zip(pdf["path"], pdf["track_id"], pdf["content"]):
                rate, y, err = decode_wav(content)
                samples = y if with_samples else None
                out.append((path, tid, rate, None if y is None else len(y), samples, err))
                held += 0 if samples is None else len(samples)
                if held >= SAMPLES_AT_ONCE:
                    yield pd.DataFrame(out, columns=names)
                    out, held = [], 0
            yield pd.DataFrame(out, columns=names)

    return spread_clips(files).mapInPandas(decode, WAVEFORM_SCHEMA)
