"""Audio queries over the stored preview clips (``clip_files``): listing, decoding, labelling
and every descriptor family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from chartlake.operators import clips
from chartlake.operators.catalog import first_item_per_track
from chartlake.sources import audio_files as af
from chartlake.sources.tables import Tables


def _files(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).clip_files


def scan_audio_files(spark: SparkSession, root: str) -> DataFrame:
    """Clips named ``track_<id>.<ext>`` with their track id, extension and size."""
    return af.scan_audio_files(_files(spark, root))


def load_waveforms(spark: SparkSession, root: str) -> DataFrame:
    """Mono waveform per listed clip at its own rate, or the reason it cannot be read."""
    return af.load_waveforms(_files(spark, root))


def label_waveforms(spark: SparkSession, root: str) -> DataFrame:
    """Readable clips paired with their track's popularity; clips of unknown tracks dropped."""
    waves = af.load_waveforms(_files(spark, root), with_samples=False).where(F.col("error").isNull())
    pop = first_item_per_track(Tables(spark, root).playlist_tracks, popularity=F.col("track.popularity"))
    return waves.join(pop, "track_id").select("path", "track_id", "sample_rate", "n_samples", "popularity")


def _scalars(spark: SparkSession, root: str) -> DataFrame:
    return clips.describe_clips(_files(spark, root), families=())


def zero_crossing_rate(spark: SparkSession, root: str) -> DataFrame:
    return _scalars(spark, root).select("path", "ZCR")


def spectral_centroid(spark: SparkSession, root: str) -> DataFrame:
    return _scalars(spark, root).select("path", "spectral_centroid")


def spectral_bandwidth(spark: SparkSession, root: str) -> DataFrame:
    return _scalars(spark, root).select("path", "spectral_bandwith")


def spectral_rolloff(spark: SparkSession, root: str) -> DataFrame:
    return _scalars(spark, root).select("path", "spectral_rollOff_min", "spectral_rollOff_max")


def energy_entropy(spark: SparkSession, root: str) -> DataFrame:
    return _scalars(spark, root).select("path", "entropy_energy")


def _family(spark: SparkSession, root: str, family: str) -> DataFrame:
    return clips.describe_clips(_files(spark, root), families=(family,)).select("path", "track_id", family)


def mel_spectrogram(spark: SparkSession, root: str) -> DataFrame:
    """Mean power in 128 mel bands per clip."""
    return _family(spark, root, "mel")


def mfcc(spark: SparkSession, root: str) -> DataFrame:
    """48 cepstral coefficients per clip, averaged over frames."""
    return _family(spark, root, "mfcc")


def chroma(spark: SparkSession, root: str) -> DataFrame:
    """12 pitch-class energies per clip from a constant-Q analysis."""
    return _family(spark, root, "chroma")


def tonnetz(spark: SparkSession, root: str) -> DataFrame:
    """Six tonal-centroid coordinates per clip."""
    return _family(spark, root, "tonnetz")


def spectral_contrast(spark: SparkSession, root: str) -> DataFrame:
    """Seven octave-band spectral contrasts per clip."""
    return _family(spark, root, "contrast")


def pool_frames(spark: SparkSession, root: str, family: str = "mfcc", stat: str = "median") -> DataFrame:
    """One value per band of one family and clip: its mean over the frames, or its median otherwise."""
    return clips.describe_clips(_files(spark, root), families=(family,), stat=stat).select("path", "track_id", family)


def audio_features(spark: SparkSession, root: str) -> DataFrame:
    """Whole audio job: the 207 descriptors of every readable clip (six scalars, then 48 MFCC,
    12 chroma, 128 mel, 6 tonnetz and 7 contrast values as arrays)."""
    return clips.describe_clips(_files(spark, root))


# Reference SQL over the stored tables, used by the tests to check the listing above.
CLIP_LISTING_SQL = """
select path, regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^track_([0-9A-Za-z]+)\\.([^./]+)$', 1) as track_id,
       lower(regexp_extract(regexp_extract(path, '([^/]*)$', 1), '^track_([0-9A-Za-z]+)\\.([^./]+)$', 2)) as ext,
       length as bytes
from clip_files
where regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^track_[0-9A-Za-z]+\\.[^./]+$')
"""
