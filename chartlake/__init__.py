"""chartlake: music catalogue analytics and track-popularity modelling on Apache Spark.

The package turns stored catalogue payloads (playlist listings, playlist items, audio
descriptors, artist profiles, lyric search hits and pages, preview clips, training histories)
into clean tables, derives text and audio features over the whole corpus, ranks and clusters
genres, and trains, evaluates and applies popularity models. Every operator takes and returns
Spark DataFrames (or Columns), so the same code runs on a laptop and on a cluster.

Layout:
  sources/    readers and writers: project tables, CSV, JSON document exports, keyed snapshot
              tables, audio clips, training histories
  functions/  Column -> Column helpers (titles, names, lists, classes)
  operators/  DataFrame -> DataFrame building blocks, grouped by domain
  plans/      whole jobs, and one function per named query taking (spark, root)
  streaming/  Structured Streaming ingest
"""

__version__ = "0.1.0"


def _serialize_by_value() -> None:
    """Ship this package's functions inside pickled Python UDFs, so executors need no copy
    of the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_serialize_by_value()
