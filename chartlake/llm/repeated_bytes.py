"""Removal of long byte strings that occur more than once in a corpus, by a run-length suffix index."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chartlake.llm.suffixes import SuffixIndex
from chartlake.llm.tables import documents, stored
from chartlake.llm.windows import byte_symbols, distinct_texts, keyed_texts, match_windows, merge_spans, window_spans, with_spans

WINDOW = 200
GRAM = 32


def repeated_spans(texts: list[bytes], table: np.ndarray, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Spans of ``texts`` covered by strings of ``window`` bytes that begin elsewhere among them too.

    Equal texts are indexed once; all of their windows are repeated."""
    distinct, of = distinct_texts(texts)
    lengths = np.fromiter(map(len, distinct), np.int64, len(distinct))
    index = SuffixIndex(np.frombuffer(b"".join(distinct), np.uint8), lengths, is_bytes=True)
    begin = np.cumsum(lengths) - lengths
    segment = np.repeat(np.arange(len(distinct)), lengths)
    copied = np.bincount(of, minlength=len(distinct)) > 1
    inside = np.arange(len(segment)) + window <= index.end
    starts = np.flatnonzero(inside & (copied[segment] | (np.maximum(index.before, index.after) >= window)))
    owner, a, b = window_spans(starts, segment[starts], window)
    a, b = a - begin[owner], b - begin[owner]
    # Hand the spans of each distinct text to all rows that have it.
    first, n = np.searchsorted(owner, of), np.bincount(owner, minlength=len(distinct))[of]
    row = np.repeat(np.arange(len(of)), n)
    span = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
    yield table[row, 0], table[row, 2] + a[span], table[row, 2] + b[span]


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Remove every byte covered by a string of ``window`` bytes that begins anywhere else as well.

    ``docs`` has doc_id and text; other columns are ignored. Returns doc_id, n_bytes, n_removed, n_spans,
    kept_sha256 and kept, the remaining bytes. Matches never cross documents and are judged on the input.
    A null text is empty; repeated rows are copies of each other. ``gram`` is a power of two below ``window``."""
    texts = keyed_texts(docs)
    spans = stored(match_windows(texts, window, gram, byte_symbols, lambda t, m: repeated_spans(t, m, window), finer=3), "repeated-bytes")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data, own in zip(batch.column("data").to_pylist(), batch.column("spans").to_pylist()):
                merged = merge_spans([(s["begin"], s["end"]) for s in own or ()])
                edges = [0, *(x for span in merged for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                found.append((len(data), len(data) - len(kept), len(merged), hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*found)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return with_spans(texts, spans).select("doc_id", "data", "spans").mapInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def document_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What remains of all stored documents without strings of 200 bytes found elsewhere."""
    return remove_repeated_bytes(documents(spark, root)).drop("kept")
