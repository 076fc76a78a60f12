"""Removal of passages that an earlier document has already, by relative Lempel-Ziv parsing.

Documents are factored against blocks of reference text: each factor is the longest match that begins in a
document with a smaller id. Long factors are duplicates. Greedy factors may end inside another long match,
so the places before each factor's end are looked at as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chartlake.llm.suffixes import SuffixIndex
from chartlake.llm.tables import documents, stored
from chartlake.llm.windows import distinct_texts, keyed_texts, match_windows, merge_spans, with_spans, word_symbols

WINDOW = 50
GRAM = 8


def longest_earlier_matches(index: SuffixIndex, document: np.ndarray) -> np.ndarray:
    """For each position, the longest match with a position of a smaller ``document``.

    In suffix order, it is the nearest one on either side whose document is smaller."""
    order = index.order
    owners, shared = document[order].tolist(), index.before[order].tolist()
    best = [0] * len(owners)
    for forward in (True, False):
        stack: list[tuple[int, int]] = []
        places = range(len(owners)) if forward else range(len(owners) - 1, -1, -1)
        for i in places:
            own = owners[i]
            match = shared[i] if forward else shared[i + 1] if i + 1 < len(owners) else 0
            while stack and stack[-1][0] >= own:
                match = min(match, stack.pop()[1])
            if stack:
                best[i] = max(best[i], match)
            stack.append((own, match))
    found = np.empty(len(owners), np.int64)
    found[order] = best
    return found


def parse_factors(matches: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Duplicate spans of one text from its greedy factors and the places before their ends."""
    spans, at = [], 0
    while at < len(matches):
        end = at + max(int(matches[at]), 1)
        if end - at >= window:
            spans.append((at, end))
        near = max(at + 1, end - window + 1)
        spans += [(near + int(i), near + int(i) + int(matches[near + i])) for i in np.flatnonzero(matches[near:end] >= window)]
        at = end
    return merge_spans(spans)


def earlier_spans(texts: list[bytes], table: np.ndarray, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Spans of ``texts`` that documents with smaller ids have. Equal texts are indexed once, for the first
    of their documents; in all later ones they are duplicates as a whole."""
    distinct, of = distinct_texts(texts)
    first = np.full(len(distinct), 2**63 - 1)
    np.minimum.at(first, of, table[:, 1])
    words = [t.split() for t in distinct]
    numbers: dict[bytes, int] = {}
    symbols = np.fromiter((numbers.setdefault(w, len(numbers)) for t in words for w in t), np.int64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    matches = longest_earlier_matches(SuffixIndex(symbols, lengths, is_bytes=False), np.repeat(first, lengths))
    ends = np.cumsum(lengths)
    long = np.unique(np.searchsorted(ends, np.flatnonzero(matches >= window), side="right")).tolist()
    own = {i: parse_factors(matches[ends[i] - lengths[i]:ends[i]], window) for i in long}
    found = []
    for i, (row, document, start, n) in zip(of.tolist(), table.tolist()):
        spans = own.get(i, ()) if document == first[i] else [(0, n)]
        found += [(row, start + a, start + b) for a, b in spans]
    if found:
        yield tuple(np.array(found, np.int64).T)


def remove_earlier_passages(docs: DataFrame, window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """Remove every word covered by ``window`` words in a row that also begin in a document with a smaller id.

    ``docs`` has doc_id and text; other columns are ignored. Returns doc_id, n_words, n_removed, kept_sha256
    and kept, the remaining words joined by single spaces. Passages are judged on the input. A null text has
    no words, a null id comes before all others, and rows with equal ids don't remove each other's words."""
    texts = keyed_texts(docs)
    spans = stored(match_windows(texts, window, gram, word_symbols, lambda t, m: earlier_spans(t, m, window)), "earlier-passages")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data, own in zip(batch.column("data").to_pylist(), batch.column("spans").to_pylist()):
                words = data.split()
                edges = [0, *(x for span in merge_spans([(s["begin"], s["end"]) for s in own or ()]) for x in span), len(words)]
                kept = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
                text = b" ".join(kept)
                found.append((len(words), len(words) - len(kept), hashlib.sha256(text).hexdigest(), text.decode()))
            columns = list(zip(*found)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             ["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    return with_spans(texts, spans).select("doc_id", "data", "spans").mapInArrow(
        remove, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")


def document_earlier_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of all stored documents without passages of 50 words that earlier ones have."""
    return remove_earlier_passages(documents(spark, root)).drop("kept")
