"""Bringing equal windows of a corpus together in one task.

A window is routed by the smallest hash among its short grams, so equal windows meet wherever they stand.
Neighbouring windows mostly share that gram and travel as one segment. Where a gram is part of very many
segments, its windows are routed by the gram with half of its surroundings instead. Segments are sent in
compressed batches, a few per task and bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

CHUNK_BYTES = 4 << 20
BATCH_BYTES = 48 << 20
#: Text per bucket; its segments are about three times as long.
BUCKET_BYTES = 8 << 20
#: Frequent grams are counted in at least one of so many documents.
COUNTED = 16

_U = np.uint64
_PLACE_BITS = 24
_BYTE_HASH = np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.int64).astype(_U) | _U(1)
_PLACE_HASH = np.random.default_rng(12).integers(1, 2**63, 256, dtype=np.int64).astype(_U) | _U(1)
_CODEC = "zstd"
_BASE = 0x9E3779B97F4A7C15

#: key, row, document, first symbol, symbols
_META = 5


def byte_symbols(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Every byte is a symbol. Returns the data, each symbol's begin in it and hash, and symbols per text."""
    data = b"".join(texts)
    return data, np.arange(len(data) + 1), _BYTE_HASH[np.frombuffer(data, np.uint8)], np.fromiter(map(len, texts), np.int64, len(texts))


def word_symbols(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Every word is a symbol; in the data, one space follows each."""
    words = [t.split() for t in texts]
    data = b"".join(b" ".join(w) + b" " for w in words if w)
    raw = np.frombuffer(data, np.uint8)
    begins = np.concatenate([[0], np.flatnonzero(raw == 32) + 1])
    lengths = np.diff(begins)
    inside = np.arange(len(raw)) - np.repeat(begins[:-1], lengths)
    place = _PLACE_HASH[inside & 255]
    if lengths.max(initial=0) > 256:
        place = place ^ (inside >> 8).astype(_U) * _U(0x9E3779B97F4A7C16)
    hashes = np.add.reduceat(_BYTE_HASH[raw] * place, begins[:-1]) if len(raw) else np.zeros(0, _U)
    return data, begins, hashes, np.fromiter(map(len, words), np.int64, len(words))


def _surroundings(hashes: np.ndarray, starts: np.ndarray, at: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Keys of the windows at ``starts`` from their gram at ``at`` and the symbols on one side of it.

    Half of what a window has besides its gram always lies before the gram or after it, so equal windows get
    equal keys."""
    half = (window - gram) // 2
    before = at - starts >= half
    begin = np.where(before, at - half, at)
    length = gram + np.where(before, half, window - gram - half)
    # Differences of running sums, shifted back to the first power, depend on the symbols between them alone.
    powers, inverse = (np.cumprod(np.concatenate([[_U(1)], np.full(len(hashes), b, _U)])) for b in (_BASE, pow(_BASE, -1, 2**64)))
    sums = np.concatenate([[_U(0)], np.cumsum(hashes * powers[:-1])])
    found = (sums[begin + length] - sums[begin]) * inverse[begin] + before.astype(_U)
    found = (found ^ found >> _U(32)) * _U(0xD6E8FEB86659FD93)
    return (found ^ found >> _U(29)) >> _U(_PLACE_BITS)


def _segments(hashes: np.ndarray, counts: np.ndarray, window: int, gram: int, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """First and last window, key, and whether the key's gram occurs again inside, of each segment.
    ``gram`` is a power of two; ``frequent`` are keys to be replaced by finer ones."""
    ends = np.repeat(np.cumsum(counts), counts)
    starts = np.flatnonzero(np.arange(len(hashes)) + window <= ends)
    if not len(starts):
        return (starts,) * 4
    g, step = hashes, 1
    while step < gram:
        g = g[:-step] * _U(0x9E3779B97F4A7C15 + 2 * step) + g[step:]
        g = g ^ g >> _U(31)
        step *= 2
    low = _U((1 << _PLACE_BITS) - 1)
    g = (g * _U(0xD6E8FEB86659FD93)) & ~low | np.arange(len(g), dtype=_U) & low
    grams = g >> _U(_PLACE_BITS)
    wide, step = window - gram + 1, 1
    while 2 * step <= wide:
        g = np.minimum(g[:-step], g[step:])
        step *= 2
    g = np.minimum(g[:len(g) - (wide - step)], g[wide - step:])[starts]
    key = g >> _U(_PLACE_BITS)
    often = np.flatnonzero(np.isin(key, frequent)) if len(frequent) else ()
    if len(often):
        own = starts[often]
        at = own + ((g[often] & low).astype(np.int64) - own) % (1 << _PLACE_BITS)
        # Where place numbers begin anew inside a window, the first of equal grams need not have the lowest.
        for i in np.flatnonzero(own >> _PLACE_BITS != own + wide - 1 >> _PLACE_BITS).tolist():
            at[i] = own[i] + np.argmax(grams[own[i]:own[i] + wide] == key[often[i]])
        key[often] = _surroundings(hashes, own, at, window, gram)
    new = np.concatenate([[True], (key[1:] != key[:-1]) | (starts[1:] != starts[:-1] + 1)])
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(starts)]]) - 1
    return starts[first], starts[last], key[first].astype(np.int64), g[first] != g[last]


def _frequent_grams(rows: DataFrame, window: int, gram: int, symbols: Callable, share: int, most: int) -> np.ndarray:
    """Keys whose segments have more than ``most`` symbols, estimated from one in ``share`` documents. Only the
    routing depends on them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(batch.column("n").to_numpy()) // CHUNK_BYTES
            for own in np.split(np.arange(batch.num_rows), np.flatnonzero(np.diff(size)) + 1):
                if len(own):
                    _, _, hashes, counts = symbols(batch.column("data").slice(own[0], len(own)).to_pylist())
                    first, last, key, _ = _segments(hashes, counts, window, gram, np.zeros(0, _U))
                    keys, of = np.unique(key, return_inverse=True)
                    sizes = np.bincount(of, last - first + window, len(keys)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int64)), pa.array(sizes)], ["key", "size"])

    counted = rows.where(F.pmod("row", F.lit(share)) == 0).mapInArrow(count, "key long, size long").groupBy("key").agg(F.sum("size").alias("size"))
    # At most a few for each bucket.
    return np.array([r["key"] for r in counted.where(F.col("size") * share > most).select("key").collect()], np.int64).astype(_U)


def match_windows(docs: DataFrame, window: int, gram: int, symbols: Callable,
                  match: Callable[[list[bytes], np.ndarray], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]],
                  finer: int = 1) -> DataFrame:
    """Find spans by comparing windows with all equal ones.

    ``docs`` has row (long, equal for equal rows), doc_id and data (binary). ``symbols`` cuts texts into symbols.
    ``match`` gets the segments of a bucket that may share a window with another, and their table of row,
    document and first symbol; it returns row, begin and end of spans, in symbols. Returns the spans. There are
    ``finer`` times as many buckets, for a ``match`` that needs more memory."""
    total = docs.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    n_buckets = max(1, -(-total // BUCKET_BYTES) * finer)

    def send(held: list[tuple[np.ndarray, bytes]]) -> Iterator[pa.RecordBatch]:
        """One row per bucket with the table and the texts of its segments."""
        codec, table = pa.Codec(_CODEC), np.concatenate([m for m, _ in held])
        texts = [t for _, part in held for t in part]
        bucket = (table[:, 0] >> 1) % n_buckets
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order])) + 1
        for own in np.split(order, cuts):
            size = np.fromiter((len(texts[i]) for i in own), np.int64, len(own))
            raw = [np.column_stack([table[own], size]).tobytes(), b"".join([texts[i] for i in own])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([bucket[own[0]]], pa.int64()), *(pa.array([codec.compress(x, asbytes=True)], pa.binary()) for x in raw), pa.array([len(raw[1])], pa.int64()), pa.array([len(own)], pa.int64())],
                ["bucket", "meta", "texts", "n_bytes", "n"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            rows, ids, lengths = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("row", "doc_id", "n"))
            chunk = np.cumsum(lengths) // CHUNK_BYTES
            for own in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(chunk)) + 1):
                if not len(own):
                    continue
                data, begins, hashes, counts = symbols(batch.column("data").slice(own[0], len(own)).to_pylist())
                first, last, key, again = _segments(hashes, counts, window, gram, frequent)
                text_of = np.searchsorted(np.cumsum(counts), first, side="right")
                base = (np.cumsum(counts) - counts)[text_of]
                texts = [data[a:b] for a, b in zip(begins[first].tolist(), begins[last + window].tolist())]
                held.append((np.column_stack([key << 1 | again, rows[own][text_of], ids[own][text_of], first - base, last - first + window]).astype(np.int64), texts))
                size += sum(map(len, texts))
                if size > BATCH_BYTES:
                    yield from send(held)
                    held, size = [], 0
        if size:
            yield from send(held)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, buckets = pa.Codec(_CODEC), {}
        for batch in batches:
            for r in batch.to_pylist():
                buckets.setdefault(r["bucket"], []).append(r)
        while buckets:
            _, parts = buckets.popitem()
            tables = [np.frombuffer(codec.decompress(r["meta"], r["n"] * (_META + 1) * 8), np.int64).reshape(-1, _META + 1) for r in parts]
            keys, place, times = np.unique(np.concatenate([t[:, 0] >> 1 for t in tables]), return_inverse=True, return_counts=True)
            wanted, texts, kept, at = times[place] > 1, [], [], 0
            for r, table in zip(parts, tables):
                use = np.flatnonzero(wanted[at:at + len(table)] | (table[:, 0] & 1 == 1))
                at += len(table)
                data, end = codec.decompress(r["texts"], r["n_bytes"], asbytes=True), np.cumsum(table[:, _META])
                texts += [data[a:b] for a, b in zip((end - table[:, _META])[use].tolist(), end[use].tolist())]
                kept.append(table[use])
            if texts:
                for spans in match(texts, np.concatenate(kept)[:, 1:_META]):
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in spans], ["row", "begin", "end"])

    rows = docs.select("row", F.coalesce("doc_id", F.lit(-2**63)).alias("doc_id"), "data", F.octet_length("data").cast("long").alias("n"))
    frequent = _frequent_grams(rows, window, gram, symbols, min(COUNTED, 1 + total // BUCKET_BYTES), BUCKET_BYTES // finer)
    sent = rows.mapInArrow(cut, "bucket long, meta binary, texts binary, n_bytes long, n long")
    return sent.repartition(n_buckets, "bucket").mapInArrow(compare, "row long, begin long, end long")


def distinct_texts(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """Each different text once, and its number for every given one."""
    number: dict[bytes, int] = {}
    of = np.fromiter((number.setdefault(t, len(number)) for t in texts), np.int64, len(texts))
    return list(number), of


def window_spans(starts: np.ndarray, segment: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Segment, begin and end of the stretches covered by windows that begin at ``starts``, in order."""
    new = np.concatenate([[True], (np.diff(starts) > window) | (np.diff(segment) != 0)]) if len(starts) else np.zeros(0, bool)
    first = np.flatnonzero(new)
    last = np.concatenate([first[1:], [len(starts)]])[:len(first)] - 1
    return segment[first], starts[first], starts[last] + window


def merge_spans(spans: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans with overlapping and touching ones joined."""
    merged: list[list[int]] = []
    for begin, end in sorted(spans):
        if merged and begin <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([begin, end])
    return [(a, b) for a, b in merged]


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with the array ``spans`` of each row; null where it has none."""
    return docs.join(spans.groupBy("row").agg(F.collect_set(F.struct("begin", "end")).alias("spans")), "row", "left")


def keyed_texts(docs: DataFrame) -> DataFrame:
    """row, doc_id and data (UTF-8; a null text is empty). Rows are equal if id and text are."""
    return docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("data"))
