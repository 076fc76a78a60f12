"""Packing tokenised documents into as few sequences of a fixed length as possible.

Only lengths matter for where a piece goes, and there are at most ``capacity`` of them. So the plan
is made from the number of pieces of each length, a table of bounded size whatever the corpus, and
the pieces then find their places by their number within their length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from chartlake.llm.rows import in_pieces
from chartlake.llm.tables import documents, stored, with_offsets
from chartlake.llm.tokens import END_ID, vocabulary_path, word_encoder

CAPACITY = 4096


@dataclass
class PackingPlan:
    """Runs of equal placements: pieces ``first .. first + count - 1`` of ``length`` go to sequences
    ``sequence, sequence + 1, ...``, each at ``offset``."""

    length: list[int] = field(default_factory=list)
    first: list[int] = field(default_factory=list)
    sequence: list[int] = field(default_factory=list)
    offset: list[int] = field(default_factory=list)
    n_sequences: int = 0


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY) -> PackingPlan:
    """Fill sequences from the longest piece down by exact complements.

    The gap beside the longest remaining piece is looked up among the available single lengths, then
    among sums of two, then of three; a combination is used as often as its pieces last. Where no
    combination fills the gap, the longest piece that fits goes in and the rest is looked up again.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    used = np.zeros(capacity + 1, dtype=np.int64)
    plan = PackingPlan()

    def two(gap: int) -> list[int]:
        """Two available lengths with the sum ``gap``, the first as long as possible."""
        longer = np.arange(gap - 1, (gap - 1) // 2, -1)
        hits = np.flatnonzero((left[longer] > 0) & (left[gap - longer] > (longer * 2 == gap)))
        return [int(longer[hits[0]]), gap - int(longer[hits[0]])] if len(hits) else []

    def sums_of_two() -> np.ndarray:
        """Which sums up to ``capacity`` two available lengths may have, as bits of shifted masks."""
        mask = sums = 0
        lengths = np.flatnonzero(left).tolist()
        for a in lengths:
            mask |= 1 << a
        for a in lengths:
            sums |= mask << a
        data = (sums & (1 << capacity + 1) - 1).to_bytes(capacity // 8 + 1, "little")
        return np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little").astype(bool)

    pairs = sums_of_two()  # lengths only run out, so an old index still has every possible sum

    def exact(gap: int) -> list[int]:
        nonlocal pairs
        if left[gap]:
            return [gap]
        if found := two(gap):
            return found
        for fresh in (False, True):
            if fresh:
                pairs = sums_of_two()
            singles = np.flatnonzero(left[:gap])
            hopeful = singles[pairs[gap - singles]][::-1].tolist()
            if not hopeful:
                break
            for a in hopeful:
                left[a] -= 1
                found = two(gap - a)
                left[a] += 1
                if found:
                    return [a, *found]
                if not fresh:
                    break
        return []

    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1
            chosen, gap = [longest], capacity - longest
            while gap:
                fill = exact(gap)
                if not fill:
                    fits = np.flatnonzero(left[:gap + 1])
                    if not len(fits):
                        break
                    fill = [int(fits[-1])]
                for x in fill:
                    left[x] -= 1
                chosen += fill
                gap -= sum(fill)
            lengths, each = np.unique(chosen, return_counts=True)
            times = 1 + int((left[lengths] // each).min())
            left[lengths] -= each * (times - 1)
            offset = 0
            for x in chosen:
                plan.length.append(x)
                plan.first.append(int(used[x]))
                plan.sequence.append(plan.n_sequences)
                plan.offset.append(offset)
                used[x] += times
                offset += x
            plan.n_sequences += times
    return plan


def cut_pieces(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None, cached_words: int | None = None) -> DataFrame:
    """Encode whole texts and cut those of more than ``capacity`` ids, the end id included."""
    path = vocabulary_path(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(path, cached_words), TaskContext.get().partitionId()
        end = np.array([END_ID], dtype="<u4").tobytes()
        seen = [0] * (capacity + 1)
        for batch in in_pieces(batches):
            rows = []
            for i, ids in enumerate(encoder.encode(batch.column("text").to_pylist())):
                ids += end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[at:at + 4 * capacity]
                    n = len(own) // 4
                    rows.append((i, piece, at // 4, n, zlib.crc32(own), part, seen[n]))
                    seen[n] += 1
            row, *values = zip(*rows)
            kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), *(pa.array(v, k) for v, k in zip(values, kinds))],
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "seq"])

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, part int, seq long")


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None, cached_words: int | None = None) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text, any others) in a sequence.

    Returns a row per piece: doc_id, piece, start (ids of its document before it), length, ids_crc32,
    sequence_id and offset. A null or empty text is a piece of one end id. Repeated rows and ids are
    packed as they come, and an empty table gives an empty result. Other columns are ignored. Fewer
    ``cached_words`` (see ``tokens``) take less memory and more time.
    """
    pieces = stored(cut_pieces(docs, capacity, vocabulary, cached_words), "packing")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_packing(counts, capacity)
    length, first, sequence, offset = (np.array(x, dtype=np.int64) for x in (plan.length, plan.first, plan.sequence, plan.offset))
    order = np.lexsort((first, length))
    length, first, sequence, offset = (x[order] for x in (length, first, sequence, offset))
    # Numbers within a length stay below 2 ** 48, so length and number make one sorted key.
    runs = (length << 48) + first

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("position").to_numpy()
            run = np.searchsorted(runs, (batch.column("length").to_numpy() << 48) + number, side="right") - 1
            names = batch.schema.names[:-1]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(sequence[run] + number - first[run]), pa.array(offset[run])],
                [*names, "sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return with_offsets(pieces, "length").select(*columns, "position").mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All stored documents in sequences of at most 4096 tokens."""
    return pack_documents(documents(spark, root))
