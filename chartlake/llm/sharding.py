"""Dealing documents into shards of nearly equal bytes while equal texts stay together.

Large groups of equal texts are partitioned by Karmarkar-Karp differencing in one place. A group is
large if it has more than 1 / LARGE_GROUPS of all bytes, so there are never more than that. The small ones that remain are partitioned in chunks within tasks; each chunk
starts from its share of the imbalance that the large groups left, and so evens it out.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from chartlake.llm.tables import documents, stored, with_offsets

N_SHARDS = 16
LARGE_GROUPS = 20_000
CHUNK_GROUPS = 50_000


def difference(sizes: Sequence[int], n_shards: int, start: Sequence[float] | None = None) -> list[int]:
    """Shard of each item, by differencing.

    Every item begins as a partial partition with one filled slot. The two partials of largest spread
    are combined again and again, the fullest slot of one with the emptiest of the other. ``start`` are
    bytes that the shards 0, 1, ... hold already.
    """
    # A slot is (bytes, members); members are an item, a pair of members, or nothing.
    empty = [(0.0, None)] * (n_shards - 1)
    heap = [(-size, i, [(size, i), *empty]) for i, size in enumerate(sizes)]
    if start is not None:
        slots = sorted(((held, -1 - shard) for shard, held in enumerate(start)), reverse=True)
        heap.append((slots[-1][0] - slots[0][0], len(sizes), slots))
    heapq.heapify(heap)
    number = len(sizes) + 1
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heap[0]
        merged = [(x + y, m if n is None else n if m is None else (m, n))
                  for (x, m), (y, n) in zip(a, reversed(b))]
        merged.sort(key=lambda slot: -slot[0])
        heapq.heapreplace(heap, (merged[-1][0] - merged[0][0], number, merged))
        number += 1
    shards = [0] * len(sizes)
    for i, (_, members) in enumerate(heap[0][2] if heap else []):
        found, todo = [], [members]
        while todo:
            x = todo.pop()
            if isinstance(x, tuple):
                todo += x
            elif x is not None:
                found.append(x)
        shard = next((-1 - x for x in found if x < 0), i)
        for x in found:
            if x >= 0:
                shards[x] = shard
    return shards


def _deal_small(groups: DataFrame, held: list[int], total: int, n_shards: int) -> DataFrame:
    """Shards of the small groups; ``held`` are the bytes that each shard has from the large ones."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_GROUPS):
                chunk = batch.slice(at, CHUNK_GROUPS)
                sizes = chunk.column("bytes").to_pylist()
                share = sum(sizes) / total
                shards = difference(sizes, n_shards, [h * share for h in held])
                yield pa.RecordBatch.from_arrays([chunk.column("digest"), pa.array(shards, pa.int32())], ["digest", "shard"])

    return groups.select("digest", "bytes").mapInArrow(deal, "digest binary, shard int")


def shard_documents(docs: DataFrame, n_shards: int = N_SHARDS) -> DataFrame:
    """Put every document of ``docs`` (doc_id, text, any others) into one of ``n_shards`` shards.

    Returns doc_id, size (UTF-8 bytes of the text plus one; a null text has none), text_crc32, shard and
    slot, the document's gapless number within its shard. Null texts form one group, and so do empty
    ones. A group larger than a shard's fair part fills its shard beyond the others. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                        F.unhex(F.sha2(F.when(F.col("text").isNull(), F.lit(b"\0null")).otherwise(text), 256)).alias("digest"))
    sized = stored(sized, "sharding-sizes")
    groups = stored(sized.groupBy("digest").agg(F.sum("size").alias("bytes")), "sharding-groups")
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    is_large = F.col("bytes") * LARGE_GROUPS > total
    large = sorted(groups.where(is_large).collect(), key=lambda g: (-g["bytes"], g["digest"]))
    shards = difference([g["bytes"] for g in large], n_shards)
    held = [0] * n_shards
    for g, shard in zip(large, shards):
        held[shard] += g["bytes"]
    dealt = spark.createDataFrame([(bytes(g["digest"]), shard) for g, shard in zip(large, shards)], "digest binary, shard int")
    if total > sum(held):
        dealt = dealt.unionByName(_deal_small(groups.where(~is_large), held, total - sum(held), n_shards))
    dealt = stored(dealt, "sharding-groups-dealt")

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), [0] * n_shards
        for batch in batches:
            seq = []
            for shard in batch.column("shard").to_pylist():
                seq.append(seen[shard])
                seen[shard] += 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([part] * len(seq), pa.int32()), pa.array(seq, pa.int64())],
                                             [*batch.schema.names, "part", "seq"])

    placed = sized.join(dealt, "digest").select("doc_id", "size", "text_crc32", "shard")
    placed = stored(placed.mapInArrow(number, "doc_id long, size long, text_crc32 long, shard int, part int, seq long"), "sharding-numbered")
    return with_offsets(placed, "shard", "slot")


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """All stored documents in 16 shards of nearly equal bytes; the number of shards is fixed, so
    ``grown_shard`` is null."""
    return shard_documents(documents(spark, root)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
