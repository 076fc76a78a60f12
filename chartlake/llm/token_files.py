"""Corpora as files of compressed token ids, in document order.

A token table is a Parquet folder with a row per frame: some whole documents, their lengths, and their
ids as a frame of ``id_codec``. Every frame can be read alone, so readers share out the frames freely.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from chartlake.llm.id_codec import decode_ids, encode_ids, frames_of
from chartlake.llm.tables import documents
from chartlake.llm.tokens import END_ID, vocabulary_path, word_encoder
from chartlake.session import new_work_dir

FRAME_IDS = 4_000_000
FRAME_SCHEMA = "part int, start long, n_ids long, doc_ids array<long>, lengths array<int>, frame binary"


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None, frame_ids: int = FRAME_IDS) -> None:
    """Encode every whole text of ``docs`` (doc_id, text, any others) to a new token table at ``path``.

    An end id follows each document; a null or empty text has no other. Documents are in ascending
    doc_id order, null ids first; rows that share an id stand together. A document is never split
    over frames, so a frame has ``frame_ids`` ids or as many as its last document takes it to."""
    source = vocabulary_path(vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(source), TaskContext.get().partitionId()
        end = np.array([END_ID], dtype="<u4").tobytes()
        ids_of = []

        def encoded() -> Iterator[bytes]:
            for batch in batches:
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                    ids_of.append(doc_id)
                    yield ids + end

        start = 0
        for ids, lengths in frames_of(encoded(), frame_ids):
            own, ids_of[:] = ids_of[:len(lengths)], ids_of[len(lengths):]
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.array([len(ids)], pa.int64()),
                 pa.array([own], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int32())), pa.array([encode_ids(ids)], pa.binary())],
                ["part", "start", "n_ids", "doc_ids", "lengths", "frame"])
            start += len(ids)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, FRAME_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token table: a row per document with doc_id, start (ids of all documents before it),
    n_tokens, ids_crc32, and ids as little-endian unsigned 32-bit integers. Fails on damaged blocks."""
    table = spark.read.schema(FRAME_SCHEMA).parquet(path)
    # One row per writing task: how many ids the tasks before it have written.
    sizes = table.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_ids(row["frame"]).tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                texts = [ids[4 * a:4 * b] for a, b in zip(starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"] + row["before"], pa.int64()),
                     pa.array(row["lengths"], pa.int64()), pa.array([zlib.crc32(x) for x in texts], pa.int64()), pa.array(texts, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids_crc32", "ids"])

    placed = table.join(F.broadcast(before), "part").select("start", "before", "doc_ids", "lengths", "frame")
    return placed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")


def token_file_digest(spark: SparkSession, root: str) -> DataFrame:
    """Write all stored documents to token files, read the files back, and describe each document."""
    path = new_work_dir(spark, "token-files")
    write_token_files(documents(spark, root), path)
    return read_token_files(spark, path).drop("ids")
