"""Nearest vectors by cosine, from short binary codes looked up piece by piece.

A learned rotation turns each vector into 64 bits that differ the more, the wider the angle between two
vectors is. The code is split into four substrings, each with a table from value to vectors. Codes that differ
in at most ``4 * (r + 1) - 1`` places differ in at most ``r`` within one substring, so looking up all values at
distance 0, 1, ... ``r`` of each substring finds every one of them. The vectors found are ranked by their exact
cosine. The radius grows until the angle to the last neighbour held, and a margin learned from a sample, lie
within it; so crowded places are left early and lonely queries look further.

Queries are taken in blocks of bounded size; each block meets all vectors where they are stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from chartlake.llm.tables import stored
from chartlake.sources.tables import read_table

BITS, PIECES = 64, 4
#: Vectors that the rotation and the margin are learned from, and how many of them serve as queries.
SAMPLE, SAMPLE_QUERIES = 8192, 512
#: Share of true neighbours in the sample whose code lies within the margin.
WITHIN = 0.98
#: Numbers in a block of queries, and in the vectors that a task indexes at a time.
BLOCK_VALUES = 4 << 20


def _cosines(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Cosine of each vector with ``query``. Row sums, unlike matrix products, give equal rows equal values."""
    dots, squares = (vectors * query).sum(axis=1), (vectors * vectors).sum(axis=1)
    return dots / (np.sqrt(squares) * np.sqrt((query * query).sum()))


@dataclass(frozen=True)
class BinaryCode:
    """64 signs of a rotated vector, and by how much codes of neighbours may differ beyond their angle."""

    centre: np.ndarray
    rotation: np.ndarray
    margin: float = 0.0

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """One unsigned 64-bit code per vector, whatever its length."""
        units = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
        return np.packbits((units - self.centre) @ self.rotation > 0, axis=1).view(np.uint64).ravel()

    def radius(self, cosine: float) -> float:
        """Number of places in which the code of a vector at this cosine may differ."""
        return BITS * np.arccos(np.clip(cosine, -1, 1)) / np.pi + self.margin


def fit_code(sample: np.ndarray, k: int, rounds: int = 30, seed: int = 5) -> BinaryCode:
    """Learn the rotation that leaves the sample's main directions closest to their own signs, then the margin
    from the sample's true neighbours."""
    rng = np.random.default_rng(seed)
    units = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centre = units.mean(axis=0)
    _, directions = np.linalg.eigh((units - centre).T @ (units - centre))
    directions = directions[:, ::-1][:, :BITS]
    turned = (units - centre) @ directions
    rotation = np.linalg.qr(rng.normal(size=(BITS, BITS)))[0][:directions.shape[1]]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(turned.T @ np.where(turned @ rotation > 0, 1.0, -1.0), full_matrices=False)
        rotation = left @ right
    code = BinaryCode(centre, directions @ rotation)
    codes, beyond = code.encode(sample), []
    for i in range(min(SAMPLE_QUERIES, len(sample))):
        cosines = _cosines(sample, sample[i])
        cosines[i] = -2
        near = np.argsort(-cosines)[:min(k, len(sample) - 1)]
        beyond.append(np.bitwise_count(codes[near] ^ codes[i]) - BITS * np.arccos(np.clip(cosines[near], -1, 1)) / np.pi)
    beyond = np.concatenate(beyond) if beyond else np.zeros(0)
    return BinaryCode(centre, directions @ rotation, max(0.0, float(np.quantile(beyond, WITHIN))) if len(beyond) else float(BITS))


_VALUES = np.arange(1 << BITS // PIECES, dtype=np.uint16)
#: Values of a substring by their number of set bits.
_RINGS = [_VALUES[np.bitwise_count(_VALUES) == n] for n in range(BITS // PIECES + 1)]


class SubstringTables:
    """Vectors by each substring of their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, code: BinaryCode):
        self.ids, self.vectors, self.code = ids, vectors, code
        self.codes = code.encode(vectors)
        parts = self.codes[:, None].view(np.uint16)
        self.order = [np.argsort(p, kind="stable") for p in parts.T]
        self.begins = [np.concatenate([[0], np.cumsum(np.bincount(p, minlength=len(_VALUES)))]) for p in parts.T]
        self.used = [np.unique(p) for p in parts.T]

    def _at(self, piece: int, value: np.uint16, distance: int) -> np.ndarray:
        """Rows whose substring differs from ``value`` in ``distance`` places. Far out, comparing the values in use is
        shorter than trying all."""
        used, ring = self.used[piece], _RINGS[distance]
        values = ring ^ value if len(ring) < len(used) else used[np.bitwise_count(used ^ value) == distance]
        begins = self.begins[piece][values]
        sizes = self.begins[piece][values.astype(np.int64) + 1] - begins
        places = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return self.order[piece][places]

    def search(self, own: int, query: np.ndarray, code: np.uint64, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (cosines and ids, nearest first) after these vectors, without any of id ``own``."""
        seen = self.ids == own
        parts = np.array([code]).view(np.uint16)
        waiting = np.zeros(0, np.int64)
        for distance in range(BITS // PIECES + 1):
            for piece, value in enumerate(parts):
                rows = self._at(piece, value, distance)
                rows = rows[~seen[rows]]
                seen[rows] = True
                waiting = np.concatenate([waiting, rows])
            radius = PIECES * (distance + 1) - 1
            within = np.bitwise_count(self.codes[waiting] ^ code) <= radius
            rows, waiting = waiting[within], waiting[~within]
            if len(rows):
                cosines = np.concatenate([best[0], _cosines(self.vectors[rows], query)])
                ids = np.concatenate([best[1], self.ids[rows]])
                if len(ids) > k:
                    close = cosines >= np.partition(cosines, len(cosines) - k)[-k]
                    cosines, ids = cosines[close], ids[close]
                first = np.lexsort((ids, -cosines))[:k]
                best = cosines[first], ids[first]
            if len(best[0]) == k and radius >= self.code.radius(best[0][-1]):
                break
        return best


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest cosine for each query, among all of ``vectors`` but those of the query's own id.

    Both have vec_id (long) and embedding (array of numbers). Returns query_id, rank (from 1), vec_id and score (the
    exact cosine), equal scores by vec_id; fewer rows where there are fewer vectors. Ids or vectors that are null,
    vectors of zeros and those with null or non-finite numbers take no part, nor do vectors whose length is not the
    most frequent one. Repeated rows of ``vectors`` are found each; repeated queries count once. No input column but these two is read.

    The code is fitted on ``SAMPLE`` vectors; every vector is indexed. A neighbour is missed only if its code
    differs by more than its angle and the learned margin allow."""
    spark = vectors.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        values = F.col("embedding").cast("array<double>")
        finite = F.forall(values, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        return df.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("embedding")).where(
            F.col("vec_id").isNotNull() & finite & F.exists(values, lambda x: x != 0))

    schema = "query_id long, rank int, vec_id long, score double"
    widths = usable(vectors).groupBy(F.size("embedding").alias("width")).agg(F.count(F.lit(1)).alias("n"))
    common = widths.orderBy(F.desc("n"), "width").first()
    if common is None:
        return spark.createDataFrame([], schema)
    width = common["width"]
    vectors, queries = (usable(df).where(F.size("embedding") == width) for df in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    code = fit_code(_matrix(sample["embedding"].combine_chunks(), width), k)
    n_blocks = -(-queries.count() * width // BLOCK_VALUES)
    rows = max(1, BLOCK_VALUES // width)

    def search(block: DataFrame) -> DataFrame:
        table = block.dropDuplicates(["vec_id"]).toArrow()
        asked, wanted = table["vec_id"].to_numpy(), _matrix(table["embedding"].combine_chunks(), width)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            none = np.zeros(0), np.zeros(0, np.int64)
            best = [none] * len(asked)
            codes = code.encode(wanted)

            def take(held: list[pa.RecordBatch]) -> None:
                ids = np.concatenate([b.column(0).to_numpy() for b in held])
                index = SubstringTables(ids, np.concatenate([_matrix(b.column(1), width) for b in held]), code)
                for i, own in enumerate(asked):
                    best[i] = index.search(own, wanted[i], codes[i], best[i], k)

            held: list[pa.RecordBatch] = []
            for batch in batches:
                held.append(batch)
                if sum(b.num_rows for b in held) >= rows:
                    take(held)
                    held = []
            if held:
                take(held)
            for i in range(0, len(asked), 4096):
                part = best[i:i + 4096]
                sizes = [len(ids) for _, ids in part]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(asked[i:i + 4096], sizes), pa.int64()), pa.array(np.concatenate([p[1] for p in part]), pa.int64()),
                                                  pa.array(np.concatenate([p[0] for p in part]), pa.float64())], ["query_id", "vec_id", "score"])

        return vectors.mapInArrow(run, "query_id long, vec_id long, score double")

    blocks = [stored(search(queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)) == b)), "nearest-vectors") for b in range(n_blocks)]
    if not blocks:
        return spark.createDataFrame([], schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.union, blocks).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth stored embedding."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))
