"""The best documents for each item of a set of texts, by weighted term overlap.

Documents are cut into terms once; what is kept of each is its length and how often it has the items' terms. Each
task then lays these over a grid of terms by documents, as a treap-like quadtree: every cell that is not empty holds
the largest impact (the score that one occurrence of the term in an item adds) below it, and finds its children by
counting bits. An item descends from the root along the rows of all its terms at once. Ranges of documents are opened
in order of the sum of their cells' maxima, until no range left can beat the worst document held. Best documents
carry over from grid to grid, so later grids are mostly cut off near their root.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from chartlake.llm.tables import stored
from chartlake.sources.tables import read_table

#: Other ASCII characters than letters and digits part terms; of letters, only A-Z are lower-cased.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Bytes of items searched for at a time; documents in a grid; ranges opened at a time.
BLOCK_BYTES, GRID_DOCUMENTS, OPENED = 4 << 20, 1 << 15, 64


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, repeats included."""
    return text.encode().translate(_TERM_BYTES).split() if text else []


class ImpactGrid:
    """A quadtree over rows (terms) and columns (documents) of positive values, with the maximum of each cell.

    Level 0 is the whole grid. For each cell that is not empty, a level has a mask of its four quadrants (two bits of
    rows, then columns) and the place of its first child in the next level."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.depth = max(1, int(max(rows.max(initial=1), columns.max(initial=1))).bit_length())
        key = np.zeros(len(rows), np.int64)
        for bit in range(self.depth):
            key |= (rows.astype(np.int64) >> bit & 1) << 2 * bit + 1 | (columns.astype(np.int64) >> bit & 1) << 2 * bit
        order = np.argsort(key)
        key, most = key[order], values[order]
        self.most, self.masks, self.first = [most], [], []
        for _ in range(self.depth):
            begins = np.flatnonzero(np.concatenate([[True], key[1:] >> 2 != key[:-1] >> 2])) if len(key) else np.zeros(0, np.int64)
            self.masks.insert(0, np.add.reduceat(1 << (key & 3), begins).astype(np.uint8) if len(key) else np.zeros(0, np.uint8))
            self.first.insert(0, begins.astype(np.int32))
            most = np.maximum.reduceat(most, begins) if len(key) else most
            self.most.insert(0, most)
            key = key[begins] >> 2

    def children(self, level: int, cells: np.ndarray, rows: np.ndarray, right: int) -> np.ndarray:
        """The child of each cell on the way to its row, in the left or right half of its columns; -1 where empty."""
        quadrant = (rows >> self.depth - 1 - level & 1) * 2 + right
        masks = np.where(cells >= 0, self.masks[level][cells], 0)
        before = np.bitwise_count(masks & (1 << quadrant) - 1)
        return np.where(masks >> quadrant & 1 == 1, self.first[level][cells] + before, -1)

    def best(self, rows: np.ndarray, times: np.ndarray, ids: np.ndarray, held: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """``held`` (scores and ids, best first) after the documents of this grid; ``ids`` has their ids by column.
        A document's score is the sum over ``rows`` of its value there times ``times``."""
        if not len(self.most[0]):
            return held
        # Waiting ranges by level: first column, bound and the cell of each row.
        waiting = {0: (np.zeros(1, np.int64), np.array([self.most[0][0] * times.sum()]), np.zeros((1, len(rows)), np.int64))}
        while waiting:
            least = held[0][-1] if len(held[0]) == k else 1
            level = max(waiting, key=lambda i: (waiting[i][1].max(), i))
            column, bound, cells = waiting.pop(level)
            if bound.max() < least:
                break
            alive = np.flatnonzero(bound >= least)
            alive = alive[np.argsort(-bound[alive], kind="stable")]
            use, rest = alive[:OPENED], alive[OPENED:]
            if len(rest):
                waiting[level] = column[rest], bound[rest], cells[rest]
            if level == self.depth:
                scores, found = np.concatenate([held[0], bound[use]]), np.concatenate([held[1], ids[column[use]]])
                first = np.lexsort((found, -scores))[:k]
                held = scores[first], found[first]
                continue
            below = [self.children(level, cells[use], rows, right) for right in (0, 1)]
            new = np.concatenate([column[use] * 2, column[use] * 2 + 1]), np.concatenate(below)
            bounds = np.where(new[1] >= 0, self.most[level + 1][new[1]], 0) @ times
            some = bounds >= least
            if some.any():
                more = new[0][some], bounds[some], new[1][some]
                waiting[level + 1] = tuple(np.concatenate(c) for c in zip(waiting[level + 1], more)) if level + 1 in waiting else more
        return held


def _count_terms(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """doc_id, length in terms, and the numbers and counts of the wanted terms, of each document with a term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = number.keys()
        for batch in batches:
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                ids, sizes, found, times, ends = [], [], [], [], [0]
                for own, text in zip(part.column(0).to_pylist(), part.column(1)):
                    words = terms(text.as_py())
                    if words:
                        counts = Counter(words)
                        shared = counts.keys() & wanted
                        found += [number[w] for w in shared]
                        times += [counts[w] for w in shared]
                        ids.append(own)
                        sizes.append(len(words))
                        ends.append(len(found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, pa.array(found, pa.int32())), pa.ListArray.from_arrays(ends, pa.array(times, pa.int32()))],
                    ["doc_id", "n", "terms", "times"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, terms array<int>, times array<int>")


def _document_counts(counted: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term occurs; only sums per term leave the tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    out = np.zeros(n_terms, np.int64)
    sums = counted.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out[sums["term"].to_numpy()] = sums["n"].to_numpy()
    return out


def _search_block(docs: DataFrame, items: list[tuple[int, list[bytes]]], k: int) -> DataFrame:
    vocabulary = sorted({w for _, words in items for w in words})
    counted = stored(_count_terms(docs, {w: i for i, w in enumerate(vocabulary)}), "ranked-search-terms")
    n_documents, length = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in _document_counts(counted, len(vocabulary)).tolist()], np.int64)
    # Terms of like weight lie side by side, so that the maxima of joint cells stay close to each one's own.
    row_of = np.empty(len(vocabulary), np.int64)
    row_of[np.argsort(-weights, kind="stable")] = np.arange(len(vocabulary))
    place = {w: int(row_of[i]) for i, w in enumerate(vocabulary)}
    asked = [(item, *(np.array(x, np.int64) for x in zip(*Counter(place[w] for w in words).items()))) for item, words in items if words]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64),) * 2] * len(asked)

        def take(table: pa.Table) -> None:
            ids, sizes = (table[c].to_numpy() for c in ("doc_id", "n"))
            found, times = (np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy() for c in table[name].chunks)]) for name in ("terms", "times"))
            column = np.repeat(np.arange(len(ids)), np.concatenate([c.value_lengths().to_numpy() for c in table["terms"].chunks]))
            middle = 75 + 25 * sizes * n_documents // length
            impact = weights[found] * (10**9 * times // (1000 * times + 12 * middle[column]))
            some = impact > 0
            grid = ImpactGrid(row_of[found[some]], column[some], impact[some])
            for i, (_, rows, repeats) in enumerate(asked):
                best[i] = grid.best(rows, repeats, ids, best[i], k)

        held: list[pa.RecordBatch] = []
        for batch in batches:
            for begin in range(0, batch.num_rows, GRID_DOCUMENTS):
                held.append(batch.slice(begin, GRID_DOCUMENTS))
                if sum(b.num_rows for b in held) >= GRID_DOCUMENTS:
                    take(pa.Table.from_batches(held))
                    held = []
        if held:
            take(pa.Table.from_batches(held))
        item = np.repeat(np.array([i for i, _, _ in asked], np.int64), [len(b[0]) for b in best])
        scores, ids = (np.concatenate([np.zeros(0, np.int64), *(b[i] for b in best)]) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids), pa.array(scores)], ["item", "doc_id", "score"])

    return counted.mapInArrow(run, "item long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each row of ``items`` (item_id, text).

    With N documents that have a term, L terms in all of them, and a term in df of them, the term weighs
    w = floor(1000 ln((2N + 2) / (2 df + 1))). Each time an item has it, a document of n terms that has it tf times gains
    w * (10^9 tf div (1000 tf + 12 m)), m being 75 + 25 n N div L.

    Returns item_id, rank (from 1), doc_id and score; equal scores by doc_id. Null or empty texts have no terms, and
    documents without an id do not count. Each row is a document, or an item, of its own, repeated ones too; items that share an id are
    each ranked. No other input column is read. Without items or matches there are no rows.

    Items are taken in blocks of bounded size, each of which reads all documents."""
    spark = docs.sparkSession
    docs = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    items = items.select("item_id", "text").where(F.col("text").isNotNull())
    n_blocks = -(-(items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0) // BLOCK_BYTES)
    found = []
    for block in range(n_blocks):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block).toArrow()
        asked = [(i, terms(text)) for i, text in enumerate(table["text"].to_pylist())]
        ids = spark.createDataFrame(table.select(["item_id"]).append_column("item", pa.array(range(len(asked)), pa.int64())))
        best = stored(_search_block(docs, asked, k), "ranked-search")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        found.append(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                     .join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))
    nothing = items.where(F.lit(False)).select("item_id", F.lit(0).alias("rank"), *(F.lit(0).cast("long").alias(c) for c in ("doc_id", "score")))
    return reduce(DataFrame.union, found, nothing)


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The twenty stored documents closest to each benchmark item."""
    return rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
