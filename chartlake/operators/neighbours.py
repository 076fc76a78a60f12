"""Exact nearest neighbours of every row among all rows, by cells of descriptor space.

A tree of median splits, taken from a bounded sample, cuts the space into cells of like numbers of rows. Each row
first looks at its own cell. The distance to the last neighbour found there bounds how far any better one can be, so
the row is copied only to the other cells that its ball of this radius touches. Within a cell, smaller boxes spare
most comparisons in the same way. Equal rows are searched for once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from chartlake.session import stored

#: Rows in a cell at most, about; rows that the splits are taken from, and at least so many of them in a cell.
CELL_ROWS, SAMPLE_ROWS, SAMPLED_IN_CELL = 32_000, 100_000, 8
#: Rows in a box within a cell, about, and rows that look for neighbours at a time.
BOX_ROWS, BLOCK = 500, 500

_FOUND = "v array<double>, radius double, found array<struct<distance:double,id:string>>"
_FOUND_TYPE = pa.list_(pa.struct([("distance", pa.float64()), ("id", pa.string())]))


def cut_cells(sample: np.ndarray, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper corners of at least one and about ``n_cells`` boxes that fill the space without overlap (the lower
    side belongs to a box, the upper one does not)."""
    width = sample.shape[1]
    boxes = [(sample, np.full(width, -np.inf), np.full(width, np.inf))]
    done = []
    while boxes and len(boxes) + len(done) < n_cells:
        boxes.sort(key=lambda b: len(b[0]))
        rows, low, high = boxes.pop()
        spread = rows.max(axis=0) - rows.min(axis=0) if len(rows) else np.zeros(width)
        dim = int(np.argmax(spread))
        middle = np.median(rows[:, dim]) if len(rows) else 0
        left = rows[:, dim] < middle
        if len(rows) < 2 * SAMPLED_IN_CELL or not left.any():
            done.append((rows, low, high))
            continue
        upper, lower = high.copy(), low.copy()
        upper[dim] = lower[dim] = middle
        boxes += [(rows[left], low, upper), (rows[~left], lower, high)]
    corners = boxes + done
    return np.array([b[1] for b in corners]), np.array([b[2] for b in corners])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _places(v: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The number of the box that holds each row."""
    place = np.zeros(len(v), np.int32)
    for i in range(len(low)):
        place[((v >= low[i]) & (v < high[i])).all(axis=1)] = i
    return place


def _touching(v: np.ndarray, radius: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Rows whose ball of ``radius`` touches the box from ``low`` to ``high``."""
    gap = np.maximum(0, np.maximum(low - v, v - high))
    return np.flatnonzero(np.sqrt((gap * gap).sum(axis=1)) <= radius)


class CellIndex:
    """The points of one cell, each with its ids, in boxes."""

    def __init__(self, points: np.ndarray, ids: pa.ListArray):
        low, high = cut_cells(points, -(-len(points) // BOX_ROWS))
        box = _places(points, low, high)
        self.order = np.argsort(box, kind="stable")
        self.points = points[self.order]
        ids = ids.take(pa.array(self.order))
        self.first, self.ids = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy())]), ids.flatten()
        self.by_name = np.empty(len(self.ids), np.int64)
        self.by_name[pc.sort_indices(self.ids).to_numpy()] = np.arange(len(self.ids))
        ends = np.cumsum(np.bincount(box, minlength=len(low)))
        # Squared distances of a box's points to others are one product of matrices, near enough to discard most pairs.
        self.middle = points.mean(axis=0)
        centred = self.points - self.middle
        squares = (centred**2).sum(axis=1)
        self.largest = squares.max()
        factors = np.column_stack([-2 * centred, squares, np.ones(len(points))]).T
        # A box is no larger than its points need.
        self.boxes = [(a, np.ascontiguousarray(factors[:, a:b]), self.points[a:b].min(axis=0), self.points[a:b].max(axis=0))
                      for a, b in zip([0, *ends], ends) if b > a]

    def nearest(self, queries: np.ndarray, k: int, radius: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
        """For each query, its distance to the ``k``-th id (infinite if there are fewer) and the ``k`` nearest ids no farther
        than ``radius``, equal distances by id."""
        centred = queries - self.middle
        squares = (centred**2).sum(axis=1)
        factors = np.column_stack([centred, np.ones(len(queries)), squares])
        limit = radius**2 * (1 + 1e-9) + 1e-12 * (squares + self.largest)
        rows, points = [], []
        for begin, box, low, high in self.boxes:
            near = _touching(queries, radius * (1 + 1e-9), low, high)
            if len(near):
                i, j = np.divmod(np.flatnonzero(factors[near] @ box <= limit[near][:, None]), box.shape[1])
                rows.append(near[i])
                points.append(begin + j)
        row, point = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (rows, points))
        distance = np.zeros(len(row))
        for dim in range(queries.shape[1]):
            distance += (queries[row, dim] - self.points[point, dim])**2
        distance = np.sqrt(distance)
        within = distance <= radius[row]
        row, point, distance = row[within], point[within], distance[within]
        # One entry per id.
        n = self.first[point + 1] - self.first[point]
        name = np.repeat(self.first[point] - np.cumsum(n) + n, n) + np.arange(n.sum())
        row, distance = np.repeat(row, n), np.repeat(distance, n)
        order = np.lexsort((self.by_name[name], distance, row))
        row, name, distance = row[order], name[order], distance[order]
        first = np.searchsorted(row, np.arange(len(queries) + 1))
        best = np.arange(len(row)) - first[row] < k
        last = np.full(len(queries), np.inf)
        full = np.diff(first) >= k
        last[full] = distance[first[:-1][full] + k - 1]
        offsets = np.concatenate([[0], np.cumsum(np.minimum(np.diff(first), k))])
        found = pa.StructArray.from_arrays([pa.array(distance[best]), self.ids.take(pa.array(name[best]))], ["distance", "id"])
        return last, pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found)

    def reach(self, k: int) -> np.ndarray:
        """An upper bound of the distance from each point to its ``k``-th nearest, itself included."""
        out = np.full(len(self.points), np.inf)
        for begin, box, _, _ in self.boxes:
            own = slice(begin, begin + box.shape[1])
            if box.shape[1] >= k:
                for at in range(own.start, own.stop, BLOCK):
                    block = self.points[at:min(at + BLOCK, own.stop)]
                    centred = block - self.middle
                    squares = (centred**2).sum(axis=1)
                    distances = np.column_stack([centred, np.ones(len(block)), squares]) @ box
                    last = np.partition(distances, k - 1, axis=1)[:, k - 1]
                    out[at:at + len(block)] = np.sqrt(np.maximum(last, 0) + 1e-12 * (squares + self.largest))
        return out


def nearest_neighbours(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest other rows of each row of ``rows`` (id string, v array of numbers, all of one length and not null).

    Returns id, rank (from 1), neighbour_id and distance (Euclidean), equal distances by neighbour_id; fewer rows where there are
    fewer others. Ids are unique."""
    rows = stored(rows.select("id", F.col("v").cast("array<double>").alias("v")), "neighbours-rows")
    schema = "id string, rank int, neighbour_id string, distance double"
    # A row's nearest k + 1 include itself; of equal rows, no more than these can be needed.
    first = rows.withColumn("n", F.row_number().over(Window.partitionBy("v").orderBy("id"))).where(F.col("n") <= k + 1)
    points = stored(first.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")), "neighbours-points")
    n_points = points.count()
    if not n_points:
        return rows.sparkSession.createDataFrame([], schema)
    sample = np.array(points.orderBy(F.xxhash64("v"), "v").limit(SAMPLE_ROWS).select("v").toArrow()["v"].to_pylist())
    # Small tables are cut into enough cells to keep all cores busy.
    cores = rows.sparkSession.sparkContext.defaultParallelism
    low, high = cut_cells(sample, max(-(-n_points // CELL_ROWS), min(3 * cores, n_points // (4 * BOX_ROWS))))

    def cells_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_places(_matrix(batch["v"]), low, high)), batch["v"], batch["ids"]], ["cell", "v", "ids"])

    def within_cell(table: pa.Table) -> pa.Table:
        index = CellIndex(_matrix(table["v"]), table["ids"].combine_chunks())
        v, reach = table["v"].combine_chunks().take(pa.array(index.order)), index.reach(k + 1)
        parts = []
        for at in range(0, len(v), BLOCK):
            radius, found = index.nearest(index.points[at:at + BLOCK], k + 1, reach[at:at + BLOCK])
            parts.append(pa.table({"cell": table["cell"][at:at + BLOCK], "v": v[at:at + BLOCK], "radius": radius, "found": found.cast(_FOUND_TYPE)}))
        return pa.concat_tables(parts)

    placed = stored(points.mapInArrow(cells_of, "cell int, v array<double>, ids array<string>"), "neighbours-cells")
    own = stored(placed.groupBy("cell").applyInArrow(within_cell, f"cell int, {_FOUND}"), "neighbours-own")

    def touched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v, home, radius = _matrix(batch["v"]), batch["cell"].to_numpy(), batch["radius"].to_numpy()
            for i in range(len(low)):
                there = _touching(v, radius, low[i], high[i])
                there = there[home[there] != i]
                if len(there):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(there), i, np.int32)), batch["v"].take(pa.array(there)), pa.array(radius[there])], ["cell", "v", "radius"])

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A cell's points come first, then the rows that look for neighbours there."""
        held, cell, index = [], None, None
        for batch in batches:
            cells, asks = batch["cell"].to_numpy(), batch["ids"].is_null().to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero((np.diff(cells) != 0) | (asks[1:] != asks[:-1])) + 1).tolist(), len(cells)]
            for a, b in zip(cuts, cuts[1:]):
                if b == a:
                    continue
                if cells[a] != cell:
                    held, cell, index = [], cells[a], None
                part = batch.slice(a, b - a)
                if not asks[a]:
                    held.append(part)
                    continue
                if held:
                    points = pa.Table.from_batches(held)
                    held, index = [], CellIndex(_matrix(points["v"]), points["ids"].combine_chunks())
                for at in range(0, len(part) if index else 0, BLOCK):
                    block = part.slice(at, BLOCK)
                    found = index.nearest(_matrix(block["v"]), k + 1, block["radius"].to_numpy())[1]
                    some = pc.greater(found.value_lengths(), 0)
                    yield pa.RecordBatch.from_arrays([block["v"].filter(some), found.cast(_FOUND_TYPE).filter(some)], ["v", "found"])

    copies = own.select("cell", "v", "radius").mapInArrow(touched, "cell int, v array<double>, radius double")
    both = placed.withColumn("radius", F.lit(None).cast("double")).unionByName(copies, allowMissingColumns=True)
    both = both.repartition(len(low), "cell").sortWithinPartitions("cell", F.col("ids").isNull())
    other = both.mapInArrow(across, "v array<double>, found array<struct<distance:double,id:string>>")
    best = own.select("v", "found").union(other).groupBy("v").agg(F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k + 1).alias("found"))
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("id")), 1, k)
    return rows.join(stored(best, "neighbours-best"), "v").select("id", F.posexplode(others).alias("place", "near")).select(
        "id", (F.col("place") + 1).alias("rank"), F.col("near.id").alias("neighbour_id"), F.col("near.distance").alias("distance"))
