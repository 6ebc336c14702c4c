"""Near-duplicate vectors by cosine, found with an epsilon grid order join.

Vectors are scaled to length one, so that a least cosine becomes a largest distance, epsilon.
They are sorted by their cells in a grid of that width over the leading principal directions,
and cut into intervals of that order. Two intervals are compared unless their bounding boxes
lie further apart than epsilon; inside a comparison both are halved again and again, and
distant halves are skipped in the same way. Only what is left is multiplied out. Skipping never
loses a link: a distance along some directions is never larger than the whole distance.

Equal vectors are compared once and counted by their number. A comparison returns a number of
links per vector and a spanning forest of the links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from medallion.llm.components import connected_components
from medallion.llm.neighbours import usable
from medallion.llm.tables import read_table, salted_lookup, stored

DIRECTIONS = 8
LEAF = 512
# How many components (of eight bytes) the vectors of one interval have at most.
INTERVAL_VALUES = 1 << 20
ROUNDING = 1e-9


def matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors of equal length as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def lists(rows: np.ndarray) -> pa.ListArray:
    """The inverse of :func:`matrix`."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def principal_directions(vectors: DataFrame) -> dict[int, np.ndarray]:
    """For each vector length, the directions in which the unit vectors differ most, one per column.

    Sums of products are taken in every task; the driver gets one matrix per vector length.
    """

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            for dim in np.unique(dims):
                part = unit(matrix(batch.column("v").filter(pa.array(dims == dim))))
                part = np.hstack([np.ones((len(part), 1)), part])
                sums[dim] = sums.get(dim, 0) + part.T @ part
        for dim, values in sums.items():
            at = np.arange(values.size)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(values.size, dim)), pa.array(at), pa.array(values.ravel())], ["dim", "at", "value"])

    sums = vectors.select("dim", "v").mapInArrow(moments, "dim int, at long, value double")
    found: dict[int, np.ndarray] = {}
    for dim, at, value in sums.groupBy("dim", "at").agg(F.sum("value")).collect():
        found.setdefault(dim, np.zeros((dim + 1) ** 2))[at] = value
    for dim, values in found.items():
        products = values.reshape(dim + 1, dim + 1) / values[0]
        spread = products[1:, 1:] - np.outer(products[0, 1:], products[0, 1:])
        found[dim] = np.linalg.eigh(spread)[1][:, ::-1][:, :DIRECTIONS]
    return found


class Comparison:
    """Links within one interval, or between two, of vectors in grid order."""

    def __init__(self, units: np.ndarray, places: np.ndarray, copies: np.ndarray, least_cosine: float) -> None:
        self.units, self.places, self.copies = units, places, copies.astype(float)
        self.least, self.reach = least_cosine, 2 - 2 * least_cosine + ROUNDING
        self.links = np.zeros(len(units))
        self.parent = np.arange(len(units))
        self.forest: list[tuple[int, int]] = []
        self.boxes: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def _box(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        if (a, b) not in self.boxes:
            self.boxes[a, b] = self.places[a:b].min(axis=0), self.places[a:b].max(axis=0)
        return self.boxes[a, b]

    def _distant(self, a: int, b: int, c: int, d: int) -> bool:
        (low, high), (other_low, other_high) = self._box(a, b), self._box(c, d)
        gap = np.maximum(0, np.maximum(low - other_high, other_low - high))
        return (gap**2).sum() > self.reach

    def within(self, a: int, b: int) -> None:
        if b - a <= LEAF:
            self._compare(a, b, a, b)
            return
        middle = (a + b) // 2
        self.within(a, middle)
        self.within(middle, b)
        self.between(a, middle, middle, b)

    def between(self, a: int, b: int, c: int, d: int) -> None:
        if a == b or c == d or self._distant(a, b, c, d):
            return
        if max(b - a, d - c) <= LEAF:
            self._compare(a, b, c, d)
        elif b - a >= d - c:
            self.between(a, (a + b) // 2, c, d)
            self.between((a + b) // 2, b, c, d)
        else:
            self.between(a, b, c, (c + d) // 2)
            self.between(a, b, (c + d) // 2, d)

    def _compare(self, a: int, b: int, c: int, d: int) -> None:
        near = self.units[a:b] @ self.units[c:d].T >= self.least
        if a == c:
            np.fill_diagonal(near, False)
        if not near.any():
            return
        self.links[a:b] += near @ self.copies[c:d]
        if a != c:
            self.links[c:d] += self.copies[a:b] @ near
        while True:
            apart = near & (self.parent[a:b, None] != self.parent[None, c:d])
            column = np.flatnonzero(apart.any(axis=0))
            if not len(column):
                return
            for x, y in zip((a + apart[:, column].argmax(axis=0)).tolist(), (c + column).tolist()):
                self._unite(x, y)
            while (up := self.parent[self.parent]).tobytes() != self.parent.tobytes():
                self.parent = up

    def _unite(self, x: int, y: int) -> None:
        parent, a, b = self.parent, x, y
        while parent[a] != a:
            a = parent[a]
        while parent[b] != b:
            b = parent[b]
        if a != b:
            parent[max(a, b)] = min(a, b)
            self.forest.append((x, y))


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The rows of each run of equal keys, as one batch; runs may span the batches they come in."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if held and b > a and held[-1].column(key)[-1].as_py() != keys[a]:
                yield _joined(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def _compare_cells(least_cosine: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each cell: (node, null, number of links) per linked vector, and (node, node, 0) per link of the forest."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _runs(batches, "cell"):
            side, node = cell.column("interval").to_numpy(), cell.column("node").to_numpy()
            found = Comparison(matrix(cell.column("v")), matrix(cell.column("place")), cell.column("n").to_numpy(), least_cosine)
            first = int(np.searchsorted(side, side[0], "right"))
            if cell.column("alone")[0].as_py():
                found.within(0, len(side))
            else:
                found.between(0, first, first, len(side))
            linked = np.flatnonzero(found.links)
            a, b = np.array(found.forest, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([node[linked], node[a]])),
                    pa.concat_arrays([pa.nulls(len(linked), pa.int64()), pa.array(node[b])]),
                    pa.array(np.concatenate([found.links[linked].astype(np.int64), np.zeros(len(a), np.int64)])),
                ],
                ["a", "b", "links"],
            )

    return compare


def in_grid_order(vectors: DataFrame, least_cosine: float) -> DataFrame:
    """``vectors`` scaled to length one, with ``place``, a unique ``node`` and ``interval``.

    ``place`` holds the coordinates along the principal directions, and ``interval`` numbers
    the stretches of the grid order within each ``part`` and vector length.
    """
    directions = principal_directions(vectors)
    width = max(np.sqrt(2 - 2 * least_cosine), ROUNDING)
    columns = ["part", "dim", "key", "first_id", "n"]

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            for dim in np.unique(dims):
                rows = batch.filter(pa.array(dims == dim))
                units = unit(matrix(rows.column("v")))
                places = units @ directions[dim]
                made = [lists(m) for m in (units, places, np.floor(places / width).astype(np.int32))]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in columns), *made], [*columns, "v", "place", "cell"])

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            node = (partition << 33) + at + np.arange(batch.num_rows)
            at += batch.num_rows
            kept = [batch.column(c) for c in (*columns, "v", "place")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(node)], [*columns, "v", "place", "node"])

    fields = [*vectors.select(*columns, "v").schema, T.StructField("place", T.ArrayType(T.DoubleType()))]
    rows = vectors.mapInArrow(located, T.StructType([*fields, T.StructField("cell", T.ArrayType(T.IntegerType()))]))
    order = ["part", "dim", "cell", "key"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = rows.mapInArrow(numbered, T.StructType([*fields, T.StructField("node", T.LongType())]))
    rows = stored(rows, "grid_order").withColumn("task", F.shiftright("node", 33))
    # A stretch of a part in one task: there are about as many as tasks and parts together.
    stretches = rows.groupBy("part", "dim", "task").agg(F.count("*").alias("rows"), F.min("node").alias("start"))
    before = F.sum("rows").over(Window.partitionBy("part", "dim").orderBy("task")) - F.col("rows")
    stretches = stored(stretches.select("part", "dim", "task", "start", before.alias("before")), "stretches")
    length = F.greatest(F.lit(LEAF), F.floor(F.lit(INTERVAL_VALUES) / F.col("dim")))
    interval = F.floor((F.col("before") + F.col("node") - F.col("start")) / length)
    return rows.join(stretches, ["part", "dim", "task"]).withColumn("interval", interval).drop("task", "start", "before")


def near_pairs_of_intervals(rows: DataFrame, least_cosine: float) -> DataFrame:
    """(part, dim, interval, cell, alone): each comparison of intervals as a ``cell`` with one or two intervals."""
    ends = [f(F.get("place", F.lit(k))).alias(f"{name}{k}") for k in range(DIRECTIONS) for name, f in (("low", F.min), ("high", F.max))]
    boxes = stored(rows.groupBy("part", "dim", "interval").agg(*ends), "intervals")
    a, b = boxes.alias("a"), boxes.alias("b")
    gaps = [
        F.coalesce(F.greatest(F.lit(0.0), F.col(f"a.low{k}") - F.col(f"b.high{k}"), F.col(f"b.low{k}") - F.col(f"a.high{k}")), F.lit(0.0))
        for k in range(DIRECTIONS)
    ]
    near = sum((g * g for g in gaps), F.lit(0.0)) <= 2 - 2 * least_cosine + ROUNDING
    same = (F.col("a.part") == F.col("b.part")) & (F.col("a.dim") == F.col("b.dim"))
    pairs = a.join(b, same & (F.col("a.interval") <= F.col("b.interval")) & near).select(
        "a.part", "a.dim", F.array_distinct(F.array("a.interval", "b.interval")).alias("both")
    )
    # Stored, so that each comparison keeps its number.
    pairs = stored(pairs.withColumn("cell", F.monotonically_increasing_id()), "comparisons")
    return pairs.select("part", "dim", "cell", (F.size("both") == 1).alias("alone"), F.explode("both").alias("interval"))


def near_duplicate_vectors(
    df: DataFrame,
    least_cosine: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    part_col: str = "label",
) -> DataFrame:
    """(id, links, component) for each row: how many other rows it is linked to, and its group's smallest id.

    Rows are linked if their ``part_col`` is equal and their cosine, in double precision, is
    ``least_cosine`` or more; a group is all that links reach. Every row counts, also one that
    repeats another. A row is linked with nothing, and is its own group, if its id or part is null,
    or its vector is null, all zeros, of another length, or holds a null, NaN or infinite
    component. Ids are integers. Other columns are ignored.
    """
    rows = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(part_col).alias("part"), F.col(vector_col).cast("array<double>").alias("v")
    )
    # Adding zero turns negative zeros, which are equal but hash differently, into plain ones.
    rows = rows.withColumn("v", F.transform("v", lambda x: x + 0.0)).withColumn("dim", F.size("v"))
    # Two hashes of 64 bits stand for a vector and its part.
    rows = rows.withColumn("key", F.struct(F.xxhash64("part", "v").alias("x"), F.xxhash64(F.lit(1), "v", "part").alias("y")))
    taken = rows.where(F.col("id").isNotNull() & F.col("part").isNotNull() & usable(F.col("v")))
    distinct = taken.groupBy("part", "dim", "key", "v").agg(F.min("id").alias("first_id"), F.count("*").alias("n"))
    ordered = stored(in_grid_order(stored(distinct, "distinct_vectors"), least_cosine), "ordered")
    cells = ordered.join(near_pairs_of_intervals(ordered, least_cosine), ["part", "dim", "interval"])
    cells = cells.select("cell", "interval", "node", "alone", "n", "v", "place")
    dealt = cells.repartition(F.col("cell")).sortWithinPartitions("cell", "interval", "node")
    found = stored(dealt.mapInArrow(_compare_cells(least_cosine), "a long, b long, links long"), "links")

    groups = connected_components(found.where("b is not null").select("a", "b"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    vectors = ordered.select("key", "node", "first_id", "n").join(groups, "node", "left").join(links, "node", "left")
    vectors = stored(
        vectors.select(
            "key",
            "first_id",
            F.coalesce("component", "node").alias("group"),
            (F.col("n") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
        ),
        "linked_vectors",
    )
    smallest = vectors.groupBy("group").agg(F.min("first_id").alias("component"))
    vectors = stored(salted_lookup(vectors, smallest, "group", F.col("key")).select("key", "links", "component"), "grouped")
    alone = F.col("id").isNull() | F.col("part").isNull()
    rows = rows.select("id", F.when(~alone, F.col("key")).alias("key"))
    return salted_lookup(rows, vectors, "key", F.col("id")).select(
        "id", F.coalesce("links", F.lit(0).cast("long")).alias("links"), F.coalesce("component", "id").alias("component")
    )


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's number of near duplicates with its label, its group, and whether it is the one to keep."""
    found = near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select(
        F.col("id").alias("vec_id"),
        F.col("links").alias("n_links"),
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )
