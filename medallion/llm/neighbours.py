"""Nearest neighbours by inner product, with a vantage-point tree per shard.

Vectors are extended by one component so that all have the length of the longest one; the
largest inner product with a query is then the smallest Euclidean distance, for which the
triangle inequality holds. Every shard of the vectors has a tree of its own. A search visits
the likelier side of each node first and the other side only if it can hold something
nearer than the worst of the neighbours found so far, whose distance is divided by
``relax``. One is exact; larger values visit less and may miss neighbours.

Equal vectors of a shard share one entry, with the smallest ids that any query could need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from medallion.llm.tables import read_table, stored

LEAF = 512
QUERY_BLOCK = 512
PAIR_BLOCK = 2048
ROUNDING = 1e-9


class Shard:
    """A vantage-point tree over the different vectors of one shard."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, k: int, relax: float) -> None:
        order = np.lexsort((ids, *vectors.T))
        new = np.ones(len(ids), bool)
        new[1:] = (vectors[order][1:] != vectors[order][:-1]).any(axis=1)
        first = np.flatnonzero(new)
        copies = np.diff(np.append(first, len(ids)))
        self.ids = [ids[order[a : a + min(n, k + 1)]] for a, n in zip(first, copies)]
        # The smallest id of each entry, and the one that stands in for it when a query has that id.
        self.first, self.second = np.array([i[0] for i in self.ids]), np.array([i[:2][-1] for i in self.ids])
        self.vectors = vectors[order[first]]
        rest = np.sqrt(np.maximum(longest**2 - (self.vectors**2).sum(axis=1), 0))
        self.points = np.hstack([self.vectors, rest[:, None]])
        self.longest, self.k, self.relax = longest, k, relax
        self.tree = self._grow(np.arange(len(self.points)))

    def _grow(self, rows: np.ndarray):
        if len(rows) <= LEAF:
            return rows
        vantage = self.points[rows[np.argmax(((self.points[rows] - self.points[rows].mean(axis=0)) ** 2).sum(axis=1))]]
        far = np.sqrt(((self.points[rows] - vantage) ** 2).sum(axis=1))
        half = np.argpartition(far, len(rows) // 2)
        near, away = half[: len(rows) // 2], half[len(rows) // 2 :]
        return vantage, far[near].max(), far[away].min(), self._grow(rows[near]), self._grow(rows[away])

    def search(self, query_ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query id, vector id, score) of the ``k`` best of this shard for each query."""
        lengths = (queries**2).sum(axis=1)
        rounding = ROUNDING * (lengths + self.longest**2)
        extended = np.hstack([queries, np.zeros((len(queries), 1))])
        keep = min(self.k, len(self.points))
        best = np.full((len(queries), keep), -np.inf)
        rows = np.zeros((len(queries), keep), np.int64)

        def meet(node: np.ndarray, who: np.ndarray) -> None:
            scores = queries[who] @ self.vectors[node].T
            # An entry that holds nothing but the query's own id.
            scores[(self.second[node] == self.first[node]) & (self.first[node] == query_ids[who, None])] = -np.inf
            better = scores.max(axis=1) >= best[who].min(axis=1) - rounding[who]
            who, scores = who[better], scores[better]
            cut = np.partition(np.hstack([best[who], scores]), -keep, axis=1)[:, -keep] - rounding[who]
            q, column = np.nonzero((scores >= cut[:, None]) & (scores > -np.inf))
            # Products of matrices round equal scores differently, so what may stay is computed pair by pair.
            exact = [
                (self.vectors[node[column[i : i + PAIR_BLOCK]]] * queries[who[q[i : i + PAIR_BLOCK]]]).sum(axis=1)
                for i in range(0, len(q), PAIR_BLOCK)
            ]
            q = np.concatenate([np.repeat(np.arange(len(who)), keep), q])
            score, entry = np.concatenate([best[who].ravel(), *exact]), np.concatenate([rows[who].ravel(), node[column]])
            lead = np.where(self.first[entry] == query_ids[who[q]], self.second[entry], self.first[entry])
            order = np.lexsort((lead, -score, q))
            place = np.arange(len(q)) - np.searchsorted(q[order], q[order])
            top = order[place < keep]
            best[who], rows[who] = score[top].reshape(-1, keep), entry[top].reshape(-1, keep)

        def visit(node, who: np.ndarray) -> None:
            if not len(who):
                return
            if isinstance(node, np.ndarray):
                meet(node, who)
                return
            vantage, inner, outer, near, away = node
            far = np.sqrt(np.maximum(((extended[who] - vantage) ** 2).sum(axis=1), 0))
            inside = far < (inner + outer) / 2
            visit(near, who[inside])
            visit(away, who[~inside])
            worst = lengths[who] + self.longest**2 - 2 * (best[who].min(axis=1) - rounding[who])
            reach = np.sqrt(np.maximum(worst, 0)) / self.relax
            visit(away, who[inside & (outer - far <= reach)])
            visit(near, who[~inside & (far - inner <= reach)])

        visit(self.tree, np.arange(len(queries)))
        out = []
        for q, query_id in enumerate(query_ids):
            entries = rows[q][best[q] > -np.inf]
            ids = np.concatenate([self.ids[0][:0], *(self.ids[e] for e in entries)])
            scores = np.repeat(best[q][: len(entries)], [len(self.ids[e]) for e in entries])
            ids, scores = ids[ids != query_id], scores[ids != query_id]
            top = np.lexsort((ids, -scores))[: self.k]
            out.append((np.full(len(top), query_id), ids[top], scores[top]))
        return tuple(np.concatenate(x) for x in zip(*out))


def usable(vector: Column) -> Column:
    """Whether a vector is not null, has only finite components and isn't all zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    relax: float = 1.0,
    shard_rows: int = 20_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` vectors with the largest inner product for each query.

    Ids are integers; ties go to the smaller id, and a query never finds its own id. Rows
    with a null id or an unusable vector take no part, and vectors only meet queries of
    their own length. A row that repeats an id with the same vector counts once; an id with
    several vectors can be found by each of them. Queries pass each shard's tree in blocks,
    so memory holds one shard and one block. Other columns are ignored.
    """

    def rows_of(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        return rows.where(F.col("id").isNotNull() & usable(F.col("v"))).withColumn("dim", F.size("v"))

    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    sizes = stored(rows_of(vectors).groupBy("dim").agg(F.count("*").alias("n"), F.max(length).alias("longest")), "sizes")
    sizes = sizes.withColumn("shards", F.ceil(F.col("n") / shard_rows).cast("int"))
    # Repeats would take up places among the best of a shard.
    data = rows_of(vectors).distinct().join(F.broadcast(sizes), "dim")
    data = data.withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int")).withColumn("kind", F.lit(0))
    asked = rows_of(queries).join(F.broadcast(sizes), "dim")
    asked = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))).withColumn("kind", F.lit(1))
    columns = ["dim", "shard", "kind", "id", "v", "longest"]
    both = data.select(*columns).unionByName(asked.select(*columns))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, key, held = None, None, []
        for batch in batches:
            cols = {n: batch.column(n) for n in columns}
            labels = np.stack([cols[n].to_numpy(zero_copy_only=False) for n in ("dim", "shard", "kind")], axis=1)
            cuts = np.flatnonzero((labels[1:] != labels[:-1]).any(axis=1)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(labels)]):
                dim, shard, kind = labels[a]
                ids = cols["id"][a:b].to_numpy(zero_copy_only=False)
                part = cols["v"][a:b].flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
                if (dim, shard) != key:
                    tree, key, held = None, (dim, shard), []
                if kind == 0:
                    held.append((ids, part))
                    continue
                if tree is None and held:
                    tree = Shard(*map(np.concatenate, zip(*held)), cols["longest"][a].as_py(), k, relax)
                    held = []
                for i in range(0, len(ids) if tree else 0, QUERY_BLOCK):
                    found = tree.search(ids[i : i + QUERY_BLOCK], part[i : i + QUERY_BLOCK])
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query_id", "id", "score"])

    dealt = both.repartition("dim", "shard").sortWithinPartitions("dim", "shard", "kind")
    found = dealt.mapInArrow(search, "query_id long, id long, score double").distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    found = nearest(vectors, vectors.where("vec_id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
