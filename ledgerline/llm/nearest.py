"""Approximate nearest neighbours with a hierarchical k-means tree searched best bin first.

The tree is fitted on a bounded sample and every vector is filed under a leaf.  A query walks
the tree through a priority queue, nearest centre first, and visits as many leaves as queries of
the sample needed to reach the wanted recall against brute force, and more if those hold too few
vectors.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import durable
from ledgerline.llm.vectors import blocks, by_length, sample_matrix, unpack, usable

NEIGHBOURS = 10
#: Vectors on which tree and number of visits are fitted at most; all vectors are indexed.
SAMPLE = 20_000
BRANCHES, LEAF, RECALL, TRIALS = 8, 128, 0.97, 300
#: Neighbours that a task gathers before it keeps only the nearest of each query, about.
TOGETHER = 1 << 20


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)


class KMeansTree:
    """Nodes are (centres, children); a child is a node's number, or minus a leaf's number less one."""

    def __init__(self, sample: np.ndarray, seed: int = 5):
        self.nodes, self.leaves, self.draw = [], 0, np.random.default_rng(seed)
        self._split(sample)
        self.visits = self._calibrate(sample)

    def _split(self, x: np.ndarray) -> int:
        if len(x) > LEAF or not self.nodes:
            centres = x[self.draw.choice(len(x), min(BRANCHES, len(x)), replace=False)]
            for _ in range(8):
                near = squares(x, centres).argmin(1)
                centres = np.array([x[near == k].mean(0) if (near == k).any() else c for k, c in enumerate(centres)])
            near = squares(x, centres).argmin(1)
            if np.bincount(near).max() < len(x) or not self.nodes:
                at = len(self.nodes)
                self.nodes.append(None)
                self.nodes[at] = (centres, [self._split(x[near == k]) for k in range(len(centres))])
                return at
        self.leaves += 1
        return -self.leaves

    def leaf(self, x: np.ndarray) -> np.ndarray:
        out, todo = np.zeros(len(x), np.int64), [(0, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if node < 0:
                out[rows] = -node - 1
            elif len(rows):
                centres, children = self.nodes[node]
                near = squares(x[rows], centres).argmin(1)
                todo += [(child, rows[near == k]) for k, child in enumerate(children)]
        return out

    def order(self, query: np.ndarray, visits: int, held: np.ndarray | None = None, least: int = 0) -> list[int]:
        """The first ``visits`` leaves that a best-bin-first walk meets, and those after until ``least`` vectors are met.

        ``held`` counts the vectors of each leaf.
        """
        heap, met, found = [(0.0, 0)], [], 0
        while heap and (len(met) < visits or found < least):
            _, node = heapq.heappop(heap)
            if node < 0:
                met.append(-node - 1)
                found += 0 if held is None else held[-node - 1]
                continue
            centres, children = self.nodes[node]
            for far, child in zip(((centres - query) ** 2).sum(1), children):
                heapq.heappush(heap, (float(far), child))
        return met

    def _calibrate(self, sample: np.ndarray) -> int:
        chosen, leaf, needed = self.draw.choice(len(sample), min(TRIALS, len(sample)), replace=False), self.leaf(sample), []
        for i in chosen:
            far = squares(sample[i : i + 1], sample)[0]
            far[i] = np.inf
            place = np.empty(self.leaves, np.int64)
            place[self.order(sample[i], self.leaves)] = np.arange(self.leaves)
            needed += list(place[leaf[np.argsort(far)[: min(NEIGHBOURS, len(sample) - 1)]]] + 1)
        return int(np.quantile(needed, RECALL, method="higher")) if needed else self.leaves


def _closest(found: list[tuple[np.ndarray, ...]], k: int) -> pa.RecordBatch:
    """The ``k`` nearest of each query among pieces of (query ids, ids, distances); ties go to the smaller id."""
    query, ids, far = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((ids, far, query))
    ranked = query[order]
    order = order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]
    return pa.RecordBatch.from_arrays([pa.array(x[order]) for x in (query, ids, far)], ["query_id", "vec_id", "score"])


def _search(k: int):
    """Compares blocks of vectors with the blocks of queries beside them; a task gives each query's ``k`` nearest once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for row in zip(*batch.columns):
                (ids, x), (asking, q) = unpack(*row[:2]), unpack(*row[2:])
                far = squares(q, x)
                far[asking[:, None] == ids] = np.inf
                slack = 1e-9 * (1 + (q * q).sum(1) + (x * x).sum(1).max())
                limit = np.partition(far, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1] + slack
                query, near = np.nonzero((far <= limit[:, None]) & np.isfinite(far))
                found.append((asking[query], ids[near], np.sqrt(((x[near] - q[query]) ** 2).sum(1))))
                size += len(near)
                if size > TOGETHER:
                    least = _closest(found, k)
                    found, size = [tuple(c.to_numpy() for c in least.columns)], len(least)
                    if size > TOGETHER // 2:
                        yield least
                        found, size = [], 0
        if found:
            yield _closest(found, k)

    return run


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest rows of ``embeddings(vec_id, embedding)`` found for each row of ``queries``.

    Returns ``query_id, rank, vec_id, score`` with the Euclidean distance as score; ties go to the
    smaller ``vec_id``, and a query never finds its own id.  Vectors are compared with those of
    their own length, and every query gets ``k`` rows where there are as many others.  Vectors that
    are null, empty, zero or hold null or non-finite components take no part.
    """
    points, asked = (
        x.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
        for x in (embeddings, queries)
    )
    points, asked = (x.select(F.col("id").cast("long"), F.col("vector").cast("array<float>")) for x in (points, asked))
    result = "query_id long, rank int, vec_id long, score double"
    trees, leaves = {}, 0
    for length, count in sorted(points.groupBy(F.size("vector")).count().collect()):
        # A few vectors need no more than one leaf.
        alike = points.where(F.size("vector") == length)
        tree = KMeansTree(sample_matrix(alike, SAMPLE) if count > LEAF else np.zeros((1, length)))
        trees[length], leaves = (tree, leaves), leaves + tree.leaves
    if not trees:
        return embeddings.sparkSession.createDataFrame([], result)
    context = embeddings.sparkSession.sparkContext
    # For each length its tree and the number of its first leaf among those of all trees.
    forest = context.broadcast(trees)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows, x in by_length(batch.column(1)):
                tree, first = forest.value[length]
                yield pa.RecordBatch.from_arrays([pa.array(tree.leaf(x) + first), *(c.take(rows) for c in batch.columns)], ["grp", "id", "vector"])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in file(batches):
            yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(batch.column(0), return_counts=True))], ["grp", "held"])

    counts = np.zeros(leaves, np.int64)
    for leaf, count in points.mapInArrow(tally, "grp long, held long").groupBy("grp").agg(F.sum("held")).collect():
        counts[leaf] = count
    held = context.broadcast(counts)

    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, alike, x in by_length(batch.column(1)):
                if length not in forest.value:
                    continue
                tree, first = forest.value[length]
                counts = held.value[first : first + tree.leaves]
                for at in range(0, len(x), 100):
                    # One vector more than wanted, as the query may meet itself.
                    met = [tree.order(q, tree.visits, counts, k + 1) for q in x[at : at + 100]]
                    rows = alike.take(pa.array(np.repeat(np.arange(len(met)), [len(m) for m in met]) + at))
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(met) + first), *(c.take(rows) for c in batch.columns)], ["grp", "id", "vector"])

    kind = "grp long, id long, vector array<float>"
    filed = blocks(points.mapInArrow(file, kind), 1024)
    sought = blocks(asked.mapInArrow(seek, kind), 256, 4).toDF("grp", "ids_b", "vectors_b")
    found = filed.join(sought, "grp").select("ids", "vectors", "ids_b", "vectors_b").mapInArrow(_search(k), "query_id long, vec_id long, score double")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")))
    return durable(ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark, folder: str) -> DataFrame:
    """The nearest neighbours of every hundredth embedding among all others."""
    embeddings = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(embeddings, embeddings.where("vec_id % 100 = 0"))
