"""Clusters of embeddings around centroids, in whole numbers, with distances read from tables.

For each dimension, the squared differences between the values that occur there and all
centroids are tabulated once for a block of vectors; a distance is then a sum of table entries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import durable
from ledgerline.llm.whole_vectors import complete, floor_means, group_sums, packed, unpacked, whole, whole_rows

SCALE, LENGTH, CENTROIDS, ROUNDS = 256, 64, 40, 5
#: Vectors that share one set of tables.
BLOCK = 16384


def nearest_centroids(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each row of ``x`` (ties go to the smaller number) and the squared distance."""
    total = np.zeros((len(x), len(centroids)), np.int64)
    for column, centre in zip(x.T, centroids.T):
        values, at = np.unique(column, return_inverse=True)
        table = (values[:, None] - centre) ** 2
        total += table[at]
    near = total.argmin(1)
    return near, total[np.arange(len(x)), near]


def cluster_vectors(embeddings: DataFrame, clusters: int = CENTROIDS, rounds: int = ROUNDS, length: int = LENGTH) -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and ``distance`` (squared, in units of 1/256) of ``embeddings(vec_id, embedding)``, and the centroids.

    Centroids start from the vectors whose ids hash smallest; fewer vectors than ``clusters`` give
    as many centroids.  Each round moves every centroid that has vectors to their floored mean.
    Only vectors of ``length`` components, none of them null or non-finite, take part; the rows of
    others are left out.  Components beyond +-32768 count as that.  Repeated rows count each.
    """
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(complete(F.col("vector")) & (F.size("vector") == length))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, same, x in whole_rows(batch, 1, SCALE):
                yield pa.RecordBatch.from_arrays([same.column(0), packed(x, "<i4")], ["vec_id", "whole"])

    kind = dict(rows.dtypes)["vec_id"]
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    start = rows.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    centroids = whole(np.array([r.vector for r in start], np.float64).reshape(len(start), length), SCALE)
    points = durable(rows.mapInArrow(pack, f"vec_id {kind}, whole binary"))

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                x = unpacked(part.column(1), "<i4").astype(np.int64)
                yield part, x, *nearest_centroids(x, centroids)

    for _ in range(rounds):

        def add(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            sums = sum(group_sums(x, near, len(centroids)) for _, x, near, _ in assigned(batches, centroids))
            if not isinstance(sums, int):
                yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(list(sums))], ["cluster", "sums"])

        means = floor_means(points.mapInArrow(add, "cluster int, sums array<long>"), ["cluster"], length)
        centroids = np.array([means.get((k,), old) for k, old in enumerate(centroids)], np.int64).reshape(-1, length)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, near, far in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(near, pa.int32()), pa.array(far)], ["vec_id", "cluster", "distance"])

    return points.mapInArrow(place, f"vec_id {kind}, cluster int, distance long"), centroids


def embedding_clusters(spark, folder: str) -> DataFrame:
    """The cluster of each embedding, with the distances summed over its cluster and over all."""
    placed, centroids = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    placed = durable(placed)
    digests = [(k, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids)]
    digests = spark.createDataFrame(digests, "cluster int, centroid_sha256 string")
    sums = placed.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = sums.agg(F.try_sum("cluster_inertia").alias("inertia")).first().inertia
    # A row for each centroid.
    clusters = F.broadcast(sums.join(digests, "cluster").withColumn("inertia", F.lit(total).cast("long")))
    return placed.join(clusters, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
