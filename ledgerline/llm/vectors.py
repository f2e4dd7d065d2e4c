"""Helpers for tables of embeddings: which vectors count, and blocks of them for matrix work."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks over which one group's vectors are spread, so that no task gets a large group whole.
SPREAD = 64


def usable(vector):
    """Neither null, empty nor zero, and free of null and non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def by_length(column: pa.Array) -> Iterator[tuple[int, pa.Array, np.ndarray]]:
    """For each length among the vectors of a column: the length, its rows and their matrix."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        rows = pa.array(np.flatnonzero(lengths == length))
        yield int(length), rows, matrix(column.take(rows))


def sample_matrix(vectors: DataFrame, rows: int) -> np.ndarray:
    """At most ``rows`` different vectors, chosen by hash."""
    found = vectors.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(rows).collect()
    return np.array([r.vector for r in found], np.float64)


def blocks(vectors: DataFrame, size: int, spread: int = SPREAD) -> DataFrame:
    """``grp, id, vector`` packed into rows of at most ``size`` vectors of one group: ``grp``, ``ids``, ``vectors``.

    The vectors of a group have one length; groups may differ in it.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, ids, column = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)
            data = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            at = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False), dtype=np.int64)])
            edges = [0, *(np.flatnonzero(groups[1:] != groups[:-1]) + 1), len(groups)]
            cuts = [(a, min(a + size, end)) for start, end in zip(edges, edges[1:]) for a in range(start, end, size)]
            if cuts:
                packed = [ids[a:b].tobytes() for a, b in cuts], [data[at[a] : at[b]].tobytes() for a, b in cuts]
                yield pa.RecordBatch.from_arrays([pa.array(groups[[a for a, _ in cuts]]), *(pa.array(x, pa.binary()) for x in packed)], ["grp", "ids", "vectors"])

    dealt = vectors.select(F.col("grp").cast("long"), F.col("id").cast("long"), "vector", F.pmod(F.xxhash64("id"), F.lit(spread)).alias("salt"))
    dealt = dealt.repartition("grp", "salt").sortWithinPartitions("grp").drop("salt")
    return dealt.mapInArrow(pack, "grp long, ids binary, vectors binary")


def unpack(ids: pa.Scalar, vectors: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids.as_buffer(), np.int64)
    return ids, np.frombuffer(vectors.as_buffer(), np.float64).reshape(len(ids), -1)
