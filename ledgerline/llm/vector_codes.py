"""Product codes for embeddings: each quarter of a vector becomes the number of its nearest codebook entry.

The codebooks are refined by a few rounds of clustering in whole numbers.  The distances from
every part to a few fixed pivots are computed once.  In each round the difference between
them and the pivots' distances to an entry bounds the distance to that entry from below, so
only entries whose bound can still win are compared exactly, most promising first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import durable
from ledgerline.llm.whole_vectors import complete, floor_means, group_sums, packed, unpacked, whole, whole_rows, with_group_total

SCALE, PARTS, ENTRIES, ROUNDS = 1024, 4, 256, 4
#: Fixed points to which all distances are kept, and the entries compared before the bounds rule out others.
PIVOTS, FIRST = 8, 4


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``a`` and ``b``; exact for whole numbers."""
    a, b = a.astype(np.float64), b.astype(np.float64)
    return (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)


def spread_out(entries: np.ndarray, count: int) -> np.ndarray:
    """``count`` entries at most, each the farthest from those before it."""
    chosen = [0]
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(distances(entries, entries[chosen]).min(1).argmax()))
    return entries[chosen]


def nearest_entries(x: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row of ``x`` (ties go to the smaller number) and the squared distance.

    ``to_pivots`` holds the distance of each row to each pivot.
    """
    between = np.sqrt(distances(pivots, entries)).astype(np.float32)
    bound = np.zeros((len(x), len(entries)), np.float32)
    for near, apart in zip(to_pivots.T, between):
        np.maximum(bound, np.abs(near[:, None] - apart), out=bound)
    # The bounds are kept in single precision; what rounding can add is taken off.
    bound -= 1e-6 * (to_pivots.max(1)[:, None] + between.max())
    n = np.arange(len(x))[:, None]
    first = np.argpartition(bound, min(FIRST, len(entries)) - 1, axis=1)[:, :FIRST]
    # Distance and number in one value, so that the smallest is the nearest entry of the smallest number.
    best = (((x[:, None] - entries[first]) ** 2).sum(2) * ENTRIES + first).min(1)
    bound[n, first] = np.inf
    i, j = np.nonzero((bound <= 0) | (bound.astype(np.float64) ** 2 <= (best // ENTRIES)[:, None]))
    if len(i):
        others = ((x[i] - entries[j]) ** 2).sum(1) * ENTRIES + j
        rows, at = np.unique(i, return_index=True)
        best[rows] = np.minimum(best[rows], np.minimum.reduceat(others, at))
    return best % ENTRIES, best // ENTRIES


def encode_vectors(embeddings: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``vec_id``, ``label``, ``code``, ``error`` and ``codebooks_sha256`` of ``embeddings(vec_id, embedding, label)``.

    ``code`` holds two hexadecimal digits for each quarter, ``error`` the squared distance between
    the vector and its entries in units of 1/1024.  Codebooks start from the 256 vectors with the
    smallest ``vec_id``.  Vectors of each length have codebooks of their own.  Rows are left out
    if their vector is null, empty, holds null or non-finite components or can't be cut into four
    equal parts.  Components beyond +-8192 count as that.  Repeated rows are coded like others.
    """
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(complete(F.col("vector")) & (F.size("vector") % PARTS == 0))
    place = F.row_number().over(Window.partitionBy("length").orderBy(F.asc_nulls_last("vec_id"), "vector"))
    smallest = rows.select("vec_id", "vector", F.size("vector").alias("length")).withColumn("place", place).where(F.col("place") <= ENTRIES)
    start: dict[int, list] = {}
    for r in sorted(smallest.select("length", "place", "vector").collect()):
        start.setdefault(r.length, []).append(r.vector)
    books = {(n, k): x for n, vectors in start.items() for k, x in enumerate(np.split(whole(np.array(vectors), SCALE), PARTS, axis=1))}
    pivots = {key: spread_out(book, PIVOTS) for key, book in books.items()}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, same, x in whole_rows(batch, 2, SCALE):
                far = [np.sqrt(distances(part, pivots[length, k])) for k, part in enumerate(np.split(x, PARTS, axis=1))]
                columns = [same.column(0), same.column(1), pa.array([length] * len(x), pa.int32()), packed(x, "<i4"), packed(np.hstack(far), "<f4")]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "length", "whole", "far"])

    kinds = dict(rows.dtypes)
    parts = durable(rows.mapInArrow(measure, f"vec_id {kinds['vec_id']}, label {kinds['label']}, length int, whole binary, far binary"))

    def assigned(batches: Iterator[pa.RecordBatch], books: dict) -> Iterator[tuple]:
        for batch in batches:
            lengths = batch.column(2).to_numpy()
            for length in np.unique(lengths):
                every = np.flatnonzero(lengths == length)
                for at in range(0, len(every), 4096):
                    same = batch.take(pa.array(every[at : at + 4096]))
                    x, far = unpacked(same.column(3), "<i4").astype(np.int64), unpacked(same.column(4), "<f4")
                    x, far = np.split(x, PARTS, axis=1), np.split(far, PARTS, axis=1)
                    near = [nearest_entries(x[k], far[k], books[length, k], pivots[length, k]) for k in range(PARTS)]
                    yield int(length), same, x, near

    for _ in range(rounds):

        def add(batches: Iterator[pa.RecordBatch], books: dict = books) -> Iterator[pa.RecordBatch]:
            total: dict[tuple, np.ndarray] = {}
            for length, _, x, near in assigned(batches, books):
                for k in range(PARTS):
                    total[length, k] = total.get((length, k), 0) + group_sums(x[k], near[k][0], len(books[length, k]))
            for (length, k), sums in total.items():
                n = len(sums)
                columns = [pa.array([length] * n, pa.int32()), pa.array([k] * n, pa.int32()), pa.array(range(n), pa.int32()), pa.array(list(sums))]
                yield pa.RecordBatch.from_arrays(columns, ["length", "quarter", "entry", "sums"])

        found = parts.mapInArrow(add, "length int, quarter int, entry int, sums array<long>")
        means = floor_means(found, ["length", "quarter", "entry"], max(start, default=0) // PARTS)
        books = {(n, k): np.array([means.get((n, k, e), old) for e, old in enumerate(book)]) for (n, k), book in books.items()}

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, same, _, near in assigned(batches, books):
            codes = [c.tobytes().hex() for c in np.column_stack([c for c, _ in near]).astype(np.uint8)]
            columns = [same.column(0), same.column(1), same.column(2), pa.array(codes, pa.string()), pa.array(sum(e for _, e in near))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "length", "code", "error"])

    coded = parts.mapInArrow(code, f"vec_id {kinds['vec_id']}, label {kinds['label']}, length int, code string, error long")
    digest = F.lit(None).cast("string")
    for n in start:
        text = ",".join(str(v) for k in range(PARTS) for v in books[n, k].ravel())
        digest = F.when(F.col("length") == n, hashlib.sha256(text.encode()).hexdigest()).otherwise(digest)
    return coded.withColumn("codebooks_sha256", digest).drop("length")


def vector_codes(spark, folder: str) -> DataFrame:
    """Codes of all embeddings, with the error summed over the vectors of each label."""
    coded = durable(encode_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")))
    total = with_group_total(coded, "label", "error", "label_error")
    return total.select("vec_id", "code", "error", "label_error", "codebooks_sha256")
