"""Helpers shared by the text operators: durable tables, hashing of byte spans, word spans, components."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.lake import shared_root

#: What separates words: space and the controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
#: Bytes of text that numpy code looks at together.
CHUNK_BYTES = 1 << 21
#: The same where it takes up to a hundred times as much memory.
SMALL_CHUNK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def durable(frame: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared checkpoint folder."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_root(frame.sparkSession))
    return frame.checkpoint()


def bucketed(frame: DataFrame, key: str) -> DataFrame:
    """The rows, written once to the shared folder in buckets of ``key``, so that joins on it leave them in place."""
    spark, name = frame.sparkSession, f"bucketed_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    frame.write.bucketBy(buckets, key).option("path", f"{shared_root(spark)}/{name}").saveAsTable(name)
    return spark.table(name)


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole rows of a text column as (first row, offsets, bytes), about ``limit`` bytes at a time.

    A null counts as empty text.  A row longer than the limit forms a chunk of its own.
    """
    column = column.fill_null("").cast(pa.large_string())
    _, at, data = column.buffers()
    at = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
        yield row, at[row : end + 1] - at[row], data[at[row] : at[end]]
        row = end


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        steps = np.full(max(n, 2 * len(_powers[base])), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def mix64(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random 64-bit value for each byte.
_BYTE = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Polynomial hashes of all prefixes, from which ``span_hashes`` takes those of any span."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _power(_BASE, len(data)), out=out[1:])
    return out


def span_hashes(prefixes: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """64-bit hashes of the spans [start, end); equal bytes give equal hashes wherever they stand."""
    return (prefixes[end] - prefixes[start]) * _power(_INVERSE, len(prefixes))[start]


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def word_spans(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every word; words never cross rows."""
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edges = np.zeros(len(data) + 1, bool)
    edges[offsets] = True
    before = np.concatenate([[False], inside[:-1]])[: len(data)]
    after = np.concatenate([inside[1:], [False]])[: len(data)]
    start = np.flatnonzero(inside & (~before | edges[:-1]))
    end = np.flatnonzero(inside & (~after | edges[1:])) + 1
    return start, end, np.searchsorted(offsets, start, "right") - 1


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``id`` and ``component`` (the smallest id reachable) of every row of ``links(a, b)``.

    Alternates the large-star and small-star steps until nothing changes, so the number of
    rounds grows with the logarithm of the longest chain and no round emits more links than
    it reads.  Each round is checkpointed.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    edges, last = durable(edges), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
        edges = durable(small.select(F.col("e.v").alias("u"), F.col("e.m").alias("v")).where("u > v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == last:
            break
        last = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    )
