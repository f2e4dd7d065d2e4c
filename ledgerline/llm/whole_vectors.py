"""Helpers for clustering embeddings in whole numbers, so that results don't depend on how rows are dealt to tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.vectors import by_length

#: Components are held to this size after scaling, so that every squared distance is exact in 64 bits.
LARGEST = 1 << 23
#: Vectors that numpy code looks at together.
ROWS = 4096


def complete(vector: Column) -> Column:
    """Neither null nor empty, and free of null and non-finite components; zero vectors are complete."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def whole(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, held to ``LARGEST``."""
    return np.clip(np.floor(vectors * scale), -LARGEST, LARGEST).astype(np.int64)


def whole_rows(batch: pa.RecordBatch, column: int, scale: int) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """For each length among a batch's vectors: the length, blocks of its rows and their whole numbers."""
    for length, rows, x in by_length(batch.column(column)):
        for at in range(0, len(x), ROWS):
            yield length, batch.take(rows[at : at + ROWS]), whole(x[at : at + ROWS], scale)


def packed(x: np.ndarray, kind: str) -> pa.Array:
    """Each row of a matrix as bytes."""
    x = np.ascontiguousarray(x, kind)
    return pa.array([row.tobytes() for row in x], pa.binary())


def unpacked(column: pa.Array, kind: str) -> np.ndarray:
    """The matrix whose rows ``packed`` wrote; all rows have one length."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def group_sums(x: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """For each group the number of rows of ``x`` and the sum of each column."""
    return np.column_stack([np.bincount(group, minlength=groups), *(np.bincount(group, c, groups) for c in x.T)]).astype(np.int64)


def floor_means(sums: DataFrame, keys: list[str], width: int) -> dict[tuple, np.ndarray]:
    """The floored mean of each key's vectors, from partial sums ``keys, sums`` of up to ``width`` columns.

    Column 0 of ``sums`` counts the vectors.  Only the result, a vector for each key, reaches the driver.
    """
    parts = [F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(width + 1)]
    found = sums.groupBy(*keys).agg(*parts).where("s0 > 0").collect()
    rows = ((tuple(r[k] for k in keys), [r[f"s{i}"] for i in range(1, width + 1)], r.s0) for r in found)
    return {key: np.array([s // n for s in total if s is not None], np.int64) for key, total, n in rows}


def with_group_total(rows: DataFrame, group: str, value: str, total: str, spread: int = 32) -> DataFrame:
    """Add the sum of ``value`` over each ``group`` (nulls form one), null if it exceeds 64 bits.

    Partial sums come first, and each total is joined to ``spread`` parts of its group, so no
    task receives a large group whole.
    """
    sums = rows.groupBy(group).agg(F.try_sum(value).alias(total))
    sums = sums.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))).select(F.col(group).alias("of"), "part", total)
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(*rows.columns), F.lit(spread)).cast("int"))
    return dealt.join(sums, dealt[group].eqNullSafe(sums["of"]) & (dealt["part"] == sums["part"])).select(*rows.columns, total)
