"""Near copies among embeddings: tiles of vectors compared along their principal components.

Unit vectors are turned so that the leading dimensions carry most of their length.  Two tiles
are multiplied along a few dimensions first; what the others can still add is at most the product
of the remaining lengths, and pairs that cannot reach the threshold any more are left.

Every task reads two parts of the tiles where they are kept, so tiles are stored once, however
many others they are compared with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import components, durable
from ledgerline.llm.vectors import blocks, by_length, sample_matrix, unpack, usable

COSINE = 0.9
TILE = 2048
#: Tiles that a task reads from each side, about.
TOGETHER = 4
LEADING = 16
#: Vectors from which the principal components are taken; they order the work and don't change results.
SAMPLE = 10_000


def close_pairs(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows i of ``a`` and j of ``b`` (unit vectors, leading dimensions first) with a cosine of ``least`` or more."""
    upto, width = 0, a.shape[1]
    while True:
        upto = min(2 * upto or LEADING, width)
        # The remaining lengths stand as one more dimension; single precision errs by less than the slack.
        x, y = (np.column_stack([v[:, :upto], np.linalg.norm(v[:, upto:], axis=1)]).astype(np.float32) for v in (a, b))
        open_ = x @ y.T >= least - 2e-7 * (upto + 8)
        if upto == width or np.count_nonzero(open_) * 50 < open_.size:
            i, j = np.nonzero(open_)
            keep = [np.einsum("nd,nd->n", a[i[k : k + 65536]], b[j[k : k + 65536]]) >= least for k in range(0, len(i), 65536)]
            keep = np.concatenate(keep) if keep else np.zeros(0, bool)
            return i[keep], j[keep]


def _groups(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """The smallest node that each of n nodes reaches over the links i - j."""
    label = np.arange(n)
    while True:
        before = label.copy()
        least = np.minimum(label[i], label[j])
        np.minimum.at(label, i, least)
        np.minimum.at(label, j, least)
        label = label[label]
        if (label == before).all():
            return label


def tile_pairs(tiles: DataFrame) -> DataFrame:
    """Every two of the ``tiles(grp, ids, vectors, first, own)`` of one length, each also with itself, once.

    The tiles of one length are the ``own`` numbers from ``first``.
    """
    others = tiles.select(F.col("grp").alias("other"), F.col("ids").alias("ids_b"), F.col("vectors").alias("vectors_b"))
    alike = (F.col("other") >= F.col("first")) & (F.col("other") < F.col("first") + F.col("own"))
    # Which of two tiles is on the left alternates, so that all tasks get their share.
    once = (F.col("grp") < F.col("other")) == ((F.col("grp") + F.col("other")) % 2 == 0)
    once = F.when(F.col("grp") == F.col("other"), F.col("ids") <= F.col("ids_b")).otherwise(once)
    return tiles.join(others.hint("shuffle_replicate_nl"), alike & once).select("ids", "vectors", "ids_b", "vectors_b")


def link_vectors(embeddings: DataFrame, least: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``embeddings(vec_id, embedding)``.

    Vectors that are null, empty, zero or hold null or non-finite components link with nothing,
    and others only with those of their own length.  Equal vectors are compared once and count
    for all their rows.
    """
    rows = embeddings.select("vec_id", F.col("embedding").alias("vector"), usable(F.col("embedding")).alias("usable"))
    rows = rows.withColumn("class", F.when(F.col("usable"), F.xxhash64(F.transform("vector", lambda x: x + F.lit(0.0)))))
    classes = durable(rows.where("class is not null").groupBy("class").agg(F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("first")))
    spans, axes, tiles = [], {}, 0
    for length, count in sorted(classes.groupBy(F.size("vector")).count().collect()):
        own = -(-count // TILE)
        if own > 1:
            sample = sample_matrix(classes.where(F.size("vector") == length), SAMPLE)
            sample /= np.linalg.norm(sample, axis=1, keepdims=True)
            axes[length] = np.linalg.eigh(sample.T @ sample)[1][:, ::-1].copy()
        spans.append((length, tiles, own))
        tiles += own
    if not spans:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    # Each length has tiles of its own, which are compared with each other only.
    spans = F.broadcast(embeddings.sparkSession.createDataFrame(spans, "length int, first long, own long"))

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, alike, x in by_length(batch.column(1)):
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                x = x @ axes[length] if length in axes else x
                x = np.column_stack([x, batch.column(2).take(alike).to_numpy()])  # copies travel behind the vector
                lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(alike), lists], ["id", "vector"])

    turned = classes.select("class", "vector", "copies").mapInArrow(turn, "id long, vector array<double>")
    tiled = turned.join(spans, F.size("vector") - 1 == F.col("length")).withColumn("grp", F.col("first") + F.pmod("id", "own"))
    packed = blocks(tiled, 2 * TILE, 1).repartition(-(-tiles // TOGETHER))
    packed = durable(packed.join(spans, (F.col("grp") >= F.col("first")) & (F.col("grp") < F.col("first") + F.col("own"))).drop("length"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for row in zip(*batch.columns):
                (ids, x), (others, y) = unpack(*row[:2]), unpack(*row[2:])
                copies = np.concatenate([x[:, -1], y[:, -1]])
                i, j = close_pairs(x[:, :-1], y[:, :-1], least)
                if row[0].equals(row[2]):
                    i, j = i[i < j], j[i < j]
                if len(i):
                    # One link to each group's smallest node keeps all that is connected connected.
                    both = np.concatenate([ids, others])
                    nodes, first, node = np.unique(both, return_index=True, return_inverse=True)
                    i, j = node[i], node[len(ids) + j]
                    label = _groups(i, j, len(nodes))
                    copies = copies[first]
                    links = np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))
                    linked = np.flatnonzero(links)
                    found.append((nodes[linked], nodes[label[linked]], links[linked].astype(np.int64)))
        if found:
            # A task gives each vector once, whatever the number of tiles that it has links in.
            ids, groups, links = map(np.concatenate, zip(*found))
            nodes, node = np.unique(ids, return_inverse=True)
            label, total = _groups(node, np.searchsorted(nodes, groups), len(nodes)), np.zeros(len(nodes), np.int64)
            np.add.at(total, node, links)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (nodes, nodes[label], total))], ["id", "group", "links"])

    found = durable(tile_pairs(packed).mapInArrow(compare, "id long, `group` long, links long"))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select("id", "group"), "id", "group")
    named = classes.select(F.col("class").alias("id"), "copies", "first").join(links, "id", "left").join(groups, "id", "left")
    named = named.withColumn("component", F.coalesce("component", "id"))
    smallest = named.groupBy("component").agg(F.min("first").alias("smallest"))
    named = named.join(smallest, "component").select(F.col("id").alias("class"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), "smallest")
    component = F.coalesce("smallest", "vec_id")
    return rows.join(named, "class", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def embedding_links(spark, folder: str) -> DataFrame:
    """Links and groups of near copies among all embeddings."""
    return link_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
