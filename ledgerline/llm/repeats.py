"""Removal of every byte that lies in a long passage which also stands elsewhere.

A passage is ``LENGTH`` bytes.  The rarest-looking spot in its first half (the smallest hash)
anchors it, and equal passages have equal anchors, so only passages whose anchored half occurs
twice in the corpus are looked at in full.  Those are matched by the hash of all their bytes,
within the tasks that hold their anchor.  Equal texts are looked at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import SMALL_CHUNK_BYTES, bucketed, durable, mix64, prefix_hashes, span_hashes, text_chunks

LENGTH = 400
HALF = LENGTH // 2
SPOT = 16
#: Parts into which the passages of one anchor are dealt by their distance from it.
PARTS = 8
#: Tasks that look up the texts of one anchored half.
LOOKUPS = 16
#: Passages matched together, about; the passages of one anchor and part always are.
TOGETHER = 1 << 20
_LOW = np.uint64(0xFFFFFFFF)


def _passages(offsets: np.ndarray, data: np.ndarray):
    """Start, row and anchor of every passage, with the hashes of all prefixes."""
    prefixes, n = prefix_hashes(data), len(data)
    spots = np.full(n, np.iinfo(np.uint64).max, np.uint64)
    at = np.arange(n, dtype=np.uint64)
    if n >= SPOT:
        spots[: n - SPOT + 1] = mix64(span_hashes(prefixes, slice(0, n - SPOT + 1), slice(SPOT, n + 1)))
    least, width = (spots & ~_LOW) | at, 1
    while 2 * width <= HALF + 1:
        least[:-width] = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = HALF + 1 - width
    least[: n - rest] = np.minimum(least[: n - rest], least[rest:])
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(n)
    start = np.flatnonzero(room >= LENGTH)
    return start, np.searchsorted(offsets, start, "right") - 1, (least[start] & _LOW).astype(np.int64), prefixes


def _firsts(values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.concatenate([np.ones(min(1, len(values)), bool), values[1:] != values[:-1]]))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for at, offsets, data in text_chunks(batch.column(1), SMALL_CHUNK_BYTES):
            _, row, anchor, prefixes = _passages(offsets, data)
            one = _firsts(anchor)
            row, anchor = row[one], anchor[one]
            half = span_hashes(prefixes, anchor, anchor + HALF).view(np.int64)
            yield pa.RecordBatch.from_arrays([*map(pa.array, (keys[at + row], anchor - offsets[row], half))], ["key", "anchor", "half"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages of the anchors named with each text, as runs of hashes."""
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for at, offsets, data in text_chunks(batch.column(1), SMALL_CHUNK_BYTES):
            start, row, anchor, prefixes = _passages(offsets, data)
            named = batch.column(2).slice(at, len(offsets) - 1)
            marked = np.zeros(len(data) + 1, bool)
            marked[np.repeat(offsets[:-1], np.diff(named.offsets.to_numpy())) + named.flatten().to_numpy()] = True
            use = marked[anchor]
            start, row, anchor = start[use], row[use], anchor[use]
            half = span_hashes(prefixes, anchor, anchor + HALF)
            part = mix64(half + ((anchor - start) * PARTS // (HALF + 1)).astype(np.uint64)).view(np.int64)
            hashes = span_hashes(prefixes, start, start + LENGTH).tobytes()
            # A run ends where the part changes or a passage was left out.
            one = np.union1d(_firsts(part), _firsts(start - np.arange(len(start))))
            ends = np.append(one[1:], len(start))
            runs = pa.array([hashes[8 * a : 8 * b] for a, b in zip(one, ends)], pa.binary())
            columns = [pa.array(part[one]), pa.array(keys[at + row[one]]), pa.array(start[one] - offsets[row[one]]), runs]
            yield pa.RecordBatch.from_arrays(columns, ["part", "key", "first", "hashes"])


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of passages that occur twice, from rows sorted by part."""

    def match(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        runs = table.column("hashes").to_pylist()
        sizes = np.array([len(x) // 8 for x in runs])
        _, which, counts = np.unique(np.frombuffer(b"".join(runs), np.uint64), return_inverse=True, return_counts=True)
        begin = np.cumsum(sizes) - sizes
        again = counts[which] > 1
        row = np.repeat(np.arange(len(sizes)), sizes)
        hit = np.flatnonzero(again)
        one = np.union1d(_firsts(hit - np.arange(len(hit))), _firsts(row[hit]))
        length = np.diff(np.append(one, len(hit)))
        at = hit[one]
        key, first = table.column("key").to_numpy()[row[at]], table.column("first").to_numpy()[row[at]] + at - begin[row[at]]
        return pa.RecordBatch.from_arrays([*map(pa.array, (key, first, length))], ["key", "first", "n"])

    held, size = [], 0
    for batch in batches:
        if not len(batch):
            continue
        parts = batch.column(0).to_numpy()
        if size > TOGETHER and held:
            # Rows up to the last change of part are complete.
            cut = int(_firsts(parts)[-1]) if parts[0] != parts[-1] else 0
            if cut or held[-1].column(0)[-1].as_py() != parts[0]:
                yield match([*held, batch.slice(0, cut)])
                held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size += batch.column(3).nbytes // 8
    if held:
        yield match(held)


def _cut(whole_characters: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text, copies, runs in zip(*(x.to_pylist() for x in batch.columns)):
                data = np.frombuffer(text.encode(), np.uint8)
                edge = np.zeros(len(data) + 1, np.int64)
                if copies > 1 and len(data) >= LENGTH:
                    edge[0] = 1
                else:
                    for r in runs or ():
                        edge[r["first"]] += 1
                        edge[r["first"] + r["n"] - 1 + LENGTH] -= 1
                gone = np.cumsum(edge[:-1]) > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                kept = data[~gone].tobytes()
                if whole_characters:
                    kept = kept.decode("utf-8", "ignore").encode()
                rows.append((key, len(data), int(gone.sum()), spans, kept))
            if rows:
                kinds = [pa.int64()] * 4 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], ["key", "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def text_key():
    return F.xxhash64(F.coalesce("text", F.lit("")))


def cut_repeats(documents: DataFrame, whole_characters: bool = False) -> DataFrame:
    """``key`` (see ``text_key``), ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` for every distinct text.

    All occurrences go, the first one too.  Null and empty texts keep nothing and lose nothing;
    a text that stands in two rows loses everything if it is long enough.  With
    ``whole_characters``, the rest of a character that a cut splits goes as well.
    """
    texts = documents.select(text_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    texts = bucketed(texts.groupBy("key").agg(F.first("text").alias("text"), F.count("*").alias("copies")), "key")
    long = texts.where(F.octet_length("text") >= LENGTH)
    anchors = durable(long.select("key", "text").mapInArrow(_anchors, "key long, anchor long, half long"))
    # A half that stands in very many texts is looked up by several tasks.
    twice = anchors.groupBy("half").count().where("count > 1").select("half", F.explode(F.sequence(F.lit(0), F.lit(LOOKUPS - 1))).alias("salt"))
    named = anchors.withColumn("salt", F.pmod("key", F.lit(LOOKUPS)).cast("int")).join(twice, ["half", "salt"]).groupBy("key").agg(F.collect_list("anchor").alias("anchors"))
    hashed = long.join(named, "key").select("key", "text", "anchors").mapInArrow(_hashed, "part long, key long, first long, hashes binary")
    runs = hashed.repartition("part").sortWithinPartitions("part").mapInArrow(_matched, "key long, first long, n long")
    runs = runs.groupBy("key").agg(F.collect_list(F.struct("first", "n")).alias("runs"))
    cut = texts.join(runs, "key", "left").select("key", "text", "copies", "runs")
    return cut.mapInArrow(_cut(whole_characters), "key long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeat_removal(spark, folder: str) -> DataFrame:
    """What each document loses when repeated passages go, and a digest of what it keeps."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    cut = cut_repeats(documents).select("key", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    return documents.select("doc_id", text_key().alias("key")).join(cut, "key").drop("key")
