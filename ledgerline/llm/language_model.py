"""Log-probabilities of texts under a bigram model that is kept as a trie in Elias-Fano form.

The first level of the trie holds all words, the second the words seen before each of them.
Both levels are monotone sequences whose upper bits are written in unary, so that the second
level's upper bits are the pointers from the first.  Smoothed probabilities stand beside them
in 16 bits.  The trie is dealt over files by word, and texts ask each file, mapped into memory,
for the pairs of words that belong there.

With c the counts, h the word before w and u the smoothed share of w among all tokens,
p(w | h) = (c(h w) + prior * u(w)) / (c(h) + prior).  Its numerator is known where w is stored and
its denominator where h is, so a text's score is a sum of terms that files give independently.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import durable, lower_ascii, mix64, prefix_hashes, span_hashes, text_chunks, word_spans
from ledgerline.llm.token_files import open_arrow
from ledgerline.sources.lake import shared_root

#: Weight of a word's overall share against its counts after another word.
PRIOR = 300.0
#: Training tokens for each file of the trie, and bytes of text whose pairs are sent together.
TOKENS_PER_FILE, CHUNK = 2_000_000, 1 << 23
#: Words with at least this share of all tokens are dealt over all files.
FREQUENT = 1 / 1000
#: Steps into which one decade of a probability is divided.
STEPS = 4096
#: Stands for the end of a text, and for what comes before its first word.
END = np.uint64(0x5E1F_0D0C_7E87_0E0D)
LEVELS = ["words", "word_bits", "counts", "shares", "before", "before_bits", "joint"]


def tokens(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in lower case, each text closed by ``END``, and their rows."""
    data = lower_ascii(data)
    start, end, row = word_spans(offsets, data)
    rows = np.arange(len(offsets) - 1)
    out = np.full(len(start) + len(rows), END)
    out[np.arange(len(start)) + row] = mix64(span_hashes(prefix_hashes(data), start, end))
    return out, np.repeat(rows, np.bincount(row, minlength=len(rows)) + 1)


class SortedNumbers:
    """Ascending numbers in Elias-Fano form: their upper bits in unary, the lower ones as whole bytes."""

    def __init__(self, low: np.ndarray, bits: np.ndarray, size: int):
        self.low, self.size = low.reshape(-1, size), size
        zeros = np.flatnonzero(np.unpackbits(bits) == 0)
        self.start = np.concatenate([[0], zeros - np.arange(len(zeros))])

    @staticmethod
    def pack(numbers: np.ndarray, size: int, uppers: int) -> tuple[np.ndarray, np.ndarray]:
        """Lower bytes, ``size`` for each number, and unary bits; upper parts are below ``uppers``."""
        upper = (numbers >> np.uint64(8 * size)).astype(np.int64)
        bits = np.zeros(-(-(len(numbers) + uppers) // 8) * 8, np.uint8)
        bits[len(numbers) + uppers :] = 1
        bits[upper + np.arange(len(numbers))] = 1
        return numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :size], np.packbits(bits)

    def _lower(self, at: np.ndarray) -> np.ndarray:
        wide = np.zeros((len(at), 8), np.uint8)
        wide[:, : self.size] = self.low[at]
        return wide.view("<u8").ravel()

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted number, or -1: a successor search among those of its upper part."""
        if not len(self.low):
            return np.full(len(wanted), -1)
        upper = (wanted >> np.uint64(8 * self.size)).astype(np.int64)
        lower = wanted & np.uint64((1 << 8 * self.size) - 1)
        at, end = self.start[upper], self.start[upper + 1]
        last, left = end, end - at
        while left.any():
            half = left // 2
            less = (left > 0) & (self._lower(np.minimum(at + half, len(self.low) - 1)) < lower)
            at, left = np.where(less, at + half + 1, at), np.where(less, left - half - 1, half)
        safe = np.minimum(at, len(self.low) - 1)
        return np.where((at < last) & (self._lower(safe) == lower), safe, -1)


@dataclass
class LanguageModel:
    """The model's totals, and ``files(shard, path)`` with the trie."""

    files: DataFrame
    shards: int
    tokens: int
    types: int
    unknown: float
    frequent: np.ndarray


def _shard(word: np.ndarray, before: np.ndarray, frequent: np.ndarray, shards: int) -> np.ndarray:
    """The file that holds each pair."""
    key = np.where(np.isin(word, frequent), mix64(word ^ (before << np.uint64(1))), word)
    return (key % np.uint64(shards)).astype(np.int64)


def _pairs(token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words in order of their hashes, and a number for each token's pair: its word and 32 bits of the one before."""
    words, word = np.unique(token, return_inverse=True)
    before = np.concatenate([[END], token[:-1]]) >> np.uint64(32)
    return words, word.astype(np.uint64) << np.uint64(32) | before


def _dealt(words: np.ndarray, pairs: np.ndarray, frequent: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray, list[bytes]]]:
    """For each file: its number, which of the sorted ``pairs`` it gets, and its words, their numbers of pairs and the words before."""
    word, before = (pairs >> np.uint64(32)).astype(np.int64), pairs & np.uint64(0xFFFFFFFF)
    shard = _shard(words[word], before, frequent, shards)
    order = np.argsort(shard.astype(np.min_scalar_type(shards)), kind="stable")
    edges = np.searchsorted(shard[order], np.arange(shards + 1))
    for k in np.flatnonzero(np.diff(edges)):
        chosen = order[edges[k] : edges[k + 1]]
        own, sizes = np.unique(word[chosen], return_counts=True)
        yield int(k), chosen, [words[own].tobytes(), _small(sizes), before[chosen].astype("<u4").tobytes()]


def _small(numbers: np.ndarray) -> bytes:
    """Counts or row numbers in as few bytes each as the largest needs."""
    return numbers.astype(np.min_scalar_type(numbers.max())).tobytes()


def _numbers(value: pa.Scalar, kind: str = "", count: int = 0) -> np.ndarray:
    """The numbers in ``value``; without a ``kind``, ``count`` of them as ``_small`` wrote them."""
    data = value.as_buffer()
    return np.frombuffer(data, kind or f"<u{data.size // count}")


def fit_language_model(documents: DataFrame, tokens_per_file: int = TOKENS_PER_FILE) -> LanguageModel:
    """Count all words and pairs of ``documents(text)`` and write the trie to the shared folder.

    A null text counts as empty, which is one token, its end.  Repeated rows count each.
    """
    texts = documents.select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, offsets, data in text_chunks(batch.column(0), CHUNK):
                words, n = np.unique(tokens(offsets, data)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    folder = f"{shared_root(documents.sparkSession)}/language-model-{uuid.uuid4().hex[:12]}"
    texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    counts = documents.sparkSession.read.parquet(f"{folder}/counts")
    total, types, once, twice = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    # At most 1 / FREQUENT rows.
    often = counts.where(F.col("n") >= max(1.0, total * FREQUENT)).collect()
    often = {r.word: r.n for r in often}
    frequent = np.sort(np.array(list(often), np.int64).view(np.uint64))
    frequent_counts = np.array([often[w] for w in frequent.view(np.int64).tolist()], np.int64)
    # What is taken off each count goes to all unknown words together.
    less = (once + 1) / (once + 2 * twice + 2)
    unknown = less * types / total if total else 1.0
    shards = max(1, -(-total // tokens_per_file))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, offsets, data in text_chunks(batch.column(0), CHUNK):
                words, pair = _pairs(tokens(offsets, data)[0])
                pair, n = np.unique(pair, return_counts=True)
                rows = [(k, *columns, _small(n[chosen])) for k, chosen, columns in _dealt(words, pair, frequent, shards)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["shard", "words", "sizes", "before", "uses"])

    def write(table: pa.Table) -> pa.Table:
        word, before, uses = [], [], []
        for w, sizes, b, n in zip(*(table.column(c) for c in ("words", "sizes", "before", "uses"))):
            w, b = _numbers(w, "<u8"), _numbers(b, "<u4")
            word.append(np.repeat(w, _numbers(sizes, count=len(w))))
            before.append(b)
            uses.append(_numbers(n, count=len(b)))
        word, before, uses = np.concatenate(word), np.concatenate(before), np.concatenate(uses)
        # Frequent words stand in every file, with their counts over all files.
        words = np.union1d(word, frequent)
        pair = np.searchsorted(words, word).astype(np.uint64) << np.uint64(32) | before
        order = np.argsort(pair, kind="stable")
        first = np.flatnonzero(np.diff(pair[order], prepend=~pair[order[:1]]))
        pair, uses = pair[order[first]], np.add.reduceat(uses[order].astype(np.int64), first)
        of = (pair >> np.uint64(32)).astype(np.int64)
        n = np.bincount(of, uses, len(words)).astype(np.int64)
        n[np.searchsorted(words, frequent)] = frequent_counts
        share = (n - less) / total
        steps = [np.round(STEPS * x).astype("<u2") for x in (-np.log10(share), np.log10(uses + PRIOR * share[of]))]
        levels = [*SortedNumbers.pack(words, 6, 1 << 16), np.frombuffer(_small(n), np.uint8), steps[0], *SortedNumbers.pack(pair, 4, len(words)), steps[1]]
        files, root = fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        k = table.column("shard")[0].as_py()
        path = f"{k:06d}-{uuid.uuid4().hex[:8]}.arrow"
        batch = pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.large_binary()) for x in levels], LEVELS)
        with files.open_output_stream(f"{root}/{path}") as out, ipc.new_file(out, batch.schema) as writer:
            writer.write_batch(batch)
        return pa.table({"shard": pa.array([k], pa.int64()), "path": [f"{folder}/{path}"]})

    dealt = texts.mapInArrow(pairs, "shard long, words binary, sizes binary, before binary, uses binary")
    files = durable(dealt.repartition(shards, "shard").groupBy("shard").applyInArrow(write, "shard long, path string"))
    return LanguageModel(files, shards, int(total), int(types), unknown, frequent)


class TrieFile:
    """One file of the trie, read where it lies."""

    def __init__(self, path: str):
        level = {name: column[0].as_buffer() for name, column in zip(LEVELS, open_arrow(path).get_batch(0).columns)}
        shares = np.frombuffer(level["shares"], "<u2")
        kinds = {"counts": f"<u{level['counts'].size // max(1, len(shares))}", "shares": "<u2", "joint": "<u2"}
        level = {name: np.frombuffer(x, kinds.get(name, np.uint8)) for name, x in level.items()}
        self.words = SortedNumbers(level["words"], level["word_bits"], 6)
        self.before = SortedNumbers(level["before"], level["before_bits"], 4)
        self.counts, self.shares, self.joint = level["counts"], level["shares"], level["joint"]


def score_texts(model: LanguageModel, documents: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row of ``documents(doc_id, text)``.

    A null text counts as empty and has one token, its end.  ``n_known`` counts tokens that the
    training texts hold, ``base_score`` is the log10 probability by their counts plus one and
    ``score`` that by the model.  Repeated rows and null ids are scored like others.
    """
    frequent, shards, total, types = model.frequent, model.shards, model.tokens, model.types
    unknown = np.log10(model.unknown)
    names = ["chunk", "shard", "ids", "words", "sizes", "before", "uses", "docs"]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, offsets, data in text_chunks(batch.column(1), CHUNK):
                token, doc = tokens(offsets, data)
                words, pair = _pairs(token)
                order = np.argsort(pair, kind="stable")
                pair, uses = np.unique(pair, return_counts=True)
                first, docs = np.cumsum(uses) - uses, doc[order]
                # The documents' ids and numbers of tokens travel as a row of their own.
                sizes = np.bincount(doc, minlength=len(offsets) - 1).astype("<u4").tobytes()
                rows = [(chunk, chunk % shards, batch.column(0).slice(at, len(offsets) - 1).to_pylist(), None, sizes, None, None, None)]
                for k, chosen, columns in _dealt(words, pair, frequent, shards):
                    n = uses[chosen]
                    starts = np.cumsum(n) - n
                    every = docs[np.repeat(first[chosen] - starts, n) + np.arange(n.sum())] * 2
                    every[starts] += 1  # an odd number starts the next pair
                    rows.append((chunk, k, None, *columns, len(every), _small(every)))
                kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 3, pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names)
                chunk += 1

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, trie = None, None
        for batch in batches:
            rows = []
            for chunk, ids, words, sizes, before, uses, docs, where in zip(*batch.columns):
                if not words.is_valid:
                    rows.append((chunk.as_py(), ids.as_py(), sizes.as_py(), None, None, None))
                    continue
                if where.as_py() != path:
                    path = where.as_py()
                    trie = TrieFile(path) if path else None
                words, before = _numbers(words, "<u8"), _numbers(before, "<u4")
                sizes, docs = _numbers(sizes, count=len(words)), _numbers(docs, count=uses.as_py())
                pair, docs = np.cumsum(docs & 1, dtype=np.int64) - 1, docs >> 1
                n, share, joint = np.zeros(len(words)), np.full(len(words), unknown), np.full(len(before), -1)
                if trie:
                    at = trie.words.find(words)
                    n[at >= 0], share[at >= 0] = trie.counts[at[at >= 0]], trie.shares[at[at >= 0]] / -STEPS
                    at = np.repeat(at, sizes)
                    joint[at >= 0] = trie.before.find(at[at >= 0].astype(np.uint64) << np.uint64(32) | before[at >= 0])
                n, share = np.repeat(n, sizes), np.repeat(share, sizes)
                part = np.log10(PRIOR) + share
                part[joint >= 0] = trie.joint[joint[joint >= 0]] / STEPS if trie else 0
                part -= np.log10(n + PRIOR)
                base = np.log10((n + 1) / (total + types + 1))
                docs, of = np.unique(docs, return_inverse=True)
                known, base, part = (np.bincount(of, x[pair]) for x in (n > 0, base, part))
                rows.append((chunk.as_py(), None, docs.astype("<u4").tobytes(), known.astype("<u4").tobytes(), base.tobytes(), part.astype("<f4").tobytes()))
            kinds = [pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["chunk", "ids", "docs", "known", "base", "score"])

    def add(table: pa.Table) -> pa.Table:
        rows = list(zip(*(table.column(c) for c in ("ids", "docs", "known", "base", "score"))))
        ids, sizes = next((ids.values, _numbers(docs, "<u4")) for ids, docs, *_ in rows if ids.is_valid)
        sums = np.zeros((3, len(sizes)))
        for ids_, docs, *parts in rows:
            if not ids_.is_valid:
                for total_, x, kind in zip(sums, parts, ("<u4", "<f8", "<f4")):
                    total_[_numbers(docs, "<u4")] += _numbers(x, kind)
        columns = [ids, pa.array(sizes, pa.int64()), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])]
        return pa.Table.from_arrays(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    asked = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        ask, "chunk long, shard long, ids array<long>, words binary, sizes binary, before binary, uses long, docs binary"
    )
    # A merge join sorts by file, so a task opens each of its files once.
    met = asked.repartition(shards, "shard").join(model.files.hint("merge"), "shard", "left").drop("shard")
    parts = met.mapInArrow(answer, "chunk long, ids array<long>, docs binary, known binary, base binary, score binary")
    return parts.groupBy("chunk").applyInArrow(add, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def text_probabilities(spark, folder: str) -> DataFrame:
    """Scores of all documents under a model learnt from six sevenths of them; ``held_out`` marks the others."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")

    def held_out():
        return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))

    model = fit_language_model(documents.where(~held_out()))
    scored = score_texts(model, documents)
    return scored.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
