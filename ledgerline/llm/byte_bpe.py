"""Byte-level BPE with forced boundaries.

A pair of neighbouring bytes that stands inside no token of the vocabulary can never be
merged over, so it marks a certain cut.  The encoder splits text into pieces as the
tokenizer's pattern says, cuts each piece at its forced boundaries, merges within the
fragments alone and joins their ids.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: The split pattern of the byte-level vocabulary, as its tokenizer states it.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces that a codec remembers, about, and the length up to which it does.
REMEMBERED, REMEMBERED_LENGTH = 400_000, 100
#: Characters of text that are encoded together, about.
TOGETHER = 1 << 19
#: Fragments merged side by side, and the longest of them.
ABREAST, SHORT = 4096, 64


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies, with its byte.

    Bytes 33-126, 161-172 and 174-255 stand for themselves, the others count on from 256.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class Chunk(NamedTuple):
    """A piece of text or a special token: its ids, the ids as text and the bytes that they stand for."""

    ids: tuple[int, ...]
    listed: str
    data: bytes


class ByteBpe:
    def __init__(self, definition: str):
        spec, letter = json.loads(definition), byte_letters()
        raw = lambda token: bytes(letter[c] for c in token)
        vocab = {token: i for token, i in spec["model"]["vocab"].items()}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.bytes_of = {i: raw(t) for t, i in vocab.items()} | {i: t.encode() for t, i in self.special.items()}
        self.single = [0] * 256
        for token, i in vocab.items():
            if len(token) == 1:
                self.single[letter[token]] = i
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        #: The same merges by rank, with a number for each pair in ascending order to find them by.
        left, right, self.merged = (np.array(x, np.int64) for x in zip(*((a, b, new) for (a, b), (_, new) in self.merges.items())))
        keys = left << 32 | right
        self.rank_of = np.argsort(keys)
        self.keys = keys[self.rank_of]
        self.inside = np.zeros((256, 256), bool)
        for token in vocab:
            b = np.frombuffer(raw(token), np.uint8)
            self.inside[b[:-1], b[1:]] = True
        self.pieces = regex.compile(PATTERN).findall
        self.stops = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.known: dict[str, Chunk] = {}

    def fragments(self, pieces: list[bytes]) -> tuple[list[bytes], np.ndarray]:
        """All pieces, cut wherever two neighbouring bytes stand inside no token, and the number of fragments of each."""
        data, ends = b"".join(pieces), np.cumsum([len(x) for x in pieces])
        b = np.frombuffer(data, np.uint8)
        cut = np.ones(len(b) + 1, bool)
        cut[1:-1] = ~self.inside[b[:-1], b[1:]]
        cut[ends] = True
        at = np.flatnonzero(cut)
        counts = np.diff(np.searchsorted(at, ends), prepend=0)
        return [data[i:j] for i, j in zip(at[:-1].tolist(), at[1:].tolist())], counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, or the number of merges where there is none."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank_of[at], len(self.keys))

    def merge(self, fragments: list[bytes]) -> dict[bytes, list[int]]:
        """Merge in each fragment the pair of lowest rank, the leftmost first, until no pair can be merged."""
        short = sorted({f for f in fragments if len(f) <= SHORT}, key=len)
        out = {f: self._merge_long([self.single[b] for b in f]) for f in set(fragments) if len(f) > SHORT}
        single, none = np.array(self.single, np.int64), len(self.keys)
        for k in range(0, len(short), ABREAST):
            block = short[k : k + ABREAST]
            width = len(block[-1]) + 1
            size = np.array([len(f) for f in block])
            ids = single[np.frombuffer(b"".join(f.ljust(width, b"\0") for f in block), np.uint8)].reshape(-1, width)
            column = np.arange(width)
            ids[column >= size[:, None]] = -1
            ranks = np.full(ids.shape, none)
            ranks[:, :-1] = np.where(ids[:, 1:] >= 0, self._ranks(ids[:, :-1], ids[:, 1:]), none)
            rows = np.arange(len(block))
            while len(rows):
                best = ranks.argmin(1)
                low = ranks[np.arange(len(rows)), best]
                done = low == none
                for row, merged in zip(rows[done].tolist(), ids[done].tolist()):
                    out[block[row]] = merged[: size[row]]
                rows, best, low, ids, ranks = rows[~done], best[~done], low[~done], ids[~done], ranks[~done]
                # What stands right of the merged pair moves up by one.
                move = np.minimum(column + (column > best[:, None]), width - 1)
                ids, ranks = np.take_along_axis(ids, move, 1), np.take_along_axis(ranks, move, 1)
                each = np.arange(len(rows))
                ids[each, best] = self.merged[low]
                size[rows] -= 1
                after = ids[each, best + 1]
                ranks[each, best] = np.where(after >= 0, self._ranks(ids[each, best], after), none)
                inner = np.flatnonzero(best)
                ranks[inner, best[inner] - 1] = self._ranks(ids[inner, best[inner] - 1], ids[inner, best[inner]])
        return out

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same with a heap, in O(n log n)."""
        n, get = len(ids), self.merges.get
        before, after = list(range(-1, n - 1)), [*range(1, n), -1]
        heap = [(*m, i, a, b) for i, (a, b) in enumerate(zip(ids, ids[1:])) if (m := get((a, b)))]
        heap = [(rank, i, new, a, b) for rank, new, i, a, b in heap]
        heapq.heapify(heap)
        while heap:
            _, i, new, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = new, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (m := get((ids[left], ids[right]))):
                    heapq.heappush(heap, (m[0], left, m[1], ids[left], ids[right]))
        return [x for x in ids if x >= 0]

    def _chunk(self, ids: list[int]) -> Chunk:
        return Chunk(tuple(ids), ",".join(map(str, ids)), b"".join(map(self.bytes_of.__getitem__, ids)))

    def _learn(self, new: list[str]) -> None:
        fragments, counts = self.fragments([piece.encode() for piece in new])
        merged, at = self.merge(fragments), 0
        for piece, n in zip(new, counts.tolist()):
            ids = merged[fragments[at]] if n == 1 else [i for f in fragments[at : at + n] for i in merged[f]]
            self.known[piece] = self._chunk(ids)
            at += n

    def chunks(self, texts: list[str]) -> list[list[Chunk]]:
        """Each text's chunks in order; the strings of special tokens become their ids.

        Pieces not yet known are encoded together.
        """
        if not self.known or len(self.known) > REMEMBERED:
            # The pattern makes no piece that equals a special token.
            self.known = {token: self._chunk([i]) for token, i in self.special.items()}
        split = []
        for text in texts:
            parts = self.stops.split(text) if self.stops else [text]
            split.append([piece for part in parts for piece in ([part] if part in self.special else self.pieces(part))] if len(parts) > 1 else self.pieces(text))
        new = list(set().union(*split).difference(self.known))
        if new:
            self._learn(new)
        out = [list(map(self.known.__getitem__, pieces)) for pieces in split]
        for piece in new:
            if len(piece) > REMEMBERED_LENGTH:
                del self.known[piece]
        return out

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the strings of special tokens become their ids."""
        return [i for chunk in self.chunks([text])[0] for i in chunk.ids]

    def decode(self, ids: list[int]) -> str:
        """The text of ids, special tokens included; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec_of(definition: str) -> ByteBpe:
    """The codec of a tokenizer's JSON; a Python worker keeps it, with the words it knows, for its next tasks."""
    return ByteBpe(definition)


def encode_documents(documents: DataFrame, definition: str, results: dict[str, tuple[str, object]]) -> DataFrame:
    """Add to each row what ``results`` names: a column's type and a function of (codec, ids).

    A null text counts as empty.  ``definition`` is the tokenizer's JSON.
    """
    of_ids = lambda f: lambda codec, chunks: f(codec, [i for chunk in chunks for i in chunk.ids])
    return encode_chunks(documents, definition, {name: (kind, of_ids(f)) for name, (kind, f) in results.items()})


def encode_chunks(documents: DataFrame, definition: str, results: dict[str, tuple[str, object]]) -> DataFrame:
    """The same with functions of (codec, chunks), which can use what the codec remembers of each chunk."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    schema = T.StructType([f for f in documents.schema if f.name not in results])
    for name, (kind, _) in results.items():
        schema = schema.add(name, kind)
    given = [f.name for f in schema][: len(schema) - len(results)]
    at, places, names = documents.columns.index("text"), [documents.columns.index(c) for c in given], schema.names
    kinds = [to_arrow_type(schema[name].dataType) for name in results]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(shared.value)
        for batch in batches:
            sizes = pc.cumulative_sum(pc.fill_null(pc.utf8_length(batch.column(at)), 0)).to_numpy()
            edges = np.flatnonzero(np.diff(sizes // TOGETHER, prepend=0)).tolist()
            for a, b in pairwise(sorted({0, *edges, len(batch)})):
                part = batch.slice(a, b - a)
                rows = codec.chunks([text or "" for text in part.column(at).to_pylist()])
                made = [pa.array([f(codec, row) for row in rows], kind) for (_, f), kind in zip(results.values(), kinds)]
                yield pa.RecordBatch.from_arrays([*map(part.column, places), *made], names)

    return documents.mapInArrow(run, schema)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def decoded(chunks: list[Chunk]) -> str:
    """The text of all ids of the chunks; broken UTF-8 becomes U+FFFD."""
    return b"".join([chunk.data for chunk in chunks]).decode("utf-8", "replace")


def definition_of(tokenizer: str | None = None) -> str:
    """The JSON of a tokenizer file, by default the byte-level one in $TOKENIZER_DIR."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encoding_digests(spark, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode and decode every document: its number of ids, and digests of the ids and of the decoded text."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    results = {
        "n_tokens": ("long", lambda codec, chunks: sum([len(chunk.ids) for chunk in chunks])),
        "ids_sha256": ("string", lambda codec, chunks: sha256(",".join([chunk.listed for chunk in chunks]))),
        "decoded_sha256": ("string", lambda codec, chunks: sha256(decoded(chunks))),
    }
    return encode_chunks(documents, definition_of(tokenizer), results).drop("text")
