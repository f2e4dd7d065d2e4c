"""Token ids in Arrow files of equal-length sequences, with masks, for zero-copy random access.

Each file is a pair in Arrow's random-access IPC format:

* ``<name>.arrow``: record batches of ``input_ids`` (fixed-size list of unsigned integers)
  and ``mask`` (fixed-size list of booleans, false on the padding of the file's last sequence);
* ``<name>.docs.arrow``: ``doc_id``, ``first`` (the document's first token in the file) and
  ``n_tokens`` for each document.

The values are stored uncompressed, so a memory map gives sequence i as a view.
"""

from __future__ import annotations

import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerline.llm.common import durable
from ledgerline.sources.lake import shared_root

SEQUENCE_LENGTH = 2048
SEQUENCES_PER_BATCH = 512
#: Words whose ids a Python worker remembers, about.
REMEMBERED_WORDS = 600_000
#: Documents encoded together.
TOGETHER = 100
#: The split pattern of the lower-case word vocabulary, as its tokenizer states it.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: Letters and marks after them, which that pattern parts wherever they stand between white space.
_LETTERS_AND_MARKS = re.compile(r"([A-Za-z]+)([!-/:-@\[-`{-~]*)")
#: Controls that Python's split() takes for white space and tokenizers do not.
_ODD_SPACES = ("\x1c", "\x1d", "\x1e", "\x1f")


class WordEncoder:
    """Encodes texts word by word with a tokenizer that drops white space, remembering each word's ids."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, bytes] = {}
        spec = json.loads(definition)
        lowered = {"type": "Lowercase"} in (spec.get("normalizer") or {}).get("normalizers", [])
        steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [])
        self.parts_marks = lowered and any(x.get("pattern") == {"Regex": PATTERN} for x in steps)

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in [x.ids for x in found]]

    def _parts(self, word: str) -> tuple[str, ...]:
        """What of a word can be encoded apart, in the case that the vocabulary knows."""
        found = _LETTERS_AND_MARKS.fullmatch(word) if self.parts_marks else None
        return (found[1].lower(), found[2]) if found else (word,)

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        known, whole = self.known, {t for t in texts if any(c in t for c in _ODD_SPACES)}
        split = [[] if t in whole else t.split() for t in texts]
        parts = {word: self._parts(word) for word in set().union(*split).difference(known)}
        missing = list({x for found in parts.values() for x in found}.difference(known))
        if missing:
            known.update(zip(missing, self._encode(missing)))
        known.update([(word, b"".join([known[x] for x in found])) for word, found in parts.items()])
        return [self._encode([t])[0] if t in whole else b"".join(map(known.__getitem__, words)) for t, words in zip(texts, split)]


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> WordEncoder:
    """The encoder of a tokenizer's JSON; a Python worker keeps it, with the words it knows, for its next tasks."""
    return WordEncoder(definition)


class SequenceWriter:
    """Cuts a stream of ids into sequences and writes them with the index of documents."""

    def __init__(self, folder: str, name: str, dtype: str, length: int):
        self.files, root = fs.FileSystem.from_uri(folder)
        self.files.create_dir(root, recursive=True)
        self.length, self.dtype, self.pending, self.size, self.total = length, np.dtype(dtype), [], 0, 0
        kind = pa.from_numpy_dtype(self.dtype)
        self.schema = pa.schema([("input_ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.index = pa.schema([("doc_id", pa.int64()), ("first", pa.int64()), ("n_tokens", pa.int64())])
        self.out = [self.files.open_output_stream(f"{root}/{name}{end}.arrow") for end in ("", ".docs")]
        self.ids, self.docs = ipc.new_file(self.out[0], self.schema), ipc.new_file(self.out[1], self.index)
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.rows.append((doc_id, self.total, len(ids)))
        self.total += len(ids)
        self.size += len(ids)
        self.pending.append(ids.astype(self.dtype))
        if self.size >= self.length * SEQUENCES_PER_BATCH:
            self._flush(self.size // self.length * self.length)
        if len(self.rows) >= 10_000:
            self._index()

    def _index(self) -> None:
        self.docs.write_batch(pa.record_batch([pa.array(x, pa.int64()) for x in zip(*self.rows)], schema=self.index))
        self.rows = []

    def _flush(self, n: int) -> None:
        ids = np.concatenate(self.pending)
        for at in range(0, n, self.length * SEQUENCES_PER_BATCH):
            part = ids[at : min(n, at + self.length * SEQUENCES_PER_BATCH)]
            mask = np.ones(-len(part) % self.length + len(part), bool)
            mask[len(part) :] = False
            part = np.concatenate([part, np.zeros(len(mask) - len(part), self.dtype)])
            lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (part, mask)]
            self.ids.write_batch(pa.record_batch(lists, schema=self.schema))
        self.pending, self.size = [ids[n:]], len(ids) - n

    def close(self) -> None:
        if self.size:
            self._flush(self.size)
        if self.rows:
            self._index()
        for x in (self.ids, self.docs, *self.out):
            x.close()


def open_arrow(path: str) -> ipc.RecordBatchFileReader:
    """A file of this format; local files are mapped into memory."""
    files, name = fs.FileSystem.from_uri(path)
    return ipc.open_file(pa.memory_map(name) if isinstance(files, fs.LocalFileSystem) else files.open_input_file(name))


def sequence(reader: ipc.RecordBatchFileReader, i: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of sequence ``i``; the ids are a view of the file's own bytes."""
    batch = reader.get_batch(i // SEQUENCES_PER_BATCH)
    ids, mask = (batch.column(k)[i % SEQUENCES_PER_BATCH].values for k in (0, 1))
    return ids.to_numpy(zero_copy_only=True), mask.to_numpy(zero_copy_only=False)


def read_documents(path: str) -> Iterator[tuple[int | None, int, list[np.ndarray]]]:
    """Each document's id, first token and ids (in pieces, where it spans batches) from one file."""
    ids, docs = open_arrow(f"{path}.arrow"), open_arrow(f"{path}.docs.arrow")
    k, at, part = 0, 0, np.zeros(0, np.uint16)
    for b in range(docs.num_record_batches):
        for doc_id, first, n in zip(*(x.to_pylist() for x in docs.get_batch(b).columns)):
            pieces = []
            while n:
                if at == len(part):
                    part, k, at = ids.get_batch(k).column(0).flatten().to_numpy(), k + 1, 0
                pieces.append(part[at : at + n])
                at, n = at + len(pieces[-1]), n - len(pieces[-1])
            yield doc_id, first, pieces


def write_token_files(documents: DataFrame, definition: str, folder: str, end_id: int = 1, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode ``documents(doc_id, text)`` into files in ascending ``doc_id`` order.

    ``definition`` is the tokenizer's JSON.  Each text (a null counts as empty) is followed by
    ``end_id``.  Returns one row per file: ``part`` (files sorted by it hold ascending documents),
    ``path`` and ``n_tokens``.  A task that is run again writes under a new name, and only the
    names in the result count.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, out, part = encoder_of(shared.value), None, TaskContext.get().partitionId()
        dtype = "<u2" if max(encode.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
        name, end = f"{part:06d}-{uuid.uuid4().hex[:8]}", np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for k in range(0, len(batch), TOGETHER):
                doc_ids, texts = (x.to_pylist() for x in batch.slice(k, TOGETHER).columns)
                out = out or SequenceWriter(folder, name, dtype, length)
                for doc_id, ids in zip(doc_ids, encode([text or "" for text in texts])):
                    out.add(doc_id, np.frombuffer(ids + end, "<u4"))
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{folder}/{name}"], "n_tokens": [out.total]})

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return durable(ordered.mapInArrow(write, "part long, path string, n_tokens long"))


def document_digests(files: DataFrame) -> DataFrame:
    """Read token files back: ``doc_id``, ``start`` (tokens of all documents before it), ``n_tokens``, ``ids_crc32``."""
    before, total = {}, 0
    for part, n in sorted(files.select("part", "n_tokens").collect()):  # a row for each file
        before[part], total = total, total + n

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, path in zip(batch.column("part").to_pylist(), batch.column("path").to_pylist()):
                rows = []
                for doc_id, first, pieces in read_documents(path):
                    crc = 0
                    for x in pieces:
                        crc = zlib.crc32(x.astype("<u4").tobytes(), crc)
                    rows.append((doc_id, before[part] + first, sum(map(len, pieces)), crc))
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_digests(spark, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files in the shared folder and report what the files hold."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    out = f"{shared_root(spark)}/token-files-{uuid.uuid4().hex[:12]}"
    return document_digests(write_token_files(spark.read.parquet(f"{folder}/documents.parquet"), definition, out))
