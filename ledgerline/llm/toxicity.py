"""Toxicity scores from a small recurrent network.

A text is a sequence of words.  Each word enters as what its own hash and its character
trigrams say about toxic text, a gated recurrent network reads windows of words in both
directions, attention pools each window, and the text scores as its most toxic window.
Windows overlap by half and cover the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import lower_ascii, mix64, prefix_hashes, span_hashes, text_chunks, word_spans

WINDOW, STRIDE, HIDDEN, INPUTS = 32, 16, 8, 4
WORD_BITS, CHAR_BITS = 18, 15
#: Labelled documents that the network learns from at most.
TRAINING_ROWS = 4000
FOLDS = 4


def _codes(offsets: np.ndarray, data: np.ndarray):
    """Words' spans and rows, a bucket for each word and one for the trigram at each byte."""
    data = lower_ascii(data)
    start, end, row = word_spans(offsets, data)
    words = mix64(span_hashes(prefix_hashes(data), start, end)) >> np.uint64(64 - WORD_BITS)
    wide = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.uint32)
    chars = ((wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16) * np.uint32(2654435769)) >> np.uint32(32 - CHAR_BITS)
    return start, end, row, words.astype(np.int64), chars


def _inputs(codes, word_table: np.ndarray, char_table: np.ndarray) -> np.ndarray:
    """What the network reads of each word: its own weight, its trigrams' mean and greatest, and a one."""
    start, end, _, words, chars = codes
    out = np.ones((len(start) + 1, INPUTS), np.float32)
    out[-1] = 0
    if len(start):
        weight, stop = char_table[chars], np.maximum(start + 1, end - 2)
        upto = np.concatenate([[0], np.cumsum(weight, dtype=np.float64)])
        most = np.maximum.reduceat(weight, np.stack([start, stop], 1).ravel())[::2]
        whole = end - start >= 3
        out[:-1, 0] = word_table[words]
        out[:-1, 1] = np.where(whole, (upto[stop] - upto[start]) / (stop - start), 0)
        out[:-1, 2] = np.where(whole, most, 0)
    return out


def _windows(row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Word indices of all windows (-1 past a text's end) and each window's row; every row has one at least."""
    first = np.searchsorted(row, np.arange(rows + 1))
    counts = np.maximum(1, -(-(np.diff(first) - STRIDE) // STRIDE))
    owner = np.repeat(np.arange(rows), counts)
    k = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (first[owner] + k * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(at < first[owner + 1][:, None], at, -1), owner


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentiveGru:
    def __init__(self, seed: int = 3):
        draw, h = np.random.default_rng(seed), HIDDEN
        self.p = {f"x{d}": draw.normal(0, 0.4, (INPUTS, 3 * h)) for d in "fb"}
        self.p |= {f"h{d}": draw.normal(0, 0.3, (h, 3 * h)) for d in "fb"} | {f"c{d}": np.zeros(3 * h) for d in "fb"}
        self.p |= {"look": draw.normal(0, 0.3, 2 * h), "out": draw.normal(0, 0.3, 2 * h), "bias": np.full(1, -1.0)}
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def forward(self, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Logits of windows ``x`` (step, window, input); ``keep`` receives what ``backward`` needs."""
        p, h, (steps, n, _) = self.p, HIDDEN, x.shape
        valid, states = x[:, :, 3:4], np.zeros((steps, n, 2 * h), np.float32)
        trace = []
        for d, order in (("f", range(steps)), ("b", range(steps - 1, -1, -1))):
            state, side = np.zeros((n, h), np.float32), slice(0, h) if d == "f" else slice(h, None)
            given = x @ p["x" + d] + p["c" + d]
            for t in order:
                back = state @ p["h" + d]
                gates = _sigmoid(given[t, :, : 2 * h] + back[:, : 2 * h])
                z, r = gates[:, :h], gates[:, h:]
                new = np.tanh(given[t, :, 2 * h :] + r * back[:, 2 * h :])
                if keep is not None:
                    trace.append((d, t, state, z, r, new, back[:, 2 * h :]))
                state = state + valid[t] * (1 - z) * (new - state)
                states[t, :, side] = state
        look = np.where(valid[:, :, 0] > 0, states @ p["look"], -30)
        share = np.exp(look - look.max(0)) * valid[:, :, 0]
        share /= np.maximum(share.sum(0), 1e-9)
        pooled = np.einsum("tn,tnh->nh", share, states)
        if keep is not None:
            keep += [trace, states, share, pooled]
        return pooled @ p["out"] + p["bias"][0]

    def backward(self, x: np.ndarray, kept: list, slope: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of all parameters for the loss's ``slope`` at each logit."""
        (trace, states, share, pooled), p, h = kept, self.p, HIDDEN
        grad = {k: np.zeros_like(v) for k, v in p.items()}
        grad["out"], grad["bias"] = slope @ pooled, slope.sum(keepdims=True)
        d_pool = slope[:, None] * p["out"]
        d_share = np.einsum("nh,tnh->tn", d_pool, states)
        d_look = share * (d_share - (share * d_share).sum(0))
        grad["look"] = np.einsum("tn,tnh->h", d_look, states)
        d_states = share[:, :, None] * d_pool + d_look[:, :, None] * p["look"]
        carried, direction = 0, None
        for d, t, before, z, r, new, back in reversed(trace):
            carried = carried if d == direction else 0
            direction = d
            total, valid = d_states[t][:, :h] if d == "f" else d_states[t][:, h:], x[t, :, 3:4]
            total = total + carried
            d_new = total * valid * (1 - z) * (1 - new**2)
            d_z = total * valid * (before - new) * z * (1 - z)
            d_r = d_new * back * r * (1 - r)
            inner = np.concatenate([d_z, d_r, d_new], 1)
            outer = np.concatenate([d_z, d_r, d_new * r], 1)
            grad["x" + d] += x[t].T @ inner
            grad["c" + d] += inner.sum(0)
            grad["h" + d] += before.T @ outer
            carried = total * (1 - valid * (1 - z)) + outer @ p["h" + d].T
        return grad


def _pairs(codes: np.ndarray, rows: np.ndarray, documents: int) -> np.ndarray:
    """Each bucket with each document that holds it, once."""
    return np.unique(codes.astype(np.int64) * documents + rows)


def _table(pairs: np.ndarray, toxic: np.ndarray, use: np.ndarray, bits: int) -> np.ndarray:
    """How far the toxic documents that hold a bucket exceed what chance gives, in deviations."""
    code, row = np.divmod(pairs[use[pairs % len(toxic)]], len(toxic))
    seen = np.bincount(code, minlength=1 << bits)
    expected = seen * toxic[use].mean() if use.any() else seen * 0.0
    surplus = np.bincount(code, toxic[row], minlength=1 << bits) - expected
    return np.clip(surplus / np.sqrt(expected + 1) / 4, -0.5, 2).astype(np.float32)


class ToxicityModel:
    """``fit`` learns from texts and 0/1 labels; ``score`` gives one probability per text."""

    def fit(self, texts: list[str | None], labels: list[int], epochs: int = 14, seed: int = 3) -> "ToxicityModel":
        toxic, draw = np.array(labels, np.float64), np.random.default_rng(seed)
        self.net = AttentiveGru(seed)
        self.words, self.chars = np.zeros(1 << WORD_BITS, np.float32), np.zeros(1 << CHAR_BITS, np.float32)
        if not len(toxic):
            return self
        column, fold, everything = pa.array(texts, pa.string()), draw.integers(0, FOLDS, len(toxic)), np.ones(len(toxic), bool)
        words, chars = [], []
        for at, offsets, data in text_chunks(column):
            codes = _codes(offsets, data)
            byte_row = np.repeat(np.arange(at, at + len(offsets) - 1), np.diff(offsets))
            words.append(_pairs(codes[3], at + codes[2], len(toxic)))
            chars.append(_pairs(codes[4][: len(data)], byte_row, len(toxic)))
        words, chars = np.concatenate(words), np.concatenate(chars)
        # Each document is read with tables that never saw its own label.
        tables = [(_table(words, toxic, fold != k, WORD_BITS), _table(chars, toxic, fold != k, CHAR_BITS)) for k in range(FOLDS)]
        self.words, self.chars = _table(words, toxic, everything, WORD_BITS), _table(chars, toxic, everything, CHAR_BITS)
        inputs, rows = [], []
        for at, offsets, data in text_chunks(column):
            codes = _codes(offsets, data)
            rows.append(at + codes[2])
            read = np.zeros((len(codes[0]), INPUTS), np.float32)
            for k, known in enumerate(tables):
                mine = fold[rows[-1]] == k
                read[mine] = _inputs(codes, *known)[:-1][mine]
            inputs.append(read)
        inputs = np.concatenate([*inputs, np.zeros((1, INPUTS), np.float32)])
        at, owner = _windows(np.concatenate(rows), len(toxic))
        strength = inputs[at, 0].max(1) + inputs[at, 2].max(1)
        mean, spread = {k: 0 * v for k, v in self.net.p.items()}, {k: 0 * v for k, v in self.net.p.items()}
        step = 0
        for epoch in range(epochs):
            if epoch and epoch % 5 == 0:
                strength = self._logits(inputs, at)
            order = np.lexsort((strength, owner))
            best = order[np.append(np.flatnonzero(np.diff(owner[order])), len(order) - 1)]
            for part in np.array_split(draw.permutation(best), -(-len(best) // 64)):
                x, kept = inputs[at[part]].transpose(1, 0, 2), []
                slope = (_sigmoid(self.net.forward(x, kept)) - toxic[owner[part]]) / len(part)
                step += 1
                for k, g in self.net.backward(x, kept, slope.astype(np.float32)).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    spread[k] = 0.99 * spread[k] + 0.01 * g * g
                    move = mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
                    self.net.p[k] = (self.net.p[k] - 0.01 * move).astype(np.float32)
        return self

    def _logits(self, inputs: np.ndarray, at: np.ndarray) -> np.ndarray:
        parts = [self.net.forward(inputs[at[i : i + 4096]].transpose(1, 0, 2)) for i in range(0, len(at), 4096)]
        return np.concatenate(parts)

    def score(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        for row, offsets, data in text_chunks(texts):
            codes, rows = _codes(offsets, data), len(offsets) - 1
            at, owner = _windows(codes[2], rows)
            logits = self._logits(_inputs(codes, self.words, self.chars), at)
            out[row : row + rows] = _sigmoid(np.maximum.reduceat(logits, np.searchsorted(owner, np.arange(rows))))
        return out


def held_out(doc_id):
    """A fifth of all documents, whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from at most ``rows`` labelled documents outside the held-out fifth, chosen by hash."""
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"])
    found = sorted(sample.collect(), key=lambda r: r.doc_id)
    return ToxicityModel().fit([r.text for r in found], [r.toxic for r in found])


def score_toxicity(documents: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """Add the column ``name``, from 0 to 1, to every row; null and empty texts get the score of no words."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    given = documents.drop(name)
    at, names = given.columns.index("text"), [*given.columns, name]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 1000):
                part = batch.slice(k, 1000)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(shared.value.score(part.column(at)))], names)

    return given.mapInArrow(run, _with(given.schema, name))


def _with(schema, name: str):
    return type(schema)([*schema.fields]).add(name, "double")


def toxicity_scores(spark, folder: str) -> DataFrame:
    """Score every document with a network learnt from the labelled ones outside the held-out fifth."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
