"""Quality scores learnt without labels.

Simple labellers vote good or bad on each text, or abstain.  Expectation-maximisation over the
counts of all vote patterns in the corpus estimates how often each labeller is right, and with
it how likely each pattern is good.  Those likelihoods train a linear scorer on hashed trigrams
of character kinds, which scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import WORD, durable, text_chunks

BITS = 10
#: Texts on which the scorer is trained at most.
TRAINING_ROWS = 3000


def votes():
    """One column for each labeller: 1 good, 0 bad, null for no vote."""
    text = F.coalesce("text", F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    words, chars = F.greatest(count(WORD), F.lit(1.0)), F.greatest(F.length(text), F.lit(1))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(x) > 20)

    def vote(value, good: float, bad: float):
        low = (value <= good, value >= bad) if good < bad else (value >= good, value <= bad)
        return F.when(low[0], 1).when(low[1], 0)

    return {
        "marks": vote(count(r"[^\p{L}\p{N}\s]") / chars, 0.05, 0.09),
        "mark_runs": vote(count(r"([^\p{L}\p{N}\s])\1") / words, 0.005, 0.05),
        "capitals": vote(count(r"\p{Lu}{2}") / words, 0.02, 0.15),
        "bare_marks": vote(count(r"(?<!\S)[^\p{L}\p{N}\s]+(?!\S)") / words, 0.01, 0.1),
        "shouts": vote(count(r"[!|#$%&*]") / words, 0.02, 0.15),
        "new_lines": vote(F.size(F.array_distinct(lines)) / F.greatest(F.size(lines), F.lit(1)), 0.9, 0.6),
        "length": vote(words, 20, 2),
    }


def pattern_likelihoods(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely each pattern (1, 0 or -1 for no vote, a row each) belongs to a good text."""
    cast, good = patterns >= 0, patterns == 1
    bad_votes = (cast & ~good).sum(1)
    likely = np.where(bad_votes == 0, 0.95, 0.5 ** (bad_votes + 1))
    for _ in range(rounds):
        log_odds = np.log((likely @ counts + 1) / ((1 - likely) @ counts + 1))
        for weight, sign in ((likely * counts, 1), ((1 - likely) * counts, -1)):
            rate = (weight @ good + 1) / (weight @ cast + 2)
            log_odds = log_odds + sign * (good @ np.log(rate) + (cast & ~good) @ np.log(1 - rate))
        likely = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return likely


_KIND = np.arange(256)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 97, 65, 48, 97


def _buckets(data: np.ndarray) -> np.ndarray:
    kinds = np.concatenate([_KIND[data], [32, 32]]).astype(np.uint32)
    return ((kinds[:-2] | kinds[1:-1] << 8 | kinds[2:] << 16) * np.uint32(2654435769)) >> np.uint32(32 - BITS)


class LinearScorer:
    def fit(self, texts: list[str | None], likely: np.ndarray, rounds: int = 200) -> "LinearScorer":
        rows = [np.bincount(_buckets(np.frombuffer((t or "").encode(), np.uint8)), minlength=1 << BITS) for t in texts]
        x = np.array([r / max(r.sum(), 1) for r in rows], np.float32).reshape(-1, 1 << BITS)
        # Buckets count by how much they vary, so that rare kinds of trigrams weigh too.
        scale = 1 / (x.std(0) + 1e-3) if len(x) else np.ones(1 << BITS)
        self.weights, self.bias = np.zeros(1 << BITS), 0.0
        for _ in range(rounds if len(x) else 0):
            slope = 1 / (1 + np.exp(-np.clip(x @ (self.weights * scale).astype(np.float32) + self.bias, -30, 30))) - likely
            self.weights = self.weights * 0.9995 - 0.1 * (slope.astype(np.float32) @ x) * scale / len(x)
            self.bias -= slope.mean()
        self.weights = self.weights * scale
        return self

    def score(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        for row, offsets, data in text_chunks(texts):
            # Each row's last two trigrams reach into the next row and are left out.
            upto = np.concatenate([[0.0], np.cumsum(self.weights[_buckets(data)])])
            ends = np.maximum(offsets[:-1], offsets[1:] - 2)
            mean = (upto[ends] - upto[offsets[:-1]]) / np.maximum(ends - offsets[:-1], 1)
            out[row : row + len(mean)] = 1 / (1 + np.exp(-np.clip(mean + self.bias, -30, 30)))
        return out


def score_quality(documents: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``likelihood`` from the votes, ``score`` and ``kept`` for every row of ``documents(doc_id, text)``.

    Null and empty texts are voted on and scored as texts without characters.
    """
    names = list(votes())
    pattern = F.concat_ws(",", *(F.coalesce(v, F.lit(-1)).cast("string") for v in votes().values()))
    voted = durable(documents.select("doc_id", F.xxhash64("doc_id", "text").alias("h"), pattern.alias("pattern")))
    seen = voted.groupBy("pattern").count().collect()  # at most three to the power of the labellers
    table = np.array([[int(v) for v in r.pattern.split(",")] for r in seen]).reshape(-1, len(names))
    likely = pattern_likelihoods(table, np.array([r["count"] for r in seen], float))
    by_pattern = {r.pattern: float(p) for r, p in zip(seen, likely)}
    # Only the chosen texts are read again; their votes are known.
    chosen = voted.select("h", "pattern").dropDuplicates(["h"]).orderBy("h").limit(rows)
    chosen = documents.select("text", F.xxhash64("doc_id", "text").alias("h")).join(F.broadcast(chosen), "h").dropDuplicates(["h"]).orderBy("h").collect()
    scorer = LinearScorer().fit([r.text for r in chosen], np.array([by_pattern[r.pattern] for r in chosen]))
    shared = documents.sparkSession.sparkContext.broadcast((scorer, by_pattern))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, by_pattern = shared.value
        for batch in batches:
            likelihood = pa.array([by_pattern[p] for p in batch.column(2).to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), likelihood, pa.array(scorer.score(batch.column(1)))], ["doc_id", "likelihood", "score"])

    scored = documents.select(F.col("doc_id").cast("long"), "text", pattern.alias("pattern")).mapInArrow(run, "doc_id long, likelihood double, score double")
    return scored.withColumn("kept", F.col("score") >= 0.5)


def quality_scores(spark, folder: str) -> DataFrame:
    """Quality of every document, learnt from the corpus itself."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
