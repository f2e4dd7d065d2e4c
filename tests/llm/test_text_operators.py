"""Text operators against brute force on small invented rows."""

import hashlib
import json
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import nearest as nearest_module
from ledgerline.llm import ngram_join, repeats, vector_links
from ledgerline.llm.byte_bpe import ByteBpe, definition_of
from ledgerline.llm.mix import mix_sources, mixed_documents
from ledgerline.llm.nearest import nearest
from ledgerline.llm.ngram_join import jaccard_components
from ledgerline.llm.repeats import cut_repeats, text_key
from ledgerline.llm.tool_calls import link_tool_calls
from ledgerline.llm.toxicity import ToxicityModel
from ledgerline.llm.vector_links import link_vectors


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(1)
    words = [f"w{draw.randrange(5000)}é" for _ in range(4000)]
    base = [" ".join(words[i * 150 : i * 150 + 150]) for i in range(20)]
    edited = [x.replace(x.split(" ")[40], "other", 1) for x in base[:8]]
    return [*base, *edited, base[0], base[1] + " " + base[2], base[3].upper(), None, "", "  \n", "one two", "One  two", "x" * 3000]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_near_copies_match_brute_force(spark, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_components(frame(spark, texts)).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_outlines_tell_long_texts_apart():
    draw = np.random.default_rng(7)
    for sizes, shared, similar in [((3000, 2500), 1500, False), ((3000, 2500), 2400, True), ((4200, 4000), 2800, False), ((40, 31), 31, True), ((1, 1), 0, False)]:
        hashes = np.unique(draw.integers(0, 1 << 63, sum(sizes), np.uint64))
        sets = hashes[: sizes[0]], hashes[sizes[0] - shared : sum(sizes) - shared]
        a, b = (pa.scalar(ngram_join._outline(x), pa.binary()) for x in sets)
        least = ngram_join._least_difference(a, b)
        assert least <= sum(sizes) - 2 * shared
        assert (7 * least <= sum(sizes)) == similar


def test_near_copies_with_missing_and_repeated_ids(spark):
    words = [f"w{i}" for i in range(200)]
    near = [" ".join(words[:k] + ["other"] + words[k + 1 :]) for k in (0, 50, 199)]
    rows = [(1, " ".join(words)), (2, near[0]), (2, "a text of its own stands here"), (None, near[1]), (None, near[2]), (3, near[0])]
    found = jaccard_components(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (1, 1), (2, 1), (2, 2), (3, 1)]


def test_repeats_match_brute_force(spark, texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + 400] for d in data for i in range(len(d) - 399))
    documents = frame(spark, texts)
    found = documents.select("doc_id", text_key().alias("key")).join(cut_repeats(documents), "key").collect()
    assert len(found) == len(texts)
    for row in found:
        d = data[row.doc_id]
        gone = {k for i in range(len(d) - 399) if seen[d[i : i + 400]] > 1 for k in range(i, i + 400)}
        kept = bytes(b for i, b in enumerate(d) if i not in gone)
        assert (row.n_removed, hashlib.sha256(row.kept).digest()) == (len(gone), hashlib.sha256(kept).digest())


def test_passages_take_little_memory():
    # Invented words, enough to fill many chunks.
    draw = np.random.default_rng(10)
    texts = pa.array([" ".join(map(str, draw.integers(0, 1 << 40, 150))) for _ in range(2000)])
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000)), texts], ["key", "text"])
    tracemalloc.start()
    try:
        assert sum(map(len, repeats._anchors(iter([batch])))) > 2000
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_components(nothing).count() == 0
    assert cut_repeats(nothing).count() == 0


def test_byte_bpe_matches_the_tokenizer():
    from tokenizers import Tokenizer

    own, other = ByteBpe(definition_of()), Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ["", "Hello  world \n\n x", "aaaa" * 200, "été 漢字 🙂 don't", "a<|endoftext|>b", "\x1c a  b", " "]:
        ids = other.encode(text, add_special_tokens=False).ids
        assert own.encode(text) == ids
        assert own.decode(ids) == other.decode(ids, skip_special_tokens=False)


def test_mix_reaches_targets(spark):
    rows = [(i, "a b c d " * (1 + i % 5), "abc"[min(i % 7, 2)]) for i in range(700)] + [(700, None, None)]
    sized, pieces = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken = {r.key: r.taken for r in pieces.groupBy("key").agg({"words": "sum"}).toDF("key", "taken").collect()}
    total, target = Counter(), {}
    for r in sized.collect():
        total[r.source] += taken.get(r.key, 0)
        target[r.source] = r.target
        assert taken.get(r.key, 0) <= 3 * r["size"]
    for source, wanted in target.items():
        assert abs(total[source] - wanted) <= 0.02 * wanted + 20


def test_mix_keeps_small_sources(spark):
    rows = [(i, "a b c d e " * 40, "large" if i % 2 else "other") for i in range(100)]
    rows += [(100 + i, "a b c d e", f"small{i}") for i in range(20)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized, pieces = mix_sources(documents, slots=16)
    taken = {r.key: r.taken for r in pieces.groupBy("key").agg({"words": "sum"}).toDF("key", "taken").collect()}
    total, target = Counter(), {}
    for r in sized.collect():
        total[r.source] += taken.get(r.key, 0)
        target[r.source] = r.target
    assert all(abs(total[source] - wanted) <= 0.5 for source, wanted in target.items())
    slots = [r.slot for r in pieces.select("slot").distinct().collect()]
    assert sorted(slots) == list(range(len(slots)))


def test_mixed_documents_hold_every_source(spark):
    rows = [(i, "a b c d e f g h", f"source{i:02}") for i in range(30)]
    mixed = mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert mixed.select("source").distinct().count() == 30


def test_outliers_get_all_neighbours(spark):
    draw = np.random.default_rng(3)
    tight = np.repeat(draw.normal(size=(60, 8)), 40, axis=0) + draw.normal(size=(2400, 8)) * 1e-3
    rows = [(i, x.tolist()) for i, x in enumerate(np.concatenate([tight, draw.normal(size=(60, 8)) * 3]))]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {r.query_id: r["count"] for r in nearest(embeddings, embeddings).groupBy("query_id").count().collect()}
    assert [i for i in range(len(rows)) if found.get(i) != 10] == []


@pytest.mark.parametrize("together", [1 << 20, 50, 4])
def test_search_gives_the_nearest_of_all_blocks(monkeypatch, together):
    monkeypatch.setattr(nearest_module, "TOGETHER", together)
    draw = np.random.default_rng(8)
    points, queries = draw.integers(0, 4, (40, 3)).astype(float), draw.normal(size=(6, 3))
    packed = [pa.array([x[at : at + 8].tobytes() for at in range(0, 40, 8)], pa.binary()) for x in (np.arange(40), points)]
    asked = [pa.array([x.tobytes()] * 5, pa.binary()) for x in (np.arange(6), queries)]
    rows = [r for batch in nearest_module._search(3)([pa.RecordBatch.from_arrays([*packed, *asked], list("abcd"))]) for r in zip(*batch.to_pydict().values())]
    far = np.sqrt(((queries[:, None] - points) ** 2).sum(2))
    expected = [(q, i) for q in range(6) for i in sorted(set(range(40)) - {q}, key=lambda i: (far[q, i], i))[:3]]
    best = sorted(rows, key=lambda r: (r[0], r[2], r[1]))
    assert [r[:2] for q in range(6) for r in [x for x in best if x[0] == q][:3]] == expected
    assert together < 50 or len(rows) == len(expected)


def test_vectors_of_each_length_are_compared(spark):
    draw = np.random.default_rng(4)
    rows = [(100 * n + i, (x * (1 + i)).tolist()) for n in (3, 5) for x in [draw.normal(size=n)] for i in range(12)] + [(900, [1.0] * 9), (901, None)]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    links = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(embeddings).collect()}
    assert links == {i: (11, i // 100 * 100) if i < 900 else (0, i) for i, _ in rows}
    found = Counter((r.query_id, r.vec_id // 100) for r in nearest(embeddings, embeddings).collect())
    assert found == {(i, i // 100): 10 for i, _ in rows if i < 900}


def test_tiles_are_compared_where_they_are_kept(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "TILE", 16)
    pairs, plans = vector_links.tile_pairs, []
    monkeypatch.setattr(vector_links, "tile_pairs", lambda tiles: plans.append(pairs(tiles)) or plans[0])
    draw = np.random.default_rng(6)
    vectors = np.repeat(draw.normal(size=(60, 40)), 5, axis=0) + draw.normal(size=(300, 40)) * 0.25
    vectors = np.concatenate([vectors, vectors[:7]]).astype(np.float32).astype(float)
    embeddings = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(embeddings).collect()}

    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = np.arange(len(unit))
    for _ in group:
        group = np.where(linked, group, len(unit)).min(axis=1)
    assert found == {i: (int(linked[i].sum()) - 1, int(group[i])) for i in range(len(unit))}
    assert 0 < linked.sum() - len(unit) < 5 * len(unit)
    plan = plans[0]._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Exchange" not in plan


def test_toxicity_learns_marked_words():
    # Invented texts: made-up words, of which two stand for insults.
    draw = random.Random(2)
    make = lambda bad: " ".join([f"w{draw.randrange(300)}" for _ in range(60)] + ["blorg", "snarf"] * bad)
    labels = [i % 4 == 0 for i in range(400)]
    model = ToxicityModel().fit([make(x) for x in labels[:300]], labels[:300])
    scores = model.score(pa.array([make(x) for x in labels[300:]] + [None, ""]))
    assert sum((s >= 0.5) == x for s, x in zip(scores, labels[300:])) >= 95
    assert ((0 <= scores) & (scores <= 1)).all()


def test_tool_calls_are_linked_in_order(spark):
    # Invented calls: a chain, a circle, bad arguments and an unanswered call.
    calls = [(1, "a", None, 0, "t", '{"x":1}'), (1, "b", "a", 1, "t", '{"x":2}'), (1, "c", "d", 2, "t", '{"x":1}'),
             (1, "d", "c", 3, "t", '{"x":1}'), (1, "e", None, 4, "t", '{"x":"1"}'), (1, "f", "gone", 5, "t", "{")]
    calls = spark.createDataFrame(calls, "conv_id long, call_id string, parent_id string, turn long, name string, arguments string")
    results = spark.createDataFrame([(1, "a", 1, "ok")], "conv_id long, call_id string, turn long, content string")
    schema = {"t": {"type": "object", "properties": {"x": {"type": "integer"}}, "required": ["x"]}}
    found = {r.call_id: r for r in link_tool_calls(calls, results, schema).collect()}
    assert {k: (r.status, r.depth) for k, r in found.items()} == {
        "a": ("linked", 0), "b": ("unanswered", 1), "c": ("circular", None), "d": ("circular", None), "e": ("invalid", 0), "f": ("invalid", 0)
    }
    assert found["a"].message == '{"arguments":{"x":1},"id":"a","name":"t","result":"ok"}'


def test_tool_calls_lose_no_row(spark):
    # Invented calls and results: repeats, conflicts, a result without a call and rows without identifiers.
    calls = [(1, "a", None, 0, "t", "1"), (1, "a", None, 0, "t", "1"), (1, "a", None, 0, "t", "2"), (1, None, None, 3, "t", "3")]
    calls = spark.createDataFrame(calls, "conv_id long, call_id string, parent_id string, turn long, name string, arguments string")
    results = [(1, "a", 1, "ok"), (1, "a", 1, "ok"), (1, "a", 2, "no"), (1, "b", 5, "lost"), (None, "a", 6, "whose")]
    results = spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string")
    found = [(r.status, r.turn, json.loads(r.message)) for r in link_tool_calls(calls, results, {"t": {"type": "integer"}}).collect()]
    assert sorted((status, turn, m["arguments"], m["result"]) for status, turn, m in found if status != "linked") == [
        ("conflicting", 0, 2, None), ("conflicting", 2, None, "no"), ("uncalled", 5, None, "lost"), ("unidentified", 3, 3, None), ("unidentified", 6, None, "whose")
    ]
    assert [m for status, _, m in found if status == "linked"] == [{"id": "a", "name": "t", "arguments": 1, "result": "ok"}]
