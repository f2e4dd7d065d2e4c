"""Vector codes, centroid clusters and language-model scores against plain calculations on small invented rows."""

import hashlib
import math
import re
from collections import Counter

import numpy as np

from ledgerline.llm.centroids import cluster_vectors, nearest_centroids
from ledgerline.llm.language_model import PRIOR, SortedNumbers, fit_language_model, score_texts
from ledgerline.llm.vector_codes import distances, encode_vectors, nearest_entries, spread_out
from ledgerline.llm.whole_vectors import with_group_total

EMBEDDINGS = "vec_id long, embedding array<float>, label int"


def floor_rounds(x, centres, rounds):
    for _ in range(rounds):
        near = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
        centres = np.array([x[near == k].sum(0) // (near == k).sum() if (near == k).any() else c for k, c in enumerate(centres)])
    far = ((x[:, None] - centres) ** 2).sum(2)
    return centres, far.argmin(1), far.min(1)


def vectors(count, length, seed):
    draw = np.random.default_rng(seed)
    near = draw.normal(size=(12, length))[draw.integers(12, size=count)] + draw.normal(size=(count, length)) * 0.2
    near[count // 2 :] = near[: count - count // 2]  # repeated vectors, so ties occur
    return near.astype(np.float32)


def test_bounds_never_hide_the_nearest_entry():
    draw = np.random.default_rng(1)
    for spread in (2, 1000, 8_000_000):
        x, entries = (draw.integers(-spread, spread, (n, 4)) for n in (500, 256))
        pivots = spread_out(entries, 8)
        near, far = nearest_entries(x, np.sqrt(distances(x, pivots)).astype(np.float32), entries, pivots)
        exact = ((x[:, None] - entries) ** 2).sum(2)
        assert (near == exact.argmin(1)).all() and (far == exact.min(1)).all()


def test_vector_codes_equal_plain_rounds(spark):
    x = vectors(700, 8, 2)
    rows = [(i, v.tolist(), None if i % 5 == 0 else i % 3) for i, v in enumerate(x)]
    odd = [(-1, None, 1), (-2, [1.0, None] * 4, 1), (-3, [float("nan")] * 8, 1), (-4, [1.0] * 7, 1), (-5, [], 1), (900, [0.0] * 4, 1), (901, [9e9] * 4, 1)]
    found = {r.vec_id: r for r in encode_vectors(spark.createDataFrame(rows + odd, EMBEDDINGS)).collect()}
    whole = np.floor(1024 * x.astype(np.float64)).astype(np.int64)
    books, near, far = zip(*(floor_rounds(part, part[:256], 4) for part in np.split(whole, 4, axis=1)))
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel()).encode()).hexdigest()
    for i in range(len(x)):
        assert (found[i].code, found[i].error) == ("".join(f"{n[i]:02x}" for n in near), sum(f[i] for f in far))
        assert found[i].codebooks_sha256 == digest
    assert set(found) == {*range(len(x)), 900, 901}  # the two shorter vectors have codebooks of their own
    assert (found[900].code, found[901].code, found[901].error) == ("00000000", "01010101", 0)


def test_clusters_equal_plain_rounds(spark):
    x = vectors(300, 6, 3)
    rows = [(i, v.tolist(), None) for i, v in enumerate(x)] + [(900, None, None), (901, [1.0] * 5, None), (902, [float("inf")] * 6, None)]
    placed, centroids = cluster_vectors(spark.createDataFrame(rows, EMBEDDINGS), clusters=20, rounds=3, length=6)
    whole = np.floor(256 * x.astype(np.float64)).astype(np.int64)
    start = sorted(range(len(x)), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:20]
    centres, near, far = floor_rounds(whole, whole[start], 3)
    assert (centres == centroids).all()
    assert {r.vec_id: (r.cluster, r.distance) for r in placed.collect()} == {i: (near[i], far[i]) for i in range(len(x))}


def test_ties_go_to_the_smaller_centroid():
    near, far = nearest_centroids(np.array([[0, 0], [2, 2]]), np.array([[1, 1], [1, 1], [3, 3]]))
    assert near.tolist() == [0, 0] and far.tolist() == [2, 2]


def test_clustering_of_few_or_no_vectors(spark):
    none = spark.createDataFrame([], EMBEDDINGS)
    assert encode_vectors(none).count() == 0 and cluster_vectors(none)[0].count() == 0
    one = spark.createDataFrame([(1, [0.5] * 64, 3), (1, [0.5] * 64, 3)], EMBEDDINGS)
    assert [(r.code, r.error) for r in encode_vectors(one).collect()] == [("00000000", 0)] * 2
    assert [(r.cluster, r.distance) for r in cluster_vectors(one)[0].collect()] == [(0, 0)] * 2


def test_group_totals_join_nulls_together(spark):
    rows = [(i, None if i % 3 == 0 else i % 2, i) for i in range(100)]
    found = with_group_total(spark.createDataFrame(rows, "id long, label int, error long"), "label", "error", "total").collect()
    total = Counter()
    for _, label, error in rows:
        total[label] += error
    assert {r.id: r.total for r in found} == {i: total[label] for i, label, _ in rows} and len(found) == 100


def test_sorted_numbers_find_what_they_hold():
    draw = np.random.default_rng(5)
    for size, uppers in ((6, 1 << 16), (4, 50), (4, 1)):
        limit = (uppers << 8 * size) - 1
        held = np.unique(draw.integers(0, limit, 2000, np.uint64, endpoint=True))
        numbers = SortedNumbers(*(np.ascontiguousarray(x) for x in SortedNumbers.pack(held, size, uppers)), size)
        assert (numbers.find(held) == np.arange(len(held))).all()
        others = np.setdiff1d(np.concatenate([held + np.uint64(1), draw.integers(0, limit, 500, np.uint64)]), held)
        assert (numbers.find(others[others <= limit]) == -1).all()


def test_text_scores_equal_plain_sums(spark):
    draw = np.random.default_rng(6)
    texts = [" ".join(f"W{w}" for w in draw.zipf(1.4, draw.integers(1, 60)) % 500) for _ in range(300)]
    texts += [None, "", " \n\t ", "a", "a", "the " * 40_000, "é\x1cß x"]
    documents = spark.createDataFrame(list(enumerate(texts)) + [(None, "w1 w2"), (3, "again")], "doc_id long, text string")
    learnt = documents.where("doc_id % 4 <> 1")
    model = fit_language_model(learnt, tokens_per_file=1000)
    assert model.shards > 1

    def words(text):
        return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["\n"]

    one, two = Counter(), Counter()
    for r in learnt.collect():
        one.update(words(r.text))
        two.update(zip(["\n", *words(r.text)], words(r.text)))
    total, types = sum(one.values()), len(one)
    once, twice = (sum(n == k for n in one.values()) for k in (1, 2))
    less = (once + 1) / (once + 2 * twice + 2)
    share = lambda w: (one[w] - less if w in one else less * types) / total
    assert abs(sum(map(share, one)) + share("unseen") - 1) < 1e-9
    wanted = Counter()
    for r in documents.collect():
        w = words(r.text)
        base = sum(math.log10((one[x] + 1) / (total + types + 1)) for x in w)
        score = sum(math.log10((two[h, x] + PRIOR * share(x)) / (one[h] + PRIOR)) for h, x in zip(["\n", *w], w))
        wanted[r.doc_id, len(w), sum(x in one for x in w), round(base, 4), round(score / len(w), 2)] += 1
    found = list(score_texts(model, documents).collect())
    near = Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found)
    assert near == sum((Counter({k[:4]: n}) for k, n in wanted.items()), Counter())
    by_id = {(k[0], k[1]): k[4] for k in wanted}
    assert all(abs(r.score / r.n_tokens - by_id[r.doc_id, r.n_tokens]) < 0.0055 for r in found)


def test_scores_without_training_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = fit_language_model(none)
    assert score_texts(model, none).count() == 0
    row = score_texts(model, spark.createDataFrame([(1, "a b")], "doc_id long, text string")).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0) and abs(row.score) < 1e-6
